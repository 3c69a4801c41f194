"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.staging import discard, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that has a link.

    ``links`` has two id columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns ``id, component`` for each id in a link
    to another id; an empty table gives an empty result.

    Alternates two steps until one star per component remains: every id points
    its larger neighbours at its smallest one, then its smaller neighbours too.
    Long chains halve each time, and links that are stars already take no step.
    Minima are combined before each shuffle, so a much-linked id stays cheap.
    """
    edges, path = stage(_downward(links), "links")
    while _are_tangled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")) \
            .select("a", F.least("a", "low").alias("low"))
        larger = _downward(both.join(lowest, "a").where("b > a")
                           .select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        found, found_path = stage(_downward(smaller.select("e.*")), "links")
        discard(edges, path)
        edges, path = found, found_path
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _are_tangled(edges: DataFrame) -> bool:
    """Whether an id has a link to a smaller id and any other link."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("e"))
    ids = ends.groupBy("e.id").agg(F.max("e.up").alias("up"), F.count("*").alias("n"))
    return bool(ids.agg(F.max(F.expr("up = 1 and n > 1"))).first()[0])


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller id."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a > b").distinct())
