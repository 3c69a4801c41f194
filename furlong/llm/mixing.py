"""Mixing corpus sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table

#: Rates above this are drawn in several parts, whose counts add up.
PART_RATE = 8.0
#: Terms of the distribution kept for one part; the rest is below 1e-15.
TERMS = 48


def _uniform(*key: Column | str) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def _cumulative(rate: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... events at ``rate``."""
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), first, add)["sums"]


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                seed: int = 11) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights.

    ``weights`` gives the wanted share of each source; they need not add up to
    one, and sources without a weight are left out. By default a source weighs
    the square root of its size, which lifts small sources. The corpus keeps
    its expected number of rows.

    Each document is drawn a Poisson number of times, with the wanted rows per
    document of its source as mean. The number follows from the seed and
    ``doc_id`` alone, so a lost task draws it again alike; repeated rows get
    equal numbers. Returns the drawn rows in random order with ``copy``, from 1
    on, in place of any column of that name. A null source is a source of its
    own, weighted by default only. An empty table gives an empty result.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.sqrt("n"))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "source string, weight double")
        weighed = sizes.join(given, "source").where("weight > 0")
    wanted = weighed.agg(F.sum("weight").alias("all_weights")).crossJoin(
        sizes.agg(F.sum("n").alias("all_rows")))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_rows") / F.col("n")
    rates = (weighed.crossJoin(wanted)
             .select(F.col("source").alias("of"), rate.alias("rate"))
             .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_RATE)))
             .select("of", "parts", _cumulative(F.col("rate") / F.col("parts")).alias("sums")))
    keep = [c for c in docs.columns if c != "copy"]
    rows = docs.select(F.struct(*keep).alias("doc"))
    drawn = (rows.join(rates, F.col("doc.source").eqNullSafe(F.col("of")))
             .select("doc", "sums", F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"))
             .withColumn("u", _uniform(F.lit(seed), "doc.doc_id", "part"))
             .withColumn("times", F.size(F.filter("sums", lambda s: s <= F.col("u"))))
             .where("times > 0")
             .select("doc", "part", F.explode(F.sequence(F.lit(1), "times")).alias("nth")))
    order = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "part", "nth")
    return (drawn.withColumn("place", order).repartition("place").sortWithinPartitions("place")
            .select("doc.*", ((F.col("part") - 1) * (TERMS + 1) + F.col("nth")).alias("copy")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table with small sources lifted and large ones thinned."""
    return mix_sources(corpus_table(spark, base_dir, "documents"))
