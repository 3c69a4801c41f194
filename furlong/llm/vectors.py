"""Near-equal embeddings, found by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.components import connected_components
from furlong.llm.corpus import corpus_table
from furlong.llm.linking import shared_values
from furlong.llm.staging import stage

#: Cosine similarity of linked vectors.
SIMILAR = 0.95
#: Share of the links to find in a large loose group, where each split parts
#: some of them, and the share that one tree keeps: at no split, and from one
#: level to the next. Deeper forests have more trees for it.
FOUND, KEPT, KEPT_BY_LEVEL = 0.99, 0.42, 0.9
#: Vectors in a leaf, on average, and vectors compared at a time.
LEAF, BLOCK = 256, 1024
#: Vectors this near to a split, in standard deviations of their projections,
#: go to both sides.
SPILL = 0.1
#: Vectors that splits are placed by, and the levels that have a split of their
#: own in every node; below them all nodes of a level split at one place.
SAMPLE, OWN_LEVELS = 20_000, 10


class Forest(NamedTuple):
    directions: np.ndarray  # trees x levels x dimensions, random
    splits: list            # for each tree and level, one place for each node
    margins: np.ndarray     # trees x levels


def tree_count(levels: int) -> int:
    """Trees that together keep ``FOUND`` of the links."""
    return int(np.ceil(np.log(1 - FOUND) / np.log(1 - KEPT * KEPT_BY_LEVEL ** levels))) + 1


def plant_forest(sample: np.ndarray, levels: int, seed: int = 5) -> Forest:
    """Split a sample again and again at the median of random projections."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((tree_count(levels), levels, sample.shape[1]))
    places = np.einsum("tld,nd->tln", directions, sample)
    splits = []
    for tree in places:
        node, cuts = np.zeros(len(sample), np.int64), []
        for level, place in enumerate(tree):
            cut = np.full(1 << min(level, OWN_LEVELS), np.median(place))
            if level < OWN_LEVELS:
                for k in np.unique(node):
                    cut[k] = np.median(place[node == k])
                node = node * 2 + (place > cut[node])
            cuts.append(cut)
        splits.append(cuts)
    return Forest(directions, splits, SPILL * places.std(axis=2))


def leaves(vectors: np.ndarray, forest: Forest, tree: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of each vector in one tree: vector rows and leaf numbers."""
    row, leaf = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level, cuts in enumerate(forest.splits[tree]):
        node = leaf >> max(0, level - OWN_LEVELS)
        past = (vectors @ forest.directions[tree, level])[row] - cuts[node]
        both = np.abs(past) <= forest.margins[tree, level]
        row = np.r_[row, row[both]]
        leaf = np.r_[leaf * 2 + (past > 0), leaf[both] * 2 + (past[both] <= 0)]
    return row, leaf


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can have a direction: some values, all finite, not all 0."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("embedding is not null").where(finite) \
        .where(F.exists("embedding", lambda x: x != 0))


def _unit(rows: pd.Series) -> np.ndarray:
    return _scaled(np.array(rows.tolist(), float))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    out = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row for each
    vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is its own). Vectors that are null, empty, zero or hold a null or
    non-finite value link with nothing, nor do vectors of different lengths.
    Rows that repeat an id and vector count once; rows without an id are left out.

    Equal vectors are counted once and compared as one. Candidates share a leaf
    in one tree of a forest that grows with the table, and every pair within a leaf is compared in double
    precision, block by block, so no task holds more than two blocks. Trees are
    planted on at most 20,000 vectors; all vectors are sorted into them.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding")
    classes = _usable(rows).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("n"))
    classes, _ = stage(classes.withColumn("size", F.size("embedding")), "vectors")
    links, edges = [], []
    for size, count in classes.groupBy("size").count().orderBy("size").collect():
        compared = _compared(classes.where(F.col("size") == size), count)
        links.append(compared.select("id", "links"))
        edges.append(compared.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    result = rows.select("vec_id").distinct()
    if not links:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                             F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counted, joined = (reduce(DataFrame.union, parts) for parts in (links, edges))
    groups = connected_components(joined).withColumnRenamed("id", "of")
    by_class = (classes.join(counted.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                .join(groups, F.col("id") == F.col("of"), "left")
                .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    found = _usable(rows).distinct().join(by_class, "embedding").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (result.join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _lowest(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in a list of links, and the smallest id that each can reach."""
    ids, at = np.unique(np.r_[x, y], return_inverse=True)
    a, b = at[:len(x)], at[len(x):]
    lowest, before = np.arange(len(ids)), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        lowest = lowest[lowest]
    return ids, ids[lowest]


def _compared(classes: DataFrame, count: int) -> DataFrame:
    """Compare different vectors of one length, leaf by leaf.

    Returns ``id``, ``links`` (linked rows found in one leaf) and ``lowest``
    (the smallest id reachable there); an id comes once for each leaf."""
    spark = classes.sparkSession
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toPandas()
    levels = max(0, int(np.ceil(np.log2(count / LEAF))))
    forest = spark.sparkContext.broadcast(plant_forest(_unit(sample["embedding"]), levels))
    trees = tree_count(levels)

    def sort_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _unit(batch["embedding"])
            found = [leaves(units, forest.value, tree) for tree in range(trees)]
            homes = [[] for _ in range(len(batch))]
            for tree, (row, leaf) in enumerate(found):
                for r, x in zip(row.tolist(), leaf.tolist()):
                    homes[r].append(x * trees + tree)
            yield pd.DataFrame({"id": batch["id"], "n": batch["n"], "embedding": batch["embedding"],
                                "leaves": [sorted(h) for h in homes]})

    sorted_in, _ = stage(classes.select("id", "n", "embedding").mapInPandas(
        sort_in, "id long, n long, embedding array<float>, leaves array<long>"), "leaves")
    blocks = sorted_in.select(F.explode("leaves").alias("leaf")).groupBy("leaf") \
        .agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = sorted_in.select("*", F.explode("leaves").alias("leaf")).join(blocks, "leaf") \
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # A block meets itself and every other block of its leaf once.
    paired = members.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")) \
        .select("id", "n", "embedding", "leaves", "leaf", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        leaf, low, high = (k.as_py() for k in key)
        ids, n, block = (rows[c].to_numpy() for c in ("id", "n", "block"))
        units = _scaled(rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float))
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        x, y = np.nonzero(units[first] @ units[second].T >= SIMILAR)
        x, y = first[x], second[y]
        keep = ids[x] < ids[y] if low == high else ids[x] != ids[y]
        x, y = x[keep], y[keep]
        if len(x):
            # Pairs that share several leaves count in the smallest of them only.
            (left, i), (right, j) = (np.unique(side, return_inverse=True) for side in (x, y))
            homes = rows["leaves"].combine_chunks().take(pa.array(np.r_[left, right]))
            owner, home = pc.list_parent_indices(homes).to_numpy(), homes.flatten().to_numpy()
            so_far = home <= leaf
            shared, _ = shared_values(home[so_far], owner[so_far], len(homes), len(left), 1 << 10)
            here = shared[i, j] == 1
            x, y = x[here], y[here]
        found, lowest = _lowest(ids[x], ids[y])
        links = np.bincount(np.searchsorted(found, ids[x]), n[y], len(found)) \
            + np.bincount(np.searchsorted(found, ids[y]), n[x], len(found))
        return pa.table({"id": found, "links": links.astype(np.int64), "lowest": lowest})

    return stage(paired.groupBy("leaf", "low", "high").applyInArrow(
        compare, "id long, links long, lowest long"), "links")[0]


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-copy groups of all stored embeddings."""
    return similar_vectors(corpus_table(spark, base_dir, "embeddings"))
