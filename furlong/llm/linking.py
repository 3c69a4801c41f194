"""Groups of similar items from shared buckets, without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.llm.components import connected_components
from furlong.llm.staging import stage

#: Items compared at a time where a bucket holds several groups, and the
#: characters that their texts may have together.
BLOCK, BLOCK_CHARS = 512, 4 << 20


def similar_groups(members: DataFrame, texts: DataFrame, similarity: Callable[[Column, Column], Column],
                   least: float, links: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Connected groups of items whose texts are at least ``least`` similar.

    ``members`` has ``bucket`` and ``id``, a row for each bucket of an item;
    ``texts`` has ``id`` and ``text``, and may repeat rows. Returns ``id,
    component`` for the items in groups of two or more, the component being the
    smallest id.

    Each bucket has a leader, chosen by a hash so that a large group has many of
    them. First each item is compared with the leaders of two of its buckets, then
    with those of its other buckets that are still in another group. That joins
    nearly all groups in a few comparisons for each item. Then items that
    still stand apart within a bucket are compared with its other groups, block
    by block, so no link between two groups is lost and pairs inside a group are
    never formed. Only texts of items that share a bucket are moved, once.

    ``links`` makes those last comparisons. It gets rows of a ``bucket`` and two
    of its blocks, ``left`` and ``right`` (arrays of ``id``, ``of``: the group so
    far, ``text`` and ``buckets``: all places where the item is compared), and
    returns pairs ``a, b`` that join any two groups which a link joins.
    """
    # Ids in an order that differs by bucket, and back again. Rows meet once, as they are many.
    mask, bucket = F.xxhash64("bucket"), Window.partitionBy("bucket")
    shared, _ = stage(members.withColumns({"a": F.min(F.col("id").bitwiseXOR(mask)).over(bucket), "n": F.count("*").over(bucket)})
                      .where("n > 1").select("bucket", F.col("a").bitwiseXOR(mask).alias("a"), F.col("id").alias("b")), "buckets")
    # A leader is a member of its bucket, so ``b`` names every item.
    texts, _ = stage(texts.join(shared.select(F.col("b").alias("id")).distinct(), "id", "left_semi")
                     .dropDuplicates(["id"]), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs whose texts are similar."""
        with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        return stage(with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                     .where(similarity(F.col("text_a"), F.col("text_b")) >= least).select("a", "b"), "links")[0]

    def placed(groups: DataFrame) -> DataFrame:
        """``shared`` with the groups of the item, ``of``, and of its leader, ``home``."""
        return (shared.join(groups.select(F.col("id").alias("b"), F.col("component").alias("of")), "b", "left")
                .join(groups.select(F.col("id").alias("a"), F.col("component").alias("home")), "a", "left")
                .select("bucket", "a", "b", F.coalesce("of", "b").alias("of"), F.coalesce("home", "a").alias("home")))

    def joined(groups: DataFrame, more: DataFrame) -> DataFrame:
        """Groups after further links."""
        if more.isEmpty():
            return groups
        return stage(connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)),
                     "groups")[0]

    # Members of a large group share most of their buckets, so two leaders join nearly all of them.
    ends = shared.groupBy("b").agg(F.array(F.min_by("a", "bucket"), F.max_by("a", "bucket")).alias("ends"))
    first = _different(ends.select(F.explode("ends").alias("a"), "b"))
    groups, _ = stage(connected_components(linked(first)), "groups")
    groups = joined(groups, linked(_different(placed(groups).where("of != home")).join(first, ["a", "b"], "left_anti")))
    # The leader was compared with all others already, or is in their group.
    others = placed(groups).where("a != b").select("bucket", F.col("b").alias("id"), "of", (F.col("of") != F.col("home")).alias("apart"))
    mixed = others.groupBy("bucket").agg(F.min("of").alias("x"), F.max("of").alias("y")).where("x != y")
    others, _ = stage(others.join(mixed.select("bucket"), "bucket"), "others")
    return joined(groups, linked(_different(_block_pairs(others, texts).mapInArrow(links, "a long, b long"))))


def _different(pairs: DataFrame) -> DataFrame:
    """Each pair ``a, b`` of two items once, the smaller id first."""
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _block_pairs(others: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of blocks to compare: ``bucket``, ``left`` and ``right``.

    Items of a bucket are dealt by hash into blocks, so that no task holds a whole
    bucket: first those that stand apart, then its main group. Blocks of the
    former meet each other once, and each block of the latter."""
    items = others.groupBy("id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets")).join(texts, "id")
    rows = others.join(items, "id")

    def blocks(of: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(of) / BLOCK, F.sum(F.when(of, F.length("text"))) / BLOCK_CHARS))

    many = rows.groupBy("bucket").agg(blocks(F.col("apart")).alias("lefts"),
                                      F.coalesce(blocks(~F.col("apart")), F.lit(0)).alias("rest")).where("lefts > 0")
    many, _ = stage(many, "blocks")
    place = F.expr("if(apart, pmod(xxhash64(id, bucket), lefts), lefts + pmod(xxhash64(id, bucket), rest))")
    packed, _ = stage(rows.join(many, "bucket").groupBy("bucket", place.alias("block"))
                      .agg(F.collect_list(F.struct("id", "of", "text", "buckets")).alias("items")), "blocks")
    return (many.select("bucket", F.expr("lefts + rest - 1").alias("last"),
                        F.explode(F.expr("sequence(0, lefts - 1)")).alias("first"))
            .select("bucket", "first", F.explode(F.expr("sequence(first, last)")).alias("second"))
            .join(packed.select("bucket", F.col("block").alias("first"), F.col("items").alias("left")), ["bucket", "first"])
            .join(packed.select("bucket", F.col("block").alias("second"), F.col("items").alias("right")), ["bucket", "second"])
            .select("bucket", "left", "right"))


def shared_values(values: np.ndarray, owner: np.ndarray, items: int, split: int,
                  width: int = 1 << 13) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct values that each of the first ``split`` items shares
    with each of the rest, and each item's own number."""
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    new = np.r_[True, (np.diff(values) != 0) | (np.diff(owner) != 0)]
    values, owner = values[new], owner[new]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    count = np.diff(np.r_[starts, len(values)])
    both = (owner[starts] < split) & (owner[starts + count - 1] >= split)
    column = np.repeat(np.where(both, np.cumsum(both) - 1, -1), count)
    used = column >= 0
    column, item = column[used], owner[used]
    shared = np.zeros((split, items - split), np.float32)
    columns = int(both.sum())
    width = min(width, columns)
    for start in range(0, columns, max(width, 1)):  # bounds the memory for very long texts
        part = slice(*np.searchsorted(column, (start, start + width)))
        held = np.zeros((items, width), np.float32)
        held[item[part], column[part] - start] = 1
        shared += held[:split] @ held[split:].T
    return shared, np.bincount(owner, minlength=items)
