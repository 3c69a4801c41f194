"""Near copies of documents, found by order-preserving MinHash."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from furlong.llm.corpus import corpus_table
from furlong.llm.linking import shared_values, similar_groups
from furlong.llm.staging import stage
from furlong.llm.texts import hash_words, mix, shingle_hashes, slices, split_words

#: Alignment similarity of near copies.
SIMILAR = 0.8
#: Words in a shingle. Few long runs survive scattered changes in a short text,
#: so texts of up to ``SHORT`` words have shingles of two, counting their ends.
SHINGLE, SHORT_SHINGLE, SHORT = 3, 2, 50
#: Sketches of a text, and the shingles that each keeps in text order. Texts at
#: 0.8 with changes at random places share a sketch in 98 of 100 cases, at 0.85
#: in 999 of 1,000.
SKETCHES, KEPT = 32, 2
#: Shingles of a text that are expected to come into question for a sketch.
LOWEST = 32


def _occurrence(*keys: np.ndarray) -> np.ndarray:
    """How often the keys of each place stood together before, as a value and its text."""
    order = np.lexsort(keys)
    new = np.r_[True, np.any([np.diff(k[order]) != 0 for k in keys], axis=0)]
    count = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    out = np.empty(len(order), np.int64)
    out[order] = count
    return out


def order_sketches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of each text, over the whole of it, and the rows they belong to.

    Each takes the ``KEPT`` smallest hashes of shingles labelled with their
    occurrence and hashes those shingles in text order, so texts agree where
    they share both words and order. Lengths of near copies differ by a fifth at
    most; texts near ``SHORT`` have sketches of both kinds, so that each pair
    has one kind in common. Texts without words have none.
    """
    rows, codes, words = split_words(texts)
    rows, hashes = rows.astype(np.int64), hash_words(words)
    size = np.bincount(rows, minlength=len(texts))[rows]
    long, short = size > SHORT * SIMILAR, size <= SHORT
    found = [_sketches(*shingle_hashes(codes[long], hashes, rows[long], SHINGLE), 0)]
    # An end mark before and after each short text.
    ends = np.unique(rows[short])
    at = np.r_[ends, rows[short], ends]
    order = np.argsort(at, kind="stable")
    marked = np.r_[np.full(len(ends), len(hashes)), codes[short], np.full(len(ends), len(hashes))][order]
    found.append(_sketches(*shingle_hashes(marked, np.r_[hashes, 0], at[order], SHORT_SHINGLE), SKETCHES))
    return tuple(np.concatenate(x) for x in zip(*found))


def _sketches(shingles: np.ndarray, rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``SKETCHES`` hashes for each row that has shingles, and their rows."""
    if not len(rows):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    labelled = mix(shingles + mix(_occurrence(shingles, rows), 1))
    starts = np.flatnonzero(np.diff(rows, prepend=-1) > 0)
    size = np.diff(np.r_[starts, len(rows)])
    text = np.repeat(np.arange(len(starts)), size)
    # Larger hashes are not among the smallest of their text.
    limit = np.where(size > LOWEST, 2.0**64 * LOWEST / np.maximum(size, LOWEST + 1), 2.0**63).astype(np.uint64)
    limit = np.where(size > LOWEST, limit, np.uint64(2**64 - 1))[text]
    factors = mix(np.arange(SKETCHES), seed + 2) | np.uint64(1)
    values = np.r_[shingles, np.uint64(0)]
    out = np.zeros((len(starts), SKETCHES), np.int64)
    for sketch, factor in enumerate(factors):
        hashes = labelled * factor
        low = np.flatnonzero(hashes <= limit)
        low = low[np.lexsort((hashes[low], text[low]))]
        first = np.searchsorted(text[low], np.arange(len(starts) + 1))
        places = first[:-1, None] + np.arange(KEPT)
        places = np.where(places < first[1:, None], np.r_[low, np.zeros(KEPT, np.int64)][places], len(rows))
        total = np.full(len(starts), seed + sketch, np.uint64)
        for value in values[np.sort(places, axis=1)].T:
            total = mix(total * np.uint64(31) + value)
        out[:, sketch] = total.view(np.int64)
    return out.ravel(), np.repeat(rows[starts], SKETCHES)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=2 << 20):
        sketches, rows = order_sketches(part.column("text"))
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(part.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sketches[order]))
        yield pa.record_batch([part.column("id"), part.column("copy"), lists], ["id", "copy", "sketches"])


def _numbered(*texts: str) -> list[np.ndarray]:
    """Words of some texts as numbers, the same for equal words."""
    codes: dict[str, int] = {}
    return [np.array([codes.setdefault(w, len(codes)) for w in t.lower().split()], np.int64) for t in texts]


def alignment_similarity(first: str, second: str, least: float = SIMILAR) -> float:
    """One minus the word edit distance over the longer length, by banded
    alignment. Pairs that stay under ``least`` give 0.
    """
    x, y = _numbered(first, second)
    longest = max(len(x), len(y))
    most = int((1 - least) * longest + 1e-9)
    distance = _distance(x, y, most)
    return 1 - distance / max(1, longest) if distance <= most else 0.0


def _distance(x: np.ndarray, y: np.ndarray, most: int) -> int:
    """Word edit distance up to ``most``; the band widens until it holds the
    best alignment. Larger distances give a number over ``most``."""
    if abs(len(x) - len(y)) > most:
        return most + 1
    shorter = min(len(x), len(y))
    differs = np.flatnonzero(x[:shorter] != y[:shorter])
    x, y = (t[differs[0] if len(differs) else shorter:] for t in (x, y))
    shorter = min(len(x), len(y))
    differs = np.flatnonzero(x[len(x) - shorter:][::-1] != y[len(y) - shorter:][::-1])
    cut = differs[0] if len(differs) else shorter
    x, y = x[:len(x) - cut], y[:len(y) - cut]
    band = max(32, abs(len(x) - len(y)))
    while True:
        band = min(band, most)
        distance = _banded_distance(x, y, band)
        if distance <= band or band == most:
            return distance
        band *= 4


def _banded_distance(x: np.ndarray, y: np.ndarray, band: int) -> int:
    """Edit distance over alignments that stray at most ``band`` words.

    A column of the alignment keeps the cells of the band as bits of two
    numbers: where a cell is one more, and where one less, than the cell above.
    So a whole column takes a few operations, and memory grows with the band
    only. Distances over ``band`` are lower bounds.
    """
    x, y = sorted((x.tolist(), y.tolist()), key=len, reverse=True)
    distance = len(x) - len(y)
    last, every, end = 1 << 2 * band, (2 << 2 * band) - 1, 1 << band + distance
    more, less = every ^ ((2 << band) - 1), 0
    # Rows of each word in the band, as they stood at the column given first.
    rows: dict[int, tuple[int, int]] = {}
    for column in range(1 - band, len(y) + 1):
        if column + band <= len(x):
            word = x[column + band - 1]
            then, held = rows.get(word, (column, 0))
            rows[word] = column, held >> column - then | last
        if column < 1:
            continue
        then, held = rows.get(y[column - 1], (column, 0))
        same = held >> column - then
        more, less = more >> 1 | last, less >> 1
        free = ((same & more) + more ^ more | same | less) & every  # as cheap as the cell before both words
        right = (less | every ^ (free | more)) << 1 & every | 1
        more, less = (free & more) << 1 & every | every ^ (free | right), free & right
        if not free & end:
            distance += 1
            if distance > band:
                break
    return distance


def are_near_copies(first: str, second: str) -> bool:
    """Whether the alignment similarity is at least ``SIMILAR``."""
    x, y = _numbered(first, second)
    words = max(x.max(initial=-1), y.max(initial=-1)) + 1
    longest = max(len(x), len(y))
    # An alignment matches no more words than the texts share in any order.
    shared = np.minimum(*(np.bincount(t, minlength=words) for t in (x, y))).sum()
    return longest - shared <= (1 - SIMILAR) * longest + 1e-9 and _align(x, y)


def _align(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether at most a fifth of the longer text's words differ.

    Most near copies already show it word by word from both ends, with one gap
    between; only the others need the best alignment."""
    x, y = sorted((x, y), key=len)
    gap, most = len(y) - len(x), int((1 - SIMILAR) * len(y) + 1e-9)
    if gap > most:
        return False
    from_start, from_end = x != y[:len(x)], x != y[gap:]
    changed = np.r_[0, np.cumsum(from_start)] + from_end.sum() - np.r_[0, np.cumsum(from_end)]
    return bool(changed.min() + gap <= most) or _distance(x, y, most) <= most


@F.arrow_udf(DoubleType())
def aligned(first: pa.Array, second: pa.Array) -> pa.Array:
    """1 for near copies and 0 for other pairs."""
    return pa.array([float(are_near_copies(a, b)) for a, b in zip(first.to_pylist(), second.to_pylist())], pa.float64())


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near copies that join the groups of two blocks.

    Only texts that share enough words in any order are aligned, only in the
    first bucket that they share, and only while their groups are not joined yet."""
    for batch in batches:
        for row in range(batch.num_rows):
            left, right = (batch.column(side)[row].values for side in ("left", "right"))
            ids, groups = (left.field(k).to_pylist() + right.field(k).to_pylist() for k in ("id", "of"))
            buckets = pa.concat_arrays([left.field("buckets"), right.field("buckets")])
            owner, word, known = split_words(pa.concat_arrays([left.field("text"), right.field("text")]))
            owner, word = owner.astype(np.int64), word.astype(np.int64)
            size = np.bincount(owner, minlength=len(ids))
            ends = np.r_[0, np.cumsum(size)]
            shared, _ = shared_values(word + len(known) * _occurrence(owner * len(known) + word), owner, len(ids), len(left))
            longest = np.maximum(size[:len(left), None], size[len(left):])
            places = cache(lambda item, buckets=buckets: frozenset(buckets[item].as_py()))
            bucket = batch.column("bucket")[row].as_py()
            parent = {g: g for g in groups}

            def root(group: int) -> int:
                while parent[group] != group:
                    parent[group] = group = parent[parent[group]]
                return group

            found = []
            for a, b in np.argwhere(longest - shared <= (1 - SIMILAR) * longest + 1e-3).tolist():
                b += len(left)
                x, y = root(groups[a]), root(groups[b])
                if x != y and min(places(a) & places(b)) == bucket \
                        and _align(*(word[ends[k]:ends[k + 1]] for k in (a, b))):
                    parent[x] = y
                    found.append((ids[a], ids[b]))
            yield pa.record_batch([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Group of every document: ``doc_id`` and ``group_id``, the smallest id
    among the documents it can be reached from over near copies.

    Two documents are near copies if they can be aligned with at most a fifth of
    the longer one's words changed. Exact copies join without comparison. Null,
    empty and blank texts resemble nothing and form groups of their own, as do
    rows that repeat an id, which come back once. Rows without an id are left out.
    """
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = rows.select("id", F.md5("text").alias("copy"), "text").mapInArrow(
        _sketch_batches, "id long, copy string, sketches array<long>")
    blank = F.size("sketches") == 0
    first = F.when(blank, F.col("id").cast("string")).otherwise(F.col("copy"))
    known, _ = stage(sketched.withColumn("copy", first).withColumn("blank", blank), "sketches")
    copies = known.groupBy("copy").agg(F.min("id").alias("rep"))
    members = (known.where("not blank").groupBy("copy").agg(
        F.min("id").alias("id"), F.min_by("sketches", "id").alias("sketches"))
        .select("id", F.explode("sketches").alias("bucket")))
    groups = similar_groups(members, rows, aligned, SIMILAR, _block_links)
    return (known.join(copies, "copy").select(F.col("id").alias("doc_id"), "rep").distinct()
            .join(groups, F.col("rep") == groups.id, "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "rep")).alias("group_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their group; all columns stay."""
    first = near_copy_groups(docs).where("doc_id = group_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy group of every document: ``doc_id``, ``group_id``, ``kept``."""
    return near_copy_groups(corpus_table(spark, base_dir, "documents")) \
        .withColumn("kept", F.col("doc_id") == F.col("group_id"))
