"""Lines that repeat across documents, exactly or nearly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from furlong.llm.corpus import corpus_table
from furlong.llm.linking import shared_values, similar_groups
from furlong.llm.staging import stage
from furlong.llm.texts import mix, slices

#: Characters in a shingle, and the Jaccard similarity of near-equal lines.
SHINGLE, SIMILAR = 8, 0.8
#: Shorter lines are left alone: they repeat by chance.
SHORTEST = 20
#: Bands of a signature and values in each: lines at 0.8 share one in 998 of
#: 1,000 cases.
BANDS, VALUES = 12, 4


def character_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` characters, with their lines. Lines
    have at least that many characters."""
    texts = lines.to_pylist()
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    units = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    total = np.zeros(max(0, len(units) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(0x100000001B3) + units[k:len(total) + k]
    owner = np.repeat(np.arange(len(texts)), size)
    whole = owner[:len(total)] == owner[SHINGLE - 1:]
    return mix(total[whole]), owner[:len(total)][whole]


def band_keys(lines: pa.Array) -> np.ndarray:
    """``BANDS`` bucket keys of each line, from one pass over its shingles.

    Shingles are dealt over the places of the signature by their hashes, and
    each place keeps its smallest. Places left empty borrow from others, in an
    order that is the same for all lines.
    """
    places = BANDS * VALUES
    hashes, owner = character_shingles(lines)
    place = (hashes % np.uint64(places)).astype(np.int64)
    slot = owner * places + place
    order = np.sort((slot.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    slot = (order >> np.uint64(40)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1) > 0)
    signature = np.zeros(len(lines) * places, np.uint64)
    filled = np.zeros(len(lines) * places, bool)
    signature[slot[first]] = order[first] & np.uint64((1 << 40) - 1)
    filled[slot[first]] = True
    signature, filled = signature.reshape(-1, places), filled.reshape(-1, places)
    line, empty = np.nonzero(~filled)
    attempt = 0
    while len(line):
        lender = (mix(empty, attempt) % np.uint64(places)).astype(np.int64)
        found = filled[line, lender]
        signature[line[found], empty[found]] = signature[line[found], lender[found]]
        line, empty, attempt = line[~found], empty[~found], attempt + 1
    keys = np.zeros((len(lines), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(VALUES):
        keys = mix(keys.ravel() * np.uint64(31) + signature[:, k::VALUES].ravel()).reshape(-1, BANDS)
    return keys.view(np.int64)


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=2 << 20):
        keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(part.column("text")).ravel()), BANDS)
        yield pa.record_batch([part.column("id"), keys.cast(pa.list_(pa.int64()))], ["id", "buckets"])


@F.arrow_udf(DoubleType())
def shingle_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of the character shingles of line pairs."""
    def shingles(text: str) -> set[str]:
        return {text[i:i + SHINGLE] for i in range(len(text) - SHINGLE + 1)}

    out, before, x = [], None, set()
    for a, b in zip(first.to_pylist(), second.to_pylist()):
        if a != before:  # pairs come sorted by their first line
            before, x = a, shingles(a)
        y = shingles(b)
        both = len(x & y)
        out.append(both / (len(x) + len(y) - both))
    return pa.array(out, pa.float64())


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar lines of two blocks: for each line of the first, one of each
    group in the second."""
    for batch in batches:
        for row in range(batch.num_rows):
            left, right = (batch.column(side)[row].values for side in ("left", "right"))
            lines = pa.concat_arrays([left.field("text"), right.field("text")])
            shared, size = shared_values(*character_shingles(lines), len(lines), len(left))
            alike = shared >= SIMILAR * (size[:len(left), None] + size[len(left):] - shared) - 1e-6
            groups = [side.field("of").to_numpy() for side in (left, right)]
            a, b = np.nonzero(alike & (groups[0][:, None] != groups[1]))
            _, first = np.unique(np.stack([a, groups[1][b]]), axis=1, return_index=True)
            yield pa.record_batch([left.field("id").take(pa.array(a[first])),
                                   right.field("id").take(pa.array(b[first]))], ["a", "b"])


def _lines(docs: DataFrame) -> DataFrame:
    """Lines long enough to count: ``doc_id``, ``line`` (from 0), ``id``, ``text``."""
    return (docs.where("doc_id is not null")
            .select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "text"))
            .withColumn("text", F.trim("text")).where(F.length("text") >= SHORTEST)
            .select("doc_id", "line", F.xxhash64("text").alias("id"), "text"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove so that one of each group of near-equal lines stays.

    Returns ``doc_id``, ``line`` (its number from 0), ``first_doc`` and
    ``first_line``, the line that stays: the first of the group by document and
    number. Lines are alike if the Jaccard similarity of their character
    shingles is at least 0.8; groups join over such links. Blanks around a line
    do not count. Lines under 20 characters are never removed. Null and empty
    texts have no lines; rows without an id are left out.
    """
    lines = _lines(docs)
    places, _ = stage(lines.drop("text"), "lines")
    members = (lines.select("id", "text").mapInArrow(_key_batches, "id long, buckets array<long>")
               .groupBy("id").agg(F.first("buckets").alias("buckets"))
               .select("id", F.explode("buckets").alias("bucket")))
    groups = similar_groups(members, lines.select("id", "text"),
                            shingle_similarity, SIMILAR, _block_links)
    firsts = places.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    grouped = firsts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("all")) \
        .where("all > 1")
    repeated = grouped.join(kept, "component").select("id", "kept")
    return (places.join(repeated, "id").where("struct(doc_id, line) != kept")
            .select("doc_id", "line", F.col("kept.doc_id").alias("first_doc"),
                    F.col("kept.line").alias("first_line")).distinct())


def _without(text: Column, gone: Column) -> Column:
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(gone, i)), "\n")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without repeated lines; all columns stay.

    Documents of which nothing but blanks is left go. Where ``n_chars`` exists,
    it follows the text. Documents without repeated lines are unchanged.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    rows = docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == gone.doc_id, "left")
    cut = rows.select("doc", "lines", F.when(F.col("lines").isNull(), F.col("doc.text"))
                      .otherwise(_without(F.col("doc.text"), F.col("lines"))).alias("cut")) \
        .where(r"lines is null or cut rlike '\\S'")
    size = F.when(F.col("lines").isNull(), F.col("doc")["n_chars"]).otherwise(F.length("cut")) \
        if "n_chars" in docs.columns else None
    columns = {"text": F.col("cut"), "n_chars": size}
    return cut.select(*((columns[c] if c in columns else F.col("doc")[c]).alias(c) for c in docs.columns))


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines of every document that has some: ``doc_id``,
    ``removed`` (their numbers from 0) and ``first_docs`` (where each stays)."""
    gone = repeated_lines(corpus_table(spark, base_dir, "documents"))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line", "first_doc"))).alias("r")) \
        .select("doc_id", F.col("r.line").alias("removed"), F.col("r.first_doc").alias("first_docs"))
