"""Phrases of two to five words that stand together more often than chance explains.

The corpus becomes a weighted de Bruijn graph. Nodes are word sequences and
each place in the text adds to one edge only: the longest sequence, of five
words at most, that starts there. An edge is shorter where its piece of text
ends, or where every longer sequence is too rare to matter. The count of a
shorter phrase is the flow through its node: the edges that start with it,
among them those that end right after it. Only these sums are shuffled.

Two passes keep the graph small. The first counts all sequences in a table of
hashed cells of fixed size; a sequence whose cell stays below ``least`` is
itself rarer, so no phrase is lost. The second adds up the edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table
from furlong.llm.staging import stage
from furlong.llm.texts import mix, slices

LONGEST = 5
CHUNK_BYTES = 8 << 20
#: Cells per byte of text, and the powers of two between which a table has its cells.
CELLS_PER_BYTE, CELL_BITS = 1 / 48, (16, 24)
#: Runs of cells that are added up apart.
SHARES = 32
SALTS = 64
EDGE, EDGE_TYPES = ["lang", "phrase", "places"], [pa.string(), pa.string(), pa.int64()]
#: Edges that a task gathers before it adds them up.
WAITING = 1 << 20

#: What a byte is: 0 part of a word, 1 between words, 2 between pieces.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """The words of a batch of texts, as codes of ``vocabulary``.

    ``row`` names the text of each word and ``left`` how many words its piece
    has from there on, the word included."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        kinds = KINDS[data]
        inside = kinds == 0
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        starts = np.flatnonzero(inside & (first[:-1] | ~np.r_[False, inside[:-1]]))
        ends = np.flatnonzero(inside & (first[1:] | ~np.r_[inside[1:], False])) + 1
        self.row = np.searchsorted(offsets, starts, "right") - 1
        pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts] + self.row
        last = np.flatnonzero(np.diff(pieces, append=-1))
        self.left = np.repeat(last, np.diff(last, prepend=-1)) + 1 - np.arange(len(starts))
        spelled = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.r_[0, np.cumsum(ends - starts)].astype(np.int64)), pa.py_buffer(LOWER[data[inside]])])
        coded = spelled.dictionary_encode()
        self.codes, self.vocabulary = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)


def _hashes(values: np.ndarray, seed: int) -> np.ndarray:
    return mix(pd.util.hash_array(values, categorize=False), seed) if len(values) else np.empty(0, np.uint64)


def _cells(words: Words, langs: np.ndarray, bits: int):
    """Yields, for 1 to 5 words, the places where so many fit and their cells.

    Send a mask to go on with those places only."""
    hashes = _hashes(words.vocabulary, 1)
    at = np.arange(len(words.codes))
    total = langs[words.row]
    for k in range(LONGEST):
        fits = words.left[at] > k
        at, total = at[fits], total[fits]
        total = mix(total + hashes[words.codes[at + k]])
        keep = yield at, (total >> np.uint64(64 - bits)).astype(np.int64)
        if keep is not None:
            at, total = at[keep], total[keep]


def _frequent_cells(texts: DataFrame, least: int, bits: int) -> list[np.ndarray]:
    """For each length, a bit for every cell whose sequences make up ``least`` places or more."""
    cells = 1 << bits

    def count(batches):
        tables = np.zeros((LONGEST, cells), np.uint8 if least < 128 else np.uint32)
        for batch in slices(batches, limit=CHUNK_BYTES):
            langs = _hashes(batch.column("lang").to_numpy(zero_copy_only=False), 2)
            for table, (_, cell) in zip(tables, _cells(Words(batch.column("text")), langs, bits)):
                found, times = np.unique(cell, return_counts=True)
                table[found] = np.minimum(least, table[found] + np.minimum(times, least))
        for k, table in enumerate(tables):
            for share, part in enumerate(np.split(table, SHARES)):
                if part.any():
                    yield pa.RecordBatch.from_pydict({
                        "share": pa.array([k * SHARES + share], pa.int32()),
                        "counts": pa.array([zstandard.compress(part.astype(np.uint32 if least > 255 else np.uint8).tobytes(), 1)])})

    def add(batches):
        share = total = None
        done = lambda: pa.RecordBatch.from_pydict({
            "share": pa.array([share], pa.int32()), "counts": pa.array([np.packbits(total >= least).tobytes()])})
        for batch in batches:
            for at, counts in zip(batch.column("share").to_pylist(), batch.column("counts")):
                part = np.frombuffer(zstandard.decompress(counts.as_py()), np.uint32 if least > 255 else np.uint8)
                if at != share:
                    if share is not None:
                        yield done()
                    share, total = at, np.zeros(len(part), np.uint32)
                total = np.minimum(total + part, least)
        if share is not None:
            yield done()

    schema = "share int, counts binary"
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (texts.mapInArrow(count, schema).repartitionById(min(parts, SHARES * LONGEST), F.col("share"))
             .sortWithinPartitions("share").mapInArrow(add, schema).toArrow())
    shares = {i: np.frombuffer(b, np.uint8) for i, b in zip(*(found.column(c).to_pylist() for c in ("share", "counts")))}
    none = np.zeros(cells // SHARES // 8, np.uint8)
    return [np.concatenate([shares.get(k * SHARES + s, none) for s in range(SHARES)]) for k in range(LONGEST)]


def longest_edges(texts: DataFrame, least: int) -> DataFrame:
    """Edges of the graph of ``lang, text``: ``lang, phrase, places``, summed.

    The row with an empty phrase holds all words of a language."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(max(math.ceil(math.log2(size * CELLS_PER_BYTE + 1)), CELL_BITS[0]), CELL_BITS[1])
    frequent = spark.sparkContext.broadcast(_frequent_cells(texts, least, bits))

    def edges(batches):
        for table in _summed(found(batches)):
            yield from _by_part(table, parts)

    def found(batches):
        for batch in slices(batches, limit=CHUNK_BYTES):
            names = batch.column("lang").dictionary_encode()
            words = Words(batch.column("text"))
            lang = names.indices.to_numpy()[words.row].astype(np.int64)
            langs = names.dictionary.to_pylist()
            rows = [(langs[i], "", n) for i, n in enumerate(np.bincount(lang, minlength=len(langs)).tolist()) if n]
            walk = _cells(words, _hashes(batch.column("lang").to_numpy(zero_copy_only=False), 2), bits)
            at, node, keep = np.arange(len(lang)), lang, None
            vocabulary = [w.decode() for w in words.vocabulary]
            for k in range(LONGEST + 1):
                if k < LONGEST:
                    places, cell = walk.send(keep)
                    keep = (frequent.value[k][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                    goes_on = np.isin(at, places[keep], assume_unique=True)
                else:
                    goes_on = np.zeros(len(at), bool)
                if k:
                    # Places where no longer sequence matters end here.
                    _, first, times = np.unique(node[~goes_on], return_index=True, return_counts=True)
                    for start, n in zip(at[~goes_on][first].tolist(), times.tolist()):
                        phrase = " ".join([vocabulary[c] for c in words.codes[start:start + k]])
                        rows.append((langs[lang[start]], phrase, n))
                at = at[goes_on]
                if not len(at):
                    break
                node = np.unique(node[goes_on] << 32 | words.codes[at + k], return_inverse=True)[1]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), EDGE_TYPES)]
                yield pa.Table.from_arrays(columns, EDGE)

    return (texts.mapInArrow(edges, "part int, edges binary").repartitionById(parts, F.col("part"))
            .mapInArrow(_add_edges, "lang string, phrase string, places long")
            .groupBy("lang", "phrase").agg(F.sum("places").alias("places")))


def _total(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("places", "sum")])
    return summed.select(["lang", "phrase", "places_sum"]).rename_columns(EDGE)


def _summed(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Sums of equal edges, for about ``WAITING`` edges at a time."""
    held, size = [], 0
    for table in tables:
        held.append(table)
        size += len(table)
        if size > WAITING:
            held = [_total(held)]
            size = len(held[0])
            if size > WAITING // 2:
                yield held.pop()
                size = 0
    if held:
        yield _total(held)


def _by_part(edges: pa.Table, parts: int) -> Iterator[pa.RecordBatch]:
    """Compressed edges for each part; sorted phrases share their beginnings."""
    edges = edges.sort_by("phrase")
    part = pd.util.hash_array(edges.column("phrase").to_numpy(), categorize=False) % parts
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1)).tolist()
    edges = edges.take(pa.array(order)).combine_chunks()
    for start, end in zip(first, [*first[1:], len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, edges.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(edges.slice(start, end - start))
        yield pa.RecordBatch.from_arrays([pa.array([part[order[start]]], pa.int32()),
                                          pa.array([sink.getvalue().to_pybytes()])], ["part", "edges"])


def _add_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a part, summed as far as memory allows."""
    for table in _summed(pa.ipc.open_stream(edges.as_py()).read_all() for batch in batches for edges in batch.column("edges")):
        yield from table.combine_chunks().to_batches(1 << 16)


def _part(start: int | F.Column, size: F.Column) -> F.Column:
    return F.array_join(F.slice("words", start, size), " ")


def phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Reads ``lang`` and ``text``; other columns and repeated rows don't matter.
    Only A-Z are lower-cased. Phrases never cross ``. , ; : ! ?`` or a line
    break. A null language is ``und``; null and empty texts have no words, and
    a table without words gives no rows.

    Candidates stand in ``least`` places or more. Cut in two, a phrase scores
    ``1000 a n / (l r)``, rounded down: ``a`` its places, ``l`` and ``r`` those
    of the parts, ``n`` all words of the language. Its worst cut counts, of
    equal ones the first. A phrase that stands only inside a longer candidate
    is left out. Returns ``lang, rank, phrase, a, l, r, n, score``; equal
    scores are ranked by ``a``, then by the bytes of the phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    edges, _ = stage(longest_edges(texts, least), "phrase_edges")
    words = F.split("phrase", " ")
    # Every edge flows through the nodes of its first words.
    nodes = (edges.where("phrase != ''").select("lang", "places", words.alias("words"))
             .select("lang", "places", F.explode(F.transform(
                 F.sequence(F.lit(1), F.size("words")), lambda k: F.array_join(F.slice("words", 1, k), " "))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.sum("places").alias("a")).where(F.col("a") >= least))
    nodes, _ = stage(nodes.withColumn("size", F.size(words)), "phrase_nodes")
    candidates = nodes.where("size > 1").withColumn("words", words)
    size = F.col("size")
    # A node with one neighbour that takes all its flow is part of a longer path.
    # Within any longer phrase that stands as often, so does the one with a word more.
    paths = (candidates.where("size > 2")
             .select("lang", "a", F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase")))
    compact = candidates.join(paths.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = compact.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")) \
        .select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("first"),
                _part(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    totals = edges.where("phrase = ''").select("lang", F.col("places").alias("n"))
    known = (cuts.join(nodes.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
             .join(nodes.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
             .join(totals, "lang"))
    # Decimals hold the products exactly; the quotient is below ten times n.
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(15,0)) * cast(n as decimal(17,0)))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = (known.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("worst"))
              .select("lang", "phrase", "a", "n", "worst.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language first, so that no task sorts a whole one.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(SALTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases of the documents table, by language."""
    return phrases(corpus_table(spark, base_dir, "documents"))
