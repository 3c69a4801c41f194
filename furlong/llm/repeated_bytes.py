"""Bytes that stand in an earlier document too, in a run of fifty bytes or more.

Every string of ``LENGTH`` bytes is compared with those of all other documents
by induced suffix sorting:

1. A rule that looks at the string alone picks one place in it, its anchor.
   Neighbouring strings mostly share an anchor, about one for 14 bytes. Only
   anchors whose ``GRAM`` bytes stand in several documents go on; a merge of
   sorted runs counts them.
2. An anchor's strings, joined, form one suffix tuple. Equal strings have equal
   anchors, so their tuples meet in one part, chosen by the hash of the gram.
3. There the order of the suffixes at one place gives the order one byte to the
   left: tuples go into a queue by that byte and come out sorted. Each carries
   the length of the prefix that it shares with the one before it. Fifty or more
   mean an equal string, and the lowest document of equal strings keeps it.

The queues move to disk once they exceed ``MEMORY`` bytes, and are read and
written block by block, so a part may be far larger than memory. Equal tuples
of one chunk of text travel once, however many documents repeat them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.llm.corpus import corpus_table
from furlong.llm.runs import FRAME, FRAME_TYPE, FRAMES, expand, merge_frames, pack, sorted_frames, unpack
from furlong.llm.staging import stage
from furlong.llm.texts import mix, slices

LENGTH = 50
GRAM = 24
#: Strings that may share an anchor, so places of it within them.
PLACES = LENGTH - GRAM + 1
#: Bytes of the longest suffix tuple, which has its anchor at byte PLACES - 1.
WIDTH = LENGTH + PLACES - 1
CHUNK_BYTES = 6 << 20
#: Compression of texts, which are sent twice.
PACKED = 12
#: Bits of a gram's hash. Unequal grams with one hash only cost time.
KEY_BITS = 44
#: Strings whose anchors are sought at a time, below 2 ** 20.
STEP = 1 << 16
BYTE_HASHES = mix(np.arange(256))
#: Tuples handled at a time, and bytes of a queue that stay in memory.
BLOCK, MEMORY = 1 << 17, 128 << 20

TUPLE = np.dtype([("low", "u1"), ("high", "u1"), ("doc", "i8"), ("text", "u1", WIDTH)])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with a common anchor: first string, last string, anchor, hash of its gram.

    ``offsets`` are the ends of the documents in ``data``; no string crosses them."""
    n = max(0, len(data) - LENGTH + 1)
    inside = np.zeros(n + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int32) > 0
    # Pieces that fit a processor's cache.
    found = [_anchors(data[at:at + STEP + LENGTH - 1], inside[at:at + STEP], at) for at in range(0, n, STEP)]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 4


def _anchors(data: np.ndarray, inside: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
    # Hashes of 8, then 24 bytes, from those of 1, 2 and 4.
    total, power = BYTE_HASHES[data], 0x100000001B3
    for size in (1, 2, 4):
        total = total[:-size] * np.uint64(pow(power, size, 1 << 64)) + total[size:]
    step = np.uint64(pow(power, 8, 1 << 64))
    total = mix((total[:-16] * step + total[8:-8]) * step + total[16:])
    # The lowest hash of each string wins, the first of equal ones.
    lowest = (total & np.uint64(0xFFFFFFFFFFF00000)) | np.arange(len(total), dtype=np.uint64)
    size = 1
    while size < PLACES:
        more = min(size, PLACES - size)
        lowest = np.minimum(lowest[:-more], lowest[more:])
        size += more
    at = np.where(inside, (lowest & np.uint64(0xFFFFF)).astype(np.int64), -1)
    first = np.flatnonzero(np.diff(at, prepend=-2))
    last = np.r_[first[1:], len(at)] - 1
    real = at[first] >= 0
    first, last = first[real], last[real]
    return first + offset, last + offset, at[first] + offset, (total[at[first]] >> np.uint64(64 - KEY_BITS)).astype(np.int64)


class Suffixes:
    """The suffix tuples of one part, a column for each byte of text.

    Columns beyond ``MEMORY`` bytes are files; sorting touches one byte column at a time."""

    def __init__(self, pieces: Iterator[np.ndarray], n: int):
        make = (lambda kind, *shape: np.zeros(shape, kind)) if n * TUPLE.itemsize <= MEMORY else \
            lambda kind, *shape: np.memmap(tempfile.TemporaryFile(), kind, "w+", shape=shape)
        self.text = make(np.uint8, WIDTH, n)
        self.doc, self.found = make(np.int64, n), make(np.uint32, n)
        self.low, self.high = make(np.uint8, n), make(np.uint8, n)
        at = 0
        for rows in pieces:
            part = slice(at, at + len(rows))
            self.text[:, part] = rows["text"].T
            self.doc[part], self.low[part], self.high[part] = rows["doc"], rows["low"], rows["high"]
            at += len(rows)


class Queue:
    """Tuples, each with the prefix it shares, by the byte they are pushed with; on disk beyond ``MEMORY`` bytes."""

    ITEM = np.dtype([("row", "i8"), ("shared", "u1")])

    def __init__(self):
        self.blocks: list[list] = [[] for _ in range(256)]
        self.held, self.file = 0, None

    def push(self, byte: int, rows: np.ndarray, shared: np.ndarray) -> None:
        self.held += len(rows) * self.ITEM.itemsize
        self.blocks[byte].append((rows, shared))
        if self.held > MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for blocks in self.blocks:
                for i, (rows, shared) in enumerate(blocks):
                    if isinstance(rows, np.ndarray):
                        blocks[i] = self.file.tell(), len(rows)
                        self.file.write(np.rec.fromarrays([rows, shared], self.ITEM).tobytes())
            self.held = 0

    def pop(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All tuples in order, in blocks; may be called again."""
        waiting, size = [], 0
        for rows, shared in (b for blocks in self.blocks for b in blocks):
            if not isinstance(rows, np.ndarray):
                self.file.seek(rows)
                items = np.frombuffer(self.file.read(shared * self.ITEM.itemsize), self.ITEM)
                rows, shared = items["row"], items["shared"]
            waiting.append((rows, shared))
            size += len(rows)
            if size >= BLOCK:
                yield tuple(map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        if waiting:
            yield tuple(map(np.concatenate, zip(*waiting)))


def _mark(queue: Queue, of: Suffixes, place: int) -> None:
    """Notes which strings with their anchor at ``place`` stand in a lower document.

    Equal strings are neighbours that share ``LENGTH`` bytes; they may go on
    from block to block, so the lowest documents around each block come first."""
    none = np.iinfo(np.int64).max

    def groups():
        for rows, shared in queue.pop():
            active = (of.low[rows] <= place) & (place <= of.high[rows])
            starts = np.flatnonzero(shared < LENGTH)
            edges = starts if len(starts) and not starts[0] else np.r_[0, starts]
            docs = of.doc[rows]
            yield rows, active, docs, edges, len(edges) > len(starts), np.minimum.reduceat(np.where(active, docs, none), edges)

    ends = [(int(lowest[0]), int(lowest[-1]), goes_on, len(lowest)) for *_, goes_on, lowest in groups()]
    before, after, low = [], [none] * len(ends), none
    for head, tail, goes_on, n in ends:
        before.append(low)
        low = min(low, tail) if goes_on and n == 1 else tail
    low = none
    for i in range(len(ends) - 1, -1, -1):
        after[i] = low
        head, _, goes_on, n = ends[i]
        low = none if not goes_on else min(low, head) if n == 1 else head
    for i, (rows, active, docs, edges, goes_on, lowest) in enumerate(groups()):
        if goes_on:
            lowest[0] = min(lowest[0], before[i])
        lowest[-1] = min(lowest[-1], after[i])
        earlier = rows[active & (np.repeat(lowest, np.diff(edges, append=len(rows))) < docs)]
        of.found[earlier] |= np.uint32(1 << place)


def _minima(shared: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minima of ``shared`` from each start to each end, both included."""
    levels = [shared]
    while 1 << len(levels) <= len(shared):
        half, wide = 1 << len(levels) - 1, levels[-1].copy()
        np.minimum(wide[:-half], levels[-1][half:], out=wide[:-half])
        levels.append(wide)
    level = np.frexp((end - start + 1).astype(np.float64))[1] - 1
    table = np.stack(levels)
    return np.minimum(table[level, start], table[level, end - (1 << level) + 1])


def induce(of: Suffixes) -> None:
    """Sorts the suffixes from their last byte to their first and notes the strings of lower documents.

    ``found`` gets a bit for each place of the anchor in such a string."""
    queue, n = Queue(), len(of.doc)
    for at in range(0, n, BLOCK):
        rows = np.arange(at, min(at + BLOCK, n))
        queue.push(0, rows, np.zeros(len(rows), np.uint8))
    for byte in range(WIDTH - 1, -1, -1):
        # The order so far is that of the suffixes that start one byte further right.
        place = PLACES - 2 - byte
        if place >= 0:
            _mark(queue, of, place)
        after, since = Queue(), np.full(256, -1, np.int64)
        for rows, shared in queue.pop():
            stays = np.flatnonzero(of.high[rows] > place) if place >= 0 else np.arange(len(rows))
            heads = of.text[byte][rows[stays]]
            order = np.argsort(heads, kind="stable")
            heads, order = heads[order], stays[order]
            edges = np.flatnonzero(np.diff(heads.astype(np.int16), prepend=-1))
            start = np.r_[0, order + 1][:len(order)]
            start[edges] = 0
            length = _minima(shared, start, order).astype(np.int64) + 1
            # The first of each byte continues from the blocks before.
            length[edges] = np.minimum(length[edges], since[heads[edges]] + 1)
            since = np.minimum(since, int(shared.min(initial=255)))
            rows, length = rows[order], length.astype(np.uint8)
            rest = np.r_[np.minimum.accumulate(shared[::-1])[::-1], 255].astype(np.int64)
            for begin, end in zip(edges.tolist(), [*edges[1:].tolist(), len(order)]):
                after.push(int(heads[begin]), rows[begin:end], length[begin:end])
                since[heads[begin]] = rest[order[end - 1] + 1]
        queue = after
    _mark(queue, of, PLACES - 1)


def _blocks(n: int) -> list[slice]:
    """Slices that keep the places of all their bytes small."""
    return [slice(at, at + STEP // 4) for at in range(0, n, STEP // 4)]


def _tuples(data: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray, docs: np.ndarray):
    """Distinct tuples: the code of each run, and the place of one run and the lowest document of each code."""
    sizes = last - first + LENGTH
    joined = [data[expand(first[b], sizes[b])] for b in _blocks(len(first))]
    text = pa.Array.from_buffers(pa.large_binary(), len(first), [
        None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int64)), pa.py_buffer(np.concatenate([data[:0], *joined]))])
    codes = text.dictionary_encode().indices.to_numpy().astype(np.int64)
    order = np.lexsort((docs, codes))
    return codes, order[np.flatnonzero(np.diff(codes[order], prepend=-1))]


PART_TYPE = pa.struct([("part", pa.int32()), ("places", pa.binary()), ("tuples", pa.binary())])
#: Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max


def repeated_bytes(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Splits each text into bytes that an earlier document has too and the rest.

    A byte is repeated if a string of 50 bytes that covers it also starts in a
    document with a smaller id; overlaps count, and strings are judged on the
    texts as they came. Returns one row for each row of ``docs``: its id (a whole
    number), ``n_bytes``, ``removed`` (runs of repeated bytes, as ``start`` and
    ``end`` in UTF-8 bytes) and ``kept``, the other bytes in order.

    Null texts count as empty. Rows without an id come after all others; rows
    with equal ids, or without any, keep what only they share. Other columns
    don't matter, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_column].dataType

    def count(batches):
        run = TaskContext.get().partitionId() << 32
        for batch in slices(batches, limit=CHUNK_BYTES, rows=1 << 16):
            data, offsets = _bytes(batch.column("text"))
            first, _, _, gram = anchors(data, offsets)
            row = np.searchsorted(offsets, first, "right") - 1
            order = np.lexsort((row, gram))
            gram, row = gram[order], row[order]
            new = (np.diff(gram, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
            keys, documents = np.unique(gram[new], return_counts=True)
            part = keys % parts
            order = np.argsort(part, kind="stable")
            yield pa.RecordBatch.from_arrays([
                pa.array([run]), pa.array([pack(batch.column("id").fill_null(NO_ID).to_numpy())]),
                pa.array([zstandard.compress(data.tobytes(), PACKED)]), pa.array([pack(np.diff(offsets))]),
                pa.array([sorted_frames(keys[order], part[order], documents[order])], pa.list_(FRAME_TYPE))],
                ["run", "ids", "data", "sizes", "frames"])
            run += 1

    runs, _ = stage(docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(
        count, f"run long, ids binary, data binary, sizes binary, frames array<struct<{_ddl(FRAMES)}>>"), "byte_runs")

    def merge(batches):
        for reply in merge_frames(row for batch in batches for row in batch.to_pylist()):
            several = np.packbits(unpack(reply["counts"], np.int64) > 1).tobytes()
            yield _answer(reply["run"], reply["frame"], several)

    def dealt(rows: DataFrame, *order: str) -> DataFrame:
        return rows.repartitionById(parts, F.col("part")).sortWithinPartitions("part", *order)

    def answered(replies: DataFrame, *columns: str) -> DataFrame:
        """The stored texts with all answers to each chunk."""
        gathered = replies.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("frame", "answer"))).alias("answers"))
        return runs.select("run", "ids", "data", "sizes", *columns).join(gathered, F.col("run") == F.col("asked"), "left")

    shared = dealt(runs.select("run", F.explode("frames").alias("f")).select("run", "f.*"), "first") \
        .mapInArrow(merge, "asked long, frame int, answer binary")

    def collect(batches):
        for row in _rows(batches):
            data, offsets = _unpacked(row)
            found = anchors(data, offsets)
            keys = np.unique(found[3])
            order = np.argsort(keys % parts, kind="stable")
            several = np.zeros(len(keys), bool)
            sizes = np.diff(np.flatnonzero(np.diff(keys[order] % parts, prepend=-1)), append=len(keys))
            sizes = [min(FRAME, n - i) for n in sizes.tolist() for i in range(0, n, FRAME)]
            bits = [np.unpackbits(np.frombuffer(a["answer"], np.uint8), count=n) for n, a in zip(sizes, row["answers"] or [])]
            several[order] = np.concatenate(bits) if bits else False
            first, last, at, gram = (x[several[np.searchsorted(keys, found[3])]] for x in found)
            docs = unpack(row["ids"], np.int64)[np.searchsorted(offsets, first, "right") - 1]
            codes, one = _tuples(data, first, last, at, docs)
            tuples = np.zeros(len(one), TUPLE)
            low, high = at[one] - last[one], at[one] - first[one]
            tuples["low"], tuples["high"], tuples["doc"] = low, high, docs[one]
            start, sizes = first[one], last[one] - first[one] + LENGTH
            for b in _blocks(len(one)):
                rows = np.repeat(np.arange(len(sizes[b])), sizes[b])
                tuples["text"][b][rows, expand(PLACES - 1 - high[b], sizes[b])] = data[expand(start[b], sizes[b])]
            part = gram[one] % parts
            # Tuples of one gram lie together, which packs them better.
            order = np.lexsort((gram[one], part))
            edges = np.flatnonzero(np.diff(part[order], prepend=-1)).tolist()
            edges = [*zip(edges, [*edges[1:], len(order)])]
            sent = [{"part": int(part[order[s]]), "places": pack(order[s:e].astype(np.uint32)),
                     "tuples": zstandard.compress(tuples[order[s:e]].tobytes(), 6)} for s, e in edges]
            spans = [pack(x) for x in (np.diff(first, prepend=0).astype(np.int32), (last - first).astype(np.uint8),
                                       (at - first).astype(np.uint8), codes.astype(np.uint32), docs[one])]
            yield pa.RecordBatch.from_arrays([pa.array([row["run"]]), pa.array([spans], pa.list_(pa.binary())), pa.array([sent], pa.list_(PART_TYPE))],
                                             ["chunk", "spans", "parts"])

    suffixes, _ = stage(answered(shared).mapInArrow(
        collect, "chunk long, spans array<binary>, parts array<struct<part: int, places: binary, tuples: binary>>"), "suffix_tuples")

    def sort(batches):
        part, file, chunks = None, None, []
        for row in _rows(batches):
            if row["part"] != part:
                yield from _found(file, chunks)
                part, file, chunks = row["part"], tempfile.SpooledTemporaryFile(MEMORY), []
            chunks.append((row["chunk"], row["places"], len(row["tuples"])))
            file.write(row["tuples"])
        yield from _found(file, chunks)

    repeated = dealt(suffixes.select("chunk", F.explode("parts").alias("p")).select("chunk", "p.*")) \
        .mapInArrow(sort, "asked long, frame int, answer binary")
    spans = suffixes.select("chunk", "spans")

    def split(batches):
        for row in _rows(batches):
            data, offsets = _unpacked(row)
            first, last, at, codes, lowest = map(unpack, row["spans"], (np.int32, np.uint8, np.uint8, np.uint32, np.int64))
            first = np.cumsum(first, dtype=np.int64)
            last, at, lowest = first + last, first + at, lowest[codes]
            found = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
            for answer in row["answers"] or []:
                place, bits = unpack(answer["answer"], np.int64).reshape(-1, 2).T
                found[place] = bits
            ids = unpack(row["ids"], np.int64)
            owner = ids[np.searchsorted(offsets, first, "right") - 1]
            # A lower document of the same chunk has all strings of the tuple.
            bits = np.where(owner > lowest, (1 << PLACES) - 1, found[codes])
            starts = np.zeros(len(data) + 1, np.int32)
            for place in range(PLACES):
                hit = (bits >> place & 1 == 1) & (at - last <= place) & (place <= at - first)
                starts[at[hit] - place] = 1
            upto = np.r_[np.zeros(LENGTH, np.int32), np.cumsum(starts[:-1], dtype=np.int32)]
            yield _split(row, data, offsets, ids, upto[LENGTH:] > upto[:-LENGTH])

    out = T.StructType([T.StructField(id_column, T.LongType()), T.StructField("n_bytes", T.LongType()),
                        T.StructField("removed", T.ArrayType(T.StructType.fromDDL("start long, end long"))),
                        T.StructField("kept", T.BinaryType())])
    return (answered(repeated).join(spans, F.col("run") == F.col("chunk")).mapInArrow(split, out)
            .withColumn(id_column, F.col(id_column).cast(id_type)))


def _ddl(fields: str) -> str:
    return ", ".join(f.replace(" ", ": ") for f in fields.split(", "))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the place where each begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.decompress(row["data"]), np.uint8), np.r_[0, np.cumsum(unpack(row["sizes"], np.int64))]


def _answer(chunk: int, frame: int, answer: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([frame], pa.int32()), pa.array([answer])],
                                      ["asked", "frame", "answer"])


def _found(file, chunks: list[tuple[int, bytes, int]]) -> Iterator[pa.RecordBatch]:
    """Answers to the chunks that sent tuples with repeated strings; ``file`` holds the tuples of one part."""
    if not chunks:
        return
    file.seek(0)
    sizes = [len(unpack(places, np.uint32)) for _, places, _ in chunks]
    of = Suffixes((np.frombuffer(zstandard.decompress(file.read(size)), TUPLE) for *_, size in chunks), sum(sizes))
    induce(of)
    at = 0
    for (chunk, places, _), n in zip(chunks, sizes):
        found = of.found[at:at + n].astype(np.int64)
        hit = found > 0
        if hit.any():
            yield _answer(chunk, 0, pack(np.stack([unpack(places, np.uint32)[hit], found[hit]], 1).ravel()))
        at += n


def _split(row: dict, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    """The texts of a chunk without the bytes that are ``gone``."""
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    starts = np.flatnonzero(gone & (opens[:-1] | ~np.r_[False, gone[:-1]]))
    ends = np.flatnonzero(gone & (opens[1:] | ~np.r_[gone[1:], False])) + 1
    of = np.searchsorted(offsets, starts, "right") - 1
    begin = offsets[of]
    removed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(of, np.arange(len(ids) + 1)).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(starts - begin), pa.array(ends - begin)], ["start", "end"]))
    left = np.r_[0, np.cumsum(~gone)][offsets].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
    return pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(offsets)), removed, kept],
                                      ["doc_id", "n_bytes", "removed", "kept"])


def document_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document earlier ones have, and the hash of what is left."""
    found = repeated_bytes(corpus_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
