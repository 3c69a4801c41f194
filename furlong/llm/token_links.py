"""Which tokens of two tokenizers stand for the same bytes, and how often in the corpus.

A byte-level BPE (left) and a piece model with byte fallback (right) encode a
space and the text. Byte offsets where tokens of both sides end cut the text
into groups; every left token of a group is linked with every right one. A
pair counts once for each document that links it, and the best partner of a
left token is the one with the highest count.

The counts come from an external merge. Tasks encode about 8 MB of text at a
time and write the distinct pairs of that chunk as sorted, compressed frames,
dealt out by the hash of the pair. Spark sorts the frames of a part by their
first pair, spilling to disk as it must; a heap of open frames merges them in
that order, left token by left token, and sends each frame its counts back.
A pair stands in a chunk once, however many documents repeat it, so no part
receives more of a frequent pair than there are chunks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.llm.corpus import corpus_table
from furlong.llm.runs import FRAME_TYPE, FRAMES, expand, merge_frames, pack, sorted_frames, unpack
from furlong.llm.staging import stage
from furlong.llm.texts import mix, slices

CHUNK_BYTES = 8 << 20
#: Spellings whose tokens a worker remembers.
REMEMBERED = 600_000
#: Words, numbers, marks and white space, between which a byte-level BPE never merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of the left tokenizer's split pattern.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Neither tokenizer joins text across the start of white space that begins with a space or a line break.
SEGMENT = re.compile(rf"[{SPACE}]*[^{SPACE}]+(?:(?![ \n])[{SPACE}]+(?:[^{SPACE}]+|\Z))*|[{SPACE}]+")
WHITE = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))

FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
REPLY_SCHEMA = "run long, frame int, counts binary, sides array<int>, best array<long>"


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAligner:
    """Encodes texts with both tokenizers, each spelling once.

    Texts are cut where no token can cross. New spellings are joined and
    encoded together, as many as their tokens' bytes tell apart again."""

    def __init__(self, left: str, right: bytes):
        import sentencepiece
        import tiktoken
        self.right = sentencepiece.SentencePieceProcessor(model_proto=right)
        model, values = json.loads(left)["model"], _byte_values()
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        made = set(merged)
        if merged != sorted(merged):
            raise ValueError("the byte-level BPE must number its tokens in the order of its merges")
        self.left_bytes = [b""] * (1 + max(model["vocab"].values()))
        for name, i in model["vocab"].items():
            if all(c in values for c in name) and (i in made or len(name) == 1):
                self.left_bytes[i] = bytes(values[c] for c in name)
        # The same tokens as the model's own library finds, several times faster.
        self.left = tiktoken.Encoding("left", pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks={b: i for i, b in enumerate(self.left_bytes) if b})
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece model joins text across words or lines")
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(x) for x in side]) for side in (self.left_bytes, self.right_bytes)]
        # Token ids as text, before a further token of the side, a new side, a new group and a new spelling.
        self.written = [f"{i}{mark}" for mark, side in ((",", pieces), (";", pieces), ("\n", pieces),
                                                        (",", self.left_bytes), ("|", self.left_bytes))
                        for i in range(len(side))]
        self.space = self.right.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.shown: list[str | None] = []
        self.figures = np.empty((0, 4), np.int64)
        self.keys = self.times = np.empty(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Codes of the spellings of each text; what they stand for is in the arrays of this object."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        codes, out = self.codes, []
        for text in texts:
            out.append([codes.setdefault(s, len(codes)) for s in SEGMENT.findall(f" {text}")] if text else [])
        found, together = [], []
        for spelling in list(codes)[len(self.shown):]:
            # White space at the end of a text could join what follows.
            if spelling[-1] in WHITE or len(together) == 4096:
                found += [*self._align(together), *(self._align([spelling]) if spelling[-1] in WHITE else ())]
                together = [] if spelling[-1] in WHITE else [spelling]
            else:
                together.append(spelling)
        found += self._align(together)
        if found:
            shown, figures, keys, times, counts = zip(*found)
            self.shown += [x for part in shown for x in part]
            self.figures = np.concatenate([self.figures, *figures])
            self.keys, self.times = np.concatenate([self.keys, *keys]), np.concatenate([self.times, *times])
            self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))]
        return out

    def _align(self, spellings: list[str]) -> list[tuple]:
        """Groups as text, figures and pairs of spellings that are encoded together."""
        if not spellings:
            return []
        text = "".join(spellings)
        a = self.left.encode_ordinary(text)
        b = [self.space] if text == " " else self.right.encode(text.removeprefix(" "))[text[0] != " ":]
        whole = text.encode()
        if b"".join(map(self.left_bytes.__getitem__, a)) != whole or b"".join(map(self.right_bytes.__getitem__, b)) != whole:
            if len(spellings) > 1:
                half = len(spellings) // 2
                return self._align(spellings[:half]) + self._align(spellings[half:])
            none = np.empty(0, np.int64)
            return [([None], np.zeros((1, 4), np.int64), none, none, np.zeros(1, np.int64))]
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last = np.searchsorted(ends, np.cumsum([len(s.encode()) for s in spellings]))
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        many_a, many_b = np.bincount(group_a), np.bincount(group_b)
        upto_a, upto_b = np.r_[0, np.cumsum(many_a)], np.r_[0, np.cumsum(many_b)]
        # Left tokens of a group, then its right ones.
        written = np.empty(len(a) + len(b), np.int64)
        more = len(self.right_bytes)
        written[np.arange(len(a)) + upto_b[group_a]] = a + 3 * more + len(self.left_bytes) * np.isin(ends_a, ends)
        closes = np.isin(ends_b, ends).astype(np.int64)
        closes[upto_b[last + 1] - 1] = 2
        written[np.arange(len(b)) + upto_a[group_b + 1]] = b + more * closes
        shown = "".join(map(self.written.__getitem__, written.tolist())).split("\n")[:-1]
        edges = np.r_[-1, last]
        count = lambda upto: np.diff(upto[edges + 1])
        figures = np.stack([count(upto_a), count(upto_b), np.diff(edges), count(np.r_[0, np.cumsum(many_a * many_b)])], 1)
        # Distinct ids of each side of a group, then all their pairs.
        (left, n), (right, m) = (np.unique(g << 32 | x, return_counts=True) for g, x in ((group_a, a), (group_b, b)))
        partners = np.bincount(right >> 32, minlength=len(ends))
        group = left >> 32
        at = expand(np.r_[0, np.cumsum(partners)][group], partners[group])
        keys = np.repeat((left & 0xFFFFFFFF) << 32, partners[group]) | right[at] & 0xFFFFFFFF
        pairs = np.r_[0, np.cumsum(np.bincount(group, minlength=len(ends)) * partners)]
        return [(shown, figures, keys, np.repeat(n, partners[group]) * m[at], count(pairs))]


def _chunk(aligner: TokenAligner, texts: list[str], parts: int) -> dict:
    """Figures of each text, its distinct pairs, and all pairs of the chunk in frames."""
    spelled = aligner.encode(texts)
    shown, n = aligner.shown, len(texts)
    digests = []
    for i, codes in enumerate(spelled):
        found = [shown[c] for c in codes]
        if not codes or None in found:
            spelled[i] = []
            digests.append("")
        else:
            digests.append(hashlib.sha256(";".join(found).encode()).hexdigest())
    rows = np.repeat(np.arange(n), [len(c) for c in spelled])
    codes = np.fromiter((c for one in spelled for c in one), np.int64, len(rows))
    figures = aligner.figures[codes]
    sums = [np.bincount(rows, figures[:, k], n).astype(np.int64) for k in range(4)]
    # Spellings that a text repeats are counted before their pairs are listed.
    held, often = np.unique(rows << 32 | codes, return_counts=True)
    rows, codes = held >> 32, held & 0xFFFFFFFF
    ends = aligner.ends
    sizes = ends[codes + 1] - ends[codes]
    at = expand(ends[codes], sizes)
    rows = np.repeat(rows, sizes)
    times = aligner.times[at] * np.repeat(often, sizes)
    keys, pair = np.unique(aligner.keys[at], return_inverse=True)
    held, where = np.unique(rows * max(1, len(keys)) + pair, return_inverse=True)
    times = np.bincount(where, times, len(held)).astype(np.int64)
    rows, pair = np.divmod(held, max(1, len(keys)))
    part = (mix(keys) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    documents = np.bincount(pair, minlength=len(keys))[order]
    keys, part = keys[order], part[order]
    frames = sorted_frames(keys, part, documents)
    return {"sums": sums, "digests": digests, "sizes": pack(np.bincount(rows, minlength=n).astype(np.uint32)),
            "pair": pack(place[pair].astype(np.uint32)), "times": pack(times), "frames": frames,
            "sides": pack((keys >> 32).astype(np.int32))}


def token_links(docs: DataFrame, left: str, right: bytes, id_column: str = "doc_id") -> DataFrame:
    """How the tokens of two tokenizers line up in each text.

    ``left`` is the JSON text of a byte-level BPE, ``right`` a serialised piece
    model. Returns one row for each row of ``docs``: its id, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the partner, or
    one of the partners, that most documents give to the left token),
    ``count_sum`` (the documents that hold each link, summed over links) and
    ``groups_sha256``, the hash of ``a1,a2|b1;a3|b2`` (token ids by group).

    Texts that are null, empty or that a tokenizer changes have zeros and an
    empty hash. Missing and repeated ids and repeated texts are rows like any
    other; other columns of ``docs`` don't matter.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    models = spark.sparkContext.broadcast((left, right))
    id_type = docs.schema[id_column].dataType
    id_arrow = docs.select(F.col(id_column).alias("id")).limit(0).toArrow().schema.field("id").type
    run_schema = T.StructType([
        T.StructField("run", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
        *(T.StructField(c, T.ArrayType(T.LongType())) for c in FIGURES),
        T.StructField("digests", T.ArrayType(T.StringType())),
        *(T.StructField(c, T.BinaryType()) for c in ("sizes", "pair", "times", "sides")),
        T.StructField("frames", T.ArrayType(T.StructType.fromDDL(FRAMES)))])

    def encode(batches):
        aligner, run = TokenAligner(*models.value), TaskContext.get().partitionId() << 32
        for batch in slices(batches, limit=CHUNK_BYTES, rows=1 << 16):
            got = _chunk(aligner, batch.column("text").to_pylist(), parts)
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            columns = {"run": pa.array([run], pa.int64()), "ids": one(batch.column("id").to_pylist(), id_arrow)}
            columns |= {c: one(v, pa.int64()) for c, v in zip(FIGURES, got["sums"])}
            columns["digests"] = one(got["digests"], pa.string())
            columns |= {c: pa.array([got[c]], pa.binary()) for c in ("sizes", "pair", "times", "sides")}
            columns["frames"] = pa.array([got["frames"]], pa.list_(FRAME_TYPE))
            yield pa.RecordBatch.from_pydict(columns)
            run += 1

    runs, _ = stage(docs.select(F.col(id_column).alias("id"), "text").mapInArrow(encode, run_schema), "token_runs")
    names = [f.name for f in T.StructType.fromDDL(REPLY_SCHEMA)]
    reply_types = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def merge(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        best = np.zeros(1 + max(json.loads(models.value[0])["model"]["vocab"].values()), np.int64)

        def note(keys, total):
            # Pairs come by left token, so each one's highest count is at hand.
            side = keys >> 32
            edges = np.flatnonzero(np.diff(side, prepend=-1))
            best[side[edges]] = np.maximum(best[side[edges]], np.maximum.reduceat(total, edges))

        def replies():
            yield from merge_frames(rows, note)
            seen = np.flatnonzero(best)
            yield {"sides": seen.tolist(), "best": best[seen].tolist()}

        for reply in replies():
            yield pa.RecordBatch.from_arrays([pa.array([reply.get(c)], t) for c, t in zip(names, reply_types)], names)

    frames = (runs.select("run", F.explode("frames").alias("f")).select("run", "f.*")
              .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "first"))
    replies, _ = stage(frames.mapInArrow(merge, REPLY_SCHEMA), "token_counts")
    # One row for each left token at most, so no more than its vocabulary.
    top = (replies.where("sides is not null").select(F.explode(F.arrays_zip("sides", "best")).alias("s"))
           .groupBy("s.sides").agg(F.max("s.best").alias("best")).toArrow())
    highest = np.zeros(max([0, *top.column("sides").to_pylist()]) + 1, np.int64)
    highest[top.column("sides").to_numpy()] = top.column("best").to_numpy()
    limits = spark.sparkContext.broadcast(highest)
    answered = (replies.where("run is not null").groupBy(F.col("run").alias("asked"))
                .agg(F.array_sort(F.collect_list(F.struct("frame", "counts"))).alias("counts")))
    columns = [*FIGURES, "n_best", "count_sum", "groups_sha256"]
    schema = T.StructType([T.StructField(id_column, id_type),
                           *(T.StructField(c, T.LongType()) for c in columns[:-1]),
                           T.StructField(columns[-1], T.StringType())])

    def answer(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                best = total = np.zeros(len(row["ids"]), np.int64)
                if row["counts"].is_valid:
                    counts = np.concatenate([unpack(c["counts"], np.int64) for c in row["counts"].as_py()])
                    sides, pair, times, sizes = (unpack(row[c].as_py(), t) for c, t in (
                        ("sides", np.int32), ("pair", np.uint32), ("times", np.int64), ("sizes", np.uint32)))
                    rows = np.repeat(np.arange(len(sizes)), sizes)
                    top = times * (counts == limits.value[sides])[pair]
                    best, total = (_sums(rows, v, len(sizes)) for v in (top, times * counts[pair]))
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, *(row[c].values for c in FIGURES), pa.array(best), pa.array(total),
                     row["digests"].values], schema.names)

    return runs.drop("frames").join(answered, F.col("run") == F.col("asked"), "left").drop("asked") \
        .mapInArrow(answer, schema)


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers for each row; rows come in order."""
    upto = np.r_[0, np.cumsum(values)]
    edges = np.searchsorted(rows, np.arange(n + 1))
    return upto[edges[1:]] - upto[edges[:-1]]


def document_token_links(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token links of every document, between the byte-level BPE and the piece
    model in ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as left, open(f"{folder}/piece_bpe_32k.model", "rb") as right:
        return token_links(corpus_table(spark, base_dir, "documents"), left.read(), right.read())
