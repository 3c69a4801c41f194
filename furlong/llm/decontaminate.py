"""Benchmark items inside training texts, found through a BM25 index."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table
from furlong.llm.texts import hash_words, shingle_hashes, split_words, text_slices

#: Passages are this many words long and start every half of it.
PASSAGE = 128
#: Items are indexed in parts of at most half a passage, so one holds each whole.
PART = PASSAGE // 2
#: Parts in one block of a posting list.
BLOCK = 8
#: Share of a part's own BM25 score that a passage must reach.
RETRIEVED = 0.5
#: Words in a run, and the share of the runs of question and of answer that a
#: text must hold. A run that reaches into the answer belongs to it; an answer of
#: fewer words than a run is judged together with the question's last words.
RUN, OVERLAP = 5, 0.5
#: Item text held in one index; more items go to further indexes.
INDEX_BYTES = 32 << 20


class ItemIndex(NamedTuple):
    """Inverted index of item parts. Impacts are shares of a part's own score."""
    terms: np.ndarray      # sorted word hashes
    first: np.ndarray      # first posting of each term, and the end
    part: np.ndarray       # posting: item part
    impact: np.ndarray     # posting: share of the part's own score
    lead_first: np.ndarray  # the same lists by block, of the terms that decide
    lead_block: np.ndarray
    lead_most: np.ndarray   # largest impact in the block
    item: np.ndarray       # item row of each part
    item_id: np.ndarray
    size: np.ndarray       # words of each item
    sides: tuple           # word runs of questions and of answers, with their item rows


def _lists(term: np.ndarray, terms: int) -> np.ndarray:
    return np.r_[0, np.cumsum(np.bincount(term, minlength=terms))]


def _plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of letters and digits, as ``split_words`` gives them, so that marks
    glued to a word do not change it."""
    return split_words(pc.replace_substring_regex(texts, r"[^\p{L}\p{N}]+", " "))


def build_index(item_id: np.ndarray, questions: pa.Array, answers: pa.Array) -> ItemIndex:
    """Index whole items, each a question followed by its answer."""
    row, code, vocabulary = _plain_words(pc.binary_join_element_wise(questions, answers, "\n"))
    hashes, row = hash_words(vocabulary), row.astype(np.int64)
    word, place = hashes[code], np.arange(len(row)) - np.searchsorted(row, row)
    runs, owner = shingle_hashes(code, hashes, row, RUN)
    size = np.bincount(row, minlength=len(item_id))
    asked = np.bincount(_plain_words(questions)[0], minlength=len(item_id))
    asked = np.where(asked < size, np.minimum(asked, size - RUN), asked)
    answering = np.arange(len(runs)) - np.searchsorted(owner, owner) + RUN > asked[owner]
    sides = tuple((runs[side], owner[side]) for side in (~answering, answering))
    parts_of = -(-size // PART)
    part = (np.cumsum(parts_of) - parts_of)[row] + place // PART
    terms, term = np.unique(word, return_inverse=True)
    parts = int(parts_of.sum())
    pair, count = np.unique(term * max(1, parts) + part, return_counts=True)
    term, part = pair // max(1, parts), pair % max(1, parts)
    length = np.bincount(part, count, minlength=parts)
    found = np.bincount(term, minlength=len(terms))
    rarity = np.log1p((parts - found + 0.5) / (found + 0.5))[term]
    impact = rarity * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * length[part] / max(1.0, length.mean() if parts else 1)))
    impact /= np.bincount(part, impact, minlength=parts)[part]
    # The weakest terms of a part, together under half the wanted share, never
    # decide alone: only the others are looked up first.
    order = np.lexsort((impact, part))
    weak = np.cumsum(impact[order])
    weak -= (weak - impact[order])[np.searchsorted(part[order], part[order])]
    lead = np.zeros(len(pair), bool)
    lead[order] = weak >= RETRIEVED / 2
    blocks = parts // BLOCK + 1
    listed, at = np.unique(term[lead] * blocks + part[lead] // BLOCK, return_inverse=True)
    most = np.zeros(len(listed))
    np.maximum.at(most, at, impact[lead])
    return ItemIndex(terms, _lists(term, len(terms)), part, impact,
                     _lists(listed // blocks, len(terms)), listed % blocks, most,
                     np.repeat(np.arange(len(item_id)), parts_of), item_id, size, sides)


def _expand(first: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all list entries of each term, and the term's place."""
    size = first[term + 1] - first[term]
    owner = np.repeat(np.arange(len(term)), size)
    return first[term][owner] + np.arange(len(owner)) - (np.cumsum(size) - size)[owner], owner


def retrieve(texts: pa.Array, index: ItemIndex) -> list[list[dict]]:
    """Verified items of each text.

    Every passage queries the index. Blocks of parts are opened only where the
    largest impacts of the deciding terms can reach the wanted share; parts in
    them are then scored exactly.
    """
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    rows, codes, vocabulary = _plain_words(texts)
    if not len(rows) or not len(index.terms):
        return out
    hashes = hash_words(vocabulary)
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    term = np.where(index.terms[at] == hashes, at, -1)[codes]
    rows = rows.astype(np.int64)
    begins = np.searchsorted(rows, np.arange(len(texts) + 1))
    steps = -(-np.diff(begins) // PART) + 1
    base = np.cumsum(steps) - steps
    passage = base[rows] + 1 + (np.arange(len(rows)) - begins[rows]) // PART
    hit = np.flatnonzero(term >= 0)
    term, passage = term[hit], passage[hit]
    deciding = np.flatnonzero(np.diff(index.lead_first)[term] > 0)
    entry, owner = _expand(index.lead_first, term[deciding])
    blocks = len(index.item) // BLOCK + 1
    key = passage[deciding][owner] * blocks + index.lead_block[entry]
    opened, where = np.unique(np.concatenate([key, key - blocks]), return_inverse=True)
    reach = np.bincount(where, np.tile(index.lead_most[entry], 2))
    opened = opened[reach >= RETRIEVED / 2]
    if not len(opened):
        return out
    pairs = np.unique(np.concatenate([passage, passage - 1]) * len(index.terms) + np.tile(term, 2))
    pairs = pairs[np.isin(pairs // len(index.terms), opened // blocks)]
    entry, owner = _expand(index.first, pairs % len(index.terms))
    passage = (pairs // len(index.terms))[owner]
    inside = np.isin(passage * blocks + index.part[entry] // BLOCK, opened)
    scored, where = np.unique(passage[inside] * len(index.item) + index.part[entry[inside]],
                              return_inverse=True)
    score = np.bincount(where, index.impact[entry[inside]], minlength=len(scored))
    good = score >= RETRIEVED
    row = np.searchsorted(base, scored[good] // len(index.item), side="right") - 1
    best: dict[tuple[int, int], float] = {}
    for r, item, s in zip(row.tolist(), index.item[scored[good] % len(index.item)].tolist(), score[good].tolist()):
        best[r, item] = max(s, best.get((r, item), 0.0))
    for (r, item), s in sorted(best.items()):
        span = slice(begins[r], begins[r + 1])
        own, _ = shingle_hashes(codes[span], hashes, rows[span], RUN)
        shares = [_share(shingles[owner == item], own) for shingles, owner in index.sides]
        if index.size[item] >= RUN and min(shares) >= OVERLAP:
            out[r].append({"item_id": int(index.item_id[item]), "score": s,
                           "question": shares[0], "answer": shares[1]})
    return out


def _share(wanted: np.ndarray, shingles: np.ndarray) -> float:
    """Share of an item's word runs that a text holds; 1 for an empty side."""
    return float(np.isin(wanted, shingles).mean()) if len(wanted) else 1.0


def benchmark_matcher(items: DataFrame) -> Callable[[str], Column]:
    """Index benchmark items; returns a function that finds them in a text column.

    ``items`` has ``item_id``, ``question`` and ``answer``. The function gives
    an array of ``item_id``, ``score`` (best share of the BM25 score that an item
    reaches with itself), and ``question`` and ``answer`` (the shares of their
    five-word runs in the text). A text holds an item if a passage of it reaches
    half that score and it holds half of the runs of both sides. Words are runs of
    letters and digits. An answer of under five words counts with the question's
    last words, five in all. An empty side asks for nothing. Items without an id or with under five words match nothing,
    nor do texts without words; repeated items count each. The index is cut by size, so each part
    fits every task however large the benchmark is.
    """
    spark = items.sparkSession
    items = items.where("item_id is not null").select(
        "item_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")))
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    finders = []
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).toArrow()
        index = spark.sparkContext.broadcast(build_index(
            rows["item_id"].to_numpy(), *(rows[c].combine_chunks() for c in ("question", "answer"))))
        finders.append(_finder(index))
    return lambda column: finders[0](column) if parts == 1 else F.concat(*(f(column) for f in finders))


def _finder(index) -> Callable[[str], Column]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                               ("question", pa.float64()), ("answer", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: long, score: double, question: double, answer: double>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([found for part in text_slices(texts, 1 << 12)
                         for found in retrieve(part, index.value)], kind)

    return find


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """Split an item into its question and its answer, the last sentence. A
    single sentence is all question."""
    text = F.trim(F.coalesce(text, F.lit("")))
    answer = F.regexp_extract(text, r"(?s)[.!?]\s+([^.!?]+[.!?]*)$", 1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(answer)), answer


def benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    question, answer = question_and_answer(F.col("text"))
    return corpus_table(spark, base_dir, "benchmark").select(
        "item_id", question.alias("question"), answer.alias("answer"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id``, ``item_id``,
    ``score`` and the ``question`` and ``answer`` overlaps."""
    find = benchmark_matcher(benchmark_items(spark, base_dir))
    return corpus_table(spark, base_dir, "documents").select(
        "doc_id", F.explode(find("text")).alias("m")).select("doc_id", "m.*")
