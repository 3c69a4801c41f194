"""Toxic documents, found by a string-kernel support vector machine."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table, in_fold, labelled_sample
from furlong.llm.texts import hash_words, mix, shingle_hashes, split_words, text_slices

#: A subsequence is three characters at most ``SPAN`` places apart; every
#: place it skips weakens it by ``DECAY``.
SPAN, DECAY = 5, 0.6
#: Words are compared in windows of this many characters, half overlapping.
WINDOW = 24
#: Hashed subsequences.
FEATURES = 1 << 16
#: The kernel is a power of the normalised one, so that only close words count;
#: words less similar than ``CLOSE`` to every landmark are taken as clean.
POWER, CLOSE = 4, 0.65
#: Labelled documents of each label that are learnt from.
SAMPLE = 5000
#: A clean word taken for a toxic one costs this many times the opposite error.
CLEAN_COST = 5.0


class Landmarks(NamedTuple):
    """Words that others are compared with, as weighted subsequences."""
    column: np.ndarray    # column of each hashed subsequence, -1 where no landmark has it
    weights: np.ndarray   # columns x landmarks
    highest: np.ndarray   # largest weight of each column in groups of toxic landmarks


class WordMachine(NamedTuple):
    """Decision function: similarities to the landmarks, weighted and added."""
    landmarks: Landmarks
    weights: np.ndarray
    offset: float


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-case words without marks, as ``split_words`` gives them.

    Three or more single characters in a row also count as one word, so that a
    spelled-out word is read as a whole.
    """
    rows, codes, vocabulary = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    plain = pc.replace_substring_regex(vocabulary, r"[^\p{L}\p{N}]+", "").dictionary_encode()
    words, codes = plain.dictionary, plain.indices.to_numpy(zero_copy_only=False)[codes]
    single = (pc.utf8_length(words).to_numpy(zero_copy_only=False) == 1)[codes] if len(codes) else codes > 0
    edge = np.flatnonzero(np.diff(np.r_[False, single, False].astype(np.int8)))
    letters, joined, at = words.to_pylist() if len(edge) else [], [], []
    for start, end in zip(edge[::2], edge[1::2]):
        cuts = start + 1 + np.flatnonzero(np.diff(rows[start:end]))
        for run in np.split(np.arange(start, end), cuts - start):
            if len(run) >= 3:
                joined.append("".join(letters[c] for c in codes[run]))
                at.append(rows[run[0]])
    if joined:
        codes = np.r_[codes, len(words) + np.arange(len(joined))]
        rows = np.r_[rows, at]
        words = pa.concat_arrays([words, pa.array(joined, words.type)])
    return rows, codes, words


def subsequences(words: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Gapped subsequences of every word window: window, feature and weight
    arrays, and the word of each window.

    The weights of a window have length 1 together. ``known`` maps features to
    columns; features without a column (-1) are left out, and the columns are
    returned in place of the others.
    """
    marked = pc.binary_join_element_wise("^", words, "$", "")
    units = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    extra = np.maximum(0, -(-(lengths - WINDOW) // (WINDOW // 2)))
    owner = np.repeat(np.arange(len(words)), extra + 1)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
    first = starts[owner] + nth * (WINDOW // 2)
    size = np.minimum(WINDOW, starts[owner] + lengths[owner] - first)
    window = np.repeat(np.arange(len(owner), dtype=np.int32), size)
    place = np.arange(len(window)) - np.repeat(np.cumsum(size) - size, size)
    char = units if len(owner) == len(words) else units[first[window] + place]
    left = (size[window] - place).astype(np.int8)
    norm = np.sqrt(sum((last - 1) * np.maximum(size - last, 0) * DECAY ** (2 * last - 4)
                       for last in range(2, SPAN)))
    found = []
    for last in range(2, SPAN):
        has = np.flatnonzero(left > last)
        ends = char[has] * np.uint32(0x9E3779B1) + char[has + last] * np.uint32(0x27D4EB2F)
        for middle in range(1, last):
            key = (ends ^ (char[has + middle] * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
            feature, at = key >> np.uint32(16), window[has]
            if known is not None:
                feature = known[feature]
                real = feature >= 0
                feature, at = feature[real], at[real]
            found.append((at, feature, DECAY ** (last - 2) / norm[at]))
    window, feature, weight = (np.concatenate(x) for x in zip(*found))
    return window, feature, weight.astype(np.float32), owner


def landmarks_of(toxic: list[str], clean: list[str] = ()) -> Landmarks:
    """Landmark table of words, each taken by its first window."""
    words = [*toxic, *clean]
    window, feature, weight, owner = subsequences(pa.array(words, pa.string()))
    first = np.r_[True, owner[1:] != owner[:-1]][window]
    known, at = np.unique(feature[first], return_inverse=True)
    column = np.full(FEATURES, -1, np.int32)
    column[known] = np.arange(len(known))
    weights = np.zeros((len(known), len(words)), np.float32)
    np.add.at(weights, (at, owner[window[first]]), weight[first])
    alike = np.array_split(np.argsort(np.array(toxic)), min(12, len(toxic)))
    highest = np.stack([weights[:, group].max(axis=1) for group in alike], axis=1)
    return Landmarks(column, weights, highest)


def _sums(table: np.ndarray, column: np.ndarray, weight: np.ndarray,
          starts: np.ndarray, block: int = 4096) -> np.ndarray:
    """Weighted sums of table rows for each run of entries, some runs at a time."""
    ends = np.r_[starts[1:], len(column)]
    out = np.empty((len(starts), table.shape[1]), np.float32)
    for i in range(0, len(starts), block):
        run = slice(starts[i], ends[min(i + block, len(starts)) - 1])
        out[i:i + block] = np.add.reduceat(table[column[run]] * weight[run, None],
                                           starts[i:i + block] - starts[i], axis=0)
    return out


def similarities(words: pa.Array, landmarks: Landmarks,
                 least: float = CLOSE) -> tuple[np.ndarray, np.ndarray]:
    """String kernel of word windows with every landmark, raised to ``POWER``.

    Windows that cannot reach ``least`` with any toxic landmark are left out: a
    sum of the highest weights of a group of landmarks bounds the similarity
    with each of them. Returns the word of each kept window and its row of
    kernel values.
    """
    window, column, weight, owner = subsequences(words, landmarks.column)
    most = landmarks.highest.max(axis=1)
    keep = np.flatnonzero((np.bincount(window, weight * most[column], len(owner)) >= least)[window])
    keep = keep[np.argsort(window[keep], kind="stable")]
    window, column, weight = window[keep], column[keep], weight[keep]
    starts = np.flatnonzero(np.diff(window, prepend=-1) > 0)
    close = _sums(landmarks.highest, column, weight, starts, 1 << 16).max(axis=1) >= least
    keep = np.repeat(close, np.diff(np.r_[starts, len(window)]))
    window, column, weight = window[keep], column[keep], weight[keep]
    starts = np.flatnonzero(np.diff(window, prepend=-1) > 0)
    return owner[window[starts]], _sums(landmarks.weights, column, weight, starts) ** POWER


def hardest(words: list[str], toxic: list[str], count: int) -> list[str]:
    """The words most like a toxic word, closest first."""
    marks, likeness = landmarks_of(toxic), np.zeros(len(words))
    for i in range(0, len(words), 1 << 17):
        owner, values = similarities(pa.array(words[i:i + (1 << 17)], pa.string()), marks)
        np.maximum.at(likeness, i + owner, values.max(axis=1, initial=0))
    return [words[i] for i in np.argsort(-likeness, kind="stable")[:count]]


def fit_machine(toxic: list[str], clean: list[str]) -> WordMachine:
    """Support vector machine on words, with the kernel approximated from
    landmark words (Nystroem) and squared hinge loss.

    Landmarks are the toxic words and as many of the clean words most like
    them. Toxic words also count with a character put in or replaced at each
    place, so disguised spellings fall on their side.
    """
    varied = [w[:i] + mark + w[i + cut:] for w in toxic for i in range(1, len(w))
              for mark, cut in (("x", 0), ("0", 1)) if len(w) > 4]
    close = hardest(clean, toxic, 8000)
    chosen = [*toxic, *close[:len(toxic)]]
    marks = landmarks_of(toxic, close[:len(toxic)])

    def rows_of(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(chosen)))
        owner, values = similarities(pa.array(words, pa.string()), marks, least=0)
        np.maximum.at(out, owner, values)
        return out

    values, vectors = np.linalg.eigh(rows_of(chosen))
    kept = values > 1e-3
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    side = np.r_[np.ones(len(toxic) + len(varied)), -np.ones(len(close))]
    rows = np.c_[rows_of([*toxic, *varied, *close]) @ whiten, np.ones(len(side))]
    cost = np.where(side > 0, 1.0, CLEAN_COST)
    w = np.zeros(rows.shape[1])
    for _ in range(30):
        inside = side * (rows @ w) < 1
        active = rows[inside] * cost[inside, None]
        new = np.linalg.solve(active.T @ rows[inside] + 0.1 * np.eye(len(w)), active.T @ side[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return WordMachine(marks, (whiten @ w[:-1]).astype(np.float32), float(w[-1]))


def toxic_scores(texts: pa.Array, machine: WordMachine) -> np.ndarray:
    """Score of each text: that of its most toxic word, from 0 to 1."""
    rows, codes, words = plain_words(texts)
    worst = np.full(len(texts), min(machine.offset, 0.0))
    if len(words):
        owner, values = similarities(words, machine.landmarks)
        by_word = np.full(len(words), -np.inf)
        np.maximum.at(by_word, owner, values @ machine.weights + machine.offset)
        np.maximum.at(worst, rows, by_word[codes])
    return 1 / (1 + np.exp(-4 * np.clip(worst, -10, 10)))


def _without_copies(texts: pa.Array) -> pa.Array:
    """One text of most groups of near copies: those that share one of four
    smallest word shingles with an earlier text go."""
    rows, codes, words = split_words(texts)
    shingles, owner = shingle_hashes(codes, hash_words(words), rows)
    starts = np.flatnonzero(np.diff(owner.astype(np.int64), prepend=-1) > 0)
    if not len(starts):
        return texts[:0]
    fresh = np.ones(len(starts), bool)
    for seed in range(4):
        smallest = np.minimum.reduceat(mix(shingles, seed), starts)
        first = np.zeros(len(starts), bool)
        first[np.unique(smallest, return_index=True)[1]] = True
        fresh &= first
    return texts.take(pa.array(owner[starts[fresh]]))


def _texts_with(rows: np.ndarray, codes: np.ndarray, words: int) -> np.ndarray:
    """Number of texts that hold each word."""
    return np.bincount(np.unique(rows.astype(np.int64) * words + codes) % max(1, words),
                       minlength=words)


def telling_words(toxic: pa.Array, clean: pa.Array) -> tuple[list[str], list[str]]:
    """Words that mark toxic texts, and the words of clean texts.

    Candidates are at least 20 times as common in toxic texts, and stand in so
    many that not one word of the vocabulary would do so by chance. They are taken
    one by one, each time the word that explains most texts not yet explained;
    then every candidate about as common as those joins them. Words that only
    happen to stand beside an insult are thus left out.
    """
    toxic, clean = _without_copies(toxic), _without_copies(clean)
    if not len(toxic) or not len(clean):
        return [], []
    rows, codes, words = plain_words(toxic)
    names, count = words.to_pylist(), _texts_with(rows, codes, len(words))
    clean_rows, clean_codes, clean_words = plain_words(clean)
    clean_count = dict(zip(clean_words.to_pylist(), _texts_with(
        clean_rows, clean_codes, len(clean_words)).tolist()))
    ratio = 20 * len(toxic) / len(clean)
    chance = np.log(max(2, len(words))) / np.log1p(len(clean) / len(toxic))
    candidates = [i for i in np.argsort(-count, kind="stable")
                  if len(names[i]) > 2 and count[i] >= max(2, chance) and count[i] >= ratio * clean_count.get(names[i], 0)][:2000]
    place = np.full(len(names), -1)
    place[candidates] = np.arange(len(candidates))
    has = np.zeros((len(toxic), len(candidates)), bool)
    known = place[codes] >= 0
    has[rows[known], place[codes[known]]] = True
    open_texts, taken = np.ones(len(toxic), bool), []
    while len(candidates):
        explains = has[open_texts].sum(axis=0)
        best = int(explains.argmax())
        if explains[best] < 2:
            break
        taken.append(best)
        open_texts &= ~has[:, best]
    if not taken:
        return [], list(clean_count)
    enough = np.median(has[:, taken].sum(axis=0)) / 4
    return ([names[c] for c, n in zip(candidates, has.sum(axis=0)) if n >= enough],
            [w for w in clean_count if w])


def toxicity_scorer(docs: DataFrame, labels: DataFrame,
                    sample: int = SAMPLE) -> Callable[[str], Column]:
    """Learn toxicity from labelled documents; returns a function that scores
    a text column.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label`` (1: toxic). At most ``sample`` documents of each label are learnt
    from. Scores run from 0 to 1 and rest on the whole text. Null and empty
    texts get the score of a text without any suspicious word; if no word marks
    the toxic documents, every text gets 0.
    """
    rows = labelled_sample(docs, labels, sample, by_label=True)
    texts, label = rows["text"].combine_chunks(), rows["label"].to_numpy()
    toxic, clean = telling_words(texts.filter(pa.array(label == 1)), texts.filter(pa.array(label == 0)))
    if not toxic or not clean:
        return lambda column: F.lit(0.0)
    machine = docs.sparkSession.sparkContext.broadcast(fit_machine(toxic, clean))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([toxic_scores(part, machine.value)
                                        for part in text_slices(texts, 1 << 12)]))

    return score


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels.

    Returns ``doc_id``, ``held_out`` (its label was not learnt from), ``score``
    and ``predicted`` (1 from a score of 0.5 on).
    """
    docs, labels = (corpus_table(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = in_fold(5, 0)
    score = toxicity_scorer(docs, labels.where(~held_out).select(
        "doc_id", F.col("toxic").alias("label")))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
