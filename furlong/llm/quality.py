"""Text quality by the votes of similar labelled documents."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table, in_fold, labelled_sample
from furlong.llm.texts import hash_words, mix, split_words, text_slices

#: Hashed terms: words in the first part, then word shapes, then repeats.
WORD_TERMS, SHAPE_TERMS, REPEAT_TERMS = 3072, 1016, 8
#: Documents whose vectors are computed at a time.
BLOCK_ROWS = 1024
#: Labelled documents that vote.
VOTERS = 4000
#: A document passes from this score on.
PASS_SCORE = 0.7


class LatentSpace(NamedTuple):
    """Labelled documents in a space of ``axes.shape[1]`` latent topics."""
    weights: np.ndarray   # inverse document frequency of each term
    axes: np.ndarray      # terms x topics
    vectors: np.ndarray   # labelled documents x topics, each of length 1
    labels: np.ndarray
    prior: float          # share of label 1, the score of a text without words


def term_matrix(texts: pa.Array) -> np.ndarray:
    """Log counts of hashed words, word shapes and repeats, one row per text.

    A shape keeps the order of capitals, small letters, digits and marks but
    not their number, so shouting, tables and number dumps share terms in any
    language. A repeat is a word that stands again 1 to 8 places later. The
    whole text counts, whatever its length.
    """
    rows, codes, vocabulary = split_words(texts, lower=False)
    shapes = pc.replace_substring_regex(vocabulary, r"\p{Lu}+", "A")
    shapes = pc.replace_substring_regex(shapes, r"[\p{Ll}\p{Lo}]+", "a")
    shapes = pc.replace_substring_regex(shapes, r"[0-9]+", "0").dictionary_encode()
    word = mix(hash_words(pc.utf8_lower(vocabulary))) % np.uint64(WORD_TERMS)
    shape = mix(hash_words(shapes.dictionary)) % np.uint64(SHAPE_TERMS)
    shape = WORD_TERMS + shape[shapes.indices.to_numpy(zero_copy_only=False)]
    terms = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
    rows = rows.astype(np.int64)
    found = [rows * terms + term.astype(np.int64)[codes] for term in (word, shape)]
    for gap in range(1, REPEAT_TERMS + 1):
        again = (codes[gap:] == codes[:-gap]) & (rows[gap:] == rows[:-gap])
        found.append(rows[gap:][again] * terms + WORD_TERMS + SHAPE_TERMS + gap - 1)
    out = np.bincount(np.concatenate(found), minlength=len(texts) * terms).astype(np.float32)
    return np.log1p(out.reshape(len(texts), terms))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_space(terms: np.ndarray, labels: np.ndarray, topics: int = 48) -> LatentSpace:
    """Latent topics of labelled term rows, by a randomised decomposition."""
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(terms * weights)
    start = np.random.default_rng(7).standard_normal((rows.shape[1], topics + 8)).astype(np.float32)
    basis = np.linalg.qr(rows.T @ (rows @ start))[0]
    for _ in range(3):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    axes = (basis @ turned.T)[:, :topics]
    return LatentSpace(weights, axes, _unit(rows @ axes), labels.astype(np.float32),
                       float(labels.mean()))


def vote(terms: np.ndarray, space: LatentSpace, neighbours: int = 15) -> np.ndarray:
    """Mean label of the nearest labelled documents, weighted by cosine.

    Every labelled document is compared with every row. Texts without terms
    get the share of label 1.
    """
    cosines = _unit((terms * space.weights) @ space.axes) @ space.vectors.T
    k = min(neighbours, cosines.shape[1])
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** 4
    total = weight.sum(axis=1)
    score = (weight * space.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
    return np.where(total > 0, np.clip(score, 0, 1), space.prior)


def quality_scorer(docs: DataFrame, labels: DataFrame,
                   voters: int = VOTERS) -> Callable[[str], Column]:
    """Learn quality from labelled documents; returns a function that scores a
    text column.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label`` (1: good). At most ``voters`` labelled documents are held, so
    their vectors fit every task. Scores run from 0 to 1; null, empty and blank
    texts get the share of label 1, and without any label every text gets 0.5.
    """
    sample = labelled_sample(docs, labels, voters)
    if not sample.num_rows:
        return lambda column: F.lit(0.5)
    texts = sample["text"].combine_chunks()
    terms = np.concatenate([term_matrix(part) for part in text_slices(texts, BLOCK_ROWS)])
    space = docs.sparkSession.sparkContext.broadcast(
        fit_space(terms, sample["label"].to_numpy()))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([vote(term_matrix(part), space.value)
                                        for part in text_slices(texts, BLOCK_ROWS)]))

    return score


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels.

    Returns ``doc_id``, ``held_out`` (its label was not learnt from), ``score``
    and ``predicted`` (1 from a score of 0.7 on).
    """
    docs, labels = (corpus_table(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = in_fold(4, 2)
    score = quality_scorer(docs, labels.where(~held_out).select(
        "doc_id", F.col("quality").alias("label")))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))
