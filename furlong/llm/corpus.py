"""Corpus tables and the labelled samples that classifiers learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def in_fold(modulus: int, fold: int) -> Column:
    """Whether the CRC of ``doc_id`` as text leaves ``fold`` modulo ``modulus``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int,
                    by_label: bool = False) -> pa.Table:
    """Texts of at most ``size`` labelled documents, with their ``label``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows without either do
    not count. The sample is the same on every run: the rows whose hashed ids
    come first, of each label if ``by_label``. Only ids and labels are
    broadcast, ``size`` rows in each part.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")) \
        .where("doc_id is not null and label in (0, 1)").distinct()
    parts = [known.where(f"label = {k}") for k in (0, 1)] if by_label else [known]
    parts = [p.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size) for p in parts]
    chosen = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label").toArrow())
