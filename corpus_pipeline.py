"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. It works on
everything that the stage before it kept; all but the last return the columns
of ``docs``. ``run`` stores every stage as Parquet before the next one reads it,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.corpus import corpus_table
from furlong.llm.decontaminate import benchmark_items, benchmark_matcher
from furlong.llm.lines import drop_repeated_lines
from furlong.llm.mixing import mix_sources
from furlong.llm.near_copies import drop_near_copies
from furlong.llm.quality import PASS_SCORE, quality_scorer
from furlong.llm.staging import stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that similar labelled ones speak for."""
    labels = corpus_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality_scorer(docs, labels)("text") >= PASS_SCORE)


def keep_first_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with each repeated line in the first of them only."""
    return drop_repeated_lines(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    find = benchmark_matcher(benchmark_items(spark, base_dir))
    return docs.where(F.size(find("text")) == 0)


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents drawn so that small sources gain weight, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated_lines", keep_first_lines),
    ("near_copies", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, step in STAGES:
        docs, _ = stage(step(spark, docs, base_dir), name)
    return docs
