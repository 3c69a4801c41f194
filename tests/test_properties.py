"""Properties that hold whatever the data: ranks, rivals, no look-ahead and
independence from the number of shuffle partitions."""

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pyarrow.compute as pc
from pyspark.sql import functions as F

from conftest import TABLES, data_root
from furlong.plans import results
from helpers import normalise

RACE = ["date", "time", "city"]


def test_ranks_run_one_to_field_size(spark, sf001):
    ranked = results.market_rank(spark, sf001)
    bad = (ranked.groupBy(*RACE)
           .agg(F.count("*").alias("n"), F.min("started").alias("lo"),
                F.max("started").alias("hi"), F.countDistinct("started").alias("d"),
                F.max("horses_race").alias("field"), F.min("horses_race").alias("field_lo"))
           .filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))
                   | (F.col("field") != F.col("n")) | (F.col("field_lo") != F.col("n"))))
    assert bad.count() == 0


def test_rivals_are_other_runners_of_the_race(spark, sf001):
    rivals = results.top_rivals(spark, sf001)
    runners = results.market_rank(spark, sf001).select(*RACE, F.col("horse").alias("rival"))
    for col in ("adv1", "adv2"):
        named = rivals.filter(F.col(col).isNotNull())
        assert named.filter(F.col(col) == F.col("horse")).count() == 0
        outside = named.join(runners.withColumnRenamed("rival", col), [*RACE, col], "left_anti")
        assert outside.count() == 0


def _cut_copy(cut: dt.date) -> str:
    """The odd-rows tables with every result on or after ``cut`` removed."""
    folder = tempfile.mkdtemp(prefix="cut-")
    for t in TABLES:
        table = pq.read_table(data_root() / "odd" / f"{t}.parquet")
        if t == "race_results":
            table = table.filter(pc.less(table["date"], cut))
        pq.write_table(table, f"{folder}/{t}.parquet")
    return folder


def test_later_results_never_change_earlier_features(spark, odd):
    dates = sorted(r[0] for r in results.load_latest(spark, odd).select("date").distinct()
                   .collect())
    cut = dates[len(dates) // 2]
    full = results.result_features(spark, odd).filter(F.col("date") < F.lit(cut))
    early = results.result_features(spark, _cut_copy(cut))
    cols = full.columns
    assert normalise([tuple(r) for r in full.select(*cols).collect()]) == \
        normalise([tuple(r) for r in early.select(*cols).collect()])


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = results.result_features(spark, sf001)
            outs.append(normalise([tuple(r) for r in df.collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]
