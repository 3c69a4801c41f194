"""Partitioned writes replace exactly the days they carry."""

import datetime as dt
import tempfile

from furlong.plans import betting, results
from furlong.sources.sinks import write_partitioned

SCHEMA = "model string, date date, horse string, profit double"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_rewrite_replaces_only_the_days_written(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/ledger"
    d1, d2, d3 = dt.date(2023, 5, 1), dt.date(2023, 5, 2), dt.date(2023, 6, 1)
    first = spark.createDataFrame(
        [("m", d1, "a", 1.0), ("m", d1, "b", 2.0), ("m", d2, "c", 3.0),
         ("m", d3, "d", 4.0), ("n", d2, "e", 5.0)], SCHEMA)
    write_partitioned(first, path, ["model", "date"], ["horse"])
    # a rerun of 2 May for model m: one row changed, one row gone
    second = spark.createDataFrame([("m", d2, "c", 30.0)], SCHEMA)
    got = write_partitioned(second, path, ["model", "date"], ["horse"])
    want = [("m", d1, "a", 1.0), ("m", d1, "b", 2.0), ("m", d2, "c", 30.0),
            ("m", d3, "d", 4.0), ("n", d2, "e", 5.0)]
    assert _rows(got) == _rows(spark.createDataFrame(want, SCHEMA))
    assert got.columns == first.columns
    again = write_partitioned(second, path, ["model", "date"], ["horse"])
    assert _rows(again) == _rows(spark.createDataFrame(want, SCHEMA))


def test_null_dates_round_trip(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    df = spark.createDataFrame([("m", None, "a", 1.0), ("m", dt.date(2023, 1, 9), "b", None)],
                               SCHEMA)
    assert _rows(write_partitioned(df, path, ["date"])) == _rows(df)


def test_jobs_return_rows_of_their_own_input_only(spark, sf001):
    """Two inputs share one output folder."""
    small = sf001.replace("sf0.01", "sf0.001")
    for job, rows in ((results.results_ingest, 546), (betting.settle_ledger, 252)):
        assert job(spark, sf001).count() > rows
        assert job(spark, small).count() == rows
