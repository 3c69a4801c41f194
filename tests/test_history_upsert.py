"""Upserting a day into history equals building history anew, and touches no other days than it must."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from furlong.plans import results
from furlong.sources.tables import read_table
from helpers import normalise


def _rows(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def _files(path):
    return {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("date=")}


@pytest.mark.parametrize("which", ["latest", "middle"])
def test_upsert_matches_full_history(spark, odd, which):
    dates = sorted(r[0] for r in results.load_latest(spark, odd).select("date").distinct().collect())
    day = dates[-1] if which == "latest" else dates[len(dates) // 2]
    path = tempfile.mkdtemp(prefix="history-") + "/history"
    want = results.result_features(spark, odd).filter(F.col("date") <= F.lit(day))
    first = results.history_upsert(spark, odd, day, path=path)
    assert _rows(first, want.columns) == _rows(want, want.columns)
    before = _files(path)
    again = results.history_upsert(spark, odd, day, path=path)
    assert _rows(again, want.columns) == _rows(want, want.columns)
    assert {d for d, f in _files(path).items() if f != before.get(d)} == {f"date={day}"}


def test_correction_refreshes_later_races(spark, sf001):
    """A made-up correction: an old winner is placed last, and its jockey changes."""
    path = tempfile.mkdtemp(prefix="history-")
    raw = read_table(spark, sf001, "race_results").where("date >= '2023-01-01'")
    base, changed = f"{path}/base", f"{path}/changed"
    raw.write.parquet(f"{base}/race_results.parquet")
    results.history_build(spark, base, f"{path}/history")
    before = _files(f"{path}/history")
    latest = results.load_latest(spark, base).where("date between '2023-03-01' and '2023-06-30'")
    runner = latest.where("finished = '1' and jockey is not null").orderBy("date", "horse").first()
    fix = raw.where((F.col("result_id") == runner.result_id)).limit(1).withColumns({
        "finished": F.lit("9"), "jockey": F.lit("Made Up Rider"), "ingest_seq": F.lit(10 ** 12), "result_id": F.lit(10 ** 12)})
    raw.unionByName(fix).write.parquet(f"{changed}/race_results.parquet")
    got = results.history_upsert(spark, changed, runner.date, path=f"{path}/history")
    want = results.result_features(spark, changed)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    touched = {d for d, f in _files(f"{path}/history").items() if f != before[d]}
    old = set(map(tuple, results.result_features(spark, base).collect()))
    differ = {f"date={r.date}" for r in want.collect() if tuple(r) not in old}
    assert differ <= touched and len(touched) < len(before) / 3
