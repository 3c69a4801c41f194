"""Imminent races and upcoming picks of one made-up day, worked out by hand."""

import datetime as dt
import tempfile

from furlong.plans import betting, markets
from helpers import capture_rows

DAY = dt.date(2023, 5, 2)


def test_imminent_races_start_in_one_to_four_minutes(spark):
    base = tempfile.mkdtemp(prefix="day-")
    rows = [dict(quote_id=i, ingest_seq=i, snapshot="live", captured_at=dt.datetime(2023, 5, 2, 14), date=DAY, time=time,
                 city="ayr", horse=f"h{i}") for i, time in enumerate(["14:01", "14:02", "14:02", "14:04", "14:05", "13:59"])]
    capture_rows(spark, "exchange_quotes", rows).write.parquet(f"{base}/exchange_quotes.parquet")
    got = markets.imminent_races(spark, base, dt.datetime(2023, 5, 2, 14)).collect()
    assert sorted(r.time for r in got) == ["14:02", "14:04"]


def test_upcoming_picks_leave_out_started_races(spark):
    base, at = tempfile.mkdtemp(prefix="day-"), dt.datetime(2023, 5, 2, 14)
    rows = [dict(score_id=i, model="m", snapshot="live", scored_at=at, date=DAY, time=time, city="ayr", horse=f"h{i}",
                 betfair_back=2.0, win_chance=chance, loose_chance=1 - chance)
            for i, (time, chance) in enumerate([("13:00", 0.75), ("14:00", 0.75), ("15:00", 0.75), ("16:00", 0.5)])]
    capture_rows(spark, "model_scores", rows).write.parquet(f"{base}/model_scores.parquet")
    got = betting.upcoming_picks(spark, base, DAY, at).collect()
    assert [(r.horse, r.win_pct, r.loose_chance, r.picks_today) for r in got] == [("h2", 75.0, 0.25, 3)]
