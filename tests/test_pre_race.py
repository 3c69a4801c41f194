"""A small made-up card with known features, worked out by hand."""

import datetime as dt

import pytest

from furlong.operators.form import form_asof
from furlong.operators.jockeys import resolve_jockeys
from furlong.plans.markets import pre_race_frame, with_past
from helpers import capture_rows as frame
from helpers import normalise

DAY, OTHER = dt.date(2023, 5, 2), dt.date(2023, 5, 3)
SEEN = dt.datetime(2023, 5, 2, 9)


@pytest.fixture(scope="module")
def card(spark):
    """Exchange times of the second day are an hour early."""
    key = dict(snapshot="live", captured_at=SEEN, city="town")
    runners = [(DAY, "14:00", "14:00", "Ann", ["5"] * 11), (DAY, "14:00", "14:00", "Bob", ["2", "4"]),
               (DAY, "14:00", "14:00", "Unlisted", None), (DAY, "14:00", "14:00", "Blank", ["SP"]),
               (OTHER, "13:00", "14:00", "Cy", ["3"] * 11)]
    exchange = [dict(key, quote_id=i, ingest_seq=i, date=d, time=t, horse=h, row_pos=i, venue=f"{t} Town",
                     market_name="2m Hcap", betfair_back=4.0, betfair_lay=5.0)
                for i, (d, t, _, h, _) in enumerate(runners)]
    bookmaker = [dict(key, quote_id=i, ingest_seq=i, date=d, time=t, horse=h, row_pos=i, cells=c, url="u")
                 for i, (d, _, t, h, c) in enumerate(runners) if c]
    ratings = [dict(key, rating_id=1, date=DAY, time="14:00", names=["Bob", "Ann"]),
               dict(key, rating_id=2, date=OTHER, time="13:00", names=["Dan", "Cy"])]
    rows = pre_race_frame(frame(spark, "exchange_quotes", exchange), frame(spark, "bookmaker_quotes", bookmaker),
                          frame(spark, "exchange_ratings", ratings), frame(spark, "race_results", [])).collect()
    return {r.horse.lower(): (r.time, r.odds, r.started, r.timeform, r.shifted) for r in rows}


def test_only_priced_runners_are_ranked(card):
    """Bob has two quotes, so their mean is the price; two runners have none."""
    assert card == {"bob": ("14:00", 3.0, 1, 1, 0), "ann": ("14:00", 5.0, 2, 2, 0),
                    "cy": ("14:00", 3.0, 1, 2, 1)}


def shuffles(df) -> int:
    """Shuffles in the plan of ``df`` before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_form_and_jockeys_are_looked_up_in_one_move_of_the_card(spark):
    """Made-up runs, some on the day of the card, which must not count."""
    days = [dt.date(2023, 5, d) for d in (1, 1, 2, 3)]
    history = spark.createDataFrame(
        [(d, t, "town", h, f, j) for h in ("ann", "bob") for d, t, f, j in zip(days, ("13:00", "15:00", "14:00", "14:00"), (
            4, 2, 1, 7), ("Jo Smith", "Al Smyth", None, "Al Smoth"))],
        "date date, time string, city string, horse string, finished_int int, jockey string")
    card = spark.createDataFrame(
        [(DAY, "ann", "J. Smith"), (OTHER, "ann", "A. Smyth"), (OTHER, "bob", None), (DAY, "bob", "X"), (DAY, "new", "B. New"),
         (dt.date(2023, 5, 4), "ann", "A. Smoth")], "date date, horse string, jockey string")
    got = with_past(history, card)
    columns = [*card.columns, "form", "jockey_resolved"]
    apart = resolve_jockeys(history, form_asof(history.select("date", "time", "city", "horse", "finished_int"), card))
    assert normalise(map(tuple, got.select(columns).collect())) == normalise(map(tuple, apart.select(columns).collect()))
    assert got.where("horse = 'ann' and date = '2023-05-02'").first().form == [4, 2]
    assert shuffles(got) < shuffles(apart)
