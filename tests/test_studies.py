"""Studies on small made-up captures, with rows worked out by hand."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from furlong.plans import features
from helpers import capture_rows

DAY, NEXT = dt.date(2023, 5, 2), dt.date(2023, 5, 3)
SEEN = dt.datetime(2023, 5, 2, 9)
KEY = dict(snapshot="live", captured_at=SEEN, date=DAY, time="14:00", city="town")


def numbered(rows, first, **common):
    return [KEY | common | {first: i, "ingest_seq": i} | r for i, r in enumerate(rows)]


def quotes(spark, exchange, bookmaker):
    """Exchange and bookmaker captures of the given rows."""
    return (capture_rows(spark, "exchange_quotes", numbered(
                exchange, "quote_id", market_name="2m Hcap", betfair_back=4.0, betfair_lay=5.0)),
            capture_rows(spark, "bookmaker_quotes", numbered(bookmaker, "quote_id", url="u", cells=["5"])))


def results(spark, rows):
    return capture_rows(spark, "race_results", numbered(rows, "result_id", finished="2", odds="3/1"))


def scores(spark, rows):
    return capture_rows(spark, "model_scores", [
        KEY | dict(model="m", score_id=i, scored_at=SEEN, betfair_back=4.0) | r for i, r in enumerate(rows)])


def test_older_tables_keep_ratings_and_jockey_flags(spark):
    ex, _ = quotes(spark, [dict(horse="Ann", jockey="A. Smith"), dict(horse="Bob", betfair_back=5.0)], [])
    ratings = capture_rows(spark, "exchange_ratings", [KEY | dict(rating_id=1, names=["Zed", "Ann"])])
    past = results(spark, [dict(horse="Ann", date=dt.date(2023, 5, 1), jockey="Ann Smith", finished="1")])
    card = features.card_form(ex, ratings, past)
    got = {r.horse: (r.timeform, r.jockey_won_yesterday, r.jockey_won_last_15_days, r.won_last_race)
           for r in card.collect()}
    assert got == {"Ann": (2, 1, 1, 1), "Bob": (4, 0, 0, 0)}
