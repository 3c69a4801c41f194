"""Bet selection, settlement, the daily ledger and return reports.

Bets are chosen per model, snapshot and day from the latest scores, settled
at stake 2 against the latest results, accumulated in race order and marked
at the take-profit point. Daily summaries compound backwards from the newest
day over a trailing 90-day window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions.calendar import race_start
from furlong.functions.prices import floor_cents, is_win, round_half_even
from furlong.functions.text import capitalise_first, digits_int
from furlong.operators import betting as B
from furlong.sources.sinks import trailing_days, write_table
from furlong.sources.tables import read_table

SCORE_KEY = list(B.SCORE_KEY)
DAY = list(B.DAY)


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.latest_scores(read_table(spark, base_dir, "model_scores"))


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    from furlong.plans.results import load_latest
    return load_latest(spark, base_dir, ["finished", "horses_race"])


def partitioned_sink(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The predictions store: the latest score of each model, snapshot and
    runner (failed scores dropped), written by model, snapshot and date.

    Dynamic partition overwrite replaces only the (model, snapshot, date)
    values the rows carry, so rescoring one day, or rerunning, leaves every
    other day, snapshot and model as stored. Returns the stored rows.
    """
    rows = _scores(spark, base_dir).select(
        *B.SCORE_KEY, "score_id", "scored_at", "betfair_back", "win_chance", "loose_chance")
    return write_table(spark, base_dir, rows, "predictions_store", ["model", "snapshot", "date"],
                         ["time", "city", "horse"], path)


def ledger_frame(scores: DataFrame, results: DataFrame) -> DataFrame:
    """Selected bets settled, with running profit and take-profit mark."""
    bets = B.select_bets(scores)
    return B.running_profit(B.settle(bets, results))


def latest_score_date(spark: SparkSession, base_dir: str):
    """The newest scored race date, the default run date of the reports."""
    return read_table(spark, base_dir, "model_scores").agg(F.max("date")).first()[0]


def select_bets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's bets per model and snapshot: confident and fallback picks."""
    return B.select_bets(_scores(spark, base_dir)).select(
        *SCORE_KEY, "betfair_back", "win_chance", "loose_chance", "pick")


def settle_bets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen bets settled against results at stake 2."""
    settled = B.settle(B.select_bets(_scores(spark, base_dir)), _results(spark, base_dir))
    return settled.select(*SCORE_KEY, "betfair_back", "finished", "num_apostas",
                          "acc_apostas", "conservador")


def running_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running profit of each day's settled bets in race order."""
    led = ledger_frame(_scores(spark, base_dir), _results(spark, base_dir))
    return led.select(*SCORE_KEY, "conservador", "conservador_timeline")


def take_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take-profit mark: the first bet where running profit exceeds 8, else
    the day's last bet."""
    led = ledger_frame(_scores(spark, base_dir), _results(spark, base_dir))
    return led.select(*SCORE_KEY, "conservador_timeline", "estrategia")


LEDGER_COLUMNS = [*SCORE_KEY, "betfair_back", "win_chance", "finished", "num_apostas",
                  "acc_apostas", "conservador", "conservador_timeline", "estrategia"]


def settle_ledger(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Daily settle job: the ledger written by model, snapshot and date.

    Only the settled dates are replaced, so a rerun is idempotent.
    """
    led = ledger_frame(_scores(spark, base_dir), _results(spark, base_dir))
    return write_table(spark, base_dir, led.select(*LEDGER_COLUMNS), "ledger",
                         ["model", "snapshot", "date"], ["time", "city", "horse"], path)


def daily_frame(scores: DataFrame, results: DataFrame, day, days: int = 90) -> DataFrame:
    led = trailing_days(ledger_frame(scores, results), day, days)
    return B.daily_summary(led)


def _day(spark, base_dir, day):
    return day if day is not None else latest_score_date(spark, base_dir)


def daily_summary(spark: SparkSession, base_dir: str, day=None, days: int = 90) -> DataFrame:
    """Per-day bets, hits, profit, take-profit value and intraday profit
    range over the ``days`` days ending on ``day`` (default: latest scored)."""
    d = _day(spark, base_dir, day)
    return daily_frame(_scores(spark, base_dir), _results(spark, base_dir), d, days)


def compound_returns(spark: SparkSession, base_dir: str, day=None, days: int = 90) -> DataFrame:
    """Daily factors and indices compounded backwards from the newest day."""
    d = _day(spark, base_dir, day)
    daily = daily_frame(_scores(spark, base_dir), _results(spark, base_dir), d, days)
    return B.compound_returns(daily).select(
        *DAY, "fator_estrategia", "fator_conservador", "fator_max", "fator_min",
        "retorno_estrategia", "retorno_conservador", "retorno_max")


def returns_frame(spark, base_dir, day, days):
    daily = daily_frame(_scores(spark, base_dir), _results(spark, base_dir), day, days)
    return B.compound_returns(daily).select(
        *DAY, "num_apostas", "acc_apostas", "conservador", "estrategia", "timeline_min",
        "timeline_max", "retorno_estrategia", "retorno_conservador", "retorno_max")


def returns_report(spark: SparkSession, base_dir: str, day=None, days: int = 90,
                   path: str | None = None) -> DataFrame:
    """Nightly 90-day daily returns with compounded indices, written by model
    and snapshot. The indices depend on the run date, so a rerun replaces
    the whole (model, snapshot) partition it touches."""
    d = _day(spark, base_dir, day)
    return write_table(spark, base_dir, returns_frame(spark, base_dir, d, days), "daily_returns",
                         ["model", "snapshot"], ["date"], path)


def day_headline(spark: SparkSession, base_dir: str, day=None, as_of=None) -> DataFrame:
    """Headline of a day's early-snapshot bets per model: the amount at 50x
    stake, profit or loss, and whether the day is still running (``as_of``
    on the day between 12:00 and 20:59 UTC) or final.

    ``as_of`` defaults to the latest scoring instant of the day.
    """
    d = _day(spark, base_dir, day)
    scores = _scores(spark, base_dir)
    if as_of is None:
        as_of = (read_table(spark, base_dir, "model_scores")
                 .filter(F.col("date") == F.lit(d)).agg(F.max("scored_at")).first()[0])
    led = ledger_frame(scores.filter((F.col("snapshot") == "early")
                                     & (F.col("date") == F.lit(d))),
                       _results(spark, base_dir))
    t = F.lit(as_of).cast("timestamp")
    partial = (F.to_date(t) == F.lit(d).cast("date")) & F.hour(t).between(12, 20)
    amount = floor_cents(round_half_even(F.col("profit") * 50, 2))
    return (led.groupBy("model", "date").agg(F.sum("conservador").alias("profit"))
            .withColumn("amount", amount)
            .withColumn("result", F.when(F.col("profit") > 0, "profit").otherwise("loss"))
            .withColumn("status", F.when(partial, "partial").otherwise("final")))


def upcoming_picks(spark: SparkSession, base_dir: str, day=None, as_of=None) -> DataFrame:
    """Predicted winners of ``day`` not yet started at ``as_of`` (default:
    the day's latest scoring instant), with the count of the day's picks."""
    d = _day(spark, base_dir, day)
    if as_of is None:
        as_of = (read_table(spark, base_dir, "model_scores")
                 .filter(F.col("date") == F.lit(d)).agg(F.max("scored_at")).first()[0])
    picks = (_scores(spark, base_dir)
             .filter((F.col("date") == F.lit(d)) & (F.col("win_chance") > 0.5)))
    w = Window.partitionBy("model", "snapshot")
    return (picks.withColumn("picks_today", F.count(F.lit(1)).over(w))
            .filter(race_start("date", "time") > F.lit(as_of).cast("timestamp"))
            .select(*SCORE_KEY, "loose_chance",
                    (F.floor(F.col("win_chance") * 10000) / 100).alias("win_pct"),
                    "betfair_back", "picks_today"))


def bet_statement(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Statement of a day's settled bets with display names and 50x payoffs."""
    d = _day(spark, base_dir, day)
    scores = _scores(spark, base_dir).filter(F.col("date") == F.lit(d))
    settled = B.settle(B.select_bets(scores), _results(spark, base_dir))
    return settled.select(
        *SCORE_KEY, capitalise_first("horse").alias("horse_display"),
        capitalise_first("city").alias("city_display"), "betfair_back", "finished",
        digits_int("_declared").alias("field"),
        round_half_even(F.col("conservador") * 50, 2).alias("payoff_50"))


def last_seven_days(spark: SparkSession, base_dir: str, day=None, days: int = 90,
                    keep: int = 7) -> DataFrame:
    """The ``keep`` latest days with bets per model and snapshot, with the
    compounded gain above 100."""
    d = _day(spark, base_dir, day)
    rep = returns_frame(spark, base_dir, d, days)
    w = Window.partitionBy("model", "snapshot").orderBy(F.col("date").desc())
    return (rep.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= keep)
            .select(*DAY, "num_apostas", "acc_apostas", "conservador",
                    floor_cents(F.col("retorno_estrategia") - 100).alias("gain")))


def backtest_metrics(spark: SparkSession, base_dir: str, stake: float = 2.0) -> DataFrame:
    """Profit, bet count and hit rate of each model's placed bets per year."""
    res = _results(spark, base_dir).select("date", "time", "city", "horse", "finished")
    joined = _scores(spark, base_dir).join(res, ["date", "time", "city", "horse"], "inner")
    placed = F.col("win_chance") > 0.5
    won = is_win("finished")
    pay = (F.when(~placed, F.lit(0.0)).when(won, F.lit(stake) * (F.col("betfair_back") - 1))
           .when(F.trim("finished").eqNullSafe("NR"), F.lit(0.0)).otherwise(F.lit(-stake)))
    agg = joined.groupBy("model", "snapshot", F.year("date").alias("year")).agg(
        F.sum(pay).alias("_profit"),
        F.count(F.when(placed, 1)).alias("bets"),
        F.count(F.when(placed & won, 1)).alias("_hits"))
    return agg.select(
        "model", "snapshot", F.col("year").cast("int"),
        round_half_even("_profit", 2).alias("profit"), "bets",
        round_half_even(F.try_divide(F.col("_hits"), F.col("bets")), 4).alias("hit_rate"))


def margin_signal(spark: SparkSession, base_dir: str, margin: float = 0.4) -> DataFrame:
    """1 where a runner's win chance beats the next runner's (by back price,
    then horse) in the same race by more than ``margin``; the last runner
    has no next runner and gets 0."""
    sc = _scores(spark, base_dir)
    w = Window.partitionBy("model", "snapshot", "date", "time", "city") \
        .orderBy("betfair_back", "horse")
    nxt = F.lead("win_chance").over(w)
    sig = F.when(nxt.isNotNull() & ((F.col("win_chance") - nxt) > margin), 1).otherwise(0)
    return sc.select(*SCORE_KEY, sig.alias("signal"))


def trailing_days_scan(spark: SparkSession, base_dir: str, day=None, days: int = 90) -> DataFrame:
    """Scored rows of the ``days`` days ending on ``day``, inclusive."""
    d = _day(spark, base_dir, day)
    return trailing_days(read_table(spark, base_dir, "model_scores"), d, days)

