"""Bet selection, settlement and the daily ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions.prices import is_win
from furlong.functions.text import clean_horse
from furlong.operators.latest import latest_by

DAY = ("model", "snapshot", "date")
RUNNER = ("date", "time", "city", "horse")
SCORE_KEY = ("model", "snapshot", "date", "time", "city", "horse")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Scores with a win chance, the latest per model, snapshot and runner
    (by ``scored_at``, then ``score_id``), horse names cleaned."""
    sc = (scores.filter(F.col("win_chance").isNotNull())
          .withColumn("horse", clean_horse("horse")))
    return latest_by(sc, SCORE_KEY, ["scored_at", "score_id"])


def select_bets(scores: DataFrame, group: Sequence[str] = DAY,
                strong_chance: float = 0.5, min_back: float = 1.2,
                fallback_count: int = 3) -> DataFrame:
    """Each group's bets: every confident pick (win chance above
    ``strong_chance`` at a back price of at least ``min_back``) plus the
    ``fallback_count`` lowest lose chances among the others with win chance
    at most ``strong_chance``. A likely winner priced under ``min_back`` is
    in neither set. ``pick`` says which rule chose the row."""
    strong = (scores.filter((F.col("win_chance") > strong_chance)
                            & (F.col("betfair_back") >= min_back))
              .withColumn("pick", F.lit("strong")))
    w = Window.partitionBy(*group).orderBy("loose_chance", "time", "city", "horse")
    fallback = (scores.filter(F.col("win_chance") <= strong_chance)
                .withColumn("_rn", F.row_number().over(w))
                .filter(F.col("_rn") <= fallback_count).drop("_rn")
                .withColumn("pick", F.lit("fallback")))
    return strong.unionByName(fallback)


def settle(bets: DataFrame, results: DataFrame, stake: float = 2.0) -> DataFrame:
    """Join bets to the latest results on the runner key; unmatched bets and
    non-runners ('NR') drop out. A win pays ``stake x (back - 1)``, anything
    else loses the stake."""
    res = results.select(*RUNNER, F.trim("finished").alias("finished"),
                         F.col("horses_race").alias("_declared"))
    won = is_win("finished")
    return (bets.join(res, list(RUNNER), "inner")
            .filter(~F.col("finished").eqNullSafe("NR"))
            .withColumns({
                "num_apostas": F.lit(1),
                "acc_apostas": F.when(won, 1).otherwise(0),
                "conservador": F.when(won, F.lit(stake) * (F.col("betfair_back") - 1))
                                .otherwise(F.lit(-stake)),
            }))


def running_profit(settled: DataFrame, group: Sequence[str] = DAY,
                   target: float = 8.0) -> DataFrame:
    """``conservador_timeline``: running profit in race order (time, city,
    horse) within each group. ``estrategia``: the running profit on the first
    bet where it exceeds ``target``, else on the group's last bet; null on
    all other rows (later bets stay in the ledger).

    Sums run within each race time first, then over the times of the group, so
    no task needs all bets of a group; one day has 1,440 times at most. They are
    exact to a millionth, so a profit of just ``target`` never counts as more.
    """
    group, place = list(group), F.struct("time", "city", "horse")
    money = F.col("conservador").cast("decimal(18,6)")
    within = Window.partitionBy(*group, "time").orderBy("city", "horse").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    before = (settled.groupBy(*group, "time").agg(F.sum(money).alias("_sum"))
              .select(*group, "time", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    timed = (settled.withColumn("_within", F.sum(money).over(within))
             .join(before, [*group, "time"])
             .withColumn("conservador_timeline", (F.col("_before") + F.col("_within")).cast("double"))
             .drop("_before", "_within"))
    marks = timed.groupBy(*group).agg(F.coalesce(
        F.min(F.when(F.col("conservador_timeline") > target, place)), F.max(place)).alias("_mark"))
    return (timed.join(marks, group)
            .withColumn("estrategia", F.when(F.col("_mark") == place, F.col("conservador_timeline")))
            .select(*settled.columns, "conservador_timeline", "estrategia"))


def daily_summary(ledger: DataFrame, group: Sequence[str] = DAY) -> DataFrame:
    """Per group: bets, hits, profit, take-profit value and intraday range."""
    return ledger.groupBy(*group).agg(
        F.count(F.lit(1)).alias("num_apostas"),
        F.sum("acc_apostas").cast("long").alias("acc_apostas"),
        F.sum("conservador").alias("conservador"),
        F.max("estrategia").alias("estrategia"),
        F.min("conservador_timeline").alias("timeline_min"),
        F.max("conservador_timeline").alias("timeline_max"),
    )


def compound_returns(daily: DataFrame, series: Sequence[str] = ("model", "snapshot"),
                     newest_first: bool = True) -> DataFrame:
    """Daily factors ``(100 + x) / 100`` and running products x 100, from the
    newest day backwards by default (each row is the return from that day to
    the latest), rounded to 4 places half to even."""
    factors = {
        "fator_estrategia": (100 + F.col("estrategia")) / 100,
        "fator_conservador": (100 + F.col("conservador")) / 100,
        "fator_max": (100 + F.col("timeline_max")) / 100,
        "fator_min": (100 + F.col("timeline_min")) / 100,
    }
    order = F.col("date").desc() if newest_first else F.col("date").asc()
    w = (Window.partitionBy(*series).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, 0))

    def index(col: str):
        return F.rint(F.product(col).over(w) * 100 * 10000) / 10000

    return (daily.withColumns(factors)
            .withColumns({
                "retorno_estrategia": index("fator_estrategia"),
                "retorno_conservador": index("fator_conservador"),
                "retorno_max": index("fator_max"),
            }))
