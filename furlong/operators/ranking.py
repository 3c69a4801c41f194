"""Ranks and rivals inside a race or a captured page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACE = ("date", "time", "city")


def market_rank(df: DataFrame, price: str = "odds", race: Sequence[str] = RACE,
                tiebreak: str = "horse") -> DataFrame:
    """``started`` = 1..n by ascending price (ties broken by horse, ranks
    distinct) and ``horses_race`` = n, the priced field of the race."""
    w = Window.partitionBy(*race).orderBy(F.col(price), F.col(tiebreak))
    return (df.withColumn("started", F.row_number().over(w).cast("int"))
              .withColumn("horses_race",
                          F.count(F.lit(1)).over(Window.partitionBy(*race)).cast("int")))


def _race_window(race: Sequence[str]):
    return (Window.partitionBy(*race).orderBy("started")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def rival_pick(race: Sequence[str], value: Column | str) -> tuple[Column, Column]:
    """The value of a runner's two rivals: rank 1 takes ranks 2 and 3, rank 2
    takes 1 and 3, every other rank takes 1 and 2. Null where the race has
    no such rank, so a rival is never the runner itself."""
    value = F.col(value) if isinstance(value, str) else value
    w = _race_window(race)
    first, second, third = (F.nth_value(value, k).over(w) for k in (1, 2, 3))
    started = F.col("started")
    adv1 = F.when(started == 1, second).otherwise(first)
    adv2 = F.when(started <= 2, third).otherwise(second)
    return adv1, adv2


def top_rivals(df: DataFrame, price: str = "odds",
               race: Sequence[str] = RACE) -> DataFrame:
    """Adds ``adv1``, ``adv1_odd``, ``adv2``, ``adv2_odd`` to ranked rows."""
    adv1, adv2 = rival_pick(race, "horse")
    adv1_odd, adv2_odd = rival_pick(race, price)
    return df.withColumns({"adv1": adv1, "adv1_odd": adv1_odd,
                           "adv2": adv2, "adv2_odd": adv2_odd})


def listing_rank(df: DataFrame, priced: Column,
                 page: Sequence[str] = ("snapshot", "url", "captured_at")) -> DataFrame:
    """Bookmaker listing rank: a priced row keeps its page position, less 1
    when any unpriced row came earlier; the k-th unpriced row by position
    gets ``n - k + 1``, so unpriced rows sink to the bottom."""
    by_pos = Window.partitionBy(*page).orderBy("row_pos")
    earlier = by_pos.rangeBetween(Window.unboundedPreceding, -1)
    unpriced = F.when(~priced, 1).otherwise(0)
    k = F.sum(unpriced).over(
        Window.partitionBy(*page).orderBy("row_pos", "quote_id")
        .rowsBetween(Window.unboundedPreceding, 0))
    n = F.count(F.lit(1)).over(Window.partitionBy(*page))
    any_before = F.coalesce(F.max(unpriced).over(earlier), F.lit(0))
    started = F.when(priced, F.col("row_pos") - any_before).otherwise(n - k + 1)
    return df.withColumn("started", started.cast("int"))


def active_field_size(df: DataFrame, unpriced: Column,
                      page: Sequence[str] = ("snapshot", "date", "time", "city",
                                             "captured_at")) -> DataFrame:
    """Rows on the page minus unpriced rows at or above this row's position."""
    upto = (Window.partitionBy(*page).orderBy("row_pos")
            .rangeBetween(Window.unboundedPreceding, 0))
    n = F.count(F.lit(1)).over(Window.partitionBy(*page))
    gone = F.sum(F.when(unpriced, 1).otherwise(0)).over(upto)
    return df.withColumn("horses_race", (n - gone).cast("int"))
