"""Summaries of bet sequences that can be joined end to end.

The summary of a long sequence follows from those of its parts, so each race
time, day and career is summed up on its own and no task needs all bets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: profit; highest and lowest running profit, the starting 0 included; largest
#: fall from an earlier peak; losing bets at the start and the end, and the longest run of them.
FIELDS = ["bets", "wins", "profit", "peak", "low", "fall", "losing_first", "losing_last", "losing_run"]


def single(pay: Column, won: Column) -> Column:
    """Summary of one bet."""
    lost = F.when(won, 0).otherwise(1).cast("long")
    zero = F.lit(0.0)
    return F.struct(F.lit(1).cast("long").alias("bets"), (1 - lost).alias("wins"), pay.alias("profit"),
                    F.greatest(pay, zero).alias("peak"), F.least(pay, zero).alias("low"),
                    F.greatest(-pay, zero).alias("fall"), *(lost.alias(c) for c in FIELDS[6:]))


def joined(a: Column, b: Column) -> Column:
    """Summary of sequence ``a`` followed by ``b``."""
    high, low = a["profit"] + b["peak"], a["profit"] + b["low"]
    return F.struct(
        (a["bets"] + b["bets"]).alias("bets"), (a["wins"] + b["wins"]).alias("wins"),
        (a["profit"] + b["profit"]).alias("profit"), F.greatest(a["peak"], high).alias("peak"),
        F.least(a["low"], low).alias("low"), F.greatest(a["fall"], b["fall"], a["peak"] - low).alias("fall"),
        F.when(a["wins"] > 0, a["losing_first"]).otherwise(a["bets"] + b["losing_first"]).alias("losing_first"),
        F.when(b["wins"] > 0, b["losing_last"]).otherwise(b["bets"] + a["losing_last"]).alias("losing_last"),
        F.greatest(a["losing_run"], b["losing_run"], a["losing_last"] + b["losing_first"]).alias("losing_run"))


def summarise(bets: DataFrame, group: Sequence[str], levels: Sequence[Sequence[str]]) -> DataFrame:
    """Join the ``summary`` of each row to one for each ``group``.

    ``levels`` are the columns of the order, coarsest first, such as date, time
    and runner; each level is summed up within the ones before it."""
    empty = F.struct(*(F.lit(0).cast("double" if c in ("profit", "peak", "low", "fall") else "long").alias(c) for c in FIELDS))
    for k in range(len(levels) - 1, -1, -1):
        outer = [c for level in levels[:k] for c in level]
        ordered = F.array_sort(F.collect_list(F.struct(*levels[k], "summary")))
        bets = bets.groupBy(*group, *outer).agg(
            F.aggregate(ordered, empty, lambda a, b: joined(a, b["summary"])).alias("summary"))
    return bets.select(*group, "summary.*")
