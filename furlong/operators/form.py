"""Point-in-time form: a runner's last finishes before its race date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Value given to a missing earlier run.
NO_RUN = 99


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)


def form_columns(form: Column, n: int = 5, prefix: str = "race_",
                 pad: int = NO_RUN) -> dict[str, Column]:
    """Split a form array (oldest first) into ``race_1`` (newest) .. ``race_n``."""
    return {f"{prefix}{i}": F.coalesce(F.try_element_at(form, F.lit(-i)),
                                       F.lit(pad)).cast("int")
            for i in range(1, n + 1)}


def history_form(history: DataFrame, n: int = 5) -> DataFrame:
    """Adds ``form`` (up to n earlier-dated ``finished_int``, oldest first) to
    every history row.

    One shuffle by horse: a bounded frame of the n preceding runs, then the
    value of the first run of each day is shared by that day's later runs,
    so same-day runs never count.
    """
    by_run = Window.partitionBy("horse").orderBy("date", "time", "city")
    prev = F.collect_list("finished_int").over(by_run.rowsBetween(-n, -1))
    by_day = Window.partitionBy("horse", "date").orderBy("time", "city")
    return (history.withColumn("_prev", prev)
                   .withColumn("form", F.first("_prev").over(by_day))
                   .drop("_prev"))


def form_states(history: DataFrame, n: int = 5) -> DataFrame:
    """``horse, date, _state``: the last ``n`` finishes up to and including each day that a horse ran."""
    runs = (history.groupBy("horse", "date")
            .agg(F.array_sort(F.collect_list(
                F.struct("time", "city", "finished_int"))).alias("_runs")))
    day_runs = F.transform("_runs", lambda r: r["finished_int"])
    window_days = Window.partitionBy("horse").orderBy("date").rowsBetween(-(n - 1), 0)
    return runs.select(
        "horse", "date",
        _last_n(F.flatten(F.collect_list(day_runs).over(window_days)), n).alias("_state"))


def form_asof(history: DataFrame, probes: DataFrame, n: int = 5) -> DataFrame:
    """Adds ``form`` to probe rows (any rows with ``horse`` and ``date``) from
    history runs with a strictly earlier date.

    History is reduced to one state row per horse and day (the last n runs up
    to and including that day); probes are unioned in ahead of same-day state
    and take the last non-null state before them. This is an as-of join with
    a single sort per horse and no pair expansion.
    """
    state = form_states(history, n)
    payload_cols = probes.columns
    tagged_probes = probes.select(
        F.col("horse"), F.col("date"), F.lit(0).alias("_tag"),
        F.struct(*payload_cols).alias("_payload"),
        F.lit(None).cast("array<int>").alias("_state"))
    tagged_state = state.select(
        "horse", "date", F.lit(1).alias("_tag"),
        F.lit(None).cast(tagged_probes.schema["_payload"].dataType).alias("_payload"),
        "_state")
    w = (Window.partitionBy("horse").orderBy("date", "_tag")
         .rowsBetween(Window.unboundedPreceding, 0))
    found = F.last("_state", ignorenulls=True).over(w)
    return (tagged_probes.unionByName(tagged_state)
            .withColumn("form", F.coalesce(found, F.array().cast("array<int>")))
            .filter(F.col("_tag") == 0)
            .select("_payload.*", "form"))


def form_summary(form: Column, n: int = 5, pad: int = NO_RUN) -> tuple[Column, Column]:
    """(best position among the n last runs padded with ``pad``, won last race)."""
    cols = list(form_columns(form, n, pad=pad).values())
    best = F.least(*cols)
    won_last = F.when(cols[0] == 1, 1).otherwise(0)
    return best.cast("int"), won_last.cast("int")
