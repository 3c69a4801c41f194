"""Jockey lookups against history: recent wins and name resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions.calendar import day_number


def third(c):
    """Third-from-last character of a name."""
    return F.substring(c, -3, 1)


def jockey_days(history: DataFrame) -> DataFrame:
    """One row per (jockey, date) ridden in history, ``won`` = 1 if any win.

    Reducing rides to jockey-days first keeps busy jockeys small before the
    per-jockey window.
    """
    return (history.filter(F.col("jockey").isNotNull())
            .groupBy("jockey", "date").agg(F.max("winner").alias("won")))


def recent_win_flags(days: DataFrame, probes: DataFrame | None = None,
                     horizon: int = 15) -> DataFrame:
    """``jockey_won_yesterday`` and ``jockey_won_last_{horizon}_days`` per
    (jockey, date): flags over [date - 1] and [date - horizon, date - 1].

    ``days`` comes from :func:`jockey_days`. ``probes`` are extra (jockey,
    date) pairs, such as a card not yet in history; by default the history
    days themselves are the probes. Same-day wins never count.
    """
    if probes is None:
        rows = days.select("jockey", "date", "won", F.lit(True).alias("_probe"))
    else:
        probe_days = (probes.filter(F.col("jockey").isNotNull())
                      .select("jockey", "date").distinct()
                      .select("jockey", "date", F.lit(None).cast("int").alias("won"),
                              F.lit(True).alias("_probe")))
        rows = days.select("jockey", "date", "won", F.lit(False).alias("_probe")) \
            .unionByName(probe_days)
    w = Window.partitionBy("jockey").orderBy(day_number("date"))
    yesterday = F.max("won").over(w.rangeBetween(-1, -1))
    recent = F.max("won").over(w.rangeBetween(-horizon, -1))
    return (rows.withColumns({
        "jockey_won_yesterday": F.coalesce(yesterday, F.lit(0)).cast("int"),
        f"jockey_won_last_{horizon}_days": F.coalesce(recent, F.lit(0)).cast("int"),
    }).filter("_probe")
      .groupBy("jockey", "date")
      .agg(F.max("jockey_won_yesterday").alias("jockey_won_yesterday"),
           F.max(f"jockey_won_last_{horizon}_days").alias(f"jockey_won_last_{horizon}_days")))


def jockey_states(history: DataFrame) -> DataFrame:
    """``horse, _ch, date, _state``: the horse's jockey of each day, by the character
    that tells abbreviated names apart."""
    return (history.filter(F.col("jockey").isNotNull() & (F.length("jockey") >= 3))
            .withColumn("_ch", third(F.col("jockey")))
            .groupBy("horse", "_ch", "date")
            .agg(F.max_by("jockey", F.struct("time", "city")).alias("_state")))


def dotless(jockey: str = "jockey") -> Column:
    return F.trim(F.replace(F.col(jockey), F.lit("."), F.lit("")))


def short_name_key(name: str) -> Column:
    """The character of a dotless name that :func:`jockey_states` are kept by."""
    return F.when(F.length(name) >= 3, third(F.col(name)))


def resolve_jockeys(history: DataFrame, probes: DataFrame) -> DataFrame:
    """Adds ``jockey_resolved`` to probe rows (``horse``, ``date``, ``jockey``).

    The probe name loses its dots; the horse's latest earlier-dated history
    jockey whose third-from-last character matches replaces it, else the
    dotless name stays; null stays null. Runs as an as-of lookup per
    (horse, character): one state row per day, probes ordered ahead of
    same-day state, last non-null state wins.
    """
    hist = jockey_states(history)
    payload = probes.columns
    p = probes.withColumn("_dotless", dotless())
    tagged = p.select(
        "horse", short_name_key("_dotless").alias("_ch"),
        "date", F.lit(0).alias("_tag"), F.struct(*payload, "_dotless").alias("_payload"),
        F.lit(None).cast("string").alias("_state"))
    states = hist.select(
        "horse", "_ch", "date", F.lit(1).alias("_tag"),
        F.lit(None).cast(tagged.schema["_payload"].dataType).alias("_payload"), "_state")
    w = (Window.partitionBy("horse", "_ch").orderBy("date", "_tag")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (tagged.unionByName(states)
            .withColumn("_found", F.last("_state", ignorenulls=True).over(w))
            .filter(F.col("_tag") == 0)
            .select("_payload.*", F.coalesce("_found", "_payload._dotless").alias("jockey_resolved"))
            .drop("_dotless"))
