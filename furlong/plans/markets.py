"""Quotes: bookmaker and exchange captures, market joins and pre-race features.

Bookmaker rows carry one text cell per bookmaker; exchange rows carry back
and lay prices. Both are folded to the latest capture per snapshot and
runner key before joining, so repeated and late captures never duplicate a
runner.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import prices as P
from furlong.functions.calendar import race_start, shift_clock
from furlong.functions.text import (
    city_from_url, city_from_venue, clean_horse, normalise_going, time_from_url,
    time_from_venue)
from furlong.operators import form as FORM
from furlong.operators.jockeys import (
    dotless, jockey_days, jockey_states, recent_win_flags, resolve_jockeys, short_name_key)
from furlong.operators.latest import latest_by
from furlong.operators.ranking import active_field_size as field_expr
from furlong.operators.ranking import listing_rank as listing_expr
from furlong.operators.ranking import market_rank as rank_expr
from furlong.operators.ranking import top_rivals as rivals_expr
from furlong.sources.sinks import write_table
from furlong.sources.tables import read_table

KEY = ["date", "time", "city", "horse"]
SNAP_KEY = ["snapshot", *KEY]
SNAP_RACE = ["snapshot", "date", "time", "city"]


# --------------------------------------------------------------------------
# building blocks

def latest_exchange(raw: DataFrame, columns=None) -> DataFrame:
    """Latest exchange row per snapshot and runner key (clean horse).

    ``columns`` names the other columns the caller reads, so the scan stays
    narrow (the fold carries whole rows, which cannot be pruned later).
    """
    if columns is not None:
        keep = [*SNAP_KEY, "ingest_seq", "quote_id"]
        raw = raw.select(*keep, *[c for c in columns if c not in keep])
    return latest_by(raw.withColumn("horse", clean_horse("horse")), SNAP_KEY,
                     ["ingest_seq", "quote_id"])


def latest_bookmaker(raw: DataFrame) -> DataFrame:
    """Latest bookmaker row per snapshot and runner key, with ``odd_list``."""
    narrow = raw.select(*SNAP_KEY, "ingest_seq", "quote_id", "cells")
    # Prices take half the room of their texts, so they are parsed before rows move.
    parsed = narrow.withColumns({"horse": clean_horse("horse"), "odd_list": P.parse_cells("cells")}).drop("cells")
    return latest_by(parsed, SNAP_KEY, ["ingest_seq", "quote_id"])


def market_join_frame(ex: DataFrame, bk: DataFrame) -> DataFrame:
    """Exchange runners LEFT JOIN bookmaker quotes on snapshot and key."""
    b = bk.select(*SNAP_KEY, "odd_list", F.lit(1).alias("matched"))
    return (ex.join(b, SNAP_KEY, "left")
            .withColumn("matched", F.coalesce("matched", F.lit(0))))


def wrong_clock_days(ex: DataFrame, bk: DataFrame) -> DataFrame:
    """``date, snapshot, shifted``: 1 where no exchange runner of the whole day
    matches a bookmaker row, so the day's exchange clock must be wrong."""
    hits = ex.select(*SNAP_KEY).join(bk.select(*SNAP_KEY, F.lit(1).alias("_hit")), SNAP_KEY, "left")
    return (hits.groupBy("date", "snapshot")
            .agg(F.when(F.max("_hit").isNull(), 1).otherwise(0).alias("shifted")))


def clock_fallback_join(ex: DataFrame, bk: DataFrame, hours: int = 1,
                        days: DataFrame | None = None) -> DataFrame:
    """Market join that moves a whole day's exchange clock by ``hours`` when
    no exchange runner of that date and snapshot matched a bookmaker row.

    The per-day decision is a small aggregate joined back on (date,
    snapshot); the shifted time replaces ``time`` and ``shifted`` marks it.
    ``days`` gives decisions already made by :func:`wrong_clock_days`.
    """
    b = bk.select(*SNAP_KEY, "odd_list", F.lit(1).alias("_hit"))
    return (on_right_clock(ex, wrong_clock_days(ex, bk) if days is None else days, hours)
            .join(b, SNAP_KEY, "left")
            .withColumn("matched", F.coalesce("_hit", F.lit(0)))
            .drop("_hit"))


def on_right_clock(ex: DataFrame, days: DataFrame, hours: int = 1) -> DataFrame:
    """Exchange rows with the ``time`` of wrong-clock days moved by ``hours``."""
    return (ex.join(days, ["date", "snapshot"], "left")
            .withColumn("shifted", F.coalesce("shifted", F.lit(0)))
            .withColumn("time", F.when(F.col("shifted") == 1, shift_clock("time", hours))
                        .otherwise(F.col("time"))))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest published rating list per snapshot and race."""
    return latest_by(ratings, SNAP_RACE, ["captured_at", "rating_id"])


def rating_ranks(ratings: DataFrame) -> DataFrame:
    """``timeform`` per snapshot, race and clean horse: 1-based place in the
    latest list, the last place when a name repeats."""
    lists = latest_ratings(ratings)
    return (lists.select(*SNAP_RACE, F.posexplode("names").alias("_pos", "_name"))
            .withColumn("horse", clean_horse("_name"))
            .groupBy(*SNAP_KEY).agg((F.max("_pos") + 1).cast("int").alias("timeform")))


def pre_race_frame(ex_raw: DataFrame, bk_raw: DataFrame, ratings: DataFrame,
                   results_raw: DataFrame | None, day=None, n: int = 5,
                   cached: list | None = None, clock: DataFrame | None = None,
                   history: DataFrame | None = None, rides: DataFrame | None = None) -> DataFrame:
    """Pre-race feature table for the cards of ``day`` (all days when None).

    Rating places on the exchange clock, clock-fallback market join, normal
    going, runners priced by both sources only, the 11th bookmaker quote (else
    the mean quote) as ``odds``, resolved jockeys, ranks and rivals, and form and jockey flags as of the race date from
    history. History rows of the same date or later never count.

    ``clock`` holds the wrong-clock days, if known. Instead of ``results_raw``,
    callers may pass labelled runs that they keep: ``history`` of the card's
    horses, and ``rides`` of the days before it.

    Two shared branches are persisted; when ``cached`` is a list they are
    appended to it, so a caller that materialises the result (a write, a
    micro-batch) can release them afterwards.
    """
    from furlong.plans.results import RUN_COLUMNS, TELLING, latest_results, with_labels
    if day is not None:
        d = F.lit(day).cast("date")
        ex_raw = ex_raw.filter(F.col("date") == d)
        bk_raw = bk_raw.filter(F.col("date") == d)
        ratings = ratings.filter(F.col("date") == d)
    ex = latest_exchange(ex_raw, ["jockey", "going", "market_name", "betfair_back",
                                  "betfair_lay"])
    # Rating lists carry the exchange clock, so they join before it is shifted.
    ex = ex.join(rating_ranks(ratings), SNAP_KEY, "left")
    bk = latest_bookmaker(bk_raw)
    joined = clock_fallback_join(ex, bk, days=clock)
    card = (joined.withColumn("going", normalise_going("going"))
            .filter(F.col("betfair_back") < P.NO_EXCHANGE_PRICE)
            .withColumn("odds", F.coalesce(F.try_element_at("odd_list", F.lit(11)),
                                           P.mean_quote("odd_list")))
            .filter(F.col("odds") > 0)
            .withColumnRenamed("market_name", "race_type")
            .drop("quote_id", "ingest_seq"))
    if history is None:
        history = with_labels(latest_results(results_raw.select(*KEY, *RUN_COLUMNS))).select(*KEY, *TELLING)
    if day is not None:
        history = history.filter(F.col("date") < F.lit(day).cast("date"))
    # History feeds three lookups (jockey names, form, jockey wins); it is
    # folded from the raw captures once and kept for all three.
    history = history.persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(history)
    known = with_past(history.withColumn("jockey", F.trim("jockey")), card, n).persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(known)
    ranked = rivals_expr(rank_expr(known, "odds", race=SNAP_RACE), "odds", race=SNAP_RACE)
    wins = race_jockey_wins((history if rides is None else rides).withColumn("jockey", F.trim("jockey")), known)
    return (_rival_form_snapshot(ranked, n).join(wins, SNAP_RACE, "left")
            .withColumns({c: F.coalesce(F.try_element_at("_wins", "jockey_resolved")[c], F.lit(0)) for c in WIN_FLAGS})
            .drop("_wins"))


WIN_FLAGS = ["jockey_won_yesterday", "jockey_won_last_15_days"]


def race_jockey_wins(rides: DataFrame, card: DataFrame) -> DataFrame:
    """``_wins`` of each race on the card: its jockeys' recent-win flags by name.

    Only names and flags move between tasks; the card's rows stay with their race."""
    riding = (card.select(*SNAP_RACE, F.col("jockey_resolved").alias("jockey"))
              .where(F.col("jockey").isNotNull()).distinct())
    flags = recent_win_flags(jockey_days(rides), riding.select("jockey", "date"))
    return (riding.join(flags, ["jockey", "date"]).groupBy(*SNAP_RACE)
            .agg(F.map_from_entries(F.collect_list(F.struct("jockey", F.struct(*WIN_FLAGS)))).alias("_wins")))


def with_past(history: DataFrame, card: DataFrame, n: int = 5) -> DataFrame:
    """Adds ``form`` and ``jockey_resolved`` to the runners of a card.

    Gives what :func:`furlong.operators.form.form_asof` and :func:`resolve_jockeys`
    give, but a horse's runners and past days meet once for both, since moving
    the cards is what costs most.
    """
    probes = card.withColumn("_dotless", dotless()).withColumns(
        {"_ch": short_name_key("_dotless"), "_tag": F.lit(0)})
    past = [states.withColumn("_tag", F.lit(1)) for states in (
        FORM.form_states(history, n).withColumnRenamed("_state", "_form"),
        jockey_states(history).withColumnRenamed("_state", "_jockey"))]
    rows = probes
    for states in past:
        rows = rows.unionByName(states, allowMissingColumns=True)
    # Rows of the card come before what the same day adds.
    upto = [Window.partitionBy(*by).orderBy("date", "_tag").rowsBetween(Window.unboundedPreceding, 0)
            for by in (["horse"], ["horse", "_ch"])]
    return (rows.repartition("horse")
            .withColumn("form", F.coalesce(F.last("_form", ignorenulls=True).over(upto[0]), F.array().cast("array<int>")))
            .withColumn("jockey_resolved", F.coalesce(F.last("_jockey", ignorenulls=True).over(upto[1]), "_dotless"))
            .where("_tag = 0").drop("_dotless", "_ch", "_tag", "_form", "_jockey"))


def _rival_form_snapshot(df: DataFrame, n: int) -> DataFrame:
    from furlong.operators.ranking import rival_pick
    adv1_form, adv2_form = rival_pick(SNAP_RACE, "form")
    staged = df.withColumns({"_adv1_form": adv1_form, "_adv2_form": adv2_form})
    cols = FORM.form_columns(F.col("form"), n, "race_")
    for name, form in (("adv1", "_adv1_form"), ("adv2", "_adv2_form")):
        for i, c in FORM.form_columns(F.col(form), n, f"{name}_").items():
            cols[i] = F.when(F.col(form).isNotNull(), c)
    best, won = FORM.form_summary(F.col("form"), n)
    cols["best_position"], cols["won_last_race"] = best, won
    for name, form in (("adv1", "_adv1_form"), ("adv2", "_adv2_form")):
        b, w = FORM.form_summary(F.col(form), n)
        cols[f"best_position_{name}"] = F.when(F.col(form).isNotNull(), b)
        cols[f"won_last_race_{name}"] = F.when(F.col(form).isNotNull(), w)
    return staged.withColumns(cols).drop("_adv1_form", "_adv2_form", "form")


PRE_RACE_COLUMNS = [
    "snapshot", *KEY, "jockey", "jockey_resolved", "going", "race_type",
    "betfair_back", "betfair_lay", "odd_list", "odds", "started", "horses_race",
    "timeform", "shifted", "matched", "adv1", "adv1_odd", "adv2", "adv2_odd",
    *[f"race_{i}" for i in range(1, 6)],
    *[f"adv{a}_{i}" for a in (1, 2) for i in range(1, 6)],
    "best_position", "won_last_race", "best_position_adv1", "won_last_race_adv1",
    "best_position_adv2", "won_last_race_adv2",
    "jockey_won_yesterday", "jockey_won_last_15_days",
]


# --------------------------------------------------------------------------
# jobs

def _quotes(spark, base_dir):
    return (read_table(spark, base_dir, "bookmaker_quotes"),
            read_table(spark, base_dir, "exchange_quotes"))


def consensus_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed quote list of each bookmaker row and its mean to 2 places."""
    bk = read_table(spark, base_dir, "bookmaker_quotes")
    return (bk.select("quote_id", P.parse_cells("cells").alias("odd_list"))
            .withColumn("oddschecker", P.mean_quote("odd_list")))


def nth_quote(spark: SparkSession, base_dir: str, n: int = 11) -> DataFrame:
    """Number of parsed quotes and the n-th one (0 when fewer) per row."""
    bk = read_table(spark, base_dir, "bookmaker_quotes")
    lst = P.parse_cells("cells")
    return bk.select("quote_id", F.size(lst).cast("int").alias("n_quotes"),
                     P.nth_quote(lst, n).alias("odds"))


def listing_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookmaker listing rank with unpriced rows moved to the bottom."""
    bk = read_table(spark, base_dir, "bookmaker_quotes")
    priced = F.size(P.parse_cells("cells")) > 0
    return listing_expr(bk, priced).select("quote_id", "started")


def normalise_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runner key parts derived the same way for both quote sources."""
    bk, ex = _quotes(spark, base_dir)
    b = bk.select(F.lit("bookmaker").alias("source"), "quote_id",
                  city_from_url("url").alias("city"), time_from_url("url").alias("time"),
                  clean_horse("horse").alias("horse"))
    x = ex.select(F.lit("exchange").alias("source"), "quote_id",
                  city_from_venue("venue").alias("city"), time_from_venue("venue").alias("time"),
                  clean_horse("horse").alias("horse"))
    return b.unionByName(x)


COMMON_QUOTE_COLUMNS = ["quote_id", "ingest_seq", "snapshot", "captured_at", "date",
                        "time", "city", "row_pos", "horse"]


def union_common_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both quote tables stacked on the columns they share (UNION ALL)."""
    bk, ex = _quotes(spark, base_dir)
    common = [c for c in bk.columns if c in set(ex.columns)]
    return (bk.select(F.lit("bookmaker").alias("source"), *common)
            .unionByName(ex.select(F.lit("exchange").alias("source"), *common)))


def imminent_races(spark: SparkSession, base_dir: str, as_of=None,
                   after_min: int = 1, until_min: int = 4) -> DataFrame:
    """Races starting more than ``after_min`` and at most ``until_min``
    minutes after ``as_of`` (default: the latest live exchange capture)."""
    ex = read_table(spark, base_dir, "exchange_quotes")
    if as_of is None:
        as_of = (ex.filter(F.col("snapshot") == "live")
                 .agg(F.max("captured_at")).first()[0])
    t = F.lit(as_of).cast("timestamp")
    races = ex.select("date", "time", "city").distinct() \
        .withColumn("start", race_start("date", "time"))
    return races.filter((F.col("start") > t + F.expr(f"INTERVAL {after_min} MINUTES"))
                        & (F.col("start") <= t + F.expr(f"INTERVAL {until_min} MINUTES")))


def latest_per_runner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest exchange quote per snapshot and runner."""
    ex = latest_exchange(read_table(spark, base_dir, "exchange_quotes"),
                         ["row_pos", "jockey", "betfair_back", "betfair_lay"])
    return ex.select(*SNAP_KEY, "quote_id", "ingest_seq", "row_pos", "jockey",
                     "betfair_back", "betfair_lay")


def quote_frames(bk_raw: DataFrame, ex_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed per-source quote tables, latest row per snapshot and runner key;
    blank horse names are rejected."""
    def prep(df):
        return (df.withColumn("horse", clean_horse("horse"))
                .filter(F.col("horse").isNotNull() & (F.col("horse") != "")))
    cols = ["source", *SNAP_KEY, "quote_id", "ingest_seq", "captured_at", "back", "lay",
            "n_cells"]
    b = latest_by(prep(bk_raw), SNAP_KEY, ["ingest_seq", "quote_id"]).select(
        F.lit("bookmaker").alias("source"), *SNAP_KEY, "quote_id", "ingest_seq",
        "captured_at", F.lit(None).cast("double").alias("back"),
        F.lit(None).cast("double").alias("lay"),
        F.size("cells").cast("int").alias("n_cells")).select(*cols)
    no_price = lambda c: F.when(F.col(c) != P.NO_EXCHANGE_PRICE, F.col(c))
    x = latest_by(prep(ex_raw), SNAP_KEY, ["ingest_seq", "quote_id"]).select(
        F.lit("exchange").alias("source"), *SNAP_KEY, "quote_id", "ingest_seq",
        "captured_at", no_price("betfair_back").alias("back"),
        no_price("betfair_lay").alias("lay"),
        F.lit(None).cast("int").alias("n_cells")).select(*cols)
    return b, x


def quote_capture_ingest(spark: SparkSession, base_dir: str,
                         path: str | None = None) -> DataFrame:
    """Typed, deduplicated quote tables per source, written by date and
    snapshot; only touched partitions are replaced, so reruns are idempotent."""
    bk, ex = _quotes(spark, base_dir)
    b, x = quote_frames(bk, ex)
    parts = ["date", "snapshot"]
    out_b = write_table(spark, base_dir, b, "quotes_bookmaker", parts, ["time", "city"],
                          None if path is None else f"{path}/bookmaker")
    out_x = write_table(spark, base_dir, x, "quotes_exchange", parts, ["time", "city"],
                          None if path is None else f"{path}/exchange")
    return out_b.unionByName(out_x)


def active_field_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runners still priced down each captured exchange page."""
    ex = read_table(spark, base_dir, "exchange_quotes")
    return field_expr(ex, F.col("betfair_back") == P.NO_EXCHANGE_PRICE).select(
        "quote_id", "horses_race")


def market_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookmaker quote lists attached to exchange runners by snapshot and key."""
    bk, ex = _quotes(spark, base_dir)
    joined = market_join_frame(latest_exchange(ex, ["jockey", "betfair_back", "betfair_lay"]),
                               latest_bookmaker(bk))
    return joined.select(*SNAP_KEY, "jockey", "betfair_back", "betfair_lay",
                         "odd_list", "matched")


def market_join_clock_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market join that shifts a day's exchange clock by an hour when nothing
    matched unshifted."""
    bk, ex = _quotes(spark, base_dir)
    bk = bk.filter(F.size("cells") > 0)
    joined = clock_fallback_join(latest_exchange(ex, []), latest_bookmaker(bk))
    return joined.select(*SNAP_KEY, "shifted", "matched")


def rating_rank_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exchange runner's place in its race's latest rating list."""
    ex = latest_exchange(read_table(spark, base_dir, "exchange_quotes"), [])
    ranks = rating_ranks(read_table(spark, base_dir, "exchange_ratings"))
    return ex.select(*SNAP_KEY).join(ranks, SNAP_KEY, "left")


def jockey_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abbreviated exchange jockeys replaced by the horse's matching past jockey."""
    from furlong.plans.results import load_latest
    ex = latest_exchange(read_table(spark, base_dir, "exchange_quotes"), ["jockey"])
    hist = (load_latest(spark, base_dir, ["jockey"])
            .withColumn("jockey", F.trim("jockey")))
    out = resolve_jockeys(hist, ex.select(*SNAP_KEY, "jockey"))
    return out.select(*SNAP_KEY, "jockey_resolved")


def live_card(ex_raw: DataFrame) -> DataFrame:
    return latest_exchange(ex_raw.filter(F.col("snapshot") == "live"), ["betfair_back"])


def post_race_frame(ex_raw: DataFrame, results_raw: DataFrame) -> DataFrame:
    """Live exchange card LEFT JOIN latest results, with payoffs at 2, 4, 8."""
    from furlong.plans.results import latest_results
    card = live_card(ex_raw)
    res = latest_results(results_raw).select(
        *KEY, F.trim("finished").alias("finished"), "horse_age", "horse_weight",
        "trainer", "gap")
    joined = card.join(res, KEY, "left")
    pays = {f"result_{name}": F.coalesce(P.payoff(s, "betfair_back", "finished"), F.lit(0.0))
            for name, s in P.STAKES.items()}
    return (joined.withColumn("winner", F.when(P.is_win("finished"), 1).otherwise(0))
            .withColumns(pays))


def post_race_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results and payoffs at three stakes attached to the live exchange card."""
    out = post_race_frame(read_table(spark, base_dir, "exchange_quotes"),
                          read_table(spark, base_dir, "race_results"))
    return out.select(*KEY, "betfair_back", "finished", "horse_age", "horse_weight",
                      "trainer", "gap", "winner", "result_conservador",
                      "result_mediano", "result_agressivo")


def archive_append(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Settled live cards up to ``day`` (default: the latest card date),
    without unfinished or unranked rows."""
    ex = read_table(spark, base_dir, "exchange_quotes")
    post = post_race_frame(ex, read_table(spark, base_dir, "race_results"))
    if day is not None:
        post = post.filter(F.col("date") <= F.lit(day).cast("date"))
    priced = post.filter(F.col("betfair_back") < P.NO_EXCHANGE_PRICE)
    w = Window.partitionBy("date", "time", "city").orderBy("betfair_back", "horse")
    ranked = priced.withColumn("started", F.row_number().over(w).cast("int"))
    return (ranked.filter(F.col("finished").isNotNull())
            .select(*KEY, "started", "finished", "betfair_back"))


def pre_race_features(spark: SparkSession, base_dir: str, day=None,
                      cached: list | None = None) -> DataFrame:
    """Pre-race feature table for the cards of ``day`` (every day by default)."""
    frame = pre_race_frame(read_table(spark, base_dir, "exchange_quotes"),
                           read_table(spark, base_dir, "bookmaker_quotes"),
                           read_table(spark, base_dir, "exchange_ratings"),
                           read_table(spark, base_dir, "race_results"), day, cached=cached)
    return frame.select(*PRE_RACE_COLUMNS)


def pre_race_build(spark: SparkSession, base_dir: str, day=None,
                   path: str | None = None) -> DataFrame:
    """Pre-race features written by date and snapshot."""
    cached: list = []
    feats = pre_race_features(spark, base_dir, day, cached)
    out = write_table(spark, base_dir, feats, "pre_race", ["date", "snapshot"],
                        ["time", "city", "started"], path)
    if out is not feats:
        for frame in cached:
            frame.unpersist()
    return out
