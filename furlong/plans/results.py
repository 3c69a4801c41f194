"""Results: typing, deduplication, labels, ranks and the history features.

Everything here starts from ``race_results``. Repeated captures are folded to
the latest row per runner key (date, time, city, clean horse) before any
ranking or feature, so a corrected re-issue replaces the earlier finish.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import prices as P
from furlong.functions.text import (
    TITLE_CLASS_TOKENS, MARKET_CLASS_TOKENS, class_flags, clean_horse,
    digits_int, distance_yards, normalise_going as going_expr)
from furlong.operators import form as FORM
from furlong.operators.jockeys import jockey_days, recent_win_flags
from furlong.operators.latest import latest_by
from furlong.operators.ranking import RACE, market_rank as rank_expr, rival_pick, top_rivals as rivals_expr
from furlong.sources.sinks import (
    finish_replacing, path_exists, replace_partitions, table_folder, write_partitioned, write_table)
from furlong.sources.tables import read_table

KEY = ["date", "time", "city", "horse"]
TEXT_COLS = ["jockey", "trainer", "odds", "horse_weight", "gap", "going",
             "title", "distance"]


# --------------------------------------------------------------------------
# building blocks over DataFrames

def latest_results(raw: DataFrame) -> DataFrame:
    """One row per runner key, the capture with the greatest ``ingest_seq``."""
    cleaned = raw.withColumn("horse", clean_horse("horse"))
    return latest_by(cleaned, KEY, ["ingest_seq", "result_id"])


def with_labels(r: DataFrame) -> DataFrame:
    """``finished_int`` (numeric finish, else declared field size, else 99)
    and ``winner`` (1 only for a numeric finish of 1)."""
    return r.withColumns({
        "finished_int": P.finish_position("finished", "horses_race"),
        "winner": F.when(P.is_win("finished"), 1).otherwise(0),
    })


def typed_results(r: DataFrame) -> DataFrame:
    """The typed results table: trimmed texts, integer age and field size."""
    labelled = with_labels(r)
    return labelled.select(
        *KEY, "result_id", "ingest_seq",
        F.trim("finished").alias("finished"), "finished_int", "winner",
        F.trim("jockey").alias("jockey"), F.trim("trainer").alias("trainer"),
        F.trim("odds").alias("odds"),
        digits_int("horse_age").alias("horse_age"),
        digits_int("horses_race").alias("horses_race"),
        F.trim("going").alias("going"), F.trim("title").alias("title"),
        F.trim("distance").alias("distance"))


def with_price(r: DataFrame) -> DataFrame:
    return r.withColumn("odds_price", P.starting_price("odds"))


def ranked_results(r: DataFrame) -> DataFrame:
    """Priced runners (price under the 1000 sentinel), ranked by price in
    each race. ``odds`` becomes the numeric price, ``horses_race`` the priced
    field size; the declared field text is kept as ``declared_runners``."""
    priced = (with_price(r)
              .filter(F.col("odds_price") < P.NO_STARTING_PRICE)
              .withColumnRenamed("odds", "odds_text")
              .withColumnRenamed("horses_race", "declared_runners")
              .withColumnRenamed("odds_price", "odds"))
    return rank_expr(priced, price="odds")


def history_features(r: DataFrame, n: int = 5, rides: DataFrame | None = None) -> DataFrame:
    """All point-in-time features of each priced result row (C1 composite).

    Rank and rivals, outcome labels, the runner's and its rivals' last five
    finishes before the race date, best-position and won-last flags, and the
    jockey's recent-win flags. Every feature uses only earlier-dated runs.
    ``rides`` are the same runs with few columns (see :func:`load_runs`), if the
    caller has them.
    """
    ranked = rivals_expr(ranked_results(FORM.history_form(_labelled(r), n)))
    return add_rival_form(ranked, n).transform(
        lambda df: add_jockey_flags(df, with_labels(r) if rides is None else rides))


LABELLED_COLUMNS = [*KEY, "finished_int", "winner", "jockey", "odds", "horses_race", "going", "title",
                    "distance", "finished", "trainer", "horse_age", "horse_weight", "gap"]


def _labelled(r: DataFrame) -> DataFrame:
    labelled = with_labels(r)
    return labelled.select(*[c for c in LABELLED_COLUMNS if c in labelled.columns])


def race_features(history: DataFrame, rows: DataFrame, n: int = 5) -> DataFrame:
    """Point-in-time features of whole races, looked up in labelled results.

    Only runs and rides of earlier days than a row's own count, so ``history``
    may hold later ones and the rows themselves."""
    with_form = FORM.form_asof(history.select(*KEY, "finished_int"), _labelled(rows), n)
    ranked = rivals_expr(ranked_results(with_form))
    return add_rival_form(ranked, n).transform(lambda df: add_jockey_flags(df, history))


#: Days on which a ride still counts for a jockey's flags.
RIDE_DAYS = 15
#: What a stored run tells later rows.
TELLING = ["finished_int", "winner", "jockey"]
#: Captured columns that a run is made from, besides its key.
RUN_COLUMNS = ["result_id", "ingest_seq", "finished", "horses_race", "jockey"]
#: Captured columns that the history table is made from, besides the key.
HISTORY_COLUMNS = [*RUN_COLUMNS, "odds", "trainer", "going", "title", "distance"]


def affected_races(known: DataFrame, labelled: DataFrame, day, n: int = 5) -> DataFrame:
    """Later races whose features change with the results of ``day``.

    A runner that is new, gone or changed against the ``known`` runs counts in
    the form of the horse's next ``n`` days of racing, which its rivals' rows
    show too, and in its jockey's flags for ``RIDE_DAYS`` days.
    """
    d = F.lit(day).cast("date")
    row = F.struct(*TELLING)
    before = known.where(F.col("date") == d).select(*KEY, row.alias("_old"))
    now = labelled.where(F.col("date") == d).select(*KEY, row.alias("_new"))
    changed = (now.join(before, KEY, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
               .select("horse", F.explode(F.array("_old.jockey", "_new.jockey")).alias("jockey")))
    later = labelled.where(F.col("date") > d)
    following = Window.partitionBy("horse").orderBy("date")
    runs = (later.join(changed.select("horse").distinct(), "horse")
            .withColumn("_day", F.dense_rank().over(following)).where(F.col("_day") <= n))
    rides = (later.where(F.col("date") <= F.date_add(d, RIDE_DAYS)).withColumn("jockey", F.trim("jockey"))
             .join(changed.select(F.trim("jockey").alias("jockey")).distinct(), "jockey", "left_semi"))
    return runs.select(*RACE).unionByName(rides.select(*RACE)).distinct()


def add_rival_form(ranked: DataFrame, n: int = 5) -> DataFrame:
    """Adds race_i, adv1_i, adv2_i and the form summaries to ranked rows
    holding a ``form`` array."""
    adv1_form, adv2_form = rival_pick(RACE, "form")
    df = ranked.withColumns({"_adv1_form": adv1_form, "_adv2_form": adv2_form})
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
    return df.withColumns(cols).drop("_adv1_form", "_adv2_form")


def add_jockey_flags(df: DataFrame, history: DataFrame,
                     jockey_col: str = "jockey") -> DataFrame:
    """Joins the jockey's won-yesterday and won-in-15-days flags (0 when the
    jockey is null or has no earlier rides)."""
    hist = history.withColumn("jockey", F.trim("jockey"))
    days = jockey_days(hist)
    probes = df.select(F.trim(jockey_col).alias("jockey"), "date")
    flags = recent_win_flags(days, probes)
    joined = df.withColumn("_jk", F.trim(jockey_col)).join(
        flags.withColumnRenamed("jockey", "_jk"), ["_jk", "date"], "left").drop("_jk")
    return joined.fillna(0, ["jockey_won_yesterday", "jockey_won_last_15_days"])


# --------------------------------------------------------------------------
# jobs

#: Result columns the price, rank and label steps read.
PRICED_COLUMNS = ("finished", "odds", "horses_race")


def load_latest(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """Latest capture per runner key. ``columns`` names the other columns a
    job needs; the latest-row fold carries whole rows, which the optimiser
    cannot narrow afterwards, so naming them keeps the scan narrow."""
    raw = read_table(spark, base_dir, "race_results")
    if columns is not None:
        keep = ["result_id", "ingest_seq", *KEY]
        raw = raw.select(*keep, *[c for c in columns if c not in keep])
    return latest_results(raw)


def load_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled run of each runner key: what later rows are told by it, no more."""
    return with_labels(load_latest(spark, base_dir, RUN_COLUMNS)).select(*KEY, *TELLING)


def favourite_backing_returns(spark: SparkSession, base_dir: str,
                              stake: float = 2.0) -> DataFrame:
    """Daily profit from backing every race favourite at starting price.

    Per date: races with a priced favourite, favourites that won, and the
    summed payoff at ``stake`` (win pays stake x price, a non-runner or a
    missing finish pays 0, anything else loses the stake), to 2 places.
    """
    latest = load_latest(spark, base_dir, PRICED_COLUMNS)
    fav = ranked_results(latest).filter(F.col("started") == 1)
    won = P.is_win("finished")
    pay = (F.when(won, F.lit(stake) * F.col("odds"))
           .when(P.is_void("finished"), F.lit(0.0))
           .otherwise(F.lit(-stake)))
    return (fav.groupBy("date").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(F.when(won, 1).otherwise(0)).cast("long").alias("wins"),
        P.round_half_even(F.sum(pay), 2).alias("profit")))


def starting_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct odds text of the results and its fractional price."""
    raw = read_table(spark, base_dir, "race_results")
    texts = raw.select(F.col("odds").alias("odds_text")).filter(
        F.col("odds_text").isNotNull()).distinct()
    return texts.withColumn("price", P.starting_price("odds_text"))


def priced_runners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runners with a usable price, ahead of any ranking: results under the
    1000 sentinel and latest exchange quotes under 999."""
    res = (with_price(load_latest(spark, base_dir, PRICED_COLUMNS))
           .filter(F.col("odds_price") < P.NO_STARTING_PRICE)
           .select(F.lit("results").alias("source"),
                   F.lit(None).cast("string").alias("snapshot"),
                   *KEY, F.col("odds_price").alias("price")))
    from furlong.plans.markets import latest_exchange
    ex = (latest_exchange(read_table(spark, base_dir, "exchange_quotes"), ["betfair_back"])
          .filter(F.col("betfair_back") < P.NO_EXCHANGE_PRICE)
          .select(F.lit("exchange").alias("source"), "snapshot", *KEY,
                  F.col("betfair_back").alias("price")))
    return res.unionByName(ex)


def market_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced runners ranked by starting price, with the priced field size."""
    return ranked_results(load_latest(spark, base_dir, PRICED_COLUMNS)).select(
        *KEY, "odds", "started", "horses_race")


def outcome_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric finish and winner flag of each result."""
    latest = load_latest(spark, base_dir, PRICED_COLUMNS)
    return with_labels(latest).select(*KEY, "finished_int", "winner")


def bet_payoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each result paid out at stakes 2, 4 and 8 at its starting price + 1."""
    r = with_price(load_latest(spark, base_dir, PRICED_COLUMNS))
    back = F.col("odds_price") + 1
    return r.select(*KEY, *[P.payoff(s, back, "finished").alias(f"result_{name}")
                            for name, s in P.STAKES.items()])


def top_favourites(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-ranked runners of each race."""
    return (ranked_results(load_latest(spark, base_dir, PRICED_COLUMNS))
            .filter(F.col("started") <= k).select(*KEY, "odds", "started"))


def results_ingest(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Typed, deduplicated results with outcome labels, written by date.

    Exact repeats and superseded captures fold to one row per runner key;
    rerunning replaces the same date partitions with the same rows.
    """
    typed = typed_results(load_latest(spark, base_dir))
    return write_table(spark, base_dir, typed, "results", ["date"], ["time", "city", "horse"], path)


def top_rivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each runner's two best-ranked rivals and their prices."""
    return rivals_expr(ranked_results(load_latest(spark, base_dir, PRICED_COLUMNS))).select(
        *KEY, "started", "adv1", "adv1_odd", "adv2", "adv2_odd")


def _form_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    labelled = with_labels(load_latest(spark, base_dir))
    return FORM.history_form(labelled, n)


def horse_form_asof(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The last five finishes of each runner before its race date (99 pads)."""
    rows = _form_rows(spark, base_dir, n)
    return rows.select(*KEY, *[c.alias(k) for k, c in
                               FORM.form_columns(F.col("form"), n).items()])


def _ranked_with_form(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return add_rival_form(rivals_expr(ranked_results(_form_rows(spark, base_dir, n))), n)


def rival_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-run form of each runner's two top rivals (null without a rival)."""
    df = _ranked_with_form(spark, base_dir)
    return df.select(*KEY, *[f"adv{a}_{i}" for a in (1, 2) for i in range(1, 6)])


def form_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best recent finish and won-last-race flag of each runner and its rivals."""
    df = _ranked_with_form(spark, base_dir)
    return df.select(*KEY, "best_position", "won_last_race",
                     "best_position_adv1", "won_last_race_adv1",
                     "best_position_adv2", "won_last_race_adv2")


def jockey_recent_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (jockey, date) ridden: won yesterday, won in the last 15 days."""
    r = with_labels(load_latest(spark, base_dir)).withColumn("jockey", F.trim("jockey"))
    return recent_win_flags(jockey_days(r))


FEATURE_COLUMNS = [
    *KEY, "odds", "started", "horses_race", "finished", "finished_int", "winner",
    "jockey", "trainer", "going", "title", "distance", "declared_runners",
    "adv1", "adv1_odd", "adv2", "adv2_odd",
    *[f"race_{i}" for i in range(1, 6)],
    *[f"adv{a}_{i}" for a in (1, 2) for i in range(1, 6)],
    "best_position", "won_last_race", "best_position_adv1", "won_last_race_adv1",
    "best_position_adv2", "won_last_race_adv2",
    "jockey_won_yesterday", "jockey_won_last_15_days",
]


def result_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All history features of each priced result row in one table."""
    return history_features(load_latest(spark, base_dir, HISTORY_COLUMNS),
                            rides=load_runs(spark, base_dir)).select(*FEATURE_COLUMNS)


def history_build(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The labelled history table with point-in-time features, written by date,
    so that one day's results later replace that day alone. The runs it was made
    from are kept beside it."""
    path = path or table_folder(spark, base_dir, "history")
    r, runs = load_latest(spark, base_dir, HISTORY_COLUMNS), load_runs(spark, base_dir)
    out = write_partitioned(history_features(r, rides=runs).select(*FEATURE_COLUMNS), path, ["date"], ["time", "city"])
    write_partitioned(runs, f"{path}-runs", ["date"])
    return out


def impute_defaults(spark: SparkSession, base_dir: str, default: int = 99) -> DataFrame:
    """Ranked runners with going, missing rival form and best positions
    filled with ``default`` before modelling."""
    df = _ranked_with_form(spark, base_dir).filter(F.col("going").isNotNull())
    cols = ["race_1", "adv1_1", "adv2_1", "best_position",
            "best_position_adv1", "best_position_adv2"]
    return df.select(*KEY, *[F.coalesce(c, F.lit(default)).cast("int").alias(c) for c in cols])


def price_features(spark: SparkSession, base_dir: str, stake: float = 2.0) -> DataFrame:
    """Rival price gaps, the training back price (odds + 1) and the stake-2
    income label (a priced non-runner counts as a loss)."""
    df = rivals_expr(ranked_results(load_latest(spark, base_dir)))
    won = P.is_win("finished")
    return df.select(
        *KEY,
        (F.col("adv1_odd") - F.col("odds")).alias("adv1_gap"),
        (F.col("adv2_odd") - F.col("odds")).alias("adv2_gap"),
        (F.col("odds") + 1).alias("betfair_back"),
        F.when(won, F.lit(stake) * F.col("odds")).otherwise(F.lit(-stake)).alias("income"))


def race_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct distance text in yards (miles and furlongs only)."""
    raw = read_table(spark, base_dir, "race_results")
    d = raw.select("distance").filter(F.col("distance").isNotNull()).distinct()
    return d.withColumn("distance_int", distance_yards("distance"))


def normalise_going(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw going text of exchange quotes and results, mapped to
    its normal form."""
    ex = read_table(spark, base_dir, "exchange_quotes").select("going")
    res = read_table(spark, base_dir, "race_results").select("going")
    raw = ex.unionByName(res).filter(F.col("going").isNotNull()).distinct()
    return raw.select(F.col("going").alias("going_raw"), going_expr("going").alias("going"))


def race_class_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race-class flags of each distinct market name and results title."""
    ex = (read_table(spark, base_dir, "exchange_quotes")
          .select(F.col("market_name").alias("text")).filter(F.col("text").isNotNull())
          .distinct().select(F.lit("market").alias("kind"), "text"))
    res = (read_table(spark, base_dir, "race_results")
           .select(F.col("title").alias("text")).filter(F.col("text").isNotNull())
           .distinct().select(F.lit("title").alias("kind"), "text"))
    mk = ex.withColumns(class_flags("text", MARKET_CLASS_TOKENS))
    tt = res.withColumns(class_flags("text", TITLE_CLASS_TOKENS))
    return mk.unionByName(tt)


def history_upsert(spark: SparkSession, base_dir: str, day=None,
                   path: str | None = None) -> DataFrame:
    """Bring the history table up to date with the results of one day.

    ``day`` is the latest result date unless given. Its rows are replaced, and so
    are later races that its new or corrected results tell something about:
    form, rivals' form and jockey flags. Other days stay untouched, so the table
    equals a full build. A first run builds the days up to ``day``. The
    ``history`` table under the output folder is used unless ``path`` names one.
    """
    r, runs = load_latest(spark, base_dir, HISTORY_COLUMNS), load_runs(spark, base_dir)
    if day is None:
        day = read_table(spark, base_dir, "race_results").agg(F.max("date")).first()[0]
    d = F.lit(day).cast("date")
    path = path or table_folder(spark, base_dir, "history")
    if not path_exists(spark, path):
        feats = history_features(r.where(F.col("date") <= d), rides=runs).select(*FEATURE_COLUMNS)
        out = write_partitioned(feats, path, ["date"], ["time", "city"])
        write_partitioned(runs.where(F.col("date") <= d), f"{path}-runs", ["date"])
        return out
    schema = history_features(r).select(*FEATURE_COLUMNS).schema
    finish_replacing(spark, path, schema, ["date"])
    stored = spark.read.schema(schema).parquet(path).select(*FEATURE_COLUMNS)
    known = spark.read.schema(runs.schema).parquet(f"{path}-runs")
    races = (affected_races(known, runs, day)
             .join(stored.select("date").distinct(), "date", "left_semi").persist(StorageLevel.MEMORY_AND_DISK))
    days = [row.date for row in races.select("date").distinct().collect()]
    rows = r.where(F.col("date") == d).unionByName(
        r.where(F.col("date").isin(days)).join(races, list(RACE), "left_semi"))
    kept = stored.where(F.col("date").isin(days)).join(races, list(RACE), "left_anti")
    fresh = race_features(runs, rows).select(*FEATURE_COLUMNS)
    replace_partitions(kept.unionByName(fresh), path, ["date"], ["time", "city"])
    races.unpersist()
    # Only now do the day's runs count as known; after a crash they are looked up again.
    write_partitioned(runs.where(F.col("date") == d), f"{path}-runs", ["date"])
    return spark.read.schema(schema).parquet(path).select(*FEATURE_COLUMNS)
