"""Older feature tables kept for models trained on them.

Both start from the latest exchange card of each runner, ranked by its
exchange back price, with form as of the race date from history. The
favourite table keeps the best-ranked runners with legacy defaults; the
complete-case table keeps every runner with full form, deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import prices as P
from furlong.functions.text import distance_yards
from furlong.operators import form as FORM
from furlong.operators.jockeys import resolve_jockeys
from furlong.operators.ranking import market_rank, top_rivals
from furlong.plans.markets import _rival_form_snapshot, latest_exchange, rating_ranks
from furlong.plans.results import add_jockey_flags, latest_results, with_labels
from furlong.sources.tables import read_table

SNAP_RACE = ["snapshot", "date", "time", "city"]
KEY = ["date", "time", "city", "horse"]
CARD_TABLES = ("exchange_quotes", "exchange_ratings", "race_results")
JOCKEY_FLAGS = ["jockey_won_yesterday", "jockey_won_last_15_days"]
#: Whole-word race-type tokens of exchange market names.
TYPE_TOKENS = {"maiden": "mdn", "handicap": "hcap", "stakes": "stks"}


def card_form(exchange: DataFrame, ratings: DataFrame, results: DataFrame,
              timeform: int = 4) -> DataFrame:
    """Priced latest exchange runners ranked by back price, with weekday, race
    type split from the market name, distance, form summaries and jockey flags.
    Runners outside the published rating list get the place ``timeform``."""
    ex = (latest_exchange(exchange, ["jockey", "market_name", "betfair_back"])
          .join(rating_ranks(ratings), [*SNAP_RACE, "horse"], "left")
          .fillna(timeform, ["timeform"]))
    card = (ex.filter((F.col("betfair_back") < P.NO_EXCHANGE_PRICE)
                      & F.col("market_name").isNotNull())
            .withColumn("odds", F.col("betfair_back")))
    history = with_labels(latest_results(results.select(
        *KEY, "result_id", "ingest_seq", "finished", "horses_race", "jockey"))) \
        .withColumn("jockey", F.trim("jockey"))
    card = add_jockey_flags(resolve_jockeys(history, card), history, "jockey_resolved")
    ranked = top_rivals(market_rank(card, "odds", race=SNAP_RACE), "odds", race=SNAP_RACE)
    feats = _rival_form_snapshot(FORM.form_asof(history.select(*KEY, "finished_int"), ranked), 5)
    words = F.split(F.trim("market_name"), r"\s+")
    return feats.withColumns({
        "weekday": F.weekday("date").cast("int"),
        "race_distance": F.element_at(words, 1),
        "race_kind": F.array_join(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), " "),
        "distance_int": distance_yards(F.element_at(words, 1)),
    })


def favourite_features(spark: SparkSession, base_dir: str, start_filter: int | None = None,
                       timeform: int = 4, no_form: int = 20) -> DataFrame:
    """Legacy favourite table: best positions default to ``no_form``, missing
    rating places to ``timeform``; only runners ranked within ``start_filter``
    (default: the loosest active spec's rank cut) are kept."""
    if start_filter is None:
        row = (read_table(spark, base_dir, "model_specs")
               .filter(F.col("use").isNotNull()).agg(F.max("started")).first())
        start_filter = int(row[0]) if row and row[0] is not None else 5
    df = card_form(*[read_table(spark, base_dir, t) for t in CARD_TABLES], timeform)
    best = ["best_position", "best_position_adv1", "best_position_adv2"]
    return (df.withColumns({c: F.coalesce(F.col(c), F.lit(no_form)) for c in best})
            .filter(F.col("started") <= start_filter)
            .select("snapshot", *KEY, "weekday", "race_kind", "race_distance", "distance_int",
                    "odds", "started", "horses_race", "timeform", *best, "won_last_race",
                    "won_last_race_adv1", "won_last_race_adv2", *JOCKEY_FLAGS))


def complete_case_features(spark: SparkSession, base_dir: str, timeform: int = 4) -> DataFrame:
    """Legacy complete-case table: whole-word type flags, no rank cut, rows
    without every best position dropped, then whole-row DISTINCT."""
    df = card_form(*[read_table(spark, base_dir, t) for t in CARD_TABLES], timeform)
    tokens = F.split(F.lower(F.col("race_kind")), r"\s+")
    flags = {name: F.when(F.array_contains(tokens, tok), 1).otherwise(0)
             for name, tok in TYPE_TOKENS.items()}
    best = ["best_position", "best_position_adv1", "best_position_adv2"]
    return (df.withColumns(flags)
            .dropna(subset=best)
            .select(*KEY, "weekday", "race_kind", "distance_int", "odds", "started",
                    "horses_race", "timeform", *best, "won_last_race",
                    *JOCKEY_FLAGS, *TYPE_TOKENS)
            .distinct())
