"""Jobs that turn captured index and race pages into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.calendar import ordinal_date, weekday_monday0
from furlong.functions.text import city_from_url, city_from_venue, time_from_url, time_from_venue
from furlong.sources import pages as PG
from furlong.sources.tables import read_table


def _pages(spark: SparkSession, base_dir: str, kind: str, source: str | None = None) -> DataFrame:
    df = read_table(spark, base_dir, "captured_pages").filter(F.col("kind") == kind)
    if source is not None:
        df = df.filter(F.col("source") == source)
    return df


def race_index_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per race link of every captured index page, per source."""
    pages = _pages(spark, base_dir, "index").select("page_id", "source", "date", "html")
    return pages.mapInPandas(PG.index_batches, PG.INDEX_SCHEMA)


def bookmaker_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per runner row of every captured bookmaker race page."""
    pages = _pages(spark, base_dir, "race", "bookmaker").select("page_id", "date", "url", "html")
    rows = pages.mapInPandas(PG.bookmaker_batches, PG.BOOKMAKER_SCHEMA)
    return rows.select("page_id", "row_pos", "date", city_from_url("url").alias("city"),
                       time_from_url("url").alias("time"), "horse", "cells")


def exchange_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per runner line of every captured exchange race page."""
    pages = _pages(spark, base_dir, "race", "exchange").select("page_id", "date", "html")
    rows = pages.mapInPandas(PG.exchange_batches, PG.EXCHANGE_SCHEMA)
    return rows.select("page_id", "row_pos", "date",
                       time_from_venue("venue").alias("time"),
                       city_from_venue("venue").alias("city"), "market_name", "horse",
                       "jockey", "betfair_back", "betfair_lay")


def results_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per finisher group of every readable results race page.

    A page whose header lacks any field, or whose date does not parse, gives
    no rows: its values are never borrowed from another page.
    """
    pages = _pages(spark, base_dir, "race", "results").select("page_id", "html")
    rows = pages.mapInPandas(PG.results_batches, PG.RESULTS_SCHEMA)
    return (rows.withColumn("date", ordinal_date("date_text"))
            .filter(F.col("date").isNotNull())
            .select("page_id", "row_pos", "date", "time", "city", "title", "going",
                    "distance", "horses_race", *PG.RESULT_FIELDS))


def normalise_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page dates of results race pages ('3rd May 2022') as dates and weekdays."""
    pages = _pages(spark, base_dir, "race", "results").select("page_id", "html")
    rows = pages.mapInPandas(PG.calendar_batches, PG.CALENDAR_SCHEMA)
    parsed = ordinal_date("date_text")
    return rows.select("page_id", "date_text", parsed.alias("parsed_date"),
                       weekday_monday0(parsed).cast("int").alias("weekday"))
