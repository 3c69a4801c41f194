"""furlong: Spark-native analytics for racing and betting-market captures.

The package turns captured bookmaker, exchange and results data into typed
tables, builds point-in-time runner features, trains and scores win models
as random forests, and settles chosen bets into profit and compounded-return reports.

Layout:
    functions/  column expressions (name cleaning, price parsing, payoffs)
    operators/  DataFrame -> DataFrame building blocks (latest row, ranks,
                as-of form, jockey lookups, market joins, betting ledger)
    sources/    table readers, HTML page extraction and partitioned sinks
    plans/      the jobs users run, each a function of (spark, base_dir)
    streaming/  Structured Streaming jobs that merge and rescore
"""

__version__ = "0.1.0"
