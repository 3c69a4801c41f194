"""How much work it takes to group similar items."""

import pandas as pd
from pyspark.sql import functions as F

from furlong.llm import components
from furlong.llm.linking import similar_groups
from furlong.llm.staging import stage


def test_large_groups_take_few_comparisons(spark):
    items, buckets = 200, 12
    read, compared = (spark.sparkContext.accumulator(0) for _ in range(2))

    def placed(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    @F.pandas_udf("double")
    def alike(first: pd.Series, second: pd.Series) -> pd.Series:
        compared.add(len(first))
        return pd.Series(1.0, index=first.index)

    ids = spark.range(items)
    members = ids.mapInPandas(placed, "id long").select(
        "id", F.explode(F.expr(f"sequence(1L, {buckets}L)")).alias("bucket"))
    groups = similar_groups(members, ids.withColumn("text", F.lit("made up")), alike, 0.8, lambda batches: iter(()))
    assert {(r.id, r.component) for r in groups.collect()} == {(i, 0) for i in range(items)}
    assert read.value == items
    assert compared.value <= 2 * items


def test_unlike_items_of_a_bucket_are_read_once_for_many_others(spark):
    items = 400
    read = spark.sparkContext.accumulator(0)

    @F.pandas_udf("double")
    def unlike(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(0.0, index=first.index)

    def no_links(batches):
        for batch in batches:
            read.add(sum(len(side) for name in ("left", "right") for side in batch.column(name)))
        return iter(())

    ids = spark.range(items)
    groups = similar_groups(ids.withColumn("bucket", F.lit(1)), ids.withColumn("text", F.lit("made up")), unlike, 0.8, no_links)
    assert groups.count() == 0
    assert 0 < read.value <= 2 * items


def test_stars_are_components_already(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "stage", lambda rows, label: stored.append(label) or stage(rows, label))
    links = spark.createDataFrame([(1, 2), (3, 1), (7, 5), (5, 5)], "a long, b long")
    found = {(r.id, r.component) for r in components.connected_components(links).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (5, 5), (7, 5)}
    assert len(stored) == 1
