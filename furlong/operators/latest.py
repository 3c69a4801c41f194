"""Keep the latest capture of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest.

    Written as a grouped ``max_by`` rather than ``row_number`` over a window,
    so repeated captures collapse in the map-side partial aggregate before
    the shuffle; a key holding many copies never reaches one task whole.
    ``order`` should end with a unique column so ties are deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(row.alias("_latest")).select(*keys, "_latest.*")
