"""Snapshot rebuild from full entity history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITY_KEY = ("type", "id")


def latest_versions(history: DataFrame, key: tuple[str, ...] = ENTITY_KEY, version: str = "version") -> DataFrame:
    """Per key, the row of highest version; keys whose latest row is invisible are dropped.

    ``max_by`` over a struct of the whole row has a map-side partial step: each
    task sorts its own rows by key and ships one candidate per key, so the shuffle
    is bounded by the number of entities, not versions.  File order plays no part.
    """
    others = [c for c in history.columns if c not in key]
    latest = history.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(*key, "_row.*").where(F.col("visible")).select(*history.columns)
