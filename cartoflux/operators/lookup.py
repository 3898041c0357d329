"""Columns looked up in another table, without losing or multiplying rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_lookup(df: DataFrame, table: DataFrame, key: str, columns: dict[str, str], first_by: str | None = None) -> DataFrame:
    """``df`` with ``columns`` (new name to the table's name) of the ``table`` row of equal ``key``.

    Of several table rows with one key, that of lowest ``first_by`` (by default, the
    lowest values) counts.  Rows without a match get nulls.  Spark broadcasts the table
    when its measured size allows and shuffles both sides otherwise.
    """
    found = F.struct(*[F.col(name).alias(new) for new, name in columns.items()])
    order = F.col(first_by) if first_by else found
    one_each = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(found, order).alias("_found"))
    return df.join(one_each, key, "left").select(*df.columns, "_found.*")


BROADCAST_BYTES = 32 << 20  # largest table that is sent to every executor


def broadcast_if_small(staged: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a written table for broadcast if its rows, of about ``row_bytes`` each, are few enough.

    Beyond the bound Spark joins by shuffling both sides, with the same result.
    """
    return F.broadcast(staged) if staged.count() * row_bytes <= BROADCAST_BYTES else staged
