"""Column builders over the free-form ``tags`` map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag key and values that mark a medical facility; compared byte for byte.
MEDICAL_KEY = "amenity"
MEDICAL_VALUES = ("hospital", "doctors", "clinic")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_value_in(
    tags: str | Column = "tags",
    key: str = MEDICAL_KEY,
    values: Sequence[str] = MEDICAL_VALUES,
) -> Column:
    """True when ``tags[key]`` is one of ``values``; false for null maps or a missing key.

    A single map lookup stays inside whole-stage code generation, unlike a
    lambda over every entry.
    """
    return F.coalesce(_col(tags).getItem(key).isin(list(values)), F.lit(False))


def matching_entries(
    tags: str | Column = "tags",
    key: str = MEDICAL_KEY,
    values: Sequence[str] = MEDICAL_VALUES,
) -> Column:
    """The sub-map of entries whose key is ``key`` and value is in ``values``.

    Null for a null map, empty when nothing matches.
    """
    return F.map_filter(_col(tags), lambda k, v: (k == F.lit(key)) & v.isin(list(values)))


def tag_count(tags: str | Column = "tags") -> Column:
    """Number of entries; null for a null map."""
    t = _col(tags)
    return F.when(t.isNull(), F.lit(None).cast("int")).otherwise(F.size(t))


def tags_empty(tags: str | Column = "tags") -> Column:
    """True for a null or empty map."""
    t = _col(tags)
    return t.isNull() | (F.size(t) == 0)
