"""Seeded random columns that do not depend on how the work is split.

Spark's ``rand(seed)`` seeds each partition separately, so its values change
with the partitioning.  Here every draw is a pure function of
``(seed, stream, row id[, position])`` through the native 64-bit xxHash:
the same ids and seeds give the same values on any cluster layout, and the
whole computation stays inside generated JVM code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifteen country names drawn by the synthetic generator, in their listed order.
COUNTRIES = (
    "China", "Japan", "Korea", "Russia", "Austria", "India", "Singapore", "Nigeria",
    "Germany", "Sweden", "London", "Rwanda", "United States", "Mexico", "Peru",
)
# ASCII letters used for random words: upper case, then lower case.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
TEMPERATURE_MIN = -88
TEMPERATURE_MAX = 134

_TWO_52 = float(2**52)  # with the half added, the highest value still lies below 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bits(seed: int, stream: str, key: str | Column, *more: Column) -> Column:
    """A 64-bit hash of the seed, a stream name and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(stream), _col(key), *more)


def uniform(seed: int, key: str | Column = "id", stream: str = "uniform", *more: Column) -> Column:
    """Uniform double in (0, 1): the hash's top 52 bits, centred in their slot."""
    bits = F.shiftrightunsigned(hash_bits(seed, stream, key, *more), 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, key: str | Column = "id", stream: str = "normal") -> Column:
    """Standard normal double by the Box-Muller transform of two independent uniforms."""
    u1 = uniform(seed, key, stream + ":r")
    u2 = uniform(seed, key, stream + ":t")
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def pick(values: Sequence[str], seed: int, key: str | Column = "id", stream: str = "pick") -> Column:
    """One of ``values``, each equally likely."""
    idx = F.floor(uniform(seed, key, stream) * F.lit(len(values))).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def uniform_int(low: int, high: int, seed: int, key: str | Column = "id", stream: str = "int") -> Column:
    """Integer in ``[low, high]``, both ends included, each equally likely."""
    span = high - low + 1
    return (F.floor(uniform(seed, key, stream) * F.lit(span)) + F.lit(low)).cast("int")


def random_country(seed: int, key: str | Column = "id") -> Column:
    """One of the fifteen country names, each equally likely."""
    return pick(COUNTRIES, seed, key, "country")


def random_temperature(seed: int, key: str | Column = "id") -> Column:
    """An integer temperature from -88 to 134, each equally likely."""
    return uniform_int(TEMPERATURE_MIN, TEMPERATURE_MAX, seed, key, "temperature")


def random_letters(seed: int, key: str | Column = "id", length: int = 100) -> Column:
    """``length`` letters from A-Z and a-z, one independent draw per position."""
    alphabet = F.lit(LETTERS)
    k = _col(key)
    chars = F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda i: F.substring(
            alphabet,
            (F.floor(uniform(seed, k, "letters", i) * F.lit(len(LETTERS))) + 1).cast("int"),
            1,
        ),
    )
    return F.array_join(chars, "")


def _hex16(h: Column) -> Column:
    return F.lpad(F.lower(F.hex(h)), 16, "0")


def random_uuid(seed: int, key: str | Column = "id") -> Column:
    """A version-4 UUID: 122 hashed bits, version nibble 4, variant 8, 9, a or b."""
    hi = _hex16(hash_bits(seed, "uuid:hi", key))
    lo = _hex16(hash_bits(seed, "uuid:lo", key))
    variant = F.substring(
        F.lit("89ab"),
        (F.pmod(F.conv(F.substring(lo, 1, 1), 16, 10).cast("int"), F.lit(4)) + 1),
        1,
    )
    return F.concat_ws(
        "-",
        F.substring(hi, 1, 8),
        F.substring(hi, 9, 4),
        F.concat(F.lit("4"), F.substring(hi, 14, 3)),
        F.concat(variant, F.substring(lo, 2, 3)),
        F.substring(lo, 5, 12),
    )
