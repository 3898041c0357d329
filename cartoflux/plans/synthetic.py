"""Synthetic readings: generated rows, clock columns, zone offsets and temperature ranks.

Generated data is one row per id ``0..n-1``, n being the row count of the
readings table, built with ``spark.range`` in as many slices as asked.  Every
random column is a seeded hash of the id, so the rows do not depend on the
slicing.  Ranks are computed by :mod:`cartoflux.operators.ranking`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.functions import clock
from cartoflux.functions import random as rnd
from cartoflux.operators import ranking
from cartoflux.sinks.preview import preview
from cartoflux.session import shared_path
from cartoflux.sources import tables

UNIFORM_SEED = 10
BIGUNIFORM_SEED = 50
DEFAULT_SEED = 7


ROWS_PER_SLICE = 1_000_000


def default_slices(spark: SparkSession, n: int) -> int:
    """Enough slices to keep every core busy and each slice near a million rows."""
    return max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_SLICE))


def id_range(spark: SparkSession, n: int, slices: int | None = None) -> DataFrame:
    """Ids ``0..n-1`` as column ``id`` in ``slices`` partitions (by default sized to ``n``)."""
    return spark.range(0, n, 1, slices or default_slices(spark, n))


def readings_count(spark: SparkSession, root: str) -> int:
    """Row count of the readings table (answered from Parquet footers)."""
    return tables.readings(spark, root).count()


def synthetic_id_range(spark: SparkSession, root: str, slices: int | None = None) -> DataFrame:
    """Ids 0..n-1, n being the row count of the readings table."""
    return id_range(spark, readings_count(spark, root), slices)


def with_draws(ids: DataFrame, uniform_seed: int = UNIFORM_SEED, biguniform_seed: int = BIGUNIFORM_SEED) -> DataFrame:
    """Add ``uniform``, ``biguniform``, ``normal`` and ``bignormal`` columns."""
    return ids.withColumns(
        {
            "uniform": rnd.uniform(uniform_seed),
            "biguniform": rnd.uniform(biguniform_seed),
            "normal": rnd.normal(uniform_seed),
            "bignormal": rnd.normal(biguniform_seed),
        }
    )


def uniform_draws(spark: SparkSession, root: str) -> DataFrame:
    """Two seeded uniform columns (seeds 10 and 50), one row per reading."""
    return with_draws(synthetic_id_range(spark, root)).select("id", "uniform", "biguniform")


def normal_draws(spark: SparkSession, root: str) -> DataFrame:
    """Two seeded standard normal columns (seeds 10 and 50), one row per reading."""
    return with_draws(synthetic_id_range(spark, root)).select("id", "normal", "bignormal")


def random_country(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A uniform pick from the fifteen country names per generated row."""
    return synthetic_id_range(spark, root).select("id", rnd.random_country(seed).alias("country"))


def random_temperature(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A uniform integer from -88 to 134 per generated row."""
    return synthetic_id_range(spark, root).select("id", rnd.random_temperature(seed).alias("temperature"))


def random_uuids(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A version-4 UUID per generated row."""
    return synthetic_id_range(spark, root).select("id", rnd.random_uuid(seed).alias("uuid"))


def random_letters(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One hundred random ASCII letters per generated row."""
    return synthetic_id_range(spark, root).select("id", rnd.random_letters(seed).alias("words"))


def _session_zone(spark: SparkSession, zone: str | None) -> str:
    return zone or spark.conf.get("spark.sql.session.timeZone")


def query_clock_columns(
    spark: SparkSession, root: str, instant: dt.datetime | None = None, zone: str | None = None
) -> DataFrame:
    """Every reading's id with the clock's local date, time and zone id as text."""
    instant = instant or dt.datetime.now(dt.timezone.utc)
    zone = _session_zone(spark, zone)
    return tables.readings(spark, root).select(
        "id",
        clock.clock_date(instant, zone).alias("date"),
        clock.clock_time(instant, zone).alias("timestamp"),
        F.lit(zone).alias("timezone"),
    )


def zone_offset_text(
    spark: SparkSession,
    root: str,
    zone: str = clock.HISTORIC_ZONE,
    local_time: str = clock.HISTORIC_LOCAL_TIME,
) -> DataFrame:
    """Every reading's id with the zone's UTC offset at a local time, in seconds and as text."""
    seconds = clock.zone_offset_seconds(zone, local_time)
    return tables.readings(spark, root).select(
        "id",
        F.lit(zone).alias("zone"),
        F.lit(local_time).alias("local_time"),
        seconds.alias("offset_seconds"),
        clock.offset_text(seconds).alias("offset_text"),
    )


def readings_sign_label(spark: SparkSession, root: str) -> DataFrame:
    """Sign label of normal * bignormal + temperature squared per reading."""
    df = tables.readings(spark, root)
    return df.select("id", ranking.sign_label("normal", "bignormal", "temperature").alias("calculation"))


READINGS_SIGN_LABEL_SQL = """
SELECT id, CASE WHEN normal * bignormal + CAST(temperature AS DOUBLE) * temperature > 0 THEN 'Positive'
                WHEN normal * bignormal + CAST(temperature AS DOUBLE) * temperature = 0 THEN 'Zero'
                ELSE 'Negative' END AS calculation
FROM readings
"""


def readings_temperature_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its rank by ascending temperature within its country."""
    df = tables.readings(spark, root).select("id", "country", "temperature")
    return ranking.with_rank(df, "country", "temperature").select("id", "country", "temperature", "rank")


READINGS_TEMPERATURE_RANK_SQL = """
SELECT id, country, temperature,
  CAST(rank() OVER (PARTITION BY country ORDER BY temperature) AS INTEGER) AS rank
FROM readings
"""


def readings_rank_top20(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The 20 readings of highest ascending-temperature rank, ties by id."""
    df = tables.readings(spark, root)
    ranked = ranking.with_rank(df, "country", "temperature").select(
        "id",
        "country",
        "temperature",
        ranking.sign_label("normal", "bignormal", "temperature").alias("calculation"),
        "rank",
    )
    return ranking.highest_ranked(ranked, n)


READINGS_RANK_TOP20_SQL = """
SELECT id, country, temperature,
  CASE WHEN normal * bignormal + CAST(temperature AS DOUBLE) * temperature > 0 THEN 'Positive'
       WHEN normal * bignormal + CAST(temperature AS DOUBLE) * temperature = 0 THEN 'Zero'
       ELSE 'Negative' END AS calculation,
  CAST(rank() OVER (PARTITION BY country ORDER BY temperature) AS INTEGER) AS rank
FROM readings
ORDER BY rank DESC, id
LIMIT 20
"""


def readings_top_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Readings ranked within the top k by descending temperature per country."""
    df = tables.readings(spark, root).select("id", "country", "temperature")
    return ranking.top_ranks(df, "country", "temperature", k, descending=True).select(
        "country", "id", "temperature", "rank"
    )


READINGS_TOP_PER_COUNTRY_SQL = """
SELECT country, id, temperature, rank FROM (
  SELECT country, id, temperature,
    CAST(rank() OVER (PARTITION BY country ORDER BY temperature DESC) AS INTEGER) AS rank
  FROM readings)
WHERE rank <= 3
"""


SYNTHETIC_COLUMNS = (
    "id", "country", "temperature", "uniform", "biguniform", "normal", "bignormal", "uuid", "words",
    "date", "timestamp", "calculation", "timezone", "strangeTimeZoneOffset",
)


def generate_readings(
    ids: DataFrame, instant: dt.datetime, zone: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The fifteen-column synthetic row for each id (without its rank)."""
    offset = clock.offset_text(clock.zone_offset_seconds(clock.HISTORIC_ZONE, clock.HISTORIC_LOCAL_TIME))
    rows = with_draws(ids).withColumns(
        {
            "country": rnd.random_country(seed),
            "temperature": rnd.random_temperature(seed),
            "uuid": rnd.random_uuid(seed),
            "words": rnd.random_letters(seed),
            "date": clock.clock_date(instant, zone),
            "timestamp": clock.clock_time(instant, zone),
            "timezone": F.lit(zone),
            "strangeTimeZoneOffset": offset,
        }
    )
    return rows.withColumn("calculation", ranking.sign_label("normal", "bignormal", "temperature")).select(
        *SYNTHETIC_COLUMNS
    )


def synthetic_ranking(
    spark: SparkSession,
    root: str,
    instant: dt.datetime | None = None,
    zone: str | None = None,
    seed: int = DEFAULT_SEED,
    n_show: int = 20,
    preview_rows: int = 20,
) -> DataFrame:
    """The whole synthetic job: generate, rank within country, keep the rows of highest rank.

    The generated rows are never materialised whole: the rank histogram and the
    final top-k both read the same deterministic generator.  The few rows kept are
    written once, for the preview and the result alike.
    """
    instant = instant or dt.datetime.now(dt.timezone.utc)
    zone = _session_zone(spark, zone)
    rows = generate_readings(synthetic_id_range(spark, root), instant, zone, seed)
    ranked = ranking.with_rank(rows, "country", "temperature").select(*SYNTHETIC_COLUMNS, "rank")
    path = shared_path(spark, "synthetic_ranking")
    ranking.highest_ranked(ranked, n_show).write.parquet(path)
    top = ranking.highest_ranked(spark.read.parquet(path), n_show)
    if preview_rows:
        preview(top, preview_rows, truncate=False)
    return top


# Zero-argument generator functions for SQL: another value in each row, the same in each run
# over equal partitions, except for UUIDs and strings, which are always new.
SQL_GENERATORS = {
    "randomUUID": ("STRING", "uuid()"),
    "randomString": (
        "STRING",
        "array_join(transform(sequence(1, 100), i -> substr('{letters}', "
        "CAST(floor(rand() * {n_letters}) AS INT) + 1, 1)), '')",
    ),
    "randomCountry": (
        "STRING",
        "element_at(array({countries}), CAST(floor(rand(11) * {n_countries}) AS INT) + 1)",
    ),
    "randomTemperature": ("INT", "CAST(floor(rand(12) * {span}) AS INT) + {low}"),
}


def register_sql_generators(spark: SparkSession) -> None:
    """Register the generator functions and ``strangeOffset()`` as session SQL functions."""
    fill = {
        "letters": rnd.LETTERS,
        "n_letters": len(rnd.LETTERS),
        "countries": ", ".join(f"'{c}'" for c in rnd.COUNTRIES),
        "n_countries": len(rnd.COUNTRIES),
        "span": rnd.TEMPERATURE_MAX - rnd.TEMPERATURE_MIN + 1,
        "low": rnd.TEMPERATURE_MIN,
    }
    for name, (rtype, body) in SQL_GENERATORS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS {rtype} "
            f"NOT DETERMINISTIC RETURN {body.format(**fill)}"
        )
    seconds = (
        f"CAST(timestampdiff(SECOND, convert_timezone('{clock.HISTORIC_ZONE}', 'UTC', "
        f"to_timestamp_ntz('{clock.HISTORIC_LOCAL_TIME}')), to_timestamp_ntz('{clock.HISTORIC_LOCAL_TIME}')) AS INT)"
    )
    text = (
        "CASE WHEN {s} = 0 THEN 'Z' ELSE concat(format_string('%s%02d:%02d', IF({s} < 0, '-', '+'), "
        "CAST(abs({s}) DIV 3600 AS INT), CAST(abs({s}) % 3600 DIV 60 AS INT)), "
        "IF(abs({s}) % 60 != 0, format_string(':%02d', CAST(abs({s}) % 60 AS INT)), '')) END"
    ).format(s=f"({seconds})")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION strangeOffset() RETURNS STRING RETURN {text}")


def sql_generator_functions(spark: SparkSession, root: str) -> DataFrame:
    """One SQL statement over ids 0..n-1 calling the five registered functions."""
    register_sql_generators(spark)
    n = readings_count(spark, root)
    return spark.sql(
        "SELECT id, randomUUID() AS uuid, randomString() AS words, randomCountry() AS country, "
        "randomTemperature() AS temperature, strangeOffset() AS offset "
        f"FROM range(0, {int(n)}, 1, {max(1, -(-int(n) // 100_000))})"
    )
