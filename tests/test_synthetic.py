"""Generated columns, clocks, zone offsets and temperature ranks."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cartoflux.functions import random as rnd
from cartoflux.plans import synthetic as sy
from oracle import assert_same

CASES = ["readings_sign_label", "readings_temperature_rank", "readings_rank_top20", "readings_top_per_country"]


@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb(spark, sf001, name):
    assert_same(getattr(sy, name)(spark, sf001), sf001, getattr(sy, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(sy, name)(spark, odd_dir), odd_dir, getattr(sy, name.upper() + "_SQL"))


N = 100_000


@pytest.fixture(scope="module")
def generated(spark):
    ids = sy.id_range(spark, N, 7)
    return sy.with_draws(ids).withColumns({
        "country": rnd.random_country(3),
        "temperature": rnd.random_temperature(3),
        "uuid": rnd.random_uuid(3),
        "words": rnd.random_letters(3),
    }).cache()


def test_draws_do_not_depend_on_slicing(spark):
    a = sy.with_draws(sy.id_range(spark, 5000, 3)).orderBy("id").collect()
    b = sy.with_draws(sy.id_range(spark, 5000, 11)).orderBy("id").collect()
    assert a == b


def test_uniform_and_normal_moments(generated):
    s = generated.agg(
        F.avg("uniform"), F.avg("biguniform"), F.corr("uniform", "biguniform"),
        F.avg("normal"), F.stddev("normal"), F.avg("bignormal"), F.stddev("bignormal"),
        F.avg((F.abs("normal") < 1.96).cast("double")), F.corr("normal", "bignormal"),
        F.min("uniform"), F.max("uniform"),
    ).first()
    assert abs(s[0] - 0.5) < 0.005 and abs(s[1] - 0.5) < 0.005 and abs(s[2]) < 0.01
    assert abs(s[3]) < 0.01 and abs(s[4] - 1) < 0.01 and abs(s[5]) < 0.01 and abs(s[6] - 1) < 0.01
    assert abs(s[7] - 0.95) < 0.005 and abs(s[8]) < 0.01
    assert 0 <= s[9] and s[10] < 1
    tenths = generated.groupBy(F.floor(F.col("uniform") * 10)).count().collect()
    assert len(tenths) == 10 and all(0.09 * N <= r["count"] <= 0.11 * N for r in tenths)


def test_country_and_temperature(generated):
    shares = {r["country"]: r["count"] / N for r in generated.groupBy("country").count().collect()}
    assert set(shares) == set(rnd.COUNTRIES)
    assert all(abs(v - 1 / 15) < 0.005 for v in shares.values())
    temps = {r["temperature"]: r["count"] for r in generated.groupBy("temperature").count().collect()}
    assert set(temps) == set(range(-88, 135))
    assert all(abs(c / N - 1 / 223) < 0.2 / 223 for c in temps.values())
    mean = generated.agg(F.avg("temperature")).first()[0]
    assert abs(mean - 23) < 0.5


def test_uuid_format_and_spread(generated):
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    sample = [r["uuid"] for r in generated.select("uuid").limit(2000).collect()]
    assert all(pattern.match(u) for u in sample)
    assert generated.select("uuid").distinct().count() == N
    pos = generated.groupBy(F.substring("uuid", 1, 1).alias("c")).count().collect()
    assert len(pos) == 16 and all(abs(r["count"] / N - 1 / 16) < 0.1 / 16 for r in pos)


def test_letters(generated):
    sample = generated.select("words").limit(10000)
    assert sample.where(~F.col("words").rlike("^[A-Za-z]{100}$")).count() == 0
    chars = sample.select(F.explode(F.split("words", "")).alias("c")).groupBy("c").count().collect()
    total = 10000 * 100
    assert len(chars) == 52 and all(abs(r["count"] / total - 1 / 52) < 0.05 / 52 for r in chars)


@pytest.mark.parametrize(
    "local, seconds, text",
    [("1883-11-10T00:00:00", -28378, "-07:52:58"), ("2024-03-10T02:30:00", -28800, "-08:00"),
     ("2024-11-03T01:30:00", -25200, "-07:00")],
)
def test_zone_offsets(spark, sf001, local, seconds, text):
    row = sy.zone_offset_text(spark, sf001, local_time=local).first()
    assert (row["offset_seconds"], row["offset_text"]) == (seconds, text)


def test_zone_offset_utc_is_z(spark, sf001):
    assert sy.zone_offset_text(spark, sf001, zone="UTC").first()["offset_text"] == "Z"


def test_clock_columns(spark, sf001):
    clock = dt.datetime(2024, 3, 10, 10, 30, 5, 990000, tzinfo=dt.timezone.utc)
    df = sy.query_clock_columns(spark, sf001, clock, "America/Los_Angeles")
    assert df.count() == spark.read.parquet(f"{sf001}/readings.parquet").count()
    got = df.select("date", "timestamp", "timezone").distinct().collect()
    assert [tuple(r) for r in got] == [("2024-03-10", "2024-03-10 03:30:05", "America/Los_Angeles")]


def test_sql_generator_functions(spark, sf001):
    df = sy.sql_generator_functions(spark, sf001).cache()
    n = spark.read.parquet(f"{sf001}/readings.parquet").count()
    assert df.count() == n and df.select("id").distinct().count() == n
    assert df.where(F.col("offset") != "-07:52:58").count() == 0
    assert df.select("uuid").distinct().count() == n
    assert df.where(~F.col("words").rlike("^[A-Za-z]{100}$")).count() == 0
    assert df.where(~F.col("country").isin(*rnd.COUNTRIES)).count() == 0
    assert df.where((F.col("temperature") < -88) | (F.col("temperature") > 134)).count() == 0
    twice = spark.sql("SELECT t, t AS u FROM (SELECT randomTemperature() AS t FROM range(100))")
    assert twice.where("t != u").count() == 0


def test_synthetic_ranking(spark, sf001):
    clock = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    top = sy.synthetic_ranking(spark, sf001, instant=clock, zone="UTC")
    rows = top.collect()
    assert len(rows) == 20
    assert len(top.columns) == 15
    ranks = [(-r["rank"], r["id"]) for r in rows]
    assert ranks == sorted(ranks)
    assert {r["strangeTimeZoneOffset"] for r in rows} == {"-07:52:58"}
    assert {r["date"] for r in rows} == {"2024-01-02"}
    again = sy.synthetic_ranking(spark, sf001, instant=clock, zone="UTC").collect()
    assert rows == again


def test_ranks_by_distributed_prefix_sum(spark, sf001):
    from cartoflux.operators import ranking

    df = spark.read.parquet(f"{sf001}/readings.parquet").select("id", "country", "temperature")
    values = [(r["country"], r["temperature"]) for r in df.collect()]
    for descending in (False, True):
        got = {(r["country"], r["temperature"]): r["rank"] for r in ranking.value_ranks(df, "country", "temperature", descending).collect()}
        want = {}
        for country in {c for c, _ in values}:
            ordered = sorted((t for c, t in values if c == country), reverse=descending)
            for place, t in reversed(list(enumerate(ordered, start=1))):
                want[country, t] = place
        assert got == want


def test_sql_generators_repeat_and_vary(spark, sf001):
    one, two = (
        sy.sql_generator_functions(spark, sf001).select("id", "country", "temperature").orderBy("id").collect() for _ in range(2)
    )
    assert one == two
    assert len({r["country"] for r in one}) == 15
