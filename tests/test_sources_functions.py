"""LibSVM text files and lookups and ORC tables."""

from __future__ import annotations

import os

from cartoflux.operators.lookup import with_lookup
from cartoflux.plans import facilities
from cartoflux.sources.tables import FORMAT_KEY


def test_lookup_keeps_rows(spark):
    # Made-up codes for the test, one of them twice.
    table = spark.createDataFrame([("06", "California", 2), ("06", "Calif.", 1), ("36", "New York", 3), (None, "x", 0)], "code string, name string, n int")
    df = spark.createDataFrame([("06",), ("36",), ("36",), ("99",), (None,)], "code string")
    got = sorted(map(tuple, with_lookup(df, table, "code", {"state": "name"}, "n").collect()), key=str)
    assert got == sorted([("06", "Calif."), ("36", "New York"), ("36", "New York"), ("99", None), (None, None)], key=str)


def test_tables_as_orc(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/map_entities.parquet").write.orc(f"{scratch_dir}/map_entities.orc")
    want = facilities.facility_extraction_distinct(spark, sf001).select("type", "id").collect()
    spark.conf.set(FORMAT_KEY, "orc")
    try:
        got = facilities.facility_extraction_distinct(spark, scratch_dir).select("type", "id").collect()
    finally:
        spark.conf.unset(FORMAT_KEY)
    assert sorted(got) == sorted(want)
