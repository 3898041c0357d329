"""Snapshot rebuild from history, batch and streaming, with restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartoflux.plans import density as de
from cartoflux.plans import facilities as fa
from cartoflux.plans import history as hi
from cartoflux.plans import streams
from cartoflux.sources import tables
from cartoflux.streaming import map_streams as ms
from oracle import assert_same


def test_latest_versions(spark, sf001, scratch_dir):
    df = hi.history_latest_versions(spark, sf001, out=os.path.join(scratch_dir, "snap"))
    assert_same(df, sf001, hi.HISTORY_LATEST_VERSIONS_SQL)


def test_latest_versions_odd(spark, odd_dir, scratch_dir):
    df = hi.history_latest_versions(spark, odd_dir, out=os.path.join(scratch_dir, "snap"))
    assert_same(df, odd_dir, hi.HISTORY_LATEST_VERSIONS_SQL)


def test_change_summary(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same(hi.history_change_summary(spark, root), root, hi.HISTORY_CHANGE_SUMMARY_SQL)


def _land_in_parts(df, folder, parts, order):
    """Write ``df`` as ``parts`` files arriving one per folder, in a shuffled order."""
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"arrival={p:02d}")
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_arrival(src, landing, name):
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(landing, f"{name}-{f}"))


def test_extraction_stream_with_restart(spark, sf001, scratch_dir):
    parts = _land_in_parts(tables.map_entities(spark, sf001), os.path.join(scratch_dir, "parts"), 4, ["type", "id"])
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, part in enumerate(parts[:2]):
        _copy_arrival(part, landing, f"a{i}")
    ms.run_extraction_stream(spark, landing, out, ck)
    first = spark.read.parquet(out).count()
    for i, part in enumerate(parts[2:], start=2):
        _copy_arrival(part, landing, f"a{i}")
    ms.run_extraction_stream(spark, landing, out, ck)
    ms.run_extraction_stream(spark, landing, out, ck)
    result = spark.read.parquet(out)
    assert result.count() >= first
    assert_same(result, sf001, fa.FACILITY_EXTRACTION_SQL)


def test_history_stream_out_of_order(spark, sf001, scratch_dir):
    parts = _land_in_parts(tables.map_history(spark, sf001), os.path.join(scratch_dir, "parts"), 5, ["version", "id"])
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, part in enumerate(reversed(parts)):
        _copy_arrival(part, landing, f"h{i}")
        ms.run_history_stream(spark, landing, out, ck, compact_every=2)
    assert os.path.exists(os.path.join(out, "_base"))
    assert not any(name.startswith("state") for name in os.listdir(ck))
    assert_same(ms.read_snapshot(spark, out), sf001, hi.HISTORY_LATEST_VERSIONS_SQL)


def test_counts_stream_with_restart(spark, sf001, scratch_dir):
    parts = _land_in_parts(tables.map_entities(spark, sf001), os.path.join(scratch_dir, "parts"), 2, ["type", "id"])
    landing, points, counts = (os.path.join(scratch_dir, name) for name in ("landing", "points", "counts"))
    for i, part in enumerate(parts):
        _copy_arrival(part, landing, f"a{i}")
        ms.run_extraction_stream(spark, landing, points, f"{points}_ck")
        ms.run_counts_stream(spark, points, tables.county_shapes(spark, sf001), counts, f"{counts}_ck")
    assert_same(spark.read.parquet(counts), sf001, de.FACILITY_COUNT_BY_REGION_SQL)


def test_registered_streams(spark, sf001, scratch_dir):
    df = streams.facility_counts_stream(spark, sf001, out=os.path.join(scratch_dir, "counts"))
    assert_same(df, sf001, de.FACILITY_COUNT_BY_REGION_SQL)
    snap = streams.history_latest_stream(spark, sf001, out=os.path.join(scratch_dir, "snap"))
    assert_same(snap, sf001, hi.HISTORY_LATEST_VERSIONS_SQL)
