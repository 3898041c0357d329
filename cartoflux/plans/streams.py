"""Streaming map jobs over a table folder, run until the arrived files are processed.

Each job reads its input table's files as a stream, keeps progress and state in
checkpoint folders below the shared checkpoint root (or the ones given), and
returns the resulting table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartoflux.session import shared_path
from cartoflux.sources import tables
from cartoflux.streaming import map_streams as ms


def facility_extraction_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Extraction rows appended incrementally from the snapshot files."""
    out = out or shared_path(spark, "streams", "facilities")
    checkpoint = checkpoint or f"{out}_checkpoint"
    ms.run_extraction_stream(spark, ms.table_glob(spark, root, "map_entities"), out, checkpoint)
    return spark.read.parquet(out)


def facility_counts_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Facility counts per county maintained from the streamed extraction table."""
    base = out or shared_path(spark, "streams", "facility_counts")
    points = f"{base}_points"
    ms.run_extraction_stream(spark, ms.table_glob(spark, root, "map_entities"), points, f"{points}_checkpoint")
    counts_checkpoint = checkpoint or f"{base}_checkpoint"
    ms.run_counts_stream(spark, points, tables.county_shapes(spark, root), base, counts_checkpoint)
    return spark.read.parquet(base)


def history_latest_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The current snapshot kept up to date from streamed full-history rows."""
    out = out or shared_path(spark, "streams", "snapshot")
    checkpoint = checkpoint or f"{out}_checkpoint"
    ms.run_history_stream(spark, ms.table_glob(spark, root, "map_history"), out, checkpoint)
    return ms.read_snapshot(spark, out)
