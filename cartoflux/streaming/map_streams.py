"""Incremental versions of the map jobs on Structured Streaming.

* :func:`run_extraction_stream` - snapshot files arrive in a folder; medical way
  references and medical nodes meet in a stream-stream inner join (a reference
  seen before or after its node still matches), nodes in the box pass straight
  through, and rows are appended exactly once to a Parquet table.  The join
  state holds medical ways and medical nodes only.
* :func:`run_counts_stream` - reads that table as a stream (the file sink's log
  makes every committed file visible exactly once), rounds coordinates to
  floats, assigns counties through a stream-static join with the broadcast
  region index and keeps running counts per county in the state store; each
  micro-batch replaces the counts table with the current totals.
* :func:`run_history_stream` - history rows in any order; each micro-batch writes
  its row of highest version per entity (deletions included, so a deletion
  arriving first keeps older versions out), and periodic compaction folds the
  batches into a base.  Nothing is held in a state store.

All progress and state live in checkpoint folders below the shared checkpoint
root; a stopped query restarts from its checkpoint with nothing lost or
applied twice.  ``availableNow`` triggers process what has arrived and stop.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartoflux.operators import density as dn
from cartoflux.operators import extraction as ex
from cartoflux.operators import spatial as sp
from cartoflux.operators.history import ENTITY_KEY
from cartoflux.sources.tables import MAP_ENTITY_SCHEMA, table_format, table_path


def read_stream(spark: SparkSession, path: str, schema=MAP_ENTITY_SCHEMA, max_files: int | None = None) -> DataFrame:
    """Files of the session's table format under ``path`` (a folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(table_format(spark)).load(path)


def table_glob(spark: SparkSession, root: str, name: str) -> str:
    """A glob that matches a table stored as ``<root>/<name>.<format>``, file or folder."""
    path = table_path(root, name, table_format(spark))
    return f"{path[:-1]}[{path[-1]}]"


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def run_extraction_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None, once: bool = True
) -> StreamingQuery:
    """Start (and with ``once``, finish) the extraction stream from ``source`` into table ``out``."""
    entities = read_stream(spark, source, max_files=max_files)
    points = ex.extract_facilities(entities)
    writer = points.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if once:
        return _run(writer.trigger(availableNow=True).start(out))
    return writer.start(out)


def _replace_table(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_counts_stream(
    spark: SparkSession,
    points_table: str,
    regions: DataFrame,
    out: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Running facility counts per county from the extraction table, as a stream."""
    schema = ex.extract_facilities(spark.createDataFrame([], MAP_ENTITY_SCHEMA)).schema
    points = spark.readStream.schema(schema).parquet(points_table)
    assigned = sp.assign_regions(ex.coordinates_to_float(points), regions)
    counts = dn.count_by_region(assigned)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(out))
    )
    if once:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()


def _changes_path(table: str) -> str:
    return f"{table.rstrip('/')}/_changes"


def _bases_path(table: str) -> str:
    return f"{table.rstrip('/')}/_base"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Highest version per entity, deletions kept as rows."""
    others = [c for c in columns if c not in ENTITY_KEY]
    latest = rows.groupBy(*ENTITY_KEY).agg(F.max_by(F.struct(*others), F.col("version")).alias("_row"))
    return latest.select(*ENTITY_KEY, "_row.*").select(*columns)


def _base_and_changes(spark: SparkSession, table: str, upto: int | None = None):
    """The newest compacted base (at most ``upto``) and the change batches after it."""
    bases = _read_or_none(spark, _bases_path(table))
    changes = _read_or_none(spark, _changes_path(table))
    if upto is not None and changes is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    base_id = None
    if bases is not None:
        candidates = bases if upto is None else bases.where(F.col("upto") <= upto)
        base_id = candidates.agg(F.max("upto")).first()[0]
    base = None if base_id is None else bases.where(F.col("upto") == base_id).drop("upto")
    if changes is not None and base_id is not None:
        changes = changes.where(F.col("batch_id") > base_id)
    if changes is not None:
        changes = changes.drop("batch_id")
    return base, changes


def read_snapshot(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """The live entities of a snapshot table kept by :func:`run_history_stream`."""
    columns = columns or MAP_ENTITY_SCHEMA.fieldNames()
    base, changes = _base_and_changes(spark, table)
    parts = [d.select(*columns) for d in (base, changes) if d is not None]
    if not parts:
        return spark.createDataFrame([], MAP_ENTITY_SCHEMA).select(*columns)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest_rows(rows, columns).where(F.col("visible"))


def _upsert_changes(table: str, columns: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _latest_rows(batch, columns).write.mode("overwrite").parquet(f"{_changes_path(table)}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            base, changes = _base_and_changes(spark, table, upto=batch_id)
            parts = [d.select(*columns) for d in (base, changes) if d is not None]
            rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            _latest_rows(rows, columns).write.mode("overwrite").parquet(f"{_bases_path(table)}/upto={batch_id}")

    return write


def run_history_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep the snapshot table ``out`` up to date from streamed history rows.

    Each micro-batch is reduced to its highest version per entity and written as that
    batch's change set, deletions included; a batch replayed after a restart replaces
    its own.  Every ``compact_every`` batches the latest base and the changes since
    are merged into a new base; folders that it covers are no longer read and may be
    removed by whoever keeps the table.  Read the live snapshot with
    :func:`read_snapshot`.
    """
    history = read_stream(spark, source, max_files=max_files)
    writer = history.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _upsert_changes(out, history.columns, compact_every)
    )
    if once:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()
