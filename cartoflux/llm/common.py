"""Pieces shared by the corpus operators: word rule, staging, table access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.session import shared_path

# A word is a maximal run of anything but space, tab, line feed, vertical tab,
# form feed and carriage return.  ``bytes.split()`` follows the same rule.
WORD = r"[^\x20\x09-\x0D]+"
END = "E"  # stands for a text's end; lower-cased words hold no capital letter
TEXT_BLOCK = 1 << 20  # bytes of text split into words together
LAST = 0x7FFFFFFFFFFFFFFF  # where rows without an id are sorted
BROADCAST_BYTES = 32 << 20  # largest measured table that is sent to every executor
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The given columns of ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, so later jobs neither recompute the input nor depend on
    an executor that may be lost.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_if_small(staged: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark a staged table for broadcast if the sum of ``row_bytes`` is small enough.

    A small side then meets large texts without moving them; beyond the bound Spark
    joins by shuffling both sides, with the same result.
    """
    size = staged.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(staged) if size <= BROADCAST_BYTES else staged


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII values take the fast path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def hash_bucket(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus`` (a missing id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int] = lambda row: 1, limit: int = 1000
) -> Iterator[pa.RecordBatch]:
    """Pack rows into Arrow batches, each ended as soon as its rows' sizes reach ``limit``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a block of texts, A-Z lower-cased and an end after each text, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), END, " "))
    words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "")
    return words.filter(real), np.bincount(owner[real.to_numpy(zero_copy_only=False)], minlength=len(texts))


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = TEXT_BLOCK) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index("text"))), 0)
        group = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)
