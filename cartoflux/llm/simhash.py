"""Near-duplicate groups by SimHash fingerprints and a vantage-point tree.

Fingerprints closer than a few bits are found exactly.  Their bits are cut into two
more parts than may differ, so close fingerprints are at distance zero in at least two
parts and meet in the block of those; blocks stay small as the corpus grows.  A block
that is large all the same is split by a vantage-point tree: every fingerprint
lives in one shard and also visits the shards that its search ball overlaps by the
triangle inequality.  Blocks and shards are searched with trees of their own and return
links that span their groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflux.llm.common import LAST, send_if_small, stage
from cartoflux.operators.components import connected_components
from cartoflux.session import ship_package

SAMPLE_ROWS = 8192  # fingerprints that shape the shard tree
SHARD_ROWS = 40_000  # fingerprints that a task searches together; larger blocks are split
LEAF_ROWS = 256  # fingerprints compared directly, without a tree
SHARED_PARTS = 2  # parts in which the fingerprints of a block agree
PAIR_BLOCK = 1 << 20  # comparisons held in memory at once
HASH_BLOCK = 1 << 16  # shingle hashes whose bits are counted at once


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, as a signed integer.

    A-Z are lower-cased.  Shingles repeat as often as they occur; a text shorter
    than one shingle is hashed whole and a text without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASH_BLOCK):
        spans = zip(starts[at : at + HASH_BLOCK].tolist(), ends[at : at + HASH_BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every row of ``doc_id`` and ``text``; the key is a hash of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for text in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(prints, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text_key", "fingerprint"])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def build_shards(sample: np.ndarray, shards: int) -> tuple:
    """A tree of ``(vantage, radius, inside, outside)`` with about ``shards`` leaves.

    Of a few candidate vantage points the one whose distances spread most is
    taken, at its median distance.  Leaves are shard numbers in order.
    """
    numbers = iter(range(1 << 62))

    def grow(points: np.ndarray, leaves: int):
        if leaves > 1 and len(points) > 1:
            step = max(1, len(points) // 16)
            vantage = max(points[::step], key=lambda v: _distance(points, v).std())
            away = _distance(points, vantage)
            radius = int(np.median(away))
            near = away <= radius
            if near.all():
                radius -= 1
                near = away <= radius
            if near.any():
                return (vantage, radius, grow(points[near], leaves - leaves // 2), grow(points[~near], leaves // 2))
        return next(numbers)

    return grow(sample, shards)


def route(tree, points: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(shard, row, home)``: which points live in a shard or must visit it.

    A point visits only shards numbered above its home, so a close pair in two
    shards meets exactly once.
    """

    def walk(node, rows: np.ndarray, home: np.ndarray):
        if not len(rows):
            return
        if not isinstance(node, tuple):
            yield node, rows, home
            return
        vantage, radius, inside, outside = node
        away = _distance(points[rows], vantage).astype(np.int64)
        near = away <= radius
        # A visitor comes from a lower shard, so it never turns back to lower ones.
        go = np.where(home, near, away <= radius + bits)
        yield from walk(inside, rows[go], home[go])
        go = away > radius - bits
        yield from walk(outside, rows[go], (home & ~near)[go])

    yield from walk(tree, np.arange(len(points)), np.ones(len(points), bool))


class _Forest:
    """Union-find over array positions, merged a block of links at a time."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        up = self.parent[nodes]
        while True:
            higher = self.parent[up]
            if np.array_equal(higher, up):
                self.parent[nodes] = up
                return up
            up = higher

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.roots(a), self.roots(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.parent, np.maximum(ra, rb), np.minimum(ra, rb))


def link_within(points: np.ndarray, home: np.ndarray, bits: int) -> np.ndarray:
    """For each point the position of its group's first point in this shard.

    Points at most ``bits`` apart are linked when at least one of them is at
    home here.  A vantage-point tree over the home points prunes the search.
    """
    forest = _Forest(len(points))

    def search(base: np.ndarray, seekers: np.ndarray):
        if not len(base) or not len(seekers):
            return
        if len(base) > LEAF_ROWS:
            vantage = points[base[len(base) // 2]]
            away, theirs = _distance(points[base], vantage), _distance(points[seekers], vantage).astype(np.int64)
            radius = int(np.median(away))
            near = away <= radius
            if near.all():
                radius -= 1
                near = away <= radius
            if near.any():
                search(base[near], seekers[theirs <= radius + bits])
                search(base[~near], seekers[theirs > radius - bits])
                return
        step = max(1, PAIR_BLOCK // len(base))
        for at in range(0, len(seekers), step):
            part = seekers[at : at + step]
            close = np.bitwise_count(points[part][:, None] ^ points[base][None, :]) <= bits
            i, j = np.nonzero(close)
            forest.link(part[i], base[j])

    search(np.flatnonzero(home), np.arange(len(points)))
    return forest.roots(np.arange(len(points)))


def block_masks(bits: int) -> list[int]:
    """Masks, as signed integers, of which at least one hides all differences of up to ``bits`` bits."""
    parts = min(64, bits + SHARED_PARTS)
    edges = [64 * i // parts for i in range(parts + 1)]
    spans = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(sum(own)).view(np.int64)) for own in combinations(spans, max(0, parts - bits))]


def link_blocks(points: np.ndarray, block: np.ndarray, home: np.ndarray, bits: int) -> np.ndarray:
    """For each point the position of its group's first point, where only points of one ``block`` are linked.

    ``block`` is ascending.
    """
    forest = _Forest(len(points))
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]][: len(block)])
    sizes = np.diff(np.append(starts, len(block)))
    for start, size in zip(starts[sizes > LEAF_ROWS].tolist(), sizes[sizes > LEAF_ROWS].tolist()):
        own = slice(start, start + size)
        forest.parent[own] = start + link_within(points[own], home[own], bits)
    # All small blocks at once: each point meets the next one, the one after it, and so on.
    left = np.repeat(np.where(sizes > LEAF_ROWS, 0, starts + sizes), sizes)
    rows = np.arange(len(points))
    for step in range(1, LEAF_ROWS):
        rows = rows[rows + step < left[rows]]
        if not len(rows):
            break
        near = np.bitwise_count(points[rows] ^ points[rows + step]) <= bits
        near &= home[rows] | home[rows + step]
        forest.link(rows[near], rows[near] + step)
    return forest.roots(np.arange(len(points)))


def near_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``bits`` apart.

    ``prints`` has one row per distinct ``fingerprint``.  The result spans the
    groups: two fingerprints are connected by its links exactly when a chain of
    close fingerprints joins them.
    """
    spark = prints.sparkSession
    ship_package(spark)
    masks, total = block_masks(bits), prints.count()
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
    blocks = prints.select("fingerprint", F.explode(F.array(*keys)).alias("block"))
    large = stage(blocks.groupBy("block").count().where(F.col("count") > SHARD_ROWS).select("block"), "large_blocks")
    sent = send_if_small(large, F.lit(16))

    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_ROWS).select("fingerprint").collect()]
    tree = build_shards(np.array(sample, np.int64).view(np.uint64), max(1, -(-total // SHARD_ROWS)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, block = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            for shard, rows, home in route(tree, points.view(np.uint64), bits):
                columns = [pa.array(points[rows]), pa.array(block[rows]), pa.array(np.full(len(rows), shard)), pa.array(home)]
                yield pa.record_batch(columns, ["fingerprint", "block", "shard", "home"])

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block", kind="stable")
        points = group["fingerprint"].to_numpy(np.int64)
        root = link_blocks(points.view(np.uint64), group["block"].to_numpy(np.int64), group["home"].to_numpy(bool), bits)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": points[moved], "b": points[root[moved]]})

    tasks = -(-total * len(masks) // SHARD_ROWS) + 1
    small = blocks.join(sent, "block", "left_anti").select(
        "fingerprint", "block", F.pmod("block", F.lit(tasks)).alias("task"), F.lit(True).alias("home")
    )
    parts = blocks.join(sent, "block", "left_semi").select("fingerprint", "block").mapInArrow(
        split, "fingerprint bigint, block bigint, shard bigint, home boolean"
    )
    parts = parts.select("fingerprint", "block", F.xxhash64("block", "shard").alias("task"), "home")
    return small.unionAll(parts).groupBy("task").applyInPandas(search, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """Every row's ``doc_id``, ``text_key``, ``fingerprint``, ``label`` of its group and ``component_id``."""
    prints = stage(with_fingerprints(docs, shingle), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct")
    labels = connected_components(near_links(distinct, bits))
    group = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("label", "fingerprint").alias("label")
    )
    group = stage(group, "groups")
    smallest = group.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    return prints.join(group.join(smallest, "label").select("fingerprint", "label", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``bits`` bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Null and empty texts
    have fingerprint zero and are grouped like any other; rows without a
    ``doc_id`` are grouped but never name a group (null if none of it has one).
    """
    return _grouped(docs, shingle, bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Rows without a ``doc_id`` stay only where their group has no other.  Of several
    rows with the smallest ``doc_id`` one stays.
    """
    key = F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text_key")
    rows = stage(_grouped(docs.select("doc_id", "text"), shingle, bits).select("label", key.alias("key")), "grouped")
    copies = rows.groupBy("label", "key").count()
    best = rows.groupBy("label").agg(F.min("key").alias("best"))
    # Rows to take out, and kept rows that occur several times; all others just pass.
    special = copies.join(best, "label").select("key.*", (F.col("key") == F.col("best")).alias("kept"), "count")
    special = stage(special.where("NOT kept OR count > 1"), "special")
    out = send_if_small(special, F.lit(48))
    marked = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("text_key")
    )
    once = marked.join(out, ["doc", "text_key"], "left_anti")
    repeated = marked.join(send_if_small(special.where("kept"), F.lit(48)), ["doc", "text_key"], "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc", "text_key"])).select("row.*")
