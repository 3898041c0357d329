"""The prefix trie of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node.  Its numbers over the whole subtree
are rolled up in bands of ``BAND`` depths: nodes explode only to their ancestors within
their band, the band roots then form a smaller trie that is rolled up the same way, and
the completed totals of band roots go back to the nodes of the band above.  A node is so
repeated at most ``BAND`` times, and the number of passes grows with the logarithm of the
greatest depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartoflux.llm.common import WORD, stage

BAND = 8
KEY = ["depth", "k1", "k2"]  # a node: its depth and two 64-bit hashes of its turns
RUN = 12  # ids are joined into texts in runs of 2^12


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``depth``, each turn's place in its conversation from 1, and ``slice``.

    Turns go by ``turn`` (null first), then role and text.  The table is cut into slices of
    ordered rows, which are numbered apart, so a conversation may hold any share of all turns.
    """
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    cut = stage(turns.repartitionByRange(*keys).withColumn("slice", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("conv_id", "slice").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("conv_id", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "slice").orderBy(*keys[1:])
    numbered = cut.withColumn("row", F.row_number().over(within)).join(sizes, ["conv_id", "slice"])
    return numbered.withColumn("depth", F.col("before") + F.col("row")).drop("before", "row")


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, k1, k2, p1, p2, words)``: the node that every turn completes, and that node's parent.

    A node's key combines the hashes of its turns and their places by exclusive or, so keys
    add up over slices, and taking out the last turn gives the parent's.
    """
    named = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).where("conv_id IS NOT NULL")
    steps = number_turns(named).select(
        "conv_id", "slice", "depth", F.xxhash64("depth", "role", "text").alias("h1"),
        F.xxhash64(F.lit(1), "depth", "role", "text").alias("h2"), F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
    )
    steps = stage(steps, "steps")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.groupBy("conv_id", "slice").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    sums = sums.select("conv_id", "slice", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"b{h[1]}") for h in ("h1", "h2")])
    within = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = steps.withColumns({f"r{i}": F.bit_xor(f"h{i}").over(within) for i in (1, 2)}).join(sums, ["conv_id", "slice"])
    key = {i: F.col(f"b{i}").bitwiseXOR(F.col(f"r{i}")) for i in (1, 2)}
    return keyed.select(
        "conv_id", "depth", key[1].alias("k1"), key[2].alias("k2"),
        key[1].bitwiseXOR(F.col("h1")).alias("p1"), key[2].bitwiseXOR(F.col("h2")).alias("p2"), "words",
    )


def roll_up(own: DataFrame, members: DataFrame, deepest: int, band: int = BAND, step: int = 1) -> DataFrame:
    """Sums over the subtree of every node.

    ``own`` has the node keys, ``conv_id``, any member of the node, by which ``members``
    (``conv_id`` and node keys of every turn) tells its ancestors, and the values to add
    up.  Its depths are multiples of ``step`` up to ``deepest``.
    """
    values = [c for c in own.columns if c not in (*KEY, "conv_id")]

    def send(nodes: DataFrame, to: Column) -> DataFrame:
        """Add up the nodes' values at their ancestors of the given depths."""
        sent = nodes.select("conv_id", *values, F.explode(to).alias("depth"))
        return sent.join(members, ["conv_id", "depth"]).select(*KEY, "conv_id", *values)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), *[F.sum(v).alias(v) for v in values])

    height, depth = step * band, F.col("depth")
    inside = stage(total(send(own, F.sequence(depth - depth % height, depth, F.lit(step)))), "bands")
    if deepest < height:
        return inside
    roots = stage(roll_up(inside.where(depth % height == 0), members, deepest, band, height), "band_roots")
    above = send(roots.where("depth > 0"), F.sequence(depth - height + step, depth - step, F.lit(step)))
    return total(inside.where(depth % height != 0).select(*KEY, "conv_id", *values).unionByName(above)).unionByName(roots)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ascending ``conv_id`` values, joined by commas.

    Ids are joined in runs first, so the one task that a digest needs reads few rows, a
    batch at a time.
    """
    runs = ends.groupBy(*KEY, F.shiftright("conv_id", RUN).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            *keys, texts = (c.to_pylist() for c in batch.columns)
            for key, text in zip(zip(*keys), texts):
                if key == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                sha.update(text.encode())
            yield from pack(done)
        if node:
            yield from pack([(*node, sha.hexdigest())])

    def pack(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], [*KEY, "ends_sha256"])

    ordered = runs.repartition(*KEY).sortWithinPartitions(*KEY, "run").select(*KEY, "ids")
    return ordered.mapInArrow(digest, "depth bigint, k1 bigint, k2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations belong to all nodes that they start with.  Returns ``conv_id``, the
    smallest member, which with ``depth`` names the node; ``parent_conv_id``; ``n_convs``,
    its members; ``n_children``; ``n_leaves``, nodes without children in its subtree;
    ``saved_tokens``, the words that needn't be read again when members share their turns,
    over its subtree; and ``ends_sha256``, a digest of the members that end there.

    Null roles and texts count as empty.  Turns are ordered as in :func:`number_turns`; a
    repeated row is a turn of its own.  Turns without a ``conv_id`` belong to no
    conversation.  ``conversations`` may name further ``conv_id`` values, those without
    turns, which are members of the root.  Without any conversation there is no node.
    """
    steps = stage(prefixes(turns), "prefixes")
    zero = [F.lit(0).cast("bigint").alias(c) for c in (*KEY, "p1", "p2", "words")]
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")))
    members = stage(steps.unionByName(ids.distinct().select("conv_id", *zero)), "members")

    nodes = stage(members.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("p1", "p2", "words")]
    ), "nodes")
    up = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")]
    below = nodes.where("depth > 0").select(*up)
    counted = stage(nodes.join(below.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_children")), KEY, "left").fillna(0, ["n_children"]), "nodes")
    own = counted.select(
        *KEY, "conv_id", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = roll_up(own, members.select("conv_id", *KEY), deepest, band).drop("conv_id")

    last = members.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    parents = counted.select(*[F.col(a).alias(b) for a, b in zip(("depth", "k1", "k2", "conv_id"), ("up", "p1", "p2", "parent_conv_id"))])
    return reduce(lambda rows, more: rows.join(more, KEY, "left"), [totals, _id_digests(last)], counted).withColumn(
        "up", F.col("depth") - 1
    ).join(parents, ["up", "p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
