"""Removal of lines that earlier documents already hold, by levelled sorted runs.

The corpus is taken in batches of ascending ``doc_id``.  The hashes of all lines
seen so far lie in sorted, bucketed runs.  Each batch merge-anti-joins its own
line hashes with the runs, so only new lines remain, and adds those as a run;
when a level holds ``fanout`` runs they are merged into one run of the next.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflux.llm.common import LAST, ascii_lower, send_if_small, stage
from cartoflux.session import shared_path

BLANKS = " \t\n\x0b\x0c\r"
KEY = ("h1", "h2")
SAMPLE_LINES = 1_000_000  # lines looked at to find the very common ones
COMMON_COUNT = 100  # times that a very common line occurs among those, so at most about 10,000 are


class LineRuns:
    """Line hashes seen so far, in levels of bucketed runs sorted by hash."""

    def __init__(self, spark, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.made: list[str] = []

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            keys.repartition(self.buckets, *KEY).write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY)
            .option("path", shared_path(self.spark, "line_runs")).saveAsTable(name)
        )
        self.made.append(name)
        return name

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose hash is in no run."""
        runs = [name for level in self.levels for name in level]
        return reduce(lambda left, name: left.join(self.spark.table(name), list(KEY), "left_anti"), runs, keys)

    def add(self, keys: DataFrame) -> DataFrame:
        """Add new hashes as a run, compact full levels, and return the run as written."""
        name = self._write(keys)
        run, level = self.spark.table(name), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(name)
            if len(self.levels[level]) < self.fanout:
                return run
            parts = [self.spark.table(part) for part in self.levels[level]]
            self.levels[level] = []
            name, level = self._write(reduce(DataFrame.unionAll, parts)), level + 1

    def forget(self) -> None:
        """Take the runs' names out of the catalog."""
        for name in self.made:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def common_keys(keyed: DataFrame) -> DataFrame:
    """Keys of very common lines, at most about ``SAMPLE_LINES / COMMON_COUNT``.

    They only decide which rows are joined in place instead of all going to one task.
    """
    share = min(1.0, SAMPLE_LINES / max(1, keyed.count()))
    seen = keyed.select(*KEY).sample(fraction=share, seed=1).groupBy(*KEY).count()
    return F.broadcast(stage(seen.where(F.col("count") >= COMMON_COUNT).select(*KEY), "common_lines"))


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 2) -> DataFrame:
    """Positions of the lines to drop: ``(first, text_key, drops)``, one row per document that loses any.

    ``first`` is the ``doc_id`` (the largest bigint where it is null), ``text_key``
    a hash of the text and ``drops`` the ascending positions from 0.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST))
    bounds = docs.agg(F.percentile_approx(order, [i / batches for i in range(1, batches)], 10000)).first()[0] or []
    batch = reduce(lambda a, b: a + b, [(order > F.lit(b)).cast("int") for b in sorted(set(bounds))], F.lit(0))
    lines = docs.select(
        batch.alias("batch"), order.alias("doc"), F.xxhash64("text").alias("text_key"), F.posexplode(_lines(F.col("text")))
    ).select("batch", "doc", "text_key", "pos", ascii_lower(F.btrim("col", F.lit(BLANKS))).alias("line"))
    # Two 64-bit hashes make a key, so that even trillions of lines don't collide.
    keyed = lines.where(F.length("line") >= min_chars).select(
        "batch", "doc", "text_key", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")
    )
    keyed = stage(keyed, "lines")
    runs, dropped, common = LineRuns(spark, fanout), [], common_keys(keyed)
    for number in range(len(set(bounds)) + 1):
        part = keyed.where(F.col("batch") == number)
        new = runs.add(runs.unseen(part.groupBy(*KEY).agg(F.min("doc").alias("first"))))
        often = part.join(common, list(KEY), "left_semi").join(F.broadcast(new.join(common, list(KEY), "left_semi")), list(KEY), "left")
        others = part.join(common, list(KEY), "left_anti").join(new, list(KEY), "left")
        late = often.unionByName(others).where("first IS NULL OR doc > first")
        dropped.append(stage(late.select("doc", "text_key", "pos"), "dropped"))
    runs.forget()
    # Rows that repeat an id and its text list the same positions; each counts once.
    return reduce(DataFrame.unionAll, dropped).groupBy("doc", "text_key").agg(
        F.array_sort(F.collect_set("pos")).alias("drops")
    )


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 2) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without blanks at its ends and with A-Z lower-cased.
    A key of at least ``min_chars`` characters that several documents hold loses
    all its lines except those in the smallest ``doc_id`` holding it.  Other lines
    stay, joined by line feeds.

    A null text counts as one empty line and becomes empty.  Rows without a
    ``doc_id`` count as one document after all others, and rows that share a
    ``doc_id`` as one document.  All other columns are kept as they are, except
    ones named ``n_lines`` or ``n_dropped``, which are replaced.
    """
    drops = stage(repeated_lines(docs.select("doc_id", "text"), min_chars, batches, fanout), "drops")
    drops = send_if_small(drops, 64 + 4 * F.size("drops"))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc"),
        F.xxhash64("text").alias("text_key"),
    )
    cut = rows.join(drops, ["doc", "text_key"], "left").select(
        "row", F.coalesce("drops", F.array().cast("array<int>")).alias("drops"), _lines(F.col("row.text")).alias("lines")
    )
    # The kept lines are the stretches between neighbouring dropped positions.
    edges = cut.withColumn("edges", F.concat(F.array(F.lit(-1)), "drops", F.array(F.size("lines"))))
    kept = F.expr(
        "array_join(flatten(transform(sequence(1, size(edges) - 1), i -> "
        "slice(lines, edges[i - 1] + 2, edges[i] - edges[i - 1] - 1))), '\n')"
    )
    others = [F.col("row")[c].alias(c) if c != "text" else kept.alias("text") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return edges.select(*others, F.size("lines").cast("bigint").alias("n_lines"), F.size("drops").cast("bigint").alias("n_dropped"))
