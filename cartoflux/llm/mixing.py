"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document finishes at the
source's words up to its end divided by the source's target, so a source with
twice the target moves twice as fast.  The mix is all documents in order of
finish, cut where the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartoflux.llm.common import WORD, send_if_small, stage

SLICES = 4096  # slices of a source's shuffle that are summed and numbered apart


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share the
    sum of all sizes.  No target exceeds ``most`` times its source's size; what is
    cut off goes to the others by weight until none is above.

    With sources sorted by size per weight, those cut off are a prefix: source i is
    cut when the level that the rest would reach, (total - cut so far) / (weights
    from i on), is at least its own limit per weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = sizes.withColumn("weight", choice[(turn % len(weights)).cast("int")]).withColumn(
        "level", rest / F.sum("weight").over(onward)
    )
    levels = levels.withColumn("cut", F.col("level") * F.col("weight") >= limit)
    # The first source that is not cut has the common level; later ones show less.
    level = F.max(F.when(~F.col("cut"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("cut"), limit).otherwise(level * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_schedule(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document with its place in the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``passes``, an array of ``(finish, words)`` for each time that the mix takes the
    document.  ``finish`` is its virtual finish time; the budget, the sum of all
    sizes, is spent at time 1.  A document that is under way then is taken up to
    that word, so each source fills its target.  The order depends on ids, sizes
    and ``seed`` only, so reruns agree.  Null texts and texts without words have
    size 0 and no passes.  Columns named in ``keep`` are returned as well.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = docs.select(*keep, "doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("key", key)
    rows = stage(rows.withColumn("slice", F.pmod("key", F.lit(SLICES))), "sizes")
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)

    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(within)).alias("r")
    placed = placed.join(
        slices.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.slice") == F.col("s.slice"))
    ).select(*keep, "r.doc_id", "r.source", "size", (F.col("offset") + F.col("upto")).alias("end"))
    placed = placed.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))

    # The mix takes ``round(target)`` words of a source; pass k ends k source sizes later.
    ends = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: F.col("end") + k * F.col("source_size"))
    passes = F.transform(
        ends,
        lambda end: F.struct(
            F.try_divide(end, "target").alias("finish"),
            F.least(F.col("size"), F.round("target").cast("bigint") - end + F.col("size")).alias("words"),
        ),
    )
    passes = F.filter(passes, lambda p: p["words"] > 0)
    return placed.select(*keep, "p.doc_id", "p.source", "size", "source_size", "target", passes.alias("passes"))


def words_taken(passes: Column) -> Column:
    """Words that the mix takes of a document, repeats counted."""
    return F.aggregate(passes, F.lit(0).cast("bigint"), lambda total, p: total + p["words"])


def mixed_order(schedule: DataFrame) -> DataFrame:
    """The mix itself: one row per document and pass, range-sorted by virtual finish time."""
    taken = schedule.select("doc_id", "source", F.inline("passes"))
    return taken.orderBy("finish", "doc_id", "source")


def first_words(text: Column, words: Column) -> Column:
    """A text up to the end of its ``words``-th word, blanks kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, words.cast("int")), "")


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix: ``docs`` once for each time that the mix takes them, in its order.

    Adds ``pass`` (from 1), ``taken`` (words) and ``finish``, by which the result is
    range-sorted.  A document that is taken in part keeps its first ``taken`` words.
    Columns of ``docs`` with these three names are replaced.
    """
    # Ids may be missing or repeated, so rows get a number that is written with them.
    rows = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("mix_row")), "mix_rows")
    schedule = mix_schedule(rows.select("mix_row", "doc.doc_id", "doc.text", "doc.source"), weights, most, seed, keep=("mix_row",))
    passes = schedule.select("mix_row", "size", F.posexplode("passes").alias("at", "p")).select(
        "mix_row", "size", (F.col("at") + 1).alias("pass"), F.col("p.words").alias("taken"), F.col("p.finish").alias("finish")
    )
    passes = send_if_small(stage(passes, "mix_passes"), F.lit(64))
    whole = F.col("doc.text")
    text = F.when(F.col("taken") < F.col("size"), first_words(whole, F.col("taken"))).otherwise(whole)
    own = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in ("pass", "taken", "finish")]
    return rows.join(passes, "mix_row").select(*own, "pass", "taken", "finish").orderBy("finish", "doc_id", "source", "pass")
