"""Compression of vectors to short codes, with codebook entries found through a GNAT.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in that position's codebook.  Codebooks are fitted by a few rounds of
assignment and averaging in whole numbers, so results don't depend on how rows are
spread over tasks.

The entries of a codebook lie in a geometric near-neighbour access tree (GNAT): each
node has split points, and for every split point and every child the smallest and
largest distance between them.  One distance from a part to a split point can so rule
out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflux.llm.common import send_if_small, stage
from cartoflux.session import ship_package

SCALE = 256
LARGEST = 1 << 27  # components are held within this many units, so that sums of squares fit 64 bits
SPLITS = 8  # split points of a GNAT node
ROWS = 1 << 14  # vectors assigned together
SLACK = 1e-9  # relative widening of distance ranges, far above rounding errors


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number matrices."""
    return sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(a.shape[1]))


@dataclass
class Gnat:
    """A tree over codebook entries; ``low`` and ``high`` bound the distances from split points to children."""

    splits: np.ndarray  # the entries' numbers
    points: np.ndarray
    low: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    high: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    children: list[Gnat] = field(default_factory=list)

    @classmethod
    def build(cls, entries: np.ndarray, numbers: np.ndarray | None = None) -> Gnat:
        """Spread split points over the entries, each far from those before, and group the rest by the nearest one."""
        numbers = np.arange(len(entries)) if numbers is None else numbers
        points = entries[numbers]
        if len(numbers) <= SPLITS:
            return cls(numbers, points)
        chosen = [0]
        nearest = squared(points, points[:1])[:, 0]
        while len(chosen) < SPLITS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared(points, points[chosen[-1:]])[:, 0])
        rest = np.setdiff1d(np.arange(len(numbers)), chosen)
        if len(chosen) < SPLITS:  # all others equal a split point
            return cls(numbers, points)
        distances = squared(points[rest], points[chosen])
        owner = distances.argmin(axis=1)
        groups = [rest[owner == g] for g in range(len(chosen)) if (owner == g).any()]
        exact = np.sqrt(squared(points[chosen], points).astype(float))
        low = np.array([[row[g].min() for g in groups] for row in exact]) * (1 - SLACK)
        high = np.array([[row[g].max() for g in groups] for row in exact]) * (1 + SLACK)
        return cls(numbers[chosen], points[chosen], low, high, [cls.build(entries, numbers[g]) for g in groups])

    def search(self, parts: np.ndarray, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        """Lower ``best`` and ``index`` of the given rows to their nearest entry below this node.

        Squared distances are whole numbers, so equal ones are recognised exactly and go to
        the lower index.  A child is left out only if it lies strictly beyond the best distance.
        """
        found = squared(parts[rows], self.points)
        for place, number in enumerate(self.splits):
            new = found[:, place]
            better = (new < best[rows]) | ((new == best[rows]) & (number < index[rows]))
            best[rows[better]], index[rows[better]] = new[better], number
        if not self.children:
            return
        away = np.sqrt(found.astype(float))
        for place, child in enumerate(self.children):
            reach = np.sqrt(best[rows].astype(float)) * (1 + SLACK)
            nearest = np.maximum(away * (1 - SLACK) - self.high[:, place], self.low[:, place] - away * (1 + SLACK)).max(axis=1)
            near = rows[nearest <= reach]
            if len(near):
                child.search(parts, near, best, index)


def assign(trees: list[Gnat], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry's index and squared distance for every part of every vector."""
    codes = np.empty((len(vectors), len(trees)), np.int64)
    errors = np.empty_like(codes)
    for part, (tree, own) in enumerate(zip(trees, np.split(vectors, len(trees), axis=1))):
        best = np.full(len(own), np.iinfo(np.int64).max)
        index = np.full(len(own), np.iinfo(np.int64).max)
        tree.search(np.ascontiguousarray(own), np.arange(len(own)), best, index)
        codes[:, part], errors[:, part] = index, best
    return codes, errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(np.int64)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Rows with a usable vector, its components as whole numbers in ``units``.

    Null and empty vectors and those with a null or non-finite component drop out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
            values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)  # null components become NaN
            sizes = np.bincount(owner, minlength=len(lists))
            good = (sizes > 0) & (np.bincount(owner, ~np.isfinite(values), len(lists)) == 0)
            keep = good[owner] if len(owner) else np.zeros(0, bool)
            units = np.clip(np.floor(values[keep] * SCALE), -LARGEST, LARGEST).astype(np.int32)
            offsets = np.concatenate(([0], np.cumsum(sizes[good]))).astype(np.int32)
            columns = [c.filter(pa.array(good)) for i, c in enumerate(batch.columns) if i != 1]
            yield pa.record_batch([*columns, pa.ListArray.from_arrays(offsets, units)], [id_col, *others, "units"])

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in (id_col, *others)]
    return vectors.select(id_col, vector_col, *others).mapInArrow(convert, ", ".join([*kinds, "units array<int>"]))


def fit_codebooks(units: DataFrame, id_col: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as whole numbers, shaped ``(parts, entries, components)``.

    They start as the parts of the vectors with the smallest ids.  In each round every
    entry becomes the floored mean of the parts assigned to it; unused ones stay.  Only
    sums and counts per entry leave the tasks.
    """
    first = units.orderBy(F.col(id_col).asc_nulls_last(), "units").limit(entries).select("units").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    vectors = np.array([row.units for row in first], np.int64)
    books = np.stack(np.split(vectors, parts, axis=1))
    for _ in range(rounds):
        width, trees = vectors.shape[1], [Gnat.build(book) for book in books]

        def totals(batches: Iterator[pa.RecordBatch], trees=trees, shape=books.shape, width=width) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((shape[0] * shape[1], shape[2]), np.int64), np.zeros(shape[0] * shape[1], np.int64)
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    block = _matrix(batch.column(0).slice(at, ROWS), width)
                    codes, _ = assign(trees, block)
                    slot = (codes + np.arange(shape[0]) * shape[1]).ravel()
                    order = np.argsort(slot, kind="stable")
                    used, starts = np.unique(slot[order], return_index=True)
                    sums[used] += np.add.reduceat(block.reshape(-1, shape[2])[order], starts, axis=0)
                    counts += np.bincount(slot, minlength=len(counts))
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(used), pa.array(sums[used].tolist(), pa.list_(pa.int64())), pa.array(counts[used])], ["slot", "sums", "n"])

        found = units.select("units").mapInArrow(totals, "slot bigint, sums array<bigint>, n bigint")
        columns = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])]
        flat = books.reshape(-1, books.shape[2]).copy()
        for row in found.groupBy("slot").agg(F.sum("n").alias("n"), *columns).collect():  # at most parts x entries rows
            flat[row.slot] = [row[f"s{i}"] // row.n for i in range(books.shape[2])]
        books = flat.reshape(books.shape)
    return books


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2,
) -> DataFrame:
    """A code of ``parts`` indexes for every vector, with its error.

    Returns the id, ``code`` (two hex digits for each part), ``error`` (squared distance
    to the coded vector in units of 1/256), ``label_error`` (errors summed over rows with
    the same label, nulls together) and ``codebooks_sha256``, a digest of all entries.

    Rows without a usable vector are left out (see :func:`whole_vectors`).  All others must
    be as long as the vector of the smallest id, a multiple of ``parts``; rows of another
    length can't be compared and are left out too.  Repeated rows and ids are coded like
    others.  With fewer than ``entries`` vectors the codebooks are smaller.  Components
    beyond 2^27 units are held there.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    units = stage(whole_vectors(vectors, id_col, vector_col, label_col), "units")
    first = units.orderBy(F.col(id_col).asc_nulls_last(), "units").select(F.size("units")).first()
    width = first[0] if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    units = units.where(F.size("units") == width)
    books = fit_codebooks(units, id_col, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    trees = [Gnat.build(book) for book in books]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                block = batch.slice(at, ROWS)
                codes, errors = assign(trees, _matrix(block.column(2), width))
                text = codes.astype(np.uint8).tobytes().hex()
                code = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.record_batch([block.column(0), block.column(1), pa.array(code, pa.string()), pa.array(errors.sum(axis=1))], [id_col, label_col, "code", "error"])

    kinds = ", ".join(f"`{c}` {units.schema[c].dataType.simpleString()}" for c in (id_col, label_col))
    coded = stage(units.select(id_col, label_col, "units").mapInArrow(encode, f"{kinds}, code string, error bigint"), "codes")
    sums = stage(coded.groupBy(F.col(label_col).alias("same")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(send_if_small(sums, F.lit(64)), F.col(label_col).eqNullSafe(F.col("same"))).select(
        id_col, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
