"""Vector codes against a plain search over all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cartoflux.llm.vector_codes import Gnat, assign, compress, squared


def _plain(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry, in Python's own numbers."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((away(cut(v, p), e), n) for n, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[nearest(v, p)[1] for p in range(parts)] for _, v, _ in kept]
        for p in range(parts):
            for n in range(len(books[p])):
                own = [cut(v, p) for (_, v, _), f in zip(kept, found) if f[p] == n]
                if own:
                    books[p][n] = [sum(c) // len(own) for c in zip(*own)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    best = {i: [nearest(v, p) for p in range(parts)] for i, v, _ in kept}
    errors = {i: sum(d for d, _ in found) for i, found in best.items()}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    return {
        (i, "".join(f"{n:02x}" for _, n in best[i]), errors[i], by_label[label], digest) for i, _, label in kept
    }


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_tree_finds_the_lowest_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread + 1, (64, 4))
    parts = rng.integers(-spread, spread + 1, (3000, 4))
    codes, errors = assign([Gnat.build(entries)], parts)
    plain = squared(parts, entries)
    assert (codes[:, 0] == plain.argmin(axis=1)).all()
    assert (errors[:, 0] == plain.min(axis=1)).all()


def test_whole_subtrees_are_left_out():
    centres = np.arange(8)[:, None] * 10_000
    entries = np.hstack([np.repeat(centres, 8, axis=0) + np.tile(np.arange(8), 8)[:, None], np.zeros((64, 1), int)])
    tree, seen = Gnat.build(entries), []
    for child in tree.children:
        child.search = lambda parts, rows, best, index: seen.append(len(rows))
    tree.search(entries, np.arange(64), np.full(64, 2**62), np.full(64, 99))
    assert sum(seen) <= 2 * 64


def test_compress_equals_plain_search(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in rng.integers(-4, 5, 8) / 64], int(i) % 3 or None) for i in range(300)]
    # Odd rows, made up for the test: nulls, empty and non-finite vectors, repeats and large values.
    rows += [(-1, None, 1), (-2, [], 1), (-3, [0.5] * 7 + [None], 1), (-4, [0.5] * 7 + [math.nan], 1), (-5, [math.inf] * 8, 2)]
    rows += [(400, rows[0][1], 7), (401, [-2000.25] * 8, 7)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5)
    got = {tuple(r) for r in compress(table, parts=4, entries=20).collect()}
    assert got == _plain(rows, 4, 20, 2)


def test_few_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert compress(spark.createDataFrame([], schema)).collect() == []
    one = compress(spark.createDataFrame([(3, [0.25] * 16, None), (4, [0.5] * 32, None)], schema)).collect()
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in one] == [(3, "00" * 16, 0, 0)]
