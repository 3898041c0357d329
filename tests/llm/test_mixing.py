"""Targets, shares and repeatability of the source mix."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartoflux.llm.mixing import mix_schedule, mixed_order, mixed_texts, words_taken


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        for s in above:
            target[s] = most * sizes[s]
            rest -= target[s]
        free -= above
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    counts = {None: 40, "a": 30, "B": 300, "é": 5, "c": 3, "zero": 2, "d": 90}
    rows = []
    for source, n in counts.items():
        for _ in range(n):
            words = 0 if source == "zero" else rng.choice([0, 1, 20, 90, 700])
            rows.append((len(rows), "word\t" * words or None, source, 1))
    return rows + [rows[50], rows[50], (None, "three more words", "a", 2)]


def test_sources_reach_their_targets(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    mixed = mix_schedule(docs).withColumn("taken", words_taken(F.col("passes"))).collect()
    assert len(mixed) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in mixed)
    for source, expected in slow_targets(sizes).items():
        assert target[source] == pytest.approx(expected)
        assert abs(taken[source] - expected) <= 1


def test_order_interleaves_and_repeats(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    one = [tuple(r) for r in mixed_order(mix_schedule(docs)).collect()]
    two = [tuple(r) for r in mixed_order(mix_schedule(docs.repartition(7))).collect()]
    assert one == two
    finishes = [r[2] for r in one]
    assert finishes == sorted(finishes)
    # Half-way through the mix every source is about half-way to its target.
    half = {s: sum(r[3] for r in one if r[1] == s and r[2] <= 0.5) for s in ("B", "d")}
    target = {r.source: r.target for r in mix_schedule(docs).collect()}
    assert all(abs(half[s] - target[s] / 2) <= 700 for s in half)


def test_corpus_stage_returns_the_mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    expected = [tuple(r) for r in mixed_order(mix_schedule(docs)).collect()]
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted((str(r.doc_id), str(r.source), r.finish, r.taken) for r in mixed) == sorted((str(a), str(b), c, d) for a, b, c, d in expected)
    assert [r.finish for r in mixed] == [r[2] for r in expected]
    assert all(len(r.text.split()) == r.taken > 0 for r in mixed)
    assert {r["pass"] for r in mixed} == {1, 2, 3} and {r.size for r in mixed} <= {1, 2}


def test_empty_table(spark):
    assert mix_schedule(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
