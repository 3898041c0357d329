"""Passage search against a full edit-distance comparison."""

from __future__ import annotations

import random

import pytest

from cartoflux.llm import decontamination
from cartoflux.llm.decontamination import EDIT_SHARE, find_passages, fold


def least_edits(passage, text):
    """Fewest edits between a passage and any stretch of a text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.fixture(scope="module")
def tables():
    """Made-up prose with passages planted whole, edited and cut."""
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(rng.randint(8, 40))) for i in range(12)]
    docs = []
    for i in range(60):
        text = prose(rng.randint(0, 60))
        if i % 2:
            own = list(items[i % 12][1])
            for _ in range(rng.randint(0, int(0.16 * len(own)))):
                at = rng.randrange(len(own))
                own[at : at + 1] = rng.choice(["", "x", own[at] + "q"])
            text += rng.choice([" ", "\n", ". "]) + "".join(own).title() + ", " + prose(rng.randint(0, 20))
        docs.append((i, text))
    docs += [(100, None), (101, ""), (102, items[3][1][: len(items[3][1]) // 2]), (None, items[4][1]), (0, items[5][1])]
    return docs, items + [(50, None), (51, ""), (52, "tiny"), (None, prose(20))]


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_matches_full_alignment(spark, tables, block, monkeypatch):
    docs, items = tables
    best = decontamination.Passages([i for i, t in items if t and i is not None and len(t) > 8], [fold(t.encode()) for i, t in items if t and i is not None and len(t) > 8])
    monkeypatch.setattr(decontamination, "TEXT_BLOCK", block)
    hits = best.search([t.encode() if t is not None else None for _, t in docs])
    expected = {}
    for row, (_, text) in enumerate(docs):
        for item, passage in enumerate(best.texts):
            edits = least_edits(passage, fold((text or "").encode()))
            if edits <= len(passage) // 10:
                expected[row, item] = edits
    assert {k: v[0] for k, v in hits.items()} == expected
    assert 15 < len(expected) < 33


def test_table_of_matches(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, item_id int")
    rows = find_passages(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert (None, 4) in {(r.doc_id, r.item_id) for r in rows}
    assert not {r.item_id for r in rows} & {50, 51, 52, None}
    assert 102 not in {r.doc_id for r in rows}
    assert all(r.edits <= EDIT_SHARE * max(len(t or "") for _, t in items) for r in rows)
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(frame, nothing).count() == 0


def test_short_passages(spark):
    """Every length from one byte on, with as many edits as it allows and with one more."""
    rng = random.Random(3)
    items, docs, expected = [], [], set()
    for size in range(1, 48):
        passage = "".join(rng.sample("abcdefghijklmnopqrstuvwxyz0123456789" * 2, size))
        items.append((size, passage))
        for more in (0, 1):
            own, edits = list(passage), size // 10 + more
            for i in range(edits):
                own[(2 * i + 1) * size // (2 * edits)] = "_"
            docs.append((2 * size + more, "~ " + "".join(own) + " ~"))
    for doc, text in docs:
        expected |= {(doc, item) for item, p in items if least_edits(p.encode(), fold(text.encode())) <= len(p) // 10}
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    passages = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_passages(frame, passages, 1).collect()} == expected
    assert {(r.doc_id, r.item_id) for r in find_passages(frame, passages).collect()} == {(d, i) for d, i in expected if i >= 8}


def test_repetitive_text():
    """One character repeated in a passage and many thousand times in a text."""
    passages = decontamination.Passages([1, 2], [fold(b"0 " * 1000), fold(b"ab " * 30)])
    found = passages.search([b"0 " * 50_000, b"0 " * 890, b"0 " * 910, b"x " + b"ab " * 28])
    assert {k: v[0] for k, v in found.items()} == {(0, 0): 0, (2, 0): 180, (3, 1): 5}
