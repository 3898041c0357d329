"""Line removal against a plain Python version."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cartoflux.llm import line_dedup
from cartoflux.llm.line_dedup import dedup_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def slow(rows, min_chars=10):
    last = float("inf")
    holders = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(last if doc_id is None else doc_id)
    out = []
    for doc_id, text, extra in rows:
        lines, own = (text or "").split("\n"), last if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == own]
        out.append((doc_id, "\n".join(kept), extra, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches, common", [(1, 100), (5, 100), (5, 12)])
def test_matches_plain_version(spark, batches, common, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMON_COUNT", common)  # at 12, some lines are very common
    rng = random.Random(5)
    pool = [f"a shared line number {i}" for i in range(40)] + ["short", "", "Ünïcode line ÀB", "ünïcode line Àb", "ten chars!", "nine char"]
    rows = []
    for doc_id in [*range(200), None, None]:
        lines = [rng.choice(pool) if rng.random() < 0.5 else f"own {doc_id} {i} line" for i in range(rng.randint(0, 12))]
        lines = [rng.choice(["", " ", "\t\r"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) for x in lines]
        rows.append((doc_id, "\n".join(lines), 1))
    rows += [(300, None, None), (301, "", 2), (7, "a shared line number 1\nanother text, same id", 3), rows[9], rows[9]]
    rows.append((302, "\n".join(["a shared line number 3"] * 20_000 + ["the one line that is left"]), 4))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, doc int")
    got = dedup_lines(docs, batches=batches)
    assert got.columns == ["doc_id", "text", "doc", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=str) == slow(rows)


def test_repeated_rows_lose_the_same_lines(spark):
    text = "first shared line\nan own line\nsecond shared line\nlast own line"
    rows = [(1, "first shared line\nsecond shared line", 0)] + [(2, text, 0)] * 3 + [(None, text, 0)] * 2
    got = dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string, extra int"))
    assert sorted(map(tuple, got.collect()), key=str) == slow(rows)


def test_empty_table_and_native_plan(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    result = dedup_lines(docs)
    assert result.count() == 0
    assert "Python" not in result._jdf.queryExecution().toString()
