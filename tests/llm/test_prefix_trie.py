"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from cartoflux.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _plain(rows, further=()):
    convs = {c: [] for c in further if c is not None}
    first = lambda v: (v is not None, v)
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], first(r[1]), r[2] or "", r[3] or "")):
        convs.setdefault(c, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
            sum(not children(n) for n in below), saved, hashlib.sha256(ids.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("band", [2, 8])
def test_trie_equals_plain_one(spark, band):
    rng = random.Random(band)
    # Made-up turns: few different ones, so that conversations share their first turns.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a b", "c", None])) for c in range(-3, 60) for t in range(rng.randrange(1, 8))]
    long = [(c, t, "user", f"turn {t}") for c in (5000, 70, 71) for t in range(23 if c != 71 else 19)]
    odd = [(None, 0, "user", "x"), (80, None, "user", "null turn first"), (80, 0, "user", "b"), (80, 0, "user", "b"), (80, 0, "user", "a"), (81, None, None, None)]
    rows += long + odd
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(90,), (91,), (80,), (None,)], "conv_id bigint")
    got = prefix_trie(table, ids, band).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _plain(rows, [90, 91, 80])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
