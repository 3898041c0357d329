"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cartoflux.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint int"


def slow_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(rows, bits):
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                group[root(i)] = root(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [d for j, (d, _) in enumerate(rows) if root(j) == root(i) and d is not None]
        out.append((doc_id, f"{prints[i]:016x}", min(ids, default=None)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, short, empty, null and very long ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Émile", "ÉMILE", "the", "The"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(150)]
    for text in texts[:60]:
        own = text.split()
        own[rng.randrange(len(own))] = "changed"
        texts += [text, " \t".join(own), text.upper()]
    texts += [None, "", " \n", "one", "ONE", "a b", " ".join(rng.choices(words, k=70_000))]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    found = [(i, t) for i, t in zip(ids, texts)]
    return found + [(None, texts[0]), (None, "only without an id here"), found[5], found[5]]


@pytest.mark.parametrize("bits, shard", [(0, 40), (4, 40), (4, 3), (9, 40)])
def test_groups_match_all_pairs(spark, rows, bits, shard, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard)  # several tasks, and large blocks that are split
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA)
    got = simhash.near_duplicate_groups(docs, 4, bits).collect()
    assert sorted(map(tuple, got), key=str) == slow_groups(rows, bits)


def test_links_of_clustered_fingerprints_lose_nothing():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    noise = np.uint64(1) << rng.integers(0, 64, (30, 60), dtype=np.uint64)
    points = np.unique(np.concatenate([centre, (centre[:, None] ^ noise ^ np.roll(noise, 1, 1)).ravel(), rng.integers(0, 1 << 63, 3000, dtype=np.uint64)]))
    tree = simhash.build_shards(points[::3], 9)
    links, homes = [], np.zeros(len(points), int)
    for _, rows, home in simhash.route(tree, points, 4):
        homes[rows[home]] += 1
        links += list(zip(rows, rows[simhash.link_within(points[rows], home, 4)]))
    assert (homes == 1).all()
    forest, expected = simhash._Forest(len(points)), simhash._Forest(len(points))
    forest.link(*np.array(links).T)
    expected.link(*np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4))
    every = np.arange(len(points))
    assert (forest.roots(every.copy()) == expected.roots(every.copy())).all()


@pytest.mark.parametrize("leaf", [4, 256])
def test_blocks_lose_no_link(leaf, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", leaf)
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    points = [centre]
    for _ in range(12):
        points.append(points[-1] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 200), dtype=np.uint64)))
    points = np.unique(np.concatenate(points))
    forest, expected = simhash._Forest(len(points)), simhash._Forest(len(points))
    for mask in simhash.block_masks(4):
        block = points & np.int64(mask).view(np.uint64)
        order = np.argsort(block, kind="stable")
        forest.link(order, order[simhash.link_blocks(points[order], block[order], np.ones(len(points), bool), 4)])
    expected.link(*np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4))
    every = np.arange(len(points))
    assert (forest.roots(every.copy()) == expected.roots(every.copy())).all()


def test_one_document_of_each_group_stays(spark, rows):
    # The same id with another text is another document.
    rows = rows + [(rows[0][0], "another text of an id that is taken by now")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA)
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    prints = [(i, t, slow_fingerprint(t)) for i, t in rows]
    got = [(r.doc_id, slow_fingerprint(r.text)) for r in kept.collect()]
    near = lambda a, b: (a ^ b).bit_count() <= 4
    assert not any(near(a[1], b[1]) for n, a in enumerate(got) for b in got[:n])
    for doc_id, own in got:
        assert all(i is None or (doc_id is not None and doc_id <= i) for i, _, p in prints if near(own, p))
    assert all(any(near(p, own) for _, own in got) for i, _, p in prints)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
