"""Benchmark passages in documents: q-gram lemma filter and banded alignment.

A passage of m characters that a document holds with at most k edits shares at
least m - q + 1 - k q of its q-grams with the document, all on neighbouring
diagonals.  Shared q-grams are counted in overlapping diagonal bands; only bands
that reach the bound are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflux.session import ship_package

Q = 8  # most bytes in a q-gram; eight fill one 64-bit number
EDIT_SHARE = 0.1  # edits allowed per character of a passage
TEXT_BLOCK = 1 << 20  # bytes of documents filtered together; longer texts are looked at in overlapping pieces
ITEM_BLOCK_BYTES = 16 << 20  # passages sent to the workers at once
FILTER_BITS = 22
ALIGN_CELLS = 1 << 22  # letters and diagonals of the bands aligned together

_FOLD = bytes(
    code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or 48 <= code <= 57 or code >= 128 else 32
    for code in range(256)
)


def fold(text: bytes | None) -> bytes:
    """A-Z lower-cased; every run of ASCII blanks and punctuation becomes one space."""
    return b" ".join((text or b"").translate(_FOLD).split())


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each byte, as one number."""
    count = len(data) - Q + 1
    out = np.empty(max(count, 0), np.uint64)
    for shift in range(min(Q, len(out))):
        part = out[shift::Q]
        part[:] = np.frombuffer(data, "<u8", len(part), shift)
    return out


def allowed_edits(size):
    """Edits that a folded passage of ``size`` bytes may have."""
    return np.asarray(size * EDIT_SHARE).astype(np.int64)


def gram_size(size: int) -> int:
    """Bytes in the q-grams of a passage: few enough that one stays whole whatever the allowed edits hit."""
    return min(Q, size // (int(allowed_edits(size)) + 1))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


@dataclass
class Passages:
    """Folded passages with an index of their q-grams, which are as long as the shortest passage needs."""

    ids: list[int]
    texts: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = allowed_edits(self.sizes)
        self.q = min(map(gram_size, self.sizes.tolist()), default=Q)
        self.mask = np.uint64((1 << 8 * self.q) - 1)
        self.least = self.sizes - self.q + 1 - self.edits * self.q
        fill = b"\0" * (Q - self.q)
        grams = [_grams(np.frombuffer(t + fill, np.uint8)) & self.mask for t in self.texts]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams]).astype(np.int64)
        place = np.concatenate([np.arange(len(g)) for g in grams] + [np.zeros(0, np.int64)])
        every = np.concatenate(grams + [np.zeros(0, np.uint64)])
        # A q-gram that a passage repeats within one step of diagonals gets one wide entry
        # there, so repetitive texts don't list every pair of places.
        part = place // (self.edits[owner] + 1)
        order = np.lexsort((part, owner, every))
        every, owner, place, part = every[order], owner[order], place[order], part[order]
        new = np.ones(len(every), bool)
        new[1:] = (every[1:] != every[:-1]) | (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
        first = np.flatnonzero(new)
        self.wide = np.diff(np.append(first, len(every))) > 1
        self.owner = owner[first]
        self.place = np.where(self.wide, part[first] * (self.edits[self.owner] + 1), place[first])
        self.grams, self.first, self.count = np.unique(every[first], return_index=True, return_counts=True)
        # More bytes between two texts than any passage has edits, so that none spans both.
        self.gap = max(Q, int(self.edits.max(initial=0)) + 1)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[_slots(self.grams)] = True

    def search(self, texts: list[bytes | None]) -> dict[tuple[int, int], tuple[int, int]]:
        """``(text, passage) -> (edits, at)`` for every passage found in the given texts."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        block: list[tuple[int, int, bytes]] = []

        def flush() -> None:
            for piece, item, edits, at in zip(*(x.tolist() for x in self.find([b[2] for b in block]))):
                row, offset, _ = block[piece]
                best[row, item] = min(best.get((row, item), (edits, offset + at)), (edits, offset + at))
            block.clear()

        overlap = int((self.sizes + self.edits).max(initial=0)) + Q
        size = 0
        for row, text in enumerate(texts):
            text = fold(text)
            for offset in range(0, max(1, len(text) - overlap), TEXT_BLOCK):
                block.append((row, offset, text[offset : offset + TEXT_BLOCK + overlap]))
                size += len(block[-1][2]) + self.gap - Q
                if size >= TEXT_BLOCK:
                    flush()
                    size = 0
        flush()
        return best

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """``(text, passage, distance, at)`` of each passage found in folded texts; ``at`` is a byte near its start."""
        if not len(self.grams):
            return tuple(np.zeros(0, np.int64) for _ in range(4))
        # The lead keeps all diagonals positive.
        gap, lead = b"\0" * self.gap, int(self.sizes.max() + 3 * self.edits.max()) + 3
        data = np.frombuffer(b"\0" * lead + gap.join([*texts, b""]), np.uint8)
        starts = lead + np.cumsum([0] + [len(t) + self.gap for t in texts])[:-1]
        grams = _grams(data) & self.mask
        at = np.flatnonzero(self.seen[_slots(grams)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[slot] == grams[at]
        at, slot = at[real], slot[real]
        # One entry for each place of the q-gram in the passages.
        times = self.count[slot]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[slot], times) + nth
        item, at = self.owner[entry], np.repeat(at, times)
        diagonal = at - self.place[entry]
        # Bands are two steps wide and begin at every step, so the diagonals of one
        # alignment, at most as many as its edits, lie in one band.
        step = self.edits[item] + 1
        band = diagonal // step
        # A wide entry may lie one step lower, so it counts for a third band.
        key, wide = item * len(data) + band, self.wide[entry]
        keys, counts = np.unique(np.concatenate([key, key - 1, key[wide] - 2]), return_counts=True)
        item, band = np.divmod(keys, len(data))
        full = counts >= self.least[item]
        item = item[full]
        low = band[full] * (self.edits[item] + 1)
        rows = max(1, ALIGN_CELLS // int((self.sizes + 2 * self.edits)[item].max(initial=1)))
        parts = [self._align(data, item[i : i + rows], low[i : i + rows]) for i in range(0, len(item), rows)]
        distance, start = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
        close = distance <= self.edits[item]
        item, start, distance = item[close], start[close], distance[close]
        text = np.searchsorted(starts, start + self.sizes[item] // 2, side="right") - 1
        return text, item, distance, np.maximum(start - starts[text], 0)

    def _align(self, data: np.ndarray, item: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Least edits that turn each passage into a stretch of ``data`` on its band of diagonals, and the last diagonal."""
        width = 2 * (self.edits[item] + 1)
        lanes, rows = int(width.max()), int(self.sizes[item].max())
        letters = np.zeros((len(item), rows), np.uint8)
        for line, i in zip(letters, item):
            line[: self.sizes[i]] = np.frombuffer(self.texts[i], np.uint8)
        lane = np.arange(lanes)
        far = np.int32(1 << 20)
        outside = lane[None, :] >= width[:, None]
        cost = np.where(outside, far, 0).astype(np.int32)
        result = np.zeros((2, len(item)), np.int64)
        for row in range(rows):
            at = low[:, None] + lane + row
            text = data[np.clip(at, 0, len(data) - 1)]
            new = cost + (text != letters[:, row, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)  # the passage has one more
            new = np.minimum.accumulate(new - lane, axis=1) + lane  # the text has one more
            cost = np.where(outside, far, new).astype(np.int32)
            done = self.sizes[item] == row + 1
            result[0, done] = cost[done].min(axis=1)
            result[1, done] = low[done] + cost[done].argmin(axis=1)
        return result


def _item_blocks(items: DataFrame, min_bytes: int) -> Iterator[Passages]:
    """The passages in blocks of bounded size and equal q-grams, streamed one after another."""
    held: dict[int, tuple[list[int], list[bytes]]] = {}
    size = 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        folded = fold(text)
        if item_id is None or len(folded) < max(1, min_bytes):
            continue
        if held and size + len(folded) > ITEM_BLOCK_BYTES:
            yield from (Passages(*block) for block in held.values())
            held, size = {}, 0
        ids, texts = held.setdefault(gram_size(len(folded)), ([], []))
        ids.append(item_id)
        texts.append(folded)
        size += len(folded)
    yield from (Passages(*block) for block in held.values() or [([], [])])


def find_passages(docs: DataFrame, items: DataFrame, min_bytes: int = 8) -> DataFrame:
    """Benchmark passages that documents hold, with at most one edit in ten characters.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Texts
    are compared whole, without regard to case, blanks and ASCII punctuation.
    Returns one row per document row and passage found: ``doc_id``, ``item_id``,
    ``edits`` (fewest found) and ``at`` (bytes into the folded text, near the start).

    Null and empty texts match nothing, nor do passages that have no ``item_id`` or
    fewer than ``min_bytes`` folded bytes: a word or two occur anywhere and tell nothing
    about a document's origin; 1 searches for all.  Many passages are sent to the
    workers in blocks of bounded size, each compared with all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    found = None
    for passages in _item_blocks(items, min_bytes):
        shared = spark.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for batch in batches:
                ids = batch.column(0).to_pylist()
                best = own.search(batch.column(1).to_pylist())
                hits = [(ids[row], own.ids[item], edits, at) for (row, item), (edits, at) in sorted(best.items())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h[c] for h in hits], pa.int64()) for c in range(4)], ["doc_id", "item_id", "edits", "at"]
                )

        part = rows.mapInArrow(run, "doc_id bigint, item_id bigint, edits bigint, at bigint")
        found = part if found is None else found.unionAll(part)
    return found
