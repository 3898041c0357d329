"""Language-model scores of documents from a small causal self-attention model.

Texts are word sequences, A-Z lower-cased, each word split into the subwords of a
given vocabulary.  The model predicts the class of the next subword, then the
subword within its class.  Counts over all training documents give the classes and
a table of class pairs; self-attention, begun on a small sample and then trained by
every task on all windows of its texts, adds what the wider context tells.  A known
word's probability is a mix of two: the class of its first subword, then its share of the
words that begin so; and its subwords with a word's end after them.  Spellings weigh as much as words that training
texts hold only once, which is how often new ones are to be expected.

A plain word-count score (add-one smoothing) stands beside it for comparison.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflux.llm.common import END, record_batches, split_words, stage, text_blocks
from cartoflux.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OWN, SHARED = 96, 32  # frequent subwords with a class of their own; classes of all others
CLASSES = OWN + SHARED
WIDTH, WINDOW, STEP = 16, 64, 32  # a window's last STEP subwords are scored
SAMPLE_WINDOWS = 6000  # windows that give the attention its start
FREQUENT_WORDS = 200_000  # word counts sent to the workers; rarer words are joined
CACHED_WORDS = 300_000


class Subwords:
    """Splits words into subword numbers, remembering recent words."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.size = max(table.values()) + 2
        self.end = self.size - 1
        self.begins = np.zeros(self.size)  # 1 for subwords that begin a word
        self.begins[[self.end, *(n for text, n in table.items() if text.startswith(b" "))]] = 1
        self.known: dict[str, list[int]] = {}

    def of(self, word: str) -> list[int]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = [self.end] if word == END else self.encode(" " + word)
        return found


@dataclass
class Scorer:
    """Parameters of the model; ``log10`` scores sequences of subwords."""

    class_of: np.ndarray  # subword -> class
    within: np.ndarray  # subword -> log probability within its class
    pairs: np.ndarray  # class x class, log probability of the next class
    begins: np.ndarray  # class -> share that begins a word
    words: np.ndarray  # class -> number of training words that begin with it
    weights: dict[str, np.ndarray]

    def windows(self, subwords: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Overlapping windows of classes with their next classes and owners; -1 fills gaps.

        A text begins after an end mark.  Each subword is the next one of exactly one
        of the last ``STEP`` places of a window.
        """
        lead = WINDOW - STEP
        counts = np.array([len(s) for s in subwords])
        blocks = -(-counts // STEP)
        starts = np.cumsum(np.concatenate(([0], lead + blocks * STEP)))
        given = np.full(starts[-1], -1, np.int16)
        wanted = np.full(starts[-1], -1, np.int16)
        for at, own in zip(starts.tolist(), subwords):
            classes = self.class_of[own]
            wanted[at + lead : at + lead + len(own)] = classes
            given[at + lead] = self.class_of[-1]
            given[at + lead + 1 : at + lead + len(own)] = classes[:-1]
        owner = np.repeat(np.arange(len(subwords)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        place = (starts[:-1][owner] + nth * STEP)[:, None] + np.arange(WINDOW)
        return given[place], wanted[place[:, lead:]], owner

    def log_subwords(self, subwords: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every subword of all texts in order, and of a word's begin in its place.

        Each text ends with the end mark.
        """
        given, wanted, _ = self.windows(subwords)
        parts, begins = [], []
        sums = np.stack([np.ones(CLASSES), self.begins], 1).astype(np.float32)
        for at in range(0, len(given), 32):  # few windows, which the processor's cache holds
            logits = forward(self.weights, self.pairs, given[at : at + 32], STEP)[0].reshape(-1, CLASSES)
            want = wanted[at : at + 32].ravel()
            real = want >= 0
            picked = logits[np.arange(len(want)), want]
            total, begun = np.log(np.exp(logits, out=logits) @ sums).T
            parts.append((picked - total)[real])
            begins.append((begun - total)[real])
        return np.concatenate(parts) + self.within[np.concatenate(subwords)], np.concatenate(begins)

    def log_words(self, subwords: list[np.ndarray], first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every word's spelling, given that a word begins: its subwords, then another word.

        ``first`` has the places of the words' first subwords, ``texts`` the numbers of the texts' first words.
        The second result is the chance of the first subword's class for each training word
        that begins with it; times a word's count, it is the known word's probability.
        """
        logs, begins = self.log_subwords(subwords)
        begun = begins[first]
        start = np.concatenate(subwords)[first]
        kind = self.class_of[start]
        share = self.begins[kind] * np.exp(logs[first] - self.within[start] - begun) / np.maximum(1, self.words[kind])
        after = np.append(begun[1:], 0)
        after[texts[1:] - 1] = 0  # nothing follows a text's end
        after[-1:] = 0
        return np.add.reduceat(logs, first) - begun + after, share


def forward(w: dict[str, np.ndarray], pairs: np.ndarray, given: np.ndarray, last: int) -> tuple[np.ndarray, tuple]:
    """Logits of the next class for the last places of each window, and what training needs again."""
    n, given = len(given), given.astype(np.intp)
    x = np.take(w["classes"], given, axis=0)
    x += w["places"]
    asked = x[:, -last:]
    q = (asked.reshape(-1, WIDTH) @ (w["query"] / np.float32(np.sqrt(WIDTH)))).reshape(n, last, WIDTH)
    v = (x.reshape(-1, WIDTH) @ w["value"]).reshape(n, WINDOW, WIDTH)
    k = (w["key"].T @ x.reshape(-1, WIDTH).T).reshape(WIDTH, n, WINDOW).transpose(1, 0, 2)  # places last, as the product needs them
    attention = q @ k
    np.exp(np.clip(attention, -30, 30, out=attention), out=attention)
    attention[:, :, -last:] *= np.tri(last, dtype=np.float32)
    gaps = np.flatnonzero((given < 0).any(axis=1))
    attention[gaps] *= (given[gaps] >= 0)[:, None, :]
    # The narrow results are divided by the attention's sums, not the wide attention itself.
    share = 1 / (attention @ np.ones(WINDOW, np.float32) + np.float32(1e-9))[..., None]
    hidden = attention @ v
    hidden *= share
    hidden += asked
    logits = (hidden.reshape(-1, WIDTH) @ w["out"]).reshape(n, last, CLASSES)
    logits += np.take(pairs, given[:, -last:], axis=0)
    return logits, (x, q, k, v, attention, share, hidden)


def train_attention(pairs: np.ndarray, given: np.ndarray, wanted: np.ndarray, rounds: int = 4, batch: int = 16, rate: float = 0.02, start: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Fit the attention to windows of classes by Adam on the cross-entropy of the next class."""
    rng = np.random.default_rng(0)
    shapes = {"classes": (CLASSES + 1, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
    w = {name: (rng.standard_normal(shape) * 0.2).astype(np.float32) for name, shape in shapes.items()}
    w["out"] *= 0
    if start:
        w = {name: value.copy() for name, value in start.items()}
    # All weights are parts of one array, which each step changes at once.
    every = np.concatenate([value.ravel() for value in w.values()])
    ends = np.cumsum([value.size for value in w.values()])[:-1]
    w = {name: part.reshape(shapes[name]) for name, part in zip(w, np.split(every, ends))}
    first, second = np.zeros_like(every), np.zeros_like(every)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    product = lambda a, b: (a.transpose(0, 2, 1) @ b).sum(0)
    step, steps = 0, rounds * -(-len(given) // batch)
    for _ in range(rounds):
        order = rng.permutation(len(given))
        for at in range(0, len(order), batch):
            own, want = given[order[at : at + batch]], wanted[order[at : at + batch]].ravel()
            logits, (x, q, k, v, attention, share, hidden) = forward(w, pairs, own, STEP)
            error = flat(np.exp(logits, out=logits))
            total = error @ np.ones(CLASSES, np.float32)
            error[np.arange(len(want)), want] -= total
            real = want >= 0
            scale = (real / (total * max(1, real.sum()))).astype(np.float32).reshape(len(own), STEP, 1)  # nothing at gaps
            d_hidden = (error @ w["out"].T).reshape(hidden.shape) * scale
            d_context = d_hidden * share
            d_scores = d_context @ v.transpose(0, 2, 1)
            d_scores -= np.einsum("bij,bij->bi", d_context, hidden - x[:, -STEP:])[..., None]
            d_scores *= attention
            d_q = (d_scores @ k.transpose(0, 2, 1)) / np.float32(np.sqrt(WIDTH))
            d_k, d_v = d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_context
            place = (own.reshape(-1, 1) % (CLASSES + 1)) * WIDTH + np.arange(WIDTH)  # gaps have the last row
            d_x = (flat(d_k) @ w["key"].T + flat(d_v) @ w["value"].T).reshape(x.shape)
            d_x[:, -STEP:] += d_hidden + (flat(d_q) @ w["query"].T).reshape(d_q.shape)
            grads = {
                "places": d_x.sum(0),
                "query": product(x[:, -STEP:], d_q),
                "key": product(x, d_k),
                "value": product(x, d_v),
                "out": product(hidden * scale, logits),
                "classes": np.bincount(place.ravel(), d_x.ravel(), (CLASSES + 1) * WIDTH),
            }
            grad = np.concatenate([grads[name].ravel() for name in w], dtype=np.float32)
            step += 1
            first += 0.1 * (grad - first)
            second += 0.01 * (grad * grad - second)
            size = np.sqrt(second / (1 - 0.99**step)) + 1e-8
            every -= rate * (1 - step / (steps + 1)) / (1 - 0.9**step) * first / size
    return w


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows of ``text``; each text also counts one end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, _ = split_words(block.column(0))
            counts = pc.value_counts(words)
            yield pa.record_batch([counts.field("values"), counts.field("counts")], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _class_tables(words: DataFrame, ranks) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tables of a :class:`Scorer`, in its order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Subwords(ranks.value)
        for batch in batches:
            before, after, times = [], [], []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                own = split.of(word)
                before += [-1, *own]  # -1 stands for the border between words
                after += [*own, -1]
                times += [n] * (len(own) + 1)
            pairs, place = np.unique(np.array([before, after], np.int64), axis=1, return_inverse=True)
            yield pa.record_batch([*map(pa.array, pairs), pa.array(np.bincount(place.ravel(), times).astype(np.int64))], ["a", "b", "n"])

    pairs = stage(words.mapInArrow(run, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")), "subword_pairs")
    split = Subwords(ranks.value)
    # At most one row for each subword of the vocabulary.
    single = pairs.where("b >= 0").groupBy("b").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(split.size)
    counts[single["b"]] = single["n"]
    order = np.argsort(-counts, kind="stable")
    order = np.concatenate(([split.end], order[order != split.end]))
    edges = np.unique(np.geomspace(OWN, split.size, SHARED + 1).astype(int))
    class_of = np.empty(split.size, np.int16)
    class_of[order] = np.where(np.arange(split.size) < OWN, np.arange(split.size), OWN - 1 + np.searchsorted(edges, np.arange(split.size), side="right"))
    members = np.bincount(class_of, minlength=CLASSES)
    within = (counts + 1) / (np.bincount(class_of, counts, CLASSES) + members)[class_of]
    begins = np.bincount(class_of, within * split.begins, CLASSES).astype(np.float32)

    # The vocabulary bounds the table of classes, and the classes bound the pairs.
    spark = words.sparkSession
    table = F.broadcast(spark.createDataFrame(list(enumerate(class_of.tolist())) + [(-1, -1)], "s bigint, c int"))
    named = pairs.join(table.toDF("a", "ca"), "a").join(table.toDF("b", "cb"), "b").groupBy("ca", "cb").agg(F.sum("n").alias("n")).toPandas()
    grid = np.zeros((CLASSES + 1, CLASSES + 1))
    grid[named["ca"], named["cb"]] = named["n"]
    # After a word's last subword comes the first one of any word.
    table = grid[:-1, :-1] + grid[:-1, -1:] * grid[-1, :-1] / max(1, grid[-1, :-1].sum())
    base = (members > 0) * (np.bincount(class_of, counts, CLASSES) + 0.5)
    table += 5 * base / base.sum() + 1e-6
    return class_of, np.log(within), np.log(table / table.sum(1, keepdims=True)).astype(np.float32), begins, grid[-1, :-1]


def fit(training: DataFrame, words: DataFrame, ranks) -> Scorer:
    """Fit the model to ``text`` rows, given their word counts and a broadcast vocabulary."""
    blank = Scorer(*_class_tables(words, ranks), {})
    pairs = blank.pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Subwords(ranks.value)
        for block in text_blocks(batches):
            given, wanted, _ = blank.windows(_subwords(split, *split_words(block.column(0)))[0])
            chosen = np.random.default_rng(len(given)).permutation(len(given))[:SAMPLE_WINDOWS]
            yield pa.record_batch([pa.array(list(given[chosen])), pa.array(list(wanted[chosen]))], ["given", "wanted"])

    # The start: a bounded number of windows from whole texts.
    some = training.select("text").orderBy(F.xxhash64("text")).limit(SAMPLE_WINDOWS // 4)
    sample = some.mapInArrow(run, "given array<smallint>, wanted array<smallint>")
    rows = sample.orderBy(F.xxhash64("given", "wanted")).limit(SAMPLE_WINDOWS).toPandas()
    if len(rows):
        given, wanted = (np.stack(rows[c].to_numpy()).astype(np.int64) for c in ("given", "wanted"))
    else:
        given, wanted = np.zeros((0, WINDOW), np.int64), np.zeros((0, STEP), np.int64)
    blank.weights = train_attention(pairs, given, wanted)
    blank.weights = _train_on_all(training, blank, ranks)
    return blank


def _train_on_all(training: DataFrame, model: Scorer, ranks) -> dict[str, np.ndarray]:
    """Weights after one pass over every window of all texts: each task's own, averaged by its number of windows."""
    shared = training.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, own = Subwords(ranks.value), shared.value
        weights, windows = own.weights, 0
        for block in text_blocks(batches):
            given, wanted, _ = own.windows(_subwords(split, *split_words(block.column(0)))[0])
            weights = train_attention(own.pairs, given, wanted, rounds=1, batch=64, rate=0.002, start=weights)
            windows += len(given)
        if windows:
            flat = np.concatenate([weights[name].ravel() for name in sorted(weights)]).astype(np.float64)
            yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat * windows), pa.array(np.full(len(flat), windows))], ["at", "value", "n"])

    parts = training.select("text").mapInArrow(run, "at bigint, value double, n bigint")
    # One row for each weight of the model.
    mean = parts.groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("at")["value"].to_numpy(np.float32)
    if not len(mean):
        return model.weights
    names = sorted(model.weights)
    ends = np.cumsum([model.weights[name].size for name in names])[:-1]
    return {name: part.reshape(model.weights[name].shape) for name, part in zip(names, np.split(mean, ends))}


def _subwords(split: Subwords, words: pa.Array, counts: np.ndarray) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
    """Subwords of each text, the distinct words, each word's number among them and its first subword's place."""
    coded = words.dictionary_encode()
    distinct, number = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
    parts = [found or split.of(word) for word, found in zip(distinct, map(split.known.get, distinct))]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter(chain.from_iterable(parts), np.int64, sizes.sum())
    own = sizes[number]
    ends = np.cumsum(own)
    every = flat[np.repeat((np.cumsum(sizes) - sizes)[number] - (ends - own), own) + np.arange(own.sum())]
    return np.split(every, ends[np.cumsum(counts) - 1][:-1]), distinct, number, ends - own


def score_documents(docs: DataFrame, training: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Model and word-count scores of every row of ``doc_id`` and ``text``, learned from ``training``.

    ``vocabulary`` is a file of byte-level subword ranks that the session can read; by
    default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.

    Returns ``doc_id``; ``n_tokens`` (words and one end); ``n_known`` (tokens seen in
    training); ``train_tokens``; ``base_score``, the sum of log10((c + 1) / (N + V + 1))
    over tokens; and ``score``, the model's log10 probability of the text.  A null text
    is empty and has its end only.  Repeated rows are scored as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    words = stage(count_words(training), "word_counts")
    tokens, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1)).first()
    new = min(0.5, (once + 1) / (tokens + 2))  # weight of spellings
    model = spark.sparkContext.broadcast(fit(training, words, ranks))
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    frequent = spark.sparkContext.broadcast({r.word: r.n for r in top})
    everything = len(top) == distinct
    per_token = float(np.log10(tokens + distinct + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        split, known, own = Subwords(ranks.value), frequent.value, model.value
        for block in text_blocks(batches):
            words, counts = split_words(block.column(2))
            texts, names, number, first = _subwords(split, words, counts)
            starts = np.cumsum(counts) - counts
            spelled, share = own.log_words(texts, first, starts)
            seen = np.array([known.get(name, 0) for name in names], np.int64)[number]
            mixed = np.log10((1 - new) * seen * share + new * np.exp(np.maximum(spelled, -600)))
            mixed = np.where(seen > 0, mixed, spelled / np.log(10) + np.log10(new))
            score, met = np.add.reduceat(mixed, starts), np.add.reduceat(seen > 0, starts, dtype=np.int64)
            base = np.add.reduceat(np.log10(seen + 1.0), starts) - counts * per_token
            hashes = np.zeros(len(names), np.int64)
            if not everything:
                rare = np.flatnonzero(np.bincount(number[seen == 0], minlength=len(names)))
                hashes[rare] = np.array([xxhash.xxh64_intdigest(names[i].encode(), 42) for i in rare], np.uint64).view(np.int64)
            unmet = [hashes[n[s == 0]] if not everything else [] for n, s in zip(np.split(number, starts[1:]), np.split(seen, starts[1:]))]
            spellings, shares = ([p[s == 0] if not everything else [] for p, s in zip(np.split(v, starts[1:]), np.split(seen, starts[1:]))] for v in (spelled, share))
            columns = (block.column(0).to_pylist(), block.column(1).to_pylist(), counts.tolist(), met.tolist(), base.tolist(), score.tolist(), unmet, spellings, shares)
            yield from zip(*columns)

    schema = pa.schema(
        {"row": pa.int64(), "doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.int64()), "spelled": pa.list_(pa.float64()), "share": pa.list_(pa.float64())}
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    rows = stage(
        rows.mapInArrow(
            lambda batches: record_batches(scored(batches), schema, lambda row: 3 * len(row[6]) + 50, 1 << 19),
            "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>, spelled array<double>, share array<double>",
        ),
        "scores",
    )
    # Counts of words beyond the frequent ones are joined by the words' hashes.
    counts = words.select(F.xxhash64("word").alias("hash"), "n")
    found = rows.select("row", F.inline(F.arrays_zip("rare", "spelled", "share")).alias("hash", "spelled", "share")).join(counts, "hash")
    spelling = new * F.exp(F.greatest("spelled", F.lit(-600.0)))
    mixed = F.log10((1 - new) * F.col("n") * F.col("share") + spelling)
    alone = F.col("spelled") / float(np.log(10)) + float(np.log10(new))
    found = found.groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"), F.sum(mixed - alone).alias("score_gain")
    )
    return rows.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("score_gain", F.lit(0.0))).alias("score"),
    )
