"""Counts, probabilities and held-out scores of the language model."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from cartoflux.llm import attention_lm
from cartoflux.llm.attention_lm import CLASSES, STEP, WIDTH, WINDOW, Scorer, forward, score_documents, train_attention


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("frequent", [200_000, 5])
def test_word_counts_and_base_score(spark, frequent, monkeypatch):
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", frequent)
    texts = ["The cat\tsat on the MAT", "the dog and the cat É é", "", None, "unseen words only", "e E end", "the cat " * 30_000]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)] + [(0, texts[0], 2.5), (None, "the", 0.0)], "doc_id bigint, text string, score double")
    rows = score_documents(docs, docs.where("doc_id IN (0, 1, 2, 3)")).collect()
    training = [texts[0], texts[0], *texts[1:4]]
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) + ["END"]
    counts = Counter(w for t in training for w in words(t))
    total = sum(counts.values())
    assert len(rows) == 9
    for r in rows:
        own = words(texts[r.doc_id] if r.doc_id is not None else "the")
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0


def test_rare_words_count_in_the_score(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the cat number{i} and the dog number{i + 1}") for i in range(20)], "doc_id bigint, text string").coalesce(1)
    scores = []
    for frequent in (200_000, 3):
        monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", frequent)
        scores.append([r.score for r in score_documents(docs, docs).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_attention_learns_from_documents_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(attention_lm, "SAMPLE_WINDOWS", 0)
    docs = spark.createDataFrame([("one two three four",)] * 50, "text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    assert attention_lm.fit(docs, attention_lm.count_words(docs), ranks).weights["out"].any()


def test_every_window_trains_the_attention(spark, monkeypatch):
    """Each text's subwords, ends included, are wanted once in the pass over all documents."""
    texts = ["one two three four " * 200, "five", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    model = attention_lm.fit(docs, attention_lm.count_words(docs), ranks)

    def count(pairs, given, wanted, start, **_):
        return {name: np.full_like(value, (wanted >= 0).sum()) for name, value in start.items()}

    monkeypatch.setattr(attention_lm, "train_attention", count)
    assert attention_lm._train_on_all(docs, model, ranks)["out"].max() == 801 + 2 + 1


def test_each_subword_is_scored_once_with_its_context():
    rng = np.random.default_rng(0)
    weights = {n: rng.standard_normal(s).astype(np.float32) * 0.3 for n, s in {"classes": (CLASSES + 1, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}.items()}
    pairs = rng.standard_normal((CLASSES, CLASSES)).astype(np.float32)
    scorer = Scorer(np.arange(CLASSES).astype(np.int16), np.zeros(CLASSES), pairs, np.full(CLASSES, 0.5), np.ones(CLASSES), weights)
    texts = [np.append(rng.integers(0, CLASSES - 1, n), CLASSES - 1) for n in (0, 1, STEP - 1, STEP, 5 * STEP + 3)]
    logs = np.split(scorer.log_subwords(texts)[0], np.cumsum([len(t) for t in texts])[:-1])
    for text, own in zip(texts, logs):
        before = np.append(CLASSES - 1, text[:-1])
        for at in range(len(text)):
            # The window that ends with the step holding this place.
            end = (at // STEP + 1) * STEP
            window = np.full(WINDOW, -1)
            seen = before[max(0, end - WINDOW) : at + 1]
            window[WINDOW - end + max(0, end - WINDOW) :][: len(seen)] = seen
            logits = forward(weights, pairs, window[None], STEP)[0][0, at % STEP].astype(float)
            assert own[at] == pytest.approx(logits[text[at]] - np.log(np.exp(logits).sum()), abs=1e-3)


def test_spellings_of_all_next_words_sum_to_one():
    """Made-up subwords: classes 0 to 3 begin a word, 4 to 6 go on with it; longer words take what is left."""
    rng = np.random.default_rng(2)
    begins = (np.arange(CLASSES) < 4) | (np.arange(CLASSES) == CLASSES - 1)
    weights = {n: rng.standard_normal(s).astype(np.float32) * 0.1 for n, s in {"classes": (CLASSES + 1, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}.items()}
    pairs = np.full((CLASSES, CLASSES), -30, np.float32)
    pairs[:, [0, 1, 2, 3, CLASSES - 1]], pairs[:, [4, 5, 6]] = 0, -2
    scorer = Scorer(np.arange(CLASSES).astype(np.int16), np.zeros(CLASSES), pairs, begins.astype(np.float32), np.ones(CLASSES), weights)
    words = [[a, *tail] for a in range(4) for tail in ([], [4], [5], [6], *([x, y] for x in (4, 5, 6) for y in (4, 5, 6)))]
    total = 0
    for word in words:
        text = np.array([1, *word, CLASSES - 1])
        total += np.exp(scorer.log_words([text], np.array([0, 1, len(text) - 1]), np.array([0]))[0][1])
    end = np.exp(scorer.log_words([np.array([1, CLASSES - 1])], np.array([0, 1]), np.array([0]))[0][1])
    assert 0.98 < total + end <= 1 + 1e-5


def test_attention_learns_from_earlier_places():
    """Made-up windows: every other class is 9; the rest come from the window's own half of eight classes."""
    rng = np.random.default_rng(1)
    lines = rng.integers(0, 4, (1500, WINDOW + 1)) + 4 * rng.integers(0, 2, (1500, 1))
    lines[:, ::2] = 9
    given, wanted = lines[:, :WINDOW], lines[:, WINDOW - STEP + 1 :]
    flat = np.full((CLASSES, CLASSES), -5.0, np.float32)
    logits = forward(train_attention(flat, given, wanted, rounds=20), flat, given[:50], STEP)[0].astype(float)
    logs = logits - np.log(np.exp(logits).sum(-1, keepdims=True))
    after_nine = np.take_along_axis(logs, wanted[:50, :, None], -1)[:, ::2]
    assert -after_nine.mean() < 1.6  # log(4) is 1.39; without a look back it is log(8), 2.08


def test_held_out_texts_score_better_than_shuffled_letters(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").where("length(text) > 200")
    odd = docs.where("doc_id % 7 = 0")
    mixed = odd.selectExpr("doc_id", "reverse(text) AS text")
    training = docs.where("doc_id % 7 <> 0")
    rows = score_documents(odd, training).collect()
    assert sum(r.score for r in rows) > 0.9 * sum(r.score for r in score_documents(mixed, training).collect())
