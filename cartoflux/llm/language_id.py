"""Language identification with a character n-gram presence kernel.

The kernel of two texts is the share of blended n-grams (one to three
characters) that both contain.  N-grams are made of the real letters of any script
and hashed to 31 bits.  A bounded set of landmark texts maps a text to its Nyström
features, and one kernel ridge regression per language scores them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartoflux.session import ship_package

BORDER = 1  # stands for all characters between words
DIGIT = 21  # bits of a character in an n-gram's number
TEXT_BLOCK = 1 << 20  # characters of a text looked at together
SCORE_ROWS = 512  # texts in one matrix product
SHARPNESS = 6.0  # turns regression values into a probability-like score

# Lower-case code point of each letter, the code point of each combining mark (vowel
# signs of many scripts are marks) and ``BORDER`` for all other characters.
_LOOKUP: np.ndarray | None = None


def _symbols() -> np.ndarray:
    global _LOOKUP
    if _LOOKUP is None:
        symbols = np.full(0x110000, BORDER, np.uint64)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                symbols[code] = ord(char.lower()[0])
            elif unicodedata.category(char) in ("Mn", "Mc"):
                symbols[code] = code
        _LOOKUP = symbols
    return _LOOKUP


def _hashed(numbers: np.ndarray) -> np.ndarray:
    return (numbers * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int32)


# N-grams of borders only say nothing about the language.
BLANK = _hashed(np.array([BORDER, BORDER << DIGIT | BORDER, (BORDER << DIGIT | BORDER) << DIGIT | BORDER], np.uint64))


def text_grams(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text in ascending order; empty if it has no letter."""
    text = text or ""
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.int32)
    lookup, shift, parts = _symbols(), np.uint64(DIGIT), []
    for at in range(0, len(text), TEXT_BLOCK):
        # Blocks overlap by two characters, so no n-gram is missed.
        codes = np.frombuffer(text[max(0, at - 2) : at + TEXT_BLOCK].encode("utf-32-le", "surrogatepass"), "<u4")
        one = lookup[codes]
        two = one[:-1] << shift | one[1:]
        three = two[:-1] << shift | one[2:]
        parts.append(np.unique(_hashed(np.concatenate((one, two, three)))))
    grams = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
    return grams[~np.isin(grams, BLANK)]


@dataclass
class LanguageModel:
    """Landmark n-grams and ridge weights; ``predict`` scores texts."""

    languages: list[str]
    grams: np.ndarray  # all n-grams of the landmarks, ascending
    starts: np.ndarray  # where each n-gram's landmarks begin in ``holders``, and the end
    holders: np.ndarray  # landmarks that hold each n-gram
    scale: np.ndarray  # one over the root of each landmark's number of n-grams
    weights: np.ndarray  # landmarks x languages

    def kernel(self, grams: list[np.ndarray]) -> np.ndarray:
        """Kernel values of texts, given as n-grams, with all landmarks."""
        shared = np.zeros((len(grams), len(self.scale)), np.float32)
        if not len(self.grams):
            return shared
        for row, own in zip(shared, grams):
            place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
            place = place[self.grams[place] == own]
            first, counts = self.starts[place], self.starts[place + 1] - self.starts[place]
            listed = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            row[:] = np.bincount(self.holders[listed], minlength=len(row)) / np.sqrt(max(1, len(place)))
        return shared * self.scale

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language and its score for each text; ``und`` and 0 without letters."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), SCORE_ROWS):
            grams = [text_grams(text) for text in texts[at : at + SCORE_ROWS]]
            if not self.languages:
                names += ["und"] * len(grams)
                continue
            values = np.exp(SHARPNESS * np.clip(self.kernel(grams) @ self.weights, -2, 2))
            values /= values.sum(axis=1, keepdims=True)
            best = values.argmax(axis=1)
            for i, own in enumerate(grams):
                names.append(self.languages[best[i]] if len(own) else "und")
                scores[at + i] = values[i, best[i]] if len(own) else 0.0
        return names, scores


def _fit(grams: list[np.ndarray], labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        none = np.zeros(0, np.int32)
        return LanguageModel([], none, np.zeros(1, np.int64), none, np.zeros(0, np.float32), np.zeros((0, 0)))
    # Landmarks are the first texts of each language in turn.
    place = {name: 0 for name in languages}
    order = []
    for i, name in enumerate(labels):
        order.append((place[name], name, i))
        place[name] += 1
    chosen = [i for _, _, i in sorted(order)[:landmarks]]
    held = np.concatenate([grams[i] for i in chosen])
    holders = np.repeat(np.arange(len(chosen), dtype=np.int32), [len(grams[i]) for i in chosen])
    used, starts = np.unique(np.sort(held), return_index=True)
    scale = np.array([1 / np.sqrt(max(1, len(grams[i]))) for i in chosen], np.float32)
    holders = holders[np.argsort(held, kind="stable")]
    model = LanguageModel(languages, used, np.append(starts, len(held)), holders, scale, np.zeros((len(chosen), len(languages))))
    # Nyström features are K(x, landmarks) K(landmarks, landmarks)^(-1/2).
    values, vectors = np.linalg.eigh(model.kernel([grams[i] for i in chosen]).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = model.kernel(grams) @ root
    wanted = np.array([[1.0 if label == name else -1.0 for name in languages] for label in labels])
    # Each language counts as much as any other, however many texts it has.
    balance = np.array([1 / place[label] for label in labels])[:, None]
    gram = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
    model.weights = (root @ np.linalg.solve(gram, features.T @ (wanted * balance))).astype(np.float32)
    return model


def train(
    labelled: DataFrame, per_language: int = 250, landmarks: int = 160, texts: int = 25_000, ridge: float = 0.01
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` of a table; rows with either null are left out.

    Every language is learned.  The fit uses at most ``per_language`` texts of each, fewer
    where there would be more than ``texts`` in all, chosen by a hash of the text, and
    ``landmarks`` of them, shared by all languages, as landmarks.  Only the texts' hashed
    n-grams reach the session.
    """
    known = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy("key")
    # Rows are chosen by key alone; their texts are fetched by a join afterwards.
    keys = known.select("lang", F.xxhash64("text").alias("key")).distinct()
    sizes = keys.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    per_language = max(1, min(per_language, texts // max(1, sizes.count())))
    # Hashes spread evenly, so the lowest ones of a large language lie under a bound that few pass.
    low = F.col("key") / 2.0**64 + 0.5 <= (3 * per_language + 100) / F.col("size")
    few = keys.join(F.broadcast(sizes), "lang").where(low)
    chosen = few.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language)
    picked = known.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "key"]).select("lang", "n", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([text_grams(text) for text in batch.column(2).to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column(0), batch.column(1), grams], ["lang", "n", "grams"])

    ship_package(labelled.sparkSession)
    rows = picked.mapInArrow(run, "lang string, n int, grams array<int>").dropDuplicates(["lang", "n"]).toPandas()
    rows = rows[rows["grams"].map(len) > 0].sort_values(["n", "lang"])
    return _fit([np.asarray(g, np.int32) for g in rows["grams"]], list(rows["lang"]), landmarks, ridge)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A null text or one without a letter gives ``und`` with score 0.  Equal scores
    go to the language first in order.  Other columns are kept, except ones named
    ``lang_pred`` or ``score``, which are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    own = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *own]))
