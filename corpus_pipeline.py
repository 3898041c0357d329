"""A training corpus from raw documents in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.  ``root`` is the folder
of the other tables.  All stages return the columns of ``docs``; the last adds the
pass, the words taken and the finish time of each document in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.llm import decontamination, language_id, line_dedup, mixing, simhash
from cartoflux.llm.common import read_table, send_if_small, stage


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has one, computed from the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told, and fill in missing ``lang`` values.

    Those without a letter go, null and empty texts among them.  Without any labelled
    document there is nothing to learn from, and all documents with a letter stay as they are.
    """
    letters = docs.where(F.col("text").rlike(r"\p{L}"))
    if "lang" not in docs.columns or docs.where("text IS NOT NULL AND lang IS NOT NULL").isEmpty():
        return letters
    known = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), language_id.train(docs)).where("lang_pred <> 'und'")
    filled = F.coalesce("doc.lang", "lang_pred")
    return known.select(*[filled.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that a document with a smaller id holds; ``n_chars`` follows the text.

    Every document stays, if need be with an empty text; null texts become empty.
    """
    return _with_length(line_dedup.dedup_lines(docs)).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group; texts without a word are one group."""
    return simhash.keep_one_each(docs, shingle=4, bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, whether or not they have an id.

    Rows are known by a hash of id and text, so repeated rows go together.
    """
    key = F.xxhash64("doc_id", "text")
    found = decontamination.find_passages(docs.select(key.alias("doc_id"), "text"), read_table(spark, root, "benchmark", "item_id", "text"))
    found = send_if_small(stage(found.select(F.col("doc_id").alias("found")).distinct(), "contaminated"), F.lit(16))
    return docs.join(found, key == F.col("found"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that a 5:2:1 mix of the sources takes, repeated and ordered as in the mix."""
    return _with_length(mixing.mixed_texts(docs))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "_"))
    return docs
