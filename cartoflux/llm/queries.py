"""The corpus operators applied to whole tables: ``function(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.llm import (
    attention_lm, decontamination, html_text, language_id, line_dedup, mixing, simhash, vector_codes, warc,
)
from cartoflux.llm.common import hash_bucket, read_table
from cartoflux.session import shared_path


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents", "doc_id", "text"), shingle=4, bits=4)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes of every document, in order of the mix."""
    docs = mixing.mix_schedule(read_table(spark, root, "documents", "doc_id", "text", "source"))
    first = F.try_element_at("passes", F.lit(1))["finish"]
    return docs.orderBy(first.asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", mixing.words_taken(F.col("passes")).alias("taken"), first.alias("first_finish")
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    kept = line_dedup.dedup_lines(read_table(spark, root, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    held_out = hash_bucket(F.col("doc_id"), 5) == 0
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents, one row per document and passage."""
    return decontamination.find_passages(
        read_table(spark, root, "documents", "doc_id", "text"), read_table(spark, root, "benchmark", "item_id", "text")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, root, "pages", "page_id", "url", "html"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document by a model that a seventh of the documents is held out of."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    held_out = hash_bucket(F.col("doc_id"), 7) == 2
    scores = attention_lm.score_documents(docs, docs.where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of 16 indexes, with its error and its label's."""
    return vector_codes.compress(read_table(spark, root, "embeddings", "vec_id", "embedding", "label"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All web pages written to archives and read back: size, digest and how each is stored."""
    path = shared_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages", "page_id", "url", "html"), path)
    return warc.read_pages(spark, path)
