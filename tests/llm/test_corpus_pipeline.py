"""Every stage of the corpus pipeline, and the whole, on small made-up documents with odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, pass int, taken string, finish double, score int, label string"
EN = "the cat and the dog walked over the old bridge to see what was on the other side of the river number {}"
DE = "der hund und die katze gingen über die alte brücke um zu sehen was auf der anderen seite des flusses war nummer {}"
PASSAGE = "which planet of the solar system has the largest number of known moons today"


def _docs(spark, lang=True):
    rows = [(i, (DE if i % 2 else EN).format(" ".join(f"{i * 7 + j}" for j in range(30))), ("de" if i % 2 else "en") if lang and i % 5 else None, "ab"[i % 2]) for i in range(40)]
    rows += [(100, None, "en", "a"), (101, "", None, None), (102, "123 456 !!", "en", "a"), (None, f"{EN.format('x y z')} {PASSAGE}", None, "b"), (3, rows[3][1], rows[3][2], "b")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 7, "own", 0.5, 3, "own") for r in rows], SCHEMA)


@pytest.fixture()
def root(spark, scratch_dir):
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    return scratch_dir


def test_languages_are_filled_in(spark, root):
    docs = _docs(spark)
    got = {(r.doc_id, r.text): r.lang for r in cp.keep_known_languages(spark, docs, root).collect()}
    assert not {d for d, _ in got} & {100, 101, 102} and len(got) == 41
    assert all(lang == ("de" if text.startswith("der") else "en") for (_, text), lang in got.items())


@pytest.mark.parametrize("change", [lambda d: d, lambda d: d.drop("lang")])
def test_unlabelled_documents_stay(spark, root, change):
    docs = change(_docs(spark, lang=False).where("doc_id IS NULL OR doc_id NOT IN (100, 102)"))
    got = cp.keep_known_languages(spark, docs, root)
    assert got.columns == docs.columns and got.count() == docs.count() - 1


def test_contaminated_rows_without_an_id_go(spark, root):
    docs = _docs(spark)
    got = cp.drop_contaminated(spark, docs, root)
    assert got.columns == docs.columns and got.count() == docs.count() - 1
    assert not got.where("doc_id IS NULL").count()


def test_repeated_lines_and_near_duplicates(spark, root):
    docs = _docs(spark)
    lines = cp.drop_repeated_lines(spark, docs, root)
    assert lines.columns == docs.columns and lines.count() == docs.count()
    assert not lines.where("n_chars <> length(text)").count()
    kept = cp.keep_one_near_duplicate(spark, docs, root)
    assert kept.columns == docs.columns and kept.where("doc_id = 3").count() == 1


def test_mix_replaces_columns_of_its_own_names(spark, root):
    mixed = cp.mix_sources(spark, _docs(spark), root)
    assert sorted(mixed.columns) == sorted(_docs(spark).columns)
    rows = mixed.collect()
    assert rows and all(len(r.text.split()) == r.taken > 0 and r.score == 3 for r in rows)


def test_whole_pipeline(spark, root):
    _docs(spark).write.parquet(os.path.join(root, "documents.parquet"))
    rows = cp.run(spark, root).collect()
    kept = {r.doc_id for r in rows}
    # The mix takes all of source "a", whose weight is above its size, and a part of "b".
    assert set(range(0, 40, 2)) <= kept <= set(range(40)) and len(kept) > 25
    assert [r.finish for r in rows] == sorted(r.finish for r in rows)


def test_no_documents(spark, root):
    _docs(spark).limit(0).write.parquet(os.path.join(root, "documents.parquet"))
    assert cp.run(spark, root).collect() == []
