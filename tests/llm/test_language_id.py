"""Held-out accuracy and odd texts of the language model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartoflux.llm import language_id
from cartoflux.llm.common import hash_bucket


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = hash_bucket(F.col("doc_id"), 5) == 0
    model = language_id.train(docs.where(~held_out))
    assert model.languages == ["de", "en", "es", "fr"]
    rows = language_id.identify(docs.where(held_out), model).where("lang_pred <> 'und'").collect()
    assert len(rows) > 150
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_columns(spark):
    rows = [(i, text, lang, 5) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("", "fr"), ("12 !?", "en"), ("the bird", None), ("the cat " * 400_000, "en"), ("日本語", "ja")])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int")
    model = language_id.train(docs)
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["en", "fr", "und", "und", "und", "en", "en", "ja"]
    assert got[2].score == 0
    unlearned = language_id.train(docs.where("lang IS NULL"))
    assert {r.lang_pred for r in language_id.identify(docs, unlearned).collect()} == {"und"}


def test_languages_of_other_scripts(spark):
    """Sentences made up for this test; the last of each language is not learned from."""
    texts = {
        "ru": ["Сегодня утром мы пошли на рынок и купили свежий хлеб", "Он сказал, что поезд придёт только вечером", "Дети играли во дворе, когда начался дождь", "Мы купили хлеб и пошли домой, когда начался вечер"],
        "uk": ["Сьогодні вранці ми пішли на ринок і купили свіжий хліб", "Він сказав, що потяг прийде тільки ввечері", "Діти гралися у дворі, коли почався дощ", "Ми купили хліб і пішли додому, коли почався вечір"],
        "ar": ["ذهبنا هذا الصباح إلى السوق واشترينا الخبز", "قال إن القطار سيصل في المساء فقط", "كان الأطفال يلعبون في الفناء عندما بدأ المطر", "اشترينا الخبز وذهبنا إلى البيت في المساء"],
        "fa": ["امروز صبح به بازار رفتیم و نان تازه خریدیم", "او گفت که قطار فقط شب می‌رسد", "بچه‌ها در حیاط بازی می‌کردند که باران شروع شد", "نان خریدیم و شب به خانه رفتیم"],
        "pl": ["Dziś rano poszliśmy na targ i kupiliśmy świeży chleb", "Powiedział, że pociąg przyjedzie dopiero wieczorem", "Dzieci bawiły się na podwórku, gdy zaczął padać deszcz", "Kupiliśmy chleb i poszliśmy wieczorem do domu"],
    }
    rows = [(lang, text, n) for lang, own in texts.items() for n, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "lang string, text string, n int")
    got = language_id.identify(docs.where("n = 3"), language_id.train(docs.where("n < 3"))).collect()
    assert {r.lang: r.lang_pred for r in got} == {lang: lang for lang in texts}


def test_long_texts_keep_ngrams_across_blocks(monkeypatch):
    text = "abc déf ghi jkl xyz " * 5
    whole = language_id.text_grams(text)
    monkeypatch.setattr(language_id, "TEXT_BLOCK", 7)
    assert (language_id.text_grams(text) == whole).all()
