"""URL parts, rules and held-out verdicts of the model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartoflux.llm import url_filter

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]


@pytest.fixture(scope="module")
def model(spark):
    # Made-up hosts.
    bad = ["cheap-pills", "casino-win", "free-casino", "pills-shop", "casino-bonus", "best-pills"]
    good = ["library", "weather", "gardening", "cityhall", "museum", "bookshop"]
    rows = [(f"http://{f}{n}.example.com/en/{i}", int(n in bad)) for i, n in enumerate(bad + good) for f in ("", "www.")]
    return url_filter.train(spark.createDataFrame([*rows, (None, 1), ("http://x.org", None)], "url string, blocked int"))


def test_parts_rules_and_model(spark, model):
    cases = [
        ("HTTPS://Www.Example.NET/en/A?b=/c#d", "www.example.net", "/en/A", "example.net/en/", "allow"),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("http://example.net", "example.net", "", None, None),
        ("http://a.com?x=://b/", "a.com", "", None, None),
        ("//no.scheme/de/", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
        ("http://ÀB.com/é\n/x#y", "Àb.com", "/é\n/x", None, None),
        ("http://old.casino-pills.example.com/fr/9", "old.casino-pills.example.com", "/fr/9", None, "block"),
        ("http://newlibrary.example.com/fr/9", "newlibrary.example.com", "/fr/9", None, "allow"),
        ("http://x.example.com/de/" + "y" * 100_000, "x.example.com", "/de/" + "y" * 100_000, "example.com/de/", "block"),
    ]
    pages = spark.createDataFrame([(i, c[0], 1) for i, c in enumerate(cases)], "page_id bigint, url string, score int")
    judged = url_filter.judge_urls(pages, RULES, model)
    got = {r.page_id: r for r in judged.collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict in ((verdict,) if verdict else ("allow", "block"))
    assert judged.where(~F.col("score").between(0, 1)).count() == 0
    assert "Python" not in judged._jdf.queryExecution().toString()
    assert url_filter.judge_urls(pages.limit(0), [], model).count() == 0
