"""URL verdicts from host rules and a logistic regression on character n-grams.

Everything per URL is a column expression; only the fit on the small labelled
table uses MLlib.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflux.llm.common import ascii_lower

SLOTS = 4096  # hashed n-grams
SIZES = (3, 4, 5)  # characters in an n-gram


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def slots(host: Column, path: Column) -> Column:
    """The distinct hashed n-grams of a host and a path, kept apart by a prefix."""
    parts = []
    for mark, text in (("h", F.concat(F.lit("^"), host, F.lit("$"))), ("p", path)):
        for n in SIZES:

            def grams(chars: Column) -> Column:
                starts = F.sequence(F.lit(0), F.greatest(F.size(chars) - n, F.lit(0)))
                return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(mark), *[F.get(chars, i + k) for k in range(n)]), F.lit(SLOTS)))

            parts.append(with_value(F.split(text, ""), grams))
    return F.array_distinct(F.concat(*parts))


def train(labelled: DataFrame, ridge: float = 0.0003) -> tuple[list[float], float]:
    """Weights and intercept fitted to a small table of ``url`` and ``blocked`` (0 or 1).

    Rows with a null in either column are left out.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL")

    def dense(own: Column) -> Column:
        # Scaled to length one, so that URLs with many n-grams don't outweigh the others.
        every = F.sequence(F.lit(0), F.lit(SLOTS - 1))
        return F.transform(every, lambda i: F.array_contains(own, i.cast("bigint")).cast("double") / F.sqrt(F.size(own)))

    own = slots(host_of(F.col("url")), path_of(F.col("url")))
    rows = known.select(F.col("blocked").cast("double").alias("label"), array_to_vector(with_value(own, dense)).alias("features"))
    fitted = LogisticRegression(regParam=ridge, standardization=False, maxIter=40).fit(rows.coalesce(1))
    return [float(w) for w in fitted.coefficients], float(fitted.intercept)


def blocked_score(host: Column, path: Column, model: tuple[list[float], float]) -> Column:
    """Probability that a URL is to be blocked."""
    weights, intercept = model
    table = F.lit(weights)

    def score(own: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda t, slot: t + F.element_at(table, slot.cast("int") + 1))
        return 1 / (1 + F.exp(-(total / F.sqrt(F.size(own)) + intercept)))

    return with_value(slots(host, path), score)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``size``, ``rule`` and ``verdict``; else null.

    A rule is ``(verdict, "host/path")``.  It fits its host and all subdomains when the
    URL's path starts with the rule's.
    """
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fit = (host.eqNullSafe(F.lit(name)) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: tuple[list[float], float]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    The verdict, ``allow`` or ``block``, is that of the longest fitting rule; without
    one the model blocks from a score of 0.5.  A null URL or one without ``://`` has an
    empty host and path and is left to the model, which scores them like any other.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "score", blocked_score(F.col("host"), F.col("path"), model)
    )
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "score"
    )
