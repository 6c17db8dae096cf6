"""Judge URLs by rules, and those that no rule covers by the look of their host and path.

A logistic regression on hashed character n-grams is trained on a small table
of labelled URLs. Hosts and paths have n-grams of their own, as "win" in a host
says something else than in a path. Training and scoring stay in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlModel:
    """``sizes``: lengths of the n-grams; ``buckets``: places they are hashed to.

    At most ``most_rows`` labelled URLs are learned from, chosen by hash.
    """

    sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 16
    penalty: float = 0.001
    most_rows: int = 20_000


@dataclass(frozen=True)
class Rule:
    """Covers a host with its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, query or fragment, A-Z in lower case, and the path after it; else two empty texts."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def _ngrams(text: Column, sizes: tuple[int, ...], mark: str) -> Column:
    """Character n-grams of a text between marks for its start and end.

    The text is split once: as an element of an outer array its letters are a
    value, where an expression would be worked out anew for every n-gram.
    """
    letters = F.concat(F.array(F.lit("^")), F.split(text, ""), F.array(F.lit("$")))
    grams = lambda own: F.concat(*[
        F.transform(own, lambda _, i: F.concat(F.lit(mark), F.array_join(F.slice(own, i + 1, F.lit(n)), ""))) for n in sizes])
    return F.flatten(F.transform(F.array(letters), grams))


def _with_ngrams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    return urls.withColumn("ngrams", F.concat(_ngrams(F.col("host"), sizes, "h"), _ngrams(F.col("path"), sizes, "p")))


def fit(labelled: DataFrame, settings: UrlModel = UrlModel()) -> PipelineModel | None:
    """Learn from ``labelled`` (url, blocked) what unwanted URLs look like; None unless both kinds occur.

    Null URLs and labels are left out, and repeated rows count once.
    """
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label")).distinct()
    rows = rows.orderBy(F.xxhash64("url"), "url", "label").limit(settings.most_rows)
    rows = _with_ngrams(rows.select(host.alias("host"), path.alias("path"), "label"), settings.sizes).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="ngrams", outputCol="features", numFeatures=settings.buckets, binary=True),
            LogisticRegression(regParam=settings.penalty, maxIter=50),
        ]).fit(rows)
    finally:
        rows.unpersist()


def _matching(rules: list[Rule]) -> Column:
    """The longest rule that covers a row's host and path, or null; of equally long ones that with the longer host."""
    def found(rule: Rule) -> Column:
        covers = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        return F.when(covers, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))

    order = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict))
    return F.coalesce(*[found(rule) for rule in order]) if order else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, settings: UrlModel = UrlModel(),
               key: str = "page_id", threshold: float = 0.5) -> DataFrame:
    """Whether to ``allow`` or ``block`` the url of each row of ``pages``: key, host, path, rule and verdict.

    ``rule`` is that which decided, or null where the model did: it blocks from
    a probability of ``threshold`` on. If it has nothing to learn from, it
    blocks nothing. A null URL, or one without ``://``, has an empty host and
    path, which no rule covers. Repeated rows are judged alike, and other
    columns are ignored. ``rules`` are those that a person keeps: some hundreds.
    """
    host, path = host_and_path(F.col("url"))
    model = fit(labelled, settings)
    urls = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path")).withColumn("match", _matching(rules))
    blocked = F.lit(False)
    if model:
        urls = model.transform(_with_ngrams(urls, settings.sizes))
        blocked = vector_to_array("probability")[1] >= threshold
    return urls.select(
        F.col("id").alias(key), "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"))
