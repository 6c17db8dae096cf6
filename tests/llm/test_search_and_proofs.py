"""Ranked search, dataset proofs and URL rules against plain versions of the same."""

import math
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import lexical_search, merkle_manifest, url_filter
from cohortcast.llm.url_filter import Rule

# Texts made up for the tests, odd ones among them.
TEXTS = [None, "", " .,;", "Tea and cake", "tea TEA tea", "CAKE, and tea!", "Élan éLAN", "x1 x-2 x3\x00x4", "tea\u00a0and", "and " * 400, "tea and cake"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, top):
    found = {doc: Counter(terms(text)) for doc, text in docs}
    n_docs, n_tokens = sum(map(bool, found.values())), sum(sum(c.values()) for c in found.values())
    holding = Counter(w for c in found.values() for w in c)
    for item, text in items:
        scores = Counter()
        for word in {w for w in terms(text) if holding[w]}:
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
            for doc, c in found.items():
                if c[word]:
                    norm = 100 - 50 + (50 * sum(c.values()) * n_docs) // n_tokens
                    scores[doc] += weight * (10**9 * c[word] // (1000 * c[word] + 20 * norm))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:top]
        yield from ((item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1))


@pytest.mark.parametrize("segment", [3, 20_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment)
    words = [f"w{i % 7 * i % 13}" for i in range(60)]
    docs = [*enumerate(TEXTS), *[(100 + i, " ".join(words[i % 9 : i % 31])) for i in range(60)]]
    items = [(7, "Tea? and cake"), (8, None), (9, "unknown"), (10, " ".join(words)), (11, "élan"), (12, ""), (13, "x1 x4")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), top=5)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 5))


def test_search_without_documents_or_terms(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tea")], "item_id long, text string")
    assert lexical_search.rank_documents(none, items).isEmpty()
    assert lexical_search.rank_documents(none.withColumnRenamed("doc_id", "doc_id"), items.where("false")).isEmpty()


def test_words_of_long_texts_are_whole(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 7)
    text = "a bb ccc " + "d" * 30 + " é ee, f" + "g" * 9
    assert [w.decode() for part in lexical_search.words(text.encode()) for w in part] == terms(text)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "RUN", 24)
    sizes = {None: 3, "de": 1, "en": 150, "É": 64}
    rows = [(i, None if i % 5 == 0 else "s", lang, i, None if i % 11 == 0 else f"Text é {i}")
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows += [rows[-1], (None, None, "en", None, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, idx int").repartition(4)
    altered = F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    found = sorted(map(tuple, merkle_manifest.verify_rows(docs, {"text": altered}).collect()), key=repr)

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: digest(*map(written, (r[0], r[1], r[2], r[3], text)))
    groups = {g: sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0])) for g in sizes}
    trees = {g: tree([leaf(r, r[4]) for r in own]) for g, own in groups.items()}
    top = tree([trees[g][-1][0] for g in sizes])
    root, expected = top[-1][0], []
    for at, g in enumerate(sizes):
        for i, r in enumerate(groups[g]):
            arrived = r[4].lower() if r[4] and r[0] is not None and r[0] % 4 == 0 else r[4]
            node, siblings = leaf(r, arrived), []
            for levels, place in ((trees[g], i), (top, at)):
                for level in levels[:-1]:
                    start = place - place % 8
                    before, after = level[start:place], level[place + 1 : start + 8]
                    siblings += before + after
                    node, place = digest(*before, node, *after), place // 8
            expected.append((r[0], leaf(r, r[4]), trees[g][-1][0], root, digest(*siblings), node, node == root))
    assert found == sorted(expected, key=repr)
    assert {row[-1] for row in found} == {True, False}


def test_no_rows_have_no_proofs(spark):
    assert merkle_manifest.verify_rows(spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")).isEmpty()


def test_longest_rule_decides_and_the_model_learns_the_rest(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]
    urls = {
        None: (None, "allow"), "no address": (None, "allow"), "http://a.ORG/x": ("org/", "allow"), "http://a.org?/": (None, "allow"),
        "s://Example.org/es/?q": ("example.org/es/", "block"), "http://x.example.org/es": ("org/", "allow"),
        "http://badexample.org/es/": ("org/", "allow"), "http://com/de/": ("com/de/", "block"), "http://com/DE/": (None, "allow"),
        "http://new.casino-land.net/en": (None, "block"), "http://garden-land.net/en/" + "ab/" * 20_000: (None, "allow"),
    }
    # Hosts made up for the test.
    seen = [(f"http://{a}{b}.net/en/{i}", a == "casino-") for a in ("casino-", "garden-", "letters-") for i, b in enumerate(("win", "top", "best", "home", "one"))]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    labelled = spark.createDataFrame([*seen, (None, True), ("http://x", None)], "url string, blocked boolean")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, labelled).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
    untaught = url_filter.judge_urls(pages, [], labelled.where("false")).collect()
    assert {(r.rule, r.verdict) for r in untaught} == {(None, "allow")}
    assert (untaught[2].host, untaught[2].path) == ("a.org", "/x")
