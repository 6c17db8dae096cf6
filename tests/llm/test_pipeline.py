"""The pipeline from documents to training sequences, and what its stages must leave as it is."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortcast.llm import language_crf, packing, queries, surrogates, warc_revisits

# Texts made up for the tests, odd ones among them.
WORDS = {
    "en": "the house and this water that was there with other things which they have been".split(),
    "de": "das haus und dieses wasser wird nicht mit anderen dingen zwischen ihnen gewesen sein".split(),
}
CLASHING = {"score": "double", "lang_pred": "string", "row": "string", "new": "int", "names": "string", "epoch": "int", "_id": "int",
            "_label": "string", "domain": "string", "taken": "int", "document": "string", "cut": "int"}


def written(spark, folder, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema).withColumns({c: F.lit("7").cast(t) for c, t in CLASHING.items()})
    docs.repartition(2).write.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def rows():
    def text(lang, i):
        words = WORDS[lang]
        return " ".join(words[(i * k + k * k) % len(words)] + ("" if k % 3 else f" n{chr(97 + i % 26)}{chr(97 + k % 26)}") for k in range(40 + i))

    own = [(i, text(lang := "de" if i % 3 else "en", i), lang, f"web{i % 2}", 0) for i in range(40)]
    return own + [(100, own[3][1], "de", "web0", 0), (101, None, "en", "web0", 0), (102, "½ ² 5", None, None, 0), (104, "это русский текст о погоде", None, "web0", 0), (103, own[4][1] + " end", "de", "web1", 0)]


def test_stages_keep_columns_and_budgets(spark, tmp_path, rows):
    written(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = lambda kept: sum(len(library.encode(r.text, add_special_tokens=False).ids) for r in kept)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.collect()
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept = docs.collect()
        assert kept and {c: {str(r[c]) for r in kept} for c in CLASHING} == {c: {"7.0" if t == "double" else "7"} for c, t in CLASHING.items()}, name
        ids = {r.doc_id for r in kept}
        if name == "language":
            assert ids == {r[0] for r in rows} - {101, 102, 104}
        elif name == "exact_copies":
            assert not {3, 100} <= ids
        elif name == "near_copies":
            assert len({4, 103} & ids) == 1
        else:
            assert abs(tokens(kept) - tokens(before)) <= 4
    assert not corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_without_documents(spark, tmp_path):
    written(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_numerals_are_no_letters(spark):
    model = language_crf.fit([("en", " ".join(WORDS["en"])), ("de", " ".join(WORDS["de"]))])
    found = language_crf.label_languages(spark.createDataFrame([("½ ² 5 Ⅷ",), ("this house",)], "text string"), model).collect()
    assert found[0].lang_pred == "und" and found[0].score == 0 and found[1].lang_pred in WORDS


def test_header_names_that_differ_in_case_are_one(spark):
    rows = [("a", "http://x/", 1, "response", 200, {"ETag": '"1"', "etag": '"1"', "Vary": "a", "vary": "b"}), ("b", "http://x/", 2, "revisit", 304, {"Etag": '"1"', "ETAG": '"1"'})]
    records = spark.createDataFrame(rows, "record_id string, url string, at int, record_type string, status int, headers map<string,string>")
    found = warc_revisits.resolve_revisits(records.withColumn("captured_at", F.timestamp_seconds("at"))).first()
    assert (found.state, found.headers) == ("confirmed", {"etag": '"1"', "vary": "a, b"})


def test_french_and_spanish_titles(spark):
    # Names made up for the test.
    docs = spark.createDataFrame([(1, "Mme Dupont et M. Durand, Sr. García")], "doc_id long, text string")
    text = surrogates.replace_personal_data(docs, "key").first().text
    assert not any(name in text for name in ("Dupont", "Durand", "García")) and text.startswith("Mme ") and " M. " in text


def test_token_counts_and_cuts_follow_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["", None, "Some words, ½ and more", "x" * 300, "漢字 é İ ok"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = docs.select("text", packing.token_counter(spark, path)("text").alias("n")).collect()
    assert [r.n for r in found] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    cut = docs.where("doc_id = 2").select(packing.text_cutter(spark, path)("text", F.lit(2)).alias("t")).first().t
    assert cut == "Some words"


def test_counter_remembers_counts_alone():
    with open(queries.tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        counter = packing.TextCounter(f.read())
    library = counter.pieces.tokenizer
    # Made-up texts: letters whose lower case depends on their place or is longer, separators, special tokens.
    texts = ["", "it's DON'T ''s 123 a\xa0b", "İstanbul ΣΑΣ Σ. x", "ȺȾɁ Ɓx", "<|endoftext|> a", "naïve “Quoted” É e\u0301", "a\x1cb", "5 , a,b"]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(None) == 0
    assert not counter.pieces.words and {type(n) for n in counter.known.values()} == {int}
