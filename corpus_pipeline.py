"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and returns documents, the last
one the pieces of its training sequences. ``run`` writes every stage's result
as Parquet below the folder in ``spark.checkpoint.dir`` and reads it again for
the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import block_naming, chosen_path_join, language_crf, mixture, packing, queries
from cohortcast.session import checkpoint_root

#: How familiar a text's words must be for it to be in a language that the labels know.
LEAST_FAMILIAR = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no known language; fill in missing language labels.

    If no document is labelled, no language can be told and all stay.
    """
    model = language_crf.fit(language_crf.training_texts(docs))
    if not model.languages:
        return docs
    labelled = language_crf.label_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    kept = labelled.where((F.col("lang_pred") != language_crf.UNDETERMINED) & (F.col("familiar") >= LEAST_FAMILIAR))
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of several equal texts, and one of several equal rows."""
    kept = block_naming.exact_duplicates(docs).where("kept")
    return _with_ids(docs, kept).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    classes = chosen_path_join.similar_documents(docs)
    return _with_ids(docs, classes.where("doc_id <=> class_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by the sources' budgets; one read in several epochs is there as often.

    The document at which a source's budget ends is cut there. Ids may be null
    or stand for several texts, so rows are told apart by all they hold.
    """
    row = F.concat_ws("-", F.xxhash64(*docs.columns), F.xxhash64(F.lit(1), *docs.columns)).alias("row")
    sized = queries.with_domain(docs.select(row, "lang", "source", "text"))
    chosen = mixture.mix_documents(sized, queries.mixing_tokens(spark), id_column="row")
    reads = chosen.groupBy("row", "epoch").agg(F.min("taken").alias("taken"), F.max("tokens").alias("tokens"))
    read = docs.select(row, F.struct("*").alias("document")).join(reads, "row")
    cut = packing.text_cutter(spark, queries.tokenizer("word_bpe_49k.json"))
    over = F.when(F.col("taken") < F.col("tokens"), F.col("document.text"))
    read = read.select("document", cut(over, F.col("taken")).alias("cut"))
    own = {c: F.col(f"document.`{c}`") for c in docs.columns}
    own["text"] = F.coalesce("cut", "document.text").alias("text")
    if "n_chars" in own:
        own["n_chars"] = F.coalesce(F.length("cut").cast(docs.schema["n_chars"].dataType), "document.n_chars").alias("n_chars")
    return read.select(*own.values())


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"))


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


STAGES = [
    ("language", known_languages),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
