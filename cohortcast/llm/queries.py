"""Jobs over the corpus tables: each applies one operator, with production settings, to its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import block_naming, chosen_path_join, language_crf, lexical_search, mixture, packing, projection_forest, secret_scan, surrogates, token_counts

from cohortcast.session import checkpoint_root
from cohortcast.sources.sinks import publish, read_published


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the credentials in each document, and a checksum of those of known form."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(written(known), 256).alias("base_sha256"), written("spans").alias("spans"),
        of_kind("random").alias("n_random"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json"), limit=512).drop("text")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of several equal documents stays."""
    return block_naming.exact_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and links of documents that share four fifths of their five-word shingles."""
    return chosen_path_join.similar_documents(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of each document lie in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), pieces_kept=1_000_000)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.98 or more within a label."""
    return projection_forest.similar_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model fitted on the labels of three quarters of them."""
    return language_crf.identify_languages(table(spark, data_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced under the key in SURROGATE_KEY, or else one drawn once and kept."""
    key = os.environ.get("SURROGATE_KEY") or kept_key(spark)
    return surrogates.replace_personal_data(table(spark, data_dir, "documents"), key)


def kept_key(spark: SparkSession) -> str:
    """A random key below the checkpoint folder, so that all runs there give the same surrogates and nobody else can."""
    stored = f"{checkpoint_root(spark)}/surrogate-key"
    if read_published(spark, stored) is None:
        publish(spark.createDataFrame([(secrets.token_hex(32),)], "key string"), stored)
    return read_published(spark, stored).first().key


def with_domain(docs: DataFrame) -> DataFrame:
    """The domain of a source is the family that its name begins with, e.g. ``web`` of ``web12``."""
    return docs.withColumn("domain", F.regexp_extract(F.coalesce("source", F.lit("")), r"^\D*", 0))


def mixing_tokens(spark: SparkSession, text: str = "text") -> Column:
    """The tokens that a document takes up in training sequences, by which budgets are counted."""
    return packing.token_counter(spark, tokenizer("word_bpe_49k.json"))(F.col(text))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read in which epoch so that small domains, languages and sources count for more."""
    return mixture.mix_documents(with_domain(table(spark, data_dir, "documents")), mixing_tokens(spark))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, to find leaked test data."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
