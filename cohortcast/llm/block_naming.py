"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. Equal blocks get the same integer
name and different blocks different ones; adjacent pairs of names are then
named in the same way, again and again, until one name is left for each
document. Texts are equal exactly when their last names and lengths are.

Names come from sorting. Blocks travel as two 64-bit hashes, which are checked
against the blocks themselves while those are grouped (map-side first, so a
text repeated a million times is sent once by each task): should two different
blocks ever share both hashes, the job hashes again with another seed. Text is
therefore shuffled once; everything after that moves a few integers per block.
Each level of names is checkpointed, so a name never changes if an executor is
lost, and joins on names can be split where one name is very frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.session import checkpoint_root

BLOCK_BYTES = 4096


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc, bytes, name) for each distinct ``doc`` of ``docs`` (doc, text)."""
    checkpoint_root(docs.sparkSession)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    last = F.floor((F.greatest(F.octet_length(raw), F.lit(1)) - 1) / block_bytes)
    blocks = docs.select("doc", F.octet_length(raw).alias("bytes"), F.posexplode(
        F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.substring(raw, i.cast("int") * block_bytes + 1, F.lit(block_bytes)))
    ).alias("at", "block"))
    seed = 0
    while True:
        hashed = blocks.withColumns({"h1": F.xxhash64(F.lit(seed), "block"), "h2": F.xxhash64("block", F.lit(seed + 1))})
        contents = hashed.groupBy("h1", "h2", "block").count().select("h1", "h2").checkpoint()
        if contents.count() == contents.distinct().count():
            break
        seed += 2
    level = _named(hashed.select("doc", "bytes", "at", "h1", "h2"), contents)
    done = level.where(f"bytes <= {block_bytes}")
    level, reach = level.where(f"bytes > {block_bytes}"), block_bytes
    while not level.isEmpty():
        pairs = level.groupBy("doc", "bytes", F.expr("at div 2").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("h1"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("h2"),
        )
        named = _named(pairs, pairs.select("h1", "h2").distinct())
        reach *= 2
        done = done.union(named.where(f"bytes <= {reach}"))
        level = named.where(f"bytes > {reach}")
    return done.select("doc", "bytes", "name").distinct()


def _named(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace (h1, h2) by the position of the pair among the sorted distinct ``keys``."""
    names = keys.sort("h1", "h2").withColumn("name", F.monotonically_increasing_id()).checkpoint()
    return rows.join(names, ["h1", "h2"]).drop("h1", "h2").checkpoint()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which of its equal texts stays.

    Columns: doc_id, keep_id (the largest doc_id among equal texts, which
    stays), group_size, kept, text_sha256. A null text counts as empty. Rows
    that repeat an id and its text share one verdict and count one by one;
    rows that repeat an id with another text are told apart. A null id is the
    smallest. Other columns are ignored.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    key = F.struct(F.col("doc_id"), F.xxhash64(whole).alias("text_hash"))
    rows = docs.select(key.alias("doc"), whole.alias("text"))
    names = document_names(rows)
    hashes = rows.select("doc", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    named = hashes.join(names, "doc").checkpoint()
    groups = named.groupBy("bytes", "name").agg(F.max("doc.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.checkpoint()  # a join of two plain shuffles can be split at a text with very many copies
    return named.join(groups, ["bytes", "name"]).select(
        "doc.doc_id", "keep_id", "group_size", F.col("doc.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
