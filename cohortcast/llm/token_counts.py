"""Token counts of whole texts without shuffling a single pre-token.

A text is cut before each space that a word follows. No merge of a byte-level
BPE with the usual split pattern crosses such a cut, so the counts of the
pieces add up to the count of the text. Pieces are looked up in two tiers:

1. a compact table of frequent pieces, broadcast once. A BPE vocabulary lists
   the strings that were most frequent when it was made, so the table holds
   its word-like entries that the tokenizer itself encodes to one token; its
   size is bounded by the vocabulary, whatever the input;
2. a cache in each Python worker. Pieces found in neither are encoded by the
   library, many at a time, and remembered. The cache starts anew when full.

The job only maps: one scan, no exchange, nothing to lose with an executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortcast.llm.piece_encoding import PieceEncoder
from cohortcast.llm.worker_memory import Remembering, remembered

CUT = re.compile(r" (?=\S)")
PIECES_KEPT = 1_000_000


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Counts of word-like vocabulary entries, keyed without their leading space."""
    words = [t[1:] for t in tokenizer.get_vocab() if len(t) > 1 and t[0] == "Ġ" and t[1:].isascii()]
    encoded = tokenizer.encode_batch([" " + w for w in words], add_special_tokens=False)
    return {w: 1 for w, e in zip(words, encoded) if len(e.ids) == 1}


class PieceCounter:
    """Counts tokens of texts with a table of frequent pieces and a growing memory of others."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.encoder = PieceEncoder(definition)
        self.others = Remembering(lambda piece: len(self.encoder.encode(" " + piece)) // 4, PIECES_KEPT)
        self.frequent = frequent

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.encoder.stands_alone(text):
            return len(self.encoder.encode_whole(text)) // 4
        first, *pieces = CUT.split(text)
        frequent, others = self.frequent, self.others
        return len(self.encoder.encode(first)) // 4 + sum([frequent.get(p) or others[p] for p in pieces])


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A function of a text column that gives its number of tokens; null and empty texts have none.

    The tokenizer's definition is broadcast with the table, so executors need no file of it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(Tokenizer.from_str(definition))))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = remembered(shared.value[0], lambda: PieceCounter(*shared.value))
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return n_tokens


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, text: str | Column = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens)."""
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    counted = docs.withColumns({
        "n_bytes": F.octet_length(whole).cast("long"),
        "n_tokens": token_counter(docs.sparkSession, tokenizer_path)(whole),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
