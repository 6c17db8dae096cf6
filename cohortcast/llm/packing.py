"""Pack documents into fixed-length training sequences by best-fit decreasing.

Every text is encoded and ends with an end-of-text id. A document longer than
a window is first cut into full windows; what remains of it, and every short
document, is placed, longest first, into the open window it fits most
tightly. A segment tree over the remaining capacities finds that window in a
dozen steps.

Each task packs the documents of its own partition, so nothing is shuffled,
and a task that runs again gives the same result. Only lengths and
checksums are held, in groups of bounded size; token ids never leave the
batch in which they were made. A partition ends with few windows that are not
full, so padding vanishes as partitions grow to their usual size.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortcast.llm.piece_encoding import PLAIN_TEXT, PieceEncoder, pack_ids
from cohortcast.llm.worker_memory import Remembering, forget, releasing, remembered

#: Remainders that one group of windows is packed from; bounds a task's memory.
GROUP = 500_000
PIECES_KEPT = 600_000
PIECES_COUNTED = 1_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class TightestWindow:
    """Open windows by remaining capacity, in a segment tree that counts them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (window, capacity) of least capacity that holds ``length``."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each length (1 to ``size``), and the number of windows used."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = TightestWindow(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take(length)
        if found is None:
            found, used = (used, size), used + 1
        window[i], offset[i] = found[0], size - found[1]
        open_windows.put(found[0], found[1] - length)
    return window, offset, used


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, remembered by white-space-delimited piece."""

    def __init__(self, definition: str, end_id: int, most: int = PIECES_KEPT):
        self.pieces = PieceEncoder(definition)
        self.end = pack_ids([end_id])
        self.known = Remembering(self.pieces.encode, most)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self.pieces.stands_alone(text):
            return self.pieces.encode_whole(text) + self.end
        return b"".join(map(self.known.__getitem__, text.split())) + self.end


class TextCounter:
    """Numbers of tokens of texts. Pieces are remembered with their counts alone, which takes half the memory of their ids."""

    def __init__(self, definition: str, most: int = PIECES_COUNTED):
        self.pieces = PieceEncoder(definition)
        self.known = Remembering(self._count, most)

    def count(self, text: str | None) -> int:
        """Tokens of a text without the end id."""
        text = text or ""
        if self.pieces.stands_alone(text):
            return len(self.pieces.encode_whole(text)) // 4
        if self.pieces.lower and PLAIN_TEXT.fullmatch(text):
            text = text.lower()  # fewer different pieces
        return sum(map(self.known.__getitem__, text.split()))

    def _count(self, piece: str) -> int:
        words = self.pieces.plain_words(piece)
        if words is None:
            return len(self.pieces.encode_whole(piece)) // 4
        if len(words) == 1:
            return self.pieces.word_length(words[0])
        return sum(map(self.known.__getitem__, words))


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A function of a text column that gives its number of tokens, without an end id; see pack_documents for the tokenizer."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    @releasing
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = remembered((shared.value, "counts"), lambda: TextCounter(shared.value))
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return n_tokens


def text_cutter(spark: SparkSession, tokenizer_path: str):
    """A function of a text and a number that gives the text up to the end of so many of its tokens."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def cut(texts: pd.Series, tokens: pd.Series) -> pd.Series:
        given = texts.notna()
        if not given.any():
            return pd.Series([None] * len(texts), dtype=object)
        forget()  # the tokenizer of a former count, and what it has learned
        tokenizer = Tokenizer.from_str(shared.value)
        ends = lambda text, n: tokenizer.encode(text, add_special_tokens=False).offsets[int(n) - 1][1]
        return pd.Series([t[: ends(t, n)] if known else None for t, n, known in zip(texts, tokens, given)], dtype=object)

    return cut


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   pieces_kept: int = PIECES_KEPT) -> DataFrame:
    """One row per piece of a document: where it starts, and where it lies in which sequence.

    ``docs`` needs doc_id and text; other columns are ignored. ``length`` ids
    of the document from ``start`` on lie in sequence ``sequence_id`` from
    ``offset`` on. ``ids_crc32`` is the checksum of those ids as little-endian
    unsigned 32-bit integers, ``doc_tokens`` the document's length with its
    end id. A null or empty text is its end id alone; a row with a null id and
    a repeated row are packed like any other. No rows give no pieces.

    The tokenizer must drop white space between words and never join tokens
    across it; pieces between white space are then encoded one by one. Each
    Python worker remembers ``pieces_kept`` of them, about 200 bytes each.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered((shared.value, end_id), lambda: TextEncoder(shared.value, end_id, pieces_kept))
        first = TaskContext.get().partitionId() << 33  # leaves each partition eight billion sequences
        held, rows = [], 0
        for batch in batches:
            pieces = _cut(encoder, batch, size)
            held.append(pieces)
            rows += len(pieces["length"])
            if rows >= GROUP:
                out, first = _placed(held, size, first)
                yield out
                held, rows = [], 0
        if held:
            yield _placed(held, size, first)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(releasing(pack), PIECES)


def _cut(encoder: TextEncoder, batch: pa.RecordBatch, size: int) -> dict:
    """Every document as full windows and a remainder."""
    row, start, length, crc, total = [], [], [], [], []
    for i, text in enumerate(batch.column("text")):
        ids = encoder.encode(text.as_py())
        n = len(ids) // 4
        for at in range(0, n, size):
            part = ids[4 * at : 4 * (at + size)]
            row.append(i)
            start.append(at)
            length.append(len(part) // 4)
            crc.append(crc32(part))
            total.append(n)
    out = {"start": start, "length": length, "ids_crc32": crc, "doc_tokens": total}
    out = {k: np.array(v, np.int64) for k, v in out.items()}
    out["doc_id"] = batch.column("doc_id").take(pa.array(row, pa.int64()))
    return out


def _placed(held: list[dict], size: int, first: int) -> tuple[pa.RecordBatch, int]:
    names = ("start", "length", "ids_crc32", "doc_tokens")
    columns = {n: np.concatenate([p[n] for p in held]) for n in names}
    window, offset, used = best_fit_decreasing(columns["length"], size)
    columns |= {"sequence_id": window + first, "offset": offset}
    columns["doc_id"] = pa.concat_arrays([p["doc_id"] for p in held])
    order = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_pydict({n: pa.array(columns[n]) for n in order}), first + used
