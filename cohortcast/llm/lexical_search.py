"""Rank documents for each of a set of items by the words they share.

Terms are dealt to owners, the rarest to the first. Every item travels from
owner to owner in a bundle that carries, for each segment of the documents, the
scores gathered so far; each owner adds what its own terms contribute. A bundle
is pruned without loss: once the terms still ahead can't lift a document past
the scores already certain for enough others, that document is dropped, and
frequent words then only add to the few that are left.

Documents are tokenised once, into segments of an inverted index that hold only
the items' terms. All work after that is by segment, so neither a word that is
in every document nor an item that matches all of them meets in one task.
Scores are sums of integers and don't depend on the order of summation.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cohortcast.session import checkpoint_root

#: Bytes that part terms become blanks, A-Z lower case; those above 127 belong to letters.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Documents and postings that one segment of the index holds at most.
SEGMENT_DOCS, SEGMENT_POSTINGS = 20_000, 4_000_000
#: Texts are cut into words by pieces of about this many bytes.
PIECE = 1 << 20
#: Owners that share the terms. Each holds about twice the postings of the one before it.
OWNERS = 4
#: Bytes of item texts that one search takes on; more items are searched in several blocks.
BLOCK_BYTES = 16_000_000
#: The term number under which a segment keeps its documents.
DOCUMENTS = -1

INDEX = "segment long, term int, places array<int>, counts array<int>, lengths array<int>, ids array<long>"
BUNDLE = "segment long, item int, closed boolean, places array<int>, scores array<long>, best array<long>"


def words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists of bounded size."""
    start = 0
    while start < len(text):
        piece = text[start : start + PIECE].translate(WORD_BYTES)
        if start + PIECE < len(text):
            cut = piece.rfind(b" ")
            if cut < 0:  # one term fills the piece: take it up to its end
                end = start + PIECE
                while end < len(text) and WORD_BYTES[text[end]] != 32:
                    end += 1
                piece = text[start:end].translate(WORD_BYTES)
            else:
                piece = piece[: cut + 1]
        start += len(piece)
        yield piece.split()


class _Segment:
    """Postings of some documents, gathered in the order in which they come."""

    def __init__(self) -> None:
        self.ids: list[int | None] = []
        self.lengths, self.sizes, self.terms, self.counts = array("i"), array("i"), array("i"), array("i")

    def add(self, doc_id: int | None, text: bytes, vocabulary: dict[bytes, int]) -> None:
        found: Counter = Counter()
        length = 0
        for part in words(text):
            length += len(part)
            found.update(map(vocabulary.get, part))
        found.pop(None, None)
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.sizes.append(len(found))
        self.terms.extend(found.keys())
        self.counts.extend(found.values())

    def rows(self, number: int) -> pa.RecordBatch:
        """A row for each term, and one for the documents; places follow the ids, null last."""
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i] or 0))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        own = np.frombuffer(self.lengths, np.int32)
        sizes = np.frombuffer(self.sizes, np.int32)
        terms = np.frombuffer(self.terms, np.int32) if self.terms else np.empty(0, np.int32)
        counts = np.frombuffer(self.counts, np.int32) if self.counts else np.empty(0, np.int32)
        places, lengths = np.repeat(place, sizes), np.repeat(own, sizes)
        by = np.lexsort((places, terms))
        names, starts = np.unique(terms[by], return_index=True)
        bounds = np.append(starts, len(by))

        def lists(values: np.ndarray, last: np.ndarray) -> pa.Array:
            ends = np.append(bounds, bounds[-1] + len(last)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([values[by], last]).astype(np.int32)))

        none = np.empty(0, np.int32)
        ids = pa.array([None] * len(names) + [[self.ids[i] for i in order]], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(names) + 1, number)), pa.array(np.append(names, DOCUMENTS).astype(np.int32)),
            lists(places, none), lists(counts, none), lists(lengths, own[order]), ids,
        ], names=[part.split()[0] for part in INDEX.split(", ")])


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Segments of an inverted index of ``docs`` (doc_id, text) over the terms of ``vocabulary``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held = _Segment()
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
            for doc_id, text in zip(ids, texts):
                held.add(doc_id, text.as_py() or b"", vocabulary)
                if len(held.ids) >= SEGMENT_DOCS or len(held.terms) >= SEGMENT_POSTINGS:
                    yield held.rows(number)
                    number, held = number + 1, _Segment()
        if held.ids:
            yield held.rows(number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(segments, INDEX)


def _impacts(counts: np.ndarray, lengths: np.ndarray, docs: int, tokens: int) -> np.ndarray:
    """What one occurrence pattern is worth: it saturates with its count and shrinks in long documents."""
    counts, lengths = counts.astype(np.int64), lengths.astype(np.int64)
    norm = 100 - 50 + (50 * lengths * docs) // tokens
    return (1_000_000_000 * counts) // (1000 * counts + 20 * norm)


def _owners(postings: dict[int, int], weights: dict[int, int]) -> dict[int, int]:
    """Owner of each term, by falling weight: each owner has about twice the postings of the one before it."""
    total, before, owner = sum(postings.values()), 0, {}
    for term in sorted(postings, key=lambda t: (-weights[t], t)):
        share = (before + postings[term] / 2) / total
        owner[term] = max(0, OWNERS - 1 + math.ceil(math.log2(share)))
        before += postings[term]
    return owner


def _visit(own: dict[int, list[tuple[int, int]]], ahead: list[int], least: dict[int, int], docs: int, tokens: int, top: int, last: bool):
    """What one owner does with the bundles of a segment.

    ``own`` has the owner's terms and their weights for each item, ``ahead``
    the most that later owners can add to each item, and ``least`` the scores
    that enough documents are already sure to reach.
    """

    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        impacts, ids = {}, []
        for term, places, counts, lengths, doc_ids in zip(*[postings.column(c) for c in ("term", "places", "counts", "lengths", "ids")]):
            if term.as_py() == DOCUMENTS:
                ids = doc_ids.values
            else:
                impacts[term.as_py()] = (places.values.to_numpy(), _impacts(counts.values.to_numpy(), lengths.values.to_numpy(), docs, tokens))
        held = {r["item"]: r for r in bundles.select(["item", "closed"]).to_pylist()}
        for i, item in enumerate(bundles.column("item").to_pylist()):
            held[item] |= {c: bundles.column(c)[i].values.to_numpy() for c in ("places", "scores")}
        segment = postings.column("segment")[0].as_py()
        out = []
        for item, most in enumerate(ahead):
            before = held.get(item)
            terms = [(t, w) for t, w in own.get(item, ()) if t in impacts]
            if not terms and not before:
                continue
            total = np.zeros(len(ids), np.int64)
            if before:
                total[before["places"]] = before["scores"]
            for term, weight in terms:
                places, impact = impacts[term]
                total[places] += weight * impact
            closed = bool(before and before["closed"])
            places = before["places"] if closed else np.flatnonzero(total)
            scores = total[places]
            order = np.lexsort((places, -scores))  # places follow the ids
            best = order[:top]
            floor = max(least.get(item, 0), int(scores[best[-1]]) if len(best) == top else 0)
            if last:
                chosen = best[scores[best] > 0]
            else:
                chosen = order[: np.searchsorted(-scores[order], most - floor, side="right")]
                closed = closed or most < floor
            if len(chosen) or closed and not last:
                out.append((segment, item, closed, places[chosen].astype(np.int32), scores[chosen], scores[best]))
        columns = list(zip(*out)) or [()] * 6
        if last:
            chosen_ids = [ids.take(pa.array(places)) for places in columns[3]]
            return pa.table({
                "item": pa.array(np.repeat(np.array(columns[1], np.int32), [len(s) for s in columns[4]])),
                "doc_id": pa.chunked_array(chosen_ids, pa.int64()),
                "score": pa.array(np.concatenate([*columns[4], np.empty(0, np.int64)])),
            })
        types = (pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.table({part.split()[0]: pa.array(c, t) for part, c, t in zip(BUNDLE.split(", "), columns, types)})

    return visit


def _nth_best(scores: DataFrame, top: int) -> dict[int, int]:
    """For each item with at least ``top`` scores, the last of its ``top`` highest."""
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
    ranked = scores.withColumn("rank", rank).where(F.col("rank") <= top)
    return {r.item: r.score for r in ranked.where(F.col("rank") == top).collect()}


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank, doc_id and score.

    ``docs`` has doc_id (long) and text, ``items`` item_id and text. Terms are
    runs of letters and digits and of anything outside ASCII; only A-Z are
    lower-cased. Null and empty texts hold no term and are neither found nor
    searched for. Only scores above 0 count, and of equal ones the smaller
    doc_id comes first, a null id last. Repeated rows of either table count one
    by one. Other columns are ignored.

    Items are searched in blocks of bounded size, as their terms are sent to
    every task; all documents are read once for each block.
    """
    checkpoint_root(docs.sparkSession)
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        found.append(_rank_block(docs, own, top))
    return reduce(DataFrame.union, found)


def _rank_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()
    terms = [{w for part in words(r.text.encode()) for w in part} for r in rows]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*terms)))}
    nothing = spark.createDataFrame([], items.select("item_id").schema).selectExpr("item_id", "1 as rank", "1L as doc_id", "1L as score")
    if not vocabulary:
        return nothing
    index = build_index(docs, vocabulary).checkpoint()
    documents, postings = index.where(F.col("term") == DOCUMENTS), index.where(F.col("term") != DOCUMENTS)
    n_docs, n_tokens = documents.selectExpr(
        "sum(size(filter(lengths, n -> n > 0)))", "sum(aggregate(lengths, 0L, (a, n) -> a + n))").first()
    impact = f"(1000000000L * c) div (1000L * c + 20L * (100 - 50 + (50L * n * {n_docs}L) div {n_tokens}L))"
    known = postings.groupBy("term").agg(
        F.sum(F.size("places")).alias("df"), F.max(F.expr(f"array_max(zip_with(counts, lengths, (c, n) -> {impact}))")).alias("most"),
    ).collect() if n_tokens else []
    if not known:
        return nothing

    weights = {r.term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.df + 1))) for r in known}
    most = {r.term: r.most * weights[r.term] for r in known}
    owner = _owners({r.term: r.df for r in known}, weights)
    own = [{i: [(t, weights[t]) for w in sorted(texts) if owner.get(t := vocabulary[w]) == o] for i, texts in enumerate(terms)} for o in range(OWNERS)]
    owners = F.broadcast(spark.createDataFrame([*owner.items()], "term int, owner int"))  # as many as the block's items have terms
    postings = postings.join(owners, "term").select(*index.columns, "owner")

    bundles, least = spark.createDataFrame([], BUNDLE), {}
    for o in range(OWNERS):
        ahead = [sum(most[t] for later in own[o + 1 :] for t, _ in later[i]) for i in range(len(terms))]
        last = o == OWNERS - 1
        visited = postings.where(F.col("owner") == o).drop("owner").union(documents).groupBy("segment")
        bundles = bundles.groupBy("segment").cogroup(visited).applyInArrow(
            _visit(own[o], ahead, least, n_docs, n_tokens, top, last), "item int, doc_id long, score long" if last else BUNDLE).checkpoint()
        if not last:
            least = _nth_best(bundles.select("item", F.explode("best").alias("score")), top)

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], StructType([StructField("item", IntegerType()), items.schema["item_id"]]))
    best = bundles.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
