"""Similarity join of word n-gram sets by chosen paths.

Documents whose n-gram sets have a Jaccard similarity of at least
``threshold`` are linked. The search follows a random tree: a node picks a few
of the documents' sampled tokens at random, and every document goes down each
branch whose token it holds. Similar sets keep meeting, others part after a
step or two. Small nodes are compared by brute force, larger ones are split
again, and the whole search is repeated with other choices until a pair at the
threshold meets with probability ``recall``.

Sampled tokens are minima of the set under seeded hashes, the usual embedding
of Jaccard similarity into equal-sized token sets, so a document travels as
``SAMPLES`` bytes. The brute-force comparison estimates similarity from them
and joins candidates into clusters with a margin of three standard errors. An
exact pass over the whole sets then checks every pair within each cluster, so
what is reported does not depend on estimates.

Copies are collapsed first: documents with the same words are one set with a
count. Clusters and nodes that are too large for one task are dealt out as
pairs of blocks, and tasks return counts and a spanning forest of the links
they found, never the pairs, so the output grows with the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components
from cohortcast.llm.keyed import dealt_blocks, flat_list, map_groups, spanning_forest
from cohortcast.llm.worker_memory import forgetful
from cohortcast.session import checkpoint_root

SAMPLES = 128
#: Rows of a node or cluster that one task compares with each other.
NODE_ROWS = 1_000
#: N-grams of a cluster that one task holds for each of two blocks.
BLOCK_GRAMS = 4_000_000
DEPTH = 3
#: Documents whose n-grams are held together.
TEXTS_AT_ONCE = 256
#: Cells of the table of sets and n-grams that intersections are counted from at once.
CELLS = 5_000_000


@dataclass(frozen=True)
class Join:
    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    @property
    def branches(self) -> float:
        """Expected tokens that a node picks: a pair at the threshold shares one of them on average."""
        return 1 / self.threshold

    @property
    def runs(self) -> int:
        """Repetitions after which a pair at the threshold has met with the target recall, even if all its nodes are split.

        A node that both are in passes them on to one common node on average,
        so the chance that they part on the way grows with every level.
        """
        parted = 0.0
        for _ in range(DEPTH):
            parted = math.exp(parted - 1)
        return math.ceil(math.log(1 - self.recall) / math.log(parted))

    @property
    def candidate_share(self) -> float:
        """Agreeing samples from which a pair is a candidate."""
        return self.threshold - 3 * math.sqrt(self.threshold * (1 - self.threshold) / SAMPLES)


def text_grams(text: str | None, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` lower-case words; all words together if there are fewer."""
    words = (text or "").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if 0 < len(words) < n:
        hashes, n = np.concatenate([hashes, np.zeros(n - len(words), np.uint64)]), n
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = (out ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _multipliers() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**32, (SAMPLES, 2), np.uint64).astype(np.uint32) | np.uint32(1)


def sampled_tokens(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(sets x SAMPLES) minima of seeded hashes; ``starts`` are offsets of non-empty sets."""
    mixed = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), SAMPLES), np.uint32)
    for i, (a, b) in enumerate(_multipliers()):
        h = (mixed ^ b) * a
        out[:, i] = np.minimum.reduceat(h ^ (h >> np.uint32(15)), starts)
    return out


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def paths(nodes: np.ndarray, tokens: np.ndarray, branches: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and child node for every token that a row's node picks and the row holds.

    Whether a node picks the i-th sample depends on the node alone, so all
    documents in it follow the same choices.
    """
    draws = _mix(nodes[:, None] + _mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))[None, :])
    row, sample = np.nonzero(draws < np.uint64(int(branches / SAMPLES * 2**64)))
    child = _mix(draws[row, sample] ^ _mix(tokens[row, sample].astype(np.uint64) + np.uint64(1)))
    return row, child


def _sketches(sets: DataFrame, join: Join) -> DataFrame:
    """(id, n_grams, sketch, nodes): samples cut to a byte each, and the first nodes of every run."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = _mix(np.arange(1, join.runs + 1, dtype=np.uint64))
        for batch in batches:
            ids = batch.column("id").to_numpy()
            texts = batch.column("text")
            for lo in range(0, len(ids), TEXTS_AT_ONCE):
                grams = [text_grams(t.as_py(), join.words) for t in texts[lo : lo + TEXTS_AT_ONCE]]
                sizes = np.array([len(g) for g in grams])
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                starts = np.concatenate([[0], sizes[full].cumsum()[:-1]])
                tokens = sampled_tokens(np.concatenate(grams), starts)
                row, node = paths(np.tile(roots, len(full)), np.repeat(tokens, len(roots), axis=0), join.branches)
                offsets = np.searchsorted(row, np.arange(0, (len(full) + 1) * len(roots), len(roots)))
                yield pa.RecordBatch.from_pydict({
                    "id": ids[lo : lo + TEXTS_AT_ONCE][full],
                    "n_grams": sizes[full],
                    "sketch": pa.array([t.tobytes() for t in tokens.astype(np.uint8)], pa.binary()),
                    "nodes": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(node.view(np.int64))),
                })

    return sets.mapInArrow(forgetful(sketch), "id long, n_grams long, sketch binary, nodes array<long>")


def _children(rows: DataFrame, join: Join) -> DataFrame:
    """Split nodes once more: (node, id, sketch) for every branch taken."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nodes = batch.column("node").to_numpy().view(np.uint64)
                row, child = paths(nodes, _tokens(batch.column("sketch")), join.branches)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_pydict({
                    "node": child.view(np.int64), "id": taken.column("id"), "sketch": taken.column("sketch")})

    return rows.select("node", "id", "sketch").mapInArrow(forgetful(split), "node long, id long, sketch binary")


def _tokens(sketches) -> np.ndarray:
    if isinstance(sketches, pa.ChunkedArray):
        sketches = pa.concat_arrays(sketches.chunks)
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, SAMPLES)


def _candidates(sketches: DataFrame, join: Join) -> DataFrame:
    """Edges (a, b) that join documents into clusters of possibly similar ones."""
    share = join.candidate_share * SAMPLES

    def compare(table: pa.Table) -> dict | None:
        ids = table.column("id").to_numpy()
        if len(ids) < 2:
            return None
        tokens = _tokens(table.column("sketch"))
        near = np.empty((len(ids), len(ids)), bool)
        for i in range(len(ids)):
            near[i] = np.count_nonzero(tokens == tokens[i], axis=1) >= share
        edges = spanning_forest(ids, near)
        return edges if len(edges["a"]) else None

    rows = sketches.select(F.explode("nodes").alias("node"), "id")
    sizes = rows.groupBy("node").count().where("count > 1").checkpoint()
    rows = rows.join(sizes, "node").join(sketches.select("id", "sketch"), "id").checkpoint()
    edges = None
    for depth in range(1, DEPTH + 1):
        last = depth == DEPTH
        small = rows if last else rows.where(f"count <= {NODE_ROWS}")
        sizes = small.select("node", F.ceil(F.col("count") / NODE_ROWS).cast("long").alias("blocks")).distinct()
        found = map_groups(dealt_blocks(small.select("node", "id", "sketch"), "node", sizes), "task", compare, "a long, b long")
        edges = found if edges is None else edges.union(found)
        large = rows.where(f"count > {NODE_ROWS}")
        if last or large.isEmpty():
            return edges
        rows = _children(large, join).checkpoint()
        rows = rows.join(rows.groupBy("node").count().where("count > 1"), "node")
    return edges


def _exact_links(members: DataFrame, join: Join) -> DataFrame:
    """Check all pairs within clusters: (id, other, links) with a spanning forest and weighted link counts.

    ``members`` has id, cluster, copies and grams. Rows with ``other`` are
    edges, rows without carry the number of documents linked in one task.
    """

    def compare(table: pa.Table) -> dict | None:
        ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
        if len(ids) < 2:
            return None
        table = table.take(pa.array(first))  # a repeated row has the id and the set of the first
        copies = table.column("copies").to_numpy()
        block, low = table.column("block").to_numpy(), table.column("low").to_numpy()
        common = shared_counts(*flat_list(table.column("grams")))
        sizes = np.diag(common)
        near = np.empty(common.shape, bool)
        for i, shared in enumerate(common):
            near[i] = shared >= join.threshold * (sizes[i] + sizes - shared) - 1e-9
        del common
        np.fill_diagonal(near, False)
        if (block != low).any():  # pairs within a block belong to the task that has that block alone
            near &= block[:, None] != block[None, :]
        links = np.array([copies[row].sum() for row in near])
        linked = np.flatnonzero(links)
        forest = spanning_forest(ids, near)
        return {
            "id": np.concatenate([ids[linked], forest["a"]]),
            "other": np.concatenate([np.full(len(linked), -1), forest["b"]]),
            "links": np.concatenate([links[linked], np.zeros(len(forest["a"]), np.int64)]),
        }

    sizes = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / NODE_ROWS, F.sum(F.size("grams")) / BLOCK_GRAMS)).cast("long").alias("blocks"))
    return map_groups(dealt_blocks(members, "cluster", sizes), "task", compare, "id long, other long, links long")


def shared_counts(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sizes of all intersections of the sets ``grams[offsets[i]:offsets[i + 1]]``."""
    n = len(offsets) - 1
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    again = np.concatenate([[False], grams[1:] == grams[:-1]])
    del grams
    several = again.copy()
    several[:-1] |= again[1:]
    owner_s = np.searchsorted(offsets, order[several], side="right") - 1
    column_s = np.cumsum(~again[several]) - 1
    del order, again, several
    common = np.zeros((n, n))
    if len(column_s):
        width = max(1, CELLS // n)
        cuts = np.searchsorted(column_s, np.arange(0, column_s[-1] + 1 + width, width))
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            held = np.zeros((n, min(width, int(column_s[-1]) + 1 - i * width)), np.float32)
            held[owner_s[lo:hi], column_s[lo:hi] - i * width] = 1
            common += held @ held.T
    np.fill_diagonal(common, np.diff(offsets))
    return common


def _without_id(docs: DataFrame, join: Join) -> DataFrame:
    """Result rows of documents that have no id to be linked by."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(text_grams(t.as_py(), join.words)) for t in batch.column("text")]
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": none, "class_id": none, "n_links": pa.array([0] * len(sizes), pa.int64()), "n_grams": pa.array(sizes, pa.int64())})

    return docs.select("text").mapInArrow(forgetful(count), "doc_id long, class_id long, n_links long, n_grams long")


def similar_documents(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its class and its number of links.

    Columns: doc_id, class_id (the least doc_id reachable over links, itself
    included), n_links (other documents that are similar enough), n_grams. An id
    is taken to stand for one text.
    Words are lower-case and cut at white space. A text of fewer words than an
    n-gram has is one n-gram of its own; null and empty texts have none and
    link with nothing. Rows that repeat an id and its text share one class and
    count one by one. A document with a null id links with nothing and has a
    null class. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    alone = _without_id(docs.where("doc_id is null"), join)
    docs = docs.where("doc_id is not null")
    words = F.trim(F.lower("text"))
    keyed = docs.select("doc_id", F.xxhash64(words).alias("h1"), F.xxhash64(F.lit(1), words).alias("h2"))
    groups = keyed.groupBy("h1", "h2").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    groups = groups.checkpoint()  # joins with stored counts are plain shuffles, which can be split at a hot key
    copies = keyed.join(groups, ["h1", "h2"]).select("doc_id", "id", "copies").checkpoint()
    firsts = copies.where("doc_id = id").distinct()

    sketches = _sketches(docs.select(F.col("doc_id").alias("id"), "text"), join).checkpoint()
    first_sketches = sketches.join(firsts.select("id"), "id", "left_semi")
    clusters = connected_components(_candidates(first_sketches, join)).withColumnRenamed("component", "cluster")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(lo, TEXTS_AT_ONCE)
                sets = [np.unique(text_grams(t.as_py(), join.words)).view(np.int64) for t in part.column("text")]
                kept = {n: part.column(n) for n in ("id", "cluster", "copies")}
                yield pa.RecordBatch.from_pydict(kept | {"grams": pa.array(sets, pa.list_(pa.int64()))})

    in_clusters = clusters.join(firsts.select("id", "copies"), "id")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(in_clusters, "id").select("id", "cluster", "copies", "text")
    members = texts.mapInArrow(forgetful(grams), "id long, cluster long, copies long, grams array<long>")
    links = _exact_links(members, join).checkpoint()
    classes = connected_components(links.where("other >= 0").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.where("other < 0").groupBy("id").agg(F.sum("links").alias("links"))
    sizes = sketches.select("id", "n_grams").dropDuplicates(["id"])
    own = F.when(F.col("n_grams") > 0, F.col("copies") - 1).otherwise(0)
    return (
        copies.join(classes, "id", "left").join(counts, "id", "left").join(sizes, "id", "left")
        .select(
            "doc_id",
            F.when(F.col("n_grams") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id")).alias("class_id"),
            (own + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("n_grams", F.lit(0)).alias("n_grams"),
        )
        .union(alone)
    )
