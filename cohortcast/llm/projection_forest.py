"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors of a label by a random direction at the middle
of their projections, then each half by the next direction, and so on until
leaves are small. Vectors close to a split go down both sides (spill), so near
pairs part rarely in one tree and practically never in all of them. Only
vectors that share a leaf are compared, exactly and in double precision.

How often a pair at the threshold parts depends on its distance relative to the
spread of its label. Each label therefore gets its own number of levels and
trees and its own spill: the cheapest with which such a pair meets with
probability ``recall``, if projections are about normal. Where vectors lie so
close together that splitting doesn't pay, all pairs of the label are compared.

Directions are drawn from a seed, one for each level of a tree. Their middles
and spreads are means over all vectors of a label, summed map-side. A vector
can thus be sent to its leaves by itself: the sides it may take at each level
of a tree are two bit masks.

The masks also tell whether two vectors share a leaf. A pair is counted only
in the first leaf that it shares, so tasks return link counts and a spanning
forest of the links they found, never the pairs, however many near copies
there are. Leaves that stay too large for one task are dealt out as pairs of
blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components
from cohortcast.llm.keyed import dealt_blocks, flat_list, map_groups, spanning_forest
from cohortcast.session import checkpoint_root


@dataclass(frozen=True)
class Forest:
    """``trees`` and ``spill`` are the least that a label which is split gets.

    ``spill`` is half the width of the band that goes down both sides, in spreads of the projection.
    """

    threshold: float = 0.98
    recall: float = 0.999
    trees: int = 6
    leaf: int = 256
    spill: float = 0.1
    block: int = 1_000
    seed: int = 11

    def depth(self, vectors: int) -> int:
        return max(0, math.ceil(math.log2(max(vectors, 1) / self.leaf)))

    def plan(self, vectors: int, size: int, spread: np.ndarray) -> tuple[int, int, float]:
        """Levels, trees and spill for a label of so many vectors with these spreads of projections.

        A pair parts at a split if its ends lie beyond the band on both sides.
        The cost is that of moving vectors to leaves, which counts as ``leaf``
        comparisons each, and of comparing them there.
        """
        best = (self.leaf + vectors, 0, 1, self.spill)
        apart = math.sqrt((2 - 2 * self.threshold) / size) / np.maximum(spread, 1e-12)
        for spill in self.spill * 1.25 ** np.arange(12):
            z = 2 * spill / apart
            above = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in z])
            beyond = 2 * (apart * np.exp(-z * z / 2) / math.sqrt(2 * math.pi) - 2 * spill * above)
            parts = min(1.0, float(np.mean(beyond)) / math.sqrt(2 * math.pi))
            both = 1 + math.erf(spill / math.sqrt(2))
            for levels in range(1, self.depth(vectors) + 1):
                meets = (1 - parts) ** levels
                if meets < 1e-3:
                    break
                trees = self.trees if meets >= self.recall else max(self.trees, math.ceil(math.log(1 - self.recall) / math.log(1 - meets)))
                cost = trees * both**levels * (self.leaf + vectors * (both / 2) ** levels)
                best = min(best, (cost, levels, trees, float(spill)))
        return best[1:]

    def directions(self, depth: int, size: int) -> np.ndarray:
        """(size, trees, depth) unit vectors."""
        d = np.random.default_rng([self.seed, size]).standard_normal((depth, self.trees, size))
        return (d / np.linalg.norm(d, axis=2, keepdims=True)).transpose(2, 1, 0)


def unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled up with zeros."""
    values, offsets = flat_list(column)
    sizes = np.diff(offsets)
    rows = np.zeros((len(sizes), int(sizes.max())))
    rows[np.arange(rows.shape[1])[None, :] < sizes[:, None]] = values
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _middles(vectors: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """(kind, vectors, middle, spread) with a value for each tree and level."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for kind in np.unique(kinds):
                rows = unit_rows(pa.chunked_array([batch.column("embedding").filter(pa.array(kinds == kind))]))
                p = rows @ forest.directions(depth, rows.shape[1]).reshape(rows.shape[1], -1)
                sums[kind] = sums.get(kind, 0) + np.stack([np.full(p.shape[1], len(p)), p.sum(0), (p * p).sum(0)])
        for kind, (n, s, ss) in sums.items():
            yield pa.RecordBatch.from_pydict({
                "kind": np.full(len(n), kind), "slot": np.arange(len(n)), "n": n, "s": s, "ss": ss})

    mean = F.col("s") / F.col("n")
    return (
        vectors.select("kind", "embedding").mapInArrow(add, "kind long, slot long, n double, s double, ss double")
        .groupBy("kind", "slot").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
        .groupBy("kind").agg(
            F.max("n").cast("long").alias("vectors"),
            F.array_sort(F.collect_list(F.struct(
                "slot", mean.alias("middle"), F.sqrt(F.greatest(F.col("ss") / F.col("n") - mean * mean, F.lit(0.0))).alias("spread")
            ))).alias("slots"))
        .select("kind", "vectors", "slots.middle", "slots.spread")
    )


def _plans(middles: DataFrame, sizes: DataFrame, forest: Forest) -> DataFrame:
    """(kind, levels, trees, spill) for each label."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["kind"], *forest.plan(r["vectors"], r["size"], np.array(r["spread"]))) for r in batch.to_pylist()]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("kind", "levels", "trees", "spill"), map(list, zip(*rows)))))

    rows = middles.join(sizes, "kind").select("kind", "vectors", "size", "spread")
    return rows.mapInArrow(plan, "kind long, levels long, trees long, spill double")


def _leaves(vectors: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """A row for each leaf that a vector lies in, with the sides it may take in every tree."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = batch.column("kind").to_numpy()
            for kind in np.unique(kinds):
                part = pa.Table.from_batches([batch.filter(pa.array(kinds == kind))])
                yield _sent(part, forest, depth)

    schema = ("id long, copies long, kind long, embedding array<{}>, left array<long>, right array<long>, "
              "tree int, leaf long, levels int").format(vectors.schema["embedding"].dataType.elementType.simpleString())
    return vectors.mapInArrow(send, schema)


def _sent(part: pa.Table, forest: Forest, depth: int) -> pa.RecordBatch:
    levels, trees, spill = (part.column(n)[0].as_py() for n in ("levels", "trees", "spill"))
    rows = unit_rows(part.column("embedding"))
    shape = (forest.trees, depth)
    middle, spread = (np.array(part.column(n)[0].as_py()).reshape(shape) for n in ("middle", "spread"))
    at = np.einsum("nd,dtl->ntl", rows, forest.directions(depth, rows.shape[1])) - middle
    bits = 1 << np.arange(levels)
    left = ((at <= spill * spread)[:, :, :levels] * bits).sum(2)
    right = ((at >= -spill * spread)[:, :, :levels] * bits).sum(2)
    row, tree = (x.ravel() for x in np.indices((len(left), trees)))
    leaf = np.zeros(len(row), np.int64)
    for bit in bits:
        goes_left, goes_right = left[row, tree] & bit != 0, right[row, tree] & bit != 0
        row, tree = (np.concatenate([x[goes_left], x[goes_right]]) for x in (row, tree))
        leaf = np.concatenate([leaf[goes_left], leaf[goes_right] | bit])
    sent = part.select(["id", "copies", "kind", "embedding"]).take(pa.array(row))
    masks = {n: pa.FixedSizeListArray.from_arrays(pa.array(m[row].ravel()), forest.trees).cast(pa.list_(pa.int64()))
             for n, m in (("left", left), ("right", right))}
    columns = {n: pa.concat_arrays(sent.column(n).chunks) for n in sent.column_names} | masks
    return pa.RecordBatch.from_pydict(columns | {
        "tree": pa.array(tree, pa.int32()), "leaf": leaf, "levels": pa.array(np.full(len(row), levels), pa.int32())})


def _links(table: pa.Table, forest: Forest) -> dict | None:
    """Links first found in this leaf: their number for each vector, and a spanning forest of them."""
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    if len(ids) < 2:
        return None
    table = table.take(pa.array(first))
    rows = unit_rows(table.column("embedding"))
    kind, block, low = (table.column(n).to_numpy() for n in ("kind", "block", "low"))
    near = np.triu(rows @ rows.T >= forest.threshold, 1) & (kind[:, None] == kind[None, :])
    if (block != low).any():
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    left, right = (flat_list(table.column(n))[0].reshape(len(ids), -1) for n in ("left", "right"))
    tree, leaf, levels = (int(table.column(n)[0].as_py()) for n in ("tree", "leaf", "levels"))
    every = (1 << levels) - 1
    counted = (~(left[a, tree] & left[b, tree]) & every) == leaf  # the first common leaf of this tree
    for t in range(tree):
        counted &= (left[a, t] & left[b, t]) | (right[a, t] & right[b, t]) != every
    near[:] = False
    near[a[counted], b[counted]] = True
    near |= near.T
    links = near @ table.column("copies").to_numpy()
    linked, edges = np.flatnonzero(links), spanning_forest(ids, near)
    return {
        "id": np.concatenate([ids[linked], edges["a"]]),
        "other": np.concatenate([np.full(len(linked), -1), edges["b"]]),
        "links": np.concatenate([links[linked], np.zeros(len(edges["a"]), np.int64)]),
    }


def similar_vectors(vectors: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): its links and its component.

    Columns: vec_id, n_links (other vectors of the same label and size with a
    cosine of at least ``threshold``), component_id (the least vec_id reachable
    over links, itself included) and kept (vec_id = component_id). A vector
    without a label, without direction (null, empty or zero) or with a null,
    infinite or undefined component links with nothing. Equal vectors of a
    label are compared once and linked with each other; a repeated row counts
    as another vector. An id is taken to stand for one vector. Other columns
    are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    key = [F.xxhash64("label", F.size("embedding")).alias("kind"), F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    keyed = rows.where("usable").select("vec_id", *key)
    groups = keyed.groupBy("kind", "h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    copies = keyed.join(groups, ["kind", "h1", "h2"]).select("vec_id", "id", "kind", "copies").checkpoint()
    firsts = copies.where("vec_id = id").distinct().join(rows.where("usable").select("vec_id", "embedding"), "vec_id")
    firsts = firsts.select("id", "copies", "kind", "embedding").checkpoint()

    largest = firsts.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    depth = max(1, forest.depth(largest))
    sizes = firsts.groupBy("kind").agg(F.max(F.size("embedding")).alias("size"))
    plans = _plans(_middles(firsts, forest, depth), sizes, forest).checkpoint()
    forest = replace(forest, trees=plans.agg(F.max("trees")).first()[0] or 1)
    middles = _middles(firsts, forest, depth).join(plans, "kind")
    leaves = _leaves(firsts.join(middles, "kind"), forest, depth)
    leaves = leaves.withColumn("node", F.xxhash64("kind", "tree", "leaf")).checkpoint()
    sizes = leaves.groupBy("node").agg(F.ceil(F.count("*") / forest.block).cast("long").alias("blocks"))
    links = map_groups(
        dealt_blocks(leaves, "node", sizes), "task", lambda t: _links(t, forest), "id long, other long, links long"
    ).checkpoint()

    components = connected_components(links.where("other >= 0").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.where("other < 0").groupBy("id").agg(F.sum("links").alias("links"))
    linked = copies.join(components, "id", "left").join(counts, "id", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
