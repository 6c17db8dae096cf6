"""A tamper-evident manifest of a dataset, and proofs for all of its rows at once.

Every row is hashed into a leaf. The leaves of a group (a language, say) form a
tree in which every eight consecutive nodes are hashed into one, and the groups'
top nodes, the subroots, form another tree above them, with one root.

To check delivered rows against the root, each task takes a run of consecutive
leaves. One proof serves them all: from the run's ends follows, level by level,
which neighbouring nodes it lacks to climb up to the root, and only these are
fetched, once. The task derives every node in between from its own leaves, and
expands the proofs of single rows from what it has then. No task holds more
than its run and a few nodes a level, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortcast.session import checkpoint_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes hashed into one.
FAN = 8
#: Leaves checked by one task at a time. A multiple of FAN, so that no leaf has to be fetched.
RUN = 20_000
#: Number of the tree above all groups.
TOP = -1

PROVED = "subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*fields: Column) -> Column:
    """Hash of a row: each value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    written = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*written), 256)


def _width(n: str, level: str) -> Column:
    """Nodes at a level of a tree over ``n`` leaves."""
    return F.expr(f"cast(({n} + shiftleft(1L, 3 * {level}) - 1) div shiftleft(1L, 3 * {level}) as long)")


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Number the leaves (grp, key, leaf, ...) of each group by key, null first, and the groups by name.

    Adds ``tree``, the group's number, ``n``, its leaves, and ``idx``. Equal
    keys are ordered by leaf. Rows are sorted in ranges over all groups, so a
    large group is spread over many tasks.
    """
    ordered = leaves.repartitionByRange("grp", "key", "leaf").sortWithinPartitions("grp", "key", "leaf")
    numbered = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("piece", F.shiftright("at", 33)).checkpoint()
    pieces = numbered.groupBy("grp", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("grp")
    before = group.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "grp", "piece", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    groups = pieces.select("grp").distinct().withColumn("tree", F.row_number().over(Window.orderBy("grp")).cast("long") - 1)
    pieces = pieces.join(groups.withColumnRenamed("grp", "_grp"), F.col("grp").eqNullSafe(F.col("_grp"))).select(
        F.col("grp").alias("_grp"), F.col("piece").alias("_piece"), "shift", "n", "tree").checkpoint()
    same = (F.col("piece") == F.col("_piece")) & F.col("grp").eqNullSafe(F.col("_grp"))
    return numbered.join(pieces, same).withColumn("idx", F.col("at") + F.col("shift")).drop("_grp", "_piece", "shift", "at", "piece", "grp")


def grow(nodes: DataFrame) -> DataFrame:
    """All nodes above the given ones (tree, idx, n, hash), with their level from 1 up."""
    levels = nodes.select("tree", "idx", F.lit(0).alias("level"), "n", "hash")
    found = levels.limit(0)
    level, widest = 0, nodes.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        level, widest = level + 1, -(-widest // FAN)
        run = F.transform(F.array_sort(F.collect_list(F.struct("idx", "hash"))), lambda x: x["hash"])
        levels = levels.where("n > 1").groupBy("tree", F.expr(f"idx div {FAN}").alias("idx")).agg(
            F.lit(level).alias("level"), F.expr(f"(first(n) + {FAN - 1}) div {FAN}").alias("n"), F.sha2(F.array_join(run, ""), 256).alias("hash"),
        ).checkpoint()
        found = found.union(levels)
    return found


def missing_nodes(runs: DataFrame) -> DataFrame:
    """What each run of leaves lacks to climb its tree: rows of ``runs`` (tree, first, last, n, from_level) by level and idx.

    At each level these are the nodes beside the run's own ones that are hashed
    together with its first or its last.
    """
    depth = F.expr("size(filter(sequence(0, 20), l -> shiftleft(1L, 3 * l) < n))")
    levels = runs.withColumn("depth", depth).withColumn("level", F.explode(F.expr("filter(sequence(0, depth), l -> l >= from_level and l < depth)")))
    own = levels.withColumns({"a": F.expr("shiftright(first, 3 * level)"), "b": F.expr("shiftright(last, 3 * level)"), "width": _width("n", "level")})
    beside = F.expr(
        f"concat(filter(sequence(a - a % {FAN}, a), x -> x < a), filter(sequence(b, least(b - b % {FAN} + {FAN - 1}, width - 1)), x -> x > b))")
    return own.withColumn("idx", F.explode(beside)).drop("a", "b", "width", "depth", "first", "last", "n", "from_level")


def _hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _climb(own: list[str], first: int, width: int, fetched: dict) -> tuple[list[tuple[int, list[str]]], str]:
    """The nodes of each level below the top, own and fetched, with the place of the first of them; and the top node."""
    levels = []
    while width > 1:
        start = first - first % FAN
        end = min(-(-(first + len(own)) // FAN) * FAN, width)
        beside = lambda lo, hi: [fetched[len(levels), i] for i in range(lo, hi)]
        row = beside(start, first) + own + beside(first + len(own), end)
        levels.append((start, row))
        own = [_hash(row[i : i + FAN]) for i in range(0, len(row), FAN)]
        first, width = start // FAN, -(-width // FAN)
    return levels, own[0]


def _prove(key_type: pa.DataType):
    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("idx")
        first, n, tree, trees, root = (leaves.column(c)[0].as_py() for c in ("idx", "n", "tree", "trees", "root"))
        nodes: tuple[dict, dict] = ({}, {})
        for at, level, idx, node in zip(*[fetched.column(c).to_pylist() for c in ("at", "level", "idx", "hash")]):
            nodes[at == TOP][level, idx] = node
        own = leaves.column("leaf").to_pylist()
        below, subroot = _climb(own, first, n, nodes[0])
        above, top = _climb([subroot], tree, trees, nodes[1])
        levels = below + above

        def step(level: int, idx: int) -> tuple[list[str], list[str], int]:
            """The siblings before and after a node, and the place of the node above it."""
            start, row = levels[level]
            at = idx - start
            run = at - at % FAN
            return row[run:at], row[at + 1 : run + FAN], tree if level + 1 == len(below) else idx // FAN

        rest: dict[tuple[int, int], str] = {}

        def siblings(level: int, idx: int) -> str:
            """All siblings from a node up to the root; those of higher nodes are shared."""
            if level == len(levels):
                return ""
            if (level, idx) not in rest:
                left, right, up = step(level, idx)
                text = "".join(left + right) + siblings(level + 1, up)
                if level == 0:
                    return text
                rest[level, idx] = text
            return rest[level, idx]

        def folded(node: str, idx: int) -> str:
            for level in range(len(levels)):
                left, right, up = step(level, idx)
                node, idx = _hash([*left, node, *right]), up
            return node

        start = first if below else tree
        proofs = [sha256(siblings(0, start + i).encode()).hexdigest() for i in range(len(own))]
        roots = [top if given == leaf else folded(given, start + i)
                 for i, (leaf, given) in enumerate(zip(own, leaves.column("delivered").to_pylist()))]
        same = lambda value: pa.array([value] * len(own), pa.string())
        return pa.table({
            "key": leaves.column("key").cast(key_type), "leaf": leaves.column("leaf"), "subroot": same(subroot), "root": same(root),
            "proof_sha256": proofs, "folded_root": roots, "verified": np.array(roots, object) == root,
        })

    return prove


def verify_rows(docs: DataFrame, delivered: dict[str, Column] | None = None, key: str = "doc_id", group: str = "lang",
                fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Prove for each row of ``docs`` whether what was delivered of it is what the manifest's root stands for.

    ``delivered`` gives the values of some ``fields`` as they arrived; others
    count as delivered unchanged. Returns one row per document:

    * the key, its ``leaf``, the ``subroot`` of its group and the ``root``;
    * ``proof_sha256``, the hash of its proof, which is all siblings from leaf to root;
    * ``folded_root``, what the delivered row and the proof give, and ``verified``, whether this is the root.

    Groups and keys are ordered ascending, null first, equal keys by leaf.
    Repeated rows have leaves of their own. A lone node is its tree's top. An
    empty table gives no rows. Columns other than ``fields`` don't count.
    """
    checkpoint_root(docs.sparkSession)
    arrived = [(delivered or {}).get(f, F.col(f)) for f in fields]
    hashed = docs.select(
        F.col(group).alias("grp"), F.col(key).alias("key"), leaf_digest(*[F.col(f) for f in fields]).alias("leaf"), leaf_digest(*arrived).alias("delivered"))
    leaves = place_leaves(hashed.checkpoint())
    trees = leaves.groupBy("tree").agg(F.first("n").alias("n")).checkpoint()

    nodes = grow(leaves.select("tree", "idx", "n", F.col("leaf").alias("hash")))
    lone = leaves.where("n = 1").select("tree", F.col("leaf").alias("hash"))
    count = trees.count()
    subroots = nodes.where("n = 1").select("tree", "hash").union(lone).select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("idx"), F.lit(count).cast("long").alias("n"), "hash").checkpoint()
    top = subroots.select("tree", "idx", F.lit(0).alias("level"), "n", "hash").union(grow(subroots))
    root = top.where("n = 1").select("hash").first()

    starts = trees.withColumn("first", F.explode(F.expr(f"sequence(0L, n - 1, {RUN}L)")))
    runs = starts.select("tree", F.expr(f"first div {RUN}").alias("run"), "first", F.expr(f"least(first + {RUN}, n) - 1").alias("last"), "n")
    within = missing_nodes(runs.select("tree", "run", F.col("tree").alias("at"), "first", "last", "n", F.lit(1).alias("from_level")))
    over = missing_nodes(runs.select(
        "tree", "run", F.lit(TOP).cast("long").alias("at"), F.col("tree").alias("first"), F.col("tree").alias("last"),
        F.lit(count).cast("long").alias("n"), F.lit(0).alias("from_level")))
    known = nodes.union(top).select(F.col("tree").alias("at"), "level", "idx", "hash")
    fetched = within.union(over).join(known, ["at", "level", "idx"]).withColumnsRenamed({"tree": "of_tree", "run": "of_run"})
    fetched = fetched.select(*[F.col(c).alias(c) for c in fetched.columns])  # apart from the leaves' own columns

    keyed = leaves.withColumns({"run": F.expr(f"idx div {RUN}"), "trees": F.lit(count).cast("long"), "root": F.lit(root.hash if root else None).cast("string")})
    kind = docs.select(key).schema[0].dataType
    proved = keyed.groupBy("tree", "run").cogroup(fetched.groupBy("of_tree", "of_run")).applyInArrow(
        _prove(to_arrow_type(kind)), f"key {kind.simpleString()}, leaf string, {PROVED}")
    return proved.withColumnRenamed("key", key)
