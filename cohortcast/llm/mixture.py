"""Mix sources to target weights by hierarchical budgeting, and select documents to fit.

Documents are the leaves' contents of a tree, by default domain, language and
source. A token budget is handed down from the root: each node divides what it
got among its children by weight, but gives none more than it can supply, which
is its tokens times the number of epochs allowed. What a short child leaves
over goes to its siblings first, and only what a whole branch can't supply
reaches the branches beside it.

Each leaf then reads its documents in an order drawn anew for every epoch and
stops when its budget is spent. The order is a hash, so the place of a document
is found from sums over ranges of hashes and a running sum within one range
alone; no leaf is ever sorted as a whole, however large.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.session import checkpoint_root

#: Ranges of the hash order that a leaf's tokens are summed by.
RANGES = 4096


@dataclass(frozen=True)
class Mix:
    """``weights``: by path, e.g. {("web",): 2.0, ("web", "en"): 3.0}; others weigh their tokens to the power ``flatten``.

    ``budget`` is the number of tokens wanted as a share of all tokens.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: tuple[tuple[tuple[str, ...], float], ...] = ()
    flatten: float = 0.7
    budget: float = 1.0
    epochs: int = 4
    seed: int = 17


def _weight(mix: Mix, depth: int) -> Column:
    path = F.array(*[F.coalesce(F.col(level), F.lit("")) for level in mix.levels[:depth]])
    given = [(names, w) for names, w in mix.weights if len(names) == depth]
    own = F.pow(F.col("tokens").cast("double"), mix.flatten)
    return reduce(lambda out, nw: F.when(path == F.array(*map(F.lit, nw[0])), F.lit(float(nw[1]))).otherwise(out), given, own)


def leaf_budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """``leaves`` (levels, tokens) with the tokens to take from each, as ``take``.

    Siblings share like connected vessels: sorted by how soon they run dry, a
    child is short if its supply is below its share of what those before it
    left. All others divide the rest by weight.
    """
    budgets = leaves.agg((F.sum("tokens") * F.lit(mix.budget)).alias("take"))
    for depth in range(1, len(mix.levels) + 1):
        parent, path = list(mix.levels[: depth - 1]), list(mix.levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumns({"supply": F.col("tokens") * F.lit(float(mix.epochs)), "weight": _weight(mix, depth)})
        above = budgets.select(*[F.col(p).alias(f"_{p}") for p in parent], "take")
        same = reduce(lambda a, b: a & b, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parent], F.lit(True))
        nodes = nodes.join(above, same) if parent else nodes.crossJoin(F.broadcast(above))  # one row: the root's budget
        dry = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(F.col("supply") / F.col("weight"), *path)
        earlier, later = dry.rowsBetween(Window.unboundedPreceding, -1), dry.rowsBetween(0, Window.unboundedFollowing)
        rest = F.col("take") - F.coalesce(F.sum("supply").over(earlier), F.lit(0.0))
        nodes = nodes.withColumn("level", rest / F.sum("weight").over(later))
        nodes = nodes.withColumn("short", F.col("supply") <= F.col("level") * F.col("weight"))
        full = F.min(F.when(~F.col("short"), F.struct(F.col("supply") / F.col("weight"), "level"))).over(Window.partitionBy(*(parent or [F.lit(0)])))
        budgets = nodes.select(*path, "tokens", F.when(F.col("short"), F.col("supply")).otherwise(full["level"] * F.col("weight")).alias("take"))
    return budgets


def mix_documents(docs: DataFrame, tokens: Column, mix: Mix = Mix(), id_column: str = "doc_id") -> DataFrame:
    """A row per document and epoch in which it is read: id, epoch, tokens and taken.

    ``taken`` is less than ``tokens`` only for the document at which its leaf's
    budget ends. A document without tokens is never read. Null levels form
    branches of their own, and repeated rows are read together. ``docs`` needs
    the columns of ``mix.levels``; the result has them as well.
    """
    checkpoint_root(docs.sparkSession)
    levels = list(mix.levels)
    sized = docs.select(id_column, *levels, tokens.cast("long").alias("tokens")).where("tokens > 0").checkpoint()
    leaf = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in levels]).alias("leaf")
    budgets = leaf_budgets(sized.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), mix)
    budgets = budgets.select(leaf, F.round("take").cast("long").alias("take"), F.col("tokens").alias("supply")).checkpoint()

    whole = F.floor(F.col("take") / F.col("supply"))
    read = sized.withColumn("leaf", leaf).join(budgets.withColumn("whole", whole), "leaf")
    complete = read.where("whole > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), "whole")))
    complete = complete.select(id_column, *levels, "epoch", "tokens", F.col("tokens").alias("taken"))

    order = F.xxhash64(F.lit(mix.seed), F.col("whole"), F.col(id_column))
    last = read.withColumns({"order": order, "range": F.pmod(F.shiftright(order, 40), F.lit(RANGES)), "left": F.col("take") - F.col("whole") * F.col("supply")})
    before = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = last.groupBy("leaf", "range").agg(F.sum("tokens").alias("n")).select(
        "leaf", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), "n")
    last = last.join(ranges, ["leaf", "range"]).where("before < left")
    inside = last.where("before + n <= left").withColumn("taken", F.col("tokens"))
    within = Window.partitionBy("leaf", "range").orderBy("order", id_column).rowsBetween(Window.unboundedPreceding, -1)
    cut = last.where("before + n > left").withColumn("at", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    cut = cut.where("at < left").withColumn("taken", F.least("tokens", F.col("left") - F.col("at")))
    columns = [id_column, *levels, (F.col("whole") + 1).alias("epoch"), "tokens", "taken"]
    return complete.union(inside.select(*columns)).union(cut.select(*columns))
