"""Streams of Arrow batches cut into runs of equal keys, for operators that compare rows within small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.worker_memory import forgetful


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with the same key; a run may span several batches."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and keys[lo] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[lo]
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(df: DataFrame, key: str, fn: Callable[[pa.Table], dict | None], schema: str) -> DataFrame:
    """Apply ``fn`` to every group of rows with the same (long, not null) ``key``.

    Rows are shuffled and sorted by the key and groups are read one after the
    other from the sorted stream, so many small groups cost little each and
    only one group is in memory at a time. ``fn`` returns columns or None.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[dict] = []
        rows = 0
        for table in runs(batches, key):
            out = fn(table)
            if out is None or not len(out[names[0]]):
                continue
            parts.append(out)
            rows += len(out[names[0]])
            if rows >= 20_000:
                yield _batch(parts, names)
                parts, rows = [], 0
        if parts:
            yield _batch(parts, names)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(forgetful(apply), schema)


def _batch(parts: list[dict], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: pa.array(np.concatenate([p[n] for p in parts])) for n in names})


def flat_list(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a list column without nulls."""
    array = column.combine_chunks()
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks)
    offsets = array.offsets.to_numpy()
    values = array.values.to_numpy(zero_copy_only=False)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def dealt_blocks(rows: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Deal groups out to tasks that each compare two blocks of a group, or a whole small group.

    ``sizes`` gives the number of ``blocks`` of each ``key``. Every row (with
    an ``id``) goes to the tasks of its block with each block of its group.
    Adds ``task``, the row's ``block`` and ``low``, the lower of the two blocks
    of its task: where they differ for some row, the task has two blocks and
    pairs within either belong to another task.
    """
    dealt = rows.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = (F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumns({"low": pair[0], "task": F.xxhash64(key, *pair)}).drop("blocks", "other")


def spanning_forest(ids: np.ndarray, near: np.ndarray) -> dict:
    """Edges a -> b from each row to the least id of its component in the symmetric boolean matrix ``near``."""
    order = np.argsort(ids)
    ids, near = ids[order], near[np.ix_(order, order)]
    label = np.arange(len(ids))
    linked = np.flatnonzero(near.any(1))
    while True:
        least = label.copy()
        for i in linked:
            least[i] = min(label[i], label[near[i]].min())
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return {"a": ids[moved], "b": ids[label[moved]]}
