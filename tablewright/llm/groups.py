"""Compare the members of groups with each other, however large a group is.

A group of more than ``CHUNK`` members is cut into chunks by a hash of the
member, and each pair of chunks meets in a group of its own. So no task holds
more than two chunks of a group, and only counts or matches leave a task, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1024


def meetings(members: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Deal out members so that any two of a group meet once.

    Adds ``meeting`` (rows of one meeting follow each other in one partition),
    ``chunk``, and ``alone``: whether a chunk meets itself. Groups of one member go.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), chunks - 1),
        lambda k: F.struct(F.least(k, F.col("chunk")).alias("a"), F.greatest(k, F.col("chunk")).alias("b")),
    )
    return (
        members.join(sizes, keys)
        .withColumn("chunk", F.pmod(F.xxhash64(member), chunks).cast("int"))
        .withColumn("with", F.explode(others))
        .withColumn("meeting", F.xxhash64(*keys, "with.a", "with.b"))
        .withColumn("alone", F.col("with.a") == F.col("with.b"))
        .drop("with", "size")
        .repartition("meeting")
        .sortWithinPartitions("meeting", member)
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut sorted batches so that no group is spread over two tables."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (rest and rest[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with equal keys in a sorted array, a part at a time."""
    left, shift = np.arange(len(keys)), 1
    while len(left):
        left = left[left + shift < len(keys)]
        left = left[keys[left] == keys[left + shift]]
        if len(left):
            yield left, left + shift
        shift += 1
