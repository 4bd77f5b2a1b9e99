"""Rows whose id may be in a large set, found without shuffling the rows.

Ids are hashed into a bitmap of fixed size, which every task gets. It never
misses an id of the set; other ids pass the more often the fuller it is, so an
exact join follows. The fewer rows pass, the less that join has to move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB, at any number of ids


def may_be_in(rows: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The rows whose id may be among ``ids`` (one column)."""
    place = lambda column: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))
    (name,) = ids.columns
    bits = ids.select(place(name).alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITS // 64, dtype=np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            found = (shared.value[at >> 6] >> (at & 63)) & 1 == 1
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(found))

    return rows.withColumn("place of the id", place(id_column)).mapInArrow(screen, rows.schema)
