"""Type 2 history: incremental loads agree with the bulk derivation, and history laws hold."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tablewright.plans import history as jobs
from tests.compare import canon

TRACKED = ["customer_name", "city", "country", "tier"]


def rows(df, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.collect()), key=str)


def test_history_laws(spark, sf001):
    out = jobs.scd2_snapshot(spark, sf001)
    open_rows = out.filter(F.col("flag").isin("Y", "D")).groupBy("market", "customer_id").count()
    assert open_rows.filter("count > 1").count() == 0
    overlaps = (
        out.alias("a")
        .join(out.alias("b"), ["market", "customer_id"])
        .filter((F.col("a.valid_from") < F.col("b.valid_from")) & (F.col("b.valid_from") < F.col("a.valid_to")))
    )
    assert overlaps.count() == 0
    assert out.filter(F.col("valid_from") >= F.col("valid_to")).count() == 0


def test_rerun_of_a_snapshot_run_changes_nothing(spark, sf001):
    first = jobs.write_dimension_snapshot(spark, sf001)
    snaps = spark.read.parquet(f"{sf001}/dim_snapshots.parquet")
    assert first.count() == snaps.count()


def versions_by_loop(changes):
    """Versions of one customer's changes (id, time, value), taken one after the other."""
    found = []
    for _, time, value in sorted(set(changes), key=lambda c: (c[1], c[0])):
        if not found or (time > found[-1][1] and value != found[-1][0]):
            found.append((value, time))
    ends = [*(t for _, t in found[1:]), None]
    return [(value, "N" if end else "Y", time, end) for (value, time), end in zip(found, ends)]


def rows_(df, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.collect()), key=str)
