"""Changes delivered to consumers, and profiles kept by day. All rows are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators import daily_profile
from tablewright.sources import readers


def test_changes_turn_one_version_into_the_next(spark, tmp_path):
    rng = random.Random(1)
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    rows = [(day, rng.choice(["a", "b", None]), rng.choice([1, 2, None])) for day in days for _ in range(60)]
    table = spark.createDataFrame(rows, "day date, name string, k int")
    held, root = Counter(), str(tmp_path)
    for day in (days[0], days[2]):
        assert readers.deliver_changes(table, "day", day, ["name", "k"], "reader", root)
        assert not readers.deliver_changes(table, "day", day, ["name", "k"], "reader", root)
        for r in spark.read.parquet(f"{root}/delivered").filter(F.col("day") == F.lit(day)).collect():
            held[(r.name, r.k)] += 1 if r.change == "added" else -1
        assert +held == Counter((n, k) for d, n, k in rows if d == day) and min(held.values()) >= 0
    assert readers.last_read(spark, root, "another") is None


def test_profiles_by_day_equal_a_full_profile_of_earlier_rows(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in (1, 2, 4)]
    rows = [(days[i % 3], None if i % 7 == 0 else i % 500, "" if i % 5 else f"t{i % 3000}") for i in range(6000)]
    table = spark.createDataFrame(rows, "day date, n int, s string")
    path = str(tmp_path / "statistics")
    daily_profile.add_days(table.filter(F.col("day") < F.lit(days[2])), "day", path)
    for _ in range(2):  # storing a day again changes nothing
        daily_profile.add_days(table.filter(F.col("day") == F.lit(days[2])), "day", path)
    found = {(r.day, r.column_name): r for r in daily_profile.profiles_by_day(spark.read.parquet(path), "day").collect()}
    assert len(found) == 6
    for day in days:
        seen = [r for r in rows if r[0] <= day]
        numbers = [n for _, n, _ in seen if n is not None]
        n, s = found[(day, "n")], found[(day, "s")]
        assert (n.rows, n.nulls, n.min_value, n.max_value) == (len(seen), len(seen) - len(numbers), min(numbers), max(numbers))
        assert n.mean == pytest.approx(sum(numbers) / len(numbers), rel=1e-12)
        assert n.distinct_values == pytest.approx(len(set(numbers)), rel=0.03)
        assert s.distinct_values == pytest.approx(len({s for _, _, s in seen}), rel=0.03)
        assert (s.min_value, s.mean) == (None, None)
