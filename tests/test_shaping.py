"""Projections, load windows, sinks and privacy on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import text
from tablewright.operators import privacy, shaping
from tablewright.plans import history
from tablewright.sources import sinks


def test_renames_happen_at_once(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    swapped = shaping.map_columns(df, {"a": "b", "b": "a", "x": "y"})
    assert swapped.columns == ["b", "a", "c"] and swapped.first()["b"] == 1
    kept = shaping.select_renamed(df, {"c": "z", "a": "w"})
    assert kept.columns == ["z", "w"]
    with pytest.raises(TypeError):
        shaping.select_renamed(df, ["a"])


def test_load_window_modes(spark):
    days = [dt.datetime(2026, m, d, tzinfo=dt.timezone.utc) for m, d in [(4, 30), (5, 1), (5, 31), (6, 1), (7, 2)]]
    df = spark.createDataFrame([(t,) for t in days], "t timestamp")
    delta = shaping.load_window(df, "t", "delta", as_of=dt.date(2026, 6, 15))
    assert delta.count() == 2
    adhoc = shaping.load_window(df, "t", "adhoc", months=["202604", "202607"])
    assert adhoc.count() == 2
    assert shaping.load_window(df, "t", "history").count() == 5
    with pytest.raises(ValueError):
        shaping.load_window(df, "t", "adhoc")
    with pytest.raises(ValueError):
        shaping.load_window(df, "t", "weekly")


def test_schema_widening_refuses_type_conflicts(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "id int, v string").write.parquet(path)
    with pytest.raises(TypeError):
        sinks.append_evolving(spark, path, spark.createDataFrame([(2, 5)], "id int, v int"))
    out = sinks.append_evolving(spark, path, spark.createDataFrame([(2, "b", 1.5)], "id int, v string, w double"))
    assert sorted((r["id"], r["w"]) for r in out.collect()) == [(1, None), (2, 1.5)]


def test_run_snapshot_rerun_replaces_its_partition(spark, tmp_path):
    path = str(tmp_path / "snap")
    df = spark.createDataFrame([("DE", 1), ("FR", 2)], "market string, k int")
    for _ in range(2):
        sinks.write_run_snapshot(df, path, "20260101", ["market", "k"], ("run_id", "market"))
    sinks.write_run_snapshot(df.limit(1), path, "20260201", ["market", "k"], ("run_id", "market"))
    assert spark.read.parquet(path).count() == 3


def test_compaction_and_clustering_keep_rows(spark, tmp_path):
    src = str(tmp_path / "small")
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    df.repartition(50).write.parquet(src)
    out = str(tmp_path / "compact")
    assert sinks.compact_files(spark, src, out, target_file_bytes=1024 * 1024) == [out]
    files = [f for f in (tmp_path / "compact").iterdir() if f.name.endswith(".parquet")]
    assert len(files) == 1
    assert Counter(r["id"] for r in spark.read.parquet(out).collect()) == Counter(range(5000))
    sinks.compact_files(spark, src, str(tmp_path / "several"), target_file_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "several").iterdir() if f.name.endswith(".parquet")]
    assert 1 < len(sizes) < 25 and max(sizes) <= 20_000
    clustered = str(tmp_path / "clustered")
    sinks.cluster_rewrite(df, clustered, [F.col("g"), F.col("id")], partitions=4)
    back = spark.read.parquet(clustered)
    assert Counter(r["id"] for r in back.collect()) == Counter(range(5000))
    per_file = back.groupBy(F.input_file_name()).agg(F.countDistinct("g").alias("n")).collect()
    assert max(r["n"] for r in per_file) <= 3


def test_masks_and_validity(spark):
    # Made-up personal data, including empty, short and NULL values.
    rows = [
        ("a.b@x.org", "123456789", "+4912345678", dt.date(1990, 1, 1), "1 Main St"),
        ("", "12345678", "123", None, None),
        ("no-at-sign", None, None, dt.date(2000, 1, 1), "x"),
        ("two@@x.org", "123-45-6789", "0123456789", None, ""),
    ]
    df = spark.createDataFrame(rows, "email string, ssn string, phone string, dob date, address string")
    policy = {"EMAIL": "mask_domain", "ssn": "hash", "phone": "mask_last4", "dob": "redact",
              "address": "tokenize_deterministic"}
    out = privacy.protect(df, policy).collect()
    assert out[0]["email"] == "***@x.org" and out[0]["is_valid_email"] and out[0]["all_valid"]
    assert out[1]["email"] == "" and out[1]["phone"] == "XXXXXX123" and not out[1]["is_valid_ssn"]
    assert out[2]["email"] == "***" and out[2]["ssn"] is None and out[2]["is_valid_dob"]
    assert not out[3]["is_valid_email"] and out[3]["is_valid_address"]
    assert all(r["dob"] is None for r in out)
    with pytest.raises(ValueError):
        privacy.protect(df, {"ssn": "scramble"})
    audit = {r["column_name"]: r for r in privacy.audit(df, policy, "t").collect()}
    assert all(a["valid_count"] + a["invalid_count"] == 4 for a in audit.values())


def test_text_helpers(spark):
    # Made-up values; the attributes are deliberately damaged JSON (a stray '#', doubled quotes).
    df = spark.createDataFrame(
        [("  ann smith  ", "1.005", '{"channel":"web"}#'), (None, None, '{""channel"":"app"}')],
        "name string, price string, attrs string",
    )
    schema = T.StructType([T.StructField("channel", T.StringType())])
    out = df.select(
        text.clean_whitespace("name").alias("n"),
        text.fixed_point(F.col("price").cast("double"), 2).alias("p"),
        text.parse_json_repaired("attrs", schema).alias("j"),
    ).collect()
    assert out[0]["n"] == "ann smith" and out[1]["n"] is None
    assert out[0]["p"] == "1.01" and out[1]["p"] is None
    assert out[0]["j"]["value"]["channel"] == "web" and out[0]["j"]["repaired"]
    assert out[1]["j"]["value"]["channel"] == "app" and out[1]["j"]["parse_ok"]


def test_removed_rows_match_snapshot_differences(spark, sf001):
    removed = Counter(
        (r["market"], r["snapshot_date"]) for r in history.removed_dimension_rows(spark, sf001).collect()
    )
    for r in history.snapshot_diff(spark, sf001).collect():
        if r["removed"] >= 0:
            assert removed[(r["market"], r["snapshot_date"])] == r["removed"]
