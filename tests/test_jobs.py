"""Jobs without reference SQL, checked against brute force, round trips and laws."""

from __future__ import annotations

import datetime as dt
import json
import os
import zoneinfo
from collections import Counter

import duckdb
import pytest
from tablewright.plans import customers, history, layout, orders, skew
from tests.compare import canon


def multiset(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(canon(r[c]) for c in cols) for r in df.collect())


def feed(spark, sf001):
    return spark.read.parquet(f"{sf001}/order_feed.parquet")


def test_schema_drift(spark, sf001):
    out = {r["column_name"]: r for r in history.schema_drift(spark, sf001).collect()}
    assert {k for k, r in out.items() if r["change"] == "added"} == {
        "store_id", "staff_id", "sku", "cost_centre", "plant", "ingested_at", "source_file", "attrs"}
    assert out["sales_channel"]["change"] == "removed"
    retyped = {k for k, r in out.items() if r["change"] == "retyped"}
    assert retyped == {"unit_price", "order_date", "required_date", "shipped_date"}
    raw = duckdb.connect().execute(
        f"SELECT count(*) FILTER (WHERE order_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_date, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false)) "
        f"FROM '{sf001}/order_feed.parquet'"
    ).fetchone()[0]
    assert out["order_date"]["lost_values"] == raw


def test_repair_json_against_python(spark, sf001):
    got = {
        (r["order_id"], r["line_no"], r["event_time"]): r
        for r in orders.repair_json_attrs(spark, sf001).collect()
    }
    for r in feed(spark, sf001).select("order_id", "line_no", "event_time", "attrs").collect():
        g = got[(r["order_id"], r["line_no"], r["event_time"])]
        text = r["attrs"]
        if text is None:
            assert (g["repaired"], g["parse_ok"], g["channel"]) == (False, None, None)
            continue
        try:
            obj, repaired = json.loads(text), False
        except ValueError:
            cut = text[: text.rfind("}") + 1] if "}" in text else text
            repaired = True
            try:
                obj = json.loads(cut.replace('""', '"'))
            except ValueError:
                obj = None
        assert g["repaired"] == repaired
        assert g["parse_ok"] == (obj is not None)
        if obj is not None:
            assert g["channel"] == obj.get("channel") and g["gift"] == obj.get("gift")


def test_title_case_against_python(spark, sf001):
    def title(s):
        out, start = [], True
        for ch in s.lower():
            out.append(ch.upper() if start else ch)
            start = ch == " "
        return "".join(out)

    for r, src in zip(
        customers.title_case_names(spark, sf001).orderBy("customer_id").collect(),
        spark.read.parquet(f"{sf001}/customer_master.parquet").orderBy("customer_id").collect(),
    ):
        assert r["customer_name"] == (None if src["customer_name"] is None else title(src["customer_name"]))


def test_sampled_hot_keys_meet_the_error_bounds(spark, sf001):
    exact = {r["customer_id"]: r["rows"] for r in skew.hot_keys(spark, sf001).collect()}
    est = {r["customer_id"]: r["estimated_rows"] for r in skew.hot_keys_sampled(spark, sf001).collect()}
    counts = {
        r["customer_id"]: r["count"]
        for r in feed(spark, sf001).filter("customer_id IS NOT NULL").groupBy("customer_id").count().collect()
    }
    med = sorted(counts.values())
    n = len(med)
    median = (med[(n - 1) // 2] + med[n // 2]) / 2
    threshold = max(1000, 50 * median)
    for k, c in counts.items():
        if c >= 1.2 * threshold:
            assert k in est
        if c < 0.8 * threshold:
            assert k not in est
    for k in est:
        if counts[k] >= 10_000:
            assert abs(est[k] - counts[k]) <= 0.05 * counts[k]
    assert set(exact) <= set(counts)


def test_profile_columns_against_duckdb(spark, sf001):
    prof = {r["column_name"]: r for r in customers.profile_columns(spark, sf001).collect()}
    con = duckdb.connect()
    path = f"{sf001}/customer_master.parquet"
    for col in ["customer_id", "customer_name", "email", "age", "segment", "dob"]:
        n, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({col}), count(DISTINCT {col}) FROM '{path}'"
        ).fetchone()
        r = prof[col]
        assert (r["rows"], r["nulls"], r["distinct_values"]) == (n, nulls, distinct)
    lo, hi = con.execute(f"SELECT min(customer_name), max(customer_name) FROM '{path}'").fetchone()
    assert (prof["customer_name"]["min_value"], prof["customer_name"]["max_value"]) == (lo, hi)
    assert prof["age"]["data_type"] == "int" and prof["email"]["mean"] is None
    empties = con.execute(f"SELECT count(*) FILTER (WHERE trim(email, ' ') = '') FROM '{path}'").fetchone()[0]
    assert prof["email"]["empties"] == empties


def test_approximate_profile_is_within_bounds(spark, sf001):
    approx = {r["column_name"]: r["distinct_values"] for r in customers.profile_columns_approx(spark, sf001).collect()}
    con = duckdb.connect()
    for col, got in approx.items():
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM '{sf001}/order_feed.parquet'").fetchone()[0]
        if exact < 1000:
            assert got == exact, col
        else:
            assert abs(got - exact) <= 0.05 * exact, col


def test_suggested_rules_score_every_row(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/customer_master.parquet").count()
    scored = customers.score_expectations(spark, sf001).collect()
    assert scored and all(r["passed"] + r["failed"] == rows for r in scored)
    suggestions = customers.suggest_rules(spark, sf001).collect()
    assert {r["function"] for r in suggestions} >= {"is_not_null", "is_in_range"}
    for r in suggestions:
        if r["function"] == "is_in_list":
            assert r["allowed"] == sorted(r["allowed"]) and len(r["allowed"]) <= 20


def test_curated_lines_law(spark, sf001):
    curated = orders.curate_order_feed(spark, sf001)
    assert curated.groupBy("order_id", "line_no").count().filter("count > 1").count() == 0
    current = orders.latest_order_version(spark, sf001).count()
    assert curated.count() <= current


def test_layout_rewrites_keep_rows(spark, sf001):
    out = layout.cluster_rewrite(spark, sf001)
    assert multiset(out) == multiset(feed(spark, sf001))


def test_dimension_load_counts(spark, sf001):
    log = history.load_dimension_with_history(spark, sf001).collect()
    labels = Counter(
        (r["snapshot_date"], r["market"], r["action"]) for r in history.classify_changes(spark, sf001).collect()
    )
    first = min(r["snapshot_date"] for r in log)
    for r in log:
        if r["snapshot_date"] == first:
            assert r["updated"] == r["deleted"] == r["unchanged"] == 0 and r["inserted"] > 0
            continue
        key = (r["snapshot_date"], r["market"])
        assert r["inserted"] == labels[key + ("INSERT",)]
        assert r["updated"] == labels[key + ("UPSERT",)]
        assert r["deleted"] == labels[key + ("DELETE",)]
        assert r["unchanged"] == labels[key + ("NO ACTION",)]


def test_sum_spend_positions(spark, sf001):
    top = orders.top_customers(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["spend"] >= b["spend"] for a, b in zip(top, top[1:]))
