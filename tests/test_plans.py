"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from tablewright.plans import orders


def plan(df, mode="simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_current_versions_limit_each_key_before_the_shuffle(spark, sf001):
    text = plan(orders.latest_order_version(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_load_window_reaches_the_scan(spark, sf001):
    text = plan(orders.filter_load_window(spark, sf001), "formatted")
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "event_time" in pushed[0] and "LessThan" in pushed[0]


def test_scans_read_only_the_needed_columns(spark, sf001):
    text = plan(orders.enrich_orders_customers(spark, sf001), "formatted")
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert all("attrs" not in line for line in schemas)
