"""Results do not depend on the session time zone: all times are read and printed as UTC."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F
from tablewright.functions.columns import parse_utc_text
from tablewright.plans import orders
from tests.compare import canon


@pytest.mark.parametrize(
    "job",
    [orders.late_arrivals,
     orders.filter_load_window],
)
def test_same_result_in_any_session_zone(spark, sf001, job):
    results = []
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = job(spark, sf001)
            results.append(sorted(str(tuple(canon(r[c]) for c in df.columns)) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]


def test_utc_text_in_a_gap_of_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("Mar 08 2026 02:30:00:000AM",)], "t string")
        assert df.select(F.unix_seconds(parse_utc_text("t"))).first()[0] == 1772937000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
