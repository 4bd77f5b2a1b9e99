"""Lookups and joins: derived keys, key prefixes, calendars and range matches.

Range conditions (a date inside a week, a price under a budget) are turned
into equi-joins on a coarse bucket, so Spark can hash-partition them instead
of comparing all pairs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.skew import salted_join
from tablewright.operators.windows import running_sum


def derived_key_lookup(
    lines: DataFrame,
    lookup: DataFrame,
    site: Column,
    object_type: str = "SITE",
    attribute: str = "PROFIT_CENTRE",
) -> DataFrame:
    """Attach ``profit_centre``: the lookup value of each row's derived site.

    Lookup rows: the object type and attribute asked for, not deleted (NULL
    ``deleted``; empty text counts as deleted). Join key: the last four
    characters of ``object_key``. Per key the row with the highest integer
    ``counter`` wins, ties by greatest value, so each line matches at most
    one row and no line is multiplied.
    """
    best = (
        lookup.filter(
            (F.col("object_type") == object_type)
            & (F.col("attribute") == attribute)
            & F.col("deleted").isNull()
        )
        .select(
            F.substring(F.col("object_key"), -4, 4).alias("__site"),
            F.struct(F.col("counter").try_cast("bigint").alias("c"), F.col("value").alias("v")).alias("__rank"),
            F.col("value"),
        )
        .groupBy("__site")
        .agg(F.max_by("value", "__rank").alias("profit_centre"))
    )
    with_site = lines.withColumn("site", site)
    return with_site.join(best, with_site["site"] == best["__site"], "left").drop("__site")


def restore_key_prefix(
    lines: DataFrame,
    master: DataFrame,
    column: str,
    master_column: str,
    plan: DataFrame,
    id_cols: Sequence[str],
    prefix: str = "T",
) -> DataFrame:
    """Rewrite ``k`` as ``prefix + k`` where the master holds that prefixed key.

    Also adds ``known``: the (restored) key is a master key. The master is
    turned into one row per spelling that lines may use, with the key it
    stands for, so one salted join does both and never multiplies rows.
    ``plan`` names the salts of very common keys (``heavy_key_plan``) and
    ``id_cols`` identify a line.
    """
    key = F.col("__key")
    bare = F.substr(key, F.lit(len(prefix) + 1))
    restorable = key.startswith(prefix) & ~bare.startswith(prefix)
    spelling = lambda text, restored: F.struct(text.alias("text"), F.lit(restored).alias("restored"))
    spellings = (
        master.select(F.col(master_column).alias("__key"))
        .filter(key.isNotNull())
        .select(key, F.explode(F.when(restorable, F.array(spelling(key, 0), spelling(bare, 1))).otherwise(F.array(spelling(key, 0)))).alias("__s"))
        .groupBy(F.col("__s.text").alias(column))
        .agg(F.max_by("__key", "__s.restored").alias("__key"))
    )
    found = salted_join(lines, spellings, column, plan, id_cols, "left")
    return found.withColumns({column: F.coalesce("__key", column), "known": F.col("__key").isNotNull()}).drop("__key")


def calendar_weeks(calendar: DataFrame, calendar_id: str) -> DataFrame:
    """One row per day of each week of a calendar, from the weeks' start and end.

    The calendar is bounded by the years it covers, not by the data, so it is
    safe to broadcast.
    """
    weeks = (
        calendar.filter(F.col("calendar_id") == calendar_id)
        .select("fiscal_year", "period", "week", "week_start", "week_end")
        .distinct()
    )
    return weeks.select(
        F.explode(F.sequence("week_start", "week_end")).alias("__day"),
        "fiscal_year",
        "period",
        "week",
    )


def fiscal_period_join(
    lines: DataFrame, calendar: DataFrame, day_col: str, calendar_id: str = "ISO"
) -> DataFrame:
    """Add fiscal_year, period, week and week_in_period for each row's day.

    The week is the one with week_start <= day <= week_end; the range join is
    an equi-join on the exploded days of each week against a broadcast
    calendar. week_in_period is week mod 4, except 5 for week 53.
    """
    days = F.broadcast(calendar_weeks(calendar, calendar_id))
    out = lines.join(days, lines[day_col] == days["__day"], "left").drop("__day")
    return out.withColumn(
        "week_in_period",
        F.when(F.col("week") == 53, F.lit(5)).otherwise(F.pmod(F.col("week"), F.lit(4))).cast("int"),
    )


def closing_days(calendar: DataFrame, close_day: int = 7, calendar_id: str = "ISO") -> DataFrame:
    """(order_month, closes): each month and the ``close_day``-th workday of the month after it."""
    workdays = calendar.filter((F.col("calendar_id") == calendar_id) & F.col("is_workday")).select("day").distinct()
    month = F.trunc("day", "month")
    nth = F.row_number().over(Window.partitionBy(month).orderBy("day"))
    return (
        workdays.withColumn("__n", nth)
        .filter(F.col("__n") == close_day)
        .select(F.add_months(month, -1).alias("order_month"), F.col("day").alias("closes"))
    )


def open_months(
    calendar: DataFrame, as_of: _dt.date, close_day: int = 7, calendar_id: str = "ISO"
) -> DataFrame:
    """Months open for adjustment on ``as_of``: its own month, plus the previous
    month while ``as_of`` is on or before the ``close_day``-th workday of its month.
    """
    month_start = _dt.date(as_of.year, as_of.month, 1)
    prev_start = _dt.date(month_start.year - (month_start.month == 1), (month_start.month - 2) % 12 + 1, 1)
    workdays = calendar.filter(
        (F.col("calendar_id") == calendar_id)
        & F.col("is_workday")
        & (F.trunc("day", "month") == F.lit(month_start))
    )
    nth = workdays.select(
        F.col("day"), F.row_number().over(Window.orderBy("day")).alias("__n")
    ).filter(F.col("__n") == close_day)
    still_open = nth.filter(F.lit(as_of) <= F.col("day")).select(F.lit(prev_start).alias("month"))
    this = calendar.sparkSession.range(1).select(F.lit(month_start).alias("month"))
    return this.unionByName(still_open)


def open_period_rows(
    lines: DataFrame, calendar: DataFrame, day_col: str, as_of: _dt.date, close_day: int = 7,
    calendar_id: str = "ISO",
) -> DataFrame:
    months = F.broadcast(open_months(calendar, as_of, close_day, calendar_id))
    return lines.join(months, F.trunc(lines[day_col], "month") == months["month"], "left_semi")


def budget_matches(
    buyers: DataFrame,
    items: DataFrame,
    budget_cents: Column,
    item_cents: Column,
    item_id: str,
    bucket_cents: int = 10_000,
) -> DataFrame:
    """Per buyer, how many items cost at most its budget, and the dearest one.

    ``affordable`` counts items with cost <= budget; ``top_item`` is the
    dearest of them, ties by smaller ``item_id``. Items are reduced to their
    distinct costs with a cumulative count (a prefix sum bucketed by cost),
    each cost covers the budgets up to the next dearer cost, and buyers find
    their range by an equi-join on a coarse cost bucket. No buyer-item pair
    is ever formed; the item side is bounded by the distinct item costs.
    Buyers who can afford everything, often most of them, need no match: they
    get the totals. Items without a cost are left out.
    """
    items = items.filter(item_cents.isNotNull())
    blk = F.floor(F.col("__cost") / bucket_cents)
    per_cost = (
        items.select(item_cents.alias("__cost"), F.col(item_id))
        .groupBy("__cost")
        .agg(F.count(F.lit(1)).alias("__n"), F.min(item_id).alias("__top"))
        .withColumn("__blk", blk)
    )
    cum = running_sum(per_cost, [], [F.col("__cost")], "__n", "__cum", bucket=F.col("__blk"))
    # The next dearer cost: within the block by a window, else the cheapest
    # cost of the next non-empty block (one row per block, a tiny window).
    in_blk = cum.withColumn(
        "__nx", F.lead("__cost").over(Window.partitionBy("__blk").orderBy("__cost"))
    )
    blk_next = (
        per_cost.groupBy("__blk")
        .agg(F.min("__cost").alias("__bmin"))
        .select("__blk", F.lead("__bmin").over(Window.orderBy("__blk")).alias("__nb"))
    )
    ranges = in_blk.join(blk_next, "__blk", "left").select(
        "__cost", "__cum", "__top", F.coalesce("__nx", "__nb").alias("__next")
    )
    spans = ranges.filter(F.col("__next").isNotNull()).select(
        "__cost",
        "__cum",
        "__top",
        "__next",
        F.explode(
            F.sequence(F.floor(F.col("__cost") / bucket_cents), F.floor((F.col("__next") - 1) / bucket_cents))
        ).alias("__b"),
    )
    everything = per_cost.agg(
        F.max("__cost").alias("cost"), F.sum("__n").alias("items"), F.max_by("__top", "__cost").alias("top")
    ).first()
    if everything["cost"] is None:
        return buyers.withColumns({"affordable": F.lit(0).cast("bigint"), "top_item": F.lit(None).cast("string")}).limit(0)
    b = buyers.withColumn("__budget", budget_cents)
    rich = b.filter(F.col("__budget") >= everything["cost"]).select(
        *buyers.columns, F.lit(everything["items"]).cast("bigint").alias("affordable"), F.lit(everything["top"]).alias("top_item")
    )
    b = b.filter(F.col("__budget") < everything["cost"]).withColumn("__b", F.floor(F.col("__budget") / bucket_cents))
    cond = (
        (b["__b"] == spans["__b"])
        & (b["__budget"] >= spans["__cost"])
        & (b["__budget"] < spans["__next"])
    )
    some = b.join(spans, cond, "inner").select(
        *[b[c] for c in buyers.columns],
        spans["__cum"].cast("bigint").alias("affordable"),
        spans["__top"].alias("top_item"),
    )
    return rich.union(some)
