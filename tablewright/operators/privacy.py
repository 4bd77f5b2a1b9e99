"""Personal-data protection: validity flags, masks, split, audit and erasure.

A policy maps columns to actions. Validity is judged on the unmasked value;
masks keep NULL as NULL. Everything is one projection, so protecting a table
reads it once however many columns the policy names.

``hash`` and ``tokenize_deterministic`` are unkeyed SHA-256 digests: they are
pseudonyms that still join across tables, not anonymisation (a nine-digit
number can be recovered by enumeration). Pass ``secret`` to key them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.sources.sinks import write_table

ACTIONS = ("mask_domain", "hash", "mask_last4", "redact", "tokenize_deterministic")

EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"


def _resolve_policy(df: DataFrame, policy: Mapping[str, str]) -> dict[str, str]:
    """Policy keyed by the table's own column names (matched ignoring case).

    Unknown actions raise; policy columns the table lacks are skipped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = {}
    for col, action in policy.items():
        if action not in ACTIONS:
            raise ValueError(f"unknown masking action {action!r} for column {col}")
        if col.lower() in by_lower:
            out[by_lower[col.lower()]] = action
    return out


def is_valid(c: Column, action: str) -> Column:
    """Validity of the unmasked value for an action; NULL is invalid unless redacted."""
    text = c.cast("string")
    if action == "mask_domain":
        ok = text.rlike(EMAIL_PATTERN)
    elif action == "hash":
        ok = F.length(text) == 9
    elif action == "mask_last4":
        ok = F.length(text) >= 10
    elif action == "redact":
        return F.lit(True)
    else:
        ok = c.isNotNull()
    return F.coalesce(ok, F.lit(False))


def mask(c: Column, action: str, dtype=None, secret: str | None = None) -> Column:
    """The masked value of a column for an action; NULL stays NULL."""
    text = c.cast("string")
    if action == "mask_domain":
        return F.when(text == "", text).otherwise(F.regexp_replace(text, r"^[^@]*", "***"))
    if action in ("hash", "tokenize_deterministic"):
        if secret:
            return F.sha2(F.concat(F.lit(secret), text), 256)
        return F.sha2(text, 256)
    if action == "mask_last4":
        return F.concat(F.lit("XXXXXX"), F.right(text, F.lit(4)))
    if action == "redact":
        return F.lit(None).cast(dtype) if dtype is not None else F.lit(None)
    raise ValueError(f"unknown masking action {action!r}")


def protect(
    df: DataFrame, policy: Mapping[str, str], secret: str | None = None
) -> DataFrame:
    """Mask the policy's columns and add ``is_valid_<column>`` flags and ``all_valid``."""
    resolved = _resolve_policy(df, policy)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in df.columns:
        if c in resolved:
            out_type = types[c] if resolved[c] == "redact" else None
            cols.append(mask(F.col(f"`{c}`"), resolved[c], out_type, secret).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    flags = [
        is_valid(F.col(f"`{c}`"), a).alias(f"is_valid_{c.lower()}") for c, a in resolved.items()
    ]
    all_valid = F.lit(True)
    for c, a in resolved.items():
        all_valid = all_valid & is_valid(F.col(f"`{c}`"), a)
    return df.select(*cols, *flags, all_valid.alias("all_valid"))


def audit(df: DataFrame, policy: Mapping[str, str], table_name: str) -> DataFrame:
    """Per policy column: action, valid and invalid counts (they sum to the row count)."""
    resolved = _resolve_policy(df, policy)
    aggs = []
    for i, (c, a) in enumerate(resolved.items()):
        ok = is_valid(F.col(f"`{c}`"), a)
        aggs += [F.count_if(ok).alias(f"v{i}"), F.count_if(~ok).alias(f"i{i}")]
    counted = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c.lower()).alias("column_name"),
                F.lit(a).alias("action"),
                F.col(f"v{i}").alias("valid_count"),
                F.col(f"i{i}").alias("invalid_count"),
            )
            for i, (c, a) in enumerate(resolved.items())
        ]
    )
    return counted.select(F.inline(rows)).withColumn("audited_at", F.current_timestamp())


def erase(df: DataFrame, people: DataFrame, key: str, columns: Sequence[str], out_path: str) -> dict[str, int]:
    """Write the table with ``columns`` set to NULL in the rows of ``people`` (distinct keys); no row is dropped.

    Returns how many non-NULL values each column lost, and under "" the number
    of rows of these people. Both are counted while the table is written.
    """
    marked = df.join(people.select(F.col(key).alias("__person")), F.col(key) == F.col("__person"), "left")
    theirs, seen = F.col("__person").isNotNull(), Observation()
    had = [F.count_if(theirs & F.col(c).isNotNull()).alias(c) for c in columns]
    counted = marked.observe(seen, F.count_if(theirs).alias("__rows"), *had)
    write_table(counted.select(*[F.when(~theirs, F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]), out_path, "errorifexists")
    return {"": seen.get.get("__rows", 0), **{c: seen.get.get(c, 0) for c in columns}}
