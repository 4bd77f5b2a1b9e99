"""Projections, renames, type conformance, audit stamps and load windows.

Each operator is one ``select`` or one ``filter`` so Catalyst can collapse it
with its neighbours and push predicates and column pruning into the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import strict_date, utc_instant


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed, in mapping order."""
    if not isinstance(mapping, Mapping):
        raise TypeError("mapping must be a dict of source name to target name")
    return df.select(*[F.col(f"`{s}`").alias(t) for s, t in mapping.items()])


def map_columns(df: DataFrame, mapping: Mapping[str, str], reverse: bool = False) -> DataFrame:
    """Rename columns all at once (swaps work); unmapped columns stay, absent ones are ignored."""
    m = {v: k for k, v in mapping.items()} if reverse else dict(mapping)
    return df.select(*[F.col(f"`{c}`").alias(m.get(c, c)) for c in df.columns])


def _convert(c: Column, dtype: T.DataType, strict: bool) -> Column:
    if isinstance(dtype, T.DateType):
        return F.to_date(c, "yyyy-MM-dd") if strict else strict_date(c.cast("string"))
    if isinstance(dtype, T.DecimalType):
        # Rounding an exact decimal is half-up; doubles go through text to be exact.
        text = c.cast("string")
        exact = text.cast("decimal(38,18)") if strict else text.try_cast("decimal(38,18)")
        rounded = F.round(exact, dtype.scale)
        return rounded.cast(dtype) if strict else rounded.try_cast(dtype)
    return c.cast(dtype) if strict else c.try_cast(dtype)


def conform_schema(
    df: DataFrame,
    target: T.StructType,
    rename: Mapping[str, str] | None = None,
    strict: bool = False,
    transforms: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the target's columns in target order, cast to target types.

    ``rename`` maps source to target names first (all at once). Values that
    cannot be converted become NULL unless ``strict``, where they raise.
    ``transforms`` gives an expression to use for a target column in place
    of the renamed source column.
    """
    src = map_columns(df, rename or {})
    cols = []
    for f in target.fields:
        base = (transforms or {}).get(f.name)
        if base is None:
            base = F.col(f"`{f.name}`")
            if src.schema[f.name].dataType == f.dataType:
                cols.append(base.alias(f.name))
                continue
        cols.append(_convert(base, f.dataType, strict).alias(f.name))
    return src.select(*cols)


def stamp_audit(
    df: DataFrame,
    system_code: str,
    market: str | None,
    job_id: str,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Add system code, market, created and updated time and job id columns."""
    now = utc_instant(as_of) if as_of is not None else F.current_timestamp()
    return df.withColumns(
        {
            "system_code": F.lit(system_code),
            "market_code": F.lit(market).cast("string"),
            "created_at": now,
            "created_by": F.lit(job_id),
            "updated_at": now,
            "updated_by": F.lit(job_id),
        }
    )


def load_window(
    df: DataFrame,
    column: str,
    mode: str | None,
    months: Sequence[str] | None = None,
    as_of: _dt.date | None = None,
) -> DataFrame:
    """Rows of a load window on ``column`` (a timestamp or date).

    ``delta``: the calendar month before ``as_of``. ``adhoc``: the union of
    the listed ``YYYYMM`` months (required). ``history`` or empty: all rows.
    Any other mode raises before anything is read. Bounds are half-open
    ranges on the raw column, so the predicate reaches the Parquet scan.
    """
    mode = (mode or "").strip().lower()
    if mode in ("", "history"):
        return df
    c = F.col(column)
    is_ts = isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType))

    def bound(d: _dt.date) -> Column:
        return utc_instant(_dt.datetime(d.year, d.month, 1)) if is_ts else F.lit(d)

    def month_after(d: _dt.date) -> _dt.date:
        return _dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)

    if mode == "delta":
        ref = as_of or _dt.date.today()
        this_month = _dt.date(ref.year, ref.month, 1)
        prev = _dt.date(this_month.year - (this_month.month == 1), (this_month.month - 2) % 12 + 1, 1)
        return df.filter((c >= bound(prev)) & (c < bound(this_month)))
    if mode == "adhoc":
        if not months:
            raise ValueError("adhoc mode needs a list of YYYYMM months")
        cond = None
        for m in months:
            m = str(m)
            start = _dt.date(int(m[:4]), int(m[4:6]), 1)
            part = (c >= bound(start)) & (c < bound(month_after(start)))
            cond = part if cond is None else cond | part
        return df.filter(cond)
    raise ValueError(f"unknown load mode {mode!r}")


def sample_rows(
    df: DataFrame,
    fraction: float | None = None,
    limit: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Bernoulli sample then cap; ``None`` disables either step."""
    out = df.sample(fraction=fraction, seed=seed) if fraction is not None else df
    return out.limit(limit) if limit is not None else out


def sample_by_key_hash(
    df: DataFrame, key: str, fraction: float, limit: int | None = None
) -> DataFrame:
    """Repeatable sample by key: MD5 bucket of the key text below ``fraction`` of 2^32.

    The cap keeps the rows with the smallest buckets (ties by key), a top-k
    that Spark runs as a per-partition limit followed by a final merge.
    """
    from tablewright.functions.columns import md5_bucket

    b = md5_bucket(F.col(key))
    out = df.withColumn("__bucket", b).filter(F.col("__bucket") < F.lit(int(fraction * 2**32)))
    if limit is not None:
        out = out.orderBy("__bucket", key).limit(limit)
    return out.drop("__bucket")
