"""Result comparison helpers for the tests: rows as multisets, with tolerant numbers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "order_feed customer_master dim_snapshots profile_changes run_log load_log expected_files "
    "file_manifest product_master attribute_lookup fiscal_calendar quality_rules"
).split()


def canon(v):
    """A hashable, comparable form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v == v else "nan"
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    return str(v)


def spark_rows(df, columns):
    return [tuple(canon(r[c]) for c in columns) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return names, [tuple(canon(r[i]) for i in idx) for r in rows]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def close(a, b):
    """Multiset equality, allowing tiny float differences between matched rows."""
    if Counter(a) == Counter(b):
        return True
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=_order), sorted(b, key=_order)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True
