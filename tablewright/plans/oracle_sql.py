"""Reference SQL for the ready-made jobs, one ``<job>.sql`` file beside this module.

Each statement is written for DuckDB over the same Parquet tables registered
as views under their own names, and states the job's result independently
of Spark. The tests compare every job that has one with its statement.
"""

from __future__ import annotations

from importlib import resources


def load() -> dict[str, str]:
    folder = resources.files("tablewright.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
