"""Connected components of links between ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import fresh_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back: computed once, with no lineage."""
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (columns ``a`` and ``b``); the component is its smallest id.

    In every round each id moves to its smallest neighbour, and links between
    ids that moved to the same place vanish. Stars vanish in two rounds and
    chains halve at least, so few rounds are needed at any size.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        move = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to")), "moves")
        moves.append(move)
        a, b = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        moved = links.join(a, "a").join(b, "b").where("to_a != to_b")
        links = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves[0].toDF("id", "component")
    for move in moves[1:]:
        found = found.join(move.toDF("component", "to"), "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return found
