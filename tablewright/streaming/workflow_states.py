"""Workflow states kept from one batch of log rows to the next, with an archive of earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import monitor
from tablewright.streaming.ingest import read_batches, run_batches, write_batch_partition

TEXT, NUMBER, TIME = T.StringType(), T.LongType(), T.TimestampType()


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


# What a state needs of a log row; long messages are not kept.
EVENT = _schema(log_id=NUMBER, workflow=TEXT, market=TEXT, run_id=TEXT, event_type=TEXT, table_name=TEXT, status=TEXT, event_time=TIME)
STATE = _schema(
    start_log_id=NUMBER, workflow=TEXT, market=TEXT, run_id=TEXT, started_at=TIME, archived_at=TIME,
    status=TEXT, ended_at=TIME, tables_running=NUMBER, tables_failed=NUMBER,
)


def keep_states(run_log: DataFrame, root: str) -> None:
    """Bring the states under ``root`` up to date with the log rows that a stream has not delivered before.

    A batch works out again only the states that its rows touch: those of its
    runs, and the one before each new start, which that start archives. They
    are stored as revisions in the batch's own partition, so late rows may
    still correct an archived state, and a replayed batch replaces itself.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        events, spark = f"{root}/events", batch.sparkSession
        timed = monitor.parse_log(batch).filter(F.col("event_time").isNotNull())
        write_batch_partition(timed.filter(F.col("event_type").isin("workflow_start", "table_load", "workflow_end")).select(EVENT.names), events, batch_id)
        log = read_batches(spark, events, EVENT).filter(F.col("batch_id") <= batch_id)
        new = log.filter(F.col("batch_id") == batch_id)
        starts = monitor.with_next_start(log.filter(F.col("event_type") == "workflow_start").drop("batch_id").dropDuplicates(["log_id"]))
        new_starts = new.filter(F.col("event_type") == "workflow_start").select(F.col("log_id").alias("__new")).distinct()
        own_runs = starts.join(new.select("run_id").distinct(), "run_id", "left_semi").select(starts.columns)
        either = starts.withColumn("__new", F.explode(F.array("log_id", "next_start.log_id")))
        started = either.join(new_starts, "__new", "left_semi").select(starts.columns)
        touched = own_runs.unionByName(started).dropDuplicates(["log_id"])
        write_batch_partition(monitor.states_until_next_start(touched, log), f"{root}/states", batch_id)

    run_batches(run_log, handle, f"{root}/checkpoint")


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """The latest revision of every state; ``archived_at`` is NULL for those that are current."""
    revisions = read_batches(spark, f"{root}/states", STATE)
    latest = revisions.groupBy("start_log_id").agg(F.max_by(F.struct(*STATE.names[1:]), "batch_id").alias("state"))
    return latest.select("start_log_id", "state.*")
