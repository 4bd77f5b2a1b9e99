"""Stored tables stay right when runs repeat, schemas grow and lines are malformed.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tablewright.sources import files, sinks


def test_conflict_with_a_column_added_earlier_is_refused(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1,)], "id int").repartition(4).write.parquet(path)
    sinks.append_evolving(spark, path, spark.createDataFrame([(2, "a")], "id int, added string"))
    for _ in range(3):
        with pytest.raises(TypeError):
            sinks.append_evolving(spark, path, spark.createDataFrame([(3, 7)], "id int, added int"))
        out = sinks.append_evolving(spark, path, spark.createDataFrame([(4,)], "id int"))
        assert out.columns == ["id", "added"]
    assert sorted(map(tuple, out.collect())) == [(1, None), (2, "a"), (4, None), (4, None), (4, None)]


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    source, context = str(tmp_path / "t"), spark.sparkContext
    spark.range(150).withColumn("part", F.col("id")).coalesce(4).write.partitionBy("part").parquet(source)
    context.setJobGroup("merge 150 folders", "")
    try:
        (out,) = sinks.compact_files(spark, source, str(tmp_path / "merged"))
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("merge 150 folders") for s in tracker.getJobInfo(job).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert spark.read.parquet(out).count() == 150
    assert max(s.numTasks for s in stages if s) <= 4 * context.defaultParallelism


def test_large_files_stay_when_small_ones_are_merged(spark, tmp_path):
    source, out = str(tmp_path / "t"), str(tmp_path / "merged")
    spark.range(200_000).coalesce(1).write.parquet(source)
    spark.range(200_000, 201_000).repartition(40).write.mode("append").parquet(source)
    (large,) = [p for p, size in sinks.data_files(spark, source).items() if size > 100_000]
    parts = sinks.compact_files(spark, source, out, target_file_bytes=200_000)
    assert parts == [out, large]
    assert len(sinks.data_files(spark, out)) == 1
    assert spark.read.parquet(*parts).distinct().count() == 201_000


def test_either_column_of_a_curve_skips_most_files(spark, tmp_path):
    rows = spark.range(40_000).select((F.col("id") * 7919 % 1000).alias("a"), (F.col("id") * 104729 % 997).alias("b"), F.lit(None).alias("n").cast("int"))
    rows = rows.union(rows.limit(4000).select(F.lit(1000), "b", "n"))  # a hot value
    path = str(tmp_path / "curve")
    sinks.cluster_by_curve(rows, path, [F.col("a"), F.col("b")], 64)
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in "ab" for f in (F.min, F.max)]).collect()
    assert len(files) >= 32 and spark.read.parquet(path).count() == 44_000
    for column in "ab":
        opened = [sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for f in files) for v in range(0, 1000, 50)]
        assert max(opened) < 0.45 * len(files)


@pytest.mark.parametrize("multi_line", ["true", "false"])
def test_malformed_csv_lines_are_null_rows_with_their_text(spark, tmp_path, multi_line):
    path = tmp_path / "a.csv"
    path.write_text('id,name,score\n1,"",3\n2,z\n4,y,5,6\nx,w,7\n')
    schema = spark.createDataFrame([], "id int, name string, score int").schema
    rows, rejects = files.read_csv(spark, str(path), schema, multiLine=multi_line)
    assert [tuple(r) for r in rows.collect()] == [(1, "", 3)] + [(None, None, None)] * 3
    assert [r.raw_line for r in rejects.collect()] == ["2,z", "4,y,5,6", "x,w,7"]
    assert [r.id for r in rows.select("id").collect()] == [1, None, None, None]
    assert rows.count() == 4
