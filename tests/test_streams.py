"""Streams of sheet rows, on small made-up workbooks."""

from __future__ import annotations

from pathlib import Path

from gelsift.streaming import runs

COLUMNS = "source_file string, sheet_row long, monomer string, gcp string, solvent string, p_a_to_b_wtfrac string, p_solids_wt_c string"


def _arrive(spark, folder, rows):
    spark.createDataFrame([(f, r, "1", "2", "3", "0.5", solids) for f, r, solids in rows], COLUMNS).coalesce(1).write.mode("append").parquet(folder)


def test_store_has_few_folders_for_many_workbooks(spark, tmp_path):
    source, store = f"{tmp_path}/source", f"{tmp_path}/store"
    rows = [(f"lab/{i}.xlsx", 3, "5") for i in range(300)]
    schema = spark.createDataFrame([], COLUMNS).schema
    for _ in range(2):  # the second load repeats all rows
        _arrive(spark, source, rows)
        runs.ingest_runs(spark, source, schema, store, f"{tmp_path}/progress").awaitTermination()
    assert sorted(r[0] for r in runs.read_run_store(spark, store, schema).collect()) == sorted(r[0] for r in rows)
    assert len([f for f in Path(store).iterdir() if f.is_dir()]) <= runs.BUCKETS


def test_later_rows_replace_the_verdict_on_their_workbook(spark, tmp_path):
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    schema = spark.createDataFrame([], COLUMNS).schema

    def results():
        runs.workbook_stream(spark, source, schema, lambda rows: rows, out, f"{tmp_path}/progress").awaitTermination()
        found = runs.read_stream_result(spark, out, ["source_file", "sheet_row"]).collect()
        return sorted(map(tuple, found)), [r["source_file"] for r in runs.rejected_stream_workbooks(spark, out).collect()]

    _arrive(spark, source, [("a.xlsx", 3, "5"), ("b.xlsx", 3, "5"), ("c.xlsx", 3, "5")])
    assert results() == ([("a.xlsx", 3), ("b.xlsx", 3), ("c.xlsx", 3)], [])
    _arrive(spark, source, [("a.xlsx", 4, "500"), ("b.xlsx", 4, "5")])
    assert results() == ([("b.xlsx", 3), ("b.xlsx", 4), ("c.xlsx", 3)], ["a.xlsx"])


def test_few_workbooks_take_few_tasks(spark, tmp_path):
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    schema = spark.createDataFrame([], COLUMNS).schema
    _arrive(spark, source, [("a.xlsx", 3, "5"), ("b.xlsx", 3, "5")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 150)
    try:
        query = runs.workbook_stream(spark, source, schema, lambda rows: rows, out, f"{tmp_path}/progress")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds}
    assert 0 < sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s))) < 150
