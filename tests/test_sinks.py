"""Written outputs read back unchanged, and merges survive an earlier failure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from gelsift.operators import training_sets
from gelsift.operators.enrich import libraries
from gelsift.sources.tables import read_table
from gelsift.sources.versioned import merge_keyed, read_latest


def test_merge_replaces_what_a_failed_write_left(spark, tmp_path):
    table = str(tmp_path / "t")
    merge_keyed(spark, spark.createDataFrame([(1, "a")], "k int, v string"), table, ["k"])
    left = tmp_path / "t" / "version=00000002"
    os.makedirs(left)
    (left / "part-0.parquet").write_bytes(b"half a file")  # made up: a write that never committed
    merge_keyed(spark, spark.createDataFrame([(1, "b")], "k int, v string"), table, ["k"])
    assert [tuple(r) for r in read_latest(spark, table).collect()] == [(1, "b")]


def test_clean_libraries_are_plain_scans(spark, small_root):
    """Spark only splits the rows of a popular material if its library isn't aggregated in the join."""
    tables = [read_table(spark, small_root, t) for t in ("monomers", "polymers", "solvents")]
    for library in libraries(*tables):
        assert "Aggregate" not in library._jdf.queryExecution().optimizedPlan().toString()


def test_training_sets_reject_unusable_tables(spark):
    runs = spark.createDataFrame([(float(i % 2), 1.0) for i in range(12)], "formable double, x double")
    assert training_sets.check_labels(runs) == (6, 6)
    for bad in (runs.limit(7), runs.withColumn("formable", F.col("formable") * 2), runs.limit(0)):
        with pytest.raises(training_sets.TrainingDataError):
            training_sets.check_labels(bad)
    with pytest.raises(training_sets.TrainingDataError):
        training_sets.complete_target_rows(runs)
    some = runs.withColumn("toughness", F.lit(None).cast("double"))
    with pytest.raises(training_sets.TrainingDataError):
        training_sets.check_not_empty(training_sets.complete_target_rows(some), "the training set")
