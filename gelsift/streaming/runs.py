"""Structured Streaming jobs over arriving sheet rows: ingestion into a run store, and
enrichment that judges each workbook on all of its rows.

Both jobs use ``foreachBatch`` with idempotent writes, so a micro-batch that is replayed after
a failure or restart writes nothing twice:

* the run store is appended only with sheet rows it does not hold yet (an anti join on the sheet
  key). Its folders hold hash buckets of workbooks, so their number doesn't grow with the workbooks,
  and a micro-batch reads only the buckets of its own workbooks;
* results and verdicts of the workbooks that a micro-batch touches are written as a new version.
  Readers take each workbook from the latest version that judged it, so recomputing a workbook
  replaces its previous result.

No watermark is used: a workbook loaded months after its measurements is processed like any
other, and no row is ever dropped for being late. Progress lives in the checkpoint location,
which must be on storage shared by the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gelsift.config import DEFAULT_CONFIG, ScreenConfig
from gelsift.operators import clean, enrich, validate
from gelsift.session import stored
from gelsift.sources.versioned import _fs_and_path, version_path, versions

SHEET_KEY = ["source_file", "sheet_row"]
BUCKET = "workbook_bucket"
BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def _read_buckets(spark: SparkSession, store_dir: str, schema: StructType, buckets: list[int]) -> DataFrame:
    df = spark.read.schema(schema).parquet(store_dir).where(F.col(BUCKET).isin(buckets))
    return df.select(*schema.fieldNames())


def _filled_rows(batch: DataFrame, cfg: ScreenConfig) -> DataFrame:
    """The batch's non-blank sheet rows with the buckets of their workbooks."""
    return clean.drop_blank_rows(batch, cfg).withColumn(BUCKET, F.pmod(F.xxhash64("source_file"), F.lit(BUCKETS)).cast("int"))


def _buckets(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(BUCKET).distinct().collect()]  # at most BUCKETS


def _store_new_rows(batch: DataFrame, filled: DataFrame, buckets: list[int], store_dir: str) -> None:
    """Append those of the batch's ``filled`` rows that the store lacks; ``buckets`` are those of its workbooks."""
    spark = batch.sparkSession
    fresh = clean.distinct_sheet_rows(filled)
    if _exists(spark, store_dir):
        held = _read_buckets(spark, store_dir, batch.schema, buckets).select(*SHEET_KEY)
        fresh = fresh.join(held, SHEET_KEY, "left_anti")
    fresh.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(store_dir)


def ingest_runs(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    store_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    cfg: ScreenConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Stream Parquet sheet rows from ``source_dir`` into a run store, once per sheet row.

    Runs until the files present at start are processed (``availableNow``); start it again to
    pick up later arrivals from where it stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        filled = _filled_rows(batch, cfg)
        if buckets := _buckets(filled):
            _store_new_rows(batch, filled, buckets, store_dir)

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


def read_run_store(spark: SparkSession, store_dir: str, schema: StructType) -> DataFrame:
    """The ingested sheet rows with their original columns and order of columns."""
    return spark.read.schema(schema).parquet(store_dir).select(*schema.fieldNames())


def workbook_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    per_workbook: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    cfg: ScreenConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Recompute ``per_workbook`` over all rows of every workbook a micro-batch touches.

    ``out_dir`` receives ``runs/`` (the ingested rows), ``result/`` (``per_workbook`` of each
    touched workbook's rows) and ``workbooks/`` (their validation counts), the last two in versions.
    ``per_workbook`` must keep ``source_file`` and only rows of the workbooks it is given.
    Read the result with ``read_stream_result``.
    """
    runs_dir, result_dir, verdict_dir = (f"{out_dir}/runs", f"{out_dir}/result", f"{out_dir}/workbooks")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        filled = _filled_rows(batch, cfg)
        # Stored, not cached: Spark then knows how few these are, and joins them without a shuffle.
        touched = stored(filled.select("source_file", BUCKET).distinct(), "touched-workbooks")
        buckets = _buckets(touched)
        if not buckets:
            return
        _store_new_rows(batch, filled, buckets, runs_dir)
        spark, touched = batch.sparkSession, touched.select("source_file")
        rows = _read_buckets(spark, runs_dir, schema, buckets).join(touched, "source_file", "left_semi")
        verdicts = validate.validate_workbooks(clean.require_keys(rows, cfg), cfg)
        verdicts = verdicts.unionByName(
            touched.join(verdicts.select("source_file"), "source_file", "left_anti")
            .select("source_file", *[F.lit(0).cast("bigint").alias(c) for c in
                                     ("n_rows", "n_bad_ratio", "n_bad_solids", "n_solids_out_of_range")],
                    F.lit(True).alias("valid"), F.lit(None).cast("string").alias("first_error"))
        )
        version = max(versions(spark, result_dir), default=0) + 1
        # Verdicts come last: a result counts only once its workbooks' verdicts are there.
        for df, path in ((per_workbook(rows), result_dir), (verdicts, verdict_dir)):
            df.write.mode("overwrite").parquet(version_path(path, version))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


def enrich_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    libraries: tuple[DataFrame, DataFrame, DataFrame],
    out_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    cfg: ScreenConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Enrich arriving experiment rows; a workbook is re-judged on all its rows each time."""
    lib_a, lib_b, lib_c = libraries
    return workbook_stream(
        spark, source_dir, schema, lambda rows: enrich.enrich_runs(rows, lib_a, lib_b, lib_c, cfg),
        out_dir, checkpoint_location, max_files_per_trigger, cfg,
    )


def score_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    libraries: tuple[DataFrame, DataFrame, DataFrame],
    classifier,
    regressor,
    out_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    cfg: ScreenConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Score arriving candidate rows with loaded models, as batch prediction does.

    The models are loaded once by the caller; a candidate workbook is released only while all its keyed rows pass validation.
    """
    from gelsift.plans.prediction import score_candidates

    lib_a, lib_b, lib_c = libraries

    def per_workbook(rows: DataFrame) -> DataFrame:
        joined = enrich.joined_runs(rows, lib_a, lib_b, lib_c, cfg)
        return score_candidates(joined.select(*enrich.ml_columns(joined)), classifier, regressor, cfg)

    return workbook_stream(
        spark, source_dir, schema, per_workbook, out_dir, checkpoint_location, max_files_per_trigger, cfg
    )


def _latest_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each workbook's verdict in the latest version that judged it."""
    path = f"{out_dir}/workbooks"
    found = spark.read.parquet(path).where(F.col("version").isin(versions(spark, path)))
    latest = found.groupBy("source_file").agg(F.max_by(F.struct(*found.columns), "version").alias("latest"))
    return latest.select("latest.*")


def read_stream_result(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """Result rows of the workbooks whose latest verdict is valid."""
    valid = _latest_verdicts(spark, out_dir).where("valid").select("source_file", "version")
    return spark.read.parquet(f"{out_dir}/result").join(valid, ["source_file", "version"], "left_semi").select(*columns)


def rejected_stream_workbooks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Workbooks rejected on their latest rows, with the failure counts."""
    return _latest_verdicts(spark, out_dir).where(~F.col("valid")).drop("version")
