"""A keyed Parquet table kept as numbered versions, updated by merge.

Each merge compares the current rows with the latest version key by key (a full outer join on
the key, comparing a digest of all other columns) and writes a new version only when something was
inserted, replaced or deleted, so merging the same input twice changes nothing. Readers always
see a complete version: a version folder becomes visible only after its write committed. What a
failed write has left in the folder of the next version is replaced by the next merge.
Listing uses the Hadoop file system of the table path, so it works on any shared store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of the table, ascending (empty when there is none)."""
    fs, p = _fs_and_path(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if _committed(spark, f"{table_dir.rstrip('/')}/{name}"):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(table_dir: str, n: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{n:08d}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    found = versions(spark, table_dir)
    return spark.read.parquet(version_path(table_dir, found[-1])) if found else None


def merge_keyed(
    spark: SparkSession, current: DataFrame, table_dir: str, keys: Sequence[str]
) -> dict[str, int]:
    """Merge ``current`` into the table: insert new keys, replace changed rows, delete gone keys.

    Returns the counts of inserted, updated, deleted and unchanged keys. ``current`` must hold
    one row per key.
    """
    found = versions(spark, table_dir)
    values = [c for c in current.columns if c not in keys]
    if not found:
        current.write.mode("overwrite").parquet(version_path(table_dir, 1))
        n = spark.read.parquet(version_path(table_dir, 1)).count()
        return {"inserted": n, "updated": 0, "deleted": 0, "unchanged": 0}
    old = spark.read.parquet(version_path(table_dir, found[-1]))
    # Digests keep the join narrow. As JSON, nulls and empty texts differ, and so do all numbers and times.
    digest = F.unhex(F.md5(F.to_json(F.struct(*values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})))
    cmp = old.select(*keys, digest.alias("_old")).join(current.select(*keys, digest.alias("_new")), list(keys), "full_outer")
    row = cmp.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_new").isNull()).alias("deleted"),
        F.count_if(
            F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))
        ).alias("updated"),
        F.count_if(F.col("_old").eqNullSafe(F.col("_new"))).alias("unchanged"),
    ).first()
    counts = {k: int(row[k]) for k in ("inserted", "updated", "deleted", "unchanged")}
    if counts["inserted"] or counts["updated"] or counts["deleted"]:
        # Inserting new keys, replacing every column of kept keys and deleting keys that are
        # gone leaves exactly the current rows, written as the next version.
        current.write.mode("overwrite").parquet(version_path(table_dir, found[-1] + 1))
    return counts
