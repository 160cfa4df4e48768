"""Session settings the jobs rely on: reliable checkpoints and output folders.

Checkpoints and job outputs go to the shared folder named by ``spark.checkpoint.dir``. Only a
session whose executors all run in the driver's process may leave it unset: it gets a fresh
temporary folder, which nobody else has to reach. Outputs may be redirected with
``gelsift.output.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, taken from ``spark.checkpoint.dir``."""
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        configured = tempfile.mkdtemp(prefix="gelsift-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.getCheckpointDir().get()


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job output, under ``gelsift.output.dir`` or the checkpoint dir."""
    base = spark.conf.get("gelsift.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/gelsift-output"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows twice (for example a sort whose
    partition layout feeds both a count and a join), and it survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared output folder and read it back.

    This cuts the lineage, computes costly columns a single time, and gives later joins a
    plain scan of known size, so that Spark can broadcast it when small and split hot keys
    when large.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
