"""Exact 1-based positions of rows in a total order, computed without a single-task window.

A window with no partition (or partitioned by a low-cardinality column such as a label) sends
every row to one task. Instead the rows are range-partitioned on the full sort key, so even a
hot value of the leading column is split by the later tie-breaking columns; each partition is
sorted, and a row's position is its index inside its partition plus the number of rows of the
same group in earlier partitions. Those per-partition counts are tiny (partitions x groups).

The partition layout is pinned by a reliable checkpoint before it is counted, because a
recomputed range partitioning may sample different bounds; the checkpoint also makes the step
survive executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gelsift.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id packs the partition index above bit 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` within its ``group_cols`` group.

    ``order`` should make the order total (end with a unique key) when positions of tied
    rows must be reproducible.
    """
    sort_cols = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    ranged = df.repartitionByRange(_partitions(df, partitions), *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    tagged = reliable_checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    blocks = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    blocks = blocks.select(
        F.col("_pid").alias("_bpid"),
        *[F.col(g).alias(f"_b_{g}") for g in group_cols],
        "_before",
        "_start",
    )
    cond = F.col("_pid") == F.col("_bpid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_b_{g}"))
    joined = tagged.join(blocks, cond, "inner")
    position = F.col("_before") + (F.col("_local") - F.col("_start")) + F.lit(1)
    return joined.withColumn(name, position.cast("long")).select(*df.columns, name)


def add_running_sums(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str],
    sums: dict[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """For each ``{name: column}`` add ``name``: the column's sum over the group's rows up to this one.

    Works like ``add_positions``: sums within range partitions, plus those of the partitions before.
    ``group_cols`` have no nulls, and ``order`` is total within a group.
    """
    sort_cols = [*[F.col(g).asc() for g in group_cols], *order]
    ranged = df.repartitionByRange(_partitions(df, partitions), *sort_cols)
    tagged = reliable_checkpoint(ranged.withColumn("_part", F.spark_partition_id()))
    own = Window.partitionBy("_part", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tagged.groupBy("_part", *group_cols).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    before = [F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums]
    summed = tagged.withColumns({name: F.sum(c).over(own) for name, c in sums.items()})
    joined = summed.join(blocks.select("_part", *group_cols, *before), ["_part", *group_cols])
    return joined.select(*df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])
