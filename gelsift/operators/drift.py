"""How far two sets of rows differ in each feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsift.operators.positions import add_running_sums
from gelsift.session import stored

_SIDES = ("train", "candidates")


def feature_drift(train: DataFrame, candidates: DataFrame, kinds: Sequence[tuple[str, str]]) -> DataFrame:
    """Share of nulls on both sides, ``shift`` and ``unseen`` for each ``(feature, kind)``.

    ``shift`` is the largest difference between the two distribution functions of a numeric feature,
    and half the summed difference of the shares of a categorical one's values. ``unseen`` is the
    share of candidate values outside the training range, or that no training row has. NaN counts as
    null. Shares of no rows are null, and so are ``shift`` and ``unseen`` if a side has no value.

    Rows are first reduced to distinct values with their counts on both sides.
    """
    spark = train.sparkSession

    def cells(rows: DataFrame, side: str) -> DataFrame:
        entries = []
        for name, kind in kinds:
            number = F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None)) if kind == "numeric" else F.lit(None)
            text = F.col(f"`{name}`") if kind == "categorical" else F.lit(None)
            entries.append(F.struct(F.lit(name).alias("column_name"), number.cast("double").alias("number"), text.cast("string").alias("text")))
        on_side = [F.lit(int(side == s)).alias(s) for s in _SIDES]
        return rows.select(F.inline(F.array(*entries)), *on_side)

    both = cells(train, "train").unionByName(cells(candidates, "candidates"))
    counts = both.groupBy("column_name", "number", "text").agg(*[F.sum(s).alias(s) for s in _SIDES])
    counts = stored(counts.withColumn("known", F.col("number").isNotNull() | F.col("text").isNotNull()), "value-counts")
    trained = F.when(F.col("train") > 0, F.col("number"))
    totals = counts.groupBy("column_name").agg(
        *[F.sum(s).alias(f"rows_{s}") for s in _SIDES],
        *[F.sum(F.when(F.col("known"), F.col(s)).otherwise(0)).alias(f"known_{s}") for s in _SIDES],
        F.min(trained).alias("low"), F.max(trained).alias("high"),
    )
    totals = stored(totals, "value-totals")  # one row for each feature
    numbers = counts.where(F.col("number").isNotNull()).select("column_name", "number", *_SIDES)
    numbers = add_running_sums(numbers, [F.col("number")], ["column_name"], {f"{s}_so_far": s for s in _SIDES})
    share, share_so_far = (
        [F.col(f"{s}{suffix}") / F.nullif(F.col(f"known_{s}"), F.lit(0)) for s in _SIDES] for suffix in ("", "_so_far")
    )
    outside = (F.col("number") < F.col("low")) | (F.col("number") > F.col("high"))
    numeric = numbers.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.max(F.abs(share_so_far[0] - share_so_far[1])).alias("shift"), F.sum(F.when(outside, share[1]).otherwise(0)).alias("unseen")
    )
    categorical = counts.where(F.col("text").isNotNull()).join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        (F.sum(F.abs(share[0] - share[1])) / 2).alias("shift"), F.sum(F.when(F.col("train") == 0, share[1]).otherwise(0)).alias("unseen")
    )
    found = spark.createDataFrame(list(kinds), "column_name string, kind string").join(totals, "column_name", "left")
    found = found.join(numeric.unionByName(categorical), "column_name", "left")
    nulls = [(1 - F.col(f"known_{s}") / F.nullif(F.col(f"rows_{s}"), F.lit(0))).alias(f"null_{s}") for s in _SIDES]
    comparable = (F.col("known_train") > 0) & (F.col("known_candidates") > 0)
    return found.select("column_name", "kind", *nulls, *[F.when(comparable, F.col(c)).alias(c) for c in ("shift", "unseen")])
