"""Rows that no other row beats in all columns at once, also called the skyline or Pareto front.

Rows are ordered by the sum of their scaled values. A row can only be beaten by one that comes
before it. The first rows, which beat most of the others, are sent to all tasks and thin the table
out. What is left is cut into blocks, and every block is compared with itself and those before it,
each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsift.operators.positions import add_positions
from gelsift.session import stored

BLOCK_ROWS = 2048
_COMPARED = 512
#: Rows that others are compared with at first, and at most, in one go.
_FIRST, _MOST = 16, 256


def beaten(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``rows`` some row of ``others`` beats: nowhere smaller and somewhere larger.

    A row is done with the first part of ``others`` that beats it, so the strongest should come first.
    """
    out, at, size = np.zeros(len(rows), bool), 0, _FIRST
    while at < len(others):
        part, left = others[at : at + size], np.flatnonzero(~out)
        for i in range(0, len(left), _COMPARED):
            mine = left[i : i + _COMPARED]
            reached = np.ones((len(mine), len(part)), bool)
            for own, other in zip(rows[mine].T, part.T, strict=True):
                reached &= other >= own[:, None]
            row, by = np.nonzero(reached)
            out[mine[row[(part[by] > rows[mine[row]]).any(axis=1)]]] = True
        at, size = at + size, min(2 * size, _MOST)
    return out


def skyline(rows: DataFrame, key: str, values: Sequence[Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``rows`` that none beats in ``values``, where higher is better.

    ``key`` is unique and not null, and the values are finite. Rows with equal values don't beat
    each other. An empty table gives an empty result.
    """
    points = stored(rows.select(F.col(key).alias("key"), F.array(*values).alias("values")), "points")
    width = len(values)
    scales = points.agg(*[F.stddev_pop(F.get("values", F.lit(i))) for i in range(width)]).first()
    order = sum((F.get("values", F.lit(i)) / (scales[i] or 1.0) for i in range(width)), F.lit(0.0))
    # Rounding may make the sums of a row and one that it beats equal; the values then decide.
    order = [order.desc(), *[F.get("values", F.lit(i)).desc() for i in range(width)]]
    first = np.array([r["values"] for r in points.orderBy(*order).limit(block_rows).collect()]).reshape(-1, width)
    sent = points.sparkSession.sparkContext.broadcast(first)

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[1].flatten().to_numpy().reshape(-1, width)
            yield batch.filter(pa.array(~beaten(values, sent.value)))

    left = points.mapInArrow(thin_out, "key string, values array<double>")
    placed = add_positions(left.select(F.col("key").cast("string"), "values"), [*order, F.col("key")])
    placed = stored(placed.withColumn("block", F.floor((F.col("position") - 1) / block_rows)), "placed-points")
    last = ceil(placed.count() / block_rows) - 1
    before = placed.select("key", "values", F.col("block").alias("of"), F.explode(F.sequence(F.lit(0), "block")).alias("by"))
    after = placed.select("values", F.explode(F.sequence("block", F.lit(last))).alias("of"), F.col("block").alias("by"))

    def compare(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        lost = beaten(np.stack(mine["values"]), np.stack(others["values"])) if len(mine) and len(others) else []
        return mine.loc[lost, ["key"]] if len(mine) else mine[["key"]]

    lost = before.groupBy("of", "by").cogroup(after.groupBy("of", "by")).applyInPandas(compare, "key string").distinct()
    best = stored(placed.select("key").join(lost, "key", "left_anti"), "best-points")
    return rows.join(best, rows[key].cast("string") == best["key"], "left_semi")
