"""How much higher or lower some sources measure than others, judged by what they measured in common.

Each value is taken as the level of its item plus the offset of its source, fitted by least squares.
Runs are summed up for each source and item first. The levels are then eliminated, which leaves one
equation for each source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gelsift.session import stored

_OFFSETS = "property string, lab string, n_runs long, lab_group string, offset double, std_error double"


def _solve(labs: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Offsets of one property's labs from the sums over their runs and over shared items."""
    labs = labs.sort_values("lab", ignore_index=True)
    n = len(labs)
    place = pd.Series(np.arange(n), labs["lab"])
    shared = np.zeros((n, n))
    shared[place[links["lab"]], place[links["other"]]] = links["shared"]
    group, before = np.arange(n), None
    while not np.array_equal(group, before):
        group, before = np.where(shared > 0, group, n).min(axis=1), group
    same = group[:, None] == group
    mean = same / same.sum(axis=1)
    # The equations leave each group's mean open; adding the mean makes it 0 and the matrix regular.
    inverse = np.linalg.inv(np.diag(labs["n_runs"]) - shared + mean) - mean
    offset = inverse @ labs["pull"].to_numpy()
    free = labs["n_runs"].sum() - round(labs["items"].sum()) - n + len(np.unique(group))
    alone = same.sum(axis=1) == 1
    error = np.full(n, np.nan)
    if free > 0:
        noise = max(labs["spread"].sum() - offset @ labs["pull"], 0.0) / free
        error = np.where(alone, np.nan, np.sqrt(noise * np.maximum(np.diag(inverse), 0.0)))
    return pd.DataFrame({
        "property": labs["property"], "lab": labs["lab"], "n_runs": labs["n_runs"], "lab_group": labs["lab"].to_numpy()[group],
        "offset": np.where(alone, 0.0, offset), "std_error": pd.array(error, "Float64"),
    })


def lab_offsets(values: DataFrame, item: Sequence[str]) -> DataFrame:
    """Offset of every ``lab`` in every ``property`` of ``values``, which also has ``item`` and ``value``.

    Labs with common items, directly or through other labs, form a group, named after its first lab;
    its offsets have mean 0. ``std_error`` assumes independent noise of one variance for each property.
    It is null for a lab alone in its group, whose offset is 0, and where no value is left to judge the
    noise by. Rows with a value that is null or not finite count for nothing; no rows give no result.

    One task solves a property, with a square matrix of its labs: 200 MB for 5,000 labs.
    """
    known = [F.col(c).isNotNull() for c in ("property", *item)]
    finite = values.where(reduce(and_, known, F.abs("value") < float("inf")))
    cells = finite.groupBy("property", "lab", *item).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("value")).alias("within")
    )
    of_item = Window.partitionBy("property", *item)  # one row for each lab
    cells = cells.withColumns({"n_all": F.sum("n").over(of_item), "total": F.sum(F.col("n") * F.col("mean")).over(of_item)})
    away = F.col("mean") - F.col("total") / F.col("n_all")
    cells = stored(cells.withColumn("away", away).drop("mean", "total"), "lab-levels")
    pull = F.col("n") * F.col("away")
    labs = cells.groupBy("property", "lab").agg(
        F.sum("n").alias("n_runs"), F.sum(pull).alias("pull"), F.sum(F.col("within") + pull * F.col("away")).alias("spread"),
        F.sum(F.col("n") / F.col("n_all")).alias("items"),  # each item counts 1 over all its labs
    )
    others = cells.select("property", *item, F.col("lab").alias("other"), F.col("n").alias("n_other"))
    shared = F.sum(F.col("n") * F.col("n_other") / F.col("n_all")).alias("shared")
    links = cells.join(others, ["property", *item]).groupBy("property", "lab", "other").agg(shared)
    return stored(labs, "lab-sums").groupBy("property").cogroup(links.groupBy("property")).applyInPandas(_solve, _OFFSETS)
