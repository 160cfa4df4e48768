"""Workbook validation of process values.

A keyed run fails on, in this order: a missing or non-finite ratio, missing or non-finite
solids, or finite solids outside 0..100 (bounds pass). The ratio has no range check. One bad
keyed row rejects its whole workbook; rows without keys never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG, ScreenConfig


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(float("inf"), float("-inf"))


def bad_ratio(cfg: ScreenConfig = DEFAULT_CONFIG) -> Column:
    return ~_finite(F.col(cfg.ratio_col))


def bad_solids(cfg: ScreenConfig = DEFAULT_CONFIG) -> Column:
    return ~_finite(F.col(cfg.solids_col))


def solids_out_of_range(cfg: ScreenConfig = DEFAULT_CONFIG) -> Column:
    s = F.col(cfg.solids_col)
    return _finite(s) & ((s < cfg.solids_min) | (s > cfg.solids_max))


def any_failure(cfg: ScreenConfig = DEFAULT_CONFIG) -> Column:
    return bad_ratio(cfg) | bad_solids(cfg) | solids_out_of_range(cfg)


def validate_workbooks(keyed: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per workbook: keyed rows, the three failure counts, validity and the first error."""
    counts = keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad_ratio(cfg)).alias("n_bad_ratio"),
        F.count_if(bad_solids(cfg)).alias("n_bad_solids"),
        F.count_if(solids_out_of_range(cfg)).alias("n_solids_out_of_range"),
    )
    valid = (
        (F.col("n_bad_ratio") == 0)
        & (F.col("n_bad_solids") == 0)
        & (F.col("n_solids_out_of_range") == 0)
    )
    first_error = (
        F.when(F.col("n_bad_ratio") > 0, F.lit("ratio"))
        .when(F.col("n_bad_solids") > 0, F.lit("solids"))
        .when(F.col("n_solids_out_of_range") > 0, F.lit("solids_range"))
    )
    return counts.select(
        "source_file",
        "n_rows",
        "n_bad_ratio",
        "n_bad_solids",
        "n_solids_out_of_range",
        valid.alias("valid"),
        first_error.alias("first_error"),
    )


def keep_valid_workbooks(
    keyed: DataFrame, raw: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keyed rows of workbooks that pass validation.

    An anti join against the rejected names: the rejected set is small in practice, so
    adaptive execution broadcasts it; if it is large, the join stays a skew-aware sort-merge.
    """
    from gelsift.operators.clean import rejected_workbooks

    return keyed.join(rejected_workbooks(raw, cfg), "source_file", "left_anti")
