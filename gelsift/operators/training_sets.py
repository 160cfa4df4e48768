"""Training sets, column roles and the weighted score, derived from the ML table.

Features are every ML-table column except the label, the targets, the sample label, the
formulation id, SMILES text and provenance. Text columns are categorical, others numeric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG, ScreenConfig


class TrainingDataError(ValueError):
    """The ML table cannot train a model as configured."""


# ---------------------------------------------------------------- column roles


def column_roles(columns: list[str], cfg: ScreenConfig = DEFAULT_CONFIG) -> list[tuple[str, str]]:
    """(column, role) in table order; role is label, target, excluded or feature."""
    targets = set(cfg.targets)
    excluded = {cfg.sample_col, "formulation_id", *cfg.provenance, *cfg.exclude_features}
    out = []
    for c in columns:
        if c == cfg.label_col:
            role = "label"
        elif c in targets:
            role = "target"
        elif c in excluded or c.endswith("_smiles"):
            role = "excluded"
        else:
            role = "feature"
        out.append((c, role))
    return out


def feature_columns(columns: list[str], cfg: ScreenConfig = DEFAULT_CONFIG) -> list[str]:
    return [c for c, r in column_roles(columns, cfg) if r == "feature"]


def present_targets(columns: list[str], cfg: ScreenConfig = DEFAULT_CONFIG) -> list[str]:
    """Configured targets present in the table, in configured order."""
    cols = set(columns)
    return [t for t in cfg.targets if t in cols]


def feature_kinds(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> list[tuple[str, str]]:
    """(feature, 'categorical' | 'numeric'): string columns are categorical."""
    dtypes = dict(df.dtypes)
    return [
        (c, "categorical" if dtypes[c] == "string" else "numeric")
        for c in feature_columns(df.columns, cfg)
    ]


# ---------------------------------------------------------------- training sets


def check_labels(ml: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> tuple[int, int]:
    """Fail unless every label is 0 or 1 and each class has at least ``n_folds`` rows.

    One small aggregate; returns the class counts (negatives, positives).
    """
    y = F.col(cfg.label_col)
    row = ml.agg(
        F.count_if(y.isNotNull() & ~y.isin(0.0, 1.0)).alias("bad"),
        F.count_if(y == 0.0).alias("neg"),
        F.count_if(y == 1.0).alias("pos"),
    ).first()
    if row["bad"]:
        raise TrainingDataError(
            f"column {cfg.label_col!r} holds {row['bad']} labels that are neither 0 nor 1"
        )
    for cls, n in ((0, row["neg"]), (1, row["pos"])):
        if n < cfg.n_folds:
            raise TrainingDataError(
                f"column {cfg.label_col!r}: class {cls} has {n} rows, fewer than "
                f"{cfg.n_folds} folds"
            )
    return row["neg"], row["pos"]


def labelled_rows(ml: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """ML-table rows with a label, plus ``label`` as an int (classifier training set)."""
    return ml.where(F.col(cfg.label_col).isNotNull()).withColumn(
        "label", F.col(cfg.label_col).cast("int")
    )


def complete_rows_condition(targets: list[str]) -> Column:
    cond = F.lit(True)
    for t in targets:
        cond = cond & F.col(t).isNotNull() & ~F.isnan(F.col(t))
    return cond


def complete_target_rows(ml: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows in which every configured target present is measured (regressor training set)."""
    targets = present_targets(ml.columns, cfg)
    if not targets:
        raise TrainingDataError("the ML table has none of the configured target columns")
    return ml.where(complete_rows_condition(targets))


def check_not_empty(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise TrainingDataError(f"{what} is empty: no row has every target measured")


# ---------------------------------------------------------------- weighted score


def weighted_score(
    values: dict[str, Column], cfg: ScreenConfig = DEFAULT_CONFIG
) -> Column:
    """Sum of weight x value in target order, from 0.0; a target without weight counts 0."""
    weights = cfg.weights
    score: Column = F.lit(0.0)
    for t in cfg.targets:
        if t in values:
            score = score + F.lit(weights.get(t, 0.0)) * values[t]
    return score
