"""Per-lab quality of simple stand-in predictors, and the cross-validation folds.

The metrics are the ones model selection uses (AUC, F1 of class 1, accuracy, mean R² and
mean RMSE). Here they score transparent stand-in predictors built from the enriched runs:
negative monomer-solvent distance as a formability score, a distance threshold as a class,
and each formulation's mean as a property prediction. That makes the metrics checkable
against plain SQL and gives a per-lab baseline that any trained model should beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG
from gelsift.jobs import sql_fragments as q
from gelsift.jobs.analytics import _ml
from gelsift.jobs.enrichment import lab_of
from gelsift.operators import metrics
from gelsift.operators.folds import assign_folds
from gelsift.operators.training_sets import check_labels, complete_target_rows, labelled_rows
from gelsift.session import stored

CFG = DEFAULT_CONFIG
_ML = q.ml_table_ctes("experiments", True)
_TARGETS = CFG.targets
_COMPLETE_SQL = " AND ".join(f"{t} IS NOT NULL" for t in _TARGETS)
DISTANCE_THRESHOLD = 8.0


def _scored_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Labelled runs with a monomer-solvent distance: lab, label, score and threshold class."""
    rows = labelled_rows(_ml(spark, root), CFG).where(F.col("hsp_dist_a_c").isNotNull())
    return rows.select(
        "source_file",
        "sheet_row",
        lab_of().alias("lab"),
        "label",
        (-F.col("hsp_dist_a_c")).alias("score"),
        F.when(F.col("hsp_dist_a_c") <= DISTANCE_THRESHOLD, 1).otherwise(0).alias("pred"),
    )


_SCORED_SQL = (
    f"scored AS (SELECT {q.lab()} AS lab, CAST(formable AS INTEGER) AS label, "
    f"-hsp_dist_a_c AS score, CASE WHEN hsp_dist_a_c <= {DISTANCE_THRESHOLD} THEN 1 ELSE 0 END "
    "AS pred FROM ml WHERE formable IS NOT NULL AND hsp_dist_a_c IS NOT NULL)"
)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC per lab of the negative monomer-solvent distance as formability score."""
    return metrics.roc_auc_by(_scored_labelled(spark, root), "label", "score", ["lab"])


ROC_AUC_SQL = (
    f"WITH {_ML}, {_SCORED_SQL}, r AS (SELECT lab, label, "
    "rank() OVER (PARTITION BY lab ORDER BY score) + "
    "(count(*) OVER (PARTITION BY lab, score) - 1) / 2.0 AS midrank FROM scored), "
    "s AS (SELECT lab, count(*) FILTER (WHERE label = 1) AS n_pos, "
    "count(*) FILTER (WHERE label = 0) AS n_neg, "
    "sum(midrank) FILTER (WHERE label = 1) AS rsum FROM r GROUP BY lab) "
    "SELECT lab, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN "
    "(rsum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc FROM s"
)


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based AUC per lab, within 0.005 of the exact value, for very large inputs."""
    return metrics.approx_roc_auc_by(_scored_labelled(spark, root), "label", "score", ["lab"])


def f1_positive(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the formable class per lab for the distance-threshold prediction."""
    conf = metrics.confusion_by(_scored_labelled(spark, root), "label", "pred", ["lab"])
    return conf.select("lab", "tp", "fp", "fn", metrics.f1_expr().alias("f1"))


F1_POSITIVE_SQL = (
    f"WITH {_ML}, {_SCORED_SQL}, c AS (SELECT lab, "
    "count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, "
    "count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn FROM scored GROUP BY lab) "
    "SELECT lab, tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) "
    "ELSE 0.0 END AS f1 FROM c"
)


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled runs per lab whose distance-threshold class equals the label."""
    conf = metrics.confusion_by(_scored_labelled(spark, root), "label", "pred", ["lab"])
    return conf.select("lab", "n_rows", metrics.accuracy_expr())


ACCURACY_SQL = (
    f"WITH {_ML}, {_SCORED_SQL} SELECT lab, count(*) AS n_rows, "
    "avg(CASE WHEN label = pred THEN 1.0 ELSE 0.0 END) AS accuracy FROM scored GROUP BY lab"
)


def _formulation_mean_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Complete runs with ``pred_<t>``: the mean of t over complete runs of the formulation.

    The means are a grouped aggregate joined back on the formulation id. Both sides are stored
    first, so that adaptive execution can split the runs of a formulation with very many replicates.
    """
    complete = stored(
        complete_target_rows(_ml(spark, root), CFG).select("source_file", "formulation_id", *_TARGETS), "complete-runs"
    )
    means = complete.groupBy("formulation_id").agg(*[F.avg(t).alias(f"pred_{t}") for t in _TARGETS])
    return complete.join(stored(means, "formulation-means"), "formulation_id").withColumn("lab", lab_of())


def _regression(spark: SparkSession, root: str) -> DataFrame:
    pairs = [(t, f"pred_{t}") for t in _TARGETS]
    return metrics.regression_by(_formulation_mean_predictions(spark, root), pairs, ["lab"])


def mean_r2(spark: SparkSession, root: str) -> DataFrame:
    """Per lab: mean over the twelve properties of R² of the formulation-mean prediction."""
    return _regression(spark, root).select("lab", "n_rows", "mean_r2")


def mean_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Per lab: mean over the twelve properties of RMSE of the formulation-mean prediction."""
    return _regression(spark, root).select("lab", "n_rows", "mean_rmse")


_REG_CTE = (
    f"c AS (SELECT {q.lab()} AS lab, formulation_id, {', '.join(_TARGETS)} FROM ml "
    f"WHERE {_COMPLETE_SQL}), "
    "m AS (SELECT formulation_id, "
    + ", ".join(f"avg({t}) AS p_{t}" for t in _TARGETS)
    + " FROM c GROUP BY formulation_id), "
    "g AS (SELECT lab, count(*) AS n, "
    + ", ".join(
        f"var_pop({t}) * count(*) AS sst_{t}, sum(({t} - p_{t}) * ({t} - p_{t})) AS sse_{t}"
        for t in _TARGETS
    )
    + " FROM c JOIN m USING (formulation_id) GROUP BY lab)"
)
_R2_TERMS = " + ".join(
    f"(CASE WHEN n < 2 THEN NULL WHEN sst_{t} = 0 THEN (CASE WHEN sse_{t} = 0 THEN 1.0 ELSE 0.0 END) "
    f"ELSE 1 - sse_{t} / sst_{t} END)"
    for t in _TARGETS
)
_RMSE_TERMS = " + ".join(f"sqrt(sse_{t} / n)" for t in _TARGETS)
MEAN_R2_SQL = f"WITH {_ML}, {_REG_CTE} SELECT lab, n AS n_rows, ({_R2_TERMS}) / 12.0 AS mean_r2 FROM g"
MEAN_RMSE_SQL = (
    f"WITH {_ML}, {_REG_CTE} SELECT lab, n AS n_rows, ({_RMSE_TERMS}) / 12.0 AS mean_rmse FROM g"
)


# ---------------------------------------------------------------- folds


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Labelled runs dealt into 5 seeded folds that keep the class proportions."""
    ml = _ml(spark, root)
    check_labels(ml, CFG)
    rows = labelled_rows(ml, CFG).select("source_file", "sheet_row", "label")
    return assign_folds(rows, CFG.n_folds, CFG.seed, label_col="label")


_SHUFFLE = f"md5(concat_ws('|', '{CFG.seed}', source_file, CAST(sheet_row AS VARCHAR)))"
STRATIFIED_FOLDS_SQL = (
    f"WITH {_ML} SELECT source_file, sheet_row, CAST(formable AS INTEGER) AS label, "
    f"CAST((row_number() OVER (PARTITION BY formable ORDER BY {_SHUFFLE}, source_file, sheet_row) "
    f"- 1) % {CFG.n_folds} AS INTEGER) AS fold FROM ml WHERE formable IS NOT NULL"
)


def shuffled_folds(spark: SparkSession, root: str) -> DataFrame:
    """Complete-property runs dealt into 5 seeded folds of near-equal size."""
    rows = complete_target_rows(_ml(spark, root), CFG).select("source_file", "sheet_row")
    return assign_folds(rows, CFG.n_folds, CFG.seed)


SHUFFLED_FOLDS_SQL = (
    f"WITH {_ML} SELECT source_file, sheet_row, "
    f"CAST((row_number() OVER (ORDER BY {_SHUFFLE}, source_file, sheet_row) - 1) % {CFG.n_folds} "
    f"AS INTEGER) AS fold FROM ml WHERE {_COMPLETE_SQL}"
)
