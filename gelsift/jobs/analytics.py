"""Reports over enriched runs and libraries: replicates, skew, data quality, load history.

Every report is a grouped aggregate with map-side combining, so hot materials or workbooks
never gather whole in one task. ``*_SQL`` constants restate the reports in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG, MONOMERS, POLYMERS, SOLVENTS, ScreenConfig
from gelsift.functions.numbers import key_of
from gelsift.jobs import sql_fragments as q
from gelsift.jobs.enrichment import _keyed, _libs, lab_of
from gelsift.operators import clean, enrich, libraries
from gelsift.operators.positions import add_positions
from gelsift.operators.training_sets import (
    check_labels,
    check_not_empty,
    complete_target_rows,
    labelled_rows,
    weighted_score,
)
from gelsift.sources.tables import read_table

CFG = DEFAULT_CONFIG
_ML = q.ml_table_ctes("experiments", True)
_TARGETS = CFG.targets


def _joined(spark: SparkSession, root: str, table: str = "experiments") -> DataFrame:
    """Valid keyed runs with derived columns, ``formulation_key`` and library attributes."""
    a, b, c = _libs(spark, root)
    return enrich.joined_runs(read_table(spark, root, table), a, b, c)


def _ml(spark: SparkSession, root: str, table: str = "experiments") -> DataFrame:
    joined = _joined(spark, root, table)
    return joined.select(*enrich.ml_columns(joined))


# ---------------------------------------------------------------- replicates and identity


def formulation_replicate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per formulation: runs, workbooks, labelled runs, formability rate, property means."""
    runs = _ml(spark, root)
    return runs.groupBy("formulation_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("source_file").alias("n_workbooks"),
        F.count(CFG.label_col).alias("n_labelled"),
        F.avg(CFG.label_col).alias("formable_rate"),
        *[F.avg(t).alias(f"mean_{t}") for t in _TARGETS],
    )


FORMULATION_REPLICATE_STATS_SQL = (
    f"WITH {_ML} SELECT formulation_id, count(*) AS n_runs, "
    "count(DISTINCT source_file) AS n_workbooks, count(formable) AS n_labelled, "
    "avg(formable) AS formable_rate, "
    + ", ".join(f"avg({t}) AS mean_{t}" for t in _TARGETS)
    + " FROM ml GROUP BY formulation_id"
)


def formulation_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Formulation ids shared by more than one distinct formulation key."""
    pairs = _joined(spark, root).select("formulation_id", "formulation_key").distinct()
    return (
        pairs.groupBy("formulation_id")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.sort_array(F.collect_list("formulation_key")).alias("keys"),
        )
        .where(F.col("n_keys") > 1)
    )


FORMULATION_ID_COLLISIONS_SQL = (
    f"WITH {_ML}, p AS (SELECT DISTINCT formulation_id, formulation_key FROM ml) "
    "SELECT formulation_id, count(*) AS n_keys, list_sort(list(formulation_key)) AS keys "
    "FROM p GROUP BY formulation_id HAVING count(*) > 1"
)


def unknown_material_refs(spark: SparkSession, root: str) -> DataFrame:
    """Material ids used by keyed runs (any workbook) but absent from the clean library."""
    keyed = _keyed(spark, root).select(*CFG.key_cols)
    libs = _libs(spark, root)
    parts = []
    for material, key_col, lib, spec in zip(
        ("A", "B", "C"), CFG.key_cols, libs, (MONOMERS, POLYMERS, SOLVENTS), strict=True
    ):
        known = lib.select(F.col(spec.key).alias(key_col))
        used = keyed.groupBy(key_col).agg(F.count(F.lit(1)).alias("n_runs"))
        missing = used.join(known, key_col, "left_anti")
        parts.append(missing.select(F.lit(material).alias("material"), F.col(key_col).alias("id"), "n_runs"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNKNOWN_MATERIAL_REFS_SQL = (
    f"WITH {_ML} "
    "SELECT 'A' AS material, a_id AS id, count(*) AS n_runs FROM keyed "
    "WHERE a_id NOT IN (SELECT a_id FROM lib_a) GROUP BY a_id UNION ALL "
    "SELECT 'B', b_id, count(*) FROM keyed WHERE b_id NOT IN (SELECT b_id FROM lib_b) GROUP BY b_id "
    "UNION ALL SELECT 'C', c_id, count(*) FROM keyed "
    "WHERE c_id NOT IN (SELECT c_id FROM lib_c) GROUP BY c_id"
)


def library_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per library: sheet rows, blank rows, bad ids, distinct ids, repeats, missing HSP."""
    lib_cfg = ScreenConfig(provenance=("source_file", "sheet_row"))
    parts = []
    for name, spec in (("monomers", MONOMERS), ("polymers", POLYMERS), ("solvents", SOLVENTS)):
        raw = read_table(spark, root, name)
        blank = clean.is_blank(raw, lib_cfg)
        key = key_of(dict(raw.dtypes)[spec.id_column], spec.id_column)
        sheet = raw.agg(
            F.count(F.lit(1)).alias("n_sheet_rows"),
            F.count_if(blank).alias("n_blank"),
            F.count_if(~blank & key.isNull()).alias("n_bad_id"),
            F.count(key).alias("_keyed"),
            F.count_distinct(key).alias("n_ids"),
        )
        hsp_null = F.lit(False)
        for c in spec.hsp_columns():
            hsp_null = hsp_null | F.col(c).isNull()
        clean_lib = libraries.build_library(raw, spec).agg(
            F.count_if(hsp_null).alias("n_missing_hsp")
        )
        # Two one-row aggregates folded into one row by a union and a sum.
        both = sheet.unionByName(clean_lib, allowMissingColumns=True).agg(
            *[F.sum(c).cast("long").alias(c) for c in
              ("n_sheet_rows", "n_blank", "n_bad_id", "_keyed", "n_ids", "n_missing_hsp")]
        )
        parts.append(
            both.select(
                F.lit(name).alias("library"),
                "n_sheet_rows",
                "n_blank",
                "n_bad_id",
                "n_ids",
                (F.col("_keyed") - F.col("n_ids")).alias("n_repeated"),
                "n_missing_hsp",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality_sql(table: str, lib_cte: str, spec, cells: list[tuple[str, str]]) -> str:
    blank = " AND ".join(
        f"({c} IS NULL OR {c} = '')" if t == "string" else f"{c} IS NULL" for c, t in cells
    )
    k = q.key(spec.id_column)
    hsp_null = " OR ".join(f"{c} IS NULL" for c in spec.hsp_columns())
    return (
        f"SELECT '{table}' AS library, count(*) AS n_sheet_rows, "
        f"count(*) FILTER (WHERE {blank}) AS n_blank, "
        f"count(*) FILTER (WHERE NOT ({blank}) AND {k} IS NULL) AS n_bad_id, "
        f"count(DISTINCT {k}) AS n_ids, "
        f"count({k}) - count(DISTINCT {k}) AS n_repeated, "
        f"(SELECT count(*) FROM {lib_cte} WHERE {hsp_null}) AS n_missing_hsp FROM {table}"
    )


_LIB_CELLS = {
    "monomers": ["id", "monomer", "monomer_smiles", "mw", "hsp_dd", "hsp_dp", "hsp_dh"],
    "polymers": ["id", "gcp", "gcp_smiles", "mw", "pdi", "hsp_dd", "hsp_dp", "hsp_dh"],
    "solvents": ["id", "solvent", "solvent_smiles", "boiling_point", "dielectric", "hsp_dd",
                 "hsp_dp", "hsp_dh"],
}
LIBRARY_QUALITY_REPORT_SQL = (
    f"WITH {_ML} "
    + " UNION ALL ".join(
        _quality_sql(t, lc, spec, [(c, "string") for c in _LIB_CELLS[t]])
        for t, lc, spec in (
            ("monomers", "lib_a", MONOMERS),
            ("polymers", "lib_b", POLYMERS),
            ("solvents", "lib_c", SOLVENTS),
        )
    )
)


def material_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each material id is used by enriched runs, and its share of all runs."""
    a, b, c = CFG.key_cols
    # One scan of the runs, unpivoted to (material, id) so a single grouped aggregate counts
    # all three materials; the stack is a narrow projection inside the same stage.
    used = _ml(spark, root).select(
        F.expr(f"stack(3, 'A', `{a}`, 'B', `{b}`, 'C', `{c}`) AS (material, id)"), "formulation_id"
    )
    per_id = used.groupBy("material", "id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("formulation_id").alias("n_formulations"),
    )
    # One total per material (three rows), joined back by material.
    totals = per_id.groupBy("material").agg(F.sum("n_runs").alias("_total"))
    return per_id.join(totals, "material").select(
        "material",
        "id",
        "n_runs",
        "n_formulations",
        (F.col("n_runs") / F.col("_total")).alias("share"),
    )


MATERIAL_USAGE_COUNTS_SQL = (
    f"WITH {_ML}, u AS ("
    "SELECT 'A' AS material, a_id AS id, count(*) AS n_runs, count(DISTINCT formulation_id) "
    "AS n_formulations FROM ml GROUP BY a_id UNION ALL "
    "SELECT 'B', b_id, count(*), count(DISTINCT formulation_id) FROM ml GROUP BY b_id UNION ALL "
    "SELECT 'C', c_id, count(*), count(DISTINCT formulation_id) FROM ml GROUP BY c_id) "
    "SELECT material, id, n_runs, n_formulations, n_runs / (SELECT count(*) FROM ml) AS share FROM u"
)


def solvent_formability_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per solvent: runs, labelled runs, formability rate and mean monomer-solvent distance."""
    runs = _ml(spark, root)
    return runs.groupBy("c_id").agg(
        F.first("c_name", ignorenulls=True).alias("c_name"),
        F.count(F.lit(1)).alias("n_runs"),
        F.count(CFG.label_col).alias("n_labelled"),
        F.avg(CFG.label_col).alias("formable_rate"),
        F.avg("hsp_dist_a_c").alias("mean_dist_a_c"),
    )


SOLVENT_FORMABILITY_SUMMARY_SQL = (
    f"WITH {_ML} SELECT c_id, any_value(c_name) AS c_name, count(*) AS n_runs, "
    "count(formable) AS n_labelled, avg(formable) AS formable_rate, "
    "avg(hsp_dist_a_c) AS mean_dist_a_c FROM ml GROUP BY c_id"
)


def approx_distinct_formulations(spark: SparkSession, root: str) -> DataFrame:
    """Per lab: exact run count and a HyperLogLog++ estimate of distinct formulations."""
    runs = _ml(spark, root)
    return runs.groupBy(lab_of().alias("lab")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.approx_count_distinct("formulation_id", rsd=0.01).alias("approx_formulations"),
    )


# ---------------------------------------------------------------- scores and rankings


def weighted_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Score of every run that measured all twelve properties."""
    complete = complete_target_rows(_ml(spark, root))
    score = weighted_score({t: F.col(t) for t in _TARGETS})
    return complete.select("source_file", "sheet_row", score.alias("score"))


_SCORE_SQL = "(0.0 + " + " + ".join(f"({w}) * {t}" for t, w in CFG.target_weights) + ")"
_COMPLETE_SQL = " AND ".join(f"{t} IS NOT NULL" for t in _TARGETS)
WEIGHTED_SCORE_ROWS_SQL = (
    f"WITH {_ML} SELECT source_file, sheet_row, {_SCORE_SQL} AS score FROM ml WHERE {_COMPLETE_SQL}"
)


def rank_measured_formulations(spark: SparkSession, root: str) -> DataFrame:
    """Formulations by mean observed score of their complete runs, best first, no limit."""
    complete = complete_target_rows(_ml(spark, root))
    score = weighted_score({t: F.col(t) for t in _TARGETS})
    scored = complete.select("formulation_id", score.alias("score"))
    per = scored.groupBy("formulation_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("score").alias("mean_score")
    )
    order = [F.col("mean_score").desc_nulls_last(), F.col("formulation_id").asc()]
    return add_positions(per, order)


RANK_MEASURED_FORMULATIONS_SQL = (
    f"WITH {_ML}, s AS (SELECT formulation_id, {_SCORE_SQL} AS score FROM ml WHERE {_COMPLETE_SQL}), "
    "p AS (SELECT formulation_id, count(*) AS n_runs, avg(score) AS mean_score FROM s "
    "GROUP BY formulation_id) SELECT formulation_id, n_runs, mean_score, "
    "row_number() OVER (ORDER BY mean_score DESC NULLS LAST, formulation_id) AS position FROM p"
)


# ---------------------------------------------------------------- load history


def reloaded_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks in which some sheet row was loaded more than once."""
    raw = read_table(spark, root, "experiments").select("source_file", "sheet_row")
    per_row = raw.groupBy("source_file", "sheet_row").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("source_file")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_sheet_rows"),
            F.max("_copies").alias("max_copies"),
        )
        .where(F.col("max_copies") > 1)
    )


RELOADED_WORKBOOKS_SQL = (
    "WITH r AS (SELECT source_file, sheet_row, count(*) AS c FROM experiments "
    "GROUP BY source_file, sheet_row) SELECT source_file, sum(c)::BIGINT AS n_rows, "
    "count(*) AS n_sheet_rows, max(c) AS max_copies FROM r GROUP BY source_file HAVING max(c) > 1"
)


def late_workbooks(spark: SparkSession, root: str, max_delay_days: float = 30.0) -> DataFrame:
    """Workbooks first loaded more than ``max_delay_days`` after their last measurement."""
    raw = read_table(spark, root, "experiments")
    per = raw.groupBy("source_file").agg(
        F.max("measured_at").alias("last_measured_at"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    delay = (
        F.unix_micros("first_ingested_at") - F.unix_micros("last_measured_at")
    ).cast("double") / F.lit(86400.0 * 1e6)
    return (
        per.where(F.col("last_measured_at").isNotNull())
        .withColumn("delay_days", delay)
        .where(F.col("delay_days") > max_delay_days)
    )


LATE_WORKBOOKS_SQL = (
    "WITH p AS (SELECT source_file, max(measured_at) AS last_measured_at, "
    "min(ingested_at) AS first_ingested_at FROM experiments GROUP BY source_file) "
    "SELECT source_file, last_measured_at, first_ingested_at, "
    "(epoch_us(first_ingested_at) - epoch_us(last_measured_at)) / 86400000000.0 AS delay_days "
    "FROM p WHERE last_measured_at IS NOT NULL AND "
    "(epoch_us(first_ingested_at) - epoch_us(last_measured_at)) / 86400000000.0 > 30"
)


# ---------------------------------------------------------------- training sets


def labelled_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Classifier training set; fails on non-binary labels or too-small classes."""
    ml = _ml(spark, root)
    check_labels(ml, CFG)
    return labelled_rows(ml, CFG).select("source_file", "sheet_row", "formulation_id", "label")


LABELLED_ROWS_JOB_SQL = (
    f"WITH {_ML} SELECT source_file, sheet_row, formulation_id, CAST(formable AS INTEGER) AS label "
    "FROM ml WHERE formable IS NOT NULL"
)


def complete_target_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Regressor training set: runs with every configured property measured; fails if there is none."""
    rows = complete_target_rows(_ml(spark, root), CFG).select("source_file", "sheet_row", "formulation_id")
    check_not_empty(rows, "the regressor training set")
    return rows


COMPLETE_TARGET_ROWS_JOB_SQL = (
    f"WITH {_ML} SELECT source_file, sheet_row, formulation_id FROM ml WHERE {_COMPLETE_SQL}"
)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """ML-table, classifier-set and regressor-set rows, and scored candidate rows."""
    ml = _ml(spark, root)
    cand = _ml(spark, root, "candidates")
    label = F.col(CFG.label_col)
    from gelsift.operators.training_sets import complete_rows_condition

    exp_counts = ml.agg(
        F.count(F.lit(1)).alias("n_rows_ml"),
        F.count_if(label.isNotNull()).alias("n_rows_clf"),
        F.count_if(complete_rows_condition(_TARGETS)).alias("n_rows_reg"),
    ).withColumn("n_rows", F.lit(0).cast("long"))
    cand_counts = cand.agg(F.count(F.lit(1)).alias("n_rows"))
    both = exp_counts.unionByName(cand_counts, allowMissingColumns=True)
    return both.agg(*[F.sum(c).cast("long").alias(c) for c in ("n_rows_ml", "n_rows_clf", "n_rows_reg", "n_rows")])


ROW_COUNTS_SQL = (
    f"WITH {_ML}, cml AS (SELECT * FROM (WITH {q.ml_table_ctes('candidates', False)} "
    "SELECT * FROM ml)) SELECT count(*) AS n_rows_ml, count(*) FILTER (WHERE formable IS NOT NULL) "
    f"AS n_rows_clf, count(*) FILTER (WHERE {_COMPLETE_SQL}) AS n_rows_reg, "
    "(SELECT count(*) FROM cml) AS n_rows FROM ml"
)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights n / (2 n_class) over the classifier training set."""
    ml = _ml(spark, root)
    per = labelled_rows(ml, CFG).groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    # Two rows; the total is attached with a window over them.
    from pyspark.sql import Window

    total = F.sum("n_rows").over(Window.partitionBy())
    return per.select("label", "n_rows", (total / (2.0 * F.col("n_rows"))).alias("weight"))


BALANCED_WEIGHTS_SQL = (
    f"WITH {_ML}, p AS (SELECT CAST(formable AS INTEGER) AS label, count(*) AS n_rows FROM ml "
    "WHERE formable IS NOT NULL GROUP BY 1) "
    "SELECT label, n_rows, (SELECT sum(n_rows) FROM p) / (2.0 * n_rows) AS weight FROM p"
)
