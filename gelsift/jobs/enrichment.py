"""Cleaning and enrichment jobs over a data-set folder.

Each job takes ``(spark, root)``, reads the raw tables under ``root`` and returns a lazy
DataFrame. The ``*_SQL`` constants restate the same results in plain SQL over views named
like the raw tables; the test-suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG, MONOMERS, POLYMERS, SOLVENTS, ScreenConfig
from gelsift.functions.formulation import round_half_even
from gelsift.functions import hsp
from gelsift.functions.numbers import number
from gelsift.jobs import sql_fragments as q
from gelsift.operators import clean, enrich, libraries, validate
from gelsift.session import output_dir, stored
from gelsift.sources.sinks import write_csv, write_parquet
from gelsift.sources.tables import read_table

_RUN_COLS = ", ".join(q.run_columns(True))
_DERIVED = ", ".join(q.derived_columns())
_ATTRS = ", ".join(q.attribute_columns())
_CAND_COLS = ", ".join(q.run_columns(False))


def _libs(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT_CONFIG):
    return enrich.libraries(
        read_table(spark, root, "monomers"),
        read_table(spark, root, "polymers"),
        read_table(spark, root, "solvents"),
        cfg,
    )


def _keyed(spark: SparkSession, root: str, table: str = "experiments") -> DataFrame:
    return clean.require_keys(read_table(spark, root, table))


def _valid_keyed(spark: SparkSession, root: str, table: str = "experiments") -> DataFrame:
    raw = read_table(spark, root, table)
    return validate.keep_valid_workbooks(clean.require_keys(raw), raw)


# ---------------------------------------------------------------- whole-table enrichment


REJECTED_FILE = "rejected_workbooks.csv"


def list_rejected(spark: SparkSession, root: str, table: str, out_dir: str) -> None:
    """Write the workbooks of ``table`` that fail validation, with their counts, to ``out_dir``."""
    rejected = validate_process_for(spark, root, table).where(~F.col("valid"))
    write_csv(rejected, f"{out_dir}/{REJECTED_FILE}", single_file=True)


def enriched_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Usable experiment runs of valid workbooks with id, rounded values and distances."""
    a, b, c = _libs(spark, root)
    return enrich.enrich_runs(read_table(spark, root, "experiments"), a, b, c)


def enrich_experiments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Enriched experiment runs; rejected workbooks are listed in ``out_dir``."""
    list_rejected(spark, root, "experiments", out_dir or output_dir(spark, "enrichment"))
    return enriched_experiments(spark, root)


ENRICH_EXPERIMENTS_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)} SELECT {_RUN_COLS}, {_DERIVED} FROM ml"
)


ML_TABLE_FILE = "ml_table_merged.csv"


def build_ml_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Enriched experiment runs with the attributes of their three materials, also written as CSV."""
    a, b, c = _libs(spark, root)
    ml = stored(enrich.ml_table(read_table(spark, root, "experiments"), a, b, c), "ml-table")
    write_csv(ml, f"{out_dir or output_dir(spark, 'ml-table')}/{ML_TABLE_FILE}")
    return ml


BUILD_ML_TABLE_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)} SELECT {_RUN_COLS}, {_DERIVED}, {_ATTRS} FROM ml"
)


def enrich_candidates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Candidate runs enriched and joined exactly like experiments; the label is all null.

    They are written to ``out_dir``, beside the list of rejected workbooks, and read back from there.
    """
    out = out_dir or output_dir(spark, "candidates")
    list_rejected(spark, root, "candidates", out)
    a, b, c = _libs(spark, root)
    path = write_parquet(enrich.ml_table(read_table(spark, root, "candidates"), a, b, c), f"{out}/enriched_candidates")
    return spark.read.parquet(path)


ENRICH_CANDIDATES_SQL = (
    f"WITH {q.ml_table_ctes('candidates', False)} SELECT {_CAND_COLS}, {_DERIVED}, {_ATTRS} FROM ml"
)


# ---------------------------------------------------------------- formulation identity


def round_process(spark: SparkSession, root: str) -> DataFrame:
    """Ratio to 3 and solids to 2 decimals, halves to even, for valid keyed runs."""
    cfg = DEFAULT_CONFIG
    return _valid_keyed(spark, root).select(
        "source_file",
        "sheet_row",
        round_half_even(cfg.ratio_col, 3).alias("ratio_r3"),
        round_half_even(cfg.solids_col, 2).alias("solids_r2"),
    )


_R3, _R2 = q.rounded()
ROUND_PROCESS_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)} "
    f"SELECT source_file, sheet_row, {_R3} AS ratio_r3, {_R2} AS solids_r2 FROM valid"
)


def formulation_key(spark: SparkSession, root: str) -> DataFrame:
    """Text key ``a|b|c|ratio|solids`` of every valid keyed run."""
    return enrich.with_formulation(_valid_keyed(spark, root)).select(
        "source_file", "sheet_row", "formulation_key"
    )


FORMULATION_KEY_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)} "
    f"SELECT source_file, sheet_row, formulation_key FROM ml"
)


def formulation_id(spark: SparkSession, root: str) -> DataFrame:
    """12-character formulation id of every valid keyed run."""
    return enrich.with_formulation(_valid_keyed(spark, root)).select(
        "source_file", "sheet_row", "formulation_id"
    )


FORMULATION_ID_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)} "
    f"SELECT source_file, sheet_row, formulation_id FROM ml"
)


def hsp_distance(spark: SparkSession, root: str) -> DataFrame:
    """Monomer-solvent distance for every (a_id, c_id) pair used by a keyed run."""
    a, _, c = _libs(spark, root)
    pairs = _keyed(spark, root).select("a_id", "c_id").distinct()
    joined = pairs.join(a, "a_id", "left").join(c, "c_id", "left")
    return joined.select(
        "a_id", "c_id", hsp.hsp_distance(MONOMERS.hsp_columns(), SOLVENTS.hsp_columns()).alias("hsp_dist")
    )


HSP_DISTANCE_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)}, "
    f"pairs AS (SELECT DISTINCT a_id, c_id FROM keyed) "
    f"SELECT a_id, c_id, {q.dist('a', 'c')} AS hsp_dist FROM pairs "
    f"LEFT JOIN lib_a USING (a_id) LEFT JOIN lib_c USING (c_id)"
)


def hsp_pair_distances(spark: SparkSession, root: str) -> DataFrame:
    """The three distances of every valid keyed run, each from its own materials."""
    return enriched_experiments(spark, root).select(
        "source_file", "sheet_row", *enrich.DISTANCE_COLUMNS
    )


HSP_PAIR_DISTANCES_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)} "
    f"SELECT source_file, sheet_row, hsp_dist_a_c, hsp_dist_a_b, hsp_dist_b_c FROM ml"
)


# ---------------------------------------------------------------- cleaning steps


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Ratio, crosslink time and solids parsed to numbers, one row per sheet row."""
    cfg = DEFAULT_CONFIG
    runs = clean.distinct_sheet_rows(read_table(spark, root, "experiments"))
    return runs.select(
        "source_file",
        "sheet_row",
        number(cfg.ratio_col).alias("ratio"),
        number(cfg.crosslink_col).alias("crosslink_min"),
        number(cfg.solids_col).alias("solids"),
    )


COERCE_NUMERIC_SQL = (
    "SELECT source_file, sheet_row, "
    f"{q.number('p_a_to_b_wtfrac')} AS ratio, {q.number('p_crosslink_time_min')} AS crosslink_min, "
    f"{q.number('p_solids_wt_c')} AS solids "
    "FROM (SELECT DISTINCT ON (source_file, sheet_row) * FROM experiments)"
)


def require_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose three material ids are usable 64-bit integers."""
    return _keyed(spark, root).select("source_file", "sheet_row", "a_id", "b_id", "c_id")


REQUIRE_KEYS_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)} "
    f"SELECT source_file, sheet_row, a_id, b_id, c_id FROM keyed"
)


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Experiment rows with at least one non-missing workbook cell, repeats included."""
    return clean.drop_blank_rows(read_table(spark, root, "experiments"))


def _blank_sql(table_cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, t in table_cols:
        parts.append(f"({c} IS NULL OR {c} = '')" if t == "string" else f"{c} IS NULL")
    return " AND ".join(parts)


_EXPERIMENT_CELLS = (
    [(c, "string") for c in ("hydrogel_no", "monomer", "gcp", "solvent", "p_a_to_b_wtfrac",
                             "p_crosslink_time_min", "p_solids_wt_c")]
    + [("formed", "double"), ("p_or_n", "string")]
    + [(t, "double") for t in DEFAULT_CONFIG.targets]
    + [("annealing_temp_c", "double"), ("notes", "string")]
)
DROP_BLANK_ROWS_SQL = f"SELECT * FROM experiments WHERE NOT ({_blank_sql(_EXPERIMENT_CELLS)})"


def map_columns(spark: SparkSession, root: str) -> DataFrame:
    """Candidate sheet with canonical column names and an added all-null label."""
    return clean.map_columns(read_table(spark, root, "candidates"))


MAP_COLUMNS_SQL = (
    "SELECT source_file, sheet_row, ingested_at, hydrogel_no AS hydrogel_id, monomer AS a_id, "
    "gcp AS b_id, solvent AS c_id, p_a_to_b_wtfrac, p_crosslink_time_min, p_solids_wt_c, "
    "p_or_n AS type_pn, annealing_temp_c, notes, CAST(NULL AS DOUBLE) AS formable FROM candidates"
)


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """Per monomer id: its first sheet row and the number of rows carrying it."""
    return libraries.dedup_first(read_table(spark, root, "monomers"), MONOMERS)


DEDUP_FIRST_SQL = (
    f"SELECT a_id, source_file, sheet_row, n_rows FROM ("
    f"SELECT {q.key('id')} AS a_id, source_file, sheet_row, "
    f"row_number() OVER (PARTITION BY {q.key('id')} ORDER BY source_file, sheet_row) AS rn, "
    f"count(*) OVER (PARTITION BY {q.key('id')}) AS n_rows "
    f"FROM monomers WHERE {q.key('id')} IS NOT NULL) WHERE rn = 1"
)


def monomer_library(spark: SparkSession, root: str) -> DataFrame:
    """Clean monomer library A."""
    return libraries.build_library(read_table(spark, root, "monomers"), MONOMERS)


MONOMER_LIBRARY_SQL = q.library("monomers", MONOMERS)


def polymer_library(spark: SparkSession, root: str) -> DataFrame:
    """Clean polymer library B."""
    return libraries.build_library(read_table(spark, root, "polymers"), POLYMERS)


POLYMER_LIBRARY_SQL = q.library("polymers", POLYMERS)


def solvent_library(spark: SparkSession, root: str) -> DataFrame:
    """Clean solvent library C."""
    return libraries.build_library(read_table(spark, root, "solvents"), SOLVENTS)


SOLVENT_LIBRARY_SQL = q.library("solvents", SOLVENTS)


def validate_process(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment workbook: keyed rows, failure counts, validity and the first error."""
    return validate.validate_workbooks(_keyed(spark, root))


def validate_process_for(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Workbook validation report of any run table (``experiments`` or ``candidates``)."""
    return validate.validate_workbooks(_keyed(spark, root, table))


VALIDATE_PROCESS_SQL = (
    f"WITH {q.ml_table_ctes('experiments', True)}, "
    "c AS (SELECT source_file, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE NOT {q.finite('p_a_to_b_wtfrac')}) AS n_bad_ratio, "
    f"count(*) FILTER (WHERE NOT {q.finite('p_solids_wt_c')}) AS n_bad_solids, "
    f"count(*) FILTER (WHERE {q.finite('p_solids_wt_c')} AND (p_solids_wt_c < 0 OR p_solids_wt_c > 100)) "
    "AS n_solids_out_of_range FROM keyed GROUP BY source_file) "
    "SELECT source_file, n_rows, n_bad_ratio, n_bad_solids, n_solids_out_of_range, "
    "(n_bad_ratio = 0 AND n_bad_solids = 0 AND n_solids_out_of_range = 0) AS valid, "
    "CASE WHEN n_bad_ratio > 0 THEN 'ratio' WHEN n_bad_solids > 0 THEN 'solids' "
    "WHEN n_solids_out_of_range > 0 THEN 'solids_range' END AS first_error FROM c"
)


def lab_of(col: str = "source_file"):
    """The lab of a workbook: the part of its path before the first ``/``."""
    return F.substring_index(F.col(col), "/", 1)
