"""Enrichment of run sheets: formulation identity, solubility distances, library attributes.

The whole step is one lazy plan: dedup of sheet rows, typed keys, a workbook anti join, the
formulation expressions and three many-to-one left joins against the clean libraries. Each
distance is computed from the row's own joined parameters, so a dropped row never shifts a
value onto another row. Spark chooses the join strategy from the libraries' measured sizes:
small libraries are broadcast, large ones sort-merge. The clean libraries are stored first, so both
join inputs are plain scans and adaptive execution can split the rows of a popular material.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG, ScreenConfig
from gelsift.functions.formulation import formulation_id, formulation_key, round_half_even
from gelsift.functions.hsp import hsp_distance
from gelsift.operators.clean import require_keys
from gelsift.operators.libraries import build_library
from gelsift.operators.validate import keep_valid_workbooks
from gelsift.session import stored

DISTANCE_COLUMNS = ("hsp_dist_a_c", "hsp_dist_a_b", "hsp_dist_b_c")
DERIVED_COLUMNS = ("formulation_id", "p_a_to_b_wtfrac_r3", "p_solids_r2", *DISTANCE_COLUMNS)


def with_formulation(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``formulation_key``, ``formulation_id`` and the two rounded process values."""
    r = round_half_even(cfg.ratio_col, cfg.ratio_decimals)
    s = round_half_even(cfg.solids_col, cfg.solids_decimals)
    a, b, c = cfg.key_cols
    key = formulation_key(a, b, c, r, s, cfg.ratio_decimals, cfg.solids_decimals)
    return df.withColumns(
        {
            "formulation_key": key,
            "formulation_id": formulation_id(key),
            cfg.ratio_r_col: r,
            cfg.solids_r_col: s,
        }
    )


def libraries(
    monomers: DataFrame, polymers: DataFrame, solvents: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean libraries A, B and C from their raw sheets, stored in the shared output folder."""
    spec_a, spec_b, spec_c = cfg.libraries
    return (
        stored(build_library(monomers, spec_a), "monomers"),
        stored(build_library(polymers, spec_b), "polymers"),
        stored(build_library(solvents, spec_c), "solvents"),
    )


def joined_runs(
    runs_raw: DataFrame,
    lib_a: DataFrame,
    lib_b: DataFrame,
    lib_c: DataFrame,
    cfg: ScreenConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Valid keyed runs with formulation columns, distances and every library attribute.

    Columns: the run's own columns, the derived columns, ``formulation_key`` (internal),
    then the attributes of A, B and C. Joins are many-to-one on clean (unique) library keys,
    so they never multiply rows; unknown ids keep the row with null attributes.
    """
    spec_a, spec_b, spec_c = cfg.libraries
    runs = keep_valid_workbooks(require_keys(runs_raw, cfg), runs_raw, cfg)
    run_cols = [c for c in runs.columns if c not in DERIVED_COLUMNS and c != "formulation_key"]
    runs = with_formulation(runs.select(*run_cols), cfg)
    a, b, c = cfg.key_cols
    joined = (
        runs.join(lib_a.withColumnRenamed(spec_a.key, a), a, "left")
        .join(lib_b.withColumnRenamed(spec_b.key, b), b, "left")
        .join(lib_c.withColumnRenamed(spec_c.key, c), c, "left")
    )
    ha, hb, hc = spec_a.hsp_columns(), spec_b.hsp_columns(), spec_c.hsp_columns()
    joined = joined.withColumns(
        {
            "hsp_dist_a_c": hsp_distance(ha, hc),
            "hsp_dist_a_b": hsp_distance(ha, hb),
            "hsp_dist_b_c": hsp_distance(hb, hc),
        }
    )
    attrs = spec_a.output_columns()[1:] + spec_b.output_columns()[1:] + spec_c.output_columns()[1:]
    derived = ["formulation_id", cfg.ratio_r_col, cfg.solids_r_col, *DISTANCE_COLUMNS]
    return joined.select(*run_cols, *derived, "formulation_key", *attrs)


def enriched_columns(joined: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> list[str]:
    """Run columns plus derived columns, without library attributes or the internal key."""
    spec_a, spec_b, spec_c = cfg.libraries
    attrs = set(spec_a.output_columns()[1:] + spec_b.output_columns()[1:] + spec_c.output_columns()[1:])
    return [c for c in joined.columns if c not in attrs and c != "formulation_key"]


def ml_columns(joined: DataFrame) -> list[str]:
    return [c for c in joined.columns if c != "formulation_key"]


def enrich_runs(
    runs_raw: DataFrame,
    lib_a: DataFrame,
    lib_b: DataFrame,
    lib_c: DataFrame,
    cfg: ScreenConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Enriched runs: run columns, formulation id, rounded values and three distances."""
    joined = joined_runs(runs_raw, lib_a, lib_b, lib_c, cfg)
    return joined.select(*enriched_columns(joined, cfg))


def ml_table(
    runs_raw: DataFrame,
    lib_a: DataFrame,
    lib_b: DataFrame,
    lib_c: DataFrame,
    cfg: ScreenConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Enriched runs followed by the attributes of their monomer, polymer and solvent."""
    joined = joined_runs(runs_raw, lib_a, lib_b, lib_c, cfg)
    return joined.select(*ml_columns(joined))


def verify_formulation_ids(table: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored enriched rows whose frozen ``formulation_id`` differs from a fresh one.

    The id is recomputed from the stored row's own material ids, ratio and solids, so the
    check is a single narrow projection and filter with no join.
    """
    fresh = with_formulation(table.withColumnRenamed("formulation_id", "stored_id"), cfg)
    return fresh.where(~F.col("stored_id").eqNullSafe(F.col("formulation_id"))).select(
        "source_file",
        "sheet_row",
        "stored_id",
        F.col("formulation_id").alias("recomputed_id"),
    )
