"""Reusable SQL text for reference queries that restate the jobs' results in plain SQL.

The reference SQL runs over views named like the raw tables (``experiments``, ``monomers``,
...). It is written for DuckDB and used by the test-suite to check the Spark jobs row for row.
These builders only produce text; nothing here runs on Spark.
"""

from __future__ import annotations

from gelsift.config import DEFAULT_CONFIG, LibrarySpec, ScreenConfig

DECIMAL_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def trim(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"


def number(x: str) -> str:
    t = trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?inf(inity)?') THEN "
        f"(CASE WHEN {t} LIKE '-%' THEN -CAST('inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END)"
    )


def no_nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def key(x: str) -> str:
    t = trim(x)
    digits = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    plain = (
        f"TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END) AS BIGINT)"
    )
    n = number(x)
    via_double = (
        f"(CASE WHEN {n} >= -9.223372036854775808e18 AND {n} < 9.223372036854775808e18 "
        f"THEN CAST(trunc({n}) AS BIGINT) END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') AND "
        f"regexp_full_match({t}, '[+-]?[0-9]*([.][0-9]*)?') THEN {plain} ELSE {via_double} END)"
    )


def lab(x: str = "source_file") -> str:
    return f"split_part({x}, '/', 1)"


def library(table: str, spec: LibrarySpec) -> str:
    """Clean library: first sheet row per truncated id."""
    cols = [f"{src} AS {spec.prefix}_{s}" for s, src in spec.text]
    cols += [f"{number(src)} AS {spec.prefix}_{s}" for s, src in spec.numeric]
    return (
        f"SELECT {', '.join(spec.output_columns())} FROM ("
        f"SELECT {key(spec.id_column)} AS {spec.key}, {', '.join(cols)}, "
        f"row_number() OVER (PARTITION BY {key(spec.id_column)} ORDER BY source_file, sheet_row) AS rn "
        f"FROM {table} WHERE {key(spec.id_column)} IS NOT NULL) WHERE rn = 1"
    )


def typed_runs(table: str, with_label: bool, cfg: ScreenConfig = DEFAULT_CONFIG) -> str:
    """Distinct sheet rows, renamed and parsed; the label is null when the sheet has none."""
    targets = ", ".join(f"{no_nan(t)} AS {t}" for t in cfg.targets) if with_label else None
    head = "source_file, sheet_row, " + ("measured_at, " if with_label else "") + "ingested_at"
    parts = [
        head,
        "hydrogel_no AS hydrogel_id",
        f"{key('monomer')} AS a_id",
        f"{key('gcp')} AS b_id",
        f"{key('solvent')} AS c_id",
        f"{number(cfg.ratio_col)} AS {cfg.ratio_col}",
        f"{number(cfg.crosslink_col)} AS {cfg.crosslink_col}",
        f"{number(cfg.solids_col)} AS {cfg.solids_col}",
        f"{no_nan('formed')} AS formable" if with_label else "CAST(NULL AS DOUBLE) AS formable",
        "p_or_n AS type_pn",
    ]
    if targets:
        parts.append(targets)
    parts += [f"{no_nan('annealing_temp_c')} AS annealing_temp_c", "notes"]
    return (
        f"SELECT {', '.join(parts)} FROM (SELECT DISTINCT ON (source_file, sheet_row) * FROM {table})"
    )


def finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}))"


def keyed_where() -> str:
    return "a_id IS NOT NULL AND b_id IS NOT NULL AND c_id IS NOT NULL"


def bad_row(cfg: ScreenConfig = DEFAULT_CONFIG) -> str:
    r, s = cfg.ratio_col, cfg.solids_col
    return f"(NOT {finite(r)} OR NOT {finite(s)} OR {s} < 0 OR {s} > 100)"


def rounded(cfg: ScreenConfig = DEFAULT_CONFIG) -> tuple[str, str]:
    r3 = f"(round_even({cfg.ratio_col} * 1000, 0) / 1000)"
    r2 = f"(round_even({cfg.solids_col} * 100, 0) / 100)"
    return r3, r2


def formulation_key(cfg: ScreenConfig = DEFAULT_CONFIG) -> str:
    r3, r2 = rounded(cfg)
    return (
        f"(CAST(a_id AS VARCHAR) || '|' || CAST(b_id AS VARCHAR) || '|' || CAST(c_id AS VARCHAR)"
        f" || '|' || printf('%.3f', {r3}) || '|' || printf('%.2f', {r2}))"
    )


def dist(p: str, q: str) -> str:
    return (
        f"sqrt(({p}_hsp_dd - {q}_hsp_dd) * ({p}_hsp_dd - {q}_hsp_dd) + "
        f"({p}_hsp_dp - {q}_hsp_dp) * ({p}_hsp_dp - {q}_hsp_dp) + "
        f"({p}_hsp_dh - {q}_hsp_dh) * ({p}_hsp_dh - {q}_hsp_dh))"
    )


def ml_table_ctes(table: str, with_label: bool, cfg: ScreenConfig = DEFAULT_CONFIG) -> str:
    """CTEs ``lib_a``, ``lib_b``, ``lib_c``, ``typed``, ``keyed``, ``valid`` and ``ml``.

    ``ml`` holds the run columns, ``formulation_key``, the derived columns and every library
    attribute.
    """
    spec_a, spec_b, spec_c = cfg.libraries
    r3, r2 = rounded(cfg)
    attrs = spec_a.output_columns()[1:] + spec_b.output_columns()[1:] + spec_c.output_columns()[1:]
    return (
        f"lib_a AS ({library('monomers', spec_a)}), "
        f"lib_b AS ({library('polymers', spec_b)}), "
        f"lib_c AS ({library('solvents', spec_c)}), "
        f"typed AS ({typed_runs(table, with_label, cfg)}), "
        f"keyed AS (SELECT * FROM typed WHERE {keyed_where()}), "
        f"valid AS (SELECT * FROM keyed WHERE source_file NOT IN "
        f"(SELECT source_file FROM keyed WHERE {bad_row(cfg)})), "
        f"ml AS (SELECT v.*, {formulation_key(cfg)} AS formulation_key, "
        f"substr(md5({formulation_key(cfg)}), 1, 12) AS formulation_id, "
        f"{r3} AS {cfg.ratio_r_col}, {r2} AS {cfg.solids_r_col}, "
        f"{dist('a', 'c')} AS hsp_dist_a_c, {dist('a', 'b')} AS hsp_dist_a_b, "
        f"{dist('b', 'c')} AS hsp_dist_b_c, {', '.join(attrs)} "
        f"FROM valid v LEFT JOIN lib_a USING (a_id) LEFT JOIN lib_b USING (b_id) "
        f"LEFT JOIN lib_c USING (c_id))"
    )


def run_columns(with_label: bool, cfg: ScreenConfig = DEFAULT_CONFIG) -> list[str]:
    head = ["source_file", "sheet_row"] + (["measured_at"] if with_label else []) + ["ingested_at"]
    cols = head + [
        "hydrogel_id",
        "a_id",
        "b_id",
        "c_id",
        cfg.ratio_col,
        cfg.crosslink_col,
        cfg.solids_col,
        "formable",
        "type_pn",
    ]
    if with_label:
        cols += cfg.targets
    return cols + ["annealing_temp_c", "notes"]


def derived_columns(cfg: ScreenConfig = DEFAULT_CONFIG) -> list[str]:
    return [
        "formulation_id",
        cfg.ratio_r_col,
        cfg.solids_r_col,
        "hsp_dist_a_c",
        "hsp_dist_a_b",
        "hsp_dist_b_c",
    ]


def attribute_columns(cfg: ScreenConfig = DEFAULT_CONFIG) -> list[str]:
    spec_a, spec_b, spec_c = cfg.libraries
    return spec_a.output_columns()[1:] + spec_b.output_columns()[1:] + spec_c.output_columns()[1:]
