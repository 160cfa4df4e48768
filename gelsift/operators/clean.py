"""Row-level cleaning of raw run sheets (experiments and candidates).

Raw tables hold one row per loaded sheet row, decoded as is, plus provenance columns. The
steps here are narrow projections and filters, except ``distinct_sheet_rows``, which removes
the copies a workbook loaded twice leaves behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG, ScreenConfig
from gelsift.functions.numbers import (
    key_from_trimmed,
    key_of,
    nan_to_null,
    number_from_trimmed,
    number_of,
    trimmed,
)

SHEET_KEY = ("source_file", "sheet_row")


def workbook_cells(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> list[str]:
    """Columns that come from workbook cells, i.e. everything but provenance."""
    return [c for c in df.columns if c not in cfg.provenance]


def is_blank(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> Column:
    """True when every workbook cell of the row is null or an empty string."""
    dtypes = dict(df.dtypes)
    missing = []
    for c in workbook_cells(df, cfg):
        col = F.col(f"`{c}`")
        missing.append(col.isNull() | (col == "") if dtypes[c] == "string" else col.isNull())
    out = F.lit(True)
    for m in missing:
        out = out & m
    return out


def drop_blank_rows(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop rows whose workbook cells are all missing; repeated rows are kept as they are."""
    return df.where(~is_blank(df, cfg))


def distinct_sheet_rows(df: DataFrame) -> DataFrame:
    """One row per (source_file, sheet_row).

    Rows sharing a sheet position are copies of one load, so any of them represents it. The
    aggregate combines copies map-side, so a workbook loaded many times shuffles one row per
    sheet row and task, not every copy. ``distinct()`` over all columns would be a cheaper hash
    aggregate but normalises -0.0 to 0.0, which would change stored doubles.
    """
    return df.dropDuplicates(list(SHEET_KEY))


def map_columns(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rename configured run-sheet headers to canonical names, keeping order and types.

    A configured label absent from the sheet is added last as an all-null double.
    """
    renames = {src: dst for src, dst in cfg.run_renames if src in df.columns}
    out = df.withColumnsRenamed(renames) if renames else df
    if cfg.label_col not in out.columns:
        out = out.withColumn(cfg.label_col, F.lit(None).cast("double"))
    return out


def _parse(df: DataFrame, cfg: ScreenConfig, columns: list[str] | None = None) -> DataFrame:
    """Parse keys and process values of a mapped run sheet; other columns pass through.

    Text cells are trimmed in one projection and parsed in the next, so each regular
    expression runs once per cell rather than once per use of the trimmed text.
    """
    dtypes = dict(df.dtypes)
    keys = set(cfg.key_cols)
    numeric = {cfg.ratio_col, cfg.crosslink_col, cfg.solids_col}
    cols = columns or df.columns
    text = [c for c in cols if (c in keys or c in numeric) and dtypes[c] == "string"]
    stage = df.select(*[trimmed(c).alias(c) if c in text else F.col(f"`{c}`") for c in cols])
    exprs = []
    for c in cols:
        if c in keys:
            e = key_from_trimmed(c) if c in text else key_of(dtypes[c], c)
        elif c in numeric:
            e = number_from_trimmed(c) if c in text else number_of(dtypes[c], c)
        elif dtypes[c] in ("double", "float"):
            e = nan_to_null(F.col(f"`{c}`").cast("double"))
        else:
            e = F.col(f"`{c}`")
        exprs.append(e.alias(c))
    return stage.select(*exprs)


def typed_runs(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Canonical run sheet with parsed values, one row per sheet row, keys possibly null.

    Keys become 64-bit integers (truncated), process cells become doubles, every double column
    loses NaN, and the label is placed after the solids column when the sheet has none.
    """
    label_sources = [src for src, dst in cfg.run_renames if dst == cfg.label_col]
    had_label = cfg.label_col in df.columns or any(s in df.columns for s in label_sources)
    mapped = map_columns(distinct_sheet_rows(df), cfg)
    order = [c for c in mapped.columns if c != cfg.label_col or had_label]
    if not had_label:
        pos = order.index(cfg.solids_col) + 1 if cfg.solids_col in order else len(order)
        order.insert(pos, cfg.label_col)
    return _parse(mapped, cfg, order)


def rejected_workbooks(raw: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Names of workbooks holding a keyed row that fails validation.

    Validity does not depend on repeated loads, so this reads only the five cells it needs
    straight from the raw sheet rows, without the dedup shuffle.
    """
    from gelsift.operators.validate import any_failure

    mapped = map_columns(raw, cfg)
    needed = ["source_file", *cfg.key_cols, cfg.ratio_col, cfg.solids_col]
    parsed = _parse(mapped, cfg, needed)
    return parsed.where(keys_present(cfg) & any_failure(cfg)).select("source_file").distinct()


def keys_present(cfg: ScreenConfig = DEFAULT_CONFIG) -> Column:
    cond = F.lit(True)
    for k in cfg.key_cols:
        cond = cond & F.col(k).isNotNull()
    return cond


def require_keys(df: DataFrame, cfg: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed runs whose three material ids are usable integers."""
    return typed_runs(df, cfg).where(keys_present(cfg))
