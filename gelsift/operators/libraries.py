"""Material libraries: one clean row per material id, the first sheet row of the id winning.

Ids are truncated before duplicates are sought, so ``7``, ``7.0`` and ``7.4`` are one id.
Sheet order is ``source_file`` (byte order) then ``sheet_row``; the winner is picked with a
``min_by`` aggregate, which combines rows map-side, so a popular id never lands whole in one
task, and the result does not depend on how the table is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsift.config import LibrarySpec
from gelsift.functions.numbers import key_of, number_of


def _order():
    """File order of sheet rows: by workbook, then by row."""
    return F.struct(F.col("source_file"), F.col("sheet_row"))


def keyed_library_rows(raw: DataFrame, spec: LibrarySpec) -> DataFrame:
    """Library rows that carry a usable id, with the id as ``<prefix>_id``."""
    dtypes = dict(raw.dtypes)
    return raw.withColumn(spec.key, key_of(dtypes[spec.id_column], spec.id_column)).where(
        F.col(spec.key).isNotNull()
    )


def dedup_first(raw: DataFrame, spec: LibrarySpec) -> DataFrame:
    """Per id: the winning sheet position and how many keyed rows carried the id."""
    keyed = keyed_library_rows(raw, spec)
    return keyed.groupBy(spec.key).agg(
        F.min(_order()).alias("_first"), F.count(F.lit(1)).alias("n_rows")
    ).select(
        spec.key,
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.sheet_row").alias("sheet_row"),
        "n_rows",
    )


def _payload(raw: DataFrame, spec: LibrarySpec) -> list:
    dtypes = dict(raw.dtypes)
    payload = []
    for suffix, src in spec.text:
        col = F.col(src) if src in dtypes else F.lit(None).cast("string")
        payload.append(col.alias(f"{spec.prefix}_{suffix}"))
    for suffix, src in spec.numeric:
        col = number_of(dtypes[src], src) if src in dtypes else F.lit(None).cast("double")
        payload.append(col.alias(f"{spec.prefix}_{suffix}"))
    return payload


def build_library(raw: DataFrame, spec: LibrarySpec) -> DataFrame:
    """Clean library table: key, verbatim text attributes, parsed numeric attributes."""
    keyed = keyed_library_rows(raw, spec)
    winners = keyed.groupBy(spec.key).agg(
        F.min_by(F.struct(*_payload(raw, spec)), _order()).alias("_w")
    )
    return winners.select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in spec.output_columns()[1:]])


def positioned_library_rows(raw: DataFrame, spec: LibrarySpec) -> DataFrame:
    """Clean library rows of usable ids, each still carrying its sheet position."""
    keyed = keyed_library_rows(raw, spec)
    return keyed.select(spec.key, *_payload(raw, spec), "source_file", "sheet_row")


def merge_library(current: DataFrame, arriving_raw: DataFrame, spec: LibrarySpec) -> DataFrame:
    """Merge raw library rows into a positioned library: the earliest sheet row of an id wins.

    ``current`` has the library columns plus ``source_file`` and ``sheet_row`` of each winner
    (empty on the first merge). The result has the same shape, so merges chain; the outcome
    does not depend on arrival order or batch sizes, and merging a sheet twice changes nothing.
    One partial aggregate per id, combined map-side, so a hot id costs one row per task.
    """
    cols = spec.output_columns()
    rows = current.select(*cols, "source_file", "sheet_row").unionByName(
        positioned_library_rows(arriving_raw, spec)
    )
    payload = F.struct(*[F.col(c) for c in cols[1:]], "source_file", "sheet_row")
    winners = rows.groupBy(spec.key).agg(F.min_by(payload, _order()).alias("_w"))
    return winners.select(
        spec.key, *[F.col(f"_w.{c}").alias(c) for c in [*cols[1:], "source_file", "sheet_row"]]
    )
