"""Library merges, versioned upserts, header cleaning and stored-id checks on built rows."""

from __future__ import annotations

import itertools
import os
import tempfile

from pyspark.sql import functions as F

from gelsift.config import MONOMERS
from gelsift.functions.headers import cleaned_header_table, normalize_headers
from gelsift.operators.enrich import verify_formulation_ids, with_formulation
from gelsift.operators.libraries import build_library, merge_library
from gelsift.sources.versioned import merge_keyed, read_latest, versions



def _raw_monomers(spark):
    spec = MONOMERS
    fields = ["source_file string", "sheet_row bigint", f"{spec.id_column} string"]
    fields += [f"`{src}` string" for _, src in spec.text] + [f"`{src}` string" for _, src in spec.numeric]
    width = len(spec.text) + len(spec.numeric)
    # Made-up library rows for the test: one id in three workbooks, a bad id, a repeated load.
    rows = [
        ("lab_b.xlsx", 3, "7", *["late"] * width),
        ("lab_a.xlsx", 9, "7", *["early"] * width),
        ("lab_a.xlsx", 2, "7.9", *["earliest"] * width),  # fractional id truncates to 7
        ("lab_a.xlsx", 4, "x", *["no id"] * width),
        ("lab_c.xlsx", 1, "3", *[None] * width),
        ("lab_c.xlsx", 1, "3", *[None] * width),  # a repeated load of the same sheet row
    ]
    return spark.createDataFrame(rows, ", ".join(fields))


def _empty_positioned(spark):
    spec = MONOMERS
    schema = [f"{spec.key} bigint"]
    schema += [f"{spec.prefix}_{s} string" for s, _ in spec.text]
    schema += [f"{spec.prefix}_{s} double" for s, _ in spec.numeric]
    schema += ["source_file string", "sheet_row bigint"]
    return spark.createDataFrame([], ", ".join(schema))


def test_merge_is_independent_of_arrival_order(spark):
    raw = _raw_monomers(spark)
    want = sorted(build_library(raw, MONOMERS).collect())
    files = ["lab_a.xlsx", "lab_b.xlsx", "lab_c.xlsx"]
    for order in itertools.permutations(files):
        lib = _empty_positioned(spark)
        for f in [*order, order[0]]:
            lib = merge_library(lib, raw.where(F.col("source_file") == f), MONOMERS)
        got = sorted(lib.select(*MONOMERS.output_columns()).collect())
        assert got == want


def test_versioned_merge_inserts_replaces_deletes_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="versioned-"), "t")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    assert merge_keyed(spark, first, table, ["k"])["inserted"] == 3
    second = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d")], "k long, v string")
    counts = merge_keyed(spark, second, table, ["k"])
    assert counts == {"inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}
    again = merge_keyed(spark, second, table, ["k"])
    assert again == {"inserted": 0, "updated": 0, "deleted": 0, "unchanged": 3}
    assert len(versions(spark, table)) == 2
    assert sorted(read_latest(spark, table).collect()) == sorted(second.collect())


def test_header_cleaning_laws(spark):
    raw = ["Monomer", "Monomer", " a\t b ", "x", "x"]
    rows = [("t", i, r) for i, r in enumerate(raw, start=1)]
    df = spark.createDataFrame(rows, "tbl string, position int, raw string")
    got = [r["clean"] for r in cleaned_header_table(df).orderBy("position").collect()]
    assert got == normalize_headers(raw) == ["Monomer", "Monomer.1", "a b", "x", "x.1"]
    assert normalize_headers(got) == got


def test_verify_lists_only_changed_ids(spark):
    # Made-up stored runs for the test; the second one carries a stale id.
    rows = [("w.xlsx", 1, 1, 2, 3, 0.0625, 12.125), ("w.xlsx", 2, 4, 5, 6, 0.5, 40.0)]
    df = spark.createDataFrame(
        rows, "source_file string, sheet_row long, a_id long, b_id long, c_id long, "
        "p_a_to_b_wtfrac double, p_solids_wt_c double"
    )
    stored = with_formulation(df).drop("formulation_key")
    stored = stored.withColumn(
        "formulation_id", F.when(F.col("sheet_row") == 2, F.lit("stale")).otherwise(F.col("formulation_id"))
    )
    out = verify_formulation_ids(stored).collect()
    assert [(r["sheet_row"], r["stored_id"]) for r in out] == [(2, "stale")]
    assert len(out[0]["recomputed_id"]) == 12
