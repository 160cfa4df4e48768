"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from gelsift.functions.headers import normalize_headers
from gelsift.operators.positions import add_positions


def _rows(n, seed=7):
    """Made-up scored rows for the tests."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one hot group holds about a third of the rows; scores repeat to create ties
        grp = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 5)}"
        score = None if i % 97 == 0 else float(rnd.randint(0, 20))
        label = rnd.randint(0, 1)
        out.append((f"file{i % 4}.xlsx", i, grp, score, label))
    return out


def test_positions_match_sorted_order(spark):
    rows = _rows(600)
    df = spark.createDataFrame(rows, "source_file string, sheet_row long, grp string, score double, label int")
    got = add_positions(
        df, [F.col("score").asc_nulls_first(), F.col("sheet_row")], ["grp"], partitions=5
    ).select("grp", "sheet_row", "position").collect()
    want = {}
    for grp, members in itertools.groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2]):
        ordered = sorted(members, key=lambda r: (r[3] is not None, r[3] or 0.0, r[1]))
        for pos, r in enumerate(ordered, start=1):
            want[(grp, r[1])] = pos
    assert {(r["grp"], r["sheet_row"]): r["position"] for r in got} == want


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return won / (len(pos) * len(neg))


def test_header_cleaning_numbers_repeats():
    assert normalize_headers(["  a  b ", "x", "x", None, "x"]) == ["a b", "x", "x.1", "", "x.2"]
