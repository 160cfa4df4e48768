"""Lab offsets against a plain least-squares fit, feature drift and running sums on small built rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gelsift.operators.drift import feature_drift
from gelsift.operators.offsets import lab_offsets
from gelsift.operators.positions import add_running_sums

VALUES = "property string, lab string, item string, value double"


def _offsets(spark, rows):
    found = lab_offsets(spark.createDataFrame(rows, VALUES), ["item"]).collect()
    return {(r.property, r.lab): r for r in found}


def test_offsets_of_two_labs_and_labs_without_common_items(spark):
    rows = [("p", "x", "1", 1.0), ("p", "x", "2", 5.0), ("p", "y", "1", 3.0), ("p", "y", "2", 7.0), ("p", "z", "3", 9.0)]
    rows += [("p", "y", "1", None), ("p", "y", "1", float("nan")), ("p", "y", "1", float("inf")), ("q", "x", "1", 4.0)]
    found = _offsets(spark, rows)
    assert {k: (r.n_runs, r.lab_group, round(r.offset, 9)) for k, r in found.items()} == {
        ("p", "x"): (2, "x", -1), ("p", "y"): (2, "x", 1), ("p", "z"): (1, "z", 0), ("q", "x"): (1, "x", 0),
    }
    assert found["p", "x"].std_error == pytest.approx(0, abs=1e-6)
    assert found["p", "z"].std_error is None and found["q", "x"].std_error is None
    assert _offsets(spark, []) == {}


def test_offsets_equal_a_least_squares_fit(spark):
    rnd = random.Random(4)
    # Labs a to d share items 0 to 9, labs e and f share items 20 to 24.
    runs = [(lab, rnd.randrange(10) if lab < "e" else 20 + rnd.randrange(5)) for lab in "abcdef" * 15]
    rows = [("p", lab, str(item), 50.0 + item + 3 * ord(lab) + rnd.gauss(0, 1)) for lab, item in runs]
    labs, items = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    design = np.array([[r[1] == x for x in labs] + [r[2] == x for x in items] for r in rows], float)
    y = np.array([r[3] for r in rows])
    centre = np.zeros((len(labs), design.shape[1]))  # takes each group's mean from its offsets
    for i, lab in enumerate(labs):
        group = [j for j, x in enumerate(labs) if (x < "e") == (lab < "e")]
        centre[i, group] -= 1 / len(group)
        centre[i, i] += 1
    inverse = np.linalg.pinv(design)
    noise = ((y - design @ inverse @ y) ** 2).sum() / (len(y) - np.linalg.matrix_rank(design))
    found = _offsets(spark, rows)
    assert [found["p", lab].offset for lab in labs] == pytest.approx(list(centre @ inverse @ y), abs=1e-8)
    errors = np.sqrt(noise * np.diag(centre @ inverse @ inverse.T @ centre.T))
    assert [found["p", lab].std_error for lab in labs] == pytest.approx(list(errors), abs=1e-8)
    assert {r.lab: r.lab_group for r in found.values()} == dict(zip("abcdef", "aaaaee", strict=True))


def test_drift_of_numbers_texts_and_empty_sides(spark):
    schema = "size double, kind string, gone double"
    train = spark.createDataFrame([(1.0, "a", None), (2.0, "a", None), (3.0, "b", 1.0), (4.0, None, None), (float("nan"), "b", None)], schema)
    new = spark.createDataFrame([(3.0, "b", None), (4.0, "A", None), (5.0, "b", None), (6.0, "b ", None)], schema)
    kinds = [("size", "numeric"), ("kind", "categorical"), ("gone", "numeric")]
    found = {r.column_name: tuple(r)[1:] for r in feature_drift(train, new, kinds).collect()}
    assert found["size"] == pytest.approx(("numeric", 0.2, 0.0, 0.5, 0.5))
    assert found["kind"] == pytest.approx(("categorical", 0.2, 0.0, 0.5, 0.5))
    assert found["gone"] == ("numeric", pytest.approx(0.8), 1.0, None, None)
    none = {tuple(r)[2:] for r in feature_drift(train.limit(0), new.limit(0), kinds).collect()}
    assert none == {(None, None, None, None)}


def test_running_sums_over_many_partitions(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice("abc"), i, rnd.randrange(9)) for i in range(600)]
    table = spark.createDataFrame(rows, "g string, at long, n long").orderBy(F.rand(1))
    found = add_running_sums(table, [F.col("at")], ["g"], {"so_far": "n"}, partitions=7).collect()
    assert sorted(map(tuple, found)) == sorted((g, i, n, sum(m for h, j, m in rows if h == g and j <= i)) for g, i, n in rows)
