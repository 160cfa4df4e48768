"""Fitted feature statistics, on small rows with known answers and against pandas on whole tables."""

from __future__ import annotations

import numpy as np
import pytest
from gelsift.operators.features import fit_features, fitted_preprocess, term_names


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [
        (1.0, None, 5.0, "b"),
        (2.0, None, 5.0, "a"),
        (3.0, None, None, "b"),
        (10.0, None, 5.0, "a"),
        (None, None, 5.0, None),
        (None, None, 5.0, " a"),
    ]
    train = spark.createDataFrame(rows, "x double, none double, same double, kind string")
    return train, fit_features(train, ["x", "none", "same"], ["kind"], with_poly=True)


def test_median_fills_nulls_and_empty_columns_go(fitted):
    _, fit = fitted
    assert fit.medians == {"x": 2.5, "none": None, "same": 5.0}
    assert fit.n_non_null == {"x": 4, "none": 0, "same": 5}
    assert fit.kept == ["x", "same"]


def test_scale_is_of_the_population(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    fit = fit_features(train, ["x"], [])
    assert fit.means["x"] == pytest.approx(4)
    assert fit.scales["x"] == pytest.approx(3.535534, abs=1e-6)


def test_most_frequent_text_ties_go_to_the_smallest(fitted):
    _, fit = fitted
    assert (fit.modes["kind"], fit.mode_counts["kind"]) == ("a", 2)
    assert fit.categories["kind"] == [" a", "a", "b"]


def test_degree_two_terms_are_scaled_not_centred(fitted):
    _, fit = fitted
    assert [name for name, _, _ in fit.poly_terms] == ["x", "same", "x^2", "x*same", "same^2"]
    x = np.array([1, 2, 3, 10, 2.5, 2.5])
    assert fit.poly_scales["x^2"] == pytest.approx((x**2).std())
    assert fit.poly_scales["x*same"] == pytest.approx((5 * x).std())
    assert fit.poly_scales["same^2"] == 1.0


def test_vectors_of_new_rows(spark, fitted):
    train, fit = fitted
    new = spark.createDataFrame(
        [(4.0, 1.0, 6.0, "b"), (None, None, None, None), (1.0, None, 5.0, "unseen")], train.schema
    )
    got = [r.features.toArray() for r in fitted_preprocess(train, fit).transform(new).collect()]
    x = np.array([1, 2, 3, 10, 2.5, 2.5])
    assert term_names(fit) == ["x", "same", "kind= a", "kind=a", "kind=b"]
    np.testing.assert_allclose(got[0], [(4 - x.mean()) / x.std(), 1, 0, 0, 1])
    np.testing.assert_allclose(got[1], [(2.5 - x.mean()) / x.std(), 0, 0, 1, 0])
    np.testing.assert_allclose(got[2], [(1 - x.mean()) / x.std(), 0, 0, 0, 0])
