"""Every job that has a reference SQL statement returns exactly what DuckDB returns for it.

The SQL lives beside each job as ``<JOB>_SQL``; both sides read the same Parquet tables.
The odd data set carries nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from gelsift.jobs import analytics, comparisons, enrichment, quality, screening
from oracle import assert_same

MODULES = (enrichment, analytics, quality, screening, comparisons)


def _pairs():
    out = []
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod.__name__.rsplit('.', 1)[1]}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_every_module_has_reference_sql():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, odd_root, fn, sql):
    assert_same(fn(spark, odd_root), odd_root, sql)


@pytest.mark.skipif(os.environ.get("GELSIFT_FAST_TESTS") == "1", reason="fast run")
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_on_sf0_01(spark, mid_root, fn, sql):
    assert_same(fn(spark, mid_root), mid_root, sql)
