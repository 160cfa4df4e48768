"""Reports that compare labs, solvents, and candidates with past runs.

Each job takes ``(spark, root)`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG
from gelsift.jobs import sql_fragments as q
from gelsift.jobs.analytics import _ml
from gelsift.jobs.enrichment import enriched_experiments, lab_of
from gelsift.operators import offsets
from gelsift.operators.drift import feature_drift
from gelsift.operators.libraries import build_library
from gelsift.operators.training_sets import column_roles, feature_kinds, labelled_rows
from gelsift.session import stored
from gelsift.sources.tables import read_table

CFG = DEFAULT_CONFIG
_ML = q.ml_table_ctes("experiments", True)
_MATERIALS = ["a_id", "b_id", "c_id"]


def lab_offsets(spark: SparkSession, root: str) -> DataFrame:
    """How much higher or lower each lab measures each property than others on the same materials.

    A large offset beside a small standard error means that the lab's runs shouldn't be pooled as they are.
    """
    values = F.array(*[F.struct(F.lit(t).alias("property"), F.col(t).cast("double").alias("value")) for t in CFG.targets])
    runs = enriched_experiments(spark, root).select(lab_of().alias("lab"), *_MATERIALS, F.inline(values))
    return offsets.lab_offsets(runs, _MATERIALS)


def solvent_swap_effects(spark: SparkSession, root: str) -> DataFrame:
    """What replacing one solvent by another does to film formation for the same monomer and polymer.

    Runs are reduced to one rate for each combination of materials before solvents are compared, so
    popular combinations weigh no more than others, in the result and in any task.
    """
    rates = labelled_rows(_ml(spark, root)).groupBy(*_MATERIALS).agg(F.avg("label").alias("rate"))
    rates = stored(rates, "formable-rates")
    other = rates.select("a_id", "b_id", F.col("c_id").alias("other_c_id"), F.col("rate").alias("other_rate"))
    change = F.col("other_rate") - F.col("rate")
    swaps = rates.join(other, ["a_id", "b_id"]).where("c_id < other_c_id").groupBy("c_id", "other_c_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(change > 0).alias("n_better"), F.count_if(change < 0).alias("n_worse"),
        F.avg(change).alias("mean_change"),
    )
    names = stored(build_library(read_table(spark, root, "solvents"), CFG.libraries[2]).select("c_id", "c_name"), "solvent-names")
    others = names.select(F.col("c_id").alias("other_c_id"), F.col("c_name").alias("other_c_name"))
    named = swaps.join(names, "c_id", "left").join(others, "other_c_id", "left")
    return named.select("c_id", "other_c_id", "c_name", "other_c_name", "n_pairs", "n_better", "n_worse", "mean_change")


SOLVENT_SWAP_EFFECTS_SQL = (
    f"WITH {_ML}, r AS (SELECT a_id, b_id, c_id, avg(formable) AS rate FROM ml WHERE formable IS NOT NULL GROUP BY ALL), "
    "s AS (SELECT r.c_id, o.c_id AS other_c_id, count(*) AS n_pairs, count(*) FILTER (WHERE o.rate > r.rate) AS n_better, "
    "count(*) FILTER (WHERE o.rate < r.rate) AS n_worse, avg(o.rate - r.rate) AS mean_change "
    "FROM r JOIN r AS o ON r.a_id = o.a_id AND r.b_id = o.b_id AND r.c_id < o.c_id GROUP BY ALL) "
    "SELECT s.c_id, other_c_id, x.c_name, y.c_name AS other_c_name, n_pairs, n_better, n_worse, mean_change "
    "FROM s LEFT JOIN lib_c AS x ON x.c_id = s.c_id LEFT JOIN lib_c AS y ON y.c_id = other_c_id"
)


def candidate_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the candidates differ from the labelled runs in each model feature, before they are scored."""
    ml = _ml(spark, root)
    return feature_drift(labelled_rows(ml), _ml(spark, root, "candidates"), feature_kinds(ml))


_TEXTS = ("type_pn", "notes", "a_name", "b_name", "c_name")
_FEATURES = [c for c, role in column_roles(q.run_columns(True) + q.derived_columns() + q.attribute_columns()) if role == "feature"]


def _side_sql(table: str) -> str:
    """One line for each row and feature of ``table``: the number or the text."""
    cells = [
        f"{{'c': '{c}', 'v': {'NULL' if c in _TEXTS else q.no_nan(f'CAST({c} AS DOUBLE)')}, 's': {c if c in _TEXTS else 'NULL'}}}"
        for c in _FEATURES
    ]
    return f"SELECT unnest([{', '.join(cells)}], recursive := true) FROM {table}"


CANDIDATE_DRIFT_SQL = (
    f"WITH {_ML}, cand AS (SELECT * FROM (WITH {q.ml_table_ctes('candidates', False)} SELECT * FROM ml)), "
    "runs AS (SELECT * FROM ml WHERE formable IS NOT NULL), "
    f"b AS (SELECT *, 1 AS t, 0 AS k FROM ({_side_sql('runs')}) UNION ALL SELECT *, 0, 1 FROM ({_side_sql('cand')})), "
    "n AS (SELECT c, sum(t) AS t_rows, sum(k) AS k_rows, coalesce(sum(t) FILTER (WHERE v IS NOT NULL OR s IS NOT NULL), 0) AS t_all, "
    "coalesce(sum(k) FILTER (WHERE v IS NOT NULL OR s IS NOT NULL), 0) AS k_all, "
    "min(v) FILTER (WHERE t = 1) AS low, max(v) FILTER (WHERE t = 1) AS high FROM b GROUP BY c), "
    "g AS (SELECT c, v, s, sum(t) AS t, sum(k) AS k FROM b WHERE v IS NOT NULL OR s IS NOT NULL GROUP BY ALL), "
    "f AS (SELECT *, sum(t) OVER w AS t_to, sum(k) OVER w AS k_to FROM g WINDOW w AS (PARTITION BY c ORDER BY v, s)), "
    "m AS (SELECT c, max(abs(t_to / t_all - k_to / k_all)) AS by_number, sum(abs(t / t_all - k / k_all)) / 2 AS by_text, "
    "coalesce(sum(k) FILTER (WHERE v < low OR v > high OR (s IS NOT NULL AND t = 0)), 0) / any_value(k_all) AS unseen "
    "FROM f JOIN n USING (c) WHERE t_all > 0 AND k_all > 0 GROUP BY c) "
    f"SELECT c AS column_name, CASE WHEN c IN {_TEXTS} THEN 'categorical' ELSE 'numeric' END AS kind, "
    "1 - t_all / t_rows AS null_train, 1 - k_all / k_rows AS null_candidates, "
    f"CASE WHEN c IN {_TEXTS} THEN by_text ELSE by_number END AS shift, unseen FROM n LEFT JOIN m USING (c)"
)
