"""Reports that help to choose the next formulations to measure.

Each job takes ``(spark, root)`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gelsift.config import DEFAULT_CONFIG, MONOMERS, POLYMERS, SOLVENTS
from gelsift.functions.hsp import hsp_distance
from gelsift.jobs import sql_fragments as q
from gelsift.jobs.analytics import _COMPLETE_SQL, _SCORE_SQL, _ml
from gelsift.jobs.enrichment import _libs
from gelsift.operators import enrich
from gelsift.operators.nearest import packed
from gelsift.operators.skyline import skyline
from gelsift.operators.training_sets import complete_target_rows, labelled_rows, weighted_score
from gelsift.session import stored
from gelsift.sources.tables import read_table

CFG = DEFAULT_CONFIG
SUGGESTIONS = 5
_ML = q.ml_table_ctes("experiments", True)
_MATERIALS = ["a_id", "b_id", "c_id"]
_PROCESS = [CFG.ratio_r_col, CFG.solids_r_col]


# ---------------------------------------------------------------- solvents to try


def suggest_solvents(spark: SparkSession, root: str) -> DataFrame:
    """For every monomer-polymer pair in use, the five untried solvents closest to both materials.

    ``gap`` is the larger of the solvent's distances to the monomer and to the polymer. A pair with
    a material of unknown solubility gets no suggestion.
    """
    lib_a, lib_b, lib_c = _libs(spark, root)
    runs = enrich.enrich_runs(read_table(spark, root, "experiments"), lib_a, lib_b, lib_c)
    tried = runs.select(*_MATERIALS).distinct().groupBy("a_id", "b_id").agg(F.collect_set("c_id").alias("tried"))
    solvents = lib_c.select(F.lit(0).alias("library"), "c_id", "c_name", *SOLVENTS.hsp_columns())
    pairs = (
        tried.join(lib_a.select("a_id", *MONOMERS.hsp_columns()), "a_id")
        .join(lib_b.select("b_id", *POLYMERS.hsp_columns()), "b_id")
        .withColumn("library", F.lit(0))
        .join(packed(solvents, ["library"]), "library")
    )

    def suggestion(solvent):
        place = [solvent[c] for c in SOLVENTS.hsp_columns()]
        a, b = hsp_distance(MONOMERS.hsp_columns(), place), hsp_distance(POLYMERS.hsp_columns(), place)
        gap = F.when(a.isNotNull() & b.isNotNull(), F.round(F.greatest(a, b), 6))
        return F.struct(
            gap.alias("gap"), solvent["c_id"].alias("c_id"), solvent["c_name"].alias("c_name"),
            a.alias("hsp_dist_a_c"), b.alias("hsp_dist_b_c"),
        )

    def open_(found):
        return (found["gap"] < float("inf")) & ~F.array_contains("tried", found["c_id"])

    nearest = F.slice(F.array_sort(F.filter(F.transform("rows", suggestion), open_)), 1, SUGGESTIONS)
    found = pairs.select("a_id", "b_id", F.inline(nearest))
    position = F.row_number().over(Window.partitionBy("a_id", "b_id").orderBy("gap", "c_id"))
    ranked = found.withColumn("position", position).where(F.col("position") <= SUGGESTIONS)
    return ranked.select("a_id", "b_id", "position", "c_id", "c_name", "hsp_dist_a_c", "hsp_dist_b_c", "gap")


SUGGEST_SOLVENTS_SQL = (
    f"WITH {_ML}, p AS (SELECT DISTINCT a_id, b_id FROM ml), d AS (SELECT a_id, b_id, c_id, c_name, "
    f"{q.dist('a', 'c')} AS hsp_dist_a_c, {q.dist('b', 'c')} AS hsp_dist_b_c "
    "FROM p JOIN lib_a USING (a_id) JOIN lib_b USING (b_id) CROSS JOIN lib_c "
    "WHERE (a_id, b_id, c_id) NOT IN (SELECT (a_id, b_id, c_id) FROM ml)), "
    "g AS (SELECT *, round(greatest(hsp_dist_a_c, hsp_dist_b_c), 6) AS gap FROM d "
    "WHERE isfinite(hsp_dist_a_c) AND isfinite(hsp_dist_b_c)), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY a_id, b_id ORDER BY gap, c_id) AS INTEGER) AS position FROM g) "
    "SELECT a_id, b_id, position, c_id, c_name, hsp_dist_a_c, hsp_dist_b_c, gap FROM r WHERE position <= 5"
)


# ---------------------------------------------------------------- what is known of a candidate


def closest_measured_formulation(spark: SparkSession, root: str) -> DataFrame:
    """For every candidate, the closest tested formulation of the same materials and how it turned out.

    The difference adds up those in ratio and in solids content as a fraction. A candidate whose
    materials were never tested together keeps its row, with no runs.
    """
    ml = _ml(spark, root)
    score = weighted_score({t: F.col(t) for t in CFG.targets})
    scores = complete_target_rows(ml).groupBy("formulation_id").agg(F.avg(score).alias("mean_score"))
    tested = labelled_rows(ml).groupBy("formulation_id", *_MATERIALS, *_PROCESS)
    tested = tested.agg(F.count(F.lit(1)).alias("n_runs"), F.avg("label").alias("formable_rate"))
    tested = packed(tested.join(scores, "formulation_id", "left"), _MATERIALS)
    candidates = stored(
        _ml(spark, root, "candidates").select("source_file", "sheet_row", *_MATERIALS, *_PROCESS), "candidates"
    )

    def outcome(run):
        ratio, solids = (F.abs(F.col(c) - run[c]) for c in _PROCESS)
        return F.struct(
            F.round(ratio + solids / 100, 6).alias("difference"), run["formulation_id"].alias("tested_id"),
            *[run[c].alias(c) for c in ("n_runs", "formable_rate", "mean_score")],
        )

    wanted = candidates.select(*_MATERIALS, *_PROCESS).distinct()
    nearest = F.array_min(F.transform("rows", outcome)).alias("nearest")
    best = wanted.join(tested, _MATERIALS).select(*_MATERIALS, *_PROCESS, nearest)
    best = stored(best.groupBy(*_MATERIALS, *_PROCESS).agg(F.min("nearest").alias("nearest")), "nearest-tested")
    return candidates.join(best, [*_MATERIALS, *_PROCESS], "left").select(
        "source_file", "sheet_row", "nearest.tested_id", "nearest.difference",
        F.coalesce("nearest.n_runs", F.lit(0)).cast("long").alias("n_runs"), "nearest.formable_rate", "nearest.mean_score",
    )


CLOSEST_MEASURED_FORMULATION_SQL = (
    f"WITH {_ML}, cand AS (SELECT * FROM (WITH {q.ml_table_ctes('candidates', False)} SELECT * FROM ml)), "
    f"s AS (SELECT formulation_id, avg({_SCORE_SQL}) AS mean_score FROM ml WHERE {_COMPLETE_SQL} GROUP BY 1), "
    f"t AS (SELECT formulation_id, a_id, b_id, c_id, {', '.join(_PROCESS)}, count(*) AS n_runs, "
    "avg(formable) AS formable_rate FROM ml WHERE formable IS NOT NULL GROUP BY ALL), "
    "d AS (SELECT source_file, sheet_row, t.formulation_id AS tested_id, "
    f"round(abs(cand.{_PROCESS[0]} - t.{_PROCESS[0]}) + abs(cand.{_PROCESS[1]} - t.{_PROCESS[1]}) / 100, 6) AS difference, "
    "coalesce(n_runs, 0) AS n_runs, formable_rate, mean_score FROM cand LEFT JOIN t USING (a_id, b_id, c_id) "
    "LEFT JOIN s ON s.formulation_id = t.formulation_id) SELECT * FROM d "
    "QUALIFY row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY difference, tested_id) = 1"
)


# ---------------------------------------------------------------- best formulations


def pareto_formulations(spark: SparkSession, root: str) -> DataFrame:
    """Measured formulations that no other beats on the means of all twelve properties.

    A property with a negative weight in the score is better when lower.
    """
    complete = complete_target_rows(_ml(spark, root))
    means = {t: f"mean_{t}" for t in CFG.targets}
    formulations = stored(
        complete.groupBy("formulation_id").agg(
            F.count(F.lit(1)).alias("n_runs"), *[F.avg(t).alias(mean) for t, mean in means.items()]
        ),
        "formulation-means",
    )
    for mean in means.values():
        formulations = formulations.where(F.abs(mean) < float("inf"))
    return skyline(formulations, "formulation_id", [F.col(m) * (-1 if CFG.weights[t] < 0 else 1) for t, m in means.items()])


_BETTER = [(f"mean_{t}", "<" if w < 0 else ">") for t, w in CFG.target_weights]
PARETO_FORMULATIONS_SQL = (
    f"WITH {_ML}, f AS (SELECT formulation_id, count(*) AS n_runs, "
    + ", ".join(f"avg({t}) AS mean_{t}" for t in CFG.targets)
    + f" FROM ml WHERE {_COMPLETE_SQL} GROUP BY 1) SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM f AS o WHERE "
    + " AND ".join(f"o.{m} {sign}= f.{m}" for m, sign in _BETTER)
    + " AND (" + " OR ".join(f"o.{m} {sign} f.{m}" for m, sign in _BETTER) + "))"
)


# ---------------------------------------------------------------- measurement noise


def replicate_noise(spark: SparkSession, root: str) -> DataFrame:
    """How far replicate runs of a formulation scatter in each property, and the R² that this allows.

    Counts, means and squared deviations are combined within tasks first, so a formulation that was
    run very often is no burden for any of them.
    """
    runs = _ml(spark, root)
    values = F.array(*[F.struct(F.lit(t).alias("property"), F.col(t).alias("value")) for t in CFG.targets])
    measured = runs.select("formulation_id", F.inline(values)).where(F.abs("value") < float("inf"))
    replicated = stored(
        measured.groupBy("property", "formulation_id")
        .agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("spread"))
        .where("n > 1"),
        "replicated",
    )
    n_runs = F.sum("n")
    overall = replicated.groupBy("property").agg((F.sum(F.col("n") * F.col("mean")) / n_runs).alias("centre"))
    away = F.col("mean") - F.col("centre")
    sums = replicated.join(F.broadcast(overall), "property").groupBy("property").agg(  # one row for each property
        F.count(F.lit(1)).alias("n_formulations"), n_runs.alias("n_runs"),
        F.sum(F.col("n") * F.col("spread")).alias("within"), F.sum(F.col("n") * away * away).alias("between"),
    )
    known = spark.createDataFrame([(t,) for t in CFG.targets], "property string").join(sums, "property", "left")
    noise = F.sqrt(F.col("within") / (F.col("n_runs") - F.col("n_formulations")))
    total = F.sqrt((F.col("within") + F.col("between")) / (F.col("n_runs") - 1))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_formulations", "n_runs")]
    rows = known.select("property", *counts, noise.alias("noise_sd"), total.alias("total_sd"))
    limit = F.when(F.col("total_sd") > 0, 1 - (F.col("noise_sd") / F.col("total_sd")) ** 2)
    return rows.withColumn("r2_limit", limit)


REPLICATE_NOISE_SQL = (
    f"WITH {_ML}, v AS (UNPIVOT (SELECT formulation_id, {', '.join(CFG.targets)} FROM ml) "
    f"ON {', '.join(CFG.targets)} INTO NAME property VALUE v), "
    "k AS (SELECT *, avg(v) OVER w AS m FROM v WHERE isfinite(v) "
    "WINDOW w AS (PARTITION BY property, formulation_id) QUALIFY count(*) OVER w > 1), "
    "r AS (SELECT property, count(DISTINCT formulation_id) AS n_formulations, count(*) AS n_runs, "
    "sqrt(sum((v - m) * (v - m)) / (count(*) - count(DISTINCT formulation_id))) AS noise_sd, "
    "stddev_samp(v) AS total_sd FROM k GROUP BY property) "
    "SELECT *, 1 - (noise_sd / total_sd) * (noise_sd / total_sd) AS r2_limit FROM r"
)
