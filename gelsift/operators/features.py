"""Feature preparation fitted on training rows: imputation, scaling, one-hot and degree-2 terms.

Statistics are learned with SQL aggregates (a handful of passes, each combining map-side) and
frozen into standard MLlib stages: a ``SQLTransformer`` holding the learned numbers as
literals, a ``StringIndexerModel`` built from the learned category lists, a ``OneHotEncoder``
and a ``VectorAssembler``. The fitted preprocessing is therefore an ordinary ``PipelineModel``
that saves and loads with MLlib persistence and needs no custom classes.

Rules, as the selection and scoring jobs need them:

* numeric nulls take the exact median of the training values (mean of the two middle values);
  a column with no value at all is dropped;
* numeric values are then centred on their mean and divided by the population standard
  deviation (1 when that is 0);
* text nulls take the most frequent value, the smallest in code-point order on ties;
* each text column gets one indicator per training category in code-point order; a value never
  seen in training encodes as all zeros;
* the degree-2 variant uses every imputed feature x, every square x^2 and every product x*y
  (x before y in feature order), each divided by its population standard deviation, not centred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsift.operators.positions import add_positions


def sql_double(x: float | None) -> str:
    """A double literal for Spark SQL that reads back to exactly ``x``."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{x!r}' AS DOUBLE)"


def sql_string(s: str | None) -> str:
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(c: str) -> str:
    return f"`{c}`"


@dataclass
class FeatureFit:
    """Statistics learned on training rows."""

    numeric: list[str]
    categorical: list[str]
    n_non_null: dict[str, int] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    mode_counts: dict[str, int] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)
    poly_terms: list[tuple[str, str, str | None]] = field(default_factory=list)
    poly_scales: dict[str, float] = field(default_factory=dict)

    @property
    def kept(self) -> list[str]:
        """Numeric features with at least one training value."""
        return [c for c in self.numeric if self.n_non_null.get(c, 0) > 0]

    @property
    def encoded(self) -> list[str]:
        """Categorical features with at least one training category."""
        return [c for c in self.categorical if self.categories.get(c)]


def _imputed(fit: FeatureFit, c: str) -> str:
    return f"coalesce(CAST({_q(c)} AS DOUBLE), {sql_double(fit.medians[c])})"


def poly_term_list(kept: list[str]) -> list[tuple[str, str, str | None]]:
    """(name, x, y) of every degree-2 term: x alone, then x^2 / x*y with x before y."""
    terms: list[tuple[str, str, str | None]] = [(x, x, None) for x in kept]
    for i, x in enumerate(kept):
        for y in kept[i:]:
            terms.append((f"{x}^2" if x == y else f"{x}*{y}", x, y))
    return terms


def _term_sql(fit: FeatureFit, x: str, y: str | None) -> str:
    return _imputed(fit, x) if y is None else f"({_imputed(fit, x)} * {_imputed(fit, y)})"


def _term_scales(train: DataFrame, fit: FeatureFit) -> dict[str, float]:
    """Population standard deviation of every degree-2 term, in one vector aggregate.

    The terms are packed into one vector column and summarised by MLlib's ``Summarizer``
    (a single tree-combined buffer), which is far cheaper than hundreds of scalar aggregates.
    """
    terms = F.array(*[F.expr(_term_sql(fit, x, y)) for _, x, y in fit.poly_terms])
    summary = train.select(array_to_vector(terms).alias("t")).select(
        Summarizer.metrics("variance", "count").summary(F.col("t")).alias("s")
    ).first()["s"]
    n = summary["count"]
    var = summary["variance"].toArray()
    out = {}
    for j, (name, _, _) in enumerate(fit.poly_terms):
        pop = max(float(var[j]) * (n - 1) / n, 0.0) if n > 0 else 0.0
        std = pop**0.5
        out[name] = std if std else 1.0
    return out


def category_counts(train: DataFrame, categorical: list[str]) -> DataFrame:
    """(column_name, category, n) for every non-null category of every text feature."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).alias("category")) for c in categorical])
    )
    return (
        train.select(pairs.alias("p"))
        .select("p.column_name", "p.category")
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_medians(values: DataFrame, groups: list[str]) -> DataFrame:
    """Median of ``value`` in every group and the number ``n`` of its values; nulls don't count.

    Values get their positions from a distributed sort, so no task holds all those of a group.
    """
    placed = add_positions(values.where("value is not null"), [F.col("value")], groups, name="_place")
    sizes = placed.groupBy(*groups).agg(F.max("_place").alias("n"))
    # The middle position, or the two around the middle of an even number.
    middle = (2 * F.col("_place")).between(F.col("n"), F.col("n") + 2)
    return placed.join(sizes, groups).where(middle).groupBy(*groups).agg(F.first("n").alias("n"), F.avg("value").alias("median"))


def column_medians(train: DataFrame, numeric: list[str], approx: bool = False) -> DataFrame:
    """column_name, n_non_null and median of every numeric column; null without any value."""
    columns = [F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("double").alias("value")) for c in numeric]
    values = train.select(F.inline(F.array(*columns)))
    if approx:
        return values.groupBy("column_name").agg(
            F.count("value").alias("n_non_null"), F.percentile_approx("value", 0.5, 10000).alias("median")
        )
    known = train.sparkSession.createDataFrame([(c,) for c in numeric], "column_name string")
    found = known.join(exact_medians(values, ["column_name"]), "column_name", "left")
    return found.select("column_name", F.coalesce("n", F.lit(0)).alias("n_non_null"), "median")


def category_modes(train: DataFrame, categorical: list[str]) -> DataFrame:
    """column_name, mode (ties to the smallest) and n_mode of every text column; null without any value."""
    first = F.min(F.struct((-F.col("n")).alias("less"), "category")).alias("first")
    best = category_counts(train, categorical).groupBy("column_name").agg(first)
    known = train.sparkSession.createDataFrame([(c,) for c in categorical], "column_name string")
    count = F.coalesce(-F.col("first.less"), F.lit(0)).alias("n_mode")
    return known.join(best, "column_name", "left").select("column_name", F.col("first.category").alias("mode"), count)


def fit_features(
    train: DataFrame,
    numeric: list[str],
    categorical: list[str],
    with_poly: bool = False,
    approx_medians: bool = False,
) -> FeatureFit:
    """Learn all statistics on ``train``; at most four small aggregate jobs.

    ``approx_medians`` swaps the exact median, which sorts all values, for a sketch with 1e-4
    rank error, for very large training sets.
    """
    fit = FeatureFit(numeric=list(numeric), categorical=list(categorical))
    if numeric:
        for r in column_medians(train, numeric, approx_medians).collect():  # one row for each column
            fit.n_non_null[r["column_name"]], fit.medians[r["column_name"]] = r["n_non_null"], r["median"]
        kept = fit.kept
        fit.poly_terms = poly_term_list(kept) if with_poly else []
        if kept:
            aggs = []
            for i, c in enumerate(kept):
                e = F.expr(_imputed(fit, c))
                aggs += [F.avg(e).alias(f"a{i}"), F.stddev_pop(e).alias(f"s{i}")]
            row = train.agg(*aggs).first()
            for i, c in enumerate(kept):
                fit.means[c] = row[f"a{i}"]
                s = row[f"s{i}"]
                fit.scales[c] = s if s else 1.0
            if fit.poly_terms:
                fit.poly_scales = _term_scales(train, fit)
    if categorical:
        counts = category_counts(train, categorical)
        best = counts.groupBy("column_name").agg(
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category"))).alias("b")
        )
        for r in best.collect():
            fit.modes[r["column_name"]] = r["b"]["category"]
            fit.mode_counts[r["column_name"]] = -r["b"]["neg_n"]
        # The category lists are the model's parameters, so they come to the driver.
        for r in counts.select("column_name", "category").orderBy("column_name", "category").collect():
            fit.categories.setdefault(r["column_name"], []).append(r["category"])
        for c in categorical:
            fit.modes.setdefault(c, None)
            fit.mode_counts.setdefault(c, 0)
    return fit


def preprocess_model(fit: FeatureFit, variant: str = "standard", output: str = "features") -> PipelineModel:
    """Fitted preprocessing as a PipelineModel producing ``output``.

    ``standard``: imputed and standardized numeric block, then the one-hot block.
    ``poly2``: imputed degree-2 terms divided by their scales, then the one-hot block.
    """
    selects = []
    num_cols: list[str] = []
    if variant == "standard":
        for i, c in enumerate(fit.kept):
            selects.append(
                f"({_imputed(fit, c)} - {sql_double(fit.means[c])}) / {sql_double(fit.scales[c])} "
                f"AS __num_{i}"
            )
            num_cols.append(f"__num_{i}")
    elif variant == "poly2":
        for j, (name, x, y) in enumerate(fit.poly_terms):
            selects.append(f"{_term_sql(fit, x, y)} / {sql_double(fit.poly_scales[name])} AS __num_{j}")
            num_cols.append(f"__num_{j}")
    else:
        raise ValueError(f"unknown feature variant {variant!r}")
    encoded = fit.encoded
    for k, c in enumerate(encoded):
        selects.append(f"coalesce({_q(c)}, {sql_string(fit.modes[c])}) AS __cat_{k}")
    stages = []
    statement = "SELECT *" + "".join(f", {s}" for s in selects) + " FROM __THIS__"
    stages.append(SQLTransformer(statement=statement))
    onehot_cols: list[str] = []
    if encoded:
        for k, c in enumerate(encoded):
            stages.append(
                StringIndexerModel.from_labels(
                    fit.categories[c],
                    inputCol=f"__cat_{k}",
                    outputCol=f"__idx_{k}",
                    handleInvalid="keep",
                )
            )
        onehot_cols = [f"__oh_{k}" for k in range(len(encoded))]
        # Sizes come from the indexer's metadata (categories + 1 unseen slot); the unseen slot
        # is the one dropped, so a new value encodes as all zeros.
        stages.append(
            OneHotEncoder(
                inputCols=[f"__idx_{k}" for k in range(len(encoded))],
                outputCols=onehot_cols,
                dropLast=True,
            )
        )
    stages.append(VectorAssembler(inputCols=num_cols + onehot_cols, outputCol=output))
    return stages


def fitted_preprocess(
    train: DataFrame, fit: FeatureFit, variant: str = "standard", output: str = "features"
) -> PipelineModel:
    """Build the stages and fit the one-hot encoder (from metadata, no data pass)."""
    from pyspark.ml import Pipeline

    stages = preprocess_model(fit, variant, output)
    return Pipeline(stages=stages).fit(train.limit(0))


def term_names(fit: FeatureFit, variant: str = "standard") -> list[str]:
    """Names of the assembled vector's slots, in order."""
    names = list(fit.kept) if variant == "standard" else [t for t, _, _ in fit.poly_terms]
    for c in fit.encoded:
        names += [f"{c}={v}" for v in fit.categories[c]]
    return names
