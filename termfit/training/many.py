"""Fit multiple models in one pass over the data: per group, hyperparameter set, or holdout split.

The examples are condensed first, so each fit reads only a few rows regardless of group size. The
fits then run in parallel in Spark tasks. Memory use is quadratic in the number of features, which
is practical for up to about a thousand features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termfit.errors import EmptyInputError
from termfit.functions.numbers import round_for_comparison, is_finite, square
from termfit.functions.vectors import dot, dot_with
from termfit.operators.condense import ROW_COUNT, condense
from termfit.plans.checkpoints import checkpoint, measure
from termfit.plans.ordering import top_k
from termfit.training.descent import DEFAULTS, Settings
from termfit.training.ridge import TrainingSet, build_training_set
from termfit.training.summary import Summary

_GROUP_FIT = "coefficients array<double>, n_rows bigint, updates int"
_HOLDOUT_FIT = (
    "lam double, coefficients array<double>, updates int, "
    "n_train bigint, n_test bigint, train_mse double, test_mse double"
)
_RUN_FIT = "run_id bigint, coefficients array<double>, k int, converged boolean, grad_norm double"


def fit_groups(
    examples: DataFrame, width: int, by: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit one model per group and return ``(*by, coefficients, n_rows, updates)``."""

    def fit_group(group_rows: pa.Table) -> list[tuple]:
        summary = Summary.of_condensed(group_rows, width)
        result = summary.fit(settings)
        return [(result.coefficients, summary.n_rows, result.updates)]

    return _apply_per_group(condense(examples, width, by), by, fit_group, _GROUP_FIT)


def compare_with_pooled(
    train: DataFrame,
    test: DataFrame,
    width: int,
    by: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each group's test MSE under its own model and a model fitted to all groups.

    Returns ``(*by, n_train, n_test, own_mse, pooled_mse)`` for groups present in both splits.
    """

    def mse(prediction: Column) -> Column:
        return F.sum(square(col("label") - prediction)) / F.sum(ROW_COUNT)

    condensed_train = checkpoint(condense(train, width, by))
    pooled_fit = build_training_set(condensed_train, width).fit(settings)
    return (
        condense(test, width, by)
        .join(fit_groups(condensed_train, width, by, settings), list(by))
        .groupBy(*by, col("n_rows").alias("n_train"))
        .agg(
            F.sum(ROW_COUNT).alias("n_test"),
            mse(dot("features", "coefficients")).alias("own_mse"),
            mse(dot_with("features", pooled_fit.coefficients)).alias("pooled_mse"),
        )
    )


def lambda_sweep(
    examples: DataFrame,
    width: int,
    is_test: Column,
    lams: Sequence[float],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and evaluate one model per ``lam``. ``is_best`` marks the lowest test MSE.

    Ties are broken in favour of the larger ``lam``, which gives the simpler model.
    """
    condensed = condense(examples.withColumn("is_test", is_test), width, ["is_test"])
    fits = measure(
        _fit_holdouts(
            condensed.withColumn("trial", lit(0)), width, "trial", lams, settings
        ),
        best=min_by("lam", struct(round_for_comparison("test_mse"), -col("lam"))),
    )
    if not fits.n_rows:
        raise EmptyInputError(
            "a sweep needs usable training examples and usable test examples"
        )
    return fits.rows.drop("trial").withColumn(
        "is_best", col("lam") == fits.totals["best"]
    )


def feature_ablation(
    examples: DataFrame, width: int, is_test: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by leave-one-feature-out test MSE, most important first.

    Both splits are condensed in one pass. Dropping a feature from the examples is equivalent to
    dropping its column from the condensed rows, so all fits run in parallel without another pass.

    Returns ``(feature_idx, test_mse, full_mse, rank)``, where ``full_mse`` uses all features.
    """
    condensed = condense(examples.withColumn("is_test", is_test), width, ["is_test"])
    train, test = _summarize_train_test(condensed.toArrow(), width)
    if not (train.n_rows and test.n_rows):
        raise EmptyInputError(
            "an ablation needs usable training examples and usable test examples"
        )

    @arrow_udf("double")
    def compute_ablation_mse(feature_indices: pa.Array) -> pa.Array:
        fits = (
            (j, train.without(j).fit(settings)) for j in feature_indices.to_pylist()
        )
        return pa.array([test.without(j).mse(fit.coefficients) for j, fit in fits])

    metrics = examples.sparkSession.range(width).select(
        col("id").cast("int").alias("feature_idx"),
        compute_ablation_mse("id").alias("test_mse"),
        lit(test.mse(train.fit(settings).coefficients)).alias("full_mse"),
    )
    return top_k(
        metrics, [round_for_comparison("test_mse").desc(), "feature_idx"], width
    )


def cross_validate(
    examples: DataFrame,
    width: int,
    key: str,
    n_folds: int,
    lams: Sequence[float],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run k-fold cross-validation, returning a fit and its MSE per ``lam`` and held-out ``fold``.

    An example's fold is its integer ``key`` modulo ``n_folds``, so duplicates share a fold.
    """
    folds = condense(
        examples.withColumn("home", pmod(key, lit(n_folds))), width, ["home"]
    )
    splits = folds.withColumn("fold", explode(sequence(lit(0), lit(n_folds - 1))))
    splits = splits.withColumn("is_test", col("home") == col("fold"))
    return _fit_holdouts(splits, width, "fold", lams, settings)


def backtest(
    examples: DataFrame, width: int, period: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each ``period`` after the first with a model trained on all earlier periods."""
    dated_examples = examples.withColumn("home", period).where(col("home").isNotNull())
    condensed = checkpoint(condense(dated_examples, width, ["home"]))
    all_periods = condensed.agg(collect_set("home")).scalar()
    splits = (
        condensed.withColumn("calendar", all_periods)
        .withColumn("period", explode("calendar"))
        .where(col("home") <= col("period"))
        .withColumn("is_test", col("home") == col("period"))
    )
    splits = condense(splits, width, ["period", "is_test"])
    return _fit_holdouts(splits, width, "period", [settings.lam], settings)


def valid_runs(runs: DataFrame) -> DataFrame:
    """Fill null settings with defaults and return valid ``(run_id, lam, max_iter, eps)`` rows."""
    runs_with_defaults = runs.withColumns(
        {name: coalesce(name, lit(default)) for name, default in vars(DEFAULTS).items()}
    )
    lam_is_valid = is_finite("lam") & (col("lam") >= 0)
    return runs_with_defaults.where(
        lam_is_valid & (col("max_iter") >= 1) & is_finite("eps")
    )


def fit_runs(training_set: TrainingSet, runs: DataFrame) -> DataFrame:
    """Fit each valid run and return ``(run_id, coefficients, k, converged, grad_norm)``."""
    runs = valid_runs(runs).select("run_id", "lam", "max_iter", "eps")
    schema = to_arrow_schema(StructType.fromDDL(_RUN_FIT))

    def fit_run(run_id: int, **settings) -> tuple:
        result = training_set.fit(Settings(**settings))
        return (
            run_id,
            result.coefficients.tolist(),
            result.k,
            result.converged,
            result.grad_norm,
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _table(
                [fit_run(**run) for run in batch.to_pylist()], schema
            ).to_batches()

    if isinstance(training_set, Summary):
        return runs.mapInArrow(fit_batches, _RUN_FIT)
    # Each fit on wide data launches its own Spark jobs, so run them sequentially from the driver.
    fits = [fit_run(**run.asDict()) for run in runs.toLocalIterator()]
    return runs.sparkSession.createDataFrame(_table(fits, schema))


def _fit_holdouts(
    rows: DataFrame,
    width: int,
    split_col: str,
    lams: Sequence[float],
    settings: Settings,
) -> DataFrame:
    """Fit every ``lam`` on each split that has both training rows and ``is_test`` rows."""
    settings_grid = [replace(settings, lam=float(lam)) for lam in lams]

    def fit_split(split_rows: pa.Table) -> list[tuple]:
        train, test = _summarize_train_test(split_rows, width)
        if not (train.n_rows and test.n_rows):
            return []
        results = []
        for result in map(train.fit, settings_grid):
            model_fields = (result.settings.lam, result.coefficients, result.updates)
            metrics = (train.mse(result.coefficients), test.mse(result.coefficients))
            results.append((*model_fields, train.n_rows, test.n_rows, *metrics))
        return results

    return _apply_per_group(rows, [split_col], fit_split, _HOLDOUT_FIT)


def _summarize_train_test(rows: pa.Table, width: int) -> list[Summary]:
    """Split condensed rows on ``is_test`` and return the training and test summaries."""
    masks = pc.invert(rows["is_test"]), rows["is_test"]
    return [Summary.of_condensed(rows.filter(mask), width) for mask in masks]


def _apply_per_group(
    rows: DataFrame, by: Sequence[str], func, result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group's condensed rows and prepend the group keys to each result."""
    schema = StructType([*rows.select(*by).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(keys, group):
        key_values = [key.as_py() for key in keys]
        return _table([(*key_values, *result) for result in func(group)], arrow_schema)

    return rows.groupBy(*by).applyInArrow(apply_to_group, schema)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
