"""Predictions and error metrics for linear models.

*Examples* have the columns ``features`` and ``label``. Models have no intercept; add a constant
feature to get one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, posexplode, when

from termfit.functions.numbers import all_finite, round_for_comparison, square
from termfit.functions.vectors import dot, dot_with, is_vector
from termfit.plans.checkpoints import measure_stored
from termfit.plans.joins import balanced_join
from termfit.plans.ordering import DEFAULT_TOP_K, top_k
from termfit.sources.examples import filter_valid_examples

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def predict(examples: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    """Add ``prediction``. Invalid feature vectors yield null and are never padded or truncated."""
    is_valid = is_vector("features", len(coefficients))
    return examples.withColumn(
        "prediction", when(is_valid, dot_with("features", coefficients))
    )


def predict_by_group(
    examples: DataFrame, models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``prediction`` from materialized ``(*by, coefficients)`` models; null if none matches."""
    group_models = measure_stored(models.select(*by, "coefficients"))
    prediction = when(all_finite("features"), dot("features", "coefficients"))
    joined = balanced_join(examples, group_models, by, keep_unmatched=True)
    return joined.select(*examples.columns, prediction.alias("prediction"))


def squared_error(examples: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    """Return the valid examples with ``residual`` and ``squared_error`` columns added."""
    with_residual = filter_valid_examples(examples, len(coefficients)).withColumn(
        "residual", col("label") - dot_with("features", coefficients)
    )
    return with_residual.withColumn("squared_error", square("residual"))


def row_gradient(
    examples: DataFrame, key: str, coefficients: Sequence[float]
) -> DataFrame:
    """Return each valid example's squared error gradient as ``(key, feature_idx, value)``."""
    per_feature = squared_error(examples, coefficients).select(
        key, "residual", explode_features()
    )
    gradient = (-2 * col("residual") * col("feature")).alias("value")
    return per_feature.select(key, "feature_idx", gradient)


def worst_errors(
    examples: DataFrame,
    key: str,
    coefficients: Sequence[float],
    by: Sequence[str] = (),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` examples per group by squared error, keeping the maximum per key."""
    errors = (
        squared_error(examples, coefficients)
        .groupBy(*by, key)
        .agg(F.max("squared_error").alias("squared_error"))
    )
    ranked = top_k(errors, [round_for_comparison("squared_error").desc(), key], k, by)
    return ranked.select(*by, "rank", key, "squared_error")


def error_quantiles(
    examples: DataFrame,
    coefficients: Sequence[float],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and the named absolute error quantiles, using mergeable sketches."""
    estimates = percentile_approx("error", list(quantiles.values()), _QUANTILE_ACCURACY)
    quantile_cols = (
        col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return (
        squared_error(examples, coefficients)
        .select(*by, F.abs("residual").alias("error"))
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .select(*by, "n_rows", *quantile_cols)
    )


def explode_features() -> Column:
    """Explode ``features`` into one ``(feature_idx, feature)`` row per element."""
    return posexplode("features").alias("feature_idx", "feature")
