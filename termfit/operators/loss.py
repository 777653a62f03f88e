"""The ridge objective and its gradient, evaluated for a whole table of models at once.

The objective is ``J = mean((y - x.beta)^2) + lam * |beta|^2``: there is no factor of one half, and
every coefficient is penalised. *Models* are rows of ``(model_id, coefficients)``, and each is
evaluated on the examples with a matching number of features.

The examples must be valid. They may be condensed, which gives the same results and makes the cost
per model independent of the number of examples; see :func:`prepare_evaluation_rows`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    ceil,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    lit,
    log,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from termfit.errors import EmptyInputError
from termfit.functions.numbers import round_for_comparison, square
from termfit.functions.vectors import dot, vector_literal
from termfit.operators.condense import ROW_COUNT, condense_if_narrow, row_count
from termfit.operators.predictions import explode_features, squared_error
from termfit.plans.checkpoints import measure
from termfit.plans.joins import balanced_join
from termfit.training.descent import (
    DEFAULTS,
    ROUNDING_NOISE,
    STEP_SHRINK,
    SUFFICIENT_DECREASE,
)


def prepare_evaluation_rows(examples: DataFrame, width: int) -> DataFrame:
    """Checkpoint the examples, condensed if narrow enough. Raise ``EmptyInputError`` if empty."""
    checkpointed = measure(
        condense_if_narrow(examples.select("features", "label"), width)
    )
    if not checkpointed.n_rows:
        raise EmptyInputError("there is no usable example to evaluate on")
    return checkpointed.rows


def mean_squared_error(
    examples: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each model's unpenalised error as ``(*by, model_id, n_rows, mse)``."""
    return ridge_objective(examples, models, 0.0, by).drop("objective")


def ridge_objective(
    examples: DataFrame, models: DataFrame, lam: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each model's ridge objective as ``(*by, model_id, n_rows, mse, objective)``."""
    models = models.select("model_id", "coefficients", _l2_penalty("coefficients", lam))
    mse = _mean_per_example(square("residual"))
    return (
        _compute_residuals(examples, models, by)
        .groupBy(*by, "model_id")
        .agg(
            F.sum(ROW_COUNT).alias("n_rows"),
            mse.alias("mse"),
            (mse + F.max("penalty")).alias("objective"),
        )
    )


def rank_models(examples: DataFrame, models: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return :func:`mean_squared_error` with a ``rank`` within each group, lowest MSE first."""
    window = Window.partitionBy(*by).orderBy(round_for_comparison("mse"), "model_id")
    return mean_squared_error(examples, models, by).withColumn(
        "rank", row_number().over(window)
    )


def ridge_gradient(examples: DataFrame, models: DataFrame, lam: float) -> DataFrame:
    """Return the objective's gradient at each model as ``(model_id, feature_idx, value)``."""
    return _compute_gradient_entries(examples, models, lam).select(
        "model_id", "feature_idx", "value"
    )


def gradient_norm(gradients: DataFrame, eps: float = DEFAULTS.eps) -> DataFrame:
    """Aggregate the output of :func:`ridge_gradient` to ``(model_id, grad_norm, converged)``.

    A model has converged when its gradient norm is below ``eps``.
    """
    norm = sqrt(F.sum(square("value")))
    return gradients.groupBy("model_id").agg(
        norm.alias("grad_norm"), (norm < eps).alias("converged")
    )


def line_search(
    examples: DataFrame, models: DataFrame, lam: float, eps: float = DEFAULTS.eps
) -> DataFrame:
    """Return each model's next step as ``(model_id, grad_norm, converged, step, objective_after)``.

    For a gradient g and step size t, the objective is ``J - t * |g|^2 + t^2 * curvature``. One
    aggregation computes the curvature, which determines the outcome of every backtracking trial.
    A gradient within rounding error of zero is treated as zero and gives a step size of 1.
    """
    sorted_entries = sort_array(collect_list(struct("feature_idx", "value")))
    tolerance = ROUNDING_NOISE * expr("max(label_size) + sum(abs(coefficient) * size)")
    is_zero = (expr("max(try_divide(abs(value), size))") <= tolerance) & expr(
        "every(size > 0 OR value = 0)"
    )
    zeros = array_repeat(lit(0.0), count("*").cast("int"))
    directions = (
        _compute_gradient_entries(examples, models, lam)
        .groupBy("model_id")
        .agg(when(is_zero, zeros).otherwise(sorted_entries["value"]).alias("gradient"))
        .join(models.select("model_id", "coefficients"), "model_id")
        .select(
            "*",
            _l2_penalty("coefficients", lam),
            dot("gradient", "gradient").alias("slope"),
        )
    )
    quadratics = (
        _compute_residuals(examples, directions)
        .groupBy("model_id")
        .agg(
            (_mean_per_example(square("residual")) + F.max("penalty")).alias(
                "objective"
            ),
            F.max("slope").alias("slope"),
            (
                _mean_per_example(square(dot("features", "gradient")))
                + lam * F.max("slope")
            ).alias("curvature"),
        )
    )
    slope = col("slope")
    curvature = col("curvature")
    max_step = try_divide((1 - SUFFICIENT_DECREASE) * slope, curvature)
    n_backtracks = greatest(ceil(log(max_step) / math.log(STEP_SHRINK)), lit(0))
    step = F.pow(STEP_SHRINK, n_backtracks)
    objective_after = col("objective") - step * (slope - step * curvature)
    return quadratics.select(
        "model_id",
        sqrt(slope).alias("grad_norm"),
        (sqrt(slope) < eps).alias("converged"),
        step.alias("step"),
        greatest(objective_after, lit(0.0)).alias("objective_after"),
    )


def gradient_check(
    examples: DataFrame, coefficients: Sequence[float], lam: float, delta: float
) -> DataFrame:
    """Compare the gradient to its forward difference as ``(feature_idx, analytic, estimate, gap)``.

    Increasing one coefficient by ``delta`` decreases a row's residual by ``delta`` times that
    feature, so a single pass computes the change in the objective for every coefficient.
    """
    residual = col("residual")
    feature = col("feature")
    perturbed_residual = residual - delta * feature
    means = measure(
        squared_error(examples, coefficients)
        .select("residual", explode_features())
        .groupBy("feature_idx")
        .agg(
            avg(-2 * residual * feature).alias("error_slope"),
            avg(square(perturbed_residual) - square(residual)).alias("error_rise"),
        )
    )
    if not means.n_rows:
        raise EmptyInputError("there is no usable example to check the gradient on")
    beta = get(vector_literal(coefficients), col("feature_idx"))
    analytic = col("error_slope") + 2 * lam * beta
    estimate = (col("error_rise") + lam * (square(beta + delta) - square(beta))) / delta
    return means.rows.select(
        "feature_idx",
        analytic.alias("analytic"),
        estimate.alias("estimate"),
        F.abs(estimate - analytic).alias("gap"),
    )


def _compute_gradient_entries(
    examples: DataFrame, models: DataFrame, lam: float
) -> DataFrame:
    """Return each gradient entry's ``value`` and ``coefficient``, and the feature and label RMS."""
    coefficient = F.max(get("coefficients", col("feature_idx")))
    value = (
        _mean_per_example(-2 * col("residual") * col("feature")) + 2 * lam * coefficient
    )
    return (
        _compute_residuals(examples, models.select("model_id", "coefficients"))
        .select("*", explode_features())
        .groupBy("model_id", "feature_idx")
        .agg(
            value.alias("value"),
            coefficient.alias("coefficient"),
            sqrt(_mean_per_example(square("feature"))).alias("size"),
            sqrt(_mean_per_example(square("label"))).alias("label_size"),
        )
    )


def _compute_residuals(
    examples: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join examples to models on width and add ``residual``. Condensing keeps the fan-out small."""
    rows = examples.select(
        *by,
        row_count(examples).alias(ROW_COUNT),
        "features",
        "label",
        size("features").alias("width"),
    )
    joined = balanced_join(
        rows, models.withColumn("width", size("coefficients")), "width"
    )
    return joined.withColumn("residual", col("label") - dot("features", "coefficients"))


def _mean_per_example(value: Column) -> Column:
    return F.sum(value) / F.sum(ROW_COUNT)


def _l2_penalty(coefficients: str, lam: float) -> Column:
    return (lam * dot(coefficients, coefficients)).alias("penalty")
