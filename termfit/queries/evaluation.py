"""Queries for example validation, model storage and model evaluation."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termfit.operators import loss, predictions, validation
from termfit.operators.condense import condense
from termfit.plans.checkpoints import new_work_dir
from termfit.plans.ordering import split_into_ranges
from termfit.queries.shared_sql import EXAMPLE_LINES_SQL, EXAMPLES_SQL, SAVES_SQL
from termfit.sources import tables
from termfit.sources.coefficients import explode_coefficients, parse_valid_models
from termfit.sources.filesystem import save_table
from termfit.sources.model_store import ModelStore
from termfit.sources.tables import EXAMPLE_WIDTH, load_table

# Arbitrary but deterministic coefficients, far from any optimum, for inspecting gradients.
PROBE_COEFFICIENTS = [math.sin(j) for j in range(EXAMPLE_WIDTH)]

EXAMPLE_SHAPE_SQL = """
SELECT data_split, coalesce(len(features), -1)::INT AS n_features, count(*) AS n_rows,
       count(*) FILTER (isfinite(label)
           AND len(list_filter(features, lambda v: isfinite(v))) = len(features)) AS n_finite
FROM examples GROUP BY ALL"""


def example_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples by split and feature count to expose ragged rows and non-finite values."""
    return validation.example_shape(
        load_table(spark, data_dir, "examples"), ["data_split"]
    )


VALIDATE_EXAMPLE_FILES_SQL = f"""
WITH {EXAMPLE_LINES_SQL}
SELECT file_path, count(*) AS n_lines, count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'bad_width') AS n_bad_width,
       min(line_id) FILTER (status <> 'ok') AS first_bad_line, bool_and(status = 'ok') AS is_sound
FROM csv_rows GROUP BY file_path"""


def validate_example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file is valid for strict training, and its first invalid line."""
    lines = load_table(spark, data_dir, "example_lines").withColumnRenamed(
        "file_path", "path"
    )
    return validation.validate_example_files(lines).withColumnRenamed(
        "path", "file_path"
    )


STORED_MODELS_SQL = f"""
WITH {SAVES_SQL}
SELECT beta_path, (generate_subscripts(beta, 1) - 1)::INT AS feature_idx, model_id,
       unnest(beta) AS value
FROM (SELECT * FROM saves QUALIFY model_id = max(model_id) OVER (PARTITION BY beta_path))"""


def stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid models into a store in three batches, export it and return its coefficients."""
    work_dir = new_work_dir(spark, "model-store")
    store = ModelStore(spark, f"{work_dir}/store")
    for batch in split_into_ranges(
        tables.load_raw_models(spark, data_dir), "model_id", n_slices=3
    ):
        store.upsert(parse_valid_models(batch))
    store.export(f"{work_dir}/files")
    return explode_coefficients(store.read()).select(
        "beta_path", "feature_idx", "model_id", "value"
    )


PREDICT_SQL = f"""
WITH {EXAMPLES_SQL}
SELECT example_id, model_id, list_dot_product(x, beta) AS prediction FROM checked, latest"""


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every example with the latest model and save the predictions."""
    model_id, coefficients = tables.load_latest_model(spark, data_dir)
    scored = predictions.predict(load_table(spark, data_dir, "examples"), coefficients)
    model_id_col = lit(model_id).cast("bigint").alias("model_id")
    output_dir = new_work_dir(spark, "predictions")
    return save_table(
        scored.select("example_id", model_id_col, "prediction"), output_dir
    )


SQUARED_ERROR_SQL = f"""
WITH {EXAMPLES_SQL}
SELECT example_id, residual, residual * residual AS squared_error FROM latest_residuals"""


def squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid example's residual and squared error under the latest model."""
    _, coefficients = tables.load_latest_model(spark, data_dir)
    errors = predictions.squared_error(
        load_table(spark, data_dir, "examples"), coefficients
    )
    return errors.select("example_id", "residual", "squared_error")


ROW_GRADIENT_SQL = f"""
WITH {EXAMPLES_SQL}, probe AS (SELECT [sin(j) FOR j IN range({EXAMPLE_WIDTH})] AS beta)
SELECT example_id, (generate_subscripts(x, 1) - 1)::INT AS feature_idx,
       -2 * (label - list_dot_product(x, beta)) * unnest(x) AS value
FROM usable, probe"""


def row_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-example gradient at ``PROBE_COEFFICIENTS``."""
    examples = load_table(spark, data_dir, "examples")
    return predictions.row_gradient(examples, "example_id", PROBE_COEFFICIENTS)


MEAN_SQUARED_ERROR_SQL = f"""
WITH {EXAMPLES_SQL}
SELECT data_split, model_id, count(*) AS n_rows, avg(residual * residual) AS mse
FROM residuals GROUP BY ALL"""


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's MSE on each data split."""
    condensed = condense(
        tables.load_examples(spark, data_dir), EXAMPLE_WIDTH, ["data_split"]
    )
    return loss.mean_squared_error(
        condensed, tables.load_models(spark, data_dir), ["data_split"]
    )


RIDGE_OBJECTIVE_SQL = f"""
WITH {EXAMPLES_SQL}
SELECT model_id, count(*) AS n_rows, avg(residual * residual) AS mse,
       mse + any_value(list_dot_product(beta, beta)) AS objective
FROM residuals GROUP BY model_id"""


def ridge_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's MSE and ridge objective (``lam=1``) over all examples."""
    return loss.ridge_objective(*_load_examples_and_models(spark, data_dir), lam=1.0)


RIDGE_GRADIENT_SQL = f"""
WITH {EXAMPLES_SQL}
SELECT model_id, j::INT AS feature_idx, avg(-2 * residual * x[j + 1] + 2 * beta[j + 1]) AS value
FROM residuals, range({EXAMPLE_WIDTH}) AS features(j) GROUP BY ALL"""


def ridge_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the ridge objective (``lam=1``) for each saved model."""
    return loss.ridge_gradient(*_load_examples_and_models(spark, data_dir), lam=1.0)


GRADIENT_NORM_SQL = f"""
SELECT model_id, sqrt(sum(value * value)) AS grad_norm, grad_norm < 0.01 AS converged
FROM ({RIDGE_GRADIENT_SQL}) GROUP BY model_id"""


def gradient_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's gradient norm and convergence status (``lam=1``)."""
    return loss.gradient_norm(ridge_gradient(spark, data_dir))


LINE_SEARCH_SQL = f"""
WITH {EXAMPLES_SQL},
slopes AS (
    SELECT model_id, j, avg(-2 * residual * x[j + 1]) AS slope
    FROM residuals, range({EXAMPLE_WIDTH}) AS features(j) GROUP BY ALL),
gradients AS (
    SELECT model_id, list(slope ORDER BY j) AS gradient, sqrt(sum(slope * slope)) AS grad_norm
    FROM slopes GROUP BY model_id),
moves AS MATERIALIZED (
    SELECT model_id, grad_norm, residual, list_dot_product(x, gradient) AS move
    FROM residuals JOIN gradients USING (model_id)),
trials AS (
    SELECT model_id, grad_norm, pow(0.6::DOUBLE, n) AS step, avg(residual * residual) AS objective,
           avg(pow(residual + pow(0.6::DOUBLE, n) * move, 2)) AS objective_after
    FROM moves, range(100) AS shrinks(n) GROUP BY ALL)
SELECT model_id, grad_norm, grad_norm < 0.01 AS converged, step, objective_after
FROM trials WHERE objective_after <= objective - 0.2 * step * grad_norm * grad_norm
QUALIFY step = max(step) OVER (PARTITION BY model_id)"""


def line_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next step size of unregularized gradient descent for each saved model."""
    return loss.line_search(*_load_examples_and_models(spark, data_dir), lam=0.0)


def gradient_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare analytic and forward-difference gradients at ``PROBE_COEFFICIENTS`` (``lam=1``)."""
    examples = load_table(spark, data_dir, "examples")
    return loss.gradient_check(examples, PROBE_COEFFICIENTS, lam=1.0, delta=1e-9)


MODEL_RANKING_BY_SITE_SQL = f"""
WITH {EXAMPLES_SQL}
SELECT site_id, model_id, count(*) AS n_rows, avg(residual * residual) AS mse,
       (row_number() OVER (PARTITION BY site_id ORDER BY round(mse, 6), model_id))::INT AS rank
FROM residuals WHERE data_split = 'test' AND site_id IS NOT NULL GROUP BY site_id, model_id"""


def model_ranking_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by test MSE for each site."""
    test_examples = _filter_non_null_sites(tables.load_examples(spark, data_dir)).where(
        tables.in_split("test")
    )
    condensed = condense(test_examples, EXAMPLE_WIDTH, ["site_id"])
    return loss.rank_models(condensed, tables.load_models(spark, data_dir), ["site_id"])


WORST_ERRORS_BY_SITE_SQL = f"""
WITH {EXAMPLES_SQL},
errors AS (
    SELECT DISTINCT site_id, example_id, residual * residual AS squared_error
    FROM latest_residuals WHERE site_id IS NOT NULL)
SELECT site_id,
       (row_number() OVER (
           PARTITION BY site_id ORDER BY round(squared_error, 6) DESC, example_id))::INT AS rank,
       example_id, squared_error
FROM errors QUALIFY rank <= 20"""


def worst_errors_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 examples per site with the largest squared error under the latest model."""
    _, coefficients = tables.load_latest_model(spark, data_dir)
    examples = _filter_non_null_sites(load_table(spark, data_dir, "examples"))
    return predictions.worst_errors(examples, "example_id", coefficients, ["site_id"])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the latest model's absolute error for each site."""
    _, coefficients = tables.load_latest_model(spark, data_dir)
    examples = _filter_non_null_sites(load_table(spark, data_dir, "examples"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return predictions.error_quantiles(examples, coefficients, quantiles, ["site_id"])


def _load_examples_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    evaluation_rows = loss.prepare_evaluation_rows(
        tables.load_examples(spark, data_dir), EXAMPLE_WIDTH
    )
    return evaluation_rows, tables.load_models(spark, data_dir)


def _filter_non_null_sites(examples: DataFrame) -> DataFrame:
    return examples.where(col("site_id").isNotNull())
