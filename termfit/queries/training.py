"""Queries that train ridge regression models on feature vectors and text."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc

from termfit.operators.predictions import predict_by_group
from termfit.plans.checkpoints import new_work_dir
from termfit.sources import tables
from termfit.sources.coefficients import explode_coefficients, write_coefficients
from termfit.sources.examples import filter_valid_examples
from termfit.sources.filesystem import save_table
from termfit.sources.tables import EXAMPLE_WIDTH, load_table
from termfit.training import many, minibatch, ridge
from termfit.training.descent import Settings
from termfit.training.resume import train_resumably
from termfit.training.ridge import coefficient_table, with_fit_metrics
from termfit.training.text_model import TextRegression, mean_labels

EMBEDDING_WIDTH = 64
WIDE_WIDTH = 2000
PENALIZED = Settings(lam=1.0)
SWEEP_LAMS = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)
VALIDATION_LAMS = (0.0, 0.01, 0.1, 1.0)
N_FOLDS = 5
RATING_LAM = 0.001


def ridge_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge model that predicts labels from embeddings, using the default settings."""
    embeddings = load_table(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "features"
    )
    fit = ridge.ridge_train(
        filter_valid_examples(embeddings, EMBEDDING_WIDTH), EMBEDDING_WIDTH
    )
    return with_fit_metrics(coefficient_table(spark, value=fit.coefficients), fit)


def training_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the default settings and return the metrics for each update."""
    start_time = time.monotonic()
    fit = ridge.ridge_train(
        tables.load_training_examples(spark, data_dir), EXAMPLE_WIDTH
    )
    return ridge.training_trace(spark, fit, start_time)


def ridge_train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the default settings, pause after three updates and resume from saved state."""
    examples = tables.load_training_examples(spark, data_dir)
    run_dir = new_work_dir(spark, "run")
    train_resumably(examples, EXAMPLE_WIDTH, run_dir, pause_after=3)
    state = train_resumably(examples, EXAMPLE_WIDTH, run_dir)
    return coefficient_table(spark, value=state.coefficients).withColumns(
        {"updates": lit(state.updates), "grad_norm": lit(state.grad_norm)}
    )


def ridge_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start training from the latest saved model and save the result."""
    model_id, initial_coefficients = tables.load_latest_model(spark, data_dir)
    fit = ridge.ridge_train(
        tables.load_training_examples(spark, data_dir),
        EXAMPLE_WIDTH,
        start=initial_coefficients,
    )
    write_coefficients(spark, fit.coefficients, new_work_dir(spark, "beta"))
    return coefficient_table(spark, value=fit.coefficients).withColumns(
        {"model_id": _bigint(model_id), "updates": lit(fit.updates)}
    )


def ridge_exact_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact solution for lambda = 1, which early-stopped descent only approximates."""
    training_set = ridge.build_training_set(
        tables.load_training_examples(spark, data_dir), EXAMPLE_WIDTH
    )
    return coefficient_table(spark, value=training_set.minimize(PENALIZED.lam))


def ridge_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on standardized features and save the model with its scaling parameters."""
    examples = tables.load_training_examples(spark, data_dir)
    scaled = ridge.ridge_train_scaled(examples, EXAMPLE_WIDTH, PENALIZED)
    model = coefficient_table(
        spark,
        center=scaled.centers,
        spread=scaled.spreads,
        value=scaled.fit.coefficients,
    )
    return save_table(model, new_work_dir(spark, "scaled-model"))


def ridge_train_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on thousands of features, which may outnumber the examples."""
    examples = filter_valid_examples(
        load_table(spark, data_dir, "wide_examples"), WIDE_WIDTH
    )
    fit = ridge.ridge_train(examples, WIDE_WIDTH, PENALIZED)
    write_coefficients(spark, fit.coefficients, new_work_dir(spark, "beta"))
    return coefficient_table(spark, value=fit.coefficients).withColumns(
        {"updates": lit(fit.updates), "objective": lit(fit.objective)}
    )


def ridge_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on random mini-batches to within 0.5% of the optimum and save the model."""
    examples = tables.load_training_examples(spark, data_dir)
    fit = minibatch.ridge_minibatch(examples, EXAMPLE_WIDTH, PENALIZED.lam)
    write_coefficients(spark, fit.coefficients, new_work_dir(spark, "beta"))
    return coefficient_table(spark, value=fit.coefficients).withColumns(
        {"objective": lit(fit.objective), "n_rows": _bigint(fit.n_rows)}
    )


def ridge_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per site and save them all in a single table."""
    return explode_coefficients(_train_site_models(spark, data_dir))


def predict_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test example with its site's saved model, if one exists."""
    test_examples = load_table(spark, data_dir, "examples").where(
        tables.in_split("test")
    )
    predictions = predict_by_group(
        test_examples, _train_site_models(spark, data_dir), ["site_id"]
    )
    return predictions.select("example_id", "site_id", "prediction")


def site_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of each per-site model with that of a pooled model."""
    examples = tables.load_examples(spark, data_dir)
    train, test = (
        examples.where(tables.in_split(split)) for split in ("train", "test")
    )
    return many.compare_with_pooled(train, test, EXAMPLE_WIDTH, ["site_id"], PENALIZED)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error for each lambda and save the best model."""
    examples = tables.load_examples(spark, data_dir).where(
        tables.in_split("train", "test")
    )
    fits = many.lambda_sweep(
        examples, EXAMPLE_WIDTH, tables.in_split("test"), SWEEP_LAMS
    )
    best_fit = fits.where("is_best").first()
    write_coefficients(spark, best_fit["coefficients"], new_work_dir(spark, "beta"))
    return fits.select("lam", "updates", "train_mse", "test_mse", "is_best")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by the test error after retraining without each feature."""
    examples = tables.load_examples(spark, data_dir).where(
        tables.in_split("train", "test")
    )
    return many.feature_ablation(examples, EXAMPLE_WIDTH, tables.in_split("test"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error for each lambda using five-fold cross-validation."""
    examples = tables.load_examples(spark, data_dir)
    fits = many.cross_validate(
        examples, EXAMPLE_WIDTH, "example_id", N_FOLDS, VALIDATION_LAMS
    )
    n_rows = col("n_test").alias("n_rows")
    mse = col("test_mse").alias("mse")
    return fits.select("lam", "fold", n_rows, "updates", mse)


def ridge_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model fit on all earlier data."""
    month = trunc(to_date("observed_at"), "month")
    fits = many.backtest(tables.load_examples(spark, data_dir), EXAMPLE_WIDTH, month)
    return fits.select(
        col("period").alias("month_start"),
        "n_train",
        "n_test",
        col("test_mse").alias("mse"),
    )


def text_ridge_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-term weights that predict ratings, using default gradient descent."""
    corpus = tables.load_corpus(spark, data_dir)
    ratings = _load_mean_ratings(spark, data_dir)
    model, updates = TextRegression(corpus, "file_id", ratings).descend()
    weights = model.save(new_work_dir(spark, "text-model")).terms.dropna(
        subset=["weight"]
    )
    return weights.select("term", "weight", lit(updates).alias("updates"))


def predict_file_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every file, holding one fold of the files out of training."""
    corpus = tables.load_corpus(spark, data_dir)
    ratings = _load_mean_ratings(spark, data_dir)
    is_held_out = col("file_id") % N_FOLDS == 0
    model = TextRegression(corpus, "file_id", ratings.where(~is_held_out)).minimize(
        RATING_LAM
    )
    predictions = model.save(new_work_dir(spark, "text-model")).predict(
        corpus, "file_id"
    )
    return predictions.join(ratings, "file_id", "left").select(
        "file_id",
        is_held_out.alias("held_out"),
        col("label").alias("rating"),
        "prediction",
    )


def _train_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = tables.load_training_examples(spark, data_dir).where(
        "site_id IS NOT NULL"
    )
    models = many.fit_groups(examples, EXAMPLE_WIDTH, ["site_id"], PENALIZED)
    return save_table(models, new_work_dir(spark, "site-models"))


def _load_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_labels(load_table(spark, data_dir, "file_ratings"), "file_id", "rating")


def _bigint(value: int) -> Column:
    return lit(value).cast("bigint")
