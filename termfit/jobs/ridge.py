"""Ridge regression jobs: train models, evaluate saved coefficients and promote better models."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termfit.errors import EmptyInputError, InvalidSettingsError
from termfit.functions.numbers import round_for_comparison
from termfit.functions.vectors import vector_literal
from termfit.jobs.imports import import_examples
from termfit.operators.loss import prepare_evaluation_rows, mean_squared_error
from termfit.plans.checkpoints import checkpoint
from termfit.sources.coefficients import (
    read_coefficient_files,
    read_coefficients,
    write_coefficient_files,
    write_coefficients,
)
from termfit.sources.examples import detect_width, read_examples
from termfit.sources.filesystem import draft_of, require_absent
from termfit.sources.rejects import DEFAULT_REJECT_POLICY, RejectPolicy
from termfit.sources.text_files import Paths, read_lines
from termfit.training.descent import DEFAULTS, Fit, Settings, Update
from termfit.training.many import fit_runs
from termfit.training.ridge import TrainingSet, build_training_set

logger = logging.getLogger(__name__)

DEFAULT_BETA_PATH = "beta"


@dataclass(frozen=True)
class RidgeResult:
    """Result of :meth:`RidgeJob.run`. A field is None if its step (train or test) was skipped."""

    fit: Fit | None
    errors: DataFrame | None


class RidgeJob:
    """Train and test on headerless CSV files or Parquet tables. Either step may be omitted.

    Args:
        spark: The Spark session.
        train_paths: Paths to the training examples.
        test_paths: Paths to the test examples.
        width: The number of features; defaults to the most common count across all input files.
        partitions: Number of partitions for the examples; by default the input splits are kept.
        rejects: Policy for handling invalid lines and coefficient files.
    """

    def __init__(
        self,
        spark: SparkSession,
        train_paths: Paths | None = None,
        test_paths: Paths | None = None,
        *,
        width: int | None = None,
        partitions: int | None = None,
        rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
    ):
        inputs = [paths for paths in (train_paths, test_paths) if paths]
        if not inputs:
            raise InvalidSettingsError("give training data, test data or both")
        self._spark = spark
        self._train_paths = train_paths
        self._test_paths = test_paths
        self._partitions = partitions
        self._rejects = rejects
        self.width = width or detect_width(spark, *inputs)

    def imported(self, output_dir: str) -> "RidgeJob":
        """Convert the CSV files to tables in a new directory and return this job using them."""
        require_absent(self._spark, output_dir)
        rejects = self._rejects.beside(output_dir)
        inputs = {"train": self._train_paths, "test": self._test_paths}
        with draft_of(self._spark, output_dir) as staging_dir:
            for name in filter(inputs.get, inputs):
                lines = read_lines(self._spark, inputs[name])
                import_examples(lines, f"{staging_dir}/{name}", rejects, self.width)
        table_paths = (
            paths and [f"{output_dir}/{name}"] for name, paths in inputs.items()
        )
        return RidgeJob(
            self._spark,
            *table_paths,
            width=self.width,
            partitions=self._partitions,
            rejects=rejects,
        )

    def run(
        self,
        beta: str = DEFAULT_BETA_PATH,
        settings: Settings = DEFAULTS,
        overwrite: bool = False,
    ) -> RidgeResult:
        """Train if there is training data, then evaluate the saved model if there is test data."""
        fit = self.train(beta, settings, overwrite) if self._train_paths else None
        return RidgeResult(fit, self.test(beta) if self._test_paths else None)

    def train(
        self,
        beta: str = DEFAULT_BETA_PATH,
        settings: Settings = DEFAULTS,
        overwrite: bool = False,
    ) -> Fit:
        """Fit zero-initialized coefficients, logging each update, and save them as a single line."""
        require_absent(self._spark, beta, unless_file=overwrite)
        fit = self._fit(settings, self._rejects.beside(beta))
        write_coefficients(self._spark, fit.coefficients, beta, overwrite)
        return fit

    def test(self, beta: Paths = DEFAULT_BETA_PATH) -> DataFrame:
        """Return ``(path, n_rows, mse)`` for each coefficient file matching the feature count."""
        return self._file_errors(self._test_rows(self._rejects), beta)

    def promote(
        self, beta: Paths = DEFAULT_BETA_PATH, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Train a candidate model and overwrite each coefficient file that it outperforms.

        The candidate must have a lower test MSE at six decimal places. Files with a different
        feature count are left unchanged. Returns ``(path, mse_before, replaced, mse_after)``,
        where ``mse_after`` is computed from the reloaded files.
        """
        test_df = self._test_rows(self._rejects)
        candidate = self._fit(settings, self._rejects).coefficients
        model = self._spark.range(1).select("id", vector_literal(candidate))
        mse = mean_squared_error(
            test_df, model.toDF("model_id", "coefficients")
        ).first()["mse"]

        replaced = (round_for_comparison(lit(mse)) < round_for_comparison("mse")).alias(
            "replaced"
        )
        before_df = self._file_errors(test_df, beta)
        before_df = checkpoint(
            before_df.select("path", col("mse").alias("mse_before"), replaced)
        )
        for row in before_df.where("replaced").toLocalIterator():
            write_coefficients(self._spark, candidate, row["path"], overwrite=True)
        after_df = self._file_errors(test_df, beta).select(
            "path", col("mse").alias("mse_after")
        )
        return before_df.join(after_df, "path")

    def run_many(self, runs: DataFrame, output_dir: str) -> DataFrame:
        """Train, save, reload and evaluate a model for each ``(run_id, lam, max_iter, eps)`` row.

        Each dataset is read once and shared by all runs. Returns ``(run_id, k, converged,
        grad_norm, test_mse)``, with nulls for runs with invalid settings.
        """
        require_absent(self._spark, output_dir)
        rejects = self._rejects.beside(output_dir)
        training_set = self._training_set(rejects)
        fits = checkpoint(fit_runs(training_set, runs))
        write_coefficient_files(fits, "run_id", output_dir)

        models = read_coefficient_files(self._spark, "run_id", output_dir)
        models = models.withColumnRenamed("run_id", "model_id")
        mse_df = mean_squared_error(self._test_rows(rejects), models)
        mse_df = mse_df.select(
            col("model_id").alias("run_id"), col("mse").alias("test_mse")
        )
        results = fits.drop("coefficients").join(mse_df, "run_id")
        return runs.select("run_id").join(results, "run_id", "left")

    def _fit(self, settings: Settings, rejects: RejectPolicy) -> Fit:
        start_time = time.monotonic()

        def log_progress(iteration: int, update: Update) -> None:
            metrics = (
                iteration,
                update.clock - start_time,
                update.objective,
                update.grad_norm,
            )
            logger.info(
                "update %d after %.3f s: objective %.9g, gradient norm %.9g", *metrics
            )

        return self._training_set(rejects).fit(settings, progress=log_progress)

    def _training_set(self, rejects: RejectPolicy) -> TrainingSet:
        with rejects.in_one_pass() as one_pass_policy:
            return build_training_set(
                self._read(self._train_paths, one_pass_policy), self.width
            )

    def _test_rows(self, rejects: RejectPolicy) -> DataFrame:
        with rejects.in_one_pass() as one_pass_policy:
            return prepare_evaluation_rows(
                self._read(self._test_paths, one_pass_policy), self.width
            )

    def _file_errors(self, test_df: DataFrame, beta: Paths) -> DataFrame:
        models = read_coefficients(self._spark, beta, self.width, self._rejects)
        mse_df = mean_squared_error(
            test_df, models.withColumnRenamed("path", "model_id")
        )
        return mse_df.withColumnRenamed("model_id", "path")

    def _read(self, paths: Paths | None, rejects: RejectPolicy) -> DataFrame:
        if not paths:
            raise EmptyInputError("this step needs data that the job was not given")
        examples = read_examples(self._spark, paths, self.width, rejects)
        return examples.repartition(self._partitions) if self._partitions else examples
