"""Read and write coefficient files: one model per file, as one line of comma-separated decimals.

In a DataFrame, a model is a row with an ``array<double>`` column ``coefficients``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, posexplode, when

from termfit.errors import EmptyInputError
from termfit.functions.numbers import all_finite, format_decimals, parse_decimals
from termfit.functions.vectors import is_vector
from termfit.sources.filesystem import require_absent, write_small_file
from termfit.sources.rejects import DEFAULT_REJECT_POLICY, RejectPolicy
from termfit.sources.text_files import Paths, read_corpus


def parse_saved_models(saved_models: DataFrame, width: int | None = None) -> DataFrame:
    """Parse the file contents in ``text`` into a new ``coefficients`` column.

    The column is null unless all values are finite decimals and their count matches ``width``,
    if given.
    """
    is_valid = all_finite("_numbers") if width is None else is_vector("_numbers", width)
    return saved_models.withColumn("_numbers", parse_decimals("text")).select(
        *saved_models.columns, when(is_valid, col("_numbers")).alias("coefficients")
    )


def parse_valid_models(saved_models: DataFrame, width: int | None = None) -> DataFrame:
    """Return the valid saved models, replacing ``text`` with the parsed ``coefficients``."""
    return _filter_valid_models(parse_saved_models(saved_models, width))


def get_latest_model(saved_models: DataFrame, width: int) -> tuple[int, list[float]]:
    """Return the highest ``model_id`` among valid models of this width, and its coefficients."""
    latest = parse_valid_models(saved_models, width).orderBy(desc("model_id")).first()
    if latest is None:
        raise EmptyInputError(f"no saved model has {width} finite coefficients")
    return latest["model_id"], latest["coefficients"]


def read_coefficients(
    spark: SparkSession,
    paths: Paths,
    width: int | None = None,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
) -> DataFrame:
    """Read coefficient files as ``(path, coefficients)``, rejecting corrupt or wrong-width ones."""
    parsed = parse_saved_models(read_corpus(spark, paths), width)
    is_valid = col("coefficients").isNotNull()
    return _filter_valid_models(rejects.screen(parsed, is_valid, "coefficient files"))


def write_coefficients(
    spark: SparkSession,
    coefficients: Sequence[float],
    path: str,
    overwrite: bool = False,
) -> None:
    """Write one model at full precision, optionally overwriting an existing file."""
    line = ",".join(repr(float(value)) for value in coefficients)
    write_small_file(spark, path, line + "\n", overwrite)


def write_coefficient_files(models: DataFrame, key_col: str, path: str) -> None:
    """Write one file per model, partitioned by ``key_col``, which must be a unique id."""
    require_absent(models.sparkSession, path)
    lines = models.select(key_col, format_decimals(col("coefficients")).alias("value"))
    lines.write.partitionBy(key_col).text(path)


def read_coefficient_files(spark: SparkSession, key_col: str, path: str) -> DataFrame:
    """Read the output of :func:`write_coefficient_files` as ``(<key_col>, coefficients)``."""
    lines = spark.read.schema(f"value string, {key_col} bigint").text(path)
    return parse_valid_models(lines.select(key_col, col("value").alias("text")))


def explode_coefficients(
    models: DataFrame, vector_col: str = "coefficients"
) -> DataFrame:
    """Explode an array into zero-based ``feature_idx`` and ``value``, preserving column order."""
    exploded = posexplode(vector_col).alias("feature_idx", "value")
    return models.select(
        *(exploded if name == vector_col else name for name in models.columns)
    )


def _filter_valid_models(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("coefficients").isNotNull()).drop("text")
