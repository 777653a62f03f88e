"""Read labeled examples from tables or headerless CSV files (features first, label last)."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, element_at, lit, size, when

from termfit.errors import EmptyInputError
from termfit.functions.numbers import all_finite, is_finite, parse_decimals
from termfit.functions.vectors import is_vector
from termfit.sources.rejects import DEFAULT_REJECT_POLICY, RejectPolicy
from termfit.sources.text_files import Paths, is_parquet, read_lines, split_paths

OK = "ok"
BAD_NUMBER = "bad_number"
BAD_WIDTH = "bad_width"


def filter_valid_examples(examples: DataFrame, width: int) -> DataFrame:
    """Return the rows with a finite ``label`` and exactly ``width`` finite ``features``."""
    return examples.where(_is_valid_example(width))


def infer_width_from_lines(lines: DataFrame) -> int | None:
    """Return the most common feature count among all-numeric lines, or the smallest on a tie.

    Using the mode prevents one malformed line from determining the width of the whole input.
    Returns None if no line has both a feature and a label.
    """
    return _most_common_width(_with_width(lines))


def parse_example_lines(lines: DataFrame, width: int | None) -> DataFrame:
    """Parse raw lines, adding ``status``, ``features`` and ``label`` columns.

    The status is ``bad_number`` if any field is not a finite decimal, or else ``bad_width`` if the
    feature count differs from ``width``. Features and label are null unless the status is ``ok``.
    """
    status = (
        when(col("_width").isNull(), BAD_NUMBER)
        .when(col("_width") == lit(width), OK)
        .otherwise(BAD_WIDTH)
    )
    return (
        _with_width(lines)
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            when(is_ok(), F.slice("_numbers", 1, width or 0)).alias("features"),
            when(is_ok(), element_at("_numbers", -1)).alias("label"),
        )
    )


def parse_example_lines_with_policy(
    lines: DataFrame, width: int | None, rejects: RejectPolicy
) -> DataFrame:
    """Parse raw lines and apply a reject policy. Only invalid lines keep their ``line_text``."""
    parsed = parse_example_lines(lines, width)
    parsed = parsed.withColumn("line_text", when(~is_ok(), col("line_text")))
    return rejects.screen(parsed, is_ok(), "example lines")


def detect_width(spark: SparkSession, *inputs: Paths) -> int:
    """Return the most common feature count across the given CSV or Parquet inputs."""

    def read_widths(paths: Paths) -> DataFrame:
        if is_parquet(spark, paths):
            return _table(spark, paths).select(size("features").alias("_width"))
        return _with_width(read_lines(spark, paths)).select("_width")

    width = _most_common_width(reduce(DataFrame.union, map(read_widths, inputs)))
    if width is None:
        raise EmptyInputError(f"no usable example in {', '.join(map(str, inputs))}")
    return width


def read_examples(
    spark: SparkSession,
    paths: Paths,
    width: int | None = None,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
) -> DataFrame:
    """Read CSV or Parquet input as ``(features, label)``. Pass ``width`` to avoid an extra scan."""
    width = width or detect_width(spark, paths)
    if is_parquet(spark, paths):
        examples = rejects.screen(
            _table(spark, paths), _is_valid_example(width), "examples"
        )
        return filter_valid_examples(examples, width)
    parsed = parse_example_lines_with_policy(read_lines(spark, paths), width, rejects)
    return parsed.where(is_ok()).select("features", "label")


def is_ok() -> Column:
    """Return a predicate that is true for parsed lines with status ``ok``."""
    return col("status") == OK


def _with_width(lines: DataFrame) -> DataFrame:
    width = when(all_finite("_numbers"), size("_numbers") - 1)
    return lines.withColumn("_numbers", parse_decimals("line_text")).withColumn(
        "_width", width
    )


def _most_common_width(widths: DataFrame) -> int | None:
    counts = widths.groupBy("_width").count()
    most_common = counts.orderBy(
        (col("_width") > 0).desc(), desc("count"), "_width"
    ).first()
    return (most_common["_width"] or None) if most_common else None


def _is_valid_example(width: int) -> Column:
    return is_finite("label") & is_vector("features", width)


def _table(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.parquet(*split_paths(paths)).select("features", "label")
