"""Data quality reports for input data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit, when

from termfit.functions.numbers import all_finite, is_finite
from termfit.plans.joins import balanced_join
from termfit.sources import examples as csv_examples
from termfit.sources.scores import parse_score_lines


def validate_score_files(lines: DataFrame) -> DataFrame:
    """Count lines, malformed lines, distinct terms and duplicate terms per score file.

    A file ``is_sound`` if all lines parse and terms are unique; duplicates multiply rows in a join.
    """
    has_term = col("term").isNotNull()
    n_lines = col("count")
    return (
        parse_score_lines(lines)
        .groupBy("score_path", "term")
        .count()
        .groupBy("score_path")
        .agg(
            F.sum(n_lines).alias("n_lines"),
            F.sum(when(has_term, 0).otherwise(n_lines)).alias("n_bad"),
            count_if(has_term).alias("n_terms"),
            count_if(has_term & (n_lines > 1)).alias("n_repeated"),
        )
        .withColumn("is_sound", (col("n_bad") == 0) & (col("n_repeated") == 0))
    )


def idf_coverage(tf: DataFrame, idf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count terms and occurrences missing from the IDF table, which TF-IDF would silently drop."""
    vocabulary = idf.select("term", lit(True).alias("is_known")).distinct()
    is_missing = col("is_known").isNull()
    return (
        balanced_join(tf, vocabulary, "term", keep_unmatched=True)
        .groupBy(*by)
        .agg(
            count("*").alias("n_terms"),
            count_if(is_missing).alias("n_missing_terms"),
            F.sum("tf").alias("n_occurrences"),
            F.sum(when(is_missing, col("tf")).otherwise(0)).alias(
                "n_missing_occurrences"
            ),
        )
    )


def validate_example_files(lines: DataFrame) -> DataFrame:
    """Report the line count, error counts by type and first invalid ``line_id`` per CSV file.

    ``lines`` is ``(path, line_id, line_text)``. The expected width is the mode across all files.
    """
    status = col("status")
    return (
        csv_examples.parse_example_lines(
            lines, csv_examples.infer_width_from_lines(lines)
        )
        .groupBy("path")
        .agg(
            count("*").alias("n_lines"),
            count_if(status == csv_examples.BAD_NUMBER).alias("n_bad_number"),
            count_if(status == csv_examples.BAD_WIDTH).alias("n_bad_width"),
            F.min(when(~csv_examples.is_ok(), col("line_id"))).alias("first_bad_line"),
        )
        .withColumn("is_sound", col("first_bad_line").isNull())
    )


def example_shape(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all rows and rows without null, NaN or infinity per width (-1 for a null array)."""
    width = coalesce(array_size("features"), lit(-1)).alias("n_features")
    return examples.groupBy(*by, width).agg(
        count("*").alias("n_rows"),
        count_if(all_finite("features") & is_finite("label")).alias("n_finite"),
    )
