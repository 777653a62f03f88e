"""Loaders for the built-in queries' Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from termfit.sources.coefficients import get_latest_model, parse_valid_models
from termfit.sources.examples import filter_valid_examples
from termfit.sources.filesystem import FileListing

EXAMPLE_WIDTH = 50

_LARGEST_ROW_GROUP_BYTES = 2**30

# Timestamps are UTC stored as timestamp_ntz, so dates do not depend on the session time zone.
SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "corpus_files": (
        "file_id bigint, file_path string, folder string, body string, modified_at timestamp_ntz"
    ),
    "corpus_changes": (
        "change_id bigint, file_id bigint, is_deleted boolean, folder string, body string, "
        "changed_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "file_pairs": "file_a bigint, file_b bigint",
    "file_ratings": "file_id bigint, rating double, rated_at timestamp_ntz",
    "search_texts": "search_id bigint, search_text string",
    "score_lines": "line_id bigint, score_path string, kind string, line_text string",
    "score_pairs": "path_a string, path_b string",
    "example_lines": "line_id bigint, file_path string, data_split string, line_text string",
    "examples": (
        "example_id bigint, site_id bigint, data_split string, features array<double>, "
        "label double, observed_at timestamp_ntz"
    ),
    "wide_examples": "sample_id bigint, features array<float>, label double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "beta_files": "model_id bigint, beta_path string, beta_text string",
    "fit_runs": "run_id bigint, lam double, max_iter int, eps double",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it may have too few row groups to use every core.

    Parquet row groups are not splittable, so a table with few files may be read by only one or two
    tasks. A shuffle pays off before expensive per-row work. Larger tables are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    listing = FileListing(df)
    n_row_groups = max(listing.n_files, listing.n_bytes / _LARGEST_ROW_GROUP_BYTES)
    return df if n_row_groups >= n_cores else df.repartition(n_cores, key)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents as ``(doc_id, text)``."""
    return ensure_parallelism(load_table(spark, data_dir, "documents"), "doc_id")


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus as ``(file_id, folder, text)``."""
    return as_corpus(
        ensure_parallelism(load_table(spark, data_dir, "corpus_files"), "file_id")
    )


def as_corpus(files: DataFrame) -> DataFrame:
    """Convert corpus files to documents. A null folder becomes ``""``, the corpus root."""
    folder = coalesce("folder", lit("")).alias("folder")
    return files.select("file_id", folder, col("body").alias("text"))


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed of writes and deletes."""
    return as_changes(load_table(spark, data_dir, "corpus_changes"))


def as_changes(feed: DataFrame) -> DataFrame:
    """Rename the change feed's ``body`` column to ``text``."""
    return feed.withColumnRenamed("body", "text")


def load_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search texts as ``(search_id, text)``."""
    return load_table(spark, data_dir, "search_texts").withColumnRenamed(
        "search_text", "text"
    )


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of saved score files."""
    return ensure_parallelism(load_table(spark, data_dir, "score_lines"), "line_id")


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid examples from both splits."""
    return filter_valid_examples(load_table(spark, data_dir, "examples"), EXAMPLE_WIDTH)


def load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid examples from the training split."""
    return load_examples(spark, data_dir).where(in_split("train"))


def in_split(*names: str) -> Column:
    """Return a predicate matching rows in any of the named splits."""
    return col("data_split").isin(*names)


def load_raw_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all coefficient files, including malformed ones, as ``(model_id, beta_path, text)``."""
    return load_table(spark, data_dir, "beta_files").withColumnRenamed(
        "beta_text", "text"
    )


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid saved models that match the examples' feature width."""
    return parse_valid_models(load_raw_models(spark, data_dir), EXAMPLE_WIDTH)


def load_latest_model(spark: SparkSession, data_dir: str) -> tuple[int, list[float]]:
    """Return the id and coefficients of the latest model matching the examples' feature width."""
    return get_latest_model(load_raw_models(spark, data_dir), EXAMPLE_WIDTH)
