"""Readers for the corpus queries' input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from termfit.sources.tables import ensure_parallelism

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use every core."""
    return ensure_parallelism(load(spark, data_dir, "documents"), "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages with enough partitions to use every core."""
    return ensure_parallelism(load(spark, data_dir, "pages"), "page_id")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled high quality and not labelled toxic."""
    labels = load(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
