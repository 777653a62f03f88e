"""Registry of streaming jobs, mapping each job name to its source table and factory.

The inbox directory receives Parquet files with the schema of a table in ``termfit.sources.tables``.
Static inputs, such as the base corpus or the saved models, are loaded from a data directory
containing those tables.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termfit.errors import InvalidSettingsError
from termfit.sources import tables
from termfit.sources.tables import EXAMPLE_WIDTH
from termfit.streaming import corpus, examples
from termfit.streaming.base import FILES_PER_BATCH, StreamJob, read_parquet_stream

ALERT_THRESHOLD = 0.1


@dataclass(frozen=True)
class StreamSpec:
    """A stream's source table, job factory ``(spark, folder, data_dir)`` and input transform."""

    table: str
    open_job: Callable[[SparkSession, str, str], StreamJob]
    shape: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _create_term_frequency_job(
    spark: SparkSession, folder: str, data_dir: str
) -> StreamJob:
    return corpus.RunningTermFrequency(spark, folder)


def _idf(spark: SparkSession, folder: str, data_dir: str) -> StreamJob:
    return corpus.RunningIdf(spark, folder, tables.load_corpus(spark, data_dir))


def _create_daily_top_terms_job(
    spark: SparkSession, folder: str, data_dir: str
) -> StreamJob:
    return corpus.DailyTopTerms(spark, folder)


def _keywords(spark: SparkSession, folder: str, data_dir: str) -> StreamJob:
    return corpus.KeywordTagger(spark, folder, tables.load_corpus(spark, data_dir))


def _create_search_matches_job(
    spark: SparkSession, folder: str, data_dir: str
) -> StreamJob:
    static_dfs = tables.load_corpus(spark, data_dir), tables.load_searches(
        spark, data_dir
    )
    return corpus.SearchAlerts(spark, folder, *static_dfs, ALERT_THRESHOLD)


def _create_predict_job(spark: SparkSession, folder: str, data_dir: str) -> StreamJob:
    return examples.Scorer(spark, folder, *tables.load_latest_model(spark, data_dir))


def _create_daily_mse_job(spark: SparkSession, folder: str, data_dir: str) -> StreamJob:
    _, coefficients = tables.load_latest_model(spark, data_dir)
    return examples.DailyError(spark, folder, coefficients)


def _create_ridge_refit_job(
    spark: SparkSession, folder: str, data_dir: str
) -> StreamJob:
    return examples.RidgeRefit(spark, folder, EXAMPLE_WIDTH)


def _create_online_descent_job(
    spark: SparkSession, folder: str, data_dir: str
) -> StreamJob:
    return examples.OnlineDescent(spark, folder, EXAMPLE_WIDTH)


def _filter_training_split(rows: DataFrame) -> DataFrame:
    return rows.where(tables.in_split("train"))


STREAMS = {
    "term_frequency": StreamSpec(
        "corpus_files", _create_term_frequency_job, tables.as_corpus
    ),
    "idf": StreamSpec("corpus_changes", _idf, tables.as_changes),
    "daily_top_terms": StreamSpec(
        "corpus_changes", _create_daily_top_terms_job, tables.as_changes
    ),
    "keywords": StreamSpec("corpus_changes", _keywords, tables.as_changes),
    "search_matches": StreamSpec(
        "corpus_changes", _create_search_matches_job, tables.as_changes
    ),
    "predict": StreamSpec("examples", _create_predict_job),
    "daily_mse": StreamSpec("examples", _create_daily_mse_job),
    "ridge_refit": StreamSpec(
        "examples", _create_ridge_refit_job, _filter_training_split
    ),
    "online_descent": StreamSpec(
        "examples", _create_online_descent_job, _filter_training_split
    ),
}


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    folder: str,
    data_dir: str = ".",
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamJob:
    """Start or resume the named job in ``folder`` and return it after it terminates.

    By default, the job stops once all available files in ``inbox`` are processed. If ``every`` is
    a trigger interval such as ``"5 minutes"``, it keeps polling for new files instead.
    """
    if name not in STREAMS:
        raise InvalidSettingsError(
            f"unknown stream {name!r}; choose from {', '.join(STREAMS)}"
        )
    spec = STREAMS[name]
    stream_df = read_parquet_stream(
        spark, inbox, tables.SCHEMAS[spec.table], files_per_batch
    )
    job = spec.open_job(spark, folder, data_dir)
    if every:
        job.start(spec.shape(stream_df), processingTime=every).awaitTermination()
    else:
        job.catch_up(spec.shape(stream_df))
    return job
