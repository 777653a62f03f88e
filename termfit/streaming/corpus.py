"""Streaming jobs over incoming documents and the corpus change feed.

Redelivered changes are deduplicated in Spark's state store without a watermark, because duplicates
must be dropped however late they arrive. The state is one id per change, kept on disk by RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit, to_date

from termfit.functions.numbers import round_for_comparison
from termfit.operators.changes import deduplicate_writes
from termfit.operators.matching import Targets
from termfit.operators.terms import term_frequency
from termfit.operators.tfidf import (
    ALL_DOCUMENTS_SENTINEL,
    corpus_idf,
    document_tfidf,
    compute_idf,
    top_terms,
)
from termfit.plans.checkpoints import Measured, checkpoint, measure_stored
from termfit.plans.ordering import DEFAULT_TOP_K
from termfit.sources.filesystem import find_completed_attempt, new_attempt
from termfit.streaming.base import StreamJob, merge_by_sum
from termfit.streaming.term_store import INITIAL_LOAD, TermCountStore


class RunningTermFrequency(StreamJob):
    """Maintain running ``(folder, term, tf)`` counts over a stream of ``(folder, text)``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self._table(
            "counts", "folder string, term string, tf bigint", merge_by_sum("tf")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.commit(batch_id, term_frequency(batch, ["folder"]))

    def result(self) -> DataFrame:
        return self._counts.read()


class RunningIdf(StreamJob):
    """Maintain ``(term, df, idf)`` as corpus files are inserted, updated and deleted.

    Each batch increments document frequencies for new file versions and decrements them for the
    superseded versions. The corpus size is stored as the frequency of the empty sentinel term.
    """

    def __init__(self, spark: SparkSession, folder: str, corpus: DataFrame):
        super().__init__(spark, folder)
        self._files = TermCountStore(spark, f"{folder}/files")
        self._frequencies = self._table(
            "frequencies", "term string, df bigint", _merge_document_frequencies
        )
        initial = _document_frequency_deltas(self._files.load(corpus), 1)
        self._frequencies.commit_snapshot(
            INITIAL_LOAD, _merge_document_frequencies(initial, initial.limit(0))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upserts = self._files.apply(batch, batch_id)
        replaced = self._files.replaced_by(upserts, batch_id)
        deltas = _merge_document_frequencies(
            _document_frequency_deltas(upserts, 1),
            _document_frequency_deltas(replaced, -1),
        )
        self._frequencies.commit(batch_id, deltas)

    def result(self) -> DataFrame:
        frequencies = self._frequencies.read()
        is_sentinel = col("term") == ALL_DOCUMENTS_SENTINEL
        n_documents = frequencies.where(is_sentinel).select("df").scalar()
        return frequencies.where(~is_sentinel).withColumn(
            "idf", compute_idf(n_documents, col("df"))
        )


class DailyTopTerms(StreamJob):
    """Maintain ``(change_date, rank, term, tf)`` for the most frequent terms written each day.

    Dates use event time. A batch re-ranks only affected dates, including past ones for late data.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K):
        super().__init__(spark, folder)
        self._k = k
        self._counts = self._table(
            "counts", "change_date date, term string, tf bigint", merge_by_sum("tf")
        )
        self._rankings = self._table(
            "rankings",
            "change_date date, rank int, term string, tf bigint, batch_id bigint",
            _merge_latest_rankings,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_writes(stream).select(
            to_date("changed_at").alias("change_date"), "text"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = self._counts.commit(
            batch_id, term_frequency(checkpoint(batch), ["change_date"])
        )
        affected_counts = self._counts.read_matching(
            batch_counts.select("change_date").distinct()
        )
        ranked = top_terms(
            affected_counts, ["change_date"], self._k, score="tf", exact_ties=True
        )
        self._rankings.commit(batch_id, ranked.withColumn("batch_id", lit(batch_id)))

    def result(self) -> DataFrame:
        return self._rankings.read().drop("batch_id")


class KeywordTagger(StreamJob):
    """Emit each write's top terms as ``(change_id, rank, term, score)``, using a reference IDF."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corpus: DataFrame,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder)
        self._k = k
        self._idf = _load_or_create_reference_idf(corpus, f"{folder}/idf")
        self._keywords = self._table(
            "keywords", "change_id bigint, rank int, term string, score double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_writes(stream).select("change_id", "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scores = document_tfidf(checkpoint(batch), "change_id", self._idf)
        self._keywords.commit(batch_id, top_terms(scores, ["change_id"], self._k))

    def result(self) -> DataFrame:
        return self._keywords.read()


class SearchAlerts(StreamJob):
    """Emit ``(change_id, search_id, cosine)`` for writes sufficiently similar to a saved search."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corpus: DataFrame,
        searches: DataFrame,
        threshold: float,
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._idf = _load_or_create_reference_idf(corpus, f"{folder}/idf")
        self._searches = Targets(
            document_tfidf(searches, "search_id", self._idf), "search_id"
        )
        self._matches = self._table(
            "matches", "change_id bigint, search_id bigint, cosine double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_writes(stream).select("change_id", "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scores = document_tfidf(checkpoint(batch), "change_id", self._idf)
        matches = self._searches.cosines(scores, "change_id")
        self._matches.commit(
            batch_id, matches.where(round_for_comparison("cosine") >= self._threshold)
        )

    def result(self) -> DataFrame:
        return self._matches.read()


def _load_or_create_reference_idf(corpus: DataFrame, folder: str) -> Measured:
    """Load the IDF, saving it on the first run so that restarts score against the same corpus."""
    spark = corpus.sparkSession
    path = find_completed_attempt(spark, folder)
    if path is None:
        with new_attempt(spark, folder) as path:
            corpus_idf(corpus).rows.write.parquet(path)
    return measure_stored(
        spark.read.schema("term string, df bigint, idf double").parquet(path)
    )


def _document_frequency_deltas(files: DataFrame, delta: int) -> DataFrame:
    term = explode(array_append(col("counts.term"), ALL_DOCUMENTS_SENTINEL)).alias(
        "term"
    )
    return files.where(~col("is_deleted")).select(
        term, lit(delta).cast("bigint").alias("df")
    )


def _merge_document_frequencies(some: DataFrame, others: DataFrame) -> DataFrame:
    return merge_by_sum("df")(some, others).where(col("df") != 0)


def _merge_latest_rankings(snapshot: DataFrame, batches: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("change_date"))
    rankings = snapshot.unionByName(batches).withColumn(
        "is_newest", col("batch_id") == latest_batch_id
    )
    return rankings.where("is_newest").drop("is_newest")
