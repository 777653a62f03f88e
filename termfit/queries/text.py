"""Queries for term statistics and keyword extraction."""

from pyspark.sql import DataFrame, SparkSession

from termfit.jobs.chain import CorpusPipeline
from termfit.jobs.reports import GroupReports
from termfit.operators import changes, sketches, terms, validation
from termfit.operators import tfidf as weighting
from termfit.plans.checkpoints import checkpoint, new_work_dir
from termfit.queries.shared_sql import (
    CORPUS_SQL,
    CURRENT_CORPUS_SQL,
    DOCUMENTS_SQL,
    SCORE_LINES_SQL,
    TERM_LIST_SQL,
    WHITESPACE_SQL,
)
from termfit.sources import tables
from termfit.sources.filesystem import save_table
from termfit.sources.scores import parse_valid_scores
from termfit.sources.tables import load_table
from termfit.streaming.term_store import TermCountStore

NORMALIZE_TERMS_SQL = rf"""
SELECT token, regexp_replace(lower(token), '\PL', '', 'g') AS term, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(body, '[{WHITESPACE_SQL}]')) AS token FROM corpus_files)
WHERE token <> '' GROUP BY token"""


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw token in the corpus with its normalized term and occurrence count."""
    return terms.normalize_terms(tables.load_corpus(spark, data_dir))


TOKENIZE_SQL = f"""
WITH {CORPUS_SQL}
SELECT id AS file_id, (generate_subscripts(terms, 1) - 1)::INT AS pos, unnest(terms) AS term
FROM (SELECT id, {TERM_LIST_SQL} AS terms FROM texts)"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each corpus file into terms with their positions."""
    return terms.tokenize(tables.load_corpus(spark, data_dir), "file_id")


TERM_FREQUENCY_SQL = f"""
WITH {DOCUMENTS_SQL} SELECT term, count(*) AS tf FROM occurrences GROUP BY term"""


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term across all documents."""
    return terms.term_frequency(tables.documents(spark, data_dir))


TERM_FREQUENCY_BY_DOC_SQL = (
    f"WITH {CORPUS_SQL} SELECT id AS file_id, term, tf FROM counts"
)


def term_frequency_by_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per corpus file."""
    return terms.term_frequency_by_doc(tables.load_corpus(spark, data_dir), "file_id")


DISTINCT_TERMS_SQL = f"WITH {DOCUMENTS_SQL} SELECT id AS doc_id, term FROM counts"


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms in each document."""
    return terms.distinct_terms(tables.documents(spark, data_dir), "doc_id")


CORPUS_SIZE_SQL = f"""
WITH {CORPUS_SQL}
SELECT folder, count(DISTINCT id) AS n_files, count(*) - count(term) AS n_wordless,
       count(term) AS n_occurrences, count(DISTINCT term) AS n_terms
FROM texts LEFT JOIN occurrences USING (id) GROUP BY folder"""


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, files without terms, term occurrences and distinct terms per folder."""
    return terms.corpus_size(tables.load_corpus(spark, data_dir), ["folder"])


DOCUMENT_FREQUENCY_SQL = f"WITH {DOCUMENTS_SQL} SELECT term, df FROM idfs"


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that contain each term."""
    return terms.document_frequency(tables.documents(spark, data_dir))


INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {DOCUMENTS_SQL} SELECT term, df, idf FROM idfs"


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IDF of each term across all documents."""
    return weighting.inverse_document_frequency(tables.documents(spark, data_dir))


IDF_BY_FOLDER_SQL = f"""
WITH {CORPUS_SQL}, sizes AS (SELECT folder, count(*) AS n FROM texts GROUP BY folder)
SELECT folder, term, count(*) AS df, ln(any_value(n) / count(*)) AS idf
FROM counts JOIN texts USING (id) JOIN sizes USING (folder) GROUP BY ALL"""


def idf_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IDF per folder, treating each folder as a separate corpus."""
    return weighting.inverse_document_frequency(
        tables.load_corpus(spark, data_dir), ["folder"]
    )


TFIDF_SQL = f"WITH {DOCUMENTS_SQL} SELECT id AS doc_id, term, score FROM scores"


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF score of each term in each document."""
    scores = weighting.document_tfidf(tables.documents(spark, data_dir), "doc_id")
    return scores.select("doc_id", "term", "score")


TFIDF_EXTERNAL_IDF_SQL = f"""
WITH {CORPUS_SQL}, {SCORE_LINES_SQL}
SELECT id AS file_id, term, tf * score AS score
FROM counts JOIN pairs USING (term) WHERE score_path = 'idf'"""


def tfidf_external_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the corpus using the saved IDF file of another corpus."""
    scores = weighting.tfidf(
        term_frequency_by_doc(spark, data_dir), _load_saved_idf(spark, data_dir)
    )
    return scores.select("file_id", "term", "score")


IDF_COVERAGE_SQL = f"""
WITH {CORPUS_SQL}, {SCORE_LINES_SQL}
SELECT folder, count(*) AS n_terms, count(*) FILTER (is_missing) AS n_missing_terms,
       sum(tf)::BIGINT AS n_occurrences, sum(tf * is_missing::INT)::BIGINT AS n_missing_occurrences
FROM (SELECT *, term NOT IN (SELECT term FROM pairs WHERE score_path = 'idf') AS is_missing
      FROM folder_scores)
GROUP BY folder"""


def idf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many terms and occurrences per folder are not covered by the saved IDF file."""
    counts = terms.term_frequency(tables.load_corpus(spark, data_dir), ["folder"])
    return validation.idf_coverage(
        checkpoint(counts), _load_saved_idf(spark, data_dir), ["folder"]
    )


TOP_TERMS_SQL = f"""
WITH {DOCUMENTS_SQL}
SELECT (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank, term, count(*) AS tf
FROM occurrences GROUP BY term QUALIFY rank <= 20"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms across all documents."""
    return weighting.top_terms(
        term_frequency(spark, data_dir), score="tf", exact_ties=True
    )


TOP_TERMS_BY_DOC_SQL = f"""
WITH {DOCUMENTS_SQL}
SELECT id AS doc_id,
       (row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, term))::INT AS rank,
       term, score
FROM scores QUALIFY rank <= 20"""


def top_terms_by_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 20 terms by TF-IDF, without saving intermediate stages."""
    return weighting.top_terms(tfidf(spark, data_dir), ["doc_id"])


FILE_KEYWORDS_SQL = f"""
WITH {CORPUS_SQL}
SELECT id AS file_id,
       (row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, term))::INT AS rank,
       term, score
FROM scores QUALIFY rank <= 20"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus file's top 20 terms by TF-IDF, using the restartable pipeline."""
    work_dir = new_work_dir(spark, "file-keywords")
    return CorpusPipeline(tables.load_corpus(spark, data_dir), "file_id", work_dir).run(
        "keywords"
    )


FOLDER_KEYWORDS_SQL = f"""
WITH {CORPUS_SQL}
SELECT folder,
       (row_number() OVER (PARTITION BY folder ORDER BY round(score, 6) DESC, term))::INT AS rank,
       term, score
FROM folder_scores QUALIFY rank <= 20"""


def folder_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's top 20 terms, scored as folder-level TF times corpus-level IDF."""
    scores = weighting.pooled_tfidf(tables.load_corpus(spark, data_dir), "folder")
    return weighting.top_terms(scores, ["folder"])


TOP_FILES_PER_TERM_SQL = f"""
WITH {CORPUS_SQL}
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY tf DESC, id))::INT AS rank,
       id AS file_id, score
FROM scores QUALIFY rank <= 20"""


def top_files_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an inverted index of each term's top 20 files, sorted by term for data skipping."""
    top_files = checkpoint(
        weighting.top_documents_per_term(tables.load_corpus(spark, data_dir), "file_id")
    )
    sorted_index = top_files.repartitionByRange("term").sortWithinPartitions(
        "term", "rank"
    )
    return save_table(sorted_index, new_work_dir(spark, "term-index"))


CURRENT_TERM_COUNTS_SQL = (
    f"WITH {CURRENT_CORPUS_SQL} SELECT id AS file_id, term, tf FROM counts"
)


def current_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored term counts after merging the change feed in ``logged_at`` order."""
    store = TermCountStore(spark, new_work_dir(spark, "term-counts"))
    store.load(tables.load_corpus(spark, data_dir))
    store.backfill(tables.load_changes(spark, data_dir), "logged_at", n_batches=3)
    return store.counts()


def refreshed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each folder's keywords, refresh them from the change feed and return the differences."""
    corpus = tables.load_corpus(spark, data_dir)
    change_feed = tables.load_changes(spark, data_dir)
    updated_corpus = changes.apply_changes(corpus, change_feed.fillna({"folder": ""}))
    reports = GroupReports(spark, new_work_dir(spark, "reports"))
    reports.run(corpus, "folder")
    reports.run(checkpoint(updated_corpus), "folder", overwrite=True)
    return reports.movements().withColumnRenamed("score_path", "folder")


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that make up at least 0.1% of the corpus, using a bounded-size sketch."""
    return sketches.frequent_terms(tables.load_corpus(spark, data_dir), share=0.001)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per folder and overall, for sizing score tables in advance."""
    sizes = sketches.vocabulary_size(tables.load_corpus(spark, data_dir), "folder")
    return sizes.withColumnRenamed("group_terms", "folder_terms")


def _load_saved_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "score_lines").where("score_path = 'idf'")
    return parse_valid_scores(lines).selectExpr("term", "score AS idf")
