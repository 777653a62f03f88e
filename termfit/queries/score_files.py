"""Queries that write, validate and compare score files."""

from pyspark.sql import DataFrame, SparkSession

from termfit.operators import similarity, validation
from termfit.operators.terms import term_frequency
from termfit.plans.checkpoints import new_work_dir
from termfit.queries.shared_sql import CORPUS_SQL, SCORE_LINES_SQL
from termfit.sources import scores, tables
from termfit.sources.tables import load_table

FOLDER_SCORE_FILES_SQL = rf"""
WITH {CORPUS_SQL}
SELECT folder, '(u''' || array_to_string(list_transform(regexp_extract_all(term, '.'),
           lambda c: CASE WHEN unicode(c) < 128 THEN c
                          WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
                          WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                          ELSE printf('\U%08x', unicode(c)) END), '')
       || ''', ' || tf || ')' AS line_text
FROM folder_scores"""


def folder_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each folder's term counts as a score file, and return the lines that were written."""
    counts = term_frequency(tables.load_corpus(spark, data_dir), ["folder"])
    output_dir = new_work_dir(spark, "folder-tf")
    scores.write_score_folders(
        counts.withColumnRenamed("folder", "score_path"), output_dir, "tf"
    )
    return scores.read_score_lines(spark, [output_dir]).withColumnRenamed(
        "score_path", "folder"
    )


VALIDATE_SCORE_FILES_SQL = f"""
WITH {SCORE_LINES_SQL}
SELECT score_path, count(*) AS n_lines, count(*) - count(term) AS n_bad,
       count(DISTINCT term) AS n_terms, count(DISTINCT term) FILTER (copies > 1) AS n_repeated,
       n_bad = 0 AND n_repeated = 0 AS is_sound
FROM (SELECT *, count(*) OVER (PARTITION BY score_path, term) AS copies FROM parsed)
GROUP BY score_path"""


def validate_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each score file is safe to join: no malformed lines or duplicate terms."""
    return validation.validate_score_files(tables.score_lines(spark, data_dir))


SQUARED_NORM_SQL = f"""
WITH {SCORE_LINES_SQL}
SELECT score_path, coalesce(sum(score * score), 0) AS squared_norm FROM parsed GROUP BY ALL"""


def squared_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score file's squared L2 norm, or 0 if it has no valid lines."""
    parsed = scores.parse_score_lines(tables.score_lines(spark, data_dir))
    return similarity.squared_norm(parsed, ["score_path"])


SPARSE_DOT_SQL = f"""
WITH {SCORE_LINES_SQL}
SELECT path_a, path_b, count(DISTINCT b.term) AS n_shared,
       coalesce(sum(a.score * b.score), 0) AS dot
FROM (SELECT DISTINCT * FROM score_pairs WHERE path_a IS NOT NULL AND path_b IS NOT NULL)
LEFT JOIN pairs a ON a.score_path = path_a
LEFT JOIN pairs b ON b.score_path = path_b AND b.term = a.term
GROUP BY ALL"""


def sparse_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared term count and dot product for each requested pair of score files."""
    vectors = scores.parse_valid_scores(load_table(spark, data_dir, "score_lines"))
    pairs = load_table(spark, data_dir, "score_pairs")
    similarities = similarity.compare_pairs(
        vectors, "score_path", pairs, repeated_terms=True
    )
    return similarities.drop("cosine")
