"""Keyword and drift reports per document group (e.g. folder), refreshed as the corpus changes.

The report directory contains:

* ``baseline``: the TF-IDF scores of every group from the first run;
* ``current/lists.bundle``: each group's keywords, as score lines in rank order;
* ``current/cosines.bundle``: each group's cosine similarity to its baseline, or ``NaN``.

Both bundles are hash-partitioned into a fixed set of files, so a group always maps to the same one.
A refresh replaces each file atomically, so paths are stable and readers never see a partial list or
a stale entry.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, row_number

from termfit.functions.numbers import round_for_comparison
from termfit.functions.score_lines import format_score_line
from termfit.operators.similarity import cosine_similarity
from termfit.operators.tfidf import pooled_tfidf, top_terms
from termfit.plans.checkpoints import checkpoint
from termfit.plans.ordering import DEFAULT_TOP_K
from termfit.sources import filesystem
from termfit.sources.scores import (
    format_bundle_line,
    read_score_lines,
    parse_scores_unchecked,
)

_FILES_PER_BUNDLE = 8


class GroupReports:
    """Reports on each group's keywords and its TF-IDF drift since the first run."""

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K):
        self._spark, self._k = spark, k
        self._baselines = f"{folder}/baseline"
        self._current = f"{folder}/current"

    def run(
        self, documents: DataFrame, group_col: str, overwrite: bool = False
    ) -> None:
        """Write the reports. Existing reports are replaced only if ``overwrite`` is set."""
        if not overwrite:
            filesystem.require_absent(self._spark, self._current)
        keyed_df = documents.select(col(group_col).alias("score_path"), "text")
        scores = checkpoint(
            pooled_tfidf(keyed_df, "score_path").select("score_path", "term", "score")
        )
        if not filesystem.find_completed_attempt(self._spark, self._baselines):
            with filesystem.new_attempt(self._spark, self._baselines) as attempt_dir:
                filesystem.save_table(scores, attempt_dir)

        keywords = top_terms(scores, ["score_path"], self._k)
        cosines = cosine_similarity(scores, self._baseline(), ["score_path"])
        cosines = (
            keyed_df.select("score_path").distinct().join(cosines, "score_path", "left")
        )
        cosine_line = coalesce(col("cosine").cast("string"), lit("NaN"))
        with filesystem.draft_of(self._spark, self._current, overwrite) as staging_dir:
            keyword_line = format_score_line(col("term"), col("score"))
            _write_fixed_files(
                keywords, keyword_line, f"{staging_dir}/lists.bundle", "rank"
            )
            _write_fixed_files(cosines, cosine_line, f"{staging_dir}/cosines.bundle")

    def movements(self) -> DataFrame:
        """Read the saved reports as ``(score_path, rank, term, score, previous_rank, cosine)``.

        ``previous_rank`` is the term's rank in the group's baseline keywords, or null if absent.
        """
        rank_window = Window.partitionBy("score_path").orderBy(
            round_for_comparison("score").desc(), "term"
        )
        keywords = parse_scores_unchecked(
            read_score_lines(self._spark, [f"{self._current}/lists.bundle"])
        )
        cosines = read_score_lines(self._spark, [f"{self._current}/cosines.bundle"])
        cosine = nullif("line_text", lit("NaN")).cast("double").alias("cosine")
        baseline_df = top_terms(self._baseline(), ["score_path"], self._k)
        baseline_df = baseline_df.select(
            "score_path", "term", col("rank").alias("previous_rank")
        )
        return (
            keywords.withColumn("rank", row_number().over(rank_window))
            .join(baseline_df, ["score_path", "term"], "left")
            .join(cosines.select("score_path", cosine), "score_path")
            .select("score_path", "rank", "term", "score", "previous_rank", "cosine")
        )

    def _baseline(self) -> DataFrame:
        return self._spark.read.parquet(
            filesystem.find_completed_attempt(self._spark, self._baselines)
        )


def _write_fixed_files(df: DataFrame, line: Column, path: str, *sort_cols: str) -> None:
    """Write a bundle with the same file names in every run, even for empty partitions."""
    spark, key = df.sparkSession, col("score_path")
    partitioned_df = df.repartitionById(_FILES_PER_BUNDLE, F.hash(key))
    partitioned_df.sortWithinPartitions(key, *sort_cols).select(
        format_bundle_line(key, line)
    ).write.text(path)
    part_files = {
        file[: len("part-00000")]: file for file in filesystem.list_names(spark, path)
    }
    for part in (
        f"part-{partition_id:05d}" for partition_id in range(_FILES_PER_BUNDLE)
    ):
        if part in part_files:
            filesystem.move(spark, f"{path}/{part_files[part]}", f"{path}/{part}")
        else:
            filesystem.write_small_file(spark, f"{path}/{part}", "")
