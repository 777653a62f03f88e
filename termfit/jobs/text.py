"""Batch text jobs that exchange results through score files.

Each job returns the DataFrame it wrote. It fails if the output path exists, unless the output is a
single file and ``overwrite`` is set. Jobs that read score files also accept Parquet score tables.
By default, all inputs are treated as one table; with ``per_file`` or ``pairs``, a single run
processes any number of score files separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from termfit.errors import InvalidSettingsError
from termfit.functions.score_lines import format_score_line, strip_zero_fraction
from termfit.jobs.imports import import_scores
from termfit.operators.similarity import compare_pairs, cosine_similarity
from termfit.operators.terms import term_frequency
from termfit.operators.tfidf import corpus_idf, merge_scores, tfidf, top_terms
from termfit.plans.checkpoints import checkpoint
from termfit.plans.ordering import DEFAULT_TOP_K
from termfit.sources.filesystem import (
    draft_of,
    require_absent,
    save_table,
    write_small_file,
)
from termfit.sources.rejects import DEFAULT_REJECT_POLICY, RejectPolicy
from termfit.sources.scores import (
    read_score_lines,
    read_scores,
    parse_scores_unchecked,
    write_score_bundle,
    write_scores,
)
from termfit.sources.text_files import CorpusFiles, Paths, read_lines


def run_tf(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Compute term frequencies across all files. Returns ``(term, tf)`` read from the output."""
    require_absent(spark, output)
    lines = read_lines(spark, inputs).select(col("line_text").alias("text"))
    write_scores(term_frequency(lines), output, "tf")
    return _read_saved_scores(spark, output).select(
        "term", col("score").cast("bigint").alias("tf")
    )


def run_idf(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Compute IDF with one document per file. Returns ``(term, idf)`` read from the output."""
    require_absent(spark, output)
    files = CorpusFiles(spark, inputs)
    write_scores(corpus_idf(files.with_content(), files.n_files).rows, output, "idf")
    return _read_saved_scores(spark, output).select("term", col("score").alias("idf"))


def run_tfidf(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    idf: Paths = "idf",
    per_file: bool = False,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
    typed: bool = False,
) -> DataFrame:
    """Multiply saved term frequencies by a saved IDF. Returns ``([score_path,] term, score)``.

    With ``typed``, the output is a Parquet table instead of text.
    """
    require_absent(spark, output)
    with rejects.beside(output).in_one_pass() as reject_policy:
        tf_df = read_scores(spark, inputs, reject_policy).withColumnRenamed(
            "score", "tf"
        )
        idf_df = read_scores(spark, idf, reject_policy).select(
            "term", col("score").alias("idf")
        )
        scores = tfidf(tf_df, idf_df).select(
            *_grouping_columns(per_file), "term", "score"
        )
        if typed:
            return save_table(scores, output)
        (write_score_bundle if per_file else write_scores)(scores, output)
    return _read_saved_scores(spark, output).select(scores.columns)


def run_top(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    k: int = DEFAULT_TOP_K,
    per_file: bool = False,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
    overwrite: bool = False,
) -> DataFrame:
    """Write the top ``k`` terms in rank order. Returns ``([score_path,] rank, term, score)``.

    The output is a single text file or, with ``per_file``, a bundle with a ranking per score file.
    """
    require_absent(spark, output, unless_file=overwrite and not per_file)
    with rejects.beside(output).in_one_pass() as reject_policy:
        scores = read_scores(spark, inputs, reject_policy)
        ranked = checkpoint(
            top_terms(scores, _grouping_columns(per_file), k, exact_ties=True)
        )
    if per_file:
        write_score_bundle(_format_scores(ranked), output, order=["rank"])
    else:
        line_col = format_score_line(col("term"), col("score"))
        lines = sorted(_format_scores(ranked).select("rank", line_col).collect())
        write_small_file(
            spark, output, "".join(f"{text}\n" for _, text in lines), overwrite
        )
    return ranked


def run_sim(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    other: Paths | None = None,
    pairs: DataFrame | None = None,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
    overwrite: bool = False,
) -> DataFrame:
    """Write the cosine similarity of score files. Returns ``([path_a, path_b,] cosine)``.

    Without ``pairs``, ``inputs`` is compared with ``other`` and the output is a file containing the
    similarity, or ``nan`` if it is undefined. With ``pairs``, each row names a score file in
    ``inputs`` and one in ``other`` (defaults to ``inputs``), and the output is a Parquet table.
    """
    if other is None and pairs is None:
        raise InvalidSettingsError(
            "SIM needs another score file, or pairs of names, to compare"
        )
    require_absent(spark, output, unless_file=overwrite and pairs is None)
    with rejects.beside(output).in_one_pass() as reject_policy:
        left = read_scores(spark, inputs, reject_policy)
        is_same_input = pairs is not None and other in (None, inputs)
        right = left if is_same_input else read_scores(spark, other, reject_policy)
        if pairs is not None:
            return save_table(
                _compute_pair_cosines(left, right, pairs.toDF("path_a", "path_b")),
                output,
            )
        result = checkpoint(cosine_similarity(left, right))
    cosine = result.first()["cosine"]
    write_small_file(
        spark, output, "nan" if cosine is None else repr(cosine), overwrite
    )
    return result


def run_merge(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
) -> DataFrame:
    """Sum saved term frequencies into one score file. Returns ``(term, tf, n_files)``."""
    require_absent(spark, output)
    with rejects.beside(output).in_one_pass() as reject_policy:
        merged = checkpoint(
            merge_scores(read_scores(spark, inputs, reject_policy), "score_path")
        )
    write_scores(_format_scores(merged), output)
    return merged.withColumnRenamed("score", "tf")


def run_keywords(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    idf: Paths = "idf",
    k: int = DEFAULT_TOP_K,
    rejects: RejectPolicy = DEFAULT_REJECT_POLICY,
) -> DataFrame:
    """Extract keywords from each saved TF file. Returns ``(score_path, rank, term, score)``.

    The score files are parsed once into the Parquet tables ``tf`` and ``idf`` under ``output``.
    TFIDF uses them to build the ``tfidf`` table, and TOP ranks that table into ``top``.
    """
    require_absent(spark, output)
    rejects = rejects.beside(output)
    with draft_of(spark, output) as staging_dir:
        for name, paths in (("tf", inputs), ("idf", idf)):
            import_scores(
                read_score_lines(spark, paths), f"{staging_dir}/{name}", rejects
            )
    tf, idf, tfidf_path = (f"{output}/{name}" for name in ("tf", "idf", "tfidf"))
    run_tfidf(spark, [tf], tfidf_path, [idf], per_file=True, typed=True)
    return run_top(spark, [tfidf_path], f"{output}/top", k, per_file=True)


MODES = {
    "TF": run_tf,
    "IDF": run_idf,
    "TFIDF": run_tfidf,
    "TOP": run_top,
    "SIM": run_sim,
    "MERGE": run_merge,
    "KEYWORDS": run_keywords,
}


def run_text_job(
    spark: SparkSession, mode: str, inputs: Paths, output: str, **options
) -> DataFrame:
    """Run the job selected by ``mode``, forwarding ``options`` to it."""
    if mode not in MODES:
        raise InvalidSettingsError(
            f"unknown mode {mode!r}; choose from {', '.join(MODES)}"
        )
    return MODES[mode](spark, inputs, output, **options)


def _compute_pair_cosines(
    left: DataFrame, right: DataFrame, pairs: DataFrame
) -> DataFrame:
    if right is left:
        similarities = compare_pairs(left, "score_path", pairs, repeated_terms=True)
        return similarities.select("path_a", "path_b", "cosine")

    # Qualify keys by side, since the two inputs may use the same name for different score files.
    def qualify_key(side: str, col_name: str) -> Column:
        return struct(lit(side).alias("side"), col(col_name).alias("name"))

    scores = left.withColumn("key", qualify_key("a", "score_path")).unionByName(
        right.withColumn("key", qualify_key("b", "score_path"))
    )
    keys = pairs.dropna().select(
        *(qualify_key(side, f"path_{side}").alias(side) for side in "ab")
    )
    similarities = compare_pairs(scores, "key", keys, repeated_terms=True)
    return similarities.select("a.name", "b.name", "cosine").toDF(
        "path_a", "path_b", "cosine"
    )


def _format_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumn("score", strip_zero_fraction(col("score")))


def _read_saved_scores(spark: SparkSession, path: str) -> DataFrame:
    return parse_scores_unchecked(read_score_lines(spark, [path]))


def _grouping_columns(per_file: bool) -> list[str]:
    return ["score_path"] if per_file else []
