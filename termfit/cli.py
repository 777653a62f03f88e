"""Command-line interface: ``python -m termfit MODE ...``."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from termfit.errors import EmptyInputError, TermfitError
from termfit.jobs import chain, imports, streams, text
from termfit.jobs.reports import GroupReports
from termfit.jobs.ridge import DEFAULT_BETA_PATH, RidgeJob
from termfit.operators import validation
from termfit.plans.ordering import DEFAULT_TOP_K
from termfit.queries.catalog import QUERIES
from termfit.session import build_session
from termfit.sources.filesystem import require_absent, save_table
from termfit.sources.rejects import RejectPolicy
from termfit.sources.scores import read_score_lines
from termfit.sources.text_files import (
    common_root,
    read_corpus,
    read_lines,
    read_numbered_lines,
    relative_path,
)
from termfit.streaming.base import FILES_PER_BATCH
from termfit.training.descent import DEFAULTS, Settings

AddMode = Callable[..., ArgumentParser]

_INPUT_HELP = "a file, folder or glob, or a comma-separated list of them"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("termfit").setLevel(
        logging.ERROR if args.silent else logging.INFO
    )
    spark = build_session(f"termfit {args.mode}", args.master)
    if args.silent:
        spark.sparkContext.setLogLevel("ERROR")
    try:
        args.run(spark, args)
    except (TermfitError, AnalysisException) as error:
        print(f"termfit: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "termfit", description="TF-IDF and ridge regression on Spark"
    )
    subparsers = parser.add_subparsers(dest="mode", required=True, metavar="MODE")

    def add_mode(
        name, summary, handler, *, paths=True, rejects=False
    ) -> ArgumentParser:
        mode = subparsers.add_parser(name, help=summary, description=summary)
        mode.set_defaults(run=handler)
        if paths:
            mode.add_argument("input", help=_INPUT_HELP)
            mode.add_argument("output", help="where to save the result")
        if rejects:
            mode.add_argument(
                "--strict", action="store_true", help="fail on unusable input"
            )
            mode.add_argument("--rejects", help="the folder for unusable input")
        mode.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        mode.add_argument("--silent", action="store_true", help="log errors only")
        mode.add_argument(
            "--verbose", dest="silent", action="store_false", help="log progress"
        )
        return mode

    for add_modes in (
        _add_text_modes,
        _add_ridge_mode,
        _add_file_modes,
        _add_table_modes,
    ):
        add_modes(add_mode)
    return parser


def _add_text_modes(add_mode: AddMode) -> None:
    add_mode("TF", "count every term in text files", _run_text_job)
    add_mode("IDF", "find every term's IDF; each file is a document", _run_text_job)
    tfidf = add_mode(
        "TFIDF",
        "multiply saved term frequencies by a saved IDF",
        _run_text_job,
        rejects=True,
    )
    top = add_mode(
        "TOP",
        "list the highest-scoring terms of a score file",
        _run_text_job,
        rejects=True,
    )
    sim = add_mode(
        "SIM", "find the cosine similarity of score files", _run_text_job, rejects=True
    )
    add_mode("MERGE", "add saved term frequencies up", _run_text_job, rejects=True)
    pipeline = add_mode(
        "CHAIN", "go from text files to keywords or similarities", _run_corpus_pipeline
    )
    keywords = add_mode(
        "KEYWORDS",
        "go from saved TF files to their keywords",
        _run_text_job,
        rejects=True,
    )
    reports = add_mode(
        "REPORTS", "save each subfolder's keywords and drift", _run_reports
    )

    tfidf.add_argument(
        "--parquet", dest="typed", action="store_true", help="save a Parquet table"
    )
    sim.add_argument("--other", help="the score file, or files, to compare with")
    pipeline.add_argument(
        "--stage", default="keywords", choices=chain.MODES, help="what to run"
    )
    for mode in (tfidf, keywords):
        mode.add_argument(
            "--idfvalues", dest="idf", default="idf", help="the IDF (default: idf)"
        )
    for mode in (top, sim, reports):
        mode.add_argument(
            "--overwrite", action="store_true", help="replace existing result files"
        )
    for mode in (tfidf, top):
        mode.add_argument(
            "--per-file", action="store_true", help="keep the score files apart"
        )
    for mode in (top, pipeline, keywords, reports):
        mode.add_argument(
            "-k", type=int, default=DEFAULT_TOP_K, help="the terms per list"
        )
    for mode in (sim, pipeline):
        mode.add_argument(
            "--pairs", help="a headerless CSV file of name pairs to compare"
        )


def _add_ridge_mode(add_mode: AddMode) -> None:
    mode = add_mode(
        "RIDGE", "train or test on examples", _run_ridge, paths=False, rejects=True
    )
    mode.add_argument("--traindata", help=f"examples to train on: {_INPUT_HELP}")
    mode.add_argument("--testdata", help="examples to test on")
    mode.add_argument("--beta", default=DEFAULT_BETA_PATH, help="the coefficient file")
    write_group = mode.add_mutually_exclusive_group()
    write_group.add_argument(
        "--overwrite", action="store_true", help="replace an existing --beta"
    )
    write_group.add_argument(
        "--promote", action="store_true", help="replace each --beta it beats"
    )
    mode.add_argument(
        "--lam", type=float, default=DEFAULTS.lam, help="the penalty's weight"
    )
    mode.add_argument(
        "--max_iter", type=int, default=DEFAULTS.max_iter, help="the most updates"
    )
    mode.add_argument(
        "--eps", type=float, default=DEFAULTS.eps, help="the gradient tolerance"
    )
    mode.add_argument(
        "--N", dest="partitions", type=int, help="the number of partitions"
    )
    mode.add_argument(
        "--width", type=int, help="the number of features, to save detecting it"
    )


def _add_file_modes(add_mode: AddMode) -> None:
    add_mode(
        "IMPORT-SCORES", "convert score files to Parquet", _import_scores, rejects=True
    )
    add_mode(
        "IMPORT-EXAMPLES",
        "convert CSV examples to Parquet",
        _import_examples,
        rejects=True,
    )
    add_mode("CHECK-SCORES", "report faults in score files", _check_scores)
    add_mode("CHECK-EXAMPLES", "report faults in CSV examples", _check_examples)


def _add_table_modes(add_mode: AddMode) -> None:
    query = add_mode(
        "QUERY", "run a ready-made query on Parquet tables", _run_query, paths=False
    )
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("tables", help="the folder of tables")
    query.add_argument("output", help="where to save the result, as Parquet")

    stream = add_mode(
        "STREAM", "keep a result current as files arrive", _run_stream, paths=False
    )
    stream.add_argument("name", choices=streams.STREAMS)
    stream.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream.add_argument(
        "folder", help="where the job keeps its progress and its tables"
    )
    stream.add_argument("--tables", default=".", help="the folder of standing tables")
    stream.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--export", help="where to save the result after catching up, as Parquet"
    )


def _run_text_job(spark: SparkSession, args: Namespace) -> None:
    option_names = ("idf", "per_file", "k", "other", "typed", "overwrite")
    options = {name: vars(args)[name] for name in option_names if name in args}
    if "strict" in args:
        options["rejects"] = _rejects(args)
    if "pairs" in args:
        options["pairs"] = _pairs(spark, args)
    text.run_text_job(spark, args.mode, args.input, args.output, **options)


def _run_corpus_pipeline(spark: SparkSession, args: Namespace) -> None:
    documents = _documents(spark, args)
    chain.CorpusPipeline(
        documents, "path", args.output, args.k, _pairs(spark, args)
    ).run(args.stage)


def _run_reports(spark: SparkSession, args: Namespace) -> None:
    folder = regexp_extract("path", r"(?s)\A(.*)/", 1)
    documents = _documents(spark, args).withColumn("folder", folder)
    GroupReports(spark, args.output, args.k).run(documents, "folder", args.overwrite)


def _run_ridge(spark: SparkSession, args: Namespace) -> None:
    settings = Settings(args.lam, args.max_iter, args.eps)
    job = RidgeJob(
        spark,
        args.traindata,
        args.testdata,
        width=args.width,
        partitions=args.partitions,
        rejects=_rejects(args),
    )
    if args.promote:
        for row in job.promote(args.beta, settings).toLocalIterator():
            print(*(f"{name}={value}" for name, value in row.asDict().items()))
        return
    result = job.run(args.beta, settings, args.overwrite)
    if fit := result.fit:
        print(
            f"k={fit.k} converged={fit.converged} grad_norm={fit.grad_norm!r} beta={args.beta}"
        )
    if result.errors is not None:
        row = None
        for row in result.errors.toLocalIterator():
            print(f"mse={row['mse']!r} n_rows={row['n_rows']} beta={row['path']}")
        if row is None:
            raise EmptyInputError(
                f"{args.beta} does not hold {job.width} finite coefficients"
            )


def _import_scores(spark: SparkSession, args: Namespace) -> None:
    imports.import_scores(
        read_score_lines(spark, args.input), args.output, _rejects(args)
    )


def _import_examples(spark: SparkSession, args: Namespace) -> None:
    imports.import_examples(read_lines(spark, args.input), args.output, _rejects(args))


def _check_scores(spark: SparkSession, args: Namespace) -> None:
    _save_report(
        validation.validate_score_files(read_score_lines(spark, args.input)),
        args.output,
    )


def _check_examples(spark: SparkSession, args: Namespace) -> None:
    require_absent(spark, args.output)
    lines = read_numbered_lines(spark, args.input)
    _save_report(validation.validate_example_files(lines), args.output)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    require_absent(spark, args.output)
    save_table(QUERIES[args.name](spark, args.tables), args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    trigger_options = {"files_per_batch": args.files_per_batch, "every": args.every}
    job = streams.run_stream(
        spark, args.name, args.inbox, args.folder, args.tables, **trigger_options
    )
    if args.export:
        save_table(job.result(), args.export)


def _save_report(report: DataFrame, output: str) -> None:
    n_invalid = save_table(report, output).where("NOT is_sound").count()
    print(f"unsound_files={n_invalid} report={output}")


def _documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the input files as documents, keyed by path relative to the input root."""
    rel_path = relative_path(common_root(spark, args.input))
    return read_corpus(spark, args.input).withColumn("path", rel_path)


def _rejects(args: Namespace) -> RejectPolicy:
    return RejectPolicy(args.rejects, args.strict)


def _pairs(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        spark.read.csv(args.pairs, "path_a string, path_b string")
        if args.pairs
        else None
    )
