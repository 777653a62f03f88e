"""Read and write score files: TF, IDF or TF-IDF scores as ``(u'term', number)`` text lines.

A score file is a regular file or a directory of part files. Multiple named ones can be stored

* as *folders*, one per name, each of which is a standalone score file; or
* as one *bundle*, a directory ending in ``.bundle`` whose lines are ``name<TAB>(u'term', number)``.
  A bundle has one part file per write task, so it scales to billions of names.

In a DataFrame, the name is in the ``score_path`` column. A Parquet table with ``term``, ``score``
and optionally ``score_path`` columns is accepted wherever score files are read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    instr,
    left,
    length,
    lit,
    replace,
    sha2,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from termfit.functions import score_lines as line_format
from termfit.plans.joins import balanced_join
from termfit.sources.filesystem import exists, first_file_name, require_absent
from termfit.sources.rejects import DEFAULT_REJECT_POLICY, RejectPolicy
from termfit.sources.text_files import (
    Paths,
    common_root,
    is_parquet,
    read_lines,
    relative_path,
    split_paths,
)

_BUNDLE = "scores.bundle"
_FOLDER_COLUMN = "name"
_MAX_FOLDER_NAME = 240
_LONG_NAMES = "_long_names"

# Matches the names of part files written by Spark and Hadoop.
_PART_FILE = r"\Apart-(?:[mr]-)?\d{5,}(?:[-.]|\z)"


def read_score_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the raw lines of score files as ``(score_path, line_text)``.

    ``score_path`` is the name the file was saved under, if any. Otherwise it is the path relative
    to the inputs' common root, or an empty string for a single score file.
    """
    root = common_root(spark, paths)
    line = col("line_text")
    in_bundle = col("in_bundle")
    lines = (
        read_lines(spark, paths)
        .withColumn("in_bundle", substring_index("path", "/", -2).contains(".bundle/"))
        .withColumn("relative", when(in_bundle, "").otherwise(relative_path(root)))
        .withColumn("file", _strip_part_file_name(col("relative")))
    )
    name = _decode_folder_name(col("file"))
    is_single_host = root and not root.endswith("://")
    if is_single_host and exists(spark, root + _LONG_NAMES):
        long_names = spark.read.parquet(f"{root}{_LONG_NAMES}/part-*")
        lines = balanced_join(lines, long_names, "file", keep_unmatched=True)
        name = coalesce("long_name", name)

    bundled_name = line_format.unescape(substring_index(line, "\t", 1))
    bundled_line = substr(line, instr(line, "\t") + 1)
    return lines.select(
        when(in_bundle, bundled_name).otherwise(name).alias("score_path"),
        when(in_bundle, bundled_line).otherwise(line).alias("line_text"),
    )


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``term`` and ``score`` columns. Term and score are null if malformed."""
    line = col("line_text")
    is_valid = col("is_valid")
    return lines.withColumn("is_valid", line_format.is_score_line(line)).withColumns(
        {
            "term": when(is_valid, line_format.parse_term(line)),
            "score": when(is_valid, line_format.parse_score(line)),
        }
    )


def parse_valid_scores(lines: DataFrame) -> DataFrame:
    """Parse lines into ``(score_path, term, score)``, dropping malformed ones."""
    return parse_scores_unchecked(
        lines.where(line_format.is_score_line(col("line_text")))
    )


def parse_scores_unchecked(lines: DataFrame) -> DataFrame:
    """Parse lines into ``(score_path, term, score)``, assuming they are well formed."""
    line = col("line_text")
    return lines.select(
        "score_path",
        line_format.parse_term(line).alias("term"),
        line_format.parse_score(line).alias("score"),
    )


def parse_score_lines_with_policy(lines: DataFrame, rejects: RejectPolicy) -> DataFrame:
    """Parse raw lines and apply a reject policy. Only malformed lines keep their ``line_text``."""
    is_valid = col("is_valid")
    parsed = parse_score_lines(lines).withColumn(
        "line_text", when(~is_valid, col("line_text"))
    )
    return rejects.screen(parsed, is_valid, "score lines")


def read_scores(
    spark: SparkSession, paths: Paths, rejects: RejectPolicy = DEFAULT_REJECT_POLICY
) -> DataFrame:
    """Read score files or Parquet score tables as ``(score_path, term, score)``."""
    if is_parquet(spark, paths):
        df = spark.read.parquet(*split_paths(paths))
        name = col("score_path") if "score_path" in df.columns else lit("")
        return df.select(
            name.alias("score_path"), "term", df.score.cast("double")
        ).dropna()
    parsed = parse_score_lines_with_policy(read_score_lines(spark, paths), rejects)
    return parsed.where("is_valid").select("score_path", "term", "score")


def write_scores(scores: DataFrame, path: str, score: str = "score") -> None:
    """Write ``term`` and one numeric column as a single score file in a new directory."""
    require_absent(scores.sparkSession, path)
    scores.select(_format_line(score)).write.text(path)


def write_score_bundle(
    scores: DataFrame, path: str, score: str = "score", order: Sequence[str] = ()
) -> None:
    """Write one score file per ``score_path`` as a bundle in a new directory.

    With ``order``, each name's lines are contiguous and sorted by those columns. This shuffles
    each name to a single partition, so it is intended for short lists such as rankings.
    """
    require_absent(scores.sparkSession, path)
    if order:
        scores = scores.repartition("score_path").sortWithinPartitions(
            "score_path", *order
        )
    scores.select(
        format_bundle_line(col("score_path"), _format_line(score))
    ).write.text(f"{path}/{_BUNDLE}")


def write_score_folders(scores: DataFrame, path: str, score: str = "score") -> None:
    """Write one score file per ``score_path``, each as a ``name=...`` partition in a new directory.

    Names too long for the file system are replaced by their SHA-256 digest. A hidden lookup table
    next to the partitions maps the digests back to the original names.
    """
    require_absent(scores.sparkSession, path)
    name = col("score_path")
    encoded = col("encoded")
    is_too_long = length(encoded) > _MAX_FOLDER_NAME
    digest = concat(lit("~~"), sha2(name, 256))
    with_encoded_name = scores.withColumn("encoded", _encode_folder_name(name))
    partition_col = when(is_too_long, digest).otherwise(encoded).alias(_FOLDER_COLUMN)
    lines = with_encoded_name.select(partition_col, _format_line(score).alias("value"))
    # Rebalance so that each small score file is written by one task and large ones are split.
    lines.hint("rebalance", _FOLDER_COLUMN).write.partitionBy(_FOLDER_COLUMN).text(path)

    if first_file_name(scores.sparkSession, f"{path}/{_FOLDER_COLUMN}=~~*"):
        partition_dir = concat(lit(f"{_FOLDER_COLUMN}="), digest)
        long_names = with_encoded_name.where(is_too_long).select(
            partition_dir.alias("file"), name.alias("long_name")
        )
        long_names.distinct().write.parquet(f"{path}/{_LONG_NAMES}")


def format_bundle_line(name: Column, line: Column) -> Column:
    """Format a score line for a bundle by prefixing it with the escaped name and a tab."""
    return concat(line_format.escape(name), lit("\t"), line)


def _format_line(score: str) -> Column:
    return line_format.format_score_line(col("term"), col(score))


def _strip_part_file_name(path: Column) -> Column:
    """Return the parent directory of a part file, leaving other paths unchanged."""
    file_name = substring_index(path, "/", -1)
    parent_dir = left(path, length(path) - length(file_name) - 1)
    return when(file_name.rlike(_PART_FILE), parent_dir).otherwise(path)


def _encode_folder_name(name: Column) -> Column:
    """URL-encode a name, using ``~`` instead of ``%``, which Spark would escape again.

    An empty name is encoded as a single ``~``.
    """
    encoded = replace(url_encode(name), lit("%"), lit("~"))
    for char in "*.":
        encoded = replace(encoded, lit(char), lit(f"~{ord(char):02X}"))
    return when(name == "", "~").otherwise(encoded)


def _decode_folder_name(relative_path: Column) -> Column:
    prefix = f"{_FOLDER_COLUMN}="
    is_encoded = relative_path.rlike(rf"\A{prefix}(?:[\w+-]|~\p{{XDigit}}{{2}})++\z")
    encoded = substr(relative_path, lit(len(prefix) + 1))
    return (
        when(relative_path == f"{prefix}~", "")
        .when(is_encoded, url_decode(replace(encoded, lit("~"), lit("%"))))
        .otherwise(relative_path)
    )
