"""Readers for UTF-8 text files, producing one row per line or one document per file.

Every reader accepts a file, a directory, a glob, a comma-separated list of these, or a Python list.
Directories are searched recursively. Names starting with ``_`` or ``.`` are skipped, and compressed
files are decompressed. Invalid UTF-8 bytes are replaced with U+FFFD. The ``path`` column includes
the scheme and host, except for local files.

Spark's text source takes about ten times as long to open a file as its binary source. This overhead
dominates for a corpus of small files, so those are read as bytes and decoded here.
"""

import math
import re
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    input_file_name,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from termfit.plans.checkpoints import checkpoint
from termfit.plans.joins import balanced_join
from termfit.sources.filesystem import FileListing, absolute_path, first_file_name

Paths = str | Sequence[str]

_COMMA_OUTSIDE_BRACES = re.compile(r",(?![^{}]*\})")
_FROM_FIRST_GLOB_SEGMENT = re.compile(r"[^/]*[*?\[{].*")

_NO_HOST = r"\A([^:/]+:)/(?!/)"
_COMPRESSED = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_LINE = r"\G(?:\A\x{FEFF})?+(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"

MANY_FILES_THRESHOLD = 256
_SMALL_FILE_BYTES = 2**20
_FILES_PER_TASK = 5000
_BYTES_PER_TASK = 128 * 2**20


def split_paths(paths: Paths) -> list[str]:
    """Return the paths as a list, splitting a string on commas outside ``{a,b}`` globs."""
    if isinstance(paths, str):
        return [path for path in _COMMA_OUTSIDE_BRACES.split(paths) if path]
    return list(paths)


def common_root(spark: SparkSession, paths: Paths) -> str:
    """Return the deepest common ancestor of the paths, as a prefix of the ``path`` column.

    The result ends in a slash, or is empty if there is no common ancestor.
    """
    literal_prefixes = (
        _FROM_FIRST_GLOB_SEGMENT.sub("", path) or "." for path in split_paths(paths)
    )
    path_segments = [
        absolute_path(spark, prefix).rstrip("/").split("/")
        for prefix in literal_prefixes
    ]
    return "".join(f"{segment}/" for segment in commonprefix(path_segments))


def relative_path(root: str) -> Column:
    """Return the ``path`` column relative to a :func:`common_root` (empty for the root itself)."""
    return substr("path", lit(len(root) + 1))


def is_parquet(spark: SparkSession, paths: Paths) -> bool:
    """Return whether the inputs are Parquet rather than text, based on the first file's name."""
    file_names = filter(
        None, (first_file_name(spark, path) for path in split_paths(paths))
    )
    return next(file_names, "").endswith(".parquet")


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one ``(path, line_text)`` row per line. Large files are read in parallel splits.

    Lines end at LF, CRLF or CR. A byte order mark at the start of a file is dropped; nothing else
    is trimmed, and blank lines are preserved.
    """
    lines = _scan(spark, paths, "text")
    line_col = make_valid_utf8("value").alias("line_text")
    listing = FileListing(lines)
    if listing.n_files <= MANY_FILES_THRESHOLD:
        return lines.select(_decode_path(), line_col)

    is_small = (col("_metadata.file_size") <= _SMALL_FILE_BYTES) & ~_is_compressed()
    exploded_line_col = explode(
        regexp_extract_all(_decode_content(), lit(_LINE), 1)
    ).alias("line_text")
    small_file_lines = (
        _scan(spark, paths, "binaryFile")
        .where(is_small)
        .select(_decode_path(), exploded_line_col)
    )
    return _resize_scan_partitions(small_file_lines, listing).union(
        lines.where(~is_small).select(_decode_path(), line_col)
    )


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_id`` within each file.

    Large files are still read in parallel splits; the running total covers only per-split counts.
    """
    split_keys = ["path", "_split"]
    lines = checkpoint(
        _scan(spark, paths, "text").select(
            _decode_path(),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_serial"),
            make_valid_utf8("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("_n_lines").over(
        Window.partitionBy("path").orderBy("_split")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("_n_lines"), F.max("_serial").alias("_last"))
        .select(*split_keys, (cumulative_lines - col("_last")).alias("_shift"))
    )
    line_id = (col("_serial") + col("_shift")).alias("line_id")
    return balanced_join(lines, offsets, split_keys).select(
        "path", line_id, "line_text"
    )


def read_corpus(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file's full content as one ``(path, text)`` row."""
    files = CorpusFiles(spark, paths)
    return files.with_content().union(files.without_content())


class CorpusFiles:
    """Corpus reader that lists its files once.

    Spark's scans skip zero-byte files, but they are documents and count towards ``n_files``.
    """

    def __init__(self, spark: SparkSession, paths: Paths):
        self._spark, self._paths = spark, paths
        self._files = _scan(spark, paths, "binaryFile")
        self._listing = FileListing(self._files)
        self.n_files = self._listing.n_files

    def with_content(self) -> DataFrame:
        """Return ``(path, text)`` for the non-empty files."""
        uncompressed = self._files.where(~_is_compressed()).select(
            _decode_path(), _decode_content()
        )
        uncompressed = _resize_scan_partitions(uncompressed, self._listing)
        if self._files.where(_is_compressed()).isEmpty():
            return uncompressed
        compressed = _scan(self._spark, self._paths, "text", wholetext=True).where(
            _is_compressed()
        )
        return uncompressed.union(
            compressed.select(_decode_path(), make_valid_utf8("value"))
        )

    def without_content(self) -> DataFrame:
        """Return ``(path, text)`` for the empty files a scan skips, without opening any file."""
        scanned_paths = _resize_scan_partitions(
            self._files.select(_decode_path()), self._listing
        ).hint("merge")
        listed_paths = self._listing.uris().select(_decode_path(col("uri")))
        return listed_paths.join(scanned_paths, "path", "left_anti").withColumn(
            "text", lit("")
        )


def _scan(spark: SparkSession, paths: Paths, file_format: str, **options) -> DataFrame:
    return spark.read.load(
        split_paths(paths), file_format, recursiveFileLookup=True, **options
    )


def _resize_scan_partitions(df: DataFrame, listing: FileListing) -> DataFrame:
    """Coalesce by file count and size. By default Spark gives a task 32 files, however small."""
    n_tasks = math.ceil(
        listing.n_files / _FILES_PER_TASK + listing.n_bytes / _BYTES_PER_TASK
    )
    return df.coalesce(max(n_tasks, df.sparkSession.sparkContext.defaultParallelism))


def _is_compressed() -> Column:
    return col("_metadata.file_name").rlike(_COMPRESSED)


def _decode_content() -> Column:
    return make_valid_utf8(col("content").cast("string")).alias("text")


def _decode_path(uri: Column | None = None) -> Column:
    """Percent-decode a file URI, defaulting to that of the current input file.

    This runs for every line, so the common URI forms avoid regular expressions.
    """
    uri = input_file_name() if uri is None else uri
    encoded = regexp_replace(
        regexp_replace(uri, _NO_HOST, "$1///"), r"\Afile://[^/]*", ""
    )
    return (
        when(uri.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B"))))
        .when(uri.startswith("file:///"), replace(uri, lit("file://")))
        .when(~uri.startswith("file:") & uri.contains("://"), uri)
        .otherwise(encoded)
        .alias("path")
    )
