"""File utilities for any Hadoop-compatible file system available to the Spark session.

Retryable output is written as an *attempt*: a new directory that is ignored until it has a
completion marker. Output with a fixed path is written to a hidden staging path, then renamed.
Only scratch directories and staging paths are ever deleted, and only by the run that created them.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from termfit.errors import OutputExistsError
from termfit.plans.checkpoints import new_work_dir

_COMPLETE = "_COMPLETE"
_NAMES_PER_TASK = 5000


class FileListing:
    """The input files of a DataFrame. The file paths stay in the JVM."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._files = df._jdf.inputFiles()
        self.n_files = len(self._files)
        self.n_bytes = int(
            str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )

    def uris(self) -> DataFrame:
        """Return one ``uri`` row per file. Paths are converted to rows only on the executors."""
        spark, jvm = self._spark, self._spark._jvm
        # Py4J does not accept a String[] where a method takes an Object[].
        object_array = spark.sparkContext._gateway.new_array(
            jvm.java.lang.Object, self.n_files
        )
        jvm.java.lang.System.arraycopy(self._files, 0, object_array, 0, self.n_files)
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        n_partitions = self.n_files // _NAMES_PER_TASK + 1
        java_rdd = spark._jsc.parallelize(
            jvm.java.util.Arrays.asList(object_array), n_partitions
        )
        uris = spark._jsparkSession.createDataset(java_rdd.rdd(), string_encoder)
        return DataFrame(uris.toDF(), spark).toDF("uri")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, path: str, unless_file: bool = False) -> None:
    """Fail fast if the output path exists. ``unless_file`` allows an existing regular file."""
    if exists(spark, path) and not (unless_file and is_file(spark, path)):
        raise OutputExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def first_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of one file Spark would read for a path or glob, without a full listing."""
    fs, hadoop_path = _resolve(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        if name := _find_first_visible_file(fs, status):
            return name
    return None


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the scheme and authority unless it is local."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    prefix = (
        ""
        if uri.getScheme() == "file"
        else f"{uri.getScheme()}://{uri.getAuthority() or ''}"
    )
    return prefix + uri.getPath()


def write_small_file(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a single UTF-8 file, for results of bounded size such as a model or a top-k list.

    The write is atomic. Set ``overwrite`` to replace an existing file.
    """
    require_absent(spark, path, unless_file=overwrite)
    with draft_of(spark, path, overwrite) as staging_path:
        fs, hadoop_path = _resolve(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


@contextmanager
def draft_of(spark: SparkSession, path: str, overwrite: bool = False) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and move it into place on success.

    With ``overwrite``, each staged file atomically replaces the existing file of the same name.
    On failure, existing files that have not yet been replaced remain intact.
    """
    parent, _ = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
    try:
        yield staging_path
        if not overwrite:
            require_absent(spark, path)
        move(spark, staging_path, path)
    finally:
        fs, hadoop_path = _resolve(spark, staging_path)
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, overwriting any target files of the same name."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    if not fs.exists(target_path):
        moved = fs.rename(source_path, target_path)
    elif fs.isDirectory(source_path):
        for name in list_names(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")
        return
    elif fs.getUri().getScheme() == "file":
        # Only the raw local file system overwrites atomically, but it does not move checksum files.
        rename = fs.getRawFileSystem().rename
        moved = rename(source_path, target_path) and rename(
            *map(fs.getChecksumFile, (source_path, target_path))
        )
    else:
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(source_path, target_path, options)
        return
    if not moved:
        raise OSError(f"could not move {source} to {target}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by :func:`write_small_file`."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def new_attempt(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique attempt path under ``folder``, and write a completion marker on success."""
    attempt_path = f"{folder}/attempt-{uuid.uuid4().hex}"
    yield attempt_path
    write_small_file(spark, f"{attempt_path}/{_COMPLETE}", "")


def find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the completed attempt under ``folder``, if any."""
    attempt_paths = (f"{folder}/{name}" for name in list_names(spark, folder))
    return next(
        (path for path in attempt_paths if exists(spark, f"{path}/{_COMPLETE}")), None
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    scratch_dir = new_work_dir(spark, "scratch")
    require_absent(spark, scratch_dir)
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    require_absent(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _find_first_visible_file(fs, status) -> str | None:
    if status.isFile():
        return status.getPath().getName()
    entries = fs.listStatusIterator(status.getPath())
    while entries.hasNext():
        entry = entries.next()
        is_hidden = entry.getPath().getName().startswith(("_", "."))
        if not is_hidden and (name := _find_first_visible_file(fs, entry)):
            return name
    return None


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
