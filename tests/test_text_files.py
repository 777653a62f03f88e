"""Tests for reading text files from disk as lines and as whole documents."""

import gzip

import pytest
from pyspark.sql.functions import col

from termfit.sources import text_files
from termfit.sources.scores import read_score_lines
from tests.comparison import assert_rows, get_physical_plan
from tests.conftest import session_settings
from tests.odd_tables import BOM

LINE_SPLIT_CASES = {
    "": [],
    BOM: [],
    "\n": [""],
    "a\nb": ["a", "b"],
    "a\r\n\r\n b \rc\n": ["a", "", " b ", "c"],
    f"{BOM}{BOM}a\n{BOM}b\n": [f"{BOM}a", f"{BOM}b"],
    "a\x85b\x0cc\N{LINE SEPARATOR}": ["a\x85b\x0cc\N{LINE SEPARATOR}"],
    "long " * 300_000: ["long " * 300_000],
}


@pytest.fixture
def corpus(tmp_path) -> dict[str, str]:
    """Write each text to a path with special characters, plus a gzip file and a hidden file."""
    (tmp_path / "sub folder").mkdir()
    texts = {
        tmp_path / f"sub folder/{i}+%20 #.txt": text
        for i, text in enumerate(LINE_SPLIT_CASES)
    }
    for path, text in texts.items():
        path.write_bytes(text.encode())
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"a\nb"))
    (tmp_path / "_SUCCESS").write_text("not a document")
    return {
        str(path): text
        for path, text in {**texts, tmp_path / "packed.gz": "a\nb"}.items()
    }


def test_reads_one_document_per_file(spark, tmp_path, corpus):
    assert_rows(text_files.read_corpus(spark, str(tmp_path)), corpus.items())


@pytest.mark.parametrize("n_empty_files", [0, text_files.MANY_FILES_THRESHOLD])
def test_line_splitting_is_independent_of_file_count(
    spark, tmp_path, corpus, n_empty_files
):
    for i in range(n_empty_files):
        (tmp_path / f"empty{i}").touch()
    expected = [
        (path, line) for path, text in corpus.items() for line in LINE_SPLIT_CASES[text]
    ]
    assert_rows(text_files.read_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("paths", "expected"),
    [("@/a.txt", "a"), ("@", "abc"), ("@/*.txt", "ab"), ("@/{a,b}.txt,@/c.log", "abc")],
)
def test_reads_files_directories_globs_and_path_lists(spark, tmp_path, paths, expected):
    for name in ("a.txt", "b.txt", "c.log"):
        (tmp_path / name).write_text(name[0])
    for read in (text_files.read_lines, text_files.read_corpus):
        assert_rows(
            read(spark, paths.replace("@", str(tmp_path))).drop("path"), zip(expected)
        )


def test_line_numbers_continue_across_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 1001))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = text_files.read_numbered_lines(spark, str(tmp_path))
    assert (
        lines.where(col("line_id") == col("line_text").cast("bigint")).count() == 2000
    )


@pytest.mark.parametrize("n_files", [4, 304])
def test_invalid_utf8_is_replaced_regardless_of_file_count(spark, tmp_path, n_files):
    # The invalid UTF-8 below is synthetic test data.
    for i in range(n_files):
        (tmp_path / str(i)).write_bytes(b"caf\xe9\n\xf0\x9f!")
    lines = text_files.read_lines(spark, str(tmp_path)).select(
        col("line_text").cast("binary")
    )
    assert_rows(lines, [("caf\ufffd".encode(),), ("\ufffd!".encode(),)] * n_files)


def test_read_corpus_does_not_build_path_table_on_driver(spark, tmp_path, corpus):
    plan = get_physical_plan(text_files.read_corpus(spark, str(tmp_path)))
    assert "LocalTableScan" not in plan and "Broadcast" not in plan


def test_same_path_on_different_hosts_yields_distinct_documents(spark, tmp_path):
    for host, text in (("one", "text"), ("two", "")):
        (tmp_path / host).mkdir()
        (tmp_path / host / "a b").write_text(text)
        mount_key = f"fs.viewfs.mounttable.{host}.link./data"
        spark._jsc.hadoopConfiguration().set(mount_key, (tmp_path / host).as_uri())
    paths = "viewfs://one/data,viewfs://two/data"
    relative_path = text_files.relative_path(text_files.common_root(spark, paths))
    assert_rows(
        text_files.read_corpus(spark, paths).select("path", relative_path),
        [(f"viewfs://{host}/data/a b", f"{host}/data/a b") for host in ("one", "two")],
    )
    assert_rows(read_score_lines(spark, paths), [("one/data/a b", "text")])
