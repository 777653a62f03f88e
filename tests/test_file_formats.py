"""Tests for score, CSV example and coefficient file I/O. All malformed input is synthetic."""

import ast
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from termfit.errors import EmptyInputError, OutputExistsError, RejectedInputError
from termfit.functions.score_lines import format_score_line
from termfit.sources import coefficients, examples, scores
from termfit.sources.filesystem import read_small_file, write_small_file
from termfit.sources.rejects import RejectPolicy
from tests.comparison import assert_rows, collect_rows

NAMED_SCORES_SCHEMA = "score_path string, term string, score double"
FINITE_FLOAT_STRATEGY = st.floats(allow_nan=False, allow_infinity=False)

SCORE_LINE_CASES = {
    "(u'mango', 3)": ("mango", 3.0),
    "('a', 1e-05)": ("a", 0.00001),
    r"(u'\xe9t\xE9', 2L)": ("été", 2.0),
    " ( u'Été' ,\t-.5 ) ": ("Été", -0.5),
    r"(u'\U00010428', +2.)": ("\N{DESERET SMALL LETTER LONG I}", 2.0),
    "junk": (None, None),
    "('a', 1+1)": (None, None),
    "('a', len('abc'))": (None, None),
    "('a', nan)": (None, None),
    "('a', 1e999)": (None, None),
    r"('\U0000d800', 1)": (None, None),
}


def test_score_lines_are_parsed_without_eval(frame):
    parsed_df = scores.parse_score_lines(
        frame("line_text string", zip(SCORE_LINE_CASES))
    )
    expected = [
        (line, pair[0] is not None, *pair) for line, pair in SCORE_LINE_CASES.items()
    ]
    assert_rows(parsed_df, expected)


@given(st.lists(st.tuples(st.text(), FINITE_FLOAT_STRATEGY), min_size=20))
def test_score_pairs_round_trip_as_ascii_python_literals(frame, pairs):
    line_col = format_score_line(col("term"), col("score")).alias("line_text")
    lines_df = frame("term string, score double", pairs).select(line_col)
    assert [
        ast.literal_eval(text) for (text,) in collect_rows(lines_df) if text.isascii()
    ] == pairs
    assert (
        collect_rows(scores.parse_score_lines(lines_df).select("term", "score"))
        == pairs
    )


@pytest.mark.parametrize(
    "write", [scores.write_score_bundle, scores.write_score_folders]
)
def test_score_file_names_round_trip(spark, frame, tmp_path, write):
    names = [
        "",
        "a",
        "A",
        "_a",
        "../up",
        "part-0",
        "t\tab\n",
        "~41 +%*",
        "x.bundle",
        "é" * 200,
    ]
    rows = [(name, "é", float(i)) for i, name in enumerate(names)]
    path = str(tmp_path / "out")
    write(frame(NAMED_SCORES_SCHEMA, rows), path)
    assert_rows(scores.read_scores(spark, path), rows)
    with pytest.raises(OutputExistsError):
        write(frame(NAMED_SCORES_SCHEMA, rows), path)


def test_long_names_are_written_to_separate_plain_score_files(spark, frame, tmp_path):
    rows = [("語" * 300, "a", 1.0), ("語" * 301, "b", 2.0)]
    scores.write_score_folders(frame(NAMED_SCORES_SCHEMA, rows), str(tmp_path / "out"))
    contents = sorted(path.read_text() for path in tmp_path.glob("out/name=*/part-*"))
    assert contents == ["(u'a', 1.0)\n", "(u'b', 2.0)\n"]
    assert_rows(scores.read_scores(spark, f"{tmp_path}/out/name=*"), rows)


def test_only_numbered_part_files_are_merged_into_one_score_file(spark, tmp_path):
    for name in ("part-one.tf", "part-two.tf", "part-00000", "part-r-00001.txt"):
        (tmp_path / name).write_text("('a', 1)")
    paths_df = scores.read_scores(spark, str(tmp_path)).select("score_path")
    assert_rows(paths_df, zip(["part-one.tf", "part-two.tf", "", ""]))


@pytest.mark.parametrize("old", [None, "old"])
def test_failed_write_leaves_target_unchanged_and_can_be_retried(spark, tmp_path, old):
    path = tmp_path / "beta"
    if old:
        write_small_file(spark, str(path), old)
    with pytest.raises(UnicodeEncodeError):
        write_small_file(spark, str(path), "\ud800", overwrite=bool(old))
    assert [file.read_text() for file in tmp_path.glob("[!.]*")] == [old] * bool(old)
    write_small_file(spark, str(path), "newer", overwrite=bool(old))
    assert read_small_file(spark, str(path)) == "newer"


def test_score_file_name_defaults_to_relative_path(spark, frame, tmp_path):
    scores.write_scores(
        frame("term string, score double", [("a", 1.0)]), str(tmp_path / "tf/one")
    )
    (tmp_path / "plain").write_text("('b', 2)\n")
    expected = [("tf/one", "a", 1.0), ("plain", "b", 2.0)]
    assert_rows(scores.read_scores(spark, str(tmp_path)), expected)


def test_read_examples_uses_most_common_width_and_last_field_as_label(spark, tmp_path):
    path = _write_file(
        tmp_path / "in", "1,2,3,4,5\nx,z,y\n1.5,2.5,4\n1e-3, -.5 ,+2.\n\n1,2,\n"
    )
    reject_policy = RejectPolicy(str(tmp_path / "rejects"))
    valid_rows = [([1.5, 2.5], 4.0), ([0.001, -0.5], 2.0)]
    assert_rows(examples.read_examples(spark, path, rejects=reject_policy), valid_rows)

    rejected_df = spark.read.parquet(f"{reject_policy.folder}/*").select(
        "line_text", "status"
    )
    bad_numbers = [(line, "bad_number") for line in ("x,z,y", "", "1,2,")]
    assert_rows(rejected_df, [("1,2,3,4,5", "bad_width"), *bad_numbers])


@pytest.mark.parametrize(
    ("read", "content"),
    [
        (scores.read_scores, "('a', 1)\njunk\n"),
        (examples.read_examples, "1,2\nx,y\n"),
        (coefficients.read_coefficients, "1,nan\n"),
    ],
)
def test_strict_reader_raises_on_malformed_input(spark, tmp_path, read, content):
    with pytest.raises(RejectedInputError, match="rejected 1 of"):
        read(
            spark,
            _write_file(tmp_path / "in", content),
            rejects=RejectPolicy(strict=True),
        )


def test_read_examples_raises_without_valid_examples(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        examples.read_examples(spark, _write_file(tmp_path / "in", "x,y\n7\n"))


def test_coefficients_round_trip_as_one_line_at_full_precision(spark, tmp_path):
    values = [0.1 + 0.2, -1e-300, 3.0]
    path = tmp_path / "beta"
    coefficients.write_coefficients(spark, values, str(path))
    assert path.read_text() == "0.30000000000000004,-1e-300,3.0\n"
    assert collect_rows(coefficients.read_coefficients(spark, str(path))) == [
        (str(path), values)
    ]
    assert_rows(coefficients.read_coefficients(spark, str(path), width=2), [])


def test_get_latest_model_returns_last_valid_model_with_matching_width(frame):
    models_df = frame(
        "model_id bigint, text string", enumerate(["1,2", " 3 ,4\n", "5", "6,x", None])
    )
    assert coefficients.get_latest_model(models_df, 2) == (1, [3.0, 4.0])
    with pytest.raises(EmptyInputError):
        coefficients.get_latest_model(models_df, 3)


def _write_file(path: Path, content: str) -> str:
    path.write_text(content)
    return str(path)
