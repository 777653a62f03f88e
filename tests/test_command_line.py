"""End-to-end job tests from input files to output files. All malformed input is synthetic."""

import ast
import logging
from math import log
from pathlib import Path

import pytest

from termfit.cli import main
from termfit.errors import InvalidSettingsError
from termfit.jobs.chain import CorpusPipeline
from termfit.jobs.ridge import RidgeJob
from termfit.jobs.streams import run_stream
from termfit.jobs.text import run_text_job
from termfit.queries.text import CORPUS_SIZE_SQL
from termfit.sources.scores import read_scores
from tests.comparison import assert_matches_sql, assert_rows
from tests.test_tfidf import FRUIT_DOCUMENTS

COSINE_OF_FIRST_TWO = log(1.5) ** 2 / (log(1.5) ** 2 + (2 * log(3)) ** 2)


@pytest.fixture
def termfit(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing a small corpus."""
    (tmp_path / "corpus").mkdir()
    for name, text in FRUIT_DOCUMENTS:
        (tmp_path / "corpus" / name).write_text(text)

    def run(command: str, status: int = 0) -> None:
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in command.split()]) == status
        )

    return run


def test_text_modes_chain_through_score_files(termfit, tmp_path):
    termfit("IDF @/corpus @/idf")
    for name in ("d1", "d2"):
        termfit(f"TF @/corpus/{name} @/tf/{name}")
        termfit(f"TFIDF @/tf/{name} @/tfidf/{name} --idfvalues @/idf")
    termfit("SIM @/tfidf/d1 @/cosine --other @/tfidf/d2")
    termfit("MERGE @/tf @/merged")
    termfit("TOP @/merged @/top -k 2")

    assert _pairs(tmp_path / "tf/d1") == {"mango": 2, "apple": 1, "the": 1}
    expected = {"mango": 2 * log(3), "apple": log(1.5), "the": 0}
    assert _pairs(tmp_path / "tfidf/d1") == pytest.approx(expected)
    assert float((tmp_path / "cosine").read_text()) == pytest.approx(
        COSINE_OF_FIRST_TWO
    )
    assert (tmp_path / "top").read_text() == "(u'apple', 2)\n(u'cherry', 2)\n"


def test_per_file_mode_processes_score_files_separately(spark, termfit, tmp_path):
    files = {
        "tf/x": "('a', 3)\n('b', 2)",
        "tf/y": "('a', 1)",
        "idf": "('a', 1.0)\n('b', 2.0)",
    }
    _write_files(tmp_path, {**files, "pairs": "x,y\nx,x\nx,unknown"})
    termfit("TFIDF @/tf @/tfidf --idfvalues @/idf --per-file")
    termfit("TOP @/tfidf @/top --per-file -k 1")
    termfit("SIM @/tfidf @/sim --other @/tf --pairs @/pairs")

    assert_rows(
        read_scores(spark, str(tmp_path / "top")), [("x", "b", 4.0), ("y", "a", 1.0)]
    )
    expected = [("x", "y", 0.6), ("x", "x", 17 / 5 / 13**0.5), ("x", "unknown", None)]
    assert_rows(spark.read.parquet(str(tmp_path / "sim")), expected)


@pytest.mark.parametrize(
    "mode", ["TF", "IDF", "TFIDF", "TOP", "MERGE", "IMPORT-SCORES"]
)
def test_fails_without_modifying_existing_output(termfit, tmp_path, capsys, mode):
    _write_files(tmp_path, {"taken/keep": "precious"})
    termfit(f"{mode} @/corpus @/taken", status=1)
    assert "already exists" in capsys.readouterr().err
    assert [path.read_text() for path in (tmp_path / "taken").iterdir()] == ["precious"]


def test_malformed_lines_are_quarantined_and_fail_strict_jobs(spark, termfit, tmp_path):
    _write_files(tmp_path, {"scores": "('a', 1.5)\njunk"})
    termfit("TOP @/scores @/top --strict --rejects @/rejects", status=1)
    assert not (tmp_path / "top").exists()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects/*").select("line_text"), [("junk",)]
    )

    termfit("TOP @/scores @/top")
    assert (tmp_path / "top").read_text() == "(u'a', 1.5)\n"
    assert (tmp_path / "_top.rejected").is_dir()


def test_chain_reuses_completed_stages_and_reruns_failed_stages(
    spark, termfit, tmp_path
):
    termfit("CHAIN @/corpus @/work --stage idf", status=1)
    termfit("CHAIN @/corpus @/work --stage tf")
    _write_files(
        tmp_path, {"pairs": "d1,d2", "work/idf/attempt-crashed/part-0.parquet": "cut"}
    )
    termfit("CHAIN @/corpus @/work -k 1")
    termfit("CHAIN @/corpus @/work --stage sim --pairs @/pairs")

    top_df, sim_df = (
        spark.read.parquet(f"{tmp_path}/work/{stage}/*") for stage in ("top", "sim")
    )
    assert_rows(top_df.select("term"), zip(["mango", "cherry", "durian"]))
    assert_rows(sim_df, [("d1", "d2", COSINE_OF_FIRST_TWO)])
    assert len(list(tmp_path.glob("work/tf/*"))) == 1

    termfit("CHAIN @/corpus @/work -k 1")
    termfit("CHAIN @/corpus @/work -k 5", status=1)
    _write_files(tmp_path, {"pairs": "d1,d3"})
    termfit("CHAIN @/corpus @/work --stage sim --pairs @/pairs", status=1)
    _write_files(tmp_path, {"corpus/d1": "rewritten"})
    termfit("CHAIN @/corpus @/work -k 1", status=1)


@pytest.mark.parametrize(
    ("command", "first", "second"),
    [
        ("TOP @/in @/out", "('a', 1)\n('b', 2)", "('c', 3)"),
        ("SIM @/in @/out --other @/in", "('a', 0)", "('a', 1)"),
        ("RIDGE --traindata @/in --beta @/out", "1,1,5", "1,0"),
    ],
)
def test_replacing_result_files_requires_overwrite_flag(
    termfit, tmp_path, command, first, second
):
    _write_files(tmp_path, {"in": first})
    termfit(command)
    _write_files(tmp_path, {"in": second})
    termfit(command, status=1)
    termfit(f"{command} --overwrite")
    termfit(f"{command.replace('@/out', '@/corpus')} --overwrite", status=1)
    assert (tmp_path / "out").read_text() in ("(u'c', 3)\n", "1.0", "0.0\n")


@pytest.mark.parametrize(
    ("command", "line"),
    [
        ("TOP @/in @/out", "('a', 1)\n"),
        ("RIDGE --traindata @/in --beta @/out", "1,2\n"),
    ],
)
def test_single_pass_jobs_do_not_materialize_input(
    termfit, tmp_path, monkeypatch, command, line
):
    monkeypatch.delattr("termfit.sources.rejects.measure")
    _write_files(tmp_path, {"in": line * 100 + "junk"})
    termfit(f"{command} --strict --rejects @/strict", status=1)
    assert not (tmp_path / "out").exists()
    termfit(command)
    assert list(tmp_path.glob("_out.rejected/*/part-*"))


@pytest.mark.parametrize("mode", ["TOP --per-file", "MERGE", "TFIDF --idfvalues @/in"])
def test_fully_malformed_input_is_quarantined(termfit, tmp_path, mode):
    _write_files(tmp_path, {"in": "junk"})
    termfit(f"{mode} @/in @/out")
    assert list(tmp_path.glob("_out.rejected/*/part-*"))


def test_jobs_read_imported_tables(spark, termfit, tmp_path, capsys):
    files = {
        "tf/x": "('a', 3)\n('b', 2)",
        "idf": "('a', 1.0)\n('b', 2.0)",
        "csv": "1,2\n2,4\n",
    }
    _write_files(tmp_path, files)
    termfit("KEYWORDS @/tf @/typed --idfvalues @/idf -k 1")
    termfit("TFIDF @/typed/tf @/again --idfvalues @/idf --parquet")
    termfit("SIM @/again @/cosine --other @/typed/tfidf")
    assert_rows(read_scores(spark, f"{tmp_path}/typed/top"), [("x", "b", 4.0)])
    assert float((tmp_path / "cosine").read_text()) == pytest.approx(1)

    termfit("IMPORT-EXAMPLES @/csv @/table")
    termfit("RIDGE --traindata @/table --testdata @/csv --beta @/beta --eps 1e-9")
    assert float(_parse_printed_values(capsys)["mse"]) == pytest.approx(0)


def test_promotion_replaces_only_worse_models(termfit, tmp_path):
    models = {"models/worse": "0", "models/better": "3", "models/wider": "0,0"}
    _write_files(tmp_path, {"train": "1,2\n", "test": "1,3\n", **models})
    termfit(
        "RIDGE --traindata @/train --testdata @/test --beta @/models --promote --eps 1e-9"
    )
    coefficients = [ast.literal_eval((tmp_path / name).read_text()) for name in models]
    assert coefficients == [pytest.approx(2), 3, (0, 0)]


def test_report_refresh_preserves_paths_and_drops_deleted_folders(
    spark, termfit, tmp_path
):
    _write_files(
        tmp_path, {"old/a/1": "x y", "old/gone/2": "z", "new/a/1": "x", "new/b/3": ""}
    )
    termfit("REPORTS @/old @/reports")
    paths = set(tmp_path.glob("reports/**/*"))
    termfit("REPORTS @/new @/reports", status=1)
    termfit("REPORTS @/new @/reports --overwrite")

    assert set(tmp_path.glob("reports/**/*")) == paths
    keyword_lines, cosine_lines = (
        sorted(
            line
            for file in tmp_path.glob(pattern)
            for line in file.read_text().splitlines()
        )
        for pattern in (
            "reports/current/lists.*/part-*",
            "reports/current/cosines.*/part-*",
        )
    )
    assert keyword_lines == [f"a\t(u'x', {log(2)})"]
    assert [line[:8] for line in cosine_lines] == ["a\t0.7071", "b\tNaN"]


def test_rejects_unknown_modes(spark, frame, tmp_path):
    with pytest.raises(SystemExit):
        main(["BOTTOM", "in", "out"])
    with pytest.raises(InvalidSettingsError):
        run_text_job(spark, "BOTTOM", "in", "out")
    with pytest.raises(InvalidSettingsError):
        run_stream(spark, "bottom", "in", "out")
    with pytest.raises(InvalidSettingsError):
        CorpusPipeline(frame("id int, text string", []), "id", str(tmp_path)).run(
            "bottom"
        )


def test_training_and_evaluation_run_together_or_separately(
    termfit, tmp_path, capsys, caplog
):
    _write_files(
        tmp_path, {"train": "1,0,1\n0,1,2\n1,1,3\n", "test": "2,1,4\n", "narrow": "1\n"}
    )
    with caplog.at_level(logging.INFO):
        termfit("RIDGE --traindata @/train --testdata @/test --beta @/beta --N 2")
    metrics = _parse_printed_values(capsys)
    assert (metrics["k"], metrics["converged"]) == ("5", "True")
    assert ast.literal_eval((tmp_path / "beta").read_text()) == pytest.approx(
        (1.0048, 1.9904)
    )
    assert float(metrics["mse"]) == pytest.approx(0, abs=1e-12)
    assert sum(message.startswith("update ") for message in caplog.messages) == 6

    termfit("RIDGE --traindata @/train --beta @/short --lam 1 --max_iter 1 --eps 0.5")
    assert "mse" not in _parse_printed_values(capsys)
    termfit("RIDGE --testdata @/test --beta @/short --silent")
    assert float(_parse_printed_values(capsys)["mse"]) == pytest.approx(
        (4 - 2 * 0.96 - 1.2) ** 2
    )
    termfit("RIDGE --testdata @/test --beta @/narrow", status=1)
    termfit("RIDGE", status=1)


def test_run_many_saves_reloads_and_evaluates_models(spark, frame, tmp_path):
    _write_files(tmp_path, {"train": "1,0,1\n0,1,2\n1,1,3\n", "test": "1,0,2\n"})
    run_configs = [(1, 1, 1, None), (2, None, 0, None)]
    runs_df = frame("run_id bigint, lam double, max_iter int, eps double", run_configs)
    job = RidgeJob(spark, str(tmp_path / "train"), str(tmp_path / "test"))
    results_df = job.run_many(runs_df, str(tmp_path / "models")).drop("grad_norm")
    assert_rows(results_df, [(1, 1, False, (2 - 0.96) ** 2), (2, None, None, None)])
    (model_file,) = tmp_path.glob("models/*/part-*")
    assert ast.literal_eval(model_file.read_text()) == pytest.approx((0.96, 1.2))


def test_validates_and_imports_files(spark, termfit, tmp_path):
    _write_files(
        tmp_path,
        {"SCORES": "('a', 1)\n('a', 2)\njunk\n", "EXAMPLES": "1,2\n3,4\n5,6,7\nx,y"},
    )
    for kind in ("SCORES", "EXAMPLES"):
        termfit(f"CHECK-{kind} @/{kind} @/report/{kind}")
        termfit(f"IMPORT-{kind} @/{kind} @/table/{kind}")

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name)).drop("path", "score_path")

    assert_rows(read_output("report/SCORES"), [(3, 1, 1, 1, False)])
    assert_rows(read_output("report/EXAMPLES"), [(4, 1, 1, 3, False)])
    assert_rows(read_output("table/SCORES"), [("a", 1.0), ("a", 2.0)])
    assert_rows(read_output("table/EXAMPLES"), [([1.0], 2.0), ([3.0], 4.0)])


def test_built_in_query_matches_reference_sql(spark, termfit, tmp_path, tiny_dir):
    termfit(f"QUERY corpus_size {tiny_dir} @/sizes")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "sizes")), CORPUS_SIZE_SQL, tiny_dir
    )


def test_stream_resumes_after_restart(spark, frame, termfit, tmp_path):
    for run in range(2):
        batch_df = frame("file_id bigint, body string", [(run, "a b a")])
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        termfit(f"STREAM term_frequency @/inbox @/job --export @/result{run}")
    assert_rows(
        spark.read.parquet(str(tmp_path / "result1")), [("", "a", 4), ("", "b", 2)]
    )


def _write_files(base_dir: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(content)


def _pairs(score_dir: Path) -> dict:
    parts = (part.read_text() for part in score_dir.glob("part-*"))
    return dict(ast.literal_eval(line) for part in parts for line in part.splitlines())


def _parse_printed_values(capsys) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in capsys.readouterr().out.split())
