"""Compare rankings and reports with pure Python references, complementing the SQL checks."""

import ast
import itertools
import math
from collections import Counter
from contextlib import suppress

import pytest

from termfit.queries import evaluation, text
from tests.brute_force import (
    Problem,
    dot,
    load_examples,
    group_by,
    is_finite,
    load_models,
    table,
    terms,
)
from tests.comparison import assert_rows


class ReferenceCorpus:
    """In-memory corpus keyed by file ID, with per-file and per-folder TF-IDF vectors."""

    def __init__(self, files: dict[int, dict]):
        self.files = files
        doc_freq = Counter(
            term for file in files.values() for term in set(terms(file["body"]))
        )
        self.idf = {
            term: math.log(len(files) / count) for term, count in doc_freq.items()
        }
        self.vectors = {
            file_id: self.vector(file["body"]) for file_id, file in files.items()
        }
        self.pooled = {
            name: " ".join(file["body"] or "" for file in group)
            for name, group in group_by(
                files.values(), lambda file: file["folder"] or ""
            ).items()
        }
        self.folders = {name: self.vector(body) for name, body in self.pooled.items()}

    def vector(self, body: str | None) -> dict:
        return {
            t: n * self.idf[t] for t, n in Counter(terms(body)).items() if t in self.idf
        }


def lengths(a: dict, b: dict) -> float:
    return math.hypot(*a.values()) * math.hypot(*b.values())


def cosine_similarity(a: dict, b: dict) -> float | None:
    return dot(a, b) / lengths(a, b) if lengths(a, b) else None


def rank_top_scores(scores: dict, exclude_zeros: bool = False) -> list[tuple]:
    """Return (rank, key, score) tuples for the 20 highest scores."""
    keys = sorted(key for key, score in scores.items() if score or not exclude_zeros)
    keys.sort(key=lambda key: -round(scores[key], 6))
    return [(rank, key, scores[key]) for rank, key in enumerate(keys[:20], 1)]


@pytest.fixture(params=["tiny", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def corpus(folder) -> ReferenceCorpus:
    return ReferenceCorpus(
        {file["file_id"]: file for file in table(folder, "corpus_files")}
    )


@pytest.fixture
def changes(folder) -> list[dict]:
    """Return corpus changes deduplicated by change ID and sorted by timestamp, then ID."""
    deduplicated = {
        change["change_id"]: change for change in table(folder, "corpus_changes")
    }
    return sorted(
        deduplicated.values(),
        key=lambda change: (change["changed_at"], change["change_id"]),
    )


def test_folder_keywords(spark, folder, corpus):
    expected = [
        (name, *entry)
        for name, vector in corpus.folders.items()
        for entry in rank_top_scores(vector)
    ]
    assert_rows(text.folder_keywords(spark, folder), expected)


def test_top_files_per_term(spark, folder, corpus):
    occurrences = [
        (term, file_id)
        for file_id, file in corpus.files.items()
        for term in terms(file["body"])
    ]
    expected = [
        (term, rank, file_id, count * corpus.idf[term])
        for term, group in group_by(
            occurrences, lambda occurrence: occurrence[0]
        ).items()
        for rank, (_, file_id), count in rank_top_scores(Counter(group))
    ]
    assert_rows(text.top_files_per_term(spark, folder), expected)


def test_idf_coverage(spark, tiny_dir):
    idf_terms = set()
    for line in table(tiny_dir, "score_lines"):
        with suppress(SyntaxError, TypeError, ValueError):
            term, score = ast.literal_eval(line["line_text"].strip().replace("L)", ")"))
            idf_terms |= (
                {term}
                if line["score_path"] == "idf" and math.isfinite(score)
                else set()
            )
    corpus = ReferenceCorpus({f["file_id"]: f for f in table(tiny_dir, "corpus_files")})
    expected = []
    for name, body in corpus.pooled.items():
        tokens = terms(body)
        missing = [term for term in terms(body) if term not in idf_terms]
        expected += [
            (name, len({*tokens}), len({*missing}), len(tokens), len(missing))
        ] * bool(tokens)
    assert_rows(text.idf_coverage(spark, tiny_dir), expected)


def test_refreshed_reports(spark, folder, corpus, changes):
    files = corpus.files | {change["file_id"]: change for change in changes}
    updated_corpus = ReferenceCorpus(
        {file_id: file for file_id, file in files.items() if not file.get("is_deleted")}
    )
    expected = []
    for name, vector in updated_corpus.folders.items():
        old_vector = corpus.folders.get(name, {})
        old_ranks, similarity = {
            term: rank for rank, term, _ in rank_top_scores(old_vector)
        }, cosine_similarity(vector, old_vector)
        expected += [
            (name, *entry, old_ranks.get(entry[1]), similarity)
            for entry in rank_top_scores(vector)
        ]
    assert_rows(text.refreshed_reports(spark, folder), expected)


def test_example_shape(spark, folder):
    def get_split_and_width(row: dict) -> tuple:
        return row["data_split"], (
            -1 if row["features"] is None else len(row["features"])
        )

    def is_valid(row: dict) -> bool:
        return row["features"] is not None and all(
            map(is_finite, [row["label"], *row["features"]])
        )

    groups = group_by(table(folder, "examples"), get_split_and_width)
    expected = [
        (*key, len(rows), sum(map(is_valid, rows))) for key, rows in groups.items()
    ]
    assert_rows(evaluation.example_shape(spark, folder), expected)


def test_model_ranking_by_site(spark, folder):
    models, expected = load_models(folder, 50), []
    for site, rows in group_by(
        load_examples(folder, "test"), lambda row: row["site_id"]
    ).items():
        ranked = rank_top_scores(
            {model_id: -Problem.of(rows).mse(beta) for model_id, beta in models.items()}
        )
        expected += [
            (site, model_id, len(rows), -neg_mse, rank)
            for rank, model_id, neg_mse in ranked
        ]
    expected_with_site = [row for row in expected if row[0] is not None]
    assert_rows(evaluation.model_ranking_by_site(spark, folder), expected_with_site)


def test_worst_errors_by_site(spark, folder):
    (*_, beta), expected = load_models(folder, 50).values(), []
    for site, rows in group_by(
        load_examples(folder), lambda row: row["site_id"]
    ).items():
        errors = {row["example_id"]: Problem.of([row]).mse(beta) for row in rows}
        expected += [
            (site, *entry) for entry in rank_top_scores(errors) if site is not None
        ]
    assert_rows(evaluation.worst_errors_by_site(spark, folder), expected)
