"""Compare iterative and approximate queries with single-machine reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from termfit.errors import EmptyInputError
from termfit.queries import evaluation, text, training
from termfit.sources.tables import load_latest_model
from tests import brute_force
from tests.brute_force import (
    Problem,
    load_examples,
    group_by,
    explode_coefficients,
    table,
    filter_valid_examples,
)
from tests.comparison import assert_rows, collect_rows


def test_ridge_train(spark, data_dir):
    beta, trace = Problem.of(
        filter_valid_examples(table(data_dir, "embeddings"), 64, "embedding")
    ).descend()
    expected = explode_coefficients(beta, len(trace), trace[-1][2], trace[-1][2] < 0.01)
    assert_rows(training.ridge_train(spark, data_dir), expected)


def test_training_trace(spark, data_dir):
    _, trace = Problem.of(load_examples(data_dir, "train")).descend()
    result = training.training_trace(spark, data_dir)
    assert_rows(
        result.drop("elapsed_s"), [(k, *update) for k, update in enumerate(trace)]
    )
    elapsed = [row[-1] for row in sorted(collect_rows(result))]
    assert elapsed == sorted(elapsed) and elapsed[0] >= 0


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    beta, trace = Problem.of(load_examples(data_dir, "train")).descend()
    expected = explode_coefficients(beta, len(trace), trace[-1][2])
    assert_rows(training.ridge_train_resume(spark, data_dir), expected)


def test_warm_start(spark, data_dir):
    model_id, initial_beta = load_latest_model(spark, data_dir)
    beta, trace = Problem.of(load_examples(data_dir, "train")).descend(initial_beta)
    assert_rows(
        training.ridge_warm_start(spark, data_dir),
        explode_coefficients(beta, model_id, len(trace)),
    )


def test_exact_solution(spark, data_dir):
    beta = Problem.of(load_examples(data_dir, "train"), lam=1).minimizer()
    assert_rows(
        training.ridge_exact_solution(spark, data_dir), explode_coefficients(beta)
    )


def test_scaled_features(spark, data_dir):
    raw = Problem.of(load_examples(data_dir, "train"))
    nonconstant = np.ptp(raw.x, axis=0) > 0
    center = np.where(nonconstant, raw.x.mean(0), 0)
    scale = np.where(nonconstant, raw.x.std(0), 1)
    beta, _ = Problem((raw.x - center) / scale, raw.y, lam=1).descend()
    expected = zip(range(50), center, scale, beta, strict=True)
    assert_rows(training.ridge_scaled_features(spark, data_dir), expected)


def test_wide_training(spark, data_dir):
    beta, trace = Problem.of(
        filter_valid_examples(table(data_dir, "wide_examples"), 2000), lam=1
    ).descend()
    expected = explode_coefficients(beta, len(trace), trace[-1][1])
    assert_rows(training.ridge_train_wide(spark, data_dir), expected)


def test_minibatch_is_near_optimal(spark, data_dir):
    problem = Problem.of(load_examples(data_dir, "train"), lam=1)
    result = training.ridge_minibatch(spark, data_dir)
    beta = np.array([row[1] for row in sorted(collect_rows(result))])
    assert problem.objective(beta) <= 1.005 * problem.objective(problem.minimizer())
    assert_rows(
        result, explode_coefficients(beta, problem.objective(beta), len(problem.y))
    )


def test_feature_ablation(spark, data_dir):
    train, test = (
        Problem.of(load_examples(data_dir, split)) for split in ("train", "test")
    )

    def compute_mse(omitted: list[int]) -> float:
        beta, _ = Problem(np.delete(train.x, omitted, 1), train.y).descend()
        return Problem(np.delete(test.x, omitted, 1), test.y).mse(beta)

    ablated_mse = {j: compute_mse([j]) for j in range(50)}
    baseline_mse = compute_mse([])
    ranked_features = sorted(ablated_mse, key=lambda j: -round(ablated_mse[j], 6))
    expected = [
        (j, ablated_mse[j], baseline_mse, rank)
        for rank, j in enumerate(ranked_features, 1)
    ]
    assert_rows(training.feature_ablation(spark, data_dir), expected)


def test_ridge_by_site(spark, data_dir):
    expected = []
    for site, rows in group_by(load_examples(data_dir, "train"), _get_site_id).items():
        if site is not None:
            beta, trace = Problem.of(rows, lam=1).descend()
            expected += [
                (site, *row)
                for row in explode_coefficients(beta, len(rows), len(trace))
            ]
    assert_rows(training.ridge_by_site(spark, data_dir), expected)


def test_site_models_on_test_split(spark, data_dir):
    train = load_examples(data_dir, "train")
    rows_by_site = {
        site: rows
        for site, rows in group_by(train, _get_site_id).items()
        if site is not None
    }
    models = {
        site: Problem.of(rows, lam=1).descend()[0]
        for site, rows in rows_by_site.items()
    }
    pooled, _ = Problem.of(train, lam=1).descend()

    expected_errors = [
        (
            site,
            len(rows_by_site[site]),
            len(rows),
            *map(Problem.of(rows).mse, (models[site], pooled)),
        )
        for site, rows in group_by(
            load_examples(data_dir, "test"), _get_site_id
        ).items()
        if site in models
    ]
    assert_rows(training.site_model_errors(spark, data_dir), expected_errors)

    def predict(row):
        if _get_site_id(row) in models and filter_valid_examples(
            [{**row, "label": 0}], 50
        ):
            return float(models[_get_site_id(row)] @ row["features"])

    test_rows = (
        row for row in table(data_dir, "examples") if row["data_split"] == "test"
    )
    expected = [
        (row["example_id"], _get_site_id(row), predict(row)) for row in test_rows
    ]
    assert_rows(training.predict_by_site(spark, data_dir), expected)


def test_lambda_sweep(spark, data_dir):
    test = Problem.of(load_examples(data_dir, "test"))
    fits = []
    for lam in (0.0, 0.001, 0.01, 0.1, 1.0, 10.0):
        train = Problem.of(load_examples(data_dir, "train"), lam)
        beta, trace = train.descend()
        fits.append((lam, len(trace), train.mse(beta), test.mse(beta)))
    best = min(fits, key=lambda fit: (round(fit[3], 6), -fit[0]))
    assert_rows(
        training.lambda_sweep(spark, data_dir), [(*fit, fit is best) for fit in fits]
    )


def test_cross_validate(spark, data_dir):
    rows, expected = load_examples(data_dir), []
    for fold, held_out in group_by(rows, lambda row: row["example_id"] % 5).items():
        train_rows = [row for row in rows if row["example_id"] % 5 != fold]
        for lam in (0.0, 0.01, 0.1, 1.0):
            beta, trace = Problem.of(train_rows, lam).descend()
            expected.append(
                (lam, fold, len(held_out), len(trace), Problem.of(held_out).mse(beta))
            )
    assert_rows(training.cross_validate(spark, data_dir), expected)


def test_monthly_backtest(spark, data_dir):
    dated_rows = [row for row in load_examples(data_dir) if row["observed_at"]]
    rows_by_month = group_by(
        dated_rows, lambda row: row["observed_at"].date().replace(day=1)
    )
    train_rows, expected = [], []
    for month, rows in sorted(rows_by_month.items()):
        if train_rows:
            beta, _ = Problem.of(train_rows).descend()
            expected.append(
                (month, len(train_rows), len(rows), Problem.of(rows).mse(beta))
            )
        train_rows += rows
    assert_rows(training.ridge_monthly_backtest(spark, data_dir), expected)


def test_gradient_check(spark, data_dir):
    problem = Problem.of(load_examples(data_dir), lam=1)
    beta = np.sin(np.arange(50))
    result = evaluation.gradient_check(spark, data_dir)
    assert_rows(
        result.select("feature_idx", "analytic"),
        explode_coefficients(problem.gradient(beta)),
    )
    for _, analytic, estimate, abs_error in collect_rows(result):
        assert abs_error == abs(estimate - analytic) < 1e-4


def test_error_quantiles(spark, data_dir):
    _, beta = load_latest_model(spark, data_dir)
    rows_by_site = group_by(load_examples(data_dir), _get_site_id)
    result = collect_rows(evaluation.approx_error_quantiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(rows_by_site.keys() - {None})
    for site, n, *estimates in result:
        errors = sorted(
            abs(row["label"] - np.dot(row["x"], beta)) for row in rows_by_site[site]
        )
        assert n == len(errors)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n), n)
            assert errors[low - 1] - 1e-9 <= estimate <= errors[high - 1] + 1e-9


def test_text_ridge_train(spark, data_dir):
    vocabulary, problem = _make_rating_problem(
        data_dir, _compute_mean_ratings(data_dir), lam=0
    )
    beta, trace = problem.descend()
    expected = [
        (term, weight, len(trace))
        for term, weight in zip(vocabulary, beta, strict=True)
    ]
    assert_rows(training.text_ridge_train(spark, data_dir), expected, tolerance=1e-11)


def test_predicted_ratings_match_exact_fit_excluding_held_out_files(spark, data_dir):
    ratings = _compute_mean_ratings(data_dir)
    vectors = brute_force.corpus_vectors(data_dir)
    train_ratings = {
        file_id: rating for file_id, rating in ratings.items() if file_id % 5
    }
    vocabulary, problem = _make_rating_problem(data_dir, train_ratings, lam=0.001)
    weights = dict(zip(vocabulary, problem.minimizer(), strict=True))
    expected = [
        (
            key,
            key % 5 == 0,
            ratings.get(key),
            brute_force.dot(vectors.get(key, {}), weights),
        )
        for key in (row["file_id"] for row in table(data_dir, "corpus_files"))
    ]
    assert_rows(
        training.predict_file_ratings(spark, data_dir), expected, tolerance=5e-3
    )


def test_approx_top_terms(spark, data_dir):
    bodies = (row["body"] for row in table(data_dir, "corpus_files"))
    counts = Counter(term for body in bodies for term in brute_force.terms(body))
    total = counts.total()
    result = collect_rows(text.approx_top_terms(spark, data_dir))
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in result
    }
    for term, estimate, n_occurrences in result:
        assert n_occurrences == total and counts[term] >= 0.0005 * total
        assert abs(estimate - counts[term]) <= 0.00025 * total


def test_approx_vocabulary_size(spark, data_dir):
    def count_distinct_terms(rows):
        return len({term for row in rows for term in brute_force.terms(row["body"])})

    files = table(data_dir, "corpus_files")
    vocab_size = count_distinct_terms(files)
    by_folder = group_by(files, lambda row: row["folder"] or "")
    result = collect_rows(text.approx_vocabulary_size(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(by_folder)
    for folder, n_files, folder_terms, corpus_terms in result:
        assert n_files == len(by_folder[folder])
        assert folder_terms == pytest.approx(
            count_distinct_terms(by_folder[folder]), rel=0.05
        )
        assert corpus_terms == pytest.approx(vocab_size, rel=0.05)


@pytest.mark.parametrize(
    "query",
    [
        training.ridge_train,
        training.training_trace,
        training.ridge_train_resume,
        training.ridge_warm_start,
        training.ridge_exact_solution,
        training.ridge_scaled_features,
        training.ridge_train_wide,
        training.ridge_minibatch,
        training.lambda_sweep,
        training.site_model_errors,
        evaluation.gradient_check,
    ],
)
def test_query_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(EmptyInputError):
        query(spark, empty_dir)


def _get_site_id(row: dict) -> int | None:
    return row["site_id"]


def _compute_mean_ratings(data_dir: str) -> dict:
    ratings = table(data_dir, "file_ratings")
    finite_ratings = [row for row in ratings if brute_force.is_finite(row["rating"])]
    by_file = group_by(finite_ratings, lambda row: row["file_id"])
    return {
        key: float(np.mean([row["rating"] for row in rows]))
        for key, rows in by_file.items()
    }


def _make_rating_problem(
    data_dir: str, ratings: dict, lam: float
) -> tuple[list[str], Problem]:
    vectors = {
        k: v for k, v in brute_force.corpus_vectors(data_dir).items() if k in ratings
    }
    vocabulary = sorted({term for vector in vectors.values() for term in vector})
    x = np.array(
        [[vector.get(term, 0.0) for term in vocabulary] for vector in vectors.values()]
    )
    return vocabulary, Problem(x, np.array([ratings[key] for key in vectors]), lam)
