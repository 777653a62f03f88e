"""Tests for losses, gradients and training on datasets small enough to verify directly."""

import math
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, cos, expr, sin, sqrt

from termfit.errors import DivergedError, InvalidSettingsError
from termfit.operators import loss, predictions
from termfit.operators.condense import MAX_CONDENSED_WIDTH, condense
from termfit.training.blocks import BlockSet
from termfit.training.descent import Settings
from termfit.training.many import fit_runs
from termfit.training.minibatch import ridge_minibatch
from termfit.training.postings import Postings
from termfit.training.resume import load_state, train_resumably
from termfit.training.ridge import ridge_train, ridge_train_scaled, build_training_set
from termfit.training.summary import Summary
from tests.brute_force import Problem
from tests.comparison import assert_rows, get_physical_plan, collect_rows

EXAMPLES = "id int, features array<double>, label double"
MODELS_SCHEMA = "model_id int, coefficients array<double>"


@pytest.fixture
def three_rows(frame):
    return frame(EXAMPLES, [(0, [1, 0], 1), (1, [0, 1], 2), (2, [1, 1], 3)])


def test_predictions_errors_and_gradients_by_row(three_rows):
    beta = [1.0, 1.0]
    predictions_df = predictions.predict(three_rows, beta).select("id", "prediction")
    errors_df = predictions.squared_error(three_rows, beta).select(
        "id", "squared_error"
    )
    gradients_df = predictions.row_gradient(three_rows, "id", beta).where("value != 0")
    assert_rows(predictions_df, enumerate([1.0, 1.0, 2.0]))
    assert_rows(errors_df, enumerate([0.0, 1.0, 1.0]))
    assert_rows(gradients_df, [(1, 1, -2.0), (2, 0, -2.0), (2, 1, -2.0)])


@pytest.mark.parametrize("width", [2, 100])
def test_predict_returns_null_for_invalid_features(frame, width):
    short = [1.0] * (width - 1)
    invalid = [
        None,
        [],
        short,
        [*short, 1, 1],
        *([*short, v] for v in (None, math.nan, -math.inf)),
    ]
    df = frame(EXAMPLES, [(i, x, None) for i, x in enumerate([[*short, 1], *invalid])])
    predictions_df = predictions.predict(df, [0.5] * width).select("id", "prediction")
    assert_rows(predictions_df, enumerate([width / 2, *[None] * len(invalid)]))


def test_ridge_objective_gradient_and_gradient_norm(frame, three_rows):
    models_df = frame(MODELS_SCHEMA, [(7, [1, 1]), (8, [1, 1, 1])])
    gradient_df = loss.ridge_gradient(three_rows, models_df, lam=1)
    assert_rows(
        loss.ridge_objective(three_rows, models_df, lam=1), [(7, 3, 2 / 3, 8 / 3)]
    )
    assert_rows(gradient_df, [(7, 0, 4 / 3), (7, 1, 2 / 3)])
    assert_rows(loss.gradient_norm(gradient_df), [(7, math.sqrt(20) / 3, False)])


def test_line_search_backtracks_from_unit_step(frame, three_rows):
    steps_df = loss.line_search(
        three_rows, frame(MODELS_SCHEMA, [(0, [0, 0]), (1, [1, 2])]), lam=0
    )
    assert_rows(
        steps_df.drop("grad_norm"), [(0, False, 0.6, 0.24), (1, True, 1.0, 0.0)]
    )


def test_gradient_check_with_single_example(frame):
    example_df = frame(EXAMPLES, [(0, np.cos(range(5)), 1)])
    result = loss.gradient_check(example_df, np.sin(range(5)), lam=0, delta=1e-7)
    expected_gradient = [-1.137562, -0.614628, 0.473393, 1.126178, 0.743560]
    assert_rows(
        result,
        [(j, g, g, 0.0) for j, g in enumerate(expected_gradient)],
        tolerance=1e-6,
    )


def test_gradient_check_with_fifty_features(frame):
    x = np.cos(np.outer(range(1, 201), range(1, 51)))
    problem = Problem(x, x @ (1 / np.arange(1, 51)) + 0.1 * np.sin(range(200)))
    result = loss.gradient_check(
        _examples(frame, problem), np.sin(range(50)), lam=1, delta=1e-9
    )
    _, analytic, _, abs_errors = zip(*collect_rows(result), strict=True)
    assert math.hypot(*analytic) == pytest.approx(14.703431) and max(abs_errors) < 1e-4


@pytest.mark.parametrize("reduce", [Summary.of_examples, BlockSet.of_dense])
@pytest.mark.parametrize(
    ("lam", "first_update", "updates", "last_iterate", "minimizer"),
    [
        (0, (0.6, 0.24), 6, (1.0048, 1.9904), (1, 2)),
        (1, (0.36, 2.810667), 8, (0.623946, 0.873946), (0.625, 0.875)),
    ],
)
def test_descent_converges_before_reaching_exact_minimizer(
    three_rows, reduce, lam, first_update, updates, last_iterate, minimizer
):
    training_set = reduce(three_rows, 2)
    fit = training_set.fit(Settings(lam=lam))
    assert fit.trace[0][:2] == pytest.approx(first_update, abs=1e-6)
    assert (fit.updates, fit.k, fit.converged) == (updates, updates - 1, True)
    assert fit.coefficients == pytest.approx(last_iterate, abs=1e-6)
    assert training_set.minimize(lam) == pytest.approx(minimizer)


def test_update_count_is_between_one_and_max_iter(three_rows):
    training_set = build_training_set(three_rows, 2)
    optimal_fit = training_set.fit(Settings(), start=[1, 2])
    capped_fit = training_set.fit(Settings(max_iter=2))
    assert (optimal_fit.updates, optimal_fit.k, optimal_fit.converged) == (1, 0, True)
    assert (capped_fit.updates, capped_fit.k, capped_fit.converged) == (2, 2, False)


@pytest.mark.parametrize("reduce", [Summary.of_examples, BlockSet.of_dense])
def test_fit_runs_applies_defaults_and_skips_invalid_runs(frame, three_rows, reduce):
    run_configs = [(1, None, None, None), (2, 1, 1, 0), (3, -1, None, None)]
    runs_df = frame("run_id bigint, lam double, max_iter int, eps double", run_configs)
    fits_df = fit_runs(reduce(three_rows, 2), runs_df).drop("grad_norm")
    assert_rows(fits_df, [(1, [1.0048, 1.9904], 5, True), (2, [0.96, 1.2], 1, False)])


@given(
    st.integers(1, 60),
    st.integers(1, 8),
    st.integers(1, 5),
    st.sampled_from([0, 0.1, 2]),
)
def test_fit_matches_reference_for_any_shape_and_partitioning(
    frame, n_rows, width, n_partitions, lam
):
    problem = _make_random_problem(n_rows, width, lam)
    fit = ridge_train(
        _examples(frame, problem).repartition(n_partitions), width, Settings(lam=lam)
    )
    beta, trace = problem.descend()
    assert fit.coefficients == pytest.approx(beta, abs=1e-8)
    assert np.array(fit.trace)[:, :3] == pytest.approx(np.array(trace), abs=1e-8)


def test_wide_fit_matches_reference_over_many_iterations(frame):
    width = MAX_CONDENSED_WIDTH + 1
    problem = _make_random_problem(4, MAX_CONDENSED_WIDTH + 1)
    problem.x *= np.array([[0.1], [0.03], [0.01], [0.003]])
    fit = ridge_train(_examples(frame, problem), width, Settings(max_iter=130, eps=0))
    assert fit.updates == 130
    assert fit.coefficients == pytest.approx(problem.descend(None, 130, 0)[0], abs=1e-9)


@pytest.mark.parametrize("width", [3, MAX_CONDENSED_WIDTH])
def test_scaled_fit_is_invariant_to_feature_scale_and_offset(frame, width):
    problem = _make_random_problem(6, width)
    settings = Settings(lam=1)
    rescaled = Problem(problem.x * np.geomspace(1e-3, 1e3, width) + 5, problem.y)
    model = ridge_train_scaled(_examples(frame, rescaled), width, settings)
    standardized = Problem(
        (problem.x - problem.x.mean(0)) / problem.x.std(0), problem.y, lam=1
    )
    assert model.fit.coefficients == pytest.approx(standardized.descend()[0], abs=1e-8)
    predictions_df = model.predict(_examples(frame, rescaled)).select(
        "id", "prediction"
    )
    assert_rows(predictions_df, enumerate(standardized.x @ model.fit.coefficients))


def test_minimizer_matches_mllib(frame):
    problem = _make_random_problem(40, 4, lam=0.3)
    examples_df = _examples(frame, problem)
    # MLlib divides the penalty by the standard deviation of the labels.
    penalty = problem.lam * problem.y.std()
    estimator = LinearRegression(
        regParam=penalty, fitIntercept=False, standardization=False
    )
    model = estimator.fit(
        examples_df.withColumn("features", array_to_vector("features"))
    )
    assert build_training_set(examples_df, 4).minimize(0.3) == pytest.approx(
        model.coefficients.toArray()
    )


@pytest.mark.parametrize(
    ("n_rows", "scales", "offset"),
    [
        (400, np.geomspace(0.01, 100, 5), 0),
        (2000, [10] * 50, 1000),
        (150, [1] * 100, 30),
    ],
    ids=["different sizes", "a common offset", "more features than a task has rows"],
)
def test_minibatch_converges_on_ill_conditioned_features(frame, n_rows, scales, offset):
    problem = _make_random_problem(n_rows, len(scales), lam=0.1)
    problem.x = problem.x * scales + offset
    fit = ridge_minibatch(
        _examples(frame, problem).repartition(2), len(scales), lam=0.1
    )
    assert fit.epochs < 10
    assert fit.objective == pytest.approx(problem.objective(fit.coefficients))
    assert fit.objective <= 1.005 * problem.objective(problem.minimizer())


def test_minibatch_raises_when_not_converged(three_rows):
    with pytest.raises(DivergedError, match="epochs"):
        ridge_minibatch(three_rows, 2, lam=0.1, max_epochs=0)


@pytest.mark.parametrize("n_rows", [10, 52, 400])
def test_zero_gradient_gives_unit_step_regardless_of_row_condensing(frame, n_rows):
    rng = np.random.default_rng(n_rows)
    x = rng.integers(-9, 9, (n_rows, 50)) * 1.0
    beta = rng.integers(-9, 9, 50) * 1.0
    evaluation_df = loss.prepare_evaluation_rows(
        _examples(frame, Problem(x, x @ beta)), 50
    )
    models_df = frame(MODELS_SCHEMA, [(0, beta), (1, beta + 1e-7)])
    exact, perturbed = sorted(
        loss.line_search(evaluation_df, models_df, lam=0).collect()
    )
    assert (exact.grad_norm, exact.step) == (0, 1) and perturbed.step < 1

    balanced = Problem(np.vstack([x, x]), np.repeat([1.0, -1.0], n_rows))
    (update,) = ridge_train(_examples(frame, balanced), 50).trace
    assert update[:3] == (1, pytest.approx(1), 0)


def test_wide_fit_reports_progress_between_passes_with_bounded_memory(
    frame, monkeypatch
):
    problem, events = _make_random_problem(20, 8), []
    blocks = BlockSet.of_dense(_examples(frame, problem), 8)
    apply_curvature = blocks.apply_curvature
    monkeypatch.setattr("termfit.training.blocks._BASIS_BYTES", 4 * 8 * 8)
    blocks.apply_curvature = lambda *args: events.append("pass") or apply_curvature(
        *args
    )
    fit = blocks.fit(
        Settings(max_iter=6, eps=0), progress=lambda index, _: events.append(index)
    )
    assert events[:7] == ["pass", "pass", 0, "pass", 1, "pass", 2]
    assert events[7:] == ["pass", "pass", 3, "pass", 4, "pass", 5]
    assert fit.coefficients == pytest.approx(problem.descend(None, 6, 0)[0])


def test_text_postings_are_not_reshuffled_by_example(spark, frame):
    rows = [(n, 1.0, term, 1.0 + n) for n in range(20) for term in ("the", f"rare{n}")]
    postings = Postings(
        frame("example int, label double, term string, score double", rows)
    )
    plan = get_physical_plan(postings.with_curvature(postings.start, 0.0))
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert shuffle_inputs and not any("score" in columns for columns in shuffle_inputs)


def test_condense_shrinks_skewed_group_and_preserves_mse(spark, frame):
    examples_df = spark.range(3_000_000, numPartitions=2).select(
        expr("if(id % 3 = 0, NULL, id % 5)").alias("site"),
        array(sin("id"), cos("id")).alias("features"),
        sqrt("id").alias("label"),
    )
    condensed_df = condense(examples_df, 2, ["site"])
    models_df = frame(MODELS_SCHEMA, [(0, [3, -4])])
    assert condensed_df.count() <= 6 * 2 * 3
    expected = collect_rows(loss.mean_squared_error(examples_df, models_df, ["site"]))
    assert_rows(loss.mean_squared_error(condensed_df, models_df, ["site"]), expected)


@pytest.mark.parametrize(
    "settings", [{"lam": -1}, {"lam": math.nan}, {"max_iter": 0}, {"eps": math.inf}]
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(InvalidSettingsError):
        Settings(**settings)


def test_initial_coefficients_with_wrong_width_are_rejected(three_rows):
    with pytest.raises(InvalidSettingsError, match="2 features"):
        ridge_train(three_rows, 2, start=[1, 2, 3])


def test_overflow_stops_training(frame):
    with np.errstate(all="ignore"), pytest.raises(DivergedError):
        ridge_train(frame(EXAMPLES, [(0, [1e200], 1e200)]), 1)


def test_training_resumes_from_last_complete_checkpoint(spark, three_rows, tmp_path):
    checkpoint_dir = str(tmp_path)
    settings = Settings(lam=1)
    paused = train_resumably(
        three_rows, 2, checkpoint_dir, settings, save_every=2, pause_after=3
    )
    incomplete_dir = Path(checkpoint_dir, "update_0000000005", "attempt-crashed")
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "state.json").write_text("{")
    assert load_state(spark, checkpoint_dir) == paused and not paused.finished

    resumed = train_resumably(three_rows, 2, checkpoint_dir)
    assert resumed.updates == 8
    assert resumed.coefficients == pytest.approx(
        ridge_train(three_rows, 2, settings).coefficients
    )
    assert train_resumably(three_rows.limit(0), 2, checkpoint_dir) == resumed
    with pytest.raises(InvalidSettingsError):
        train_resumably(three_rows, 2, checkpoint_dir, Settings(lam=2))


def _make_random_problem(n_rows: int, width: int, lam: float = 0.0) -> Problem:
    rng = np.random.default_rng([n_rows, width])
    x = rng.normal(size=(n_rows, width))
    return Problem(x, x[:, 0] + rng.normal(size=n_rows), lam)


def _examples(frame, problem: Problem):
    return frame(
        EXAMPLES, zip(range(len(problem.y)), problem.x, problem.y, strict=True)
    )
