"""Checkpointed training that can be resumed by a later process."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from termfit.errors import InvalidSettingsError
from termfit.sources.filesystem import (
    find_completed_attempt,
    list_names,
    new_attempt,
    read_small_file,
    write_small_file,
)
from termfit.training.descent import DEFAULTS, Settings
from termfit.training.ridge import build_training_set

_STATE_FILE = "state.json"


@dataclass(frozen=True)
class RunState:
    """A training checkpoint. Gradient descent needs no other optimiser state to resume."""

    settings: Settings
    coefficients: list[float]
    updates: int = 0
    grad_norm: float | None = None

    @property
    def finished(self) -> bool:
        """Whether the run has converged or reached ``max_iter``."""
        converged = self.grad_norm is not None and self.grad_norm < self.settings.eps
        return converged or self.updates >= self.settings.max_iter


def train_resumably(
    examples: DataFrame,
    width: int,
    checkpoint_dir: str,
    settings: Settings | None = None,
    *,
    save_every: int = 10,
    pause_after: int | None = None,
) -> RunState:
    """Resume the run saved in ``checkpoint_dir``, or start a new one if there is none.

    Args:
        examples: Valid training examples. Not read if the run has already finished.
        width: Number of features.
        checkpoint_dir: Directory where checkpoints are saved.
        settings: Settings for a new run. When resuming, must be None or match the saved settings.
        save_every: Number of updates between checkpoints.
        pause_after: Return once the run has made this many updates in total.
    """
    spark = examples.sparkSession
    state = load_state(spark, checkpoint_dir) or RunState(
        settings or DEFAULTS, [0.0] * width
    )
    if settings not in (None, state.settings):
        raise InvalidSettingsError(
            f"the run in {checkpoint_dir} was started with {state.settings}"
        )
    max_updates = state.settings.max_iter
    max_updates = max_updates if pause_after is None else min(max_updates, pause_after)

    training_set = None
    while not state.finished and state.updates < max_updates:
        training_set = training_set or build_training_set(examples, width)
        chunk_size = min(save_every, max_updates - state.updates)
        fit = training_set.fit(
            replace(state.settings, max_iter=chunk_size), state.coefficients
        )
        updates = state.updates + fit.updates
        state = RunState(
            state.settings, fit.coefficients.tolist(), updates, fit.grad_norm
        )
        with new_attempt(
            spark, f"{checkpoint_dir}/update_{updates:010d}"
        ) as attempt_dir:
            write_small_file(
                spark, f"{attempt_dir}/{_STATE_FILE}", json.dumps(asdict(state))
            )
    return state


def load_state(spark: SparkSession, checkpoint_dir: str) -> RunState | None:
    """Load the latest complete checkpoint in ``checkpoint_dir``, or return None if none exists."""
    for name in reversed(list_names(spark, checkpoint_dir)):
        if attempt_dir := find_completed_attempt(spark, f"{checkpoint_dir}/{name}"):
            state_dict = json.loads(
                read_small_file(spark, f"{attempt_dir}/{_STATE_FILE}")
            )
            return RunState(Settings(**state_dict.pop("settings")), **state_dict)
    return None
