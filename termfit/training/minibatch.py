"""Near-optimal ridge regression using variance-reduced mini-batch gradient descent.

In each epoch, every task starts from the current model and makes hundreds of updates on random
mini-batches from its partition. The updates use the full gradient as a control variate, which
removes most of their variance (Johnson and Zhang, "Accelerating Stochastic Gradient Descent using
Predictive Variance Reduction", 2013). They are preconditioned by whitening, so large or correlated
features do not dictate the step size. The per-task updates are averaged, and a second pass finds
the optimal combination of that average and the previous epoch's search direction.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from termfit.errors import DivergedError, EmptyInputError, InvalidSettingsError
from termfit.training.blocks import BlockSet, DenseBlock

_BATCH_ROWS = 64
_MIN_UPDATES_PER_TASK = 200

_WHITENING_ROWS = 1024
_WHITENED_DIRECTIONS = 64


@dataclass(frozen=True, eq=False)
class MinibatchFit:
    """Fitted coefficients and their objective value over all ``n_rows`` training examples."""

    coefficients: np.ndarray
    objective: float
    n_rows: int
    epochs: int


def ridge_minibatch(
    examples: DataFrame,
    width: int,
    lam: float,
    tolerance: float = 0.005,
    max_epochs: int = 1000,
    seed: int = 0,
) -> MinibatchFit:
    """Train on valid examples until the relative optimality gap is at most ``tolerance``.

    The L2 penalty makes the objective strongly convex, so its minimum is at most
    ``|gradient|^2 / (4 * lam)`` below the current value. Convergence usually takes a few epochs.

    Raises:
        DivergedError: If training does not converge within ``max_epochs``.
    """
    if not lam > 0:
        raise InvalidSettingsError(
            f"mini-batch training needs a positive lam, not {lam}"
        )
    data = BlockSet.of_dense(examples, width)
    if not data.n_rows:
        raise EmptyInputError("there is no usable example to train on")

    coefficients = np.zeros(width)
    objective, gradient = data.objective_and_gradient(coefficients, lam)
    epoch, previous = 0, None
    while (gap := gradient @ gradient / (4 * lam)) > tolerance * (objective - gap):
        if epoch == max_epochs:
            raise DivergedError(
                f"{epoch} epochs leave the objective up to {gap:.3g} too high"
            )
        epoch += 1
        direction = data.mean_over_rows(
            partial(_compute_local_update, lam=lam, seed=(seed, epoch)), gradient
        )[:-1]
        if previous:
            prev_direction, prev_matvec = previous
            direction -= (
                (direction @ prev_matvec)
                / (prev_direction @ prev_matvec)
                * prev_direction
            )
        matvec = data.apply_curvature(direction, lam)
        step = -(gradient @ direction) / (2 * (direction @ matvec))
        objective += step * (gradient @ direction) / 2
        coefficients = coefficients + step * direction
        gradient = gradient + 2 * step * matvec
        previous = direction, matvec
    return MinibatchFit(coefficients, float(objective), data.n_rows, epoch)


def _compute_local_update(
    blocks: Iterator[DenseBlock],
    gradient: np.ndarray,
    lam: float,
    seed: tuple[int, int],
) -> np.ndarray:
    """Return one partition's coefficient delta, weighted by its row count."""
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    delta, n_rows = np.zeros(len(gradient)), 0
    for block in blocks:
        if not n_rows:
            whiten, penalty_bound = _build_preconditioner(
                rng.permutation(block.matrix), lam
            )
        n_updates = max(
            len(block.labels) // _BATCH_ROWS, 1 if n_rows else _MIN_UPDATES_PER_TASK
        )
        for row_indices in rng.integers(
            len(block.labels), size=(n_updates, _BATCH_ROWS)
        ):
            batch = block.matrix[row_indices]
            batch_gradient = gradient + 2 * (
                (batch @ delta) @ batch / _BATCH_ROWS + lam * delta
            )
            whitened = whiten(batch)
            curvature_bound = (
                np.linalg.norm(whitened @ whitened.T) / _BATCH_ROWS + penalty_bound
            )
            delta -= whiten(whiten(batch_gradient)) / (2 * max(curvature_bound, 1))
        n_rows += len(block.labels)
    return n_rows * delta


def _build_preconditioner(
    rows: np.ndarray, lam: float
) -> tuple[Callable[[np.ndarray], np.ndarray], float]:
    """Return a whitening transform fitted to the first rows and a bound on the whitened penalty."""
    sample = rows[:_WHITENING_ROWS]
    _, singular_values, components = np.linalg.svd(
        sample / np.sqrt(len(sample)), full_matrices=False
    )
    components = components[:_WHITENED_DIRECTIONS]
    scales = (singular_values[:_WHITENED_DIRECTIONS] ** 2 + lam) ** -0.5

    def whiten(vectors: np.ndarray) -> np.ndarray:
        return (
            vectors * scales[-1]
            + (vectors @ components.T * (scales - scales[-1])) @ components
        )

    return whiten, lam * scales[-1] ** 2
