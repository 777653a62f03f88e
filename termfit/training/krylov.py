"""Krylov subspace gradient descent for wide data, using far fewer data passes than updates.

On a quadratic with curvature H, every iterate lies in the span of g, Hg, H^2 g, ..., where g is the
initial gradient. The Lanczos process builds an orthonormal basis of that subspace, with one pass
over the data per vector. Gradient descent then runs on the projected objective, which is a small
tridiagonal quadratic. The component of the true gradient orthogonal to the basis is known exactly,
so the basis grows only until that component is within floating-point error. This takes at most one
more vector than there are updates, and often about ten vectors for a hundred updates. See Golub and
Van Loan, "Matrix Computations", chapters 10 and 11.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np

from termfit.errors import DivergedError
from termfit.training.descent import Fit, Progress, Quadratic, Settings

# Maximum norm of the gradient component outside the subspace, relative to the initial gradient.
_DESCENT_TOLERANCE = 1e-13

_NOT_FINITE_MESSAGE = "the curvature is not finite; check the scale of the features"


class KrylovSpace(Protocol):
    """An incrementally built Lanczos basis that starts with the normalised initial gradient."""

    start_objective: float
    start_grad_norm: float

    def grow(self) -> tuple[float, float]:
        """Run one Lanczos step and return alpha (the diagonal entry) and beta (residual norm)."""


def descend_in_subspace(
    space: KrylovSpace, settings: Settings, progress: Progress | None = None
) -> Fit:
    """Run gradient descent from the subspace origin, returning coefficients in basis coordinates.

    Each update is reported to ``progress`` after the first pass that computes it within tolerance.
    """
    n_reported = 0
    for objective, residual_norm in _iter_projected_objectives(space):
        iterates = list(objective.descend(np.zeros(len(objective.linear)), settings))
        for index, (coords, update) in enumerate(iterates):
            if (
                2 * residual_norm * abs(coords[-1])
                > _DESCENT_TOLERANCE * space.start_grad_norm
            ):
                break
            if progress and index == n_reported:
                progress(index, update)
                n_reported += 1
        else:
            return Fit.of_path(iterates, settings)


def conjugate_step(residual_norm_sq: float, curvature: float) -> float:
    """Return the conjugate gradient step size for a direction with the given curvature."""
    if not np.isfinite(residual_norm_sq + curvature):
        raise DivergedError(_NOT_FINITE_MESSAGE)
    return residual_norm_sq / curvature


def _iter_projected_objectives(space: KrylovSpace) -> Iterator[tuple[Quadratic, float]]:
    """Yield the projected objective and the residual norm after each Lanczos step."""
    diagonal, off_diagonal = [], []
    while True:
        alpha, beta = space.grow()
        if not np.isfinite(alpha + beta):
            raise DivergedError(_NOT_FINITE_MESSAGE)
        diagonal.append(alpha)
        curvature = (
            np.diag(diagonal) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)
        )
        linear = space.start_grad_norm * np.eye(1, len(diagonal))[0]
        yield Quadratic(space.start_objective, linear, curvature), beta
        off_diagonal.append(beta)
