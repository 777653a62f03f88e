"""Gradient descent with backtracking line search on a small quadratic, and its result types."""

import math
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from termfit.errors import DivergedError, InvalidSettingsError

# Armijo backtracking: the step is the first t in 1, 0.6, 0.6^2, ... that lowers the objective by at
# least 0.2 * t * |gradient|^2. See Boyd and Vandenberghe, "Convex Optimization", section 9.2.
SUFFICIENT_DECREASE = 0.2
STEP_SHRINK = 0.6

# Treat the gradient as zero if every entry is at most this fraction of the terms that cancelled to
# produce it. The remainder is rounding error, which would otherwise determine the step size.
ROUNDING_NOISE = 1e-13


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for a training run.

    Attributes:
        lam: L2 regularisation strength.
        max_iter: Maximum number of updates.
        eps: Convergence tolerance. Stop once the gradient norm after an update is below this.
    """

    lam: float = 0.0
    max_iter: int = 100
    eps: float = 0.01

    def __post_init__(self):
        if not (math.isfinite(self.lam) and self.lam >= 0):
            raise InvalidSettingsError(
                f"lam must be finite and not negative, not {self.lam}"
            )
        if self.max_iter < 1:
            raise InvalidSettingsError(
                f"max_iter must be at least 1, not {self.max_iter}"
            )
        if not math.isfinite(self.eps):
            raise InvalidSettingsError(f"eps must be finite, not {self.eps}")


DEFAULTS = Settings()


class Update(NamedTuple):
    """Step size, resulting objective and gradient norm, and monotonic timestamp of one update."""

    step: float
    objective: float
    grad_norm: float
    clock: float


# Callback invoked with each update's zero-based index and metrics as soon as they are available.
Progress = Callable[[int, Update], None]


@dataclass(frozen=True, eq=False)
class Fit:
    """Result of a training run: the final iterate (not the exact minimiser) and update history."""

    coefficients: np.ndarray
    trace: tuple[Update, ...]
    settings: Settings

    @classmethod
    def of_path(
        cls,
        iterates: Iterable[tuple[np.ndarray, Update]],
        settings: Settings,
        progress: Progress | None = None,
    ) -> "Fit":
        """Consume all gradient descent iterates and return the resulting fit."""
        coefficients, trace = None, []
        for coefficients, update in iterates:
            if progress:
                progress(len(trace), update)
            trace.append(update)
        return cls(coefficients, tuple(trace), settings)

    @property
    def updates(self) -> int:
        """The number of updates made; at least 1."""
        return len(self.trace)

    @property
    def objective(self) -> float:
        """The objective value at the final coefficients."""
        return self.trace[-1].objective

    @property
    def grad_norm(self) -> float:
        """The gradient norm at the final coefficients."""
        return self.trace[-1].grad_norm

    @property
    def converged(self) -> bool:
        """Whether the final gradient norm is below ``eps``."""
        return self.grad_norm < self.settings.eps

    @property
    def k(self) -> int:
        """The zero-based index of the update that converged, or ``max_iter`` if none did."""
        return self.updates - self.converged


@dataclass(frozen=True, eq=False)
class Quadratic:
    """The non-negative function ``constant + linear . b + b . curvature . b`` of a vector b."""

    constant: float
    linear: np.ndarray
    curvature: np.ndarray

    def gradient(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the gradient at ``coefficients``, or zeros if it is within rounding error."""
        gradient = self.linear + 2 * (self.curvature @ coefficients)
        scales = np.sqrt(np.abs(np.diag(self.curvature)))
        noise = (
            ROUNDING_NOISE
            * scales
            * (math.sqrt(self.constant) + scales @ np.abs(coefficients))
        )
        return gradient * np.any(np.abs(gradient) > noise)

    def descend(
        self, start: np.ndarray, settings: Settings
    ) -> Iterator[tuple[np.ndarray, Update]]:
        """Yield the coefficients and metrics after each gradient descent update.

        Convergence is checked after each update, not before. The objective is quadratic along the
        gradient, so the largest step that satisfies the Armijo condition has a closed form and no
        trial points need to be evaluated.
        """
        coefficients = start
        gradient = self.gradient(start)
        objective = self.constant + float(start @ (self.linear + gradient)) / 2
        grad_norm_sq = float(gradient @ gradient)
        for _ in range(settings.max_iter):
            curvature = float(gradient @ self.curvature @ gradient)
            if not math.isfinite(objective + grad_norm_sq + curvature):
                raise DivergedError(
                    "the objective is not finite; check the scale of the features"
                )
            max_step = (
                (1 - SUFFICIENT_DECREASE) * grad_norm_sq / curvature
                if curvature > 0
                else math.inf
            )
            step = next(t for n in count() if (t := STEP_SHRINK**n) <= max_step)

            coefficients = coefficients - step * gradient
            objective = max(objective - step * (grad_norm_sq - step * curvature), 0.0)
            gradient = self.gradient(coefficients)
            grad_norm_sq = float(gradient @ gradient)
            update = Update(step, objective, math.sqrt(grad_norm_sq), time.monotonic())
            yield coefficients, update
            if update.grad_norm < settings.eps:
                return


def initial_coefficients(start: Iterable[float] | None, width: int) -> np.ndarray:
    """Return ``start`` as an array validated against the feature count, or zeros if it is None."""
    coefficients = np.zeros(width) if start is None else np.array(start, dtype=float)
    if coefficients.shape != (width,):
        raise InvalidSettingsError(
            f"the data has {width} features but the model {coefficients.size}"
        )
    return coefficients
