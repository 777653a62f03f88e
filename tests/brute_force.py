"""Naive single-machine reference implementations used to verify the Spark jobs."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def terms(text: str | None) -> list[str]:
    """Tokenize text into lowercase alphabetic terms, processing one character at a time."""
    lowered = "".join(character.lower() for character in text or "")
    return "".join(c for c in lowered if c.isalpha() or c.isspace()).split()


def unit_tfidf_vectors(texts: dict) -> dict:
    """Return the L2-normalized TF-IDF vectors of a corpus, omitting zero vectors."""
    term_counts = {key: Counter(terms(text)) for key, text in texts.items()}
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    vectors = {
        key: {
            term: n * math.log(len(texts) / doc_freq[term])
            for term, n in counts.items()
        }
        for key, counts in term_counts.items()
    }
    return {
        key: l2_normalize(vector)
        for key, vector in vectors.items()
        if any(vector.values())
    }


def corpus_vectors(data_dir: str) -> dict:
    """Return the unit TF-IDF vectors of the corpus files, keyed by file id."""
    return unit_tfidf_vectors(
        {row["file_id"]: row["body"] for row in table(data_dir, "corpus_files")}
    )


def l2_normalize(vector: dict) -> dict:
    """Scale a sparse vector to unit L2 norm."""
    norm = math.hypot(*vector.values())
    return {term: value / norm for term, value in vector.items()}


def dot(a: dict, b: dict) -> float:
    """Return the dot product of two sparse vectors."""
    return math.fsum(value * b.get(term, 0.0) for term, value in a.items())


def spherical_kmeans(vectors: dict, initial_labels: dict, max_iter: int) -> list[tuple]:
    """Return (key, cluster, cosine) from spherical k-means, rebuilding centroids each iteration."""
    labels = {key: initial_labels[key] for key in vectors}
    for _ in range(max_iter):
        sums = {label: Counter() for label in sorted(set(labels.values()))}
        for key, label in labels.items():
            sums[label].update(vectors[key])
        centroids = {label: l2_normalize(total) for label, total in sums.items()}
        previous_labels, assignments = dict(labels), []
        for key, vector in vectors.items():
            cosines = {
                label: dot(vector, centroid) for label, centroid in centroids.items()
            }
            labels[key], cosine = max(
                cosines.items(), key=lambda item: round(item[1], 6)
            )
            assignments.append((key, labels[key], cosine))
        if labels == previous_labels:
            break
    return assignments


def group_by(rows: Iterable, key) -> dict:
    """Group rows by a key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_finite(value) -> bool:
    """Return whether a value is non-null and finite."""
    return value is not None and math.isfinite(value)


def filter_valid_examples(
    rows: list[dict], width: int, features_col: str = "features"
) -> list[dict]:
    """Keep rows with a finite label and ``width`` finite features, copying the vector to ``x``."""
    matching_width = (row for row in rows if len(row[features_col] or []) == width)
    valid_rows = (
        row
        for row in matching_width
        if all(map(is_finite, [row["label"], *row[features_col]]))
    )
    return [{**row, "x": row[features_col]} for row in valid_rows]


def load_examples(data_dir: str, split: str | None = None) -> list[dict]:
    """Load the valid rows of the examples table, optionally filtered to one split."""
    rows = filter_valid_examples(table(data_dir, "examples"), 50)
    return [row for row in rows if split in (None, row["data_split"])]


def load_models(data_dir: str, width: int) -> dict[int, np.ndarray]:
    """Load the valid saved coefficient vectors of length ``width``, ordered by model id."""
    models = {}
    for row in sorted(table(data_dir, "beta_files"), key=lambda row: row["model_id"]):
        with suppress(ValueError):
            beta = np.array(
                [float(field) for field in (row["beta_text"] or "").split(",")]
            )
            if len(beta) == width and np.isfinite(beta).all():
                models[row["model_id"]] = beta
    return models


@dataclass
class Problem:
    """A ridge regression problem with an in-memory design matrix."""

    x: np.ndarray
    y: np.ndarray
    lam: float = 0.0

    @classmethod
    def of(cls, rows: list[dict], lam: float = 0.0) -> "Problem":
        """Build a problem from rows returned by :func:`filter_valid_examples`."""
        x, y = (np.array([row[name] for row in rows], float) for name in ("x", "label"))
        return cls(x, y, lam)

    def mse(self, beta) -> float:
        """Return the mean squared error."""
        return float(np.mean(np.square(self.y - self.x @ beta)))

    def objective(self, beta) -> float:
        """Return the mean squared error plus the L2 penalty."""
        return self.mse(beta) + self.lam * float(np.dot(beta, beta))

    def gradient(self, beta) -> np.ndarray:
        """Return the gradient of the objective."""
        return 2 * (
            (self.x @ beta - self.y) @ self.x / len(self.y)
            + self.lam * np.asarray(beta)
        )

    def minimizer(self) -> np.ndarray:
        """Solve the normal equations in primal or dual form, whichever is smaller."""
        n, n_features = self.x.shape
        if n < n_features:
            return self.x.T @ np.linalg.solve(
                self.x @ self.x.T + n * self.lam * np.eye(n), self.y
            )
        return np.linalg.solve(
            self.x.T @ self.x + n * self.lam * np.eye(n_features), self.y @ self.x
        )

    def descend(
        self, initial_beta=None, max_iter=100, eps=0.01
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run gradient descent with backtracking line search.

        Return the final coefficients and each iteration's (step size, objective, gradient norm).
        """
        beta = (
            np.zeros(self.x.shape[1])
            if initial_beta is None
            else np.array(initial_beta)
        )
        trace = []
        while not trace or (len(trace) < max_iter and trace[-1][2] >= eps):
            grad, current_objective = self.gradient(beta), self.objective(beta)
            candidates = ((0.6**n, beta - 0.6**n * grad) for n in range(2000))
            step_size, beta = next(
                (t, candidate)
                for t, candidate in candidates
                if current_objective - self.objective(candidate)
                >= 0.2 * t * (grad @ grad)
            )
            trace.append(
                (
                    step_size,
                    self.objective(beta),
                    float(np.linalg.norm(self.gradient(beta))),
                )
            )
        return beta, trace


def explode_coefficients(beta: np.ndarray, *extra_values) -> list[tuple]:
    """Return one ``(feature index, value, *extra_values)`` row per coefficient."""
    return [(j, float(value), *extra_values) for j, value in enumerate(beta)]
