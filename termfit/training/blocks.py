"""Wide or sparse training sets, stored as matrix blocks for efficient repeated passes."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termfit.functions.matrices import to_matrix
from termfit.plans.checkpoints import measure
from termfit.plans.limits import broadcast_bytes
from termfit.training.descent import (
    Fit,
    Progress,
    Settings,
    Update,
    initial_coefficients,
)
from termfit.training.krylov import conjugate_step, descend_in_subspace

_BLOCK_SCHEMA = (
    "n_rows bigint, labels binary, values binary, rows binary, columns binary"
)
_VALUES_PER_BLOCK = 500_000

# Restart with a new Krylov basis when either limit is reached, to bound driver memory.
_UPDATES_PER_BASIS = 100
_BASIS_BYTES = 128 * 2**20


@dataclass(frozen=True, eq=False)
class DenseBlock:
    """A block of examples stored as a dense matrix, one row per example."""

    labels: np.ndarray
    matrix: np.ndarray

    def predict(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each example's features with ``vector``."""
        return self.matrix @ vector

    def add_weighted_rows(self, weights: np.ndarray, total: np.ndarray) -> None:
        """Add the weighted sum of the feature rows to ``total`` in place."""
        total += weights @ self.matrix


@dataclass(frozen=True, eq=False)
class SparseBlock:
    """A block of examples stored as a sparse matrix in coordinate (COO) format."""

    labels: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def predict(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each example's features with ``vector``."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], len(self.labels)
        )

    def add_weighted_rows(self, weights: np.ndarray, total: np.ndarray) -> None:
        """Add the weighted sum of the feature rows to ``total`` in place."""
        np.add.at(total, self.columns, self.values * weights[self.rows])


Block = DenseBlock | SparseBlock
Kernel = Callable[[Iterator[Block], np.ndarray], np.ndarray]


class BlockSet:
    """Examples packed once into checkpointed blocks.

    Each pass broadcasts one vector and returns one aggregated vector.
    """

    def __init__(self, blocks: DataFrame, width: int):
        stored = measure(blocks, n_examples=F.sum("n_rows"))
        self.width = width
        self.n_rows = stored.totals["n_examples"] or 0
        self._blocks = stored.rows
        self._n_blocks = stored.n_rows

    @classmethod
    def of_dense(cls, examples: DataFrame, width: int) -> "BlockSet":
        """Pack valid examples into dense blocks."""
        df = examples.select("features", col("label").cast("double"))
        return cls(
            df.mapInArrow(partial(_pack_dense, width=width), _BLOCK_SCHEMA), width
        )

    @classmethod
    def of_sparse(cls, examples: DataFrame, width: int) -> "BlockSet":
        """Pack (column, value) ``features`` into sparse blocks, multiplying rows by ``scale``."""
        df = examples.select("features", "scale", col("label").cast("double"))
        return cls(df.mapInArrow(_pack_sparse, _BLOCK_SCHEMA), width)

    def mse(self, coefficients: np.ndarray) -> float:
        """Compute a model's mean squared error in one pass."""
        return self.objective_and_gradient(coefficients, 0.0)[0]

    def objective_and_gradient(
        self, coefficients: np.ndarray, lam: float
    ) -> tuple[float, np.ndarray]:
        """Compute the ridge objective and its gradient in one pass."""
        means = self.mean_over_rows(
            partial(_residual_sums, label_share=1.0), coefficients
        )
        return float(means[-1] + lam * coefficients @ coefficients), 2 * (
            means[:-1] + lam * coefficients
        )

    def apply_curvature(self, vector: np.ndarray, lam: float) -> np.ndarray:
        """Compute ``(X'X / n + lam * I) @ vector`` in one pass."""
        means = self.mean_over_rows(partial(_residual_sums, label_share=0.0), vector)
        return means[:-1] + lam * vector

    def fit(
        self,
        settings: Settings,
        start: Sequence[float] | None = None,
        progress: Progress | None = None,
    ) -> Fit:
        """Run gradient descent from ``start``, which defaults to zeros."""
        coefficients, trace = initial_coefficients(start, self.width), ()
        updates_per_basis = min(
            max(_BASIS_BYTES // coefficients.nbytes - 1, 1), _UPDATES_PER_BASIS
        )

        def report_progress(index: int, update: Update) -> None:
            progress(len(trace) + index, update)

        while True:
            subspace = _ArrayKrylovSpace(self, coefficients, settings.lam)
            max_iter = min(settings.max_iter - len(trace), updates_per_basis)
            subspace_fit = descend_in_subspace(
                subspace,
                replace(settings, max_iter=max_iter),
                progress and report_progress,
            )
            coefficients, trace = (
                subspace.point(subspace_fit.coefficients),
                trace + subspace_fit.trace,
            )
            if subspace_fit.converged or len(trace) == settings.max_iter:
                return Fit(coefficients, trace, settings)

    def minimize(self, lam: float, tolerance: float = 1e-12) -> np.ndarray:
        """Return the ridge solution, with ``tolerance`` relative to the gradient norm at zero.

        Uses conjugate gradient, which takes one pass per iteration and stores only four vectors.
        """
        coefficients = np.zeros(self.width)
        direction = residual = -self.objective_and_gradient(coefficients, lam)[1] / 2
        squared_norm = residual @ residual
        threshold = tolerance**2 * squared_norm
        while squared_norm > threshold:
            curvature_product = self.apply_curvature(direction, lam)
            step = conjugate_step(squared_norm, direction @ curvature_product)
            coefficients = coefficients + step * direction
            residual = residual - step * curvature_product
            squared_norm, previous_squared_norm = residual @ residual, squared_norm
            direction = residual + squared_norm / previous_squared_norm * direction
        return coefficients

    def used_columns(self) -> np.ndarray:
        """Return the column indices stored in any sparse example, including explicit zeros."""
        return np.flatnonzero(
            self.mean_over_rows(_mark_used_columns, np.zeros(self.width))
        )

    def mean_over_rows(self, kernel: Kernel, vector: np.ndarray) -> np.ndarray:
        """Run a kernel per partition, total its ``width + 1`` sums and divide by the row count."""
        spark = self._blocks.sparkSession
        width = self.width
        broadcast_vector = spark.sparkContext.broadcast(vector)

        def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = kernel(_unpack_blocks(batches, width), broadcast_vector.value)
            indices = np.flatnonzero(sums)
            yield pa.record_batch({"slot": indices, "value": sums[indices]})

        sums = self._blocks.mapInArrow(run_kernel, "slot bigint, value double")
        if 16 * width * self._n_blocks > broadcast_bytes(spark):
            sums = sums.groupBy("slot").agg(F.sum("value").alias("value"))
        try:
            indices, values = (column.to_numpy() for column in sums.toArrow().columns)
        finally:
            broadcast_vector.destroy()
        return np.bincount(indices, values, width + 1) / max(self.n_rows, 1)


class _ArrayKrylovSpace:
    """A Krylov subspace whose basis vectors are stored as arrays, each the size of the model."""

    def __init__(self, data: BlockSet, origin: np.ndarray, lam: float):
        self._data = data
        self._origin = origin
        self._lam = lam
        self.start_objective, self._next = data.objective_and_gradient(origin, lam)
        self.start_grad_norm = float(np.linalg.norm(self._next))
        self._basis: list[np.ndarray] = []

    def grow(self) -> tuple[float, float]:
        basis_vector = self._next / (np.linalg.norm(self._next) or 1.0)
        self._basis.append(basis_vector)
        self._next = self._data.apply_curvature(basis_vector, self._lam)
        diagonal_entry = float(basis_vector @ self._next)
        for vector in reversed(self._basis):
            self._next -= (vector @ self._next) * vector
        return diagonal_entry, float(np.linalg.norm(self._next))

    def point(self, coordinates: np.ndarray) -> np.ndarray:
        return sum(
            (c * v for c, v in zip(coordinates, self._basis, strict=True)), self._origin
        )


def _residual_sums(
    blocks: Iterator[Block], vector: np.ndarray, label_share: float
) -> np.ndarray:
    """Return ``X' r`` followed by ``r . r``, where ``r = X @ vector - label_share * y``."""
    sums = np.zeros(len(vector) + 1)
    for block in blocks:
        residuals = block.predict(vector) - label_share * block.labels
        block.add_weighted_rows(residuals, sums[:-1])
        sums[-1] += residuals @ residuals
    return sums


def _mark_used_columns(blocks: Iterator[SparseBlock], zeros: np.ndarray) -> np.ndarray:
    mask = zeros.copy()
    for block in blocks:
        mask[block.columns] = 1.0
    return mask


def _pack_dense(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    rows_per_block = max(_VALUES_PER_BLOCK // width, 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            examples = batch.slice(start, rows_per_block)
            matrix = to_matrix(examples["features"], width)
            # Keep float32 as is on disk; each block is upcast to float64 when read.
            yield _serialize_block(
                examples, matrix if matrix.dtype == np.float32 else matrix.astype(float)
            )


def _pack_sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in batches:
        columns, values = (
            field.to_numpy() for field in examples["features"].flatten().flatten()
        )
        rows = pc.list_parent_indices(examples["features"]).to_numpy()
        scaled = values * examples["scale"].to_numpy()[rows]
        yield _serialize_block(
            examples, scaled, rows.astype(np.int32), columns.astype(np.int32)
        )


def _serialize_block(
    examples: pa.RecordBatch,
    values: np.ndarray,
    rows: np.ndarray | None = None,
    columns: np.ndarray | None = None,
) -> pa.RecordBatch:
    labels = examples["label"].to_numpy(zero_copy_only=False)
    arrays = {"labels": labels, "values": values, "rows": rows, "columns": columns}
    binary_fields = {
        name: pa.array([None if array is None else array.tobytes()], pa.binary())
        for name, array in arrays.items()
    }
    return pa.record_batch({"n_rows": [len(examples)], **binary_fields})


def _unpack_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    for batch in batches:
        for binary_fields in zip(*batch.columns[1:], strict=True):
            labels, values, rows, columns = (
                field.as_buffer() for field in binary_fields
            )
            labels = np.frombuffer(labels)
            if rows is None:
                matrix = np.frombuffer(
                    values, f"f{values.size // (len(labels) * width)}"
                )
                yield DenseBlock(
                    labels, matrix.reshape(-1, width).astype(float, copy=False)
                )
            else:
                rows = np.frombuffer(rows, np.int32)
                columns = np.frombuffer(columns, np.int32)
                yield SparseBlock(labels, np.frombuffer(values), rows, columns)
