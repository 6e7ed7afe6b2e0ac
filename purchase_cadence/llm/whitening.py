"""PCA whitening of embeddings, computed with shifted CholeskyQR (Fukaya et al., 2020).

Eigendecomposition of the covariance matrix loses half of the significant digits in low-variance directions, so the
centred rows A are factored as Q R instead. The first pass accumulates their Gram matrix, adds a small diagonal shift to
prevent breakdown, and takes its Cholesky factor as the initial R. Each further pass applies triangular solves with the
previous factors and factors the result, until Q is orthonormal. The product of the factors has the same singular values
and right singular vectors as A.

Q is never stored and no input row is shuffled: each pass is one scan, in which each task emits the upper triangle of
its partial Gram matrix.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import require_columns
from purchase_cadence.llm.arrays import bounds
from purchase_cadence.llm.corpus import Columns, map_partitions, prepare_workers

log = logging.getLogger(__name__)

MACHINE_EPSILON = np.finfo(np.float64).eps
# Each shifted pass gains about five digits, so only zero-variance directions remain unresolved after this many.
MAX_PASSES = 4
# If all eigenvalues of the Gram matrix are within this distance of 1, one unshifted step makes the rows orthonormal.
ORTHONORMALITY_THRESHOLD = 0.75


@dataclass(frozen=True)
class Whitening:
    """The principal components of `n_rows` vectors centred on their `mean`, in descending order of variance.

    Attributes:
        components: one unit vector per row, with its largest-magnitude entry positive.
        deviations: the population standard deviation (divisor `n_rows`) along each component.
        explained: the explained variance ratio of each component.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def apply(
        self,
        rows: DataFrame,
        vector_col: str = "embedding",
        output_col: str = "whitened",
    ) -> DataFrame:
        """Set `output_col` to the vector's standardised score on each component, keeping all rows and columns.

        The output is null if the vector is null, has a null or non-finite entry, or differs in length from the mean.
        """
        require_columns(rows, [vector_col])
        prepare_workers(rows.sparkSession)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            model = broadcast_model.value
            is_valid, matrix = _filter_valid_vectors(vectors, len(model.mean))
            scores = (matrix - model.mean) @ model.components.T / model.deviations
            offsets = pa.array(bounds(is_valid * scores.shape[1]), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, scores.ravel(), mask=pa.array(~is_valid)
            )

        # Mark the UDF nondeterministic so that the optimiser does not duplicate the call in downstream filters.
        return rows.withColumn(output_col, whiten.asNondeterministic()(vector_col))


def fit_whitening(
    rows: DataFrame, n_components: int | None = None, *, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening transform on all valid vectors, keeping the top `n_components` components (default: all).

    A vector is invalid if it is null or empty, has a null or non-finite entry, or differs from the most common length
    (ties go to the greater length). Duplicate rows each count, and other columns are ignored.
    Directions with numerically zero variance are dropped, so one distinct vector or empty input gives no components.
    Components of equal variance form an arbitrary orthonormal basis of their subspace. Fitting takes four to six scans.
    """
    require_columns(rows, [vector_col])
    vectors = rows.select(vector_col)
    n_rows, dimension, max_abs = _compute_vector_stats(vectors)
    if not n_rows:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0))
    # Scaling by a power of two is exact, and prevents overflow and underflow when entries are squared.
    unit = math.ldexp(0.5, math.frexp(max_abs)[1])
    mean = (
        _sum_over_blocks(vectors, dimension, lambda block: (block / unit).sum(axis=0))
        / n_rows
    )

    factors: list[np.ndarray] = []
    while len(factors) < MAX_PASSES:
        sums, gram = _compute_moments(
            vectors,
            dimension,
            partial(_orthogonalise_block, unit=unit, mean=mean, factors=[*factors]),
        )
        if not factors:
            # The centred rows should sum to zero, so use the residual to correct rounding error in the mean.
            mean = mean + sums / n_rows
        if not gram.any():
            return Whitening(
                n_rows, unit * mean, np.empty((0, dimension)), np.empty(0), np.empty(0)
            )
        eigenvalues = np.linalg.eigvalsh(gram)
        is_last_pass = (
            bool(factors) and np.abs(eigenvalues - 1).max() < ORTHONORMALITY_THRESHOLD
        )
        # The shift from the paper, but with sqrt(n_rows), because rounding errors in a sum mostly cancel.
        shift = (
            11
            * dimension
            * (math.sqrt(n_rows) + dimension + 1)
            * MACHINE_EPSILON
            * eigenvalues[-1]
        )
        shift = 0 if is_last_pass else shift - min(eigenvalues[0], 0)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(dimension)).T)
        if is_last_pass:
            break

    _, singular_values, components = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    deviations = singular_values / math.sqrt(n_rows)
    rank = np.count_nonzero(
        deviations > dimension * MACHINE_EPSILON * (deviations[0] + np.abs(mean).max())
    )
    log.info(
        "%d passes over %d vectors found %d of %d directions.",
        len(factors),
        n_rows,
        rank,
        dimension,
    )
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    top_indices = np.arange(rank)[:n_components]
    explained = deviations**2 / (deviations**2).sum()
    return Whitening(
        n_rows,
        unit * mean,
        components[top_indices],
        unit * deviations[top_indices],
        explained[top_indices],
    )


def covariance_identity_error(rows: DataFrame, vector_col: str = "whitened") -> float:
    """Return the largest absolute entry of (covariance - identity) over the valid vectors, or 0 if there are none."""
    vectors = rows.select(vector_col)
    n_rows, dimension, _ = _compute_vector_stats(vectors)
    if not n_rows:
        return 0.0
    mean = (
        _sum_over_blocks(vectors, dimension, lambda block: block.sum(axis=0)) / n_rows
    )
    _, gram = _compute_moments(vectors, dimension, lambda block: block - mean)
    return float(np.abs(gram / n_rows - np.eye(dimension)).max())


def divide_by_triangle(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve X @ `upper` = `rows` by recursive block substitution, so that most of the work is matrix multiplication."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = divide_by_triangle(rows[:, :half], upper[:half, :half])
    return np.hstack(
        [
            left,
            divide_by_triangle(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        ]
    )


def _filter_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors of length `dimension` with only finite entries, and those vectors as matrix rows."""
    is_valid = (vectors.value_lengths().fill_null(0).to_numpy() == dimension) & (
        dimension > 0
    )
    entries = (
        vectors.filter(is_valid)
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    matrix = entries.reshape(is_valid.sum(), dimension)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, matrix[is_finite]


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the count, dimension and largest absolute entry of the valid vectors."""

    def compute_stats_by_dimension(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            for dimension in batch[0].value_lengths().drop_null().unique().to_pylist():
                if len(matrix := _filter_valid_vectors(batch[0], dimension)[1]):
                    yield {
                        "n_rows": [len(matrix)],
                        "dimension": [dimension],
                        "largest": [np.abs(matrix).max()],
                    }

    partial_stats = map_partitions(
        vectors,
        compute_stats_by_dimension,
        "n_rows long, dimension long, largest double",
    )
    stats = partial_stats.groupBy("dimension").agg(
        F.struct(F.sum("n_rows"), "dimension", F.max("largest")).alias("facts")
    )
    return stats.agg(F.max("facts")).first()[0] or (0, 0, 0.0)


def _orthogonalise_block(
    block: np.ndarray, unit: float, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    return reduce(divide_by_triangle, factors, block / unit - mean)


def _compute_moments(
    vectors: DataFrame, dimension: int, transform: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column sums and the Gram matrix of the vectors after applying `transform`."""

    def compute_block_moments(block: np.ndarray) -> np.ndarray:
        transformed = transform(block)
        return np.concatenate(
            [
                transformed.sum(axis=0),
                (transformed.T @ transformed)[np.triu_indices(dimension)],
            ]
        )

    sums, upper_triangle = np.split(
        _sum_over_blocks(vectors, dimension, compute_block_moments), [dimension]
    )
    gram = np.zeros((dimension, dimension))
    gram[np.triu_indices(dimension)] = upper_triangle
    return sums, gram + np.triu(gram, 1).T


def _sum_over_blocks(
    vectors: DataFrame, dimension: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `block_fn` over all blocks of valid vectors, collecting only the total. Needs at least one valid vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(
            block_fn(_filter_valid_vectors(batch[0], dimension)[1]) for batch in batches
        )
        if isinstance(total, np.ndarray):
            yield {"cell": np.arange(len(total), dtype=np.int32), "value": total}

    partial_sums = map_partitions(vectors, sum_partition, "cell int, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
    return totals.toArrow().sort_by("cell")["value"].to_numpy()
