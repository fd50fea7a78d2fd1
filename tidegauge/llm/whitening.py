"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

The covariance matrix is never materialized. Jacobi-Davidson only needs its product with a few column vectors, and
each product takes one pass over blocks of vectors, which are centred before multiplication. Driver memory scales
with the vector dimension times a small multiple of the number of components, regardless of the row count.

Vectors that are null, empty or contain a null or non-finite element are excluded from both the fit and the output.
So are vectors whose length differs from the most common one (ties go to the greater length). All other rows are used
and returned, including duplicates and rows with a null id. A very long vector gets its own batch. Components with
equal variance form an arbitrary orthonormal basis of their eigenspace. Zero-variance components are dropped, so a
single row yields none. Empty input gives an empty result. Other columns have no effect, regardless of their names.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.corpus import use_small_batches
from tidegauge.llm.jacobi_davidson import (
    DEFAULT_SOLVER_CONFIG,
    SolverConfig,
    largest_eigenpairs,
)
from tidegauge.session import materialize

# Target bytes of vector data per task. The target task count is never lower than the number of cores.
TASK_BYTES = 64 * 2**20

# Variances below this fraction of the largest are indistinguishable from rounding error.
NEGLIGIBLE_VARIANCE = 1e-12


@dataclass(frozen=True)
class ShiftedMean:
    """The mean of `count` vectors, stored as a reference vector and the sum of all differences from it.

    The two parts are subtracted separately to avoid losing precision on vectors far from zero.
    """

    count: int
    origin: np.ndarray
    differences: np.ndarray

    def subtract_from(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row."""
        return (vectors - self.origin) - self.differences / self.count


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model.

    `components` holds unit column vectors in descending order of variance, each signed so that its
    largest-magnitude element is positive.
    """

    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def to_json(self) -> str:
        """Serialize the model at full precision, so that new vectors are whitened exactly like the training data."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, json_str: str) -> "Whitening":
        """Deserialize a model written by `to_json`."""
        payload = json.loads(json_str)
        origin, differences = (
            np.array(payload["centre"][name], float)
            for name in ("origin", "differences")
        )
        variances = np.array(payload["variances"], float)
        components = np.array(payload["components"], float).reshape(
            len(origin), len(variances)
        )
        centre = ShiftedMean(payload["centre"]["count"], origin, differences)
        return cls(centre, components, variances, payload["total_variance"])


class CovarianceOperator:
    """The population covariance (divisor n) of a vector column, as a distributed linear operator."""

    def __init__(self, df: DataFrame, column: str = "embedding"):
        use_small_batches(df.sparkSession)
        valid_df = df.select(_as_double_array(column).alias("vector")).filter(
            _is_finite(F.col("vector"))
        )
        lengths = valid_df.groupBy(F.size("vector").alias("length")).agg(
            F.count("*").alias("rows"), F.min("vector")
        )
        self.dimension, count, origin = lengths.orderBy(
            F.desc("rows"), F.desc("length")
        ).first() or (0, 0, [])
        origin = np.array(origin, float)

        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(num_cores, math.ceil(count * origin.nbytes / TASK_BYTES))
        training_df = valid_df.filter(F.size("vector") == self.dimension).coalesce(
            num_tasks
        )
        self._blocks = materialize(
            training_df.mapInArrow(_pack_vectors, "block binary")
        )
        self.centre = ShiftedMean(
            count, origin, self._sum(lambda block: (block - origin).sum(axis=0))
        )

    def trace(self) -> float:
        """Return the total variance."""
        centre = self.centre
        return float(
            self._sum(
                lambda block: np.square(centre.subtract_from(block)).sum()
                / centre.count
            ).sum()
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by `matrix`."""
        centre = self.centre

        def multiply_block(block: np.ndarray) -> np.ndarray:
            centred = centre.subtract_from(block)
            return centred.T @ (centred @ matrix)

        return self._sum(multiply_block).reshape(matrix.shape) / centre.count

    def _sum(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of `block_fn` over all blocks. Partial sums are merged element-wise in a shuffle."""
        partial_sums = self._blocks.mapInArrow(
            partial(_sum_partition, block_fn, self.dimension), "cell long, share double"
        )
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("share").alias("total")).toArrow()
        )
        return totals.sort_by("cell")["total"].to_numpy()


def fit(
    df: DataFrame,
    n_components: int,
    column: str = "embedding",
    solver: SolverConfig = DEFAULT_SOLVER_CONFIG,
) -> Whitening:
    """Fit the leading principal components on all vectors, to double precision."""
    if n_components < 1:
        raise ValueError("Whitening needs at least one component.")
    covariance = CovarianceOperator(df, column)
    if not (total_variance := covariance.trace()):
        return Whitening(
            covariance.centre,
            np.zeros((covariance.dimension, 0)),
            np.zeros(0),
            total_variance,
        )
    variances, components = largest_eigenpairs(
        covariance.times, covariance.dimension, n_components, solver
    )
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(variances))]
    )
    has_variance = variances > NEGLIGIBLE_VARIANCE * variances[0]
    return Whitening(
        covariance.centre,
        (components * signs)[:, has_variance],
        variances[has_variance],
        total_variance,
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Keep the rows whose vector is finite and matches the model's dimension, and add or replace `whitened`.

    Requires no shuffle, so it also works on streaming DataFrames.
    """
    use_small_batches(df.sparkSession)
    centre = model.centre
    projection = model.components / np.sqrt(model.variances)
    dimension, n_components = projection.shape

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), dimension)
        offsets = pa.array(n_components * np.arange(len(vectors) + 1), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, (centre.subtract_from(matrix) @ projection).ravel()
        )

    vector = _as_double_array(column)
    return df.filter(_is_finite(vector) & (F.size(vector) == dimension)).withColumn(
        "whitened", project(vector)
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity matrix."""
    covariance = CovarianceOperator(whitened_df, "whitened")
    identity = np.eye(covariance.dimension)
    return (
        float(np.abs(covariance.times(identity) - identity).max())
        if covariance.dimension
        else 0.0
    )


def _as_double_array(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _is_finite(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"block": [batch["vector"].flatten().to_numpy().tobytes()]}
        )


def _sum_partition(
    block_fn: Callable[[np.ndarray], np.ndarray],
    dimension: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        np.frombuffer(block.as_py()).reshape(-1, dimension)
        for batch in batches
        for block in batch["block"]
    )
    block_results = map(block_fn, blocks)
    if (first := next(block_results, None)) is not None:
        partial_sum = np.ravel(sum(block_results, first))
        yield pa.record_batch(
            {"cell": np.arange(len(partial_sum)), "share": partial_sum}
        )
