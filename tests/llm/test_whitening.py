"""Tests for the Jacobi-Davidson eigensolver and whitening, using dense linear algebra as the reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidegauge.llm import jacobi_davidson, queries, whitening
from tidegauge.llm.jacobi_davidson import SolverConfig, largest_eigenpairs, minres

SPECTRA = {
    "flat": np.linspace(2, 1, 200),
    "steep": 0.5 ** np.arange(200.0),
    "tied": np.repeat([5.0, 3.0, 2.0, 1.0], [3, 7, 90, 100]),
    "low rank": np.concatenate([[4.0, 1.0], np.zeros(198)]),
    "tiny": np.array([2.0, 1.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    return rotation * eigenvalues @ rotation.T


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("steps", [1, 3, 12])
def test_minres_minimizes_residual_over_krylov_subspace(steps):
    matrix = make_matrix_with_spectrum(np.linspace(-3, 4, 12))
    shifts = np.array([0.0, 1.0, 2.0])
    targets = np.random.default_rng(2).standard_normal((12, 3)) * [1, 1e-9, 0]
    solutions = minres(
        lambda columns: matrix @ columns - columns * shifts, targets, steps
    )
    for shift, target, solution in zip(shifts, targets.T, solutions.T, strict=True):
        shifted = matrix - shift * np.eye(12)
        krylov_basis, _ = np.linalg.qr(
            np.column_stack(
                [np.linalg.matrix_power(shifted, n) @ target for n in range(steps)]
            )
        )
        expected = krylov_basis @ np.linalg.lstsq(shifted @ krylov_basis, target)[0]
        assert np.linalg.norm(solution - expected) <= 1e-6 * np.linalg.norm(expected)


@pytest.mark.parametrize("count", [1, 6])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name, count):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(spectrum)
    eigenvalues, eigenvectors = largest_eigenpairs(
        matrix.__matmul__, len(matrix), count
    )
    assert eigenvalues == pytest.approx(spectrum[:count], abs=1e-13)
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * spectrum[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


def test_solver_raises_convergence_error_without_correction_step(monkeypatch):
    solver_args = (
        make_matrix_with_spectrum(SPECTRA["flat"]).__matmul__,
        200,
        6,
        SolverConfig(max_iterations=60),
    )
    largest_eigenpairs(*solver_args)
    monkeypatch.setattr(
        jacobi_davidson,
        "minres",
        lambda multiply, targets, steps: np.zeros_like(targets),
    )
    with pytest.raises(ArithmeticError, match="0 of 6"):
        largest_eigenpairs(*solver_args)


def test_whitening_preserves_precision_with_large_offset(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    base_vectors = np.random.default_rng(3).integers(-9, 9, (101, 6)) * np.arange(
        1.0, 7.0
    )
    embeddings_df = make_embeddings(spark, enumerate((base_vectors + 1e12).tolist()))
    model = whitening.fit(embeddings_df, 3)
    eigenvalues, components = np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    assert model.variances == pytest.approx(eigenvalues[:2:-1], rel=1e-13)
    actual = np.array(
        [
            row.whitened
            for row in sorted(whitening.whiten(embeddings_df, model).collect())
        ]
    )
    expected = (
        (base_vectors - base_vectors.mean(axis=0))
        @ components[:, :2:-1]
        / np.sqrt(eigenvalues[:2:-1])
    )
    assert np.abs(actual * np.sign(actual[0] * expected[0]) - expected).max() < 1e-11


def test_streaming_with_saved_model_matches_batch(spark, tmp_path):
    embeddings_df = make_embeddings(
        spark,
        [
            *enumerate(np.random.default_rng(4).normal(1e6, 1, (30, 4)).tolist()),
            (30, None),
        ],
    )
    model = whitening.fit(embeddings_df, 2)
    loaded_model = whitening.Whitening.from_json(model.to_json())
    assert loaded_model.to_json() == model.to_json() and np.array_equal(
        loaded_model.components, model.components
    )

    embeddings_df.write.parquet(f"{tmp_path}/landed")
    stream_df = whitening.whiten(
        spark.readStream.schema(embeddings_df.schema).parquet(f"{tmp_path}/landed"),
        loaded_model,
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/whitened").awaitTermination()
    result_dfs = spark.read.parquet(f"{tmp_path}/whitened"), whitening.whiten(
        embeddings_df, model
    )
    stream_output, batch_output = (
        np.array([row.whitened for row in sorted(df.collect())]) for df in result_dfs
    )
    assert (
        stream_output.shape == (30, 2)
        and np.abs(stream_output - batch_output).max() < 1e-14
    )


def test_handles_invalid_vectors_tied_eigenvalues_and_zero_variance(spark):
    valid_rows = [
        (1, [1.0, 0.0, 7.0]),
        (None, [-1.0, 0.0, 7.0]),
        (2, [0.0, 1.0, 7.0]),
        (2, [0.0, -1.0, 7.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1.0],
        [2.0] * 100_000,
    ]
    clashing_columns = [
        "vector",
        "length",
        "rows",
        "block",
        "cell",
        "share",
        "whitened",
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10)]
    ).withColumns(dict.fromkeys(clashing_columns, F.lit("x")))
    model = whitening.fit(embeddings_df, 32)
    assert (model.centre.count, model.total_variance) == (
        8,
        1.0,
    ) and model.variances == pytest.approx([0.5, 0.5])
    whitened_df = whitening.whiten(embeddings_df, model)
    assert (
        whitened_df.columns == embeddings_df.columns
        and whitening.identity_error(whitened_df) < 1e-14
    )
    assert [
        math.hypot(*row.whitened) for row in whitened_df.collect()
    ] == pytest.approx([math.sqrt(2)] * 8)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [0.5, 2.0]), (2, None), (3, [math.inf, 1.0]), (4, [math.nan, 1.0])]],
)
def test_query_returns_no_rows_with_fewer_than_two_valid_vectors(spark, tmp_path, rows):
    make_embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_dense_eigendecomposition(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    eigenvalues, components = np.linalg.eigh(
        np.cov(scaled_deviations.T / len(quantized), bias=True)
    )
    top_k = slice(None, -33, -1)
    expected = (
        scaled_deviations
        / len(quantized)
        @ components[:, top_k]
        / np.sqrt(eigenvalues[top_k])
    )

    result = (
        queries.whitened_embeddings(spark, corpus_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(quantized), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (actual["deviation"].T == np.square(scaled_deviations).sum(axis=1)).all()
    assert (
        np.abs(actual["explained"] - eigenvalues[top_k] / eigenvalues.sum()).max()
        < 1e-14
    )
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-10
    )
    assert actual["identity_error"].max() < 1e-13
