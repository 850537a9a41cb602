import numpy as np
import pyarrow.parquet as pq
import pytest

from caregauge.llm.contours import (
    EigenvalueCounter,
    Interval,
    compute_eigenpairs,
    find_leading_intervals,
    project,
)
from caregauge.llm.queries import whitening_report
from caregauge.llm.whitening import fit_whitening
from tests.llm.corpora import records, table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "even": np.linspace(1, 2, 60),
    "falling by orders of magnitude": np.geomspace(1e-8, 1, 40),
    "many equal": np.repeat([1.0, 2.0, 4.0], 20),
    "nearly equal": 1 + np.arange(30) * 1e-13,
    "of low rank": np.append(np.zeros(45), [1, 2, 3, 4, 5]),
    "single": np.array([7.0]),
    "wide": 1 / np.arange(1, 201),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2


def embeddings(spark, rows):
    return (
        with_clashing_columns(table(spark, SCHEMA, rows))
        .selectExpr("*", "0 AS whitened")
        .repartition(3)
    )


def test_inertia_counts_eigenvalues_below_shift():
    assert EigenvalueCounter(make_matrix_with_spectrum(np.arange(10.0))).below(
        -1, 0.5, 4.5, 20
    ).tolist() == [0, 1, 5, 10]
    assert EigenvalueCounter(np.array([[1.0, 1.0], [1.0, 1.0]])).below(
        1.0
    ).tolist() == [1]
    assert EigenvalueCounter(np.diag([3.0, 1.0, 2.0])).below(1.5, 2.5).tolist() == [
        1,
        2,
    ]


def test_quadrature_damps_only_eigenvalues_outside_interval():
    filter_response = project(
        np.diag([0.0, 4.6, 5.0, 9.0]), Interval(4, 6, 2, 2), np.eye(4)
    ).diagonal()
    assert filter_response == pytest.approx([0, 1, 1, 0], abs=1e-4)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("name", SPECTRA)
def test_computes_all_eigenpairs_to_double_precision(name, seed):
    spectrum = np.sort(SPECTRA[name])
    matrix = make_matrix_with_spectrum(spectrum, seed)
    pairs = [
        compute_eigenpairs(matrix, interval)
        for interval in find_leading_intervals(matrix, len(matrix))
    ]
    values, vectors = map(np.concatenate, zip(*pairs))
    assert np.sort(values) == pytest.approx(spectrum[spectrum > 0], abs=1e-13, rel=0)
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-12
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-7


def test_selects_only_leading_intervals():
    intervals = find_leading_intervals(
        make_matrix_with_spectrum(SPECTRA["even"]), wanted=10
    )
    assert 10 <= sum(interval.count for interval in intervals) < 18
    assert all(interval.nearby < 20 for interval in intervals)


def test_missing_eigenvalue_raises():
    with pytest.raises(ArithmeticError, match="found 2"):
        compute_eigenpairs(
            np.diag([1.0, 2.0, 9.0]), Interval(0.5, 3, count=3, nearby=3)
        )


def test_whitening_with_large_mean_has_identity_covariance_and_applies_to_new_rows(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 1e8
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    whitening = fit_whitening(df, components=5)
    variances = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert whitening.explained == pytest.approx(
        variances[:5] / variances.sum(), rel=1e-7
    )
    assert whitening.identity_error(df) < 1e-7
    new_vector = whitening.mean + whitening.axes[1] * np.sqrt(whitening.variances[1])
    [transformed] = records(
        whitening.apply(embeddings(spark, [(0, new_vector.tolist())]))
    )
    assert transformed["whitened"] == pytest.approx([0, 1, 0, 0, 0], abs=1e-6)


def test_handles_invalid_embeddings_and_rank_deficient_input(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [float("nan"), 0.0, 0.0],
        [0.0, float("inf"), 0.0],
    ]
    valid_rows = [
        (None, [0.0, 0.0, 5.0]),
        (10, [4.0, 0.0, 5.0]),
        (10, [4.0, 0.0, 5.0]),
        (11, [0.0, 0.0, 5.0]),
    ]
    df = embeddings(spark, [*enumerate(invalid_vectors), *valid_rows])
    whitening = fit_whitening(df, components=3)
    assert (whitening.count, whitening.variances.tolist()) == (4, pytest.approx([4.0]))
    actual = sorted(
        (row["vec_id"] or 0, round(*row["whitened"]))
        for row in records(whitening.apply(df))
    )
    assert actual == [(0, -1), (10, 1), (10, 1), (11, -1)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [])], [(key, [0.1, 0.7]) for key in range(50)]]
)
def test_zero_variance_produces_no_components(spark, tmp_path, rows):
    assert len(fit_whitening(embeddings(spark, rows), components=2).axes) == 0
    table(spark, SCHEMA, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert records(whitening_report(spark, str(tmp_path))) == []


def test_sample_report_matches_numpy_reference(spark, sample):
    source = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(source["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    centered = scaled / len(quantized)
    variances, eigenvectors = np.linalg.eigh(centered.T @ centered / len(quantized))
    expected = (centered @ eigenvectors / np.sqrt(variances))[:, :-33:-1]

    report = whitening_report(spark, sample)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    sorted_report = report.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: sorted_report[name].to_numpy().reshape(len(quantized), 32)
        for name in report.columns
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0))
            - expected
        ).max()
        < 1e-8
    )
    assert actual["explained"][0] == pytest.approx(
        variances[:-33:-1] / variances.sum(), rel=1e-10
    )
    assert 0 < actual["identity_error"].max() < 1e-10
