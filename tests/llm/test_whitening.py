"""Test whitening against NumPy's eigensolver and exact arithmetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.eigenpairs import leading_eigenpairs
from closebook.llm.queries import whitened_embeddings
from closebook.llm.whitening import fit_whitening, whiten
from tests.support import make_arrow_table, make_df, get_sample_dir

SCHEMA = "vec_id long, embedding array<float>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([0, 1, 1 + 1e-15, 1 + 1e-9, 2, 1e-7, 5e3]),
        min_size=1,
        max_size=24,
    ),
    st.integers(0, 9),
)
def test_eigenpairs_handle_repeated_clustered_and_near_zero_eigenvalues(spectrum, seed):
    size = len(spectrum)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    matrix = rotation * spectrum @ rotation.T if seed else np.diag(spectrum)
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 16)
    tolerance = 1e-12 * (max(spectrum) or 1)
    assert values == pytest.approx(sorted(spectrum, reverse=True)[:16], abs=tolerance)
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() <= tolerance
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-11


def test_query_matches_exact_sums_and_dense_eigensolver(spark, tmp_path):
    sample_rows = pq.read_table(
        f"{get_sample_dir('sf0.01')}/embeddings.parquet"
    ).to_pylist()
    valid_rows = [(row["vec_id"], row["embedding"]) for row in sample_rows]
    valid_rows += [(1000 + i, valid_rows[0][1]) for i in range(250)]
    invalid_rows = [
        (-1, None),
        *((-2, [value, *valid_rows[1][1][1:]]) for value in (None, math.nan, math.inf)),
    ]
    pq.write_table(
        make_arrow_table(SCHEMA, valid_rows + invalid_rows),
        tmp_path / "embeddings.parquet",
    )
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    result = {
        name: result[name].to_numpy().reshape(len(valid_rows), 16)
        for name in result.column_names
    }

    quantized = np.array(
        [[math.floor(64 * c) + 1_000_000 for c in v] for _, v in sorted(valid_rows)]
    )
    distinct = np.unique(quantized, axis=0)
    scaled_deviations = len(distinct) * quantized - distinct.sum(axis=0)
    covariance = np.cov(distinct.T - 1_000_000, bias=True)
    values, vectors = (part[..., :-17:-1] for part in np.linalg.eigh(covariance))
    expected = scaled_deviations / len(distinct) @ vectors / np.sqrt(values)
    expected *= np.sign((expected * result["whitened"]).sum(axis=0))

    assert result["vec_id"][:, 0].tolist() == sorted(vec_id for vec_id, _ in valid_rows)
    assert (result["component"] == np.arange(1, 17)).all() and (
        result["n"] == len(distinct)
    ).all()
    assert (
        result["deviation"] == (scaled_deviations**2).sum(axis=1, keepdims=True)
    ).all()
    assert np.abs(result["whitened"] - expected).max() < 1e-10
    assert np.abs(result["explained"] * covariance.trace() / values - 1).max() < 1e-12
    assert 0 < result["identity_error"].min() == result["identity_error"].max() < 1e-12


def test_drops_zero_variance_components_and_preserves_all_rows(spark):
    collinear_rows = [
        (1, [0.0, 0.0, 7.0]),
        (None, [2.0, 4.0, 7.0]),
        (None, [2.0, 4.0, 7.0]),
    ]
    df = make_df(spark, SCHEMA, [*collinear_rows, (2, [1.0]), (3, []), (4, None)])
    df = df.selectExpr("*", "'extra' AS whitened", "'extra' AS vector")
    model = fit_whitening(df)
    assert model.variances == pytest.approx(
        [5]
    ) and model.total_variance == pytest.approx(5)
    result = whiten(df, model).orderBy("vec_id").collect()
    assert [row.whitened and round(*row.whitened, 9) for row in result] == [
        1,
        1,
        -1,
        *[None] * 3,
    ]
    assert {row.vector for row in result} == {"extra"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_returns_no_components_for_fewer_than_two_distinct_vectors(
    spark, tmp_path, rows
):
    pq.write_table(make_arrow_table(SCHEMA, rows), tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
