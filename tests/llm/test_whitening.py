"""Test whitening against exact rational arithmetic and a NumPy reference."""

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from shiftsignal.llm import queries, whitening
from shiftsignal.llm.whitening import WhiteningSettings
from tests.builders import make_df, values
from tests.llm.corpus import add_conflicting_columns


def table(spark, vectors):
    return make_df(spark, "vec_id long, embedding array<double>", enumerate(vectors))


def generate_correlated_vectors(count, dim):
    rng = np.random.default_rng(count)
    return (rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))).tolist()


def quantize_vectors(vectors, settings):
    return [
        [floor(settings.scale * x) + settings.offset for x in vector]
        for vector in vectors
    ]


def compute_exact_covariance(points):
    """Compute the covariance from products of mean-centered fractions rather than from variances."""
    centered = [
        [x - Fraction(sum(column), len(points)) for x in column]
        for column in zip(*points)
    ]
    return [[float(np.dot(a, b) / len(points)) for b in centered] for a in centered]


def compute_squared_deviations(points):
    sums = [sum(column) for column in zip(*points)]
    return [
        sum((len(points) * x - s) ** 2 for x, s in zip(point, sums)) for point in points
    ]


@pytest.mark.parametrize(
    ("settings", "outliers"),
    [
        (WhiteningSettings(), []),
        (WhiteningSettings(scale=3, offset=10**18), []),
        (WhiteningSettings(), [[4000.0, 0.0, -4000.0, 1.0]]),
        (WhiteningSettings(), [[3e13, -3e13, 1e9, 0.0]] * 2),
    ],
)
def test_covariance_is_exact_with_large_offsets_and_outliers(spark, settings, outliers):
    vectors = generate_correlated_vectors(300, 4) + outliers
    points = quantize_vectors(vectors, settings)
    model = whitening.fit(table(spark, vectors).repartition(3), settings)
    assert (model.count, model.sums) == (len(points), tuple(map(sum, zip(*points))))
    covariance = whitening.compute_covariance(
        table(spark, vectors), settings, model.count, model.sums
    )
    assert covariance.tolist() == compute_exact_covariance(points)
    expected_deviations = [
        (n, d if d < 2**63 else None)
        for n, d in enumerate(compute_squared_deviations(points))
    ]
    assert (
        values(model.transform(table(spark, vectors)), "vec_id", "deviation")
        == expected_deviations
    )


def test_model_is_independent_of_partitioning_and_detects_drift(spark):
    vectors = generate_correlated_vectors(2500, 6)
    model, multi_partition_model = (
        whitening.fit(table(spark, vectors).repartition(n)) for n in (1, 5)
    )
    assert model.axes.tolist() == multi_partition_model.axes.tolist()
    assert model.explained.sum() == pytest.approx(1)
    assert model.identity_error(table(spark, vectors)) < 1e-9
    drifted_vectors = (2 * np.array(vectors) + 7).tolist()
    assert model.identity_error(table(spark, drifted_vectors)) == pytest.approx(
        3, abs=1e-3
    )


def test_whitened_embeddings_query_matches_numpy_eigendecomposition(spark, data_root):
    data_dir = data_root / "sf0.001"
    embeddings = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    points = quantize_vectors(
        embeddings["embedding"].to_pylist(),
        WhiteningSettings(scale=64, offset=1_000_000),
    )
    centered = points - np.mean(points, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / len(points))
    expected = (centered @ eigenvectors / np.sqrt(eigenvalues))[:, ::-1][:, :32]

    result = (
        queries.whitened_embeddings(spark, str(data_dir))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 32) for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(points)
    ).all()
    assert (actual["deviation"].T == compute_squared_deviations(points)).all()
    assert np.allclose(
        actual["whitened"], expected * np.sign(actual["whitened"][0] * expected[0])
    )
    assert np.allclose(actual["explained"], eigenvalues[::-1][:32] / eigenvalues.sum())
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_skips_invalid_vectors_and_counts_duplicates(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 2.0]), (2, [0.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [None, 1.0],
        [nan, 1.0],
        [1.0, -inf],
        [1.0],
        [1.0] * 5000,
    ]
    df = make_df(
        spark,
        "vec_id long, embedding array<double>",
        valid_rows + [(9, v) for v in invalid_vectors],
    )
    df = add_conflicting_columns(df, "whitened", "deviation", "cell").coalesce(2)
    model = whitening.fit(df, WhiteningSettings(scale=1))
    assert (model.count, model.sums, model.total_variance) == (4, (2, 2), 1.0)
    actual = values(model.transform(df), "vec_id", "deviation", "size(whitened)")
    assert actual == [(None, 40, 2), (1, 8, 2), (1, 8, 2), (2, 8, 2)]


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[0.5, 1.0]] * 3, 0),
        ([[n, 2.0 * n, 1.0] for n in (0.0, 1.0, 5.0)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
        ([[1e308, 0.0], [-1e308, 0.0]], 1),
    ],
)
def test_keeps_only_nonzero_variance_components_including_ties(
    spark, vectors, components
):
    df = table(spark, vectors).coalesce(1)
    model = whitening.fit(df)
    assert values(model.transform(df), "size(whitened)") == [(components,)] * len(
        vectors
    )
    assert model.identity_error(df) < 1e-12


def test_whitened_embeddings_query_is_empty_without_valid_vectors(spark, tmp_path):
    table(spark, [None]).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert values(queries.whitened_embeddings(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    "fitted", [generate_correlated_vectors(50, 4), [[1.0] * 4] * 2, []]
)
def test_save_load_round_trip_preserves_transform(spark, tmp_path, fitted):
    model = whitening.fit(
        table(spark, fitted), WhiteningSettings(components=3, offset=10**18)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = whitening.load(spark, str(tmp_path / "model"))
    assert (loaded.settings, loaded.sums) == (model.settings, model.sums)
    assert np.array_equal(loaded.axes, model.axes)
    assert np.array_equal(loaded.variances, model.variances)
    unseen_df = table(spark, generate_correlated_vectors(9, 4))
    columns = ("vec_id", "transform(whitened, value -> round(value, 9))", "deviation")
    assert values(loaded.transform(unseen_df), *columns) == values(
        model.transform(unseen_df), *columns
    )


@pytest.mark.parametrize("components", [5, 2])
def test_reconstruction_error_equals_variance_of_dropped_components(spark, components):
    vectors = generate_correlated_vectors(200, 5)
    settings = WhiteningSettings(components, offset=10**18)
    model = whitening.fit(table(spark, vectors), settings)
    restored = values(model.restore(model.transform(table(spark, vectors))))
    scaled_errors = (
        np.array([embedding for _, embedding in restored]) - vectors
    ) * settings.scale
    lost_variance_ratio = (
        np.square(scaled_errors).sum(axis=1).mean() / model.total_variance
    )
    assert lost_variance_ratio == pytest.approx(1 - model.explained.sum(), abs=1e-5)
    assert components < 5 or np.abs(scaled_errors).max() < 0.501


def test_restore_maps_invalid_vectors_to_null_and_origin_to_mean(spark):
    model = whitening.fit(
        table(spark, [[0.0, 3.0], [4.0, 3.0]]), WhiteningSettings(scale=1)
    )
    rows = [(None, [0.0]), (1, [1.0]), (1, [1.0])]
    rows += [(2, invalid) for invalid in (None, [], [None], [nan], [inf], [1.0] * 5000)]
    schema = "vec_id long, whitened array<double>"
    whitened_df = add_conflicting_columns(
        make_df(spark, schema, rows), "embedding"
    ).coalesce(1)
    expected = [(None, [2.5, 3.5]), (1, [4.5, 3.5]), (1, [4.5, 3.5])] + [(2, None)] * 6
    assert values(model.restore(whitened_df)) == expected
    assert values(model.restore(whitened_df.where("vec_id = 2"))) == [(2, None)] * 6
    assert values(model.restore(make_df(spark, schema, []))) == []
