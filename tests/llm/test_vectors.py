"""Whitening and clustering against plain computations, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from trendlens.llm import centroids, vectors, whitening

SCHEMA = "vec_id long, embedding array<double>, n string, cluster int"


def table(spark, rows):
    return spark.createDataFrame([(i, row and [None if x is None else float(x) for x in row], "x", 7) for i, row in enumerate(rows)], SCHEMA)


def test_whole_vectors_leave_out_what_is_no_number(spark):
    rows = [[0.5, -0.01], None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0], [1e30, 1.0], [], [2.0]]
    found = vectors.whole_vectors(table(spark, rows), scale=10, offset=100).collect()
    assert {r["id"]: r["vector"] for r in found} == {0: [105, 99], 6: [], 7: [120]}


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(5)
    mixed = random.normal(size=(400, 6)) @ random.normal(size=(6, 9)) * 40 + random.normal(size=(400, 9)) * 2
    return np.floor(mixed).astype(int) + 1_000_000


def test_whitening_matches_an_eigenvalue_solver(spark, points):
    rows = [*points.tolist(), points[0].tolist(), [1, 2, 3], None]
    kept = np.array(rows[:401])
    found = whitening.whiten(vectors.whole_vectors(table(spark, rows), scale=1), components=5).toPandas()
    assert len(found) == 401 * 5 and set(found["n"]) == {401}
    centred = kept - kept.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 401)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    white = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    expected = centred @ directions / np.sqrt(values)
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-9)
    total = np.trace(centred.T @ centred / 401)
    assert np.allclose(found.groupby("component")["explained"].first(), values / total, rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    exact = ((401 * kept - kept.sum(0)) ** 2).sum(1)
    assert (found.groupby("id")["deviation"].first().to_numpy() == exact).all()


def test_whitening_of_little_variance(spark):
    def white(rows):
        return whitening.whiten(vectors.whole_vectors(table(spark, rows), scale=1)).orderBy("id", "component").collect()

    assert white([]) == white([None, []]) == white([[1.0, 2.0]] * 3) == []
    line = white([[1.0, 2.0, 5.0], [3.0, 6.0, 5.0]])
    assert [(r["component"], r["deviation"]) for r in line] == [(1, 20), (1, 20)]
    assert [abs(r["whitened"]) for r in line] == pytest.approx([1, 1]) and line[0]["explained"] == pytest.approx(1)


def test_factor_of_a_nearly_flat_covariance():
    random = np.random.default_rng(1)
    turned = np.linalg.qr(random.normal(size=(8, 8)))[0]
    values = 10.0 ** -np.arange(8)
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(turned * values @ turned.T))
    assert np.sort((columns**2).sum(0))[::-1] == pytest.approx(values, rel=1e-7)


def plain_clusters(points, ids, clusters, rounds, seed):
    order = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    means = points[order[:clusters]]

    def assigned():
        return ((points[:, None] - means) ** 2).sum(2).argmin(1)

    for _ in range(rounds):
        cluster = assigned()
        means = np.array([points[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else means[c] for c in range(len(means))])
    cluster = assigned()
    return cluster, ((points - means[cluster]) ** 2).sum(1), means


@pytest.mark.parametrize(("spread", "clusters", "rounds"), [(40, 8, 10), (2, 12, 6), (40, 1, 3), (40, 2, 4), (1, 30, 5)])
def test_clusters_match_a_plain_search(spark, spread, clusters, rounds):
    # few different values make many ties, repeated vectors and equal centroids
    points = np.random.default_rng(clusters).integers(-spread, spread + 1, size=(500, 3))
    found = centroids.cluster_vectors(vectors.whole_vectors(table(spark, points.tolist()), scale=1), clusters, rounds, "s").orderBy("id").toPandas()
    cluster, distance, means = plain_clusters(points, range(500), clusters, rounds, "s")
    assert (found["cluster"] == cluster).all() and (found["distance"] == distance).all()
    assert set(found["inertia"]) == {distance.sum()}
    for one, rows in found.groupby("cluster"):
        assert set(rows["cluster_inertia"]) == {distance[cluster == one].sum()}
        assert list(rows["centroid"].iloc[0]) == means[one].tolist()


def test_clusters_of_few_vectors(spark):
    def found(rows):
        return centroids.cluster_vectors(vectors.whole_vectors(table(spark, rows), scale=1), 8, 2).collect()

    assert found([]) == []
    assert sorted(r["distance"] for r in found([[1.0], [5.0], [5.0]])) == [0, 0, 0]
