"""Test nearest neighbors, k-means clustering, PCA and anomaly scores against brute-force references."""

import numpy as np
import pytest

from cytoloom.models.kmeans import fit_kmeans
from cytoloom.operators.neighbors import nearest_neighbors
from cytoloom.plans import profiles
from cytoloom.schema import POPULATIONS, TIME
from cytoloom.session import changed_settings
from cytoloom.sources.store import Store
from tests.support import read_complete_samples, make_study, compute_profiles, to_pandas


def reference_neighbors(ids, owners, positions: np.ndarray, labels) -> list[tuple]:
    """Find each point's five nearest neighbors with a different owner by brute force. Points must be sorted by ID."""
    ids, owners, labels, rows = list(ids), np.asarray(owners), list(labels), []
    for i, position in enumerate(positions):
        distances = np.sqrt(((positions - position) ** 2).sum(axis=1))
        candidates = np.flatnonzero(owners != owners[i])
        nearest = candidates[np.argsort(distances[candidates], kind="stable")[:5]]
        rows += [
            (ids[i], rank, ids[j], distances[j], labels[j])
            for rank, j in enumerate(nearest, 1)
        ]
    return rows


def test_similar_samples_match_brute_force_neighbors(spark, data_dir):
    samples = read_complete_samples(data_dir).query(
        f"has_subject and sample_type == 'PBMC' and {TIME} == 0"
    )
    expected = reference_neighbors(
        samples.index,
        samples["subject_id"],
        compute_profiles(samples),
        samples["response"],
    )
    assert (
        sorted(map(tuple, profiles.similar_samples_job(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("n_ordinary", [700, 3, 0])
def test_neighbors_are_exact_with_owner_skew_and_duplicate_points(spark, n_ordinary):
    rng = np.random.default_rng(0)
    dense_points = rng.normal(0, 0.01, (700, 3))
    scattered_points = rng.normal(0, 5, (n_ordinary, 3)).round()
    positions = np.vstack([dense_points, scattered_points, np.ones((n_ordinary, 3))])
    owners = ["control"] * 700 + [f"u{i // 9}" for i in range(2 * n_ordinary)]
    ids = [f"p{i:05d}" for i in range(len(owners))]
    points_df = spark.createDataFrame(
        zip(ids, owners, positions.tolist(), owners),
        "id string, owner string, position array<double>, label string",
    )
    neighbors_df = nearest_neighbors(
        points_df, dimensions=3, k=5, cell_size=24, probes_per_task=100
    )
    assert sorted(map(tuple, neighbors_df.collect())) == reference_neighbors(
        ids, owners, positions, owners
    )


def reference_kmeans_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
    for _ in range(60):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_clusters_converge_to_near_optimal_cost(spark, data_dir, tmp_path):
    result = to_pandas(
        profiles.profile_clusters_job(spark, data_dir, str(tmp_path)), "sample"
    )
    samples = read_complete_samples(data_dir).query("sample_type == 'PBMC'")
    points = compute_profiles(samples)
    assignments = result["cluster_no"].to_numpy() - 1
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    rng = np.random.default_rng(0)

    assert list(result.index) == list(samples.index)
    np.testing.assert_allclose(
        result["distance"],
        distances[np.arange(len(assignments)), assignments],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert (result["distance"] ** 2).sum() <= 1.03 * min(
        reference_kmeans_cost(points, rng) for _ in range(10)
    )
    saved_clusters = to_pandas(
        Store(spark, tmp_path).read("profile_clusters"), "cluster_no"
    )
    assert (
        list(saved_clusters["n_samples"])
        == list(np.bincount(assignments))
        == sorted(np.bincount(assignments), reverse=True)
    )
    np.testing.assert_allclose(saved_clusters[list(POPULATIONS)], centroids)


def test_clusters_do_not_depend_on_partitioning(spark, trial_dir):
    baseline = to_pandas(profiles.profile_clusters_job(spark, trial_dir), "sample")
    with changed_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert baseline.equals(
            to_pandas(profiles.profile_clusters_job(spark, trial_dir), "sample")
        )


def test_clusters_are_limited_to_distinct_profiles_and_numbered_by_size_then_id(
    spark, tmp_path
):
    sample_counts = [
        [9, 1, 1, 1, 1],
        [1, 9, 1, 1, 1],
        [2, 18, 2, 2, 2],
        [1, 1, 9, 1, 1],
    ]
    study = make_study(
        spark,
        tmp_path,
        [{"subject": "a", "counts": counts} for counts in sample_counts],
    )
    result = to_pandas(
        profiles.profile_clusters(study.samples, study.cell_counts)[0], "sample"
    )
    assert list(result["cluster_no"]) == [2, 1, 1, 3]
    assert list(result["distance"]) == pytest.approx([0] * 4, abs=1e-9)


def test_outlier_profiles_form_separate_clusters(spark, tmp_path):
    rng = np.random.default_rng(0)
    sample_counts = [
        *rng.integers(19_990, 20_010, (20_000, 5)),
        *(900 * np.eye(5)[:3] + 1),
    ]
    study = make_study(
        spark,
        tmp_path,
        [{"subject": "a", "counts": counts} for counts in sample_counts],
    )
    _, clusters_df = profiles.profile_clusters(study.samples, study.cell_counts)
    assert [row["n_samples"] for row in clusters_df.collect()] == [20_000, 1, 1, 1]


def test_rare_profiles_missing_from_init_sample_still_form_clusters(spark):
    common_point = "array(20D, 20D)"
    distant_point = "array(90D, 0D)"
    position_expr = f"CASE WHEN id < 2 THEN array(20D, 20.001D + id) WHEN id < 300000 THEN {distant_point} ELSE {common_point} END"
    clustering = fit_kmeans(
        spark.range(900_000).selectExpr(f"{position_expr} AS position"),
        "position",
        size=2,
        k=4,
    )
    assert sorted(clustering.sizes) == [1, 1, 299_998, 600_000]


def test_principal_components_match_svd(spark, data_dir, tmp_path):
    result = to_pandas(
        profiles.profile_components_job(spark, data_dir, str(tmp_path)), "sample"
    )
    log_counts = np.log(
        read_complete_samples(data_dir)[list(POPULATIONS)].to_numpy(float) + 0.5
    )
    log_ratios = log_counts - log_counts.mean(axis=1, keepdims=True)
    _, singular_values, axes = np.linalg.svd(
        log_ratios - log_ratios.mean(axis=0), full_matrices=False
    )
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:2]])

    np.testing.assert_allclose(
        result, (log_ratios - log_ratios.mean(axis=0)) @ axes.T, atol=1e-9
    )
    saved_loadings = to_pandas(
        Store(spark, tmp_path).read("profile_loadings"), "component"
    )
    np.testing.assert_allclose(
        saved_loadings,
        np.column_stack([singular_values[:2] ** 2 / (singular_values**2).sum(), axes]),
        atol=1e-9,
    )


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, data_dir):
    result = to_pandas(profiles.profile_anomalies_job(spark, data_dir), "sample")
    type_groups = [
        group
        for _, group in read_complete_samples(data_dir).groupby("sample_type")
        if len(group) >= 30
    ]
    assert len(result) == sum(map(len, type_groups))
    for group in type_groups:
        counts = group[list(POPULATIONS)].to_numpy(float) + 0.5
        log_ratios = np.log(counts[:, :4] / counts[:, 4:])
        centred = log_ratios - log_ratios.mean(axis=0)
        scores = (centred @ np.linalg.inv(np.cov(log_ratios.T)) * centred).sum(axis=1)
        np.testing.assert_allclose(result.loc[group.index, "score"], scores, rtol=1e-9)
        assert list(result.loc[group.index, "unusual"]) == list(scores > 18.467)


def test_anomaly_scores_are_null_for_singular_covariance(spark, tmp_path):
    sample_counts = np.random.default_rng(0).integers(1, 900, (30, 5))
    counts_by_type = {
        "sound": sample_counts,
        "twins": sample_counts[:, [0, 0, 2, 3, 4]],
        "constant": sample_counts[[0] * 30],
        "few": sample_counts[:29],
    }
    samples = [
        {"subject": "a", "sample_type": sample_type, "counts": counts}
        for sample_type in counts_by_type
        for counts in counts_by_type[sample_type]
    ]
    study = make_study(spark, tmp_path, samples)
    scores_by_type = to_pandas(
        profiles.score_profile_anomalies(study.samples, study.cell_counts)
    ).groupby("sample_type")
    assert scores_by_type["unusual"].count().to_dict() == {
        "sound": 30,
        "twins": 0,
        "constant": 0,
    }
    assert scores_by_type["score"].sum()["sound"] == pytest.approx(4 * 29)
