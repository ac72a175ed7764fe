"""Multivariate analysis of five-population profiles: nearest neighbors, clustering, PCA and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, sqrt

from cytoloom.cohort import BLOOD, Cohort
from cytoloom.functions.composition import (
    additive_log_ratios,
    centred_log_ratios,
    is_complete,
    profile,
)
from cytoloom.functions.numeric import linear_combination
from cytoloom.models.gaussian import principal_axes, with_mahalanobis
from cytoloom.models.kmeans import fit_kmeans, squared_distances, with_nearest_centre
from cytoloom.operators.neighbors import nearest_neighbors
from cytoloom.schema import POPULATIONS
from cytoloom.sources.store import Store
from cytoloom.sources.tables import read_tables
from cytoloom.study import Study, panels
from cytoloom.workspace import checkpoint, create_small_dataframe

# The 99.9% quantile of the chi-square distribution with four degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 18.467

_N_POPULATIONS = len(POPULATIONS)
_POPULATION_SCHEMA = ", ".join(f"{name} double" for name in POPULATIONS)


def get_complete_samples(samples: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Return stored samples whose five sheet counts form a complete composition, with one column per population."""
    renamed = samples.withColumnsRenamed(
        {"sample_id": "sample", "subject_id": "subject"}
    )
    return renamed.join(panels(cell_counts).filter(is_complete()), "sample")


def find_similar_samples(
    study: Study, k: int = 5, sample_type: str = BLOOD
) -> DataFrame:
    """Find each day 0 sample's ``k`` nearest neighbors among other subjects' profiles, with their responses."""
    cohort = Cohort(sample_type=sample_type)
    baseline = study.measured_samples().filter(
        cohort.matches() & cohort.at_baseline() & is_complete()
    )
    points = baseline.withColumn("position", profile()).selectExpr(
        "sample AS id", "subject AS owner", "position", "response AS label"
    )
    return nearest_neighbors(points, _N_POPULATIONS, k).withColumnsRenamed(
        {"id": "sample", "label": "neighbor_response"}
    )


def profile_clusters(
    samples: DataFrame, cell_counts: DataFrame, k: int = 4, sample_type: str = BLOOD
) -> tuple[DataFrame, DataFrame]:
    """Return each sample's k-means cluster and distance to its centroid, and each cluster's size and centroid.

    Clusters are numbered from 1 by descending size, with ties broken by smallest sample id.
    """
    selected_samples = get_complete_samples(samples, cell_counts).filter(
        col("sample_type") == sample_type
    )
    profiles = checkpoint(selected_samples.select("sample", profile().alias("profile")))
    centres, means, sizes = fit_kmeans(profiles, "profile", _N_POPULATIONS, k)
    assignments = with_nearest_centre(profiles, "profile", centres, "cluster")

    has_ties = len(set(sizes)) < len(sizes)
    min_sample_ids = (
        dict(assignments.groupBy("cluster").agg(F.min("sample")).collect())
        if has_ties
        else {}
    )
    cluster_order = sorted(
        range(len(sizes)),
        key=lambda cluster: (-sizes[cluster], min_sample_ids.get(cluster)),
    )
    members = assignments.select(
        "sample",
        array_position(lit(cluster_order).cast("array<int>"), col("cluster"))
        .cast("int")
        .alias("cluster_no"),
        sqrt(get(squared_distances("profile", means), "cluster")).alias("distance"),
    )
    rows = [
        (cluster_no, sizes[cluster], *means[cluster])
        for cluster_no, cluster in enumerate(cluster_order, 1)
    ]
    return members, create_small_dataframe(
        samples.sparkSession,
        rows,
        f"cluster_no int, n_samples bigint, {_POPULATION_SCHEMA}",
    )


def compute_principal_components(
    samples: DataFrame, cell_counts: DataFrame, n_components: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Run PCA on the centred log-ratios. Return sample scores, and loadings with explained variance ratios."""
    log_ratios = checkpoint(
        get_complete_samples(samples, cell_counts).select(
            "sample", centred_log_ratios().alias("ratios")
        )
    )
    mean, axes, variance_ratios = principal_axes(
        log_ratios, "ratios", _N_POPULATIONS, n_components
    )
    component_names = [f"pc{number}" for number in range(1, n_components + 1)]
    scores = [
        linear_combination("ratios", axis, -axis @ mean).alias(name)
        for name, axis in zip(component_names, axes)
    ]
    rows = [
        (name, variance_ratio, *axis)
        for name, variance_ratio, axis in zip(component_names, variance_ratios, axes)
    ]
    loadings = create_small_dataframe(
        samples.sparkSession,
        rows,
        f"component string, variance_share double, {_POPULATION_SCHEMA}",
    )
    return log_ratios.select("sample", *scores), loadings


def score_profile_anomalies(
    samples: DataFrame, cell_counts: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Compute each sample's squared Mahalanobis distance from the mean log-ratios of its sample type.

    Sample types with fewer than ``min_samples`` samples are excluded.
    """
    samples_with_type = get_complete_samples(samples, cell_counts).filter(
        "sample_type IS NOT NULL"
    )
    log_ratios = checkpoint(
        samples_with_type.select(
            "sample", "sample_type", additive_log_ratios().alias("ratios")
        )
    )
    scored = with_mahalanobis(
        log_ratios, ["sample_type"], "ratios", _N_POPULATIONS - 1, min_samples
    )
    return scored.select(
        "sample",
        "sample_type",
        "score",
        (col("score") > ANOMALY_SCORE_THRESHOLD).alias("unusual"),
    )


def similar_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each baseline blood sample's five nearest neighbors from other subjects, with their responses."""
    return find_similar_samples(Study.read(spark, data_dir))


def profile_clusters_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster blood samples into four immune profiles, and write the cluster centroids and sizes."""
    members, clusters = profile_clusters(
        *read_tables(spark, data_dir, "samples", "cell_counts")
    )
    Store(spark, output).publish(profile_clusters=clusters)
    return members


def profile_components_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project samples onto the first two principal components, and write the loadings."""
    scores, loadings = compute_principal_components(
        *read_tables(spark, data_dir, "samples", "cell_counts")
    )
    Store(spark, output).publish(profile_loadings=loadings)
    return scores


def profile_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag compositions that are anomalous for their sample type, even if no single percentage is."""
    return score_profile_anomalies(
        *read_tables(spark, data_dir, "samples", "cell_counts")
    )
