"""Comparisons of individual samples with a reference distribution: their own project, or healthy subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cytoloom.functions.numeric import EPSILON
from cytoloom.operators.boxes import box_outliers, with_fences
from cytoloom.operators.ranking import count_exceeded, rank_counts
from cytoloom.study import Study, pool_percentages
from cytoloom.workspace import checkpoint


def find_project_outliers(study: Study) -> DataFrame:
    """Return percentages outside the box-plot fences of their project, sample type and population."""
    percentages = study.all_shares().filter(
        "project IS NOT NULL AND sample_type IS NOT NULL"
    )
    percentages = percentages.select(
        "sample", "population", "project", "sample_type", "percentage"
    )
    with_bounds = with_fences(
        percentages, ["project", "sample_type", "population"], "percentage"
    )
    return box_outliers(with_bounds, "percentage", margin=EPSILON).select(
        *percentages.columns, "q1", "q3", "side"
    )


def compute_healthy_percentiles(
    study: Study, healthy_condition: str = "healthy"
) -> DataFrame:
    """Compute each patient sample's percentile among healthy subjects, who contribute one pooled value each.

    Patients and healthy subjects are ranked together but only healthy subjects are counted, which requires one
    sort instead of a range join.
    """
    group_keys = ["sample_type", "population"]
    percentages = study.all_shares().filter(
        "sample_type IS NOT NULL AND condition IS NOT NULL"
    )
    is_healthy = (col("condition") == healthy_condition).alias("is_healthy")
    percentages = checkpoint(
        percentages.select(
            *group_keys,
            "subject",
            "sample",
            "count",
            "total_count",
            "percentage",
            is_healthy
        )
    )
    patients = percentages.filter("NOT is_healthy").select(
        *group_keys, "percentage", "sample"
    )
    healthy_reference = pool_percentages(
        percentages.filter("is_healthy"), ["subject", "sample_type"]
    ).drop("subject")
    combined = patients.unionByName(healthy_reference, allowMissingColumns=True)
    ranked = rank_counts(
        combined, group_keys, "percentage", {"healthy": isnull("sample")}
    )
    return ranked.filter("sample IS NOT NULL AND healthy_total > 0").select(
        "sample",
        "population",
        "percentage",
        col("healthy_total").alias("n_reference"),
        (100 * count_exceeded("healthy") / col("healthy_total")).alias(
            "healthy_percentile"
        ),
    )


def project_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag samples that are outliers within their project and sample type."""
    return find_project_outliers(Study.read(spark, data_dir))


def healthy_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient sample's percentile in the distribution of healthy subjects."""
    return compute_healthy_percentiles(Study.read(spark, data_dir))
