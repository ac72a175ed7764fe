"""Comparisons within a subject: over time, between sample types, and between replicates."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, regr_slope, stddev, when

from cytoloom.cohort import BLOOD, STUDY_COHORT, Cohort
from cytoloom.functions.numeric import (
    Z_95,
    percentage,
    round_p_value,
    zero_if_negligible,
)
from cytoloom.operators.rank_tests import signed_rank
from cytoloom.schema import POPULATIONS, TIME
from cytoloom.study import Study, pool_panels, pool_percentages, unpivot
from cytoloom.workspace import checkpoint, materialize_lookup_table

SERIES_KEYS = ["subject", "sample_type", "population"]


def _get_longitudinal_percentages(study: Study) -> DataFrame:
    return study.all_shares().filter(f"{TIME} >= 0 AND sample_type IS NOT NULL")


def _compute_reference_differences(
    pooled: DataFrame, partition_keys: list[str], is_reference: Column
) -> DataFrame:
    """Return each pooled percentage minus that of its group's reference row, as ``difference``.

    Each window partition holds one row per day or sample type, regardless of how many samples were pooled.
    """
    window = Window.partitionBy(partition_keys)
    differences = {
        name: col(name) - F.max(when(is_reference, col(name))).over(window)
        for name in POPULATIONS
    }
    return unpivot(pooled.withColumns(differences).filter(~is_reference), "difference")


def change_from_baseline(study: Study) -> DataFrame:
    """Compare each post-baseline percentage with the pooled day 0 samples of the same subject and sample type."""
    percentages = checkpoint(
        _get_longitudinal_percentages(study).select(
            *SERIES_KEYS, "sample", TIME, "count", "total_count", "percentage"
        )
    )
    baselines = pool_percentages(
        percentages.filter(col(TIME) == 0), ["subject", "sample_type"]
    )
    paired = percentages.filter(col(TIME) > 0).join(
        materialize_lookup_table(
            baselines.withColumnRenamed("percentage", "baseline_pct")
        ),
        SERIES_KEYS,
    )
    return paired.selectExpr(
        "sample",
        "population",
        "subject",
        TIME,
        "percentage",
        "baseline_pct",
        "percentage - baseline_pct AS change",
        "try_divide(percentage, baseline_pct) AS fold_change",
    )


def paired_change_test(study: Study, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Run a Wilcoxon signed-rank test on the subjects' changes from baseline, per population, arm and day."""
    samples = study.arm_samples(cohort).filter(col(TIME) >= cohort.baseline_time)
    visits = pool_panels(samples, ["subject", "response", TIME])
    changes = _compute_reference_differences(visits, ["subject"], cohort.at_baseline())
    group_keys = ["population", "response", TIME]
    return signed_rank(changes, group_keys, "difference").select(
        *group_keys,
        col("n").alias("n_pairs"),
        col("median").alias("median_change"),
        "w_plus",
        round_p_value(),
    )


def fit_subject_trends(study: Study) -> DataFrame:
    """The least-squares slope, in points per day, of every subject, sample type and population."""
    trends = (
        _get_longitudinal_percentages(study)
        .groupBy(SERIES_KEYS)
        .agg(
            count("*").alias("n_samples"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
            avg("percentage").alias("mean_pct"),
            zero_if_negligible(regr_slope("percentage", TIME)).alias("slope"),
        )
    )
    return trends.filter("first_time < last_time")


def compute_sample_type_agreement(
    study: Study, reference_type: str = BLOOD
) -> DataFrame:
    """Compute Bland-Altman bias and limits of each other sample type against ``reference_type``, paired by visit."""
    samples = study.sound_samples().filter(
        f"{TIME} IS NOT NULL AND sample_type IS NOT NULL"
    )
    pooled = pool_panels(samples, ["subject", TIME, "sample_type"])
    agreement = (
        _compute_reference_differences(
            pooled, ["subject", TIME], col("sample_type") == reference_type
        )
        .groupBy("sample_type", "population")
        .agg(
            count("*").alias("n_pairs"),
            avg("difference").alias("bias"),
            stddev("difference").alias("sd"),
        )
    )
    half_width = Z_95 * col("sd")
    return agreement.withColumns(
        {"limit_low": col("bias") - half_width, "limit_high": col("bias") + half_width}
    )


def replicate_precision(study: Study) -> DataFrame:
    """Measure variability between replicates (same subject, day and type), per sample type and population.

    ``within_sd`` is pooled over all visits with replicates. ``repeatability`` is the 95% limit on the difference
    between two replicates, in percentage points; smaller changes cannot be distinguished from measurement noise.
    """
    samples = study.sound_samples().filter(
        f"{TIME} IS NOT NULL AND sample_type IS NOT NULL"
    )
    percentages = samples.withColumns(
        {name: percentage(name, "total_count") for name in POPULATIONS}
    )
    variance_exprs = [
        expr(f"struct(count({name}) AS n, var_samp({name}) AS variance) AS {name}")
        for name in POPULATIONS
    ]
    visits = unpivot(
        percentages.groupBy("subject", TIME, "sample_type").agg(*variance_exprs),
        "spread",
    ).filter("spread.n > 1")
    precision = visits.groupBy("sample_type", "population").agg(
        count("*").alias("n_visits"),
        F.sum("spread.n").alias("n_samples"),
        expr(
            "sqrt(sum((spread.n - 1) * spread.variance) / sum(spread.n - 1)) AS within_sd"
        ),
    )
    return precision.withColumn("repeatability", Z_95 * math.sqrt(2) * col("within_sd"))


def change_from_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each on-treatment sample's change from its subject's baseline."""
    return change_from_baseline(Study.read(spark, data_dir))


def paired_change_test_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Test whether population percentages changed from baseline, per arm and day."""
    return paired_change_test(Study.read(spark, data_dir), cohort)


def subject_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each subject's rate of change in every population."""
    return fit_subject_trends(Study.read(spark, data_dir))


def sample_type_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how other sample types differ from blood drawn at the same visit."""
    return compute_sample_type_agreement(Study.read(spark, data_dir))


def replicate_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the assay's repeatability from replicate samples, as a noise threshold for changes over time."""
    return replicate_precision(Study.read(spark, data_dir))
