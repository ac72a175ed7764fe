"""Exact and approximate screening analyses across all conditions, treatments and sample types."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, percentile_approx

from cytoloom.cohort import BLOOD, CRITERIA, has_known_response, is_responder
from cytoloom.functions.numeric import round_p_value
from cytoloom.operators.boxes import QUARTILES
from cytoloom.operators.rank_tests import (
    benjamini_hochberg,
    kruskal_wallis,
    mann_whitney,
)
from cytoloom.schema import TIME
from cytoloom.study import Study

GROUP_KEYS = (*CRITERIA, "population")


def _get_screening_percentages(study: Study) -> DataFrame:
    """Return percentages for samples whose response, condition, treatment and type are all known."""
    return (
        study.all_shares()
        .filter(has_known_response())
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in CRITERIA))
    )


def screen_response_markers(
    study: Study, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Run a Mann-Whitney test between arms per cohort and population, with Benjamini-Hochberg q-values across tests."""
    tests = benjamini_hochberg(
        mann_whitney(
            _get_screening_percentages(study), GROUP_KEYS, "percentage", is_responder()
        )
    )
    return tests.select(
        *GROUP_KEYS,
        col("n_first").alias("n_responders"),
        col("n_second").alias("n_non_responders"),
        col("u").alias("u_statistic"),
        round_p_value(),
        round_p_value("q_value"),
        (col("q_value") < false_discovery_rate).alias("discovery"),
    )


def treatment_comparison(study: Study, sample_type: str = BLOOD) -> DataFrame:
    """Run a Kruskal-Wallis test across treatments, per condition and population, on samples after day 0."""
    on_treatment = (col("sample_type") == sample_type) & (col(TIME) > 0)
    percentages = (
        study.sheet_shares()
        .filter(on_treatment)
        .filter("condition IS NOT NULL AND treatment IS NOT NULL")
    )
    tests = kruskal_wallis(
        percentages, ["condition", "population"], "treatment", "percentage"
    )
    return tests.withColumnsRenamed(
        {"n_levels": "n_treatments", "n": "n_samples"}
    ).withColumn("p_value", round_p_value())


def approx_box_quartiles(study: Study, accuracy: int = 2000) -> DataFrame:
    """Compute the exact min and max and approximate quartiles per cohort, population and arm, in one aggregation.

    A quartile's relative rank error is at most about ``1 / accuracy``.
    """
    quartiles = percentile_approx("percentage", list(QUARTILES.values()), accuracy)
    return (
        _get_screening_percentages(study)
        .groupBy(*GROUP_KEYS, "response")
        .agg(
            count("*").alias("n"),
            F.min("percentage").alias("min_pct"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("percentage").alias("max_pct"),
        )
    )


def approx_responder_auc(study: Study, bins_per_point: int = 64) -> DataFrame:
    """Approximate each group's AUC from a histogram: the fraction of cross-arm pairs where the responder is higher.

    Pairs in the same bin count as ties (0.5), so only pairs closer than ``1 / bins_per_point`` introduce error.
    The window runs over bins, so its size is bounded regardless of the number of samples.
    """
    histogram = (
        _get_screening_percentages(study)
        .groupBy(*GROUP_KEYS, floor(col("percentage") * bins_per_point).alias("bin"))
        .agg(
            count_if(is_responder()).alias("yes"), count_if(~is_responder()).alias("no")
        )
        .withColumn(
            "no_so_far",
            F.sum("no").over(Window.partitionBy(*GROUP_KEYS).orderBy("bin")),
        )
    )
    estimates = histogram.groupBy(*GROUP_KEYS).agg(
        F.sum("yes").alias("n_responders"),
        F.sum("no").alias("n_non_responders"),
        expr(
            "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS auc"
        ),
    )
    return estimates.filter("auc IS NOT NULL")


def responder_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all cohorts and populations for markers of response, at a false discovery rate of 5%."""
    return screen_response_markers(Study.read(spark, data_dir))


def treatment_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether on-treatment percentages differ between treatments within each condition."""
    return treatment_comparison(Study.read(spark, data_dir))


def approx_box_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast approximate quartiles for every cohort, population and arm."""
    return approx_box_quartiles(Study.read(spark, data_dir))


def approx_responder_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how well each population separates the arms in every cohort, as a cheap first screen."""
    return approx_responder_auc(Study.read(spark, data_dir))
