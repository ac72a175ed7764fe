"""Effect sizes and uncertainty estimates for the difference between arms, to complement p-values."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cytoloom.cohort import STUDY_COHORT, Cohort, is_responder
from cytoloom.functions.numeric import Z_95
from cytoloom.operators import resampling
from cytoloom.operators.rank_tests import best_cutoff, delong_auc, leave_one_out_auc
from cytoloom.operators.ranking import centred_rank, rank_counts
from cytoloom.operators.shift import hodges_lehmann
from cytoloom.schema import POPULATIONS
from cytoloom.study import Study, unpivot_percentages

_REPORTED_NAMES = {
    "n_first": "n_responders",
    "n_second": "n_non_responders",
    "n_units": "n_subjects",
    "u": "u_statistic",
}


def responder_effect_size(study: Study, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Estimate the probability that a responder's percentage exceeds a non-responder's (AUC), with a 95% CI."""
    estimates = delong_auc(
        study.arm_shares(cohort), ["population"], "percentage", is_responder()
    )
    return estimates.withColumnsRenamed(_REPORTED_NAMES).selectExpr(
        "*",
        f"greatest(auc - {Z_95}D * std_error, 0D) AS ci_low",
        f"least(auc + {Z_95}D * std_error, 1D) AS ci_high",
    )


def leave_one_project_out(study: Study, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Compute each population's AUC excluding one project at a time, to check if a finding depends on one trial.

    ``auc_without`` is null if the remaining projects lack an arm. Samples with a null project are always included.
    """
    estimates = leave_one_out_auc(
        study.arm_shares(cohort),
        ["population"],
        "project",
        "percentage",
        is_responder(),
    )
    return estimates.filter("project IS NOT NULL").withColumnRenamed("n", "n_samples")


def response_cutoffs(study: Study, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Find the baseline percentage cutoff per population that best separates responders from non-responders.

    With direction high, values at or above the cutoff predict response; with low, values below it do.
    """
    baseline = study.arm_shares(cohort).filter(cohort.at_baseline())
    return best_cutoff(
        baseline, ["population"], "percentage", is_responder()
    ).selectExpr(
        "population",
        "cutoff",
        "if(first_is_higher, 'high', 'low') AS direction",
        "if(first_is_higher, 1 - first_under, first_under) AS sensitivity",
        "if(first_is_higher, second_under, 1 - second_under) AS specificity",
    )


def responder_shift(
    study: Study, cohort: Cohort = STUDY_COHORT, precision: float = 0.0005
) -> DataFrame:
    """Estimate the responders' Hodges-Lehmann shift in percentage points, with a 95% CI, to within ``precision``."""
    shifts = hodges_lehmann(
        study.arm_shares(cohort),
        ["population"],
        "percentage",
        is_responder(),
        precision,
    )
    return shifts.withColumnsRenamed(_REPORTED_NAMES)


def bootstrap_median_difference(
    study: Study, cohort: Cohort = STUDY_COHORT, seed: int = 0
) -> DataFrame:
    """Compute the responder median minus the non-responder median, with a subject-level bootstrap CI."""
    differences = resampling.bootstrap_median_difference(
        study.arm_shares(cohort),
        ["population"],
        "subject",
        "percentage",
        is_responder(),
        seed=seed,
    )
    return differences.withColumnsRenamed(_REPORTED_NAMES)


def subject_permutation_test(
    study: Study, cohort: Cohort = STUDY_COHORT, seed: int = 0
) -> DataFrame:
    """Run the rank test on samples, computing the p-value by permuting response labels at the subject level."""
    results = resampling.permutation_test(
        study.arm_shares(cohort),
        ["population"],
        "subject",
        "percentage",
        is_responder(),
        seed=seed,
    )
    return results.withColumnsRenamed(_REPORTED_NAMES)


def population_correlations(study: Study, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Compute pairwise Spearman correlations of the sheet populations per arm, using samples that have all five."""
    keys = ["response", "population"]
    shares = unpivot_percentages(
        study.arm_samples(cohort).dropna(subset=list(POPULATIONS))
    )
    ranked = rank_counts(
        shares.select(*keys, "sample", "percentage"), keys, "percentage"
    )
    rank_cols = [
        expr(f"max(if(population = '{name}', rank, null)) AS {name}")
        for name in POPULATIONS
    ]
    wide_df = (
        ranked.withColumn("rank", centred_rank())
        .groupBy("response", "sample")
        .agg(*rank_cols)
    )
    pairs_sql = ", ".join(
        f"""struct('{a}' AS population_a, '{b}' AS population_b, count(*) AS n_samples,
                   try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS rho)"""
        for a, b in combinations(sorted(POPULATIONS), 2)
    )
    return (
        wide_df.groupBy("response")
        .agg(expr(f"array({pairs_sql}) AS pairs"))
        .selectExpr("response", "inline(pairs)")
    )


def responder_effect_size_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Measure how well each population separates the arms (AUC), with a confidence interval."""
    return responder_effect_size(Study.read(spark, data_dir), cohort)


def leave_one_project_out_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Measure how the AUC between the arms changes when each project is excluded."""
    return leave_one_project_out(Study.read(spark, data_dir), cohort)


def response_cutoffs_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Find each population's best baseline cutoff for predicting response."""
    return response_cutoffs(Study.read(spark, data_dir), cohort)


def responder_shift_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate the shift between the arms in percentage points, with a rank-based confidence interval."""
    return responder_shift(Study.read(spark, data_dir), cohort)


def bootstrap_median_difference_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute a bootstrap confidence interval for the difference between the arms' medians."""
    return bootstrap_median_difference(Study.read(spark, data_dir), cohort)


def subject_permutation_test_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute a permutation p-value for the rank test that accounts for repeated samples per subject."""
    return subject_permutation_test(Study.read(spark, data_dir), cohort)


def population_correlations_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute pairwise correlations between populations within each arm."""
    return population_correlations(Study.read(spark, data_dir), cohort)
