"""Models that account for what the rank test ignores: covariates, repeated measures, count noise and batch effects."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cytoloom.cohort import (
    BLOOD,
    STUDY_COHORT,
    Cohort,
    has_known_response,
    is_responder,
)
from cytoloom.functions.composition import is_complete
from cytoloom.functions.numeric import ordinal_position
from cytoloom.models.dirichlet import fit_dirichlet_multinomial
from cytoloom.models.logistic import fit_logistic
from cytoloom.models.random_intercept import fit_random_intercept
from cytoloom.models.two_way import fit_batch_offsets
from cytoloom.schema import POPULATIONS
from cytoloom.study import Study, pool_panels, unpivot
from cytoloom.workspace import checkpoint, create_small_dataframe


def estimate_response_odds_ratios(
    study: Study, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate each population's odds ratio for response per baseline percentage point, adjusted for age and sex.

    Each adult of known sex contributes one observation. ``std_error`` is that of the log odds ratio. Both
    estimates are null if the model cannot be estimated, for instance under perfect separation of the arms.
    """
    is_eligible = expr("sex IN ('F', 'M') AND age BETWEEN 18 AND 120")
    baseline = study.arm_samples(cohort).filter(cohort.at_baseline() & is_eligible)
    subjects = unpivot(
        pool_panels(baseline, ["subject", "response", "age", "sex"]), "percentage"
    ).select(
        ordinal_position("population", POPULATIONS).alias("part"),
        is_responder().cast("int").alias("label"),
        expr("array(percentage, 1D, age - 50D, double(sex = 'M')) AS features"),
    )
    subjects = checkpoint(subjects)
    subject_counts = dict(subjects.groupBy("part").count().collect())
    fits = fit_logistic(
        subjects,
        n_features=4,
        n_classes=2,
        training_parts={part: [part] for part in subject_counts},
    )

    rows = []
    for part, fit in sorted(fits.items()):
        estimates = (
            (fit.parameters[0], math.sqrt(np.linalg.inv(fit.information)[0, 0]))
            if fit
            else (None, None)
        )
        rows.append((POPULATIONS[part - 1], subject_counts[part], *estimates))
    schema = "population string, n_subjects bigint, weight double, std_error double"
    coefficients = create_small_dataframe(subjects.sparkSession, rows, schema)
    return coefficients.selectExpr(
        "population", "n_subjects", "exp(weight) AS odds_ratio", "std_error"
    )


def fit_repeated_measures_model(
    study: Study, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate each population's responder ``effect`` in percentage points, with a random intercept per subject."""
    fits = fit_random_intercept(
        study.arm_shares(cohort),
        ["population"],
        "subject",
        "percentage",
        is_responder(),
    )
    return fits.withColumnsRenamed(
        {"n_units": "n_subjects", "n": "n_samples", "unit_variance": "subject_variance"}
    )


def estimate_count_overdispersion(
    study: Study, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate each arm's Dirichlet-multinomial ``alpha`` and expected percentage for the five sheet populations.

    Smaller alphas mean more overdispersion, or variation beyond counting noise. The estimates are null if the
    likelihood has no finite maximum.
    """
    samples = study.measured_samples().filter(
        cohort.matches() & has_known_response() & is_complete()
    )
    samples = checkpoint(samples.select("response", *POPULATIONS))
    sample_counts = dict(samples.groupBy("response").count().collect())
    rows = []
    for response, alphas in fit_dirichlet_multinomial(
        samples, "response", POPULATIONS
    ).items():
        for index, population in enumerate(POPULATIONS):
            estimates = (
                (None, None)
                if alphas is None
                else (alphas[index], 100 * alphas[index] / alphas.sum())
            )
            rows.append((response, population, sample_counts[response], *estimates))
    schema = "response string, population string, n_samples bigint, alpha double, expected_pct double"
    return create_small_dataframe(samples.sparkSession, rows, schema)


def estimate_project_batch_effects(
    study: Study, sample_type: str = BLOOD, penalty: float = 10.0
) -> DataFrame:
    """Estimate each project's batch effect per population, adjusted for the mix of conditions it enrolled.

    ``penalty`` acts like that many samples with zero offset, so estimates for small projects shrink more toward zero.
    """
    percentages = study.sheet_shares().filter(col("sample_type") == sample_type)
    observations = percentages.filter(
        "project IS NOT NULL AND condition IS NOT NULL"
    ).selectExpr(
        "population AS model",
        "project AS batch",
        "condition AS level",
        "percentage AS value",
    )
    return fit_batch_offsets(observations, penalty).selectExpr(
        "batch AS project",
        "model AS population",
        "n AS n_samples",
        "mean AS mean_pct",
        "`offset` AS batch_effect",
        "mean - `offset` AS adjusted_mean_pct",
    )


def response_odds_ratios_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate each baseline population's odds ratio for response, adjusted for age and sex."""
    return estimate_response_odds_ratios(Study.read(spark, data_dir), cohort)


def repeated_measures_model_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate the responder effect, accounting for within-subject correlation."""
    return fit_repeated_measures_model(Study.read(spark, data_dir), cohort)


def count_overdispersion_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Model the five counts jointly to estimate each arm's expected composition and overdispersion."""
    return estimate_count_overdispersion(Study.read(spark, data_dir), cohort)


def project_batch_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's batch effect, adjusted for its mix of conditions, so that trials can be pooled."""
    return estimate_project_batch_effects(Study.read(spark, data_dir))
