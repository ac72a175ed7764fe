"""Longitudinal analysis of subject trajectories under treatment, allowing for irregular and missed visits."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, expr, lit, when, xxhash64

from cytoloom.cohort import STUDY_COHORT, Cohort, has_known_response, is_responder
from cytoloom.functions.arrays import to_matrix
from cytoloom.functions.composition import additive_log_ratios, is_complete, sheet_total
from cytoloom.functions.distributions import normal_two_sided
from cytoloom.functions.numeric import Z_95, round_p_value
from cytoloom.models.course_mixture import fit_course_mixture, unit_scatter_matrices
from cytoloom.models.imputation import fit_visit_model
from cytoloom.operators.rank_tests import delong_auc
from cytoloom.schema import POPULATIONS, TIME
from cytoloom.sources.store import Store
from cytoloom.study import Study
from cytoloom.workspace import checkpoint, create_small_dataframe

# Scheduled visit days, and the tolerance in days for assigning a sample to a visit.
VISIT_DAYS = (0, 7, 14, 28, 56, 84)
VISIT_WINDOW = 3

# Trajectories are piecewise linear, with one segment ending on each of these days.
COURSE_KNOTS = (14, 84)

# Approximate cell count at which counting noise equals the within-subject variation.
_LOW_COUNT_THRESHOLD = 500

_N_RATIOS = len(POPULATIONS) - 1


def trajectory_classes(
    study: Study, cohort: Cohort = STUDY_COHORT, n_classes: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster subjects by how their composition changes over time, regardless of baseline level.

    Uses every subject sampled on two or more days from day 0 onwards, at their actual sampling times. The first
    DataFrame has each subject's most likely ``class_no`` and its ``probability``; response is included but not
    used in the fit. The second has, per class, population and day, the ``fold_change`` from day 0 relative to
    the geometric mean of the five populations. Classes are numbered by descending ``class_share``.
    """
    early_knot, late_knot = COURSE_KNOTS
    time_basis = expr(
        f"array(least({TIME}, {early_knot}) / {early_knot}, greatest({TIME} - {early_knot}, 0) / {late_knot - early_knot})"
    )
    samples = study.measured_samples().filter(
        cohort.matches() & is_complete() & (col(TIME) >= 0)
    )
    samples = samples.withColumns(
        {
            "point": concat(time_basis, additive_log_ratios()),
            "weight": 1 / (1 + _LOW_COUNT_THRESHOLD / sheet_total()),
        }
    )
    time_bounds = [F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time")]
    subjects = unit_scatter_matrices(
        samples,
        ["subject", "response"],
        "point",
        len(COURSE_KNOTS) + _N_RATIOS,
        "weight",
        *time_bounds,
    )
    subjects = checkpoint(subjects.filter("first_time < last_time"))
    mixture = fit_course_mixture(subjects, len(COURSE_KNOTS), _N_RATIOS, n_classes)

    assignments = subjects.withColumn(
        "chances", mixture.membership_column()
    ).selectExpr(
        "subject",
        "response",
        "n AS n_samples",
        "last_time",
        "int(array_position(chances, array_max(chances))) AS class_no",
        "array_max(chances) AS probability",
    )
    log_changes = np.pad(mixture.slopes.cumsum(axis=1), [(0, 0), (0, 0), (0, 1)])
    fold_changes = np.exp(log_changes - log_changes.mean(axis=2, keepdims=True))
    rows = [
        (
            class_idx + 1,
            mixture.shares[class_idx],
            POPULATIONS[population_idx],
            COURSE_KNOTS[knot_idx],
            fold_change,
        )
        for (class_idx, knot_idx, population_idx), fold_change in np.ndenumerate(
            fold_changes
        )
    ]
    schema = f"class_no int, class_share double, population string, {TIME} bigint, fold_change double"
    return assignments, create_small_dataframe(subjects.sparkSession, rows, schema)


def visit_courses(
    study: Study, cohort: Cohort = STUDY_COHORT, days: Sequence[int] = VISIT_DAYS
) -> DataFrame:
    """Return each subject's ``arm`` and ``course``, the log-ratios of the pooled counts per visit (NaN if missed)."""
    visit = coalesce(
        *[
            when(
                col(TIME).between(max(day - VISIT_WINDOW, days[0]), day + VISIT_WINDOW),
                day,
            )
            for day in days
        ]
    )
    samples = study.measured_samples().filter(
        cohort.matches() & has_known_response() & is_complete() & visit.isNotNull()
    )
    pooled = samples.groupBy(
        "subject", is_responder().cast("int").alias("arm"), visit.alias("visit")
    ).agg(*[F.sum(name).alias(name) for name in POPULATIONS])
    ratios_sql = ", ".join(
        f"coalesce(max(if(visit = {day}, ratios[{index}], null)), double('NaN'))"
        for day in days
        for index in range(_N_RATIOS)
    )
    by_subject = pooled.withColumn("ratios", additive_log_ratios()).groupBy(
        "subject", "arm"
    )
    return by_subject.agg(expr(f"array({ratios_sql}) AS course"))


def imputed_mean_shares(
    courses: DataFrame, n_visits: int, imputations: int, seed: int = 0
) -> DataFrame:
    """Compute each subject's mean percentages across visits for each ``scenario`` and ``imputation``."""
    model = fit_visit_model(courses, n_visits, _N_RATIOS)
    rng = np.random.default_rng(seed)
    drawn_means = [model.draw_means(rng).round(9) for _ in range(imputations)]

    def impute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arms = batch["arm"].to_numpy()
            seeds = batch["seed"].to_numpy()
            observed = to_matrix(batch["course"], n_visits * _N_RATIOS).reshape(
                -1, n_visits, _N_RATIOS
            )
            dropout_mask = np.logical_and.accumulate(
                np.isnan(observed)[:, ::-1], axis=1
            )[:, ::-1]
            yield _mean_shares("observed", 0, arms, observed)
            for imputation, means in enumerate(drawn_means):
                imputed = model.complete(observed, means[arms], seeds + imputation)
                dropout_adjustment = dropout_mask * (means[arms] - means[0])
                yield _mean_shares("missing_at_random", imputation, arms, imputed)
                yield _mean_shares(
                    "dropouts_as_non_responders",
                    imputation,
                    arms,
                    imputed - dropout_adjustment,
                )

    schema = "scenario string, imputation bigint, arm int, " + ", ".join(
        f"{name} double" for name in POPULATIONS
    )
    return courses.select(
        "arm", "course", xxhash64("subject", lit(seed)).alias("seed")
    ).mapInArrow(impute, schema)


def _mean_shares(
    scenario: str, imputation: int, arms: np.ndarray, log_ratios: np.ndarray
) -> pa.RecordBatch:
    """Convert log-ratios per subject and visit back to percentages, then average across visits."""
    padded = np.pad(log_ratios, [(0, 0), (0, 0), (0, 1)])
    unnormalized = np.exp(padded - padded.max(axis=2, keepdims=True))
    shares = np.nanmean(
        100 * unnormalized / unnormalized.sum(axis=2, keepdims=True), axis=1
    )
    labels = {
        "scenario": pa.repeat(scenario, len(arms)),
        "imputation": pa.repeat(imputation, len(arms)),
        "arm": arms,
    }
    return pa.record_batch(labels | dict(zip(POPULATIONS, shares.T)))


def impute_missed_visits(
    study: Study,
    cohort: Cohort = STUDY_COHORT,
    days: Sequence[int] = VISIT_DAYS,
    imputations: int = 10,
) -> DataFrame:
    """Compute the AUC of the subjects' mean percentage across visits under three missing-data scenarios.

    ``observed`` averages only attended visits. ``missing_at_random`` imputes from the subject's own level and arm.
    ``dropouts_as_non_responders`` does the same, but switches responders to the non-responder trajectory after their
    last attended visit; a finding that still holds is robust to dropout. Imputations are pooled by Rubin's rules, and
    ``missing_information`` is the fraction of the total variance due to imputation.
    """
    shares = imputed_mean_shares(
        checkpoint(visit_courses(study, cohort, days)), len(days), imputations
    )
    long_df = shares.unpivot(
        ["scenario", "imputation", "arm"], list(POPULATIONS), "population", "percentage"
    )
    estimates = delong_auc(
        long_df, ["population", "scenario", "imputation"], "percentage", col("arm") == 1
    )
    imputation_variance = "(1 + 1 / count(*)) * coalesce(var_samp(auc), 0)"
    pooled = estimates.groupBy("population", "scenario").agg(
        F.max("n_first").alias("n_responders"),
        F.max("n_second").alias("n_non_responders"),
        avg("auc").alias("auc"),
        expr(f"sqrt(avg(std_error * std_error) + {imputation_variance}) AS std_error"),
        expr(
            f"try_divide({imputation_variance}, avg(std_error * std_error) + {imputation_variance}) AS missing_information"
        ),
    )
    results = pooled.withColumns(
        {
            "ci_low": expr(f"greatest(auc - {Z_95}D * std_error, 0D)"),
            "ci_high": expr(f"least(auc + {Z_95}D * std_error, 1D)"),
            "p_value": normal_two_sided(expr("try_divide(auc - 0.5D, std_error)")),
        }
    )
    return results.withColumn("p_value", round_p_value())


def trajectory_classes_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Cluster the cohort's subjects by trajectory and write each class's trajectory."""
    assignments, class_courses = trajectory_classes(Study.read(spark, data_dir), cohort)
    Store(spark, output).publish(class_courses=class_courses)
    return assignments


def impute_missed_visits_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Test the sensitivity of the responder comparison to missed visits using multiple imputation."""
    return impute_missed_visits(Study.read(spark, data_dir), cohort)
