"""Cohort analyses: membership from saved definitions, attrition, response rates, matching and follow-up."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from cytoloom.cohort import (
    CRITERIA,
    STUDY_COHORT,
    Cohort,
    has_known_response,
    is_responder,
)
from cytoloom.functions.numeric import wilson_interval
from cytoloom.schema import TIME
from cytoloom.sources.tables import read_table, read_tables
from cytoloom.study import Study


def assign_cohorts(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return one row per input row and matching saved cohort, adding ``cohort_id`` and ``baseline_time``.

    A null in a definition is a wildcard. Each criterion is therefore exploded into the row's own value and
    null, giving at most eight join keys per row, which allows an equi-join for any number of cohorts.
    """
    exploded = df
    for name in CRITERIA:
        exploded = exploded.selectExpr(
            "*",
            f"explode(if({name} IS NULL, array({name}), array({name}, null))) AS _{name}",
        )
    criteria_exprs = [f"{name} AS _required_{name}" for name in CRITERIA]
    definitions = cohorts.selectExpr(
        "cohort_id", "coalesce(baseline_time, 0) AS baseline_time", *criteria_exprs
    )
    join_condition = expr(
        " AND ".join(f"_{name} <=> _required_{name}" for name in CRITERIA)
    )
    return exploded.join(definitions, join_condition).select(
        *df.columns, "cohort_id", "baseline_time"
    )


def cohort_funnel(study: Study, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Count the samples and subjects remaining after each successive filter to show where attrition occurs."""
    steps = {
        "measured": lit(True),
        **{name: cohort.meets(name) for name in CRITERIA},
        "response": has_known_response(),
        "baseline": cohort.at_baseline(),
    }
    cumulative_filter, step_counts = lit(True), []
    for step_no, criterion in enumerate(steps.values(), 1):
        cumulative_filter &= criterion
        step_counts.append(count_if(cumulative_filter).alias(f"n{step_no}"))
    step_structs = [
        f"""struct({step_no} AS step_no, '{step}' AS step, coalesce(sum(n{step_no}), 0) AS n_samples,
                   count_if(n{step_no} > 0) AS n_subjects,
                   coalesce(sum(n{max(step_no - 1, 1)}) - sum(n{step_no}), 0) AS n_samples_lost)"""
        for step_no, step in enumerate(steps, 1)
    ]
    per_subject = study.measured_samples().groupBy("subject").agg(*step_counts)
    return per_subject.selectExpr(
        f"array({', '.join(step_structs)}) AS steps"
    ).selectExpr("inline(steps)")


def response_rates(subjects: DataFrame) -> DataFrame:
    """Compute the response rate among assessed subjects and its Wilson interval for each trial arm."""
    keys = ["project", "condition", "treatment"]
    counts = (
        subjects.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            count("*").alias("n_subjects"),
            count_if(has_known_response()).alias("n_assessed"),
            count_if(is_responder()).alias("n_responders"),
        )
    )
    ci_low, ci_high = wilson_interval("n_responders", "n_assessed")
    rate = try_divide("n_responders", "n_assessed")
    return counts.withColumns(
        {"response_rate": rate, "ci_low": ci_low, "ci_high": ci_high}
    )


def match_non_responders(
    subjects: DataFrame, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Match each responder to the non-responder nearest in age with the same project and sex.

    Matching is with replacement, and ties are broken by the smallest id. The search runs over the
    distinct ages per project and sex, so its size does not depend on the number of subjects.
    """
    stratum_cols = ["project", "sex"]
    treated = subjects.filter(
        cohort.meets("condition") & cohort.meets("treatment") & has_known_response()
    )
    candidates_by_age = (
        treated.dropna(subset=[*stratum_cols, "age"])
        .groupBy(*stratum_cols, "age")
        .agg(
            F.min(when(~is_responder(), struct("age", "subject_id"))).alias("candidate")
        )
    )
    stratum_window = Window.partitionBy(stratum_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbours = candidates_by_age.withColumns(
        {
            "younger": last("candidate", ignorenulls=True).over(
                stratum_window.orderBy("age")
            ),
            "older": last("candidate", ignorenulls=True).over(
                stratum_window.orderBy(desc("age"))
            ),
        }
    )
    candidate_exprs = [
        f"nvl2({side}, struct(abs({side}.age - age) AS gap, {side}.subject_id, {side}.age - age AS age_gap), null)"
        for side in ("younger", "older")
    ]
    nearest = neighbours.selectExpr(
        *stratum_cols, "age", f"least({', '.join(candidate_exprs)}) AS best"
    )
    matched = treated.filter(is_responder()).join(
        nearest, [*stratum_cols, "age"], "left"
    )
    return matched.selectExpr(
        "subject_id AS subject", "best.subject_id AS matched_subject", "best.age_gap"
    )


def visit_retention(subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the subjects sampled on each day and those followed at least that long, per treatment and response."""
    arm_cols = ["treatment", "response"]
    # Deduplicate to one row per subject and day, since a visit can have several samples.
    visits = samples.filter(col(TIME) >= 0).select("subject_id", TIME).distinct()
    visits = visits.withColumn(
        "is_last", col(TIME) == F.max(TIME).over(Window.partitionBy("subject_id"))
    )
    daily_counts = (
        visits.join(
            subjects.filter(isnotnull("treatment") & has_known_response()), "subject_id"
        )
        .groupBy(*arm_cols, TIME)
        .agg(count("*").alias("n_sampled"), count_if("is_last").alias("n_leaving"))
    )
    n_followed = F.sum("n_leaving").over(
        Window.partitionBy(arm_cols).orderBy(desc(TIME))
    )
    n_enrolled = F.sum("n_leaving").over(Window.partitionBy(arm_cols))
    return daily_counts.withColumns(
        {"n_followed": n_followed, "retention": n_followed / n_enrolled}
    ).drop("n_leaving")


def cohort_funnel_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count the samples and subjects remaining after each cohort criterion."""
    return cohort_funnel(Study.read(spark, data_dir), cohort)


def response_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate and its confidence interval for each project, condition and treatment."""
    return response_rates(read_table(spark, data_dir, "subjects"))


def matched_non_responders_job(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Pair each responder with the most similar non-responder by project, sex and age."""
    return match_non_responders(read_table(spark, data_dir, "subjects"), cohort)


def visit_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects sampled and the subjects still in follow-up on each day."""
    return visit_retention(*read_tables(spark, data_dir, "subjects", "samples"))
