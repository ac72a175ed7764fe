"""Prepare the store for analysis: remove invalid samples, standardize labels and assign samples to visits."""

from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    translate,
    when,
)

from cytoloom.functions.fields import clean_text
from cytoloom.functions.numeric import percentage
from cytoloom.plans.audits import store_findings
from cytoloom.plans.courses import VISIT_DAYS
from cytoloom.plans.inventory import constraint_violations
from cytoloom.plans.loading import refuse_if_any
from cytoloom.schema import POPULATIONS, TIME
from cytoloom.sources.store import Store
from cytoloom.study import Study
from cytoloom.workspace import materialize_lookup_table

# Categorical columns used to filter cohorts, by table.
LABEL_COLUMNS = {
    "samples": ("sample_type",),
    "subjects": ("condition", "treatment", "response", "sex"),
}

_NO_SAMPLES_FINDING = "subject_without_samples"


def curate_store(study: Study, store: Store) -> None:
    """Overwrite ``store`` with a copy of the study that has standardized labels and no integrity findings.

    Excluded rows are written to ``removed_<table>`` with a ``reason``. Spellings that differ only in surrounding
    whitespace or ASCII case are replaced by the most frequent variant and recorded in ``respellings``.
    """
    findings = (
        store_findings(study)
        .filter(col("finding") != _NO_SAMPLES_FINDING)
        .groupBy(col("id").alias("sample_id"))
    )
    findings = materialize_lookup_table(
        findings.agg(
            array_join(sort_array(collect_set("finding")), ", ").alias("reason")
        )
    )
    annotated = {
        name: study.tables()[name].join(findings, "sample_id", "left")
        for name in ("samples", "cell_counts")
    }
    annotated["samples"] = materialize_lookup_table(annotated["samples"])
    valid_sample_counts = (
        annotated["samples"]
        .filter("reason IS NULL")
        .groupBy("subject_id")
        .agg(count("*").alias("n"))
    )
    subjects = study.subjects.join(valid_sample_counts, "subject_id", "left")
    annotated["subjects"] = materialize_lookup_table(
        subjects.withColumn("reason", when(isnull("n"), _NO_SAMPLES_FINDING)).drop("n")
    )

    valid_tables = {
        name: df.filter("reason IS NULL").drop("reason")
        for name, df in annotated.items()
    }
    removed_tables = {
        f"removed_{name}": df.filter("reason IS NOT NULL")
        for name, df in annotated.items()
    }
    with store.change() as transaction:
        transaction.clear()
        label_mapping = transaction.write(
            {"respellings": _build_label_mapping(valid_tables), **removed_tables},
            "replace",
        )["respellings"]
        for name, label_cols in LABEL_COLUMNS.items():
            for label_col in label_cols:
                valid_tables[name] = _standardize_label(
                    valid_tables[name], label_col, label_mapping
                )
        violations = constraint_violations(
            transaction.write(valid_tables, "replace")
        ).filter("n_rows > 0")
        refuse_if_any(violations, "The curated tables break their constraints")


def _build_label_mapping(tables: dict[str, DataFrame]) -> DataFrame:
    """Map each non-canonical ``spelling`` of a ``label`` to its ``replacement``, with the affected ``n_rows``."""
    sample_labels, subject_labels = (
        tables[name].unpivot([], label_cols, "label", "spelling")
        for name, label_cols in LABEL_COLUMNS.items()
    )
    spellings = (
        sample_labels.union(subject_labels)
        .dropna()
        .groupBy("label", "spelling")
        .agg(count("*").alias("n_rows"))
    )
    normalized = coalesce(
        translate(clean_text("spelling"), ascii_uppercase, ascii_lowercase), lit("")
    )
    spellings = materialize_lookup_table(spellings.withColumn("folded", normalized))
    canonical = spellings.groupBy("label", "folded").agg(
        expr("min_by(spelling, (-n_rows, spelling)) AS replacement")
    )
    return (
        spellings.join(canonical, ["label", "folded"])
        .filter("spelling != replacement")
        .drop("folded")
    )


def _standardize_label(
    df: DataFrame, label_col: str, label_mapping: DataFrame
) -> DataFrame:
    replacements = label_mapping.filter(col("label") == label_col).select(
        col("spelling").alias(label_col), "replacement"
    )
    return (
        df.join(replacements, label_col, "left")
        .withColumn(label_col, coalesce("replacement", label_col))
        .select(df.columns)
    )


def scheduled_visits(study: Study, days: Sequence[int] = VISIT_DAYS) -> DataFrame:
    """Return one row per scheduled day for each subject and sample type with valid samples.

    ``days`` must be ascending. Samples on or before the first day are assigned to it; the rest are assigned to the
    nearest of the remaining days, with ties going to the earlier day. Each visit reports its nearest sample, with
    ties broken by earliest time, then smallest id. ``status`` is on_schedule or off_schedule for a visit with a
    sample. Without one, it is missed if a later visit took place, and ended otherwise.
    """
    time = col(TIME)
    visit_day = when(time <= days[0], days[0])
    for day, next_day in pairwise(days[1:]):
        visit_day = visit_day.when(time <= (day + next_day) // 2, day)
    samples = study.sound_samples().dropna(subset=["sample_type", TIME])
    samples = samples.withColumn(
        "visit_day", visit_day.otherwise(days[-1]).cast("long")
    )

    sample_struct = struct(
        "sample",
        TIME,
        *[percentage(name, "total_count").alias(f"{name}_pct") for name in POPULATIONS],
    )
    nearest = min_by(
        sample_struct,
        struct(F.abs(time.cast("decimal(20)") - col("visit_day")), TIME, "sample"),
    )
    visits = samples.groupBy("subject", "sample_type", "visit_day").agg(
        count("*").alias("n"), nearest.alias("shown")
    )
    series = visits.groupBy("subject", "sample_type").agg(
        expr("map_from_entries(collect_list((visit_day, (n, shown)))) AS visits"),
        expr("max(visit_day) last_day"),
    )
    schedule = series.withColumn(
        "visit_day", explode(lit(list(days)).cast("array<long>"))
    )
    status = f"""CASE WHEN visit.shown.{TIME} = visit_day THEN 'on_schedule'
                      WHEN visit IS NOT NULL THEN 'off_schedule'
                      WHEN visit_day < last_day THEN 'missed'
                      ELSE 'ended' END AS status"""
    return schedule.withColumn("visit", expr("visits[visit_day]")).selectExpr(
        "subject",
        "sample_type",
        "visit_day",
        status,
        "coalesce(visit.n, 0) AS n_samples",
        "visit.shown.*",
    )


def curate_store_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an analysis-ready copy of the store and list its samples with their standardized labels."""
    study = Study.read(spark, data_dir)
    store = Store(spark, output)
    curate_store(study, store)
    label_cols = [*LABEL_COLUMNS["samples"], *LABEL_COLUMNS["subjects"]]
    original_labels = study.described_samples().select(
        "sample", struct(*label_cols).alias("before")
    )
    curated = (
        Study.read(spark, store.path).measured_samples().join(original_labels, "sample")
    )
    is_relabelled = ~struct(*label_cols).eqNullSafe(col("before"))
    return curated.select(
        "sample",
        "subject",
        *label_cols,
        "total_count",
        is_relabelled.alias("relabelled"),
    )


def scheduled_visits_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the visits table, selecting one sample per visit and flagging missed visits."""
    return Store(spark, output).publish(
        visits=scheduled_visits(Study.read(spark, data_dir))
    )["visits"]
