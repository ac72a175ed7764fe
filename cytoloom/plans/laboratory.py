"""Laboratory quality control: duplicate counts, control drift, label mix-ups and data volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    stddev,
    trunc,
)

from cytoloom.functions.composition import sheet_total
from cytoloom.functions.fields import clean_text
from cytoloom.functions.numeric import EPSILON, percentage, utc_date, zero_if_negligible
from cytoloom.operators.components import connected_components
from cytoloom.operators.series import aggregate_trailing_window
from cytoloom.plans.records import get_loadable_rows
from cytoloom.schema import POPULATIONS
from cytoloom.sources.store import Store
from cytoloom.sources.tables import read_table
from cytoloom.workspace import checkpoint, materialize_lookup_table

# Sketches of 2^14 registers have a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def find_duplicate_counts(sheet_rows: DataFrame, min_total: int = 1000) -> DataFrame:
    """Find samples that share all five counts. Totals below ``min_total`` are skipped, as they can match by chance."""
    count_cols = list(POPULATIONS)
    df = get_loadable_rows(sheet_rows).select(
        "row_id", "sample", "subject", *count_cols, sheet_total().alias("total_count")
    )
    df = checkpoint(df.filter(col("total_count") >= min_total))
    count_groups = df.groupBy(count_cols).agg(
        count("*").alias("n_samples"), F.min("row_id").alias("first_row_id")
    )
    duplicates = checkpoint(
        df.join(
            materialize_lookup_table(count_groups.filter("n_samples > 1")), count_cols
        ).drop(*count_cols)
    )
    group_stats = duplicates.groupBy("first_row_id").agg(
        min_by("sample", "row_id").alias("first_sample"),
        count_distinct("subject").alias("n_subjects"),
    )
    enriched = duplicates.join(materialize_lookup_table(group_stats), "first_row_id")
    return enriched.select(
        "sample", "subject", "total_count", "first_sample", "n_samples", "n_subjects"
    )


def detect_control_drift(
    sheet_rows: DataFrame, window_size: int = 20, limit_sds: float = 3.0
) -> DataFrame:
    """Build a control chart for each subject and sample type with more than ``window_size`` runs.

    A percentage is ``out_of_control`` if it is more than ``limit_sds`` standard deviations from the mean
    of the previous ``window_size`` runs.
    """
    runs = (
        get_loadable_rows(sheet_rows)
        .withColumn("total", sheet_total())
        .filter("sample_type IS NOT NULL AND total > 0")
    )
    shares = [percentage(name, "total").alias(name) for name in POPULATIONS]
    trailing_aggs = {f"{name}_mean": avg(name) for name in POPULATIONS}
    trailing_aggs |= {f"{name}_sd": stddev(name) for name in POPULATIONS}
    trailing_stats = aggregate_trailing_window(
        runs.select(
            "row_id", "sample", "subject", "sample_type", "source_file", *shares
        ),
        keys=["subject", "sample_type"],
        order="row_id",
        length=window_size,
        aggregates=trailing_aggs,
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_mean, {name}_sd" for name in POPULATIONS
    )
    stack_expr = f"stack({len(POPULATIONS)}, {stack_args}) AS (population, percentage, prior_mean, prior_sd)"
    deviation = F.abs(col("percentage") - col("prior_mean"))
    return (
        trailing_stats.selectExpr("sample", "subject", "source_file", stack_expr)
        .select(
            "sample",
            "population",
            "subject",
            "source_file",
            "percentage",
            "prior_mean",
            "prior_sd",
        )
        .withColumn("prior_sd", zero_if_negligible(col("prior_sd")))
        .withColumn("out_of_control", deviation > limit_sds * col("prior_sd") + EPSILON)
    )


def find_linked_subjects(sheet_rows: DataFrame) -> DataFrame:
    """Find groups of subjects connected by shared sample ids, directly or transitively.

    Each subject is linked only to the sample's smallest subject id, so the edge count is linear rather than quadratic.
    """
    has_ids = clean_text("subject").isNotNull() & clean_text("sample").isNotNull()
    sample_subjects = sheet_rows.filter(has_ids).select("sample", "subject")
    shared_samples = (
        sample_subjects.groupBy("sample")
        .agg(F.min("subject").alias("smallest"), F.max("subject").alias("largest"))
        .filter("smallest != largest")
    )
    edges = sample_subjects.join(
        materialize_lookup_table(shared_samples.drop("largest")), "sample"
    ).select("subject", "smallest")
    components = connected_components(edges)
    group_sizes = materialize_lookup_table(
        components.groupBy("root").agg(count("*").alias("group_size"))
    )
    return components.join(group_sizes, "root").selectExpr(
        "node AS subject", "root AS group_subject", "group_size"
    )


def monthly_sketches(sheet_rows: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of subjects and samples for each UTC export month."""
    # The sketch ignores empty strings, so prefix every key to make sure they are counted too.
    sketches = [
        hll_sketch_agg(concat(lit("="), key), _HLL_LG_CONFIG_K).alias(f"{key}s")
        for key in ("subject", "sample")
    ]
    month = trunc(utc_date("exported_at"), "month").alias("export_month")
    return (
        sheet_rows.dropna(subset="exported_at")
        .groupBy(month)
        .agg(count("*").alias("n_rows"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct subjects and samples by merging :func:`monthly_sketches` outputs."""
    sketch_cols = ("subjects", "samples")
    monthly = sketches.groupBy("export_month").agg(
        F.sum("n_rows").alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in sketch_cols],
    )
    # An unpartitioned window is safe here: there is one row per calendar month, regardless of data volume.
    cumulative_window = Window.orderBy("export_month")
    return monthly.select(
        "export_month",
        "n_rows",
        *[hll_sketch_estimate(name).alias(f"n_{name}") for name in sketch_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"n_{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def copied_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct samples whose five counts are identical, which suggests copy-pasted rows."""
    return find_duplicate_counts(read_table(spark, data_dir, "sheet_rows"))


def control_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare control samples with their previous runs to detect drift or bad batches."""
    return detect_control_drift(read_table(spark, data_dir, "sheet_rows"))


def linked_subjects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects that share sample ids to show the extent of a label mix-up."""
    return find_linked_subjects(read_table(spark, data_dir, "sheet_rows"))


def approx_distinct_counts_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable monthly sketches, and estimate the distinct subjects and samples from them."""
    sketches = monthly_sketches(read_table(spark, data_dir, "sheet_rows"))
    return estimate_distinct_counts(
        Store(spark, output).publish(monthly_sketches=sketches)["monthly_sketches"]
    )
