"""Data quality checks that report problems in a delivery or the store, so they can be fixed at the source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    try_sum,
    when,
)

from cytoloom.functions.fields import is_blank, parse_integer
from cytoloom.operators.key_filter import KeyFilter
from cytoloom.plans.records import get_loadable_rows, with_validity
from cytoloom.schema import (
    POPULATIONS,
    SHEET_COLUMNS,
    SHEET_KEY_COLUMNS,
    SHEET_OPTIONAL_INTEGER_COLUMNS,
    SUBJECT_ATTRIBUTES,
    TIME,
)
from cytoloom.sources.store import Store
from cytoloom.sources.tables import read_table, read_tables
from cytoloom.study import Study, panels
from cytoloom.workspace import checkpoint, materialize_lookup_table


def _rule_checks_sql(rules: dict[str, str], name_col: str) -> str:
    """Build a ``stack`` expression with one row per rule: its name in ``name_col`` and a ``broken`` flag."""
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in rules.items()
    )
    return f"stack({len(rules)}, {stack_args}) AS ({name_col}, broken)"


def find_invalid_fields(sheet_rows: DataFrame) -> DataFrame:
    """Return every raw field that fails validation, with its ``fault``: missing or not_integer."""
    checked_cols = [*SHEET_KEY_COLUMNS, *SHEET_OPTIONAL_INTEGER_COLUMNS, *POPULATIONS]
    fields = sheet_rows.unpivot(
        ["row_id", "source_file"], checked_cols, "column_name", "raw_value"
    )
    column = col("column_name")
    error_type = (
        when(column.isin(*SHEET_KEY_COLUMNS), when(isnull("raw_value"), "missing"))
        .when(parse_integer("raw_value").isNotNull(), None)
        .when(~is_blank("raw_value"), "not_integer")
        .when(column.isin(*POPULATIONS), "missing")
    )
    validated = fields.select(
        "row_id", "column_name", "source_file", "raw_value", error_type.alias("fault")
    )
    return validated.filter("fault IS NOT NULL")


def delivery_report(sheet_rows: DataFrame) -> DataFrame:
    """Count the rows per source file that a load would accept, reject as invalid, or drop as duplicates.

    A file containing only duplicates was sent twice; one with many invalid rows should go back to its laboratory.
    """
    by_file = with_validity(sheet_rows).groupBy("source_file")
    delivered = by_file.agg(
        count("*").alias("n_rows"), count_if(~col("valid")).alias("n_invalid")
    )
    loaded = (
        get_loadable_rows(sheet_rows)
        .groupBy("source_file")
        .agg(count("*").alias("n_loaded"))
    )
    return (
        delivered.join(loaded, "source_file", "left")
        .fillna(0, "n_loaded")
        .selectExpr(
            "source_file",
            "n_rows",
            "n_loaded",
            "n_invalid",
            "n_rows - n_loaded - n_invalid AS n_repeated",
        )
    )


def find_duplicate_samples(sheet_rows: DataFrame) -> DataFrame:
    """Find samples that appear in multiple rows. ``n_versions`` is 1 for exact duplicates and higher for conflicts.

    Duplicates are detected on the key alone and then used to filter the scan, so few other rows are shuffled.
    """
    keyed_rows = sheet_rows.dropna(subset="sample")
    duplicate_filter = KeyFilter(
        keyed_rows.groupBy("sample").count().filter("count > 1"), "sample"
    )
    return (
        duplicate_filter.candidates(keyed_rows)
        .groupBy("sample")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("source_file").alias("n_files"),
            count_distinct("subject").alias("n_subjects"),
            count_distinct(struct(*SHEET_COLUMNS)).alias("n_versions"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter("n_rows > 1")
    )


def find_reading_violations(
    readings: DataFrame, samples: DataFrame, cell_counts: DataFrame
) -> DataFrame:
    """Return each count table constraint that a reading would violate on insert, named in ``rule``."""
    key_cols = ["sample_id", "population"]
    # Run the lookups once per distinct key, regardless of how many readings share it.
    lookup = (
        readings.groupBy(key_cols)
        .agg(F.min("reading_id").alias("first_id"))
        .join(
            cell_counts.selectExpr(*key_cols, "true AS pair_stored").hint("merge"),
            key_cols,
            "left",
        )
        .join(
            samples.selectExpr("sample_id", "true AS sample_stored"),
            "sample_id",
            "left",
        )
        .select(
            struct(key_cols).alias("pair"), "first_id", "pair_stored", "sample_stored"
        )
    )
    rules = {
        "null_sample_id": "sample_id IS NULL",
        "null_population": "population IS NULL",
        "null_count": "count IS NULL",
        "unknown_sample": "sample_id IS NOT NULL AND sample_stored IS NULL",
        "stored_key": "pair_stored",
        "repeated_key": "sample_id IS NOT NULL AND population IS NOT NULL AND reading_id > first_id",
    }
    joined = readings.withColumn("pair", struct(key_cols)).join(
        materialize_lookup_table(lookup), "pair"
    )
    return (
        joined.selectExpr("reading_id", _rule_checks_sql(rules, "rule"), *key_cols)
        .filter("broken")
        .drop("broken")
        .distinct()
    )


def store_findings(study: Study) -> DataFrame:
    """Report referential integrity violations and data gaps that drop rows or bias statistics, as ``finding, id``."""
    count_stats = study.cell_counts.groupBy("sample_id").agg(
        count_if(col("population").isin(*POPULATIONS)).alias("n_sheet"),
        F.min("count").alias("lowest"),
        try_sum("count").alias("total"),
    )
    rules = {
        "sample_without_subject": "subject_id IS NOT NULL AND subject_stored IS NULL",
        "sample_without_counts": "lowest IS NULL",
        "counts_without_sample": "subject_id IS NULL",
        "missing_population": f"n_sheet < {len(POPULATIONS)}",
        "negative_count": "lowest < 0",
        "zero_total": "total = 0",
    }
    sample_findings = (
        study.samples.join(
            study.subjects.selectExpr("subject_id", "true AS subject_stored"),
            "subject_id",
            "left",
        )
        .join(count_stats, "sample_id", "full")
        .selectExpr(_rule_checks_sql(rules, "finding"), "sample_id AS id")
        .filter("broken")
        .drop("broken")
    )
    unmatched_subjects = study.subjects.join(
        study.samples.select("subject_id").distinct(), "subject_id", "left_anti"
    )
    return sample_findings.union(
        unmatched_subjects.selectExpr("'subject_without_samples'", "subject_id")
    )


def reconcile_delivery(
    sheet_rows: DataFrame, samples: DataFrame, cell_counts: DataFrame
) -> DataFrame:
    """Return the fields in which a redelivered sample differs from the stored one, with values cast to strings."""
    fields = ("subject", "sample_type", TIME, *POPULATIONS)
    stored = (
        samples.withColumnsRenamed({"sample_id": "sample", "subject_id": "subject"})
        .join(panels(cell_counts), "sample", "left")
        .select("sample", struct(*fields).alias("stored"))
    )
    stack_args = ", ".join(
        f"'{name}', string(stored.{name}), string({name})" for name in fields
    )
    return (
        get_loadable_rows(sheet_rows)
        .join(stored, "sample")
        .selectExpr(
            "sample",
            "row_id",
            f"stack({len(fields)}, {stack_args}) AS (field, stored_value, sheet_value)",
        )
        .filter("NOT stored_value <=> sheet_value")
        .select("sample", "field", "row_id", "stored_value", "sheet_value")
    )


def find_subject_conflicts(sheet_rows: DataFrame) -> DataFrame:
    """Find subject attributes that conflict across loadable rows, and count the rows overridden by the first."""
    agg_exprs = [F.sum("n").alias("n"), F.min("row_id").alias("row_id")]
    stack_args = ", ".join(f"'{name}', string({name})" for name in SUBJECT_ATTRIBUTES)
    key_cols = ["subject", "attribute"]

    loadable_rows = get_loadable_rows(sheet_rows).withColumn("n", lit(1))
    variants = checkpoint(
        loadable_rows.groupBy("subject", *SUBJECT_ATTRIBUTES).agg(*agg_exprs)
    )
    conflicting = materialize_lookup_table(
        variants.groupBy("subject").count().filter("count > 1").select("subject")
    )
    # Checkpoint so that later steps do not reuse the join's partitioning, which is skewed by a hot subject key.
    value_counts = (
        checkpoint(variants.join(conflicting, "subject", "left_semi"))
        .selectExpr(
            "subject",
            "n",
            "row_id",
            f"stack({len(SUBJECT_ATTRIBUTES)}, {stack_args}) AS (attribute, value)",
        )
        .groupBy(*key_cols, "value")
        .agg(*agg_exprs)
    )
    totals = value_counts.groupBy(key_cols).agg(
        count("*").alias("n_values"), F.sum("n").alias("n_rows")
    )
    # Spark pushes down the rank filter, limiting each group to its first two values before the shuffle.
    ranked = value_counts.withColumn(
        "place", row_number().over(Window.partitionBy(key_cols).orderBy("row_id"))
    )
    earliest = (
        ranked.filter("place <= 2")
        .groupBy(key_cols)
        .agg(
            min_by(struct("value", "n"), "row_id").alias("kept"),
            F.max("row_id").alias("first_conflict_row_id"),
        )
    )
    return earliest.join(totals.filter("n_values > 1"), key_cols).selectExpr(
        *key_cols,
        "kept.value AS kept_value",
        "n_values",
        "n_rows",
        "n_rows - kept.n AS n_overridden",
        "first_conflict_row_id",
    )


def sheet_field_faults_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of every raw field that would fail a load, so that all can be corrected at once."""
    invalid_fields = find_invalid_fields(read_table(spark, data_dir, "sheet_rows"))
    return Store(spark, output).publish(field_faults=invalid_fields)["field_faults"]


def delivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of loadable, invalid and duplicate rows in each source file."""
    return delivery_report(read_table(spark, data_dir, "sheet_rows"))


def check_repeated_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that were delivered more than once, and distinguish exact duplicates from conflicts."""
    return find_duplicate_samples(read_table(spark, data_dir, "sheet_rows"))


def check_reading_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming readings against the count table's not-null and key constraints."""
    return find_reading_violations(
        *read_tables(spark, data_dir, "count_readings", "samples", "cell_counts")
    )


def check_store_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the store for referential integrity violations, missing populations and failed runs."""
    return store_findings(Study.read(spark, data_dir))


def reconcile_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level differences between redelivered samples and the store."""
    return reconcile_delivery(
        *read_tables(spark, data_dir, "sheet_rows", "samples", "cell_counts")
    )


def subject_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subject attributes that a load would silently override."""
    return find_subject_conflicts(read_table(spark, data_dir, "sheet_rows"))
