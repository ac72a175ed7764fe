"""The three stored study tables and the joined views that all analyses build on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, try_sum

from cytoloom.cohort import Cohort, has_known_response
from cytoloom.functions.numeric import percentage
from cytoloom.schema import POPULATIONS, STORE_TABLES
from cytoloom.sources.tables import read_tables


@dataclass(frozen=True)
class Study:
    """Subjects, their samples, and one count per sample and population.

    All views are lazy and name the id columns ``subject`` and ``sample``. Filters on subject or sample
    attributes are pushed down to the Parquet scans, because totals are computed from the counts alone.
    """

    subjects: DataFrame
    samples: DataFrame
    cell_counts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Study":
        """Read a study from a store, or from a directory with one ``<table>.parquet`` per table."""
        return cls(*read_tables(spark, path, *STORE_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by name."""
        return {name: getattr(self, name) for name in STORE_TABLES}

    def described_samples(self) -> DataFrame:
        """Join samples to their subject attributes.

        This is the only skewed join. It runs first, while nothing depends on its partitioning, so adaptive
        query execution can split the skewed partitions. Later joins use the unique sample id.
        """
        joined = self.samples.join(self.subjects, "subject_id")
        return joined.withColumnsRenamed(
            {"subject_id": "subject", "sample_id": "sample"}
        )

    def measured_samples(self) -> DataFrame:
        """Return the :meth:`described_samples` that have counts, with their :func:`panels` columns."""
        return self.described_samples().join(panels(self.cell_counts), "sample")

    def master(self) -> DataFrame:
        """Return one row per count for all populations, with all attributes, the sample total and the percentage."""
        # Use a sort-merge join rather than a broadcast: both sides grow with the study, and the counts are already sorted.
        return with_percentages(self.cell_counts).join(
            self.described_samples().hint("merge"), "sample"
        )

    def all_shares(self) -> DataFrame:
        """Return :meth:`master` excluding failed runs (samples without a positive total)."""
        return self.master().filter("total_count > 0")

    def sound_samples(self) -> DataFrame:
        """Return :meth:`measured_samples` excluding failed runs."""
        return self.measured_samples().filter("total_count > 0")

    def sheet_shares(self) -> DataFrame:
        """Return the :meth:`all_shares` rows for the sheet populations, with a fifth of the shuffle."""
        return unpivot_percentages(self.sound_samples())

    def arm_samples(self, cohort: Cohort) -> DataFrame:
        """Return :meth:`sound_samples` for the cohort's responders and non-responders."""
        return self.sound_samples().filter(cohort.matches() & has_known_response())

    def arm_shares(self, cohort: Cohort) -> DataFrame:
        """Return the sheet population percentages for :meth:`arm_samples`."""
        return unpivot_percentages(self.arm_samples(cohort))


def panels(cell_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot counts to one row per sample: ``total_count``, a column per sheet population, and any ``extra_aggs``.

    The total covers all populations. Rows are partially aggregated before the shuffle. Missing populations
    are null, as is a total that overflows 64 bits, consistent with the rest of the package.
    """
    count_aggs = [
        expr(f"max(if(population = '{name}', count, null)) AS {name}")
        for name in POPULATIONS
    ]
    by_sample = cell_counts.groupBy(col("sample_id").alias("sample"))
    return by_sample.agg(
        try_sum("count").alias("total_count"), *count_aggs, *extra_aggs
    )


def with_percentages(cell_counts: DataFrame) -> DataFrame:
    """Add the sample total and each count's percentage of that total.

    Each window partition holds one row per population of a sample, and a downstream join on the sample reuses
    the window's shuffle and sort.
    """
    counts = cell_counts.withColumnRenamed("sample_id", "sample")
    with_totals = counts.withColumn(
        "total_count", try_sum("count").over(Window.partitionBy("sample"))
    )
    return with_totals.withColumn("percentage", percentage("count", "total_count"))


def unpivot(wide_df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the sheet population columns into ``population`` and ``value_col``, dropping null values."""
    id_cols = [name for name in wide_df.columns if name not in POPULATIONS]
    stack_args = ", ".join(f"'{name}', {name}" for name in POPULATIONS)
    long_df = wide_df.selectExpr(
        *id_cols,
        f"stack({len(POPULATIONS)}, {stack_args}) AS (population, {value_col})",
    )
    return long_df.filter(f"{value_col} IS NOT NULL")


def unpivot_percentages(wide_df: DataFrame) -> DataFrame:
    """Unpivot :func:`panels` columns to one row per non-null sheet population count, with its percentage."""
    return unpivot(wide_df, "count").withColumn(
        "percentage", percentage("count", "total_count")
    )


def pool_percentages(long_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the pooled percentage (sum of counts over sum of sample totals) per ``group_cols`` and population."""
    pooled_percentage = percentage(try_sum("count"), try_sum("total_count"))
    return long_df.groupBy(*group_cols, "population").agg(
        pooled_percentage.alias("percentage")
    )


def pool_panels(wide_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`pool_percentages` from :func:`panels` columns: one row per group, one column per population."""
    totals = {
        name: expr(f"try_sum(nvl2({name}, total_count, null))") for name in POPULATIONS
    }
    return wide_df.groupBy(*group_cols).agg(
        *[percentage(try_sum(name), totals[name]).alias(name) for name in POPULATIONS]
    )
