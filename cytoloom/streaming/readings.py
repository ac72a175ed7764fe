"""Streaming jobs for individual count readings, which are delivered at least once and may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from cytoloom.plans.loading import copy_tables
from cytoloom.plans.recounts import PAIR, apply_recounts, with_original_counts
from cytoloom.schema import POPULATIONS
from cytoloom.sources.store import Change, Store
from cytoloom.sources.tables import read_tables
from cytoloom.streaming.runner import backfill, store_writer


def recounts_writer(
    readings: DataFrame, store: Store, samples: DataFrame
) -> DataStreamWriter:
    """Return a writer that upserts each batch into ``cell_counts``. A late reading never overwrites a newer one.

    Readings are validated against the ``samples`` snapshot; restart the stream to pick up newly stored samples.
    """
    return store_writer(readings, store, partial(apply_recounts, samples=samples))


def sample_completion(readings: DataFrame) -> DataFrame:
    """Report when each sample had readings for all five sheet populations, or which are still missing.

    Accepts batch or streaming input. Per-sample state is one count and five timestamps, regardless of the number of
    readings. Readings are deduplicated on ``reading_id``, which avoids skew even if one sample dominates the feed.
    """
    valid_readings = readings.filter(
        "sample_id IS NOT NULL AND count IS NOT NULL"
    ).filter(col("population").isin(*POPULATIONS))
    first_arrival_aggs = [
        expr(f"min(if(population = '{name}', received_at, null)) AS {name}")
        for name in POPULATIONS
    ]
    samples = (
        valid_readings.dropDuplicates(["reading_id"])
        .groupBy("sample_id")
        .agg(count("*").alias("n_readings"), *first_arrival_aggs)
    )
    missing_populations_sql = ", ".join(
        f"if({name} IS NULL, '{name}', null)" for name in POPULATIONS
    )
    arrival_cols_sql = ", ".join(POPULATIONS)
    return samples.withColumn(
        "missing", expr(f"concat_ws(', ', {missing_populations_sql})")
    ).selectExpr(
        "sample_id",
        "n_readings",
        " + ".join(f"bigint({name} IS NOT NULL)" for name in POPULATIONS)
        + " AS n_populations",
        "missing",
        f"least({arrival_cols_sql}) AS first_received_at",
        f"if(missing = '', greatest({arrival_cols_sql}), null) AS completed_at",
    )


def sample_completion_writer(readings: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that maintains ``sample_completion``, upserting only the samples updated in each batch."""

    def upsert_batch(transaction: Change, updated_samples: DataFrame) -> None:
        transaction.write(
            {"sample_completion": updated_samples}, "upsert", ["sample_id"]
        )

    return store_writer(sample_completion(readings), store, upsert_batch)


def stream_upsert_recounts_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the readings into a copy of the count table and return the rows whose count came from a reading."""
    samples, original_counts = read_tables(spark, data_dir, "samples", "cell_counts")
    store = copy_tables(spark, data_dir, output, "cell_counts")
    backfill(
        store, data_dir, "count_readings", partial(recounts_writer, samples=samples)
    )
    upserted_counts = store.read("cell_counts").join(
        store.read("recounts").select(*PAIR, "reading_id"), PAIR
    )
    return with_original_counts(upserted_counts, original_counts)


def stream_sample_completion_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate streamed readings by sample and return each sample's completion time or missing populations."""
    store = backfill(
        Store(spark, output), data_dir, "count_readings", sample_completion_writer
    )
    return store.read("sample_completion")
