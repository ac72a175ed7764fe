"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from cytoloom.schema import TABLE_SCHEMAS
from cytoloom.sources.filesystem import SharedPath
from cytoloom.sources.store import Store


def read_tables(spark: SparkSession, path: str, *names: str) -> list[DataFrame]:
    """Read the named tables from one snapshot of the store at ``path``, falling back to ``<path>/<name>.parquet``.

    Raises ``FileNotFoundError`` if a table exists in neither location.
    """
    snapshot = Store(spark, path).snapshot()

    def load_table(name: str) -> DataFrame:
        parquet_path = f"{path}/{name}.parquet"
        if snapshot.has(name) or not SharedPath(spark, parquet_path).exists():
            return snapshot.read(name)
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(parquet_path)

    return [load_table(name) for name in names]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_tables(spark, path, name)[0]
