"""A versioned Parquet store with atomic multi-table commits.

Overwriting three Parquet tables in place leaves them inconsistent if the job fails. Instead, Spark writes
each change to new directories, ``<table>/<version>-<step>-<id>``, and the change is committed by a small
JSON manifest, ``_commits/<version>.json``, listing the directories that make up each table. Nothing is
overwritten or deleted, so a DataFrame always reads the version at which it was opened.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytoloom.operators.dedupe import last_per_key
from cytoloom.sources.filesystem import SharedPath
from cytoloom.workspace import ZSTD_PARQUET_OPTIONS, run_concurrently, new_shared_path

log = logging.getLogger(__name__)

WriteMode = Literal["replace", "append", "upsert"]

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_withdrawn"


class Store:
    """Parquet tables under ``path``, supporting a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Without a path, the tables go to a new folder under ``spark.checkpoint.dir``."""
        self.spark = spark
        self.path = str(path or new_shared_path(spark, "store")).rstrip("/")

    def snapshot(self) -> "Snapshot":
        """Return the latest committed snapshot, or an empty one if there are no commits."""
        version = self._latest_version()
        manifest = (
            json.loads(self._commit_file(version).read_text())
            if version
            else {"tables": {}, "notes": {}}
        )
        return Snapshot(self, version, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        snapshot = self.snapshot()
        transaction = Change(
            self, snapshot.version + 1, snapshot.tables, snapshot.notes
        )
        yield transaction
        staged_manifest = SharedPath(
            self.spark, f"{self.path}/_commits/draft-{uuid4().hex}"
        )
        staged_manifest.write_text(
            json.dumps(
                {"tables": transaction.tables, "notes": transaction.notes}, indent=1
            )
        )
        try:
            staged_manifest.rename(self._commit_file(transaction.version))
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job changed {self.path} in the meantime; nothing was committed."
            ) from error

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace the named tables in one commit and return DataFrames that read the written data."""
        with self.change() as transaction:
            written_tables = transaction.write(tables, "replace")
        for name in tables:
            log.info("Published %s", *transaction.folders(name))
        return written_tables

    def compact(self, *names: str) -> None:
        """Rewrite each table into a single directory to speed up reads after many appends or upserts."""
        with self.change() as transaction:
            transaction.write(
                {name: transaction.read(name) for name in names or transaction.tables},
                "replace",
            )

    def save(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame to a new directory."""
        df.write.options(**ZSTD_PARQUET_OPTIONS).parquet(path)

    def load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read directories written by :meth:`save`."""
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_commits/{version:09d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot:
    """One version of a store: its tables and the job progress metadata in ``notes``."""

    def __init__(
        self, store: Store, version: int, tables: dict[str, dict], notes: dict[str, Any]
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.notes = notes

    def has(self, *names: str) -> bool:
        return all(name in self.tables for name in names)

    def folders(
        self, name: str, kind: Literal["parts", "upserts"] = "parts"
    ) -> list[str]:
        """Return the table's data directories of the given ``kind`` in this version."""
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.store.path} holds no complete table '{name}'. Load it first."
            )
        return [
            f"{self.store.path}/{name}/{dir_name}"
            for dir_name in self.tables[name][kind]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, applying its upserts to the base data (merge-on-read)."""
        base_paths = self.folders(name)
        upsert_paths = self.folders(name, "upserts")
        key_cols = self.tables[name]["key"]
        schema = StructType.fromJson(
            {"fields": list(self.tables[name]["columns"].values())}
        )
        base_rows = self.store.load(base_paths, schema)
        if not upsert_paths:
            return base_rows.drop(TOMBSTONE_COLUMN)
        upserts = self.store.load(upsert_paths, schema)
        # Directory names sort in write order, so the greatest path holds the latest row for each key.
        latest_upserts = (
            last_per_key(upserts, key_cols, ["_metadata.file_path"])
            if len(upsert_paths) > 1
            else upserts
        )
        if TOMBSTONE_COLUMN in schema.names:
            latest_upserts = latest_upserts.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
        return (
            base_rows.join(upserts, key_cols, "left_anti")
            .unionByName(latest_upserts)
            .select(*schema.names)
            .drop(TOMBSTONE_COLUMN)
        )


class Change(Snapshot):
    """An open transaction that builds the store's next version. Reads include its own uncommitted writes."""

    _writes = 0

    def clear(self) -> None:
        """Reset to an empty store without deleting the files of earlier versions."""
        self.tables, self.notes = {}, {}

    def write(
        self,
        tables: Mapping[str, DataFrame],
        mode: WriteMode,
        key_cols: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently and return DataFrames that read only the newly written rows.

        An upsert requires rows to be unique and non-null on ``key_cols``. Only those rows are written; they override
        earlier rows at read time until the table is compacted. Rows appended before that compaction are also
        treated as upserts. Newly added columns are null in existing rows.
        """
        if mode == "upsert" and not key_cols:
            raise ValueError("An upsert needs a key.")
        self._writes += 1
        store = self.store
        dir_name = f"{self.version:09d}-{self._writes:04d}-{uuid4().hex[:8]}"
        target_paths = {name: f"{store.path}/{name}/{dir_name}" for name in tables}
        run_concurrently(
            store.spark,
            *[
                partial(store.save, df, target_paths[name])
                for name, df in tables.items()
            ],
        )

        for name, df in tables.items():
            if mode == "replace" or not self.has(name):
                self.tables[name] = {
                    "parts": [dir_name],
                    "upserts": [],
                    "key": [],
                    "columns": {},
                }
            else:
                treat_as_upsert = mode == "upsert" or self.tables[name]["upserts"]
                self.tables[name]["upserts" if treat_as_upsert else "parts"].append(
                    dir_name
                )
            self.tables[name]["key"] = list(key_cols or self.tables[name]["key"])
            self.tables[name]["columns"] |= {
                field.name: field.jsonValue() for field in df.schema
            }
        return {
            name: store.load([target_paths[name]], df.schema)
            for name, df in tables.items()
        }
