"""Merge micro-batches of sheet rows into a store. The lowest ``row_id`` wins, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from cytoloom.operators.dedupe import prefilter_by_keys, filter_by_keys
from cytoloom.plans.records import (
    ParsedBatch,
    deduplicate_subjects,
    deduplicate_valid_rows,
    get_new_subjects,
    materialize_parsed_rows,
)
from cytoloom.schema import POPULATIONS, SUBJECT_ATTRIBUTES, TIME
from cytoloom.sources.store import TOMBSTONE_COLUMN, Change, WriteMode
from cytoloom.workspace import materialize_lookup_table


class IncrementalLoad:
    """Update ``loaded_rows`` and ``subjects`` to match a full load of all data received so far.

    The batch is compared only with stored rows for the same samples, and only differences are written. Redelivered
    rows have no effect. A late-arriving row replaces the stored row for its sample if the stored ``row_id`` is
    higher, and the subjects of both rows are then recomputed.

    ``parsed`` holds the whole batch, ``rows`` the cleaned rows that were accepted, and ``displaced`` the stored rows
    they replaced. ``doubtful`` is a subset of the batch that includes every rejected row. ``mode`` is the write mode
    for tables derived from ``rows``.
    """

    def __init__(
        self,
        transaction: Change,
        batch: DataFrame,
        stream_id: str,
        unused_cols: Sequence[str] = (),
    ):
        """Merge ``batch`` into the store within ``transaction``.

        ``stream_id`` identifies the stream that owns the store, so a restart with another purpose or cohort fails.
        ``unused_cols`` lists the count and provenance columns that the stream does not read after validation.
        """
        if transaction.has("subjects") and transaction.notes.get("stream") != stream_id:
            raise ValueError(
                f"{transaction.store.path} was not built by this stream. Give the stream a store of its own."
            )
        transaction.notes["stream"] = stream_id

        self._change = transaction
        self.parsed = materialize_parsed_rows(batch, unused_cols)
        incoming_rows = deduplicate_valid_rows(self.parsed)
        self._old_rows = self._stored("loaded_rows", like=incoming_rows)
        self._old_subjects = self._stored(
            "subjects", like=deduplicate_subjects(incoming_rows).drop("row_id")
        )
        min_row_id, max_row_id = (
            self.parsed.filter("valid").selectExpr("min(row_id)", "max(row_id)").first()
        )
        high_water_mark = transaction.notes.get("last_row_id")
        transaction.notes["last_row_id"] = max(
            {high_water_mark, max_row_id} - {None}, default=None
        )
        has_late_rows = (
            None not in (min_row_id, high_water_mark) and min_row_id <= high_water_mark
        )

        parsed_batch = ParsedBatch(
            self.parsed, self._old_rows if transaction.has("loaded_rows") else None
        )
        self.doubtful = parsed_batch.doubtful
        stored_candidates = parsed_batch.contested.candidates(self._old_rows)
        incoming_candidates = deduplicate_valid_rows(parsed_batch.doubtful)
        joined_candidates = incoming_candidates.join(
            stored_candidates.selectExpr("sample", "row_id AS rival_id"),
            "sample",
            "left",
        )
        accepted_rows = parsed_batch.clear.unionByName(
            joined_candidates.filter("rival_id IS NULL OR row_id < rival_id").drop(
                "rival_id"
            )
        )
        self.mode: WriteMode = "upsert" if has_late_rows else "append"
        self.rows = transaction.write(
            {"loaded_rows": accepted_rows}, self.mode, ["sample"]
        )["loaded_rows"]
        self.displaced = (
            materialize_lookup_table(
                stored_candidates.join(self.rows, "sample", "left_semi")
            )
            if has_late_rows
            else self.rows.limit(0)
        )
        subjects = (
            self._subjects_afresh()
            if has_late_rows
            else get_new_subjects(self.rows, self._old_subjects)
        )
        self._subjects = transaction.write(
            {"subjects": subjects}, self.mode, ["subject_id"]
        )["subjects"]

    def changed_samples(self) -> DataFrame:
        """Return changed samples with their subject attributes. ``sign`` is 1 for inserts and -1 for retractions."""
        subjects = self._change.read("subjects")
        if self.mode == "append":
            return join_subject_attributes(self.rows, subjects).withColumn(
                "sign", lit(1)
            )
        affected_rows = filter_by_keys(
            self._old_rows,
            self._subjects.selectExpr("subject_id AS subject"),
            "subject",
        )
        retained_rows = materialize_lookup_table(
            affected_rows.join(self.displaced, "sample", "left_anti")
        )
        inserts = join_subject_attributes(
            self.rows.unionByName(retained_rows), subjects
        )
        retractions = join_subject_attributes(
            self.displaced.unionByName(retained_rows), self._old_subjects
        )
        return inserts.withColumn("sign", lit(1)).union(
            retractions.withColumn("sign", lit(-1))
        )

    def _subjects_afresh(self) -> DataFrame:
        """Recompute the subjects of the accepted and replaced rows.

        Returns new and updated subjects, plus tombstones for subjects with no remaining rows.
        """
        affected_subject_ids = self.rows.select("subject").union(
            self.displaced.select("subject")
        )
        current_subjects = deduplicate_subjects(
            filter_by_keys(
                self._change.read("loaded_rows"), affected_subject_ids, "subject"
            )
        )
        attributes = struct(*SUBJECT_ATTRIBUTES)
        previous_subjects = filter_by_keys(
            self._old_subjects, affected_subject_ids.toDF("subject_id"), "subject_id"
        )
        joined = current_subjects.join(
            previous_subjects.select("subject_id", attributes.alias("before")),
            "subject_id",
            "full",
        )
        changed_subjects = joined.filter(
            isnull("row_id") | ~attributes.eqNullSafe(col("before"))
        )
        return changed_subjects.select(
            "subject_id", *SUBJECT_ATTRIBUTES, isnull("row_id").alias(TOMBSTONE_COLUMN)
        )

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        return (
            self._change.read(name).select(like.columns)
            if self._change.has(name)
            else like.limit(0)
        )


def join_subject_attributes(loaded_rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """Join the samples in ``loaded_rows`` to their stored subject attributes."""
    subjects = prefilter_by_keys(
        subjects.withColumnRenamed("subject_id", "subject"), loaded_rows, ["subject"]
    )
    count_cols = [name for name in POPULATIONS if name in loaded_rows.columns]
    return loaded_rows.select(
        "sample", "subject", "sample_type", TIME, *count_cols
    ).join(subjects, "subject")
