"""Parse CSV sheets into string columns, mapping fields to sheet columns by each file's own header.

Spark's CSV reader applies one column order to all files and cannot distinguish empty fields from missing ones,
so sheets are parsed with string functions instead. The output has one row per record: ``record_no``, the
sheet columns, and ``header_complete``. Record 0 is the header itself, so files with no data records
still appear in the output.
"""

import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    first,
    get,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    shiftright,
    split,
    substring,
    transform,
    try_add,
    when,
    zeroifnull,
)

from cytoloom.schema import SHEET_COLUMNS
from cytoloom.session import changed_settings
from cytoloom.sources.filesystem import SharedPath, escape_glob
from cytoloom.workspace import (
    checkpoint,
    materialize_lookup_table,
    parallelism,
    new_scratch_path,
    create_small_dataframe,
)

# Files above this size are split across tasks, which costs a shuffle but yields the same records.
WHOLE_FILE_BYTES = 64 * 1024 * 1024

# Patterns for finding sheet files and extracting file ids from their names. The second alternative in each matches
# the output layout of Spark's own writer.
_CSV_GLOB = "*.[cC][sS][vV]"
_SHEET_READ_OPTIONS = {
    "pathGlobFilter": f"{{{_CSV_GLOB},part-*.txt}}",
    "recursiveFileLookup": True,
}
_FILE_ID_PATTERN = "(?i)^-?[0-9]+(?=[.]csv$)|(?<=^file_id=|^first_id=)-?[0-9]+(?=/)"
# Each spool subdirectory holds a run of up to 2 ** 6 uploads with consecutive ids. Spark numbers its files from 0.
_RUN_BITS = 6
_RUN_OFFSET_PATTERN = "^first_id=.*[.]c([0-9]+)[.]txt$"

# Stop Hadoop from writing a checksum file for every sheet when a mounted file system is accessed through a view.
_SPOOL_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# A quote is special only at the start of a field. An unclosed quote consumes the rest of the file, which becomes
# a single record with no fields. Possessive quantifiers keep matching time linear and stack depth constant.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n)++|(?s:.++)"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'


def parse_sheets(files: DataFrame) -> DataFrame:
    """Parse the CSV text in ``content`` into one row per record, passing the other columns through."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    content_without_bom = expr(
        r"concat(if(startswith(content, '\uFEFF'), substr(content, 2), content), '\n') AS content"
    )
    with_records = files.select(*passthrough_cols, content_without_bom).withColumn(
        "records", regexp_extract_all("content", lit(_RECORD_PATTERN))
    )
    # A file with an unclosed quote in its header must not be mistaken for one with no data records.
    records = expr(
        """if(records = array('') AND contains(content, '"'), array('', ''), records) AS records"""
    )
    with_header = with_records.select(*passthrough_cols, records).withColumn(
        "header", _split_fields(get("records", 0))
    )
    with_positions = with_header.select(
        *passthrough_cols, "records", _get_header_positions()
    )
    exploded = with_positions.selectExpr(
        *passthrough_cols,
        "positions",
        "posexplode_outer(records) AS (record_no, record)",
    )
    return _extract_sheet_columns(exploded, passthrough_cols)


class Sheets:
    """Reader for a single file of any name, or all ``.csv`` files (case-insensitive) under a directory.

    Files are listed once. Spark cannot read files whose names start with ``_`` or ``.``; such sheets, at any depth,
    are reported in ``hidden``. Raises ``FileNotFoundError`` if there is nothing to read. A ``spooled`` directory may
    be empty and is not checked for hidden sheets.
    """

    def __init__(self, spark: SparkSession, path: str, spooled: bool = False):
        self._spark, root = spark, SharedPath(spark, path)
        if not root.exists():
            raise FileNotFoundError(
                f"There is no CSV sheet or folder of sheets at {path}."
            )
        is_dir = not root.is_file()
        # Limit listing parallelism: by default, Spark starts one task per subdirectory.
        with changed_settings(
            spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(
                    spark
                )
            },
        ):
            reader = spark.read.format("binaryFile").options(
                **_SHEET_READ_OPTIONS if is_dir else {}
            )
            self._files = reader.load(escape_glob(str(path)))

        self._above = (
            rf"^(?:[^/]+/+){{{len(re.findall('[^/]+', root.uri())) - (not is_dir)}}}"
        )
        # Keep the file list in the JVM: `DataFrame.inputFiles` would make two Py4J calls per file to fetch it.
        self._listed = self._files._jdf.inputFiles()
        self.hidden = (
            list(map(self._name, root.files_named(f"[_.]{_CSV_GLOB}")))
            if is_dir and not spooled
            else []
        )
        if not len(self._listed) and not spooled:
            raise FileNotFoundError(
                f"There is no CSV sheet at {path}. Names that start with _ or . cannot be read."
            )

    def fingerprint(self) -> str:
        """Return a digest of the file paths, sizes and modification times without opening any file."""
        return f"{len(self._listed)}-{len(self.hidden)}-{self._totals.digest}"

    def records(self, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
        """Return the records of all files with ``file_name`` and ``file_id``, skipping any byte-order mark.

        ``file_name`` is relative to the directory. ``file_id`` is the number in a name like ``17.csv``, otherwise null.
        """
        spark, file_stats = self._spark, self._totals
        file_name = regexp_replace("_metadata.file_path", self._above, "").alias(
            "file_name"
        )
        is_large = col("length") > whole_file_bytes
        # By default, Spark counts every file as at least 4 MB when sizing partitions, and skips empty files.
        num_partitions = max(parallelism(spark), file_stats.n_bytes // WHOLE_FILE_BYTES)
        small_files = (
            self._files.filter(~is_large)
            .select(file_name, col("content").cast("string"))
            .coalesce(num_partitions)
        )
        if file_stats.n_files < len(self._listed):
            listed_files = create_small_dataframe(
                spark,
                [(name, "") for name in self._uris],
                "file_name string, content string",
            )
            small_files = small_files.union(
                listed_files.join(
                    self._files.select(file_name).coalesce(num_partitions),
                    "file_name",
                    "left_anti",
                )
            )
        records = parse_sheets(_with_file_id(small_files))

        if file_stats.largest > whole_file_bytes:
            large_file_uris = [
                self._uris[row.file_name]
                for row in self._files.filter(is_large).select(file_name).collect()
            ]
            lines = spark.read.text(
                [escape_glob(unquote(uri)) for uri in large_file_uris], lineSep="\n"
            )
            position_cols = (
                col("_metadata.file_block_start"),
                monotonically_increasing_id(),
            )
            lines = lines.select(file_name, *position_cols, "value").toDF(
                "file_name", "block", "line_id", "line"
            )
            records = records.unionByName(
                _with_file_id(_parse_lines(checkpoint(lines)))
            )
        return records

    @cached_property
    def _totals(self) -> Row:
        return (
            self._files.drop("content")
            .coalesce(parallelism(self._spark))
            .selectExpr(
                "count(*) AS n_files",
                "coalesce(sum(length), 0) AS n_bytes",
                "coalesce(max(length), 0) AS largest",
                "bit_xor(xxhash64(path, length, modificationTime)) AS digest",
            )
            .first()
        )

    @cached_property
    def _uris(self) -> dict[str, str]:
        uris = self._spark._jvm.scala.Predef.genericWrapArray(self._listed).mkString(
            "\0"
        )
        return {self._name(uri): uri for uri in uris.split("\0") if uri}

    def _name(self, uri: str) -> str:
        return re.sub(self._above, "", uri)


def spool_sheets(files: DataFrame, output_dir: str | None = None) -> Sheets:
    """Write each upload to its own file in a new directory. ``file_id`` must be unique.

    Uploads with consecutive ids share a subdirectory, so there are few directories to create and list.
    For example, ``first_id=64/part-*.c003.txt`` holds upload 67.
    """
    spark = files.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "sheets")
    num_partitions = parallelism(spark)
    uploads = files.select(
        "file_id", "content", shiftright("file_id", _RUN_BITS).alias("block")
    )
    partitioned = uploads.withColumn(
        "task", pmod("block", num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    block_window = Window.partitionBy("task", "block").orderBy("file_id")
    run_start_id = expr(
        """CASE file_id - previous WHEN 0 THEN raise_error(concat('Two uploads have the id ', file_id))
                                                  WHEN 1 THEN null ELSE file_id END"""
    )
    with_previous_id = partitioned.withColumn(
        "previous", lag("file_id").over(block_window)
    )
    runs = with_previous_id.withColumn(
        "first_id", F.max(run_start_id).over(block_window)
    ).sortWithinPartitions("first_id", "file_id")
    if mounted_path := SharedPath(spark, output_dir).mounted_path():
        _write_to_shared_mount(runs, mounted_path)
    else:
        writer = runs.select("first_id", "content").write.options(
            **_SPOOL_OPTIONS, maxRecordsPerFile=1
        )
        writer.partitionBy("first_id").text(output_dir)
    return Sheets(spark, output_dir, spooled=True)


def _write_to_shared_mount(runs: DataFrame, output_dir: str) -> None:
    """Write files to a new directory mounted on all executors, using the same layout as Spark's text writer.

    This bypasses Hadoop: without its native library, it spawns a ``chmod`` process for every file it creates on
    the mount, which takes far longer than writing a sheet.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uploads = (upload for batch in batches for upload in batch.to_pylist())
        for first_id, run in groupby(uploads, lambda upload: upload["first_id"]):
            os.makedirs(run_dir := f"{output_dir}/first_id={first_id}", exist_ok=True)
            for offset, upload in enumerate(run):
                # Open without truncating, so a retried task is safe no matter where it is interrupted.
                descriptor = os.open(
                    f"{run_dir}/part-0.c{offset:03d}.txt",
                    os.O_WRONLY | os.O_CREAT,
                    0o666,
                )
                with open(descriptor, "wb") as file:
                    file.write((upload["content"] or b"") + b"\n")
        return iter(())

    os.makedirs(output_dir)
    contents = runs.select("first_id", col("content").cast("binary"))
    contents.mapInArrow(write_partition, contents.schema).write.save(
        format="noop", mode="append"
    )


def _with_file_id(files: DataFrame) -> DataFrame:
    """Add a ``file_id`` column parsed from ``file_name``, or null if the name has no id."""
    base_id = regexp_substr("file_name", lit(_FILE_ID_PATTERN)).try_cast("long")
    offset = regexp_extract("file_name", _RUN_OFFSET_PATTERN, 1).try_cast("long")
    return files.withColumn("file_id", try_add(base_id, zeroifnull(offset)))


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Only records that contain quotes need the field regex."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(record.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        split(record, ",")
    )


def _get_header_positions() -> Column:
    """Return the zero-based index of each sheet column's last occurrence in ``header``, or -1 if it is missing."""
    reverse_positions = (
        f"nullif(array_position(reverse(header), '{name}'), 0)"
        for name in SHEET_COLUMNS
    )
    positions = (
        f"coalesce(int(size(header) - {position}), -1)"
        for position in reverse_positions
    )
    return expr(f"array({', '.join(positions)}) AS positions")


def _extract_sheet_columns(
    records: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract the sheet columns from ``record`` using its file's header ``positions``."""
    return records.withColumn("fields", _split_fields(col("record"))).selectExpr(
        *passthrough_cols,
        "bigint(record_no) AS record_no",
        *[
            f"get(fields, positions[{index}]) AS {name}"
            for index, name in enumerate(SHEET_COLUMNS)
        ],
        "array_min(positions) >= 0 AS header_complete",
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse records from the lines of files read in blocks. Only multi-line records need to be reassembled."""
    numbered_lines = checkpoint(_assign_record_numbers(lines))
    is_single_line = expr("NOT continues AND NOT stays_open")
    concatenated_lines = expr(
        r"array_join(sort_array(collect_list(struct(block, line_id, line))).line, '\n') AS line"
    )
    multiline_records = (
        numbered_lines.filter(~is_single_line & ~col("never_closed"))
        .groupBy("file_name", "record_no")
        .agg(concatenated_lines)
    )
    unterminated_records = numbered_lines.filter("never_closed AND NOT continues")
    records = (
        numbered_lines.filter(is_single_line)
        .select(multiline_records.columns)
        .union(multiline_records)
        .union(
            unterminated_records.selectExpr(
                "file_name",
                "explode(sequence(record_no, greatest(record_no, 1)))",
                "''",
            )
        )
        .withColumn(
            "record",
            expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"),
        )
    )
    headers = records.filter("record_no = 0").withColumn(
        "header", _split_fields(col("record"))
    )
    return _extract_sheet_columns(
        records.join(
            materialize_lookup_table(
                headers.select("file_name", _get_header_positions())
            ),
            "file_name",
        ),
        ["file_name"],
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Assign each line a ``record_no`` and flag lines that are part of a multi-line or unclosed quoted field.

    Each block is scanned for both possible initial states: outside quotes (0) and inside quotes (1). The same scan
    over the per-block results then resolves each block's actual initial state.
    """
    line = col("line")
    ends_in_quotes = [
        text.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
        for text in (line, concat(lit('"'), line))
    ]
    block_window = (
        Window.partitionBy("file_name", "block")
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_states = _scan_state_transitions(
        lines.withColumn("leads_to", when(line.contains('"'), array(ends_in_quotes))),
        block_window,
    )
    can_start_record = ~line.isin("", "\r") | (
        (col("block") == 0) & (count("*").over(block_window) == 1)
    )
    record_counts = [
        count_if(expr(f"filled AND before[{initial_state}] = 0")).over(block_window)
        for initial_state in (0, 1)
    ]
    with_record_counts = line_states.withColumn("filled", can_start_record).withColumn(
        "started", array(record_counts)
    )

    file_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = with_record_counts.groupBy("file_name", "block").agg(
        max_by("after", "line_id").alias("leads_to"),
        max_by("started", "line_id").alias("started"),
    )
    block_record_count = expr("started[before[0]]")
    blocks = _scan_state_transitions(blocks, file_window).select(
        "file_name",
        "block",
        expr("before[0] AS inside"),
        (F.sum(block_record_count).over(file_window) - block_record_count).alias(
            "n_before"
        ),
        when(
            last("after").over(full_file_window)[0] == 1,
            F.sum(block_record_count).over(full_file_window) - 1,
        ).alias("unclosed"),
    )
    return (
        with_record_counts.join(blocks, ["file_name", "block"])
        .filter("filled OR before[inside] = 1")
        .selectExpr(
            *lines.columns,
            "n_before + started[inside] - 1 AS record_no",
            "before[inside] = 1 AS continues",
            "after[inside] = 1 AS stays_open",
            "record_no <=> unclosed AS never_closed",
        )
    )


def _scan_state_transitions(
    transitions: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Add the states ``before`` and ``after`` each transition, for both initial states (0 and 1).

    ``leads_to`` maps each state to the next; null means no change. Every transition preserves, flips or sets the
    state, so the current state is the last one set, toggled once for each flip since then.
    """
    flip_count = count_if(expr("leads_to[0] > leads_to[1]")).over(running_window)
    last_set = last(
        expr("if(leads_to[0] = leads_to[1], leads_to[0] + flips, null)"), True
    ).over(running_window)
    state_after = array(
        [
            expr(f"int((coalesce(last_set, {initial_state}) + flips) % 2)")
            for initial_state in (0, 1)
        ]
    )
    state_before = coalesce(
        first("after").over(running_window.rowsBetween(-1, -1)), lit([0, 1])
    )
    with_states = (
        transitions.withColumn("flips", flip_count)
        .withColumn("last_set", last_set)
        .withColumn("after", state_after)
    )
    return with_states.withColumn("before", state_before).drop("flips", "last_set")
