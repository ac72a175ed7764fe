"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row place text_hash digest content size count rank label score finding lane origin draw start position "
    "shingles node root component_id n_tokens token address host path rule verdict identity filters leader"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "\u00a0",
    "a\x00b",
    "naïve 東京 😀",
    "1234 !?",
    "x" * 30_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba de ki lo mu na pe ri so tu wa zé",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(0, 2))
    return " ".join(words)


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame from :func:`make_document_table` and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(output_dir: Path, rows, toxicity_by_id: dict[int, int]) -> str:
    pq.write_table(make_document_table(rows), output_dir / "documents.parquet")
    labels = {
        "doc_id": pa.array(toxicity_by_id, pa.int64()),
        "toxic": pa.array(toxicity_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
