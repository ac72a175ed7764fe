"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is written as Parquet to the shared directory and read back by the next stage, so losing an
executor requires recomputing part of one stage at most. Every stage except the last preserves its input columns,
regardless of their names. All stages return an empty DataFrame for empty input.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, zeroifnull

from cytoloom.llm.curriculum import mix_documents, assign_round_robin_schedules
from cytoloom.llm.exact_dedup import drop_exact_duplicates
from cytoloom.llm.frames import read_corpus_table, stored
from cytoloom.llm.jaccard import drop_near_duplicates
from cytoloom.llm.queries import packing_manifest, toxicity_model
from cytoloom.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a tagger trained on the labels in ``sf_dir``. Null text counts as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, then the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster (five-word shingle Jaccard >= 0.75). Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, and sort them in curriculum order.

    Repeated documents keep their id. Null is treated as a separate source, and documents with no words are dropped.
    """
    return mix_documents(docs, assign_round_robin_schedules(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Null or empty text becomes one EOS token.

    The mixing stage's part files hold consecutive ranges of the curriculum. A sequence never spans files, and its
    ``phase`` is the part file number, so training in phase order follows the curriculum.
    """
    return packing_manifest(docs, _part_file_number(docs))


def _part_file_number(docs: DataFrame) -> Column:
    """Return the number of the part file each row was read from, or 0 if it was not read from one."""
    try:
        file_name = docs.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return lit(0)
    return zeroifnull(regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
