"""Token counting with a cache keyed by content digest, so that a tokenizer never encodes the same text twice."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, unhex

from cytoloom.llm.frames import shuffle_cleanup, stored
from cytoloom.llm.tokenizing import SharedTokenizer
from cytoloom.llm.words import split_batches
from cytoloom.sources.store import Store
from cytoloom.workspace import new_scratch_path

_CACHE_TABLE = "token_counts"


def count_tokens(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    cache: Store | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` for each row of ``docs``.

    The cache is keyed by tokenizer version and the SHA-256 of the normalised text; a new one is created if none is
    given. Each distinct cache miss is encoded once, without truncation, and has ``cached`` set to false. The new
    counts are appended in a single commit. Normalisation replaces null with the empty string and then applies
    ``normalise``. Both counts refer to the normalised text, which by default is the original text.

    Ids are passed through and may be null or duplicated. Other columns are ignored. An empty text has zero tokens,
    and empty input returns an empty DataFrame.
    """

    def tokenize_and_count(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts = map(len, map(tokenizer.encoder(), batch["text"].to_pylist()))
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())}
            )

    spark = docs.sparkSession
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id", (normalise(text) if normalise else text).alias("text")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    cache = cache or Store(spark, new_scratch_path(spark, "token-counts"))
    with shuffle_cleanup(spark), cache.change() as txn:
        hits = texts.limit(0).selectExpr("digest", "0L AS n_tokens")
        misses = texts.select("digest", "text").dropDuplicates(["digest"])
        if txn.has(_CACHE_TABLE):
            cached_counts = (
                txn.read(_CACHE_TABLE)
                .filter(col("tokenizer") == tokenizer.version)
                .drop("tokenizer")
            )
            hits, misses = lookup_cached_counts(misses, cached_counts)
        new_counts = misses.mapInArrow(
            tokenize_and_count, "digest binary, n_tokens long"
        )
        appended = txn.write(
            {_CACHE_TABLE: new_counts.withColumn("tokenizer", lit(tokenizer.version))},
            "append",
        )[_CACHE_TABLE]

    counts = hits.selectExpr("*", "true AS cached").union(
        appended.selectExpr("digest", "n_tokens", "false")
    )
    sizes = texts.select(
        "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
    )
    return sizes.join(counts, "digest", "left").drop("digest")


def lookup_cached_counts(
    texts: DataFrame, cached_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Look up the distinct ``texts`` by ``digest``, returning the counts of cache hits and the texts of misses.

    The lookup uses only digests, which are materialised so that Spark knows when they are small enough to broadcast.
    A small input batch then filters a large cache during the scan, and a few misses filter a large corpus likewise.
    """
    digests = stored(texts.select("digest"))
    hits = stored(cached_counts.join(digests, "digest", "left_semi"))
    return hits, texts.join(
        stored(digests.join(hits, "digest", "left_anti")), "digest", "left_semi"
    )
