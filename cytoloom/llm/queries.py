"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, when

from cytoloom.llm.curriculum import (
    measure_documents,
    plan_mix,
    assign_round_robin_schedules,
)
from cytoloom.llm.embedding_dedup import find_near_duplicate_vectors
from cytoloom.llm.exact_dedup import DigestIndex
from cytoloom.llm.frames import read_corpus_table, stored
from cytoloom.llm.jaccard import JaccardJoin
from cytoloom.llm.language import fit_language_model, identify_languages
from cytoloom.llm.packing import pack_documents
from cytoloom.llm.passage_dedup import remove_repeated_passages
from cytoloom.llm.token_counts import count_tokens
from cytoloom.llm.tokenizing import SharedTokenizer
from cytoloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from cytoloom.llm.url_rules import classify_urls, site_rules, wildcard_rules
from cytoloom.workspace import create_small_dataframe

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096

# Each rule is (host, path prefix, verdict).
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Keyword patterns that block a URL when no site rule matches.
BLOCKED_WILDCARDS = (
    "^ads^",
    "^adult^",
    "^bets^",
    "^casino^",
    "^pills^",
    "^porn^",
    "^spam^",
)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity of at least 75% on five-word shingles."""
    return (
        JaccardJoin(read_corpus_table(spark, data_dir, "documents"))
        .components()
        .drop("text_hash")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the data mix, ordered by first use."""
    doc_sizes = stored(
        measure_documents(
            read_corpus_table(spark, data_dir, "documents"), keep=["doc_id"]
        )
    )
    mix_plan = plan_mix(doc_sizes, assign_round_robin_schedules(doc_sizes)).withColumn(
        "positions", col("uses.position")
    )
    ordered = mix_plan.orderBy(get("positions", 0).asc_nulls_last(), "draw")
    return ordered.select(
        "row.doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return (
        DigestIndex(spark)
        .insert(read_corpus_table(spark, data_dir, "documents"))
        .drop("text_hash")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document segment in the packed 2,048-token sequences."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents")).drop(
        "phase"
    )


def packing_manifest(docs: DataFrame, phase: Column | int = 0) -> DataFrame:
    """Return one row per packed document segment, with a checksum in place of its token ids."""
    return pack_documents(
        docs, SharedTokenizer(docs.sparkSession, PACKING_TOKENIZER), phase=phase
    ).selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "phase",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity tagger on the labels in ``data_dir``, holding out one of five folds."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(_fold_id(5) != 0)
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.98 within its label."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds, and flag the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(_fold_id(3) != 1))
    )
    return predictions.select(
        "doc_id", (_fold_id(3) == 1).alias("held_out"), "lang_pred", "score", "family"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict, with the site ``rule`` or fallback ``wildcard`` that determined it."""
    sites = create_small_dataframe(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    wildcards = create_small_dataframe(
        spark,
        [(rule, "block") for rule in BLOCKED_WILDCARDS],
        "rule string, verdict string",
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        site_rules(sites).union(wildcard_rules(wildcards)),
    )
    site, wildcard = (
        when(col("kind") == kind, col("rule")) for kind in ("site", "wildcard")
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        wildcard.alias("wildcard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from the documents, keeping the first occurrence."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", (col("repeated_words") > 0).alias("has_repeats"), *deduped.columns[1:]
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        SharedTokenizer(spark, COUNTING_TOKENIZER),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def _fold_id(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. Null ids have no fold, so they are excluded from training and ``held_out`` is null."""
    return crc32(col("doc_id").cast("string")) % n_folds
