"""Tests for cached token counts, using the tokenizer libraries as the reference."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cytoloom.llm.queries import COUNTING_TOKENIZER
from cytoloom.llm.token_counts import count_tokens, lookup_cached_counts
from cytoloom.llm.tokenizing import SharedTokenizer
from cytoloom.sources.store import Store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
)


def load_reference_encoder(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(random.Random(0), 50_000),
        "<s> a </s><|endoftext|>",
        "a b",
        "a  b",
        " a b",
    ]
    rows = [*enumerate(texts), (0, "again"), (0, "again"), (None, "no id")]
    encode = load_reference_encoder(name)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")), False)
        for doc_id, text in rows
    )
    assert (
        collect_multiset(
            count_tokens(documents(spark, rows), SharedTokenizer(spark, name))
        )
        == expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache = Store(spark, str(tmp_path))
    tokenizer = SharedTokenizer(spark, COUNTING_TOKENIZER)

    def count_with_cache(texts, tokenizer=tokenizer):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), tokenizer, cache, normalise=trim
        )
        return [
            row.cached for row in counts_df.orderBy("doc_id").collect()
        ], cache.read("token_counts").count()

    assert count_with_cache([]) == ([], 0)
    assert count_with_cache(["a", " a ", "b", None, ""]) == ([False] * 5, 3)
    assert count_with_cache(["b ", "c", "c"]) == ([True, False, False], 4)
    assert count_with_cache(["a"], SharedTokenizer(spark, "byte_bpe_50k.json")) == (
        [False],
        5,
    )


def test_cache_hits_are_filtered_out_before_shuffle(spark):
    texts_df = (
        spark.range(5000)
        .selectExpr("id DIV 2 AS digest", "string(id DIV 2) AS text")
        .dropDuplicates(["digest"])
    )
    large_cache_df = spark.range(3, 5_000_000).selectExpr(
        "id AS digest", "1L AS n_tokens"
    )
    hits_df, misses_df = lookup_cached_counts(texts_df, large_cache_df)
    assert hits_df.count() == 2497 and sorted(
        row.text for row in misses_df.collect()
    ) == ["0", "1", "2"]
    plan = misses_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")
