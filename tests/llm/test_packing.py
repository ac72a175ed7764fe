"""Check that packing round-trips token ids exactly and respects the token, segment and loss-token limits."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cytoloom.llm.packing import (
    SequenceLimits,
    dot_product_bins,
    pack_conversations,
    pack_documents,
)
from cytoloom.llm.queries import PACKING_TOKENIZER, packing_manifest
from cytoloom.llm.tokenizing import SharedTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer(spark, PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER))
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def validate_and_count_sequences(segments, limits: SequenceLimits) -> int:
    """Assert that every sequence is contiguous and within the limits, and return the sequence count."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert (
            np.sum(
                [(segment.length, 1, segment.loss_tokens) for segment in sequence],
                axis=0,
            )
            <= limits
        ).all()
    return len(sequences)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "  ", "\n", "'s", "\x1c", "\u0085", "<|endoftext|>"])
    ).map("".join)
)
def test_fast_encoder_matches_reference_tokenizer(tokenizer, ids_of, text):
    assert tokenizer.encoder()(text).tolist() == ids_of(text)[:-1]


def test_bin_packing_pairs_items_with_complementary_demands():
    demands = np.array([[8, 8, 2, 2], [2, 2, 8, 8]], float)
    assert sorted(map(sorted, dot_product_bins(demands, np.array([10.0, 10.0])))) == [
        [0, 2],
        [1, 3],
    ]


def test_packs_every_token_exactly_once_with_little_padding(spark, ids_of):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        " a" * 2047,
        " a" * 2048,
        "a<|endoftext|>b",
        " " * 1_100_000 + "a",
    ]
    texts += [
        generate_text(rng, int(rng.lognormvariate(3.5, 1.2))) for _ in range(5000)
    ]
    segments = packing_manifest(documents(spark, enumerate(texts), 2)).collect()
    expected = list(map(ids_of, texts))
    packed_lengths = [0] * len(texts)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_lengths[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.start : segment.start + segment.length], "<u4")
        )
        packed_lengths[segment.doc_id] += segment.length
    assert packed_lengths == list(map(len, expected))
    assert sum(packed_lengths) > 0.99 * 2048 * validate_and_count_sequences(
        segments, SequenceLimits()
    )


def test_packs_duplicate_rows_and_rows_with_null_ids(spark, tokenizer, ids_of):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)]
    limits = SequenceLimits(8, 2, 8)
    segments = pack_documents(documents(spark, rows, 1), tokenizer, limits).collect()
    actual = Counter(
        (segment.example_id, *np.frombuffer(segment.ids, "<u4")) for segment in segments
    )
    assert actual == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)
    assert validate_and_count_sequences(segments, limits) == 3
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_preserves_conversation_turns_and_loss_masks(spark, tokenizer, ids_of):
    # The chat turns are synthetic test data.
    rng = random.Random(1)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    turns = [
        (
            conv_id,
            turn,
            ["user", "assistant"][turn % 2],
            generate_text(rng, rng.randint(0, 25)),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 6))
    ]
    turns += [
        (200, 0, None, "hello"),
        (200, 1, "assistant", None),
        (201, None, "user", "y"),
        (None, 0, "user", "x"),
    ]
    df = spark.createDataFrame(
        turns[::-1] + turns[:3], "conv_id long, turn int, role string, text string"
    )
    segments = pack_conversations(
        with_conflicting_columns(df), tokenizer, limits
    ).collect()
    validate_and_count_sequences(segments, limits)

    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [(token, role == "assistant") for token in ids_of(text)]
    for segment in sorted(segments, key=lambda segment: segment.start):
        mask = np.unpackbits(np.frombuffer(segment.loss_mask, np.uint8))
        assert mask.sum() == segment.loss_tokens
        actual[segment.example_id] += zip(
            np.frombuffer(segment.ids, "<u4").tolist(), mask.astype(bool).tolist()
        )
    assert actual == expected


def test_splits_conversation_with_duplicate_turn_numbers_into_bounded_examples(
    spark, tokenizer, ids_of
):
    # The chat turns are synthetic test data.
    turns = [(7, i % 3, "user", f"line {i}") for i in range(3000)]
    df = spark.createDataFrame(
        turns + turns[:500], "conv_id long, turn int, role string, text string"
    )
    segments = pack_conversations(df, tokenizer, max_turns=50).collect()
    examples = [np.frombuffer(segment.ids, "<u4") for segment in segments]
    assert all(segment.length == segment.example_tokens for segment in segments)
    assert max(np.count_nonzero(ids == 1) for ids in examples) <= 100
    actual = Counter(
        tuple(turn)
        for ids in examples
        for turn in np.split(ids, np.flatnonzero(ids == 1)[:-1] + 1)
    )
    assert actual == Counter(tuple(ids_of(text)) for *_, text in turns)
    assert pack_conversations(df.limit(0), tokenizer).isEmpty()
