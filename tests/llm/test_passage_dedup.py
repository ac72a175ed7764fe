"""Check sparse suffix array deduplication against a brute-force index of every word window."""

import random
import re
from collections import defaultdict

import pytest

from cytoloom.llm import passage_dedup
from cytoloom.llm.passage_dedup import remove_repeated_passages
from cytoloom.llm.sparse_suffixes import SparseSuffixes
from cytoloom.llm.words import Words
from cytoloom.session import changed_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)


def reference_passage_dedup(texts, min_words):
    window_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - min_words + 1):
            window_index[tuple(words[start : start + min_words])].append(
                (doc_id, start)
            )
    for occurrences in window_index.values():
        for positions_by_doc, selected in (
            (repeated, occurrences * (len(occurrences) > 1)),
            (removed, occurrences[1:]),
        ):
            for doc_id, start in selected:
                positions_by_doc[doc_id].update(range(start, start + min_words))
    for doc_id, text in enumerate(texts):
        words, removed_positions = (
            list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")),
            removed[doc_id],
        )
        starts = [
            words[i].start()
            for i in sorted(removed_positions)
            if i - 1 not in removed_positions
        ]
        ends = [
            words[i].end()
            for i in sorted(removed_positions)
            if i + 1 not in removed_positions
        ]
        remaining_text = text and "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, None])
        )
        yield doc_id, len(words), len(repeated[doc_id]), len(removed_positions), list(
            zip(starts, ends)
        ), remaining_text


def make_varied_texts():
    rng, texts = random.Random(0), EDGE_CASE_TEXTS * 2
    source_words = generate_text(rng, 400).split()
    for _ in range(150):
        start = rng.randrange(300)
        passage = rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.choice([20, 49, 50, 51, 70, 100])]
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 60))} {passage} {generate_text(rng, rng.randint(0, 60))}"
        )
    for length in (49, 50, 51) * 10:
        passage = generate_text(rng, length)
        texts += [
            f"{generate_text(rng, 40)} left {passage} right",
            f"{passage} 😀 {generate_text(rng, 40)}",
        ]
    long_text = generate_text(rng, 90_000)
    repeated_passage = generate_text(rng, 60)
    texts += [
        long_text,
        apply_random_edits(rng, long_text[-20_000:], 30),
        f"{repeated_passage} and {repeated_passage}",
        "la " * 300,
        "ti ta " * 100,
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("min_words", "lane_size"), [(50, 4096), (50, 3), (7, 20)])
def test_removes_exactly_the_repeated_windows(spark, min_words, lane_size):
    texts = make_varied_texts()
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = remove_repeated_passages(
            documents(spark, enumerate(texts)), min_words, lane_size
        ).collect()
    assert sorted(map(tuple, actual)) == list(reference_passage_dedup(texts, min_words))


def test_suffix_sampling_is_sparse():
    sampled_suffixes, _, _ = SparseSuffixes(50).choose(
        Words([generate_text(random.Random(1), 10_000).encode()])
    )
    assert len(sampled_suffixes) < 10_000 / 14


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(random.Random(2), 60)
    rows = [(None, text), (5, text), (5, text), (6, text), (6, "other text")]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in actual] == [
        (None, ""),
        (5, text),
        (5, text),
        (6, ""),
        (6, "other text"),
    ]


def test_heavily_duplicated_row_does_not_skew_buckets(spark, monkeypatch):
    def spy_compare(suffixes, sparse):
        bucket_sizes.extend(collect_multiset(suffixes, "head", "lane").values())
        return original_compare(suffixes, sparse)

    original_compare = passage_dedup._compare
    bucket_sizes = []
    text = generate_text(random.Random(3), 80)
    monkeypatch.setattr(passage_dedup, "_compare", spy_compare)
    actual = remove_repeated_passages(
        documents(spark, [(1, text)] * 2000 + [(2, f"{text} more")]), lane_size=16
    )
    assert collect_multiset(actual, "doc_id", "repeated_words", "removed_words") == {
        (1, 80, 0): 2000,
        (2, 80, 80): 1,
    }
    assert max(bucket_sizes) <= 2


@pytest.mark.parametrize("texts", [[], [None], ["short"]])
def test_input_without_passages_is_unchanged(spark, texts):
    assert [
        row.text
        for row in remove_repeated_passages(
            documents(spark, enumerate(texts))
        ).collect()
    ] == texts
