"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cytoloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
    reference_connected_components,
    words_of,
)


def shingles(text, length):
    words = words_of((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def make_varied_rows():
    rng, texts = random.Random(1), EDGE_CASE_TEXTS * 2
    boilerplate = generate_text(rng, 30)
    for _ in range(40):
        original = edited = generate_text(
            rng, rng.choice([6, 12, 40, 150])
        ) + f" {boilerplate}" * rng.randint(0, 1)
        texts += [original, original.upper().replace("É", "é").replace(" ", "\n ")]
        for _ in range(rng.randint(0, 6)):
            edited = apply_random_edits(rng, edited + " tail", rng.randint(1, 4))
            texts += [edited, apply_random_edits(rng, original, rng.randint(1, 5))]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 90))) for _ in range(60)]
    long_text = generate_text(rng, 60_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 900),
        long_text[:1000] + generate_text(rng, 60_000),
    ]
    texts += ["t1 t2 t3 t4 t5 t6 t7", "t1 t2 t3 t4 t5 t6 t7 t8"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, *rows[40:44], (None, texts[50]), (None, None), (7, texts[60])]


@pytest.mark.parametrize(("length", "percent"), [(5, 75), (2, 40)])
def test_components_and_links_match_brute_force(spark, length, percent):
    rows = [(doc_id, shingles(text, length)) for doc_id, text in make_varied_rows()]
    rows_with_id = [row for row in rows if row[0] is not None]
    links = [
        (a, b)
        for (a, left), (b, right) in combinations(rows_with_id, 2)
        if meets_jaccard_threshold(left, right, percent)
    ]
    roots = reference_connected_components(dict(rows_with_id), links)
    join = JaccardJoin(documents(spark, make_varied_rows()), length, percent)
    expected = Counter(
        (doc_id, len(shingle_set), roots.get(doc_id)) for doc_id, shingle_set in rows
    )
    assert (
        collect_multiset(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )

    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(rows_with_id, key=lambda row: -row[0])
    }
    pairs = [
        (left, right)
        for left, right in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(left, right, percent)
    ]
    expected = Counter(
        (*sorted([canonical_ids[left], canonical_ids[right]]), len(left & right))
        for left, right in pairs
    )
    assert collect_multiset(join.links(), "doc_id", "other_id", "n_common") == expected
    assert join.prefixes.select("matches").distinct().count() > 2


def test_large_near_duplicate_cluster_needs_few_verifications(spark, monkeypatch):
    rng = random.Random(2)
    original = generate_text(rng, 150)
    docs = documents(
        spark,
        enumerate(
            apply_random_edits(rng, original, rng.randint(1, 2)) for _ in range(1500)
        ),
    )
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def spy_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    assert collect_multiset(
        drop_near_duplicates(docs.union(docs.filter("doc_id = 0")))
    ) == collect_multiset(docs.filter("doc_id = 0"))
    assert sum(candidate_counts) < 10 * 1500


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
