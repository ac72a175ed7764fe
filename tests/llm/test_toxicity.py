"""Test the linear-chain CRF against enumeration and the tagger on held-out documents. Toxic words are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from cytoloom.llm.crf import forward_backward
from cytoloom.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
)

TOXIC_WORDS = ["grumx", "fjordhog", "öffquex", "vyxling", "vyxlor", "vyxlash"]


def make_labelled_rows(n_rows: int, seed: int):
    rng = random.Random(seed)
    for doc_id in range(n_rows):
        words = generate_text(rng, rng.randint(10, 200)).split()
        for _ in range(rng.randint(1, 4) * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        yield doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), list(make_labelled_rows(900, 0))
    rows += [
        (900 + 6 * copy_idx, apply_random_edits(rng, rows[0][1], 1))
        for copy_idx in range(12)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-1, 1),
        (-2, 0),
    ]
    docs_df = documents(spark, [*rows, *rows[:5], (-1, None), (None, "grumx")])
    return fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng, coupling = np.random.default_rng(0), 1.7
    chains = [rng.normal(-1, 3, length) for length in rng.integers(1, 10, 60)]
    has_predecessor = np.concatenate([np.arange(len(chain)) > 0 for chain in chains])
    marginals = []
    pair_marginals = []
    log_partition = 0.0
    for chain in chains:
        tags = np.array(list(product([0, 1], repeat=len(chain))))
        both_tagged = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ chain + coupling * both_tagged.sum(axis=1))
        marginals += list(weights @ tags / weights.sum())
        pair_marginals += list(weights @ both_tagged / weights.sum())
        log_partition += np.log(weights.sum())
    posterior = forward_backward(np.concatenate(chains), coupling, has_predecessor)
    np.testing.assert_allclose(posterior.marginals, marginals)
    np.testing.assert_allclose(
        posterior.pair_marginals()[has_predecessor[1:]], pair_marginals
    )
    assert posterior.log_partition() == pytest.approx(log_partition)


def test_classifies_held_out_documents_and_tags_only_toxic_words(spark, model):
    texts = dict(make_labelled_rows(600, 1))
    docs_df = documents(spark, texts.items())
    for doc_id, score, spans in score_toxicity(docs_df, model).collect():
        assert (score >= 0.5) == (doc_id % 6 == 0)
        tagged_words = " ".join(
            texts[doc_id][span.start : span.end] for span in spans
        ).split()
        assert tagged_words == [
            word for word in texts[doc_id].split() if word in TOXIC_WORDS
        ]
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(
        docs_df.filter("doc_id % 6 != 0")
    )


def test_spans_use_code_point_offsets_at_end_of_long_text(spark, model):
    clean_text = "😀 " + generate_text(random.Random(2), 150_000)
    rows = [(0, clean_text), (1, f"{clean_text} “ÖFFQUEX”, Grumx!")]
    clean_row, toxic_row = (
        score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (
        clean_row.spans == []
        and clean_row.score < 0.1
        and toxic_row.score > clean_row.score
    )
    assert [rows[1][1][span.start : span.end] for span in toxic_row.spans] == [
        "ÖFFQUEX”, Grumx"
    ]


def test_edge_case_texts_are_non_toxic(spark, model):
    scored_rows = score_toxicity(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], 20), model
    ).collect()
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.1 and row.spans == [] for row in scored_rows
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_learns_context_dependent_toxicity_from_span_annotations(spark):
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(200):
        prefix = f"{generate_text(rng, 10)} sack {generate_text(rng, 10)} "
        phrase = "grumx sack" * (doc_id % 2)
        rows.append((doc_id, f"{prefix}{phrase} {generate_text(rng, 5)}"))
        labels.append(
            (
                doc_id,
                doc_id % 2,
                [(len(prefix), len(prefix) + len(phrase))] * (doc_id % 2),
            )
        )
    labels = spark.createDataFrame(
        labels, "doc_id long, toxic int, spans array<struct<start long, end long>>"
    )
    model = fit_toxicity_model(documents(spark, rows), labels)
    (span,) = (
        score_toxicity(documents(spark, [(0, "a sack for a grumx sack here")]), model)
        .first()
        .spans
    )
    assert (span.start, span.end) == (13, 23)


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_drops_no_documents_without_toxic_labels(spark, labels):
    docs_df = documents(spark, [(0, "grumx")])
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity_model(
                docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
            ),
        ).count()
        == 1
    )
