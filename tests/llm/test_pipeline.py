"""Test the five pipeline stages on a corpus with injected toxic and duplicate rows. The text and toxic term are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from cytoloom.llm.frames import stored
from tests.llm.corpora import (
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
    write_corpus,
)


def test_each_stage_removes_only_its_injected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (i, generate_text(rng, 80), None, ["a", "b", None][i % 3]) for i in range(150)
    ]
    clean += [
        (150, None, None, "a"),
        (151, generate_text(rng, 3000), "en", "b"),
        (None, generate_text(rng, 80), None, "a"),
    ]
    toxic = [
        (
            200 + i,
            f"{generate_text(rng, 30)} grumx {generate_text(rng, 30)} grumx",
            "en",
            "a",
        )
        for i in range(30)
    ]
    exact_duplicates = [(300, clean[0][1].replace(" ", "\n")), (301, ""), clean[1]]
    near_duplicates = [
        (400, apply_random_edits(rng, clean[2][1], 1) + " more"),
        (401, apply_random_edits(rng, clean[151][1], 20)),
    ]
    rows = clean + toxic + exact_duplicates + near_duplicates
    corpus_dir = write_corpus(
        tmp_path, rows, {row[0]: int(row in toxic) for row in clean[:120] + toxic[:25]}
    )

    docs = documents(spark, rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, corpus_dir))
    expected_by_stage = {
        "toxicity": clean + exact_duplicates + near_duplicates,
        "exact_dedup": clean + near_duplicates,
        "near_dedup": clean,
    }
    for name, expected in expected_by_stage.items():
        assert collect_multiset(results[name]) == collect_multiset(
            documents(spark, expected)
        ), name

    mixed = collect_multiset(results["mixing"])
    assert (
        mixed.keys() <= collect_multiset(results["near_dedup"]).keys()
        and max(mixed.values()) == 2
    )
    n_mixed_words, n_clean_words = (
        sum(len(words_of(row[1])) for row in corpus)
        for corpus in (mixed.elements(), clean)
    )
    assert abs(n_mixed_words - 1.5 * n_clean_words) <= 3000 / 2
    assert collect_multiset(
        results["packing"].filter("start = 0"), "doc_id"
    ) == Counter(row[:1] for row in mixed.elements())


def test_packing_keeps_curriculum_phases_separate(spark):
    docs = documents(spark, [(doc_id, "a few words") for doc_id in range(90)])
    segments = corpus_pipeline.pack_sequences(
        spark, stored(docs.repartitionByRange(3, "doc_id")).coalesce(1), ""
    )
    sorted_segments = segments.orderBy("doc_id").collect()
    assert [segment.phase for segment in sorted_segments] == [0] * 30 + [1] * 30 + [
        2
    ] * 30
    assert len({segment.sequence_id for segment in sorted_segments}) == 3
    assert collect_multiset(
        corpus_pipeline.pack_sequences(spark, docs, ""), "phase"
    ) == {(0,): 90}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    segments = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))
    assert segments.isEmpty() and "sequence_id" in segments.columns
