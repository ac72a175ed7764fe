"""Check mixing targets against hand-computed values and positions against numerically integrated schedules."""

import random

import numpy as np
import pytest

from cytoloom.llm.curriculum import (
    measure_documents,
    mix_documents,
    plan_mix,
    assign_round_robin_schedules,
    build_training_order,
)
from cytoloom.session import changed_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_multiset, documents, words_of


def sources(spark, sizes: dict, partitions: int = 3):
    rows = [
        (source, "w " * 10) for source, size in sizes.items() for _ in range(size // 10)
    ]
    return documents(
        spark,
        [(doc_id, text, None, source) for doc_id, (source, text) in enumerate(rows)],
        partitions,
    )


def make_schedules(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights 3, 1, 2, 3 split a 15,000-word budget. "B" hits its cap immediately; in the second corpus, the null source follows.
    docs = sources(spark, {"B": 1000, "a": 3500, "é": 2200, None: 3300})
    totals = (
        plan_mix(measure_documents(docs), assign_round_robin_schedules(docs))
        .groupBy("source", "target")
        .sum("taken")
    )
    actual = {
        source: (round(target, 3), taken) for source, target, taken in totals.collect()
    }
    assert actual == {
        "B": (2000, 2000),
        "a": (2166.667, 2167),
        "é": (4333.333, 4333),
        None: (6500, 6500),
    }

    docs = sources(spark, {"B": 1000, "a": 3500, "é": 2500, None: 3000})
    targets = dict(
        plan_mix(measure_documents(docs), assign_round_robin_schedules(docs))
        .select("source", "target")
        .distinct()
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 2000, "a": 7000 / 3, "é": 14000 / 3, None: 6000}
    )


def test_source_progress_matches_schedule_integral(spark):
    weights = {"early": [4.0, 0.0, 0.0], "late": [0.0, 0.0, 1.0, 4.0], "level": [1.0]}
    docs = sources(spark, dict.fromkeys(weights, 5000) | {"unlisted": 100})
    stream = build_training_order(
        plan_mix(measure_documents(docs, ["source"]), make_schedules(spark, **weights))
    ).collect()
    assert [entry.position for entry in stream] == sorted(
        entry.position for entry in stream
    )
    assert {entry.row.source for entry in stream} == set(weights)

    times = np.linspace(0, 1, 20_001)
    for source, knots in weights.items():
        cumulative_weight = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(knots)), knots)
        )
        positions, word_counts = np.array(
            [entry[:2] for entry in stream if entry.row.source == source]
        ).T
        assert word_counts.sum() == 7550
        consumed_fraction = (
            np.cumsum(word_counts) - word_counts / 2
        ) / word_counts.sum()
        np.testing.assert_allclose(
            np.interp(positions, times, cumulative_weight / cumulative_weight[-1]),
            consumed_fraction,
            atol=5e-4,
        )


def test_plan_counts_all_words_in_edge_case_rows_and_is_partition_invariant(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *("w " * rng.randint(1, 4000) for _ in range(200)),
    ]
    ids = [rng.choice([i, 3, None]) for i in range(len(texts))]
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", "", None]))
        for doc_id, text in zip(ids, texts)
    ]
    rows += rows[-5:]

    def build_plan(partitions):
        docs = documents(spark, rows, partitions)
        plan = plan_mix(measure_documents(docs), assign_round_robin_schedules(docs))
        return plan.selectExpr("row.doc_id", "size", "taken", "string(uses)")

    actual = collect_multiset(build_plan(1))
    assert sorted(size for _, size, _, _ in actual.elements()) == sorted(
        len(words_of(row[1])) for row in rows
    )
    assert all(0 <= taken <= 2 * size for _, size, taken, _ in actual)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_multiset(build_plan(5)) == actual


def test_heavily_duplicated_row_is_spread_evenly_across_training(spark):
    docs = documents(
        spark, [(i * (i % 3 > 0), "w " * 10, None, "a") for i in range(3000)], 5
    )
    plan_rows = plan_mix(
        measure_documents(docs, ["doc_id"]), make_schedules(spark, a=[1.0]), budget=1.0
    ).collect()
    assert len({row.draw for row in plan_rows}) == len(plan_rows) == 3000
    bin_counts, _ = np.histogram(
        [row.uses[0].position for row in plan_rows if row.row.doc_id == 0], 10, (0, 1)
    )
    assert bin_counts.sum() == 1000 and 60 < bin_counts.min() <= bin_counts.max() < 140


def test_assigns_schedules_round_robin_across_partitions(spark):
    names = [f"s{i}" for i in range(300)]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        schedules = dict(
            assign_round_robin_schedules(
                sources(spark, dict.fromkeys([None, *names], 10)), [[3], [1], [2]]
            ).collect()
        )
    assert [schedules[name][0] for name in [*sorted(names), None]] == [
        3,
        1,
        2,
    ] * 100 + [3]


def test_mixing_upsamples_whole_rows(spark):
    docs = sources(spark, {"a": 1000, "b": 1000})
    mixed = mix_documents(docs, make_schedules(spark, a=[3.0], b=[1.0]))
    assert collect_multiset(mixed) == collect_multiset(docs) + collect_multiset(
        docs.filter("source = 'a'")
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_empty_or_blank_corpus(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(measure_documents(docs), assign_round_robin_schedules(docs))
    assert plan.select("target", "taken").collect() == [(0, 0)] * len(rows)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            measure_documents(sources(spark, {"a": 10})),
            make_schedules(spark, a=[1.0, -1.0]),
        )
