"""Test connected components against a reference union-find implementation."""

import random
from collections import Counter

import pytest

from cytoloom.operators import components
from cytoloom.plans.laboratory import linked_subjects_job
from cytoloom.session import changed_settings
from tests.support import run_sql


def reference_component_roots(edges) -> dict:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        if edge[0] != edge[1]:
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def test_subjects_are_linked_transitively_by_shared_samples(spark, data_dir):
    first_subject_by_sample, edges = {}, []
    for row in run_sql(data_dir, "SELECT sample, subject FROM sheet_rows").to_pylist():
        if all((key or "").strip() for key in row.values()):
            edges.append(
                (
                    row["subject"],
                    first_subject_by_sample.setdefault(row["sample"], row["subject"]),
                )
            )
    roots = reference_component_roots(edges)
    component_sizes = Counter(roots.values())
    expected = sorted(
        (subject, root, component_sizes[root]) for subject, root in roots.items()
    )
    assert (
        sorted(map(tuple, linked_subjects_job(spark, data_dir).collect())) == expected
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chains_and_hubs_across_tasks_converge_in_few_iterations(
    spark, monkeypatch, shuffled
):
    rng = random.Random(0)
    chain = rng.sample(range(3000), 3000) if shuffled else list(range(3000))
    edges = [
        *zip(chain, chain[1:]),
        *((9000, spoke) for spoke in range(5000, 7000)),
        (1, 1),
        (-5, -5),
    ]
    edges += [
        (rng.randrange(10_000, 11_000), rng.randrange(10_000, 11_000))
        for _ in range(450)
    ]
    calls = []
    original_large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges_df: calls.append(1) or original_large_star(edges_df),
    )
    monkeypatch.setattr(components, "_EDGES_PER_TASK", 500)

    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = components.connected_components(
            spark.createDataFrame(edges, "a int, b int")
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_component_roots(edges).items()
    )
    assert 1 < len(calls) <= 12
