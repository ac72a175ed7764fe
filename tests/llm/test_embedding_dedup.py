"""Check list decoding against a scan of all filter directions, and links against all-pairs cosine similarity."""

from collections import Counter
from functools import reduce

import numpy as np
import pytest

from cytoloom.llm.embedding_dedup import find_near_duplicate_vectors
from cytoloom.llm.product_code import ProductCode
from tests.llm.corpora import (
    collect_multiset,
    reference_connected_components,
    with_conflicting_columns,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_conflicting_columns(df)


def test_decode_returns_exactly_the_directions_above_threshold():
    code = ProductCode(20, 3, 16, 10, 0)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 20)))
    decoded = code.decode(vectors)
    for terms, actual in zip(code.terms(vectors).swapaxes(0, 1), decoded):
        dot_products = reduce(np.add.outer, terms).ravel()
        assert sorted(actual) == list(
            np.flatnonzero(dot_products >= min(code.height, np.sort(dot_products)[-10]))
        )
    assert max(map(len, decoded)) > 10


@pytest.mark.parametrize("dimension", [64, 384])
def test_finds_pairs_just_above_threshold_and_none_below(spark, dimension):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1500, dimension)))
    perturbed = make_vectors_at_cosine(
        rng, originals, np.where(np.arange(1500) < 1000, 0.980001, 0.979999)[:, None]
    )
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([originals, 3 * perturbed]).tolist())
    ]
    duplicates = (
        find_near_duplicate_vectors(embeddings(spark, rows))
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 1500 < 1000 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) > 0.98 * 1000


def test_links_in_dense_clusters_are_counted_once_across_filters_and_tiles(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(
        l2_normalize(rng.normal(size=(60, 32))), [300, 40, *[4] * 58], axis=0
    )
    vectors = make_vectors_at_cosine(rng, centres, 0.997)
    vectors = rng.permutation(np.vstack([vectors, vectors[::7], vectors[[0] * 30]]))
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = embeddings(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    expected = Counter(
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    )
    assert collect_multiset(find_near_duplicate_vectors(df, tile_size=64)) == expected


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [float("-inf"), 1.0],
    ]
    rows = [(100 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (8, [1.0, 2.0], None),
        (9, [1.0, 2.0], None),
        (10, [1.0, 2.0, 0.0], 0),
        (11, [1.0, 2.0], 1),
    ]
    expected = Counter((row[0], 0, row[0], True) for row in rows)
    rows += [
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
        (3, [1e-300, 2e-300], 0),
    ]
    expected += Counter(
        [
            (1, 3, 1, True),
            (2, 3, 1, False),
            (3, 3, 1, False),
            (3, 3, 1, False),
            (None, 0, None, True),
        ]
    )
    assert (
        collect_multiset(
            find_near_duplicate_vectors(
                embeddings(spark, [*rows, (None, [1.0, 2.0], 0)])
            )
        )
        == expected
    )
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()
