"""Test spherical cap filters against exhaustive enumeration, and similarity links against all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import connected_components, least, with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillhouse.llm.embedding_dedup import cluster_embeddings
from tillhouse.llm.product_codes import CapFilters, list_decode, normalize_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_matches_brute_force():
    scores = CapFilters(6, 1).block_scores(
        normalize_rows(np.random.default_rng(0).standard_normal((50, 10))), 0
    )
    first, second, third = scores
    totals = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    ).reshape(50, -1)
    expected = np.nonzero(
        (totals >= 2.2) | (totals == totals.max(axis=1, keepdims=True))
    )
    assert np.array_equal(list_decode(scores, 2.2), expected)


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(3, 100), (64, 5000), (64, 10**6), (300, 5000)]
)
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    dimensions, vectors
):
    rng = np.random.default_rng(7)
    filters = CapFilters.sized_for(vectors, 0.93, 0.999)
    unit_vectors = normalize_rows(rng.standard_normal((2000, dimensions)))

    def compute_collision_rate(paired_vectors: np.ndarray) -> float:
        return len(
            {
                row
                for row, _ in set(zip(*filters.decode(unit_vectors)))
                & set(zip(*filters.decode(paired_vectors)))
            }
        ) / len(unit_vectors)

    assert (
        compute_collision_rate(make_vectors_at_cosine(unit_vectors, 0.93, rng)) >= 0.99
    )
    assert (
        dimensions == 3
        or compute_collision_rate(np.roll(unit_vectors, 1, axis=0)) <= 0.01
    )


def test_links_and_components_match_brute_force(spark, spread_out):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((200, 32)))
    dense_cluster = np.vstack(
        [
            make_vectors_at_cosine(np.repeat(base_vectors[:1], 60, axis=0), cosine, rng)
            for cosine in (0.96, 0.985, 0.999)
        ]
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.95, rng))
    near_threshold = make_vectors_at_cosine(
        base_vectors[2:12], 0.930001, rng
    ), make_vectors_at_cosine(base_vectors[12:22], 0.929999, rng)
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            *chain,
            *near_threshold,
            base_vectors[30:32] * 1e300,
            np.repeat(base_vectors[40:41], 99, axis=0),
        ]
    )
    rows = [
        (int(vec_id), vector, 0)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors.tolist())
    ]
    rows += [
        (1000, base_vectors[0].tolist(), 1),
        (1001, [1.0, 0.0], 0),
        (1002, [2.0, -0.0], 0),
        (1003, [1.0], 0),
    ]
    rows += [
        rows[50],
        (None, base_vectors[51].tolist(), 0),
        (None, [0.0, 0.0, 1.0], 0),
        (1001, [0.0, 1.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singleton_rows = [
        (2000 + n, vector, 0) for n, vector in enumerate(invalid_vectors)
    ] + [(3000, [1.0, 0.0], None)] * 2

    unit_vectors = [normalize_rows(np.array([vector]))[0] for _, vector, _ in rows]
    same_label_pairs = [
        (a, b) for a in range(len(rows)) for b in range(a) if rows[a][2] == rows[b][2]
    ]
    edges = [
        (a, b)
        for a, b in same_label_pairs
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degree = np.bincount(np.ravel(edges), minlength=len(rows))
    components = connected_components(len(rows), edges)
    component_ids = [
        least(rows[member][0] for member in components[n]) for n in range(len(rows))
    ]
    expected = [
        (row[0], degree[n], component_ids[n], row[0] == component_ids[n])
        for n, row in enumerate(rows)
    ]

    embeddings_df = with_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows + singleton_rows)
    )
    result_df = cluster_embeddings(embeddings_df, 0.93, recall=1 - 1e-9, part_size=40)
    assert collect_sorted_rows(result_df) == sort_rows(
        expected + [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows]
    )


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark):
    """The cluster has 200 million pairs, most of which share dozens of filters."""
    embedding_expr = "transform(sequence(1, 16), place -> sin(place) + hash(id, place) / 1e11) AS embedding"
    result_df = cluster_embeddings(
        spark.range(20_000).selectExpr("id AS vec_id", embedding_expr, "0 AS label"),
        0.93,
    )
    assert collect_sorted_rows(
        result_df.groupBy("n_links", "component_id").count()
    ) == [(19_999, 0, 20_000)]


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, []), 0.93).collect() == []
    )
