"""Test tiled cosine similarity search against the full pairwise similarity matrix."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import count_by_columns
from tillroll.llm import embeddings

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"0 AS {name}" for name in ("vector", "node", "n_links"))
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_link_counts_and_components_match_brute_force_across_many_tiles(cluster_like):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16)) * np.linspace(2, 0.3, 16)
    matrix = centroids[rng.integers(40, size=700)] + rng.normal(
        scale=0.4, size=(700, 16)
    )
    matrix = np.concatenate([matrix, matrix[:1].repeat(300, axis=0), matrix[:50] * 3])
    labels = rng.integers(2, size=len(matrix))

    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(matrix))
    for _ in range(30):
        component_ids = np.where(adjacency, component_ids, len(matrix)).min(axis=1)
    expected = Counter(
        zip(
            range(len(matrix)),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            strict=True,
        )
    )

    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist(), strict=True))
    result_df = embeddings.near_duplicates(
        make_embeddings_df(cluster_like, rows), tile_rows=40
    )
    assert count_by_columns(result_df, "vec_id", "n_links", "component_id") == expected


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    expected_singletons = Counter((row[0], 0, row[0]) for row in rows)
    rows += [
        (31, [1e300, 1e300], 1),
        (31, [1e300, 1e300], 1),
        (30, [1e-300, 1.1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(40, [2.0], 1), (41, [5.0], 1)]
    expected_linked = Counter(
        {
            (31, 3, 30): 2,
            (30, 3, 30): 1,
            (None, 3, 30): 1,
            (40, 1, 40): 1,
            (41, 1, 40): 1,
        }
    )
    result_df = embeddings.near_duplicates(make_embeddings_df(spark, rows))
    assert (
        count_by_columns(result_df, "vec_id", "n_links", "component_id")
        == expected_singletons + expected_linked
    )


def test_similarity_bound_prunes_all_rows_except_the_similar_pair():
    a, b = (
        l2_normalize(np.random.default_rng(seed).normal(size=(200, 64)))
        for seed in (1, 2)
    )
    b[17] = a[5]
    assert [
        indices.tolist() for indices in embeddings.find_candidate_rows(a, b, 0.93)
    ] == [[5], [17]]


def test_first_principal_axis_aligns_with_dominant_dimension(spark):
    matrix = np.random.default_rng(3).normal(size=(200, 4)) * [1, 1, 30, 1]
    axes = embeddings.compute_principal_axes(
        spark.createDataFrame(pa.table({"vector": matrix.tolist()}))
    )
    assert abs(axes[2, 0]) > 0.99
    assert np.allclose(axes.T @ axes, np.eye(4))
