"""Test SimHash clusters against reference fingerprints and brute-force Hamming distances."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    count_by_columns,
)
from tillroll.llm import simhash


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def find_pairs_within_radius(values, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def crowd(rng: Random, size: int) -> list[int]:
    """Generate signed 64-bit fingerprints, most within a small Hamming distance of each other."""
    centre = rng.getrandbits(64)
    neighbours = {
        centre ^ sum(1 << 3 * bit for bit in rng.sample(range(22), rng.randint(0, 6)))
        for _ in range(size)
    }
    return [
        value - 2**63
        for value in neighbours | {rng.getrandbits(64) for _ in range(size // 3)}
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    texts = [prose(rng, 400).split() for _ in range(6)]
    edited_texts = [
        " ".join([*text[:i], "edit", *text[i + 1 :]])
        for text in texts
        for i in rng.sample(range(400), 8)
    ]
    short_texts = ["One", "ONE", "one two", "Één twee", "één twee", "a a a a b"]
    return [
        *enumerate([*edited_texts, *short_texts, *[edited_texts[0].upper()] * 40]),
        *make_edge_case_rows(3_000),
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.array(crowd(Random(radius), 300))
    tree = simhash.BKTree.grow(values[::2])
    assert (
        len(set(zip(tree.parents[1:], tree.edges[1:], strict=True)))
        == len(tree.values) - 1
    )
    expected = {
        (a, b)
        for a in values
        for b in values[::2]
        if (int(a ^ b) % 2**64).bit_count() <= radius
    }
    assert set(zip(*tree.within(values, radius), strict=True)) == expected


@pytest.mark.parametrize(("session", "radius"), [("spark", 2), ("cluster_like", 3)])
def test_dense_clusters_preserve_connectivity_with_and_without_broadcast(
    request, session, radius
):
    values = crowd(Random(4), 600)
    fingerprints_df = request.getfixturevalue(session).createDataFrame(
        pa.table({"value": values})
    )
    edges = simhash.find_similarity_edges(
        fingerprints_df, radius, shard_size=16
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_near_duplicate_clusters_match_brute_force(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    assert find_pairs_within_radius(fingerprints, 2)
    components = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    expected = Counter(
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    )
    result_rows = simhash.find_near_duplicates(documents(spark, rows)).collect()
    assert (
        Counter(
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in result_rows
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (4, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (None, "a b c"),
        (None, "x y"),
        (None, "X Y"),
        (8, None),
        (9, ""),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert count_by_columns(deduplicated_df, "doc_id", "lower(text)") == {
        (2, "a b c"): 1,
        (None, "x y"): 1,
        (8, None): 1,
    }
    assert_columns_preserved(deduplicated_df, input_df)
