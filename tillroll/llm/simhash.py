"""Near-duplicate detection with SimHash, using BK-trees to search fingerprints by Hamming distance.

Fingerprints are deduplicated first, then bucketed into regions so that any two within the search radius share at least
one region. Oversized regions are hash-partitioned into shards. Executors build one BK-tree per shard and probe it with
the fingerprints of the same region, pruning branches by the triangle inequality. The search has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillroll.llm.clusters import compute_spanning_edges, with_component_minimum
from tillroll.llm.joins import (
    document_key,
    wrap_with_key,
    salted_join,
    join_document_results,
)
from tillroll.llm.tasks import (
    map_batches,
    get_shuffle_partitions,
    stored_result,
    apply_text_udf,
)
from tillroll.operators.sizing import broadcast_if_small
from tillroll.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 1024
_BITS = 64
_SEED = 42


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint zero and are matched like any other. ``component_id`` is null only if every id in the component is null.
    Duplicate rows are preserved.
    """
    return _find_duplicate_groups(
        documents, shingle_words, max_distance, shard_size
    ).selectExpr("key.doc_id", "fingerprint", "keeper.doc_id AS component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with all columns, choosing the smallest id."""
    canonical_keys = (
        _find_duplicate_groups(documents, shingle_words, max_distance, SHARD_SIZE)
        .filter("key = keeper")
        .select("key")
    )
    return (
        join_document_results(
            wrap_with_key(documents), canonical_keys.distinct(), "inner"
        )
        .dropDuplicates(["key"])
        .select("document.*")
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return apply_text_udf(lambda: compute_fingerprints, "bigint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


@stored_result
def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    fingerprints = materialize(
        documents.select(document_key(), fingerprint(shingle_words).alias("node"))
    )
    nulls_last = struct(isnull("key.doc_id").alias("unnamed"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(nulls_last).alias("first"))
    )
    components = with_component_minimum(
        nodes,
        find_similarity_edges(nodes.select("node"), max_distance, shard_size),
        "first",
    )
    return salted_join(fingerprints, components, "node").selectExpr(
        "key", "node AS fingerprint", "first.key AS keeper"
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same connected components as all pairs within ``max_distance``.

    Expects distinct fingerprints. Each shard probes its own tree locally. Trees in multi-shard regions are also sent to
    the region's other shards: by broadcast if their stored size is below the session's small-table threshold, otherwise
    by a shuffle join.
    """
    bucketed = _route_by_band_pairs(
        fingerprints.toDF("value"),
        max_distance,
        regions=2 * fingerprints.count() // shard_size + 1,
    )
    shard_counts = bucketed.groupBy("region").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    shards = (
        bucketed.join(
            broadcast_if_small(materialize(shard_counts.filter("shards > 1"))),
            "region",
            "left",
        )
        .groupBy("region", pmod(xxhash64("value", "region"), "shards").alias("shard"))
        .agg(collect_list("value").alias("values"))
    )
    tree_schema = "region bigint, shard bigint, values array<bigint>, parents array<int>, edges array<int>"
    trees = materialize(map_batches(shards, _build_trees, tree_schema))

    sharded_trees = materialize(trees.filter("shard IS NOT NULL"))
    probes = sharded_trees.selectExpr("region", "shard AS probing", "values AS probes")
    search_inputs = (
        sharded_trees.select("region", "shard")
        .join(probes.drop("probes"), "region")
        .filter("shard < probing")
        .join(probes, ["region", "probing"])
        .repartition(get_shuffle_partitions(trees), "region", "shard")
        .join(broadcast_if_small(sharded_trees), ["region", "shard"])
        .drop("probing")
        .unionByName(trees.withColumn("probes", col("values")))
    )
    return map_batches(
        search_inputs, partial(_search_trees, radius=max_distance), "a bigint, b bigint"
    ).distinct()


def _route_by_band_pairs(
    fingerprints: DataFrame, max_distance: int, regions: int
) -> DataFrame:
    """Assign each fingerprint to one region per pair of bands.

    With ``max_distance + 2`` bands, two fingerprints within ``max_distance`` match exactly in at least two bands.
    """
    num_bands = max_distance + 2
    masks = [
        sum(1 << bit for bit in range(_BITS) if bit % num_bands in pair)
        for pair in combinations(range(num_bands), 2)
    ]
    region_ids = [
        pmod(xxhash64(col("value").bitwiseAND(mask)), lit(regions))
        + pair_index * regions
        for pair_index, mask in enumerate(
            np.array(masks, np.uint64).view(np.int64).tolist()
        )
    ]
    return fingerprints.select(explode(array(*region_ids)).alias("region"), "value")


@dataclass(frozen=True)
class BKTree:
    """An array-backed BK-tree rooted at node 0. Node ``i`` is the child of ``parents[i]`` at distance ``edges[i]``."""

    values: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray) -> "BKTree":
        """Build the tree level by level: the first value to reach an empty child slot fills it and the rest descend."""
        parents = np.zeros(len(values), np.int32)
        edges = np.zeros(len(values), np.int32)
        pending = np.arange(1, len(values))
        while len(pending):
            edges[pending] = _hamming_distance(
                values[pending], values[parents[pending]]
            )
            slot_keys = parents[pending] * (_BITS + 1) + edges[pending]
            _, first_indices, slot_indices = np.unique(
                slot_keys, return_index=True, return_inverse=True
            )
            slot_nodes = pending[first_indices][slot_indices]
            has_collision = slot_nodes != pending
            pending = pending[has_collision]
            parents[pending] = slot_nodes[has_collision]
        return cls(values, parents, edges)

    def within(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, tree value) pairs with a Hamming distance of at most ``radius``, as two arrays."""
        children = np.zeros((len(self.values), _BITS + 1 + 2 * radius), np.int32)
        children[self.parents[1:], self.edges[1:] + radius] = np.arange(
            1, len(self.values)
        )
        edge_offsets = np.arange(2 * radius + 1)
        nodes = np.zeros(len(probes), np.int32)
        matches = [np.empty((2, 0), np.int64)]
        while len(probes):
            values = self.values[nodes]
            distance = _hamming_distance(probes, values)
            is_match = distance <= radius
            matches.append(np.stack([probes[is_match], values[is_match]]))
            next_nodes = children[nodes[:, None], distance[:, None] + edge_offsets]
            probe_indices, edge_indices = np.nonzero(next_nodes)
            probes = probes[probe_indices]
            nodes = next_nodes[probe_indices, edge_indices]
        return tuple(np.concatenate(matches, axis=1))


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.grow(shard.values.to_numpy()) for shard in batch["values"]]
        parents = pa.array([tree.parents for tree in trees], pa.list_(pa.int32()))
        edges = pa.array([tree.edges for tree in trees], pa.list_(pa.int32()))
        yield batch.append_column("parents", parents).append_column("edges", edges)


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spanning_edges = []
        for row in zip(
            *batch.select(["probes", "values", "parents", "edges"]).columns, strict=True
        ):
            probes, *tree_arrays = (cell.values.to_numpy() for cell in row)
            spanning_edges.append(
                compute_spanning_edges(*BKTree(*tree_arrays).within(probes, radius))
            )
        yield pa.record_batch(
            list(compute_spanning_edges(*np.concatenate(spanning_edges, axis=1))),
            ["a", "b"],
        )
