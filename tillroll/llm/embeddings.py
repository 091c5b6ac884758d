"""Exact near-duplicate search over embeddings by cosine similarity, using tiled comparison along principal axes.

Vectors are rotated so that the highest-energy axes come first. Two tiles are multiplied a few leading dimensions at a
time. The contribution of the remaining dimensions is bounded by the product of the suffix norms, so a vector is pruned
as soon as none of its pairs can reach the threshold. Tiles group vectors that are close along the leading axes, and
tiles that are far apart on those axes are never compared. The savings depend on the data: for isotropic vectors the
work remains quadratic within a group, although the size of each task is bounded.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.clusters import compute_spanning_edges, with_component_minimum
from tillroll.llm.joins import assign_sorted_blocks, salted_join
from tillroll.llm.tasks import map_batches, stored_result
from tillroll.sources.tables import materialize

MIN_COSINE = 0.93
TILE_ROWS = 4096
MAX_ROTATED_DIMENSIONS = 2048
_PANEL_ROWS = 512
_AXIS_FRACTIONS = (0, 1 / 4, 3 / 8, 1 / 2, 3 / 4)
_LEADING_COLUMNS = ("lead_0", "lead_1", "lead_2", "lead_3")
_ROUNDING_TOLERANCE = 1e-9


@stored_result
def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``vec_id``, match count (``n_links``) and the smallest id in its connected component.

    Two rows match if their ``embedding`` values have the same dimension and a double-precision cosine similarity of at
    least ``min_cosine``. If ``within`` is set, they must also share a non-null value in that column. Vectors that are
    null, empty or zero, or contain a null or non-finite element, never match. Duplicate rows match each other.
    ``component_id`` is null only if no row in the component has an id. Empty input yields no rows, and other columns
    are ignored.
    """
    label = col(within) if within else lit(0)
    df = vectors.select(
        "vec_id",
        label.alias("label"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = expr(
        "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    digest = struct(xxhash64("label", "vector"), xxhash64(reverse("vector"), "label"))
    df = df.withColumn("digest", when(is_valid, digest))
    id_digests = materialize(df.select("vec_id", "digest"))
    distinct_df = materialize(
        df.filter(is_valid)
        .groupBy(
            "digest", struct("label", size("vector").alias("dimensions")).alias("group")
        )
        .agg(
            F.first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("component_id"),
        )
    )

    axes = compute_principal_axes(distinct_df)
    radius = math.sqrt(max(2 - 2 * min_cosine, 0) + _ROUNDING_TOLERANCE)
    tiles = materialize(_assign_tiles(distinct_df, axes, radius, tile_rows))
    matches = materialize(
        _compare_tile_pairs(
            tiles, _find_candidate_tile_pairs(tiles, radius), axes, min_cosine
        )
    )

    nodes = tiles.join(
        matches.groupBy("node").agg(F.sum("partners").alias("partners")), "node", "left"
    ).selectExpr(
        "node",
        "digest",
        "component_id",
        "copies - 1 + coalesce(partners, 0) AS n_links",
    )
    components = with_component_minimum(
        nodes,
        matches.filter("node <> root").select("node", "root").distinct(),
        "component_id",
    )
    valid_df = salted_join(
        id_digests.filter("digest IS NOT NULL"), components, "digest"
    )
    invalid_df = id_digests.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_df.select(*invalid_df.columns).union(invalid_df)


def compute_principal_axes(df: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized ``vector`` values as orthonormal columns, by descending energy.

    Only vectors of the most common dimension up to ``MAX_ROTATED_DIMENSIONS`` are used. Other vectors are left
    unrotated, which slows their comparison but does not affect the results.
    """
    dim_counts = (
        df.groupBy(size("vector").alias("size"))
        .count()
        .filter(col("size") <= MAX_ROTATED_DIMENSIONS)
    )
    most_common = dim_counts.orderBy(desc("count"), "size").first()
    dim = most_common["size"] if most_common else 0

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_and_rotate(batch["vector"])
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "moment": total[total != 0]}
        )

    same_dim_df = df.select("vector").filter(size("vector") == dim)
    partial_moments = map_batches(
        same_dim_df, compute_second_moments, "cell bigint, moment double"
    )
    moment_sums = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((dim, dim))
    moments.flat[moment_sums["cell"].to_numpy()] = moment_sums["moment"].to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def find_candidate_rows(
    a: np.ndarray, b: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Prune two panels of rotated unit vectors on the leading axes and return indices that may reach ``min_cosine``."""
    rows = np.arange(len(a))
    columns = np.arange(len(b))
    partial_dot = np.zeros((len(a), len(b)))
    for start, end in pairwise(
        round(fraction * a.shape[1]) for fraction in _AXIS_FRACTIONS
    ):
        partial_dot += a[rows, start:end] @ b[columns, start:end].T
        suffix_bound = np.outer(
            np.linalg.norm(a[rows, end:], axis=1),
            np.linalg.norm(b[columns, end:], axis=1),
        )
        is_candidate = partial_dot + suffix_bound >= min_cosine - _ROUNDING_TOLERANCE
        if a is b:
            is_candidate &= rows[:, None] < columns
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dot = partial_dot[row_mask][:, column_mask]
        if not len(rows):
            break
    return rows, columns


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each exactly by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(
    vectors: pa.ListArray, axes: np.ndarray | None = None
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        matrix @ axes if axes is not None and len(axes) == matrix.shape[1] else matrix
    )


def _assign_tiles(
    distinct_df: DataFrame, axes: np.ndarray, radius: float, tile_rows: int
) -> DataFrame:
    """Add each vector's leading coordinates, a ``node`` id and a ``tile`` grouping neighbours on a coordinate grid."""

    @arrow_udf(", ".join(f"{name} double" for name in _LEADING_COLUMNS))
    def project_vectors(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros((len(vectors), len(_LEADING_COLUMNS)))
        can_rotate = vectors.value_lengths().to_numpy() == len(axes)
        if can_rotate.any():
            coordinates[can_rotate, : len(axes)] = _normalize_and_rotate(
                vectors.filter(can_rotate), axes[:, : len(_LEADING_COLUMNS)]
            )
        return pa.StructArray.from_arrays(list(coordinates.T), _LEADING_COLUMNS)

    projected = distinct_df.withColumn("leading", project_vectors("vector")).select(
        *distinct_df.columns, "leading.*"
    )
    sort_keys = [
        "group",
        *(floor(col(name) / radius) for name in _LEADING_COLUMNS[:-1]),
        _LEADING_COLUMNS[-1],
        "digest",
    ]
    return assign_sorted_blocks(projected, sort_keys, tile_rows).withColumnsRenamed(
        {"position": "node", "block": "tile"}
    )


def _find_candidate_tile_pairs(tiles: DataFrame, radius: float) -> DataFrame:
    """Return ``group``, ``left`` and ``right`` for tile pairs whose bounding boxes are at most ``radius`` apart."""
    extents = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in _LEADING_COLUMNS
    )
    box = struct("tile", *extents)
    boxes = materialize(tiles.groupBy("group", "tile").agg(box.alias("a")).drop("tile"))
    squared_gaps = (
        f"pow(greatest(a.{name}.low - b.{name}.high, b.{name}.low - a.{name}.high, 0D), 2)"
        for name in _LEADING_COLUMNS
    )
    return materialize(
        salted_join(boxes, boxes.withColumnRenamed("a", "b"), "group")
        .filter(
            expr("a.tile <= b.tile") & (expr(" + ".join(squared_gaps)) <= radius**2)
        )
        .selectExpr("group", "a.tile AS left", "b.tile AS right")
    )


def _compare_tile_pairs(
    tiles: DataFrame, pairs: DataFrame, axes: np.ndarray, min_cosine: float
) -> DataFrame:
    """Return the match count (``partners``) and local component ``root`` of each matched ``node``, per tile pair."""

    def compare_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        vectors = table["vector"].combine_chunks()
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        scaled = _to_scaled_matrix(vectors)
        rotated = _normalize_and_rotate(vectors, axes)
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        match_counts = np.zeros(len(nodes), np.int64)
        root = np.arange(len(nodes))

        for left, right in _iter_panel_pairs(table["tile"].to_numpy()):
            left_panel = rotated[left]
            i, j = find_candidate_rows(
                left_panel, left_panel if left == right else rotated[right], min_cosine
            )
            i, j = i + left.start, j + right.start
            cosine = (
                scaled[i]
                @ scaled[j].T
                / np.sqrt(np.outer(squared_norms[i], squared_norms[j]))
            )
            is_match = (cosine >= min_cosine) & (i[:, None] < j)
            match_counts[i] += is_match @ copies[j]
            match_counts[j] += copies[i] @ is_match
            edge_i, edge_j = np.nonzero(is_match & (root[i][:, None] != root[j]))
            root_mapping = np.arange(len(nodes))
            root_mapping.put(*compute_spanning_edges(root[i[edge_i]], root[j[edge_j]]))
            root = root_mapping[root]
        return pa.table(
            {"node": nodes, "partners": match_counts, "root": nodes[root]}
        ).filter(match_counts > 0)

    exploded_pairs = pairs.withColumn(
        "tile", explode(array_distinct(array("left", "right")))
    )
    return (
        tiles.select("group", "tile", "node", "copies", "vector")
        .join(exploded_pairs, ["group", "tile"])
        .groupBy("group", "left", "right")
        .applyInArrow(compare_pair, "node bigint, partners bigint, root bigint")
    )


def _iter_panel_pairs(tile_ids: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of cache-sized row slices to compare, either across two tiles or within a single tile."""

    def split_tile(tile: int) -> list[slice]:
        first, end = np.searchsorted(tile_ids, [tile, tile + 1])
        return [
            slice(start, min(start + _PANEL_ROWS, end))
            for start in range(first, end, _PANEL_ROWS)
        ]

    return (
        pair
        for pair in product(split_tile(tile_ids[0]), split_tile(tile_ids[-1]))
        if pair[0].start <= pair[1].start
    )
