"""Best-fit bin packing of token pieces into training sequences, in bulk-synchronous iterations.

Each iteration range-partitions the pending pieces and the gaps (free space) in open sequences by descending size, then
pairs them by bracket matching: a gap is an opening bracket, and a piece closes the nearest preceding gap, which is its
successor by size and therefore its best fit. Pieces competing for the same gap take successive gaps in rank order. A
running sum gives each bracket's nesting depth, so the sweep is a prefix sum over ranges and the match is a window
partitioned by depth. The longest unmatched pieces start new sequences, the gaps are updated, and the rest stay pending.
The maximum pending length shrinks geometrically, so the number of iterations depends on the capacity (at most 12 for
1,024), not on the number of pieces.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
)

from tillroll.llm.tasks import get_shuffle_partitions, stored_result
from tillroll.operators.frames import union_all
from tillroll.sources.tables import materialize

CAPACITY = 1024


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing columns of those names.

    Pieces are contiguous from offset 0, and the ``length`` values of a sequence sum to at most ``capacity``. A row with
    a null length gets null for both columns; a length below 1 or above ``capacity`` raises an error. The placement of
    equal-length pieces may depend on input partitioning; the number of sequences does not. The iterations process only
    lengths and row ids, and the other columns of long pieces, which hold most of the tokens, are never shuffled.
    """
    length = col("length")
    validated_length = when(
        ~length.between(1, capacity), raise_error(f"A length is not 1 to {capacity}")
    ).otherwise(length)
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("number"),
            validated_length.alias("length"),
        )
    )
    # Pieces longer than half the capacity cannot share a sequence, so each starts its own, with an even id.
    is_long = 2 * length > capacity
    initial_placement = {
        "sequence_id": when(is_long, 2 * col("number")),
        "offset": when(is_long, lit(0).cast("bigint")),
    }
    state = indexed.withColumns(initial_placement)
    placements = _place_pending_pieces(
        state.drop("row").filter(length.isNotNull()), capacity
    )
    short_pieces = indexed.filter(~is_long).join(
        placements.hint("shuffle_hash"), "number"
    )
    return union_all(
        df.select("row.*", *initial_placement)
        for df in (state.filter(is_long | length.isNull()), short_pieces)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


@stored_result
def _place_pending_pieces(state: DataFrame, capacity: int) -> DataFrame:
    """Return ``number``, ``sequence_id`` and ``offset`` for the pieces not yet assigned to a sequence."""
    states = [state.withColumn("gap", capacity - col("length"))]
    id_offset = 0
    while True:
        pieces_and_gaps = _list_pieces_and_gaps(states[-1])
        size_counts = sorted(
            pieces_and_gaps.groupBy("size", "is_gap").count().collect()
        )  # At most two rows per size.
        pending_counts = [row for row in size_counts if not row.is_gap]
        if not pending_counts:
            return (
                union_all([state.limit(0), *states[1:]])
                .select("number", "sequence_id", "offset")
                .dropna()
            )
        assigned = _assign_sequences(
            _sweep(pieces_and_gaps, size_counts),
            pending_counts[-1].size,
            capacity,
            id_offset,
        )
        usable_gaps = pieces_and_gaps.filter(
            col("is_gap") & (col("size") >= pending_counts[0].size)
        )
        states.append(materialize(_compute_offsets(assigned, usable_gaps, capacity)))
        id_offset += sum(row["count"] for row in pending_counts)


def _list_pieces_and_gaps(state: DataFrame) -> DataFrame:
    """Return ``is_gap``, ``size`` and ``id`` for each pending piece and each sequence with free space."""
    return state.filter("sequence_id IS NULL OR gap > 0").selectExpr(
        "sequence_id IS NOT NULL AS is_gap",
        "bigint(if(sequence_id IS NULL, length, gap)) AS size",
        "coalesce(sequence_id, number) AS id",
    )


def _plan_size_ranges(size_counts: list[Row], num_partitions: int) -> pa.Table:
    """Compute the ``slots`` per row and the range ids for each ``(size, is_gap)``, numbered by descending size.

    A gap gets one slot for each of the longest fitting pieces it could hold, so short pieces don't need an iteration
    each. Slots made redundant by smaller gaps are omitted. Frequent sizes are split across ranges to limit skew.
    """
    rows_per_range = sum(count for *_, count in size_counts) / num_partitions
    rows = []
    max_length = 1
    num_unmatched = 0
    first_range = 0
    for size, is_gap, count in size_counts:
        if is_gap:
            slots = min(size // max_length, math.ceil(num_unmatched / count))
            num_unmatched = max(num_unmatched - slots * count, 0)
        else:
            slots = 1
            max_length = size
            num_unmatched = num_unmatched + count
        if slots:
            num_ranges = math.ceil(slots * count / rows_per_range)
            first_range -= num_ranges
            rows.append(
                {
                    "size": size,
                    "is_gap": is_gap,
                    "slots": slots,
                    "first_range": first_range,
                    "ranges": num_ranges,
                }
            )
    return pa.Table.from_pylist(rows)


def _sweep(pieces_and_gaps: DataFrame, size_counts: list[Row]) -> DataFrame:
    """Match each pending piece to a ``gap``; pieces without a match get null and a ``rank`` among the unmatched."""
    ranges = pieces_and_gaps.sparkSession.createDataFrame(
        _plan_size_ranges(size_counts, get_shuffle_partitions(pieces_and_gaps))
    )
    with_ranges = pieces_and_gaps.join(
        broadcast(ranges), ["size", "is_gap"]
    ).selectExpr(
        "size",
        "id",
        "slots",
        "if(is_gap, 1, -1) AS step",
        "first_range + pmod(xxhash64(id), ranges) AS range",
    )
    # There are at most two ranges per size plus two per partition, so the totals fit in one task and can be broadcast.
    range_totals = with_ranges.groupBy("range").agg(
        F.sum(col("step") * col("slots")).alias("total")
    )
    prefix_sums = range_totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("before"),
    )
    depth = col("before") + col("step") * row_number().over(
        Window.partitionBy("range").orderBy("id")
    )
    # Each range has at most one row per level, and gaps and pieces alternate within a level.
    previous_gap = lag(struct("id", "size")).over(
        Window.partitionBy("level").orderBy("range")
    )
    return (
        with_ranges.join(broadcast(prefix_sums), "range")
        .withColumn("slot", explode(sequence(lit(1), "slots")))
        .withColumn("level", depth + (col("step") < 0).cast("int"))
        .withColumn("gap", previous_gap)
        .filter("step < 0")
        .selectExpr("id AS number", "size AS length", "gap", "-level AS rank")
    )


def _assign_sequences(
    gap_matches: DataFrame, max_length: int, capacity: int, id_offset: int
) -> DataFrame:
    """Return each piece's ``sequence_id`` (null if deferred to the next iteration) and its free space as ``room``."""
    pieces_per_sequence = capacity // max_length
    # Narrow length classes fill new sequences best. Short pieces waste little space anyway, so their classes are wider.
    length_cutoff = min(
        capacity // (pieces_per_sequence + 1),
        max_length * 3 // 4 if pieces_per_sequence < 8 else max_length // 2,
    )
    new_sequence_id = when(
        col("length") > length_cutoff,
        2 * (id_offset + expr(f"rank div {pieces_per_sequence}")) + 1,
    )
    return gap_matches.select(
        "number",
        "length",
        coalesce("gap.id", new_sequence_id).alias("sequence_id"),
        coalesce("gap.size", lit(capacity)).alias("room"),
    )


def _compute_offsets(assigned: DataFrame, gaps: DataFrame, capacity: int) -> DataFrame:
    """Compute contiguous offsets within each sequence, storing the remaining ``gap`` on its last row."""
    gap_placeholders = gaps.selectExpr(
        "NULL AS number", "0 AS length", "id AS sequence_id", "size AS room"
    )
    pending_partition_key = when(isnull("sequence_id"), col("number"))
    sequence_window = Window.partitionBy("sequence_id", "alone").orderBy(
        desc("length"), "number"
    )
    remaining_space = col("room") - F.sum("length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        assigned.union(gap_placeholders)
        .withColumn("alone", pending_partition_key)
        .withColumns(
            {
                "left": remaining_space,
                "is_last": isnull(lead("length").over(sequence_window)),
            }
        )
        .selectExpr(
            "number",
            "length",
            "sequence_id",
            f"{capacity} - left - length AS offset",
            "if(is_last, left, 0) AS gap",
        )
    )
