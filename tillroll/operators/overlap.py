"""Pairwise membership overlap between groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, expr, row_number, sort_array

_TILE_SIZE = 32


def count_shared_members(
    memberships: DataFrame, groups: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Count the ``shared`` members of each ``group_a``, ``group_b`` pair, in both directions and including self-pairs.

    This is the product of the membership matrix with its transpose. ``groups`` is a dimension table, so it bounds each
    member's set of groups. Members with the same set are counted together. Each set is then packed into bitmasks of
    32 groups and added to a row of counters for each of its groups, so a member of many groups never explodes into
    one row per pair.
    """
    group_indices = groups.select(
        group_col, (row_number().over(Window.orderBy(group_col)) - 1).alias("slot")
    )
    group_sets = (
        memberships.join(group_indices, group_col)
        .groupBy(member_col)
        .agg(sort_array(collect_set("slot")).alias("slots"))
        .groupBy("slots")
        .count()
    )
    tiles = f"array_distinct(transform(slots, slot -> slot div {_TILE_SIZE}))"
    mask = f"aggregate(slots, 0L, (bits, slot) -> bits | if(slot div {_TILE_SIZE} = tile, 1L << slot % {_TILE_SIZE}, 0L))"
    masks_df = group_sets.selectExpr("*", f"explode({tiles}) AS tile").selectExpr(
        "*", f"{mask} AS mask"
    )
    counters = ", ".join(
        f"sum(bit_get(mask, {bit}) * count)" for bit in range(_TILE_SIZE)
    )
    pair_counts = (
        masks_df.selectExpr("explode(slots) AS slot_a", "tile", "mask", "count")
        .groupBy("slot_a", "tile")
        .agg(expr(f"array({counters}) AS counters"))
        .selectExpr("slot_a", "tile", "posexplode(counters) AS (bit, shared)")
        .filter("shared > 0")
        .selectExpr("slot_a", f"tile * {_TILE_SIZE} + bit AS slot_b", "shared")
    )
    for side in "ab":
        pair_counts = pair_counts.join(
            group_indices.toDF(f"group_{side}", f"slot_{side}"), f"slot_{side}"
        )
    return pair_counts.select("group_a", "group_b", "shared")
