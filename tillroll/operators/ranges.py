"""Range aggregation using prefix sums instead of a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from tillroll.operators.frames import union_all
from tillroll.operators.ordered import RunningSum, with_window_measures


def sum_within_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    position: str,
    values: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add to each range the sums of ``values`` over the points that share its key and fall within its bounds.

    Ranges must be distinct. Both bounds are inclusive; a null or reversed range is empty. A range's total is the
    running total at its end minus that just before its start, so the cost is linear regardless of width or overlap.
    """
    start_col, end_col = bounds
    # At the same position, _side sorts a range's start before the points and its end after them. It is also the sign.
    boundary_events = ranges.selectExpr(
        "*", "explode(array(-1, 1)) AS _side"
    ).withColumn(
        "_at",
        expr(
            f"CASE WHEN {start_col} <= {end_col} THEN if(_side < 0, {start_col}, {end_col}) END"
        ),
    )
    point_events = points.filter(isnotnull(position)).selectExpr(
        *keys, *values, f"{position} AS _at", "0 AS _side"
    )
    running_sums = {f"_{name}": RunningSum(name) for name in values}
    return (
        with_window_measures(
            union_all([boundary_events, point_events]),
            keys,
            ["_at", "_side"],
            running_sums,
            census,
        )
        .filter("_side <> 0")
        .groupBy(*ranges.columns)
        .agg(
            *(
                expr(f"sum(if(_side > 0, _{name}, -_{name})) AS {name}")
                for name in values
            )
        )
    )
