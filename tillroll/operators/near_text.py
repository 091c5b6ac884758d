"""Fuzzy text matching within edit distance 1, implemented as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

# Deletion variants omit one character from texts up to this length, or one of this many segments from longer texts.
_MAX_SEGMENTS = 1024


def match_within_one_edit(
    query_df: DataFrame,
    reference_df: DataFrame,
    scope_cols: Sequence[str],
    text_col: str,
) -> DataFrame:
    """Pair each distinct query text with every reference ``match`` in its scope at Levenshtein ``distance`` 0 or 1.

    Each text is indexed by blocking keys (the ``frame`` column): hashes of the text itself and of its single-character
    deletions. Two texts within one edit always share a key, and a key has at most one text per position and letter of
    the alphabet, however common a name or large a scope is.

    A long text is split into segments instead, each keyed by the prefix and suffix around it. One edit affects one
    segment, so the text is indexed by the keys it would have at each of the three possible lengths.
    """
    start, end = (
        f"size * {index} div {_MAX_SEGMENTS}" for index in ("piece", "(piece + 1)")
    )
    without_segment = ", ".join(
        [
            *scope_cols,
            "size",
            f"left({text_col}, {start})",
            f"right({text_col}, size - {end})",
        ]
    )
    without_character = ", ".join(
        [*scope_cols, f"concat(left({text_col}, piece), substr({text_col}, piece + 2))"]
    )
    is_long = f"size > {_MAX_SEGMENTS}"

    def generate_blocking_keys(df: DataFrame) -> DataFrame:
        # All short lengths produce the same keys, so clamp them to a single value.
        min_length, max_length = (
            f"greatest(length({text_col}) {sign} 1, {_MAX_SEGMENTS}L)" for sign in "-+"
        )
        blocking_key = (
            f"if({is_long}, xxhash64({without_segment}), xxhash64({without_character}))"
        )
        return (
            df.filter(isnotnull(text_col))
            .select(*scope_cols, text_col)
            .distinct()
            .selectExpr("*", f"explode(sequence({min_length}, {max_length})) AS size")
            .selectExpr(
                "*",
                f"explode(sequence(0, if({is_long}, {_MAX_SEGMENTS - 1}, length({text_col})))) AS piece",
            )
            .filter(
                f"{is_long} OR piece = 0 OR substr({text_col}, piece, 1) <> substr({text_col}, piece + 1, 1)"
            )
            .selectExpr(*scope_cols, text_col, f"{blocking_key} AS frame")
        )

    query_text = f"wanted.{text_col}"
    reference_text = f"known.{text_col}"
    query_scope = [f"wanted.{name}" for name in scope_cols]
    # Identical texts match on every key, so keep only the match on the full text.
    is_needed = f"{query_text} <> {reference_text} OR frame = xxhash64({', '.join([*query_scope, query_text])})"
    # Force a sort-merge join: Spark estimates sizes from before the explode and could wrongly broadcast a side. Both
    # sides generate keys the same way, so a self-join shuffles only once.
    return (
        generate_blocking_keys(query_df)
        .alias("wanted")
        .join(
            generate_blocking_keys(reference_df).alias("known").hint("merge"), "frame"
        )
        .filter(f"{is_needed} OR length({query_text}) > {_MAX_SEGMENTS}")
        .selectExpr(
            *query_scope,
            query_text,
            f"{reference_text} AS match",
            f"levenshtein({query_text}, {reference_text}, 1) AS distance",
        )
        .filter("distance >= 0")
        .distinct()
    )
