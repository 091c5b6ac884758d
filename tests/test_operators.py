"""Tests that compare the generic operators with brute-force results."""

from collections import Counter
from datetime import date
from itertools import accumulate, groupby, product
from random import Random

import pytest
from pyspark.sql.functions import collect_list, expr, sort_array

from tests.support import values
from tillroll.operators import ordered
from tillroll.operators.calendar import fill_days
from tillroll.operators.components import connected_components
from tillroll.operators.dedup import drop_redelivered_rows
from tillroll.operators.frames import count_rows_by_table
from tillroll.operators.frequent import find_frequent_values
from tillroll.operators.near_text import match_within_one_edit
from tillroll.operators.overlap import count_shared_members
from tillroll.operators.presence import split_by_parent_match
from tillroll.operators.ranges import sum_within_ranges
from tillroll.operators.sizing import is_small
from tillroll.sources.tables import create_literal_df, materialize


@pytest.fixture(params=["spark", "cluster_like"])
def session(request):
    return request.getfixturevalue(request.param)


def test_deduplication_keeps_first_arrival_and_conflicting_rows(spark):
    rows = [
        (1, "a", None, 3),
        (1, "a", None, 1),
        (1, None, "a", 2),
        (1, "a", "", 4),
        (2, "a", None, 5),
    ]
    df = create_literal_df(spark, rows, "id int, x string, y string, arrived int")
    assert values(
        drop_redelivered_rows(df, ["id"], ["x", "y"], ["arrived"]), "arrived"
    ) == [1, 2, 4, 5]


def test_window_measures_match_with_and_without_hot_key_splitting(session):
    rng = Random(0)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(40)]),
            step,
            rng.choice([None, *range(-5, 9)]),
        )
        for step in range(600)
    ]
    measures = {
        "total": ordered.RunningSum("value"),
        "peak": ordered.RunningMax("value"),
        "before": ordered.PreviousRow(["step", "value"]),
        "after": ordered.NextRow(["step", "value"]),
    }
    result_df = ordered.with_window_measures(
        create_literal_df(session, rows, "key int, step int, value int"),
        ["key"],
        ["step"],
        measures,
    )

    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        steps = [row[1:] for row in group]
        totals = accumulate(value or 0 for _, value in steps)
        for i, total in enumerate(totals):
            running_max = max(
                (value for _, value in steps[: i + 1] if value is not None),
                default=None,
            )
            expected[steps[i][0]] = (
                total,
                running_max,
                [None, *steps][i],
                [*steps, None][i + 1],
            )
    assert {
        row.step: (row.total, row.peak, row.before, row.after)
        for row in result_df.collect()
    } == expected


def test_find_hot_keys_returns_only_skewed_keys(cluster_like):
    df = cluster_like.range(300).selectExpr("if(id < 100, -1, id) AS key")
    assert values(ordered.find_hot_keys(df, ["key"]), "key") == [-1]
    assert ordered.find_hot_keys(df.filter("key >= 0"), ["key"]) is None


def test_range_sums_handle_overlapping_reversed_and_open_ranges(session):
    rng = Random(1)
    points = [
        (rng.randrange(2), rng.choice([None, *range(30)]), rng.randrange(9))
        for _ in range(150)
    ]
    bounds = [None, -(2**63), 2**63 - 1, *range(30)]
    ranges = [
        (range_id, rng.randrange(3), rng.choice(bounds), rng.choice(bounds))
        for range_id in range(80)
    ]
    result_df = sum_within_ranges(
        create_literal_df(session, ranges, "id int, site int, low bigint, high bigint"),
        create_literal_df(session, points, "site int, at bigint, amount int"),
        ["site"],
        ("low", "high"),
        "at",
        ["amount"],
    )

    def sum_range(site, low, high):
        return sum(
            amount
            for point_site, pos, amount in points
            if point_site == site
            and None not in (low, pos, high)
            and low <= pos <= high
        )

    assert values(result_df, "id", "amount") == [
        (range_id, sum_range(*range_args)) for range_id, *range_args in ranges
    ]


def test_fill_days_forward_fills_gaps_and_backfills_leading_days(spark):
    df = create_literal_df(
        spark,
        [("a", "2025-01-02", 7), ("a", "2025-01-04", 8)],
        "key string, day date, value int",
    )
    filled_df = fill_days(
        df, ["key"], "day", expr("DATE '2025-01-01'"), expr("DATE '2025-01-05'")
    )
    expected = [(1, 2, 7), (2, 2, 7), (3, 2, 7), (4, 4, 8), (5, 4, 8)]
    assert values(filled_df, "day", "observed_on", "value") == [
        (date(2025, 1, day), date(2025, 1, observed_day), value)
        for day, observed_day, value in expected
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, node) for node in range(1001, 1300)]
    edges_df = create_literal_df(
        spark, [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)], "x int, y int"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    assert values(components_df, "nodes") == [
        list(range(201)),
        list(range(1000, 1300)),
        [2000, 2001],
        [3000],
    ]


def test_fuzzy_match_finds_all_pairs_within_one_edit(spark):
    def levenshtein(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
        )

    words = [
        "".join(letters)
        for length in range(4)
        for letters in product("aé🙂", repeat=length)
    ]
    queries_df = create_literal_df(
        spark, [(1, word) for word in [*words, None]], "scope int, word string"
    )
    candidates_df = create_literal_df(
        spark,
        [(scope, word) for word in words * 2 for scope in (1, 2)],
        "scope int, word string",
    )
    expected = sorted(
        (a, b, levenshtein(a, b))
        for a in words
        for b in words
        if levenshtein(a, b) <= 1
    )
    assert (
        values(
            match_within_one_edit(queries_df, candidates_df, ["scope"], "word"),
            "word",
            "match",
            "distance",
        )
        == expected
    )


def test_fuzzy_match_compares_long_strings_in_full(spark):
    text = "".join(Random(3).choices("abc", k=2500))
    variants = [
        text[:pos] + inserted + text[pos + num_deleted :]
        for pos in (0, 1249, 2499)
        for inserted, num_deleted in [("x", 0), ("x", 1), ("", 1)]
    ]
    queries_df = create_literal_df(
        spark, zip([*variants, f"{text}x", f"{text[:-1]}xx"]), "word string"
    )
    matches_df = match_within_one_edit(
        queries_df, create_literal_df(spark, [(text,)], "word string"), [], "word"
    )
    assert values(matches_df, "word") == sorted([*variants, f"{text}x"])


def test_shared_members_counts_member_of_all_groups_once_per_pair(spark):
    rng, groups = Random(2), range(70)
    memberships = [(rng.randrange(60), rng.choice(groups)) for _ in range(300)] + [
        (99, group) for group in groups
    ]
    result_df = count_shared_members(
        create_literal_df(spark, memberships, "member int, place int"),
        create_literal_df(spark, zip(groups), "place int"),
        "member",
        "place",
    )
    expected = Counter(
        (a, b)
        for (member_a, a), (member_b, b) in product(set(memberships), repeat=2)
        if member_a == member_b
    )
    assert {
        (a, b): shared_count for a, b, shared_count in result_df.collect()
    } == expected


def test_frequent_values_are_exact_at_the_threshold(spark):
    df = spark.range(2100).selectExpr(
        "CASE WHEN id < 100 THEN -1 WHEN id < 199 THEN -2 WHEN id < 2000 THEN id END AS value"
    )
    assert values(find_frequent_values(df, "value", one_in=20)) == [(-1, 100, 2000)]


def test_row_counts_include_empty_tables(spark):
    assert values(
        count_rows_by_table({"some": spark.range(3), "none": spark.range(0)})
    ) == [("none", 0), ("some", 3)]


def test_is_small_requires_known_file_size_within_threshold(spark, cluster_like):
    assert is_small(materialize(spark.range(10)))
    assert not is_small(materialize(cluster_like.range(10)))
    assert not is_small(spark.range(10))


def test_split_by_parent_match_separates_matched_and_orphan_rows(session):
    child_df = materialize(
        create_literal_df(
            session,
            [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
            "key int, value string",
        )
    )
    parent_df = create_literal_df(session, zip([1, 1, 3, None]), "key int")
    assert [
        values(df, "value") for df in split_by_parent_match(child_df, parent_df, "key")
    ] == [["a", "b"], ["c", "d"]]
