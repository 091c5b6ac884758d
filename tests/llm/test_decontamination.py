"""Test greedy string tiling against a naive cubic-time reference implementation. Benchmark items are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    count_by_columns,
)
from tillroll.llm import decontamination

TOKENS = st.lists(st.integers(1, 3), max_size=30)


def reference_greedy_tiles(text: list, item: list, min_match: int) -> list[tuple]:
    text, item, tiles = [*text, "text ends"], [*item, "item ends"], []
    while True:
        best = (0, 0, 0)
        for j, i in (
            (j, i)
            for j, word in enumerate(item)
            for i, other in enumerate(text)
            if word == other
        ):
            length = next(
                offset
                for offset in range(len(item))
                if item[j + offset] != text[i + offset]
            )
            best = max(best, (length, -j, -i))
        length, j, i = best[0], -best[1], -best[2]
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        text[i : i + length], item[j : j + length] = ["tile in text"] * length, [
            "tile in item"
        ] * length


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_reference_implementation(text, item, min_match):
    arrays = np.arange(len(text)), np.array(text, np.int64), np.array(item, np.int64)
    assert decontamination.greedy_tiles(*arrays, min_match) == reference_greedy_tiles(
        text, item, min_match
    )


def test_join_based_detection_matches_all_pairs_tiling(cluster_like):
    rng = Random(3)
    template = "which of the following is the best answer to"
    items = [prose(rng, 40) for _ in range(3)] + [
        f"{template} {prose(rng, n)}" for n in (3, 9, 10, 30)
    ]
    first_item_words = items[0].split()
    chunks = [
        " ".join(first_item_words[start : start + 5]) for start in range(0, 40, 5)
    ]
    texts = [
        f"{prose(rng, 30)} {items[1].upper().replace(' ', ', ')} and {items[2]}",
        " filler ".join(reversed(chunks)),
        *(" ".join(first_item_words[:n_words]) for n_words in (19, 20)),
        " ".join([chunks[0]] * 8),
        " ".join(rng.sample(first_item_words, 40)),
        template,
        *items[3:],
    ]
    rows = [
        *enumerate(texts),
        (None, items[0]),
        (7, items[2]),
        (7, items[2]),
        *make_edge_case_rows(1_000),
    ]

    expected = Counter()
    for doc_id, text in rows:
        tilings = [
            reference_greedy_tiles(
                re.findall(r"\w+", (text or "").lower()), item.split(), 4
            )
            for item in items
        ]
        coverages = [
            sum(tile[2] for tile in tiles) / len(item.split())
            for tiles, item in zip(tilings, items, strict=True)
        ]
        top_item = coverages.index(max(coverages))
        n_items = sum(coverage >= 0.5 for coverage in coverages)
        expected[
            doc_id,
            n_items > 0,
            n_items,
            *(
                (top_item, coverages[top_item], len(tilings[top_item]))
                if n_items
                else [None] * 3
            ),
        ] += 1

    benchmark_df = benchmark(
        cluster_like,
        [*enumerate(items), (50, items[0]), (None, None), (51, "12 3"), (52, "")],
    )
    result_df = decontamination.detect_contamination(
        documents(cluster_like, rows), benchmark_df
    )
    assert (
        count_by_columns(
            result_df,
            "doc_id",
            "contaminated",
            "n_items",
            "item_id",
            "coverage",
            "size(tiles)",
        )
        == expected
    )
    assert expected[1, True, 1, 0, 1.0, 8] == 1


def test_drops_long_document_with_trailing_leak_and_keeps_clean_rows(spark):
    item = "the capital of nowhere is called nothing"
    input_df = documents(
        spark,
        [
            (1, f"{prose(Random(0), 200_000)} {item}"),
            (2, "the capital of"),
            (3, None),
            (3, None),
        ],
    )
    cleaned_df = decontamination.drop_contaminated(
        input_df, benchmark(spark, [(None, item)])
    )
    assert count_by_columns(cleaned_df, "doc_id") == {(2,): 1, (3,): 2}
    assert_columns_preserved(cleaned_df, input_df)
