"""Test repeated substring removal against a brute-force count of every word window."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import documents, make_edge_case_rows, prose, count_by_columns
from tillroll.llm import substrings


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_remove_repeats(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    window_counts = Counter(
        words[i : i + window]
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    results = Counter()
    for doc_id, words in tokenized_docs:
        removed = {
            i + offset
            for i in range(len(words))
            if window_counts[words[i : i + window]] > 1
            for offset in range(window)
        }
        results[
            doc_id,
            len(words),
            len(removed),
            tuple(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return results


def found(spark, rows: list[tuple], *args: int) -> Counter:
    cleaned_rows = substrings.remove_repeats(documents(spark, rows), *args).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_rows
    )


def test_matches_reference_for_repeats_near_window_length(cluster_like):
    rng = Random(2)
    passages = [prose(rng, length) for length in (9, 18, 34, 35, 36, 70, 200)]
    texts = [
        f"{prose(rng, 20)} s{n} {passage} e{n} {prose(rng, n)}"
        for passage in passages
        for n in range(3)
    ]
    repeated_passage = prose(rng, 40)
    passage_words = prose(rng, 40).split()
    texts += [
        f"{repeated_passage} between {repeated_passage}",
        "la " * 35,
        "do re " * 19,
        passages[-1].replace(" ", "\n\t"),
        repeated_passage.upper(),
    ]
    texts += [
        " ".join(passage_words),
        " ".join(passage_words[:20]),
        " ".join(passage_words[20:]),
        *[passages[3]] * 30,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert found(cluster_like, rows) == reference_remove_repeats(rows, 35)


@pytest.mark.parametrize(("window", "first_level"), [(1, 9), (11, 2), (12, 3)])
def test_matches_reference_for_random_texts_with_two_word_vocabulary(
    spark, window, first_level
):
    rng = Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 80))))
        for doc_id in range(40)
    ]
    assert found(spark, rows, window, first_level) == reference_remove_repeats(
        rows, window
    )


def test_preserves_whitespace_between_remaining_words(spark):
    rows = [(1, "Title\n\n a b c\tend  here\n"), (2, "other a b c")]
    cleaned_df = substrings.remove_repeats(documents(spark, rows), window=3)
    assert count_by_columns(
        cleaned_df, "text", "removed[0].start", "removed[0].end"
    ) == {
        ("Title\n\n end  here\n", 1, 4): 1,
        ("other ", 1, 4): 1,
    }


def test_window_doubling_stops_when_no_candidates_remain(spark, written_plans):
    rows = [(doc_id, prose(Random(doc_id), 100)) for doc_id in range(5)]
    assert found(spark, rows) == reference_remove_repeats(rows, 35)
    assert sum("seen" in plan for plan in written_plans) == 1
