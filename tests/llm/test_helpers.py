"""Tests for the word array, join and storage helpers shared by the operators."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import count_by_columns
from tillroll.llm import words
from tillroll.llm.clusters import compute_spanning_edges
from tillroll.llm.joins import salted_join
from tillroll.llm.tasks import iter_slices, stored_result
from tillroll.session import temporary_settings
from tillroll.sources.tables import materialize

TEXTS = st.lists(st.text("aB1 \t\n\x0b.é 雨🙂Ñ\x1c", max_size=12), max_size=6)


def group_words_by_text(tokenized: words.Words) -> list[list[str]]:
    return words.to_list_array(tokenized.values, tokenized.bounds).to_pylist()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert group_words_by_text(words.split_on_whitespace(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert group_words_by_text(words.extract_lowercase_words(sliced, str.isalnum)) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]


def test_rolling_hash_depends_only_on_tokens_and_their_order():
    hashes = words.RollingHash(np.array([5, 6, 7, 5, 6, 7, 6, 5], np.int64)).windows(
        np.arange(6), 3
    )
    assert hashes[0] == hashes[3]
    assert len(set(hashes)) == 5


def test_word_cache_computes_each_word_once_and_recomputes_after_reset(monkeypatch):
    computed_words = []

    def compute_lengths(values):
        computed_words.extend(values.to_pylist())
        return pa.array(map(len, values.to_pylist()), pa.int64())

    monkeypatch.setattr(words, "_MEMO_WORDS", 2)
    cache = words.WordCache(compute_lengths)
    for batch in (["a", "bb", "a"], ["ccc", "bb"], ["bb"]):
        table, indices = cache(pa.array(batch))
        assert table.take(indices).to_pylist() == list(map(len, batch))
    assert computed_words == ["a", "bb", "ccc", "bb"]


def test_iter_slices_covers_all_texts_in_bounded_chunks():
    assert list(iter_slices(pa.array(["aaa", "", "bb", "c" * 20, "d"]), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(iter_slices(pa.array([], pa.string()))) == []


def test_spanning_edges_connect_each_node_to_its_component_minimum():
    nodes, roots = compute_spanning_edges(
        np.array([9, 8, 7, 7, 20, 30]), np.array([8, 7, 1, 9, 21, 30])
    )
    assert dict(zip(nodes.tolist(), roots.tolist(), strict=True)) == {
        7: 1,
        8: 1,
        9: 1,
        21: 20,
    }


def test_salted_join_matches_unsalted_join_and_spreads_hot_key_across_partitions(
    cluster_like,
):
    skewed_df = cluster_like.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id END AS k"
    )
    lookup_df = cluster_like.range(0, 3000, 7).selectExpr(
        "id AS k", "explode(array('a', 'b')) AS value"
    )
    with temporary_settings(cluster_like, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, lookup_df, "k", "left")
        assert count_by_columns(joined_df, "id", "value") == count_by_columns(
            skewed_df.join(lookup_df, "k", "left"), "id", "value"
        )
        rows_per_partition = count_by_columns(
            joined_df.withColumn("task", spark_partition_id()), "task"
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_stored_result_keeps_output_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @stored_result
    def filter_positive_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].filter("id > 0")

    result_df = filter_positive_ids(spark.range(3))
    assert count_by_columns(result_df, "id") == {(1,): 1, (2,): 1}
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )
