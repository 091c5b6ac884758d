"""Tests for removing boilerplate lines shared across sites."""

import re
from random import Random

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    count_by_columns,
)
from tillroll.llm import boilerplate

PAGES = [
    (1, "Accept cookies\nfirst\n\nTwo sites say this", None, "a"),
    (2, "second\n \tAccept cookies\r\n\nTwo sites say this\nAccept cookies", None, "b"),
    (3, "Accept cookies\n", None, "c"),
    (4, "accept cookies\nTwo sites say this\nAccept cookies", None, None),
    *[(5, "Our own footer\nTwo sites say this", None, "a")] * 4,
    (None, "Accept cookies\n" * 20_000 + "end", None, "a"),
]


def test_removes_lines_by_site_count_without_python_udfs(cluster_like, written_plans):
    edge_case_rows = make_edge_case_rows()
    cleaned_df = boilerplate.remove_boilerplate(
        documents(cluster_like, PAGES + edge_case_rows), min_sites=3
    )
    row_counts = count_by_columns(
        cleaned_df, "doc_id", "text", "n_lines", "size(removed_lines)"
    )
    for doc_id, text in edge_case_rows:
        row_counts[doc_id, text, 0 if text is None else text.count("\n") + 1, 0] -= 1
    assert {row: count for row, count in row_counts.items() if count} == {
        (1, "first\n\nTwo sites say this", 4, 1): 1,
        (2, "second\n\nTwo sites say this", 5, 2): 1,
        (3, "", 2, 1): 1,
        (4, "accept cookies\nTwo sites say this", 3, 1): 1,
        (5, "Our own footer\nTwo sites say this", 2, 0): 4,
        (None, "end", 20_001, 20_000): 1,
    }
    assert not re.search(
        "Python|Pandas|InArrow",
        "".join([*written_plans, get_physical_plan(cleaned_df)]),
    )


def test_clean_documents_preserves_columns_and_drops_boilerplate_only_documents(spark):
    input_df = documents(spark, [*PAGES[:3], (8, None), (9, " ")])
    cleaned_df = boilerplate.clean_documents(input_df, min_sites=3)
    assert set(count_by_columns(cleaned_df, "doc_id", "n_chars")) == {
        (1, 25),
        (2, 26),
        (8, None),
        (9, 1),
    }
    assert_columns_preserved(cleaned_df, input_df)


def test_syndicated_article_is_kept_intact_but_removed_from_quoting_pages(spark):
    article = f"{prose(Random(1), 25)}\n{prose(Random(2), 25)}"
    copies = [(doc_id, article, None, site) for doc_id, site in enumerate("abc")]
    input_df = documents(spark, [*copies, (3, f"{article}\nOur comment", None, "d")])
    assert count_by_columns(
        boilerplate.clean_documents(input_df, min_sites=3), "text", "n_chars"
    ) == {
        (article, len(article)): 3,
        ("Our comment", 11): 1,
    }
    assert count_by_columns(
        boilerplate.clean_documents(input_df, min_sites=3, article_words=51), "doc_id"
    ) == {(3,): 1}


def test_site_counts_within_sketch_error_of_threshold_are_exact(spark):
    site_counts_df = spark.range(1).selectExpr(
        "explode(array(1, 300, 998, 999, 1000, 1001, 3000)) AS line"
    )
    lines_df = site_counts_df.selectExpr("line", "explode(sequence(1, line)) AS site")
    rows_by_line = {
        row.line: row
        for row in boilerplate.find_boilerplate_lines(
            lines_df.union(lines_df), min_sites=1000
        ).collect()
    }
    assert {line: row.exact for line, row in rows_by_line.items()} == {
        1000: True,
        1001: True,
        3000: False,
    }
    assert (rows_by_line[1000].sites, rows_by_line[1001].sites) == (1000, 1001)
