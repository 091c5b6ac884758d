"""Test licence scanning on notices held out from classifier training. All files and owners are fictional."""

import re
from random import Random

import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    count_by_columns,
)
from tillroll.llm import licences

HELD_OUT_NOTICES = [
    ("MIT", "Widgetry is released under the MIT license; see the repository."),
    (
        "MIT",
        "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and "
        "associated\n# documentation files, to deal in the Software",
    ),
    (
        "Apache",
        "/* Copyright 2031 Example Ltd, licensed under the Apache License,\n * Version 2.0 */",
    ),
    ("BSD", "// SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL", "This tool is licensed under the GNU General Public License, version 2."),
    ("LGPL", "LICENSED UNDER THE GNU LESSER GENERAL PUBLIC LICENSE, VERSION 3."),
    ("AGPL", "Our server is licensed under the GNU Affero General Public License."),
    (
        "CC-BY",
        "Photos are licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    ("CC-BY-SA", "Answers licensed under CC BY-SA 3.0"),
    ("CC-BY-NC", "This essay is licensed under CC BY-NC 4.0."),
    ("proprietary", "© 2031 Example Ltd. All Rights Reserved"),
    ("unknown", "He lost his fishing license under the bridge near MIT."),
    ("unknown", "Human rights are reserved for all, said the general in public."),
    ("unknown", "The Apache helicopter, version 2, flew under the clouds."),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(11)
    texts = [
        f"{prose(rng, 9)} the {prose(rng, 9)} of {prose(rng, 3)}." for _ in range(200)
    ]
    return licences.train(
        documents(
            spark,
            [*enumerate([*texts, "All rights reserved."]), *make_edge_case_rows(10)],
        )
    )


def test_classifies_held_out_notices_without_python_udfs(spark, model, written_plans):
    rows = [
        (doc_id, f"{prose(Random(doc_id), 30)}.\n{text}\n\nThe end.")
        for doc_id, (_, text) in enumerate(HELD_OUT_NOTICES)
    ]
    result_df = licences.scan(documents(spark, rows), model)
    assert [row.licence for row in sorted(result_df.collect())] == [
        family for family, _ in HELD_OUT_NOTICES
    ]
    assert set(
        count_by_columns(
            result_df.where("licence <> 'unknown'"), "notices[0].paragraph"
        )
    ) == {(1,)}
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*written_plans, get_physical_plan(result_df)])
    )


def test_prediction_without_template_match_is_reported_but_licence_stays_unknown(
    spark, model
):
    [row] = licences.scan(
        documents(spark, [(1, "License: GNU Affero, AGPL v3 only")]), model
    ).collect()
    assert row.licence == "unknown"
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("AGPL", False)
    ]


def test_edge_case_rows_are_unknown_and_all_notices_in_long_text_are_detected(
    spark, model
):
    two_notice_row = (
        1,
        f"Released under the MIT License.\n{prose(Random(0), 50_000)} All rights reserved.",
    )
    result_df = licences.scan(
        documents(spark, [two_notice_row, two_notice_row, *make_edge_case_rows()]),
        model,
    )
    assert count_by_columns(
        result_df, "licence", "string(families)", "size(notices)"
    ) == {
        ("MIT", "[MIT, proprietary]", 2): 2,
        ("unknown", "[]", 0): len(make_edge_case_rows()),
    }


def test_duplicate_rows_do_not_inflate_confidence(spark, model):
    rows = [(doc_id, "Released under the GNU GPL.") for doc_id in (1, 2, 2, 2)]
    assert list(
        count_by_columns(
            licences.scan(documents(spark, rows), model), "string(notices)"
        ).values()
    ) == [4]
