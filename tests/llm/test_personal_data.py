"""Test the CRF against brute force, and PII detection on unseen text. All names, numbers and credentials are fake."""

import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    count_by_columns,
)
from tillroll.llm import personal_data, personal_examples
from tillroll.llm.crf import ChainCRF, Sequences
from tillroll.llm.personal_patterns import PATTERNS, find_validated_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.train(personal_examples.generate_examples(spark))


@pytest.fixture
def chain():
    rng = np.random.default_rng(0)
    sequences = Sequences(rng.integers(6, size=(2, 11)), np.array([0, 1, 6, 6, 8, 11]))
    return ChainCRF(rng.normal(size=(6, 3)), rng.normal(size=(3, 3))), sequences


def compute_path_scores(crf: ChainCRF, sequences: Sequences) -> list[dict]:
    emissions = crf.emissions(sequences)
    return [
        {
            path: emissions[range(start, end), list(path)].sum()
            + sum(crf.transitions[pair] for pair in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        for start, end in pairwise(sequences.bounds)
        if end > start
    ]


def detect_spans(spark, tagger, text: str) -> list[tuple]:
    [row] = personal_data.find_spans(documents(spark, [(1, text)]), tagger).collect()
    return [(span.kind, text[span.start : span.end]) for span in row.spans]


def test_viterbi_finds_highest_scoring_path(chain):
    crf, sequences = chain
    expected = [
        label
        for scores in compute_path_scores(crf, sequences)
        for label in max(scores, key=scores.get)
    ]
    assert crf.decode(sequences).tolist() == expected


def test_gradients_match_finite_differences_of_log_likelihood(chain):
    crf, sequences = chain
    paths = [(2,), (0, 1, 1, 2, 0), (1, 0), (2, 2, 1)]

    def compute_log_likelihood() -> float:
        pairs = zip(compute_path_scores(crf, sequences), paths, strict=True)
        return sum(
            scores[path] - np.logaddexp.reduce(list(scores.values()))
            for scores, path in pairs
        )

    gradients = crf.gradients(sequences, np.concatenate(paths))
    baseline = compute_log_likelihood()
    for params, gradient in zip((crf.weights, crf.transitions), gradients, strict=True):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                "a",
                "1",
                "22",
                ".",
                ".3",
                "@",
                "a@b.c",
                "_",
                "-",
                " ",
                "+",
                "+1",
                "(",
                "é",
            ]
        )
    )
)
def test_guarded_patterns_match_same_spans_as_reference_patterns(fragments):
    text = "".join(fragments)
    for kind, (pattern, _) in PATTERNS.items():
        assert [m.span() for m in pattern.finditer(text)] == [
            m.span() for m in re.finditer(REFERENCE_PATTERNS[kind], text)
        ]


def test_matches_failing_validation_are_dropped_without_retry():
    valid_text = "10.0.0.255, 0001.2.3.4, 4111-1111-1111-1111, +44 20 7946 0000"
    invalid_text = "1256.0.0.1, 4111 1111 1111 1112, 4111111111111111 0000, +1 234 5678"
    assert [kind for kind, *_ in find_validated_spans(valid_text)] == [
        "ip",
        "ip",
        "card",
        "phone",
    ]
    assert (
        list(
            find_validated_spans(
                f"{invalid_text}, {'1' * 200_000}.1.1.1 {'a' * 200_000} @"
            )
        )
        == []
    )


def test_combines_pattern_and_tagger_spans_with_code_point_offsets(spark, tagger):
    text = (
        "雨🙂 We met Dr. Zoë Quill in the hall, who lives at 12 Harbour Road now.\n"
        "Write to zq@example.org or call (555) 010-4477 or +1 (555) 010-9999 today.\n"
        "The login has password=c0ffee12ab34cd56 and the host is 192.0.2.7 for The Big Summer Sale."
    )
    assert detect_spans(spark, tagger, text) == [
        *(
            ("email", "zq@example.org"),
            ("ip", "192.0.2.7"),
            ("phone", "+1 (555) 010-9999"),
        ),
        *(("address", "12 Harbour Road"), ("name", "Zoë Quill")),
        *(("secret", "c0ffee12ab34cd56"), ("telephone", "(555) 010-4477")),
    ]


def test_span_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = personal_examples.generate_examples(spark, 1_000, seed=1).collect()
    result_df = personal_data.find_spans(
        documents(spark, [(doc_id, row.text) for doc_id, row in enumerate(held_out)]),
        tagger,
    )
    detections = [
        (row.doc_id, span)
        for row in result_df.collect()
        for span in row.spans
        if span.kind not in ("ip", "card")
    ]
    predicted_spans = {(doc_id, span.start, span.end) for doc_id, span in detections}
    expected_spans = {
        (doc_id, span.start, span.end)
        for doc_id, row in enumerate(held_out)
        for span in row.spans
    }
    assert len(predicted_spans & expected_spans) >= 0.92 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_edge_case_rows_have_no_spans_and_span_at_end_of_long_text_is_detected(
    spark, tagger
):
    assert count_by_columns(
        personal_data.find_spans(documents(spark, make_edge_case_rows()), tagger),
        "size(spans)",
    ) == {(0,): len(make_edge_case_rows())}
    assert detect_spans(spark, tagger, "word " * 30_000 + "SSN 000-12-3456") == [
        ("ssn", "000-12-3456")
    ]


def test_redaction_falls_back_to_patterns_when_training_data_is_empty(spark):
    untrained_tagger = personal_data.train(
        personal_examples.generate_examples(spark, 10).limit(0)
    )
    input_df = documents(
        spark, [(1, "é a@1.2.3.4.org, 192.0.2.7!"), (2, None), (3, "")]
    )
    redacted_df = personal_data.redact(input_df, untrained_tagger)
    assert set(count_by_columns(redacted_df, "doc_id", "text")) == {
        (1, "é [email], [ip]!"),
        (2, None),
        (3, ""),
    }
    assert_columns_preserved(redacted_df, input_df)
