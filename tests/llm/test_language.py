"""Test forward-backward against brute-force segmentation, and accuracy on held-out texts in synthetic languages."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    count_by_columns,
)
from tillroll.llm import language

PIECES = [b" a", b"ab", b"aba", b"ba", b" ab", "é".encode(), b"abab\xc3"]


def enumerate_segmentations(word: bytes) -> list[list[bytes]]:
    prefixes = [
        word[:end]
        for end in range(1, len(word) + 1)
        if end == 1 or word[:end] in PIECES
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(word[len(prefix) :])
        ]
        if word
        else [[]]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    rows = [
        (doc_id, prose(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 20)
    ]
    return language.train(
        documents(
            spark,
            [*rows, (50, None, "mute"), (51, "123", "mute"), *make_edge_case_rows(10)],
        )
    )


def test_forward_backward_matches_brute_force_over_all_segmentations():
    vocab = sorted({*PIECES, *(bytes([byte]) for byte in range(256))})
    piece_probs = np.random.default_rng(0).random(len(vocab))
    words = ["ababa", "b", "ababé", "zz"]
    lattice = language.Lattice(language.Vocabulary.of(PIECES), pa.array(words))

    likelihoods = []
    expected_counts = np.zeros(len(vocab))
    for word in words:
        segmentations = [
            [vocab.index(piece) for piece in pieces]
            for pieces in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(
            sum(math.prod(piece_probs[piece_ids]) for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                math.prod(piece_probs[piece_ids]) / likelihoods[-1],
            )

    weights = np.log(piece_probs)[lattice.pieces]
    assert np.allclose(lattice.log_likelihoods(weights), np.log(likelihoods))
    assert np.allclose(
        np.bincount(lattice.pieces, lattice.posteriors(weights), len(vocab)),
        expected_counts,
    )


def test_identifies_short_held_out_texts_and_scores_unknown_language_low(spark, model):
    rng, langs = Random(7), list(SYLLABLES) * 50
    rows = [(doc_id, prose(rng, 4, lang).upper()) for doc_id, lang in enumerate(langs)]
    predictions = language.identify_language(documents(spark, rows), model).collect()
    confident_counts = Counter(
        (langs[row.doc_id], row.language) for row in predictions if row.score > 0.5
    )
    assert confident_counts == {("north", "north"): 50, ("south", "south"): 50}
    assert (
        {row.language for row in predictions}
        == set(model.languages)
        == {"north", "south"}
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mostly_south = (1, f"{prose(Random(0), 5_000)} {prose(Random(0), 20_000, 'south')}")
    result_df = language.identify_language(
        documents(spark, [mostly_south, *make_edge_case_rows()]), model
    )
    assert (
        result_df.filter("score BETWEEN 0 AND 1").count()
        == len(make_edge_case_rows()) + 1
    )
    assert count_by_columns(result_df.filter("doc_id IN (1, 906)"), "language") == {
        ("south",): 1,
        ("north",): 2,
    }
    assert set(
        count_by_columns(result_df.filter("language = 'und' AND score = 0"), "doc_id")
    ) == set(zip([900, 901, 902, None, -5]))


def test_filter_by_language_drops_documents_rejected_by_model(spark, model):
    rng = Random(8)
    input_df = documents(
        spark, [*enumerate([*(prose(rng, 9, lang) for lang in SYLLABLES), "42", None])]
    )
    filtered_df = language.filter_by_language(input_df, model)
    assert set(count_by_columns(filtered_df, "doc_id")) == {(0,), (1,)}
    assert_columns_preserved(filtered_df, input_df)
    assert set(
        count_by_columns(
            language.filter_by_language(input_df, model, ["south"]), "doc_id"
        )
    ) == {(1,)}

    empty_model = language.train(input_df)
    assert count_by_columns(
        language.identify_language(input_df, empty_model), "language", "score"
    ) == {("und", 0): 5}
    assert set(
        count_by_columns(language.filter_by_language(input_df, empty_model), "doc_id")
    ) == {(0,), (1,), (2,)}
