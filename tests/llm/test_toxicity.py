"""Test the kernel against a reference implementation and the classifier on held-out text. Insults are test data."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, make_edge_case_rows, prose, count_by_columns
from tillroll.llm import subsequences, toxicity, words

INSULTS = ["idiot", "stupid", "pathetic", "nitwit", "imbécile"]


def reference_kernel(a: str, b: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            weights["".join(f" {word} "[i] for i in indices)] += subsequences.DECAY ** (
                indices[2] - indices[0] - 2
            )
        return weights

    left = compute_subsequence_weights(a)
    right = compute_subsequence_weights(b)
    return (
        sum(left[key] * right[key] for key in left)
        / math.hypot(*left.values())
        / math.hypot(*right.values())
    )


def make_sentence(rng: Random, insult: str = "") -> str:
    return f"{prose(rng, rng.randint(1, 6))} {insult} {prose(rng, rng.randint(1, 6), 'south')}."


def make_labelled_df(spark, rows):
    return documents(spark, rows).selectExpr("text", "doc_id AS toxic")


def score_texts(spark, model, texts: list[str]) -> list[float]:
    return [
        row.score
        for row in sorted(
            toxicity.score(documents(spark, [*enumerate(texts)]), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    rows = [(1, make_sentence(rng, insult)) for insult in INSULTS * 12] + [
        (0, make_sentence(rng)) for _ in range(400)
    ]
    return toxicity.train(
        make_labelled_df(spark, [*rows, (None, "idiot " * 50), (1, None), (0, "")])
    )


def test_features_and_projections_match_normalized_kernel():
    landmark_words = ["idiot", "banana", "é"]
    query_words = ["idxiot", "a", "nanana", "雨idiot", "idiot"]
    landmarks = subsequences.Landmarks(pa.array(landmark_words))
    basis = landmarks.features(landmarks.values)
    expected = np.array(
        [
            [reference_kernel(word, landmark) for landmark in landmark_words]
            for word in query_words
        ]
    )
    assert np.allclose(
        landmarks.features(pa.array(query_words)) @ basis.T, expected, atol=1e-5
    )
    coefficients = np.float32([2, -1, 3])
    assert np.allclose(
        landmarks.project(pa.array(query_words), coefficients @ basis),
        expected @ coefficients,
        atol=1e-5,
    )


def test_normalizes_words_and_splits_long_words_into_overlapping_chunks():
    normalized = toxicity.extract_normalized_words(
        pa.array(["You I.D.I.O.T, so st*upid é b c", "d", "", "a" * 24 + "bc"])
    )
    assert words.to_list_array(normalized.values, normalized.bounds).to_pylist() == [
        ["you", "idiot", "so", "stupid", "ébc"],
        ["d"],
        [],
        ["a" * 24, "a" * 12 + "bc"],
    ]


def test_classifies_held_out_sentences(spark, model):
    rng = Random(10)
    assert (
        min(
            score_texts(
                spark, model, [make_sentence(rng, insult) for insult in INSULTS * 10]
            )
        )
        > 0.5
    )
    assert (
        max(score_texts(spark, model, [make_sentence(rng) for _ in range(300)])) < 0.5
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "i d i o t",
        "I.D.I.O.T",
        "idxiot",
        "stuupid",
        "st*up1id",
        "patheztic",
        "nit-wit",
        "imbeécile",
        "idiots",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [make_sentence(Random(1), insult) for insult in obfuscated],
            )
        )
        > 0.5
    )


def test_scores_edge_cases_as_non_toxic_and_detects_insults_at_end_of_long_text(
    spark, model
):
    toxic_suffix_row = (1, prose(Random(0), 30_000) + " stupid" * 300)
    scored_df = toxicity.score(
        documents(spark, [toxic_suffix_row, *make_edge_case_rows()]), model
    )
    assert count_by_columns(
        scored_df.filter("score >= 0.5"), "doc_id", "worst_word"
    ) == {(1, "stupid"): 1}
    assert scored_df.filter("score >= 0").count() == len(make_edge_case_rows()) + 1


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_yields_zero_scores(spark, label):
    assert score_texts(
        spark,
        toxicity.train(make_labelled_df(spark, [(label, "you idiot")])),
        ["idiot", None],
    ) == [0, 0]


def test_training_sample_is_capped_per_class(spark):
    labels_df = spark.range(50).selectExpr(
        "id AS doc_id", "CASE WHEN id < 3 THEN 1 WHEN id < 40 THEN 0 END AS toxic"
    )
    sample_df = toxicity.sample_training_data(
        documents(spark, [(doc_id, "text") for doc_id in range(50)]),
        labels_df,
        per_class=5,
    )
    assert count_by_columns(sample_df, "toxic") == {(0,): 5, (1,): 3}


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    rng = Random(13)
    base_words = f"{prose(rng, 60, 'east')} idiot".split()
    near_duplicates = [
        " ".join(word if rng.random() > 0.02 else prose(rng, 1) for word in base_words)
        for _ in range(300)
    ]
    rows = [(1, make_sentence(rng, insult)) for insult in INSULTS * 40] + [
        (0, make_sentence(rng)) for _ in range(400)
    ]
    model = toxicity.train(
        make_labelled_df(
            spark, [*rows, *((1, text) for text in near_duplicates if "idiot" in text)]
        )
    )
    benign_score, toxic_score = score_texts(
        spark, model, [" ".join(base_words[:-1]), " ".join(base_words)]
    )
    assert benign_score < 0.5 < toxic_score
