"""Language identification with one unigram model per language over a fixed, public subword vocabulary.

A text's probability under a language is the sum over all its segmentations into pieces, computed in linear time by the
forward algorithm. Using a tokenizer's own segmentation would favour the languages it was built for. Pieces don't span
words, so the sum factorises by word and is computed once per distinct word. Piece probabilities are learned from the
word counts of all labelled documents by expectation-maximisation (EM), with one Spark aggregation per step.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillroll.llm import words
from tillroll.llm.tasks import (
    TextFunction,
    map_batches,
    map_texts,
    iter_slices,
    apply_text_udf,
    sanitize_text,
)
from tillroll.sources.tables import interim_scope, materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_SCORE = 0.5
MAX_LANGUAGES = 256
_SMOOTHING = 0.01
_LATTICE_CELLS = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte pieces. Node 0 is the root, and ``branches`` holds ``256 * parent + byte`` for nodes 1 onwards."""

    branches: pd.Index
    piece_of_node: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> "Vocabulary":
        """Build a vocabulary from ``pieces`` plus all single bytes, so that any text can be segmented."""
        piece_ids = {
            piece: idx
            for idx, piece in enumerate(sorted({*pieces, *map(bytes, zip(range(256)))}))
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: idx for idx, prefix in enumerate(prefixes)}
        branches = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            branches,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes]),
            len(piece_ids),
        )

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a tiktoken rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls.of([base64.b64decode(line.split()[0]) for line in lines])


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, vocabulary: Vocabulary, values: pa.StringArray):
        data, offsets = words.to_utf8_buffers(
            pc.binary_replace_slice(values, 0, 0, " ")
        )
        byte_to_word = words.owners(offsets)
        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = (
                vocabulary.branches.get_indexer(256 * nodes + data[starts + length]) + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            pieces = vocabulary.piece_of_node[nodes]
            edges.append(np.stack([starts, starts + length, pieces])[:, pieces >= 0])
            has_next_byte = starts + length < offsets[byte_to_word[starts] + 1]
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]
        starts, ends, self.pieces = np.concatenate(edges, axis=1)
        self.words = byte_to_word[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._first = offsets[:-1] + np.arange(len(values))
        self._last = offsets[1:] + np.arange(len(values))

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, given the edge log probabilities."""
        return self._forward(weights)[self._last]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self._forward(weights)
        backward = self._sweep(
            self._targets,
            self._sources,
            self._last[self.words] - self._sources,
            weights,
        )
        return np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._last[self.words]]
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._sources,
            self._targets,
            self._targets - self._first[self.words],
            weights,
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node, one depth at a time across all words."""
        totals = np.zeros((self._last[-1] + 1, *weights.shape[1:]))
        order = np.argsort(depths * len(totals) + targets)
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        for start, end in pairwise(
            np.flatnonzero(np.diff(depths[order[offsets[:-1]]], prepend=0, append=0))
        ):
            in_edges = slice(offsets[start], offsets[end])
            scores = totals[sources[in_edges]] + weights[in_edges]
            totals[targets[offsets[start:end]]] = np.logaddexp.reduceat(
                scores, offsets[start:end] - offsets[start]
            )
        return totals


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models.

    ``log_probabilities`` has a row per piece and a column per language, plus a final uniform one for unknown languages.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def prediction(self) -> Column:
        """Return a struct of the most likely ``language`` for ``text`` and its posterior ``score`` under equal priors.

        The score is low if a text is ambiguous or resembles no known language. Ties go to the first language in
        code-point order. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages.
        """
        return apply_text_udf(self._predictor, "language string, score double")

    def _predictor(self) -> TextFunction:
        cache = words.WordCache(self._word_likelihoods)
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> pa.Array:
            tokenized = words.extract_lowercase_words(texts, str.isalpha)
            (word_scores, word_indices), text_indices = (
                cache(tokenized.values),
                tokenized.owners(),
            )
            scores_by_lang = word_scores.flatten().to_numpy().reshape(-1, len(labels)).T
            totals = np.stack(
                [
                    np.bincount(text_indices, col[word_indices], len(texts))
                    for col in scores_by_lang
                ]
            )
            posterior = np.exp(totals - np.logaddexp.reduce(totals.astype(float)))
            best_idx = totals[: max(len(self.languages), 1)].argmax(axis=0)
            best_idx[np.diff(tokenized.bounds) == 0] = len(self.languages)
            posterior[-1] = 0
            score = posterior[best_idx, np.arange(len(texts))].round(6)
            return pa.StructArray.from_arrays(
                [labels.take(best_idx), score], ["language", "score"]
            )

        return predict

    def _word_likelihoods(self, values: pa.StringArray) -> pa.Array:
        n_labels = self.log_probabilities.shape[1]
        lattices = (
            Lattice(self.vocabulary, values[rows])
            for rows in iter_slices(values, _LATTICE_CELLS // n_labels)
        )
        chunks = [
            lattice.log_likelihoods(self.log_probabilities[lattice.pieces]).ravel()
            for lattice in lattices
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate([[], *chunks], dtype=np.float32), n_labels
        )


def train(
    labelled_df: DataFrame, vocabulary: Vocabulary | None = None, steps: int = 3
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    The model stores a probability per piece and language, so exceeding ``MAX_LANGUAGES`` raises ``ValueError``.
    """
    vocabulary = vocabulary or Vocabulary.read()
    texts = labelled_df.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    with interim_scope(labelled_df.sparkSession):
        partial_counts = map_texts(
            texts, _count_words, "lang string, word string, uses bigint"
        )
        word_counts = materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
        )
        languages = sorted(
            row.lang
            for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

        uniform = np.full((vocabulary.size, len(languages) + 1), 1 / vocabulary.size)
        model = LanguageModel(vocabulary, languages, np.log(uniform, dtype=np.float32))
        for _ in range(steps):
            expected_counts = map_batches(
                word_counts,
                partial(_compute_expected_counts, model=model),
                "cell bigint, uses double",
            )
            totals = (
                expected_counts.groupBy("cell")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            piece_counts = uniform.copy()
            piece_counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
            smoothed = (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
                axis=0
            ) + _SMOOTHING * uniform
            model = LanguageModel(
                vocabulary, languages, np.log(smoothed, dtype=np.float32)
            )
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the ``language`` and ``score`` from :meth:`LanguageModel.prediction`."""
    return documents.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any known one) with a score of at least ``min_score``.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    scored_df = documents.select(
        struct("*").alias("document"), model.prediction().alias("found")
    )
    is_match = F.col("found.language").isin(languages or model.languages) & (
        F.col("found.score") >= min_score
    )
    return scored_df.where(is_match).select("document.*")


def _count_words(batch: pa.RecordBatch) -> dict:
    tokenized = words.extract_lowercase_words(batch["text"], str.isalpha)
    languages = batch["lang"].dictionary_encode()
    values = tokenized.values.dictionary_encode()
    n_langs = len(languages.dictionary)
    counts = np.bincount(
        values.indices.to_numpy() * np.int64(n_langs)
        + languages.indices.to_numpy()[tokenized.owners()]
    )
    word_ids, lang_ids = np.divmod(np.flatnonzero(counts), n_langs)
    return {
        "lang": languages.dictionary.take(lang_ids),
        "word": values.dictionary.take(word_ids),
        "uses": counts[counts > 0],
    }


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected (piece, language) counts, keyed by flat index into ``model.log_probabilities``."""
    log_probs = model.log_probabilities
    totals = np.zeros(log_probs.size)
    for batch in batches:
        for chunk in (
            batch[rows] for rows in iter_slices(batch["word"], _LATTICE_CELLS // 4)
        ):
            lattice = Lattice(model.vocabulary, chunk["word"])
            lang_ids = pc.index_in(chunk["lang"], pa.array(model.languages)).to_numpy()
            flat_idx = lattice.pieces * log_probs.shape[1] + lang_ids[lattice.words]
            np.add.at(
                totals,
                flat_idx,
                lattice.posteriors(log_probs.take(flat_idx))
                * chunk["uses"].to_numpy()[lattice.words],
            )
    yield pa.record_batch({"cell": np.flatnonzero(totals), "uses": totals[totals != 0]})
