"""Toxicity scoring with a subsequence-kernel SVM, which also matches obfuscations such as "id.iot" and "stuupid".

The model is trained on labelled sentences as a multiple-instance SVM (Andrews et al., 2002): all words of a clean
sentence are negatives, and the positives are the words that best explain a toxic label (the paper's "witnesses").
Spark computes word statistics and mines hard negatives over all examples; only a bounded working set reaches the
solver. The kernel is approximated with Nyström landmarks, and the trained model reduces to one weight per landmark
subsequence, so the cost of scoring a word is independent of the number of landmarks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    split,
    struct,
    substring,
    xxhash64,
)

from tillroll.llm import words
from tillroll.llm.subsequences import Landmarks
from tillroll.llm.tasks import TextFunction, map_texts, apply_text_udf, sanitize_text
from tillroll.sources.tables import interim_scope, materialize

SAMPLE_PER_CLASS = 10_000
NUM_LANDMARKS = 512
MAX_POSITIVE_WORDS = 2_000
_MAX_CANDIDATE_WORDS = 20_000
_NEGATIVES_PER_PASS = 1_000
_MINING_PASSES = 3
_NEWTON_STEPS = 50
_PENALTY = 10.0
_INSULT_PURITY = 0.95
_STRONG_EVIDENCE = 10.0
_MIN_PEER_RATIO = 0.2
_SHINGLE_LENGTHS = (5, 6, 7)
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_WORD_LENGTH = 24
_WORDS_PER_TOP_MARGIN = 100
_MIN_MARGIN = -2.0
_OBFUSCATION_MARKER = "*"


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level SVM with margin ``features @ direction + bias``; ``calibration`` maps margins to a score."""

    landmarks: Landmarks
    direction: np.ndarray
    bias: float
    calibration: tuple[float, float, float] = (1.0, 1.0, 0.0)

    def word_margins(self, values: pa.StringArray) -> pa.Array:
        """Return the SVM decision value for each word."""
        return pa.array(
            self.landmarks.project(values, self.direction) + self.bias, pa.float32()
        )

    def margins(self) -> Column:
        """Return the maximum margin in ``text`` (``worst``), its ``word``, and the top 1% mean (``worst_part``)."""
        return apply_text_udf(
            self._margin_function, "worst double, worst_part double, word string"
        )

    def _margin_function(self) -> TextFunction:
        cache = words.WordCache(self.word_margins)

        def compute_text_margins(texts: pa.Array) -> pa.Array:
            tokens = extract_normalized_words(texts)
            cached_margins, indices = cache(tokens.values)
            margins = cached_margins.to_numpy()[indices]
            max_margins, top_means = np.full((2, len(texts)), _MIN_MARGIN)
            max_indices = np.full(len(texts), -1)
            for row in np.flatnonzero(np.diff(tokens.bounds)):
                row_margins = margins[tokens.bounds[row] : tokens.bounds[row + 1]]
                k = max(len(row_margins) // _WORDS_PER_TOP_MARGIN, 1)
                max_margins[row], top_means[row] = row_margins.max(), np.partition(
                    row_margins, -k
                )[-k:].mean(dtype=float)
                max_indices[row] = tokens.bounds[row] + row_margins.argmax()
            columns = [
                max_margins,
                top_means,
                tokens.values.take(pa.array(max_indices, mask=max_margins <= 0)),
            ]
            return pa.StructArray.from_arrays(columns, ["worst", "worst_part", "word"])

        return compute_text_margins


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the ``worst_word`` if any is classified as toxic.

    Every word of a text is scored. Null texts and texts without letters are scored as fully clean. If ``model`` is
    None, which :func:`train` returns for single-class labels, every score is 0.
    """
    if model is None:
        return documents.selectExpr(
            "doc_id", "0D AS score", "string(NULL) AS worst_word"
        )
    max_weight, top_mean_weight, intercept = model.calibration
    log_odds = (
        max_weight * col("found.worst")
        + top_mean_weight * col("found.worst_part")
        + intercept
    )
    return documents.select("doc_id", model.margins().alias("found")).select(
        "doc_id",
        (1 / (1 + exp(-log_odds))).alias("score"),
        col("found.word").alias("worst_word"),
    )


def sample_training_data(
    documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``per_class`` ids per label, sampled by hash. Null labels are skipped."""
    clean, toxic = (
        labels.where(col("toxic").cast("int") == label)
        .select("doc_id", "toxic")
        .orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = broadcast(clean.limit(per_class).union(toxic.limit(per_class)))
    return (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )


def train(
    labelled_df: DataFrame,
    num_landmarks: int = NUM_LANDMARKS,
    max_positive_words: int = MAX_POSITIVE_WORDS,
) -> ToxicityModel | None:
    """Train a model on ``text`` and ``toxic`` (0 or 1), or return None if either class has no indicative words.

    A text may be a sentence, or a document whose sentences inherit its label. Sentences are deduplicated, and one that
    also occurs in a clean text is labelled clean. Null labels are skipped. The solver receives at most
    ``max_positive_words`` words with their misspellings, and a few thousand hard negatives.
    """
    with interim_scope(labelled_df.sparkSession):
        texts = _downsample_near_duplicates(
            labelled_df.where("toxic IS NOT NULL").select(
                sanitize_text(), col("toxic").cast("int")
            )
        )
        sentences = texts.select(
            explode(split("text", r"[.!?]\s|\n")).alias("text"), "toxic"
        )
        word_stats = _compute_word_evidence(
            sentences.groupBy("text").agg(F.min("toxic").alias("toxic"))
        )
        clean_words = word_stats.where("evidence <= 0 AND clean > 0").selectExpr(
            "text", "clean AS uses"
        )
        positives = _select_positive_words(texts, word_stats, max_positive_words)
        negatives = [_collect_top_rows(clean_words, col("uses"))]
        if not len(positives) or not len(negatives[0]):
            return None

        model = _fit(positives, negatives, num_landmarks)
        for _ in range(_MINING_PASSES):
            negatives.append(
                _collect_top_rows(
                    clean_words,
                    apply_text_udf(
                        lambda current_model=model: current_model.word_margins, "float"
                    ),
                )
            )
            model = _fit(positives, negatives, num_landmarks)
        return replace(model, calibration=_calibrate(texts, model))


def extract_normalized_words(texts: pa.Array) -> words.Words:
    """Extract lowercase words, stripping embedded symbols and joining spaced-out letters.

    Long words are split into overlapping chunks.
    """
    data, offsets = words.to_utf8_buffers(pc.utf8_lower(texts))
    is_letter = words.build_character_mask(data, str.isalpha)
    starts, ends, bounds = words.find_runs(is_letter, offsets)
    letters = data[is_letter]
    run_offsets = words.sizes_to_bounds(ends - starts)
    is_single_letter = (
        pc.utf8_length(words.from_utf8_buffers(letters, run_offsets)).to_numpy() == 1
    )
    spaces_before = np.cumsum(data <= 32, dtype=np.int32)[starts]
    is_boundary = np.ones(len(run_offsets), bool)
    is_boundary[1:-1] = (np.diff(spaces_before) > 0) & ~(
        is_single_letter[1:] & is_single_letter[:-1]
    )
    is_boundary[bounds] = True
    values = words.from_utf8_buffers(letters, run_offsets[is_boundary])
    bounds = words.sizes_to_bounds(is_boundary)[bounds]

    stride = _MAX_WORD_LENGTH // 2
    chunk_counts = np.maximum((pc.utf8_length(values).to_numpy() - 1) // stride, 1)
    long_words = values.filter(chunk_counts > 1).to_pylist()
    chunks = [
        word[i : i + _MAX_WORD_LENGTH]
        for word in long_words
        for i in range(0, len(word) - stride, stride)
    ]
    indices = words.owners(words.sizes_to_bounds(chunk_counts))
    indices[np.repeat(chunk_counts > 1, chunk_counts)] = len(values) + np.arange(
        len(chunks)
    )
    words_and_chunks = pa.concat_arrays([values, pa.array(chunks, pa.string())])
    return words.Words(
        words_and_chunks.take(indices), words.sizes_to_bounds(chunk_counts)[bounds]
    )


def _downsample_near_duplicates(texts: DataFrame) -> DataFrame:
    """Downsample near-duplicate examples, whose rare words would otherwise all appear toxic.

    For each shingle length, texts with the same label and MinHash are reduced to at most one representative.
    """

    def add_minhashes(batch: pa.RecordBatch) -> dict:
        tokens = words.split_on_whitespace(batch["text"])
        minhashes = np.zeros((len(batch), len(_SHINGLE_LENGTHS)), np.int64)
        rolling_hash = words.RollingHash(tokens.hashes()[0])
        for column, length in zip(minhashes.T, _SHINGLE_LENGTHS, strict=True):
            starts = np.flatnonzero(words.window_fits(tokens.bounds, length))
            np.minimum.at(
                column, tokens.owners()[starts], rolling_hash.windows(starts, length)
            )
        signatures = words.to_list_array(
            minhashes[minhashes < 0], words.sizes_to_bounds((minhashes < 0).sum(axis=1))
        )
        return {"text": batch["text"], "toxic": batch["toxic"], "minima": signatures}

    hashed_df = map_texts(
        texts, add_minhashes, "text string, toxic int, minima array<bigint>"
    )
    hashed_df = materialize(
        hashed_df.withColumn("example", xxhash64("text", "toxic")).dropDuplicates(
            ["example"]
        )
    )
    groups = hashed_df.select("toxic", "example", explode("minima").alias("minimum"))
    representatives = (
        groups.groupBy("toxic", "minimum")
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
    )
    downsampled_df = hashed_df.join(representatives, "example", "left").where(
        "size(minima) = coalesce(count, 0)"
    )
    return materialize(downsampled_df.select("text", "toxic"))


def _compute_word_evidence(sentences: DataFrame) -> DataFrame:
    """Return each word as ``text``, with its sentence counts per label and toxic-to-neutral log-likelihood ratio."""

    def count_by_label(batch: pa.RecordBatch) -> dict:
        tokens = extract_normalized_words(batch["text"])
        encoded = tokens.values.dictionary_encode()
        pairs = encoded.indices.to_numpy() * np.int64(len(batch)) + tokens.owners()
        word_ids, sentence_ids = np.divmod(np.unique(pairs), len(batch))
        bins = 2 * word_ids + batch["toxic"].to_numpy()[sentence_ids]
        clean, toxic = (
            np.bincount(bins, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
        )
        return {"text": encoded.dictionary, "clean": clean, "toxic": toxic}

    partial_counts = map_texts(
        sentences, count_by_label, "text string, clean bigint, toxic bigint"
    )
    counts = materialize(
        partial_counts.groupBy("text").agg(
            *(F.sum(name).alias(name) for name in ("clean", "toxic"))
        )
    )
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    purity = base_rate + _INSULT_PURITY * (1 - base_rate)
    evidence = col("toxic") * math.log(purity / base_rate) + col("clean") * math.log(
        (1 - purity) / (1 - base_rate)
    )
    return counts.withColumn("evidence", evidence)


def _select_positive_words(
    texts: DataFrame, word_stats: DataFrame, limit: int
) -> pa.Table:
    """Select the top-scoring word of each toxic text, plus any other words in it with a comparably high score.

    Rare words back off to the evidence of their stem.
    """
    stem = explode(
        array_distinct(
            array("text", *(substring("text", 1, size) for size in _STEM_LENGTHS))
        )
    )
    stemmed = word_stats.withColumn("stem", stem)
    stem_evidence = F.sum(
        least("evidence", lit(_STRONG_EVIDENCE))
    )  # Cap so one word can't dominate its stem.
    stems = (
        stemmed.groupBy("stem").agg(stem_evidence.alias("shared")).where("shared > 0")
    )
    with_stem_evidence = stemmed.where("evidence > 0").join(
        materialize(stems), "stem", "left"
    )
    by_word = with_stem_evidence.groupBy("text", col("toxic").alias("uses"))
    max_evidence = F.round(F.max(greatest("evidence", "shared")), 6).alias("suspicion")
    candidates = _collect_top_rows(
        by_word.agg(max_evidence), struct("suspicion", "uses"), _MAX_CANDIDATE_WORDS
    )
    scores = np.append(candidates["suspicion"].to_numpy(), 0)

    def select_ranks(batch: pa.RecordBatch, ranked_words: pa.ChunkedArray) -> dict:
        tokens = extract_normalized_words(batch["text"])
        ranks = (
            pc.index_in(tokens.values, ranked_words)
            .fill_null(len(ranked_words))
            .to_numpy()
        )
        bounds = np.unique(tokens.bounds)
        top_ranks = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds))
        is_high_scoring = scores[ranks] > np.maximum(
            scores[top_ranks] * _MIN_PEER_RATIO, _STRONG_EVIDENCE
        )
        return {"rank": np.unique(ranks[(ranks == top_ranks) | is_high_scoring])}

    selected_ranks = map_texts(
        texts.where("toxic = 1"),
        partial(select_ranks, ranked_words=candidates["text"]),
        "rank int",
    )
    is_selected = np.isin(
        np.arange(len(candidates)),
        selected_ranks.distinct().toArrow()["rank"].to_numpy(),
    )
    return candidates.filter(is_selected).sort_by([("uses", "descending")])[:limit]


def _collect_top_rows(
    df: DataFrame, sort_key: Column, limit: int = _NEGATIVES_PER_PASS
) -> pa.Table:
    return (
        df.withColumn("by", sort_key)
        .orderBy(desc("by"), "text")
        .limit(limit)
        .toArrow()
        .drop_columns("by")
    )


def _fit(
    positives: pa.Table, mined_negatives: list[pa.Table], size: int
) -> ToxicityModel:
    """Fit on Nyström features. The landmarks are the most frequent positives and each pass's hardest negatives."""
    negatives = (
        pd.concat(map(pa.Table.to_pandas, mined_negatives))
        .sort_index(kind="stable")
        .drop_duplicates()
    )
    toxic_words = positives["text"].to_pylist()
    clean_words = negatives["text"].tolist()
    landmarks = Landmarks(pa.array((toxic_words[: size // 2] + clean_words)[:size]))
    basis = landmarks.features(landmarks.values)
    eigvals, eigvecs = np.linalg.eigh((basis @ basis.T).astype(float))
    whitening = basis.T @ (
        eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    ).astype(np.float32)

    # Augment each positive by inserting a marker character, so the model learns how much obfuscation to tolerate.
    costs = dict(zip(toxic_words, np.sqrt(positives["uses"].to_numpy()), strict=True))
    costs |= {
        f"{w[:i]}{_OBFUSCATION_MARKER}{w[i:]}": costs[w] / len(w)
        for w in toxic_words
        for i in range(1, len(w))
    }
    labels = np.repeat([1.0, -1.0], [len(costs), len(clean_words)])
    examples = pa.array([*costs, *clean_words])
    features = np.concatenate(
        [
            landmarks.features(examples[i:][:256]) @ whitening
            for i in range(0, len(labels), 256)
        ]
    )
    penalties = _PENALTY * np.concatenate(
        [list(costs.values()), np.sqrt(negatives["uses"].to_numpy())]
    )
    *weights, bias = _fit_svm(features, labels, penalties)
    return ToxicityModel(landmarks, whitening @ np.float32(weights), float(bias))


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a squared-hinge SVM by primal Newton steps (Chapelle, 2007). Return the weights followed by the bias."""
    features = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([*np.ones(features.shape[1] - 1), 1e-3])

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ ridge @ weights
            + penalties @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    def newton_update(weights: np.ndarray) -> np.ndarray:
        is_support = labels * (features @ weights) < 1
        weighted = features[is_support].T * penalties[is_support]
        return np.linalg.solve(
            ridge + weighted @ features[is_support], weighted @ labels[is_support]
        )

    return _minimise(loss, newton_update, len(ridge))


def _minimise(loss: Callable, newton_update: Callable, size: int) -> np.ndarray:
    """Minimise a convex loss by Newton's method with backtracking line search, starting from zero."""
    weights = np.zeros(size)
    for _ in range(_NEWTON_STEPS):
        step, current_loss = newton_update(weights) - weights, loss(weights)
        trials = (weights + step / 2**halvings for halvings in range(20))
        if (
            new_weights := next(
                (trial for trial in trials if loss(trial) < current_loss * (1 - 1e-9)),
                None,
            )
        ) is None:
            break
        weights = new_weights
    return weights


def _calibrate(texts: DataFrame, model: ToxicityModel) -> tuple[float, float, float]:
    """Fit Platt scaling coefficients on a histogram of the two text-level margins."""
    margins_df = texts.select("toxic", model.margins().alias("found"))
    histogram = margins_df.groupBy(
        F.round("found.worst", 2), F.round("found.worst_part", 2), lit(1.0), "toxic"
    ).count()
    *columns, toxic, counts = np.array(sorted(histogram.collect())).T
    features = np.column_stack(columns)
    class_counts = np.where(toxic, counts @ toxic, counts @ (1 - toxic))
    targets = (toxic * class_counts + 1) / (class_counts + 2)
    ridge = np.diag([0.1, 0.1, 1e-3])

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + weights @ ridge @ weights / 2
        )

    def newton_update(weights: np.ndarray) -> np.ndarray:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + ridge
        return weights + np.linalg.solve(
            hessian, features.T @ (counts * (targets - probs)) - ridge @ weights
        )

    # A higher margin must never lower the score, so any margin weight that would be negative is forced to zero.
    ridge[:2, :2] += np.diag(1e9 * (_minimise(loss, newton_update, len(ridge))[:2] < 0))
    return tuple(_minimise(loss, newton_update, len(ridge)).round(6).tolist())
