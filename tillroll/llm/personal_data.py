"""Detect personal data using validated patterns and a conditional random field (CRF) over word shapes.

Patterns match fixed-format values. The CRF tagger adds entities that can only be recognized by shape and context:
names, street addresses, national phone numbers, spelled-out emails, birth dates, account numbers and credentials.
It is trained on a small labelled table, and each task decodes all lines in a slice of texts as one batch.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when, xxhash64

from tillroll.llm import words
from tillroll.llm.crf import ChainCRF, Sequences
from tillroll.llm.personal_patterns import PREFILTER_PATTERN, find_validated_spans
from tillroll.llm.tasks import TextFunction, apply_text_udf, sanitize_text

MAX_EXAMPLES = 5_000
_EXAMPLES_PER_BATCH = 64
_MIN_CUE_COUNT = 8
_SLICE_BYTES = 2**20
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("checked", pa.bool_()),
    ]
)
_SHAPE_RULES = (
    (r"[^\p{Lu}\p{Nd}\x00-\x60\x7B-\x7F]+", "x"),
    (r"\p{Lu}+", "X"),
    (r"\p{Nd}+", "d"),
)
# Context window offsets for each of the three token features: shape, shape with length, and lowercased word.
_CONTEXT_OFFSETS = ((-1, 0, 1), (-2, -1, 0, 1, 2), (-3, -2, -1, 0, 1, 2))
_BEYOND_LINE, _UNSEEN = 0, 1


@dataclass(frozen=True)
class _Tokens:
    """Tokens (alphanumeric runs or single ASCII symbols) in a batch of texts, with byte offsets and line boundaries."""

    values: pa.StringArray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        data, offsets = words.to_utf8_buffers(texts)
        token_mask = words.build_character_mask(data, str.isalnum)
        symbol_offsets = np.flatnonzero(~token_mask & (data > 32) & (data < 127))
        token_mask[symbol_offsets] = True
        starts, ends, _ = words.find_runs(
            token_mask, np.concatenate([offsets, symbol_offsets, symbol_offsets + 1])
        )
        line_bounds = np.unique(
            np.searchsorted(
                starts, np.concatenate([offsets, np.flatnonzero(data == 10)])
            )
        )
        return cls(
            words.from_utf8_buffers(
                data[token_mask], words.sizes_to_bounds(ends - starts)
            ),
            starts,
            ends,
            line_bounds,
            offsets,
        )


def _extract_token_features(values: pa.StringArray) -> list[pa.Array]:
    shapes = pc.if_else(
        pc.and_(pc.utf8_is_alpha(values), pc.utf8_is_lower(values)), "x", values
    )
    encoded = shapes.dictionary_encode()
    dictionary = encoded.dictionary
    for pattern, replacement in _SHAPE_RULES:
        dictionary = pc.replace_substring_regex(dictionary, pattern, replacement)
    shapes = pc.if_else(
        pc.greater(pc.binary_length(dictionary), 3), "mixed", dictionary
    ).take(encoded.indices)
    length_buckets = np.digitize(
        pc.utf8_length(values).to_numpy(), [2, 3, 4, 5, 6, 8, 12, 16, 20, 21, 32]
    )
    shapes_with_length = pc.binary_join_element_wise(
        shapes, pa.array(length_buckets).cast(pa.string()), " "
    )
    return [shapes, shapes_with_length, pc.utf8_lower(values)]


@dataclass(frozen=True)
class _FeatureEncoder:
    """Encodes the features in each token's context window as IDs, using the training vocabularies in ``seen``."""

    seen: list[pa.Array]

    @property
    def per_template(self) -> int:
        return 2 * (max(map(len, self.seen)) + 2)

    def numbers(self, values: pa.StringArray) -> pa.Array:
        vocab_indices = (
            pc.index_in(feature, vocab)
            for feature, vocab in zip(
                _extract_token_features(values), self.seen, strict=True
            )
        )
        columns = [
            indices.fill_null(-1).to_numpy() + _UNSEEN + 1 for indices in vocab_indices
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.column_stack(columns).ravel(), len(columns)
        )

    def of(self, tokens: _Tokens, memo: words.WordCache) -> Sequences:
        feature_table, indices = memo(tokens.values)
        feature_ids = (
            feature_table.flatten()
            .to_numpy()
            .reshape(-1, len(self.seen))
            .T.take(indices, axis=1)
        )
        feature_ids[0] = 2 * feature_ids[0] + _is_adjacent_to_previous(tokens)
        padding = max(abs(offset) for window in _CONTEXT_OFFSETS for offset in window)
        positions = np.arange(len(indices)) + padding * (words.owners(tokens.lines) + 1)
        padded = np.full(
            (len(feature_ids), len(indices) + padding * (len(tokens.lines) + 1)),
            _BEYOND_LINE,
            np.int32,
        )
        padded[:, positions] = feature_ids
        rows = np.stack(
            [
                padded[i].take(positions + offset)
                for i, window in enumerate(_CONTEXT_OFFSETS)
                for offset in window
            ]
        )
        rows += self.per_template * np.arange(len(rows), dtype=np.int32)[:, None]
        return Sequences(rows, tokens.lines)


def _is_adjacent_to_previous(tokens: _Tokens) -> np.ndarray:
    is_adjacent = tokens.starts == np.roll(tokens.ends, 1)
    is_adjacent[tokens.lines[:-1]] = False
    return is_adjacent


@dataclass(frozen=True)
class Tagger:
    """BIO tagger: label 0 is outside any span, ``2 * i + 1`` begins a ``kinds[i]`` span and ``2 * i + 2`` continues it."""

    kinds: list[str]
    features: _FeatureEncoder
    crf: ChainCRF

    def span_function(self) -> TextFunction:
        """Build a per-task function that maps texts to spans in the format described in :func:`find_spans`."""
        memo = words.WordCache(self.features.numbers)

        def detect_spans(texts: pa.Array) -> pa.Array:
            predictions = self._tagged(texts, memo)
            spans = [[] for _ in range(len(texts))]
            candidate_rows = np.flatnonzero(
                pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
                    zero_copy_only=False
                )
            )
            for row in {*predictions, *candidate_rows.tolist()}:
                spans[row] = _merge_spans(texts[row].as_py(), predictions.get(row, []))
            return pa.array(spans, pa.list_(_SPAN_TYPE))

        return detect_spans

    def _tagged(
        self, texts: pa.Array, memo: words.WordCache
    ) -> dict[int, list[tuple[str, int, int]]]:
        """Return the predicted spans keyed by row index, in text order and with byte offsets."""
        tokens = _Tokens.of(texts)
        labels = self.crf.decode(self.features.of(tokens, memo))
        kind_ids = (labels - 1) // 2
        span_boundaries = np.flatnonzero(
            (labels % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0)
        )
        run_starts, run_ends, _ = words.find_runs(
            labels > 0, np.concatenate([tokens.lines, span_boundaries])
        )
        spans_by_row = {}
        for kind_id, start, end in zip(
            kind_ids[run_starts],
            tokens.starts[run_starts],
            tokens.ends[run_ends - 1],
            strict=True,
        ):
            row = int(np.searchsorted(tokens.texts, start, "right")) - 1
            spans_by_row.setdefault(row, []).append(
                (
                    self.kinds[kind_id],
                    start - tokens.texts[row],
                    end - tokens.texts[row],
                )
            )
        return spans_by_row


def _merge_spans(
    text: str, predicted_spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int, bool]]:
    validated_spans = list(find_validated_spans(text))
    covered_mask = np.zeros(len(text), bool)
    for _, start, end in validated_spans:
        covered_mask[start:end] = True
    text_bytes = text.encode()
    byte_offsets = [0, *(offset for span in predicted_spans for offset in span[1:])]
    char_offsets = list(
        accumulate(
            len(text_bytes[start:end].decode()) for start, end in pairwise(byte_offsets)
        )
    )
    candidate_spans = zip(
        (kind for kind, *_ in predicted_spans),
        char_offsets[::2],
        char_offsets[1::2],
        strict=True,
    )
    new_spans = sorted(
        (kind, start, end, False)
        for kind, start, end in candidate_spans
        if not covered_mask[start:end].all()
    )
    return [(*span, True) for span in validated_spans] + new_spans


def train(labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on at most ``max_examples`` short rows of ``text`` and ``spans``, sampled by hash.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. A null ``spans`` is treated as empty, and
    spans with a null field are skipped. Without training spans, the CRF predicts nothing and only patterns match.
    """
    sampled_rows = (
        labelled_df.select(sanitize_text(), "spans")
        .orderBy(xxhash64("text"), "spans")
        .take(max_examples)
    )
    examples = [
        (text, [span for span in spans or [] if span and None not in span])
        for text, spans in sampled_rows
    ]
    kinds = sorted({span.kind for _, spans in examples for span in spans})

    shapes, shapes_with_length, lowercased = _extract_token_features(
        _Tokens.of(pa.array([text for text, _ in examples], pa.string())).values
    )
    cue_words = [
        word
        for word, count in Counter(lowercased.to_pylist()).items()
        if count >= _MIN_CUE_COUNT and not word.isdigit()
    ]
    encoder = _FeatureEncoder(
        [shapes.unique(), shapes_with_length.unique(), pa.array(cue_words, pa.string())]
    )
    memo = words.WordCache(encoder.numbers)
    batches = []
    for batch_start in range(0, len(examples), _EXAMPLES_PER_BATCH):
        batch = examples[batch_start : batch_start + _EXAMPLES_PER_BATCH]
        tokens = _Tokens.of(pa.array([text for text, _ in batch]))
        batches.append((encoder.of(tokens, memo), _encode_labels(tokens, batch, kinds)))
    crf = ChainCRF.fit(
        batches,
        encoder.per_template * sum(map(len, _CONTEXT_OFFSETS)),
        2 * len(kinds) + 1,
    )
    return Tagger(kinds, encoder, crf)


def _encode_labels(
    tokens: _Tokens, examples: list[tuple], kinds: list[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.starts), np.int64)
    for text_offset, (text, spans) in zip(tokens.texts, examples, strict=False):
        for span in spans:
            start, end = (
                text_offset + len(text[:char_offset].encode())
                for char_offset in (span.start, span.end)
            )
            span_labels = labels[
                np.searchsorted(tokens.ends, start, "right") : np.searchsorted(
                    tokens.starts, end
                )
            ]
            span_labels[:] = 2 * kinds.index(span.kind) + 2
            span_labels[:1] -= 1
    return labels


def find_spans(documents_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans`` (``kind``, ``start``, ``end``, ``checked``).

    Offsets are in code points. Pattern matches have ``checked`` set and come first, sorted by kind and start.
    Predicted spans follow in the same order, excluding those fully covered by pattern matches; none crosses a line
    break. Null and empty texts yield an empty list.
    """
    return_type = "array<struct<kind: string, start: int, end: int, checked: boolean>>"
    return documents_df.select(
        "doc_id",
        apply_text_udf(tagger.span_function, return_type, _SLICE_BYTES).alias("spans"),
    )


def redact(documents_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span from :func:`find_spans`, or group of overlapping spans, with its kind in brackets."""

    def make_redactor() -> TextFunction:
        detect_spans = tagger.span_function()
        return lambda texts: pa.array(
            map(_mask_spans, texts.to_pylist(), detect_spans(texts).to_pylist()),
            pa.string(),
        )

    return documents_df.withColumn(
        "text",
        when(isnotnull("text"), apply_text_udf(make_redactor, "string", _SLICE_BYTES)),
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
