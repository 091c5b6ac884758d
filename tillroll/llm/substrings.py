"""Exact substring deduplication: remove passages that repeat in a corpus, found by iterative window doubling.

Every full window starts as a candidate, represented by its minimizer: the short sub-window with the smallest hash. The
minimizer depends only on the window's words, so equal windows share one and adjacent windows usually do. The first
level therefore counts a small fraction of all positions with no false negatives. If a sub-window is unique in the
corpus, its candidates are pruned. Repeated sub-windows are doubled in length and counted again, until no candidates
remain or they reach the full window length. Longer repeats are covered by overlapping full windows.

Counting uses map-side partial aggregation, and only unique windows are joined back to their documents. This avoids
skew: even if a third of the corpus shares a passage, its occurrences are never collected in one task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    struct,
)

from tillroll.llm import words
from tillroll.llm.joins import KEY_TYPE, document_key, join_document_results
from tillroll.llm.tasks import map_texts, stored_result, sanitize_text
from tillroll.sources.tables import materialize

WINDOW_WORDS = 35
FIRST_LEVEL_WORDS = 9
_RANGES_TYPE = "array<struct<start: int, end: int>>"
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    first_level: int = FIRST_LEVEL_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` word ranges.

    A word is removed if it is part of ``window`` consecutive words that also occur at another position, including in
    the same document. All occurrences are removed. Words are split on ASCII whitespace and are not normalised; full
    windows are compared by a 128-bit hash. Whitespace between retained words is preserved. Null texts become empty,
    texts shorter than a window are returned unchanged, and duplicate rows count as repeats of each other.
    ``first_level`` only affects performance.
    """
    texts = documents.select(document_key(), sanitize_text())
    return map_texts(
        join_document_results(
            texts, _find_repeated_windows(texts, window, min(first_level, window))
        ),
        partial(_remove_repeated_ranges, window=window),
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {_RANGES_TYPE}",
    )


@stored_result
def _find_repeated_windows(
    texts: DataFrame, window: int, first_level: int
) -> DataFrame:
    """Return ``key`` and ``candidates``, the ranges of word positions where a repeated full window starts."""
    all_positions = array(
        struct(lit(0).alias("start"), octet_length("text").alias("end"))
    )
    candidate_docs = texts.withColumn("candidates", all_positions)
    length = first_level
    while True:
        unique_ranges = materialize(
            _find_unique_ranges(candidate_docs, length, window, first_level)
        )
        candidate_docs = map_texts(
            join_document_results(candidate_docs, unique_ranges),
            partial(_prune_candidates, window=window),
            f"key {KEY_TYPE}, text string, candidates {_RANGES_TYPE}",
        )
        if (
            length == window
            or (candidate_docs := materialize(candidate_docs)).isEmpty()
        ):
            return candidate_docs.select("key", "candidates").dropDuplicates(["key"])
        length = min(2 * length, window)


def _find_unique_ranges(
    candidate_docs: DataFrame, length: int, window: int, first_level: int
) -> DataFrame:
    """Return, per ``key``, the candidate ranges whose sub-window of ``length`` words occurs only once."""
    hashes = ["hash", "second_hash"] if length == window else ["hash"]
    windows = map_texts(
        candidate_docs,
        partial(
            _select_windows,
            length=length,
            window=window,
            first_level=first_level,
            hashes=hashes,
        ),
        "doc_id bigint, content int, place bigint, "
        + ", ".join(f"{name} bigint" for name in hashes),
    )
    start = expr(f"int(place div {window})")
    candidate_range = struct(
        start.alias("start"),
        (start + col("place") % window + 1).cast("int").alias("end"),
    )
    return (
        windows.groupBy(*hashes)
        .agg(
            count("*").alias("seen"),
            *(F.max(name).alias(name) for name in ("doc_id", "content", "place")),
        )
        .filter("seen = 1")
        .groupBy(struct("doc_id", "content").alias("key"))
        .agg(collect_list(candidate_range).alias("alone"))
    )


def _select_windows(
    batch: pa.RecordBatch, length: int, window: int, first_level: int, hashes: list[str]
) -> dict:
    """Hash the representative sub-windows of ``length`` words; ``place`` encodes the candidate range of each."""
    tokenized = words.split_on_whitespace(batch["text"])
    hashers = [
        words.RollingHash(word_hashes)
        for word_hashes in tokenized.hashes()[: len(hashes)]
    ]
    candidates = np.flatnonzero(
        _ranges_to_mask(batch["candidates"], tokenized.bounds)
        & words.window_fits(tokenized.bounds, window)
    )

    first_level_hashes = hashers[0].windows(
        np.arange(tokenized.bounds[-1] - first_level + 1), first_level
    )
    minimizer_starts = _sliding_argmin(first_level_hashes, window - first_level + 1)[
        candidates
    ]
    subwindow_starts = np.minimum(
        minimizer_starts, candidates + window - length
    )  # Extend right to the candidate's end, then left.

    run_starts = np.flatnonzero(np.diff(subwindow_starts, prepend=-1))
    first = candidates[run_starts]
    last = candidates[np.roll(run_starts, -1) - 1]
    doc_indices = np.searchsorted(tokenized.bounds, first, "right") - 1
    doc_id, content = batch["key"].take(doc_indices).flatten()
    hash_columns = {
        name: hasher.windows(subwindow_starts[run_starts], length)
        for name, hasher in zip(hashes, hashers, strict=True)
    }
    encoded_ranges = (first - tokenized.bounds[doc_indices]) * window + last - first
    return {
        "doc_id": doc_id,
        "content": content,
        "place": encoded_ranges,
        **hash_columns,
    }


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``span`` hashes, breaking ties by lowest index."""
    packed_minima = hashes.view(np.uint64) & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_span = current_span + step
    return (packed_minima & _POSITION_MASK).astype(np.int64)


def _prune_candidates(batch: pa.RecordBatch, window: int) -> dict:
    data, offsets = words.to_utf8_buffers(batch["text"])
    *_, bounds = words.find_runs(words.is_non_whitespace(data), offsets)
    is_candidate = (
        _ranges_to_mask(batch["candidates"], bounds)
        & ~_ranges_to_mask(batch["alone"], bounds)
        & words.window_fits(bounds, window)
    )
    candidates = _mask_to_ranges(is_candidate, bounds)
    rows_with_candidates = np.flatnonzero(candidates.value_lengths())
    columns = {"key": batch["key"], "text": batch["text"], "candidates": candidates}
    return {name: column.take(rows_with_candidates) for name, column in columns.items()}


def _remove_repeated_ranges(batch: pa.RecordBatch, window: int) -> dict:
    data, offsets = words.to_utf8_buffers(batch["text"])
    word_starts, _, bounds = words.find_runs(words.is_non_whitespace(data), offsets)
    repeat_starts = np.flatnonzero(_ranges_to_mask(batch["candidates"], bounds))
    is_removed = words.build_coverage_mask(
        repeat_starts, repeat_starts + window, len(word_starts)
    )

    run_starts, run_ends, run_bounds = words.find_runs(is_removed, bounds)
    byte_starts = word_starts[run_starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[run_ends],
        offsets[1:][words.owners(run_bounds)],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return {
        "doc_id": batch["key"].field("doc_id"),
        "text": words.from_utf8_buffers(
            data[keep_mask],
            offsets - words.sizes_to_bounds(byte_ends - byte_starts)[run_bounds],
        ),
        "n_words": np.diff(bounds),
        "n_removed": np.diff(words.sizes_to_bounds(run_ends - run_starts)[run_bounds]),
        "removed": _mask_to_ranges(is_removed, bounds),
    }


def _ranges_to_mask(ranges: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Convert per-text word ranges to a boolean mask over all words in the slice, clipping each range to its text."""
    doc_indices = ranges.value_parent_indices().to_numpy()
    starts, ends = (
        np.minimum(bounds[doc_indices] + positions.to_numpy(), bounds[doc_indices + 1])
        for positions in ranges.flatten().flatten()
    )
    return words.build_coverage_mask(starts, ends, bounds[-1])


def _mask_to_ranges(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert a boolean mask to per-text word ranges; the inverse of :func:`_ranges_to_mask`."""
    starts, ends, run_bounds = words.find_runs(mask, bounds)
    doc_starts = bounds[words.owners(run_bounds)]
    endpoints = [
        (positions - doc_starts).astype(np.int32) for positions in (starts, ends)
    ]
    return words.to_list_array(
        pa.StructArray.from_arrays(endpoints, ["start", "end"]), run_bounds
    )
