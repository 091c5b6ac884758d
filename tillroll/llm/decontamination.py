"""Detect benchmark contamination in a corpus using greedy string tiling, which is robust to reordered passages.

A seed is an n-gram of ``min_match`` words. Documents and items are joined on shared seeds, and each pair that could
reach the threshold is tiled by repeatedly marking the longest common run of unmarked words on both sides (Wise, 1993).
Coverage is the fraction of the item covered by tiles. The scan emits only the document spans that may match a seed.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillroll.llm import words
from tillroll.llm.joins import (
    KEY_TYPE,
    document_key,
    wrap_with_key,
    salted_join,
    join_document_results,
)
from tillroll.llm.tasks import map_batches, map_texts, stored_result, sanitize_text
from tillroll.operators.sizing import broadcast_if_small
from tillroll.sources.tables import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
_FILTER_CELLS = 2**19
_FILTER_SHIFTS = (20, 26, 32, 38)
_TILE_TYPE = pa.struct(
    [("start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())]
)


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage :func:`leaks` match for each row.

    Ties are broken by the smallest ``item_id``. The match columns are null for uncontaminated documents.
    """
    top_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles"))
    matches = leaks(documents, benchmark, min_match, min_coverage).groupBy("key")
    return join_document_results(
        documents.select(document_key()),
        matches.agg(count("*").alias("n_items"), top_match.alias("worst")),
    ).select(
        "key.doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"worst.{name}" for name in ("item_id", "coverage", "tiles")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the documents flagged by :func:`leaks`, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        leaks(documents, benchmark, min_match, min_coverage).select("key")
    )
    return (
        wrap_with_key(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("document.*")
    )


@stored_result
def leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``key``, ``item_id``, ``coverage`` and ``tiles`` for each document-item pair reaching ``min_coverage``.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. Words are lowercased alphanumeric runs,
    and tiles use zero-based word offsets. Items with the same words are deduplicated, keeping the smallest id. Null
    texts and texts shorter than ``min_match`` words never match, on either side. An empty benchmark yields no rows.
    """
    items = materialize(_prepare_benchmark_items(benchmark, min_match, min_coverage))
    bloom_filter = _Screen.of(items.select(explode("seeds").alias("seed")))
    excerpts = materialize(
        _extract_candidate_excerpts(documents, min_match, bloom_filter).dropDuplicates(
            ["key"]
        )
    )

    seed_hits = salted_join(
        excerpts.selectExpr("key", "explode(array_distinct(seeds)) AS seed"),
        _build_seed_index(items),
        "seed",
    )
    candidates = (
        seed_hits.groupBy("key", "item", "missing")
        .count()
        .filter(col("count") * min_match >= col("missing"))
    )
    item_lookup = items.selectExpr("item", "item_id", "tokens AS item_tokens", "needed")
    pairs = salted_join(
        materialize(candidates.select("key", "item")), item_lookup, "item"
    ).join(excerpts, "key")
    tiled = map_batches(
        pairs.select("key", "item_id", "needed", "places", "tokens", "item_tokens"),
        partial(_tile_pairs, min_match=min_match),
        f"key {KEY_TYPE}, item_id bigint, needed int, item_words int, "
        "tiles array<struct<start: int, item_start: int, length: int>>",
    ).withColumn(
        "tiled", aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    )
    return tiled.filter("tiled >= needed").selectExpr(
        "key", "item_id", "tiled / item_words AS coverage", "tiles"
    )


@dataclass(frozen=True)
class _Screen:
    """A fixed-size Bloom filter of benchmark seeds. As it fills up, the join has more false positives to discard."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "_Screen":
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        cell = expr(f"shiftright(seed, 44) & {_FILTER_CELLS - 1}").alias("cell")
        cell_bits = seeds.groupBy(cell).agg(expr(f"bit_or({mask}) AS bits")).toArrow()
        cells = np.zeros(_FILTER_CELLS, np.int64)
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        return cls(cells)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that might be in the benchmark."""
        bits = self.cells[(seeds >> 44) & (_FILTER_CELLS - 1)]
        indices = np.flatnonzero(bits)
        for shift in _FILTER_SHIFTS:
            indices = indices[
                (bits[indices] >> ((seeds[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices


def _extract_candidate_excerpts(
    documents: DataFrame, min_match: int, screen: _Screen | None
) -> DataFrame:
    """Extract each text's ``seeds`` with the ``tokens`` they cover and the token positions (``places``).

    Seeds are prefiltered by the Bloom filter ``screen``, if given. Texts with no remaining seeds are dropped.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        tokenized = words.extract_lowercase_words(batch["text"], str.isalnum)
        tokens = tokenized.hashes()[0].view(np.int64)
        starts = np.flatnonzero(words.window_fits(tokenized.bounds, min_match))
        seeds = words.RollingHash(tokens).windows(starts, min_match)
        if screen:
            hits = screen.passing(seeds)
            starts, seeds = starts[hits], seeds[hits]
        token_indices = np.unique(starts[:, None] + np.arange(min_match))
        offsets = np.searchsorted(token_indices, tokenized.bounds)
        columns = {
            "key": batch["key"],
            "seeds": words.to_list_array(
                seeds, np.searchsorted(starts, tokenized.bounds)
            ),
            "places": words.to_list_array(
                token_indices - tokenized.bounds[words.owners(offsets)], offsets
            ),
            "tokens": words.to_list_array(tokens[token_indices], offsets),
        }
        return {
            name: column.filter(np.diff(offsets) > 0)
            for name, column in columns.items()
        }

    schema = f"key {KEY_TYPE}, seeds array<bigint>, places array<bigint>, tokens array<bigint>"
    return map_texts(
        documents.select(document_key(), sanitize_text()), extract_batch, schema
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Deduplicate items, adding the surrogate key ``item`` and the word count ``needed`` to reach ``min_coverage``."""
    return (
        _extract_candidate_excerpts(
            benchmark.selectExpr("item_id AS doc_id", "text"), min_match, screen=None
        )
        .groupBy("tokens", "seeds")
        .agg(F.min("key.doc_id").alias("item_id"))
        .withColumn(
            "needed",
            greatest(ceil(size("tokens") * min_coverage - 1e-9).cast("int"), lit(1)),
        )
        .withColumn("item", monotonically_increasing_id())
    )


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``, pruning the most frequent seeds.

    Seeds shared by many items, such as those of a question template, would pair each of them with every document that
    contains the phrase. An item's most frequent seeds are pruned as long as they can't reach the threshold on their
    own. ``missing`` is the number of words still needed to reach the threshold if all pruned seeds match.
    """
    seeds = items.select("item", posexplode("seeds").alias("place", "seed"))
    seed_counts = salted_join(
        seeds, seeds.groupBy("seed").agg(count("*").alias("uses")), "seed"
    )
    counts_by_item = seed_counts.groupBy("item").agg(
        expr("array_sort(collect_list(struct(place, uses))).uses AS uses")
    )
    first_seed = "greatest(word - size(tokens) + size(uses), 1)"
    max_seed_count = f"array_max(slice(uses, {first_seed}, word - {first_seed} + 1))"
    max_count_per_word = (
        f"transform(sequence(1, size(tokens)), word -> {max_seed_count})"
    )
    return materialize(
        items.join(counts_by_item, "item")
        .withColumn("per_word", sort_array(expr(max_count_per_word), asc=False))
        .withColumn("most_uses", element_at("per_word", col("needed")))
        .withColumn("missing", expr("needed - array_position(per_word, most_uses) + 1"))
        .select("item", "missing", "most_uses", inline(arrays_zip("seeds", "uses")))
        .filter("uses <= most_uses")
        .selectExpr("seeds AS seed", "item", "missing")
    )


class _Unmarked:
    """The ``tokens`` of a document or item not yet covered by a tile, with their original positions in ``places``."""

    def __init__(self, places: np.ndarray, tokens: np.ndarray):
        self.places = places
        self.tokens = tokens
        self._hash = words.RollingHash(tokens)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and Karp-Rabin hashes of all contiguous runs of ``length`` words."""
        ends = self.places[length - 1 :]
        starts = np.flatnonzero(ends - self.places[: len(ends)] == length - 1)
        return starts, self._hash.windows(starts, length)

    def without(self, start: int, length: int) -> "_Unmarked":
        return _Unmarked(
            *(
                np.delete(array, slice(start, start + length))
                for array in (self.places, self.tokens)
            )
        )


def greedy_tiles(
    places: np.ndarray, tokens: np.ndarray, item_tokens: np.ndarray, min_match: int
) -> list[tuple]:
    """Return ``(start, item_start, length)`` tiles, longest first, breaking ties by item offset, then text offset."""
    text = _Unmarked(places, tokens)
    item = _Unmarked(np.arange(len(item_tokens)), item_tokens)
    tiles, length = [], len(item_tokens)
    while (length := min(length, len(text.tokens), len(item.tokens))) >= min_match:
        find_match = partial(_find_first_match, text, item)
        if match := find_match(length):
            start, item_start = match
            tiles.append(
                (int(text.places[start]), int(item.places[item_start]), length)
            )
            text = text.without(start, length)
            item = item.without(item_start, length)
        else:
            length = (
                bisect_left(
                    range(length), True, lo=min_match, key=lambda n: not find_match(n)
                )
                - 1
            )
    return tiles


def _find_first_match(
    text: _Unmarked, item: _Unmarked, length: int
) -> tuple[int, int] | None:
    (starts, hashes), (item_starts, item_hashes) = text.windows(length), item.windows(
        length
    )
    for idx in np.flatnonzero(np.isin(item_hashes, hashes)):
        item_ngram = item.tokens[item_starts[idx] :][:length]
        for start in starts[hashes == item_hashes[idx]]:
            if np.array_equal(text.tokens[start : start + length], item_ngram):
                return start, item_starts[idx]
    return None


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["places"], batch["tokens"], batch["item_tokens"], strict=True)
        tiles = [
            greedy_tiles(*(field.values.to_numpy() for field in pair), min_match)
            for pair in pairs
        ]
        result = batch.select(["key", "item_id", "needed"])
        result = result.append_column(
            "item_words", batch["item_tokens"].value_lengths()
        )
        yield result.append_column("tiles", pa.array(tiles, pa.list_(_TILE_TYPE)))
