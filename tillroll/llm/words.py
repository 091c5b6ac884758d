"""Vectorised tokenisation of text batches into flat arrays, so that tasks never loop over words in Python."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MEMO_WORDS = 2**19
_MEMO_BYTES = 32 * 2**20
_BASE = 0x9E3779B97F4A7C15  # Odd, and so invertible modulo 2**64.


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, num_words)``."""
        encoded = self.values.view(pa.binary()).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, np.uint64)
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, leaving the words unchanged."""
    data, offsets = to_utf8_buffers(texts)
    return _words(data, offsets, is_non_whitespace(data))


def extract_lowercase_words(texts: pa.Array, predicate: Callable[[str], bool]) -> Words:
    """Lowercase texts and extract the runs of characters that match a predicate such as ``str.isalpha``."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    return _words(data, offsets, build_character_mask(data, predicate))


def build_character_mask(
    data: np.ndarray, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Flag each byte of valid UTF-8 whose character matches ``predicate``, evaluated once per distinct character."""
    ascii_table = bytes(code < 128 and predicate(chr(code)) for code in range(256))
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = to_code_points(data[non_ascii].tobytes().decode())
    matches = np.bincount(code_points) > 0
    matches[matches] = [
        predicate(chr(code_point)) for code_point in np.flatnonzero(matches)
    ]
    mask[non_ascii] = np.repeat(
        matches.take(code_points), 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return mask


def _words(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Words:
    starts, ends, bounds = find_runs(mask, offsets)
    return Words(from_utf8_buffers(data[mask], sizes_to_bounds(ends - starts)), bounds)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & ((data < 9) | (data > 13))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the byte offsets that delimit each text."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values, split at ``bounds``, and those bounds as run indices."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the group that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert flat values to one list per group."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def window_fits(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return whether the window of ``length`` words starting at each word stays within one text."""
    return np.arange(length, bounds[-1] + length) <= np.repeat(
        bounds[1:], np.diff(bounds)
    )


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of 64-bit tokens. Hashes any window in constant time."""

    def __init__(self, tokens: np.ndarray):
        self._unshift = np.cumprod(
            np.full(len(tokens), pow(_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens.view(np.uint64) * np.cumprod(np.full(len(tokens), _BASE, np.uint64)),
            out=self._sums[1:],
        )

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the signed hashes of the windows of ``length`` tokens beginning at ``starts``."""
        return (
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts]
        ).view(np.int64)


class WordCache:
    """Per-task cache for an expensive per-word function, cleared whenever it exceeds its size limits."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
        """Compute results for uncached words, then return all cached results and each word's index into them."""
        if (
            len(self._words) > _MEMO_WORDS
            or self._words.nbytes + self._results.nbytes > _MEMO_BYTES
        ):
            self._words, self._results = self._words[:0], self._results[:0]
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._compute(self._words[num_cached:])]
        )
        return self._results, encoded.indices.to_numpy()[num_cached:]
