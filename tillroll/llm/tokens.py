"""Turning documents into token ids, cut into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm import words
from tillroll.llm.tasks import map_batches, iter_slices, sanitize_text

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
_ENCODE_BATCH_BYTES = 2**16
_WORDS_PER_TEXT = 256
_UNICODE_SPACE_LEAD_BYTES = (
    0xC2,
    0xE1,
    0xE2,
    0xE3,
)  # The first UTF-8 bytes of all white space beyond ASCII.
_IS_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])
_IS_WORD_START = np.array(
    [
        bytes([b]).isalnum() or (b > 0xC0 and b not in _UNICODE_SPACE_LEAD_BYTES)
        for b in range(256)
    ]
)


def pieces(
    documents: DataFrame,
    capacity: int,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, as little-endian unsigned 32-bit numbers.

    A document is its tokens and then ``end_id``, so a null or empty text is one token. Only documents over ``capacity``
    are cut, into full pieces after a first one that may be shorter. Repeated rows give repeated pieces. The tokenizer
    is a ``tokenizers`` file, by default the byte-level one in the folder ``TOKENIZER_DIR``; executors don't need it.
    """
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    return map_batches(
        documents.select(col("doc_id").cast("bigint"), sanitize_text()),
        partial(
            _tokenize,
            definition=definition,
            by_word=_splits_at_spaces(definition),
            size=capacity,
            end_id=end_id,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _splits_at_spaces(definition: str) -> bool:
    """Whether a tokenizer gives the same ids for a text as for its words, so that each is encoded once per task."""
    parts = json.loads(definition)
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    plain = all(
        re.fullmatch("<[!-~]*", added["content"])
        and not (added["lstrip"] or added["rstrip"])
        for added in parts["added_tokens"]
    )
    return (
        plain
        and not parts["normalizer"]
        and byte_level.items() <= (parts["pre_tokenizer"] or {}).items()
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    by_word: bool,
    size: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        partial(_encode_words, tokenizer, _get_token_byte_lengths(tokenizer))
        if by_word
        else partial(_encode, tokenizer)
    )
    memo = words.WordCache(encode)
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            chunks = _split_into_chunks(batch["text"][rows], by_word)
            table, places = memo(chunks.values)
            encoded = table.take(places)
            bounds = encoded.offsets.to_numpy()[chunks.bounds]
            ids = np.insert(encoded.flatten().to_numpy(), bounds[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"][rows], ids, np.diff(bounds).astype(np.int64) + 1, size
            )


def _split_into_chunks(texts: pa.Array, by_word: bool) -> words.Words:
    """All bytes of the texts, cut before each space that a word follows and between a letter and punctuation."""
    data, offsets = words.to_utf8_buffers(texts)
    cuts = np.zeros(len(data) + 1, bool)
    if by_word:
        cuts = _find_word_boundaries(data)
        marks = np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("0")))
        cuts[marks + 1] = _IS_LETTER[data[marks]]
    cuts[offsets] = True
    borders = np.flatnonzero(cuts)
    return words.Words(
        words.from_utf8_buffers(data, borders), np.searchsorted(borders, offsets)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    cuts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 32)
    cuts[spaces] = _IS_WORD_START[data[spaces + 1]]
    return cuts


def _encode(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.ListArray:
    parts = (
        texts[rows].to_pylist() for rows in iter_slices(texts, _ENCODE_BATCH_BYTES)
    )
    encodings = (
        encoding
        for part in parts
        for encoding in tokenizer.encode_batch_fast(part, add_special_tokens=False)
    )
    return pa.array(
        [np.array(encoding.ids, np.uint32) for encoding in encodings],
        pa.list_(pa.uint32()),
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.StringArray
) -> pa.ListArray:
    """Encode many words as one text, which is much faster, and hand the ids back by the bytes that they stand for."""
    data, borders = words.to_utf8_buffers(chunks)
    apart = ~_find_word_boundaries(data)[borders] | (np.diff(borders, append=0) < 2)
    apart[::_WORDS_PER_TEXT] = True
    ids = _encode(tokenizer, words.from_utf8_buffers(data, borders[apart])).flatten()
    return words.to_list_array(
        ids,
        np.searchsorted(words.sizes_to_bounds(token_bytes[ids.to_numpy()]), borders),
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """By id, the length of each token of a byte-level vocabulary, which spells one byte as one character."""
    vocabulary = tokenizer.get_vocab()
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, size: int
) -> pa.RecordBatch:
    per_document = words.sizes_to_bounds(-(-counts // size))
    owner = words.owners(per_document)
    piece = np.arange(len(owner)) - per_document[owner]
    end = (counts[owner] - 1) % size + 1 + piece * size
    start = np.maximum(end - size, 0)
    packed = words.from_utf8_buffers(
        ids.astype("<u4", copy=False), 4 * words.sizes_to_bounds(end - start)
    ).view(pa.binary())
    columns = {
        "piece": piece.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": packed,
    }
    return pa.record_batch({"doc_id": doc_ids.take(owner), **columns})
