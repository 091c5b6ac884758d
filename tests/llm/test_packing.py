"""Test token pieces against full-text tokenization, and packing against sequential best-fit decreasing."""

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_rows, count_by_columns
from tillroll.llm import packing, tokens


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [tokens.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = Random(5)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "a",
        "É",
        "'s",
        "'",
        "12",
        "!",
        "雨",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    rows = [
        *enumerate([*texts, *(" a" * count for count in (14, 15, 16, 31))]),
        *make_edge_case_rows(3_000),
    ]

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -16))):
            start = max(end - 16, 0)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1
    pieces_df = tokens.pieces(documents(spark, rows), 16, path)
    assert (
        Counter((*row[:4], bytes(row.ids)) for row in pieces_df.collect()) == expected
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [Random(seed).randint(1, 128) for seed in range(3000)] + [1] * 1500,
        [Random(seed).randint(20, 66) for seed in range(2000)],
        [1] * 3000 + [128, 100],
    ],
    ids=["a third of one length", "middling", "tiny"],
)
def test_pieces_are_contiguous_and_sequence_count_is_close_to_best_fit_decreasing(
    cluster_like, lengths
):
    table = pa.table(
        {
            "number": range(len(lengths)),
            "length": lengths,
            "offset": lengths,
            "gap": lengths,
        }
    )
    packed_rows = packing.pack(cluster_like.createDataFrame(table), 128).collect()
    assert sorted(
        (row.number, row.length) for row in packed_rows if row.gap == row.length
    ) == list(enumerate(lengths))
    assert len(packed_rows) == len(lengths)

    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets
        assert total <= 128
    assert len(sequences) <= 1.01 * best_fit_decreasing(lengths, 128)


def test_equal_length_pieces_fill_gaps_in_best_fit_order(spark):
    lengths = [9, 7, 6, 6, 3, 3, 1]
    table = pa.table(
        {
            "doc_id": lengths,
            "length": lengths,
            "ids": [bytes([length] * length) for length in lengths],
        }
    )
    sequences_df = packing.assemble_sequences(
        packing.pack(spark.createDataFrame(table), 10)
    )
    assert set(
        count_by_columns(sequences_df, "string(doc_ids)", "string(offsets)", "hex(ids)")
    ) == {
        ("[9, 1]", "[0, 9]", "09" * 9 + "01"),
        ("[7, 3]", "[0, 7]", "07" * 7 + "03" * 3),
        ("[6, 3]", "[0, 6]", "06" * 6 + "03" * 3),
        ("[6]", "[0]", "06" * 6),
    }


@pytest.mark.parametrize("length", ["0", "11"])
def test_pack_rejects_out_of_range_length(spark, length):
    with pytest.raises(Exception, match="A length is not 1 to 10"):
        packing.pack(spark.range(1).selectExpr(f"id + {length} AS length"), 10)


def test_null_length_piece_gets_null_sequence_id_and_offset(spark):
    packed_df = packing.pack(
        spark.sql("SELECT explode(array(7, NULL, 3)) AS length"), 10
    )
    assert set(map(tuple, packed_df.collect())) == {
        (7, 0, 0),
        (3, 0, 7),
        (None, None, None),
    }
