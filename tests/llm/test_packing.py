import random

import numpy as np
import pytest

from tests.llm.models import best_fit_decreasing, count_valid_sequences, token_ids
from tierworks.llm.packing import assemble_sequences, pack_best_fit, split_into_chunks
from tierworks.llm.tokenizing import get_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


def pack_lengths(frame, lengths, capacity):
    rows = pack_best_fit(frame("length long", *zip(lengths)), capacity).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    return rows


def test_chunks_are_assigned_to_best_fitting_sequence(frame):
    sequence_ids = {
        row.length: row.sequence_id
        for row in pack_lengths(frame, [80, 70, 60, 38, 29, 18], 100)
    }
    assert [sequence_ids[length] for length in (18, 29, 38)] == [
        sequence_ids[length] for length in (80, 70, 60)
    ]


def test_sequence_count_is_close_to_sequential_best_fit(frame):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.6, 1)) % 2048 + 1 for _ in range(3000)] + [
        700
    ] * 1500
    assert count_valid_sequences(
        pack_lengths(frame, lengths, 2048), 2048
    ) <= 1.005 * best_fit_decreasing(lengths, 2048)


@pytest.mark.parametrize(
    "lengths, sequences",
    [([1] * 5000, 3), ([1025] * 7, 7), ([2048] * 3, 3), ([700] * 9, 5)],
)
def test_packs_equal_length_chunks(frame, lengths, sequences):
    assert count_valid_sequences(pack_lengths(frame, lengths, 2048), 2048) == sequences


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(frame, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_best_fit(frame("length long", (5,), (length,)), 10)


def test_splits_only_oversized_documents_with_remainder_in_first_chunk(texts):
    documents = texts(
        [(num_tokens, " a" * (num_tokens - 1)) for num_tokens in (1, 4, 5, 8, 11)]
    )
    chunks = split_into_chunks(
        documents, get_tokenizer_path(TOKENIZER), 0, capacity=4
    ).collect()
    expected = [
        (1, 0, 0, 1),
        (4, 0, 0, 4),
        (5, 0, 0, 1),
        (5, 1, 1, 4),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
    ]
    assert [chunk[:4] for chunk in chunks] == [
        *expected,
        (11, 0, 0, 3),
        (11, 1, 3, 4),
        (11, 2, 7, 4),
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(odd_documents, odd_rows):
    chunks_df = split_into_chunks(odd_documents, get_tokenizer_path(TOKENIZER), 0)
    layout_df = pack_best_fit(chunks_df.selectExpr("*", "1 AS piece_id", "2 AS offset"))
    chunks = layout_df.collect()
    assembled = assemble_sequences(layout_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    doc_ids, doc_texts = zip(*odd_rows)
    expected = token_ids(TOKENIZER, 0, doc_texts)
    assert count_valid_sequences(chunks, 2048) == len(sequences)
    assert sum(chunk.length for chunk in chunks) == sum(map(len, expected))
    for chunk in chunks:
        ids = expected[doc_ids.index(chunk.doc_id)][
            chunk.start : chunk.start + chunk.length
        ]
        assert (
            sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
            == ids
        )


def test_empty_input(no_documents):
    assert (
        pack_best_fit(
            split_into_chunks(no_documents, get_tokenizer_path(TOKENIZER), 0)
        ).collect()
        == []
    )
