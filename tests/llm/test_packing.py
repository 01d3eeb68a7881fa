import math
import random
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablelearn.llm.packing import (
    SequenceCapacity,
    pack_best_fit,
    pack_chunks,
    pack_sequences,
    tokenize_into_chunks,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_rows


def assert_valid_packing(packed_pdf, capacity):
    for _, sequence in packed_pdf.sort_values("offset").groupby("sequence_id"):
        lengths = sequence.length.to_numpy()
        assert list(sequence.offset) == [0, *np.cumsum(lengths)[:-1]]
        assert (
            np.array([lengths.sum(), len(lengths), (lengths**2).sum()])
            <= capacity.limits
        ).all()


def test_best_fit_picks_fullest_sequence_within_all_limits():
    lengths = np.array([7, 5, 4, 1])
    assert [part.tolist() for part in pack_best_fit(lengths, SequenceCapacity(10))] == [
        [0, 1, 1, 1],
        [0, 0, 5, 9],
    ]
    assert pack_best_fit(lengths, SequenceCapacity(10, documents=2))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert pack_best_fit(np.array([7, 3, 3]), SequenceCapacity(10, attention=50))[
        0
    ].tolist() == [0, 1, 1]
    assert pack_best_fit(np.array([6, 6, 4]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "capacity, slack",
    [
        (SequenceCapacity(512), 1.01),
        (SequenceCapacity(512, documents=4), 1.12),
        (SequenceCapacity(512, attention=250**2), 1.06),
    ],
)
def test_sharded_packing_is_near_optimal(table, capacity, slack):
    rng = random.Random(0)
    lengths = [
        min(math.ceil(rng.lognormvariate(4, 1)), capacity.longest_piece)
        for _ in range(4_000)
    ]
    chunks_df = table(
        "length int, row string, offset string",
        [(length, "mine", "old") for length in lengths],
    )
    packed_pdf = pack_chunks(chunks_df, capacity, shard_size=1_000).toPandas()
    assert sorted(packed_pdf.length) == sorted(lengths) and set(packed_pdf.row) == {
        "mine"
    }
    assert_valid_packing(packed_pdf, capacity)
    # Lower bound on the sequence count: each maximum-length chunk needs its own sequence.
    short_lengths = np.array(
        [length for length in lengths if length < capacity.longest_piece]
    )
    required_capacity = np.array(
        [short_lengths.sum(), len(short_lengths), (short_lengths**2).sum()]
    )
    assert packed_pdf.sequence_id.nunique() <= slack * (
        len(lengths) - len(short_lengths) + max(required_capacity / capacity.limits)
    )


def test_packing_preserves_tokens_of_edge_case_rows(odd_docs, tokenizer_file):
    capacity = SequenceCapacity(4096)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc_id, chunk_index, 4096 * chunk_index, len(chunk), chunk.tobytes())
            )
    packed_df = pack_chunks(
        tokenize_into_chunks(odd_docs, tokenizer_file, 1, capacity), capacity
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_valid_packing(packed_df.toPandas(), capacity)


def test_sequences_concatenate_chunks_in_offset_order(odd_docs, tokenizer_file):
    capacity = SequenceCapacity(4096)
    chunks_df = tokenize_into_chunks(odd_docs, tokenizer_file, 1, capacity)
    packed_rows = (
        pack_chunks(chunks_df, capacity, shard_size=10)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = []
    for sequence_id, rows in groupby(packed_rows, lambda row: row.sequence_id):
        ids, doc_ids, lengths = zip(
            *((row.ids, row.doc_id, row.length) for row in rows), strict=True
        )
        expected.append((sequence_id, b"".join(ids), list(doc_ids), list(lengths)))
    assert len(expected) < len(packed_rows)
    assert_rows(pack_sequences(chunks_df, capacity, shard_size=10), expected)


def test_splits_only_documents_exceeding_capacity(texts, tokenizer_file):
    chunks_df = tokenize_into_chunks(
        texts(["a a a", "a a a a"]), tokenizer_file, 1, SequenceCapacity(4)
    )
    assert_rows(chunks_df.drop("ids"), [(0, 0, 0, 4), (1, 0, 0, 4), (1, 1, 4, 1)])


def test_handles_empty_input(no_docs, tokenizer_file):
    chunks_df = tokenize_into_chunks(no_docs, tokenizer_file, 1, SequenceCapacity())
    assert (
        pack_chunks(chunks_df, SequenceCapacity()).isEmpty()
        and pack_sequences(chunks_df, SequenceCapacity()).isEmpty()
    )


def test_rejects_invalid_chunk_lengths(table):
    with pytest.raises(ValueError, match="3 pieces lack a length from 1 to 8"):
        pack_chunks(table("length int", [None, 0, 8, 9]), SequenceCapacity(8))
