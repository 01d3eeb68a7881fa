import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm.hash_table import NOT_FOUND, HashTable
from tablelearn.llm.sketches import SimilarityConfig
from tablelearn.llm.spans import RaggedArray, find_words, hash_words
from tablelearn.llm.tasks import iter_slices
from tests.llm.corpus import shingles, words

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \n ", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    spans = find_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = spans.strings(np.arange(len(spans.starts)))
    assert [
        tokens[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])
    ] == list(map(words, texts))
    hashes = spans.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashing_preserves_shingle_set_intersection_sizes(texts, width):
    shingle_sets = SimilarityConfig(width, sketch_size=16).shingle_sets(
        pa.array(texts, pa.string())
    )
    hashed = list(map(set, shingle_sets.to_arrow().tolist()))
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aa", None, "bb", "c" * 50, "", "ddd", "ee"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, 4)
    ] == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_hash_table_handles_colliding_keys():
    table = HashTable(64)
    keys = np.arange(100, dtype=np.uint64) << 32
    table.add(keys[:40], np.arange(40))
    table.add(keys[40:64], np.arange(40, 64))
    assert table.get(keys).tolist() == [*range(64), *[NOT_FOUND] * 36]
    with pytest.raises(OverflowError):
        table.add(keys[64:65], np.array([0]))


def test_duplicate_words_are_detected_per_text():
    hashes = hash_words(pa.array(["a b a a", None, "a b", "", "b b"]))
    assert RaggedArray(hashes.is_repeat(), hashes.bounds).sums().tolist() == [
        2,
        0,
        0,
        0,
        1,
    ]
    assert (
        hashes.where(~hashes.is_repeat()).distinct().to_arrow()
        == hashes.distinct().to_arrow()
    )
    assert len(hash_words(pa.array([""])).is_repeat()) == 0
