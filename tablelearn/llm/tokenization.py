"""Cached tokenization that produces the same output as the underlying tokenizer.

BPE tokenizers encode each pre-token independently, and pre-tokens repeat heavily in a corpus. Texts are therefore
split at guaranteed pre-token boundaries, and each worker calls the tokenizer only on cache misses.
"""

from __future__ import annotations

import json
import os
import string
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablelearn.llm.columns import WHITESPACE
from tablelearn.llm.hash_table import NOT_FOUND, HashTable
from tablelearn.llm.spans import (
    RaggedArray,
    Spans,
    sizes_to_bounds,
    byte_class,
    is_in_class,
    concat_text_bytes,
)

# A worker clears its cache when it reaches either limit, about 60 MB in total.
MAX_CACHED_PRETOKENS = 2**20
MAX_CACHED_IDS = 5_000_000

_PRETOKENS_PER_CALL = 2**12

_WHITESPACE_BYTES = byte_class(WHITESPACE.encode())
_ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
# UTF-8 lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_WHITESPACE_BYTES = byte_class(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Split pattern used by lowercasing tokenizers that add end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}

# The (normalizer, pre-tokenizer) pairs for which ``split`` does not change the token ids.
_SPLITTABLE_PIPELINES = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
]

# SentencePiece's space marker, and the last byte of either a plain space or the marker.
_SPACE_MARK = "▁"
_SPACE_LAST_BYTES = byte_class(space.encode()[-1] for space in (" ", _SPACE_MARK))
# Every built-in SentencePiece normalization rule except identity changes this text.
_NORMALIZATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\t\n "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str | bytes]:
    """Broadcast a ``tokenizers`` JSON file or a SentencePiece ``.model``, so executors need no local copy."""
    file = Path(path)
    return spark.sparkContext.broadcast(
        file.read_bytes() if file.suffix == ".model" else file.read_text("utf-8")
    )


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str | bytes) -> PretokenCache:
    """Return the per-process tokenizer, whose cache persists across tasks."""
    return (
        CachingSentencePiece(definition)
        if isinstance(definition, bytes)
        else CachingTokenizer(definition)
    )


class PretokenCache(ABC):
    """Token id cache keyed by 64-bit pre-token hash. Encodes without added special tokens, truncation or padding."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._forget(0)

    @abstractmethod
    def split(self, texts: pa.Array) -> Spans:
        """Split texts into spans whose concatenated token ids match those of the full texts."""

    @abstractmethod
    def _encode_pieces(self, pretokens: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the flattened token ids and the token count of each pre-token."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        pretokens = self.split(texts)
        starts, lengths = self.look_up(
            pretokens, pretokens.hashes(), np.arange(len(pretokens.starts))
        )
        bounds = sizes_to_bounds(lengths)
        cache_indices = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
        return RaggedArray(self._ids[cache_indices], bounds[pretokens.bounds])

    def look_up(
        self, pretokens: Spans, hashes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offsets and token counts of the pre-tokens at ``indices``, encoding any misses.

        ``hashes`` must be aligned with ``indices``.
        """
        if (
            self._places.size + len(indices) > self._places.capacity
            or self._n_ids > MAX_CACHED_IDS
        ):
            self._forget(len(indices))
        entries = self._places.get(hashes)
        misses = np.flatnonzero(entries == NOT_FOUND)
        new_hashes, first_indices = np.unique(hashes[misses], return_index=True)
        for start in range(0, len(new_hashes), _PRETOKENS_PER_CALL):
            batch = slice(start, start + _PRETOKENS_PER_CALL)
            self._learn(
                new_hashes[batch],
                pretokens.strings(indices[misses[first_indices[batch]]]),
            )
        entries[misses] = self._places.get(hashes[misses])
        return entries >> 32, entries & (2**32 - 1)

    def _learn(self, hashes: np.ndarray, pretokens: list[str]) -> None:
        ids, lengths = self._encode_pieces(pretokens)
        bounds = self._n_ids + sizes_to_bounds(lengths)
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1] * 3 // 2)
        self._ids[bounds[0] : bounds[-1]] = ids
        self._n_ids = bounds[-1]
        self._places.add(hashes, bounds[:-1] << 32 | lengths)

    def _forget(self, min_capacity: int) -> None:
        self._places = HashTable(max(self._capacity, min_capacity))
        self._ids = np.zeros(0, "<u4")
        self._n_ids = 0


class CachingTokenizer(PretokenCache):
    """Caching tokenizer for JSON definitions from the ``tokenizers`` library."""

    def __init__(self, definition: str, capacity: int = MAX_CACHED_PRETOKENS) -> None:
        super().__init__(capacity)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        is_known_pipeline = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _SPLITTABLE_PIPELINES
        self._is_splittable = is_known_pipeline and not any(
            token["normalized"] for token in added_tokens
        )
        self._special_strings = [token["content"] for token in added_tokens]

    def split(self, texts: pa.Array) -> Spans:
        """Split texts into spans of one or more complete pre-tokens.

        Splits occur before the last whitespace character preceding a word, also after it unless it is a space,
        and between an alphanumeric character and following punctuation. A text is left unsplit if it contains
        a special token's string or the tokenizer pipeline is not recognized.
        """
        data, offsets = concat_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        if self._is_splittable and len(data) > 1:
            precedes_word = (
                is_in_class(data, _WHITESPACE_BYTES)[:-1]
                & is_in_class(data, _NON_WHITESPACE_BYTES)[1:]
            )
            precedes_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
            is_boundary[:-2] = precedes_word
            is_boundary[1:-1] |= precedes_word & (
                np.frombuffer(data, np.uint8)[:-1] != ord(" ")
            )
            is_boundary[1:-1] |= (
                is_in_class(data, _ALPHANUMERIC)[:-1]
                & is_in_class(data, _PUNCTUATION)[1:]
            )
            for special in self._special_strings:
                if special.encode() in data:
                    has_special = (
                        pc.match_substring(texts, special)
                        .fill_null(False)
                        .to_numpy(zero_copy_only=False)
                    )
                    is_boundary[:-1] &= np.repeat(~has_special, np.diff(offsets))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            data,
            offsets,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_pieces(self, pretokens: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._tokenizer.encode(
            pretokens, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pretokens)
        )


class CachingSentencePiece(PretokenCache):
    """Caching tokenizer for SentencePiece models. Only this class requires the ``sentencepiece`` library."""

    def __init__(self, definition: bytes, capacity: int = MAX_CACHED_PRETOKENS) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__(capacity)
        self._model = model = SentencePieceProcessor(model_proto=definition)
        ids = list(range(model.vocab_size()))
        # BPE models score tokens by integer rank. Other model types could break ties differently on a shorter text.
        is_bpe = all(score.is_integer() for score in model.get_score(ids))
        has_multiword_tokens = any(
            _SPACE_MARK in token.lstrip(_SPACE_MARK) for token in model.id_to_piece(ids)
        )
        only_marks_spaces = model.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
        self._is_splittable = is_bpe and only_marks_spaces and not has_multiword_tokens

    def split(self, texts: pa.Array) -> Spans:
        """Split at the first space after each word and drop that space, since the model prepends one to each span.

        Texts are left unsplit if the model normalizes them or has multi-word tokens.
        """
        data, offsets = concat_text_bytes(texts)
        is_separator = np.zeros(len(data) + 1, np.bool_)
        if self._is_splittable and len(data) > 1:
            is_separator[1:-1] = (
                np.frombuffer(data, np.uint8)[1:] == ord(" ")
            ) & ~is_in_class(data, _SPACE_LAST_BYTES)[:-1]
            is_separator[offsets] = is_separator[offsets - 1] = False
        is_boundary = is_separator.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = (boundaries + is_separator[boundaries])[:-1]
        return Spans(
            data,
            offsets,
            starts,
            boundaries[1:] - starts,
            np.searchsorted(boundaries, offsets),
        )

    def _encode_pieces(self, pretokens: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._model.encode(pretokens, num_threads=1)
        return list(chain.from_iterable(encoded)), np.fromiter(
            map(len, encoded), np.int64
        )
