"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, giving every word a per-language likelihood.
A document is a mixture of languages over its words, with proportions estimated by expectation-maximisation (EM).
Languages are added greedily, one at a time, while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablelearn.execution import coalesce_scan
from tablelearn.llm.columns import unique_column_name, text_or_empty
from tablelearn.llm.spans import (
    NON_ASCII,
    RaggedArray,
    sizes_to_bounds,
    byte_class,
    find_words,
    ragged_arange,
)
from tablelearn.llm.tasks import map_texts, make_text_udf

UNDETERMINED = "und"

# The model uses 0.5 MB per language on every executor.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NGRAM_SIZES = (1, 2, 3, 4)
_SMOOTHING = 0.1
# Cap on a word's log-likelihood ratio between languages, so outliers such as proper names cannot dominate.
_MAX_EVIDENCE = 8.0
# Each distinct word is processed once per slice, so larger slices save more repeated work.
_SLICE_BYTES = 2**22

_LETTERS = byte_class(string.ascii_lowercase.encode() + NON_ASCII)
_OUTPUT_COLUMNS = ("lang_pred", "score", "languages")
_RESULT_TYPE = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier with one row of n-gram bucket log probabilities per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        max_mixed: int = 4,
        min_gain: float = 0.1,
        iterations: int = 8,
    ) -> DataFrame:
        """Add the ``languages`` of each full ``text`` with their shares, the top one as ``lang_pred``, and a ``score``.

        Each additional language, up to ``max_mixed`` in total, must improve the log-likelihood of an n-word text
        by ``min_gain`` * n + log(n + 1). The score is the top language's share multiplied by its probability
        relative to the excluded languages.

        Texts that are null or have no letters get ``und``, score 0 and no languages, as do all texts if the model
        has no languages. Ties are broken by language name. Duplicate rows are preserved, and empty input yields
        empty output. Existing output columns are overwritten; all others pass through unchanged, including nulls.
        """
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        # The likelihood matrix scales with words * languages, so use smaller slices for more languages.
        slice_bytes = _SLICE_BYTES // max(1, len(self.languages) // 4)
        infer_udf = make_text_udf(
            spark,
            lambda texts: broadcast_model.value._infer(
                texts, max_mixed, min_gain, iterations
            ),
            _RESULT_TYPE,
            slice_bytes,
        )
        result_col = unique_column_name(docs, "result")
        outputs = {name: col(result_col)[name] for name in _OUTPUT_COLUMNS}
        return (
            docs.withColumn(result_col, infer_udf(text_or_empty()))
            .withColumns(outputs)
            .drop(result_col)
        )

    def _infer(
        self, texts: pa.Array, max_mixed: int, min_gain: float, iterations: int
    ) -> pa.Array:
        names = pa.array([UNDETERMINED, *self.languages])
        shares = np.zeros((len(names), len(texts)))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_indices):
            words, ngrams = _extract_words_and_ngrams(texts.take(valid_indices))
            ngram_log_probs = (
                RaggedArray(row[ngrams.values], ngrams.bounds)
                for row in self.log_probabilities
            )
            word_log_probs = np.stack(
                [log_probs.sums(np.float32) for log_probs in ngram_log_probs]
            )
            # Rescale to avoid overcounting, since each byte appears in several overlapping n-grams.
            word_log_probs = np.maximum(
                (word_log_probs - word_log_probs.max(axis=0)) / len(_NGRAM_SIZES),
                -_MAX_EVIDENCE,
            )
            log_likelihoods = RaggedArray(
                word_log_probs.take(words.values, axis=1), words.bounds
            )
            shares[1:, valid_indices], scores[valid_indices] = infer_mixtures(
                log_likelihoods, max_mixed, min_gain, iterations
            )

        order = np.argsort(-shares.T, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares.T, order, axis=1)
        entries = pa.StructArray.from_arrays(
            [names.take(order[sorted_shares > 0]), sorted_shares[sorted_shares > 0]],
            ["lang", "share"],
        )
        mixtures = pa.ListArray.from_arrays(
            sizes_to_bounds((sorted_shares > 0).sum(axis=1)).astype(np.int32), entries
        )
        return pa.StructArray.from_arrays(
            [names.take(order[:, 0]), scores, mixtures], _OUTPUT_COLUMNS
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of each full ``text``, grouped by ``lang`` and pre-aggregated per task.

    Rows with a null language or text are ignored, and duplicate rows are counted each time. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column 'lang' has over {MAX_LANGUAGES} values")
    shape = len(languages), 2**_BUCKET_BITS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                words, ngrams = _extract_words_and_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                occurrences = np.repeat(np.bincount(words.values), ngrams.sizes)
                counts[languages.index(language)] += np.bincount(
                    ngrams.values, occurrences, shape[1]
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts = map_texts(
        coalesce_scan(labelled), count_ngrams, "cell long, count double", _SLICE_BYTES
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    observed_indices = np.flatnonzero(counts.any(axis=1))
    smoothed = counts[observed_indices] + _SMOOTHING
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel([languages[i] for i in observed_indices], log_probabilities)


def infer_mixtures(
    log_likelihoods: RaggedArray, max_mixed: int, min_gain: float, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language shares and top-language score, given log-likelihoods by language and word."""
    monolingual_loglik = log_likelihoods.sums()
    n_words = log_likelihoods.sizes
    likelihoods = np.exp(log_likelihoods.values)
    # Start with the best single language, then try the rest in descending order of expected word count.
    expected_counts = RaggedArray(
        likelihoods / likelihoods.sum(axis=0), log_likelihoods.bounds
    ).sums()
    active = np.arange(len(n_words))
    expected_counts[monolingual_loglik.argmax(axis=0), active] = np.inf
    candidates = np.argsort(-expected_counts, axis=0, kind="stable")

    shares = np.zeros(monolingual_loglik.shape)
    best_loglik = monolingual_loglik.max(axis=0)
    shares[candidates[0], active] = 1
    for n_components in range(2, min(max_mixed, len(monolingual_loglik)) + 1):
        selected = candidates[:n_components, active]
        sizes = n_words[active]
        word_indices = np.repeat(log_likelihoods.bounds[active], sizes) + ragged_arange(
            sizes
        )
        selected_likelihoods = RaggedArray(
            likelihoods[np.repeat(selected, sizes, axis=1), word_indices],
            sizes_to_bounds(sizes),
        )
        proportions, mixture_loglik = _run_em(selected_likelihoods, iterations)
        improved = mixture_loglik - best_loglik[active] > min_gain * sizes + np.log1p(
            sizes
        )
        active = active[improved]
        shares[selected[:, improved], active], best_loglik[active] = (
            proportions[:, improved],
            mixture_loglik[improved],
        )

    excluded_odds = np.exp(
        np.where(shares > 0, -np.inf, monolingual_loglik - best_loglik)
    ).sum(axis=0)
    return shares, np.minimum(shares.max(axis=0) / (1 + excluded_odds), 1)


def _run_em(likelihoods: RaggedArray, iterations: int) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from a uniform initialisation and return each text's mixture proportions and log-likelihood."""
    sizes = likelihoods.sizes
    joint = likelihoods.values
    for _ in range(iterations):
        expected_counts = RaggedArray(
            joint / joint.sum(axis=0), likelihoods.bounds
        ).sums(np.float32)
        proportions = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
        joint = likelihoods.values * np.repeat(proportions, sizes, axis=1)
    return (
        proportions,
        RaggedArray(np.log(joint.sum(axis=0)), likelihoods.bounds).sums(),
    )


def _extract_words_and_ngrams(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the dictionary-encoded words of each text and the n-gram hash buckets of each distinct word."""
    words = find_words(pc.utf8_lower(texts), _LETTERS)
    encoded = pc.dictionary_encode(words.hashes())
    word_ids = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))

    # Copy each distinct word into a zero-padded buffer and slide a four-byte window over it.
    lengths = words.lengths[unique_indices]
    word_starts = sizes_to_bounds(lengths + 4)[:-1]
    byte_offsets = ragged_arange(lengths)
    padded = np.zeros(lengths.sum() + 4 * len(lengths) + 4, np.uint8)
    padded[np.repeat(word_starts + 1, lengths) + byte_offsets] = np.frombuffer(
        words.data, np.uint8
    )[np.repeat(words.starts[unique_indices], lengths) + byte_offsets]
    uint32_view = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    windows = uint32_view[
        np.repeat(word_starts, lengths + 1) + ragged_arange(lengths + 1)
    ]
    ngrams = np.stack(
        [
            (windows & np.uint32(256**size - 1)) + np.uint32(size << 24)
            for size in _NGRAM_SIZES
        ],
        axis=1,
    )
    buckets = (ngrams.ravel() * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return RaggedArray(word_ids, words.bounds), RaggedArray(
        buckets.astype(np.intp), sizes_to_bounds(len(_NGRAM_SIZES) * (lengths + 1))
    )
