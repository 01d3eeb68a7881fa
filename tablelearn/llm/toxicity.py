"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

Per-feature learning rates let the model learn rare insults as quickly as common words. L1 regularization
leaves most weights at exactly zero, and only the nonzero weights are broadcast for scoring.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    pmod,
    xxhash64,
)

from tablelearn.execution import cached
from tablelearn.functions.draws import SEED
from tablelearn.llm.columns import text_or_empty, hash_to_uniform
from tablelearn.llm.hash_table import NOT_FOUND, HashTable
from tablelearn.llm.spans import (
    NON_ASCII,
    RaggedArray,
    sizes_to_bounds,
    byte_class,
    find_words,
    mix64,
)
from tablelearn.llm.tables import broadcast_if_small, materialize
from tablelearn.llm.tasks import make_text_udf

_LETTERS = byte_class((string.ascii_lowercase + string.digits).encode() + NON_ASCII)
# Bigrams and one-word skip-grams.
_NGRAM_OFFSETS = ((0, 1), (0, 2))
# Prefix lengths in bytes. Prefixes approximate stems, so inflections of a word share features.
_STEM_BYTES = range(4, 9)

_EXAMPLES_PER_SHARD = 4_000


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters, named as in McMahan et al., "Ad Click Prediction" (2013)."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    passes: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, feature_indices: RaggedArray, labels: np.ndarray
    ) -> np.ndarray:
        """Return ``z`` and ``n`` after one training pass over the examples. The last entry of each is for the bias."""
        z, n = state = state.copy()
        for start, end, label in zip(
            feature_indices.bounds[:-1], feature_indices.bounds[1:], labels, strict=True
        ):
            active = np.append(feature_indices.values[start:end], len(z) - 1)
            n_old = n[active]
            weights = self.weights(z[active], n_old)
            gradient = _sigmoid(weights.sum()) - label
            n[active] = n_new = n_old + gradient**2
            z[active] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        return state


_DEFAULT_FTRL = FtrlConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: hashed ``features``, their nonzero ``weights``, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the toxicity probability of each full ``text``, without a shuffle.

        Features are binary, so text length does not dilute an insult. Null and empty texts are scored from the
        bias alone. Identical texts get the same score, duplicate rows are preserved, and empty input gives empty
        output. An existing ``output_col`` column is replaced; all others pass through, including nulls.
        """
        table = HashTable.of(
            self.features, np.arange(len(self.features), dtype=np.int32)
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (table, self.weights, self.bias)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            vocab, weights, bias = broadcast_model.value
            indices = _lookup_feature_indices(texts, vocab)
            return pa.array(
                _sigmoid(
                    bias + RaggedArray(weights[indices.values], indices.bounds).sums()
                )
            )

        return docs.withColumn(
            output_col,
            make_text_udf(docs.sparkSession, score_batch, "double")(text_or_empty()),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = _DEFAULT_FTRL,
    examples_per_class: int = 20_000,
    max_features: int = 2**17,
    min_count: int = 3,
    seed: int = SEED,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined to ``labels`` on ``doc_id``, where ``label`` is 1 for toxic and 0 for clean.

    A class with more than ``examples_per_class`` labels is downsampled to about that many, and the bias is
    corrected for the sampling rates. The vocabulary holds up to ``max_features`` of the most frequent features
    that occur in at least ``min_count`` toxic examples. In each pass, shards train in parallel from the same
    state, and their updates are averaged.

    Rows with a null id or a label other than 0 or 1 are ignored, and rows are not deduplicated. If there are
    no toxic examples, every text scores 0.
    """
    valid_labels = labels.where(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    class_counts = valid_labels.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    rates = [min(1.0, examples_per_class / max(count, 1)) for count in class_counts]
    is_sampled = hash_to_uniform(lit(seed), col("doc_id")) < get(lit(rates), "label")
    sampled_labels = materialize(valid_labels.where(is_sampled), "toxicity-labels")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    examples = materialize(
        texts.select(xxhash64("doc_id").alias("order"), "text", "label"),
        "toxicity-examples",
    )
    n_examples, n_toxic = examples.agg(F.count("*"), F.sum("label")).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -math.inf)

    features = _select_frequent_features(
        examples.where("label = 1"), max_features, min_count
    )
    vocab = docs.sparkSession.sparkContext.broadcast(
        HashTable.of(features, np.arange(len(features), dtype=np.int32))
    )
    encode = make_text_udf(
        docs.sparkSession,
        lambda batch: _lookup_feature_indices(batch, vocab.value).to_arrow(),
        "array<int>",
    )
    n_shards = math.ceil(n_examples / _EXAMPLES_PER_SHARD)
    shard = pmod("order", lit(n_shards)).alias("shard")
    state = np.zeros((2, len(features) + 1))
    encoded = examples.select(shard, "order", "label", encode("text").alias("slots"))
    with cached(encoded.repartition(n_shards, "shard")) as shards:
        for _ in range(ftrl.passes):
            state = state + _aggregate_updates(shards, state, ftrl) / n_shards

    *weights, bias = ftrl.weights(*state)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero],
        np.array(weights)[nonzero],
        bias + math.log(rates[0] / rates[1]),
    )


def _select_frequent_features(
    toxic_df: DataFrame, max_features: int, min_count: int
) -> np.ndarray:
    featurize = make_text_udf(
        toxic_df.sparkSession,
        lambda batch: _union(_features(batch)).to_arrow(),
        "array<long>",
    )
    exploded = toxic_df.select(explode_outer(featurize("text")).alias("feature"))
    counts = exploded.groupBy("feature").agg(F.count("feature").alias("n"))
    top_features = (
        counts.where(col("n") >= min_count)
        .orderBy(desc("n"), "feature")
        .limit(max_features)
    )
    return top_features.toArrow()["feature"].to_numpy().view(np.uint64)


def _aggregate_updates(
    shards: DataFrame, state: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    initial_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        feature_indices = RaggedArray.from_arrow(shard["slots"].combine_chunks())
        z, n = (
            ftrl.learn(initial_state.value, feature_indices, shard["label"].to_numpy())
            - initial_state.value
        )
        changed = np.flatnonzero(z)
        return pa.table({"slot": changed, "z": z[changed], "n": n[changed]})

    updates = shards.groupBy("shard").applyInArrow(
        train_shard, "slot long, z double, n double"
    )
    totals = (
        updates.groupBy("slot")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    state_delta = np.zeros_like(state)
    state_delta[:, totals["slot"].to_numpy()] = (
        totals["z"].to_numpy(),
        totals["n"].to_numpy(),
    )
    return state_delta


def _features(texts: pa.Array) -> list[RaggedArray]:
    """Extract hashed feature groups: words, bigrams, skip-grams, stems, and stems shared by several words.

    A harmless word may share a prefix with an insult by chance, but two distinct words in one text rarely do.
    """
    spans = find_words(pc.utf8_lower(texts), _LETTERS)
    words = RaggedArray(spans.hashes(), spans.bounds)
    feature_groups = [words, *map(words.grams, _NGRAM_OFFSETS)]
    is_distinct = ~words.is_repeat()
    for length in _STEM_BYTES:
        starts = RaggedArray(spans.starts, spans.bounds).where(
            is_distinct & (spans.lengths > length)
        )
        prefixes = spans._replace(
            starts=starts.values, lengths=np.full(len(starts.values), length)
        )
        stems = RaggedArray(mix64(prefixes.hashes()), starts.bounds)
        shared_stems = stems.where(stems.is_repeat())
        feature_groups += [
            stems,
            RaggedArray(mix64(shared_stems.values), shared_stems.bounds),
        ]
    return feature_groups


def _lookup_feature_indices(texts: pa.Array, vocab: HashTable) -> RaggedArray:
    """Return each text's distinct feature indices, dropping out-of-vocabulary features."""
    index_groups = (
        RaggedArray(vocab.get(group.values), group.bounds) for group in _features(texts)
    )
    return _union(
        [indices.where(indices.values != NOT_FOUND) for indices in index_groups]
    )


def _union(parts: list[RaggedArray]) -> RaggedArray:
    bounds = sizes_to_bounds(sum(part.sizes for part in parts))
    values = np.zeros(bounds[-1], parts[0].values.dtype)
    write_offsets = bounds[:-1]
    for part in parts:
        values[
            np.repeat(write_offsets - part.bounds[:-1], part.sizes)
            + np.arange(len(part.values))
        ] = part.values
        write_offsets = write_offsets + part.sizes
    return RaggedArray(values, bounds).distinct()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
