"""A weakly supervised quality classifier that needs no manual labels.

1. Heuristic labellers vote on every document, and Spark counts the distinct vote patterns.
2. Expectation-maximisation on those counts estimates each pattern's probability of high quality.
3. A logistic regression over hashed words and word shapes is trained on these soft labels. Each
   task runs stochastic gradient descent on a partition of the sample; the weights are averaged.
4. The classifier scores every document, including those where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.arrays import split_batches
from basketcast.llm.runtime import (
    Batches,
    in_hash_sample,
    map_arrow_batches,
    ship_package,
    materialize,
    unique_column_name,
    utf8_bytes,
)
from basketcast.llm.weak_labels import LABELLERS, LabelModel, Text, logistic, votes_on
from basketcast.sources.workspace import scratch_scope

TRAINING_ROWS = 20_000
MIN_SCORE = 0.5

_HASH_BITS = 17
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LEARNING_RATE = 0.5
_NUM_EPOCHS = 10
_ROWS_PER_TRAINING_TASK = 2_500
# A task buffers examples until they total this many features, then runs all epochs on that batch.
_FEATURES_PER_BATCH = 2**21
# The first slots are reserved for character-level junk indicators. They start with a negative
# weight because the sample may contain no text that triggers them.
_SIGN_SLOTS, _SIGN_WEIGHT = np.arange(3), -8.0


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear classifier trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 0
    ) -> QualityModel:
        """Fit the model on the ``text`` column only, ignoring null and blank texts.

        Labeller accuracies are estimated from all documents. The classifier is trained on a seeded
        sample of at most ``training_rows`` rows. Without training data, ordinary text scores 0.5.
        """
        sample_hash = F.xxhash64("doc_id", "text", F.lit(seed))
        texts = documents.select(
            sample_hash.alias("draw"), utf8_bytes("text").alias("text")
        )
        # Each labeller has three possible votes, which bounds the number of patterns collected.
        votes = map_arrow_batches(
            texts.select("text"), _compute_votes, "votes array<long>"
        )
        patterns = sorted(votes.groupBy("votes").count().collect())
        counts = np.array([count for _, count in patterns], float)
        vote_matrix = np.array([votes for votes, _ in patterns]).reshape(
            -1, len(LABELLERS)
        )
        labels = LabelModel.fit(vote_matrix, counts)

        total_rows = max(int(counts.sum()), 1)
        num_tasks = -(-min(training_rows, total_rows) // _ROWS_PER_TRAINING_TASK)
        with scratch_scope():
            sample = _sample_training_rows(texts, training_rows, total_rows)
            partitioned = sample.repartitionById(
                num_tasks, F.pmod("draw", num_tasks).cast("int")
            )
            sorted_sample = partitioned.sortWithinPartitions("draw")
            task_weights = map_arrow_batches(
                sorted_sample,
                partial(_train_partition, labels),
                "slot long, weight double",
            )
            weight_sums = (
                task_weights.groupBy("slot")
                .agg(F.sum("weight").alias("weight"))
                .toArrow()
            )
        weights = np.zeros(2**_HASH_BITS)
        weights[weight_sums["slot"]] = weight_sums["weight"]
        return cls(labels, weights / num_tasks)

    def score(self, documents: DataFrame, column: str = "quality_score") -> DataFrame:
        """Add the probability that each full ``text`` is high quality; null or blank scores 0.

        All rows and columns are preserved, except that an existing ``column`` is overwritten.
        Identical texts get identical scores, and empty input produces empty output.
        """
        ship_package(documents.sparkSession)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self._score_text(Text(text.as_py())) for text in texts), pa.float64()
            )

        return documents.withColumn(column, quality_score(utf8_bytes("text")))

    def _score_text(self, text: Text) -> float:
        if not text.words:
            return 0.0
        indices, values = extract_hashed_features(text)
        return logistic(self.weights[indices] @ values)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged.

    If no model is given, one is fitted on ``documents``. See ``QualityModel.score`` for edge
    cases. Empty input produces empty output.
    """
    score_col = unique_column_name(documents, "score")
    scored = (model or QualityModel.fit(documents)).score(documents, score_col)
    return scored.where(F.col(score_col) >= min_score).drop(score_col)


def extract_hashed_features(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature vector ``(indices, values)`` of a text with at least one word.

    The hashed features are words, word shapes, shape bigrams, and flags for whether each word
    repeats the previous one or ends a trigram already seen in the text. Each value is the square
    root of the feature's count per word. The text's ``character_signs`` are prepended unscaled.
    """
    words, shapes = (
        np.fromiter(map(crc32, items), np.uint64, len(items))
        for items in (text.words, text.shapes)
    )
    trigrams = np.sort(
        (words[:-2] * _HASH_MULTIPLIER + words[1:-1]) * _HASH_MULTIPLIER + words[2:]
    )
    feature_groups = (
        words,
        shapes,
        shapes[:-1] << 32 | shapes[1:],
        words[:-1] == words[1:],
        trigrams[:-1] == trigrams[1:],
    )
    keys = np.concatenate(
        [keys.astype(np.uint64) * 8 + tag for tag, keys in enumerate(feature_groups)]
    )
    slots = ((keys + 1) * _HASH_MULTIPLIER >> (64 - _HASH_BITS)).astype(np.int32)
    indices, counts = np.unique(np.maximum(slots, len(_SIGN_SLOTS)), return_counts=True)
    values = np.concatenate([text.character_signs, np.sqrt(counts / len(words))])
    return np.concatenate([_SIGN_SLOTS, indices]), values


def _compute_votes(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        votes = [
            votes_on(text)
            for text in map(Text, batch["text"].to_pylist())
            if text.words
        ]
        yield pa.record_batch({"votes": pa.array(votes, pa.list_(pa.int64()))})


def _sample_training_rows(
    texts: DataFrame, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct, non-blank rows by hash, so that fits are reproducible."""
    has_words = F.col("text").cast("string").rlike(r"\S")
    sample = texts.where(
        in_hash_sample(max_rows / total_rows, "draw") & has_words
    ).dropDuplicates(["draw"])
    sample = materialize(sample, "sample")
    cutoff = (
        sample.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sample.where(F.col("draw") <= cutoff)


def _train_partition(labels: LabelModel, batches: Batches) -> Batches:
    """Run SGD on one partition of the sample and yield the non-zero weights."""
    weights = np.zeros(2**_HASH_BITS)
    weights[_SIGN_SLOTS] = _SIGN_WEIGHT
    for examples in _iter_training_batches(labels, batches):
        for indices, values, soft_label in examples * _NUM_EPOCHS:
            error = soft_label - logistic(weights[indices] @ values)
            weights[indices] += _LEARNING_RATE * error * values
    yield pa.record_batch(
        {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _iter_training_batches(
    labels: LabelModel, batches: Batches
) -> Iterator[list[tuple]]:
    """Yield batches of features and soft labels, independent of the Arrow batch boundaries."""
    examples, num_features = [], 0
    for batch in batches:
        for text in map(Text, batch["text"].to_pylist()):
            examples.append(
                (
                    *extract_hashed_features(text),
                    labels.posterior(np.array(votes_on(text))),
                )
            )
            num_features += len(examples[-1][0])
            if num_features >= _FEATURES_PER_BATCH:
                yield examples
                examples, num_features = [], 0
    yield examples
