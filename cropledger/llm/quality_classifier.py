"""Score text quality with logistic regression on hashed word n-grams.

Training uses FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). One model is fitted per shard of examples in parallel, and their weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, pmod

from cropledger.llm import ragged
from cropledger.llm.columns import sanitize_text
from cropledger.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from cropledger.llm.splitting import Characters, Pieces
from cropledger.sources.scratch import passing_tables

# The model has 2**FEATURE_BITS weights regardless of the corpus. Weight 0 is the intercept.
FEATURE_BITS = 19
NGRAM_SIZES = (1, 2)

# Approximate bytes of training text per task.
SHARD_BYTES = 2**24


class SparseFeatures(NamedTuple):
    """Text features in CSR layout: indices (``numbers``), ``values`` and row offsets (``edges``)."""

    numbers: np.ndarray
    values: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate (``alpha``, ``beta``), L1/L2 penalties and epochs per shard."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 3

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, bool]]) -> np.ndarray:
        """Fit weights on (indices, values, label) examples, with one update per example per epoch."""
        z = np.zeros(2**FEATURE_BITS)
        grad_sq_sum = np.zeros(2**FEATURE_BITS)
        for indices, values, label in examples * self.epochs:
            old_z = z[indices]
            old_sq_sum = grad_sq_sum[indices]
            weights = self._leader(old_z, old_sq_sum)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
            z[indices] = old_z + gradient - sigma * weights
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; 0 where ``|z| <= l1``."""
        denominator = (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    learner: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Train weights that predict ``quality == 1`` on a bounded sample of the documents.

    See :func:`~cropledger.llm.labels.sample_labelled_documents` for how invalid labels and
    duplicate ids are handled. With no examples, all weights are 0 and every score is 0.5.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        features = [
            (batch.numbers[start:end], batch.values[start:end])
            for batch in map(
                hashed_ngrams, ragged.iter_text_chunks(shard["text"].chunks)
            )
            for start, end in pairwise(batch.edges)
        ]
        shard_labels = shard["is_good"].to_pylist()
        weights = learner.fit(
            [(*row, label) for row, label in zip(features, shard_labels)]
        )
        return pa.table(
            {"number": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    weights = np.zeros(2**FEATURE_BITS, np.float32)
    with passing_tables(docs.sparkSession) as materialize:
        sample = materialize(sample_labelled_documents(docs, labels, max_examples))
        n_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 1
        shards = sample.withColumn(
            "shard", pmod("draw", math.ceil(n_bytes / SHARD_BYTES))
        )
        n_shards = shards.select("shard").distinct().count()
        shard_weights = shards.groupBy("shard").applyInArrow(
            fit_shard, "number bigint, weight double"
        )
        weight_sums = (
            shard_weights.groupBy("number")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
    weights[weight_sums["number"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return weights


def with_quality_scores(
    docs: DataFrame, weights: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that the text as a whole is of good quality.

    Null or empty text is scored on the intercept alone, and long text is not truncated. Rows are
    scored independently, so duplicates are kept with equal scores and empty input gives empty
    output. An existing ``score`` column is overwritten; other columns pass through.
    """

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for indices, values, offsets in map(
            hashed_ngrams, ragged.iter_text_chunks(batches)
        ):
            logits = np.add.reduceat(
                weights[indices] * values, offsets[:-1], dtype=np.float64
            )
            yield pa.array(_sigmoid(logits))

    return docs.withColumn("score", score_texts(sanitize_text(text)))


def hashed_ngrams(texts: pa.Array) -> SparseFeatures:
    """Build L2-normalised vectors of hashed word and word-shape n-grams, plus an intercept.

    A run of punctuation counts as a word. Word shapes help the model generalise to unseen words.
    Values are square roots of relative n-gram frequencies, so text length does not bias the score.
    """
    characters = Characters(texts)
    words = characters.runs(characters.classes([r"\s", r"[\p{L}\p{M}\p{N}]"]), gap=1)
    lower_case = pc.utf8_lower(words.distinct.cast(pa.string())).cast(pa.binary())
    row_indices = ragged.offsets_to_row_indices(words.edges)

    intercept_keys = np.arange(len(texts) + 1) << FEATURE_BITS
    keys = [intercept_keys[:-1]]
    for hashes in (
        words._replace(distinct=lower_case).hashes(),
        _encode_word_shapes(words, row_indices),
    ):
        for size in NGRAM_SIZES:
            feature_indices = (
                ragged.window_hashes(hashes, size) >> 64 - FEATURE_BITS
            ).view(np.int64)
            start_rows = row_indices[: len(feature_indices)]
            ngram_keys = start_rows << FEATURE_BITS | np.maximum(feature_indices, 1)
            keys.append(ngram_keys[start_rows == row_indices[size - 1 :]])

    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, intercept_keys)
    values = np.sqrt(
        counts / np.repeat(ragged.row_sums(counts, offsets), np.diff(offsets))
    )
    values[offsets[:-1]] = 1
    return SparseFeatures(
        (keys % 2**FEATURE_BITS).astype(np.int32), values.astype(np.float32), offsets
    )


def _encode_word_shapes(words: Pieces, row_indices: np.ndarray) -> np.ndarray:
    """Encode each word's case, character class, log length and whether it repeats the previous word."""
    distinct = words.distinct.cast(pa.string())
    shapes = np.log2(pc.utf8_length(distinct).to_numpy()).astype(np.uint64)
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_alnum,
    ):
        shapes = 2 * shapes + predicate(distinct).to_numpy(zero_copy_only=False)
    is_repeat = np.diff(row_indices << 32 | words.codes, prepend=-1) == 0
    return 2 * shapes[words.codes] + is_repeat


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
