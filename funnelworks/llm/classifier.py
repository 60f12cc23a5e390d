"""A linear softmax text classifier over averaged embeddings of hashed subwords.

The model is trained with stochastic gradient descent on a bounded sample and calibrated on a
held-out split of that sample. Inference runs on the executors over full texts.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from funnelworks.llm.batches import SLICE_BYTES, unflatten_lists, byte_lengths, runs
from funnelworks.llm.corpus import sanitize_utf8
from funnelworks.llm.subwords import NUM_BUCKETS, SubwordFeaturizer

LETTER_PATTERN = r"\p{L}"

_CALIBRATE_ONE_IN = 5
_OUTLIER_FRACTION = 0.01
_MIN_STEPS = 2000
_SHARPNESS_GRID = 2.0 ** np.arange(-2, 6.5, 0.5)
_HALF_SATURATION_GRID = (0.0, *4.0 ** np.arange(1, 6))
# Weights are quantized to this step so that their sums are exact regardless of summation order.
_WEIGHT_STEP = 2.0**-16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training a classifier.

    The sample has at most ``max_rows`` labelled rows, balanced across labels where the data allows.
    Each row contributes one passage of up to ``passage_chars`` from anywhere in its text. These two
    limits bound the data collected to the driver, regardless of corpus size and text length.
    """

    subwords: SubwordFeaturizer
    max_rows: int
    passage_chars: int
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    # Whether labels also apply to excerpts of a few words. If so, calibration includes excerpts.
    holds_for_excerpts: bool = False
    # Target precision of the accepted predictions on the calibration set.
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classification model.

    Averaging and the output layer are both linear, so ``table`` stores their precomputed product:
    one row of weights per label, plus a final row flagging the buckets seen in training. Scores are
    scaled by ``sharpness``, damped for short texts: at ``half_trust`` subwords the scale is halved.
    """

    labels: tuple[str, ...]
    subwords: SubwordFeaturizer
    table: np.ndarray
    log_prior: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    min_confidence: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, text: Column) -> Column:
        """Return a struct column of ``posteriors``, in label order, and ``familiarity``.

        Familiarity is the fraction of the text's subwords seen in training. A null text is treated
        as empty and has familiarity 0.
        """

        @arrow_udf("posteriors ARRAY<DOUBLE>, familiarity DOUBLE")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in runs(byte_lengths(texts), SLICE_BYTES):
                    scores, familiarity, counts = self.measure(texts[row_slice])
                    probs = self.posteriors(scores, counts)
                    prob_lists = unflatten_lists(
                        probs.ravel(), len(self.labels) * np.arange(len(counts) + 1)
                    )
                    field_names = ["posteriors", "familiarity"]
                    yield pa.StructArray.from_arrays(
                        [prob_lists, pa.array(familiarity)], field_names
                    )

        return classify(text)

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the raw scores, familiarity and subword count of each text."""
        sums, counts = self.subwords.add_up(texts, self.table)
        means = sums / np.maximum(counts, 1)[:, None]
        return means[:, :-1], means[:, -1], counts

    def posteriors(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert raw scores to calibrated probabilities."""
        scale = self.sharpness * counts / np.maximum(counts + self.half_trust, 1)
        return _softmax(scores * scale[:, None] + self.log_prior)


def fit_classifier(
    docs: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> TextClassifier:
    """Train a classifier on ``text`` in ``docs`` and ``label`` in ``labels_df``, joined on ``doc_id``.

    Null ids, null labels and passages without a letter are skipped. If no rows remain, the model
    has no labels. Training is deterministic regardless of row order and partitioning.
    """
    sample, label_counts = _sample_passages(docs, labels_df, config)
    if not sample:
        return TextClassifier(
            (), config.subwords, np.zeros((1, NUM_BUCKETS)), np.zeros(0)
        )
    _, sample_labels, texts = np.array(sample, object).T
    labels, targets = np.unique(sample_labels, return_inverse=True)
    holdout_mask = np.zeros(len(texts), bool)
    for target in range(len(labels)):
        holdout_mask[
            np.flatnonzero(targets == target)[
                _CALIBRATE_ONE_IN - 1 :: _CALIBRATE_ONE_IN
            ]
        ] = True
    table = _train_sgd(
        texts[~holdout_mask], targets[~holdout_mask], len(labels), config
    )
    model = TextClassifier(tuple(labels), config.subwords, table, np.zeros(len(labels)))
    calibration_mask = holdout_mask if holdout_mask.any() else ~holdout_mask
    model = _calibrate(
        model, list(texts[calibration_mask]), targets[calibration_mask], config
    )
    # The sample is class-balanced but the corpus is not, so correct the prior.
    undersampling = np.array([label_counts[label] for label in labels]) / np.bincount(
        targets
    )
    return replace(model, log_prior=np.log(undersampling))


def _sample_passages(
    docs: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> tuple[list, dict]:
    """Return a stratified sample of passages in random order, and the total row count per label."""
    labels_df = labels_df.selectExpr(
        "bigint(doc_id) AS doc_id", "string(label) AS label"
    ).dropna()
    counts_df = labels_df.groupBy("label").count()
    label_counts = dict(counts_df.limit(config.max_rows + 1).collect())
    if len(label_counts) > config.max_rows:
        raise ValueError(
            f"there are more labels than the {config.max_rows} rows of the sample"
        )
    uniform = pmod(xxhash64(lit(config.seed), "doc_id"), lit(1 << 53)) / (1 << 53)
    # A uniform value times the label's row count approximates the row's rank within that label.
    rank = uniform * col("count")
    sampled_ids_df = (
        labels_df.join(broadcast(counts_df), "label")
        .where(
            rank
            < 2 * _compute_label_quota(list(label_counts.values()), config.max_rows)
        )
        .orderBy(rank, "doc_id", "label")
        .limit(config.max_rows)
    )
    passage_chars = lit(config.passage_chars)
    num_offsets = greatest(length("text") - passage_chars + 1, lit(1))
    passage = col("text").substr(pmod(F.hash("text"), num_offsets) + 1, passage_chars)
    sample_df = (
        docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
        .join(broadcast(sampled_ids_df), "doc_id")
        .select("doc_id", "label", explode(array(passage)).alias("passage"))
        .where(col("passage").rlike(LETTER_PATTERN))
        .orderBy(xxhash64("doc_id", "passage"), "label")
        .limit(config.max_rows)
    )
    return sample_df.collect(), label_counts


def _compute_label_quota(label_counts: list[int], max_rows: int) -> int:
    """Return the per-label row cap needed to sample ``max_rows`` rows in total."""
    return bisect_left(
        range(max_rows),
        max_rows,
        key=lambda quota: np.minimum(label_counts, quota).sum(),
    )


def _train_sgd(
    texts: Sequence[str], targets: np.ndarray, num_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Minimise cross-entropy one example at a time, with an AdaGrad step size per embedding."""
    examples = []
    for text in texts:
        buckets, counts = np.unique(config.subwords.of(text), return_counts=True)
        examples.append(
            (buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32))
        )
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((NUM_BUCKETS, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, num_classes)).astype(
        np.float32
    )
    squared_gradients = np.full(NUM_BUCKETS, 1e-4, np.float32)
    epochs = max(config.epochs, -(-_MIN_STEPS // len(examples)))
    for index in np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    ):
        buckets, frequencies = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights)
        error[targets[index]] -= 1
        gradient = output_weights @ error
        output_weights -= config.learning_rate * 0.1 * np.outer(hidden, error)
        squared_gradients[buckets] += frequencies**2 * (gradient @ gradient)
        step_sizes = (
            config.learning_rate * frequencies / np.sqrt(squared_gradients[buckets])
        )
        embeddings[buckets] = vectors - np.outer(step_sizes, gradient)
    seen = np.zeros(NUM_BUCKETS)
    for buckets, _ in examples:
        seen[buckets] = 1
    return np.vstack(
        [np.round(output_weights.T @ embeddings.T / _WEIGHT_STEP) * _WEIGHT_STEP, seen]
    )


def _calibrate(
    model: TextClassifier, texts: list[str], targets: np.ndarray, config: TrainingConfig
) -> TextClassifier:
    """Grid-search the score scaling that minimises log loss, then set the rejection thresholds."""
    num_passages = len(texts)
    if config.holds_for_excerpts:
        rng = np.random.default_rng(config.seed)
        texts, targets = texts + [
            _random_excerpt(text, rng) for text in texts
        ], np.tile(targets, 2)
    scores, familiarity, counts = model.measure(pa.array(texts, pa.string()))

    def log_loss(candidate: TextClassifier) -> float:
        target_probs = candidate.posteriors(scores, counts)[
            np.arange(len(targets)), targets
        ]
        return -np.log(target_probs + 1e-12).mean()

    param_grid = product(_SHARPNESS_GRID, _HALF_SATURATION_GRID)
    model = min(
        (replace(model, sharpness=s, half_trust=h) for s, h in param_grid), key=log_loss
    )
    probs = model.posteriors(scores, counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = probs.argmax(axis=1) == targets
    precision = np.cumsum(is_correct[order]) / np.arange(1, len(order) + 1)
    # With noisy labels, no threshold beats the accuracy on full passages, so scale the target by it.
    valid_cutoffs = np.flatnonzero(
        precision >= config.precision * is_correct[:num_passages].mean()
    )
    rejected = order[valid_cutoffs[-1] + 1 :] if len(valid_cutoffs) else order
    # Cap the threshold so one confident error on a mislabelled excerpt cannot reject typical passages.
    max_threshold = (
        np.quantile(probs[:num_passages].max(axis=1), _OUTLIER_FRACTION)
        * config.precision
    )
    return replace(
        model,
        min_confidence=float(
            max(0.5, min(probs[rejected].max(initial=0), max_threshold))
        ),
        min_familiarity=float(
            np.quantile(familiarity[:num_passages], _OUTLIER_FRACTION)
        )
        / 2,
    )


def _random_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    num_words = 2 ** rng.integers(5)
    start = rng.integers(max(len(words) - num_words, 0) + 1)
    return " ".join(words[start : start + num_words])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
