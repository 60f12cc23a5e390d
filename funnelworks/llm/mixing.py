"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier gives each document a posterior over the domains. Sampling a document adds
``rate * tokens * posterior`` to each domain's expected token count. Projected gradient descent
finds rates between 0 and a maximum that minimize the squared error against the target counts.

A document's gradient is the dot product of its posterior and a residual vector shared by all
documents. Rates are therefore recomputed from the residual history instead of being stored: each
pass is a single scan of a narrow table, and no optimizer state is lost if an executor fails.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from funnelworks.llm.batches import flatten_lists
from funnelworks.llm.classifier import TextClassifier, TrainingConfig
from funnelworks.llm.corpus import (
    IDENTITY_COLUMNS,
    NON_WHITESPACE_PATTERN,
    identity_columns,
    text_or_empty,
    unique_column_name,
)
from funnelworks.llm.subwords import SubwordFeaturizer
from funnelworks.runtime import materialize

logger = logging.getLogger(__name__)

DOMAIN_TRAINING_CONFIG = TrainingConfig(
    SubwordFeaturizer(lengths=(3, 5), letters_only=False),
    max_rows=3000,
    passage_chars=2000,
    epochs=4,
    learning_rate=3.0,
)


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain weights and optimizer settings.

    ``weights`` are normalized to sum to 1 over the classifier's domains; missing domains default
    to 0. If none of those domains has a positive weight, the corpus proportions are preserved.
    """

    weights: Mapping[str, float]
    # Target mixture size, as a multiple of the corpus token count.
    budget: float = 1.0
    max_rate: float = 4.0
    # L2 regularization towards uniform rates. Without it, an infeasible target would concentrate
    # all weight on a few high-posterior documents. About this fraction of a target gap remains.
    evenness: float = 0.01
    # Convergence threshold on each domain's change in expected tokens, as a fraction of the budget.
    tolerance: float = 2e-4
    max_passes: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")
        if not 0 < self.budget <= self.max_rate or self.evenness < 0:
            raise ValueError("a recipe needs 0 < budget <= max_rate and evenness >= 0")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target and expected token counts per domain.

    ``rates`` has one row per document: ``doc_id``, ``text_hash``, ``n_tokens``, the most likely
    ``domain``, the ``posteriors``, the sampling ``rate`` and the sampled number of ``copies``.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    passes: int
    converged: bool


@dataclass(frozen=True)
class _GradientDescent:
    """Optimizer state, stored as one residual vector per completed pass.

    Each residual is a domain's token surplus divided by its size in the corpus. With squared errors
    weighted this way, the curvature is at most ``1 + evenness``, whose inverse is a safe step size.
    """

    recipe: MixtureConfig
    residuals: tuple[np.ndarray, ...] = ()

    def momentum(self, iteration: int) -> float:
        """Return the Nesterov momentum coefficient for a zero-based iteration."""
        return max(iteration - 1, 0) / (iteration + 2)

    def rate(self) -> Column:
        """Compute each document's sampling rate by replaying the completed passes."""
        uniform_rate = float(self.recipe.budget)
        regularization = self.recipe.evenness

        @arrow_udf("double")
        def replay_updates(posteriors: pa.Array) -> pa.Array:
            flat_posteriors, _ = flatten_lists(posteriors)
            rates = prev_rates = np.full(len(posteriors), uniform_rate)
            for iteration, residual in enumerate(self.residuals):
                lookahead = rates + self.momentum(iteration) * (rates - prev_rates)
                gradient = (flat_posteriors.reshape(-1, len(residual)) * residual).sum(
                    axis=1
                )
                step = (gradient + regularization * (lookahead - uniform_rate)) / (
                    1 + regularization
                )
                prev_rates = rates
                rates = np.clip(lookahead - step, 0, self.recipe.max_rate)
            return pa.array(rates)

        return when(col("n_tokens") > 0, replay_updates("posteriors")).otherwise(0.0)


def fit_mixture(
    docs: DataFrame,
    model: TextClassifier,
    config: MixtureConfig,
    token_count: Column | None = None,
) -> Mixture:
    """Fit a sampling rate for each row of ``docs``. ``token_count`` defaults to the word count.

    Rates are initialized uniformly, so documents with the same posterior get the same rate.
    Infeasible targets are approximated as closely as possible. Null or zero-token texts get rate 0,
    and texts are never truncated. Ties between domains resolve to the first in sort order. If the
    model has no domains, all rates equal the budget.

    Duplicate rows are counted individually and sampled identically. Null ids are preserved, empty
    input returns no rows, and other columns are ignored.
    """
    n_tokens = (
        regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN))
        if token_count is None
        else token_count
    )
    classified_docs = materialize(
        docs.select(
            *identity_columns(),
            greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens"),
            model.predict(text_or_empty()).posteriors.alias("posteriors"),
        )
    )

    def sum_domain_tokens(rate: Column) -> np.ndarray:
        weighted = classified_docs.select(
            "posteriors", (rate * col("n_tokens")).alias("tokens")
        )
        sums = (
            F.sum(weighted.tokens * weighted.posteriors[i])
            for i in range(len(model.labels))
        )
        return np.array(
            [total or 0.0 for total in weighted.agg(array(*sums)).first()[0]]
        )

    domain_sizes = sum_domain_tokens(lit(1.0))
    weights = np.array([config.weights.get(domain, 0.0) for domain in model.labels])
    budget = config.budget * domain_sizes.sum()
    targets = (
        budget * weights / weights.sum()
        if weights.any()
        else config.budget * domain_sizes
    )

    optimizer = _GradientDescent(config)
    expected = prev_expected = config.budget * domain_sizes
    converged = np.allclose(expected, targets, rtol=0, atol=config.tolerance * budget)
    while not converged and len(optimizer.residuals) < config.max_passes:
        lookahead = expected + optimizer.momentum(len(optimizer.residuals)) * (
            expected - prev_expected
        )
        # Round off floating-point noise from task summation order to keep the fit reproducible.
        residual = np.round((lookahead - targets) / np.maximum(domain_sizes, 1), 9)
        optimizer = replace(optimizer, residuals=(*optimizer.residuals, residual))
        prev_expected = expected
        expected = sum_domain_tokens(optimizer.rate())
        converged = np.allclose(
            [prev_expected, lookahead], expected, rtol=0, atol=config.tolerance * budget
        )
    if not converged:
        logger.warning("the rates still moved after %d passes", config.max_passes)
    return Mixture(
        _sample_copy_counts(
            classified_docs.withColumn("rate", optimizer.rate()), model, config.seed
        ),
        dict(zip(model.labels, targets.tolist())),
        dict(zip(model.labels, expected.tolist())),
        len(optimizer.residuals),
        converged,
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs`` by its sampled copy count, leaving all columns unchanged."""
    key_col = unique_column_name(docs, "identity")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = mixture.rates.select(
        struct(*IDENTITY_COLUMNS).alias(key_col), col("copies").alias(copies_col)
    )
    sampled = materialize(copy_counts).where(col(copies_col) > 0).distinct()
    joined = docs.join(sampled, struct(*identity_columns()) == col(key_col))
    return joined.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _sample_copy_counts(
    rates: DataFrame, model: TextClassifier, seed: int
) -> DataFrame:
    """Stochastically round each rate, using a document hash so that retries are deterministic."""
    uniform_sample = pmod(xxhash64(lit(seed), *IDENTITY_COLUMNS), lit(1 << 40)) / (
        1 << 40
    )
    domain_index = array_position("posteriors", array_max("posteriors")).cast("int") - 1
    return rates.select(
        *IDENTITY_COLUMNS,
        "n_tokens",
        get(lit(list(model.labels)).cast("array<string>"), domain_index).alias(
            "domain"
        ),
        "posteriors",
        "rate",
        floor(col("rate") + uniform_sample).alias("copies"),
    )
