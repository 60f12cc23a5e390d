"""Tests that fitted sampling rates meet their token targets and the optimality conditions."""

from dataclasses import replace

import numpy as np
import pytest

from funnelworks.llm.classifier import fit_classifier
from funnelworks.llm.mixing import (
    DOMAIN_TRAINING_CONFIG,
    MixtureConfig,
    apply_mixture,
    fit_mixture,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_sorted_rows,
)

LANGUAGES = ["en"] * 7 + ["de", "de", "fr"]
MONOLINGUAL_DOCS = [
    (n, generate_text(n, 30 + n % 90, LANGUAGES[n % 10]), LANGUAGES[n % 10])
    for n in range(600)
]
MIXED_LANGUAGE_DOCS = [
    (600 + n, f"{generate_text(n, n, 'de')} {generate_text(n, 100 - n, 'fr')}")
    for n in range(100)
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, MONOLINGUAL_DOCS + MIXED_LANGUAGE_DOCS).coalesce(2)


@pytest.fixture(scope="module")
def model(docs):
    """A deliberately low-confidence classifier whose posteriors stay far from 0 and 1."""
    classifier = fit_classifier(
        docs, docs.selectExpr("doc_id", "lang AS label"), DOMAIN_TRAINING_CONFIG
    )
    return replace(classifier, sharpness=4 / np.abs(classifier.table).max())


def collect_columns(mixture) -> list[np.ndarray]:
    rows = mixture.rates.select("n_tokens", "posteriors", "rate", "copies").collect()
    return list(map(np.array, zip(*rows)))


def test_expected_and_sampled_tokens_meet_feasible_targets(docs, model):
    config = MixtureConfig(
        {"de": 3, "en": 4, "fr": 3, "absent": 5}, budget=0.7, evenness=0
    )
    mixture = fit_mixture(docs, model, config)
    tokens, posteriors, rates, copies = collect_columns(mixture)
    targets = 0.7 * tokens.sum() * np.array([0.3, 0.4, 0.3])

    assert mixture.converged and posteriors.max(axis=1).min() < 0.6
    assert list(mixture.target_tokens.values()) == pytest.approx(targets)
    assert (rates * tokens) @ posteriors == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert (rates * tokens) @ posteriors == pytest.approx(targets, rel=0.01)
    assert (copies * tokens) @ posteriors == pytest.approx(targets, rel=0.1)
    assert np.abs(copies - rates).max() < 1

    counts_df = apply_mixture(docs, mixture).groupBy("doc_id").count()
    expected_copies = collect_by_key(
        mixture.rates.where("copies > 0"), "doc_id", "copies"
    )
    assert collect_by_key(counts_df, "doc_id", "count") == expected_copies


def test_rates_reach_constrained_optimum_for_infeasible_targets(docs, model):
    config = MixtureConfig(
        {"fr": 0.9, "de": 0.1}, max_rate=2, evenness=0.2, tolerance=1e-5
    )
    mixture = fit_mixture(docs, model, config)
    tokens, posteriors, rates, _ = collect_columns(mixture)
    residuals = (rates * tokens) @ posteriors - list(mixture.target_tokens.values())
    gradient = posteriors @ (residuals / (tokens @ posteriors)) + 0.2 * (rates - 1)
    assert rates.min() >= 0 and rates.max() == 2
    assert np.clip(rates - gradient, 0, 2) == pytest.approx(rates, abs=5e-3)


def test_reports_non_convergence_at_max_passes(docs, model, caplog):
    mixture = fit_mixture(docs, model, MixtureConfig({"fr": 1}, max_passes=1))
    assert (mixture.passes, mixture.converged) == (
        1,
        False,
    ) and "still moved" in caplog.text


def test_upsamples_edge_case_rows_by_budget_without_weights(spark, model):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mixed_df = apply_mixture(
        edge_case_df, fit_mixture(edge_case_df, model, MixtureConfig({}, budget=2))
    )
    assert_rows_equal(
        mixed_df, 2 * collect_sorted_rows(edge_case_df.where("length(text) > 10"))
    )
    assert (
        fit_mixture(
            edge_case_df.limit(0), model, MixtureConfig({"en": 1})
        ).rates.collect()
        == []
    )


def test_rates_equal_budget_without_labels(docs):
    unlabeled_model = fit_classifier(
        docs, docs.selectExpr("doc_id", "NULL AS label"), DOMAIN_TRAINING_CONFIG
    )
    rates = fit_mixture(
        docs, unlabeled_model, MixtureConfig({"en": 1}, budget=0.5)
    ).rates
    assert_rows_equal(rates.select("domain", "rate").distinct(), [(None, 0.5)])


@pytest.mark.parametrize(
    "settings", [{"weights": {"en": -1}}, {"budget": 0}, {"budget": 5}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**{"weights": {}} | settings)
