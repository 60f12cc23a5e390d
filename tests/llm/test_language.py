"""Tests for subword features and for language identification on held-out documents."""

from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from funnelworks.llm.language import (
    LANGUAGE_TRAINING_CONFIG,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from funnelworks.llm.subwords import NUM_BUCKETS, SubwordFeaturizer
from tests.llm.samples import (
    SYLLABLES,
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

LANGUAGES = ["en"] * 8 + ["de", "fr"]
CORPUS = [
    (doc_id, generate_text(doc_id, 60, LANGUAGES[doc_id % 10]), LANGUAGES[doc_id % 10])
    for doc_id in range(400)
]


def is_held_out(key: int) -> bool:
    return crc32(str(key).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, CORPUS))


def test_subwords_do_not_cross_word_boundaries():
    featurizer = SubwordFeaturizer((2, 3, 4), letters_only=True)
    assert len(featurizer.of("ab")) == len([" a", "ab", "b ", " ab", "ab ", " ab "])
    assert sorted(featurizer.of("AB,  12 cd")) == sorted(
        [*featurizer.of("ab"), *featurizer.of("cd")]
    )
    assert len(featurizer.of("")) == len(featurizer.of(" 1 ")) == 0


def test_windowed_sums_match_per_text_sums():
    featurizer = SubwordFeaturizer((1, 3, 5), letters_only=False)
    weights = np.arange(2.0 * NUM_BUCKETS).reshape(2, -1)
    texts = ["", generate_text(1, 40_000, "fr"), None, "a", generate_text(2), " "]
    sums, counts = featurizer.add_up(pa.array(texts), weights)
    assert counts.tolist() == [len(featurizer.of(text)) for text in texts]
    assert sums.tolist() == [
        weights[:, featurizer.of(text)].sum(axis=1).tolist() for text in texts
    ]


def test_identifies_rare_and_common_languages_in_held_out_documents(spark, model):
    held_out = [row for row in CORPUS if is_held_out(row[0])]
    result_df = identify_languages(documents(spark, held_out), model).where(
        "NOT rejected"
    )
    assert collect_by_key(result_df, "doc_id", "lang_pred") == {
        doc_id: lang for doc_id, _, lang in held_out
    }


def test_model_is_independent_of_held_out_rows_and_partitioning(spark, model):
    rows = [
        (row[0], "zzz qqq", "xx") if is_held_out(row[0]) else row
        for row in reversed(CORPUS)
    ]
    refit_model = fit_language_model(
        with_conflicting_columns(documents(spark, rows)).repartition(5)
    )
    assert refit_model.labels == model.labels and np.array_equal(
        refit_model.table, model.table
    )


def test_small_training_sample_includes_every_language(spark):
    sampled_model = fit_language_model(
        documents(spark, CORPUS), replace(LANGUAGE_TRAINING_CONFIG, max_rows=30)
    )
    assert sampled_model.labels == ("de", "en", "fr")


def test_single_word_confidence_is_calibrated(model):
    true_labels = np.array(list(SYLLABLES) * 300)
    words = [
        generate_text(seed, 1, lang)[:3]
        for seed, lang in enumerate(true_labels, start=1000)
    ]
    scores, _, counts = model.measure(pa.array(words))
    posteriors = model.posteriors(scores, counts)
    is_correct = np.array(model.labels)[posteriors.argmax(axis=1)] == true_labels
    assert posteriors.max(axis=1).mean() == pytest.approx(is_correct.mean(), abs=0.08)


def test_confidence_threshold_increases_for_similar_languages(spark, model):
    def generate_dialect(seed: int, lang: str, num_words: int) -> str:
        is_native = np.random.default_rng(seed).random(num_words) < 0.2
        return " ".join(
            generate_text(seed * 99 + n, 1, lang if is_native[n] else "en")
            for n in range(num_words)
        )

    true_labels = np.array(["de", "fr"] * 500)
    rows = [
        (doc_id, generate_dialect(doc_id, lang, 60), lang)
        for doc_id, lang in enumerate(true_labels.tolist())
    ]
    dialect_model = fit_language_model(documents(spark, rows))
    # The 0.99 precision target applies to full passages and excerpts combined.
    word_counts = np.repeat([1, 2, 4, 8, 16, 60, 60, 60, 60, 60], 100).tolist()
    unseen_texts = [
        generate_dialect(5000 + i, lang, word_counts[i])
        for i, lang in enumerate(true_labels)
    ]
    scores, _, counts = dialect_model.measure(pa.array(unseen_texts))
    posteriors = dialect_model.posteriors(scores, counts)
    is_correct = (
        np.array(dialect_model.labels)[posteriors.argmax(axis=1)] == true_labels
    )
    assert dialect_model.min_confidence > model.min_confidence
    assert (
        is_correct[posteriors.max(axis=1) > dialect_model.min_confidence].mean()
        > 0.97
        > is_correct.mean()
    )


def test_classifies_full_text_and_rejects_out_of_distribution_input(spark, model):
    expected_by_text = {
        f"{generate_text(1, 3000, 'en')} {generate_text(2, 30_000, 'de')}": (
            "de",
            False,
        ),
        "12345 ... 😀": ("und", True),
        "": ("und", True),
        None: ("und", True),
    }
    result_df = identify_languages(
        documents(spark, [*enumerate(expected_by_text), (9, "слово " * 50)]), model
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    assert [(rows[i].lang_pred, rows[i].rejected) for i in range(4)] == list(
        expected_by_text.values()
    )
    assert rows[9].rejected and rows[9].lang_pred in model.labels
    assert rows[1].score == 0 and 0.9 < rows[0].score <= 1


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert_rows_equal(
        filter_identified_documents(docs, model),
        collect_sorted_rows(docs.where("length(text) > 10")),
    )


@pytest.mark.parametrize(
    "lang, verdict", [(None, ("und", 0.0, True)), ("en", ("en", 1.0, False))]
)
def test_handles_monolingual_and_unlabeled_corpora(spark, lang, verdict):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id), lang) for doc_id in range(6)]
    )
    result_df = identify_languages(docs, fit_language_model(docs))
    assert_rows_equal(result_df, [(doc_id, *verdict) for doc_id in range(6)])
