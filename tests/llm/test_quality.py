"""Tests for quality signals against a reference implementation, and for host-level filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from funnelworks.llm.quality import (
    fit_beta_prior,
    extract_host,
    evaluate_quality,
    filter_passing_documents,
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

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_signals_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀#",
        "\u00a0",
        "\u2028",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "<|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.choice([2, 9, 300]))))
        for doc_id in range(200)
    ]
    rows += [
        (200, "a a a a"),
        (201, "a b c"),
        (202, "w " * 50_000),
        *make_edge_case_rows(),
    ]
    result_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *reference_signals(text or "")) for doc_id, text, *_ in rows]
    assert_rows_equal(result_df.select("doc_id", *SIGNALS), expected)


def test_rule_thresholds_are_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    failed_rules_by_text = {
        " ".join(words[:50]): "",
        " ".join(words[:49]): "short",
        " ".join(words[:75] + words[:25]): "",
        " ".join(words[:74] + words[:26]): "repeated_words",
        " ".join(words) + "#" * 10: "",
        " ".join(words) + "#" * 11: "symbols",
        " ".join(words) + "\nsame\nother\nsame\nsame": "",
        " ".join(words) + "\nsame\nsame\nsame": "repeated_lines",
        generate_text(1).upper() + "$" * 99: "symbols,capitals",
    }
    result_df = evaluate_quality(
        documents(spark, list(enumerate(failed_rules_by_text)))
    )
    expected = [
        (doc_id, failed, not failed)
        for doc_id, failed in enumerate(failed_rules_by_text.values())
    ]
    assert_rows_equal(result_df.select("doc_id", "broken_rules", "kept"), expected)


def test_drops_large_low_quality_host_but_keeps_small_sample_host(session):
    page_counts = {f"site{n}": (18, 2) for n in range(12)} | {
        "hub": (140, 14),
        None: (1, 30),
    }
    page_counts |= {"farm": (8, 32), "unlucky": (1, 2)}
    texts_by_host = {
        host: [generate_text(1)] * passing + [""] * failing
        for host, (passing, failing) in page_counts.items()
    }
    pages = [
        (text, host)
        for host, host_texts in texts_by_host.items()
        for text in host_texts
    ]
    docs = documents(
        session,
        [(doc_id, text, "en", host) for doc_id, (text, host) in enumerate(pages)],
    )
    retained_counts = collect_by_key(
        filter_passing_documents(docs).groupBy("source").count(), "source", "count"
    )
    assert retained_counts == {
        host: passing for host, (passing, _) in page_counts.items() if host != "farm"
    }


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 60, 4000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    mean, strength = fit_beta_prior(
        spark.createDataFrame(rows, "n_documents LONG, n_failed LONG")
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.15)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert_rows_equal(
        filter_passing_documents(docs),
        collect_sorted_rows(docs.where("length(text) > 10")),
    )
    assert filter_passing_documents(docs.limit(0)).columns == docs.columns
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_extracts_host_from_url(spark):
    hosts_by_url = {
        "https://WWW.A.example/x?y": "a.example",
        "http://m.org": "m.org",
        "no url": None,
    }
    urls_df = spark.createDataFrame([(url,) for url in hosts_by_url], "url STRING")
    assert (
        collect_by_key(urls_df.withColumn("host", extract_host("url")), "url", "host")
        == hosts_by_url
    )
