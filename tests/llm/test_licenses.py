"""Tests for diagonal-voting license detection, against a naive search and on edited notices."""

import random
import re

import pytest

from funnelworks.llm.license_templates import BASE_NAMES, NOTICES, LicenseTemplate
from funnelworks.llm.licenses import find_license_spans, scan_licenses
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal, collect_by_key

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def tokenize(text: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())


def reference_scan(text: str) -> tuple:
    words = tokenize(text)
    phrases = [(template.label, tokenize(template.text)) for template in BASE_NAMES]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_name_matches_agree_with_reference_scan(session):
    rng = random.Random(2)
    words = ["GNU general", "public license", "General Public"]
    words += "gnu license Apache cc BY mit é MİT".split()
    separators = [" ", " ", "-", "\n", "_", "", "\u00a0", ", "]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(words) + rng.choice(separators) for _ in range(doc_id % 70)
            ),
        )
        for doc_id in range(300)
    ]
    rows += [
        (300, "cc by " * 5000),
        (None, "MIT License"),
        (None, "MIT License"),
        *make_edge_case_rows(),
    ]
    result_df = scan_licenses(with_conflicting_columns(documents(session, rows)))
    columns = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    assert_rows_equal(
        result_df.select(*columns),
        [(doc_id, *reference_scan(text or "")) for doc_id, text, *_ in rows],
    )


def test_edited_notice_merges_diagonals_into_one_span(spark):
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any living person")
        .replace("associated ", "")
    )
    edited = edited.replace("deal in", "deal quite freely in")
    docs = documents(
        spark, [(1, f"{generate_text(1, 40)}\n{edited}\n{generate_text(2, 40)}")]
    )
    (span,) = find_license_spans(docs).collect()
    assert (span.label, span.start, span.span) == (
        "mit",
        40,
        " ".join(tokenize(edited)),
    )
    assert span.stop == 40 + len(tokenize(edited)) and 0.8 < span.similarity < 1


def test_labels_require_verified_span(spark):
    bsd_words = NOTICE_TEXT_BY_LABEL["bsd"].split()
    expected_by_text = {
        f"{NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['bsd']} Licensed under CC BY-NC 4.0.": (
            "bsd,cc-by,cc-by-nc",
            1,
        ),
        " ".join(bsd_words[:12]): ("", 0),
        " ".join(bsd_words[10:] + bsd_words[:10]): ("", 0),
        "the GNU Lesser General Public License": ("lgpl", 1),
        generate_text(3, 2000): ("", 0),
    }
    result_df = scan_licenses(documents(spark, list(enumerate(expected_by_text))))
    expected = [
        (doc_id, *result) for doc_id, result in enumerate(expected_by_text.values())
    ]
    assert_rows_equal(result_df.select("doc_id", "labels", "score"), expected)


def test_finds_every_occurrence_of_each_notice(spark):
    rows = [
        (doc_id, f"{text} {text}")
        for doc_id, text in enumerate(NOTICE_TEXT_BY_LABEL.values())
    ]
    spans = find_license_spans(documents(spark, rows), NOTICES)
    expected = [
        (doc_id, label, start)
        for doc_id, (label, text) in enumerate(NOTICE_TEXT_BY_LABEL.items())
        for start in (0, len(tokenize(text)))
    ]
    assert_rows_equal(spans.select("doc_id", "label", "start"), expected)


def test_handles_custom_templates_and_empty_input(spark):
    docs = documents(spark, [(1, "Strictly CONFIDENTIAL."), (2, "open")])
    result_df = scan_licenses(docs, [LicenseTemplate("closed", "confidential")])
    assert collect_by_key(result_df, "doc_id", "labels") == {1: "closed", 2: ""}
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(docs, [LicenseTemplate("blank", "...")])
