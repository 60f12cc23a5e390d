"""Tests for the queries and pipeline on sample tables, and the pipeline on edge-case and empty input."""

import re
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from funnelworks.definitions import definition
from funnelworks.llm import queries, stages
from funnelworks.llm.corpus import read_table, text_or_empty, get_tokenizer_path
from funnelworks.llm.quality import text_signals
from funnelworks.runtime import materialize
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_licenses import reference_scan
from tests.llm.test_quality import SIGNALS, reference_signals
from tests.llm.test_simhash import (
    find_close_pairs,
    find_connected_components,
    plain_fingerprint,
)
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_sorted_rows,
)


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Return a column's values keyed and sorted by the table's ID (its first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(tiny):
    return column(tiny, "documents", "text")


@pytest.mark.parametrize("name", ["nearest_vectors", "warc_round_trip"])
def test_query_matches_sql_definition(spark, small, name):
    with duckdb.connect() as connection:
        for table in ("embeddings", "pages"):
            connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(definition(name)))
    actual_df = getattr(queries, name)(spark, small)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, collect_sorted_rows(expected))


def test_sentence_pieces(spark, tiny, texts):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(stages.PIECE_MODEL)
    )
    encoded = zip(texts, tokenizer.encode(list(texts.values())))
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_rows_equal(queries.sentence_pieces(spark, tiny), expected)


def test_token_files(spark, tiny, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_rows_equal(queries.token_files(spark, tiny), expected)


def test_simhash_groups(spark, tiny, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 4)
    )
    expected = [
        (
            doc_id,
            f"{fp % 2**64:016x}",
            min(
                other for other in fingerprints if fingerprints[other] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, tiny), expected)


def test_license_scan_and_quality_verdicts(spark, tiny, texts):
    licenses_df = queries.license_scan(spark, tiny).drop("labels", "score")
    assert_rows_equal(
        licenses_df, [(doc_id, *reference_scan(text)) for doc_id, text in texts.items()]
    )
    quality_df = queries.quality_verdicts(spark, tiny).select("doc_id", *SIGNALS)
    assert_rows_equal(
        quality_df,
        [(doc_id, *reference_signals(text)) for doc_id, text in texts.items()],
    )


def test_license_and_quality_plans_have_no_python_udfs(spark, tiny, capsys):
    queries.license_scan(spark, tiny).explain()
    queries.quality_verdicts(spark, tiny).explain()
    read_table(spark, tiny, "documents").select(text_signals(text_or_empty())).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian", capsys.readouterr().out
    )


def test_page_texts(spark, small):
    def extract_article_text(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page_id: extract_article_text(html)
        for page_id, html in column(small, "pages", "html").items()
    }
    assert (
        collect_by_key(queries.page_texts(spark, small), "page_id", "text") == expected
    )


def test_document_languages(spark, small):
    labels = column(small, "documents", "lang")
    rows = queries.document_languages(spark, small).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert len(rows) == len(labels) and np.mean([row.rejected for row in rows]) < 0.01


def test_domain_mixture(spark, medium):
    rates = (
        queries.domain_mixture(spark, medium).toArrow().to_pandas().set_index("doc_id")
    )
    domain_tokens = rates.groupby("domain")[
        ["target_tokens", "expected_tokens"]
    ].first()
    shares = domain_tokens / domain_tokens.target_tokens.sum()
    assert shares.target_tokens.to_dict() == pytest.approx(
        stages.TRAINING_MIXTURE_CONFIG.weights
    )
    assert shares.expected_tokens.to_dict() == pytest.approx(
        stages.TRAINING_MIXTURE_CONFIG.weights, abs=0.02
    )
    toxic_ids = [
        doc_id
        for doc_id, is_toxic in column(medium, "labels", "toxic").items()
        if is_toxic
    ]
    assert rates.rate[toxic_ids].mean() < rates.rate.mean() / 4


def test_pipeline_outputs_tokens_for_filtered_deduplicated_documents(
    spark, tiny, texts
):
    rows = corpus_pipeline.run(spark, tiny).collect()
    output_texts = [texts[doc_id] for doc_id in {row.doc_id for row in rows}]
    assert len(output_texts) > len(texts) / 4 and all(row.round_trip for row in rows)
    assert not any(reference_signals(text)[-1] for text in output_texts)
    assert not find_close_pairs(map(plain_fingerprint, output_texts), 4)


def test_each_stage_processes_previous_stage_output(spark, tiny):
    valid_rows = [
        (doc_id, generate_text(doc_id, 400), "en", "s") for doc_id in range(20)
    ]
    cyrillic_text = " ".join(f"слово{i}" for i in range(80))
    rows = [
        *valid_rows,
        (20, cyrillic_text, None, "s"),
        (21, valid_rows[3][1].title(), "en", "s"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, tiny))
        ids_by_stage.append(
            sorted(
                -1 if doc_id is None else doc_id
                for (doc_id,) in docs_df.select("doc_id").collect()
            )
        )
    assert ids_by_stage[0] == [-1, *range(22), 903, 904, 904, 904]
    assert ids_by_stage[1] == [-1, *range(20), 21, 903, 904, 904, 904]
    assert ids_by_stage[2] == [-1, *range(20), 903, 904, 904]
    assert (
        set() < set(ids_by_stage[3]) < set(ids_by_stage[2])
        and ids_by_stage[4] == ids_by_stage[3]
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)]], ids=["empty", "null"]
)
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_and_all_null_input(spark, tiny, name, stage, rows):
    result = stage(spark, documents(spark, rows), tiny).collect()
    assert len(result) == (0 if name in ("quality_rules", "mixing") else len(rows))
