"""Tests comparing the scan-based tokenizer with SentencePiece, for BPE and unigram models."""

import random
import struct
from functools import reduce
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from funnelworks.llm.corpus import get_tokenizer_path
from funnelworks.llm.lattice import Lattice, compute_boundary_states, max_plus
from funnelworks.llm.piece_model import PieceModel
from funnelworks.llm.pieces import decode_pieces, encode_pieces
from funnelworks.llm.stages import PIECE_MODEL
from funnelworks.llm.word_paths import WordSegmenter
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal, collect_by_key

MODEL = get_tokenizer_path(PIECE_MODEL)

EDGE_CASE_TEXTS = [
    generate_text(1, 300, "fr"),
    generate_text(2, 200).replace(" ", ""),
    "a" * 1001,
    " " * 333 + "x" + "-" * 200,
    "漢字 😀\u0000 \U0010ffff\r\n\t" * 30,
    "  two  spaces   and <s> </s> <unk> <0x41> 12345 " * 9,
    *(generate_text(3, 40)[:size] for size in range(60, 68)),
]


def make_unigram_model(scores: dict[str, float], extra_kind: int = 3) -> bytes:
    """Serialize a unigram model with the given piece scores and no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        numeric_fields = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + numeric_fields)

    special_pieces = serialize_piece("<unk>", 0, 2) + serialize_piece(
        "<s>", 0, extra_kind
    )
    normalizer = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    return (
        special_pieces
        + b"".join(serialize_piece(*entry, 1) for entry in scores.items())
        + normalizer
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def tracers():
    model = PieceModel(Path(MODEL).read_bytes())
    return Lattice(model), WordSegmenter(model)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aehinst  ▁-\n0é") | st.text(), max_size=9), st.integers(1, 30))
def test_best_path_matches_bpe_encoding(library, tracers, texts, repeats):
    (lattice, segmenter), texts = tracers, [*texts, "".join(texts[:1]) * repeats]
    normalized = [library.normalize(text).replace("▁", " ") for text in texts]
    assert list(map(lattice.backtrace, normalized)) == library.encode(texts)
    assert segmenter(normalized[::-1]).to_pylist() == library.encode(texts[::-1])


@pytest.mark.parametrize("chunk_chars", [16, 64])
def test_token_ids_are_independent_of_chunk_boundaries(at_scale, library, chunk_chars):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + i, EDGE_CASE_TEXTS[0]) for i in range(30)),
    ]
    encoded_df = encode_pieces(documents(at_scale, rows), MODEL, chunk_chars)
    assert collect_by_key(encoded_df, "doc_id", "ids") == {
        doc_id: library.encode(text) for doc_id, text in rows
    }


def test_unigram_path_handles_long_range_dependencies(spark, tmp_path):
    scores = {"▁": -2, "a": -9, "b": -5, "aa": -1, "ab": -1.5, "▁a": -3, "b▁b": -2.25}
    (model_path := tmp_path / "unigram.model").write_bytes(make_unigram_model(scores))
    rng = random.Random(0)
    texts = ["a" * 100 + "b", "a" * 101 + "b"]
    texts += ["".join(rng.choices("aab ", k=90)) for _ in range(3)]
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(texts))), model_path, chunk_chars=7
    )
    ids_by_doc = collect_by_key(encoded_df, "doc_id", "ids")

    processor = SentencePieceProcessor(model_file=str(model_path))
    assert ids_by_doc[0][0] != ids_by_doc[1][0]
    for doc_id, text in enumerate(texts):
        assert processor.decode(ids_by_doc[doc_id]) == text
        assert sum(processor.get_score(ids_by_doc[doc_id])) == sum(
            processor.get_score(processor.encode(text))
        )


@pytest.mark.parametrize("chunks", [1, 2, 3, 5, 6])
def test_max_plus_product_tree_matches_brute_force(chunks):
    sizes = [1, *[3] * (chunks - 1), 1]
    rng = np.random.default_rng(chunks)
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states) -> float:
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))

    best_path = max(product(*map(range, sizes)), key=score_path)
    assert compute_boundary_states(matrices) == list(best_path)
    assert reduce(max_plus, matrices).item() == pytest.approx(score_path(best_path))


def test_edge_case_rows_round_trip(spark, library):
    rows = make_edge_case_rows() + [make_edge_case_rows()[3], (1, "x" * 200_000)]
    decoded_df = decode_pieces(
        encode_pieces(with_conflicting_columns(documents(spark, rows)), MODEL), MODEL
    )
    ids_by_text = {
        text: library.encode(text) for _, text, *_ in rows if text is not None
    }
    expected = [(doc_id, ids_by_text.get(text), text) for doc_id, text, *_ in rows]
    assert_rows_equal(decoded_df.select("doc_id", "ids", "text"), expected)
    assert (
        decode_pieces(encode_pieces(documents(spark, []), MODEL), MODEL).collect() == []
    )


def test_decode_handles_control_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, [1, *word_ids, 2]),
        (2, [*word_ids, lead_byte_id]),
        (3, [*word_ids, None, -1, 10**6]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "key INT, ids ARRAY<INT>"), MODEL
    )
    assert collect_by_key(decoded_df, "key", "text") == {
        1: "word",
        2: "word\ufffd",
        3: "word" + " ⁇ " * 3,
    }


def test_rejects_unsupported_models_and_chunk_sizes(spark):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(make_unigram_model({"a": -1}, extra_kind=4))
    with pytest.raises(ValueError, match="longest piece"):
        encode_pieces(documents(spark, []), MODEL, chunk_chars=15)
