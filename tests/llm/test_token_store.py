"""Tests for token files against the reference tokenizer, and for random access to encoded blocks."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelworks.llm.corpus import get_tokenizer_path
from funnelworks.llm.dac import BlockReader, encode_block
from funnelworks.llm.queries import BYTE_TOKENIZER
from funnelworks.llm.token_store import (
    _get_encoder,
    read_tokens,
    read_tokens_at,
    write_tokens,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal, collect_by_key

TOKENIZER = get_tokenizer_path(BYTE_TOKENIZER)


def make_block(tokens: np.ndarray, read_sizes: list[int]) -> tuple[BlockReader, int]:
    content = encode_block(pa.array([7]), tokens, np.array([0, len(tokens)]))

    def read_bytes(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return content[offset : offset + size]

    return BlockReader(read_bytes), len(content)


@pytest.fixture(scope="module")
def encoders():
    return Tokenizer.from_file(TOKENIZER), _get_encoder(
        Path(TOKENIZER).read_text("utf-8"), True
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"ab é1.'s  \n\t\x1c\x85\xa0\u2003\u3000😀", "<|endoftext|>"]
            )
        )
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, parts):
    tokenizer, word_encoder = encoders
    texts = ["".join(text) for text in parts]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_cached_words_and_long_phrases_match_tokenizer(encoders):
    tokenizer, word_encoder = encoders
    separators = [". ", ", ", ".\n\n", '?" ', "'s ", "  ", ");", " \n"]
    texts = [
        generate_text(seed, 500).replace("g ", f"g{sep}")
        for seed, sep in enumerate(separators)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert word_encoder(pa.array(texts)).to_pylist() == expected


def test_added_token_is_not_split_on_punctuation():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    text = "see <tool.call>, then <tool.end>."
    tokenizer.add_special_tokens(["<tool.call>"])
    actual = _get_encoder(tokenizer.to_str(), True)(pa.array([text])).to_pylist()
    assert actual == [tokenizer.encode(text, add_special_tokens=False).ids]


@pytest.mark.parametrize(
    "size, distinct", [(1, 1), (512, 300), (513, 513), (150_000, 2**31)]
)
def test_block_range_reads_return_original_tokens(size, distinct):
    rng = np.random.default_rng(size)
    tokens = rng.integers(distinct, size=size).astype(np.int32)
    block, _ = make_block(tokens, [])
    for start, stop in [
        (0, size),
        (size - 1, size),
        *np.sort(rng.integers(size, size=(50, 2))),
    ]:
        assert np.array_equal(block.tokens(start, stop), tokens[start:stop])
    with pytest.raises(IndexError):
        block.tokens(0, size + 1)


def test_point_reads_are_small_and_storage_is_under_two_bytes_per_token():
    tokens = (np.random.default_rng(0).zipf(1.2, 500_000) % 50_000).astype(np.int32)
    read_sizes = []
    block, block_bytes = make_block(tokens, read_sizes)
    for position in range(0, len(tokens), 997):
        read_sizes.clear()
        assert (
            block.tokens(position, position + 1) == tokens[position]
            and sum(read_sizes) < 300
        )
    assert block_bytes < 2 * len(tokens)


def test_documents_round_trip_in_id_order(at_scale, encoders, tmp_path):
    rows = [
        (i * 37 % 101 - 50, generate_text(i, i)) for i in range(101)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(at_scale, rows))
    store_dir = str(tmp_path / "token store")
    write_tokens(docs_df, store_dir, TOKENIZER, end_id=2, block_tokens=500)

    token_stream, expected = [], []
    for _, doc_id, text in sorted(
        (doc_id is not None, doc_id, text or "") for doc_id, text, *_ in rows
    ):
        ids = encoders[0].encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, len(token_stream), ids))
        token_stream += ids
    assert len(list(Path(store_dir).glob("*.dac"))) > 1
    assert_rows_equal(read_tokens(at_scale, store_dir), expected)

    positions_df = at_scale.range(-2, len(token_stream) + 99, 97).toDF("position")
    actual = collect_by_key(
        read_tokens_at(positions_df, store_dir), "position", "token_id"
    )
    assert actual == {
        position: token_stream[position]
        for position in range(95, len(token_stream), 97)
    }


@pytest.mark.parametrize(
    "name, special", [("word_bpe_49k.json", True), (BYTE_TOKENIZER, False)]
)
def test_supports_other_tokenizers_and_special_tokens_as_text(
    spark, tmp_path, name, special
):
    text = "Some  TEXT <|endoftext|> here"
    tokenizer_path = get_tokenizer_path(name)
    docs_df = documents(spark, [(1, text)])
    write_tokens(
        docs_df, str(tmp_path), tokenizer_path, 9, match_special_tokens=special
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = not special
    ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [9], "<u4")
    assert_rows_equal(
        read_tokens(spark, str(tmp_path), packed=True), [(1, 0, ids.tobytes())]
    )


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), TOKENIZER, 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(tmp_path), TOKENIZER, 2)
