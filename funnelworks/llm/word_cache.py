"""Word-level tokenization cache for vocabularies whose tokens never cross a word boundary."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.batches import unflatten_lists, byte_lengths, runs, flatten_utf8

CACHE_BYTES = 24 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_ENCODE_BATCH_BYTES = 1 << 17
_PHRASE_WORDS = 64
_SPACE = ord(" ")

# False for every byte that can end a UTF-8 whitespace character.
_ENDS_WORD = np.ones(256, bool)
_ENDS_WORD[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])

Encode = Callable[[list[str]], Iterable[list[int]] | pa.ListArray]


def encode_each(encode: Encode, texts: pa.Array) -> pa.ListArray:
    """Tokenize texts in small batches without splitting them into words."""
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    batches = (
        strings[row_slice]
        for row_slice in runs(byte_lengths(texts), _ENCODE_BATCH_BYTES)
    )
    return pa.chunked_array(
        [pa.array(encode(batch), TOKEN_IDS_TYPE) for batch in batches], TOKEN_IDS_TYPE
    ).combine_chunks()


def join_into_phrases(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Merge adjacent words into phrases wherever a space preserves the word boundary."""
    inner_offsets = offsets[1:-1]
    starts_phrase = np.ones(len(offsets), bool)
    starts_phrase[1:-1] = (data[inner_offsets] != _SPACE) | ~_ENDS_WORD[
        data[inner_offsets - 1]
    ]
    starts_phrase[::_PHRASE_WORDS] = True
    return _to_string_array(data, offsets[starts_phrase]).to_pylist()


class WordCache:
    """Tokenizer that caches token IDs per word. A word includes its leading spaces.

    Any of the ASCII ``punctuation`` characters also starts a new word when it follows an ASCII
    letter or digit, so "end" and "end." share a cache entry. The cache stops growing at
    ``CACHE_BYTES``, by which point it already holds the frequent words.
    """

    def __init__(self, encode: Encode, punctuation: Iterable[str] = ()) -> None:
        self._encode = encode
        self._is_mark = np.isin(np.arange(256), list(map(ord, punctuation)))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Null texts produce no tokens."""
        data, text_offsets = flatten_utf8(texts)
        starts_word = np.zeros(len(data) + 1, bool)
        starts_word[1:-1] = (data[1:] == _SPACE) & _ENDS_WORD[data[:-1]]
        punct_offsets = 1 + np.flatnonzero(self._is_mark[data[1:]])
        starts_word[punct_offsets] = _IS_ALPHANUMERIC[data[punct_offsets - 1]]
        starts_word[text_offsets] = True
        word_offsets = np.flatnonzero(starts_word)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return unflatten_lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        # Arrow rebuilds its hash table on every call, so use the smaller array as the build side.
        match_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[match_indices.drop_null()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, encode_each(self._encode, new_words)])
        if words.nbytes + ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = words, ids
        return ids.take(cache_indices)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
