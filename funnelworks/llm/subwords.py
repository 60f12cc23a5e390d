"""Hashed subword features: byte n-grams within each word, with spaces as word boundary markers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.batches import flatten_utf8

BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_BYTES = 1 << 16

_BYTES = np.arange(256, dtype=np.uint8)
_VISIBLE_BYTE_MAP = np.maximum(_BYTES, _SPACE)
_LETTER_BYTE_MAP = np.where(
    [byte > 127 or chr(byte).isalpha() for byte in range(256)], _BYTES, _SPACE
)


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashed n-gram featurizer. ``letters_only`` ignores case, ASCII digits and punctuation."""

    lengths: tuple[int, ...]
    letters_only: bool

    def of(self, text: str) -> np.ndarray:
        """Return the hash bucket of every subword in ``text``."""
        data, _ = self._spelled(pa.array([text], pa.string()))
        return np.concatenate([buckets for _, buckets in self._hashed(data, len(data))])

    def add_up(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text sums of each ``weights`` row over subword buckets, and subword counts.

        Input is processed in fixed-size windows, so little memory is needed beyond the texts.
        """
        data, offsets = self._spelled(texts)
        sums = np.zeros((len(texts), len(weights)))
        counts = np.zeros(len(texts), np.int64)
        for window_start in range(0, len(data), _WINDOW_BYTES):
            window = data[
                window_start : window_start + _WINDOW_BYTES + max(self.lengths) - 1
            ]
            for starts, buckets in self._hashed(window, _WINDOW_BYTES):
                splits = starts.searchsorted(offsets - window_start)
                nonempty = np.flatnonzero(np.diff(splits))
                counts += np.diff(splits)
                for col, values in enumerate(weights):
                    sums[nonempty, col] += np.add.reduceat(
                        values.take(buckets), splits[nonempty]
                    )
        return sums, counts

    def _spelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string()).fill_null("")
        texts = pc.utf8_lower(texts) if self.letters_only else texts
        data, offsets = flatten_utf8(pc.binary_join_element_wise("", texts, "", " "))
        return (_LETTER_BYTE_MAP if self.letters_only else _VISIBLE_BYTE_MAP)[
            data
        ], offsets

    def _hashed(
        self, data: np.ndarray, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield offsets and hash buckets of subwords starting before ``limit``, per n-gram size."""
        is_non_space = data != _SPACE
        hashes = np.ones(len(data), np.uint32)
        is_within_word = is_non_space
        for length in range(1, min(max(self.lengths), len(data)) + 1):
            hashes = (
                hashes[: len(data) - length + 1] + data[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length == 2:
                is_within_word = is_non_space[:-1] | is_non_space[1:]
            elif length > 2:
                is_within_word = is_within_word[:-1] & is_non_space[length - 2 : -1]
            if length in self.lengths:
                starts = np.flatnonzero(is_within_word[:limit])
                yield starts, (hashes.take(starts) >> (32 - BUCKET_BITS)).astype(
                    np.intp
                )
