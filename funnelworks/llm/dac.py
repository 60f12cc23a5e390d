"""Encode blocks of token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank within the block, and that code is split into chunks.
Level 0 stores the lowest chunk of every code, level 1 the next chunk of codes that need one, and so
on. Each level has a continuation bitmap, and the rank of a set bit (the number of set bits before
it) is the code's index on the next level. A rank directory gives that index in constant time, so
any token or range can be read without decoding the preceding tokens.

Block layout (all numbers are little-endian)::

    "DAC1"
    uint64  counts of documents, leading null document ids, distinct tokens, and codes per level
    int64   the id of each document
    int64   the start offset of each document, then the end offset of the last
    uint32  the token id of each code
    for each level: the packed chunks, then the bitmap, then a uint32 rank per 512 bitmap bits
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEVEL_BITS = (8, 2, 2, 4, 8, 8)
RANK_SPAN = 512

_MAGIC = b"DAC1"
_HEADER_FORMAT = f"<4s{3 + len(LEVEL_BITS)}Q"


class _Level(NamedTuple):
    bits: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def encode_block(
    doc_ids: pa.Array, tokens: np.ndarray, doc_offsets: np.ndarray
) -> bytes:
    """Encode a block from document ids (nulls first), concatenated tokens and document offsets."""
    encoded = pa.array(tokens).dictionary_encode()
    indices = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(indices), kind="stable")
    symbols = encoded.dictionary.to_numpy()[by_frequency]
    codes = np.argsort(by_frequency).astype(np.uint32)[indices]
    filled_ids = doc_ids.fill_null(0).to_numpy()
    parts, level_counts = [
        filled_ids.astype("<i8"),
        doc_offsets.astype("<i8"),
        symbols.astype("<u4"),
    ], []
    for bits in LEVEL_BITS:
        has_next_chunk = codes >= 1 << bits
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.bitwise_count(bitmap)
        ranks = (np.cumsum(popcounts, dtype=np.uint32) - popcounts)[:: RANK_SPAN // 8]
        chunks = codes.astype(np.uint8) & (1 << bits) - 1
        parts += [_pack_bits(chunks, bits), bitmap, ranks.astype("<u4")]
        level_counts.append(len(codes))
        codes = codes[has_next_chunk] >> bits
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(doc_ids),
        doc_ids.null_count,
        len(symbols),
        *level_counts,
    )
    return b"".join([header, *(part.tobytes() for part in parts)])


class BlockReader:
    """Random-access block reader that loads byte ranges through ``fetch(size, offset)``."""

    def __init__(self, fetch: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._fetch = fetch
        header = struct.unpack(
            _HEADER_FORMAT, fetch(struct.calcsize(_HEADER_FORMAT), offset)
        )
        magic, self._documents, self._unnamed, num_symbols, *level_counts = header
        if magic != _MAGIC:
            raise ValueError(f"no block of tokens starts at byte {offset}")
        self.size = level_counts[0]
        self._documents_at = offset + struct.calcsize(_HEADER_FORMAT)
        self._symbols_at = self._documents_at + 8 * (2 * self._documents + 1)
        self._levels, level_offset = [], self._symbols_at + 4 * num_symbols
        for bits, count in zip(LEVEL_BITS, level_counts):
            bitmap_offset = level_offset + _ceil_div(count * bits, 8)
            self._levels.append(
                _Level(
                    bits,
                    level_offset,
                    bitmap_offset,
                    bitmap_offset + _ceil_div(count, 8),
                )
            )
            level_offset = self._levels[-1].ranks_at + 4 * _ceil_div(count, RANK_SPAN)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets within the block."""
        values = self._read("<i8", self._documents_at, 0, 2 * self._documents + 1)
        doc_ids, doc_offsets = np.split(values, [self._documents])
        return (
            pa.array(doc_ids, mask=np.arange(len(doc_ids)) < self._unnamed),
            doc_offsets,
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using up to three reads per level accessed."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(
                f"{start} to {stop} is not within the block's {self.size} tokens"
            )
        if start == stop:
            return np.zeros(0, "<u4")
        codes = self._codes(0, start, stop)
        min_code = int(codes.min())
        return self._read("<u4", self._symbols_at, min_code, int(codes.max()) + 1)[
            codes - min_code
        ]

    def _codes(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        chunks_per_byte = 8 // level.bits
        packed = self._read(
            "u1",
            level.chunks_at,
            start // chunks_per_byte,
            _ceil_div(stop, chunks_per_byte),
        )
        codes = _unpack_bits(packed, level.bits)[start % chunks_per_byte :][
            : stop - start
        ].astype(np.uint32)
        span, bit_offset = divmod(start, RANK_SPAN)
        bitmap = self._read(
            "u1", level.bitmap_at, span * RANK_SPAN // 8, _ceil_div(stop, 8)
        )
        flags = np.unpackbits(bitmap, bitorder="little").view(bool)
        continued_indices = np.flatnonzero(flags[bit_offset : bit_offset + len(codes)])
        if len(continued_indices):
            base_rank = int(self._read("<u4", level.ranks_at, span, span + 1)[0])
            rank = base_rank + int(np.count_nonzero(flags[:bit_offset]))
            codes[continued_indices] |= (
                self._codes(depth + 1, rank, rank + len(continued_indices))
                << level.bits
            )
        return codes

    def _read(self, dtype: str, offset: int, start: int, stop: int) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        buffer = self._fetch(itemsize * (stop - start), offset + itemsize * start)
        return np.frombuffer(buffer, dtype, stop - start)


def _pack_bits(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    packed = np.zeros(_ceil_div(len(chunks), chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * bits
    return packed


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    chunks_by_slot = [packed >> shift & (1 << bits) - 1 for shift in range(0, 8, bits)]
    return np.stack(chunks_by_slot, axis=1).ravel()


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
