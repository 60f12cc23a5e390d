"""Lattice forward pass and backtrace, vectorized across words one character position at a time."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from funnelworks.llm.batches import unflatten_lists, sizes_to_offsets
from funnelworks.llm.lattice import BOUNDARY_PIECE, NO_PATH, UNKNOWN_PIECE, Lattice
from funnelworks.llm.piece_model import PieceModel
from funnelworks.llm.word_cache import TOKEN_IDS_TYPE

# Longer words would stall the whole batch, so they are segmented individually by the lattice.
_MAX_VECTORIZED_CHARS = 64

_CODE_POINTS = 0x110000
_MEMO_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordSegmenter:
    """Vectorized equivalent of calling :meth:`Lattice.backtrace` on each word."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._lattice = model, Lattice(model)
        self._edge_id = max(model.unknown_id, *model.ids.values()) + 1
        self._pieces = {piece_id: piece for piece, piece_id in model.ids.items()}
        self._pieces |= {model.unknown_id: UNKNOWN_PIECE, self._edge_id: BOUNDARY_PIECE}
        self._lengths = np.array(
            [len(self._pieces.get(i, "")) for i in range(self._edge_id)]
        )
        self._byte_ids = np.array([model.byte_ids.get(byte, 0) for byte in range(256)])

        # Store the trie as an index: the position of a (node, character) key is the child node ID.
        nodes, piece_id_by_node = {}, {}
        for piece, piece_id in model.ids.items():
            node = -1
            for char in piece:
                node = nodes.setdefault(node * _CODE_POINTS + ord(char), len(nodes))
            piece_id_by_node[node] = piece_id
        self._trie = pd.Index(list(nodes))
        self._piece_at = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(nodes) + 1)]
        )

        self._memo_keys = np.full(1 << _MEMO_BITS, -1)
        self._memo_weights = np.zeros(1 << _MEMO_BITS)

    def __call__(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs along each word's best path."""
        is_long = np.array([len(word) > _MAX_VECTORIZED_CHARS for word in words], bool)
        short_ids = self._in_step(
            [word for word in words if len(word) <= _MAX_VECTORIZED_CHARS]
        )
        long_ids = pa.array(
            [self._lattice.backtrace(words[i]) for i in np.flatnonzero(is_long)],
            TOKEN_IDS_TYPE,
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _in_step(self, words: list[str]) -> pa.ListArray:
        text = "".join(words)
        word_offsets = sizes_to_offsets(list(map(len, words)))
        last_ids = self._forward(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), word_offsets
        )

        on_path = np.zeros(len(text), bool)
        starts = word_offsets[:-1]
        ends = word_offsets[1:] - 1
        while (is_active := ends >= starts).any():
            starts, ends = starts[is_active], ends[is_active]
            on_path[ends] = True
            ends = ends - self._lengths[last_ids[ends]]

        # Emit a piece at the first byte of its last character; byte fallback emits one ID per byte.
        data = np.frombuffer(text.encode(), np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        char_idx = np.cumsum(is_lead_byte) - 1
        is_fallback = (last_ids[char_idx] == self._model.unknown_id) & bool(
            self._model.byte_ids
        )
        ids = np.where(is_fallback, self._byte_ids[data], last_ids[char_idx]).astype(
            np.int32
        )
        emit_mask = on_path[char_idx] & (is_lead_byte | is_fallback)
        return unflatten_lists(
            ids[emit_mask], char_idx[emit_mask].searchsorted(word_offsets)
        )

    def _forward(self, code_points: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the last piece ID of the best path ending at each character of each word."""
        lengths = np.diff(word_offsets)
        offsets = (
            np.arange(len(code_points)) - np.repeat(word_offsets[:-1], lengths)
        ).astype(np.uint8)
        occurrences = self._occurrences(
            code_points, np.repeat(word_offsets[1:], lengths)
        )
        starts, piece_ids = map(np.concatenate, zip(*occurrences))
        order = np.argsort(offsets[starts], kind="stable")
        best_scores = np.full(len(code_points), NO_PATH)
        last_ids = np.full(len(code_points), self._model.unknown_id)
        for offset, edges in enumerate(
            np.split(order, np.cumsum(np.bincount(offsets[starts])))
        ):
            prev_ends = starts[edges] - 1
            ids = piece_ids[edges]
            if offset:
                scores = best_scores[prev_ends] + self._weights(
                    last_ids[prev_ends], ids
                )
            else:
                scores = self._weights(self._edge_id, ids)
            ends = prev_ends + self._lengths[ids]
            improved = np.flatnonzero(scores > best_scores[ends])
            best_scores[ends[improved]], last_ids[ends[improved]] = (
                scores[improved],
                ids[improved],
            )
        return last_ids

    def _occurrences(
        self, code_points: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the start offsets and IDs of all pieces matching within a word, by piece length."""
        starts = np.arange(len(code_points))
        nodes = self._trie.get_indexer(code_points.astype(np.int64) - _CODE_POINTS)
        single_char_ids = self._piece_at[nodes]
        yield starts, np.where(
            single_char_ids < 0, self._model.unknown_id, single_char_ids
        )
        for depth in range(1, self._model.longest):
            active = np.flatnonzero((nodes >= 0) & (starts + depth < word_ends[starts]))
            starts = starts[active]
            nodes = self._trie.get_indexer(
                nodes[active] * _CODE_POINTS + code_points[starts + depth]
            )
            matches = np.flatnonzero(self._piece_at[nodes] >= 0)
            yield starts[matches], self._piece_at[nodes[matches]]

    def _weights(self, prev_ids: np.ndarray | int, piece_ids: np.ndarray) -> np.ndarray:
        """Return the transition weights, memoized in a direct-mapped cache."""
        keys = prev_ids << 32 | piece_ids
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _MEMO_BITS).view(
            np.int64
        )
        weights = self._memo_weights[slots]
        misses = np.flatnonzero(self._memo_keys[slots] != keys)
        inverse, unique_keys = pd.factorize(keys[misses])
        transitions = (divmod(key, 1 << 32) for key in unique_keys.tolist())
        computed = [
            self._lattice.weight(self._pieces[a], self._pieces[b])
            for a, b in transitions
        ]
        weights[misses] = np.array(computed)[inverse]
        self._memo_keys[slots[misses]] = keys[misses]
        inserted = misses[self._memo_keys[slots[misses]] == keys[misses]]
        self._memo_weights[slots[inserted]] = weights[inserted]
        return weights
