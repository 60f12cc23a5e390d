"""Viterbi segmentation over a lattice of pieces, using the max-plus semiring.

In a unigram model, a transition's weight is the log probability of its piece. A BPE model has no
such weights, but its merges produce the unique segmentation in which every adjacent pair of pieces
would also result from merging that pair's characters in isolation. A transition therefore has
weight 0 if the pair meets this condition and -inf otherwise, so the best path matches BPE exactly.

The state at a chunk boundary is the piece that contains the last character before the boundary.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np

from funnelworks.llm.piece_model import SPACE_MARK, PieceModel

NO_PATH = -math.inf

# Sentinel for the start and end of a text.
BOUNDARY_PIECE = ""
# Placeholder for out-of-vocabulary characters. It never appears in normalized text.
UNKNOWN_PIECE = SPACE_MARK
_UNKNOWN_PENALTY = 10.0

_STEP_CACHE_SIZE = 1 << 16
_WHOLE_WORDS_PATTERN = re.compile(r"(?<=[^ ]) .*[^ ](?= )", re.DOTALL)


class Lattice:
    """Viterbi search over normalized text. ``weight(prev_piece, piece)`` scores a transition."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._alphabet = frozenset(piece for piece in model.ids if len(piece) == 1)
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece in (*model.ids, UNKNOWN_PIECE):
            self._pieces.add_word(piece, piece)
        self._pieces.make_automaton()
        self._merges = cache(partial(_merges, model.scores))
        weight = self._merge_weight if model.merges_pairs else self._unigram_weight
        self.weight = lru_cache(_STEP_CACHE_SIZE)(weight)
        self._heaviest = (
            0.0 if model.merges_pairs else max(model.scores.values(), default=0.0)
        )

    def backtrace(self, text: str) -> list[int]:
        """Return the ids on the best path. Unknown characters use byte fallback if available."""
        model, ids, end = self._model, [], len(text)
        _, last_pieces = self._forward(text, BOUNDARY_PIECE)
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece != UNKNOWN_PIECE:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(
                    model.byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                ids.append(model.unknown_id)
        return ids[::-1]

    def transfer(
        self, window: str, start: int, stop: int
    ) -> tuple[np.ndarray, list[int]]:
        """Return the transfer matrix of ``window[start:stop]`` and each exit state's overhang.

        Entry ``[i, j]`` is the best path weight from entry state ``i`` through exit state ``j``.
        An overhang is the number of characters a piece extends past ``stop``. The window must
        include context as long as the longest piece on each side, where available.
        """
        margin = self._model.longest
        interior = _WHOLE_WORDS_PATTERN.search(
            window, start + margin, max(stop - margin, 0)
        )
        if interior and self._model.splits_at_words:
            # Skip whole words: they add the same weight to every entry, preserving the best path.
            window, stop = window[: interior.start()] + window[
                interior.end() :
            ], stop - len(interior[0])
        entry_states = self._states(window, start)
        exit_states = self._states(window, stop)
        matrix = np.full((len(entry_states), len(exit_states)), NO_PATH)
        for row, (origin, entry_piece) in enumerate(entry_states):
            best_scores, last_pieces = self._forward(window[origin:stop], entry_piece)
            for column, (end, piece) in enumerate(exit_states):
                pos = end - len(piece) - origin
                if pos >= 0:
                    matrix[row, column] = best_scores[pos] + (
                        self.weight(last_pieces[pos], piece) if piece else 0
                    )
        return matrix, [end - stop for end, _ in exit_states]

    def _forward(self, text: str, prev_piece: str) -> tuple[list[float], list[str]]:
        """Return the best path weight and last piece of each prefix, following ``prev_piece``."""
        best_scores = [0.0] + [NO_PATH] * len(text)
        last_pieces = [prev_piece] * (len(text) + 1)
        weight, max_weight = self.weight, self._heaviest
        for end, piece in self._occurrences(text):
            end += 1
            start = end - len(piece)
            if best_scores[start] + max_weight > best_scores[end]:
                score = best_scores[start] + weight(last_pieces[start], piece)
                if score > best_scores[end]:
                    best_scores[end], last_pieces[end] = score, piece
        return best_scores, last_pieces

    def _states(self, window: str, boundary: int) -> list[tuple[int, str]]:
        """Return ``(end, piece)`` for each piece covering the character before ``boundary``."""
        if boundary in (0, len(window)):
            return [(boundary, BOUNDARY_PIECE)]
        offset = max(boundary - self._model.longest, 0)
        matches = self._occurrences(window[offset : boundary + self._model.longest])
        candidates = ((offset + index + 1, piece) for index, piece in matches)
        return [
            (end, piece)
            for end, piece in candidates
            if end - len(piece) < boundary <= end
        ]

    def _occurrences(self, text: str) -> Iterator[tuple[int, str]]:
        """Iterate over ``(last_char_index, piece)`` matches, by index and then longest first."""
        if not self._alphabet.issuperset(text):
            text = "".join(
                char if char in self._alphabet else UNKNOWN_PIECE for char in text
            )
        return self._pieces.iter(text)

    def _unigram_weight(self, _prev_piece: str, piece: str) -> float:
        return self._model.scores.get(piece, self._unknown_score)

    def _merge_weight(self, prev_piece: str, piece: str) -> float:
        """Replay both pieces' merges in order, rejecting the pair if a merge across them wins."""
        left = iter(self._merges(prev_piece))
        right = iter(self._merges(piece))
        (left_score, _, tail), (right_score, head, _) = next(left), next(right)
        while True:
            cross_score = (
                self._model.scores.get(tail + head, NO_PATH) if prev_piece else NO_PATH
            )
            if cross_score > left_score and cross_score >= right_score:
                return NO_PATH
            if left_score < right_score:
                right_score, head, _ = next(right)
            elif left_score > NO_PATH:
                left_score, _, tail = next(left)
            else:
                return 0.0 if (tail, head) == (prev_piece, piece) else NO_PATH


def _merges(scores: dict[str, float], piece: str) -> list[tuple[float, str, str]]:
    """Return the next merge score, first symbol and last symbol at each BPE step for a piece."""
    symbols = list(piece) or [BOUNDARY_PIECE]
    steps = []
    while True:
        pair_scores = [
            scores.get(left + right, NO_PATH) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=NO_PATH)
        steps.append((best_score, symbols[0], symbols[-1]))
        if best_score == NO_PATH:
            return steps
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of adjacent spans using the associative max-plus product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def compute_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state before each chunk of a text and after the last chunk.

    The up-sweep multiplies adjacent transfer matrices pairwise in a balanced tree. The down-sweep
    uses the states at both ends of each pair to determine the state between them.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = compute_boundary_states(
        [*(max_plus(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]
