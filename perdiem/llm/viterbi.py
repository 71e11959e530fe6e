"""Streaming Viterbi segmentation of text into vocabulary pieces.

The search reads one character at a time. It keeps best paths only to active boundaries, from which
a piece can still be completed; these all lie within the maximum piece length. When the paths
converge on one boundary, the pieces before it are final: their ids are committed and their search
state is discarded.

With a unigram vocabulary, a path's score is the sum of its piece scores. A byte-pair encoding (BPE)
vocabulary scores merges instead, and a sequence is the BPE encoding if and only if every adjacent
pair re-encodes to itself. Allowing only such transitions lets the same search handle BPE.
"""

from __future__ import annotations

import math
import sys
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

_UNKNOWN_PENALTY = 10.0
_REMEMBERED_STEPS = 450_000

# Transitions pack a window index above these bits: a code point in keys, a commit index in values.
_LOW_BITS = 21
_LOW_MASK = (1 << _LOW_BITS) - 1
_TOO_LONG = 0


@dataclass(frozen=True)
class Vocabulary:
    """Piece ids and scores. Unknown characters fall back to ``byte_ids``, or to ``unknown_id``."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_pair: bool
    unknown_id: int
    byte_ids: Sequence[int] = ()

    def ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in piece.encode()]
        return [self.unknown_id]

    def merge_pairs(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            index = scores.index(max(scores))
            if scores[index] == -math.inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


@dataclass(slots=True)
class _ViterbiWindow:
    """The best path from the last committed boundary (index 0) to each later boundary.

    Each path stores its last piece (which doubles as its backpointer), its score, and the first
    boundary it reaches. Only the ``tail`` of the text is retained.
    """

    tail: str
    pieces: list[str]
    scores: list[float]
    firsts: list[int]

    def extend(self, piece: str, piece_score: float) -> None:
        end = len(self.pieces)
        start = max(end - len(piece), 0)
        self.pieces.append(piece)
        self.scores.append(self.scores[start] + piece_score)
        self.firsts.append(self.firsts[start] or end)

    def meeting_point(self, boundaries: set[int]) -> int:
        """Return the last boundary shared by the best paths to all ``boundaries``."""
        if len({self.firsts[boundary] for boundary in boundaries}) > 1:
            return 0
        while len(boundaries) > 1:
            last = max(boundaries)
            boundaries = boundaries - {last} | {last - len(self.pieces[last])}
        return min(boundaries)

    def path_to(self, boundary: int) -> list[str]:
        path = []
        while boundary:
            path.append(self.pieces[boundary])
            boundary -= len(path[-1])
        return path[::-1]


class StreamingViterbi:
    """Encodes one text at a time, speeding up as its cache (under 100 MB) warms.

    A window is determined by its uncommitted text, so short windows are assigned state ids and
    each (state, character) transition is memoised.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._longest = max(map(len, vocabulary.ids), default=1)
        self._unfinished = {
            piece[:end] for piece in vocabulary.ids for end in range(len(piece))
        }
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self._long_window = self._window("", ())
        self._steps: dict[int, int] = {}
        self._commits: list[bytes] = []
        self._forget()

    def encode(self, text: str) -> bytes:
        """Return the token ids of a full text as packed 32-bit integers."""
        state, committed = self._read(self._start, text)
        return bytes(committed) + self._rest(state)

    def stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the ids committed after each chunk of one text, then flush the remaining ids."""
        state = self._start
        for chunk in chunks:
            state, committed = self._read(state, chunk)
            yield bytes(committed)
        yield self._rest(state)

    def _read(self, state: int, text: str) -> tuple[int, bytearray]:
        get_cached = self._steps.get
        commits = self._commits
        committed = bytearray()
        for code_point in map(ord, text):
            transition = get_cached(state | code_point) or self._step(state, code_point)
            commit_index = transition & _LOW_MASK
            committed += commits[commit_index]
            state = transition - commit_index
        return state, committed

    def _rest(self, state: int) -> bytes:
        if state in self._rests:
            return self._rests[state]
        window = self._opened(state)
        pending_ids = self._packed(window.path_to(len(window.pieces) - 1))
        return (
            pending_ids
            if state == _TOO_LONG
            else self._rests.setdefault(state, pending_ids)
        )

    def _step(self, state: int, code_point: int) -> int:
        window, commit_index = self._opened(state), 0
        if len(self._steps) + len(self._commits) >= _REMEMBERED_STEPS:
            self._forget()
            state = _TOO_LONG

        commit_end = window.meeting_point(self._advance(window, chr(code_point)))
        if commit_end:
            ids = self._packed(window.path_to(commit_end))
            commit_index = self._commit_numbers.setdefault(ids, len(self._commits))
            if commit_index == len(self._commits):
                self._commits.append(ids)

        pending_length = len(window.pieces) - 1 - commit_end
        tail = window.tail[max(len(window.tail) - pending_length, 0) :]
        if pending_length > len(tail):
            next_window = (
                self._window(tail, window.pieces[commit_end + 1 :])
                if commit_end
                else window
            )
            self._long_window = next_window
            return _TOO_LONG | commit_index
        transition = (
            self._numbered(tail, window.pieces[commit_end + 1 :]) | commit_index
        )
        if state != _TOO_LONG:
            self._steps[state | code_point] = transition
        return transition

    def _advance(self, window: _ViterbiWindow, char: str) -> set[int]:
        """Find the best path through the next character and return the active boundaries."""
        window.tail = tail = (window.tail + char)[-2 * self._longest :]
        end = len(window.pieces)
        active_boundaries = {end}
        best_score = -math.inf
        best_edge = (char, 0.0)
        for start in range(max(end - self._longest, 0), end):
            piece = tail[start - end :]
            if piece in self._unfinished:
                active_boundaries.add(start)
            if piece in self._vocabulary.ids or piece == char:
                piece_score = self._gain(piece)
                score = window.scores[start] + piece_score
                if score > best_score and self._may_follow(window.pieces[start], piece):
                    best_score = score
                    best_edge = (piece, piece_score)
        window.extend(*best_edge)
        return active_boundaries

    def _gain(self, piece: str) -> float:
        if self._vocabulary.byte_pair:
            return 0.0
        return self._vocabulary.scores.get(piece, self._unknown_score)

    def _may_follow(self, previous: str, piece: str) -> bool:
        if not self._vocabulary.byte_pair:
            return True
        pair_text = previous + piece
        if pair_text not in self._last_lengths:
            self._last_lengths[pair_text] = len(
                self._vocabulary.merge_pairs(pair_text)[-1]
            )
        return self._last_lengths[pair_text] == len(piece)

    def _numbered(self, text: str, pieces: Sequence[str]) -> int:
        if text not in self._states:
            self._states[text] = len(self._windows) << _LOW_BITS
            self._windows.append((text, *map(sys.intern, pieces)))
        return self._states[text]

    def _opened(self, state: int) -> _ViterbiWindow:
        if state == _TOO_LONG:
            return self._long_window
        text, *pieces = self._windows[state >> _LOW_BITS]
        return self._window(text, pieces)

    def _window(self, tail: str, pieces: Sequence[str]) -> _ViterbiWindow:
        window = _ViterbiWindow(tail, [""], [0.0], [0])
        for piece in pieces:
            window.extend(piece, self._gain(piece))
        return window

    def _packed(self, pieces: Iterable[str]) -> bytes:
        return array(
            "i", chain.from_iterable(map(self._vocabulary.ids_of, pieces))
        ).tobytes()

    def _forget(self) -> None:
        self._steps.clear()
        self._commits[:] = [b""]
        self._commit_numbers: dict[bytes, int] = {}
        self._rests: dict[int, bytes] = {}
        self._last_lengths: dict[str, int] = {}
        self._states: dict[str, int] = {}
        self._windows: list[tuple[str, ...]] = [()]
        self._start = self._numbered("", ())
