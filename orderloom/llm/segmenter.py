"""Viterbi segmentation of text into pieces, using an Aho-Corasick automaton to find matches."""

from collections import deque
from collections.abc import Callable, Mapping
from math import inf

_ROOT = 0
# Cumulative scores are reset to 0 above this magnitude to preserve precision on long texts.
_MAX_TOTAL_SCORE = 1e5


class Segmenter:
    """Finds the highest-scoring sequence of pieces, breaking ties by the longer final piece.

    An out-of-vocabulary character becomes its own piece with `unknown_score`. If `may_follow` is
    given, every pair of adjacent pieces must satisfy it. Scores are summed in their input precision.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        unknown_score: float,
        may_follow: Callable[[str, str], bool] | None = None,
    ):
        self._unknown_score = unknown_score
        self._may_follow = may_follow
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._longest = max(map(len, scores), default=1)
        self._edges: list[dict[str, int]] = [{}]
        piece_by_state = {self._insert(piece): piece for piece in scores}

        # Each state's output is a linked list of the pieces that end there, longest first.
        self._failures = [_ROOT] * len(self._edges)
        self._outputs: list[tuple | None] = [None] * len(self._edges)
        queue = deque(self._edges[_ROOT].values())
        while queue:
            state = queue.popleft()
            piece, link = (
                piece_by_state.get(state),
                self._outputs[self._failures[state]],
            )
            self._outputs[state] = (
                (piece, len(piece), scores[piece], link) if piece else link
            )
            for character, child in self._edges[state].items():
                suffix = self._failures[state]
                while suffix != _ROOT and character not in self._edges[suffix]:
                    suffix = self._failures[suffix]
                self._failures[child] = self._edges[suffix].get(character, _ROOT)
                queue.append(child)

    def _insert(self, piece: str) -> int:
        state = _ROOT
        for character in piece:
            state = self._edges[state].setdefault(character, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def segment(self, text: str) -> list[str]:
        edges = self._edges
        failures = self._failures
        outputs = self._outputs
        may_follow = self._may_follow
        characters = self._characters
        state = _ROOT
        path_scores = deque([0.0], self._longest)
        best_pieces = [""]
        score_offset, chars_since_reset = 0.0, 1
        for character in text:
            while state and character not in edges[state]:
                state = failures[state]
            state = edges[state].get(character, _ROOT)
            output = outputs[state]
            best_score = -inf
            best_piece = character
            while output:
                piece, length, score, output = output
                score += path_scores[-length]
                if length > chars_since_reset:
                    score -= score_offset
                if score > best_score and (
                    may_follow is None or may_follow(best_pieces[-length], piece)
                ):
                    best_score, best_piece = score, piece
            if (
                character not in characters
                and (score := self._unknown_score + path_scores[-1]) > best_score
            ):
                if may_follow is None or may_follow(best_pieces[-1], character):
                    best_score, best_piece = score, character
            if _MAX_TOTAL_SCORE < abs(best_score) < inf:
                score_offset = best_score
                best_score = 0.0
                chars_since_reset = 0
            chars_since_reset += 1
            path_scores.append(best_score)
            best_pieces.append(best_piece)

        pieces, end = [], len(text)
        while end:
            pieces.append(best_pieces[end])
            end -= len(best_pieces[end])
        return pieces[::-1]
