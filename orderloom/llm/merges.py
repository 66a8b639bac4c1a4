"""Determine which tokens can be adjacent in the output of byte-pair encoding (BPE).

BPE repeatedly merges the adjacent pair with the lowest rank, leftmost first. A token sequence is a
valid encoding if and only if every adjacent pair, encoded on its own, yields the same two tokens
(Berglund and van der Merwe, 2023). This local check lets an automaton reproduce the encoding in a
single left-to-right pass.
"""

from collections.abc import Callable
from functools import cache
from itertools import pairwise
from math import inf
from typing import AnyStr, Generic


class MergeRules(Generic[AnyStr]):
    """The BPE merge rules of a vocabulary. `rank` returns infinity for pairs that never merge."""

    def __init__(self, rank: Callable[[AnyStr, AnyStr], float]):
        self._rank = rank
        self._history = cache(self._merge)

    def _merge(self, token: AnyStr) -> list[tuple[float, AnyStr, AnyStr]]:
        """Encode a token's text, recording (rank, first symbol, last symbol) before each merge."""
        symbols = [token[i : i + 1] for i in range(len(token))]
        history = []
        while True:
            ranks = [self._rank(*pair) for pair in pairwise(symbols)]
            min_rank = min(ranks, default=inf)
            history.append((min_rank, symbols[0], symbols[-1]))
            if min_rank == inf:
                return history
            i = ranks.index(min_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def may_follow(self, left: AnyStr, right: AnyStr) -> bool:
        """Return whether `right` can follow `left`, which is empty at the start of a sequence."""
        right_history = self._history(right)
        if right_history[-1][1] != right:
            return False
        if not left:
            return True
        left_history = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            left_rank, _, left_symbol = left_history[left_idx]
            right_rank, right_symbol, _ = right_history[right_idx]
            boundary_rank = self._rank(left_symbol, right_symbol)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < inf:
                left_idx += 1
            else:
                return True
