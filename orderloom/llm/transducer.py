"""Compile a byte-level tokenizer into a deterministic finite-state transducer that counts tokens.

A *symbol* is a byte, plus the `WORD_START` flag if the tokenizer's split pattern starts a word at
that byte. A *state* lists the candidate partial tokens, each as (previous token, prefix read so
far, number of preceding tokens relative to the emitted count). A transition emits the change in the
running token count, which is negative when a byte causes earlier tokens to merge.

States look back at most two tokens, so the state space is finite but too large to enumerate.
Transitions are compiled lazily on first use and cached, so later uses cost one table lookup.
"""

import json
import re
from functools import cache, lru_cache
from math import inf

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.byte_pairs import is_plain_byte_level, token_bytes
from orderloom.llm.merges import MergeRules

START_STATE = 0
WORD_START = 0x100
# Sentinel bytes that never occur in UTF-8: SPECIAL marks a special token and END pads a text.
SPECIAL, END = b"\xfe", b"\xff"

# Character classes and contraction suffixes used by the split pattern.
_LETTER, _NUMBER, _OTHER, _SPACE, _EDGE = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SLOT_BITS = 22
_EMPTY_SLOT = -1
_MAX_STATES = 600_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CountingTransducer:
    """Token-counting transducer for a `tokenizers` file, with bounded memory usage."""

    def __init__(self, file: bytes):
        config = json.loads(file)
        validate_tokenizer_config(config)
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        ranks = {
            tuple(map(token_bytes, pair)): rank for rank, pair in enumerate(merges)
        }
        self._may_follow = MergeRules(lambda *pair: ranks.get(pair, inf)).may_follow
        tokens = [*(bytes([byte]) for byte in range(256)), *map(b"".join, ranks)]
        # Intern tokens and their prefixes so that all states share one copy of each.
        self._tokens = {token: token for token in tokens}
        self._beginnings = {
            t[:end]: t[:end] for t in tokens for end in range(1, len(t))
        }

        special_tokens = sorted(
            (t["content"].encode() for t in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            b"|".join(map(re.escape, reversed(special_tokens))) or SPECIAL
        )

        self._keys = np.empty(2**_SLOT_BITS, np.int32)
        self._transitions = np.empty((2**_SLOT_BITS, 2), np.int32)
        self._forget_states()

    def mark_specials(self, text: bytes) -> bytes:
        """Replace each special token in `text` with the `SPECIAL` sentinel."""
        return self._specials.sub(SPECIAL, text)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of `symbols` from its start state. Return final states and token counts."""
        states, counts = states.astype(np.int32), np.zeros(len(states), np.int32)
        for column in np.ascontiguousarray(symbols.T):
            keys = (states * (column < WORD_START)) << 8 | column & 0xFF
            states, emitted = self._transitions.take(self._slots(keys), axis=0).T
            counts += emitted
        return states, counts

    def make_room(self, state: int) -> int:
        """Clear the state cache if it is full, and return the possibly reassigned ID of `state`."""
        if len(self._states) < _MAX_STATES:
            return state
        candidates = self._states[state]
        self._forget_states()
        return self._number(candidates)

    def _forget_states(self) -> None:
        self._states, self._numbers = [], {}
        self._number((b"", b"", 0))
        self._forget_transitions()

    def _forget_transitions(self) -> None:
        self._keys[:] = _EMPTY_SLOT
        self._compiled = 0

    def _number(self, candidates: tuple) -> int:
        state_id = self._numbers.setdefault(candidates, len(self._states))
        if state_id == len(self._states):
            self._states.append(candidates)
        return state_id

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find the hash table slots for `keys` by linear probing, compiling missing transitions."""
        if self._compiled + len(keys) > 0.7 * len(self._keys):
            self._forget_transitions()
        slots = ((keys.view(np.uint32) * _HASH_MULTIPLIER) >> (32 - _SLOT_BITS)).astype(
            np.intp
        )
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while pending.size:
            misses = pending[self._keys[slots[pending]] == _EMPTY_SLOT]
            if misses.size:
                self._keys[slots[misses]] = keys[misses]
                new_slots = np.unique(slots[misses])
                self._transitions[new_slots] = list(
                    map(self._compile, self._keys[new_slots].tolist())
                )
                self._compiled += len(new_slots)
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def _compile(self, key: int) -> tuple[int, int]:
        """Compute a transition's next state and emitted count.

        Exactly one candidate completes a token that can validly follow its previous token.
        """
        byte = bytes([key & 0xFF])
        fields = iter(self._states[key >> 8])
        if byte in (SPECIAL, END):
            return START_STATE, int(byte == SPECIAL)
        next_candidates = []
        for prev_token, prefix, count in zip(fields, fields, fields):
            prefix += byte
            if prefix in self._tokens and self._may_follow(prev_token, prefix):
                last_token, emitted = self._tokens[prefix], count + 1
            if prefix in self._beginnings:
                next_candidates += prev_token, self._beginnings[prefix], count
        next_candidates[2::3] = [count - emitted for count in next_candidates[2::3]]
        return self._number((*next_candidates, last_token, b"", 0)), emitted


def validate_tokenizer_config(config: dict) -> None:
    if not is_plain_byte_level(config):
        raise ValueError("only plain byte-level byte-pair tokenizers can be compiled")


@lru_cache(maxsize=1)
def compiled(file: bytes) -> CountingTransducer:
    """Return a tokenizer file's transducer, cached per process so that tasks reuse transitions."""
    return CountingTransducer(file)


def to_symbols(data: np.ndarray) -> np.ndarray:
    r"""Flag the UTF-8 bytes at which the byte-level split pattern starts a word.

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    Each word boundary depends only on a few neighbouring characters, so detection is vectorised.
    """
    is_lead_byte = data & 0xC0 != 0x80
    lead_bytes = np.pad(data[is_lead_byte], 3, constant_values=END[0])
    classes = np.array([*map(_get_char_class, range(0x80)), *[_EDGE] * 0x80], np.uint8)[
        lead_bytes
    ]
    non_ascii = data[(data >= 0x80) & (data < SPECIAL[0])].tobytes().decode()
    code_points, inverse = np.unique(
        np.frombuffer(non_ascii.encode("utf-32-le"), "<u4"), return_inverse=True
    )
    non_ascii_classes = np.fromiter(
        map(_get_char_class, code_points.tolist()), np.uint8
    )
    classes[(lead_bytes >= 0x80) & (lead_bytes < SPECIAL[0])] = non_ascii_classes[
        inverse
    ]

    is_boundary = np.append(True, classes[1:] != classes[:-1])
    next_is_non_space = classes[1:] < _SPACE
    is_boundary[:-1] |= (classes[:-1] == _SPACE) & next_is_non_space
    is_boundary[1:] &= ~((lead_bytes[:-1] == ord(" ")) & next_is_non_space)
    apostrophes = np.flatnonzero(is_boundary & (lead_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[lead_bytes[matches + offset] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_word_start = np.zeros(len(data), bool)
    is_word_start[is_lead_byte] = is_boundary[3:-3]
    return data + is_word_start * np.int16(WORD_START)


@cache
def _get_char_class(code_point: int) -> int:
    """Classify a code point using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for sample_char, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenize(sample_char + chr(code_point))) == 1:
            return char_class
    return _SPACE
