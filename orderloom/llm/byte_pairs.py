"""Load Hugging Face `tokenizers` files and encode batches of text with them."""

import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderloom.llm.tasks import utf8_bytes
from orderloom.llm.words import TOKEN_IDS_TYPE, WordEncoder

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES), 0x100)
)
_BYTE_TO_CODE_POINT = np.arange(0x100, dtype="<u2")
_BYTE_TO_CODE_POINT[list(_CODE_POINT_TO_BYTE.values())] = list(_CODE_POINT_TO_BYTE)

# No byte maps to this character, so BPE merges never cross it.
_WORD_END = "\n"

_WORDS_PER_RUN = 64
# Small enough for a block's masks to stay in the CPU cache.
_BLOCK_BYTES = 2**16


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer applies only byte-level regex pre-tokenization and plain BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


class BatchEncoder:
    """Encode texts to `tokenizers` ids without adding special tokens, truncating or padding."""

    def __init__(self, file: bytes):
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(file)
        self._splits_at_spaces = is_plain_byte_level(config)
        self._by_word = WordEncoder(self._is_border, self._encode_words)
        vocabulary = self._tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._in_added_token = np.zeros((0x100, 0x100), bool)
        for token in config["added_tokens"]:
            content = np.frombuffer(token["content"].encode(), np.uint8)
            self._lengths[token["id"]] = len(content)
            self._in_added_token[content[:-1], content[1:]] = True
        self._word_end_id = len(self._lengths)
        self._merger = None
        has_alpha_added_token = any(
            token["content"].isalpha() for token in config["added_tokens"]
        )
        if self._splits_at_spaces and not has_alpha_added_token:
            config["model"]["vocab"][_WORD_END] = self._word_end_id
            self._merger = Tokenizer.from_str(json.dumps({"model": config["model"]}))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if self._splits_at_spaces:
            return self._by_word.encode(texts)
        return pa.array(
            (_ids(self._tokenizer, text.as_py()) for text in texts), TOKEN_IDS_TYPE
        )

    def _is_border(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries at spaces and around letters, so punctuation creates no word variants."""
        is_boundary = np.empty(len(data), bool)
        for start in range(0, len(data), _BLOCK_BYTES):
            # A boundary depends on the current byte, the previous three and the next one.
            context_start = max(start - 3, 0)
            end = start + _BLOCK_BYTES
            block = data[context_start : end + 1]
            block_mask = _is_space_boundary(block)
            candidates = np.flatnonzero(_is_letter_boundary(block) & ~block_mask)
            block_mask[candidates] = ~self._in_added_token[
                block[candidates - 1], block[candidates]
            ]
            is_boundary[start:end] = block_mask[
                start - context_start : end - context_start
            ]
        return is_boundary

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, skipping pre-tokenization (half the library's runtime) if it is a no-op."""
        if self._merger is None or not len(words):
            return self._split_and_merge(words)
        is_alpha = _is_letter_word(words)
        encoded = self._merge(words.filter(is_alpha)), self._split_and_merge(
            words.filter(~is_alpha)
        )
        indices = (
            np.where(is_alpha, is_alpha.cumsum(), is_alpha.sum() + (~is_alpha).cumsum())
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _merge(self, words: pa.StringArray) -> pa.ListArray:
        """Encode runs of words that need no pre-tokenization directly with the BPE model."""
        data, byte_offsets = utf8_bytes(words)
        code_points = np.insert(
            _BYTE_TO_CODE_POINT[data], byte_offsets[1:], ord(_WORD_END)
        )
        text = code_points.tobytes().decode("utf-16-le")
        word_indices = np.arange(len(byte_offsets))
        bounds = [*(byte_offsets + word_indices)[:-1:_WORDS_PER_RUN], len(text)]
        ids = _encode_to_flat_ids(
            self._merger, (text[start:end] for start, end in pairwise(bounds))
        )
        is_word_end = ids == self._word_end_id
        token_offsets = np.flatnonzero(np.append(True, is_word_end)) - word_indices
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), ids[~is_word_end]
        )

    def _split_and_merge(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each run of words as one string, then recover word offsets from token lengths.

        A run ends wherever the pre-tokenizer regex might not split between two adjacent words.
        """
        data, byte_offsets = utf8_bytes(words)
        ends_run = ~np.append(_is_space_boundary(data), False)[byte_offsets]
        ends_run[::_WORDS_PER_RUN] = True
        runs = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(byte_offsets[ends_run])
        )
        ids = _encode_to_flat_ids(self._tokenizer, runs)
        token_offsets = np.searchsorted(
            self._lengths[ids].cumsum(), byte_offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_to_flat_ids(tokenizer: Tokenizer, texts: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(_ids(tokenizer, text) for text in texts), np.int32
    )


def _is_space_boundary(data: np.ndarray) -> np.ndarray:
    """Mark spaces that follow a visible ASCII character, where the byte-level regex always splits.

    The byte after the space is ignored because it may belong to the next text.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    return (data == 0x20) & np.append(False, is_visible)[:-1]


def _is_letter_boundary(data: np.ndarray) -> np.ndarray:
    """Mark positions next to a letter where the byte-level regex splits.

    It splits between a letter and a following non-letter ASCII character, and before a letter that
    follows a digit, punctuation or a single newline. A preceding apostrophe is excluded because it
    may start a contraction.
    """
    is_letter = _is_letter(data)
    is_visible = (data > 0x20) & (data < 0x7F) | is_letter
    ends_pretoken = is_visible & ~is_letter & (data != ord("'"))
    ends_pretoken[1:] |= is_visible[:-1] & (data[1:] == ord("\n"))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        | ends_pretoken[:-1] & is_letter[1:]
    )
    return is_boundary


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Mark the UTF-8 bytes of Latin letters up to U+027F and Cyrillic letters up to U+047F."""
    lower = data | 0x20
    is_lead_byte = (data >= 0xC3) & (data <= 0xC9) | (data == 0xD0) | (data == 0xD1)
    # Exclude the multiplication and division signs, which fall in the accented letter range.
    is_lead_byte[:-1] &= (data[:-1] != 0xC3) | (lower[1:] != 0xB7)
    is_letter = (lower >= ord("a")) & (lower <= ord("z")) | is_lead_byte
    is_letter[1:] |= is_lead_byte[:-1]
    return is_letter


def _is_letter_word(words: pa.StringArray) -> np.ndarray:
    """Mark words that contain only letters, with an optional leading space."""
    data, byte_offsets = utf8_bytes(words)
    is_allowed = _is_letter(data)
    word_starts = byte_offsets[:-1]
    is_allowed[word_starts] |= data[word_starts] == 0x20
    return np.logical_and.reduceat(is_allowed, word_starts)


@lru_cache(maxsize=1)
def batch_encoder(file: bytes) -> BatchEncoder:
    """Return the encoder for a tokenizer file, cached per process."""
    return BatchEncoder(file)
