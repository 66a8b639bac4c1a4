"""Tokenization with word-level deduplication and caching.

When tokens cannot cross word boundaries, a text's token IDs are the concatenation of its words'
token IDs. Most words in a batch are duplicates, so encoding each distinct word once produces the
same IDs with much less work.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.tasks import utf8_bytes

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_MAX_CACHE_BYTES = 24 * 2**20


class WordEncoder:
    """Splits texts before bytes flagged by `is_boundary` and calls `encode_words` on cache misses.

    Words are cached in first-seen order up to a size limit, which tends to cover the frequent ones.
    """

    def __init__(
        self,
        is_boundary: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.StringArray], pa.ListArray],
    ):
        self._is_border = is_boundary
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        data, offsets = utf8_bytes(texts)
        is_word_start = np.append(self._is_border(data), True)
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, data))
        )

        dict_encoded = words.dictionary_encode()
        token_ids = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        text_offsets = token_ids.offsets.take(np.searchsorted(starts, offsets))
        return pa.ListArray.from_arrays(text_offsets, token_ids.values)

    def _encode_distinct(self, words: pa.StringArray) -> pa.ListArray:
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        token_ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if (
            self._words.nbytes + uncached_words.nbytes + token_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)
