"""Shared tokenizer utilities: vocabulary path resolution and word-level encoding with a cache."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmend.llm.arrays import from_binary_array, to_bytes, to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHE_BYTES = 40_000_000


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path of ``default_name`` in the tokenizer directory."""
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of them"
        )
    return path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)


class CachedWordEncoder:
    """Encodes texts word by word, using a size-bounded cache of token ids per word.

    ``word_starts`` takes the bytes and offsets of the texts and returns a mask of positions where
    they can be split without changing their token ids. ``encode_words`` encodes the cache misses.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each full text as a list of token ids."""
        content, offsets = from_binary_array(texts)
        is_boundary = np.append(self._word_starts(content, offsets), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_bytes(content, word_offsets).view(pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to be cached early, so evict the newest entries first.
        while self._words.nbytes + self._ids.nbytes > self._capacity:
            num_retained = len(self._words) * 7 // 8
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_idx)
