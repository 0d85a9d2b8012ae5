"""Tokenize a batch of texts and hash their words and shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from panelmend.llm.arrays import mix64, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, split on ASCII whitespace and with A-Z lowercased.

    ``codes`` holds every word of every text as an index into the vocabulary ``distinct``, and
    ``offsets`` marks where each text starts in ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.codes
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every ``width``-word shingle and the shingle count per text.

        A text with fewer than ``width`` words yields a single shingle of all its words. A text
        with no words yields none.
        """
        starts = lengths_to_offsets(self.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.fingerprints()
        hashes = np.zeros(starts[-1], np.uint64)
        for i, multiplier in enumerate(mix64(np.arange(width)) | 1):
            hashes += padded[i : i + len(hashes)] * multiplier
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(hashes[concat_ranges(starts[:-1], shingle_counts)]), shingle_counts
