"""Surface features that distinguish prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from panelmend.llm.arrays import (
    from_binary_array,
    mix64,
    segment_ids,
    runs,
    segment_sums,
    to_list_array,
)
from panelmend.llm.words import Words

# Each character class yields one feature: the fraction of the text's bytes in that class.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "top_word",
    "stutters",
    "repeated_triples",
)


def measure(texts: pa.Array) -> pa.ListArray:
    """Compute the ``FEATURES`` vector for each full text. All values are finite."""
    features = _byte_features(texts) | _word_features(Words.of(texts))
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
    return to_list_array(matrix.ravel(), len(FEATURES) * np.arange(len(texts) + 1))


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = from_binary_array(texts)
    parts = np.split(content, offsets[1:-1])
    byte_freqs = np.array(
        [np.bincount(part, minlength=0x100) / max(len(part), 1) for part in parts]
    )
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )
    return {"byte_entropy": entropy} | {
        name: byte_freqs[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    codes = words.codes
    doc_idx = segment_ids(words.counts)
    num_docs = len(words.counts)
    lengths = np.diff(from_binary_array(words.distinct)[1])[codes]
    inv_word_counts = 1 / np.maximum(words.counts, 1)

    def count_repeats(
        value_doc_idx: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total and maximum per-value repeat counts. Values must fit in 40 bits."""
        keys = np.sort((value_doc_idx << 40) | values)
        run_offsets = runs(keys)
        run_doc_idx = keys[run_offsets[:-1]] >> 40
        repeat_counts = np.diff(run_offsets) - 1
        max_repeats = np.zeros(num_docs, np.int64)
        np.maximum.at(max_repeats, run_doc_idx, repeat_counts)
        return np.bincount(run_doc_idx, repeat_counts, num_docs), max_repeats

    is_trigram = doc_idx[2:] == doc_idx[:-2]
    trigrams = mix64(
        mix64((codes[2:].astype(np.int64) << 32) | codes[1:-1]) ^ np.uint64(codes[:-2])
    )
    repeated_words, top_word_repeats = count_repeats(doc_idx, codes)
    repeated_trigrams, _ = count_repeats(
        doc_idx[2:][is_trigram], np.int64(trigrams[is_trigram] >> 24)
    )
    adjacent_repeat_docs = doc_idx[1:][
        (codes[1:] == codes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ]
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            segment_sums(lengths, words.offsets) * inv_word_counts
        ),
        "short_words": segment_sums(lengths <= 3, words.offsets) * inv_word_counts,
        "long_words": segment_sums(lengths >= 20, words.offsets) * inv_word_counts,
        "repeated_words": repeated_words * inv_word_counts,
        "top_word": top_word_repeats * inv_word_counts,
        "stutters": np.bincount(adjacent_repeat_docs, minlength=num_docs)
        * inv_word_counts,
        "repeated_triples": repeated_trigrams * inv_word_counts,
    }
