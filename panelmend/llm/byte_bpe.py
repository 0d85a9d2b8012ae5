"""Byte-level BPE tokenization of blocks of whole texts, using the ``tokenizers`` library."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelmend.llm.arrays import lengths_to_offsets, segment_sums, to_list_array
from panelmend.llm.vocabulary import CachedWordEncoder

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}

# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(0x100), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_CALL = 128


class ByteBpe:
    """Produces the same ids and offsets as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer always starts a new word at the last space before a visible
    character, so texts are split there and each distinct word is encoded only once.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        _require_plain_byte_level(self._tokenizer, path)
        tokens = [
            self._spelling(token_id)
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        self._bytes = np.array([len(token) for token in tokens], np.int32)
        is_char_start = (np.frombuffer(b"".join(tokens), np.uint8) & 0xC0) != 0x80
        offsets = lengths_to_offsets(self._bytes)
        self._characters_begun = segment_sums(is_char_start, offsets).astype(np.int32)
        self._characters_touched = self._characters_begun + ~is_char_start[offsets[:-1]]
        self._memo = CachedWordEncoder(_word_starts, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return self._memo.encode(texts)

    def spans(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of consecutive tokens, in code points.

        When a multi-byte character is split across tokens, each of them spans that character.
        """
        ends = np.cumsum(self._characters_begun[token_ids], dtype=np.int64)
        return ends - self._characters_touched[token_ids], ends

    def _spelling(self, token_id: int) -> bytes:
        return bytes(map(_CHAR_TO_BYTE.get, self._tokenizer.id_to_token(token_id)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        id_batches = (
            self._tokenizer.encode_batch_fast(
                [word_list[start : start + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._bytes[ids]), word_offsets)
        )


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """Load the tokenizer from ``path``, caching it per worker."""
    return ByteBpe(path)


def _word_starts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_word_start = content == ord(" ")
    is_word_start[offsets[offsets > 0] - 1] = False
    space_positions = np.flatnonzero(is_word_start)
    is_word_start[space_positions[_MAY_BE_SPACE[content[space_positions + 1]]]] = False
    return is_word_start


def _require_plain_byte_level(tokenizer: Tokenizer, path: str) -> None:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_byte_level = config.get("type") == "ByteLevel" and config["use_regex"]
    may_span_words = any(
        token.lstrip
        or token.rstrip
        or not all("!" <= char <= "~" for char in token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_byte_level
        or config["add_prefix_space"]
        or tokenizer.normalizer
        or may_span_words
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
