"""BPE encoding and decoding that match the output of the ``sentencepiece`` library.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: running BPE on the pair's concatenated text returns the same two tokens. Each prefix
of a text therefore has exactly one possible last token. An Aho-Corasick automaton finds the tokens
that end at each position, a dynamic programming table stores the one that is compatible with the
preceding entry, and the ids are recovered by backtracking.
"""

import re
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from panelmend.llm.arrays import (
    from_binary_array,
    from_list_array,
    iter_text_blocks,
    to_bytes,
)
from panelmend.llm.cluster import Batches, map_batches, select_texts
from panelmend.llm.vocabulary import CachedWordEncoder, resolve_vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece models use to represent a space.
_SPACE_MARKER = "▁"

# Detects unsupported models: those that normalise text, trim whitespace or lack byte fallback.
_PROBE_TEXT = "  The ﬁrst  Ａb́\tunbelievably tokenised 1234\n\U0010fffd\x00 "

_MAX_CACHED_PAIRS = 400_000
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, *, model_file: str | None = None, decoded: bool = False
) -> DataFrame:
    """Tokenize each full text and return ``doc_id`` and ``ids``, without BOS or EOS tokens.

    If ``decoded`` is set, add a ``decoded`` column with the result of decoding the ids. Each input
    row produces one output row, regardless of its id, and a null or empty text produces no ids.
    Runtime is linear in the text length.
    """
    encode_fn = partial(
        _encode_batches, resolve_vocabulary_path(model_file, DEFAULT_MODEL), decoded
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_batches(select_texts(docs), encode_fn, schema)


def decode(encoded_df: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null ids and control ids produce no text, and each invalid UTF-8 byte is replaced with U+FFFD.
    An out-of-vocabulary id raises an error.
    """
    ids = array_compact(col("ids").cast("array<int>"))
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids.alias("ids"))
    decode_fn = partial(
        _decode_batches, resolve_vocabulary_path(model_file, DEFAULT_MODEL)
    )
    return map_batches(ids_df, decode_fn, "doc_id long, text string")


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation except a leading space."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        token_ids = range(model.get_piece_size())
        self._pieces = [model.id_to_piece(token) for token in token_ids]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            token
            for token in token_ids
            if not any(check(token) for check in special_checks)
        ]
        self._scores = {
            self._pieces[token]: model.get_score(token) for token in regular_ids
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x100)]
        self._automaton = ahocorasick.Automaton()
        for token in regular_ids:
            piece = self._pieces[token]
            if self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)
        self._memo = CachedWordEncoder(_word_starts, self._encode_words)

        self._spellings = pa.array(
            [_spelling(model, token) for token in token_ids], pa.large_binary()
        )
        self._is_spoken = np.array([not model.is_control(token) for token in token_ids])
        self._opens_word = np.array(
            [piece.startswith(_SPACE_MARKER) for piece in self._pieces]
        )
        has_multiword_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._scores
        )
        if has_multiword_pieces or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        return self._memo.encode(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = from_list_array(id_lists)
        content, byte_offsets = from_binary_array(self._spellings.take(ids))
        non_control_idx = np.append(np.flatnonzero(self._is_spoken[ids]), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        has_prefix_space = np.append(self._opens_word[ids], False)[first_idx].tolist()
        raw_texts = to_bytes(content, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [
                _decode_utf8(raw[skip:])
                for raw, skip in zip(raw_texts, has_prefix_space)
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        escaped_words = pc.replace_substring(words, " ", _SPACE_MARKER).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            map(self._encode_word, escaped_words),
            pa.list_(pa.int32()),
            size=len(escaped_words),
        )

    def _encode_word(self, word: str) -> list[int]:
        is_compatible = self._compatible
        last_token: list[int | None] = [None] * (len(word) + 1)
        for position, (token, length) in self._automaton.iter(word):
            if last_token[position + 1] is None:
                prev_token = last_token[position + 1 - length]
                if prev_token is None or is_compatible(prev_token, token):
                    last_token[position + 1] = token
        ids, end = [], len(word)
        while end:
            if (token := last_token[end]) is None:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= len(self._pieces[token])
                ids.append(token)
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        pair = [self._pieces[left], self._pieces[right]]
        return self._merged("".join(pair)) == pair

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        parts, scores = list(text), self._scores
        while merges := [
            (-scores[candidate], idx)
            for idx in range(len(parts) - 1)
            if (candidate := parts[idx] + parts[idx + 1]) in scores
        ]:
            _, idx = min(merges)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """Load the model at ``path``, cached per worker."""
    return PieceModel(path)


def _encode_batches(path: str, decoded: bool, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        ids = piece_model(path).encode(block["text"])
        batch = pa.record_batch({"doc_id": block["doc_id"], "ids": ids})
        yield (
            batch.append_column("decoded", piece_model(path).decode(ids))
            if decoded
            else batch
        )


def _decode_batches(path: str, batches: Batches) -> Batches:
    for batch in batches:
        texts = piece_model(path).decode(batch["ids"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})


def _word_starts(content: np.ndarray, _offsets: np.ndarray) -> np.ndarray:
    is_start = content == ord(" ")
    is_start[1:] &= ~is_start[:-1]
    return is_start


def _spelling(model: SentencePieceProcessor, token: int) -> bytes:
    piece = model.id_to_piece(token)
    if model.is_byte(token):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(token) or model.is_unknown(token):
        return model.decode([token]).encode()
    return piece.replace(_SPACE_MARKER, " ").encode()


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))
