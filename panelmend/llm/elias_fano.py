"""Bit-packed integers and Elias-Fano sequences that can be searched without decompression."""

from dataclasses import dataclass

import numpy as np

from panelmend.llm.arrays import lengths_to_offsets

# Select lookup table: row b starts with the positions of the set bits in byte b.
_BYTE_BITS = np.unpackbits(
    np.arange(0x100, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8)


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value contiguously into 64-bit words."""
    values = values.astype(np.uint64) & ((1 << width) - 1)
    words = np.zeros(len(values) * width // 64 + 2, np.uint64)
    word_index, shift = _bit_address(np.arange(len(values)) * width)
    np.add.at(words, word_index, values << shift)
    np.add.at(words, word_index + 1, (values >> 1) >> (63 - shift))
    return words


def read_bits(words: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Return the packed values at ``indices``."""
    word_index, shift = _bit_address(indices * width)
    values = (words[word_index] >> shift) | (
        (words[word_index + 1] << 1) << (63 - shift)
    )
    return (values & ((1 << width) - 1)).view(np.int64)


@dataclass(frozen=True)
class EliasFano:
    """Encodes n sorted integers below u in about 3 + log2(u / n) bits each, including the index.

    ``lows`` holds the packed low bits of each value. ``highs`` holds the high bits in unary: a one
    per value and a zero per increment. ``ranks`` counts the set bits before each word of ``highs``,
    and ``shape`` holds n, the number of low bits and the maximum value.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode ``values``, which must be non-decreasing and non-negative."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bits = np.zeros(((count + (max_value >> width)) // 64 + 1) * 64, bool)
        bits[(values >> width) + np.arange(count)] = True
        highs = np.packbits(bits, bitorder="little").view(np.uint64)
        ranks = lengths_to_offsets(np.bitwise_count(highs)).astype(np.uint32)
        return cls(
            np.array([count, width, max_value]), pack_bits(values, width), highs, ranks
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        high = (
            _select_set_bits(self.highs, self.ranks.astype(np.int64), indices) - indices
        )
        return (high << width) | read_bits(self.lows, width, indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        count, width, max_value = self.shape.tolist()
        high = np.minimum(targets, max_value) >> width
        low = targets & ((1 << width) - 1)
        inverted_highs = ~self.highs
        zero_ranks = 64 * np.arange(len(self.ranks)) - self.ranks
        prev_high = np.maximum(high - 1, 0)
        start = np.where(
            high > 0,
            _select_set_bits(inverted_highs, zero_ranks, prev_high) - prev_high,
            0,
        )
        stop = _select_set_bits(inverted_highs, zero_ranks, high) - high
        start[targets > max_value] = count
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < stop)
        while len(active):
            middle = (start[active] + stop[active]) >> 1
            diff = read_bits(self.lows, width, middle) - low[active]
            start[active[diff < 0]] = middle[diff < 0] + 1
            stop[active[diff >= 0]] = middle[diff >= 0]
            is_equal[active[diff == 0]] = True
            active = active[start[active] < stop[active]]
        return start, is_equal


def _bit_address(bit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_offsets >> 6, (bit_offsets & 63).astype(np.uint8)


def _select_set_bits(
    words: np.ndarray, ranks: np.ndarray, target_ranks: np.ndarray
) -> np.ndarray:
    """Return the position of the k-th set bit (zero-based) for each k in ``target_ranks``."""
    word_index = np.searchsorted(ranks, target_ranks, "right") - 1
    word = words[word_index]
    remaining = (target_ranks - ranks[word_index]).astype(np.uint8)
    bit_offset = np.zeros(len(target_ranks), np.uint8)
    for half_width, half_dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
        low_popcount = np.bitwise_count(word.astype(half_dtype))
        in_high_half = remaining >= low_popcount
        remaining -= low_popcount * in_high_half
        bit_offset += (shift := in_high_half * np.uint8(half_width))
        word = (word >> shift).astype(half_dtype)
    return (word_index << 6) + (bit_offset + _SET_BIT_POSITIONS[word, remaining])
