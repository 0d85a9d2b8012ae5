"""N-gram tries: an uncompressed form for counting and shuffling, and a compact form for storage."""

from collections.abc import Mapping
from dataclasses import dataclass, fields

import numpy as np

from panelmend.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from panelmend.llm.elias_fano import EliasFano
from panelmend.llm.words import Words

# Fingerprints of a text's begin and end markers. BEGIN also pads n-grams that run past the end.
BEGIN, END = 0, 1

# Probabilities are quantized to one byte on a log10 scale: fine near 1, coarse far from it. The
# last code marks an n-gram that is not in the model.
_ABSENT_CODE = 255
_DECADES = 14
_CODEBOOK = 10.0 ** (-_DECADES * np.linspace(0, 1, _ABSENT_CODE) ** 2)
PROBABILITY_OF = np.append(_CODEBOOK, 0)
BACKOFF_OF = np.append(_CODEBOOK, 1)

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Forest:
    """N-grams stored level by level, with each node's word, count and number of children.

    Roots hold a word's 64-bit fingerprint. Deeper nodes hold only the low 32 bits, which
    distinguish the words within a context.
    """

    words: list[np.ndarray]
    counts: list[np.ndarray]
    fanouts: list[np.ndarray]

    @classmethod
    def of(cls, words: Words, order: int) -> "Forest":
        """Build an unmerged forest with one n-gram path starting at every word and marker."""
        starts = lengths_to_offsets(words.counts + order + 1)
        stream = np.full(starts[-1], BEGIN, np.uint64)
        stream[concat_ranges(starts[:-1] + 1, words.counts)] = words.fingerprints()
        stream[starts[:-1] + words.counts + 1] = END
        positions = concat_ranges(starts[:-1], words.counts + 2)
        next_words = [
            stream[positions + shift].astype(np.uint32) for shift in range(1, order)
        ]
        ones = np.ones(len(positions), np.uint32)
        return cls(
            [stream[positions], *next_words], [ones] * order, [ones] * (order - 1)
        )

    def merged(self) -> tuple["Forest", np.ndarray]:
        """Return a sorted, deduplicated forest with summed counts, and each leaf's new index."""
        roots, nodes = np.unique(self.words[0], return_inverse=True)
        merged = Forest([roots], [_sum_by_node(nodes, self.counts[0])], [])
        for words, counts, fanouts in zip(
            self.words[1:], self.counts[1:], self.fanouts
        ):
            keys, nodes = np.unique(
                (np.repeat(nodes, fanouts) << 32) | words, return_inverse=True
            )
            merged.fanouts.append(
                np.bincount(keys >> 32, minlength=len(merged.words[-1]))
            )
            merged.words.append(keys.astype(np.uint32))
            merged.counts.append(_sum_by_node(nodes, counts))
        return merged, nodes


def build_trie(forest: Forest, discount: float) -> Arrays:
    """Encode a merged forest as Elias-Fano levels with smoothed probabilities.

    ``discount`` is subtracted from every n-gram count, and the freed probability mass becomes the
    context's backoff weight. Each level's words form an increasing sequence, because a context's
    words are offset by the last word of the previous context. Roots keep exact counts, so their
    backoff weights can be computed once their child counts are summed across shards.
    """
    arrays = {
        "roots": forest.words[0],
        **_encode_sequence("counts", lengths_to_offsets(forest.counts[0])),
    }
    for level, fanouts in enumerate(forest.fanouts, start=1):
        words = forest.words[level].astype(np.int64)
        context_counts = forest.counts[level - 1]
        pointers = lengths_to_offsets(fanouts)
        context = segment_ids(fanouts)
        bases = lengths_to_offsets(
            np.where(fanouts > 0, np.append(words, 0)[pointers[1:] - 1] + 1, 0)
        )
        probabilities = (forest.counts[level] - discount) / context_counts[context]
        arrays |= _encode_sequence(f"pointers_{level}", pointers)
        arrays |= _encode_sequence(
            f"words_{level}", np.append(0, bases[context] + words + 1)
        )
        arrays[f"probabilities_{level}"] = _quantize(probabilities)
        if level > 1:
            arrays[f"backoffs_{level - 1}"] = _quantize(
                discount * fanouts / context_counts
            )
    return arrays


def look_up(trie: Mapping[str, np.ndarray], query: Forest) -> Arrays:
    """Return the counts and quantized codes that ``trie`` holds for each node of ``query``."""
    roots = query.words[0]
    nodes = np.searchsorted(trie["roots"], roots).clip(max=len(trie["roots"]) - 1)
    matched = np.flatnonzero(trie["roots"][nodes] == roots)
    nodes = nodes[matched]
    counts = _load_sequence(trie, "counts")
    results = empty_lookup_result(query)
    results["counts_0"][matched] = counts[nodes + 1] - counts[nodes]
    for level, fanouts in enumerate(query.fanouts, start=1):
        pointers = _load_sequence(trie, f"pointers_{level}")
        words = _load_sequence(trie, f"words_{level}")
        starts = pointers[nodes]
        ends = pointers[nodes + 1]
        if level == 1:
            results["fanouts_0"][matched] = ends - starts
        else:
            results[f"backoffs_{level - 1}"][matched] = trie[f"backoffs_{level - 1}"][
                nodes
            ]
        children = concat_ranges(lengths_to_offsets(fanouts)[matched], fanouts[matched])
        targets = (
            np.repeat(words[starts] + 1, fanouts[matched])
            + query.words[level][children]
        )
        positions, is_match = words.successor(targets)
        is_match &= positions <= np.repeat(ends, fanouts[matched])
        matched = children[is_match]
        nodes = positions[is_match] - 1
        results[f"probabilities_{level}"][matched] = trie[f"probabilities_{level}"][
            nodes
        ]
    return results


def lookup_result_types(order: int) -> dict[str, type]:
    """Return the dtype of each lookup result array by name. Each name ends in its trie level."""
    code_names = [f"probabilities_{level}" for level in range(1, order)]
    code_names += [f"backoffs_{level}" for level in range(1, order - 1)]
    return {"counts_0": np.int64, "fanouts_0": np.int64} | dict.fromkeys(
        code_names, np.uint8
    )


def parse_level(name: str) -> int:
    """Parse the trie level from the suffix of an array name."""
    return int(name.rpartition("_")[2])


def empty_lookup_result(query: Forest) -> Arrays:
    """Return the lookup result for a trie that contains none of the n-grams in ``query``."""
    return {
        name: np.full(
            len(query.words[parse_level(name)]),
            _ABSENT_CODE if dtype is np.uint8 else 0,
            dtype,
        )
        for name, dtype in lookup_result_types(len(query.words)).items()
    }


def _sum_by_node(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(nodes, counts).astype(np.int64)


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    return np.rint(scaled * (_ABSENT_CODE - 1)).astype(np.uint8)


def _encode_sequence(name: str, values: np.ndarray) -> Arrays:
    return {
        f"{name}.{field}": array for field, array in vars(EliasFano.of(values)).items()
    }


def _load_sequence(trie: Mapping[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano(*(trie[f"{name}.{field.name}"] for field in fields(EliasFano)))
