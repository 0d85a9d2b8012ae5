"""Score texts with an n-gram model of a whole corpus, stored as Elias-Fano tries in shared files.

The model is unpruned, so it grows with the corpus and no machine holds all of it. It is range
partitioned into shards by an n-gram's first two words; a very common word can span several shards.
N-grams are shuffled to the shards, so the model is never broadcast:

1. A task reduces a block of texts to its distinct n-grams and sends each shard its range.
2. In training, a shard's task sums the counts and writes its trie. In scoring, it memory-maps that
   trie and returns one byte per n-gram for each block.
3. The lookup results are grouped by block, then interpolated and summed per text.

The texts themselves are never shuffled. Words are identified by 64-bit fingerprints.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from xxhash import xxh3_64_intdigest

from panelmend.folders import Location
from panelmend.llm import ngram_trie
from panelmend.llm.array_files import load_arrays, save_arrays
from panelmend.llm.arrays import (
    from_binary_array,
    from_varints,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_text_blocks,
    to_bytes,
    to_list_array,
    to_varints,
)
from panelmend.llm.cluster import (
    Batches,
    get_parallelism,
    map_batches,
    map_shards,
    get_shard_count,
    get_task_count,
    total_text_bytes,
    select_texts,
)
from panelmend.llm.elias_fano import pack_bits, read_bits
from panelmend.llm.ngram_trie import (
    BACKOFF_OF,
    BEGIN,
    PROBABILITY_OF,
    Forest,
    parse_level,
)
from panelmend.llm.words import Words
from panelmend.sinks.table import resolve_output_folder

_MANIFEST_FILE = "model.json"

# Shard bounds are quantiles of a sample. Sampling only affects load balancing, not the results.
_SAMPLE_BYTES_PER_SHARD = 40_000
_SAMPLE_STRIDE = 64
_SAMPLE_KEYS_PER_SHARD = 200

_BLOCK_KEY = ["block", "content"]
_VARINT_ARRAYS = ("counts", "fanouts")


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model with interpolated absolute discounting over add-one unigram probabilities.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. ``tokens``
    and ``vocabulary`` are the total and distinct token counts of the training texts. ``bounds``
    holds each shard's first bigram, and ``files`` its trie file, or None if the shard is empty.
    """

    order: int
    discount: float
    tokens: int
    vocabulary: int
    bounds: list[list[int]]
    files: list[str | None]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        order: int = 2,
        discount: float = 0.75,
        shard_bytes: int = 10_000_000,
    ) -> "NgramModel":
        """Count all n-grams and write the model to the new shared ``folder``, or to scratch space.

        Each shard covers about ``shard_bytes`` of text; its task needs 15 times that in memory.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "the order must be at least 2, and the discount between 0 and 1"
            )
        texts = select_texts(docs)
        location = resolve_output_folder(docs.sparkSession, folder, "ngrams")
        bounds = _compute_shard_bounds(texts, shard_bytes)
        ngram_counts = _route_ngrams(
            texts.withColumn("partition", lit(0)), order, bounds, counts=True
        )
        build_shard = partial(_build_shard, location.uri(), order, discount, bounds)
        schema = "shard long, file string, tokens long, vocabulary long"
        shards = map_shards(ngram_counts, len(bounds), build_shard, schema).collect()
        files = {shard.shard: shard.file for shard in shards}
        model = cls(
            order,
            discount,
            sum(shard.tokens for shard in shards),
            sum(shard.vocabulary for shard in shards),
            bounds.tolist(),
            [files.get(shard) for shard in range(len(bounds))],
        )
        (location / _MANIFEST_FILE).write_text(json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a trained model from ``folder``."""
        return cls(**json.loads((Location(spark, folder) / _MANIFEST_FILE).read_text()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        the add-one unigram model alone. A null or empty text consists of just the end token. Ids
        may be null or duplicated. A model trained on an empty corpus scores every text 0.
        """
        # Texts are read twice. Sorting ensures both passes, and any retry, produce the same blocks.
        texts = select_texts(docs, spark_partition_id().alias("partition"))
        texts = texts.sortWithinPartitions("doc_id", "text")
        bounds = np.array(self.bounds, np.uint64)
        result_columns = ", ".join(
            f"{name} binary" for name in ngram_trie.lookup_result_types(self.order)
        )
        lookup_results = map_shards(
            _route_ngrams(texts, self.order, bounds, counts=False),
            len(bounds),
            partial(_query_shard, self.files, self.order),
            f"shard int, block long, content long, first_root long, {result_columns}",
        )
        layouts = map_batches(
            texts,
            partial(_build_block_layouts, self.order),
            """block long, content long, doc_ids array<long>, n_words array<long>,
            fanouts array<binary>, leaves binary""",
        )
        score_block = partial(
            _score_block, self.order, self.discount, self.tokens + self.vocabulary + 1
        )
        return (
            layouts.groupBy(_BLOCK_KEY)
            .cogroup(lookup_results.groupBy(_BLOCK_KEY))
            .applyInArrow(
                lambda layout, results: score_block(layout, results),
                "doc_id long, n_tokens long, n_known long, base_score double, score double",
            )
        )


def _compute_shard_bounds(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    total_bytes = total_text_bytes(texts)
    # Every task holds all shard bounds, so the shard count is capped and shards grow beyond that.
    n_shards = get_task_count(
        get_shard_count(total_bytes, shard_bytes, at_least=get_parallelism(texts))
    )
    sample = texts.sample(
        min(1.0, n_shards * _SAMPLE_BYTES_PER_SHARD / max(total_bytes, 1)), seed=0
    )
    bigrams = map_batches(sample, _sample_bigrams, "pair binary").limit(
        n_shards * _SAMPLE_KEYS_PER_SHARD
    )
    keys = np.append(
        np.uint64([BEGIN, 0]),
        from_binary_array(bigrams.toArrow()["pair"], np.uint64)[0],
    )
    keys = keys.reshape(-1, 2)
    keys = keys[np.lexsort(keys.T[::-1])]
    return np.unique(keys[np.arange(n_shards) * len(keys) // n_shards], axis=0)


def _sample_bigrams(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        forest, _ = Forest.of(Words.of(block["text"]), 2).merged()
        bigrams = np.column_stack(
            [np.repeat(forest.words[0], forest.fanouts[0]), forest.words[1]]
        )
        bigrams = bigrams[len(bigrams) % _SAMPLE_STRIDE :: _SAMPLE_STRIDE]
        yield pa.record_batch(
            {"pair": to_bytes(bigrams.ravel(), 2 * np.arange(len(bigrams) + 1))}
        )


def _route_ngrams(
    texts: DataFrame, order: int, bounds: np.ndarray, counts: bool
) -> DataFrame:
    """Return one row per block and shard, with the block's distinct n-grams in the shard's range."""
    names = [f"words_{level}" for level in range(order)]
    names += [f"fanouts_{level}" for level in range(order - 1)]
    names += [f"counts_{level}" for level in range(order) if counts]
    columns = ", ".join(f"{name} binary" for name in names)
    schema = f"shard int, block long, content long, first_root long, {columns}"
    return map_batches(texts, partial(_split_by_shard, order, bounds, names), schema)


def _iter_block_forests(order: int, batches: Batches) -> Iterator[tuple]:
    """Yield each block with its key, words, distinct n-grams and the n-gram index per position."""
    for block_index, block in enumerate(iter_text_blocks(batches)):
        words = Words.of(block["text"])
        forest, leaves = Forest.of(words, order).merged()
        block_key = {
            "block": (block["partition"][0].as_py() << 32) + block_index,
            "content": xxh3_64_intdigest(leaves, xxh3_64_intdigest(forest.words[0]))
            >> 1,
        }
        yield block, block_key, words, forest, leaves


def _split_by_shard(
    order: int, bounds: np.ndarray, names: list[str], batches: Batches
) -> Batches:
    for _, block_key, _, forest, _ in _iter_block_forests(order, batches):
        # A root on a boundary goes to both shards with its full count, and its children are split.
        left = np.searchsorted(forest.words[0], bounds[:, 0])
        right = np.searchsorted(forest.words[0], bounds[:, 0], "right")
        root_counts = np.append(right[1:], len(forest.words[0])) - left
        roots = concat_ranges(left, root_counts)
        shard = segment_ids(root_counts)
        bigram_keys = (segment_ids(forest.fanouts[0]) << 32) | forest.words[1]
        second_word = np.where(right > left, bounds[:, 1].astype(np.int64), 0)
        split_points = np.searchsorted(bigram_keys, (left << 32) | second_word)
        offsets = [
            lengths_to_offsets(root_counts),
            np.append(split_points, len(bigram_keys)),
        ]
        for fanouts in forest.fanouts[1:]:
            offsets.append(lengths_to_offsets(fanouts)[offsets[-1]])
        child_ranges = lengths_to_offsets(forest.fanouts[0])[[roots, roots + 1]]
        child_ranges = child_ranges.clip(offsets[1][shard], offsets[1][shard + 1])
        sharded_forest = Forest(
            [forest.words[0][roots], *forest.words[1:]],
            [forest.counts[0][roots], *forest.counts[1:]],
            [child_ranges[1] - child_ranges[0], *forest.fanouts[1:]],
        )
        columns = {
            f"{field}_{level}": array
            for field, arrays in vars(sharded_forest).items()
            for level, array in enumerate(arrays)
        }
        yield pa.record_batch(
            {"shard": np.arange(len(bounds), dtype=np.int32)}
            | {
                column: np.full(len(bounds), value)
                for column, value in block_key.items()
            }
            | {"first_root": left}
            | {
                name: _serialize_array(name, columns[name], offsets[parse_level(name)])
                for name in names
            }
        ).filter(root_counts > 0)


def _deserialize_forest(rows: pa.Table, order: int) -> Forest:
    """Concatenate the n-gram ranges that blocks sent to one shard into a single forest."""

    def read_levels(field: str) -> list[np.ndarray]:
        names = [f"{field}_{level}" for level in range(order)]
        return [
            _deserialize_array(rows, name)[0]
            for name in names
            if name in rows.column_names
        ]

    return Forest(read_levels("words"), read_levels("counts"), read_levels("fanouts"))


def _serialize_array(name: str, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the array ``name`` for the shuffle; ``_deserialize_array`` reads it back."""
    return (to_varints if name.startswith(_VARINT_ARRAYS) else to_bytes)(
        values, offsets
    )


def _deserialize_array(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    if name.startswith(_VARINT_ARRAYS):
        return from_varints(rows[name])
    word_type = np.uint32 if parse_level(name) else np.uint64
    return from_binary_array(
        rows[name], word_type if name.startswith("words") else np.uint8
    )


def _build_shard(
    folder: str, order: int, discount: float, bounds: np.ndarray, rows: pa.Table
) -> pa.Table:
    shard, (forest, _) = (
        rows["shard"][0].as_py(),
        _deserialize_forest(rows, order).merged(),
    )
    # The previous shard counts the word on the lower bound, and no shard counts the begin marker.
    is_owned = forest.words[0] > bounds[shard, 0]
    summary = {
        "shard": shard,
        "file": save_arrays(folder, ngram_trie.build_trie(forest, discount)),
        "tokens": forest.counts[0][is_owned].sum(),
        "vocabulary": is_owned.sum(),
    }
    return pa.Table.from_pylist([summary])


def _query_shard(files: list[str | None], order: int, rows: pa.Table) -> pa.Table:
    query = _deserialize_forest(rows, order)
    file = files[rows["shard"][0].as_py()]
    arrays = (
        ngram_trie.look_up(load_arrays(file), query)
        if file
        else ngram_trie.empty_lookup_result(query)
    )
    results = rows.select(["shard", *_BLOCK_KEY, "first_root"])
    for name, values in arrays.items():
        _, offsets = _deserialize_array(rows, f"words_{parse_level(name)}")
        results = results.append_column(name, _serialize_array(name, values, offsets))
    return results


def _build_block_layouts(order: int, batches: Batches) -> Batches:
    """Yield one row per block that maps each position to the distinct n-gram starting there."""
    for block, block_key, words, forest, leaves in _iter_block_forests(order, batches):
        level_offsets = lengths_to_offsets([len(fanouts) for fanouts in forest.fanouts])
        fanouts = to_varints(np.concatenate(forest.fanouts), level_offsets)
        yield pa.record_batch(
            {column: [value] for column, value in block_key.items()}
            | {
                "doc_ids": to_list_array(block["doc_id"], [0, block.num_rows]),
                "n_words": [words.counts],
                "fanouts": to_list_array(fanouts, [0, len(fanouts)]),
                "leaves": [
                    pack_bits(leaves, len(forest.words[-1]).bit_length()).tobytes()
                ],
            }
        )


def _score_block(
    order: int, discount: float, word_mass: int, layout: pa.Table, answers: pa.Table
) -> pa.Table:
    if layout.num_rows != 1 or not answers.num_rows:
        raise RuntimeError(
            "the texts changed between two readings; store them before scoring"
        )
    answers = answers.sort_by("shard")
    fanouts, level_offsets = from_varints(layout["fanouts"][0].values)
    fanouts = np.split(fanouts, level_offsets[1:-1])
    results = {
        name: _deserialize_array(answers, name)[0]
        for name in ngram_trie.lookup_result_types(order)
    }
    root_counts = np.diff(_deserialize_array(answers, "counts_0")[1])
    roots = concat_ranges(answers["first_root"].to_numpy(), root_counts)
    counts = np.zeros(len(fanouts[0]), np.int64)
    counts[roots] = results["counts_0"]
    n_successors = np.bincount(roots, results["fanouts_0"])
    backoffs = [
        np.where(counts > 0, discount * n_successors / np.maximum(counts, 1), 1)
    ]
    backoffs += [
        BACKOFF_OF[results[f"backoffs_{level}"]] for level in range(1, order - 1)
    ]

    n_tokens = layout["n_words"][0].values.to_numpy() + 1
    doc_index = segment_ids(n_tokens)
    doc_offsets = lengths_to_offsets(n_tokens + 1)
    bit_width = int(fanouts[-1].sum()).bit_length()
    nodes = [
        read_bits(
            from_binary_array(layout["leaves"], np.uint64)[0],
            bit_width,
            np.arange(doc_offsets[-1]),
        )
    ]
    for level in reversed(fanouts):
        nodes.insert(0, segment_ids(level)[nodes[0]])

    positions = concat_ranges(doc_offsets[:-1] + 1, n_tokens)
    unigram_counts = counts[nodes[0][positions]]
    unigram_probs = ngram_probs = (unigram_counts + 1) / word_mass
    for level in range(1, order):
        start = np.maximum(positions - level, 0)
        discounted = PROBABILITY_OF[
            results[f"probabilities_{level}"][nodes[level][start]]
        ]
        interpolated = (
            discounted + backoffs[level - 1][nodes[level - 1][start]] * ngram_probs
        )
        ngram_probs = np.where(
            positions - level >= doc_offsets[doc_index], interpolated, ngram_probs
        )
    return pa.table(
        {
            "doc_id": layout["doc_ids"][0].values,
            "n_tokens": n_tokens,
            "n_known": np.bincount(
                doc_index[unigram_counts > 0], minlength=len(n_tokens)
            ),
            "base_score": np.bincount(doc_index, np.log10(unigram_probs)),
            "score": np.bincount(doc_index, np.log10(ngram_probs)),
        }
    )
