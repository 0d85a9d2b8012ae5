"""Reduce each document's shingle set to a compact form for set similarity comparisons.

A shingle that is unique to one document counts towards its set size but not towards any
intersection. Shingles that occur in exactly the same documents, such as those of a copied passage,
are either all in an intersection or all absent from it. A set can therefore be reduced to its size
and a few *tokens*, each representing ``weight`` shingles, while preserving exact intersection sizes.

Texts are read once and never shuffled. Each block of texts emits each distinct shingle once, as
eight bytes, so even a shingle found in every document adds only one entry per block to its shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from panelmend.llm.arrays import (
    from_binary_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    segment_sums,
    iter_text_blocks,
    to_bytes,
    to_list_array,
)
from panelmend.llm.cluster import (
    Batches,
    get_parallelism,
    map_batches,
    map_groups,
    map_shards,
    get_shard_count,
    total_text_bytes,
    select_texts,
)
from panelmend.llm.words import Words

# A token's high bits store log2 of its document frequency, so tokens sort rarest first.
RARITY_SHIFT = 57

# Each shingle is packed with the id of its *document group* (the ``circles`` column): the documents
# in its block that contain it. The hash bits dropped to make room are those that select the shard.
_DOC_GROUP_BITS = 21
_DOC_GROUP_MASK = (1 << _DOC_GROUP_BITS) - 1

_BLOCK_DOCS_FIELD = (
    "roster array<struct<doc_id: long, n_shingles: long, circles: array<long>>>"
)


def build_reduced_sets(
    docs: DataFrame, width: int, percent: int, shard_bytes: int = 12_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_shared``, sorted ``tokens`` and ``weights`` per row.

    A document that shares less than ``percent`` of its shingles cannot be similar to any other, so
    it gets no tokens. Each task holds the shingles for ``shard_bytes`` of text at a time,
    regardless of corpus size.
    """
    shards = get_shard_count(
        total_text_bytes(select_texts(docs)),
        shard_bytes,
        at_least=get_parallelism(docs),
    )
    # Sort so that a retried task produces the same blocks regardless of input row order.
    texts_df = select_texts(docs, spark_partition_id().alias("partition"))
    routed_df = map_batches(
        texts_df.sortWithinPartitions("doc_id", "text"),
        partial(_route_shingles, width, shards),
        f"shard int, block long, shingles binary, holders binary, {_BLOCK_DOCS_FIELD}",
    )
    schema = f"block long, tokens binary, circles binary, weights binary, {_BLOCK_DOCS_FIELD}"
    return map_groups(
        map_shards(routed_df, shards, _assign_token_ids, schema),
        ["block"],
        partial(_aggregate_tokens, percent),
        "doc_id long, n_shingles long, n_shared long, tokens array<long>, weights array<long>",
    )


def _route_shingles(width: int, shards: int, batches: Batches) -> Batches:
    """For each block, emit one row per shard that receives shingles and one listing its documents."""
    for block_idx, block in enumerate(iter_text_blocks(batches)):
        shingles, doc_idx = _distinct_shingles(block["text"], width)
        offsets = runs(shingles)
        group_ids, groups_by_doc = _build_doc_groups(doc_idx, offsets, block.num_rows)
        shingles = shingles[offsets[:-1]]
        shard_ids = ((shingles >> 32) * shards) >> 32
        shard_offsets = np.append(runs(shard_ids), len(shard_ids))
        block_id = (block["partition"][0].as_py() << 32) + block_idx
        target_shards = np.append(
            shard_ids[shard_offsets[:-2]], mix64(np.array([block_id])) % shards
        )
        block_docs = pa.StructArray.from_arrays(
            [
                block["doc_id"],
                np.bincount(doc_idx, minlength=block.num_rows),
                groups_by_doc,
            ],
            ["doc_id", "n_shingles", "circles"],
        )
        yield pa.record_batch(
            {
                "shard": target_shards.astype(np.int32),
                "block": np.full(len(target_shards), block_id),
                "shingles": to_bytes(
                    (shingles << _DOC_GROUP_BITS) | np.uint64(group_ids), shard_offsets
                ),
                "holders": to_bytes(
                    np.diff(offsets).clip(max=0xFFFF).astype(np.uint16), shard_offsets
                ),
                "roster": to_list_array(
                    block_docs, np.pad([block.num_rows], (len(target_shards), 0))
                ),
            }
        )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, document index) pairs, sorted by shingle."""
    shingles, counts = Words.of(texts).shingles(width)
    for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        doc_shingles.sort()
    doc_idx = segment_ids(counts)
    unique_idx = runs(shingles, doc_idx)[:-1]
    order = unique_idx[np.argsort(shingles[unique_idx])]
    return shingles[order], doc_idx[order]


def _build_doc_groups(
    doc_idx: np.ndarray, offsets: np.ndarray, num_docs: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each shingle's document group id and each document's list of group ids.

    Every document also has a singleton group whose id is the document's index.
    """
    doc_counts = np.diff(offsets)
    group_ids = doc_idx[offsets[:-1]]
    shared_idx = np.flatnonzero(doc_counts > 1)
    containing_docs = doc_idx[
        concat_ranges(offsets[shared_idx], doc_counts[shared_idx])
    ]
    signatures = segment_sums(
        mix64(containing_docs), lengths_to_offsets(doc_counts[shared_idx])
    )
    _, first_idx, inverse = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    group_ids[shared_idx] = num_docs + inverse
    group_sizes = doc_counts[shared_idx[first_idx]]
    members = np.append(
        np.arange(num_docs),
        doc_idx[concat_ranges(offsets[shared_idx[first_idx]], group_sizes)],
    )
    member_groups = np.append(np.arange(num_docs), num_docs + segment_ids(group_sizes))
    return group_ids, to_list_array(
        member_groups[np.argsort(members)], lengths_to_offsets(np.bincount(members))
    )


def _assign_token_ids(rows: pa.Table) -> pa.Table:
    """Derive token ids for a shard's shared shingles from their document groups, emitted per block."""
    entries, offsets = from_binary_array(rows["shingles"], np.uint64)
    doc_counts, _ = from_binary_array(rows["holders"], np.uint16)
    order = np.argsort(entries)
    shingle_offsets = runs(entries[order] >> _DOC_GROUP_BITS)
    doc_freqs = segment_sums(doc_counts[order], shingle_offsets)
    block_counts = np.diff(shingle_offsets)
    order = order[np.repeat(doc_freqs > 1, block_counts)]
    doc_freqs, block_counts = doc_freqs[doc_freqs > 1], block_counts[doc_freqs > 1]

    row_idx = np.searchsorted(offsets, order, "right") - 1
    group_ids = entries[order] & _DOC_GROUP_MASK
    signatures = segment_sums(
        mix64(mix64(rows["block"].to_numpy())[row_idx] + group_ids),
        lengths_to_offsets(block_counts),
    )
    log_doc_freqs = np.log2(doc_freqs).astype(np.uint64)
    tokens = np.repeat(
        (log_doc_freqs << RARITY_SHIFT) | (signatures >> (64 - RARITY_SHIFT)),
        block_counts,
    )
    order = np.lexsort([group_ids, tokens, row_idx])
    run_offsets = runs(row_idx[order], tokens[order], group_ids[order])
    first_idx = order[run_offsets[:-1]]
    row_offsets = np.searchsorted(row_idx[first_idx], np.arange(rows.num_rows + 1))
    has_block_docs = np.diff(rows["roster"].combine_chunks().offsets) > 0
    return pa.table(
        {
            "block": rows["block"],
            "tokens": to_bytes(tokens[first_idx], row_offsets),
            "circles": to_bytes(group_ids[first_idx].astype(np.uint32), row_offsets),
            "weights": to_bytes(np.diff(run_offsets).astype(np.uint32), row_offsets),
            "roster": rows["roster"],
        }
    ).filter(has_block_docs | (np.diff(row_offsets) > 0))


def _aggregate_tokens(percent: int, rows: pa.Table) -> pa.Table:
    """Sum one block's token weights across shards and assign each group's tokens to its documents."""
    doc_ids, set_sizes, doc_groups = rows["roster"].combine_chunks().flatten().flatten()
    tokens, _ = from_binary_array(rows["tokens"], np.int64)
    group_ids, weights = (
        from_binary_array(rows[name], np.uint32)[0] for name in ("circles", "weights")
    )
    order = np.lexsort([tokens, group_ids])
    run_offsets = runs(group_ids[order], tokens[order])
    first_idx = order[run_offsets[:-1]]
    weights = segment_sums(weights[order], run_offsets)
    tokens, group_ids = tokens[first_idx], group_ids[first_idx]

    doc_groups, doc_offsets = from_list_array(doc_groups)
    starts, stops = (
        np.searchsorted(group_ids, doc_groups, side) for side in ("left", "right")
    )
    cum_weights = lengths_to_offsets(weights)
    doc_idx = segment_ids(np.diff(doc_offsets))
    shared_counts = segment_sums(cum_weights[stops] - cum_weights[starts], doc_offsets)
    counts = (stops - starts) * (100 * shared_counts >= percent * set_sizes.to_numpy())[
        doc_idx
    ]
    token_idx = concat_ranges(starts, counts)
    token_idx = token_idx[np.lexsort([tokens[token_idx], np.repeat(doc_idx, counts)])]
    offsets = lengths_to_offsets(counts)[doc_offsets]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": set_sizes,
            "n_shared": shared_counts,
            "tokens": to_list_array(tokens[token_idx], offsets),
            "weights": to_list_array(weights[token_idx], offsets),
        }
    )
