"""Pack documents into fixed-length training sequences, splitting only those that are too long.

``split_into_pieces`` tokenizes and splits documents, ``pack`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates the token ids. Dropping ``ids`` before ``pack`` computes only
the packing plan, at a cost of a few bytes per document.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from panelmend.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_text_blocks,
    to_bytes,
)
from panelmend.llm.bin_search import best_fit_decreasing, improve_packing
from panelmend.llm.byte_bpe import DEFAULT_VOCABULARY, byte_bpe
from panelmend.llm.cluster import (
    Batches,
    map_batches,
    map_shards,
    get_shard_count,
    stored,
    select_texts,
)
from panelmend.llm.vocabulary import resolve_vocabulary_path

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    docs: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit) per piece.

    Each text is tokenized and ``end_id`` is appended, so a null or empty text has length 1. A
    document longer than ``capacity`` is split into full pieces, with the remainder as piece 0.
    Every row is treated as a document, even if its id is null or duplicated.
    """
    path = resolve_vocabulary_path(tokenizer_file, DEFAULT_VOCABULARY)
    return map_batches(
        select_texts(docs),
        partial(_split_batches, path, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 16_384
) -> DataFrame:
    """Bin-pack ``pieces`` into few sequences, adding each piece's ``sequence_id`` and ``offset``.

    Pieces are hash partitioned into pools of about ``pool_pieces``, so each pool reflects the
    corpus's length distribution however the input is sorted or skewed. A task packs a pool with
    best-fit decreasing, then eliminates bins by local search. Only ``length`` is read; it must be
    between 1 and ``capacity``. Other columns pass through, except that existing ``sequence_id``
    and ``offset`` columns are replaced.
    """
    payload = pieces.drop("sequence_id", "offset")
    numbered = stored(
        payload.select(
            monotonically_increasing_id().alias("row"),
            "length",
            struct("*").alias("piece"),
        ),
        "pieces",
    )
    n_pools = get_shard_count(numbered.count(), pool_pieces)
    sharded = numbered.withColumn(
        "shard", pmod(xxhash64("row"), lit(n_pools)).cast("int")
    )
    schema = f"{numbered.select('piece').schema.toDDL()}, sequence_id long, offset long"
    packed = map_shards(sharded, n_pools, partial(_pack_pool, capacity), schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``length``, ``doc_ids``, ``offsets`` and ``ids`` per sequence."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _split_batches(path: str, capacity: int, end_id: int, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        ids, offsets = from_list_array(byte_bpe(path).encode(block["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_index = segment_ids(n_pieces)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_bytes(ids.astype("<u4"), lengths_to_offsets(lengths)),
            }
        )


def _pack_pool(capacity: int, pool: pa.Table) -> pa.Table:
    # Sort so that a retried task produces the same sequences regardless of input row order.
    pool = pool.sort_by("row")
    lengths = pool["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    bins = improve_packing(
        best_fit_decreasing(lengths.tolist(), capacity), lengths.tolist(), capacity
    )
    order = np.fromiter(chain.from_iterable(bins), np.int64)
    pieces_per_bin = np.array([len(items) for items in bins])
    starts = lengths_to_offsets(lengths[order])
    bin_index = segment_ids(pieces_per_bin)
    return pa.table(
        {
            "piece": pool["piece"].take(order),
            "sequence_id": (pool["shard"][0].as_py() << 32) + bin_index,
            "offset": starts[:-1]
            - starts[lengths_to_offsets(pieces_per_bin)][bin_index],
        }
    )
