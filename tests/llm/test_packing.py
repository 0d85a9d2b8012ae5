import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelmend.llm import packing, queries
from panelmend.llm.bin_search import best_fit_decreasing, improve_packing
from panelmend.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe, byte_bpe
from panelmend.llm.vocabulary import CachedWordEncoder, resolve_vocabulary_path
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)

VOCABULARY_PATH = resolve_vocabulary_path(None, DEFAULT_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "'s",
    "'",
    "a",
    "é",
    "1",
    "!",
    "🙂",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2)
).map("".join)


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_contiguous_sequences(packed, capacity):
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed, "sequence_id", "offset", "length"
    ):
        pieces_by_sequence[sequence_id].append((offset, length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(pieces_by_sequence)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert byte_bpe(VOCABULARY_PATH).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_vocabulary_path(None, "word_bpe_49k.json"))


def test_encoding_is_correct_after_cache_eviction():
    def encode_as_lengths(words):
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encoder = CachedWordEncoder(
        lambda content, _: content == ord(" "), encode_as_lengths, capacity=200
    )
    for text in map(prose, range(5)):
        assert sum(encoder.encode(pa.array([text]))[0].as_py()) == len(text)


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    bins = best_fit_decreasing(lengths, 10)
    assert (len(bins), len(improve_packing(bins, lengths, 10))) == (3, 2)


def test_local_search_recovers_most_wasted_capacity_for_medium_lengths():
    lengths = random.Random(0).choices(range(400, 1000), k=3000)
    bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert (
        len(improve_packing(bins, lengths, 2048)) - lower_bound
        < (len(bins) - lower_bound) / 2
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_preserves_items_and_reaches_local_optimum(lengths):
    bins = improve_packing([[item] for item in range(len(lengths))], lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    lengths_by_bin = [[lengths[item] for item in items] for items in bins]
    assert all(sum(bin_lengths) <= 30 for bin_lengths in lengths_by_bin)
    improving_swaps = [
        (target_bin, source_bin)
        for target_bin, source_bin in permutations(lengths_by_bin, 2)
        for num_outgoing, num_incoming in ((0, 1), (1, 1), (1, 2), (2, 1))
        for outgoing in combinations(target_bin, num_outgoing)
        for incoming in combinations(source_bin, num_incoming)
        if max(sum(target_bin), sum(source_bin))
        < sum(target_bin) + sum(incoming) - sum(outgoing)
        <= 30
    ]
    assert not improving_swaps or len(bins) == math.ceil(sum(lengths) / 30)


def test_edge_case_rows_are_packed_losslessly_across_pools(spark):
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, make_edge_case_rows()), capacity=128
    )
    packed_df = packing.pack(pieces_df, capacity=128, pool_pieces=200)
    assert collect_rows(packed_df, *pieces_df.columns) == in_order(
        reference_chunks(make_edge_case_rows(), 128)
    )
    ids_by_sequence = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_contiguous_sequences(packed_df, 128) == len(ids_by_sequence)
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert ids_by_sequence[sequence_id][4 * offset :].startswith(ids)


def test_sample_documents_pack_within_one_sequence_of_lower_bound(spark, sample_dir):
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_chunks(read_sample_rows(sample_dir), 2048)
    ]
    packed = queries.packed_sequences(spark, sample_dir).toArrow()
    assert (
        collect_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lower_bound = math.ceil(sum(row[3] for row in expected) / 2048)
    assert count_contiguous_sequences(packed, 2048) <= lower_bound + 1


def test_empty_input_produces_no_sequences(spark):
    assert queries.build_packing_plan(create_documents_df(spark, [])).collect() == []
