from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from panelmend.llm import queries, sentence_pieces
from panelmend.llm.vocabulary import resolve_vocabulary_path
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    in_order,
    make_edge_case_rows,
    read_sample_rows,
)

MODEL_PATH = resolve_vocabulary_path(None, sentence_pieces.DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)

PIECES = st.integers(0, REFERENCE_TOKENIZER.get_piece_size() - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
REPEATED_CHARS = st.builds(
    str.__mul__, st.sampled_from(" ▁-=a.*\n"), st.integers(1, 40)
)
TEXTS = st.lists(PIECES | REPEATED_CHARS | st.text(max_size=3), max_size=12).map(
    "".join
)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_table_encoding_matches_reference_tokenizer(texts):
    encoded = sentence_pieces.piece_model(MODEL_PATH).encode(pa.array(texts))
    assert encoded.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0)), min_size=1
    )
)
def test_decoding_matches_reference_tokenizer(id_lists):
    id_lists = [
        *id_lists,
        *[
            [REFERENCE_TOKENIZER.bos_id(), *ids, REFERENCE_TOKENIZER.eos_id()]
            for ids in id_lists
        ],
    ]
    decoded = sentence_pieces.piece_model(MODEL_PATH).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_edge_case_round_trip_matches_reference_tokenizer(spark):
    encoded_df = sentence_pieces.encode(
        create_documents_df(spark, make_edge_case_rows())
    )
    expected_ids = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_rows(encoded_df) == in_order(expected_ids)
    expected_texts = [
        (doc_id, REFERENCE_TOKENIZER.decode(ids)) for doc_id, ids in expected_ids
    ]
    assert collect_rows(sentence_pieces.decode(encoded_df)) == in_order(expected_texts)


def test_null_token_ids_and_empty_input_produce_no_text(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 272])], "doc_id long, ids array<int>"
    )
    assert collect_rows(sentence_pieces.decode(encoded_df)) == [(1, ""), (2, "the")]
    assert (
        sentence_pieces.encode(create_documents_df(spark, []), decoded=True).collect()
        == []
    )


def test_sample_document_digests_match_reference_tokenizer(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = REFERENCE_TOKENIZER.encode(text)
        digest_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        digests = [sha256(value.encode()).hexdigest() for value in digest_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_rows(queries.sentence_piece_round_trip(spark, sample_dir)) == expected
    )
