import math
import zlib
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmend.llm import queries
from panelmend.llm.arrays import from_varints, lengths_to_offsets, to_varints
from panelmend.llm.elias_fano import EliasFano
from panelmend.llm.language_model import NgramModel
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    words_of,
)

BEGIN, END = "\tbegin", "\tend"


def quantize_probability(probability):
    """Round to the nearest of 255 levels over 14 orders of magnitude, evenly spaced in sqrt(-log10(p))."""
    if not probability:
        return 0
    quantized = 10 ** (
        -14 * (round(254 * math.sqrt(-math.log10(probability) / 14)) / 254) ** 2
    )
    assert 0.9 < quantized / probability < 1.1
    return quantized


class ReferenceModel:
    """Dictionary-based n-gram model with the same smoothing and quantization as ``NgramModel``."""

    def __init__(self, texts, order, discount=0.75):
        self.order = order
        self.discount = discount
        self.counts = Counter()
        for text in texts:
            tokens = [BEGIN, *words_of(text), END]
            for length in range(1, order + 1):
                self.counts.update(zip(*[tokens[offset:] for offset in range(length)]))
        self.followers = Counter(
            ngram[:-1] for ngram in self.counts if ngram != (BEGIN,)
        )
        self.tokens = sum(len(words_of(text)) + 1 for text in texts)

    def probability(self, ngram):
        context = ngram[:-1]
        if not context:
            return (self.counts[ngram] + 1) / (self.tokens + self.followers[()] + 1)
        lower_order_prob = self.probability(ngram[1:])
        if not self.counts[context]:
            return lower_order_prob
        discounted_prob = (
            max(self.counts[ngram] - self.discount, 0) / self.counts[context]
        )
        backoff = self.discount * self.followers[context] / self.counts[context]
        return (
            quantize_probability(discounted_prob)
            + (backoff if len(context) == 1 else quantize_probability(backoff))
            * lower_order_prob
        )

    def describe(self, text):
        tokens = (BEGIN, *words_of(text), END)
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_scores_match(scores, reference_model, rows):
    actual = collect_rows(
        scores, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = in_order(
        (doc_id, *reference_model.describe(text)) for doc_id, text in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-6
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**52)),
    st.lists(st.integers(0, 2**53)),
)
def test_elias_fano_access_and_search_match_sorted_list(values, extra_targets):
    values.sort()
    sequence = EliasFano.of(np.array(values, np.int64))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [*values, *extra_targets, *[value + 1 for value in values]]
    indices, is_equal = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips(value_lists):
    values = np.array(sum(value_lists, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, value_lists)))
    decoded = from_varints(to_varints(values, offsets))
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


def test_elias_fano_has_low_space_overhead():
    sequence = EliasFano.of(
        np.cumsum(np.random.default_rng(0).integers(0, 64, 100_000))
    )
    assert 8 * sum(array.nbytes for array in vars(sequence).values()) < 100_000 * (
        5 + 3.6
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_edge_case_scores_match_reference_model(spark, tmp_path, order):
    # One word makes up a third of all tokens, so that its successors span several shards.
    skewed_rows = [
        (100 + seed, prose(seed).replace(" ", " hot ", 40)) for seed in range(900)
    ]
    train_rows = make_edge_case_rows()[::2] + skewed_rows
    eval_rows = make_edge_case_rows() + skewed_rows[:50]
    model_dir = str(tmp_path / "a model")
    model = NgramModel.train(
        create_documents_df(spark, train_rows),
        model_dir,
        order=order,
        shard_bytes=40_000,
    )
    assert len({word for word, _ in model.bounds}) < len(model.bounds) - 1
    assert len(list(Path(model_dir).glob("*.arrow"))) == len(model.bounds)
    reference_model = ReferenceModel([text for _, text in train_rows], order)
    assert (model.tokens, model.vocabulary) == (
        reference_model.tokens,
        reference_model.followers[()],
    )
    loaded_model = NgramModel.load(spark, model_dir)
    assert_scores_match(
        loaded_model.score(create_documents_df(spark, eval_rows)),
        reference_model,
        eval_rows,
    )


def test_model_trained_on_empty_input_scores_zero(spark):
    model = NgramModel.train(create_documents_df(spark, []))
    assert collect_rows(
        model.score(create_documents_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_bigram_model_outperforms_unigram_on_held_out_documents(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], order=2
    )
    scores = queries.ngram_scores(spark, sample_dir).toArrow()
    assert_scores_match(scores, reference_model, rows)
    assert dict(collect_rows(scores, "doc_id", "held_out")) == is_held_out
    assert set(collect_rows(scores, "train_tokens")) == {(reference_model.tokens,)}
    held_out_scores = scores.filter(scores["held_out"])
    assert np.sum(held_out_scores["score"].to_numpy()) > np.sum(
        held_out_scores["base_score"].to_numpy()
    )
