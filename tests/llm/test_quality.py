import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from panelmend.llm import quality, queries
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_prose(seed):
    """Generate low-quality test text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:1] * 60)][
        seed % 3
    ]


HIGH_QUALITY_ROWS = [
    (doc_id, prose(doc_id, 40 + doc_id % 50)) for doc_id in range(100, 220)
]
LOW_QUALITY_ROWS = [
    (doc_id, make_corrupted_prose(doc_id)) for doc_id in range(300, 340)
]


@pytest.fixture(scope="module")
def measured(spark):
    return quality.extract_features(
        create_documents_df(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    )


def get_accepted_ids(model, docs):
    return {doc_id for (doc_id,) in collect_rows(model.accepted(docs), "doc_id")}


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    scored_rows = collect_rows(queries.quality_scores(spark, sample_dir))
    labels = dict(read_sample_rows(sample_dir, "labels", ["doc_id", "quality"]))
    assert [row[0] for row in scored_rows] == [
        row[0] for row in read_sample_rows(sample_dir)
    ]
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label in (0, 1):
        predictions = [
            row[3] for row in scored_rows if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.9


def test_model_fit_on_pairwise_preferences_supports_quantile_thresholds(
    spark, measured
):
    pairs = [
        (winner[0], loser[0])
        for winner, loser in zip(HIGH_QUALITY_ROWS, LOW_QUALITY_ROWS[:20] * 3)
    ] + [(None, 300), (7, 301)]
    preferences_df = spark.createDataFrame(pairs, "winner int, loser int")
    model = quality.QualityModel.fit(measured, preferences_df)
    docs = create_documents_df(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    assert get_accepted_ids(model.rejecting(measured, 0.25), docs) == {
        row[0] for row in HIGH_QUALITY_ROWS
    }
    assert len(get_accepted_ids(model.rejecting(measured, 0.5), docs)) == pytest.approx(
        80, abs=3
    )


def test_ignores_invalid_labels_and_scores_edge_case_rows(spark, measured):
    valid_labels = [(row[0], 1) for row in HIGH_QUALITY_ROWS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[::2]
    ]
    invalid_labels = [
        valid_labels[0],
        (None, 0),
        (101, None),
        (103, 7),
        (105, 0),
        (105, 1),
        (999, 0),
    ]
    model = quality.fit_from_labels(
        measured, spark.createDataFrame(valid_labels + invalid_labels, LABELS_SCHEMA)
    )
    docs = create_documents_df(
        spark, make_edge_case_rows() + HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
    )
    accepted_df = model.accepted(docs)
    texts = [text for (text,) in collect_rows(accepted_df, "text")]
    assert accepted_df.columns == docs.columns and all(map(words_of, texts))
    assert {text for _, text in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS} & {*texts} == {
        text for _, text in HIGH_QUALITY_ROWS
    }
    assert texts.count(prose(11)) == 2 and prose(51) in texts


def test_pair_sampling_respects_max_pairs(spark):
    labels_df = spark.range(3000).select(
        col("id").alias("doc_id"), expr("id % 2 AS quality")
    )
    pairs = collect_rows(quality.sample_training_pairs(labels_df, max_pairs=100))
    assert 90 <= len(pairs) <= 100
    assert {(winner % 2, loser % 2) for winner, loser in pairs} == {(1, 0)}


@pytest.mark.parametrize("labels", [[], [(100, 0), (101, 0)]])
def test_accepts_all_non_blank_texts_when_a_label_class_is_missing(
    spark, measured, labels
):
    model = quality.fit_from_labels(
        measured, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert get_accepted_ids(
        model, create_documents_df(spark, [(1, None), (2, " "), LOW_QUALITY_ROWS[0]])
    ) == {300}
    assert get_accepted_ids(model, create_documents_df(spark, [])) == set()
