"""Test that results stay complete when large duplicate groups use salted, non-broadcast joins."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from panelmend.llm import cluster, warc
from panelmend.llm.embedding_dedup import find_near_duplicates
from panelmend.llm.exact_dedup import HashIndex
from panelmend.llm.jaccard_join import find_similar_components
from panelmend.operators.skew import HOT_ROWS_SETTING
from tests.helpers import collect_rows, settings
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tests.llm.test_jaccard_join import families, reference_components

FORCE_SKEW_CONF = {HOT_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def large_groups(spark, monkeypatch):
    monkeypatch.setattr(cluster, "_BROADCAST_BYTES", 0)
    with settings(spark, FORCE_SKEW_CONF):
        yield


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = cluster.salted_join(
            skewed_df, skewed_df.select("key").distinct(), ["key"], spread_by="id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 4


def test_large_near_duplicate_cluster_matches_reference_components(spark):
    near_duplicates = [(20_000 + i, f"{prose(7)} end{i % 90}") for i in range(260)]
    rows = [*make_edge_case_rows(), *families(random.Random(1)), *near_duplicates]
    result_df = find_similar_components(
        create_documents_df(spark, rows), shelf_tokens=20_000
    )
    assert collect_rows(result_df) == reference_components(rows, width=5, percent=80)


def test_many_equal_vectors_with_same_label_all_match(spark):
    # 0.0 and -0.0 compare equal, so they must get the same salts.
    duplicate_rows = [
        (vec_id, [1.0, *[[0.0, -0.0][vec_id % 2]] * 63], 1) for vec_id in range(30)
    ]
    orthogonal_rows = [
        (100 + axis, np.eye(64)[axis].tolist(), 1) for axis in range(1, 61)
    ]
    embeddings_df = spark.createDataFrame(
        duplicate_rows + orthogonal_rows,
        "vec_id long, embedding array<float>, label int",
    )
    assert collect_rows(find_near_duplicates(embeddings_df)) == [
        *[(vec_id, 29, 0, vec_id == 0) for vec_id, _, _ in duplicate_rows],
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in orthogonal_rows],
    ]


def test_revisit_records_of_hot_page_refer_to_last_copy(spark):
    rows = [
        (page_id, None, prose(page_id % 3 and page_id, 400)) for page_id in range(90)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    records_df = warc.resolve_revisits(
        warc.read_archives(warc.write_archives(pages_df))
    )
    assert collect_rows(records_df, "page_id", "refers_to", "payload", "error") == [
        (page_id, None if page_id % 3 or page_id == 87 else 87, html.encode(), None)
        for page_id, _, html in rows
    ]


def test_lookup_matches_every_probe_for_hot_text(spark):
    index = HashIndex.build(
        create_documents_df(spark, [(doc_id, prose(doc_id)) for doc_id in range(20)])
    )
    probes = [
        (doc_id, prose(doc_id if doc_id % 3 else 4)) for doc_id in range(100, 190)
    ]
    result_df = index.look_up(create_documents_df(spark, probes))
    assert collect_rows(result_df) == [(doc_id, 4) for doc_id in range(102, 190, 3)]
