"""Test that shards stay small and results are unchanged when there are more shards than tasks."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from panelmend.llm import cluster, packing
from panelmend.llm.shared_shingles import build_reduced_sets
from tests.helpers import collect_rows
from tests.llm.corpus import create_documents_df, prose, words_of


@pytest.fixture
def three_tasks(monkeypatch):
    monkeypatch.setattr(cluster, "MAX_TASKS", 3)


def test_task_processes_one_shard_at_a_time(spark, three_tasks):
    num_shards = cluster.get_shard_count(120, per_shard=10)
    df = spark.range(120).selectExpr(f"int(id % {num_shards}) AS shard")
    shard_sizes_df = cluster.map_shards(
        df, num_shards, lambda shard: pa.table({"n": [len(shard)]}), "n long"
    )
    shard_counts = Counter(
        collect_rows(shard_sizes_df.select(spark_partition_id(), "n"))
    )
    assert shard_counts == {(0, 10): 4, (1, 10): 4, (2, 10): 4}


def test_overlaps_are_exact_when_most_shards_receive_no_data_from_a_block(
    spark, three_tasks
):
    texts = [f"{prose(i % 4, 12)} {prose(10 + i % 3, 9)}" for i in range(10)]
    docs = create_documents_df(spark, list(enumerate(texts))).union(
        create_documents_df(spark, [(10, None), (11, "")])
    )
    reduced_sets = sorted(
        build_reduced_sets(docs, width=2, percent=1, shard_bytes=1).collect()
    )
    reference_sets = [
        set(zip(words, words[1:])) for words in map(words_of, [*texts, None, ""])
    ]
    assert [row.n_shingles for row in reduced_sets] == list(map(len, reference_sets))
    for left, right in combinations(reduced_sets, 2):
        shared_weights = [
            weight
            for token, weight in zip(left.tokens, left.weights)
            if token in right.tokens
        ]
        assert sum(shared_weights) == len(
            reference_sets[left.doc_id] & reference_sets[right.doc_id]
        )


def test_packing_is_independent_of_task_count(spark, monkeypatch):
    lengths = random.Random(0).choices(range(1, 101), k=400)
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    )
    expected = collect_rows(packing.pack(pieces_df, capacity=100, pool_pieces=40))
    monkeypatch.setattr(cluster, "MAX_TASKS", 3)
    assert (
        collect_rows(packing.pack(pieces_df, capacity=100, pool_pieces=40)) == expected
    )
