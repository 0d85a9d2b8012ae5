import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelmend.llm import queries
from panelmend.llm.components import connected_components
from panelmend.llm.jaccard_join import find_similar_components
from panelmend.llm.token_groups import TokenGroupMatrix
from tests.helpers import assert_tables_equal, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    in_order,
    make_edge_case_rows,
    prose,
    run_statement_on_table,
    words_of,
)
from tests.llm.graphs import find_connected_components


def reference_components(rows, width, percent):
    shingle_sets = []
    for doc_id, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + width]) for start in starts})
        )
    component_ids = find_connected_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id)
        and (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    )
    return in_order(
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    )


def families(rng):
    """Generate near-duplicate texts through small edits, so that many pairs are near the threshold."""
    texts = [prose(seed, rng.choice([12, 60, 120])).split() for seed in range(100, 112)]
    while len(texts) < 500:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = rng.choice(
                [[], ["new"], prose(0, 7).split()]
            )
        texts.append(words)
    return list(zip(rng.sample(range(100, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "percent", "shelf_tokens"), [(5, 80, 1500), (2, 65, 100_000)]
)
def test_components_match_brute_force(spark, width, percent, shelf_tokens):
    rows = [
        *make_edge_case_rows(),
        *families(random.Random(width)),
        (70, "ONE"),
        (71, prose(51)),
    ]
    result_df = find_similar_components(
        create_documents_df(spark, rows),
        width=width,
        percent=percent,
        shelf_tokens=shelf_tokens,
    )
    assert collect_rows(result_df) == reference_components(rows, width, percent)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (doc_id, " ".join(words[: size + 4]))
        for doc_id, size in enumerate([125, 100, 80, 63])
    ]
    result_df = find_similar_components(create_documents_df(spark, rows))
    assert collect_rows(result_df) == [(0, 125, 0), (1, 100, 0), (2, 80, 0), (3, 63, 3)]


def test_groups_are_filtered_by_token_union_and_verified_by_members():
    token_sets = [[1, 2, 3, 8, 9], [3, 4, 5, 6, 7], [1, 2, 3, 4], [1, 2, 3, 9]]
    members = {
        "group": [10, 10, 20, 30],
        "tokens": token_sets,
        "n_shingles": list(map(len, token_sets)),
    }
    matrix = TokenGroupMatrix(pa.table(members), percent=80)
    query = np.array([1, 2, 3, 4, 5]), np.ones(5, int), 5
    candidates = matrix.qualifying(*query)
    assert matrix.groups[candidates].tolist() == [10, 20]
    assert matrix.groups[matrix.linked(candidates, *query)].tolist() == [20]


def test_path_and_star_graphs_resolve_to_smallest_node(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(500, leaf) for leaf in range(100, 300)],
    ]
    edges_df = spark.createDataFrame(
        [*edges, edges[0], (7, 7), (None, 900)], "a long, b long"
    )
    expected = [
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    ]
    assert collect_rows(connected_components(edges_df)) == sorted(expected)


def test_empty_input_has_no_components(spark):
    assert find_similar_components(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_statement_on_table("jaccard_components", "documents", sample_dir)
    assert_tables_equal(queries.jaccard_components(spark, sample_dir), expected)
