import math

import numpy as np
import pyarrow as pa

from panelmend.llm import queries
from panelmend.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    find_near_duplicates,
)
from panelmend.llm.hnsw import Hnsw
from tests.helpers import collect_rows
from tests.llm.corpus import (
    in_order,
    read_sample_rows,
    create_df,
    add_conflicting_columns,
)
from tests.llm.graphs import find_connected_components

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, pa.schema(COLUMNS)))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(rng):
    """Generate isolated vectors, near-threshold pairs, loose and tight clusters, and exact duplicates."""
    base_vectors = rng.normal(size=(1200, 32))
    centres = [
        base_vectors[:400],
        base_vectors[[400] * 200],
        base_vectors[[401] * 700],
        base_vectors[[402] * 100],
    ]
    noisy_vectors = [
        centre + rng.normal(size=centre.shape) * noise
        for centre, noise in zip(centres, (0.38, 0.3, 0.05, 0))
    ]
    return rng.permutation(np.vstack([base_vectors, *noisy_vectors])).astype(np.float32)


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = normalize_vectors(vectors.astype(float))
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    component_ids = find_connected_components(
        ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return sorted(
        (
            vec_id,
            degree,
            component_ids.get(vec_id, vec_id),
            component_ids.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


def test_cross_shard_search_has_high_recall_and_no_false_positives(spark):
    vectors = make_clustered_vectors(np.random.default_rng(0))
    rows = [
        (vec_id, vector.tolist(), vec_id % 5 // 4)
        for vec_id, vector in enumerate(vectors)
    ]
    actual = np.array(
        collect_rows(
            find_near_duplicates(create_embeddings_df(spark, rows), shard_vectors=700)
        )
    )
    expected = np.array(brute_force_dedup(rows))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()
    assert actual[:, 1].sum() >= 0.999 * expected[:, 1].sum()
    assert (actual == expected).all(axis=1).mean() >= 0.99


def test_beam_width_increases_until_recall_target_is_met():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    query_vectors = normalize_vectors(
        vectors[:1000] + rng.normal(size=(1000, 64)) * 0.03
    )
    graph = Hnsw.build(vectors, 0.93)
    beam_width = tune_beam_width(graph, query_vectors, SearchConfig(beam=1))
    narrow_candidates, tuned_candidates = (
        graph.candidates(query_vectors, 0.93, width) for width in (1, beam_width)
    )
    assert len(graph.layers) == 3 and beam_width <= 128
    assert (
        narrow_candidates.diagonal().mean() < 0.98 <= tuned_candidates.diagonal().mean()
    )
    assert tuned_candidates.sum() <= len(query_vectors)


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    invalid_rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows = [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (4, [1.0], 1),
    ]
    matched_rows = [
        (5, [3e38, 0.0], 1),
        (6, [1.0, 0.1], 1),
        (6, [1.0, 0.1], 1),
        (7, [1e-40, 5e-41], 1),
    ]
    result_df = find_near_duplicates(
        create_embeddings_df(
            spark,
            [*invalid_rows, *unmatched_rows, *matched_rows, (None, [1.0, 0.0], 1)],
        )
    )
    assert collect_rows(result_df) == in_order(
        [(row[0], 0, row[0], True) for row in invalid_rows + unmatched_rows]
        + [(5, 2, 5, True), (6, 3, 5, False), (6, 3, 5, False), (7, 2, 5, False)]
        + [(None, 0, None, True)]
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_near_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_sample_rows(sample_dir, "embeddings", COLUMNS))
    assert collect_rows(queries.embedding_duplicates(spark, sample_dir)) == expected
