"""Find near-duplicate embeddings with an HNSW graph per shard.

Identical vectors are deduplicated first. The distinct vectors of each label are hash-partitioned
into shards of bounded size, and each shard's graph is written to the shared folder. Every shard is
then queried with its own vectors and those of all later shards of its label, covering every pair.
Each search task checks a sample of its queries against brute force and doubles the beam width until
it meets the target recall. It verifies candidates in double precision and returns counts and a
spanning forest instead of pairs, so output stays linear in the size of a near-duplicate cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from panelmend.llm.array_files import load_arrays, save_arrays
from panelmend.llm.arrays import from_list_array, mix64
from panelmend.llm.cluster import (
    Batches,
    map_batches,
    map_groups,
    salted_join,
    stored,
    get_task_count,
)
from panelmend.llm.components import with_component_id
from panelmend.llm.hnsw import BATCH_SIZE, DEGREE, Hnsw
from panelmend.sinks.table import resolve_output_folder

# Blocking key: vectors are only compared if they match on these columns.
_VECTOR_SPACE_KEY = ["label", "dimensions"]

# Metadata for each distinct vector: its row id, its smallest vec_id and its occurrence count.
_IDENTITY_COLUMNS = ["row", "first_id", "copies"]


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Vectors match at a similarity of at least ``cosine``.

    The beam width starts at ``beam`` and doubles until a sample of ``audit_queries`` queries, plus
    as many of the shard's own vectors, reaches the target ``recall``.
    """

    cosine: float = 0.93
    recall: float = 0.99
    beam: int = 64
    audit_queries: int = 256


def find_near_duplicates(
    embeddings: DataFrame,
    search: SearchConfig = SearchConfig(),
    *,
    shard_vectors: int = 16_384,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Reads ``vec_id``, ``embedding`` and ``label``. Rows are compared only if they have the same label
    and vector dimension. A row has no matches if its id, label or vector is null, or if the vector
    is all zeros or contains a null or non-finite value. Rows with a null id get a null component and
    are kept. Duplicate rows match each other and share the component of their id.
    """
    input_df = embeddings.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    is_valid = expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(double(x)) < double('inf'))"""
    ).eqNullSafe(True)
    valid_df = input_df.where(is_valid)
    distinct_df = valid_df.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = stored(
        distinct_df.withColumn("row", monotonically_increasing_id()), "vectors"
    )
    matches = stored(
        _search_shards(_build_shards(distinct_df, search, shard_vectors), search),
        "found",
    )
    members = salted_join(
        valid_df, distinct_df, ["label", "vector"], spread_by="vec_id"
    )
    members = stored(members.drop("label", "vector"), "members")
    edges = members.select("vec_id", "first_id").union(
        matches.select("first_id", explode("linked_ids"))
    )
    match_counts = stored(
        matches.groupBy("row").agg(F.sum("n_links").alias("others")), "link-counts"
    )
    link_counts = (
        salted_join(members, match_counts, ["row"], spread_by="vec_id", how="left")
        .selectExpr("vec_id", "copies - 1 + coalesce(others, 0) AS n_links")
        .union(input_df.where(~is_valid).selectExpr("vec_id", "0L"))
    )
    return with_component_id(link_counts, "vec_id", edges).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _build_shards(
    distinct_df: DataFrame, search: SearchConfig, shard_vectors: int
) -> DataFrame:
    """Build an index ``file`` per ``space`` and ``shard``; a space's id is its smallest row id."""
    vectors = distinct_df.withColumn("dimensions", size("vector"))
    spaces = vectors.groupBy(_VECTOR_SPACE_KEY).agg(
        F.min("row").alias("space"), ceil(count("*") / shard_vectors).alias("shards")
    )
    spaces = stored(spaces, "spaces")
    shard = pmod(xxhash64("vector"), "shards").alias("shard")
    joined_df = salted_join(vectors, spaces, _VECTOR_SPACE_KEY, spread_by="row")
    sharded_df = joined_df.select("space", shard, *_IDENTITY_COLUMNS, "vector")
    # Graph building is expensive relative to data size, so Spark must not coalesce these partitions.
    num_shards = spaces.agg(F.sum("shards")).first()[0] or 0
    num_tasks = get_task_count(min(num_shards, distinct_df.count() // BATCH_SIZE))
    folder = resolve_output_folder(distinct_df.sparkSession, None, "graphs")
    build_fn = partial(_build_shard_index, folder.uri(), search.cosine)
    sharded_df = sharded_df.repartitionByRange(num_tasks, "space", "shard")
    schema = "space long, shard long, size long, file string"
    return stored(
        map_groups(sharded_df, ["space", "shard"], build_fn, schema), "shards"
    )


def _search_shards(shards: DataFrame, search: SearchConfig) -> DataFrame:
    """Search each shard pair, returning ``n_links`` and ``linked_ids`` per matched ``row``."""
    query_shards = shards.selectExpr(
        "space", "explode(sequence(0, shard)) AS shard", "file AS query_file"
    )
    shard_pairs = shards.join(query_shards, ["space", "shard"])
    num_pairs, num_vectors = shard_pairs.agg(count("*"), F.sum("size")).first()
    num_tasks = get_task_count(min(num_pairs, (num_vectors or 0) // BATCH_SIZE))
    return map_batches(
        shard_pairs.select("file", "query_file").repartitionByRange(
            num_tasks, "file", "query_file"
        ),
        partial(_search, search),
        "row long, first_id long, n_links long, linked_ids array<long>",
    )


def _build_shard_index(folder: str, cosine: float, shard: pa.Table) -> pa.Table:
    shard = shard.take(np.lexsort([shard["row"], mix64(shard["first_id"].to_numpy())]))
    vectors = from_list_array(shard["vector"])[0].reshape(shard.num_rows, -1)
    graph = Hnsw.build(_l2_normalize(vectors), cosine)
    arrays = {name: shard[name].to_numpy() for name in _IDENTITY_COLUMNS}
    arrays |= {"vectors": vectors.ravel(), "host": graph.host, "spread": graph.spread}
    arrays |= {
        f"layer_{level}": adjacency.ravel()
        for level, adjacency in enumerate(graph.layers)
    }
    metadata = {"size": [shard.num_rows], "file": [save_arrays(folder, arrays)]}
    return pa.table(
        {"space": shard["space"][:1], "shard": shard["shard"][:1]} | metadata
    )


class Shard:
    """A shard loaded from storage: row metadata, double-precision unit vectors and HNSW graph."""

    def __init__(self, file: str) -> None:
        arrays = load_arrays(file)
        self.rows = arrays["row"]
        self.ids = arrays["first_id"]
        self.copies = arrays["copies"]
        self.vectors = _l2_normalize(arrays["vectors"].reshape(len(self.rows), -1))
        layers = [
            arrays[name].reshape(-1, 2 * DEGREE) for name in arrays if "layer" in name
        ]
        self.graph = Hnsw(
            np.float32(self.vectors), layers, arrays["host"], arrays["spread"]
        )


def tune_beam_width(graph: Hnsw, queries: np.ndarray, search: SearchConfig) -> int:
    """Double the beam width until a sample meets the target recall against brute force.

    The sample includes the graph's own vectors, so that it always has true matches.
    """
    sample = np.vstack(
        [queries[-search.audit_queries :], graph.vectors[-search.audit_queries :]]
    )
    ground_truth = sample @ graph.vectors.T >= search.cosine
    sample = sample[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]
    beam_width = search.beam
    while len(sample) and beam_width < len(graph.vectors):
        true_positives = (
            graph.candidates(sample, search.cosine, beam_width) & ground_truth
        )
        if (
            np.mean(true_positives.sum(axis=1) / ground_truth.sum(axis=1))
            >= search.recall
        ):
            break
        beam_width *= 2
    return beam_width


def _search(search: SearchConfig, batches: Batches) -> Batches:
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        index_shard = Shard(pair["file"])
        query_shard = (
            index_shard
            if pair["query_file"] == pair["file"]
            else Shard(pair["query_file"])
        )
        index_link_counts = np.zeros(len(index_shard.rows), np.int64)
        components = np.arange(len(index_shard.rows))
        query_link_counts = np.zeros(len(query_shard.rows), np.int64)
        linked_ids = [[]] * len(query_shard.rows)
        for query_row, matches in _iter_matches(index_shard, query_shard, search):
            query_link_counts[query_row] = index_shard.copies[matches].sum()
            index_link_counts[matches] += query_shard.copies[query_row]
            roots = np.unique(components[matches])
            linked_ids[query_row] = index_shard.ids[roots].tolist()
            roots_to_merge = (
                [*roots[1:], query_row] if query_shard is index_shard else roots[1:]
            )
            if len(roots_to_merge):
                components[np.isin(components, roots_to_merge)] = roots[0]
        yield _linked_rows(query_shard, query_link_counts, linked_ids)
        yield _linked_rows(index_shard, index_link_counts, [[]] * len(index_shard.rows))


def _iter_matches(
    index_shard: Shard, query_shard: Shard, search: SearchConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched query row and its verified matches; a self-join only matches earlier rows."""
    beam_width = tune_beam_width(index_shard.graph, query_shard.vectors, search)
    for start in range(0, len(query_shard.rows), BATCH_SIZE):
        queries = query_shard.vectors[start : start + BATCH_SIZE]
        for query_row, is_candidate in enumerate(
            index_shard.graph.candidates(queries, search.cosine, beam_width), start
        ):
            candidates = np.flatnonzero(
                is_candidate[:query_row] if query_shard is index_shard else is_candidate
            )
            matches = candidates[
                index_shard.vectors[candidates] @ query_shard.vectors[query_row]
                >= search.cosine
            ]
            if len(matches):
                yield query_row, matches


def _linked_rows(
    shard: Shard, n_links: np.ndarray, linked_ids: list[list[int]]
) -> pa.RecordBatch:
    columns = {"row": shard.rows, "first_id": shard.ids, "n_links": n_links}
    columns["linked_ids"] = pa.array(linked_ids, pa.list_(pa.int64()))
    return pa.record_batch(columns).filter(n_links > 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
