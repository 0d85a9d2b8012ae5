"""Build a token-group matrix for one partition of documents and use it to link similar groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelmend.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from panelmend.llm.cluster import Batches

_LINK_COLUMNS = ["member", "leader"]


def is_similar(overlap, left_size, right_size, percent: int):
    """Return whether Jaccard similarity is at least ``percent``, for scalars, arrays or columns."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


class TokenGroupMatrix:
    """An inverted index from tokens to groups, plus the member sets for verifying candidates."""

    def __init__(self, members: pa.Table, percent: int) -> None:
        tokens, self._offsets = from_list_array(members["tokens"])
        self._percent = percent
        self._sizes = members["n_shingles"].to_numpy()
        self._tokens, self._rows = np.unique(tokens, return_inverse=True)
        self.groups, self._group_of = np.unique(
            members["group"].to_numpy(), return_inverse=True
        )
        num_groups = len(self.groups)
        cells = np.unique(
            self._rows * num_groups
            + self._group_of[segment_ids(np.diff(self._offsets))]
        )
        self._row_offsets = np.searchsorted(
            cells, np.arange(len(self._tokens) + 1) * num_groups
        )
        self._cell_groups = cells % num_groups
        self._smallest = np.full(num_groups, self._sizes.max())
        np.minimum.at(self._smallest, self._group_of, self._sizes)

    def qualifying(
        self, tokens: np.ndarray, weights: np.ndarray, size: int
    ) -> np.ndarray:
        """Return a mask of groups whose token union overlaps the query enough to allow a match."""
        rows, weights = self._known(tokens, weights)
        starts = self._row_offsets[rows]
        counts = self._row_offsets[rows + 1] - starts
        groups = self._cell_groups[concat_ranges(starts, counts)]
        max_overlap = np.bincount(groups, np.repeat(weights, counts), len(self.groups))
        return is_similar(
            max_overlap, size, np.maximum(max_overlap, self._smallest), self._percent
        )

    def linked(
        self,
        candidate_mask: np.ndarray,
        tokens: np.ndarray,
        weights: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Return the indices of the candidate groups that have a member similar to the query set."""
        members = np.flatnonzero(candidate_mask[self._group_of])
        rows, weights = self._known(tokens, weights)
        query_weights = np.bincount(rows, weights, len(self._tokens)).astype(np.int64)
        counts = self._offsets[members + 1] - self._offsets[members]
        member_rows = self._rows[concat_ranges(self._offsets[members], counts)]
        overlaps = segment_sums(query_weights[member_rows], lengths_to_offsets(counts))
        similar_mask = is_similar(overlaps, size, self._sizes[members], self._percent)
        return np.unique(self._group_of[members[similar_mask]])

    def _known(
        self, tokens: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(self._tokens, tokens).clip(max=len(self._tokens) - 1)
        is_indexed = self._tokens[rows] == tokens
        return rows[is_indexed], weights[is_indexed]


def link_groups(percent: int, members: pa.Table, queries: pa.Table) -> pa.Table:
    """Return enough edges between ``queries`` and ``members`` groups to connect all similar sets.

    Groups already in the same connected component as the query's group are skipped.
    """
    edges = []
    if members.num_rows:
        matrix = TokenGroupMatrix(members, percent)
        groups = np.union1d(matrix.groups, queries["group"].to_numpy())
        components = groups.copy()
        member_group_idx = np.searchsorted(groups, matrix.groups)
        for query_group_idx, query in zip(
            np.searchsorted(groups, queries["group"]), _iter_token_sets(queries)
        ):
            is_disconnected = (
                components[member_group_idx] != components[query_group_idx]
            )
            if (
                is_disconnected.any()
                and (
                    candidate_mask := is_disconnected & matrix.qualifying(*query)
                ).any()
            ):
                for other in np.unique(
                    components[member_group_idx[matrix.linked(candidate_mask, *query)]]
                ):
                    edges.append((groups[query_group_idx], other))
                    components[components == other] = components[query_group_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["group", "other"]
    )


def keep_similar(percent: int, batches: Batches) -> Batches:
    """Filter to rows whose ``member`` and ``leader`` sets are similar, and drop those two columns."""
    for batch in batches:
        sides = (
            _iter_token_sets(pa.RecordBatch.from_struct_array(batch[side]))
            for side in _LINK_COLUMNS
        )
        similar_mask = []
        for (tokens, weights, size), (leader_tokens, _, leader_size) in zip(*sides):
            is_shared = (
                leader_tokens[
                    np.searchsorted(leader_tokens, tokens) % len(leader_tokens)
                ]
                == tokens
            )
            similar_mask.append(
                is_similar(weights[is_shared].sum(), size, leader_size, percent)
            )
        yield batch.drop_columns(_LINK_COLUMNS).filter(
            pa.array(similar_mask, pa.bool_())
        )


def _iter_token_sets(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    (tokens, offsets), (weights, _) = from_list_array(rows["tokens"]), from_list_array(
        rows["weights"]
    )
    for start, stop, size in zip(offsets, offsets[1:], rows["n_shingles"].to_pylist()):
        yield tokens[start:stop], weights[start:stop], size
