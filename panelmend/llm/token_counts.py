"""Count tokens per section or field, based on the encoding of the full document.

Encoding sections separately gives counts that do not sum to the document total, because tokens can
cross section boundaries. Instead, each text is encoded once and the tokens' character spans are
joined to the sections. Both are in the same row and sorted by position, so this is a merge join
within the task.
"""

from collections.abc import Sequence
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from panelmend.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    segment_ids,
    runs,
    segment_sums,
    iter_text_blocks,
    to_list_array,
)
from panelmend.llm.byte_bpe import DEFAULT_VOCABULARY, byte_bpe
from panelmend.llm.cluster import Batches, map_batches, select_texts
from panelmend.llm.vocabulary import resolve_vocabulary_path

SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"

_RESULT_SCHEMA = """doc_id long, n_tokens long, n_outside long, sections
    array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"""

Spans = tuple[np.ndarray, np.ndarray]


class BoundaryRule(Enum):
    """Strategy for assigning a token that overlaps multiple sections. Ties go to the first."""

    LARGEST_OVERLAP = "largest_overlap"
    FIRST = "first"
    LAST = "last"


def count_by_section(
    docs: DataFrame,
    sections: Column | None = None,
    *,
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_outside`` and ``sections`` per row, regardless of its id.

    ``sections`` lists each row's section names and spans in order, in code points with an exclusive
    end. By default each line, including its line feed, is a section: the first is the ``title`` and
    each later one is a ``paragraph``. Spans are clipped to the text and trimmed so that they do not
    overlap earlier ones. A span with a null bound is empty.

    Each output section has an ``n_tokens`` count, of which ``n_crossing`` cross its boundaries.
    Tokens that overlap no section are counted in ``n_outside``, so the counts always sum to the
    document total.
    """
    extra_cols = (
        [] if sections is None else [sections.cast(SECTIONS_SCHEMA).alias("sections")]
    )
    count_fn = partial(
        _count_batches,
        resolve_vocabulary_path(tokenizer_file, DEFAULT_VOCABULARY),
        rule,
    )
    return map_batches(select_texts(docs, *extra_cols), count_fn, _RESULT_SCHEMA)


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, ``fields`` concatenated as ``text``, and their spans as ``sections``.

    Null fields are treated as empty strings.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values):
        sections.append(struct(lit(field), start, start + length(value)))
        start = start + length(value) + len(separator)
    return df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).cast(SECTIONS_SCHEMA).alias("sections"),
    )


def _count_batches(path: str, rule: BoundaryRule, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        texts, tokenizer = block["text"], byte_bpe(path)
        ids, token_offsets = from_list_array(tokenizer.encode(texts))
        sections = (
            block["sections"] if "sections" in block.schema.names else _lines(texts)
        )
        section_counts = pc.list_value_length(sections).fill_null(0).to_numpy()
        names, starts, ends = sections.flatten().flatten()
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        doc_idx = segment_ids(section_counts)
        doc_starts = text_offsets[doc_idx]
        starts, ends = _to_disjoint_spans(
            starts, ends, doc_starts, text_offsets[doc_idx + 1] - doc_starts
        )
        token_counts, crossing_counts = _allocate_tokens(
            tokenizer.spans(ids), (starts, ends), rule
        )
        section_stats = pa.StructArray.from_arrays(
            [
                names,
                starts - doc_starts,
                ends - doc_starts,
                token_counts,
                crossing_counts,
            ],
            ["name", "start", "end", "n_tokens", "n_crossing"],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(token_offsets),
                "n_outside": np.diff(token_offsets)
                - segment_sums(token_counts, lengths_to_offsets(section_counts)),
                "sections": to_list_array(
                    section_stats, lengths_to_offsets(section_counts)
                ),
            }
        )


def _lines(texts: pa.Array) -> pa.ListArray:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    first_line_idx = np.repeat(offsets[:-1], np.diff(offsets))
    bounds = lengths_to_offsets(pc.utf8_length(lines.values).to_numpy() + 1)
    names = pc.if_else(
        np.arange(len(first_line_idx)) == first_line_idx, "title", "paragraph"
    )
    spans = [
        names,
        bounds[:-1] - bounds[first_line_idx],
        bounds[1:] - bounds[first_line_idx],
    ]
    return to_list_array(
        pa.StructArray.from_arrays(spans, ["name", "start", "end"]), offsets
    )


def _to_disjoint_spans(
    starts: pa.Array, ends: pa.Array, doc_starts: np.ndarray, doc_lengths: np.ndarray
) -> Spans:
    """Convert sections to non-overlapping spans over the block's concatenated texts."""
    has_bounds = pc.and_(starts.is_valid(), ends.is_valid())
    starts, ends = (
        doc_starts
        + np.clip(pc.if_else(has_bounds, bound, 0).to_numpy(), 0, doc_lengths)
        for bound in (starts, ends)
    )
    ends = np.maximum.accumulate(ends)
    return np.clip(starts, np.append(0, ends)[:-1], ends), ends


def _allocate_tokens(
    token_spans: Spans, section_spans: Spans, rule: BoundaryRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of tokens assigned to each section and how many cross its boundaries."""
    (token_starts, token_ends), (starts, ends) = token_spans, section_spans
    first_token = np.searchsorted(token_ends, starts, "right")
    num_overlapping = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token, 0
    )
    # Only a section's first and last tokens can also overlap another section.
    with_first = np.flatnonzero(num_overlapping > 0)
    with_last = np.flatnonzero(num_overlapping > 1)
    section_idx = np.concatenate([with_first, with_last])
    token_idx = np.concatenate(
        [first_token[with_first], (first_token + num_overlapping - 1)[with_last]]
    )
    low = token_starts[token_idx]
    high = token_ends[token_idx]
    overlap = np.minimum(high, ends[section_idx]) - np.maximum(low, starts[section_idx])
    sort_keys = {
        BoundaryRule.LARGEST_OVERLAP: -overlap,
        BoundaryRule.FIRST: section_idx,
        BoundaryRule.LAST: -section_idx,
    }
    order = np.lexsort([section_idx, sort_keys[rule], token_idx])
    assigned = order[runs(token_idx[order])[:-1]]
    crossing = assigned[overlap[assigned] < (high - low)[assigned]]
    return (
        np.maximum(num_overlapping - 2, 0)
        + np.bincount(section_idx[assigned], minlength=len(starts)),
        np.bincount(section_idx[crossing], minlength=len(starts)),
    )
