import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from panelmend.llm import queries
from panelmend.llm.byte_bpe import DEFAULT_VOCABULARY
from panelmend.llm.token_counts import BoundaryRule, count_by_section, concat_fields
from panelmend.llm.vocabulary import resolve_vocabulary_path
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    create_df,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(
    resolve_vocabulary_path(None, DEFAULT_VOCABULARY)
)
COUNT_COLUMNS = [
    "doc_id",
    "n_tokens",
    "n_outside",
    "sections.n_tokens AS own",
    "sections.n_crossing",
]

SECTION_TYPE = pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
SECTIONED_DOC_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "parts": pa.list_(SECTION_TYPE)}
)


def count_tokens_by_section(text, spans, rule):
    """Compute reference token counts by looking up the section of each character in each token."""
    section_by_offset = {
        offset: index for index, span in enumerate(spans) for offset in range(*span)
    }
    token_offsets = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).offsets
    section_counts = [0] * len(spans)
    crossing_counts = [0] * len(spans)
    for start, end in token_offsets:
        if char_sections := [
            section_by_offset[offset]
            for offset in range(start, end)
            if offset in section_by_offset
        ]:
            section_by_rule = {
                BoundaryRule.FIRST: char_sections[0],
                BoundaryRule.LAST: char_sections[-1],
            }
            section = section_by_rule.get(
                rule, max(char_sections, key=char_sections.count)
            )
            section_counts[section] += 1
            crossing_counts[section] += char_sections.count(section) < end - start
    return (
        len(token_offsets),
        len(token_offsets) - sum(section_counts),
        section_counts,
        crossing_counts,
    )


def count_tokens_by_line(text):
    starts = [0, *[newline.end() for newline in re.finditer("\n", text)]]
    return count_tokens_by_section(
        text, list(zip(starts, [*starts[1:], len(text)])), BoundaryRule.LARGEST_OVERLAP
    )


@pytest.mark.parametrize("rule", BoundaryRule)
def test_assigns_tokens_to_sections_by_boundary_rule(spark, rule):
    rng, rows, expected = random.Random(0), [], []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS[1:], *map(prose, range(20))] * 3):
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 60)))
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8]
        rows.append((doc_id, text, [("part", *span) for span in spans]))
        expected.append((doc_id, *count_tokens_by_section(text, spans, rule)))
    counts_df = count_by_section(
        create_df(spark, rows, SECTIONED_DOC_SCHEMA), col("parts"), rule=rule
    )
    assert collect_rows(counts_df.selectExpr(*COUNT_COLUMNS)) == expected


def test_clamps_invalid_sections_to_remaining_text(spark):
    sections = [
        ("a", -4, 7),
        ("b", 3, 13),
        None,
        ("c", None, 15),
        ("d", 9, 2),
        (None, 13, 99),
    ]
    rows = [
        (1, "one two three four", sections),
        (2, "one two", None),
        (3, None, sections),
    ]
    counts_df = count_by_section(
        create_df(spark, rows, SECTIONED_DOC_SCHEMA).coalesce(1), col("parts")
    )
    assert collect_rows(counts_df.selectExpr(*COUNT_COLUMNS[:4])) == [
        (1, 4, 0, [2, 1, 0, 0, 0, 1]),
        (2, 2, 2, []),
        (3, 0, 0, [0] * 6),
    ]


def test_counts_concatenated_fields_as_one_text(spark):
    schema = "doc_id int, q string, x string, a string"
    df = spark.createDataFrame([(1, "Why not", None, "Because")], schema)
    counts_df = count_by_section(concat_fields(df, ["q", "x", "a"]), col("sections"))
    assert collect_rows(counts_df.selectExpr("sections.name", *COUNT_COLUMNS[1:4])) == [
        (["q", "x", "a"], 5, 2, [2, 0, 1])
    ]


def test_counts_edge_case_rows_by_line(spark):
    counts_df = count_by_section(
        create_documents_df(spark, make_edge_case_rows())
    ).selectExpr(*COUNT_COLUMNS)
    assert collect_rows(counts_df) == in_order(
        (row[0], *count_tokens_by_line(row[1] or "")) for row in make_edge_case_rows()
    )
    assert count_by_section(create_documents_df(spark, [])).collect() == []


def test_sample_title_and_body_counts_match_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = []
    for doc_id, text in read_sample_rows(data_dir):
        total, _, section_counts, crossing_counts = count_tokens_by_line(text)
        expected.append(
            (
                doc_id,
                total,
                section_counts[0],
                sum(section_counts[1:]),
                sum(crossing_counts),
            )
        )
    assert (
        collect_rows(queries.section_token_counts(spark, data_dir).drop("sections"))
        == expected
    )
