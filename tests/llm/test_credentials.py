"""Tests for credential detection and redaction. All credentials in this file are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmend.llm import credentials, queries
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    in_order,
    make_edge_case_rows,
    read_sample_rows,
)

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
OPAQUE_TOKEN = "q7Zr2LmX9vKd4TsB8wNc1HyF6uJe3PgA5oVi0RxW"
HEX_TOKEN = "0123456789abcdef" * 2


def find_reference_spans(text, whole=False):
    """Find each pattern's leftmost matches, then drop those below its minimum length.

    An assignment's span covers only its value, or the full match if ``whole`` is set.
    """
    name_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern = name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_text(text):
    return [
        finding
        for *_, findings in credentials._scan_texts(pa.array([text]), 200)
        for finding in findings
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"the id {OPAQUE_TOKEN} alone", []),
        ("user=maria at https://db.example.org/x", []),
        (f"see https://example.org/{OPAQUE_TOKEN}", []),
        (
            f"{ACCESS_KEY_ID} and {OPAQUE_TOKEN}",
            [("access", ACCESS_KEY_ID), ("opaque", OPAQUE_TOKEN)],
        ),
        (f"{ACCESS_KEY_ID}\n \n{OPAQUE_TOKEN}", [("access", ACCESS_KEY_ID)]),
        (
            f"{ACCESS_KEY_ID}{' ' * 200}{OPAQUE_TOKEN}",
            [("access", ACCESS_KEY_ID), ("opaque", OPAQUE_TOKEN)],
        ),
        (f"{ACCESS_KEY_ID}{' ' * 201}{OPAQUE_TOKEN}", [("access", ACCESS_KEY_ID)]),
        (f"{HEX_TOKEN} {OPAQUE_TOKEN}", [("hex", HEX_TOKEN)]),
        (f"🙂 Token = '{HEX_TOKEN}'", [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)]),
        (
            "login: maria\npassword: plums42",
            [("account", "maria"), ("assign", "plums42")],
        ),
        (
            "DB_HOST=db.example:5432 DB_PASS=pl*ms42",
            [("host", "db.example:5432"), ("passphrase", "pl*ms42")],
        ),
        (
            "postgres://maria:plums@db.example/shop",
            [
                ("url_user", "maria"),
                ("url_password", "plums"),
                ("url", "db.example/shop"),
            ],
        ),
    ],
)
def test_weak_findings_require_complementary_match_within_distance_and_scope(
    text, expected
):
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in scan_text(text)
    ] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["token", "API_Key", "toKen", "ſecret", "=", ":", " ", '"', "é", "\n"]
            + ["AKIA", "ABCD1234", "abc", "0123456789ab"]
        ),
        max_size=25,
    ).map("".join)
)
def test_strong_findings_are_leftmost_matches(text):
    actual = [
        (finding.kind, finding.start, finding.end)
        for finding in scan_text(text)
        if finding.strong
    ]
    assert actual == find_reference_spans(text)


def test_sample_document_spans_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        spans = find_reference_spans(text, whole=True)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_rows(queries.linked_credentials(spark, sample_dir)) == expected


def test_assignment_spans_start_at_key_name_and_sort_by_that_offset(spark, tmp_path):
    # Each case is (text, counts by kind, strong spans, all spans or None if they are all strong).
    cases = [
        (None, (0, 0, 0), "", None),
        ("token=plums", (0, 0, 0), "", None),
        ("token=plums4", (1, 0, 0), "assign:0:12", None),
        ('{"db_PASSWD": "plums42"}', (1, 0, 0), "assign:5:22", None),
        (f"🙂 Token = '{HEX_TOKEN}'", (1, 0, 1), "assign:2:43,hex:11:43", None),
        (f"apikey:{ACCESS_KEY_ID}", (1, 1, 0), "assign:0:27,access:7:27", None),
        (
            "login: maria\npassword: plums42",
            (1, 0, 0),
            "assign:13:30",
            "account:7:12,assign:13:30",
        ),
        ("user=token:plums42", (1, 0, 0), "assign:5:18", "assign:5:18,account:5:10"),
    ]
    docs = create_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(queries.linked_credentials(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            all_spans or strong_spans,
        )
        for doc_id, (_, counts, strong_spans, all_spans) in enumerate(cases)
    ]


def test_scans_all_edge_case_rows_and_redacts_only_findings(spark):
    repeated_credentials = f"user=maria token={HEX_TOKEN} " * 5000
    docs = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (90, repeated_credentials),
            (91, f"é secret: {HEX_TOKEN}x, {ACCESS_KEY_ID}!"),
        ],
    )
    counts_df = credentials.find_credentials(docs).selectExpr(
        "doc_id", "size(findings)"
    )
    assert collect_rows(counts_df) == in_order(
        [*[(row[0], 0) for row in make_edge_case_rows()], (90, 15_000), (91, 3)]
    )
    redacted_df = credentials.redact(docs, placeholder="#")
    expected_redacted = [(90, "user=# token=# " * 5000), (91, "é secret: #, #!")]
    assert redacted_df.columns == docs.columns
    assert collect_rows(redacted_df, "doc_id", "text") == in_order(
        make_edge_case_rows() + expected_redacted
    )


def test_empty_input_has_no_findings(spark):
    assert credentials.find_credentials(create_documents_df(spark, [])).collect() == []
