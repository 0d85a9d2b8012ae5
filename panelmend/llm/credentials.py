"""Detect and redact leaked credentials in text, including multi-part credentials.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. Matches of strong
patterns are always reported. Weak patterns, such as a user name or a random-looking token, are
common in harmless text. Their matches are reported only if a complementary part occurs within
``reach`` characters in the same scope, which is the text between two blank lines.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelmend.llm.arrays import iter_text_blocks
from panelmend.llm.cluster import Batches, map_batches, map_texts, select_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 200

_COMPLEMENTARY_ROLES = {
    IDENTIFIER: {SECRET},
    SECRET: {IDENTIFIER, ENDPOINT},
    ENDPOINT: {SECRET},
}
_SCOPE_BREAK = re.compile(r"\n[\x20\t\r]*\n")
_FINDINGS_SCHEMA = """array<struct<
    start: long, end: long, kind: string, role: string, strong: boolean, linked: boolean,
    match_start: long>>"""


class CredentialPattern(NamedTuple):
    """A detection rule: the last group of ``pattern`` captures a value, ``accepts`` validates it."""

    kind: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


class Finding(NamedTuple):
    """A detected credential part. Offsets are in code points, and ``end`` is exclusive.

    ``linked`` is true if a complementary part is nearby. ``match_start`` is the start of the full
    regex match, including any prefix such as the name in ``token=...``.
    """

    start: int
    end: int
    kind: str
    role: str
    strong: bool
    linked: bool
    match_start: int


def _is_long_enough(value: str) -> bool:
    return len(value) >= 6


def _looks_random(value: str) -> bool:
    is_mixed = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return is_mixed and len(set(value)) >= 16


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{2,5})?"

# Patterns must be valid in both RE2 and Python. Findings with the same start follow this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _is_long_enough,
    ),
    CredentialPattern("access", IDENTIFIER, True, r"(AKIA[A-Z0-9]{16,})"),
    CredentialPattern("hex", SECRET, True, r"([0-9a-f]{24,})"),
    CredentialPattern("session_access", IDENTIFIER, False, r"\b(ASIA[A-Z0-9]{16})\b"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?:\b|_)(?:user(?:_?name)?|login|uid|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
    ),
    CredentialPattern("url_user", IDENTIFIER, False, r"://([\w.%+-]+):[^\s/@]+@"),
    CredentialPattern("url_password", SECRET, False, r"://[\w.%+-]*:([^\s/@]+)@"),
    CredentialPattern(
        "passphrase",
        SECRET,
        False,
        rf"""(?i)(?:\b|_)(?:pwd|pass|passphrase|auth|key){_ASSIGNMENT_PATTERN}([^\s"',;]{{6,}})""",
    ),
    CredentialPattern(
        "opaque", SECRET, False, r"([A-Za-z0-9+/_-]{32,}={0,2})", _looks_random
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        False,
        rf"""://(?:[^\s/@]*@)?({_HOST_PATTERN}(?:/[^\s"'<>?]*)?)""",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}({_HOST_PATTERN})",
    ),
)


def find_credentials(docs: DataFrame, *, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and ``findings``, sorted by start, for every row regardless of its id.

    Null or empty text has no findings. Findings contain offsets, never the secret values.
    """
    return map_batches(
        select_texts(docs),
        partial(_find_in_batches, reach),
        f"doc_id long, findings {_FINDINGS_SCHEMA}",
    )


def redact(
    docs: DataFrame, *, reach: int = MAX_LINK_DISTANCE, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace findings with ``placeholder``, merging overlaps; other text and nulls are unchanged."""
    redact_fn = partial(_redact_texts, reach, placeholder)
    return docs.withColumn(
        "text", map_texts(col("text").cast("string"), redact_fn, "string")
    )


def _find_in_batches(reach: int, batches: Batches) -> Batches:
    field_types = [
        pa.int64(),
        pa.int64(),
        pa.string(),
        pa.string(),
        pa.bool_(),
        pa.bool_(),
        pa.int64(),
    ]
    data_type = pa.list_(pa.struct(zip(Finding._fields, field_types)))
    for block in iter_text_blocks(batches):
        findings_by_row = {
            row: findings for row, _, findings in _scan_texts(block["text"], reach)
        }
        findings = pa.array(
            [findings_by_row.get(row, []) for row in range(block.num_rows)], data_type
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "findings": findings})


def _redact_texts(reach: int, placeholder: str, texts: pa.Array) -> pa.Array:
    redacted = texts.to_pylist()
    for row, text, findings in _scan_texts(texts, reach):
        segments, position = [], 0
        for finding in findings:
            if finding.start >= position:
                segments.append(text[position : finding.start])
            position = max(position, finding.end)
        redacted[row] = placeholder.join([*segments, text[position:]])
    return pa.array(redacted, pa.string())


def _scan_texts(
    texts: pa.Array, reach: int
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield the row index, text and findings for each text that matches any pattern."""
    # Prefilter with Arrow's fast regex engine, so Python only extracts offsets from matching rows.
    rules_by_row = defaultdict(list)
    for rule in CREDENTIAL_PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            rules_by_row[row].append(rule)
    for row, rules in rules_by_row.items():
        text = texts[row].as_py()
        candidates = [
            _finding_from_match(rule, match)
            for rule in rules
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if rule.accepts(match[match.lastindex])
        ]
        findings = _link_findings(
            text, sorted(candidates, key=attrgetter("start")), reach
        )
        yield row, text, [
            finding for finding in findings if finding.strong or finding.linked
        ]


def _finding_from_match(rule: CredentialPattern, match: re.Match[str]) -> Finding:
    start, end = match.span(match.lastindex)
    return Finding(
        start,
        end,
        rule.kind,
        rule.role,
        rule.strong,
        linked=False,
        match_start=match.start(),
    )


def _link_findings(text: str, findings: list[Finding], reach: int) -> Iterator[Finding]:
    """Set ``linked`` on findings that have a complementary finding within ``reach`` in their scope.

    Overlapping findings are alternative matches of the same characters, so they are not linked.
    """
    scope_bounds = [
        0,
        *(match.end() for match in _SCOPE_BREAK.finditer(text)),
        len(text),
    ]
    starts, ends = {}, {}
    for role, complements in _COMPLEMENTARY_ROLES.items():
        starts[role] = [
            finding.start for finding in findings if finding.role in complements
        ]
        ends[role] = sorted(
            finding.end for finding in findings if finding.role in complements
        )
    for finding in findings:
        scope_index = bisect_right(scope_bounds, finding.start)
        before = (
            max(finding.start - reach, scope_bounds[scope_index - 1]),
            finding.start,
        )
        after = finding.end, min(finding.end + reach, scope_bounds[scope_index] - 1)
        linked = _any_within(ends[finding.role], *before) or _any_within(
            starts[finding.role], *after
        )
        yield finding._replace(linked=linked)


def _any_within(positions: list[int], low: int, high: int) -> bool:
    return bisect_left(positions, low) < bisect_right(positions, high)
