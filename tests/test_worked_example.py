"""Test job outputs against hand-calculated results for a small synthetic dataset.

For the tracked KPI in 2023: A reports 10, which is overridden to 11, then 12. B does not report
and is imputed as 7, the truncated mean of 5 and 10. C submits a blank. D does not report and is
imputed from its 2020 value of 4. E has no history. X is not registered, but reports 0.
"""

import json
from datetime import date, timedelta

import pytest

from panelmend.jobs import JOBS
from panelmend.sources.tables import CATALOG
from tests.helpers import NOON, REACH, SUBMITTED, InputTableBuilder, collect_rows, utc

KPI_CODE = f"{REACH}_IP"
SUBMIT_DATE_COLUMN = "KPI_FirstSubmitDate"
LATER = NOON + timedelta(hours=1)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    tables = InputTableBuilder(tmp_path_factory.mktemp("example"))
    tables.add(
        CATALOG,
        (SUBMITTED, "Metadata", None, None),
        (SUBMIT_DATE_COLUMN, "Metadata", None, None),
    )
    tables.register(*"ABCDE")
    tables.save("A", REACH, [10])
    tables.save("B", REACH, [5, 10, None], at=utc(2023, 5, 1))
    tables.save("C", REACH, [6, " "], at=utc(2023, 5, 1))
    tables.save("D", REACH, [4, None, None, None], at=utc(2024, 7, 1))
    tables.save("X", REACH, [0])
    for entity, flag in {"A": 1, "B": "false", "C": "true", "D": "yes"}.items():
        tables.save(entity, SUBMITTED, [flag])
    submit_dates = {
        "A": "2024-03-05",
        "B": "2024-02-30",
        "C": "2025-03-01 08:00:00",
        "X": "2024-01-09",
    }
    for entity, submit_date in submit_dates.items():
        tables.save(entity, SUBMIT_DATE_COLUMN, [submit_date])
    for entity, size in {"A": 100, "E": 130}.items():
        tables.save(entity, "KPI_PeopleVol_Tot", [size])
    for entity, value in [("A", 11), ("A", 12), ("nobody", 1)]:
        tables.override(entity, REACH, value)
    for entity, value in [
        ("A", None),
        ("A", 20),
        ("A", 21),
        ("B", 7),
        ("C", 6),
        ("gone", 7),
    ]:
        tables.publish(entity, REACH, value)
    tables.publish("A", REACH, 9, year=2022)
    tables.publish("A", "KPI_Retired", 3)
    tables.attempt("B", 7)
    tables.attempt("B", 1, status=503)
    tables.attempt("B", None, at=LATER, run=2)

    catalog_entry = {
        "KPI_Code": "K",
        "KPI_Name": "é",
        "details": {"unit": "people"},
        "extra": 1,
    }
    for response_body in (
        [{"KPI_Code": "old"}],
        [catalog_entry, {"KPI_Code": "K"}, {}],
        {"error": "busy"},
    ):
        tables.reply(json.dumps(response_body), "indicator", None, None, None)
    entity_responses = [
        [("A", "Old", "XAA"), ("B", "Bee", "XBB")],
        [("A", "New", None), ("A", "Late", "X")],
    ]
    for entity_rows in entity_responses:
        fields = "KPI_DON_code", "NSO_DON_name", "iso_3"
        tables.reply(
            json.dumps([dict(zip(fields, row)) for row in entity_rows]),
            "entities",
            None,
            None,
        )
    return tables.write()


TRACKED_KPI_FILTER = f"kpi_code IN ('{REACH}', '{KPI_CODE}')"

EXPECTED = {
    "apply_overrides": (
        TRACKED_KPI_FILTER,
        [
            ("A", 2023, REACH, 12, "NSI", "override"),
            ("B", 2023, REACH, 7, "I", "mean"),
            ("C", 2023, REACH, None, "I", "missing"),
            ("D", 2023, REACH, 4, "I", "mean"),
            ("E", 2023, REACH, None, "I", "missing"),
            ("X", 2023, REACH, 0, "NSI", "reported"),
        ],
    ),
    "override_report": (
        "true",
        [
            (18, "A", REACH, True, 10, 11, 1, False),
            (19, "A", REACH, True, 11, 12, 1, True),
            (20, "nobody", REACH, False, None, 1, None, False),
        ],
    ),
    "diff_published": (
        TRACKED_KPI_FILTER,
        [
            ("A", REACH, 12, "NSI", 20, "revised"),
            ("B", REACH, 7, "I", 7, "none"),
            ("C", REACH, None, "I", 6, "blanked"),
            ("D", REACH, 4, "I", None, "added"),
            ("E", REACH, None, "I", None, "none"),
            ("X", REACH, 0, "NSI", None, "added"),
        ],
    ),
    "change_report": (
        TRACKED_KPI_FILTER,
        [
            ("A", KPI_CODE, 12, 20, -8, 9),
            ("C", KPI_CODE, None, 6, -6, None),
            ("D", KPI_CODE, 4, None, 4, None),
            ("X", KPI_CODE, 0, None, 0, None),
        ],
    ),
    "total_impact": (TRACKED_KPI_FILTER, [(REACH, 40, 23, -17, -42.5)]),
    "indicator_totals": (TRACKED_KPI_FILTER, [(REACH, "reach", 6, 2, 2, 2, 0, 21, 11)]),
    "read_catalog": ("true", [("K", None, "é", None, "people", None)]),
    "read_entities": ("true", [("A", "New", None, None), ("B", "Bee", None, "XBB")]),
    "read_published": (
        "doncode = 'A'",
        [(2023, "A", 2023, REACH, 20, False), (2024, "A", 2022, REACH, 9, True)],
    ),
    "status_crosstab": (
        "true",
        [
            (SUBMIT_DATE_COLUMN, 3, 0, 0, 0, 4, 0, 0, 0, 0, 5, 5, 5, 2),
            (SUBMITTED, 1, 0, 0, 0, 2, 0, 0, 0, 1, 5, 5, 5, 2),
            ("validated", 2, *[None] * 12),
        ],
    ),
    "status_counts": (
        "kpi_year = 2023",
        [(2023, SUBMIT_DATE_COLUMN, 4, 0, 2), (2023, SUBMITTED, 2, 1, 2)],
    ),
    "submission_curves": (
        "true",
        [(SUBMIT_DATE_COLUMN, 2023, 1, 1, 1), (SUBMIT_DATE_COLUMN, 2023, 3, 2, 3)],
    ),
    "capped_mean_fill": (
        f"{TRACKED_KPI_FILTER} AND doncode = 'D'",
        [
            ("D", 2018, REACH, None, 1, 4),
            ("D", 2019, REACH, None, 2, 4),
            ("D", 2020, REACH, 4, None, 4),
            ("D", 2021, REACH, None, 3, 4),
            ("D", 2022, REACH, None, 4, None),
        ],
    ),
    "nearest_donor_fill": (TRACKED_KPI_FILTER, [("E", REACH, "A", 30, 10)]),
    "published_history": (
        "doncode = 'B'",
        [
            ("B", 2023, KPI_CODE, 0, 7, None, None, LATER),
            ("B", 2023, KPI_CODE, 1, None, 2, LATER, None),
        ],
    ),
    "release_vintages": (
        f"{TRACKED_KPI_FILTER} AND month(cutoff) IN (2, 7, 8)",
        [
            (date(2024, 2, 1), REACH, 0, 2, 13, None),
            (date(2024, 7, 1), REACH, 0, 2, 13, 0),
            (date(2024, 8, 1), REACH, 2, 2, 21, 8),
        ],
    ),
    "stale_sources": ("true", [("B", REACH, 7, "I", "NSI")]),
    "orphaned_published": (
        "true",
        [
            ("A", "KPI_Retired_IP", 3, "no_measure"),
            ("gone", KPI_CODE, 7, "not_in_panel"),
        ],
    ),
    "expiring_estimates": ("true", [("D", REACH, "Guild D", "North", 4, "mean")]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, example, name):
    row_filter, expected_rows = EXPECTED[name]
    assert collect_rows(JOBS[name](spark, example).where(row_filter)) == expected_rows


def test_material_changes_excludes_newly_added_zero(spark, example):
    material_changes_df = JOBS["material_changes"](spark, example, measure=REACH)
    assert collect_rows(material_changes_df) == EXPECTED["change_report"][1][:3]
    assert JOBS["material_changes"](spark, example, measure=SUBMITTED).collect() == []
