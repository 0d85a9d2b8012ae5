"""Generate a small dataset in which most rows are edge cases.

All data is synthetic, including the deliberately corrupted values, replies and log files. Entities
and codes have low cardinality, so duplicates and ties are common, and the data is skewed: one cell
holds a fifth of the rows.
"""

import json
import random
from datetime import timedelta

from panelmend.sources.tables import (
    ATTEMPTS,
    CATALOG,
    FORCED,
    LOG_FILES,
    OVERRIDES,
    PUBLISHED,
    REGISTRY,
    REPLIES,
    VALUES,
)
from tests.helpers import InputTableBuilder, utc

REGISTERED_ENTITIES = [
    *[f"E{n}" for n in range(24)],
    " padded ",
    'a,"b"',
    "é~*&=+",
    "",
    "two\r\nlines",
]
ENTITIES = [*REGISTERED_ENTITIES[1:], "e1", "E1 ", "stranger"]
MEASURES = [
    "KPI_ClimateHeat_CPD",
    "KPI_Reach_IPX_CPD",
    "KPI_TrainFA_Tot",
    "KPI_PeopleVol_Tot",
    "KPI_GB_Tot",
    "KPI_IncomeLC_CHF",
]
FLAG_CODES = ["KPI_WasSubmitted", "KPI_NSGS_WasSubmitted", "validated"]
DATE_CODES = ["KPI_FirstSubmitDate", "KPI_NSR_SubmitDate"]
OTHER_CODES = [
    "KPI_Young",
    "KPI_Old",
    "KPI_VeryOld",
    "KPI_ReachMeals_CPD",
    "kpi_gb_tot",
    "KPI_Unheard",
]
PUBLISHED_CODES = [
    *[f"{code}_IP" for code in MEASURES[:-1]],
    "KPI_GB_Tot",
    "KPI_Retired_IP",
    "_IP",
]

_CATALOG = [
    ("KPI_ClimateHeat_CPD", "NS Reach - CPD", None),
    ("KPI_Reach_IPX_CPD", "NS Reach - CPD", None),
    ("KPI_ReachPilot_CPD", "NS Reach - CPD", None),
    ("KPI_ReachMeals_CPD", "ns reach - cpd", None),
    ("KPI_GB_Tot", "NS Reach - CPD", None),
    ("KPI_IncomeLC_CHF", "Metadata", None),
    ("KPI_Year", "Metadata", None),
    ("KPI_WasSubmitted", "Metadata", None),
    ("KPI_NSGS_WasSubmitted", None, None),
    ("validated", "Metadata ", None),
    ("KPI_FirstSubmitDate", "Metadata", None),
    ("KPI_ReviewDate", "Metadata", None),
    ("KPI_Young", "Breakdown", "KPI_PeopleVol_Tot"),
    ("KPI_Old", "Breakdown", "KPI_PeopleVol_Tot"),
    ("KPI_VeryOld", "Breakdown", "KPI_Old"),
]
_BLANKS = [None, "", "  "]
_NUMERIC_TEXTS = [
    "0",
    "-0",
    "3",
    "5",
    "7",
    " 12 ",
    "12.0",
    "+12.00",
    "-2.75",
    ".5",
    "5.",
    "1.5E+03",
]
_LARGE_NUMERIC_TEXTS = ["12000000000", "999999999999999", "1e15", "1e400"]
_UNPARSEABLE_TEXTS = [
    "1,200",
    "n/a",
    "NaN",
    "Infinity",
    "12d",
    "0x1F",
    "１２",
    "\t4",
    "4\n",
    " ",
    "e5",
]
_FLAG_TEXTS = ["true", "TRUE", "1", "1.0", " 1", "false", "False", "0", "2", "yes"]
_DATE_TEXTS = [
    "2024-03-01",
    "2024-03-31T23:59:59.999999",
    " 2024-04-01 00:00:00Z",
    "2023-12-31T23:30:00.5Z",
    "0001-01-01",
    "9999-12-31T23:59:59.999999",
    "2021-02-30",
    "2024-03-01Z",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00:00.1234567",
    "2024-03-01T10:00:00+02:00",
    "2024",
    "0",
]
_BAD_BODIES = [
    None,
    "",
    "null",
    '{"doncode":"E1","value":1}',
    '[{"doncode":"E1","value":1}',
    '[{"doncode":"E1","value":1}] trailing',
    '[{"doncode":"E1","value":1},null]',
    '[{"doncode":"E1","value":1},2]',
    "[{'doncode':'E1','value':1}]",
    "[],[]",
    "[[]]",
    "<html>down</html>",
]
_LOGGED_VALUES = ["3", "-2", "12.0", "12.5", "nan", "", " 5", "5\r", "9" * 18, "9" * 19]
_INTEGER_VALUES = [None, None, 0, 0, 3, 5, 12, -2, 2**53 + 1]

# Noon on the day before US daylight saving time starts.
_START_TIME = utc(2024, 3, 9, 12)


def write_edge_case_tables(folder, seed=1):
    """Write the input tables, each shuffled across three files and with some rows duplicated."""
    rng = random.Random(seed)
    builder = InputTableBuilder(folder)
    rows_by_table = {
        CATALOG: [
            (code, note, None, parent and {"parent_code": parent})
            for code, note, parent in _CATALOG
        ],
        REGISTRY: [
            (entity, *_random_entity_attributes(rng)) for entity in REGISTERED_ENTITIES
        ],
        VALUES: _add_duplicates(
            rng, [_random_save(rng, seq) for seq in range(-5, 7500)]
        ),
        PUBLISHED: _add_duplicates(
            rng, [_random_published_row(rng, seq) for seq in range(1200)]
        ),
        OVERRIDES: [_random_override(rng, seq) for seq in range(200)],
        FORCED: [(rng.choice(ENTITIES), None) for _ in range(12)],
        REPLIES: _add_duplicates(
            rng, [_random_reply(rng, reply_id) for reply_id in range(700)]
        ),
        ATTEMPTS: _add_duplicates(
            rng, [_random_attempt(rng, attempt_id) for attempt_id in range(1500)]
        ),
        LOG_FILES: [_random_log_file(rng, file_index) for file_index in range(60)],
    }
    rows_by_table[ATTEMPTS] += [
        _random_boundary_attempt(rng, attempt_id) for attempt_id in range(1500, 1620)
    ]
    for part in range(3):
        for table, rows in rows_by_table.items():
            builder.add(table, *rows[part::3])
        builder.write()
    return str(folder)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _random_entity_attributes(rng):
    name = rng.choice([None, "Guild", "guild", "Guild ", f"Union {rng.random()}"])
    return (
        name,
        rng.choice(["North", "North", "Süd", None]),
        rng.choice(["XA", "xa", None]),
    )


def _random_entity(rng):
    return "E1" if rng.random() < 0.33 else rng.choice(ENTITIES)


def _random_cell(rng, first_year, codes):
    if rng.random() < 0.2:
        return "E1", 2023, codes[0]
    return _random_entity(rng), rng.randint(first_year, 2023), rng.choice(codes)


def _random_value_text(rng, code):
    if code in FLAG_CODES:
        return rng.choice(_FLAG_TEXTS + _BLANKS)
    if code in DATE_CODES:
        return rng.choice(_DATE_TEXTS + _BLANKS)
    return rng.choice(
        _NUMERIC_TEXTS * 4 + _LARGE_NUMERIC_TEXTS + _UNPARSEABLE_TEXTS + _BLANKS * 2
    )


def _random_timestamp(rng):
    return _START_TIME + timedelta(
        hours=rng.choice([0, 1, 14, 168, 169, 24 * 100]),
        microseconds=rng.choice([0, 1, 499_999, 500_000, 1_000_000, 3_599_999_999]),
    )


def _random_save(rng, seq):
    entity, year, code = _random_cell(
        rng, 2015, MEASURES + FLAG_CODES * 2 + DATE_CODES + OTHER_CODES
    )
    entity = None if rng.random() < 0.02 else entity
    year = 2024 if rng.random() < 0.05 else year
    month_boundary = utc(2024, rng.randint(1, 12), 1) - timedelta(
        microseconds=rng.randint(0, 1)
    )
    saved_at = rng.choice([_random_timestamp(rng), month_boundary, utc(2025, 2, 1)])
    return seq, entity, year, code, _random_value_text(rng, code), saved_at


def _random_published_row(rng, seq):
    entity = None if rng.random() < 0.05 else _random_entity(rng)
    cell = entity, rng.randint(2021, 2023), rng.choice(PUBLISHED_CODES)
    return (
        seq,
        *cell,
        rng.choice(_INTEGER_VALUES),
        rng.choice(["NSI", "I", "I", "i", None]),
    )


def _random_override(rng, seq):
    cell = _random_cell(rng, 2022, MEASURES + OTHER_CODES[:1])
    return (
        seq,
        *cell,
        rng.choice(_INTEGER_VALUES),
        _random_timestamp(rng),
        rng.choice([None, "by phone"]),
    )


def _random_attempt(rng, attempt_id):
    cell = _random_cell(rng, 2022, PUBLISHED_CODES)
    run_id = rng.choice([1, 1, 2, rng.randint(3, 200)])
    status = rng.choice([200, 200, 200, 202, 503, None])
    response = status, rng.choice(["OK", None, 'said "no",\nand hung up'])
    payload = rng.choice(_INTEGER_VALUES), rng.choice(["NSI", "I"]), "analyst"
    return attempt_id, run_id, _random_timestamp(rng), *cell, *payload, *response


def _random_boundary_attempt(rng, attempt_id):
    """Return an attempt whose run starts just inside or outside the August-September range."""
    boundary_month = rng.choice([8, 10])
    offset_micros = rng.randint(0, 1)
    started_at = utc(2024, boundary_month, 1) - timedelta(microseconds=offset_micros)
    return (
        attempt_id,
        300 + boundary_month + offset_micros,
        started_at,
        *_random_attempt(rng, attempt_id)[3:],
    )


def _random_reply(rng, reply_id):
    endpoints = ["indicator", "entities", "KpiValue", "KpiImputedValue"]
    [endpoint] = rng.choices(endpoints, [1, 1, 20, 8])
    code = year = None
    if endpoint == "indicator":
        elements = [
            {
                "KPI_Code": code,
                "KPI_Note": note,
                "details": parent and {"parent_code": parent},
            }
            for code, note, parent in rng.choices(
                [*_CATALOG, (None, "Metadata", None)], k=30
            )
        ]
    elif endpoint == "entities":
        fields = ("KPI_DON_code", "NSO_DON_name", "NSO_ZON_name", "iso_3")
        entities = rng.choices([*REGISTERED_ENTITIES, None], k=8)
        elements = [
            dict(zip(fields, (entity, *_random_entity_attributes(rng))))
            for entity in entities
        ]
    else:
        codes = (
            MEASURES + FLAG_CODES + DATE_CODES
            if endpoint == "KpiValue"
            else PUBLISHED_CODES
        )
        code, year = rng.choice([*codes, None]), rng.choice(
            [2021, 2022, 2023, 2023, None]
        )
        code, year = (codes[0], 2023) if rng.random() < 0.3 else (code, year)
        elements = [_random_observation(rng, code) for _ in range(rng.randint(0, 12))]
    body = json.dumps(
        elements, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    body = rng.choice(_BAD_BODIES) if rng.random() < 0.25 else body
    status = rng.choices([200, 204, 500, None], [20, 1, 1, 1])[0]
    return (
        reply_id,
        endpoint,
        code,
        year,
        rng.choice([1, 2, None]),
        _random_timestamp(rng),
        status,
        body,
    )


def _random_observation(rng, code):
    value = rng.choice(
        [_random_value_text(rng, code), True, False, 7, -2.5, 12_000_000_000]
    )
    fields = {
        "value": value,
        "doncode": rng.choice([*ENTITIES, None]),
        "extra": {"value": [1]},
    }
    return {
        name: field_value for name, field_value in fields.items() if rng.random() < 0.9
    }


def _random_log_file(rng, file_index):
    header = rng.choice([",0,1,2", ",0", '""', None])
    lines = [header] if header else []
    for index in range(rng.randint(0, 25)):
        value = rng.choice(_LOGGED_VALUES)
        record = [_random_entity(rng), rng.choice(PUBLISHED_CODES), value]
        layout = header if rng.random() < 0.8 else rng.choice([",0,1,2", ",0", None])
        if layout == ",0":
            lines += [",0", *[f"{n},{field}" for n, field in enumerate(record)]]
        else:
            lines.append(
                ",".join([str(index), *record] if layout == ",0,1,2" else record)
            )
    content = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    timestamp = rng.choice(
        [
            "01_02_2024_10_00_00",
            "02_01_2024_10_00_00",
            "10_03_2024_02_30_00",
            "30_02_2024_10_00_00",
        ]
    )
    stem = f"imputed_values_{rng.randint(2022, 2023)}_{timestamp}"
    suffix = rng.choices([".csv", " (copy).csv", ".CSV"], [10, 1, 1])[0]
    return (
        f"desk/{file_index}/{stem}{suffix}",
        content[: len(content) - rng.choice([0, 0, 1, 4])],
    )
