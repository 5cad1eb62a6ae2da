"""Small synthetic input tables that cover edge cases.

Values are sampled from short lists of boundary values, nulls, NaNs and misspellings, so ties and
duplicate keys are common. Keys are skewed: one client and one loan each have about a third of the rows.
"""

from datetime import datetime, timedelta
from random import Random

from lendloom.sources.schemas import SOURCES
from tests.support import TABLE_SCHEMAS, NAN

APPLICANT_IDS = [*range(1, 41), 190334, 2**40]
CLIENT_IDS = [*APPLICANT_IDS[6:], 998, 999, None, None] + [7] * 20
LOAN_IDS = [*range(2**33, 2**33 + 50), None, None] + [2**33] * 25
CONTRACT_IDS = [100, 100, 101, 102, None]

DAYS = [
    -2049,
    -731,
    -730,
    -366,
    -365,
    -364,
    -180,
    -120,
    -91,
    -90,
    -30.5,
    -30,
    -4,
    -3,
    0,
    5,
]
MONTHS = [
    -365,
    -364,
    -65,
    -64,
    -63,
    -25,
    -24,
    -13,
    -12,
    -11,
    -6,
    -4,
    -3,
    -2,
    -1,
    -1.5,
    -0.0,
    0,
    1,
]
AMOUNTS = [0, 0.25, 50, 100, 100, 250.75, -20, 1e7]
STATUSES = [
    *"000112345CCX",
    " 1",
    "2.0",
    "1e0",
    "-1",
    "7",
    "2.5",
    "c",
    "1d",
    "NaN",
    "",
    None,
]

# Midnight on 2024-09-08 does not exist in the time zone of the test session (DST gap).
TIMESTAMPS = [
    datetime(*day) + offset
    for day in [(2024, 9, 8), (2025, 1, 1), (2025, 5, 1), (2025, 10, 1)]
    for offset in (timedelta(), timedelta(microseconds=-1), timedelta(hours=24))
]

EDGE_CASE_FIELDS = [
    "NA",
    "null",
    "N/A",
    '""',
    '"NA"',
    " 12 ",
    "+7",
    "1e2",
    ".5",
    "3.",
    "1d",
    "0x10",
]
EDGE_CASE_FIELDS += [
    '"1,250.00"',
    '"say ""hi"""',
    "9223372036854775808",
    "4294967296",
    "Infinity",
    "é",
]
MALFORMED_LINES = ["", " ", '1,"unclosed', '1,a"b', '"a"b,2', "1", "," * 30]


def _generate_history(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def sample_number(values: list) -> float | None:
        return choice([None, NAN]) if rng.random() < 0.12 else choice(values)

    def make_bureau_row() -> tuple:
        status = choice(
            ["Active", "Active", "Closed", "Sold", "active", "Closed ", None]
        )
        amounts = [sample_number(AMOUNTS) for _ in range(3)]
        credit_type = choice(["Card line", "XNA", None])
        return (
            choice(CLIENT_IDS),
            choice(LOAN_IDS),
            status,
            sample_number(DAYS),
            *amounts,
            credit_type,
        )

    def make_previous_application_row() -> tuple:
        status = choice(
            ["Approved", "Approved", "Refused", "Canceled", "approved", None]
        )
        amounts = [sample_number(AMOUNTS) for _ in range(5)]
        return (
            choice(CLIENT_IDS),
            choice(CONTRACT_IDS),
            status,
            sample_number(DAYS),
            *amounts,
            choice(["XNA", None]),
        )

    def make_pos_cash_row() -> tuple:
        delays = [sample_number([0, 0, 1, 30, 31]) for _ in range(2)]
        counts = [sample_number([0, 6, 12]) for _ in range(2)]
        return (
            choice(CLIENT_IDS),
            choice(CONTRACT_IDS),
            sample_number(MONTHS),
            *delays,
            *counts,
            "Active",
        )

    def make_payment_row() -> tuple:
        due_day = choice(DAYS)
        days = sample_number([due_day]), sample_number(
            [due_day + delay for delay in (-5, 0, 1, 30, 31, 200)]
        )
        amounts = sample_number([0, 100, 100, 150.005]), sample_number(
            [50, 50, 100, 99.996, -50, 0]
        )
        return (
            choice(CLIENT_IDS),
            choice(CONTRACT_IDS),
            *days,
            *amounts,
            choice([1, 2, 3, 63, 64, 127, None]),
        )

    def generate_table(make_row, size: int) -> list[tuple]:
        rows = [make_row() for _ in range(size)]
        timestamped_rows = [
            (*row, choice(TIMESTAMPS)) for row in rows + rng.sample(rows, size // 10)
        ]
        return timestamped_rows + rng.sample(timestamped_rows, size // 10)

    change_types = ["upsert", "upsert", "upsert", "delete", "delete", "DELETE", None]
    corrections = [
        (
            correction_id,
            choice(change_types),
            choice(TIMESTAMPS[:3]),
            *make_bureau_row(),
            choice(TIMESTAMPS),
        )
        for correction_id in rng.sample(range(1000), 60)
    ]
    return {
        "bureau": generate_table(make_bureau_row, 130),
        "bureau_balance": generate_table(
            lambda: (
                choice([*LOAN_IDS[15:], 5]),
                sample_number(MONTHS),
                choice(STATUSES),
            ),
            500,
        ),
        "previous_application": generate_table(make_previous_application_row, 150),
        "pos_cash_balance": generate_table(make_pos_cash_row, 400),
        "installments_payments": generate_table(make_payment_row, 400),
        "bureau_corrections": corrections + corrections[:6],
    }


def _generate_applications(rng: Random) -> list[tuple]:
    choice = rng.choice
    return [
        (
            client_id,
            choice([0, 0, 0, 1, 1, None, 2]),
            choice(["Cash loans", "Cash loans", "Revolving loans", "cash loans", None]),
            choice(["F", "F", "M", "M ", "XNA", "xna", None]),
            choice([*AMOUNTS, None, NAN]),
            choice([*AMOUNTS, None, NAN]),
            choice([-32768, -9000, None]),
            choice([None, "", "NaN", "café", "café", "two\nlines"]),
            choice([*TIMESTAMPS, None]),
        )
        for client_id in APPLICANT_IDS
    ]


def _generate_csv_files(
    rng: Random, tables: dict[str, list[tuple]]
) -> dict[str, list[str]]:
    """Generate deliberately corrupted CSV files for the six sources, plus files matching no source."""

    def format_field(value) -> str:
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_FIELDS)
        text = "" if value is None else str(value).replace("\n", " ")
        return f'"{text}"' if rng.random() < 0.1 else text

    files = {}
    for source in SOURCES:
        names = [
            column.split()[0].upper()
            for column in TABLE_SCHEMAS[source.name].split(", ")
        ][:-1]
        for part in range(3):
            column_order = rng.sample(range(len(names)), len(names))
            if part == 1:
                column_order = [
                    index
                    for index in column_order
                    if names[index].lower() in source.required
                ]
            header = [names[index] for index in column_order] + [
                names[0],
                '"EXTRA, quoted"',
            ]
            rows = rng.sample(tables[source.name], 40)
            lines = [
                ",".join(format_field(row[index]) for index in [*column_order, 1])
                for row in rows
            ]
            files[f"{source.name}/part {part}+.csv"] = [
                ",".join(header),
                *lines,
                *MALFORMED_LINES,
            ]
        files[f"{source.name}/lower_case.csv"] = [",".join(names).lower(), "1,2"]
        files[f"{source.name}/header_only.csv"] = [",".join(names)]
    files["bureau/bad_header.csv"] = ['"SK_ID_CURR,SK_ID_BUREAU', "1,2"]
    files["bureau/empty_header.csv"] = ["", "1,2"]
    files["unknown/notes.csv"] = ["A,,B", "1,x,2.0", "2"]
    return files


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = Random(seed)
    tables = {"application": _generate_applications(rng), **_generate_history(rng)}
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in _generate_csv_files(rng, tables).items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return {
        **tables,
        "csv_lines": rng.sample(lines, len(lines)),
        "columns_description": [
            (5, "application", "code_gender", "a later entry"),
            (2, "application", "code_gender", None),
            (3, "application", "name_contract_type", "kind of loan"),
            (1, "Application", "target", "wrong case"),
            (4, None, "status", "no table"),
        ],
        "dictionary_files": [
            ("a.csv", b"Table,Row,Description\nbureau,STATUS,in \x80\n")
        ],
    }
