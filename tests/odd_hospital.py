"""A small hospital dataset of edge cases: nulls, ties, duplicates, hot keys, boundaries and extreme values.

All names, contact details and malformed values are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from wardlens.sources.schema import (
    AMOUNT,
    CDC_TABLES,
    DATE,
    ID,
    INT,
    MASTER_LIST,
    PRICE,
    TEXT,
    TIME,
    Field,
)

_ROW_COUNTS = {
    "department": 5,
    "lab_test": 16,
    "medication": 4,
    "doctor": 30,
    "patient": 150,
    "room": 25,
    "appointment": 900,
    "admission": 450,
    "treatment": 700,
    "prescription": 600,
    "lab_result": 3600,
    "invoice": 250,
    "invoice_line": 450,
}

_NAMES = ["Ana", "ana ", " ANA", "Anna", "An", "Ana Bo", "Bo", "Bo Li", "Li", ""]
_NAMES += ["Ána", "ána", "Ána", "An😀", "Ли"]
_TEXT_VALUES = {
    "first_name": _NAMES,
    "last_name": _NAMES[5:10],
    "phone": [
        "+999-0000-000000",
        " +999-0000-000000 ",
        "",
        *(f"+999-{i}" for i in range(60)),
    ],
    "email": [
        "",
        " ",
        "A@x.example",
        "a@x.example ",
        "+999-1",
        *(f"{i}@x.example" for i in range(60)),
    ],
    "ward": ["ICU", "ICU", "ICU", "icu", "General", "Éast", "😀", "\uffee"],
    "description": [
        "Chest X-Ray",
        "Neurosurgery consult",
        "x-ray guided SURGERY",
        "XRay",
        "X\u2011Ray",
        "Dressing",
    ],
    "test_code": ["LT-102", "LT-102", "lt-102", "LT-102 ", "LT-1"],
    "normal_range": [
        "3.5-5.1",
        " 3.5 - 5.1 ",
        "<5.1",
        "< 4",
        ">3.5",
        "5.1-3.5",
        "Negative",
        "-1-4",
        "<=4",
        "1-2-3",
    ],
    "result_value": [
        *[
            "3.5",
            "3.50",
            "5.1",
            " 4 ",
            "-4",
            "- 4",
            "+9",
            "9.",
            ".5",
            "9\n",
            "4,7",
            "<0.5",
            "NaN",
            "",
            "٩",
            "1e3",
        ],
        *[
            "5.100000000000000001",
            "3.499999999999999999",
            "9" * 18,
            "9" * 19,
            "0." + "1" * 19,
        ],
    ],
    ("appointment", "status"): ["Completed"] * 6
    + ["Cancelled", "No-Show", "No Show", "completed", "Scheduled"],
    ("admission", "status"): [
        "Admitted",
        "Admitted ",
        "Discharged",
        "Discharged",
        "Discharged",
        "Transferred",
    ],
}

# Reporting period boundaries, plus two timestamps that daylight saving time skips or repeats.
_BOUNDARY_TIMESTAMPS = [
    *[
        "2023-01-01",
        "2024-01-01",
        "2024-07-01",
        "2024-12-01",
        "2024-12-15",
        "2025-01-01",
        "2025-03-15",
        "2025-05-16",
    ],
    *[
        "2025-05-17",
        "2025-06-09",
        "2025-06-15",
        "2025-06-16",
        "2025-07-15",
        "2025-03-09 02:30",
        "2024-11-03 01:30",
    ],
]
_EXTREME_TIMESTAMPS = [
    "0001-01-02",
    "1582-10-10 12:00",
    "1969-12-31 23:59:59.999999",
    "9999-10-31 23:59:59",
]
_BIRTH_DATES = ["1900-01-01"] * 5 + [
    *[
        "2004-06-15",
        "2004-06-16",
        "1984-06-15",
        "1984-06-16",
        "1980-06-15",
        "1964-06-15",
        "1960-06-15",
        "1960-06-16",
    ],
    *["2000-02-29", "2026-06-14", "2026-06-15", "2122-05-21"],
]

_NUMBER_TEXTS = [
    "",
    "  ",
    " 007 ",
    "+5",
    "-0",
    "7.0",
    "7.",
    ".5",
    "1e3",
    "n/a",
    "$12.00",
    "٧",
    "7\n",
    "\u00a07",
    "1 2",
]
_RAW_TEXTS = {
    ID: [*_NUMBER_TEXTS, str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "1"],
    INT: [*_NUMBER_TEXTS, str(2**31 - 1), str(2**31), str(-(2**31))],
    PRICE: [
        *_NUMBER_TEXTS,
        "1.005",
        "-1.005",
        "99999999.994",
        "99999999.995",
        "100000000.00",
        "9" * 50,
    ],
    AMOUNT: [
        *_NUMBER_TEXTS,
        "1.005",
        "-0.004",
        "100000000.00",
        "9999999999.995",
        "1.00" + "4" * 50,
    ],
    DATE: [
        *["", " 2024-02-29 ", "0001-01-01", "9999-12-31"],
        *["2025-02-30", "0000-01-01", "2025-6-1", "2025-06-01 00:00:00"],
    ],
    TIME: [
        *[" ", "2025-03-09 02:30:00"],
        *[
            "2025-06-01 24:00:00",
            "2025-06-01 23:59:60",
            "2025-06-01T10:00:00",
            "2025-06-01",
        ],
    ],
}


class _EdgeCaseBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.keys = {
            name: [123, 2**63 - 1, -(2**63), *range(-3, size - 6)]
            for name, size in _ROW_COUNTS.items()
        }
        self.keys = {
            name: list(dict.fromkeys(keys)) for name, keys in self.keys.items()
        }
        for offset, kind in enumerate(("department", "lab_test", "medication")):
            self.keys[kind] = [3 * i + offset for i in range(_ROW_COUNTS[kind])]

    def instant(self) -> datetime:
        choice = self.random.choice
        if self.random.random() < 0.01:
            return datetime.fromisoformat(choice(_EXTREME_TIMESTAMPS))
        days = choice(
            [0, 0, 0, 1, -1, 7, 8, 29, 30, -30, self.random.randint(-400, 60)]
        )
        return datetime.fromisoformat(choice(_BOUNDARY_TIMESTAMPS)) + timedelta(
            days, choice([0, 0, 43_200]), choice([0, 0, 0, 1, -1])
        )

    def value(self, table: str, field: Field) -> object:
        choice = self.random.choice
        draw = self.random.random()
        if draw < 0.06:
            return None
        if field.parent:
            parent_keys = self.keys[field.parent]
            return (
                choice([4, 5, 999_999])
                if draw < 0.09
                else parent_keys[0] if draw < 0.42 else choice(parent_keys)
            )
        if field.type == TEXT:
            if draw < 0.07 and field.max_length:
                return choice("x😀 ") * (field.max_length + choice([0, 1]))
            return choice(
                _TEXT_VALUES.get((table, field.name))
                or _TEXT_VALUES.get(field.name)
                or ["a", "A", "a ", "", "é", "😀"]
            )
        if field.type == INT:
            return choice([0, 1, 2, 3, 4, 6, -1, 2**31 - 1])
        if field.type in (PRICE, AMOUNT):
            return choice(
                [
                    "0.00",
                    "0.01",
                    "1.00",
                    "1.01",
                    "2.00",
                    "-1.01",
                    "99999999.99",
                    "-99999999.99",
                    "250.75",
                ]
            )
        if field.name == "dob":
            return choice(_BIRTH_DATES)
        return self.instant().date() if field.type == DATE else self.instant()

    def row(self, table: str) -> dict:
        row = {
            field.name: self.value(table, field)
            for field in CDC_TABLES[table].fields[1:]
        }
        for start_col, end_col in (
            ("admit_date", "discharge_date"),
            ("start_date", "end_date"),
        ):
            if row.get(start_col) and row[end_col] and self.random.random() < 0.9:
                row[end_col] = row[start_col] + timedelta(
                    self.random.choice([-1, 0, 0, 1, 1, 6, 29])
                )
        return row

    def table(self, name: str) -> list[dict]:
        rows: list[dict] = []
        for key in self.keys[name]:
            is_duplicate = rows and self.random.random() < 0.1
            values = (
                self.random.choice([rows[0], rows[-1]])
                if is_duplicate
                else self.row(name)
            )
            rows.append({**values, CDC_TABLES[name].key: key})
        self.random.shuffle(rows)
        return rows

    def master_list(self) -> list[dict]:
        entries = [
            (key, kind)
            for kind in ("department", "lab_test", "medication")
            for key in self.keys[kind]
        ]
        return [
            {
                "entry_id": key,
                "kind": kind,
                **{
                    field.name: self.value(kind, field)
                    for field in MASTER_LIST.fields[2:]
                },
            }
            for key, kind in [*entries, (999_999, "Department")]
        ]

    def raw_text(self, field: Field, value: object) -> str | None:
        if field.type != TEXT and self.random.random() < 0.08:
            return self.random.choice([None, *_RAW_TEXTS[field.type]])
        if isinstance(value, datetime):
            return value.isoformat(" ", "seconds")
        return None if value is None else str(value)

    def change(self, change_id: int) -> dict:
        choice = self.random.choice
        table = CDC_TABLES[
            choice([*CDC_TABLES, *["appointment", "admission", "invoice"] * 3])
        ]
        row = {
            **self.row(table.name),
            table.key: choice([*self.keys[table.name][:30], *range(5000, 5010)]),
        }
        raw_values = [self.raw_text(field, row[field.name]) for field in table.fields]
        return {
            "change_id": change_id,
            "target_table": choice(
                [table.name] * 60 + [table.name.upper(), "department", None]
            ),
            "op": choice(["I", "U", "U", "D"] * 15 + ["u", " I", None]),
            "changed_at": self.instant(),
            "row_values": choice(
                [raw_values] * 60 + [raw_values[:-1], [*raw_values, "x"], [], None]
            ),
        }

    def change_feed(self) -> list[dict]:
        changes = [
            self.change(change_id)
            for change_id in [-(2**63), 2**63 - 1, *range(-50, 1200)]
        ]
        changes_with_duplicates = changes + self.random.choices(changes, k=150)
        self.random.shuffle(changes_with_duplicates)
        return changes_with_duplicates


def generate_edge_case_extracts(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every extract. Each table's first key, 123, is a hot key used by a third of its child rows."""
    builder = _EdgeCaseBuilder(seed)
    tables = {name: builder.table(name) for name in CDC_TABLES}
    return {
        **tables,
        "master_list": builder.master_list(),
        "change_feed": builder.change_feed(),
    }
