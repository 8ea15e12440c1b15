"""Synthetic edge-case tables with ties, nulls, orphaned foreign keys and malformed CSV records."""

import random
from datetime import datetime, timedelta

from marketloom.operators.overlaps import SMALL_GROUP_ROWS
from marketloom.sources.schema import TABLES
from tests import small_shop
from tests.support import format_csv_records

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
BUYERS = [*[f"u{n}" for n in range(70)], "", "U1", "u1 ", "～", "\U0001f600"]
CATEGORIES = [
    None,
    "",
    "casa",
    "casa ",
    "CASA",
    "lar",
    "jogos",
    "mudo",
    "unknown",
    'a,"b"\nc',
]
TRANSLATIONS = [
    ("casa", "home"),
    ("lar", "home"),
    ("mudo", None),
    ("", " "),
    ("unused", "spare"),
]
STATUSES = [
    *["delivered"] * 6,
    "created",
    "created",
    "canceled",
    "Canceled",
    "unavailable",
    None,
]
AMOUNTS = [
    None,
    0,
    0,
    10,
    10,
    10,
    "0.01",
    "19.99",
    "33.35",
    "-4.50",
    250,
    "99999999.99",
]
ZIP_PREFIXES = [None, "", "01037", "1037", "20040", "69900", "99999"]
CITIES = [None, "", "são", "são", "SÃO", "rio "]
STATES = [None, "AB", "ab", "CD", ""]
COORDINATES = [
    None,
    0.0,
    -0.0,
    90.0,
    -23.5,
    -23.51,
    -46.625,
    12.25,
    91.0,
    -180.0,
    float("nan"),
]
TEXTS = [
    None,
    None,
    "",
    " ",
    "NULL",
    "bom bom",
    'ruim, "muito"\r\nruim \\ \U0001f620',
    "a\rb",
]

# Year, week and month boundaries, a leap day, and hours skipped or repeated by DST transitions.
BASE_TIMESTAMPS = [
    "2022-12-31 23:30",
    "2023-03-26 02:30",
    "2023-06-30 23:30",
    "2023-10-29 02:00",
]
BASE_TIMESTAMPS += ["2023-01-01 23:30", "2023-12-03 23:59", "2024-02-29 12:00"]
DELAYS_SECONDS = [
    0,
    0,
    0.000001,
    1800,
    1800.000001,
    3600,
    3601,
    86400,
    172800,
    172801,
    9 * 86400,
]

MALFORMED_FIELDS = [
    "",
    '""',
    " ",
    '"1,50"',
    "oops",
    "01",
    " 1 ",
    "+1",
    "4.0",
    "1e3",
    "1.005",
    "NaN",
]
MALFORMED_FIELDS += [
    "9999999999.995",
    "2147483648",
    "2023",
    "2023-02-29",
    "x" * 129,
    'a"b',
    '"a',
]


def tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all eleven tables. Only primary key and NOT NULL constraints hold."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_delay(start: datetime) -> datetime:
        return start + timedelta(seconds=choice(DELAYS_SECONDS))

    def make_timestamp(null_rate: float = 0.1) -> datetime | None:
        base_time = datetime.fromisoformat(choice(BASE_TIMESTAMPS))
        return None if rng.random() < null_rate else add_delay(add_delay(base_time))

    def make_address() -> tuple:
        return choice(ZIP_PREFIXES), choice(CITIES), choice(STATES)

    def make_order(n: int) -> tuple:
        customer_id = f"c{choice([n, n, n, 0, 999])}"
        purchased_at = make_timestamp()
        stage_times = [
            choice(
                [None, make_timestamp(), add_delay(purchased_at or make_timestamp(0))]
            )
            for _ in range(4)
        ]
        return f"o{n}", customer_id, choice(STATUSES), purchased_at, *stage_times

    def make_item(order_no: int, seq_no: int) -> tuple:
        foreign_keys = (
            f"p{min(rng.randrange(45), rng.randrange(45))}",
            f"s{rng.randrange(1, 9)}",
        )
        return (
            f"o{order_no}",
            seq_no,
            *foreign_keys,
            make_timestamp(),
            choice(AMOUNTS),
            choice(AMOUNTS),
        )

    def make_review(order_no: int, n: int) -> tuple:
        score = choice([None, 0, 1, 2, 3, 4, 5, 6])
        return (
            f"r{n}",
            f"o{order_no}",
            score,
            choice(TEXTS),
            choice(TEXTS),
            make_timestamp(),
            make_timestamp(0.4),
        )

    def make_update(update_id: int) -> tuple:
        event_time = add_delay(add_delay(datetime(2023, 3, 24, 2, 30)))
        return (
            update_id,
            event_time,
            add_delay(event_time),
            *make_order(rng.randrange(150, 230)),
        )

    updates = [make_update(update_id) for update_id in range(300)]
    rows = {
        "customers": [(f"c{n}", choice(BUYERS), *make_address()) for n in range(210)],
        "sellers": [(f"s{n}", *make_address()) for n in range(8)],
        "products": [
            (
                f"p{n}",
                choice(CATEGORIES),
                *[choice([None, -5, 0, 7, 900]) for _ in range(7)],
            )
            for n in range(40)
        ],
        "category_translation": TRANSLATIONS,
        "geolocation": [
            (
                choice(ZIP_PREFIXES[:-1]),
                choice(COORDINATES),
                choice(COORDINATES),
                *make_address()[1:],
            )
            for _ in range(120)
        ]
        + [("99999", 0.0, 0.0), (None,), (None,)],
        "shop_orders": [make_order(n) for n in range(200)],
        "order_items": [
            make_item(n, seq_no)
            for n in range(220)
            for seq_no in range(
                SMALL_GROUP_ROWS + 1 if n < 3 else choice([0, 1, 1, 2, 5])
            )
        ],
        "payments": [
            (
                f"o{n}",
                seq_no,
                choice([None, "voucher", "VOUCHER"]),
                choice([None, 0, 3]),
                choice(AMOUNTS),
            )
            for n in range(205)
            for seq_no in range(choice([0, 1, 1, 3]))
        ],
        "reviews": [
            make_review(n, k) for n in range(205) for k in range(choice([0, 1, 1, 3]))
        ],
        "order_updates": updates + rng.sample(updates, 30),
    }
    return {**rows, "csv_records": _generate_csv_records(rows, rng)}


def _generate_csv_records(rows: dict[str, list], rng: random.Random) -> list[tuple]:
    """Generate five CSV deliveries: malformed, no orders, incomplete, valid and unknown table."""

    def maybe_corrupt(record: str) -> str:
        fields = record.split(",")
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        return rng.choice(
            [record] * 14 + [",".join(fields)] * 4 + [record + ",", record[:9]]
        )

    files = {("e", "notes", "notes.csv"): ["header", "text"]}
    for table in TABLES:
        header, *records = format_csv_records(table, rows[table.name])
        valid_records = format_csv_records(table, small_shop.tables()[table.name])
        files["a/1", table.name, "first.csv"] = [
            "﻿" + header,
            *map(maybe_corrupt, records),
        ]
        files["a/1", table.name, "second.csv"] = [
            "renamed",
            *map(maybe_corrupt, records[::7]),
        ]
        files["b", table.name, "only.csv"] = (
            valid_records if table.name == "sellers" else [header]
        )
        files["d", table.name, "only.csv"] = valid_records
        if table.name != "sellers":
            files["c", table.name, "only.csv"] = valid_records
    lines = [
        (*file_key, n, text)
        for file_key, texts in files.items()
        for n, text in enumerate(texts)
    ]
    return [(record_id, *line) for record_id, line in enumerate(lines)]
