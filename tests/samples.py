"""Builders for small test tables. All sales, posts and files here are synthetic."""

import dataclasses
import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from menumood import Config
from menumood.schemas import TABLE_SCHEMAS

START_DATE = datetime.date(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LEXICON = [
    {"term": term, "kind": kind, "weight": weight}
    for term, kind, weight in [
        ("good", "polar", 0.5),
        ("slow", "polar", -0.25),
        ("awful", "polar", -0.875),
        ("riquísimo", "polar", 1.0),
        ("👍", "polar", 0.5),
        ("plain", "polar", 0.0),
        ("fine", "polar", 0.1),
        ("odd", "polar", float("nan")),
        ("blank", "polar", None),
        ("it's ${odd}\\", "polar", 1.0),
        ("very", "intensifier", 1.5),
        ("endlessly", "intensifier", float("inf")),
        ("not", "negator", None),
    ]
]


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return START_DATE + datetime.timedelta(days=offset)


SELECTIONS = [
    {"filter_id": 1},
    {"filter_id": 2, "restaurant_id": 7},
    {"filter_id": 3, "restaurant_id": 7, "meal_type": "Dinner", "has_promotion": 1},
    {
        "filter_id": 4,
        "restaurant_type": "Cantina",
        "start_date": day(3),
        "end_date": day(20),
    },
    {"filter_id": 5, "meal_type": "Lunch", "start_date": day(40)},
    {"filter_id": 6, "start_date": day(9), "end_date": day(2)},
    {"filter_id": 7, "has_promotion": 0},
    {"filter_id": 8, "has_promotion": 0},
    {"filter_id": 9, "meal_type": "lunch "},
    {"filter_id": 10, "start_date": day(5), "end_date": day(5)},
]


def make_sale(
    date: int | str | None = 0, price="10", quantity: int | None = 1, **overrides
) -> dict:
    """Build a sales record. An integer ``date`` is a day offset from ``START_DATE``."""
    return {
        "date": str(day(date)) if isinstance(date, int) else date,
        "restaurant_id": 7,
        "restaurant_type": "Cantina",
        "menu_item_name": "Soup",
        "meal_type": "Dinner",
        "weather_condition": "clear",
        "has_promotion": 0,
        "actual_selling_price": None if price is None else Decimal(price),
        "quantity_sold": quantity,
        "received_at": datetime.datetime(2024, 1, 1, 12),
        **overrides,
    }


def make_post(date: int | str | None, text: str | None, **overrides) -> dict:
    """Build a post record. An integer ``date`` is a day offset from ``START_DATE``."""
    return {
        "date": str(day(date)) if isinstance(date, int) else date,
        "post_text": text,
        **overrides,
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write text files verbatim, without newline translation."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def write_config(folder: Path, config: Config) -> str:
    """Write ``config`` as a TOML file for the CLI and return its path."""
    settings = {
        name: value for name, value in dataclasses.asdict(config).items() if value
    }
    lines = "".join(
        f"{name} = {json.dumps(value)}\n" for name, value in settings.items()
    )
    return f"{write_files(folder, {'settings.toml': lines})}/settings.toml"


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, ties, date gaps, near-identical labels and tiny groups."""
    choice = random.Random(7).choice

    def random_date_string() -> str | None:
        d = day(choice([n for n in range(75) if n % 11 != 4]))
        variants = [f" {d} ", f"{d}T23:59:59", f"{d.month}/{d.day}/{d.year}"]
        return choice(
            [str(d)] * 20
            + variants
            + [choice([None, "", " ", "2024-02-30", "2024-1-5"])]
        )

    def random_received_at() -> datetime.datetime | None:
        return choice(
            [
                None,
                datetime.datetime(
                    2024, choice([1, 2, 3]), choice(range(1, 29)), 23, 59
                ),
            ]
        )

    items = [
        "Soup",
        "soup",
        "",
        "NA",
        ' a,"b"\\ ',
        "two\r\nlines",
        "é",
        "e\u0301",
        "\uff5e",
        "🌮",
    ]
    sales = [
        make_sale(
            random_date_string(),
            choice(["0.1", "0.2", "3.335", "12.0001", "0", "-4", None]),
            choice([1, 1, 2, 2, 3, 3, 5, 0, -2, 400, None]),
            restaurant_id=choice([7, 7, 7, 2, 10, 2**40, None]),
            restaurant_type=choice(
                ["Cantina", "Cantina", "Cantina ", "Bistro", "", None]
            ),
            menu_item_name=choice([*items, "Stew", "Tea", None]),
            meal_type=choice(["Dinner", "Dinner", "Lunch", "lunch", None]),
            weather_condition=choice(["clear", "fog", "null", None]),
            has_promotion=choice([0, 0, 1, 1, 2, -1, None]),
            received_at=random_received_at(),
        )
        for _ in range(600)
    ]
    sales += sales[:40]
    for restaurant_id, (name, days, price, quantity) in enumerate(
        [
            ("Single", [3], "1.005", 1),
            ("Twin A", [0, 4], "2.5", 2),
            ("Twin B", [1, 5], "2.5", 2),
            ("Steady", range(40), "0.1", 3),
            ("Unpriced", range(3), None, 2),
            ("Uncounted", [2, 40], "3", None),
            ("Returns A", [6], "9", -1),
            ("Returns B", [6], "9", -1),
        ],
        start=20,
    ):
        labels = {
            "restaurant_id": restaurant_id,
            "restaurant_type": name,
            "menu_item_name": name,
        }
        sales += [make_sale(offset, price, quantity, **labels) for offset in days]

    words = [entry["term"] for entry in LEXICON] + [
        "GOOD",
        "soup",
        "queue",
        "!",
        "🌮",
        "3",
        "суп",
    ]
    posts = [
        make_post(
            random_date_string(),
            choice(
                [
                    None,
                    choice([" ", "\n", ", "]).join(
                        choice(words) for _ in range(choice(range(9)))
                    ),
                ]
            ),
            received_at=random_received_at(),
        )
        for _ in range(150)
    ]
    posts += [*posts[:10], make_post(4, "good"), make_post(90, "awful")]

    contents = [
        "",
        '\ufeff\r\n"date",post_text\r\n',
        "Date, post_text,quantity_sold\n1,2,3",
        '"a,date"',
    ]
    files = [
        {"file_name": f"{i}.csv", "content": content}
        for i, content in enumerate(contents)
    ]
    return {
        "menu_sales": sales,
        "social_posts": posts,
        "sales_csv_files": files,
        "post_csv_files": files,
        "rated_posts": [
            {
                "post_id": i,
                "post_text": row["post_text"],
                "rating": choice([-1, 1, 1, 7, None]),
            }
            for i, row in enumerate(posts)
        ],
        "sentiment_lexicon": LEXICON,
        "dashboard_filters": SELECTIONS,
    }
