"""Small synthetic versions of the sales tables, populated with edge-case rows."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadbay.sales import ORDER_COLUMNS
from loadbay.sources.dataset import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "plain",
        " Padded ",
        "\\N",
        "NULL",
        '"',
        '""',
        'say "hi"',
        "a,b",
        "a;b|c\td",
    ),
    *(
        "two\nlines",
        "\n",
        "a\r\nb",
        "a\rb",
        "end\\",
        '\\"',
        "#note",
        "﻿mark",
        "ÄÖ İ ß",
        "📦",
    ),
    *("é", "é", "～", "doc_id,text,lang,source,n_chars", 'long, "long"\n' * 3000),
]
VALID_DATES = [
    *(
        None,
        "",
        "3/4/2024",
        "03/04/2024",
        "03/04/2024 9:30",
        "2024-03-04 00:00:00",
        "3/25/2024",
    ),
    *(
        "2024-03-04 23:59:59",
        "4/30/2024 x\ny",
        "09/01/2024",
        "2/29/2024",
        "10/08/2000",
        "1/1/0001",
    ),
    *("12/31/9999", "10/10/1582 "),
]
INVALID_DATES = [
    *(
        " ",
        "2/30/2024",
        "2/29/2023",
        "25/03/2024",
        "13/13/2024",
        "2/24/03",
        "2024-03-04",
        "n/a",
    ),
    *(
        "1/1/0000",
        "0000-01-01 00:00:00",
        "2024-03-04 24:00:00",
        "3/4/2024\n",
        " 3/4/2024",
    ),
    *("3/4/20245", "٣/٤/٢٠٢٤", "003/04/2024", "2024-02-30 00:00:00", "0/1/2024"),
]
INVALID_NUMBERS = [
    *(
        "+1",
        " 1",
        "1 ",
        "1.5.",
        "1e3",
        "",
        "-",
        "٣",
        "1\n",
        "$1.50",
        "1.",
        ".5",
        "1.234",
    ),
    *("9223372036854775808", "123456789.00"),
]
DOUBLES = [
    None,
    0.0,
    0.1,
    1e-320,
    1.7976931348623157e308,
    2e-3,
    1 / 3,
    1e21,
    -123456789.125,
]
SPECIAL_DOUBLES = [float("nan"), float("inf"), float("-inf")]
ORDER_NUMBERS = [-(2**63), 2**63 - 1, 2**53 + 1, *range(1, 30)]
CUSTOMER_IDS = [None, 1, 1, 1, 1, 2, 3, 4, 5, -(2**63), 2**63 - 1, 999]
PRODUCT_IDS = [None, "", "A-1", "A-1", "a-1", "A-1 ", "B-2", "gone"]
STATUSES = [None, "", "  ", "open", "open", "Open", " SHIPPED ", "\tÄRGER", "shipped"]
PRICES = [None, *map(Decimal, ("0.00", "-0.50", "1.25", "19.90", "99999999.99"))]
QUANTITIES = [None, 0, 1, 2, -3, 2**31 - 1, -(2**31)]
COUNTRIES = [
    *(
        None,
        "",
        "Arvenia",
        "arvenia",
        "Arvenia ",
        "Il/vane",
        "Gal d'Or, %41",
        "Fjørland",
        "007",
    ),
]
CSV_HEADER = ",".join(ORDER_COLUMNS)
CSV_HEADER_VARIANTS = [
    *(
        CSV_HEADER,
        CSV_HEADER,
        CSV_HEADER.upper(),
        "﻿" + CSV_HEADER,
        CSV_HEADER.replace(",", ", "),
        "",
        "notes",
    ),
    *(
        '﻿"order_number"' + CSV_HEADER[12:],
        '"order" number' + CSV_HEADER[12:],
        CSV_HEADER + ",remarks",
    ),
    CSV_HEADER.replace("line_number", "#")
    .replace("quantity", "line_number")
    .replace("#", "quantity"),
    *(CSV_HEADER.replace("remarks", "\\N"), CSV_HEADER.replace(",", ";")),
    CSV_HEADER.replace("order_number", "n"),
]
FILE_NAMES = [
    *("a.csv", "_b.csv", ".c.csv", "o'b [1]+%20.csv", "ü.csv", "～.csv", "📦.csv"),
    *("d.CSV", "e.txt"),
]
# Timestamps around 02:00 on 10 March 2024, which falls in New York's daylight saving time gap.
START_TIME = datetime(2024, 3, 10, 1)
TIME_DELTAS = [
    timedelta(minutes=m)
    for m in (0, 30, 60, 61, 90, 24 * 60, 24 * 60 + 30, 9000, 170_000)
]


def write_tables(
    output_dir: Path, tables: dict[str, list[tuple]], part: str | None = None
) -> str:
    """Write each table as a single Parquet file, or add a part file to its directory if ``part`` is set."""
    for name, rows in tables.items():
        fields = [column.split(" ") for column in ALL_SCHEMAS[name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        path = output_dir / (
            f"{name}.parquet/{part}.parquet" if part else f"{name}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, path)
    return str(output_dir)


def make_empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in ALL_SCHEMAS}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime:
        return (
            START_TIME
            + choice(TIME_DELTAS)
            + choice([timedelta(), timedelta(), timedelta(microseconds=1)])
        )

    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    def make_order_row(dates: list) -> tuple:
        key = maybe_null(choice(ORDER_NUMBERS)), maybe_null(rng.randint(1, 12))
        value_pools = (
            CUSTOMER_IDS,
            PRODUCT_IDS,
            QUANTITIES,
            PRICES,
            STATUSES,
            EDGE_CASE_STRINGS,
        )
        return (*key, choice(dates), *map(choice, value_pools))

    def to_csv_field(value) -> str:
        if value is None:
            return choice(["", "\\N"])
        text = str(value)
        can_omit_quotes = (
            text not in ("", "\\N") and text[0] != '"' and not set(text) & set(",\r\n")
        )
        return (
            text
            if can_omit_quotes and rng.random() < 0.8
            else '"' + text.replace('"', '""') + '"'
        )

    def to_csv_record(row: tuple) -> str:
        return ",".join(map(to_csv_field, row))

    def to_malformed_record(row: tuple) -> str:
        numeric_idx = choice([0, 1, 3, 5, 6])
        return choice(
            [
                to_csv_record(
                    (
                        *row[:numeric_idx],
                        choice(INVALID_NUMBERS),
                        *row[numeric_idx + 1 :],
                    )
                ),
                to_csv_record(
                    (
                        *row[:numeric_idx],
                        choice(INVALID_NUMBERS),
                        *row[numeric_idx + 1 :],
                    )
                ),
                to_csv_record((*row[:2], choice(INVALID_DATES), *row[3:])),
                to_csv_record((*row[:2], choice(INVALID_DATES), *row[3:])),
                to_csv_record(row[: rng.randint(2, 8)]),
                to_csv_record(row) + ",",
                to_csv_record(row[:8]) + ',"rush" order',
                to_csv_record(row[:8]) + ",bare\r",
                ";".join(map(to_csv_field, row[:8])),
                CSV_HEADER,
                " ",
            ]
        )

    def make_csv_body(zone: str, error_rate: float) -> list[str]:
        dates = VALID_DATES + INVALID_DATES if zone == "data" else VALID_DATES
        rows = [make_order_row(dates) for _ in range(choice([0, 1, 3, 8, 20]))]
        landed_rows.extend(rows)
        csv_records = [
            (
                to_malformed_record(row)
                if rng.random() < error_rate
                else to_csv_record(row)
            )
            for row in rows
        ]
        csv_records += csv_records[:1] * choice([0, 0, 2])
        csv_records.insert(rng.randint(0, len(csv_records)), "")
        return csv_records[: choice([None, None, -1])]

    landed_rows, files = [], {}
    for day in (1, 2, 5, 6, 20, 28, 29, 30):
        for zone in ("data", "export", "inbox", "data2"):
            for _ in range(2):
                key = f"{zone}/2024-02-{day:02}/{choice(['north', 'North', 'south'])}/{choice(FILE_NAMES)}"
                error_rate = (
                    choice([0, 0.05, 0.4]) if day > 20 or zone == "inbox" else 0
                )
                reusable_bodies = [
                    files[k][1:] for k in files if k.startswith(zone + "/") and day == 6
                ]
                body = (
                    choice(reusable_bodies)
                    if reusable_bodies
                    else make_csv_body(zone, error_rate)
                )
                header = (
                    [choice(CSV_HEADER_VARIANTS)]
                    if zone in ("export", "inbox")
                    else [""]
                )
                files[key] = header + body
    files["export/2024-02-03/north/empty.csv"] = []
    files["export/2024-02-03/north/header.csv"] = [CSV_HEADER]
    files["data/2024-02-03/north/"] = []
    files["top.csv"] = make_csv_body("top", 0.2)
    files["inbox//odd//name.csv"] = [CSV_HEADER, *make_csv_body("inbox", 0.2)]
    for zone, key_length in (
        ("data", 255),
        ("data", 256),
        ("export", 255),
        ("export", 256),
    ):
        prefix = f"{zone}/2024-02-{21 + key_length % 255 * 8}/north/" + "ü" * 100 + "/"
        files[prefix.ljust(key_length - 4, "x") + ".csv"] = [
            "",
            *make_csv_body(zone, 0),
        ]

    objects = [
        (key, choice([0, 4095, 4096, 70_000]), make_timestamp()) for key in files
    ]
    records = [
        (k, record_no, text)
        for k, csv_records in files.items()
        for record_no, text in enumerate(csv_records, 1)
    ]
    records += [
        (
            "data/2024-02-01/north/stray.csv",
            7,
            to_csv_record(make_order_row(VALID_DATES)),
        )
    ]
    records += [("export/2024-02-03/north/empty.csv.bak", 1, "x")]
    file_keys = [key for key in files if len(key) <= 255][:45] + [
        "gone.csv",
        "DATA/a.csv",
    ]
    file_metadata = [
        (3 * n + 5, choice(file_keys), maybe_null(make_timestamp())) for n in range(70)
    ]

    event_keys = file_keys[:12] + ["work/1", "work/2", "top.csv"]
    event_types = ["put", "put", "copy", "copy", "copy", "delete", "PUT"]
    events = []
    for event_id in rng.sample(range(500), 160):
        event_time = make_timestamp()
        size = maybe_null(rng.randint(0, 99))
        received_at = event_time + choice(TIME_DELTAS[:5])
        events.append(
            (
                event_id,
                choice(event_keys),
                choice(event_types),
                maybe_null(choice(event_keys)),
                size,
                event_time,
                received_at,
            )
        )

    order_dates = [
        None,
        date(2024, 3, 4),
        date(2024, 4, 30),
        date(2000, 10, 8),
        date.min,
        date.max,
    ]
    order_timestamps = [
        None,
        datetime(2024, 7, 1),
        datetime(2024, 10, 1),
        datetime(2025, 1, 1),
    ]
    order_timestamps += [datetime(2024, 12, 1)]
    orders = [
        (
            order_number,
            choice(CUSTOMER_IDS),
            choice(order_dates),
            choice(STATUSES),
            choice(EDGE_CASE_STRINGS),
            choice([*order_timestamps, make_timestamp()]),
        )
        for order_number in ORDER_NUMBERS[:-4]
    ]
    order_lines = [
        (
            order_number,
            line_number,
            choice(PRODUCT_IDS),
            choice(QUANTITIES),
            choice(PRICES),
        )
        for order_number in ORDER_NUMBERS[:1] + ORDER_NUMBERS[2:]
        for line_number in range(1, rng.randint(1, 6))
    ]
    orders_by_number = {order[0]: order for order in orders}
    rows_matching_source = [
        (
            order_number,
            line_number,
            order[2] and f"{order[2]} 12:00:00",
            order[1],
            *rest,
            *order[3:5],
        )
        for order_number, line_number, *rest in order_lines[::2]
        if (order := orders_by_number.get(order_number))
    ]
    warehouse_rows = (
        landed_rows[: len(landed_rows) // 3]
        + [make_order_row(INVALID_DATES) for _ in range(30)]
        + rows_matching_source
    )
    change_types = ["insert", "update", "update", "delete", "Update"]
    changes = [
        (change_id, choice([5, 5, *ORDER_NUMBERS]), choice(change_types))
        + (
            make_timestamp(),
            choice(CUSTOMER_IDS),
            choice(order_dates),
            choice(STATUSES),
            choice(EDGE_CASE_STRINGS),
        )
        for change_id in rng.sample(range(-50, 500), 90)
    ]
    edge_case_timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
        make_timestamp(),
    ]

    tables = {
        "landing_objects": objects,
        "landing_records": records,
        "bucket_events": events + events[:25],
        "warehouse_orders": warehouse_rows + warehouse_rows[::3] + [(None,) * 9] * 2,
        "file_metadata": file_metadata,
        "source_orders": orders,
        "source_order_lines": order_lines,
        "source_customers": [
            (
                customer_id,
                choice(EDGE_CASE_STRINGS),
                country,
                choice(PRICES),
                choice([True, True, False, None]),
                make_timestamp(),
            )
            for customer_id, country in zip(
                [1, 2, 3, 4, 5, -(2**63), 2**63 - 1, 6, 7], rng.sample(COUNTRIES, 9)
            )
        ],
        "source_products": [
            ("A-1", "a", "tools", None),
            ("B-2", "b", None, None),
            ("", "c", "", None),
        ],
        "order_changes": changes + changes[:15],
        "documents": [
            (n, text, choice(EDGE_CASE_STRINGS), text, maybe_null(n))
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "events": [
            (
                n % 30,
                choice([*edge_case_timestamps, make_timestamp()]),
                maybe_null(n),
                choice(EDGE_CASE_STRINGS),
                value,
                choice(EDGE_CASE_STRINGS),
            )
            for n, value in enumerate((DOUBLES + SPECIAL_DOUBLES) * 4)
        ],
        "lineitem": [
            (n % 9, maybe_null(n), maybe_null(n), maybe_null(n))
            + tuple(choice(DOUBLES + SPECIAL_DOUBLES) for _ in range(4))
            + (text, choice(EDGE_CASE_STRINGS), choice(edge_case_timestamps))
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
