"""Builders for the small synthetic tables used in tests."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from purchase_cadence.scaling.limits import BROADCAST_BYTES_KEY, TASK_ROWS_KEY

PURCHASE_SCHEMA = (
    "line_id bigint, user_id string, order_no string, order_date timestamp_ntz, item_name string, "
    "category string, quantity bigint, unit_price double, country string, client_type string, "
    "received_at timestamp_ntz"
)
AMENDMENT_SCHEMA = (
    "amendment_id bigint, amended_at timestamp_ntz, is_void boolean, "
    + PURCHASE_SCHEMA.replace(", received_at timestamp_ntz", "")
)
FORCE_LARGE_DATA_CONF = {TASK_ROWS_KEY: "40", BROADCAST_BYTES_KEY: "0"}
START = datetime(2024, 1, 1)
# A timestamp shared by many purchases that falls in New York's daylight saving time gap.
BURST_TIME = datetime(2024, 3, 10, 2, 24)


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def waits_table(
    spark: SparkSession,
    samples: Mapping[str | None, Iterable],
    data_type: str = "double",
) -> DataFrame:
    """Create a DataFrame with `category` and `interval_days` columns."""
    rows = [(category, wait) for category, waits in samples.items() for wait in waits]
    return table(spark, f"category string, interval_days {data_type}", rows)


def day(number: float) -> datetime:
    return START + timedelta(days=number)


def history_rows(histories: Mapping[tuple, Iterable[float | None]]) -> list[dict]:
    """Build purchase rows from the day offsets of each (user, category) pair."""
    rows = [
        {
            "user_id": user,
            "category": category,
            "item_name": "thing",
            "order_date": None if offset is None else day(offset),
        }
        for (user, category), day_offsets in histories.items()
        for offset in day_offsets
    ]
    return [
        {"line_id": n, "received_at": row["order_date"] or START, **row}
        for n, row in enumerate(rows)
    ]


def purchases_table(
    spark: SparkSession, histories: Mapping[tuple, Iterable[float | None]]
) -> DataFrame:
    return table(spark, PURCHASE_SCHEMA, history_rows(histories))


def make_dirty_purchases(count: int = 900, seed: int = 0) -> list[dict]:
    """Generate purchases with ties, nulls, near-identical strings, duplicates and late arrivals.

    About a third of the rows share a single guest ID.
    """
    rng = random.Random(seed)
    rows: list[dict] = []
    for line_id in rng.sample(range(10 * count), count):
        purchased_at = day(rng.randrange(400)) + timedelta(
            hours=rng.choice([0, 0, 1, 2.5, 23])
        )
        row = {
            "user_id": rng.choices(
                ["GUEST", None, "", f"u{rng.randrange(count // 12)}"], [34, 3, 1, 62]
            )[0],
            "order_no": rng.choice([None, *(f"o{n}" for n in range(12))]),
            "order_date": rng.choices(
                [purchased_at, None, datetime(2000, 1, 1), BURST_TIME], [88, 5, 1, 6]
            )[0],
            "item_name": rng.choice([None, "tea", 'rule 12" long', "nuts, salted"]),
            "category": rng.choices(
                ["Pantry", "pantry", "Pantry ", "茶器", "", None], [50, 15, 5, 20, 5, 5]
            )[0],
            "quantity": rng.choice([None, -1, 1, 2]),
            "unit_price": rng.choice([None, 0.0, 2.5]),
            "country": rng.choice([None, "North", "South"]),
            "client_type": rng.choice([None, "A", "B", "b"]),
            "received_at": max(purchased_at, BURST_TIME)
            + timedelta(days=rng.choices([0, 3, 7, 8, 150], [80, 8, 4, 4, 4])[0]),
        }
        if rows and rng.random() < 0.1:
            row = rng.choice(rows) | {"received_at": day(560)}
        rows.append(row | {"line_id": line_id})
    return rows


def make_dirty_amendments(
    purchases: list[dict], count: int = 150, seed: int = 1
) -> list[dict]:
    """Generate voids and restatements, including several per line, tied timestamps, unknown line IDs and duplicates."""
    rng = random.Random(seed)
    line_ids = [row["line_id"] for row in rng.sample(purchases, count // 2)] + list(
        range(-15, 0)
    )
    rows = []
    for amendment_id, values in enumerate(make_dirty_purchases(count, seed)):
        is_void = rng.random() < 0.3
        metadata = {
            "amendment_id": amendment_id,
            "line_id": rng.choice(line_ids),
            "amended_at": day(rng.randrange(4)),
        }
        rows.append(({} if is_void else values) | metadata | {"is_void": is_void})
    return rows + rows[::9]


def write_dirty_tables(data_dir: Path) -> None:
    """Write a full set of Parquet input tables derived from `make_dirty_purchases`."""
    purchases = make_dirty_purchases()
    rng = random.Random(2)
    buyer_ids = {
        user: index
        for index, user in enumerate(
            sorted({row["user_id"] or "" for row in purchases})
        )
    }
    rows = [
        row
        | {"buyer": buyer_ids.get(row["user_id"]), "date_text": _date_text(row, rng)}
        for row in purchases
    ]

    def select_columns(*names: str) -> list[tuple]:
        return [tuple(row[name] for name in names) for row in rows]

    def add_duplicates(records: list[tuple]) -> list[tuple]:
        return records + records[::7] + records[5:6] * 60

    def make_wait_string() -> str | None:
        wait_days = rng.lognormvariate(2, 0.7)
        return rng.choice(
            [
                f"{wait_days:.3f}",
                f" {wait_days:.1f} ",
                f"+{wait_days:.2e}",
                rng.choice([None, "14d", "-1"]),
            ]
        )

    tables = {
        "purchases": (PURCHASE_SCHEMA, purchases),
        "purchase_amendments": (AMENDMENT_SCHEMA, make_dirty_amendments(purchases)),
        "csv_lines": (
            "file_name string, line_no bigint, line_bytes binary",
            _export_lines(rows, rng),
        ),
        "invoice_lines": (
            "invoice_no string, invoice_date string, customer_id bigint, description string, category string, "
            "quantity bigint, unit_price double, country string",
            add_duplicates(
                select_columns(
                    "order_no",
                    "date_text",
                    "buyer",
                    "item_name",
                    "category",
                    "quantity",
                    "unit_price",
                    "country",
                )
            ),
        ),
        "reported_waits": (
            "uid string, cat string, client_type string, wait_days string",
            add_duplicates(
                [
                    (*row, make_wait_string())
                    for row in select_columns("user_id", "category", "client_type")
                ]
            )
            + [("a", "constant", "A", "0.1")] * 7
            + [("b", "single", "A", "3"), ("c", "unusable", "A", "soon")],
        ),
        "category_settings": (
            "category string, kde_bandwidth double, peak_prominence double, min_samples bigint",
            [
                ("Pantry", 3.0, 1e-4, None),
                ("pantry", math.nan, 9.0, 1),
                ("", -1.0, None, 10**9),
                ("Kites", 1.0, 0.0, 2),
            ],
        ),
        "events": (
            "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
            add_duplicates(
                select_columns("line_id", "order_date", "buyer", "category")
            ),
        ),
        "orders": (
            "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
            select_columns("line_id", "buyer", "order_date"),
        ),
        "lineitem": (
            "l_orderkey bigint, l_partkey bigint",
            add_duplicates(
                [
                    (order_key, rng.choice([None, *range(6)]))
                    for (order_key,) in [(-1,), *select_columns("line_id") * 2]
                ]
            ),
        ),
        "part": (
            "p_partkey bigint, p_type string, p_brand string",
            [
                (0, "BIG", "X"),
                (1, "BIG", "Y"),
                (2, "big", "X"),
                (3, None, "Y"),
                (4, "BIG", None),
            ],
        ),
        "customer": (
            "c_custkey bigint, c_mktsegment string",
            [(n, [None, "HOME", "WORK"][n % 3]) for n in range(50)],
        ),
    }
    for name, (schema, table_rows) in tables.items():
        pq.write_table(arrow_table(schema, table_rows), data_dir / f"{name}.parquet")


def _date_text(row: dict, rng: random.Random) -> str | None:
    formats = [
        "%Y-%m-%d %H:%M:%S",
        " %Y-%m-%dT%H:%M ",
        "%m/%d/%Y %H:%M",
        "%Y/%m/%d",
        "%b %d, %Y",
        "%Y%m%d",
        "unknown",
    ]
    return row["order_date"] and row["order_date"].strftime(rng.choice(formats))


def _export_lines(rows: list[dict], rng: random.Random) -> list[tuple]:
    """Generate deliberately corrupted CSV exports in two column orders, plus one file with no header."""
    column_mapping = {
        "UserId": "user_id",
        "OrderDate": "date_text",
        "ItemName": "item_name",
        "Category": "category",
        "Quantity": "quantity",
    }
    lines = [("headless.csv", 2, b"a,b,c")]
    for file_name, header, records in (
        ("a.csv", list(column_mapping), rows[::2]),
        ("a.csv.bak", sorted(column_mapping), rows[1::2]),
    ):
        lines.append((file_name, 1, ",".join(header).encode("utf-8-sig")))
        for line_no, row in enumerate(records, start=2):
            fields = [row[column_mapping[name]] for name in header]
            buffer = io.StringIO()
            (output_fields,) = rng.choices(
                [fields, fields[:3], [*fields, ""], []], [20, 1, 1, 1]
            )
            csv.writer(buffer, lineterminator="").writerow(output_fields)
            lines.append(
                (
                    file_name,
                    line_no,
                    buffer.getvalue().encode()
                    + rng.choices([b"", b"\xff"], [20, 1])[0],
                )
            )
    return lines
