"""Builders for small test tables.

The dates, labels and amounts in :func:`make_sample_lines` come from a well-known sample dataset of retail orders.
All other names, orders and corrupted values are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import (
    LINE_CHANGES,
    LINE_FIELDS,
    ORDER_HEADER,
    RAW_LINES,
    StarSchema,
    Table,
)
from orderloom.sources.dataset import INPUT_TABLES, table_path

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "back\\slash\\",
        '\\"',
        "tab\there",
        "it's",
    ),
    *(
        "line\nbreak",
        "carriage\rreturn",
        "both\r\nends",
        "\n",
        "#hash",
        "null",
        "NULL",
        "${env:HOME}",
        "nul\0byte",
    ),
    *(
        "Crème",
        "青",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "\N{BYTE ORDER MARK}marked",
        "long " * 1000,
    ),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,4)": pa.decimal128(14, 4),
    "decimal(24,4)": pa.decimal128(24, 4),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def make_df(spark: SparkSession, table: Table | str, rows: list) -> DataFrame:
    """Build a DataFrame from dicts or tuples, using a ``Table`` or a ``'name type, name type'`` string as schema."""
    if isinstance(table, str):
        table = Table("rows", dict(column.split() for column in table.split(", ")))
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(table, records), table.ddl)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), table_path(str(folder), name)
        )
    return str(folder)


def make_raw_line(number: int, **overrides) -> dict:
    """Build a raw order line from valid defaults, with ``overrides`` applied."""
    fields = (
        f"{number}|O-1|3/4/2023|3/6/2023|Road|C-1|Ada Quill|Household|Orland|Oskwick|Northmark|01234|Coastal|"
        "P-1|Kitchen|Cutlery|Spoon|10.5|2|0.1|3.25"
    )
    return {"line_no": number, **dict(zip(LINE_FIELDS, fields.split("|"))), **overrides}


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a DataFrame with one raw order line per dict of overrides, numbered from 1."""
    return make_df(
        spark,
        RAW_LINES,
        [
            make_raw_line(number, **fields)
            for number, fields in enumerate(overrides, start=1)
        ],
    )


def to_tsv(lines: list[dict]) -> str:
    header = [name.replace("_", " ").title() for name in LINE_FIELDS]
    rows = [header, *([line[name] for name in LINE_FIELDS] for line in lines)]
    return "".join("\t".join(row) + "\n" for row in rows)


def make_sample_lines() -> list[dict]:
    """Return lines for three orders, three customers and five products, few enough to verify totals by hand."""
    orders = {
        "A": ("11/8/2016", "Second Class", "Consumer", "Kentucky", "South"),
        "B": ("6/12/2016", "Second Class", "Corporate", "California", "West"),
        "C": ("10/11/2015", "Standard Class", "Consumer", "Florida", "South"),
    }
    lines = [
        ("A", "Furniture", "261.96", "2", "0", "41.9136"),
        ("A", "Furniture", "731.94", "3", "0", "219.582"),
        ("B", "Office Supplies", "14.62", "2", "0", "6.8714"),
        ("C", "Furniture", "957.5775", "5", "0.45", "-383.031"),
        ("C", "Office Supplies", "22.368", "2", "0.2", "2.5164"),
    ]
    return [
        make_raw_line(
            number,
            **dict(
                zip(
                    ("order_id", "category", "sales", "quantity", "discount", "profit"),
                    line,
                )
            ),
            **dict(
                zip(
                    ("order_date", "ship_mode", "segment", "state", "region"),
                    orders[line[0]],
                )
            ),
            customer_id=f"C-{line[0]}",
            customer_name=f"Zoë {line[0]}",
            product_id=f"P-{number}",
            product_name=f"Item | {number}",
        )
        for number, line in enumerate(lines, start=1)
    ]


def make_empty_tables() -> dict[str, list[dict]]:
    return {name: [] for name in INPUT_TABLES} | {
        "saved_selections": EdgeCaseRowGenerator(0).selections()
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality values so that ties, duplicates and edge cases are common."""
    generator = EdgeCaseRowGenerator(seed)
    warehouse_tables = generator.model()
    tables = {
        "raw_order_lines": generator.raw_lines(),
        "source_file_lines": generator.file_lines(),
        "order_line_changes": generator.changes(),
        "saved_selections": generator.selections(),
    }
    for name, existing, incoming in zip(
        StarSchema._fields, warehouse_tables, generator.model(extra_keys=4)
    ):
        tables[f"wh_{name}"], tables[f"stg_{name}"] = existing, generator.staged(
            existing, incoming
        )
    return tables


class EdgeCaseRowGenerator:
    IDS = [
        "",
        "A",
        "A ",
        "a",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        *(f"K{number}" for number in range(200)),
    ]
    LABELS = {
        "ship_mode": ["Economy Road", "Tracked Parcel", ""],
        "segment": ["Household", "Business", "business"],
        "country": ["Orland"],
        "city": ["Brelmouth", "Oskwick", "Ulm's Landing", ""],
        "state": ["North", "Ébrand", ""],
        "postal_code": ["01234", "1234", "77", ""],
        "region": ["Coastal", "Highland", "Coastal "],
        "category": ["Kitchen", "Stationery", ""],
        "sub_category": ["Pens", "Pots", "a|b", ""],
    }
    DAYS = [
        date(2021, 1, 1),
        date(2022, 12, 31),
        date(2024, 2, 29),
        date(2024, 6, 30),
        date(2024, 7, 1),
    ]
    DAYS += [
        date(2023, 1, 1) + timedelta(days=offset)
        for offset in (0, 1, 6, 7, 27, 28, 29, 30, 56, 364, 365)
    ]
    AMOUNTS = [
        Decimal(text)
        for text in (
            "10",
            "10",
            "10",
            "20",
            "0",
            "-10",
            "10.01",
            "10.0101",
            "0.0001",
            "33.3333",
        )
    ]
    DISCOUNTS = [
        Decimal(text) for text in ("0", "0.2", "0.2001", "0.4", "1", "1.0001", "-0.1")
    ]
    BAD_TEXT = [
        None,
        "",
        "N/A",
        " NA",
        " ",
        "12d",
        "1e2",
        " .00005\N{NO-BREAK SPACE}",
        "0.00015",
        "-2.9",
        "1e10",
    ]
    BAD_TEXT += [
        "2/30/2023",
        "2023-03-04 7:05",
        "2023-3-4",
        "3/4/2023 24:00",
        "\N{IDEOGRAPHIC SPACE}5.\t",
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def values(self, extra_keys: int = 0) -> dict:
        """Return random values for the star schema's columns; some foreign keys are orphaned."""
        order_date = self.pick(self.DAYS)
        return {
            **{name: self.pick(labels) for name, labels in self.LABELS.items()},
            **{
                name: self.pick(self.AMOUNTS)
                for name in ("sales_total", "profit_total", "sales_amount", "profit")
            },
            "customer_id": self.pick(self.IDS[: 14 + extra_keys]),
            "product_id": self.pick(self.IDS[: 16 + extra_keys]),
            "order_id": self.pick(self.IDS[: 90 + extra_keys]),
            "customer_name": self.pick(EDGE_CASE_TEXTS),
            "product_name": self.pick(EDGE_CASE_TEXTS),
            "order_date": order_date,
            "ship_date": order_date + timedelta(days=self.random.randint(-2, 4)),
            "item_count": self.random.randint(0, 3),
            "quantity": self.random.randint(-1, 3),
            "discount": self.pick(self.DISCOUNTS),
        }

    def model(self, extra_keys: int = 0) -> list[list[dict]]:
        keys = {
            "customer_id": [*self.IDS[: 12 + extra_keys], "never orders"],
            "product_id": [*self.IDS[: 14 + extra_keys], "never sold"],
            "order_id": self.IDS[: 80 + extra_keys],
            "item_id": range(-5, 200 + 10 * extra_keys),
        }
        return [
            [{**self.values(extra_keys), key: value} for value in values]
            for key, values in keys.items()
        ]

    def staged(self, existing: list[dict], incoming: list[dict]) -> list[dict]:
        rows = self.random.choices(
            existing, k=len(existing) // 3
        ) + self.random.choices(incoming, k=len(incoming))
        return [
            {**row, self.pick(list(row)): None} if self.random.random() < 0.3 else row
            for row in rows
        ]

    def raw_lines(self) -> list[dict]:
        lines = []
        for number in self.random.sample(range(-100, 1000), 300):
            values = self.values(extra_keys=40)
            texts = {
                name: values[name] or " "
                for name in ("order_id", "postal_code", "customer_name", "product_name")
            }
            ids = {
                name: self.pick(["", " "]) + (values[name] or " ")
                for name in ("customer_id", "product_id")
            }
            line = make_raw_line(
                number, row_id=str(self.random.randint(1, 400)), **texts, **ids
            )
            lines.append(self.damage(line, LINE_FIELDS))
        return lines

    def damage(self, line: dict, columns) -> dict:
        weighted_columns = [
            *columns,
            "sales",
            "sales",
            "quantity",
            "discount",
            "profit",
        ]
        return line | {
            self.pick(weighted_columns): self.pick(self.BAD_TEXT)
            for _ in range(self.random.randint(0, 2))
        }

    def file_lines(self) -> list[dict]:
        one_line_texts = [
            text for text in EDGE_CASE_TEXTS if not {"\r", "\n"} & set(text)
        ]
        numbers = iter(range(1, 1000))

        def quote_field(text: str | None) -> str:
            needs_quotes = text and (text.startswith('"') or "\t" in text)
            return (
                '"' + (text or "").replace('"', '""') + '"'
                if needs_quotes or self.random.random() < 0.1
                else text or ""
            )

        def make_records(columns, count: int) -> list[str]:
            lines = []
            for _, number in zip(range(count), numbers):
                texts = {
                    name: self.pick(one_line_texts)
                    for name in ("customer_name", "product_name", "note")
                }
                ids = {
                    name: self.pick(self.IDS[:12])
                    for name in ("customer_id", "product_id")
                }
                line = self.damage(
                    make_raw_line(number, order_id=f"O-{number}", **texts, **ids),
                    LINE_FIELDS[2:],
                )
                lines.append("\t".join(quote_field(line[name]) for name in columns))
            return lines

        header = "\t".join(LINE_FIELDS)
        alt_columns = ["note", *reversed(LINE_FIELDS)]
        alt_header = "\t".join(
            f'" {name.replace("_", self.pick(["", " ", "-", "/"])).upper()} "'
            for name in alt_columns
        )
        files = {
            "plain.tsv": [
                "",
                " \t",
                header,
                *make_records(LINE_FIELDS, 30),
                "",
                *make_records(LINE_FIELDS[:5], 2),
                "",
            ],
            "2023 = ünï%20code+.csv": [
                "\N{BYTE ORDER MARK}" + alt_header,
                *make_records(alt_columns, 30),
            ],
            "007": [header + "\tSales", *make_records([*LINE_FIELDS, "note"], 10)],
            "_header only": [header],
            "blank": ["", " "],
            "long": [
                header,
                *make_records(LINE_FIELDS, 3),
                *make_records([*LINE_FIELDS, "note"], 1),
            ],
            "commas": [",".join(LINE_FIELDS), "1,2"],
        }
        # Line numbers are non-contiguous and interleaved across files.
        rows = [
            {
                "line_no": (line_index * 1000 - 5000) * len(files) + file_index,
                "file_name": name,
                "line_text": text,
            }
            for file_index, (name, texts) in enumerate(files.items())
            for line_index, text in enumerate(texts)
        ]
        return self.random.sample(rows, len(rows))

    def changes(self) -> list[dict]:
        rows = []
        for change_id in self.random.sample(range(1000), 250):
            steps = self.pick([0, 48, 96]) + self.random.randint(0, 12)
            changed_at = datetime(2025, 3, 8) + timedelta(
                minutes=30 * steps, microseconds=self.pick([0, 0, 0, 1])
            )
            delay = timedelta(
                seconds=self.pick([-0.5, 0, 1800, 3600, 3600.000001, 86400, 86401])
            )
            values = self.values() | {"customer_id": self.pick(self.IDS[:4])}
            line = {name: values[name] for name in LINE_CHANGES.columns[5:]}
            change_type = self.pick(
                ["insert"] * 5 + ["update", "delete", "delete", "DELETE"]
            )
            if change_type == "delete" and self.random.random() < 0.8:
                line = {}
            elif self.random.random() < 0.1:
                line[self.pick([*ORDER_HEADER, "sales_amount", "discount"])] = None
            timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
            ids = {"change_id": change_id, "item_id": self.random.randint(170, 220)}
            rows.append({**ids, **timestamps, "change_type": change_type, **line})
        rows += self.random.choices(rows, k=60)
        return self.random.sample(rows, len(rows))

    def selections(self) -> list[dict]:
        year = {"start_date": date(2023, 1, 1), "end_date": date(2023, 12, 31)}
        variants = [
            {},
            {"top_n": 0, "categories": ["Kitchen", "Kitchen", None]},
            {"cities": [None]},
            {**year, "cities": ["", "Oskwick"], "top_n": 2},
            {**year, "compare_previous": False, "regions": ["Coastal "], "top_n": -1},
            {"start_date": date(2023, 1, 1), "end_date": date(2023, 1, 1)},
            {
                "start_date": date(2023, 1, 1),
                "end_date": date(2024, 12, 30),
                "segments": ["Business"],
            },
            {
                "start_date": date(2023, 1, 1),
                "end_date": date(2024, 12, 31),
                "ship_modes": ["", "unknown"],
            },
            {"start_date": date(2024, 1, 1), "end_date": date(2023, 1, 1)},
        ]
        defaults = {
            "start_date": date(1900, 1, 1),
            "end_date": date.max,
            "top_n": 10,
            "compare_previous": True,
        }
        filters = dict.fromkeys(
            ("cities", "categories", "segments", "regions", "ship_modes"), []
        )
        return [
            {"selection_id": number, **defaults, **filters, **variant}
            for number, variant in enumerate(variants)
        ]
