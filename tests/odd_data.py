"""Generate a small dataset with frequent data quality issues. The corrupted text is synthetic.

Values are drawn from short lists so that ties, version boundaries, overlaps and duplicates are
common. The data is skewed: one customer, one product and one order each account for about a third
of the rows.
"""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.schema import CUSTOMERS, EXPORT_HEADER, PRODUCTS, Dimension
from tests.rows import (
    BRONZE_SCHEMA,
    FACT_SCHEMA,
    format_csv_line,
    make_fact,
    key_of,
    make_line,
    build_dimension_schema,
)

_DAYS = [
    datetime.date(2022, 11, 30) + datetime.timedelta(days=31 * step)
    for step in range(16)
]
_TEXT_VALUES = {
    "customer_name": ["Ann"] * 4
    + ["ann", " Ann ", "Zo\u00eb", "Zoe\u0308", "Bo", "Cy", "😀", "ﬁ"],
    "address": ["1 Elm Road,Norby", "2 Oak Lane", "back\\slash", "x" * 2000],
    "city": ["Norby", "norby", "Sudby"],
    "state": ["NB", "SB"],
    "customer_type": ["Household", "Enterprise"],
    "account_manager": ["Max", "Kim", "Lou"],
    "order_priority": ["Normal", "Raised"],
    "product_name": ["Pen"] * 3
    + ['Monitor 14", grey', "PEN", "Ink", "Pad", "Café", "Mop"],
    "product_category": ["Stationery", "Electronics"],
    "product_container": ["Box", "Crate"],
    "ship_mode": ["Post", "Road", ""],
}
_MISSING_TEXT_VALUES = [
    None,
    "",
    "  ",
    "NA",
    " n/a ",
    "Null",
    "NaN",
    "-",
    "\tNA",
    "Unknown",
]
_BAD_MONEY = [
    None,
    "",
    "($5.00)",
    "-$5.00",
    "1.20E+03",
    "#VALUE!",
    "3.03 €",
    " $3.10 ",
    "NaN",
]
_BAD_DATES = [
    None,
    "2023-02-01",
    "1/2/2023",
    "31-02-2023",
    "soon",
    "01-01-2100",
    "05-03-0024",
]
_BAD_VALUES_BY_COLUMN = {
    "order_no": [None, "", " ", "__HIVE_DEFAULT_PARTITION__", "7"],
    "order_date": _BAD_DATES,
    "ship_date": _BAD_DATES,
    "order_quantity": [
        None,
        "5.7",
        ".5",
        "5.",
        "-3.9",
        " 7 ",
        "1,000",
        "1e3",
        "99999999999",
    ],
    "discount_percent": [None, "7", "7.5%", "%", "seven"],
    **dict.fromkeys(("cost_price", "retail_price", "order_total", "total"), _BAD_MONEY),
    **dict.fromkeys(_TEXT_VALUES, _MISSING_TEXT_VALUES),
}
_HEADERS = {
    "a.csv": EXPORT_HEADER,
    "b (2)+[x].csv": EXPORT_HEADER,
    "c%20.csv": EXPORT_HEADER,
    "d.CSV": EXPORT_HEADER,
    "e.csv": EXPORT_HEADER[::-1],
    "f.csv": EXPORT_HEADER[:1] + EXPORT_HEADER[2:],
    "g.csv": (
        *EXPORT_HEADER,
        "Loyalty Tier",
        "Rep `Note` v1.2",
        "Discount Percent",
        "total",
    ),
    "h.csv": None,
    "i.csv": EXPORT_HEADER,
    "j.csv": ("",),
    "_k.csv": EXPORT_HEADER,
    "l 10:30.csv": EXPORT_HEADER,
}


def _generate_order_no(rng: random.Random) -> str:
    return (
        f"{7 if rng.random() < 1 / 3 else rng.randrange(10, 90)}-{rng.randrange(1, 4)}"
    )


def _generate_line(rng: random.Random) -> dict:
    row = make_line(
        order_no=_generate_order_no(rng),
        order_date=f"{rng.choice(_DAYS[4:]):%d-%m-%Y}",
        retail_price=rng.choice(["$5.00", "$5.00", "$1,005.50"]),
        total=rng.choice(["$10.00", "$0.10", "$0.20"]),
        loyalty_tier=rng.choice([None, "Gold", "NA"]),
        **{column: rng.choice(values) for column, values in _TEXT_VALUES.items()},
    )
    return row | {
        column: rng.choice(bad_values)
        for column, bad_values in _BAD_VALUES_BY_COLUMN.items()
        if rng.random() < 0.08
    }


def _generate_bronze(rng: random.Random) -> pa.Table:
    rows = [_generate_line(rng) for _ in range(300)]
    rows += rng.sample(rows, 30) + [
        row | {"sub_total": "10"} for row in rng.sample(rows, 20)
    ]
    rows += [rows[0] | {"city": placeholder} for placeholder in _MISSING_TEXT_VALUES]

    def add_load_metadata(row: dict) -> dict:
        load_id = rng.choice([2, 3, 10])
        offset = datetime.timedelta(hours=load_id * 1000 + rng.randrange(4) * 13)
        return row | {
            "load_id": load_id,
            "received_at": datetime.datetime(2023, 3, 1) + offset,
        }

    return pa.Table.from_pylist([add_load_metadata(row) for row in rows], BRONZE_SCHEMA)


def _generate_versions(rng: random.Random, dimension: Dimension) -> pa.Table:
    rows = [
        {dimension.key: key_of(name), dimension.name: name}
        | {
            column: rng.choice([None, *_TEXT_VALUES[column] * 3])
            for column in dimension.attributes
        }
        | {
            "valid_from": rng.choice(_DAYS[:9]),
            "valid_until": rng.choice([None] * 5 + _DAYS[:12]),
        }
        for name in rng.choices(
            [*_TEXT_VALUES[dimension.name][:-2], "Unknown", "Gone"], k=40
        )
    ]
    return pa.Table.from_pylist(rows + rows[:4], build_dimension_schema(dimension))


def _generate_facts(rng: random.Random) -> pa.Table:
    def generate_fact() -> dict:
        order_date = rng.choice(_DAYS) + datetime.timedelta(
            days=rng.choice([0, 0, 1, 3])
        )
        ship_date = order_date + datetime.timedelta(
            days=rng.choice([-2, 0, 1, 2, 5, 40])
        )
        return make_fact(
            order_no=rng.choice([_generate_order_no(rng)] * 20 + ["7", "-1"]),
            customer_key=rng.choice(
                [None, *map(key_of, _TEXT_VALUES["customer_name"])]
            ),
            product_key=rng.choice([None, *map(key_of, _TEXT_VALUES["product_name"])]),
            date_key=order_date,
            ship_date=rng.choice([ship_date] * 9 + [None]),
            processing_date=rng.choice([order_date.replace(day=1)] * 9 + [None]),
            cost_price=rng.choice([None, 3.0, 7.35]),
            order_quantity=rng.choice([-2, 0, 1, 2, 9]),
            discount_percent=rng.choice([None, 0.0, 0.07, 0.075]),
            discount_amount=rng.choice([None, 1.0, 0.07]),
            total=rng.choice([-30.0, 0.0, 0.1, 0.2, 10.0, 1005.55]),
            **{
                column: rng.choice(_TEXT_VALUES[column])
                for column in ("account_manager", "order_priority", "ship_mode")
            },
        )

    rows = [generate_fact() for _ in range(400)]
    return pa.Table.from_pylist(rows + rows[:20] + rows[:5], FACT_SCHEMA)


def _generate_fact_names(rng: random.Random) -> pa.Table:
    columns = ("customer_name", "product_name")
    rows = [
        {"order_no": _generate_order_no(rng)}
        | {column: rng.choice([None, *_TEXT_VALUES[column]]) for column in columns}
        for _ in range(400)
    ]
    return pa.Table.from_pylist(rows + rows[:20])


def _generate_source_files(rng: random.Random) -> tuple[pa.Table, pa.Table]:
    files, lines = [], []
    for file_id, (name, header) in enumerate(_HEADERS.items()):
        arrived_at = datetime.datetime(2025, 2, 20) + datetime.timedelta(
            days=7 * file_id
        )
        header_line = header and ",".join(header)
        files.append(
            dict(
                file_id=file_id,
                file_name=name,
                arrived_at=arrived_at,
                header_line=header_line,
            )
        )
        if header:
            csv_lines = [
                format_csv_line(_generate_line(rng), header) for _ in range(30)
            ]
            csv_lines += [
                "",
                "   ",
                " \t",
                ",,,",
                "9-1,short",
                header_line,
                csv_lines[0],
                f"{csv_lines[1]},surplus",
            ]
            rng.shuffle(csv_lines)
            lines += [
                {"line_id": file_id * 100 + i, "file_id": file_id, "line_text": text}
                for i, text in enumerate(csv_lines)
            ]
    return pa.Table.from_pylist(files), pa.Table.from_pylist(lines)


def write_edge_case_inputs(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables for the built-in queries to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    files, lines = _generate_source_files(rng)
    inputs = {
        "raw_orders": _generate_bronze(rng),
        "drop_files": files,
        "drop_lines": lines,
        "stored_customers": _generate_versions(rng, CUSTOMERS),
        "stored_products": _generate_versions(rng, PRODUCTS),
        "stored_facts": _generate_facts(rng),
        "stored_fact_names": _generate_fact_names(rng),
    }
    for name, table in inputs.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
