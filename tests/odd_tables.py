"""Generators for small random tables with a high share of edge cases. All values are synthetic."""

import random
from datetime import datetime, timedelta

from starvault.schemas import (
    CORRECTED_LINES,
    ENTITIES,
    EXPORT_LINES,
    SALE_COLUMNS,
    STAGED_SALES,
    Table,
)
from tests import plain_vault
from tests.rows import HEADER, make_export_lines, run

_NAMES = [
    "Ana",
    " ana ",
    "ANA",
    "Éva",
    "éva\t",
    "Юля",
    "a,b",
    'say "hi"',
    "#1",
    "😀",
    "～",
    " ",
    "",
]
_VALID_AMOUNTS = [
    "40",
    "40.0",
    " 40.00 ",
    "-7.5",
    "0",
    "-0",
    "007",
    "9999999999999999.99",
]
_INVALID_AMOUNTS = [
    "1.005",
    "1e3",
    ".5",
    "5.",
    "+5",
    "abc",
    "4\n",
    "٤",
    "12345678901234567",
    "",
]

# Edge-case values per column; any column can also be null.
_EDGE_CASE_VALUES = {
    "transaction_id": ["T1", "t1", " T1", "T11", ""],
    "customer_id": ["C1", " c1", "C12", ""],
    "customer_name": [*_NAMES, "2Ana"],
    "email": ["none@shop.example", " NONE@shop.example", "", " ", "5550100"],
    "phone": [0, -1, 5550100, 2**63 - 1],
    "product_id": ["P1", "p1 ", ""],
    "product_name": _NAMES,
    "category": ["toys", "Toys ", "line\nbreak", ""],
    "price": [
        0.0,
        -0.0,
        1.005,
        -2.675,
        100.0,
        99999999.995,
        1e15,
        1e300,
        float("nan"),
        float("inf"),
    ],
    "store_id": ["S1", "s1", ""],
    "store_name": ["Shop 1", "SHOP 1", "Shop 2 ", ""],
    "location": ["Southport", "southport", ""],
    "quantity": ["-1", " 2 ", "12", "0", "1.0", "two", "999999999", "1234567890"],
    "transaction_date": [
        *(
            "01/09/2024",
            " 2024-01-09 ",
            "2/29/2024",
            "12/31/2023",
            "1/1/0001",
            "1582-10-10",
        ),
        *(
            "2/29/2023",
            "13/1/2024",
            "2024-1-9",
            "1/9/24",
            "0000-01-01",
            "1/9/2024\n",
            "soon",
            "",
        ),
    ],
    "total_amount": _VALID_AMOUNTS + _INVALID_AMOUNTS,
    "cost": _VALID_AMOUNTS * 3 + _INVALID_AMOUNTS,
    "profit": _VALID_AMOUNTS * 3 + _INVALID_AMOUNTS,
}
_EDGE_CASE_CSV_FIELDS = [
    '"',
    'a"b',
    '"a"b',
    ' "a"',
    '""',
    '"NA"',
    "NULL",
    " NA",
    "x" * 101,
    "é" * 100,
    "+07",
    "9" * 19,
]
_PAST_LOAD_DATES = [
    datetime(2024, month, day, 2, 0, 8) for month in (5, 7, 10) for day in (1, 16)
]


def _generate_sales(
    rng: random.Random, load_dates: list[datetime], first_id: int
) -> list[dict]:
    """Generate overlapping batches in which the same sale recurs with different data quality issues."""
    rows = []
    for batch_index, load_date in enumerate(load_dates):
        for _ in range(70):
            sale_id = first_id + 20 * batch_index + rng.randrange(60)
            basket_rng = random.Random(sale_id // 3)
            sale_rng = random.Random(sale_id)
            customer = basket_rng.randrange(14)
            store = basket_rng.randrange(3)
            product = sale_rng.randrange(7)
            sale_date = datetime(2023, 11, 1) + timedelta(
                days=basket_rng.randrange(220)
            )
            row = {
                "transaction_id": f"T{sale_id}",
                "customer_id": f"C{customer}",
                "customer_name": "Ana",
                "email": f"buyer{customer}@post.example",
                "phone": 5550100 + customer,
                "product_id": f"P{product}",
                "product_name": "Kite",
                "category": ["Toys", "Garden"][product % 2],
                "price": 10.5 + product,
                "store_id": f"S{store}",
                "store_name": f"Shop {max(store, 1)}",
                "location": "Northport",
                "quantity": "2",
                "transaction_date": f"{sale_date.month}/{sale_date.day}/{sale_date.year}",
                "total_amount": f"{21 + 2 * product}.00",
                "cost": "15.00",
                "profit": f"{6 + 2 * product}.00",
                "load_date": load_date,
            }
            for name in rng.sample(SALE_COLUMNS, rng.choice([0, 0, 1, 1, 2, 5])):
                row[name] = (
                    None if rng.random() < 0.25 else rng.choice(_EDGE_CASE_VALUES[name])
                )
            rows += [row] * rng.choice([1, 1, 1, 2])
        rows.append({**dict.fromkeys(SALE_COLUMNS), "load_date": load_date})
    return rows


def _corrupt_vault(rng: random.Random, vault: dict[Table, list[dict]]) -> None:
    """Drop, duplicate and corrupt vault rows in place. Hash keys stay non-null, and unique in hubs."""
    timestamps = [*_PAST_LOAD_DATES, datetime(2024, 6, 1), run(8), run(9)]
    for entity in ENTITIES:
        hub = [row for row in vault[entity.hub] if rng.random() < 0.93]
        satellite = [row for row in vault[entity.satellite] if rng.random() < 0.95]
        satellite += [dict(row) for row in rng.sample(satellite, len(satellite) // 6)]
        for row in rng.sample(hub, len(hub) // 10):
            row[entity.business_key] = rng.choice([None, hub[0][entity.business_key]])
        for row in rng.sample(satellite, len(satellite) // 5):
            attribute = rng.choice(entity.satellite.columns[1:-4])
            defects = [
                {attribute: None},
                {attribute: rng.choice(satellite)[attribute]},
                {"is_actived": not row["is_actived"]},
                {"end_date": rng.choice([None, *timestamps])},
                {"load_date": rng.choice(timestamps)},
            ]
            row.update(rng.choice(defects))
        vault.update({entity.hub: hub, entity.satellite: satellite})


def _generate_csv_line(
    rng: random.Random, row: dict, num_columns: int, is_clean: bool
) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        should_quote = any(char in text for char in ',"') or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    fields = [format_field(row[name]) for name in SALE_COLUMNS[:num_columns]]
    if is_clean:
        fields[8], fields[14:] = "12.5", ["25", "N/A", "1.50"]
    elif rng.random() < 0.4:
        field_index = rng.choice([4, rng.randrange(num_columns)])
        fields[field_index : field_index + 1] = rng.sample(
            _EDGE_CASE_CSV_FIELDS, rng.choice([0, 1, 1, 1, 1, 2])
        )
    return ",".join(fields) + rng.choice(["", "\r"])


def _generate_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for run_number in (20, 21, 22):
        rows = _generate_sales(rng, [run(run_number)], first_id=10 * run_number - 80)
        file_specs = {
            "dirty": (rows[:40], 17),
            "short": (rows[40:55], 15),
            "clean": (rows[55:], 17),
        }
        for kind, (sales, num_columns) in file_specs.items():
            records = [
                _generate_csv_line(
                    rng, row, num_columns, kind == "clean" and run_number < 22
                )
                for row in sales
            ]
            records += (
                ["", "\r"]
                if kind == "clean"
                else ["", " ", HEADER, "," * (num_columns - 1)]
            )
            header = ",".join(SALE_COLUMNS[:num_columns])
            lines += make_export_lines(
                f"{kind}_{run_number}.csv", run(run_number), *records, header=header
            )
        lines += make_export_lines(f"header_only_{run_number}.csv", run(run_number))
    return lines


def _generate_corrections(rng: random.Random, lines: list[dict]) -> list[dict]:
    """Generate valid and invalid corrections, including one for an unknown file.

    A line can have several corrections, often with the same timestamp.
    """
    sales = _generate_sales(rng, [run(20)], first_id=110)
    target_lines = [
        *rng.choices(lines, k=len(lines)),
        {"file_name": "DIRTY_20.csv", "line_no": 2},
    ]
    return [
        {
            "file_name": line["file_name"],
            "line_no": line["line_no"],
            "corrected_at": run(rng.choice([21, 25])),
            "line_text": _generate_csv_line(
                rng, rng.choice(sales), 17, rng.random() < 0.3
            )
            * (rng.random() < 0.9),
        }
        for line in target_lines
    ]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate export lines, corrections, staged batches and a corrupted vault with realistic overlap."""
    rng = random.Random(seed)
    vault: dict[Table, list[dict]] = {}
    plain_vault.load(vault, _generate_sales(rng, _PAST_LOAD_DATES, first_id=0))
    _corrupt_vault(rng, vault)
    load_dates = [run(7), run(8), run(9), run(10).replace(microsecond=250)]
    lines = _generate_export_lines(rng)
    staged_sales = _generate_sales(rng, load_dates, first_id=100)
    return {
        EXPORT_LINES: lines,
        CORRECTED_LINES: _generate_corrections(rng, lines),
        STAGED_SALES: staged_sales,
        **vault,
    }
