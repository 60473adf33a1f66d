"""Synthetic shop data with edge cases: nulls, ties, duplicates, unknown keys and deliberately malformed CSV lines.

Keys are skewed: one customer, one product and one order number each account for about a third of lines and changes.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from starmart.sources.schemas import CUSTOMERS, PRODUCTS, SALES, Table
from tests.shop import make_change, make_csv_lines, make_reading

CUSTOMER_KEYS = [7, -(2**63), 2**63 - 1, -1, 0, *range(10, 70)]
PRODUCT_KEYS = [3, -(2**63), 2**63 - 1, -1, 0, *range(10, 40)]
UNKNOWN_KEYS = [900, 901]
NAMES = ["Ann", " ANN ", "Éva", "éva", "Eva", "", "  ", "李", 'Jo "Jr", II', "x" * 51]
COUNTRIES = [
    "Northland",
    "Northland",
    "Northland ",
    "NORTHLAND",
    "Südmark",
    "",
    "n/a",
    "\U0001f6f6",
    "Ａ",
]
CATEGORIES = ["Boats", "boats", "Gear", ""]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    sales = [_random_sale(rng) for _ in range(600)]
    sales += rng.sample(sales, 30)
    customers = [_random_customer(rng, key) for key in CUSTOMER_KEYS]
    products = [_random_product(rng, key) for key in PRODUCT_KEYS]
    corrections = [
        {**_random_sale(rng), **{name: row[name] for name in SALES.key}}
        for row in rng.choices(sales, k=150)
    ]
    return {
        "fact_sales": sales,
        "dim_customers": [*customers, _random_customer(rng, 500)],
        "dim_products": [*products, _random_product(rng, 500)],
        "sales_feed": _random_feed(
            rng, SALES, corrections + [_random_sale(rng) for _ in range(150)]
        ),
        "customer_feed": _random_feed(
            rng,
            CUSTOMERS,
            [_random_customer(rng, _key(rng, CUSTOMER_KEYS)) for _ in range(90)],
        ),
        "product_feed": _random_feed(
            rng,
            PRODUCTS,
            [_random_product(rng, _key(rng, PRODUCT_KEYS)) for _ in range(45)],
        ),
        "sales_csv": _random_extract(rng, SALES, sales),
        "customers_csv": _random_extract(
            rng, CUSTOMERS, customers + [_random_customer(rng, 7) for _ in range(30)]
        ),
        "products_csv": _random_extract(
            rng, PRODUCTS, products + [_random_product(rng, 3) for _ in range(20)]
        ),
        "stock_levels": [_random_reading(rng) for _ in range(300)],
    }


def _key(rng: Random, keys: list[int]) -> int:
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys + UNKNOWN_KEYS)


def _inject_nulls(rng: Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _random_sale(rng: Random) -> dict:
    order_id = rng.randrange(120)
    order_date = date(2020, 10, 31) + timedelta(
        days=16 * order_id + rng.choice([0, 0, 0, 1, 365])
    )
    quantity = rng.choice([1, 1, 1, 2, 3, 12, 0, -1])
    price = Decimal(rng.choice(["10", "10", "12.50", "0.01", "0", "99.99", "-5"]))
    order_number = rng.choice(
        [f"SO{order_id}"] * 12
        + [f"so{order_id}", f"SO{order_id} ", "", "S" * 21, "\U0001f6f6", "Ａ"]
    )
    row = {
        "order_number": "SO-BULK" if rng.random() < 1 / 3 else order_number,
        "product_key": _key(rng, PRODUCT_KEYS),
        "customer_key": _key(rng, CUSTOMER_KEYS),
        "order_date": order_date,
        "shipping_date": order_date
        + timedelta(days=rng.choice([0, 1, 3, 7, 7, 8, 8, 45, -2])),
        "due_date": order_date + timedelta(days=12),
        "sales_amount": price * quantity,
        "quantity": quantity,
        "price": price,
    }
    return _inject_nulls(rng, row)


def _random_customer(rng: Random, key: int) -> dict:
    birthdates = [
        "2004-02-29",
        "2006-02-28",
        "2006-03-01",
        "1900-01-01",
        "2030-05-05",
        "1975-12-31",
        "1960-01-01",
    ]
    row = {
        "customer_id": rng.randrange(120),
        "customer_number": rng.choice([f"C{rng.randrange(120)}"] * 8 + ["", " "]),
        "first_name": rng.choice(NAMES),
        "last_name": rng.choice(NAMES[:6]),
        "country": rng.choice(COUNTRIES),
        "marital_status": rng.choice(["Single", "Married"]),
        "gender": rng.choice(["Female", "Male", "Other", "n/a"]),
        "birthdate": rng.choice(birthdates),
        "create_date": "2020-01-01",
    }
    return {"customer_key": key, **_inject_nulls(rng, row)}


def _random_product(rng: Random, key: int) -> dict:
    row = {
        "product_id": rng.randrange(40),
        "product_number": f"P{rng.randrange(40)}",
        "product_name": rng.choice(
            ["Paddle", 'Kayak, 12" wide', " Rope ", "Vest", "n" * 101]
        ),
        "category_id": "GE",
        "category": rng.choice(CATEGORIES),
        "subcategory": rng.choice(["Paddles", "paddles", "Ropes", "Vests", ""]),
        "maintenance": rng.choice(["Yes", "No", "Y"]),
        "cost": Decimal(rng.choice(["0", "4", "4", "9.99", "12", "60"])),
        "product_line": "Coastal",
        "start_date": "2019-04-01",
    }
    return {"product_key": key, **_inject_nulls(rng, row)}


def _random_reading(rng: Random) -> dict:
    stock_date = date(2020, 10, 31) + timedelta(days=16 * rng.randrange(125))
    return _inject_nulls(
        rng,
        make_reading(
            stock_date, rng.choice([-3, 0, 0, 1, 2, 5, 400]), _key(rng, PRODUCT_KEYS)
        ),
    )


def _random_feed(rng: Random, table: Table, rows: list[dict]) -> list[dict]:
    changes = []
    for change_id, row in enumerate(rows):
        op = rng.choice(
            ["insert", "insert", "insert", "update", "update", "delete", "DELETE"]
        )
        payload = {name: row[name] for name in table.key} if op == "delete" else row
        changes.append(
            make_change(
                change_id,
                op,
                payload,
                rng.randrange(24) / 4,
                rng.choice([0, 0, 24, 24.25]),
            )
        )
    changes += rng.sample(changes, len(changes) // 10)
    rng.shuffle(changes)
    return changes


def _random_extract(rng: Random, table: Table, rows: list[dict]) -> list[dict]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.3
        return rng.choice(["", "", " "]) + (
            '"' + text.replace('"', '""') + '"' if needs_quotes else text
        )

    def format_line(row: dict) -> str:
        fields = [format_field(row[name]) for name in table.columns]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(
                ['"open', 'a"b', "1,2", "1e3", "2025-02-30", "1.234", ""]
            )
        return ",".join(fields)

    lines = []
    for file_index, file_rows in enumerate((rows[::2], rows[1::2])):
        file_lines = [",".join(table.columns), *map(format_line, file_rows), ""]
        lines += make_csv_lines(
            file_lines, f"{table.name}_{file_index}.csv", first_id=len(lines) + 1
        )
    return lines
