"""Small input tables covering edge cases: hot keys, nulls, ties, duplicates and unparseable text.

All data is synthetic, and the data quality issues are intentional.
"""

import random
from collections.abc import Mapping
from datetime import date, timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq

from tests.made_up import (
    BRONZE_SCHEMA,
    HEADER,
    INFINITY,
    NAN,
    make_arrow_table,
    calendar_day,
    to_csv_text,
    make_customer_row,
    make_fact_row,
    fields_of,
    make_ingest_timestamp,
    make_orders_csv,
    make_product_row,
    make_bronze_row,
)
from tillstar import schemas

INPUT_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES,
    "raw_order_lines": BRONZE_SCHEMA,
    "raw_order_updates": BRONZE_SCHEMA,
    "fact_orders": schemas.FACT_ORDERS,
    "dim_customers": schemas.DIM_CUSTOMERS,
    "dim_products": schemas.DIM_PRODUCTS,
    "dim_date": schemas.DIM_DATE,
}

_FIRST_DAY, _DAYS = date(2021, 12, 20), 500
# Includes NFC and NFD forms of one name, and two letters that sort differently in UTF-8 and UTF-16.
_NAMES = ["Ada", "ada", " Ada", "Zoë", "Zoe\u0308", "Ａ", "\U0001d400", "a|b", "a", ""]
_CITIES = ["Elm", "c", "b|c", " ", 'New\r\n"York", NY']
_REGIONS = ["East", "West", "west", ""]
_MODES = ["Standard", "Same Day", "standard "]
_CATEGORY_PAIRS = [
    ("Office", "Paper"),
    ("Office", "Art"),
    ("Home", "Art"),
    ("Home", None),
    (None, "Lamps"),
]
_PRODUCT_NAMES = [
    "Pad",
    'A "big" one, boxed',
    "back\\slash\\",
    "two\nlines",
    "\ttab ",
    "x" * 5000,
]
_BAD_DATES = [
    "2023-01-05",
    "1/5/23",
    "2/30/2023",
    "TBD",
    " 1/5/2023",
    "1/5/2023\n",
    "13/1/2023",
]
_BAD_NUMBERS = ["$1,200.00", "12,50", "15%", "n/a", "", " ", "2f", "0x10", "-"]


def write_tables(folder: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    days = (_FIRST_DAY + timedelta(days=n) for n in range(_DAYS + 5) if n % 37)
    return {
        "landing_files": [
            (name, make_ingest_timestamp(index // 2), content)
            for index, (name, content) in enumerate(make_edge_case_files().items())
        ],
        "raw_order_lines": _random_bronze_rows(rng, 900, range(1, 700)),
        "raw_order_updates": _random_bronze_rows(rng, 240, range(500, 700)),
        "fact_orders": _fact(rng, 900),
        "dim_customers": _deduplicate(
            [_random_customer(rng, n % 45) for n in range(60)]
        ),
        "dim_products": _deduplicate([_random_product(rng, n % 25) for n in range(34)]),
        "dim_date": [calendar_day(day) for day in days],
    }


def make_edge_case_files() -> dict[str, str]:
    """Return order CSV contents keyed by file name, each covering a different edge case."""
    base_fields = fields_of(make_bronze_row())
    quoted_row = make_bronze_row(
        row_id="2", city="New\r\nYork", state="a\nb", product_name='5" pad, "red"'
    )
    padded_row = make_bronze_row(
        row_id=" 3", customer_name=" Zoë ", city=" ", profit="\\", state=None
    )
    return {
        "plain.csv": make_orders_csv(
            make_bronze_row(), make_bronze_row(), quoted_row, padded_row
        ),
        "sent again [1] {a,b} *.csv": make_orders_csv(
            make_bronze_row(), make_bronze_row(), quoted_row, padded_row
        ),
        "windows+100%20.csv": make_orders_csv(
            quoted_row, make_bronze_row(profit="1,5"), line_end="\r\n"
        ),
        "mixed ends.csv": make_orders_csv(padded_row)
        + to_csv_text([base_fields], "\r\n")
        + to_csv_text([base_fields], ""),
        "marked é.csv": "\ufeff"
        + make_orders_csv(make_bronze_row(row_id="#4", quantity="-1")),
        "blank lines.csv": "\n\r\n" + make_orders_csv(padded_row, line_end="\n\n"),
        "_padded: header.csv": to_csv_text(
            [[f" {name}\t" for name in HEADER], base_fields]
        ),
        ".quoted/header.csv": '\ufeff"' + '","'.join(HEADER) + '"\n"",""\n',
        "ragged.csv": to_csv_text(
            [
                HEADER,
                base_fields[:4],
                [*base_fields, "x"],
                [*base_fields, ""],
                ["", ""],
                [" "],
            ]
        ),
        "reordered.csv": to_csv_text(
            [HEADER[::-1], base_fields[::-1], base_fields[:-4:-1]]
        ),
        "narrow.csv": to_csv_text([HEADER[1:], base_fields[1:], base_fields]),
        "wide.csv": to_csv_text(
            [
                ["Gift `note`", *HEADER, "Tax, %"],
                ["hi", *base_fields, "7"],
                ["", *base_fields],
            ]
        ),
        "clash.csv": to_csv_text([[*HEADER, " Row_ID"], [*base_fields, "9"]]),
        "lower case.csv": to_csv_text([[name.lower() for name in HEADER], base_fields]),
        "header only.csv": make_orders_csv(),
        "header only again.csv": make_orders_csv(),
        "empty.csv": "",
        "only a mark.csv": "\ufeff\n",
    }


class _RandomDataGenerator(random.Random):
    def rarely(self, default, *alternatives, share: float = 0.06):
        """Return a random alternative or None with probability ``share``, otherwise ``default``."""
        return self.choice([*alternatives, None]) if self.random() < share else default

    def skewed(self, num_keys: int) -> int:
        """Return the hot key 0 a third of the time, otherwise a random integer below ``num_keys``."""
        return 0 if self.random() < 1 / 3 else self.randrange(num_keys)

    def amount(self, low: int, high: int) -> float:
        """Return a random multiple of 0.25, so floating-point sums are exact in any order."""
        return self.randint(4 * low, 4 * high) / 4


def _hash_key(*parts: str) -> str:
    return sha256("|".join(parts).encode()).hexdigest()


def _make_address(index: int) -> tuple[str, str, str]:
    return (
        _NAMES[index % len(_NAMES)],
        _CITIES[index // len(_NAMES) % len(_CITIES)],
        "01234",
    )


def _order(rng: _RandomDataGenerator) -> tuple[str, date, date]:
    order_number = rng.skewed(250)
    order_date = _FIRST_DAY + timedelta(days=2 * order_number or rng.randrange(_DAYS))
    return (
        f"O-{order_number}",
        order_date,
        order_date + timedelta(days=rng.choice([-2, 0, 1, 3, 3, 4, 9, 40])),
    )


def _deduplicate(rows: list[dict]) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def _random_customer(rng: _RandomDataGenerator, index: int) -> dict:
    name, city, postal_code = _make_address(index)
    return make_customer_row(
        customer_key=_hash_key(name, city, postal_code),
        customer_id_raw=rng.rarely(f"C-{index % 30}"),
        customer_name=rng.rarely(name, *_NAMES, share=0.3),
        customer_segment=rng.rarely(rng.choice(["Consumer", "Corporate"])),
        city=city,
        state=rng.rarely(rng.choice(["North", "South"])),
        region=rng.rarely(rng.choice(_REGIONS)),
    )


def _random_product(rng: _RandomDataGenerator, index: int) -> dict:
    category, sub_category = rng.choice(_CATEGORY_PAIRS)
    product_id = rng.rarely(f"P-{index}", share=0.12)
    return make_product_row(
        product_key=product_id and _hash_key(product_id),
        product_id_raw=product_id,
        product_name=rng.rarely(rng.choice(_PRODUCT_NAMES)),
        product_category=category,
        product_sub_category=sub_category,
    )


def _fact(rng: _RandomDataGenerator, num_rows: int) -> list[dict]:
    rows = []
    for _ in range(num_rows):
        order_id, order_date, ship_date = _order(rng)
        rows.append(
            make_fact_row(
                row_id=rng.rarely(str(rng.randrange(600))),
                order_id=rng.rarely(order_id),
                customer_key=_hash_key(*_make_address(rng.skewed(50))),
                product_key=rng.rarely(_hash_key(f"P-{rng.skewed(28)}")),
                shipping_mode=rng.rarely(rng.choice(_MODES)),
                sales_amount=rng.rarely(rng.amount(20, 60), 0.0, -0.0, -8.0, 0.25),
                discount_rate=rng.rarely(
                    rng.choice([0.0, 0.2, 0.4, 0.45, 1.0]), -0.1, 1.5, NAN
                ),
                profit_amount=rng.rarely(rng.amount(-9, 9), -900.0),
                order_date=rng.rarely(order_date),
                ship_date=rng.rarely(ship_date),
            )
        )
    for row, amount in zip(rng.sample(rows, 6), [NAN, INFINITY, -INFINITY] * 2):
        row[rng.choice(["sales_amount", "profit_amount"])] = amount
    return rows + rng.sample(rows, 40) + [rows[0]] * 60


def _random_bronze_rows(
    rng: _RandomDataGenerator, num_rows: int, row_ids: range
) -> list[dict]:
    def make_raw_date(day: date) -> str:
        return rng.rarely(
            f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}", *_BAD_DATES, ""
        )

    rows = []
    for _ in range(num_rows):
        order_id, order_date, ship_date = _order(rng)
        customer_index = rng.skewed(50)
        product_index = rng.skewed(28)
        name, city, postal_code = _make_address(customer_index)
        category, sub_category = _CATEGORY_PAIRS[product_index % len(_CATEGORY_PAIRS)]
        ingest_week = (order_date - date(2023, 1, 1)).days // 7 + rng.choice(
            [0, 1, 1, 1, 5, 12]
        )
        rows.append(
            make_bronze_row(
                row_id=rng.rarely(
                    str(rng.choice(row_ids)), "007", "9" * 18, "9" * 19, "x1"
                ),
                order_id=rng.rarely(order_id),
                order_date=make_raw_date(order_date),
                ship_date=make_raw_date(ship_date),
                ship_mode=rng.rarely(rng.choice(_MODES)),
                customer_id=rng.rarely(
                    f"C-{customer_index}", f"C-{customer_index + 1}", share=0.12
                ),
                customer_name=rng.rarely(name),
                city=rng.rarely(city, "Oak", share=0.12),
                postal_code=rng.rarely(postal_code),
                region=rng.rarely(_REGIONS[customer_index % len(_REGIONS)]),
                product_id=rng.rarely(f"P-{product_index}"),
                category=category,
                sub_category=sub_category,
                product_name=rng.rarely(
                    _PRODUCT_NAMES[product_index % len(_PRODUCT_NAMES)]
                ),
                sales=rng.rarely(
                    str(rng.amount(0, 60)), " 3 ", "1250E-2", *_BAD_NUMBERS
                ),
                quantity=rng.rarely(
                    rng.choice(["1", "2", "2.0", "+3", ".5", "-1", "0"]),
                    *["NaN", "Infinity", "-Infinity", "-0", *_BAD_NUMBERS],
                    share=0.1,
                ),
                profit=rng.rarely(str(rng.amount(-9, 9)), *_BAD_NUMBERS),
                _ingest_timestamp=make_ingest_timestamp(7 * ingest_week),
                _source_file=f"/landing/week {ingest_week}-{rng.randrange(2)}.csv",
            )
        )
    for row, amount in zip(rng.sample(rows, 3), ["NaN", "Infinity", "-Infinity"]):
        row["sales"] = amount
    same_timestamp_updates = [
        row | {"profit": rng.choice(["1", None])} for row in rows[:20]
    ]
    redelivered_rows = [
        row | {"_ingest_timestamp": row["_ingest_timestamp"] + timedelta(days=30)}
        for row in rng.sample(rows, 30)
    ]
    returns_at_cutoff = [
        row | {"quantity": "-1", "row_id": None} for row in redelivered_rows[:10]
    ]
    return (
        rows
        + same_timestamp_updates
        + redelivered_rows
        + returns_at_cutoff
        + [rows[-1]] * 40
    )
