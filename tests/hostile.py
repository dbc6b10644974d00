"""Small input tables covering the edge cases that the raw layer allows.

All values are synthetic, including the email addresses and the deliberately malformed order lines.
Values are sampled from short lists, so ties, nulls, duplicates, redeliveries, hot keys and boundary cases are common.
"""

import random
from datetime import datetime, timedelta

from tillhouse.sources import schemas
from tillhouse.sources.schemas import LOADED_AT, InputTable

BIG_ID = 2**62 + 1

TEXTS = ["North", "north", " North", "", "  ", "Café", "Café", "Юг", 'it\'s, "so"']
TEXTS += ["\U0001f33f" * 50, "～", "x" * 51, "y" * 101]
EMAILS = ["a@x.example", " A@X.example ", "É@x.example", "é@x.example", "n/a", ""]
EMAILS += [f"user{number}@x.example" for number in range(400)]
AMOUNTS = [
    "-50.00",
    "0.00",
    "0.01",
    "33.33",
    "2499.99",
    "2500.00",
    "9999.00",
    "9999.50",
    "10000.00",
    "9999999999.99",
]
PRICES = ["0.00", "0.05", "1.00", "19.99", "250.00", "99999999.99"]
DAYS = ["0001-01-01", "9999-12-31"]
DAYS += [
    "1970-01-01",
    "2011-10-22",
    "2011-10-23",
    "2011-12-30",
    "2020-07-01",
    "2020-07-02",
    "2023-06-15",
    "2024-02-29",
]
DAYS += [
    "2024-05-31",
    "2024-06-30",
    "2024-07-01",
    "2024-07-31",
    "2024-12-31",
    "2025-01-01",
    "2025-03-31",
    "2025-04-01",
]
DAYS += [
    "2025-05-26",
    "2025-06-02",
    "2025-06-09",
    "2025-06-16",
    "2025-06-23",
    "2025-06-30",
    "2025-07-01",
    "2026-01-01",
]
TIMES = [f"{day} {time}" for day in DAYS for time in ("00:00:00", "23:59:59.999999")]
LOAD_TIMES = [
    "2024-06-30",
    "2024-07-02",
    "2024-12-31 23:00",
    "2025-01-01",
    "2025-01-03",
    "2025-01-04",
    "2025-01-04 01:00",
]
LOAD_TIMES += [
    "2025-04-02",
    "2025-05-31 23:00",
    "2025-06-01",
    "2025-06-03",
    "2025-06-23",
    "2025-06-30",
    "2025-07-01",
]
RUN_DATES = ["2021-01-01", "2024-06-30", "2024-07-01", "2025-01-01", "2025-04-01"]

VALID_FIELDS = [
    "7",
    "8",
    "9",
    "2025-04-01 10:00:00",
    "Open",
    "Cash",
    "Ulm",
    "Ulvenia",
    "12.5",
    "till",
    "",
]
ID_FIELDS = ["", "007", "9" * 18, "9" * 19, "-1", "+1", " 1", "1\n", "1.0", "١"]
TIME_FIELDS = [
    "",
    "2024-02-29 00:00:00",
    "2025-02-29 00:00:00",
    "2025-04-01 24:00:00",
    "2025-04-01 10:00:60",
]
TIME_FIELDS += [
    "2025-4-01 10:00:00",
    "2025-04-01T10:00:00",
    "2025-04-01",
    "2011-12-30 12:00:00",
    "0000-01-01 00:00:00",
]
AMOUNT_FIELDS = [
    "",
    "-0",
    "-9999999999.99",
    "10000000000",
    "1.",
    ".5",
    "1.234",
    "1e3",
    "1,5",
    "5 ",
]
TEXT_FIELDS = ["", " ", "\U0001f33f" * 50, "x" * 51, "x" * 100, "x" * 101]


def generate_edge_case_tables(seed: int = 7) -> dict[InputTable, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)

    def make_skewed_ids(count: int) -> list[int]:
        """Return a pool of ids in which 1 is a hot key and one id requires 64 bits."""
        return [1] * (count // 2) + list(range(1, count)) + [BIG_ID]

    def sample_row(choices: dict[str, list]) -> dict:
        return {
            column: None if rng.random() < 0.08 else rng.choice(values)
            for column, values in choices.items()
        }

    def generate_rows(table: InputTable, num_keys: int, **choices: list) -> list[dict]:
        choices = dict.fromkeys(table.widths, TEXTS) | choices
        rows = []
        for key in sorted(set(make_skewed_ids(num_keys))):
            row = sample_row(choices)
            for loaded_at in rng.sample(LOAD_TIMES, rng.choice([1, 1, 2, 3])):
                row = row | sample_row(dict(rng.sample(sorted(choices.items()), 2)))
                rows += [row | {table.key: key, LOADED_AT: loaded_at}] * rng.choice(
                    [1, 1, 1, 3]
                )
        return rng.sample(rows, len(rows))

    customer_choices = {
        "customer_name": TEXTS[:2],
        "email": EMAILS,
        "region": TEXTS[:4],
        "signup_date": TIMES,
    }
    extracts = []
    for customer_id in [None, *sorted(set(make_skewed_ids(40)))]:
        row = sample_row(customer_choices)
        for run_date in sorted(rng.sample(RUN_DATES, 4)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                row = row | sample_row(
                    dict(
                        rng.sample(sorted(customer_choices.items()), rng.choice([0, 1]))
                    )
                )
                extracts.append(
                    row | {"customer_id": customer_id, "extracted_at": run_date}
                )

    correction_choices = {
        "order_id": make_skewed_ids(330),
        "new_status": TEXTS[:2] + [None],
        "new_amount": AMOUNTS[:3] + [None],
    }
    corrections = [
        sample_row(correction_choices)
        | {"correction_id": i, "requested_at": rng.choice(RUN_DATES)}
        for i in range(90)
    ]
    return {
        schemas.CUSTOMERS: generate_rows(
            schemas.CUSTOMERS, 40, email=EMAILS, signup_date=TIMES
        ),
        schemas.PRODUCTS: generate_rows(
            schemas.PRODUCTS,
            12,
            category=TEXTS[8:11],
            price=PRICES,
            cost=PRICES,
            is_active=[True, True, False],
        ),
        schemas.STORES: generate_rows(schemas.STORES, 5, opening_date=DAYS),
        schemas.EMPLOYEES: generate_rows(
            schemas.EMPLOYEES,
            9,
            hire_date=DAYS,
            salary=AMOUNTS,
            store_id=make_skewed_ids(7),
        ),
        schemas.ORDERS: generate_rows(
            schemas.ORDERS,
            300,
            customer_id=make_skewed_ids(70),
            store_id=make_skewed_ids(7),
            order_timestamp=TIMES,
            order_status=TEXTS[:3],
            total_order_amount=AMOUNTS,
        ),
        schemas.ORDER_ITEMS: generate_rows(
            schemas.ORDER_ITEMS,
            2500,
            order_id=make_skewed_ids(310),
            product_id=make_skewed_ids(14),
            quantity=[-3, 0, 1, 1, 2, 8, 900],
            unit_price=PRICES,
            discount_amount=["-1.00", "0.00", "0.05", "1.00"],
        ),
        schemas.INVENTORY: generate_rows(
            schemas.INVENTORY,
            600,
            product_id=make_skewed_ids(14),
            store_id=make_skewed_ids(7),
            inventory_date=TIMES,
            stock_level=[-4, 0, 0, 1, 69, 299, 2**31 - 1],
        ),
        schemas.CUSTOMER_EXTRACTS: extracts,
        schemas.ORDER_CORRECTIONS: corrections + corrections[:9],
        schemas.ORDER_EXPORT_LINES: _generate_export_lines(),
    }


def _generate_export_lines() -> list[dict]:
    field_variants = (
        [ID_FIELDS] * 3
        + [TIME_FIELDS]
        + [TEXT_FIELDS] * 4
        + [AMOUNT_FIELDS, TEXT_FIELDS, TIME_FIELDS]
    )
    valid_line = "|".join(VALID_FIELDS)
    lines = [
        None,
        "",
        " ",
        "|" * 10,
        "order_id|customer_id",
        "order_id",
        valid_line,
        valid_line,
        valid_line + "|",
        valid_line[:-1],
    ]
    lines.append("|".join(["x", "8", "9", "x", "x" * 51, "", "", "", "x", "", ""]))
    for position, values in enumerate(field_variants):
        lines += [
            "|".join([*VALID_FIELDS[:position], value, *VALID_FIELDS[position + 1 :]])
            for value in values
        ]
    return [
        {
            "line_id": line_id,
            "file_name": f"orders_{line_id // 30}.txt",
            "line_text": line,
            "received_at": datetime(2025, 5, 1) + timedelta(days=line_id // 30),
        }
        for line_id, line in enumerate(lines)
    ]
