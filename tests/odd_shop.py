"""A small archive of edge-case data. All names and data quality issues are synthetic.

Covers nulls in every nullable column, duplicate and conflicting rows, orphaned foreign keys, skewed keys, special
characters, and feeds in which ``row_seq``, ``delivery_no`` and ``landed_at`` imply different row orders.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import write_archive

NAMES = [
    None,
    "",
    " ",
    "NULL",
    "Åsa",
    "A\u030asa",
    " åSA ",
    'Quote "Q", Ltd\\',
    "Two\nlines",
    "Carriage\r\nreturn\r",
    "#hash\ttab",
    "\uff5e wave",
    "📦 parcel",
    "007",
]
PLACES = [None, "", "Northby", "northby ", "Southby"]
PRICES = [
    None,
    *map(Decimal, ["0.00", "-1.00", "0.01", "0.02", "9.99", "9.99", "123456789.12"]),
]
QUANTITIES = [None, 0, -3, 1, 1, 2, 5, 40000]
DATES = [
    None,
    "",
    "pending",
    "2023-02-30",
    "2023-4-9",
    " 2023-04-09",
    "2023-04-9 10:00",
    "4/9/2023",
    "4/9/2023\n",
    "13/1/2023",
    "0001-01-01",
    "1582-10-10",
    "1970-01-01",
    "2022-12-31T23:59:59",
    "2023-01-01",
    "2023-03-12 02:30:00",
    "2023-04-09junk",
    "2023-12-31",
    "2024-01-31",
    "2024-02-29",
    "2024-07-01",
    "2024-12-15",
    "9999-12-31",
]


def write_edge_case_archive(folder, seed=11):
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(id_count):
        """Return a skewed random ID: about a third are 1, and some are null or out of range."""
        return choice(
            [1, 1, 1, None, *(rng.randint(-2, id_count + 2) for _ in range(5))]
        )

    def make_customer(customer_id):
        return customer_id, choice(NAMES), choice(NAMES), choice(PLACES), choice(PLACES)

    def make_product(product_id):
        return (
            product_id,
            choice(NAMES),
            random_id(6),
            random_id(5),
            choice(NAMES),
            choice(PRICES),
        )

    def make_order(order_id):
        return order_id, random_id(60), random_id(12), choice(DATES), random_id(5)

    def make_order_line(line_id):
        """Build an order line, scaling its ID so that lines span several key ranges."""
        return (
            line_id and line_id * 100_000_000,
            random_id(90),
            random_id(30),
            choice(QUANTITIES),
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 6)

    def make_feed(export_rows, new_rows):
        rows = add_duplicates(rng.sample(export_rows, 15) + new_rows)
        start = datetime(2025, 3, 7, 2, 30)
        return [
            (
                row_seq,
                choice([0, 2, 3, 4, 9]),
                start
                + timedelta(
                    hours=24 * rng.randrange(6), microseconds=choice([0, 0, 1])
                ),
                *row,
            )
            for row_seq, row in zip(
                rng.sample(range(-(10**12), 10**12), len(rows)), rows
            )
        ]

    customers = [make_customer(i) for i in range(60)]
    products = [make_product(i) for i in range(30)]
    orders = add_duplicates(
        [make_order(i) for i in [*range(80), 1, 1, 2, 2, 3, 7, None, None]]
    )
    order_lines = add_duplicates(
        [make_order_line(choice([i, i, random_id(300)])) for i in range(300)]
    )
    return write_archive(
        folder,
        categories=[(i, choice(PLACES), choice(NAMES)) for i in range(5)],
        employees=[
            (
                i,
                choice(NAMES[:5]),
                choice(NAMES[:5]),
                choice(DATES),
                None,
                choice(NAMES),
            )
            for i in range(12)
        ],
        shippers=[
            (i, name) for i, name in enumerate([None, "Swift", "Swift", "Swift ", ""])
        ],
        suppliers=[
            (i, choice(NAMES[:3]), choice(PLACES[:2]), choice(PLACES)) for i in range(6)
        ],
        customers=customers,
        products=products,
        order_headers=orders,
        order_details=order_lines,
        customer_feed=make_feed(
            customers, [make_customer(random_id(66)) for _ in range(50)]
        ),
        product_feed=make_feed(
            products, [make_product(random_id(34)) for _ in range(12)]
        ),
        order_feed=make_feed(orders, [make_order(random_id(100)) for _ in range(60)]),
        detail_feed=make_feed(
            order_lines, [make_order_line(random_id(340)) for _ in range(120)]
        ),
    )
