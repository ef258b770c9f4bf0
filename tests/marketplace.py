"""A small marketplace dataset covering edge cases. All names, addresses and malformed values are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from takerate.plans.corrections.deliveries import HEADER
from takerate.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
LARGEST_ID = 2**63 - 1
DAY = "2021-01-05"

# The next hour is skipped by the daylight saving transition in the tests' time zone.
BEFORE_DST_CHANGE = datetime(2024, 3, 10, 1, 59, 50)

DIMENSIONS = {
    "categoria": [
        (1, "Casa", "6.0"),
        (2, None, "4"),
        (3, "Lar", " 4.00 "),
        (4, "Sem", ""),
        (5, "Alta", "101"),
    ]
    + [(6, "Meia", "2.55"), (7, "Baixa", "-1")],
    "subcategoria": [(i, f"Sub {i}", i) for i in range(1, 8)]
    + [(8, "NaN", 99), (9, "", None)],
    "produto": [
        (1, "Mesa de jantar redonda madeira", 1),
        (2, "MESA  de\tjantar\nredonda madeira mesa", 2),
        (3, "mesa de jantar quadrada vidro", 3),
        (4, 'Cabo 3" a|b \\ c\r\nfim 😀', 1),
        (5, None, 4),
        (6, "", 5),
        (7, " nAn ", 6),
        (8, "café café com leite leite leite", 8),
        (9, "café\x0bcom\x0cleite leite frio", None),
        (10, "de com", 9),
        (11, "madeira redonda jantar de mesa", 77),
        (23, "vidro", 7),
    ],
    "filial": [
        (1, "Centro", 1),
        (2, "Norte", 2),
        (3, "Norte", 3),
        (4, None, 99),
        (5, "", None),
        (6, "Sul", 4),
    ],
    "cidade": [
        (1, "Um", 1),
        (2, None, 3),
        (2, None, 3),
        (2, "Dois", 2),
        (2, "Dois", 0),
        (3, "Tres", 99),
    ]
    + [(4, "Quatro", 4), (None, "Nada", 1), (5, "Cinco", None)],
    "estado": [
        (1, "SP"),
        (2, "sp "),
        (2, "Rj"),
        (3, "31"),
        (4, " "),
        (4, None),
        (None, "XX"),
    ],
    "cliente": [
        (1, "Ana  Maria\tSilva", "1"),
        (1, "ana m. silva", "0"),
        (2, " NaN ", "0"),
        (3, None, None),
    ]
    + [
        (4, "Érica 😀x", " 1"),
        (5, "", ""),
        (None, "Sem Id", "1"),
        (7, "Bia", "1"),
        (7, "Bia", "1"),
        (8, "Caio", "a/b"),
    ],
    "parceiro": [
        (10, "Loja Azul"),
        (11, "loja  azul "),
        (12, "Loja Azuis"),
        (13, None),
        (14, ""),
        (15, "Roja Azul"),
    ]
    + [
        (16, "Nunca Vendeu"),
        (17, "Loja Azul"),
        *((i, f"Banca {i}") for i in range(20, 24)),
    ],
}

# Three orders: single-partner, multi-partner with attributable items, and multi-partner with a price tie.
BASIC_ORDERS = {
    "pedido": [
        (1, DAY, 10, 1, 1, "30"),
        (2, DAY, 10, 1, 1, "10"),
        (2, DAY, 11, 1, 1, "20"),
    ]
    + [(3, DAY, 10, 2, 1, "10"), (3, DAY, 11, 2, 1, "10")],
    "item_pedido": [
        (1, 1, "1", "10"),
        (1, 2, "2", "10"),
        (2, 1, "1", "10"),
        (2, 3, "2", "10"),
    ]
    + [(3, 1, "1", "10"), (3, 4, "1", "10")],
}

# Maps order ID to its rows (time, partner, customer, branch, amount) and line items (product, quantity, price).
EDGE_CASE_ORDERS = {
    # Only the monthly total reaches the bonus threshold.
    4: ([(DAY, 12, 3, 1, "100000")], [(1, "100", "1000")]),
    5: (
        [("2021-01-06 10:00:00", 12, 3, 2, "100000.00")],
        [(1, "100", "1000"), (1, " 100 ", "1000.0")],
    ),
    # Amounts that match as decimals but not as doubles, in an order that spans two months.
    6: (
        [("2021-01-31", 10, 4, 1, "0.30"), ("2021-02-01", 13, 4, 6, "2.5")],
        [(1, "3", "0.1"), (7, "1", "2.50")],
    ),
    # One product sold by two partners at the same price.
    7: (
        [("2021-02-10", 10, 7, 1, "5"), ("2021-02-10", 11, 7, 1, "5")],
        [(2, "1", "5")],
    ),
    # A partner with two items in a multi-partner order.
    8: (
        [("2021-02-11", 10, 7, 1, "7"), ("2021-02-11", 14, 7, 1, "9")],
        [(1, "1", "7"), (2, "1", "4"), (3, "1", "5")],
    ),
    # A month containing only a refund.
    9: ([("2021-05-31 23:59:59", 15, 1, 1, "-200000.50")], [(1, "-1", "200000.50")]),
    # IDs that collide when concatenated without a separator.
    11: ([(DAY, 4, 5, 1, "1")], [(23, "1", "1")]),
    112: ([(DAY, 4, 5, 1, "1")], [(3, "1", "1")]),
    # A row with an exact duplicate, updated versions and a malformed version.
    13: (
        [
            ("2021-03-01", 10, 1, 1, "8"),
            ("2021-03-01", 10, 1, 1, "8"),
            (" 2021-03-02 08:00:00  ", 10, 1, 1, " 9.5 "),
        ]
        + [
            ("2021-03-02 08:00:00", 10, 2, 1, "9.50"),
            ("2021-03-09", 10, 1, 1, "12,50"),
        ],
        [
            (1, "1", "8"),
            (1, "1", "8"),
            (1, "2", "4"),
            (1, "x", ""),
            (None, "1", "9.5"),
            (5, "0", "0"),
            (6, "1", "1"),
        ],
    ),
    # Unknown products, categories and locations.
    14: (
        [("2021-03-03", 11, 99, 1, "6")],
        [(8, "1", "1"), (9, "1", "2"), (10, "1", "3"), (404, "1", "4")],
    ),
    15: (
        [("2021-03-03", 11, 8, 3, "1"), ("2021-03-03", 99, 8, 404, "2")],
        [(1, "1", "1"), (2, "1", "2")],
    ),
    # An order without items, orphaned items, and null IDs.
    16: ([("2021-03-04", 11, 8, 4, "0")], []),
    17: ([], [(1, "1", "1"), (11, "1", "1")]),
    None: (
        [(DAY, 10, 1, 1, "1"), (None, None, None, None, None)],
        [(1, "1", "1"), (None, None, None)],
    ),
    18: (
        [(DAY, None, 1, 1, "1"), (DAY, 10, None, 1, "1"), (DAY, 11, 1, None, "1")],
        [(1, "1", "1")],
    ),
    # Invalid timestamps and amounts.
    19: (
        [
            (ts, 10, 1, 1, "1")
            for ts in (
                "2021-02-30",
                "05/01/2021",
                "2021-01-05T10:00:00",
                "1899-12-31",
                "",
                "NaN",
            )
        ]
        + [
            (ts, 10, 1, 1, "1")
            for ts in (
                "2021-01-05 24:00:00",
                "2021-01-05 10:00:60",
                "2021-01-05\n",
                "2021-1-5",
            )
        ]
        + [
            (DAY, 11, 1, 1, amount)
            for amount in (
                "1.",
                ".5",
                "1.234",
                "+1",
                "1e2",
                "1234567890",
                "١",
                "1\n",
                "\t1",
                " ",
            )
        ],
        [(1, "1", "1"), (2, "12345", "1"), (2, "1.0", "1"), (2, "1", "R$ 1")],
    ),
    # Boundary values.
    LARGEST_ID: (
        [("1900-01-01", LARGEST_ID, LARGEST_ID, 1, "999999999.99")],
        [(7, "9999", "999999999.99")],
    ),
    -5: (
        [("1969-12-31 23:59:59", -1, -7, 1, "-0")],
        [(7, "-0001", "000.19"), (-3, "1", "1")],
    ),
}

DELIVERIES = {
    1: [
        HEADER,
        "1|2021-01-05|10|1|1|30.00",
        '"2" | " 2021-01-05 " |10|1|1|"10"',
        "4|2021-04-01 09:00:00|12|3|1|100000",
        "17|2021-01-05|16|2|1|2",
        "17|2021-01-05|16|2|1|2",
        None,
        "  ",
        '1|"2021-01-05|10|1|1|30',
        "1|2021-01-05|10|1|1",
        '1|2021-01-05|10|1|1|30|"a|b"',
        "1;2021-01-05;10;1;1;30",
        '" 1"|2021-01-05|10|1|1|30',
        "-1|2021-01-05|10|1|1|30",
        f" {HEADER}",
    ],
    2: [
        HEADER,
        "4|2021-01-04|12|3|1|5",
        "9|2021-05-31|15|1|1|-200000.50",
        "6|2021-03-04|15|4|1|0.30",
        HEADER,
    ],
    3: [
        "30|2021-04-01|11|2|1|3",
        "30|2021-04-02|11|2|1|3",
        "5|2021-02-01|12|3|2|100000",
    ],
}


def log_line(
    event_time: datetime,
    path: str = "/",
    status: int = 200,
    login: str = '"-"',
    size: str = "10",
) -> str:
    """Build a well-formed access log line from a UTC timestamp."""
    timestamp = f"{event_time - timedelta(hours=3):%d/%b/%Y:%H:%M:%S} -0300"
    return f'192.0.2.1 - {login} [{timestamp}] "GET {path} HTTP/1.1" {status} {size} "https://shop.example/" "agent"'


def _generate_orders(rng: random.Random) -> dict[int, tuple[list, list]]:
    orders = {}
    for order_id in range(200, 290):
        day, customer = (
            f"2021-{rng.choice((1, 2, 3, 7)):02d}-{rng.choice((15, 20, 25))}",
            rng.randint(1, 19),
        )
        products = rng.choice(
            ((1,), (1, 2), (1, 2, 3), (2, 7), (3, 4), (50, 51), (51, 52), (60,))
        )
        line_items = [
            (product, rng.randint(1, 3), rng.choice((10, 25, 40, 700)))
            for product in products
        ]
        totals = [quantity * price for _, quantity, price in line_items]
        amounts = totals if rng.random() < 0.5 else [sum(totals)]
        partners = rng.sample((10, 11, 20, 21, 22, 23), len(amounts))
        orders[order_id] = (
            [
                (day, partner, customer, rng.choice((1, 2, 6)), str(amount))
                for partner, amount in zip(partners, amounts)
            ],
            [
                (product, str(quantity), str(price))
                for product, quantity, price in line_items
            ],
        )
    return orders


def _generate_access_log(rng: random.Random) -> list[tuple]:
    paths = [
        "/",
        "/busca?q=1",
        "/categoria/01",
        "/categoria/99",
        *(f"/categoria/{i}" for i in range(1, 8)),
    ]
    records = []
    for i in range(120):
        event_time = BEFORE_DST_CHANGE + timedelta(
            seconds=rng.choice(
                (rng.randrange(5), rng.randrange(90), rng.randrange(3000))
            )
        )
        customer = rng.choice((None, 1, 2, 7, 99))
        line = log_line(
            event_time,
            rng.choice(paths),
            rng.choice((200, 200, 404)),
            f'"u{customer}"' if customer else '"-"',
        )
        delay = timedelta(seconds=rng.choice((1, 1, 1, 2000)))
        records.append(
            (i, event_time + delay, customer, rng.choice((None, "001", "01")), line)
        )
    valid_line = log_line(BEFORE_DST_CHANGE, size="-")
    edge_case_lines = [
        valid_line + " extra\nfields",
        valid_line.replace("GET / HTTP/1.1", "PING"),
        valid_line.replace("GET / ", "GET  "),
        valid_line.replace("-0300", "+0530"),
        None,
        "",
        valid_line[:-1],
        " " + valid_line,
        valid_line.replace("Mar", "mar"),
        valid_line.replace("Mar", "Xyz"),
        valid_line.replace("09/Mar", "30/Feb"),
        valid_line.replace(":22:", ":24:"),
        valid_line.replace("-0300", "-0375"),
        valid_line.replace('"agent"', '""'),
    ]
    records += [
        (500 + i, BEFORE_DST_CHANGE, 1, "001", line)
        for i, line in enumerate(edge_case_lines)
    ]
    return records + records[::9]


def _generate_events(rng: random.Random) -> list[tuple]:
    props = [
        '{"k": 1}',
        '{"k":-7,"x":[1]}',
        '{"k":"1"}',
        '{"k":1.0}',
        '{"k":1e2}',
        '{"k":2147483648}',
        '[{"k":1}]',
    ]
    props += [
        None,
        "",
        "{",
        '{"k":1} x',
        "{'k':1}",
        '{"a":{"k":3}}',
        '{"K":1}',
        ' {"k":2147483647} ',
    ]
    props += ['{"k":1},{"k":2}']
    event_types = ("view", "view", "purchase", "purchase", "error", "View", None)
    events = [
        (
            i // 2,
            BEFORE_DST_CHANGE + timedelta(minutes=30 * rng.randrange(9)),
            rng.choice((1, 1, 2, None)),
            rng.choice(event_types),
        )
        for i in range(90)
    ]
    events += [
        *events[::7],
        (900, None, 1, "purchase"),
        (901, BEFORE_DST_CHANGE, 3, "purchase"),
    ]
    return [(*event, 0.0, props[i % len(props)]) for i, event in enumerate(events)]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    invalid_vectors = [
        None,
        [],
        vectors[0][1:],
        *([value, *vectors[0][1:]] for value in (None, float("nan"), float("-inf"))),
    ]
    return [
        (i, vector, 0)
        for i, vector in enumerate([*vectors, vectors[0], *invalid_vectors])
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every source table, keyed by table name."""
    rng = random.Random(7)
    orders = EDGE_CASE_ORDERS | _generate_orders(rng)
    delivery_lines = [
        (delivery_id, line)
        for delivery_id, lines in DELIVERIES.items()
        for line in lines
    ]
    texts = [
        "a casa  Casa\ncasa,\r\nb",
        "casa\tcasa c d",
        "casa\tcasa c d",
        None,
        "",
        " \n",
        "é é 😀",
    ]
    return DIMENSIONS | {
        "pedido": BASIC_ORDERS["pedido"]
        + [(order_id, *row) for order_id, (rows, _) in orders.items() for row in rows],
        "item_pedido": BASIC_ORDERS["item_pedido"]
        + [
            (order_id, *item)
            for order_id, (_, items) in orders.items()
            for item in items
        ],
        "pedido_remessa": [
            (i, delivery_id, BEFORE_DST_CHANGE, f"file_{delivery_id}.csv", i + 1, line)
            for i, (delivery_id, line) in enumerate(delivery_lines)
        ],
        "acesso_log": _generate_access_log(rng),
        "events": _generate_events(rng),
        "documents": [
            (doc_id, text, "pt", "test", 0) for doc_id, text in enumerate(texts)
        ],
        "embeddings": _generate_embeddings(rng),
    }


def to_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of the source table ``table_name``."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    arrays = [
        pa.array([row[index] for row in rows], ARROW_TYPES[dtype])
        for index, (_, dtype) in enumerate(fields)
    ]
    return pa.table(arrays, names=[column for column, _ in fields])


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
