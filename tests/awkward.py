"""Small source tables in which nearly every row is an edge case.

All data is synthetic, including the malformed timestamps, numbers and files. Values are sampled
from small pools to produce duplicate and orphaned keys, tied measures and exact threshold values.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from martkit.sources.schemas import RAW_SCHEMAS, TIME_COLUMNS

NAN = float("nan")
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/d",
    "0000-00-00 00:00:00",
    "2024-02-30 10:00:00",
    "2024-07-01",
    "2024-7-1 10:00:00",
    "2024-07-01T10:00:00",
    "2024-07-01 24:00:00",
    "2024-07-01 10:00:00\n",
    " 2024-07-01 10:00:00",
]
# Chile's clocks skipped the first hour of 2024-09-08 for daylight saving time.
DAYS = [
    "2023-12-31",
    "2024-05-31",
    "2024-06-01",
    "2024-06-30",
    "2024-07-01",
    "2024-07-31",
]
DAYS += ["2024-08-01", "2024-09-07", "2024-09-08"]
TIMESTAMPS = [
    f"{day} {time}"
    for day in DAYS
    for time in ("00:00:00", "00:30:00", "00:45:00", "23:59:59")
]
CITIES = [
    "são paulo",
    "sao paulo",
    "são paulo",
    " SÃO \t PAULO ",
    "sao paolo",
    "so paulo",
]
CITIES += ["sao pualo", "rio", "ri", "rio🙂", "i", "", " ", "x" * 300, "x" * 299, None]
CATEGORIES = ["casa", "Casa", "beleza", "livros", "ótica", "", None]
STATUSES = ["delivered"] * 5 + [
    "DELIVERED",
    "Delivered",
    "delivered ",
    "shipped",
    "canceled",
]
STATUSES += ["Unavailable", "lost", "", None]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'diz "ótimo", mas\r\nnão\né',
    "c:\\",
    "🙂",
    "\uffff",
    "fim\r",
]
TEXTS += ["entrega atrasou muito", '"', ",", "a" * 5000 + '""\n' * 2000]


def _make_ids(prefix: str, count: int) -> list:
    return [None, "", *[f"{prefix}{i}" for i in range(count)]]


# Candidate values, keyed by column name suffix.
VALUE_POOLS = {
    "order_id": _make_ids("o", 60),
    "customer_id": _make_ids("c", 45),
    "customer_unique_id": _make_ids("u", 40),
    "product_id": _make_ids("p", 10),
    "seller_id": _make_ids("s", 12),
    "review_id": _make_ids("r", 400) + [None] * 200,
    "order_status": STATUSES,
    "price": [None, 0.0, -5.5, 0.1, 0.2, 19.99, 250.0, 500.0, 4999.99, 1.01, 1.02],
    "freight_value": [None, 0.0, -0.1, 0.01, 5.5, 12.35],
    "payment_value": [None, NAN, 0.0, -3.0, 0.01, 20.0, 250.0, 500.01],
    "payment_type": ["voucher", "VOUCHER", "boleto", "boleto ", "pix", "", None],
    "zip_code_prefix": [
        "01001",
        "1001",
        "20000",
        "30000",
        "40000",
        "50000",
        "69000",
        "",
        None,
    ],
    "city": CITIES,
    "state": ["SP", "SP", "sp", "SP ", "AM", "XX", "", None],
    "lat": [None, NAN, -999.0, 90.0, -23.51, -23.623, -23.9071, -22.93, -23.0007],
    "lng": [None, 181.0, -180.0, -46.61, -46.737, -46.2093, -45.9, -47.0003],
    "category_name": CATEGORIES,
    "english": ["home", "Home", "beauty", None],
    "title": TEXTS,
    "message": TEXTS,
    **{
        name: TIMESTAMPS + INVALID_TIMESTAMPS
        for names in TIME_COLUMNS.values()
        for name in names
    },
    "": [None, 0, 1, 1, 2, 3, 4, 5, 5, 6, 7],
}
ROW_COUNTS = {
    "raw_order_items": 260,
    "raw_sellers": 14,
    "raw_products": 12,
    "raw_category_names": 7,
}
ROW_COUNTS |= {"raw_customers": 50}
MALFORMED_FIELDS = [
    "12,50",
    " 7",
    "1e3",
    "+5",
    "1.",
    ".5",
    "NaN",
    "1d",
    "9" * 20,
    "٣",
    "007",
]


def _row(table_name: str, rng: random.Random) -> dict:
    return {
        column: rng.choice(
            next(
                pool for suffix, pool in VALUE_POOLS.items() if column.endswith(suffix)
            )
        )
        for column in RAW_SCHEMAS[table_name].names
    }


def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_content(table_name: str, rng: random.Random) -> str:
    columns = RAW_SCHEMAS[table_name].names
    records = [
        rng.choice(
            [columns] * 4
            + [columns[::-1], columns[1:], [*columns, "x,y", "", columns[0]]]
        )
    ]
    for _ in range(rng.choice([0, 3, 25])):
        fields = list(_row(table_name, rng).values())
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
            if table_name in ("raw_order_items", "raw_payments"):
                fields[-2:] = [
                    "12,50" if field == "9" * 20 else field for field in fields[-2:]
                ]
        records.append(
            rng.choice([fields] * 30 + [fields[:2], fields[:1], [*fields, ""]])
        )
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    lines = [
        format_csv_line(r, quoting) + rng.choice(["\n", "\r\n", "\n\r\n"])
        for r in records
    ]
    text = rng.choice(["", "\r\n"]) + "".join(lines)
    return rng.choice([text] * 6 + [text.rstrip("\r\n"), text + 'cut,"off', "", "\n"])


def _generate_change_events(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(-5, 1000), 150):
        changed_at = datetime.fromisoformat(rng.choice(TIMESTAMPS))
        changed_at += timedelta(microseconds=rng.choice([0, 0, 500]))
        load_date = changed_at.date() + timedelta(days=rng.choice([0, 3, 4, 200]))
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "load_date": load_date,
        }
        order_id = rng.choice([None, "new", "newer", *VALUE_POOLS["order_id"][:30]])
        changes.append({**metadata, **_row("raw_orders", rng), "order_id": order_id})
    return changes + rng.sample(changes, 30)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for name in RAW_SCHEMAS:
        rows = [_row(name, rng) for _ in range(ROW_COUNTS.get(name, 80))]
        tables[name] = rows + rng.sample(rows, len(rows) // 7)
    dates = [
        "2024-12-29",
        "2024-12-31",
        "2025-01-01",
        "2025-01-01",
        "2025-02-30",
        "2025-1-1",
    ]
    csv_files = [
        (day, name, _generate_csv_content(name, rng))
        for name in RAW_SCHEMAS
        for day in rng.choices(dates, k=8)
    ]
    csv_files += [
        ("2025-01-02", name, "a,b\n1,2\n") for name in ("../up", "_hidden", "a b*", "")
    ]
    tables["csv_files"] = [
        {"file_id": file_id, "load_date": day, "table_name": name, "content": content}
        for file_id, (day, name, content) in enumerate(csv_files, -12)
    ]
    tables["order_changes"] = _generate_change_events(rng)
    rates = {date(2024, 6, 1): 0.2, date(2024, 7, 1): None, date(2024, 7, 31): 0.18}
    tables["fx_rates"] = [
        {"rate_date": day, "usd_per_brl": rate} for day, rate in rates.items()
    ]
    return tables
