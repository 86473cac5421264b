"""Generate random source tables with a high proportion of edge cases.

All data is synthetic, including the people and the deliberately corrupted text.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from patronage.schema import LINE_COLUMNS, TYPED_COLUMNS
from tests.support.tables import day

# IDs that differ only in case or whitespace, and two that sort differently in UTF-8 and UTF-16.
_EDGE_CASE_IDS = ["", "c1", "C1 ", "～", "\U0001f33f"]
_NAMES = [
    "Ann Lee",
    "ann  lee",
    "ÉVA",
    "éva",
    "e\u0301va",
    " ",
    "",
    *"BCDFGHJKLMNPQRSTVW",
]
_TEXTS = [
    "plain",
    "",
    " padded ",
    "a,b",
    '27" wide',
    '"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "日本",
]
_AMOUNTS = ["0", "-45.00", "0.01", "33.33", "500", "999.99", "1000", "1500", "3000"]
_MALFORMED_VALUES = [
    "",
    " ",
    "n/a",
    "NaN",
    "1,200.00",
    "31-02-2023",
    "2023-01-08",
    "1e12",
    "３",
]
# Offsets whose differences fall on or next to the churn threshold, one year, and month boundaries.
_DAY_OFFSETS = [
    0,
    1,
    30,
    31,
    90,
    91,
    180,
    181,
    182,
    244,
    245,
    334,
    335,
    336,
    424,
    609,
    610,
    699,
    700,
]


def generate_messy_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    order_lines = _generate_order_lines(rng, orders=220)
    return {
        "order_lines": order_lines,
        "landed_lines": _generate_landing_rows(rng),
        "export_records": _generate_customer_records(rng),
        "line_feed": _generate_feed_messages(rng),
        "line_corrections": _generate_corrections(rng, len(order_lines)),
        "feed_corrections": [
            correction | {"received_at": datetime(2025, rng.choice([1, 4]), 1)}
            for correction in _generate_corrections(rng, len(order_lines) // 3)
        ],
    }


def _generate_order_lines(rng, orders, shift=0):
    """Generate orders of one to five lines, skewed so that one customer places a third of them."""
    lines = []
    for i in range(orders):
        header = _generate_order_line(rng, shift) | {"order_id": f"O{i * 37 % 251}"}
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            base_line = _generate_order_line(rng, shift)
            header_columns = [
                name for name in LINE_COLUMNS[1:13] if rng.random() > 0.03
            ]
            line = base_line | {name: header[name] for name in header_columns}
            line["row_id"] = len(lines) - rng.choice([0] * 9 + [1])
            line = {
                name: None if rng.random() < 0.06 else line[name]
                for name in LINE_COLUMNS
            }
            lines += [line] * rng.choice([1] * 12 + [2, 4])
    rng.shuffle(lines)
    return lines


def _generate_order_line(rng, shift):
    customer_ids = ["C0"] * 35 + [f"C{i}" for i in range(1, 65)] + _EDGE_CASE_IDS
    customer_id = rng.choice(customer_ids)
    customer_rng = random.Random(customer_id) if rng.random() < 0.8 else rng
    order_date = day(rng.choice(_DAY_OFFSETS) + shift)
    return {
        "order_id": rng.choice(_EDGE_CASE_IDS),
        "order_date": order_date,
        "ship_date": order_date + timedelta(days=rng.randint(-1, 3)),
        "ship_mode": rng.choice(["Air", "Ground"]),
        "customer_id": customer_id,
        "customer_name": customer_rng.choice(_NAMES),
        "segment": customer_rng.choice(["Home", "home", "Trade", ""]),
        "country": "Aland",
        "city": rng.choice(_TEXTS),
        "state": rng.choice(["North", "South"]),
        "postal_code": customer_rng.choice(["00123", "123", "", *"456789"]),
        "region": rng.choice(["East", "West"]),
        "product_id": rng.choice(
            ["P1", "P1", "P1", "P2", "P2", "P3", "P4", *_EDGE_CASE_IDS]
        ),
        "category": rng.choice(["Tools", "Food"]),
        "sub_category": rng.choice(["Saws", "Nails", "Tea", ""]),
        "product_name": rng.choice(_TEXTS),
        "sales": Decimal(rng.choice(_AMOUNTS)),
        "quantity": rng.randint(-1, 9),
        "discount": Decimal(
            rng.choice(["0", "0.1", "0.15", "0.3", "1", "1.5", "-0.2"])
        ),
        "profit": Decimal(rng.randint(-5000, 5000)) / 100,
    }


def _to_raw_row(rng, line, corrupt):
    def format_value(value):
        if isinstance(value, date):
            nonstandard_date = f" {value.day}/{value.month}.{value.year}\t"
            return rng.choice([f"{value:%d-%m-%Y}", nonstandard_date])
        if isinstance(value, Decimal):
            return rng.choice([f"{value}", f"{value:+.2f}5 ", f"{value:.6E}"])
        return None if value is None else str(value)

    raw_row = {name: format_value(value) for name, value in line.items()}
    if corrupt:
        raw_row |= {
            name: rng.choice(_MALFORMED_VALUES) for name in rng.sample(TYPED_COLUMNS, 2)
        }
    return raw_row


def _generate_landing_rows(rng):
    rows = []
    for line in _generate_order_lines(rng, orders=80):
        load_id = rng.randint(1, 6)
        rows.append(
            {
                "load_id": load_id,
                **_to_raw_row(rng, line, load_id > 4 and rng.random() < 0.3),
            }
        )
    return rows


def _generate_customer_records(rng):
    def format_csv_field(value):
        if value is None:
            return ""
        omit_quotes = (
            value != "" and not set(value) & set('",\r\n') and rng.random() < 0.8
        )
        return value if omit_quotes else '"' + value.replace('"', '""') + '"'

    records_by_file = {file_id: ['\ufeffany "header'] for file_id in range(8)}
    for line in _generate_order_lines(rng, orders=90):
        file_id = rng.randint(1, 7)
        raw_row = _to_raw_row(rng, line, file_id == 6 and rng.random() < 0.3)
        record = ",".join(format_csv_field(value) for value in raw_row.values())
        if file_id == 7:
            malformed_records = [
                "",
                f"{record},",
                record[:30],
                f'x"{record}',
                f"{record}\n",
            ]
            record = rng.choice([record, *malformed_records])
        records_by_file[file_id].append(record)
    rows = [
        {"file_id": file_id, "record_no": record_no, "record_text": record}
        for file_id, records in records_by_file.items()
        for record_no, record in enumerate(records, start=1)
    ]
    rng.shuffle(rows)
    return rows


def _generate_feed_messages(rng):
    messages = []
    end_of_quarter = datetime(2025, 3, 31, 23, 59, 59)
    for message_id, line in enumerate(
        _generate_order_lines(rng, orders=120, shift=120)
    ):
        sent_at = end_of_quarter + timedelta(seconds=rng.choice([0, 1, -(10**6)]))
        messages += [
            {"message_id": message_id, "sent_at": sent_at, **line}
        ] * rng.choice([1, 1, 3])
    rng.shuffle(messages)
    return messages


def _generate_corrections(rng, num_existing_rows):
    row_ids = [None, *rng.sample(range(num_existing_rows + 60), 40)]
    return [
        line
        | {
            "correction_id": correction_id,
            "corrected_at": datetime(2025, 1, rng.randint(1, 3)),
            "withdrawn": rng.random() < 0.3,
            "row_id": rng.choice(row_ids),
        }
        for correction_id, line in enumerate(_generate_order_lines(rng, orders=45))
    ]
