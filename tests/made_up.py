"""Generators for small synthetic test datasets that cover edge cases.

Keys, amounts and times are drawn from low-cardinality pools so that ties, duplicates, hot keys and
boundary values are common. Malformed lines, messages and payloads are intentional.
"""

import json
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardflow.schemas import LANDED_FIELDS, TABLE_SCHEMAS, WIRE_FIELDS

WIRE_HEADER = [field.wire_name for field in WIRE_FIELDS]
LANDED_HEADER = [field.wire_name for field in LANDED_FIELDS]

# Local midnight at the start of 5 January 2025.
MIDNIGHT = datetime(2025, 1, 4, 17, tzinfo=UTC)

_USERS = [0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8]
_MERCHANTS = ["-9000000000000000008"] * 4 + [
    "12",
    'Zoë\'s, "best"',
    "zoë",
    "Zoë",
    "𝒜",
    "ﬁ",
]
_PLACES = [
    ("QV", "Hà Nội"),
    (" qv", "HÀ NỘI "),
    ("XB", "Old, Town"),
    ("", "ONLINE"),
    ("X" * 50, "😀" * 255),
]
_ERRORS = ["No"] * 5 + ["Bad PIN", "bad pin , Bad PIN,,Low Balance", "no", None]

_EDGE_CASE_VALUES = {
    "User": [None, 2**40],
    "Card": [None, -1],
    "Year": [None, 24, 1000, 9999, 10000],
    "Month": [None, 0, 2, 13],
    "Day": [None, 30, 32, 123],
    "Time": [None, "6:05", "24:00", "06:05:30", "NaN", "23:59"],
    "Amount": [
        None,
        "12.00",
        "-$5.00",
        "$1,234.50",
        "$1.005",
        "$abc",
        "$",
        " $7",
        "$9999999999999",
    ],
    "Use Chip": [None, "CHIP TRANSACTION", "c" * 51],
    "Merchant Name": [
        None,
        "",
        '"NaN"',
        "m" * 256,
        " 12",
        "back\\slash",
        "#1",
        "a\rb\r",
        "\0",
    ],
    "Merchant City": [None, "c" * 3000, '"'],
    "Merchant State": [None, "NaN", "s" * 51, " "],
    "Zip": [None, float("nan"), 1e7],
    "MCC": [None],
    "Errors?": ["NaN", '"NaN"', "e" * 256],
    "Is Fraud?": [None, "no", "No ", "YES"],
}


def make_payment(**overrides) -> dict:
    """Build a valid payment keyed by wire name, applying overrides keyed by column name."""
    defaults = [
        1,
        0,
        2025,
        1,
        5,
        "06:05",
        "$10.00",
        "Chip Transaction",
        "77",
        "Town",
        "QV",
        7300.0,
    ]
    fields = zip(WIRE_FIELDS, [*defaults, 5411, None, "No"], strict=True)
    return {
        field.wire_name: overrides.get(field.name, value) for field, value in fields
    }


def to_landed_record(record: dict) -> dict:
    """Convert a payment to the landing format produced by an earlier writer."""
    date_str = f"{record['Day']}/{record['Month']}/{record['Year']}"
    return record | {
        "Time": f"{record['Time']}:00",
        "Amount_VND": "2.5E5",
        "Date": date_str,
    }


def to_csv_line(values: Iterable) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(map(format_field, values))


def to_csv_lines(header: list[str], records: Iterable[dict]) -> list[str]:
    return [
        to_csv_line(header),
        *(to_csv_line(record.get(name) for name in header) for record in records),
    ]


def make_message_row(
    offset: int, value: dict | bytes | None, minutes: float = 0, partition: int = 0
) -> tuple:
    """Build a Kafka message row timestamped ``minutes`` after :data:`MIDNIGHT`."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return (
        offset,
        partition,
        "pos-transaction",
        None,
        payload,
        MIDNIGHT + timedelta(minutes=minutes),
        0,
    )


def build_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table as Parquet, leaving those not provided empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    listing = _generate_directory_listing(rng)
    history = [
        tuple(_generate_edge_case_transaction(rng, 2024).values()) for _ in range(900)
    ]
    tables = {
        "card_transactions": _assign_row_ids(rng, history + history[:40]),
        "export_lines": _generate_file_lines(rng, range(1, 9), WIRE_HEADER),
        "publish_marks": [(1, 10), (2, None), (3, 0), (4, 1000), (5, 4), (99, 7)],
        "pos_messages": _messages(rng),
        "fx_responses": _generate_responses(rng),
        "landed_files": listing,
        "landed_lines": _generate_file_lines(
            rng, [entry[0] for entry in listing[2:]] + [999], LANDED_HEADER
        ),
        "warehouse_transactions": _warehouse(rng),
        "cardholders": _assign_row_ids(
            rng, [_generate_cardholder(rng) for _ in range(60)]
        ),
        "payment_cards": _assign_row_ids(rng, [_generate_card(rng) for _ in range(90)]),
    }
    disputed_ids = [row[0] for row in tables["warehouse_transactions"][:60]] + [
        None,
        -1,
    ]
    erasure_requests = [
        (user_id, date(2025, 1, 9)) for user_id in (1, 1, 3, 50, 404, None)
    ]
    return tables | {
        "chargebacks": _assign_row_ids(
            rng, [_generate_chargeback(rng, disputed_ids) for _ in range(200)]
        ),
        "erasure_requests": _assign_row_ids(rng, erasure_requests),
    }


def _assign_row_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    ids = sorted(rng.sample(range(1, 3 * len(rows)), len(rows)))
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def _generate_edge_case_transaction(rng: random.Random, year: int) -> dict:
    state, city = rng.choice(_PLACES)
    record = make_payment(
        user_id=rng.choice(_USERS),
        card=rng.choice([0, 0, 1]),
        txn_year=year,
        txn_month=rng.choice([1, 1, 1, 3, 8]),
        txn_day=rng.choice([4, 5, 5, 8, 10]),
        txn_time=rng.choice(["23:55", "00:05", "00:06", "01:05", "02:30"]),
        amount=rng.choice(
            ["$5.00", "$5.00", "$-5.00", "$5.25", "$6.00", "$0.00", "$700.00"]
        ),
        use_chip=rng.choice(["Chip Transaction", "Online Transaction"]),
        merchant_name=rng.choice(_MERCHANTS),
        merchant_city=city,
        merchant_state=state,
        errors=rng.choice(_ERRORS),
        is_fraud=rng.choice(["No"] * 14 + ["Yes"]),
    )
    while rng.random() < 0.3:
        field_name = rng.choice(WIRE_HEADER)
        record[field_name] = rng.choice(_EDGE_CASE_VALUES[field_name])
    return record


def _generate_file_lines(
    rng: random.Random, file_ids: Iterable[int], base_header: list[str]
) -> list[tuple]:
    headers = [base_header] * 4 + [
        base_header[::-1],
        [name for name in base_header if name not in ("Zip", "MCC")],
        [*base_header, "Terminal", "user", "User"],
    ]
    rows = []
    for file_index, file_id in enumerate(file_ids):
        records = [
            _generate_edge_case_transaction(rng, 2025)
            for _ in range(rng.choice([0, 12, 25]))
        ]
        if base_header is LANDED_HEADER:
            overrides = [{"Terminal": "T1"}] * 8 + [
                {"Date": "2025-01-05"},
                {"Amount_VND": None},
            ]
            records = [
                to_landed_record(record) | rng.choice(overrides) for record in records
            ]
        header, *lines = to_csv_lines(rng.choice(headers), records + records[:2])
        if file_index != 5:
            rows.append((file_id, 0, header))
        line_no = 0
        for line in lines:
            line_no += rng.choice([1] * 9 + [3])
            malformed_lines = [
                line[:25],
                line + ",x",
                '"' + line,
                "",
                "0" + line,
                "3.0" + line,
                " ",
            ]
            rows.append(
                (
                    file_id,
                    line_no,
                    rng.choice(malformed_lines) if rng.random() < 0.15 else line,
                )
            )
    return rows


def _generate_directory_listing(rng: random.Random) -> list[tuple]:
    day_ms = 86_400_000
    entries = []
    for file_id in range(30):
        day_offset = rng.choice([0, 1, 3])
        folder = f"transactions_{5 + day_offset:02d}012025"
        offset_ms = rng.choice([0, 5000, 5000, day_ms - 1, day_ms, -1])
        modified_ms = int(MIDNIGHT.timestamp()) * 1000 + day_offset * day_ms + offset_ms
        entries.append(
            (100 - file_id, folder, f"part-{file_id % 20}.csv", "FILE", modified_ms, 9)
        )
    return entries + [
        (1, "transactions_07012025", "_spark_metadata", "DIRECTORY", 0, 0),
        (2, "transactions_02012025", "only-late.csv", "FILE", 0, 9),
        (3, "transactions_31022025", "no-such-day.csv", "FILE", 0, 9),
        (4, "../transactions_backup", "stray.csv", "FILE", 0, 9),
    ]


def _messages(rng: random.Random) -> list[tuple]:
    last_offsets = {0: 0, 1: 5000, 2: 2**33}
    values, rows = [], []
    for _ in range(600):
        record = _generate_edge_case_transaction(rng, 2025)
        if rng.random() < 0.1:
            record |= rng.choice(
                [
                    {"Card": 3.0},
                    {"Merchant Name": -(9 * 10**18)},
                    {"MCC": "x"},
                    {"More": {}},
                ]
            )
        payload = json.dumps(record, ensure_ascii=rng.random() < 0.5).encode()
        malformed_payloads = [
            None,
            b"",
            b"[]",
            b"{}",
            b"\xff\xfe",
            payload[:-1],
            payload + b"}",
            b"[%b]" % payload,
        ]
        value = rng.choice(
            [payload] * 8
            + [rng.choice(malformed_payloads), rng.choice(values[:3] or [payload])]
        )
        values.append(value)
        partition = rng.choice([0, 0, 1, 2])
        last_offsets[partition] += rng.choice([1] * 12 + [2, 40])
        minutes = (
            rng.choice([0, 1440, 4320])
            + 10 * rng.randrange(-6, 7)
            + rng.choice([0, 0, 0.001])
        )
        rows.append(
            make_message_row(last_offsets[partition], value, minutes, partition)
        )
    return rows


def _generate_responses(rng: random.Random) -> list[tuple]:
    quotes = ["25001.23455", "24000", "2.5e4", "0", "-1", "1e9", '"25000"', "null"]
    payloads = [
        f'{{"conversion_rates": {{"USD": 1, "VND": {quote}}}}}' for quote in quotes
    ]
    payloads += [None, "<html>", payloads[0][:-1], '{"conversion_rates": {"vnd": 1}}']
    day_offsets = [-362, -300, -1, 0, 0, 1]
    rows = [
        (
            MIDNIGHT
            + timedelta(days=rng.choice(day_offsets), hours=rng.choice([0, 5])),
            rng.choice(payloads),
        )
        for _ in range(50)
    ]
    return _assign_row_ids(rng, rows)


def _warehouse(rng: random.Random) -> list[tuple]:
    rows = []
    while len(rows) < 900:
        txn_date = date(
            rng.choice([2023, 2024, 2024, 2025]),
            rng.choice([1, 1, 2, 3, 4]),
            rng.choice([4, 5]),
        )
        amount_usd = Decimal(
            rng.choice(
                ["5.00", "5.00", "5.00", "-5.00", "-5.00", "0.00", "6.01", "700.99"]
            )
        )
        state, city = rng.choice(_PLACES)
        user_id = rng.choice(_USERS)
        if user_id > 6 and txn_date.year == 2025:
            continue
        rows.append(
            (
                user_id,
                rng.choice([0, 0, 1]),
                txn_date.year,
                txn_date.month,
                txn_date.day,
                txn_date,
            )
            + (rng.choice(["23:55:00", "00:05:00", "00:05:01", "25:00:00"]), amount_usd)
            + (
                amount_usd * rng.choice([0, 23000, 25000]),
                rng.choice(["Chip", "CHIP", "online transaction"]),
            )
            + (rng.choice(_MERCHANTS), city, state, rng.choice([None, 0.0]))
            + (rng.choice([None, 5, 40, 300, 2000]), rng.choice(_ERRORS), "No")
        )
        if rng.random() < 0.02:
            rows.extend(rows[-5:-2])
    return _assign_row_ids(rng, rows)


def _generate_chargeback(rng: random.Random, disputed_ids: list[int | None]) -> tuple:
    opened_on = rng.choice([None, date(2024, 1, 4), date(2025, 4, 5), date(2025, 5, 1)])
    reason = rng.choice(["fraud", "fraud", "Fraud", "cancelled", None])
    outcome = rng.choice(["upheld", "upheld", "upheld ", "denied", None])
    return (rng.choice(disputed_ids), opened_on, reason, outcome)


def _generate_export_date(rng: random.Random) -> date:
    return rng.choice(
        [date(2023, 1, 5), date(2023, 3, 31), date(2024, 2, 1), date(2025, 1, 1)]
    )


def _generate_cardholder(rng: random.Random) -> tuple:
    demographics = (
        'Made, "Up"',
        rng.choice([1980, 2030, None]),
        rng.choice(["Female", None]),
    )
    address = (
        rng.choice(["Town", "Town", "TOWN", None]),
        rng.choice(["QV", "QV", "", " NaN"]),
    )
    financials = (rng.choice(["$100", "$100.00", "n/a"]), "$0", 700)
    return (
        rng.choice([*_USERS[:-1], None, 50]),
        _generate_export_date(rng),
        *demographics,
        *address,
        *financials,
    )


def _generate_card(rng: random.Random) -> tuple:
    key = (rng.choice([*_USERS, None, 51]), rng.choice([0, 0, 1, 2, None]))
    attributes = (
        rng.choice(["Brand", "", "two\nlines"]),
        rng.choice(["Credit", None]),
        rng.choice(["YES", "no"]),
    )
    credit_limit = rng.choice(["$5", "$10.00", "$700", "$0", "$-1", "none", None])
    validity_period = (
        rng.choice(["01/2020", "1/2020"]),
        rng.choice(["01/2025", "04/2025", "13/2025", None]),
    )
    return (
        *key,
        _generate_export_date(rng),
        *attributes,
        credit_limit,
        *validity_period,
    )
