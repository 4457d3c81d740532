"""Payment schemas for each pipeline stage, from the export to the warehouse.

Schemas are never inferred: every reader declares one of these explicitly.
"""

from typing import NamedTuple

USD_TYPE = "decimal(14,2)"
VND = "decimal(26,2)"
RATE_TYPE = "decimal(14,4)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

CARD_KEY = ["user_id", "card"]

# Key columns that match a payment to its retry, refund or next instalment.
CHARGE_KEY = [*CARD_KEY, "merchant_name", "amount_usd"]


class Field(NamedTuple):
    """A serialized field: its column name, its name in CSV headers and JSON, and its type."""

    name: str
    wire_name: str
    type: str


# Fields of an export record or message, in export header order.
WIRE_FIELDS = (
    Field("user_id", "User", "bigint"),
    Field("card", "Card", "int"),
    Field("txn_year", "Year", "int"),
    Field("txn_month", "Month", "int"),
    Field("txn_day", "Day", "int"),
    Field("txn_time", "Time", "string"),
    Field("amount", "Amount", "string"),
    Field("use_chip", "Use Chip", "string"),
    Field("merchant_name", "Merchant Name", "string"),
    Field("merchant_city", "Merchant City", "string"),
    Field("merchant_state", "Merchant State", "string"),
    Field("zip", "Zip", "double"),
    Field("mcc", "MCC", "int"),
    Field("errors", "Errors?", "string"),
    Field("is_fraud", "Is Fraud?", "string"),
)
WIRE_NAMES = [field.name for field in WIRE_FIELDS]

# Fields of a landed CSV record: the wire fields plus two added during curation.
LANDED_FIELDS = (
    *WIRE_FIELDS,
    Field("amount_vnd", "Amount_VND", VND),
    Field("date_text", "Date", "string"),
)


class WarehouseColumn(NamedTuple):
    """A warehouse column with its reporting database name, type and constraints."""

    name: str
    reporting_name: str
    type: str
    required: bool = True
    max_length: int | None = None


WAREHOUSE_ID = WarehouseColumn("transaction_id", "TransactionID", "bigint")

# Warehouse payment columns, in table order. Lengths are measured in code points.
WAREHOUSE_COLUMNS = (
    WarehouseColumn("user_id", "UserID", "bigint"),
    WarehouseColumn("card", "Card", "int"),
    WarehouseColumn("txn_year", "Year", "int"),
    WarehouseColumn("txn_month", "Month", "int"),
    WarehouseColumn("txn_day", "Day", "int"),
    WarehouseColumn("txn_date", "Date", "date"),
    WarehouseColumn("txn_time", "Time", "string"),
    WarehouseColumn("amount_usd", "AmountUSD", USD_TYPE),
    WarehouseColumn("amount_vnd", "AmountVND", VND),
    WarehouseColumn("use_chip", "UseChip", "string", max_length=50),
    WarehouseColumn("merchant_name", "MerchantName", "string", max_length=255),
    WarehouseColumn("merchant_city", "MerchantCity", "string", max_length=255),
    WarehouseColumn("merchant_state", "MerchantState", "string", max_length=50),
    WarehouseColumn("zip", "ZipCode", "double", required=False),
    WarehouseColumn("mcc", "MCC", "int", required=False),
    WarehouseColumn("errors", "Errors", "string", required=False, max_length=255),
    WarehouseColumn("is_fraud", "IsFraud", "string", max_length=50),
)
WAREHOUSE_NAMES = [column.name for column in WAREHOUSE_COLUMNS]
WAREHOUSE_SCHEMA = ", ".join(
    f"{c.name} {c.type}" for c in (WAREHOUSE_ID, *WAREHOUSE_COLUMNS)
)

ENVELOPE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_key binary, msg_value binary, "
    "msg_ts timestamp, ts_type int"
)
MESSAGE_ID_COLUMNS = ["msg_partition", "msg_offset"]

# Schemas of the Parquet tables in a data directory, each stored as ``<name>.parquet``.
TABLE_SCHEMAS = {
    "card_transactions": "source_seq bigint, "
    + ", ".join(f"{field.name} {field.type}" for field in WIRE_FIELDS),
    "export_lines": "export_id bigint, line_no bigint, line_text string",
    "publish_marks": "export_id bigint, rows_sent bigint",
    "pos_messages": ENVELOPE_SCHEMA,
    "fx_responses": "response_id bigint, fetched_at timestamp, payload string",
    "landed_files": (
        "file_id bigint, folder string, path_suffix string, entry_type string, "
        "modified_ms bigint, size_bytes bigint"
    ),
    "landed_lines": "file_id bigint, line_no bigint, line_text string",
    "warehouse_transactions": WAREHOUSE_SCHEMA,
    "cardholders": (
        "holder_row_id bigint, user_id bigint, exported_on date, full_name string, "
        "birth_year int, gender string, home_city string, home_state string, "
        "yearly_income string, total_debt string, credit_score int"
    ),
    "payment_cards": (
        "card_row_id bigint, user_id bigint, card int, exported_on date, brand string, "
        "card_type string, has_chip string, credit_limit string, opened string, expires string"
    ),
    "chargebacks": (
        "chargeback_id bigint, transaction_id bigint, opened_on date, reason string, outcome string"
    ),
    "erasure_requests": "request_id bigint, user_id bigint, requested_on date",
}
