"""Run each export-to-warehouse step in isolation on a full table from a data directory.

Use these to debug an incorrect payment one step at a time: most return the input value alongside
the output value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import dates
from cardflow.functions.money import money_as_double, vnd
from cardflow.functions.text import zero_padded
from cardflow.operators import rates
from cardflow.operators.messages import encode_payment, message_text, parse_messages
from cardflow.operators.ordered import number_rows
from cardflow.operators.payments import (
    DEFAULTS,
    IS_GENUINE,
    fill_defaults,
    parse_history,
    normalize_missing,
)
from cardflow.operators.records import read_records
from cardflow.operators.validation import accepted
from cardflow.plans.publishing import (
    encode_messages,
    read_captured_exports,
    split_at_offsets,
)
from cardflow.schemas import (
    LANDED_FIELDS,
    MESSAGE_ID_COLUMNS,
    WAREHOUSE_COLUMNS,
    WIRE_NAMES,
)
from cardflow.sources.landing import (
    FOLDER_PREFIX,
    IS_DISCOVERED,
    IS_FILE,
    CapturedLanding,
    read_validated_records,
    classify_entries,
)
from cardflow.sources.storage import materialize, scratch_folder
from cardflow.sources.tables import read_history, read_table, read_warehouse
from cardflow.sources.topic import FolderTopic, parse_int_header
from cardflow.sources.warehouse import LINEAGE_COLUMNS


def resume_after_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending export lines after each file's high-water mark."""
    marks = read_table(spark, data_dir, "publish_marks")
    _, pending = split_at_offsets(read_captured_exports(spark, data_dir), marks)
    return pending.lines.withColumnRenamed("file_id", "export_id")


def nan_sentinel_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all missing-value sentinels in the history export with null."""
    return normalize_missing(read_history(spark, data_dir))


def json_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the history export as a JSON message."""
    message = encode_payment().cast("string").alias("message")
    return nan_sentinel_scrub(spark, data_dir).select("source_seq", message)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history export to a new topic and return each row's partition and offset."""
    topic = FolderTopic(spark, f"{scratch_folder(spark, 'topic')}/messages")
    payments = normalize_missing(read_table(spark, data_dir, "card_transactions"))
    topic.publish(encode_messages(payments, "source_seq"))
    return topic.read().select(
        parse_int_header("source_seq"),
        "topic",
        *MESSAGE_ID_COLUMNS,
        message_text().alias("message"),
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each retained message to text, or null if its value is missing or not valid UTF-8."""
    messages = read_table(spark, data_dir, "pos_messages")
    return messages.select(
        *MESSAGE_ID_COLUMNS, "msg_ts", message_text().alias("message")
    )


def json_parse_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each retained message into typed fields, flagging rather than dropping corrupt ones."""
    messages = parse_messages(read_table(spark, data_dir, "pos_messages"))
    return messages.select(*MESSAGE_ID_COLUMNS, "corrupt", *WIRE_NAMES)


def ingest_day_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ingest date and landing folder of each retained message."""
    messages = read_table(spark, data_dir, "pos_messages")
    ingest_dates = messages.select(
        *MESSAGE_ID_COLUMNS, dates.local_date("msg_ts").alias("ingest_date")
    )
    return ingest_dates.withColumn(
        "folder", dates.format_day_folder(FOLDER_PREFIX, "ingest_date")
    )


def non_fraud_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history export rows that curation keeps, whose fraud flag is exactly ``No``."""
    return read_history(spark, data_dir).filter(IS_GENUINE)


def fx_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the VND rate from each stored FX response and flag those used as the daily rate."""
    fx_responses = read_table(spark, data_dir, "fx_responses")
    selected_responses = rates.get_daily_rates(fx_responses).selectExpr(
        "response_id", "true AS serves"
    )
    return money_as_double(
        rates.extract_rates(fx_responses)
        .join(F.broadcast(selected_responses), "response_id", "left")
        .select(
            "response_id",
            "rate_date",
            "rate",
            rates.rate_or_fallback("rate").alias("rate_or_fallback"),
            F.isnotnull("serves").alias("is_day_rate"),
        )
    )


def fx_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the exchange rate for each retained message and flag fallback rates."""
    daily_rates = rates.get_daily_rates(read_table(spark, data_dir, "fx_responses"))
    with_rate_df = rates.with_daily_rate(
        ingest_day_partitioning(spark, data_dir), daily_rates, "ingest_date"
    )
    return money_as_double(
        with_rate_df.select(
            *MESSAGE_ID_COLUMNS, "ingest_date", "rate", "rate_is_fallback"
        )
    )


def parse_amount_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount in the history export with its parsed USD value."""
    return money_as_double(
        _read_parsed_history(spark, data_dir).select(
            "source_seq", "amount", "amount_usd"
        )
    )


def usd_to_vnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount in the history export to VND at the rate from the latest FX response."""
    rate = rates.get_latest_rate(read_table(spark, data_dir, "fx_responses"))
    with_rate_df = rates.with_fixed_rate(_read_parsed_history(spark, data_dir), rate)
    amount_vnd = vnd(F.col("amount"), F.col("amount_usd"), F.col("rate")).alias(
        "amount_vnd"
    )
    return money_as_double(
        with_rate_df.select("source_seq", "amount", "rate", amount_vnd)
    )


def zero_pad_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad the months and days in the history export to match the landed file format."""
    return read_history(spark, data_dir).select(
        "source_seq",
        zero_padded(F.col("txn_month")).alias("month_text"),
        zero_padded(F.col("txn_day")).alias("day_text"),
    )


def assemble_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each history export row's transaction date, as a date and in the landed text format."""
    date_text = dates.format_date("txn_date").alias("date_text")
    return _read_parsed_history(spark, data_dir).select(
        "source_seq", "txn_date", date_text
    )


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append seconds to each time in the history export; invalid times become null."""
    time_text = dates.with_seconds(F.col("txn_time")).alias("time_text")
    return _read_parsed_history(spark, data_dir).select(
        "source_seq", "txn_time", time_text
    )


def null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing zip, state and errors values in the history export with their defaults."""
    return fill_defaults(_read_parsed_history(spark, data_dir)).select(
        "source_seq", *DEFAULTS
    )


def union_daily_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the well-formed records of all files in the daily folders by header name."""
    records = _read_landed_records(spark, data_dir, IS_FILE).filter("NOT malformed")
    return records.select(*LINEAGE_COLUMNS, "cells.*")


def iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date text and parsed date of each well-formed landed record."""
    records = read_records(CapturedLanding(spark, data_dir).contents(), LANDED_FIELDS)
    raw_dates = records.filter("NOT malformed").select(
        "file_id", "line_no", "cells.date_text"
    )
    return raw_dates.withColumn("txn_date", dates.parse_date(F.col("date_text")))


def warehouse_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the discovered files' well-formed records onto the reporting database schema."""
    records = _read_landed_records(spark, data_dir, IS_DISCOVERED).filter(
        "NOT malformed"
    )
    select_exprs = (
        f"{column.name} AS {column.reporting_name}" for column in WAREHOUSE_COLUMNS
    )
    return money_as_double(records.selectExpr("file_id", "line_no", *select_exprs))


def surrogate_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surrogate key that each valid record in the discovered files will get on load."""
    max_id = (
        read_warehouse(spark, data_dir)
        .selectExpr("coalesce(max(transaction_id), 0)")
        .first()[0]
    )
    lineage_df = materialize(
        _read_landed_records(spark, data_dir, IS_DISCOVERED).select(
            *LINEAGE_COLUMNS, "reasons"
        )
    )
    return number_rows(
        accepted(lineage_df), LINEAGE_COLUMNS, "transaction_id", max_id + 1
    )


def _read_parsed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_history(read_history(spark, data_dir))


def _read_landed_records(
    spark: SparkSession, data_dir: str, entry_filter: str
) -> DataFrame:
    landing = CapturedLanding(spark, data_dir)
    return read_validated_records(
        landing, classify_entries(landing.listing()).filter(entry_filter)
    )
