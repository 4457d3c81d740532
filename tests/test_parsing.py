"""Tests for parsing CSV lines, messages and FX rate responses. Malformed inputs are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardflow.functions.formats import parse_csv_line
from cardflow.functions.text import MISSING_TEXTS
from cardflow.operators import rates
from cardflow.operators.messages import encode_payment, parse_messages
from cardflow.operators.records import cell_value, read_records
from cardflow.operators.validation import validate_records
from cardflow.schemas import (
    ENVELOPE_SCHEMA,
    LANDED_FIELDS,
    TABLE_SCHEMAS,
    WIRE_NAMES,
    Field,
)
from cardflow.sources import textfiles
from cardflow.sources.csvfiles import write_csv
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    LANDED_HEADER,
    MIDNIGHT,
    to_csv_lines,
    make_message_row,
    to_landed_record,
    make_payment,
)

EDGE_CASE_TEXTS = st.lists(
    st.text(
        st.sampled_from(list("\",\\ \t\r\n#'{}[]aé😀"))
        | st.characters(codec="utf-8", min_codepoint=1)
    ),
    min_size=30,
    max_size=60,
)


def split_csv_line_reference(line: str) -> list[str] | None:
    """Split a CSV line with a reference state machine, returning None if it is malformed."""
    cells, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                cells[-1] += char
        elif char == ",":
            cells.append("")
            state = "start"
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            cells[-1] += char
            state = "plain"
    return None if state == "quoted" else cells


def parse_message_values(spark, values, *columns):
    messages = spark.createDataFrame(
        [make_message_row(i, value) for i, value in enumerate(values)], ENVELOPE_SCHEMA
    )
    return [
        row[1:]
        for row in collect_sorted_rows(parse_messages(messages), "msg_offset", *columns)
    ]


def read_landed_records(spark, *files):
    lines = [
        (file_id, line_no, line)
        for file_id, file_lines in enumerate(files)
        for line_no, line in enumerate(file_lines)
        if line is not None
    ]
    return read_records(
        textfiles.from_lines(
            spark.createDataFrame(lines, TABLE_SCHEMAS["landed_lines"])
        ),
        LANDED_FIELDS,
    )


def test_csv_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",a\\', repeat=length)
    ]
    parsed_df = spark.createDataFrame(zip(lines), "line string").select(
        "line", parse_csv_line(F.col("line"))
    )
    assert dict(parsed_df.collect()) == {
        line: split_csv_line_reference(line) for line in lines
    }


def test_csv_parser_handles_very_long_lines(spark):
    line = '"' + 'a""' * 100_000 + '"' + ",b" * 50_000
    assert spark.range(1).select(parse_csv_line(F.lit(line))).first()[
        0
    ] == split_csv_line_reference(line)


def test_duplicate_header_names_use_first_occurrence(spark):
    records = read_landed_records(
        spark, ["Card,Till,User,User,Till", "1,t,2,3,u", "", "1,2"], [None, "no header"]
    )
    columns = [
        "file_id",
        "line_no",
        "malformed",
        "cells.user_id",
        "cells.mcc",
        "extras",
    ]
    assert collect_sorted_rows(records, *columns) == [
        (0, 1, False, "2", None, {"Till": "t"}),
        (0, 3, True, None, None, None),
        (1, 1, True, None, None, None),
    ]


def test_validation_reports_every_violated_rule(spark):
    cases = [
        (make_payment(merchant_state="😀" * 50, zip=None, mcc="x"), ""),
        (make_payment(merchant_state="s" * 51), "merchant_state_too_long"),
        (
            make_payment(txn_day=32, merchant_city="NaN"),
            "merchant_city_null,txn_date_null",
        ),
        (make_payment(amount="$abc", card="3.0"), "amount_usd_null,card_null"),
    ]
    lines = to_csv_lines(
        LANDED_HEADER, [to_landed_record(record) for record, _ in cases]
    ) + ['"cut']
    reasons = collect_sorted_rows(
        validate_records(read_landed_records(spark, lines)), "line_no", "reasons"
    )
    assert [reason for _, reason in reasons] == [reason for _, reason in cases] + [
        "malformed"
    ]


def test_message_is_corrupt_unless_single_valid_json_object(spark):
    values = [
        None,
        b"",
        b" ",
        b"null",
        b"3",
        b"[]",
        b'[{"User":1}]',
        b'{"User":1',
        b"{'User':1}",
    ]
    values += [
        b'{"User":1} x',
        b'{"User":1}{}',
        b'{"User":1},{}',
        b'{"User":1,}',
        b'{"User":1,"Is Fraud?":"No"},null] junk',
        b'{"User":1},{"_seal":""}] junk',
        b'{"User":1,"Zip":Infinity}',
        b'{"User":1,"Zip":-INF}',
        b'{"User":1,2:3}',
        b'{"User":1,"Amount":01.5}',
        b'{"User":1,"a":"\xe1\xbb"}',
    ]
    assert parse_message_values(spark, values, "corrupt", "user_id") == [
        (True, None)
    ] * len(values)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        b"{}": (None, None, None),
        b' {"User": 1, "user": 2, "More": {"Card": 3}}\n': (1, None, None),
        b'{"User": 3.0, "Card": 2, "Merchant Name": NaN}': (None, 2, None),
        b'{"User": "3", "Card": 3000000000, "Merchant Name": true}': (None, None, None),
        b'{"User": NaN, "Card": [1], "Merchant Name": "true"}': (None, None, "true"),
        b'{"Merchant Name": [1], "Card": 1}': (None, 1, None),
        b'{"Merchant Name": {"a": 1}, "Card": 1}': (None, 1, None),
        b'{"Merchant Name": "[a} \\u00e9"}': (None, None, "[a} é"),
        b'{"Merchant Name": 12.50}': (None, None, "12.50"),
        b'{"Merchant Name":12345678.90,"a":"\\"1"}': (None, None, "12345678.90"),
        b'{"Merchant Name": "Infinity"}': (None, None, "Infinity"),
        b'{"Merchant Name": -92233720368547758089}': (
            None,
            None,
            "-92233720368547758089",
        ),
    }
    results = parse_message_values(
        spark, cases, "corrupt", "user_id", "card", "merchant_name"
    )
    assert results == [(False, *fields) for fields in cases.values()]
    assert parse_message_values(spark, [b'{"Zip":"Infinity"}'], "corrupt", "zip") == [
        (False, None)
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(EDGE_CASE_TEXTS)
def test_message_round_trip_preserves_fields(spark, names):
    records = [
        make_payment(merchant_name=None if name in MISSING_TEXTS else name)
        for name in names
    ]
    input_df = spark.createDataFrame(
        [(0, *record.values()) for record in records],
        TABLE_SCHEMAS["card_transactions"],
    )
    messages = input_df.select(encode_payment().alias("msg_value"))
    assert [json.loads(row.msg_value) for row in messages.collect()] == records
    assert_same_rows(
        parse_messages(messages).select(*WIRE_NAMES), input_df.select(*WIRE_NAMES)
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(EDGE_CASE_TEXTS)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    texts = [*texts, None, "", '""', "a\r\nb", "\r"]
    input_df = spark.createDataFrame(
        [*zip(texts, texts[::-1], strict=True), (None, None)], "a string, b string"
    )
    write_csv(input_df.coalesce(1), path)
    fields = Field("a", "a", "string"), Field("b", "b", "string")
    records = read_records(textfiles.from_folder(spark, path), fields)
    assert_same_rows(records.select(*map(cell_value, fields)), input_df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 800)]
    (tmp_path / "long.csv").write_text("\r\n".join(["header", *lines]))
    files = textfiles.from_folder(session, str(tmp_path))
    assert collect_sorted_rows(files.lines, "line_no", "line_text") == list(
        enumerate(["header", *lines])
    )
    assert collect_sorted_rows(files.headers, "header") == [("header",)]


def test_daily_last_known_and_latest_rate_lookups(spark):
    def make_response(response_id, day_offset, rate):
        return (
            response_id,
            MIDNIGHT + timedelta(day_offset),
            f'{{"conversion_rates": {{"VND": {rate}}}}}',
        )

    responses = spark.createDataFrame(
        [
            make_response(1, 0, 24000),
            make_response(2, 0, "25000.00005"),
            make_response(3, 0.5, '"26000"'),
        ]
        + [make_response(4, 2, "2.6e4"), make_response(5, 3, "27000}} junk")]
        + [make_response(6, 3, "25000}},null]<html>")],
        TABLE_SCHEMAS["fx_responses"],
    )
    days = spark.createDataFrame(
        [(date(2025, 1, day),) for day in (4, 5, 6, 7, 30)], "day date"
    )
    first_rate = Decimal("25000.0001")
    second_rate = 26000

    daily_df = rates.with_daily_rate(days, rates.get_daily_rates(responses), "day")
    assert [rate for _, rate in collect_sorted_rows(daily_df, "day", "rate")] == [
        23000,
        first_rate,
        23000,
        second_rate,
        23000,
    ]
    last_known_df = rates.with_last_known_rate(
        days, rates.get_daily_rates(responses), "day"
    )
    assert [rate for _, rate in collect_sorted_rows(last_known_df, "day", "rate")] == [
        None,
        first_rate,
        first_rate,
        second_rate,
        second_rate,
    ]
    assert rates.get_latest_rate(responses) is None
    assert rates.get_latest_rate(responses.filter("response_id < 5")) == second_rate
