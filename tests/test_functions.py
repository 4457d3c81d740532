"""Tests for scalar column functions: money, dates, times and missing values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions import dates, money, text
from cardflow.schemas import RATE_TYPE, VND


@pytest.fixture
def check(strained):
    """Return a helper asserting that a column expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, sql_type: str = "string"):
        df = strained.createDataFrame(
            list(enumerate(cases)), f"place int, value {sql_type}"
        )
        results = dict(df.select("place", expression(F.col("value"))).collect())
        assert {case: results[i] for i, case in enumerate(cases)} == cases

    return assert_cases


def test_usd_strips_dollar_signs_and_commas_and_rounds_half_away_from_zero(check):
    valid = {
        "$134.09": "134.09",
        "$-77.00": "-77.00",
        "-$5.00": "-5.00",
        "$1,234.50": "1234.50",
        " $+12 ": "12.00",
        "$1.005": "1.01",
        "$-1.005": "-1.01",
        "0" * 60 + "1.004" + "9" * 60: "1.00",
        "$999999999999.994": "999999999999.99",
    }
    invalid = [
        "$abc",
        "$",
        "",
        None,
        "1e3",
        ".5",
        "5.",
        "1 0",
        "5\n",
        "\t5",
        "٣",
        "$999999999999.995",
    ]
    check(money.usd, {k: Decimal(v) for k, v in valid.items()} | dict.fromkeys(invalid))


def test_vnd_converts_only_amounts_with_leading_dollar_sign(check):
    rate = F.lit("25000.0050").cast(RATE_TYPE)
    check(
        lambda amount: money.vnd(amount, money.usd(amount), rate),
        {
            "$1.00": Decimal("25000.01"),
            "$-1.00": Decimal("-25000.01"),
            "$999999999999.99": Decimal("25000004999999750.00"),
            "-$5.00": 0,
            " $5.00": 0,
            "12.00": 0,
            None: 0,
            "$abc": None,
        },
    )


def test_present_maps_missing_value_markers_to_null(check):
    check(
        text.present,
        {"": None, "NaN": None, '"NaN"': None, None: None, "nan": "nan", " ": " "},
    )


def test_strict_cast_accepts_only_valid_integers(check):
    cases = {"03": 3, "-3": -3, "+3": 3} | dict.fromkeys(
        ["3.0", "x", " 3", "3\n", "2147483648", ""]
    )
    check(lambda column: text.strict_cast(column, "int"), cases)


def test_strict_cast_accepts_decimals_in_scientific_notation(check):
    cases = {"1.25E7": 12500000, "0.005": Decimal("0.01"), "1E-99999999": 0, "0E50": 0}
    invalid = ["1E24", "1E99999999", "NaN", "Infinity", "1d", "0x10", None]
    check(lambda column: text.strict_cast(column, VND), cases | dict.fromkeys(invalid))


def test_zero_padded_pads_only_single_digits(check):
    check(
        text.zero_padded,
        {0: "00", 3: "03", 10: "10", 123: "123", -1: "-1", None: None},
        "int",
    )


def test_calendar_date_returns_null_for_invalid_dates(check):
    invalid = [
        (2023, 2, 29),
        (2024, 13, 1),
        (24, 1, 1),
        (10000, 1, 1),
        (2024, None, 1),
        (2**31 - 1, 1, 1),
    ]
    check(
        lambda parts: dates.calendar_date(parts.y, parts.m, parts.d),
        {(2024, 2, 29): date(2024, 2, 29), (1000, 1, 1): date(1000, 1, 1)}
        | dict.fromkeys(invalid),
        "struct<y: int, m: int, d: int>",
    )


def test_parse_date_accepts_unpadded_day_and_month(check):
    cases = {"05/03/2020": date(2020, 3, 5), "5/3/2020": date(2020, 3, 5)}
    invalid = [
        "31/02/2020",
        "29/02/1500",
        "2020-03-05",
        "5/3/20",
        "5/3/2020 ",
        "0/3/2020",
        None,
    ]
    check(dates.parse_date, cases | dict.fromkeys(invalid))


def test_parses_months_and_day_folder_names(check):
    check(
        dates.parse_month,
        {"02/2026": date(2026, 2, 1), "2/2026": None, "13/2026": None},
    )
    check(
        lambda name: dates.parse_day_folder("trans_", name),
        {
            "trans_05012025": date(2025, 1, 5),
            "trans_31022025": None,
            "xtrans_05012025": None,
        },
    )


def test_with_seconds_accepts_only_valid_hh_mm_times(check):
    invalid = ["6:05", "24:00", "06:60", "06:05:30", "06:05\n", None]
    check(
        dates.with_seconds,
        {"06:05": "06:05:00", "23:59": "23:59:00"} | dict.fromkeys(invalid),
    )


def test_local_date_rolls_over_at_1700_utc(check):
    cases = {
        datetime(2025, 1, 5, 16, 59, 59, 999999, UTC): date(2025, 1, 5),
        datetime(2025, 1, 5, 17, tzinfo=UTC): date(2025, 1, 6),
        datetime(1969, 12, 31, 16, 59, 59, 500000, UTC): date(1969, 12, 31),
    }
    check(dates.local_date, cases, "timestamp")


def test_timestamps_ignore_session_time_zone_dst_gap(check):
    def to_timestamp(time):
        return dates.minute_as_timestamp(
            dates.epoch_minute(F.lit(date(2024, 3, 10)), time)
        )

    check(to_timestamp, {"02:30": datetime(2024, 3, 10, 2, 30), None: None})
