"""Boundary tests for reports, using a few synthetic payments and hand-computed expected values."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from cardflow.reports import cardholders, finance, fraud, merchants, spending
from tests.comparison import collect_sorted_rows
from tests.made_up import make_payment, write_data_folder

START = datetime(2024, 1, 31, 23, 55)


def raw(minutes: int = 0, **overrides) -> tuple:
    """Build a history export row timestamped ``minutes`` after :data:`START`."""
    txn_ts = START + timedelta(minutes=minutes)
    date_fields = {
        "txn_year": txn_ts.year,
        "txn_month": txn_ts.month,
        "txn_day": txn_ts.day,
    }
    return tuple(
        make_payment(**date_fields, txn_time=f"{txn_ts:%H:%M}", **overrides).values()
    )


def make_warehouse_row(
    month: int, usd: int, day=1, user=1, card=0, merchant="m", errors="No", vnd=0
) -> tuple:
    """Build a warehouse row. ``month`` is 1 for January 2023 and may exceed 12."""
    txn_date = date(2023 + (month - 1) // 12, (month - 1) % 12 + 1, day)
    time_fields = (txn_date.year, txn_date.month, txn_date.day, txn_date, "12:00:00")
    amounts = (Decimal(usd), Decimal(vnd))
    return (
        user,
        card,
        *time_fields,
        *amounts,
        "Chip",
        merchant,
        "Town",
        "QV",
        0.0,
        5411,
        errors,
        "No",
    )


def card_record(
    card: int, exported_on=date(2023, 1, 1), limit="$100", expires="12/2030"
) -> tuple:
    return (1, card, exported_on, "Brand", "Credit", "YES", limit, "01/2020", expires)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        job, columns: str, history=(), warehouse=(), cards=(), rates=()
    ) -> list[tuple]:
        table_names = (
            "card_transactions",
            "warehouse_transactions",
            "payment_cards",
            "fx_responses",
        )
        tables = {
            name: [(row_id, *row) for row_id, row in enumerate(rows)]
            for name, rows in zip(
                table_names, (history, warehouse, cards, rates), strict=True
            )
        }
        return collect_sorted_rows(
            job(spark, write_data_folder(tmp_path, **tables)), *columns.split()
        )

    return run_report


def test_velocity_window_looks_back_exactly_ten_minutes(report):
    history = [raw(minutes) for minutes in (0, 5, 10, 16)]
    actual = report(
        fraud.card_velocity_alerts, "source_seq window_count window_usd", history
    )
    assert actual == [(2, 3, 30)]


def test_state_change_is_flagged_within_sixty_minutes(report):
    visits = [(0, "A"), (60, "B"), (121, "C"), (122, " c")]
    history = [raw(minutes, merchant_state=state) for minutes, state in visits]
    actual = report(
        fraud.rapid_state_change, "from_state to_state minutes_apart", history
    )
    assert actual == [("a", "b", 60)]


def test_fraud_episode_spans_gap_of_exactly_72_hours(report):
    history = [raw(minutes, is_fraud="Yes") for minutes in (0, 4320, 8641)] + [raw(0)]
    actual = report(
        fraud.fraud_episodes, "episode_no fraud_count loss_usd last_good_ts", history
    )
    assert actual == [(1, 2, 20, None), (2, 1, 10, START)]


def test_exposure_window_covers_one_to_thirty_days_before_fraud(report):
    history = [raw(card=card, is_fraud="Yes") for card in (0, 1)]
    for days in (0, 1, 30, 31):
        history += [
            raw(-1440 * days, card=card, merchant_name=str(days)) for card in range(4)
        ]
    actual = report(
        fraud.common_point_of_purchase, "merchant_name exposure_rate", history
    )
    assert actual == [("1", 0.5), ("30", 0.5)]


def test_amount_is_flagged_beyond_twenty_median_absolute_deviations(report):
    history = [raw(amount=f"${usd}") for usd in [9] * 9 + [10] + [11] * 8 + [30, 31]]
    actual = report(
        fraud.unusual_amounts, "amount_usd median_usd mad_usd score", history
    )
    assert actual == [(31, 10, 1, 21)]


def test_card_is_dormant_after_ninety_days_unless_expired(report):
    rows = [
        make_warehouse_row(4, 5, card=0),
        make_warehouse_row(1, 5, day=2, card=1),
        make_warehouse_row(1, 5, card=2),
    ]
    cards = [*map(card_record, range(3)), card_record(3, expires="04/2023")]
    cards.append(card_record(4, expires="03/2023"))
    actual = report(
        cardholders.dormant_cards, "card idle_days holder_active", (), rows, cards
    )
    assert actual == [(2, 90, True), (3, None, True)]


def test_concentration_tiers_end_at_exactly_80_and_95_percent(report):
    rows = [
        make_warehouse_row(1, usd, merchant=name)
        for name, usd in {"a": 80, "b": 15, "c": 5}.items()
    ]
    actual = report(
        merchants.merchant_concentration, "rank_no cumulative_share tier", (), rows
    )
    assert actual == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1, "C")]


def test_rank_ties_break_by_name_and_previous_rank_is_null_after_gap(report):
    rows = [
        make_warehouse_row(1, 5, merchant="a"),
        make_warehouse_row(1, 5, merchant="Z"),
    ]
    rows += [
        make_warehouse_row(2, 5, merchant="a"),
        make_warehouse_row(4, 5, merchant="a"),
    ]
    columns = "measure month_start rank_no merchant_name previous_rank"
    actual = [row[2:] for row in report(merchants.top_merchants, columns, (), rows)]
    assert actual == [(1, "Z", None), (2, "a", None), (1, "a", 2), (1, "a", None)] * 2


def test_skipped_month_ends_subscription(report):
    rows = [
        make_warehouse_row(month, 7) for month in (1, 2, 4, 5, 5, 6, 11, 12, 13)
    ] + [make_warehouse_row(14, 1)]
    actual = report(
        cardholders.recurring_charges, "months charges total_usd ongoing", (), rows
    )
    assert actual == [(3, 3, 21, True), (3, 4, 28, False)]


def test_cohort_retention_includes_inactive_months(report):
    rows = [
        make_warehouse_row(1, 5),
        make_warehouse_row(1, 6, user=2),
        make_warehouse_row(2, -5),
        make_warehouse_row(3, 7),
    ]
    actual = report(
        cardholders.cohort_retention, "months_since total_usd retention", (), rows
    )
    assert actual == [(0, 11, 1), (1, 0, 0), (2, 7, 0.5)]


def test_tied_cardholders_get_equal_rfm_scores(report):
    rows = [
        make_warehouse_row(1, usd, day=user, user=user)
        for user, usd in enumerate([5, 5, 5, 6, 7], 1)
    ]
    columns = "recency_score frequency_score monetary_score"
    actual = report(cardholders.cardholder_rfm, columns, (), rows)
    assert actual == [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4), (5, 1, 5)]


def test_statement_uses_credit_limit_as_of_month_end(report):
    rows = [
        make_warehouse_row(1, 30),
        make_warehouse_row(1, -10),
        make_warehouse_row(3, 50),
    ]
    cards = [
        card_record(0, date(2023, 1, 31), "$40"),
        card_record(0, date(2023, 2, 1), "$200"),
    ]
    columns = "net_usd refunds_usd running_usd utilisation"
    actual = report(cardholders.card_monthly_statement, columns, (), rows, cards)
    assert actual == [(20, -10, 20, 0.5), (50, 0, 70, 0.25)]


def test_growth_is_null_when_prior_period_is_missing(report):
    rows = [
        make_warehouse_row(1, 10),
        make_warehouse_row(2, 15),
        make_warehouse_row(4, 20),
        make_warehouse_row(13, 30),
    ]
    actual = report(
        spending.category_growth, "total_usd month_growth year_growth", (), rows
    )
    assert actual == [
        (10, None, None),
        (15, 0.5, None),
        (20, None, None),
        (30, None, 2),
    ]


def test_rolling_mean_spans_seven_days_and_running_total_resets_monthly(report):
    rows = [make_warehouse_row(1, 14, day=25), make_warehouse_row(2, 7)]
    columns = "txn_date mean_7d_usd month_to_date_usd week_change_usd"
    actual = [row[1:] for row in report(spending.daily_spend_trend, columns, (), rows)]
    assert actual[:2] + actual[6:] == [
        (14, 14, None),
        (7, 14, None),
        (2, 14, None),
        (1, 7, -7),
    ]


def test_quartiles_are_not_interpolated(report):
    rows = [make_warehouse_row(1, usd) for usd in (1, 2, 3, 10, -4)]
    columns = "p25_usd median_usd p75_usd p99_usd mean_usd large_purchases"
    assert report(spending.amount_distribution, columns, (), rows) == [
        (1, 2, 3, 10, 4, 0)
    ]


def test_error_labels_are_deduplicated_per_payment(report):
    rows = [
        make_warehouse_row(1, 5, errors=errors)
        for errors in ("PIN, pin,,Low", "pin", "no", None)
    ]
    actual = report(
        spending.error_breakdown, "error_label txn_count error_rate", (), rows
    )
    assert actual == [("low", 1, 0.25), ("pin", 2, 0.5)]


def test_refund_debt_is_deducted_from_subsequent_payouts(report):
    rows = [
        make_warehouse_row(1, usd, day)
        for day, usd in enumerate([-5, 20, -30, 30, 4], start=1)
    ]
    rows += [
        make_warehouse_row(1, 99, day=5, errors="PIN"),
        make_warehouse_row(1, 7, day=3, merchant="other"),
    ]
    columns = "merchant_name txn_date payout_usd owed_usd"
    actual = [row[2:] for row in report(finance.merchant_settlement, columns, (), rows)]
    assert actual == [(0, 5), (15, 0), (0, 30), (0, 0), (4, 0), (7, 0)]


def test_booked_vnd_is_audited_against_last_valid_rate(report):
    def make_response(day: int, vnd: int) -> tuple:
        return (
            datetime(2023, 1, day, 5, tzinfo=UTC),
            f'{{"conversion_rates": {{"VND": {vnd}}}}}',
        )

    rows = [
        make_warehouse_row(1, 1, day=1, vnd=24_000),
        make_warehouse_row(1, 2, day=2, vnd=50_000),
    ]
    rows += [
        make_warehouse_row(1, 1, day=5, vnd=23_000),
        make_warehouse_row(1, 2, day=5),
        make_warehouse_row(1, 0, day=5),
    ]
    columns = "txn_date txn_count unconverted at_fallback rate_age_days difference_vnd"
    rates = [make_response(2, 25_000), make_response(4, 0), make_response(6, 26_000)]
    actual = [
        row[1:]
        for row in report(finance.booking_rate_audit, columns, (), rows, (), rates)
    ]
    assert actual == [(1, 0, 0, None, None), (1, 0, 0, 0, 0), (2, 1, 1, 3, -52_000)]
