"""Tests for reports against brute-force references, boundary cases and error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil, sqrt
from statistics import mean

import pytest
from pyspark.sql import functions as F

from cardflow.reports import estimates
from cardflow.reports.fraud import detect_velocity_bursts
from cardflow.reports.matching import refund_matching
from cardflow.reports.quality import audit_sample
from cardflow.schemas import TABLE_SCHEMAS
from cardflow.sources.tables import read_warehouse
from cardflow.specs import get_shared_cte_sql
from tests.comparison import connect, collect_sorted_rows
from tests.made_up import make_payment


@pytest.fixture(
    params=[("spark", "medium_dir"), ("strained", "odd_dir")], ids=["usual", "odd"]
)
def source(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_refunds_match_purchases_in_lifo_order(source):
    rows = read_warehouse(*source).collect()
    stacks, expected = defaultdict(list), []
    for row in sorted(
        rows, key=lambda r: (r.txn_date, r.txn_time, r.amount_usd < 0, r.transaction_id)
    ):
        stack = stacks[row.user_id, row.card, row.merchant_name, abs(row.amount_usd)]
        if row.amount_usd > 0:
            stack.append(row)
        elif row.amount_usd < 0:
            purchase = stack.pop() if stack else None
            match = (
                (
                    purchase.transaction_id,
                    (row.txn_date - purchase.txn_date).days,
                )
                if purchase
                else (None, None)
            )
            expected.append(
                (
                    row.transaction_id,
                    row.user_id,
                    row.card,
                    row.merchant_name,
                    float(row.amount_usd),
                    *match,
                )
            )
    assert collect_sorted_rows(refund_matching(*source)) == sorted(expected)


def test_detects_velocity_bursts_spanning_midnight_on_every_day_of_week(spark):
    times = [(day, time) for day in range(1, 9) for time in ("00:05", "23:55", "23:59")]
    history = spark.createDataFrame(
        [
            (seq, *make_payment(txn_day=day, txn_time=time).values())
            for seq, (day, time) in enumerate(times)
        ],
        TABLE_SCHEMAS["card_transactions"],
    )
    assert collect_sorted_rows(
        detect_velocity_bursts(history), "source_seq", "window_count"
    ) == [(3 * n, 3) for n in range(1, 8)]


def test_active_user_estimates_are_exact_at_low_cardinality(source):
    expected = connect(source[1]).sql("""
        SELECT period, date_trunc(period, txn_date)::DATE, mcc, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS period FROM warehouse_transactions)
        WHERE mcc IS NOT NULL GROUP BY ALL ORDER BY ALL
    """)
    assert (
        collect_sorted_rows(estimates.approx_active_users(*source))
        == expected.fetchall()
    )


def test_high_cardinality_user_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    input_df = spark.range(200_000).selectExpr(
        "id % 150000 AS user_id",
        "1 AS mcc",
        "date_add('2024-01-30', int(id div 50000)) AS txn_date",
    )

    def estimate_users(transactions):
        sketches = estimates.build_daily_user_sketches(transactions)
        return [
            row[-1] for row in collect_sorted_rows(estimates.active_users(sketches))
        ]

    assert estimate_users(input_df) == pytest.approx(
        [50_000] * 4 + [100_000] * 2 + [150_000], rel=0.05
    )
    assert estimate_users(
        input_df.union(input_df.filter("user_id % 3 = 0")).orderBy(F.rand(1))
    ) == estimate_users(input_df)


def test_amount_quantiles_are_observed_values_within_rank_error(source):
    purchases = connect(source[1]).sql(f"""
        SELECT merchant_name, list(usd::DOUBLE ORDER BY usd) FROM ({get_shared_cte_sql("history")})
        WHERE is_fraud = 'No' AND merchant_name IS NOT NULL AND usd > 0 GROUP BY ALL
    """)
    amounts_by_merchant = dict(purchases.fetchall())
    for merchant, count, *quantiles in collect_sorted_rows(
        estimates.approx_amount_quantiles(*source)
    ):
        amounts = amounts_by_merchant.pop(merchant)
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in amounts
            assert bisect_left(amounts, quantile) <= (probability + 0.002) * count + 1
            assert bisect_right(amounts, quantile) >= (probability - 0.002) * count - 1
    assert not amounts_by_merchant


def test_audit_sample_covers_every_stratum_uniformly(source):
    ids_by_stratum = defaultdict(list)
    for transaction_id, txn_date, channel in collect_sorted_rows(
        read_warehouse(*source), "transaction_id", "txn_date", "use_chip"
    ):
        ids_by_stratum[txn_date.replace(day=1), channel.lower()].append(transaction_id)
    sample = collect_sorted_rows(audit_sample(*source))
    assert Counter(row[1:3] for row in sample) == {
        stratum: ceil(len(ids) / 100) for stratum, ids in ids_by_stratum.items()
    }
    assert sum(row[-1] for row in sample) == pytest.approx(
        sum(map(len, ids_by_stratum.values()))
    )
    relative_ranks = [
        (ids_by_stratum[row[1:3]].index(row[0]) + 0.5) / row[4] for row in sample
    ]
    assert abs(mean(relative_ranks) - 0.5) <= 1.2 / sqrt(len(sample))
    assert collect_sorted_rows(audit_sample(*source, seed=1)) != sample
