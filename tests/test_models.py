"""Tests for model quality on held-out data and for the absence of data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite

import numpy as np
import pytest
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import functions as F

from cardflow.models import anomalies, forecast, fraud_model, offers, segments
from cardflow.schemas import WIRE_NAMES
from cardflow.sources.tables import read_history, read_warehouse
from cardflow.specs import get_shared_cte_sql
from cardflow.streaming.scoring import stream_fraud_scoring
from tests.comparison import connect, collect_sorted_rows

AFTER_CUTOFF_FILTER = "txn_year * 100 + txn_month >= 202407"
FLIPPED_FRAUD_LABEL_EXPR = "CASE is_fraud WHEN 'Yes' THEN 'No' WHEN 'No' THEN 'Yes' END"


def test_fraud_model_has_high_holdout_auc_and_is_calibrated(spark, medium_dir):
    scores_df = fraud_model.fraud_scoring_model(spark, medium_dir)
    assert fraud_model.area_under_roc(scores_df) >= 0.9
    assert 0.5 <= scores_df.selectExpr("avg(score) / avg(label)").first()[0] <= 2


def test_saved_model_has_high_auc_on_streaming_data(spark, medium_dir):
    scores_df = stream_fraud_scoring(spark, medium_dir)
    assert fraud_model.area_under_roc(scores_df) >= 0.9
    valid_messages = connect(medium_dir).sql(
        f"SELECT msg_partition, msg_offset FROM ({get_shared_cte_sql('messages')}) WHERE NOT corrupt"
    )
    assert collect_sorted_rows(
        scores_df.filter("score BETWEEN 0 AND 1"), "msg_partition", "msg_offset"
    ) == sorted(valid_messages.fetchall())


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, odd_dir, tmp_path):
    history_df = read_history(spark, odd_dir)
    relabelled_df = history_df.withColumn(
        "is_fraud",
        F.expr(f"if({AFTER_CUTOFF_FILTER}, {FLIPPED_FRAUD_LABEL_EXPR}, is_fraud)"),
    )
    original_scores, relabelled_scores = (
        dict(
            collect_sorted_rows(
                fraud_model.backtest(
                    df, fraud_model.FIRST_TEST_DAY, str(tmp_path / name)
                ),
                "source_seq",
                "score",
            )
        )
        for name, df in (("first", history_df), ("second", relabelled_df))
    )
    holdout_ids = connect(odd_dir).sql(
        f"SELECT source_seq FROM ({get_shared_cte_sql('history')}) "
        "WHERE txn_date >= '2024-07-01' AND is_fraud IN ('Yes', 'No')"
    )
    assert list(zip(original_scores)) == sorted(holdout_ids.fetchall())
    assert original_scores == pytest.approx(relabelled_scores, abs=1e-6)


@pytest.mark.parametrize("flag, share", [("No", 0), ("Yes", 1), (None, 0)])
def test_score_falls_back_to_fraud_rate_without_both_classes(
    spark, odd_dir, tmp_path, flag, share
):
    history_df = read_history(spark, odd_dir)
    constant_label_df = history_df.withColumn(
        "is_fraud",
        F.when(F.expr(AFTER_CUTOFF_FILTER), history_df.is_fraud).otherwise(flag),
    )
    scores_df = fraud_model.backtest(
        constant_label_df, fraud_model.FIRST_TEST_DAY, str(tmp_path)
    )
    assert collect_sorted_rows(scores_df.select("score").distinct()) == [(share,)]


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir):
    assert (
        fraud_model.area_under_roc(
            anomalies.transaction_anomaly_scores(spark, medium_dir)
        )
        >= 0.8
    )


def test_anomaly_scores_depend_only_on_non_label_fields(strained, odd_dir):
    history_df = read_history(strained, odd_dir)
    scores = dict(
        collect_sorted_rows(anomalies.anomaly_scores(history_df), "source_seq", "score")
    )
    relabelled_df = history_df.withColumn(
        "is_fraud", F.expr(FLIPPED_FRAUD_LABEL_EXPR)
    ).repartition(3)
    assert (
        dict(
            collect_sorted_rows(
                anomalies.anomaly_scores(relabelled_df), "source_seq", "score"
            )
        )
        == scores
    )
    scores_by_fields = defaultdict(set)
    for row in history_df.collect():
        scores_by_fields[repr([row[name] for name in WIRE_NAMES[:-1]])].add(
            scores[row.source_seq]
        )
    assert all(
        len(group_scores) == 1 and isfinite(*group_scores)
        for group_scores in scores_by_fields.values()
    )


def test_segments_are_compact_and_centroids_are_saved(spark, medium_dir, tmp_path):
    model_path = str(tmp_path / "model")
    rows = np.array(
        collect_sorted_rows(
            segments.segment_users(read_warehouse(spark, medium_dir), model_path)
        )
    )
    features = rows[:, 1:5]
    labels = rows[:, 5].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.5 * (scaled**2).sum()
    assert len(PipelineModel.load(model_path).stages[-1].clusterCenters()) == 5


def test_features_match_reference_and_single_user_gets_a_segment(
    spark, odd_dir, tmp_path
):
    expected = connect(odd_dir).sql("""
        SELECT user_id, ln(count(*)), ln(avg(amount_usd)),
            avg((use_chip ILIKE 'online transaction')::INT), avg(txn_time[:2]::INT), 0
        FROM warehouse_transactions WHERE user_id = 0 AND amount_usd > 0 AND txn_time < '24'
        GROUP BY user_id
    """)
    single_user_df = segments.segment_users(
        read_warehouse(spark, odd_dir).filter("user_id = 0"), str(tmp_path / "model")
    )
    assert collect_sorted_rows(single_user_df) == [
        pytest.approx(expected.fetchall()[0])
    ]


def test_forecast_outperforms_flat_baseline(spark, large_dir):
    forecast_df = forecast.daily_volume_forecast(spark, large_dir)
    error_exprs = ["sum(abs(forecast - actual))", "sum(abs(baseline - actual))"]
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error <= baseline_error
    daily_df = forecast_df.groupBy("txn_date").agg(
        *(F.sum(name).alias(name) for name in ("forecast", "baseline", "actual"))
    )
    model_error, baseline_error = daily_df.selectExpr(*error_exprs).first()
    assert model_error <= 0.7 * baseline_error


def test_holdout_period_does_not_leak_into_forecast(spark, odd_dir):
    transactions_df = read_warehouse(spark, odd_dir)
    counts = Counter(
        collect_sorted_rows(
            transactions_df.filter("mcc IS NOT NULL"), "mcc", "txn_date"
        )
    )
    holdout_start = transactions_df.selectExpr("max(txn_date)").first()[0] - timedelta(
        27
    )
    expected = [
        (
            mcc,
            day,
            counts[mcc, day],
            sum(counts[mcc, holdout_start - timedelta(lag)] for lag in range(1, 57))
            / 56,
        )
        for mcc in sorted({mcc for mcc, day in counts if day < holdout_start})
        for day in (holdout_start + timedelta(offset) for offset in range(28))
    ]
    original_results = collect_sorted_rows(forecast.backtest_volumes(transactions_df))
    assert [row[:4] for row in original_results] == expected
    doubled_df = transactions_df.union(
        transactions_df.filter(F.col("txn_date") >= holdout_start)
    )
    doubled_results = collect_sorted_rows(forecast.backtest_volumes(doubled_df))
    assert [row[4] for row in doubled_results] == pytest.approx(
        [row[4] for row in original_results]
    )
    assert all(isfinite(row[4]) and row[4] >= 0 for row in original_results)


def split_purchases_at_cutoff(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_warehouse(spark, data_dir).filter("amount_usd > 0").collect():
        (train if row.txn_date < offers.FIRST_TEST_DAY else holdout)[row.user_id].add(
            row.merchant_name
        )
    return train, holdout


def group_recommendations_by_user(recommendations_df):
    by_user = defaultdict(list)
    for user_id, *offer in collect_sorted_rows(recommendations_df):
        by_user[user_id].append(offer)
    return by_user


def test_recommendations_approach_popularity_baseline_hit_rate_with_higher_coverage(
    spark, medium_dir
):
    train, holdout = split_purchases_at_cutoff(spark, medium_dir)
    buyer_counts = Counter(merchant for seen in train.values() for merchant in seen)
    popular_merchants = sorted(
        buyer_counts, key=lambda merchant: (-buyer_counts[merchant], merchant)
    )
    baseline_recs = {
        user: [m for m in popular_merchants if m not in seen][:10]
        for user, seen in train.items()
    }
    recs_by_user = group_recommendations_by_user(
        offers.merchant_recommendations(spark, medium_dir)
    )
    model_recs = {
        user: [merchant for _, merchant, _ in recs_by_user[user]] for user in train
    }

    def count_hits(recs):
        return sum(
            bool(holdout[user].intersection(merchants))
            for user, merchants in recs.items()
        )

    assert all(len(set(model_recs[user]) - seen) == 10 for user, seen in train.items())
    assert count_hits(model_recs) >= 0.85 * count_hits(baseline_recs)
    assert len(set().union(*model_recs.values())) >= 2 * len(
        set().union(*baseline_recs.values())
    )


def test_recommends_all_unseen_merchants_when_few_remain(strained):
    purchases_df = strained.range(2500).selectExpr(
        "if(id < 2497, 0, id) AS user_id",
        "string(id) AS merchant_name",
        "1 AS amount_usd",
        "'' AS merchant_state",
        "string(id % 2) AS merchant_city",
    )
    recs_by_user = group_recommendations_by_user(offers.recommend(purchases_df))
    assert sorted(merchant for _, merchant, _ in recs_by_user[0]) == [
        "2497",
        "2498",
        "2499",
    ]
    for user, expected_count in ((0, 3), (2497, 10), (2498, 10)):
        ranks, _, scores = zip(*recs_by_user[user], strict=True)
        assert list(ranks) == list(range(1, expected_count + 1))
        assert list(scores) == sorted(scores, reverse=True)
