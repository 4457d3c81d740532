"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import date

from pyspark.sql import functions as F

from cardflow.operators.frequent import merge_counters
from cardflow.operators.joins import broadcast_if_small, lookup_join
from cardflow.operators.messages import read_payments
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.plans.publishing import csv_transaction_scan
from cardflow.sources.landing import (
    CapturedLanding,
    read_validated_records,
    classify_entries,
)
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_table, read_warehouse
from cardflow.sources.warehouse import Warehouse, assign_sequential_ids
from cardflow.streaming.merchant_tables import MerchantHeavyHitters


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    for conf_key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }.items():
        session.conf.set(conf_key, value)
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(key_counts, "key", "left")
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, key_counts, ["key"]).groupBy("key").sum("id", "count")
    )


def test_preceding_aggregates_split_skewed_group_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    aggregated_df = with_preceding_aggregates(
        skewed_df, ["key"], ["id"], sums={"earlier": F.lit(1)}
    )
    hot_key_df = aggregated_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 0 AND earlier >= 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
        < 10_000
    )


def test_sequential_id_assignment_bounds_partition_size_for_large_loads(strained):
    row_count = 200_000 * (strained.sparkContext.defaultParallelism + 4)
    input_df = strained.range(row_count).selectExpr(
        "7L AS first_id", "1L AS file_id", "id AS line_no"
    )
    by_partition = assign_sequential_ids(materialize(input_df), row_count).groupBy(
        F.spark_partition_id()
    )
    correct_id_counts = dict(
        by_partition.agg(F.expr("count_if(transaction_id = line_no + 7)")).collect()
    )
    assert (
        sum(correct_id_counts.values()) == row_count
        and max(correct_id_counts.values()) < 500_000
    )


def test_broadcasts_only_tables_within_threshold(spark, strained):
    for session, expect_broadcast in ((spark, True), (strained, False)):
        lookup_df = broadcast_if_small(session.range(10))
        assert (
            "BroadcastHashJoin"
            in get_executed_plan(session.range(99).join(lookup_df, "id"))
        ) is expect_broadcast


def test_heavy_hitter_counters_are_pruned_before_shuffle(spark):
    counts = spark.range(5000).selectExpr("id", "id % 2 AS day", "1 AS count")
    merged_df = merge_counters(counts, ["day"], "id", MerchantHeavyHitters.counters)
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(merged_df))


def test_filters_on_message_fields_do_not_reparse_json(spark, small_dir):
    payments = read_payments(read_table(spark, small_dir, "pos_messages"))
    filtered_plan = get_executed_plan(
        payments.filter("is_fraud = 'No' AND amount_usd > 0 AND card IS NOT NULL")
    )
    assert filtered_plan.count("from_json") == get_executed_plan(payments).count(
        "from_json"
    )
    assert "Exchange" not in filtered_plan and "Python" not in filtered_plan


def test_csv_header_join_does_not_shuffle(spark, small_dir):
    plan = get_executed_plan(csv_transaction_scan(spark, small_dir))
    assert "ShuffleQueryStage" not in plan and "Python" not in plan


def test_validation_codegen_stays_within_jit_method_size_limit(spark, odd_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    landing = CapturedLanding(session, odd_dir)
    read_validated_records(landing, classify_entries(landing.listing())).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_warehouse_lookup_prunes_month_partitions(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    transactions = read_warehouse(spark, small_dir)
    warehouse.write(0, transactions)
    # Corrupt all partitions outside the date range so the lookup fails if it reads them.
    for path in tmp_path.glob("*/month_start=*/*.parquet"):
        if path.parent.name not in ("month_start=2024-03-01", "month_start=2024-04-01"):
            path.write_bytes(b"not parquet")
    date_range = date(2024, 3, 10), date(2024, 4, 20)
    expected = (
        transactions.filter(F.col("txn_date").between(*date_range))
        .filter("user_id = 0")
        .count()
    )
    assert warehouse.find(*date_range, user_id=0).count() == expected > 0
