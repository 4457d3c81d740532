"""Tests for the nightly run, merge, restore, restatement and erasure on caller-owned stores."""

import shutil
import threading
from datetime import date

import pyarrow.parquet as pq
import pytest
from cardflow.plans.merge import stage_merge, warehouse_load_merge
from cardflow.schemas import TABLE_SCHEMAS
from cardflow.sources.tables import read_warehouse
from tests.comparison import collect_sorted_rows
from tests.landing_zone import records


def notices(spark, *rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["chargebacks"])


def test_merge_compacts_working_copy_to_one_file_per_month(spark, odd_dir):
    merged_df = warehouse_load_merge(spark, odd_dir)
    original_df = read_warehouse(spark, odd_dir).drop("amount_usd", "amount_vnd")
    assert collect_sorted_rows(merged_df, *original_df.columns) == collect_sorted_rows(
        original_df
    )
    assert merged_df.filter("files_before < loads OR files_after <> 1").isEmpty()
