"""Idempotency tests for jobs that modify tables in place."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from cardflow.operators.deliveries import HOLDERS
from cardflow.plans.backfill import backfill
from cardflow.plans.dimensions import CardTable, store_snapshot
from cardflow.plans.landed import split_records
from cardflow.schemas import TABLE_SCHEMAS
from cardflow.sources import storage
from cardflow.sources.database import ReportingDatabase, embedded_database
from cardflow.sources.landing import CapturedLanding
from cardflow.sources.tables import (
    BatchTable,
    read_history,
    read_table,
    read_warehouse,
    replace_partitions,
)
from cardflow.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    table = Warehouse(spark, str(tmp_path / "warehouse"))
    table.write(0, read_warehouse(spark, odd_dir))
    return table


def test_uncommitted_batch_is_ignored_until_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(2))
    writer_without_marker = spark.range(50).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "batch_no=1"))
    assert (table.next_number(), table.read().count()) == (1, 2)
    table.write(1, spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0, 0), (0, 1), (1, 0)]


def test_short_lived_scratch_removes_only_directories_created_in_scope(spark):
    outer_dir = storage.scratch_folder(spark, "lasting")
    with storage.short_lived_scratch():
        scoped_dir = storage.scratch_folder(spark, "passing")
    assert storage.exists(spark, outer_dir) and not storage.exists(spark, scoped_dir)


def test_update_replaces_partitions_with_sorted_files_without_shuffle(
    warehouse, monkeypatch
):
    plans = []

    def replace_partitions_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace_partitions(df, *args)

    monkeypatch.setattr(
        "cardflow.sources.tables.replace_partitions", replace_partitions_spy
    )
    updates = storage.materialize(
        warehouse.read().withColumn("user_id", -F.col("transaction_id"))
    )
    warehouse.update(updates, "user_id")
    assert_same_rows(warehouse.read(), updates)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    for path in Path(warehouse.path).glob("batch_no=*/*/*.parquet"):
        file_rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [(row["txn_date"], row["user_id"]) for row in file_rows]
        assert sort_keys == sorted(sort_keys)


def test_card_upserts_are_idempotent_and_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path
):
    card_records = read_table(spark, odd_dir, "payment_cards")
    single_batch_table, multi_batch_table = (
        CardTable(spark, str(tmp_path / name)) for name in ("once", "parts")
    )
    single_batch_table.apply(0, card_records)
    batches = [
        card_records.filter("card_row_id < 250"),
        card_records.filter("card_row_id >= 250"),
    ]
    for batch_no in (0, 1, 1, 0):
        multi_batch_table.apply(batch_no, batches[batch_no])
    assert_same_rows(multi_batch_table.read(), single_batch_table.read())
    assert (
        multi_batch_table.unkeyed.read().count()
        == card_records.filter("user_id IS NULL OR card IS NULL").count()
    )


def test_snapshot_overwrites_previous_and_quarantines_null_keys(spark, tmp_path):
    csv_path = tmp_path / "users.csv"
    output_path = str(tmp_path / "users")
    header = ",".join(
        column.split()[0] for column in TABLE_SCHEMAS[HOLDERS.table].split(", ")
    )

    def load_snapshot(*lines):
        csv_path.write_text("\n".join([header, *lines]))
        return store_snapshot(spark, HOLDERS, str(csv_path), output_path)

    load_snapshot("1,5,2024-01-01,,,,,,$1,,")
    users = load_snapshot(
        "2,6,2024-02-01,,,,,,$2,,",
        "3,6,2024-01-01,,,,,,$3,,700",
        "4,,2024-01-01,,,,,,$4,,",
    )
    assert collect_sorted_rows(users, "user_id", "income_usd", "credit_score") == [
        (6, 2, None)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_path}_unkeyed"), "holder_row_id"
    ) == [(4,)]


def test_snapshot_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "user_id,holder_row_id,exported_on,total_debt,yearly_income"
    (tmp_path / "users.csv").write_text(
        f'{header}\n7,1,2024-01-01,$5,"$90,000"\n8,"cut'
    )
    users = store_snapshot(
        spark, HOLDERS, str(tmp_path / "users.csv"), str(tmp_path / "users")
    )
    assert collect_sorted_rows(users, "user_id", "income_usd") == [(7, 90_000)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "users_malformed")), "user_id"
    ) == [(8,)]


def test_every_record_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    contents = CapturedLanding(spark, odd_dir).contents()
    rejected_df = split_records(
        contents, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    records = contents.lines.filter("line_no > 0 AND line_text <> ''")
    key_columns = ["file_id", "line_no"]
    assert_same_rows(
        accepted_df.select(key_columns).union(rejected_df.select(key_columns)),
        records.select(key_columns),
    )


def test_backfill_overwrites_previous_output(spark, odd_dir, tmp_path):
    history = read_history(spark, odd_dir)
    responses = read_table(spark, odd_dir, "fx_responses")
    backfill(history, responses, str(tmp_path))
    backfilled_df = backfill(history.filter("txn_month = 3"), responses, str(tmp_path))
    march_partitions = [(date(year, 3, 1),) for year in (1000, 2024, 9999)]
    assert collect_sorted_rows(backfilled_df.select("month_start").distinct()) == [
        (None,),
        *march_partitions,
    ]


def test_database_load_stores_each_valid_row_unchanged_exactly_once(spark, odd_dir):
    transactions = read_warehouse(spark, odd_dir)
    too_long_df = transactions.withColumns(
        {"transaction_id": -F.col("transaction_id"), "use_chip": F.lit("x" * 51)}
    )
    with embedded_database(spark) as url:
        database = ReportingDatabase(spark, url)
        database.load(transactions.filter("user_id = 0"))
        database.load(transactions.union(too_long_df))
        assert_same_rows(database.read(), transactions)
        with pytest.raises(Py4JJavaError, match="check constraint"):
            database._insert(too_long_df.limit(1))


def test_database_load_deduplicates_retried_inserts(spark, odd_dir):
    class DuplicateInsertDatabase(ReportingDatabase):
        """Insert some rows twice to simulate a task that is retried after committing."""

        def _insert(self, transactions):
            super()._insert(transactions.filter("user_id = 0"))
            super()._insert(transactions)

    transactions = read_warehouse(spark, odd_dir)
    with embedded_database(spark) as url:
        DuplicateInsertDatabase(spark, url).load(transactions)
        assert_same_rows(ReportingDatabase(spark, url).read(), transactions)


def test_database_load_fails_when_database_is_unreachable(spark, odd_dir):
    with embedded_database(spark) as url, pytest.raises(
        Py4JJavaError, match="not found"
    ):
        ReportingDatabase(spark, f"{url}-absent").load(read_warehouse(spark, odd_dir))
