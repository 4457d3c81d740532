"""End-to-end tests that run the daily pipeline through the CLI on real files."""

from datetime import date, datetime

import pytest
from pyspark.sql.streaming import DataStreamReader

from cardflow.catalog import discover_jobs
from cardflow.cli import main
from cardflow.sources.database import ReportingDatabase, embedded_database
from cardflow.sources.tables import table_path
from tests.comparison import collect_sorted_rows
from tests.made_up import WIRE_HEADER, to_csv_lines, make_payment


def test_export_is_loaded_into_summary_and_database(spark, empty_dir, tmp_path):
    def run_cli(*args):
        main([str(arg) for arg in args])

    exports_dir, topic_dir, landing_dir, store_dir = (
        tmp_path / name for name in ("exports", "topic", "landing", "store")
    )
    exports_dir.mkdir()
    records = [
        make_payment(),
        make_payment(user_id=2),
        make_payment(is_fraud="Yes"),
        make_payment(amount="$abc"),
    ]
    (exports_dir / "week.csv").write_text("\n".join(to_csv_lines(WIRE_HEADER, records)))
    rates_path = table_path(empty_dir, "fx_responses")

    run_cli(
        "import-history",
        "--store",
        store_dir,
        "--transactions",
        table_path(empty_dir, "warehouse_transactions"),
    )
    run_cli(
        "publish",
        "--exports",
        exports_dir,
        "--marks",
        tmp_path / "marks",
        "--topic-folder",
        topic_dir,
    )
    run_cli(
        "stream",
        "curation",
        "--topic-folder",
        topic_dir,
        "--rates",
        rates_path,
        "--output",
        landing_dir,
        "--once",
    )
    (day_dir,) = landing_dir.glob("transactions_*")
    day = datetime.strptime(day_dir.name, "transactions_%d%m%Y").date()
    for command in ("close", "catch-up"):
        run_cli(command, "--landing", landing_dir, "--store", store_dir, "--day", day)
    run_cli("repair", "--store", store_dir, "--rates", rates_path)
    run_cli("refresh", "--store", store_dir, "--day", day)

    summary_df = spark.read.parquet(str(store_dir / "summary" / "periods")).filter(
        "period = 'day'"
    )
    metrics = collect_sorted_rows(
        summary_df, "period_start", "users", "total_vnd", "refreshed_on"
    )
    assert metrics == [(date(2025, 1, 5), 2, 460_000, day)]
    with embedded_database(spark) as url:
        run_cli("database", "--store", store_dir, "--url", url)
        assert collect_sorted_rows(
            ReportingDatabase(spark, url).read(), "transaction_id"
        ) == [(1,), (2,)]


def test_lists_all_jobs_and_runs_job_by_name(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )
    main(
        [
            "run",
            "hour_weekday_profile",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "grid"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 168


def test_stream_exits_when_required_input_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs --rates"):
        main(
            [
                "stream",
                "curation",
                "--topic-folder",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )


def test_client_options_and_batch_size_are_passed_to_kafka_reader(
    spark, tmp_path, monkeypatch
):
    def raise_with_options(reader, **options):
        raise ConnectionError(options)

    monkeypatch.setattr(DataStreamReader, "options", raise_with_options)
    (tmp_path / "client.json").write_text('{"kafka.security.protocol": "SSL"}')
    with pytest.raises(ConnectionError) as exc_info:
        main(
            ["stream", "retention", "--kafka", "nowhere", "--output", str(tmp_path)]
            + ["--kafka-options", str(tmp_path / "client.json"), "--batch-size", "7"]
        )
    expected_options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "7"}
    assert expected_options.items() <= exc_info.value.args[0].items()
