"""Command-line interface with one command per job, for schedulers. Exits non-zero on failure."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardflow import catalog
from cardflow.functions.dates import LOCAL_ZONE
from cardflow.models import fraud_model
from cardflow.operators.deliveries import CARDS, HOLDERS
from cardflow.operators.payments import parse_history
from cardflow.plans.backfill import backfill
from cardflow.plans.chargebacks import FraudRestatement
from cardflow.plans.close import NightlyClose
from cardflow.plans.dimensions import store_snapshot
from cardflow.plans.erasure import erase_users, discover_stores
from cardflow.plans.merge import merge_loads
from cardflow.plans.nightly import NightlyRun
from cardflow.plans.publishing import PublisherCheckpoint, publish
from cardflow.plans.purge import write_purge_list
from cardflow.plans.restore import restore
from cardflow.plans.summaries import SpendSummary
from cardflow.plans.warehouse_jobs import repair_dong_amounts
from cardflow.schemas import TABLE_SCHEMAS
from cardflow.session import build_session
from cardflow.sources import textfiles
from cardflow.sources.database import ReportingDatabase
from cardflow.sources.landing import LandingFolders
from cardflow.sources.topic import (
    DEFAULT_PARTITIONS,
    DEFAULT_SEGMENT_MESSAGES,
    TOPIC_NAME,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from cardflow.sources.warehouse import Warehouse
from cardflow.streaming import cards, curation, merchant_tables, monitors, repeats
from cardflow.streaming.backlog import BacklogDrain
from cardflow.streaming.job import DEFAULT_INTERVAL
from cardflow.streaming.landing_load import LandingLoad
from cardflow.streaming.retention import MessageRetention
from cardflow.streaming.scoring import FraudScoring

# Streaming jobs that consume the topic, each with the CLI options that supply its extra arguments.
_STREAMS = {
    "curation": (curation.Curation, "rates", "time_zone"),
    "dead-letters": (curation.DeadLetterSink,),
    "retention": (MessageRetention,),
    "delivery-audit": (monitors.DeliveryAudit,),
    "throughput": (monitors.ThroughputMonitor, "lateness"),
    "error-spikes": (monitors.ErrorSpikes,),
    "merchant-totals": (merchant_tables.MerchantTotals, "rates"),
    "heavy-merchants": (merchant_tables.MerchantHeavyHitters,),
    "resends": (repeats.ResendDetection,),
    "refund-pairs": (repeats.RefundPairs,),
    "card-checks": (cards.CardChecks, "cards"),
    "card-sessions": (cards.CardSessions,),
    "limit-alerts": (cards.LimitAlerts, "cards"),
    "fraud-scores": (FraudScoring, "model"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardflow").setLevel(logging.INFO)
    if options.command == "list":
        for name, job in sorted(catalog.discover_jobs().items()):
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
    else:
        options.action(SparkSession.getActiveSession() or build_session(), options)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """publish new export records to the topic"""
    exports = textfiles.from_folder(spark, options.exports)
    publish(
        exports, PublisherCheckpoint(spark, options.marks), _build_topic(spark, options)
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """run curation or another streaming job on the topic"""
    job_class, *arg_names = _STREAMS[options.job]
    job_args = {name: getattr(options, name) for name in arg_names}
    if missing := [
        name for name in arg_names if name != "lateness" and not job_args[name]
    ]:
        raise SystemExit(f"{options.job} needs --{missing[0]}")
    if "rates" in job_args:
        job_args["rates"] = curation.make_ingest_day_rate_lookup(
            options.rates, options.time_zone
        )
    if "cards" in job_args:
        job_args["cards"] = partial(spark.read.parquet, options.cards)
    job = job_class(spark, options.output, *job_args.values())
    if options.compact:
        _print_superseded(job.compact())
    job.start(
        _build_topic(spark, options).stream(options.batch_size), options.every
    ).awaitTermination()


def _drain(spark: SparkSession, options: Namespace) -> None:
    """curate the topic's backlog in bounded batches and show the backlog after each batch"""
    rate_lookup = curation.make_ingest_day_rate_lookup(options.rates, options.time_zone)
    job = BacklogDrain(spark, options.output, rate_lookup, options.time_zone)
    job.drain(_build_topic(spark, options), options.batch_size).progress().sort(
        "batch_no"
    ).show()


def _load_continuously(spark: SparkSession, options: Namespace) -> None:
    """load landed files as they arrive, instead of in the nightly close"""
    landing = LandingFolders(spark, options.landing, options.subfolder)
    LandingLoad(landing, options.store).start(
        landing.stream(), options.every
    ).awaitTermination()


def _close_step(step: Callable, spark: SparkSession, options: Namespace) -> None:
    step(nightly_close := _close(spark, options), *_days(options))
    _show_daily_status(nightly_close.status(), options)


def _nightly(spark: SparkSession, options: Namespace) -> None:
    """close the day, load its rows into the database, refresh, and list the merged files"""
    nightly_run = NightlyRun(_close(spark, options), _build_database(spark, options))
    nightly_run.run(*_days(options))
    _show_daily_status(nightly_run.status(), options)


def _purge_list(spark: SparkSession, options: Namespace) -> None:
    """list the landed files that are safe to delete"""
    write_purge_list(_close(spark, options), options.output).groupBy(
        "verdict"
    ).count().show()


def _restore(spark: SparkSession, options: Namespace) -> None:
    """restore missing warehouse rows from the archives"""
    restore(_close(spark, options), _build_restatement(spark, options).fraud()).sort(
        "ingest_date"
    ).show()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """compact the warehouse loads for one month, or all months, into fewer files"""
    _print_superseded(merge_loads(_warehouse(spark, options), options.month))


def _restate(spark: SparkSession, options: Namespace) -> None:
    """apply a batch of chargeback notices to the warehouse and its summary"""
    _build_restatement(spark, options).apply(
        options.batch, _read_table(spark, "chargebacks", options.notices)
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """apply user erasure requests to the stores"""
    requests_df = _read_table(spark, "erasure_requests", options.requests)
    erase_users(
        requests_df, discover_stores(spark, options.store), f"{options.store}/receipts"
    )


def _import_history(spark: SparkSession, options: Namespace) -> None:
    """initialize the warehouse from existing transactions, preserving their ids"""
    warehouse = _warehouse(spark, options)
    if warehouse.numbers():
        raise SystemExit("the warehouse is not empty")
    warehouse.write(
        0, _read_table(spark, "warehouse_transactions", options.transactions)
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """refresh the dashboard summary for an ingest day, or rebuild it if --day is omitted"""
    summary = _build_summary(spark, options)
    if options.day:
        summary.refresh(options.day)
    else:
        summary.rebuild()


def _repair(spark: SparkSession, options: Namespace) -> None:
    """recompute VND amounts that are zero or were converted at the fallback rate"""
    repair_dong_amounts(
        _warehouse(spark, options), _read_table(spark, "fx_responses", options.rates)
    )


def _copy_to_database(spark: SparkSession, options: Namespace) -> None:
    """append all rows missing from the reporting database"""
    _build_database(spark, options).load(_warehouse(spark, options).read())


def _dimensions(spark: SparkSession, options: Namespace) -> None:
    """store the current user and card snapshots from their CSV deliveries"""
    store_snapshot(spark, HOLDERS, options.users, f"{options.store}/users")
    store_snapshot(spark, CARDS, options.cards, f"{options.store}/cards")


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """curate a history export in one batch, using the exchange rate for each payment's date"""
    history_df = _read_table(spark, "card_transactions", options.history)
    backfill(
        history_df, _read_table(spark, "fx_responses", options.rates), options.output
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """train a fraud model on a history export"""
    fraud_model.train(
        parse_history(_read_table(spark, "card_transactions", options.history)),
        options.model,
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """run one of the listed jobs on a data folder"""
    result_df = catalog.discover_jobs()[options.job](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _build_topic(spark: SparkSession, options: Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(
            spark, options.kafka, options.topic_name, **options.kafka_options
        )
    layout = options.partitions, options.file_messages
    return FolderTopic(spark, options.topic_folder, options.topic_name, *layout)


def _close(spark: SparkSession, options: Namespace) -> NightlyClose:
    landing = LandingFolders(spark, options.landing, options.subfolder)
    return NightlyClose(landing, options.store, options.time_zone)


def _build_database(spark: SparkSession, options: Namespace) -> ReportingDatabase:
    return ReportingDatabase(
        spark, options.url, options.properties, connections=options.tasks
    )


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, f"{options.store}/warehouse")


def _build_summary(spark: SparkSession, options: Namespace) -> SpendSummary:
    return SpendSummary(_warehouse(spark, options), f"{options.store}/summary")


def _build_restatement(spark: SparkSession, options: Namespace) -> FraudRestatement:
    return FraudRestatement(_build_summary(spark, options), f"{options.store}/fraud")


def _days(options: Namespace) -> tuple[date, date]:
    return options.day, options.until or options.day


def _show_daily_status(status_df: DataFrame, options: Namespace) -> None:
    status_df.filter(status_df.ingest_date.between(*_days(options))).sort(
        "ingest_date"
    ).show(366, False)


def _print_superseded(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"superseded: {folder}")


def _load_settings(path: str) -> dict[str, str]:
    """Load settings from a JSON file, which keeps passwords out of the process list."""
    return json.loads(Path(path).read_text())


def _build_parser() -> ArgumentParser:
    topic, trigger, store, landing, days, zone, database = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    backend_group = topic.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topic-folder", help="a folder that stands in for the topic"
    )
    topic.add_argument("--topic-name", default=TOPIC_NAME)
    topic.add_argument(
        "--partitions", type=int, default=DEFAULT_PARTITIONS, help="of a folder"
    )
    topic.add_argument(
        "--file-messages",
        type=int,
        default=DEFAULT_SEGMENT_MESSAGES,
        help="in a folder's files",
    )
    topic.add_argument(
        "--kafka-options",
        type=_load_settings,
        default={},
        help="JSON file of connector options",
    )
    trigger.add_argument(
        "--every", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    trigger.add_argument(
        "--once",
        dest="every",
        action="store_const",
        help="process what is there and stop",
    )
    store.add_argument(
        "--store", required=True, help="root of the warehouse and its companions"
    )
    landing.add_argument(
        "--landing", required=True, help="root of the daily landing folders"
    )
    landing.add_argument(
        "--subfolder", default="", help="where the files lie in each day's folder"
    )
    days.add_argument(
        "--day", required=True, type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    days.add_argument("--until", type=date.fromisoformat, help="last day of a range")
    zone.add_argument("--time-zone", default=LOCAL_ZONE, help="default: %(default)s")
    database.add_argument("--url", required=True, help="JDBC address")
    database.add_argument(
        "--properties",
        type=_load_settings,
        default={},
        help="JSON file of connection settings",
    )
    database.add_argument(
        "--connections", dest="tasks", type=int, default=4, help="used at once"
    )

    parser = ArgumentParser(prog="cardflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action: Callable,
        *parents: ArgumentParser,
        help_text: str | None = None,
    ):
        subparser = subparsers.add_parser(
            name, help=help_text or action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_argument = add_command("publish", _publish, topic)
    add_argument("--exports", required=True, help="folder of CSV exports")
    add_argument(
        "--marks", required=True, help="folder where the publisher keeps its progress"
    )

    add_argument = add_command("stream", _stream, topic, trigger, zone)
    add_argument("job", choices=_STREAMS)
    add_argument(
        "--output",
        required=True,
        help="the stream's folder; for curation, the landing root",
    )
    add_argument("--rates", help="Parquet table of the rate service's responses")
    add_argument("--cards", help="the cards table that the dimensions command stores")
    add_argument("--model", help="the fraud model that the train command saves")
    add_argument(
        "--lateness",
        help="such as '6 hours': drop later messages and the state kept for them",
    )
    add_argument("--batch-size", type=int, help="the most messages in one batch")
    add_argument(
        "--compact",
        action="store_true",
        help="first store each day of its tables as one",
    )

    add_argument = add_command("drain", _drain, topic, zone)
    add_argument("--output", required=True, help="the landing root")
    add_argument("--rates", required=True)
    add_argument(
        "--batch-size", required=True, type=int, help="the most messages in one batch"
    )

    for name, step, help_text in (
        ("close", NightlyClose.close, "load, archive and balance a day's landed files"),
        (
            "catch-up",
            NightlyClose.catch_up,
            "do the same for files that came after the close",
        ),
        ("load", NightlyClose.load, "only load a day's landed files"),
        ("compact", NightlyClose.compact, "only archive a day's landed files"),
    ):
        add_command(
            name,
            partial(_close_step, step),
            landing,
            store,
            days,
            zone,
            help_text=help_text,
        )
    add_command("nightly", _nightly, landing, store, days, zone, database)
    add_command("purge-list", _purge_list, landing, store, zone)(
        "--output", required=True
    )
    add_command("restore", _restore, landing, store, zone)
    add_command("load-continuously", _load_continuously, landing, store, trigger)

    add_command("import-history", _import_history, store)(
        "--transactions", required=True
    )
    add_command("refresh", _refresh, store)("--day", type=date.fromisoformat)
    add_command("repair", _repair, store)("--rates", required=True)

    add_command("database", _copy_to_database, store, database)
    add_command("merge", _merge, store)(
        "--month", type=date.fromisoformat, help="any day of it"
    )
    add_command("erase", _erase, store)("--requests", required=True)

    add_argument = add_command("restate", _restate, store)
    add_argument("--notices", required=True)
    add_argument(
        "--batch",
        required=True,
        type=int,
        help="its number, above those applied before",
    )

    add_argument = add_command("dimensions", _dimensions, store)
    add_argument("--users", required=True)
    add_argument("--cards", required=True)

    add_argument = add_command("backfill", _backfill)
    add_argument("--history", required=True)
    add_argument("--rates", required=True)
    add_argument(
        "--output", required=True, help="folder of the curated table, which is replaced"
    )

    add_argument = add_command("train", _train)
    add_argument("--history", required=True)
    add_argument("--model", required=True, help="new folder for the model")

    add_argument = add_command("run", _run)
    add_argument("job", choices=sorted(catalog.discover_jobs()), metavar="JOB")
    add_argument("--data", required=True, help="folder of input tables")
    add_argument(
        "--output",
        help="new Parquet folder for the result; without it the top rows are shown",
    )
    subparsers.add_parser("list", help="name the jobs that can be run")
    return parser
