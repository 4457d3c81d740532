"""End-to-end pipeline: export rows, topic, landing folders, warehouse, daily statistics."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_as_double
from cardflow.operators.payments import normalize_missing
from cardflow.operators.rates import get_latest_rate, with_fixed_rate
from cardflow.operators.validation import (
    validate_records,
    rejected,
    materialize_validated_records,
)
from cardflow.plans.publishing import encode_messages
from cardflow.plans.summaries import summarize
from cardflow.sources.storage import scratch_folder, short_lived_scratch
from cardflow.sources.tables import read_table
from cardflow.sources.topic import FolderTopic
from cardflow.sources.warehouse import Quarantine, Warehouse
from cardflow.streaming.curation import Curation


def run_all_stages(export: DataFrame, rate: Decimal | None, root: str) -> DataFrame:
    """Run the full pipeline on the export under a new directory and return daily spending.

    ``rate`` is the exchange rate for the whole run; pass None to use the fallback rate.
    """
    spark = export.sparkSession
    topic = FolderTopic(spark, f"{root}/topic")
    topic.publish(encode_messages(normalize_missing(export), "source_seq"))

    curation = Curation(spark, f"{root}/landing", partial(with_fixed_rate, rate=rate))
    curation.run_once(topic.stream())

    warehouse = Warehouse(spark, f"{root}/warehouse")
    with short_lived_scratch():
        validated = materialize_validated_records(validate_records(curation.records()))
        Quarantine(spark, f"{root}/quarantine").write(1, rejected(validated))
        warehouse.load(1, validated)

    merchant_count = F.count_distinct("merchant_name").alias("merchants")
    return summarize(warehouse.read(), ["txn_date"], merchant_count).select(
        "txn_date", "txn_count", "users", "merchants", "total_usd", "total_vnd"
    )


def export_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily non-fraud spending from the history export at the latest exchange rate."""
    export = read_table(spark, data_dir, "card_transactions")
    rate = get_latest_rate(read_table(spark, data_dir, "fx_responses"))
    return money_as_double(
        run_all_stages(export, rate, scratch_folder(spark, "stages"))
    )
