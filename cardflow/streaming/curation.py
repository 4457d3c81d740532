"""Streaming curation of payment messages into daily CSV folders, with a dead-letter sink."""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import LOCAL_ZONE, format_date
from cardflow.functions.formats import escape_line_breaks
from cardflow.functions.money import money_as_double, total
from cardflow.functions.text import zero_padded
from cardflow.operators.joins import lookup_join
from cardflow.operators.messages import message_text, read_payments
from cardflow.operators.payments import IS_FRAUD, IS_GENUINE, curate, fill_defaults
from cardflow.operators.rates import get_daily_rates, with_daily_rate
from cardflow.operators.records import read_records, typed_cells
from cardflow.operators.validation import IS_VALID, validate_records
from cardflow.schemas import (
    ENVELOPE_SCHEMA,
    LANDED_FIELDS,
    MESSAGE_ID_COLUMNS,
    RATE_TYPE,
    TABLE_SCHEMAS,
    USD_TYPE,
    WIRE_NAMES,
)
from cardflow.sources.csvfiles import DailyCsvFolders
from cardflow.sources.landing import (
    FOLDER_PREFIX,
    IS_FILE,
    LandingFolders,
    classify_entries,
)
from cardflow.sources.storage import cached, materialize, scratch_folder
from cardflow.sources.tables import BatchTable, read_table, table_path
from cardflow.sources.topic import FolderTopic, stream_retained_messages
from cardflow.streaming.job import StreamJob

# Adds ``rate`` and ``rate_is_fallback`` to a batch of payments.
RateLookup = Callable[[DataFrame], DataFrame]

# Lineage columns appended after the data columns of each landed record.
_LINEAGE_COLUMN_TYPES = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "rate": RATE_TYPE,
    "rate_is_fallback": "boolean",
}

# Wire fields that are written as formatted strings.
_FORMATTED_COLUMNS = {
    "txn_month": "month_text",
    "txn_day": "day_text",
    "txn_time": "time_text",
}


def make_ingest_day_rate_lookup(
    responses_path: str, time_zone: str = LOCAL_ZONE
) -> RateLookup:
    """Build a lookup that adds the FX rate for each payment's ingest date.

    The FX responses are reread for every batch to pick up new dates.
    """

    def add_rate(payments_df: DataFrame) -> DataFrame:
        responses_df = payments_df.sparkSession.read.schema(
            TABLE_SCHEMAS["fx_responses"]
        ).parquet(responses_path)
        return with_daily_rate(
            payments_df, get_daily_rates(responses_df, time_zone), "ingest_date"
        )

    return add_rate


class Curation(StreamJob):
    """Writes each genuine payment exactly once to the landing folder for its message's send date.

    ``path`` is the landing root. All dates share one checkpoint, so a restart on a later day resumes
    where the stream stopped. Embedded line breaks are escaped to keep each record on one line.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rate_lookup: RateLookup,
        time_zone: str = LOCAL_ZONE,
    ):
        super().__init__(spark, path)
        self._price = rate_lookup
        self._time_zone = time_zone
        self._folders = DailyCsvFolders(spark, path, FOLDER_PREFIX)

    def transform(self, source_df: DataFrame) -> DataFrame:
        payments_df = read_payments(source_df, self._time_zone).filter(IS_GENUINE)
        return payments_df.select(
            *MESSAGE_ID_COLUMNS, "ingest_date", *WIRE_NAMES, "amount_usd", "txn_date"
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        curated_df = curate(self._price(batch_df)).select(
            *_landed_columns(), *_LINEAGE_COLUMN_TYPES, "ingest_date"
        )
        self._folders.deliver(f"batch{batch_no:09d}", escape_line_breaks(curated_df))

    def result(self) -> DataFrame:
        """Return the landed records as the daily close reads them, with formatted fields as strings."""
        fields = [
            f._replace(type="string") if f.name in _FORMATTED_COLUMNS else f
            for f in LANDED_FIELDS
        ]
        typed_cols = typed_cells(tuple(fields))
        extras = F.col("extras")
        lineage_cols = [
            extras[name].cast(dtype).alias(name)
            for name, dtype in _LINEAGE_COLUMN_TYPES.items()
        ]
        data_cols = (
            col.alias(_FORMATTED_COLUMNS.get(name, name))
            for name, col in typed_cols.items()
        )
        records_df = self.records().select(
            *lineage_cols[:2], "ingest_date", *data_cols, *lineage_cols[2:]
        )
        return fill_defaults(records_df)

    def records(self) -> DataFrame:
        """Read the records of all landed files with the same reader as the daily close."""
        landing = LandingFolders(self.spark, self.path)
        files_df = classify_entries(landing.listing()).filter(IS_FILE)
        return read_records(landing.contents(files_df), LANDED_FIELDS)


class DeadLetterSink(StreamJob):
    """Stores each message rejected by curation, byte for byte, with the rejection reason.

    Fraud goes to the ``review`` folder and everything else to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{ENVELOPE_SCHEMA}, ingest_date date, reason string, user_id bigint, amount_usd {USD_TYPE}"
        self.review = BatchTable(spark, f"{path}/review", schema)
        self.quarantine = BatchTable(spark, f"{path}/quarantine", schema)

    def transform(self, source_df: DataFrame) -> DataFrame:
        reason = (
            F.when(_value_size_bytes() == 0, "no_value")
            .when(message_text().isNull(), "bad_utf8")
            .when(F.col("corrupt"), "bad_json")
            .when(F.expr(IS_FRAUD), "fraud")
            .otherwise("unknown_flag")
        )
        rejected_df = read_payments(source_df).filter(f"({IS_GENUINE}) IS NOT TRUE")
        return rejected_df.select(
            *source_df.columns,
            "ingest_date",
            reason.alias("reason"),
            "user_id",
            "amount_usd",
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            self.review.write(batch_no, batch_df.filter("reason = 'fraud'"))
            self.quarantine.write(batch_no, batch_df.filter("reason <> 'fraud'"))

    def result(self) -> DataFrame:
        value_bytes = _value_size_bytes().alias("value_bytes")
        dead_letters_df = self.review.read().unionByName(self.quarantine.read())
        return dead_letters_df.select(
            *MESSAGE_ID_COLUMNS,
            "ingest_date",
            "reason",
            value_bytes,
            "user_id",
            "amount_usd",
        )


def curate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the retained messages into landing folders and return the landed records."""
    job = _create_curation(spark, data_dir).run_once(
        stream_retained_messages(spark, data_dir)
    )
    return money_as_double(job.result())


def csv_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the retained messages and count each day's records as the daily close reads them."""
    job = _create_curation(spark, data_dir).run_once(
        stream_retained_messages(spark, data_dir)
    )
    return (
        validate_records(job.records())
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("records"),
            F.count_if("malformed").alias("malformed"),
            F.expr(f"count_if({IS_VALID}) AS fitting"),
        )
    )


def curate_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts and report each run's row count by ingest date and partition.

    Run 1 receives the lower half of each partition's offsets, run 2 the rest and run 3 no new data.
    """
    report_df = (
        _run_curation_with_restarts(spark, data_dir)
        .groupBy("ingest_date", "msg_partition")
        .agg(
            F.expr("count_if(run = 1) AS first_run_rows"),
            F.expr("count_if(run = 2) - count_if(run = 1) AS second_run_rows"),
            F.expr("count_if(run = 3) - count_if(run = 2) AS third_run_rows"),
            F.expr("count_if(run = 3) AS landed_rows"),
            F.expr("count(DISTINCT if(run = 3, msg_offset, NULL)) AS distinct_offsets"),
            total(F.expr("if(run = 3, amount_vnd, NULL)")).alias("total_vnd"),
        )
    )
    return money_as_double(report_df)


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts and report, per message, the run that wrote it and its final copy count."""
    return (
        _run_curation_with_restarts(spark, data_dir)
        .groupBy(*MESSAGE_ID_COLUMNS)
        .agg(F.min("run").alias("landed_by_run"), F.expr("count_if(run = 3) AS copies"))
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every retained message that curation rejects, with the reason."""
    sink = DeadLetterSink(spark, scratch_folder(spark, "dead-letters"))
    return money_as_double(
        sink.run_once(stream_retained_messages(spark, data_dir)).result()
    )


def _create_curation(spark: SparkSession, data_dir: str) -> Curation:
    rate_lookup = make_ingest_day_rate_lookup(table_path(data_dir, "fx_responses"))
    return Curation(spark, scratch_folder(spark, "landing"), rate_lookup)


def _run_curation_with_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run curation three times on a growing topic and return an output snapshot per ``run``."""
    messages_df = read_table(spark, data_dir, "pos_messages")
    midpoints_df = messages_df.groupBy("msg_partition").agg(
        F.expr("min(msg_offset) + (max(msg_offset) - min(msg_offset)) div 2 AS middle")
    )
    with_midpoint_df = lookup_join(
        messages_df, materialize(midpoints_df), ["msg_partition"]
    )
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    job = _create_curation(spark, data_dir)
    snapshots = []
    for run, offset_filter in enumerate(
        ["msg_offset <= middle", "msg_offset > middle", None], start=1
    ):
        if offset_filter:
            topic.mirror(with_midpoint_df.filter(offset_filter))
        landed_df = job.run_once(topic.stream()).result()
        snapshot_df = landed_df.selectExpr(
            *MESSAGE_ID_COLUMNS, "ingest_date", "amount_vnd", f"{run} AS run"
        )
        snapshots.append(materialize(snapshot_df))
    return reduce(DataFrame.union, snapshots)


@cache
def _landed_columns() -> list[Column]:
    formatted_cols = {
        "txn_month": zero_padded(F.col("txn_month")),
        "txn_day": zero_padded(F.col("txn_day")),
        "date_text": format_date("txn_date"),
    }
    return [
        formatted_cols.get(f.name, F.col(f.name)).alias(f.wire_name)
        for f in LANDED_FIELDS
    ]


def _value_size_bytes() -> Column:
    return F.expr("bigint(coalesce(octet_length(msg_value), 0))")
