"""Streaming ingestion of landed files, so late files do not have to wait for a catch-up run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_as_double
from cardflow.operators.records import read_records
from cardflow.operators.validation import (
    validate_records,
    rejected,
    materialize_validated_records,
)
from cardflow.schemas import LANDED_FIELDS
from cardflow.sources import storage
from cardflow.sources.landing import CapturedLanding, LandingFolders
from cardflow.sources.warehouse import Quarantine, Warehouse, next_run_number
from cardflow.sources.working_copy import WorkingCopy
from cardflow.streaming.job import StreamJob


class LandingLoad(StreamJob):
    """Appends each new file's records to a warehouse or its quarantine, exactly once.

    The source is ``landing.stream()``.
    """

    def __init__(self, landing: LandingFolders, path: str):
        super().__init__(landing.spark, path)
        self._landing = landing
        self.warehouse = Warehouse(self.spark, f"{path}/warehouse")
        self.quarantine = Quarantine(self.spark, f"{path}/quarantine")

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Return the source unchanged. Parsing needs each file's header, so it runs per batch."""
        return source_df

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        load_no = self._load_number(batch_no)
        records_df = read_records(self._landing.number_lines(batch_df), LANDED_FIELDS)
        validated_df = materialize_validated_records(
            validate_records(records_df.filter("ingest_date IS NOT NULL"))
        )
        self.quarantine.write(load_no, rejected(validated_df).hint("rebalance"))
        self.warehouse.load(load_no, validated_df)

    def result(self) -> DataFrame:
        return self.warehouse.read()

    def _load_number(self, batch_no: int) -> int:
        """Get or allocate the warehouse load number for a micro-batch.

        The sequence is shared with history imports and daily closes. The number is recorded in the
        checkpoint before any data is written, so a replayed batch reuses it.
        """
        marker_dir = f"{self.checkpoint}/loads/{batch_no}"
        if marker_paths := storage.glob(self.spark, f"{marker_dir}/*"):
            return int(marker_paths[0].rpartition("/")[2])
        load_no = next_run_number(self.spark, self.path)
        self.warehouse.reserve(load_no)
        storage.make_folder(self.spark, f"{marker_dir}/{load_no}")
        return load_no


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files into an empty warehouse and aggregate by ingest and transaction date."""
    landing = WorkingCopy(CapturedLanding(spark, data_dir))
    job = LandingLoad(landing, storage.scratch_folder(spark, "load")).run_once(
        landing.stream()
    )
    return money_as_double(
        job.result()
        .groupBy("ingest_date", "txn_date")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("file_id").alias("files"),
            F.sum("amount_usd").alias("total_usd"),
            F.sum("amount_vnd").alias("total_vnd"),
        )
    )
