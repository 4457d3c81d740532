"""Discover, inspect and validate landed files before loading."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import LOCAL_ZONE
from cardflow.operators.records import read_records, wire_names, with_header_names
from cardflow.operators.validation import (
    accepted,
    validate_records,
    rejected,
    materialize_validated_records,
)
from cardflow.schemas import LANDED_FIELDS
from cardflow.sources.landing import IS_DISCOVERED, CapturedLanding, classify_entries
from cardflow.sources.storage import scratch_folder
from cardflow.sources.tables import replace_table
from cardflow.sources.textfiles import TextFiles


def discover_files(
    listing: DataFrame, ingest_date: date | None = None, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return regular files modified on their folder's date, for one ingest date or all dates."""
    files = classify_entries(listing, ingest_date, ingest_date, time_zone).filter(
        IS_DISCOVERED
    )
    modified_at = F.timestamp_millis("modified_ms").alias("modified_at")
    return files.select(
        "file_id", "ingest_date", "path_suffix", modified_at, "size_bytes"
    )


def inspect_files(listing: DataFrame, contents: TextFiles) -> DataFrame:
    """Report the record count, malformed lines and header drift for each file."""
    counts = (
        read_records(contents, LANDED_FIELDS)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if("malformed").alias("malformed"),
            F.expr("min(line_no) FILTER (WHERE malformed) AS first_malformed_line"),
        )
    )
    actual_names = F.col("names")
    expected_names = wire_names(LANDED_FIELDS)

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    return (
        listing.filter("entry_type = 'FILE'")
        .join(counts, "file_id", "left")
        .join(with_header_names(contents.headers), "file_id", "left")
        .fillna(0, ["records", "malformed"])
        .select(
            *counts.columns,
            actual_names.isNotNull().alias("has_header"),
            format_names(F.array_except(expected_names, actual_names)).alias(
                "absent_columns"
            ),
            format_names(F.array_except(actual_names, expected_names)).alias(
                "extra_columns"
            ),
            actual_names.eqNullSafe(expected_names).alias("standard_header"),
        )
    )


def split_records(
    contents: TextFiles, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid records to separate tables and return the invalid records."""
    validated = materialize_validated_records(
        validate_records(read_records(contents, LANDED_FIELDS))
    )
    replace_table(accepted(validated), accepted_path)
    return replace_table(rejected(validated), quarantine_path)


def new_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that each nightly close would ingest."""
    return discover_files(CapturedLanding(spark, data_dir).listing())


def landed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines and header drift for every landed file."""
    landing = CapturedLanding(spark, data_dir)
    return inspect_files(landing.listing(), landing.contents())


def constraint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed records that fail warehouse validation, with all their rule violations."""
    root = scratch_folder(spark, "split")
    contents = CapturedLanding(spark, data_dir).contents()
    return split_records(contents, f"{root}/accepted", f"{root}/quarantine").selectExpr(
        "file_id",
        "line_no",
        "reasons",
        "size(split(reasons, ',')) AS reason_count",
        "line_text",
    )
