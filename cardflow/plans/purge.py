"""Identify landed files that a scheduler can safely delete. This module deletes nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import total
from cardflow.operators.validation import MALFORMED
from cardflow.plans.close import NightlyClose
from cardflow.sources.landing import (
    IS_DISCOVERED,
    CapturedLanding,
    classify_entries,
    with_arrival_status,
)
from cardflow.sources.storage import materialize, scratch_folder
from cardflow.sources.tables import replace_table
from cardflow.sources.working_copy import WorkingCopy

_VERDICT_EXPR = """
    CASE
        WHEN entry_type <> 'FILE' THEN 'not_file'
        WHEN ingest_date IS NULL THEN 'no_day'
        WHEN claimed IS NULL THEN if(arrival = 'late', 'late', 'not_closed')
        WHEN claimed <> (size_bytes, modified_ms) THEN 'changed'
        WHEN balanced THEN 'purge'
        ELSE 'unbalanced'
    END
"""


def write_purge_list(nightly: NightlyClose, path: str) -> DataFrame:
    """Write the list of files that are safe to delete, and return every entry with its ``verdict``.

    A file is safe to delete if it is unchanged since the nightly close read it, and its day's
    archived and quarantined records add up to the count recorded by the close. The list includes
    size and modification time so that the deletion job can recheck each file.
    """
    malformed = nightly.quarantine.read().filter(F.col("reasons") == MALFORMED)
    stored_records = (
        nightly.archive.rows()
        .selectExpr("ingest_date", "file_id", "1 AS archived")
        .unionByName(
            malformed.selectExpr("ingest_date", "file_id", "1 AS set_aside"),
            allowMissingColumns=True,
        )
    )
    count_exprs = [total(name).alias(name) for name in ("archived", "set_aside")]
    stored_counts = materialize(
        stored_records.groupBy("ingest_date", "file_id").agg(*count_exprs)
    )
    daily_reconciliation = (
        nightly.records_per_day()
        .union(stored_counts.selectExpr("ingest_date", "-(archived + set_aside)"))
        .groupBy("ingest_date")
        .agg((F.sum("records") == 0).alias("balanced"))
    )
    claims = nightly.settled_claims().selectExpr(
        "file_id", "(size_bytes, modified_ms) AS claimed"
    )
    entries = materialize(
        with_arrival_status(nightly.zone.listing(), nightly.time_zone)
        .join(claims, "file_id", "left")
        .join(stored_counts.drop("ingest_date"), "file_id", "left")
        .join(F.broadcast(daily_reconciliation), "ingest_date", "left")
        .fillna(0, ["archived", "set_aside"])
        .withColumn("verdict", F.expr(_VERDICT_EXPR))
    )
    purgeable_files = entries.filter("verdict = 'purge'")
    replace_table(purgeable_files.select("path", "size_bytes", "modified_ms"), path)
    return entries.select(
        "file_id", "folder", "path_suffix", "verdict", "archived", "set_aside"
    )


def landing_purge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate archiving partially written files, then return each entry's purge verdict.

    The last line of each day's latest file is withheld until all days have been archived.
    """
    source_landing = CapturedLanding(spark, data_dir)
    discovered_files = classify_entries(source_landing.listing()).filter(IS_DISCOVERED)
    latest_files = discovered_files.groupBy("ingest_date").agg(
        F.expr("max((modified_ms, file_id)).file_id AS file_id")
    )
    lines = source_landing.contents().lines.join(
        F.broadcast(latest_files), "file_id", "left_semi"
    )
    last_lines = materialize(
        lines.groupBy("file_id").agg(F.max("line_no").alias("line_no"))
    )

    landing = WorkingCopy(source_landing, delayed=F.broadcast(last_lines))
    nightly = NightlyClose(landing, scratch_folder(spark, "close"), release=False)
    nightly.compact()
    landing.finish_writing()
    return write_purge_list(nightly, f"{nightly.root}/purge_list")
