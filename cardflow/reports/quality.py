"""Data quality audits: duplicate loads, invalid values and orphan cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import month_start, valid_hh_mm
from cardflow.functions.money import money_as_double, total, usd
from cardflow.operators.deliveries import CARDS, HOLDERS
from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.operators.payments import CHANNEL, normalize_missing
from cardflow.operators.records import read_records
from cardflow.operators.sampling import stratified_sample
from cardflow.operators.validation import IS_VALID, validate_records
from cardflow.schemas import (
    CARD_KEY,
    LANDED_FIELDS,
    WAREHOUSE_NAMES,
    WIRE_FIELDS,
    WIRE_NAMES,
)
from cardflow.sources.landing import CapturedLanding
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_history, read_table, read_warehouse
from cardflow.sources.textfiles import TextFiles


def count_replayed_records(
    landed_files: TextFiles, transactions: DataFrame
) -> DataFrame:
    """Count the valid records in each landed file that already exist in the warehouse.

    The VND amount is excluded from the join key because a replay uses a different FX rate.
    """
    join_keys = [*CARD_KEY, "txn_date", "txn_time", "amount_usd", "merchant_name"]
    validated = validate_records(read_records(landed_files, LANDED_FIELDS))
    valid_records = materialize(
        validated.select("file_id", "reasons", *join_keys)
    ).filter(IS_VALID)
    landed_dates = F.broadcast(valid_records.select("txn_date").distinct())
    existing_records = transactions.join(
        landed_dates, "txn_date", "left_semi"
    ).selectExpr(*join_keys, "true AS stored")
    return (
        lookup_join(valid_records, existing_records.distinct(), join_keys)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("fitting"),
            F.count("stored").alias("known"),
            total(F.expr("if(stored, amount_usd, NULL)")).alias("known_usd"),
            F.expr("min(txn_date) FILTER (WHERE stored) AS first_known_date"),
            F.expr("max(txn_date) FILTER (WHERE stored) AS last_known_date"),
        )
        .withColumn("full_replay", F.expr("known = fitting"))
    )


def find_duplicate_ranges(transactions: DataFrame) -> DataFrame:
    """Find consecutive rows, in ID order, that duplicate an earlier row on all non-ID columns."""
    originals = (
        transactions.groupBy(*WAREHOUSE_NAMES)
        .agg(F.min("transaction_id").alias("original_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    flagged = lookup_join(
        transactions, materialize(originals), WAREHOUSE_NAMES
    ).selectExpr(
        "transaction_id",
        "original_id",
        "amount_usd",
        "(transaction_id > original_id) IS TRUE AS repeat",
    )
    # Gaps and islands: consecutive duplicates share the same count of preceding non-duplicates.
    run_id_agg = {"run": F.expr("int(NOT repeat)")}
    with_run_id = with_preceding_aggregates(
        materialize(flagged), [], ["transaction_id"], sums=run_id_agg
    )
    return (
        with_run_id.filter("repeat")
        .groupBy("run")
        .agg(
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            F.count("*").alias("repeats"),
            F.min("original_id").alias("first_original_id"),
            F.sum("amount_usd").alias("total_usd"),
        )
        .drop("run")
    )


def profile_fields(history: DataFrame) -> DataFrame:
    """Profile nulls, invalid values, cardinality, skew and length per wire field in one scan.

    Validation runs once per distinct value rather than once per row.
    """
    # Adding 0 normalizes a zip of -0.0 to 0.0, so both cast to the same string.
    normalized = normalize_missing(history).withColumn("zip", F.col("zip") + 0)
    value_counts = (
        normalized.selectExpr(*(f"string({name}) AS {name}" for name in WIRE_NAMES))
        .unpivot([], WIRE_NAMES, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_rows = history.sparkSession.range(1).select(
        F.explode(F.lit(WIRE_NAMES)), F.lit(None).cast("string"), F.lit(0)
    )
    field = F.col("column_name")
    value = F.col("value")
    count = F.col("count")
    int_value = value.try_cast("int")
    is_valid = (
        F.when(field == "amount", usd(value).isNotNull())
        .when(field == "txn_time", valid_hh_mm(value).isNotNull())
        .when(field == "is_fraud", value.isin("Yes", "No"))
        .when(field == "txn_year", int_value.between(1000, 9999))
        .when(field == "txn_month", int_value.between(1, 12))
        .when(field == "txn_day", int_value.between(1, 31))
    )
    is_string = field.isin([spec.name for spec in WIRE_FIELDS if spec.type == "string"])
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            total(F.when(value.isNull(), count)).alias("missing"),
            F.count(value).alias("distinct_values"),
            F.expr("max(if(value IS NULL, 0, count)) AS top_count"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
            total(F.when(value.isNotNull() & ~is_valid, count)).alias("unreadable"),
        )
    )


def find_orphan_cards(
    transactions: DataFrame, holders: DataFrame, cards: DataFrame
) -> DataFrame:
    """Find cards that have transactions but are missing a card or cardholder record."""
    card_usage = transactions.groupBy(*CARD_KEY).agg(
        F.count("*").alias("txn_count"),
        F.sum("amount_usd").alias("total_usd"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    known_cards = cards.selectExpr(*CARD_KEY, "true AS known_card").distinct()
    known_users = holders.selectExpr("user_id", "true AS known_user").distinct()
    return (
        lookup_join(
            card_usage.join(known_cards, CARD_KEY, "left"), known_users, ["user_id"]
        )
        .selectExpr(
            *CARD_KEY,
            "known_user IS NULL AS unknown_user",
            "known_card IS NULL AS unknown_card",
            *card_usage.columns[len(CARD_KEY) :],
        )
        .filter("unknown_user OR unknown_card")
    )


def sample_for_audit(
    transactions: DataFrame, seed: int, one_in_n: int = 100
) -> DataFrame:
    """Draw a reproducible sample stratified by month and channel; weights sum to the row count."""
    population = transactions.select(
        "transaction_id",
        month_start("txn_date").alias("month_start"),
        F.expr(CHANNEL),
        "amount_usd",
    )
    return stratified_sample(
        population, ["month_start", "channel"], "transaction_id", one_in_n, seed
    )


def replayed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records in each landed file are already in the warehouse."""
    landed_files = CapturedLanding(spark, data_dir).contents()
    return money_as_double(
        count_replayed_records(landed_files, read_warehouse(spark, data_dir))
    )


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse ID ranges from duplicate loads and how much they overstate spend."""
    return money_as_double(find_duplicate_ranges(read_warehouse(spark, data_dir)))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the history export for review before a backfill."""
    return profile_fields(read_history(spark, data_dir))


def orphan_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards in the warehouse that are missing a card or cardholder record."""
    holders, cards = (
        read_table(spark, data_dir, spec.table) for spec in (HOLDERS, CARDS)
    )
    return money_as_double(
        find_orphan_cards(read_warehouse(spark, data_dir), holders, cards)
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 2025) -> DataFrame:
    """Return a 1% stratified sample of warehouse transactions for auditing."""
    return money_as_double(sample_for_audit(read_warehouse(spark, data_dir), seed))
