"""User, card and merchant dimension tables, and the denormalized transaction table."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.money import money_as_double, ratio, usd
from cardflow.functions.text import folded, strict_cast
from cardflow.operators.deliveries import CARDS, HOLDERS, Dimension
from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import split_into_batches, with_preceding_aggregates
from cardflow.operators.payments import IS_ONLINE
from cardflow.operators.records import cell_value, read_records
from cardflow.schemas import CARD_KEY, TABLE_SCHEMAS, Field
from cardflow.sources import textfiles
from cardflow.sources.csvfiles import write_csv
from cardflow.sources.logs import ChangeLog
from cardflow.sources.storage import materialize, scratch_folder, short_lived_scratch
from cardflow.sources.tables import (
    BatchTable,
    read_table,
    read_warehouse,
    replace_table,
)


@short_lived_scratch()
def store_snapshot(
    spark: SparkSession, dimension: Dimension, csv_path: str, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with the current rows of the CSV deliveries, and return it.

    Fields are matched by header name. Rows without a key are written to ``<path>_unkeyed``, and
    malformed lines to ``<path>_malformed``.
    """
    column_defs = [
        column.split() for column in TABLE_SCHEMAS[dimension.table].split(", ")
    ]
    # Put user_id first: only the first field gets a best-effort value on malformed lines.
    ordered_defs = sorted(column_defs, key=lambda column: column[0] != "user_id")
    fields = tuple(Field(name, name, data_type) for name, data_type in ordered_defs)
    column_exprs = {
        f.name: (
            cell_value(f) if f.type == "string" else strict_cast(cell_value(f), f.type)
        )
        for f in fields
    }
    records = read_records(textfiles.from_folder(spark, csv_path), fields).withColumns(
        column_exprs
    )
    records = materialize(records.drop("cells", "values", "extras"))
    inferred_user_id = strict_cast(F.col("first_cell_guess"), "bigint").alias("user_id")
    malformed = records.filter("malformed").select(
        "file_id", "line_no", inferred_user_id, "line_text"
    )
    replace_table(malformed, f"{path}_malformed")
    deliveries = records.filter("NOT malformed").select(
        *(name for name, _ in column_defs)
    )
    replace_table(deliveries.filter(f"NOT {dimension.has_key}"), f"{path}_unkeyed")
    return replace_table(dimension.current(deliveries), path)


class CardTable:
    """Card dimension with the current row per card. Each batch writes only the affected cards."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{TABLE_SCHEMAS[CARDS.table]}, updates bigint, stale_rows bigint, last_row_id bigint"
        self._cards = ChangeLog(spark, f"{path}/cards", schema, CARD_KEY)
        self.unkeyed = BatchTable(spark, f"{path}/unkeyed", TABLE_SCHEMAS[CARDS.table])

    def read(self) -> DataFrame:
        return self._cards.read().drop("last_row_id")

    @short_lived_scratch()
    def apply(self, batch_no: int, batch: DataFrame) -> None:
        """Upsert a batch. Batches must arrive in ``card_row_id`` order and may be replayed.

        A row exported before the one it would replace is counted as stale but not applied. Each
        card tracks a row ID high-water mark, so rows redelivered in a later batch are ignored.
        """
        if self.unkeyed.has(batch_no):
            return
        incoming = batch.filter(CARDS.has_key)
        existing = self._cards.before(batch_no).join(incoming, CARD_KEY, "left_semi")
        high_water_marks = existing.selectExpr(
            *CARD_KEY, "last_row_id AS seen", "exported_on AS stored_on"
        )
        new_rows = lookup_join(incoming, high_water_marks, CARD_KEY).filter(
            "seen IS NULL OR card_row_id > seen"
        )
        classified = with_preceding_aggregates(
            new_rows, CARD_KEY, ["card_row_id"], maxima={"newest": F.col("exported_on")}
        ).selectExpr(
            *incoming.columns,
            "int(exported_on >= greatest(newest, stored_on)) AS updates",
            "int(exported_on < greatest(newest, stored_on)) AS stale_rows",
            "card_row_id AS last_row_id",
        )
        value_cols = [name for name in incoming.columns if name not in CARD_KEY]
        merged = (
            existing.unionByName(classified)
            .groupBy(*CARD_KEY)
            .agg(
                F.max_by(
                    F.struct(*value_cols), F.struct("exported_on", "card_row_id")
                ).alias("row"),
                F.expr("coalesce(sum(updates), 0) AS updates"),
                F.expr("coalesce(sum(stale_rows), 0) AS stale_rows"),
                F.max("last_row_id").alias("last_row_id"),
            )
        )
        self._cards.upsert(batch_no, merged.select("*", "row.*"))
        self.unkeyed.write(batch_no, batch.filter(f"NOT {CARDS.has_key}"))


def build_cardholder_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's address, income and credit score.

    ``valid_to`` is exclusive. Each user's window partition has at most one row per export date.
    """
    tracked_cols = ["home_city", "home_state", "income_usd", "credit_score"]
    user_window = Window.partitionBy("user_id").orderBy("exported_on")
    tracked_values = F.struct(*tracked_cols)
    valid_to = F.lead("exported_on").over(user_window)
    return (
        HOLDERS.versions(deliveries)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(user_window)),
        )
        .filter("NOT unchanged")
        .select(
            "user_id",
            F.row_number().over(user_window).alias("version_no"),
            F.col("exported_on").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *tracked_cols,
        )
    )


def build_merchant_dimension(transactions: DataFrame) -> DataFrame:
    """Return one row per merchant with its most frequent category and location.

    Ties are broken by the lowest value.
    """
    location_stats = transactions.groupBy(
        "merchant_name",
        folded("merchant_state").alias("state"),
        folded("merchant_city").alias("city"),
    ).agg(
        F.count("*").alias("rows"),
        F.expr(f"count_if({IS_ONLINE}) AS online"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    merchants = location_stats.groupBy("merchant_name").agg(
        F.sum("rows").alias("txn_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").alias("places"),
        F.expr("min(struct(-rows, state, city)) AS usual"),
        F.sum("online").alias("online"),
    )
    top_categories = (
        transactions.filter("mcc IS NOT NULL")
        .groupBy("merchant_name", "mcc")
        .count()
        .groupBy("merchant_name")
        .agg(F.expr("min(struct(-count, mcc)).mcc AS usual_mcc"))
    )
    return merchants.join(top_categories, "merchant_name", "left").select(
        "merchant_name",
        "txn_count",
        "first_date",
        "last_date",
        "usual_mcc",
        "places",
        F.col("usual.state").alias("usual_state"),
        F.col("usual.city").alias("usual_city"),
        ratio("online", "txn_count").alias("online_share"),
    )


def enrich_transactions(
    transactions: DataFrame, holders: DataFrame, cards: DataFrame
) -> DataFrame:
    """Join each transaction to its cardholder and card attributes as of the transaction date."""
    txn_date = F.col("txn_date")
    with_holder = HOLDERS.known_on(
        transactions,
        holders,
        txn_date,
        ["holder_row_id", "home_state", "credit_score", "birth_year"],
    )
    with_age = with_holder.withColumn(
        "age", F.try_subtract(F.year(txn_date), "birth_year")
    ).drop("birth_year")
    return CARDS.known_on(
        with_age, cards, txn_date, ["card_row_id", "brand", "card_type", "limit_usd"]
    )


def dimension_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot users and cards from their CSV deliveries, and return each card with its holder."""
    root = scratch_folder(spark, "dimensions")

    def build_snapshot(dimension: Dimension, name: str) -> DataFrame:
        csv_path = f"{root}/deliveries/{name}"
        write_csv(read_table(spark, data_dir, dimension.table), csv_path)
        return store_snapshot(spark, dimension, csv_path, f"{root}/{name}")

    with ThreadPoolExecutor() as pool:
        cards, users = pool.map(build_snapshot, (CARDS, HOLDERS), ("cards", "users"))
    cards = cards.select(
        *CARD_KEY,
        "card_row_id",
        "brand",
        "card_type",
        "limit_usd",
        "opened_month",
        "expires_month",
    )
    users = users.select(
        "user_id",
        "holder_row_id",
        "full_name",
        "birth_year",
        "home_state",
        "income_usd",
    )
    return money_as_double(lookup_join(cards, users, ["user_id"]))


def card_dimension_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the card dimension by upserting all deliveries in batches of roughly equal size."""
    deliveries = read_table(spark, data_dir, CARDS.table)
    table = CardTable(spark, scratch_folder(spark, "cards"))
    for batch_no, batch in enumerate(
        split_into_batches(deliveries, CARDS.row_id, num_batches)
    ):
        table.apply(batch_no, batch)
    return table.read().select(
        *CARD_KEY,
        "card_row_id",
        "exported_on",
        "card_type",
        "expires",
        usd("credit_limit").cast("double").alias("limit_usd"),
        "updates",
        "stale_rows",
    )


def cardholder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cardholder history table."""
    history = build_cardholder_history(read_table(spark, data_dir, HOLDERS.table))
    return money_as_double(
        replace_table(history, f"{scratch_folder(spark, 'holders')}/history")
    )


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the merchant dimension derived from the warehouse."""
    merchants = build_merchant_dimension(read_warehouse(spark, data_dir))
    return replace_table(merchants, f"{scratch_folder(spark, 'merchants')}/directory")


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalized reporting table."""
    transactions = read_warehouse(spark, data_dir)
    enriched = enrich_transactions(
        transactions.select("transaction_id", *CARD_KEY, "txn_date", "amount_usd"),
        read_table(spark, data_dir, HOLDERS.table),
        read_table(spark, data_dir, CARDS.table),
    )
    return money_as_double(
        replace_table(enriched, f"{scratch_folder(spark, 'wide')}/transactions")
    )
