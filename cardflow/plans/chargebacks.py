"""Match chargebacks to transactions and remove confirmed fraud from the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import explode_periods
from cardflow.functions.money import money_as_double, ratio, total
from cardflow.operators.joins import broadcast_if_small, lookup_join
from cardflow.operators.ordered import split_into_batches, latest_per_group
from cardflow.operators.payments import IS_PURCHASE
from cardflow.plans.summaries import PERIOD, SpendSummary
from cardflow.schemas import TABLE_SCHEMAS
from cardflow.sources import storage
from cardflow.sources.logs import ChangeLog
from cardflow.sources.tables import (
    BatchTable,
    read_table,
    read_warehouse,
    replace_table,
)
from cardflow.sources.warehouse import Warehouse

_NOTICE_ORDER = ["opened_on", "chargeback_id"]
_IS_PROVEN_FRAUD = "((reason = 'fraud' AND outcome = 'upheld') IS TRUE)"

# Reason a notice does not match a purchase; null for matched notices.
_MISMATCH_REASON = f"""
    CASE
        WHEN transaction_id IS NULL OR opened_on IS NULL THEN 'incomplete'
        WHEN txn_date IS NULL THEN 'unknown_transaction'
        WHEN NOT {IS_PURCHASE} THEN 'not_a_purchase'
        WHEN opened_on < txn_date THEN 'opened_before_payment'
    END
"""


def match_notices(notices: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each notice to its transaction and record any mismatch reason in ``problem``.

    Few payments are disputed, so transactions are prefiltered with a semi join.
    """
    disputed_ids = broadcast_if_small(notices.select("transaction_id").distinct())
    disputed = transactions.join(disputed_ids, "transaction_id", "left_semi")
    return lookup_join(notices, disputed, ["transaction_id"]).withColumn(
        "problem", F.expr(_MISMATCH_REASON)
    )


def summarize_merchant_chargebacks(
    notices: DataFrame, transactions: DataFrame, root: str
) -> DataFrame:
    """Aggregate disputes and losses by merchant, using the latest notice for each purchase.

    Writes purchases with their latest notice to ``disputed``, and unmatched notices with their
    mismatch reason to ``unmatched``.
    """
    value_cols = ["merchant_name", "amount_usd", "amount_vnd"]
    projected = transactions.select("transaction_id", "txn_date", *value_cols)
    joined = storage.materialize(match_notices(notices, projected))
    unmatched = joined.filter("problem IS NOT NULL").select(*notices.columns, "problem")
    replace_table(unmatched, f"{root}/unmatched")
    latest_notice = F.max(F.struct(*_NOTICE_ORDER, "reason", "outcome")).alias(
        "standing"
    )
    disputed = replace_table(
        joined.filter("problem IS NULL")
        .groupBy(*projected.columns)
        .agg(F.count("*").alias("notices"), latest_notice)
        .select(*projected.columns, "notices", "standing.*"),
        f"{root}/disputed",
    )

    purchases = transactions.filter(IS_PURCHASE).selectExpr(
        "merchant_name", "amount_usd AS bought"
    )
    return (
        purchases.unionByName(disputed, allowMissingColumns=True)
        .groupBy("merchant_name")
        .agg(
            F.count("bought").alias("purchases"),
            F.sum("bought").alias("purchase_usd"),
            total("notices").alias("notices"),
            F.count("transaction_id").alias("disputed"),
            F.expr("count_if(reason = 'fraud') AS fraud_claims"),
            F.expr("count_if(outcome = 'upheld') AS upheld"),
            F.expr("count_if(outcome = 'denied') AS denied"),
            F.expr(
                "count(transaction_id) - count_if(outcome IN ('upheld', 'denied')) undecided"
            ),
            ratio(F.count("transaction_id"), F.count("bought")).alias(
                "chargeback_rate"
            ),
            total(F.expr("if(outcome = 'upheld', amount_usd, NULL)")).alias("loss_usd"),
            total(F.expr("if(outcome = 'upheld', amount_vnd, NULL)")).alias("loss_vnd"),
        )
    )


class FraudRestatement:
    """Excludes purchases whose latest notice is upheld fraud from a warehouse and its summary.

    Each batch first persists the rows to move. All later steps derive from that plan and are
    idempotent, so an interrupted batch can be completed by reapplying it.
    """

    def __init__(self, summary: SpendSummary, path: str):
        self.summary = summary
        self._warehouse = summary.warehouse
        self._spark = self._warehouse.spark
        self._path = path
        row_schema = f"{self._warehouse.schema}, home bigint"
        keys = ["transaction_id"]
        self._notices = ChangeLog(
            self._spark, f"{path}/notices", TABLE_SCHEMAS["chargebacks"], keys
        )
        self._fraud = ChangeLog(self._spark, f"{path}/transactions", row_schema, keys)
        self._moves = BatchTable(
            self._spark, f"{path}/moves", f"{row_schema}, leaving boolean"
        )

    def fraud(self) -> DataFrame:
        """Return the rows currently excluded from the warehouse as fraud, unmodified."""
        return self._fraud.read()

    @storage.short_lived_scratch()
    def apply(self, batch_no: int, notices: DataFrame) -> None:
        """Apply a batch of notices. Batch numbers must increase; completed batches are skipped."""
        done_marker = f"{self._path}/_done/{batch_no}"
        if storage.exists(self._spark, done_marker):
            return
        warehouse_rows = self._warehouse.read_for_update().withColumnRenamed(
            "batch_no", "home"
        )
        if not self._moves.has(batch_no):
            self._plan_moves(batch_no, notices, warehouse_rows)
        moves = self._moves.read([batch_no]).drop("batch_no")
        if affected_dates := [
            row.txn_date for row in moves.select("txn_date").distinct().collect()
        ]:
            to_remove = moves.filter("leaving")
            to_restore = moves.filter("NOT leaving")
            self._fraud.replace(batch_no, to_restore, to_remove)
            self._warehouse.exchange(
                _with_original_batch_no(to_remove), _with_original_batch_no(to_restore)
            )
            self.summary.restate(affected_dates)
        storage.make_folder(self._spark, done_marker)

    def statistics(self) -> DataFrame:
        """Return the summary with each period's fraud count and fraud amount in USD."""
        by_period = (
            self.fraud()
            .select(explode_periods("txn_date"), "amount_usd")
            .groupBy(*PERIOD)
        )
        fraud_totals = by_period.agg(
            F.count("*").alias("fraud_count"), F.sum("amount_usd").alias("fraud_usd")
        )
        return (
            self.summary.read()
            .drop("refreshed_on")
            .join(fraud_totals, PERIOD, "left")
            .fillna(0)
        )

    def _plan_moves(
        self, batch_no: int, notices: DataFrame, warehouse_rows: DataFrame
    ) -> None:
        all_transactions = warehouse_rows.selectExpr(
            "*", "true AS leaving"
        ).unionByName(self._fraud.before(batch_no).selectExpr("*", "false AS leaving"))
        matched = match_notices(notices, all_transactions).filter("problem IS NULL")
        previous_notices = self._notices.before(batch_no).select(
            "transaction_id", F.struct(*_NOTICE_ORDER).alias("stood")
        )
        latest_notices = storage.materialize(
            latest_per_group(matched, ["transaction_id"], _NOTICE_ORDER)
            .join(previous_notices, "transaction_id", "left")
            .filter(F.isnull("stood") | (F.struct(*_NOTICE_ORDER) > F.col("stood")))
        )
        self._notices.upsert(batch_no, latest_notices)
        self._moves.write(
            batch_no, latest_notices.filter(f"leaving = {_IS_PROVEN_FRAUD}")
        )


def chargeback_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chargeback rate and losses for each merchant in the warehouse."""
    notices = read_table(spark, data_dir, "chargebacks")
    root = storage.scratch_folder(spark, "notices")
    return money_as_double(
        summarize_merchant_chargebacks(notices, read_warehouse(spark, data_dir), root)
    )


def late_fraud_restatement(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Apply all notices in batches to a copy of the warehouse; return the restated summary."""
    root = storage.scratch_folder(spark, "restatement")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.write(0, read_warehouse(spark, data_dir))
    restatement = FraudRestatement(
        SpendSummary(warehouse, f"{root}/summary"), f"{root}/fraud"
    )
    restatement.summary.rebuild()
    notices = read_table(spark, data_dir, "chargebacks")
    for batch_no, batch in enumerate(
        split_into_batches(notices, "chargeback_id", num_batches)
    ):
        restatement.apply(batch_no, batch)
    return money_as_double(restatement.statistics())


def _with_original_batch_no(moves: DataFrame) -> DataFrame:
    return moves.drop("leaving").withColumnRenamed("home", "batch_no")
