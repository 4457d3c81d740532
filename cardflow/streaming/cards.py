"""Streaming card monitors: payment validation, sessionization and daily limit alerts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_as_double, total
from cardflow.operators.deliveries import CARDS
from cardflow.operators.joins import lookup_join
from cardflow.operators.messages import read_payments
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.operators.payments import HAS_CARD, IS_GENUINE
from cardflow.operators.sessions import slot_start, with_session_no
from cardflow.schemas import CARD_KEY, MESSAGE_ID_COLUMNS, MONEY_TOTAL_TYPE, USD_TYPE
from cardflow.sources.logs import MICROS_PER_DAY, MICROS_PER_MINUTE, ChangeLog, Span
from cardflow.sources.storage import cached, materialize, scratch_folder
from cardflow.sources.tables import BatchTable, read_table
from cardflow.sources.topic import stream_retained_messages
from cardflow.streaming.job import StreamJob
from cardflow.streaming.revision import SENT_MICROS_EXPR, RevisingJob

# Returns the current record for each card. Called once per micro-batch to pick up card updates.
CurrentCardsProvider = Callable[[], DataFrame]

_CHECKS = {
    "unknown_card": "card_row_id IS NULL",
    "expired": "txn_date > last_day(expires_month)",
    "over_limit": "amount_usd > limit_usd",
    "chip_mismatch": "lower(use_chip) = 'chip transaction' AND lower(has_chip) = 'no'",
}


class CardChecks(StreamJob):
    """Flags payments with an unknown or expired card, an over-limit amount or a chip mismatch."""

    def __init__(self, spark: SparkSession, path: str, cards: CurrentCardsProvider):
        super().__init__(spark, path)
        schema = (
            "msg_partition bigint, msg_offset bigint, user_id bigint, card int, "
            f"amount_usd {USD_TYPE}, limit_usd {USD_TYPE}, "
            + ", ".join(f"{name} boolean" for name in _CHECKS)
        )
        self._findings = BatchTable(spark, f"{path}/findings", schema)
        self._cards = cards

    def transform(self, source_df: DataFrame) -> DataFrame:
        payments_df = read_payments(source_df).filter(HAS_CARD)
        return payments_df.select(
            *MESSAGE_ID_COLUMNS, *CARD_KEY, "amount_usd", "txn_date", "use_chip"
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        checked_df = lookup_join(batch_df, self._cards(), CARD_KEY).selectExpr(
            "*",
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in _CHECKS.items()
            ),
        )
        self._findings.write(batch_no, checked_df.filter(" OR ".join(_CHECKS)))

    def result(self) -> DataFrame:
        return self._findings.read().drop("batch_no")


class CardSessions(RevisingJob):
    """Sessionizes each card's payments using a 30-minute inactivity gap.

    A late message can merge two sessions. Each batch is combined with the stored aggregates of the
    affected sessions, so earlier messages are never reread. Distinct merchant counts are not
    additive, so the history records merchants in 30-minute buckets and they are counted at read
    time. No two sessions of a card share a bucket.
    """

    remembered = "user_id bigint, card int, merchant_name string"
    schema = (
        "user_id bigint, card int, first bigint, last bigint, messages bigint, "
        f"total_usd {MONEY_TOTAL_TYPE}"
    )
    keys = [*CARD_KEY, "first"]
    time = "last"
    gap = 30 * MICROS_PER_MINUTE

    def transform(self, source_df: DataFrame) -> DataFrame:
        payments_df = read_payments(source_df).filter(IS_GENUINE).filter(HAS_CARD)
        return payments_df.selectExpr(
            *CARD_KEY, "merchant_name", "amount_usd", SENT_MICROS_EXPR
        )

    def remember(self, batch_df: DataFrame) -> DataFrame:
        bucket_expr = f"{slot_start('sent', self.gap)} AS sent"
        return batch_df.selectExpr(*CARD_KEY, "merchant_name", bucket_expr).distinct()

    def revise(self, batch_df: DataFrame, batch_no: int, span: Span) -> None:
        card_bounds_df = batch_df.groupBy(*CARD_KEY).agg(
            F.min("sent").alias("since"), F.max("sent").alias("until")
        )
        is_within_gap = F.expr(
            f"last >= since - {self.gap} AND first <= until + {self.gap}"
        )
        recent_sessions_df = self.findings.before(
            batch_no, Span(since=span.since - self.gap)
        )
        affected_df = lookup_join(
            recent_sessions_df, card_bounds_df, CARD_KEY, "left_semi", is_within_gap
        )
        intervals_df = affected_df.union(
            batch_df.selectExpr(*CARD_KEY, "sent", "sent", "1", "amount_usd")
        )
        sessions_df = (
            with_session_no(intervals_df, CARD_KEY, "first", self.gap, until="last")
            .groupBy(*CARD_KEY, "session_no")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("messages").alias("messages"),
                total("total_usd").alias("total_usd"),
            )
        )
        self.findings.replace(batch_no, affected_df, sessions_df)

    def result(self) -> DataFrame:
        sessions_df = self.findings.read()
        buckets_expr = f"explode(sequence({slot_start('first', self.gap)}, last, {self.gap}L)) AS sent"
        visits_df = sessions_df.selectExpr("*", buckets_expr).join(
            self.history.read(), [*CARD_KEY, "sent"]
        )
        merchant_count = F.count_distinct("merchant_name").alias("merchants")
        return (
            visits_df.groupBy(*sessions_df.columns)
            .agg(merchant_count)
            .selectExpr(
                *CARD_KEY,
                "timestamp_micros(first) AS first_ts",
                "timestamp_micros(last) AS last_ts",
                "messages",
                "merchants",
                "total_usd",
            )
        )


class LimitAlerts(RevisingJob):
    """Alerts on the first payment per ingest day that takes a card's running total over its limit.

    A late purchase can move the alert to an earlier payment, and a late refund can retract it.
    """

    remembered = (
        "user_id bigint, card int, ingest_date date, msg_partition bigint, msg_offset bigint, "
        f"amount_usd {USD_TYPE}"
    )
    schema = (
        "user_id bigint, card int, ingest_date date, msg_partition bigint, msg_offset bigint, "
        f"msg_ts timestamp, txn_count bigint, running_usd {MONEY_TOTAL_TYPE}, limit_usd {USD_TYPE}"
    )
    keys = [*CARD_KEY, "ingest_date"]
    time = f"unix_date(ingest_date) * {MICROS_PER_DAY}"

    def __init__(self, spark: SparkSession, path: str, cards: CurrentCardsProvider):
        super().__init__(spark, path)
        totals_schema = (
            "user_id bigint, card int, ingest_date date, day_count bigint, "
            f"day_usd {MONEY_TOTAL_TYPE}, bought {MONEY_TOTAL_TYPE}"
        )
        self.totals = ChangeLog(
            spark, f"{path}/totals", totals_schema, self.keys, self.time
        )
        self._cards = cards

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            read_payments(source_df)
            .selectExpr(*self.keys, *MESSAGE_ID_COLUMNS, "amount_usd", SENT_MICROS_EXPR)
            .dropna()
        )

    def revise(self, batch_df: DataFrame, batch_no: int, span: Span) -> None:
        """Recompute alerts for the batch's cards, starting from its earliest message.

        A card's spending before that point is its stored daily total minus the reprocessed payments.
        """
        day_span = span.widened(MICROS_PER_DAY)
        batch_keys_df = batch_df.select(*self.keys).distinct()
        stored_df = self.totals.before(batch_no, day_span).join(
            batch_keys_df, self.keys, "left_semi"
        )
        increments_df = batch_df.selectExpr(
            *self.keys, "1", "amount_usd", "greatest(amount_usd, 0)"
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("day_count", "day_usd", "bought")
        )
        totals_df = materialize(
            stored_df.union(increments_df).groupBy(*self.keys).agg(*sum_exprs)
        )
        self.totals.upsert(batch_no, totals_df)

        alerts_df = self.findings.before(batch_no, day_span).join(
            batch_keys_df, self.keys, "left_semi"
        )
        is_before_batch = F.unix_micros("msg_ts") < span.since
        candidates_df = (
            totals_df.join(self._cards().select(*CARD_KEY, "limit_usd"), CARD_KEY)
            .filter("bought > limit_usd")
            .join(alerts_df.filter(is_before_batch), self.keys, "left_anti")
        )
        history_df = self.history.read(Span(span.since, day_span.until))
        with cached(
            lookup_join(history_df, candidates_df, self.keys, "inner")
        ) as payments_df:
            self.findings.replace(
                batch_no,
                alerts_df.filter(~is_before_batch),
                self._crossings(payments_df),
            )

    def _crossings(self, payments_df: DataFrame) -> DataFrame:
        """Return the first payment per card and day whose running total exceeds the limit.

        Running totals are derived by subtracting later payments from the daily total.
        """
        order_cols = ["sent", *MESSAGE_ID_COLUMNS]
        desc_cols = {f"_minus_{name}": -F.col(name) for name in order_cols}
        sum_exprs = {"later_usd": F.col("amount_usd"), "later": F.lit(1)}
        return (
            with_preceding_aggregates(
                payments_df.withColumns(desc_cols),
                self.keys,
                list(desc_cols),
                sums=sum_exprs,
            )
            .selectExpr(
                "*",
                "day_count - later AS txn_count",
                "day_usd - later_usd AS running_usd",
            )
            .filter("running_usd > limit_usd")
            .groupBy(*self.keys, "limit_usd")
            .agg(
                F.min(F.struct(*order_cols, "txn_count", "running_usd")).alias(
                    "crossing"
                )
            )
            .selectExpr("*", "crossing.*", "timestamp_micros(crossing.sent) AS msg_ts")
        )


def stream_card_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained messages that fail card validation."""
    cards_provider = partial(_read_current_cards, spark, data_dir)
    job = CardChecks(spark, scratch_folder(spark, "card-checks"), cards_provider)
    return money_as_double(
        job.run_once(stream_retained_messages(spark, data_dir)).result()
    )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card sessions built from the retained messages."""
    job = CardSessions(spark, scratch_folder(spark, "sessions"))
    return money_as_double(
        job.run_once(stream_retained_messages(spark, data_dir)).result()
    )


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active limit alerts after processing all retained messages."""
    cards_provider = partial(_read_current_cards, spark, data_dir)
    job = LimitAlerts(spark, scratch_folder(spark, "limits"), cards_provider)
    return money_as_double(
        job.run_once(stream_retained_messages(spark, data_dir)).result()
    )


def _read_current_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return CARDS.current(read_table(spark, data_dir, CARDS.table))
