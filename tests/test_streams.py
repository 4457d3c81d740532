"""Streaming results must not depend on arrival order, batch boundaries, restarts or replays."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardflow.models import fraud_model
from cardflow.operators.deliveries import CARDS
from cardflow.operators.payments import parse_history
from cardflow.sources.logs import COMPACT_AFTER_KEY, DayPartitionedLog
from cardflow.sources.tables import read_history, read_table, table_path
from cardflow.sources.topic import (
    DEFAULT_SEGMENT_MESSAGES,
    FolderTopic,
    stream_retained_messages,
)
from cardflow.specs import get_shared_cte_sql
from cardflow.streaming.backlog import topic_backlog_drain
from cardflow.streaming.cards import CardChecks, CardSessions, LimitAlerts
from cardflow.streaming.curation import (
    Curation,
    DeadLetterSink,
    make_ingest_day_rate_lookup,
)
from cardflow.streaming.merchant_tables import (
    MerchantHeavyHitters,
    MerchantTotals,
    heavy_merchants,
)
from cardflow.streaming.monitors import DeliveryAudit, ErrorSpikes, ThroughputMonitor
from cardflow.streaming.repeats import RefundPairs, ResendDetection
from cardflow.streaming.retention import MessageRetention
from cardflow.streaming.scoring import FraudScoring
from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.made_up import (
    LANDED_HEADER,
    build_arrow_table,
    make_message_row,
    make_payment,
)

MESSAGES_PER_FILE = DEFAULT_SEGMENT_MESSAGES

STREAMING_JOBS = [
    CardChecks,
    CardSessions,
    Curation,
    DeadLetterSink,
    DeliveryAudit,
    ErrorSpikes,
    FraudScoring,
    MerchantHeavyHitters,
    LimitAlerts,
    MerchantTotals,
    RefundPairs,
    ResendDetection,
    MessageRetention,
    ThroughputMonitor,
]


class FolderTopicFeeder:
    """Test helper that publishes messages to a FolderTopic one file at a time."""

    def __init__(self, spark, topic_dir: Path):
        self.folder = topic_dir
        self.topic = FolderTopic(spark, str(topic_dir))
        topic_dir.mkdir()

    def add(self, messages) -> None:
        pq.write_table(
            messages, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def send(self, job, *message_rows):
        self.add(build_arrow_table("pos_messages", message_rows))
        return job.run_once(self.topic.stream()).result()


def run_with_disruptions(make_job, work_dir: Path, data_dir: str):
    """Process all messages in three shuffled batches, with a restart, a replay and a compaction."""
    messages = pq.read_table(table_path(data_dir, "pos_messages"))
    shuffled_indices = random.Random(2).sample(
        range(messages.num_rows), messages.num_rows
    )
    job = make_job(str(work_dir / "rough"))
    feed = FolderTopicFeeder(job.spark, work_dir / "topic")
    feed.add(messages.take(shuffled_indices[:400]))
    feed.add(messages.take(shuffled_indices[400:580]))

    original_store = job.store

    def store_then_crash(batch_df, batch_no):
        original_store(batch_df, batch_no)
        if batch_no == 1:
            raise OSError("made-up failure before the batch is committed")

    job.store = store_then_crash
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.run_once(feed.topic.stream(MESSAGES_PER_FILE))
    feed.add(messages.take(shuffled_indices[580:]))
    job = make_job(job.path).run_once(feed.topic.stream(MESSAGES_PER_FILE))
    job.compact()
    return job.result()


@pytest.fixture(scope="module")
def results(request, strained, odd_dir, tmp_path_factory):
    """Map each selected job class to a future of its baseline and disrupted results."""
    rate_lookup = make_ingest_day_rate_lookup(table_path(odd_dir, "fx_responses"))
    get_cards = partial(CARDS.current, read_table(strained, odd_dir, CARDS.table))
    model_path = str(tmp_path_factory.mktemp("fraud") / "model")
    fraud_model.train(parse_history(read_history(strained, odd_dir)), model_path)
    job_args = {
        Curation: [rate_lookup],
        MerchantTotals: [rate_lookup],
        CardChecks: [get_cards],
        LimitAlerts: [get_cards],
        FraudScoring: [model_path],
    }

    def run_baseline_and_disrupted(job_cls, work_dir):
        def make_job(path):
            return job_cls(strained, path, *job_args.get(job_cls, []))

        baseline_job = make_job(str(work_dir / "smooth")).run_once(
            stream_retained_messages(strained, odd_dir)
        )
        return baseline_job.result(), run_with_disruptions(make_job, work_dir, odd_dir)

    selected_jobs = [
        item.callspec.params["kind"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job_cls: pool.submit(
            run_baseline_and_disrupted, job_cls, tmp_path_factory.mktemp("stream")
        )
        for job_cls in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def feed(spark, tmp_path):
    return FolderTopicFeeder(spark, tmp_path / "topic")


@pytest.mark.parametrize("kind", STREAMING_JOBS)
def test_disrupted_run_matches_baseline(results, kind):
    baseline_df, disrupted_df = results[kind].result()
    assert not baseline_df.isEmpty()
    assert_same_rows(disrupted_df, baseline_df)


def test_late_message_merges_only_adjacent_sessions(spark, feed, tmp_path):
    job = CardSessions(spark, str(tmp_path / "sessions"))
    initial_messages = [
        make_message_row(offset, make_payment(), minutes)
        for offset, minutes in enumerate([-3000, -50, -30, 30])
    ]
    assert collect_sorted_rows(feed.send(job, *initial_messages), "messages") == [
        (1,),
        (1,),
        (2,),
    ]
    merged_df = feed.send(
        job, make_message_row(9, make_payment(merchant_name="other"), 0)
    )
    assert collect_sorted_rows(merged_df, "messages", "merchants") == [(1, 1), (4, 2)]


def test_late_refund_retracts_limit_alert(spark, feed, tmp_path):
    cards_df = spark.sql("SELECT 1L AS user_id, 0 AS card, 15.00 AS limit_usd")
    job = LimitAlerts(spark, str(tmp_path / "alerts"), lambda: cards_df)
    assert feed.send(job, make_message_row(0, make_payment(), 10)).isEmpty()
    assert collect_sorted_rows(
        feed.send(job, make_message_row(1, make_payment(), 20)),
        "msg_offset",
        "running_usd",
    ) == [(1, 20)]
    assert feed.send(
        job, make_message_row(2, make_payment(amount="$-5.00"), 15)
    ).isEmpty()


def test_batch_without_valid_messages_is_noop(spark, feed, tmp_path):
    job = ResendDetection(spark, str(tmp_path / "resends"))
    assert feed.send(
        job, make_message_row(0, b"{oops"), make_message_row(1, b"{oops")
    ).isEmpty()
    resends_df = feed.send(
        job,
        make_message_row(2, make_payment()),
        make_message_row(3, make_payment(), 10),
    )
    assert collect_sorted_rows(resends_df, "msg_offset", "previous_offset") == [(3, 2)]


def test_watermark_drops_late_messages_for_closed_windows(spark, feed, tmp_path):
    job = ThroughputMonitor(spark, str(tmp_path / "throughput"), lateness="1 hour")
    feed.send(
        job,
        make_message_row(0, make_payment(), 0),
        make_message_row(1, make_payment(), 600),
    )
    windows_df = feed.send(
        job,
        make_message_row(2, make_payment(), 1),
        make_message_row(3, make_payment(), 601),
    )
    assert [
        message_count
        for _, message_count in collect_sorted_rows(
            windows_df, "window_start", "messages"
        )
    ] == [1, 2]


def test_refund_matches_late_arriving_purchases_from_preceding_24_hours(
    spark, feed, tmp_path
):
    job = RefundPairs(spark, str(tmp_path / "pairs"))
    refund = make_message_row(0, make_payment(amount="$-10"), 1440)
    assert feed.send(job, refund, make_message_row(1, make_payment(), 90_000)).isEmpty()
    late_purchases = [
        make_message_row(offset, make_payment(), minutes)
        for offset, minutes in enumerate([-0.001, 0, 1440, 1440.001], start=2)
    ]
    assert collect_sorted_rows(
        feed.send(job, *late_purchases), "refund_offset", "purchase_offset"
    ) == [(0, 3), (0, 4)]


def test_curation_writes_plain_csv_into_daily_folders(spark, feed, tmp_path, odd_dir):
    rate_lookup = make_ingest_day_rate_lookup(table_path(odd_dir, "fx_responses"))
    job = Curation(spark, str(tmp_path / "landing"), rate_lookup)
    merchant_name = ' two\r\nlines, "quoted" \\'
    landed_df = feed.send(
        job,
        make_message_row(0, make_payment(), -1),
        make_message_row(1, make_payment(merchant_name=merchant_name), 0),
    )
    assert collect_sorted_rows(landed_df, "msg_offset", "merchant_name") == [
        (0, "77"),
        (1, merchant_name),
    ]
    files = sorted((tmp_path / "landing").glob("*/*.csv"))
    assert [path.parent.name for path in files] == [
        "transactions_04012025",
        "transactions_05012025",
    ]
    header, record = (line.split(",") for line in files[0].read_text().splitlines())
    assert header[:17] == LANDED_HEADER
    assert record[3:6] + record[16:17] == ["01", "05", "06:05:00", "05/01/2025"]


def test_dead_letter_sink_preserves_raw_payloads(spark, feed, tmp_path):
    sink = DeadLetterSink(spark, str(tmp_path / "letters"))
    fraud_message = make_message_row(1, make_payment(is_fraud="Yes"))
    feed.send(
        sink,
        make_message_row(0, b"\xff\x00\xfe"),
        fraud_message,
        make_message_row(2, make_payment()),
    )
    assert collect_sorted_rows(sink.quarantine.read(), "reason", "msg_value") == [
        ("bad_utf8", b"\xff\x00\xfe")
    ]
    assert collect_sorted_rows(sink.review.read(), "reason", "msg_value") == [
        ("fraud", fraud_message[4])
    ]


def test_heavy_hitter_estimates_are_within_error_bounds(spark, medium_dir):
    exact_counts = connect(medium_dir).sql(f"""
        SELECT ingest_date, merchant_name, count(*), sum(count(*)) OVER (PARTITION BY ingest_date)
        FROM ({get_shared_cte_sql("messages")}) WHERE merchant_name IS NOT NULL GROUP BY 1, 2
    """)
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(heavy_merchants(spark, medium_dir))
    }
    for day, merchant, count, daily_total in exact_counts.fetchall():
        if (day, merchant) in reported:
            estimate, total = reported.pop((day, merchant))
            assert total == daily_total
            assert count >= 0.008 * total and abs(estimate - count) <= 0.002 * total
        else:
            assert count < 0.01 * daily_total
    assert not reported


@pytest.mark.parametrize("kind", [CardSessions, LimitAlerts])
def test_batch_io_stays_bounded_for_continuously_active_card(
    spark, tmp_path, monkeypatch, kind
):
    session = spark.newSession()
    session.conf.set(COMPACT_AFTER_KEY, "2")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    cards_df = session.sql("SELECT 1L AS user_id, 0 AS card, 15.00 AS limit_usd")
    job = kind(session, str(tmp_path), *[lambda: cards_df] * (kind is LimitAlerts))
    original_read = DayPartitionedLog.read
    rows_read = []

    def read_and_count(*args, **kwargs):
        df = original_read(*args, **kwargs)
        rows_read[-1] += df.count()
        return df

    monkeypatch.setattr(DayPartitionedLog, "read", read_and_count)
    for batch_no in range(6):
        rows_read.append(0)
        messages = [
            make_message_row(offset, make_payment(), offset)
            for offset in range(10 * batch_no, 10 * batch_no + 10)
        ]
        batch_df = session.createDataFrame(build_arrow_table("pos_messages", messages))
        job.store(job.transform(batch_df), batch_no)
    rows_written = Counter()
    for path in tmp_path.glob("*/day=*/*/*.parquet"):
        rows_written[path.parent.name] += pq.read_metadata(path).num_rows
    assert (
        rows_read[4:] == rows_read[2:4]
        and rows_written["batch_no=5"] == rows_written["batch_no=1"]
    )


def test_backlog_drains_in_offset_order_within_batch_size_limit(spark, odd_dir):
    drained_rows = sorted(topic_backlog_drain(spark, odd_dir).collect())
    expected = connect(odd_dir).sql(f"""
        SELECT msg_partition, msg_offset, ingest_date, ((is_fraud = 'No') IS TRUE)::INT
        FROM ({get_shared_cte_sql("messages")}) ORDER BY ALL
    """)
    assert [row[:4] for row in drained_rows] == expected.fetchall()
    batch_sizes = Counter(row.batch_no for row in drained_rows)
    assert (
        sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
        and max(batch_sizes.values()) <= 120
    )
    for row in drained_rows:
        pending_rows = [
            other
            for other in drained_rows
            if other[0] == row.msg_partition and other.batch_no > row.batch_no
        ]
        assert row.backlog_after == len(pending_rows) and all(
            other.msg_offset > row.msg_offset for other in pending_rows
        )
