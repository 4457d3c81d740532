"""Tests for the export publisher and its message topic."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardflow.plans.publishing import (
    PublisherCheckpoint,
    publish,
    publish_exports,
    publish_restart,
)
from cardflow.plans.steps import json_message_encode, topic_publish
from cardflow.schemas import WIRE_NAMES
from cardflow.sources import textfiles
from cardflow.sources.topic import FolderTopic, from_kafka, parse_int_header
from cardflow.specs import get_shared_cte_sql
from tests.comparison import connect, collect_sorted_rows
from tests.made_up import WIRE_HEADER, to_csv_lines, make_payment

SESSION_AND_DATA_FIXTURES = [("spark", "small_dir"), ("strained", "odd_dir")]

PENDING_RECORDS_SQL = f"""
    FROM ({get_shared_cte_sql("csv_records")}) LEFT JOIN publish_marks ON file_id = export_id
    WHERE kind = 'export' AND line_no > coalesce(rows_sent, 0)
"""


class UnreachableTopic:
    def publish(self, messages):
        raise ConnectionError


@pytest.mark.parametrize("fixtures", SESSION_AND_DATA_FIXTURES)
def test_publishes_one_matching_message_per_pending_record(request, fixtures):
    session, data_dir = map(request.getfixturevalue, fixtures)
    records = connect(data_dir).sql(
        f"SELECT file_id, line_no, {', '.join(WIRE_NAMES)} {PENDING_RECORDS_SQL} AND NOT malformed"
    )
    expected = {
        row[:2]: dict(zip(WIRE_HEADER, row[2:], strict=True))
        for row in records.fetchall()
    }
    messages = publish_exports(session, data_dir).collect()
    assert len(messages) == len(expected)
    assert {
        (m.export_id, m.line_no): json.loads(m.message) for m in messages
    } == expected
    assert all(
        m.merchant_city == json.loads(m.message)["Merchant City"] for m in messages
    )
    assert not any("\\u" in m.message for m in messages)


@pytest.mark.parametrize("fixtures", SESSION_AND_DATA_FIXTURES)
def test_restart_delivers_at_least_once(request, fixtures):
    session, data_dir = map(request.getfixturevalue, fixtures)
    expected = connect(data_dir).sql(f"""
        SELECT export_id, coalesce(rows_sent, 0) AS mark, greatest(mark, last_line),
            coalesce(sound, 0), coalesce(broken, 0), 0
        FROM (SELECT export_id, max(line_no) AS last_line FROM export_lines GROUP BY ALL)
        FULL JOIN publish_marks USING (export_id)
        LEFT JOIN (
            SELECT file_id AS export_id, count(*) FILTER (NOT malformed) AS sound,
                count(*) FILTER (malformed) AS broken {PENDING_RECORDS_SQL} GROUP BY file_id
        ) USING (export_id)
        ORDER BY export_id
    """)
    progress = sorted(publish_restart(session, data_dir).collect())
    assert [tuple(row)[:-1] for row in progress] == expected.fetchall()
    assert all(row.deliveries >= row.published for row in progress)
    assert any(row.deliveries > row.published for row in progress)


def test_appended_export_resumes_and_failed_publish_does_not_advance_checkpoint(
    spark, tmp_path
):
    export_path = tmp_path / "exports" / "week.csv"
    export_path.parent.mkdir()
    lines = to_csv_lines(WIRE_HEADER, [make_payment()] * 4)
    checkpoint = PublisherCheckpoint(spark, str(tmp_path / "marks"))
    topic = FolderTopic(spark, str(tmp_path / "topic"), partitions=1)

    def write_and_publish(target_topic, export_lines):
        export_path.write_text("\n".join(export_lines) + "\n")
        publish(
            textfiles.from_folder(spark, str(export_path.parent)),
            checkpoint,
            target_topic,
        )

    write_and_publish(topic, lines[:3])
    with pytest.raises(ConnectionError):
        write_and_publish(UnreachableTopic(), [*lines, "cut,short", ""])
    assert collect_sorted_rows(checkpoint.current(), "rows_sent") == [(2,)]

    write_and_publish(topic, [*lines, "cut,short", ""])
    assert collect_sorted_rows(checkpoint.current(), "rows_sent") == [(6,)]
    assert collect_sorted_rows(checkpoint.malformed(), "line_no", "line_text") == [
        (5, "cut,short")
    ]
    published_df = topic.read().select(
        parse_int_header("line_no"), "msg_offset", "msg_key"
    )
    assert collect_sorted_rows(published_df) == [
        (1, 0, None),
        (2, 1, None),
        (3, 2, None),
        (4, 3, None),
    ]


def test_full_history_is_encoded_and_published_at_consecutive_offsets(spark, odd_dir):
    history = connect(odd_dir).sql(
        f"SELECT source_seq, {', '.join(WIRE_NAMES)} FROM ({get_shared_cte_sql('history')})"
    )
    encoded = collect_sorted_rows(json_message_encode(spark, odd_dir))
    assert [(seq, *json.loads(message).values()) for seq, message in encoded] == sorted(
        history.fetchall()
    )

    published_df = topic_publish(spark, odd_dir)
    assert collect_sorted_rows(published_df, "source_seq", "message") == encoded
    partition_offsets = collect_sorted_rows(published_df, "msg_partition", "msg_offset")
    partition_sizes = Counter(partition for partition, _ in partition_offsets)
    assert partition_offsets == [
        (partition, offset)
        for partition, size in partition_sizes.items()
        for offset in range(size)
    ]


def test_kafka_and_folder_topics_share_envelope_schema(spark, tmp_path):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int, headers array<struct<key: string, value: binary>>"
    )
    folder_topic = FolderTopic(spark, str(tmp_path / "topic"), partitions=1)
    assert (
        from_kafka(spark.createDataFrame([], kafka_schema)).dtypes
        == folder_topic.read().dtypes
    )


def test_partitions_and_offsets_are_independent_of_task_count(spark, tmp_path):
    def publish_and_read(num_tasks: int) -> list[tuple]:
        topic = FolderTopic(spark, str(tmp_path / str(num_tasks)), partitions=3)
        topic.publish(
            spark.range(0, 50, 1, num_tasks).selectExpr(
                "binary(string(id)) AS msg_value"
            )
        )
        return collect_sorted_rows(
            topic.read(), "msg_partition", "msg_offset", "msg_value"
        )

    messages = publish_and_read(1)
    assert messages == publish_and_read(5) and {message[0] for message in messages} == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize(
    "order", [[], ["nullif(id % 3, 0) AS export_id", "-id div 7 AS line_no"]]
)
def test_splitting_large_partition_across_tasks_preserves_offsets(
    spark, tmp_path, order
):
    unsplit_topic = FolderTopic(spark, str(tmp_path / "whole"), partitions=2)
    split_topic = FolderTopic(
        spark, str(tmp_path / "shared"), partitions=2, task_messages=300
    )
    for topic in unsplit_topic, split_topic:
        for ids in spark.range(3000), spark.range(2500, 4000):
            topic.publish(
                ids.selectExpr("binary(string(id div 2)) AS msg_value", *order)
            )
    columns = ["msg_partition", "msg_offset", "msg_value"]
    assert collect_sorted_rows(split_topic.read(), *columns) == collect_sorted_rows(
        unsplit_topic.read(), *columns
    )

    messages_per_task = Counter()
    offsets_by_partition = {0: [], 1: []}
    for path in sorted(
        tmp_path.glob("shared/part-*"), key=lambda path: path.stat().st_mtime_ns
    ):
        for message in pq.read_table(path, columns=columns).to_pylist():
            messages_per_task[path.name.rpartition("-")[0]] += 1
            offsets_by_partition[message["msg_partition"]].append(message["msg_offset"])
    assert messages_per_task.total() == 4500 and max(messages_per_task.values()) < 450
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
