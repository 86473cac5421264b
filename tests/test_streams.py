"""Tests for streaming jobs under restarts, batch replays and late-arriving data."""

import os
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, greatest, lit

from patronage.operators import insights, triage
from patronage.queries.context import get_layers
from patronage.sources.store import TableStore
from patronage.sources.tables import table_path
from patronage.streaming import alerts, intake, totals
from patronage.streaming.inputs import replay_as_stream, read_parquet_stream
from patronage.streaming.spread import join_stored, deduplicate_within_batches
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.tables import (
    day,
    create_source_df,
    make_order_line,
    read_rows,
    write_parquet_file,
)


class FileStreamHarness:
    """Writes files to a stream's input directory and restarts the query after each one."""

    def __init__(self, spark, start, target, table="line_feed"):
        self.spark = spark
        self.start = start
        self.target = target
        self.table = table
        self.inbox = Path(target).with_name("inbox")
        self.count = 0

    def deliver(self, rows):
        self.count += 1
        write_parquet_file(self.inbox / f"{self.count}.parquet", self.table, rows)
        self.start(
            read_parquet_stream(self.spark, self.inbox, self.table), self.target
        ).awaitTermination()

    def deliver_with_a_crash(self, rows):
        """Simulate a crash between the first batch's sink write and its checkpoint commit."""
        self.deliver(rows[::2])
        for commit_file in Path(self.target, "checkpoint", "commits").iterdir():
            commit_file.unlink()
        self.deliver(rows[1::2])


def make_message(message_id, customer_id, day_offset):
    return make_order_line(
        customer_id,
        f"O{message_id}",
        day_offset,
        message_id=message_id,
        sent_at=datetime(2025, 1, 1),
    )


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (totals.start_order_totals, totals.ORDER_TOTALS),
        (totals.start_customer_summary, totals.CUSTOMER_SUMMARY),
        (totals.start_daily_revenue, totals.DAILY_REVENUE),
        (alerts.start_churn_alerts, alerts.CHURN_ALERTS),
    ],
)
def test_table_writes_are_idempotent_on_batch_replay(
    spark, messy, target, start, table
):
    FileStreamHarness(spark, start, target).deliver_with_a_crash(
        read_rows(messy, "line_feed")
    )
    assert_matches_sql(TableStore(spark, target).read(table), messy, f"stream_{table}")


@pytest.mark.parametrize("limit", [10**6, 0], ids=["broadcast", "salted"])
def test_winback_alerts_are_idempotent_on_batch_replay(
    spark, messy, target, monkeypatch, limit
):
    monkeypatch.setattr(
        alerts, "join_stored", partial(join_stored, broadcast_bytes=limit)
    )
    watch_list_df = insights.get_churned_high_value_customers(
        get_layers(spark, messy).summary
    )
    start = partial(alerts.start_winback_alerts, watch_list=watch_list_df)
    FileStreamHarness(spark, start, target).deliver_with_a_crash(
        read_rows(messy, "line_feed")
    )
    actual_df = TableStore(spark, target).read(alerts.WINBACK_ALERTS)
    assert_matches_sql(actual_df, messy, "stream_winback_alerts")


def test_messages_land_exactly_once_on_batch_replay(spark, messy, target):
    harness = FileStreamHarness(spark, intake.start_message_landing, target)
    harness.deliver_with_a_crash(read_rows(messy, "line_feed"))
    assert_matches_sql(
        intake.read_landed_messages(spark, target), messy, "stream_line_dedup"
    )


def test_every_record_is_staged_or_quarantined_once(spark, messy, target):
    records = read_rows(messy, "export_records")
    harness = FileStreamHarness(
        spark, intake.start_csv_staging, target, "export_records"
    )
    harness.deliver_with_a_crash(records)
    triaged_df = intake.read_triaged_records(spark, target)
    assert_matches_sql(triage.get_valid_lines(triaged_df), messy, "stream_csv_staging")
    unstaged_df = (
        create_source_df(spark, records, "export_records")
        .filter("record_no > 1")
        .join(triage.get_valid_lines(triaged_df), ["file_id", "record_no"], "left_anti")
    )
    assert to_multiset(
        triage.get_quarantined_records(triaged_df).drop("outcome", "reason")
    ) == to_multiset(unstaged_df)


def test_churn_alerts_track_event_time_and_late_data(spark, target):
    harness = FileStreamHarness(spark, alerts.start_churn_alerts, target)

    def deliver_and_collect_alerts(*messages):
        harness.deliver(messages)
        return sorted(TableStore(spark, target).read(alerts.CHURN_ALERTS).collect())

    assert (
        deliver_and_collect_alerts(
            make_message(1, "A", 0), make_message(2, "B", 0), make_message(3, None, 90)
        )
        == []
    )
    assert deliver_and_collect_alerts(make_message(4, None, 91)) == [
        (c, day(0), day(91), None) for c in "AB"
    ]
    late_and_winback_messages = make_message(5, "A", 50), make_message(6, "B", 100)
    assert deliver_and_collect_alerts(*late_and_winback_messages) == [
        ("B", day(0), day(91), day(100))
    ]


def test_replay_uses_multiple_batches_and_is_not_reprocessed_on_restart(
    spark, messy, target
):
    def run_and_get_nonempty_batches():
        stream_df = replay_as_stream(
            spark, table_path(messy, "line_feed"), "line_feed", target
        )
        query = intake.start_message_landing(stream_df, target)
        query.awaitTermination()
        return [progress for progress in query.recentProgress if progress.numInputRows]

    assert len(run_and_get_nonempty_batches()) == 3
    assert run_and_get_nonempty_batches() == []


def test_state_has_one_row_per_message_after_duplicate_burst(spark, target, tmp_path):
    rows = [make_message(1, "A", 0)] * 30_000 + [
        make_message(message_id, "B", 0) for message_id in range(50)
    ]
    write_parquet_file(tmp_path / "inbox" / "storm.parquet", "line_feed", rows)
    stream_df = read_parquet_stream(spark, tmp_path / "inbox", "line_feed")
    query = intake.start_message_landing(stream_df, target)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal
        == intake.read_landed_messages(spark, target).count()
        == 50
    )
    assert state_operator.customMetrics["numDroppedDuplicateRows"] <= 3


def test_within_batch_deduplication_uses_full_composite_key(spark):
    df = create_source_df(
        spark,
        [
            make_order_line(customer_id, order_id, 0)
            for customer_id in ("A", None)
            for order_id in ("", None)
        ]
        * 3,
    )
    assert (
        to_multiset(
            deduplicate_within_batches(df.coalesce(1), ["customer_id", "order_id"])
        ).total()
        == 4
    )


def test_file_with_old_modification_time_is_ingested(spark, target):
    harness = FileStreamHarness(spark, intake.start_message_landing, target)
    harness.deliver([make_message(1, "A", 0)])
    os.utime(
        write_parquet_file(
            harness.inbox / "old.parquet", "line_feed", [make_message(2, "A", 0)]
        ),
        (1, 1),
    )
    harness.deliver([])
    assert intake.read_landed_messages(spark, target).count() == 2


def test_starting_a_job_preserves_session_config(spark, target):
    original_conf = spark.conf.getAll
    FileStreamHarness(spark, intake.start_message_landing, target).deliver(
        [make_message(1, "A", 0)]
    )
    assert spark.conf.getAll == original_conf


def test_salted_join_matches_broadcast_join(spark):
    skewed_df = spark.range(3000).withColumn("key", greatest(col("id") % 30, lit(10)))
    lookup_df = spark.range(20).toDF("key")
    salted_df = join_stored(skewed_df, lookup_df, "key", broadcast_bytes=0)
    assert to_multiset(salted_df) == to_multiset(
        join_stored(skewed_df, lookup_df, "key")
    )
    assert "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()
