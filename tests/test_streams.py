"""Streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import json
import os
import random
import uuid
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadmark.errors import TableError
from loadmark.functions.dates import utc
from loadmark.jobs import streams
from loadmark.jobs.inputs import MESSAGE_COLUMNS, input_path
from loadmark.jobs.sql import load_sql
from loadmark.ledger.store import Ledger
from loadmark.streaming.feed import file_feed
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    collect_row_multiset,
    retry_until_complete,
)

# Maps each streaming job to its source table.
STREAMS = {
    streams.stream_upsert_load: "tx_feed",
    streams.stream_dedupe_and_route: "tx_feed",
    streams.stream_quality_metrics: "tx_feed",
    streams.stream_fact_load: "share_trades",
    streams.stream_scd2_dim: "account_changes",
    streams.stream_hourly_volume: "tx_feed",
    streams.stream_sender_sessions: "tx_feed",
    streams.stream_sliding_revenue: "share_trades",
}


@pytest.fixture
def feed_of(spark, tmp_path):
    """Return a factory that writes Arrow tables to an inbox and streams one batch per table."""
    (inbox := tmp_path / "inbox").mkdir()

    def make_feed(schema, *batches):
        for batch in batches:
            file_number = len(list(inbox.iterdir())) + 1
            pq.write_table(batch, inbox / str(file_number))
            os.utime(inbox / str(file_number), (file_number, file_number))
        return file_feed(spark, str(inbox), schema, files_per_batch=1)

    return make_feed


def at_minute(minute):
    return utc(2025, 3, 1) + timedelta(minutes=minute)


def make_messages(*timings):
    """Build messages with the same sender and hash from (id, event minute, arrival minute)."""
    rows = [
        (
            message_id,
            at_minute(arrival_minute),
            event_minute and at_minute(event_minute),
            "h",
            "s",
            Decimal(1),
            "final",
        )
        for message_id, event_minute, arrival_minute in timings
    ]
    return make_arrow_table(MESSAGE_COLUMNS, rows)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_sql_with_out_of_order_input_and_crash_after_each_write(
    spark, awkward_dir, warehouse, tmp_path, stop_after_each_write, monkeypatch, job
):
    monkeypatch.setattr("loadmark.streaming.feed.SLICES", 1)
    source_dir = Path(input_path(tmp_path, STREAMS[job]))
    source_dir.mkdir()
    for table_path in Path(awkward_dir).iterdir():
        if table_path.name != source_dir.name:
            (tmp_path / table_path.name).symlink_to(table_path)
    rows = pq.read_table(input_path(awkward_dir, STREAMS[job]))
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))

    for file_numbers in [0], [1, 2, 3]:
        for file_number in file_numbers:
            pq.write_table(
                rows.take(shuffled_indices[file_number::4]),
                source_dir / f"{file_number}.parquet",
            )
        assert retry_until_complete(lambda: job(spark, str(tmp_path), warehouse)) >= 2
    assert_matches_sql(
        job(spark, str(tmp_path), warehouse), awkward_dir, load_sql(job.__name__)
    )


def test_stream_fails_after_checkpoint_loss(spark, warehouse, feed_of):
    first_feed = feed_of(MESSAGE_COLUMNS, make_messages((1, 1, 1)))
    streams.stream_quality_metrics(spark, "", warehouse, first_feed)
    (checkpoint,) = Path(warehouse.root).glob("_checkpoints/*/metadata")
    checkpoint.write_text(json.dumps({"id": str(uuid.uuid4())}))
    second_feed = feed_of(MESSAGE_COLUMNS, make_messages((2, 2, 2)))
    with pytest.raises(StreamingQueryException, match=TableError.__name__):
        streams.stream_quality_metrics(spark, "", warehouse, second_feed)


def test_batch_reads_only_affected_output_partitions(spark, warehouse, feed_of):
    def process_batch(*timings):
        feed = feed_of(MESSAGE_COLUMNS, make_messages(*timings))
        return streams.stream_dedupe_and_route(spark, "", warehouse, feed)

    minutes_per_week = 7 * 24 * 60
    process_batch(
        *((i, i * minutes_per_week, i * minutes_per_week) for i in range(1, 6))
    )
    files = sorted(Path(warehouse.root).glob("streams/messages_on_time/**/*.parquet"))[
        1:
    ]
    original_contents = [file.read_bytes() for file in files]
    for file in files:
        file.write_text("deliberately corrupted for this test")
    process_batch(
        (1, minutes_per_week, minutes_per_week),
        (9, 9 * minutes_per_week, 9 * minutes_per_week),
    )
    for file, content in zip(files, original_contents):
        file.write_bytes(content)
    assert len(files) == 4 and sorted(
        collect_row_multiset(process_batch(), "message_id").elements()
    ) == [(message_id,) for message_id in (1, 2, 3, 4, 5, 9)]


def test_late_message_merges_two_sessions(spark, warehouse, feed_of):
    def sessionize_batch(*timings):
        feed = feed_of(MESSAGE_COLUMNS, make_messages(*timings))
        sessions_df = streams.stream_sender_sessions(spark, "", warehouse, feed)
        return collect_row_multiset(
            sessions_df, "session_start", "session_end", "messages"
        )

    assert len(sessionize_batch((1, 10, 10), (2, 70, 70), (3, 101, 101))) == 3
    assert sessionize_batch((3, 101, 101), (4, 40, 200)) == to_multiset(
        (at_minute(10), at_minute(70), 3), (at_minute(101), at_minute(101), 1)
    )


def test_hourly_volume_includes_message_exactly_one_day_late(spark, warehouse, feed_of):
    minutes_per_day = 24 * 60
    batches = [
        make_messages((1, 59, 59), (2, 59 + minutes_per_day, 59 + minutes_per_day)),
        make_messages((2, 59 + minutes_per_day, 59 + minutes_per_day)),
        make_messages(
            (3, 59, 59 + minutes_per_day),
            (4, 58, 59 + minutes_per_day),
            (5, None, 59 + minutes_per_day),
        ),
    ]
    hourly_df = streams.stream_hourly_volume(
        spark, "", warehouse, feed_of(MESSAGE_COLUMNS, *batches)
    )
    assert collect_row_multiset(hourly_df, "window_start", "messages") == to_multiset(
        (at_minute(0), 2), (at_minute(minutes_per_day), 1)
    )
    excluded_df = warehouse.read(streams.HOURLY_VOLUME).filter("is_left_out")
    assert collect_row_multiset(excluded_df, "messages") == to_multiset((2,))


def test_continuous_feed_picks_up_new_files_while_running(warehouse, feed_of):
    seen_ids = []

    def process_batch(batch_df, batch_id):
        seen_ids.extend(collect_row_multiset(batch_df, "message_id"))
        if batch_id.number:
            raise Stopped(Stopped.__doc__)
        feed_of(MESSAGE_COLUMNS, make_messages((2, 2, 2)))

    feed = replace(
        feed_of(MESSAGE_COLUMNS, make_messages((1, 1, 1))), every="100 milliseconds"
    )
    with pytest.raises(StreamingQueryException, match=Stopped.__doc__):
        feed.run(warehouse, "test", process_batch)
    assert seen_ids == [(1,), (2,)]


def test_upsert_load_records_each_batch_in_ledger_and_deduplicates_rejects(
    spark, awkward_dir, warehouse, feed_of
):
    undated_message = 2, None, 5
    feed = feed_of(
        MESSAGE_COLUMNS,
        make_messages((1, 3, 4), undated_message),
        make_messages(undated_message),
    )
    streams.stream_upsert_load(spark, awkward_dir, warehouse, feed)
    assert collect_row_multiset(
        Ledger(warehouse).runs(), "num_of_records"
    ) == to_multiset((1,), (0,))
    assert collect_row_multiset(
        warehouse.read("streams.transaction_states_rejects"), "message_id"
    ) == to_multiset((2,))


def test_single_file_is_split_into_batches_in_arrival_order(spark, warehouse, tmp_path):
    shuffled_ids = random.Random(1).sample(range(30), 30)
    pq.write_table(
        make_messages(*((n, 1, n) for n in shuffled_ids)),
        file := f"{tmp_path}/feed.parquet",
    )
    batches = []
    feed = file_feed(spark, file, MESSAGE_COLUMNS, arrived="received_at")
    for _ in range(2):
        feed.run(
            warehouse,
            "test",
            lambda batch_df, _: batches.append(sorted(collect_row_multiset(batch_df))),
        )
    assert len(batches) == 3 and [row[0] for batch in batches for row in batch] == list(
        range(30)
    )
