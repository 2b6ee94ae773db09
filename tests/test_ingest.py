"""Tests for ingest jobs across restarts, failures, replays and newly arriving data."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tests.support import (
    assert_same_rows,
    at,
    make_progress_record,
    write_file_atomically,
    executed_plans,
    delete_last_commit,
    create_df,
    make_message,
    payload,
    get_pushed_filters,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream.operators.codec import parse_fields
from tillstream.operators.progress import offset_gaps
from tillstream.operators.synthetic import SalesGenerator
from tillstream.plans.ingest.queries import stream_rate_limit
from tillstream.schema import (
    FIELDS,
    SALE_WITH_POSITION_SCHEMA,
    PROGRESS_SCHEMA,
    SALE_SCHEMA,
)
from tillstream.sources.stores import FolderStore
from tillstream.sources.topics import FolderTopic
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming import backlog, ingest
from tillstream.streaming.feed import publish_and_ingest, publish_synthetic_sales
from tillstream.streaming.runner import await_termination


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def store(tmp_path):
    return FolderStore(str(tmp_path / "store"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def make_messages(offsets, partition=0):
    return [
        make_message(offset, payload(transactionId=f"t{offset}"), partition=partition)
        for offset in offsets
    ]


def test_restarts_do_not_lose_or_duplicate_rows(spark, topic, store, checkpoint):
    def ingest_and_count():
        await_termination(ingest.start_ingest(topic.stream(spark), store, checkpoint))
        return store.read(spark, SALE_SCHEMA).count()

    write_file_atomically(topic.path, make_messages(range(10)))
    assert [ingest_and_count(), ingest_and_count()] == [10, 10]
    write_file_atomically(topic.path, make_messages(range(10, 15)))
    assert ingest_and_count() == 15
    delete_last_commit(checkpoint)
    assert ingest_and_count() == 15


def test_follow_mode_stores_late_and_duplicate_sales(spark, topic, store, checkpoint):
    write_file_atomically(topic.path, [make_message(0, payload())])
    query = ingest.start_ingest(topic.stream(spark), store, checkpoint, follow=True)
    query.processAllAvailable()
    write_file_atomically(
        topic.path,
        [
            make_message(1, payload()),
            make_message(2, payload(transactionDate=at(days=-45))),
        ],
    )
    # Wait twice: the first call may return based on a file listing taken before the write.
    query.processAllAvailable()
    query.processAllAvailable()
    assert query.isActive
    await_termination(query, timeout_seconds=0.1)
    assert not query.isActive
    assert collect_sorted_tuples(store.read(spark, SALE_SCHEMA), "transactionDate") == [
        (at(days=-45),),
        (at(),),
        (at(),),
    ]


def test_ingests_new_file_with_old_modification_time(spark, topic, store, checkpoint):
    for offset, name in enumerate(["recent", "restored"]):
        write_file_atomically(f"{topic.path}/{name}", make_messages([offset]))
        for restored_file in Path(topic.path).glob("restored/*"):
            os.utime(restored_file, (10**9, 10**9))
        await_termination(
            ingest.start_ingest(
                FolderTopic(f"{topic.path}/*").stream(spark), store, checkpoint
            )
        )
    assert store.read(spark, SALE_SCHEMA).count() == 2


def test_rejects_new_checkpoint_for_existing_store(spark, topic, store, checkpoint):
    write_file_atomically(topic.path, make_messages(range(3)))
    await_termination(ingest.start_ingest(topic.stream(spark), store, checkpoint))
    with pytest.raises(ValueError, match="checkpoint"):
        ingest.start_ingest(topic.stream(spark), store, f"{checkpoint}-new")


def test_resume_starts_from_last_committed_offsets_and_survives_restart(
    spark, topic, store, checkpoint
):
    progress_records = [
        make_progress_record(1, 2),
        make_progress_record(2, 4),
        make_progress_record(3, 6, None),
        make_progress_record(3, 2, None, partition=1),
    ]
    write_file_atomically(
        topic.path, make_messages(range(6)) + make_messages(range(2), partition=1)
    )
    await_termination(
        ingest.start_resumed_ingest(
            topic,
            create_df(spark, progress_records, PROGRESS_SCHEMA),
            store,
            checkpoint,
        )
    )
    write_file_atomically(
        topic.path, make_messages([6]) + make_messages([0], partition=2)
    )
    with executed_plans(spark) as plans:
        await_termination(
            ingest.start_resumed_ingest(
                topic,
                create_df(spark, [make_progress_record(9, 99)], PROGRESS_SCHEMA),
                store,
                checkpoint,
            )
        )
    assert "GreaterThanOrEqual(offset,4)" in get_pushed_filters(plans)
    stored_offsets = collect_sorted_tuples(
        store.read(spark, SALE_WITH_POSITION_SCHEMA), "partition", "offset"
    )
    assert stored_offsets == [(0, 4), (0, 5), (0, 6), (1, 0), (1, 1), (2, 0)]


def test_resume_skips_files_before_starting_offsets(spark, topic, store, checkpoint):
    for offsets in (range(50), range(50, 60)):
        write_file_atomically(
            topic.path, make_messages(offsets) + make_messages(offsets, partition=1)
        )
    progress_df = create_df(
        spark,
        [make_progress_record(1, 50), make_progress_record(1, 55, partition=1)],
        PROGRESS_SCHEMA,
    )
    query = ingest.start_resumed_ingest(topic, progress_df, store, checkpoint)
    await_termination(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 20
    assert store.read(spark, SALE_SCHEMA).count() == 15


def test_replay_upserts_existing_messages_and_inserts_new_ones(
    spark, topic, store, checkpoint
):
    table = VersionedTable(spark, store.path, keys=["_id"])
    write_file_atomically(
        topic.path, [make_message(0, payload()), make_message(1, payload())]
    )
    await_termination(
        ingest.start_upsert_ingest(topic.stream(spark), table, checkpoint)
    )
    write_file_atomically(topic.path, [make_message(2**33, None)])
    for replay in ("first", "second"):
        await_termination(
            ingest.start_upsert_ingest(
                topic.stream(spark), table, f"{checkpoint}-{replay}"
            )
        )
    stored_ids = dict(collect_sorted_tuples(table.read(), "_id", "transactionId"))
    assert stored_ids == {
        "sales:0:0": "t1",
        "sales:0:1": "t1",
        "sales:0:8589934592": None,
    }
    assert table.read().count() == 3
    assert spark.read.parquet(f"{store.path}/0*").count() == 3


def test_deduplication_state_holds_only_one_digest_per_sale_with_id(
    spark, topic, store, checkpoint
):
    payloads = [
        payload(productPrice=0.0),
        payload(productPrice=-0.0),
        payload(),
        payload(transactionId=None),
        "{",
    ]
    write_file_atomically(
        topic.path,
        [make_message(offset, value) for offset, value in enumerate(payloads * 3)],
    )
    table = VersionedTable(spark, store.path)
    await_termination(
        ingest.start_deduplicated_ingest(topic.stream(spark), table, checkpoint)
    )
    assert table.read().count() == 2 + 6
    state_df = spark.read.format("statestore").load(checkpoint)
    assert [
        [len(field) for field in key] for key in state_df.select("key.*").collect()
    ] == [[32], [32]]


def test_retry_after_quarantine_write_failure_does_not_duplicate_rows(
    spark, topic, store, checkpoint, tmp_path
):
    class UnreachableTable(VersionedTable):
        def append(self, df, label=""):
            raise OSError("the quarantine is unreachable")

    valid_table = VersionedTable(spark, store.path)
    quarantine_table = VersionedTable(spark, str(tmp_path / "quarantine"))
    # The second payload is deliberately invalid UTF-8.
    write_file_atomically(
        topic.path, [make_message(0, payload()), make_message(1, b"\xff{", key=b"\xfe")]
    )
    unreachable_table = UnreachableTable(spark, quarantine_table.path)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        await_termination(
            ingest.start_validated_ingest(
                topic.stream(spark), valid_table, unreachable_table, checkpoint
            )
        )
    await_termination(
        ingest.start_validated_ingest(
            topic.stream(spark), valid_table, quarantine_table, checkpoint
        )
    )
    assert collect_sorted_tuples(valid_table.read(), "offset", "revenue") == [
        (0, 19.99 * 3)
    ]
    assert collect_sorted_tuples(
        quarantine_table.read(), "offset", "key", "value", "reason"
    ) == [(1, b"\xfe", b"\xff{", "malformed")]


def assert_bounded_and_in_order(stored_df, max_batch_size):
    rows = collect_sorted_tuples(stored_df, "topic", "partition", "offset", "batch_id")
    assert max(Counter(row[3] for row in rows).values()) <= max_batch_size
    assert all(
        previous[3] <= current[3]
        for previous, current in zip(rows, rows[1:])
        if previous[:2] == current[:2]
    )


def test_rate_limited_ingest_processes_only_new_messages_on_restart(
    spark, topic, store, checkpoint
):
    table = VersionedTable(spark, store.path)
    batch_log = VersionedTable(spark, f"{checkpoint}/log")
    for offsets in ([0, 1, 10**12], [10**12 + 1, 10**13]):
        write_file_atomically(topic.path, make_messages(offsets))
        rate_limited_stream = backlog.read_rate_limited_stream(
            spark, topic, 2, checkpoint
        )
        await_termination(
            backlog.start_rate_limited_ingest(
                rate_limited_stream, table, batch_log, checkpoint
            )
        )
        delete_last_commit(checkpoint)
    assert_bounded_and_in_order(table.read(), 2)
    assert (
        table.read().count() == batch_log.read().agg(F.sum("messages")).first()[0] == 5
    )


class FailsOnThirdBatch(FolderTopic):
    def sink(self, messages_df, checkpoint, sequence):
        batch_check = assert_true(col("batch_index") < 2, "the topic is down").isNull()
        return super().sink(messages_df.filter(batch_check), checkpoint, sequence)


def test_feed_publishes_exactly_once_despite_failure(spark, topic, checkpoint):
    feed_options = {"rows": 14, "rate": 4, "interval": timedelta(0)}
    with pytest.raises(StreamingQueryException, match="the topic is down"):
        publish_synthetic_sales(
            spark, FailsOnThirdBatch(topic.path), checkpoint, **feed_options
        )
    assert topic.read(spark).count() == 8
    publish_synthetic_sales(spark, topic, checkpoint, **feed_options)
    publish_synthetic_sales(spark, topic, checkpoint, **feed_options)
    with pytest.raises(ValueError, match="another bound"):
        publish_synthetic_sales(spark, topic, checkpoint, **feed_options | {"rows": 30})

    published_df = spark.read.parquet(topic.path)
    assert collect_sorted_tuples(published_df, "row_id", "batch_index") == [
        (row_id, row_id // 4) for row_id in range(14)
    ]
    assert_same_rows(
        collect_dicts(parse_fields(published_df, FIELDS, ["row_id"])),
        collect_dicts(SalesGenerator().table(spark, 14)),
    )
    assert len(list(Path(checkpoint).glob("*/offsets/[0-9]*"))) == 4
    assert offset_gaps(published_df).isEmpty()


def test_live_feed_preserves_start_time_after_failure(spark, topic, store, checkpoint):
    started_at = datetime.now(UTC)
    feed_options = {"rows": 14, "rate": 4, "interval": timedelta(0)}
    with pytest.raises(StreamingQueryException, match="the topic is down"):
        publish_and_ingest(
            spark, FailsOnThirdBatch(topic.path), store, checkpoint, **feed_options
        )
    failed_at = datetime.now(UTC)
    run_start = publish_and_ingest(spark, topic, store, checkpoint, **feed_options)
    assert started_at <= run_start <= failed_at and not spark.streams.active
    expected_df = SalesGenerator(
        start=run_start - timedelta(days=7), end=run_start
    ).table(spark, 14)
    assert collect_sorted_tuples(
        store.read(spark, SALE_SCHEMA), *FIELDS
    ) == collect_sorted_tuples(expected_df, *FIELDS)
