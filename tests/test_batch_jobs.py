"""Tests for table maintenance batch jobs under reruns, incremental loads and failures."""

from collections import Counter
from datetime import date
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    write_file_atomically,
    documents,
    executed_plans,
    create_df,
    make_message,
    payload,
    get_pushed_filters,
    read_table,
    collect_dicts,
    sale,
    collect_sorted_tuples,
)
from tillstream.batch.backfill import backfill
from tillstream.batch.compaction import compact_by_sale_time, with_data_file
from tillstream.batch.current import CurrentSales
from tillstream.batch.publish import (
    publish,
    publish_idempotently,
    publish_with_receipts,
)
from tillstream.batch.rollup import DailyRollup
from tillstream.operators.cleaning import split_duplicates
from tillstream.operators.delivery import audit_receipts
from tillstream.plans.publishing import queries as publishing
from tillstream.plans.reports.queries import scan_transactions
from tillstream.plans.upkeep import queries as upkeep
from tillstream.schema import MESSAGE_SCHEMA, RECEIPT_SCHEMA, TRANSACTION_SCHEMA
from tillstream.sources.daily import DailyTable
from tillstream.sources.dataset import stored_transactions
from tillstream.sources.stores import FolderStore
from tillstream.sources.topics import FolderTopic
from tillstream.sources.versioned import VersionedTable


def with_failing_payloads(messages_df):
    """Replace the `value` column with an expression that raises an error when evaluated."""
    error_expr = when(col("offset") >= 0, raise_error("lost the broker")).cast("binary")
    return messages_df.repartition(2).withColumn("value", error_expr)


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def create_messages_df(version, days):
        rows = [
            make_message(
                day, payload(transactionId=version), timestamp=at(days=day - 2)
            )
            for day in days
        ]
        return create_df(spark, rows, MESSAGE_SCHEMA)

    target = str(tmp_path / "table")
    backfill(
        create_messages_df("old", [1, 2, 3, 4]),
        date(2024, 7, 1),
        date(2024, 7, 5),
        target,
    )
    for _ in range(2):
        backfilled_df = backfill(
            create_messages_df("new", [1, 2, 4]),
            date(2024, 7, 2),
            date(2024, 7, 4),
            target,
        )
        assert collect_sorted_tuples(backfilled_df, "publish_day", "transactionId") == [
            (date(2024, 7, 2), "new")
        ]
    with pytest.raises(Exception, match="lost the broker"):
        backfill(
            with_failing_payloads(create_messages_df("failed", [1, 2])),
            date(2024, 7, 1),
            date(2024, 7, 5),
            target,
        )

    table = DailyTable(spark, target, "publish_day")
    assert collect_sorted_tuples(
        table.read(backfilled_df.schema), "offset", "transactionId"
    ) == [(1, "old"), (2, "new"), (4, "old")]
    assert [path.split("/")[-2][-2:] for path in table.superseded_folders()] == [
        "02",
        "02",
        "03",
    ]
    assert len(list((tmp_path / "table").glob("publish_day=*"))) == 4


def test_merge_applies_inserts_updates_and_deletes(spark, tmp_path):
    current = CurrentSales(spark, str(tmp_path))
    current.load(
        documents(
            spark,
            [
                sale(transactionId=name)
                for name in ("kept", "changed", "withdrawn", "restored")
            ],
        )
    )
    change_log = [
        make_message(
            0,
            payload(transactionId="changed", productQuantity=None),
            timestamp=at(seconds=1),
        ),
        make_message(1, payload(transactionId="changed", productQuantity=9)),
        make_message(2, None, key="withdrawn"),
        make_message(3, None, key="restored"),
        make_message(4, payload(transactionId="restored")),
        make_message(5, payload(transactionId="new"), key="kept"),
        make_message(6, "{}", key="kept"),
    ]
    with pytest.raises(Exception, match="lost the broker"):
        current.merge(
            with_failing_payloads(create_df(spark, change_log, MESSAGE_SCHEMA))
        )
    assert collect_sorted_tuples(current.read(), "origin") == [("kept",)] * 4

    current.merge(create_df(spark, change_log, MESSAGE_SCHEMA))
    merged_df = current.read()
    assert collect_sorted_tuples(
        merged_df, "transactionId", "productQuantity", "origin"
    ) == [
        ("changed", None, "updated"),
        ("kept", 3, "kept"),
        ("new", 3, "inserted"),
        ("restored", 3, "updated"),
    ]
    current.merge(create_df(spark, change_log, MESSAGE_SCHEMA))
    assert collect_sorted_tuples(current.read()) == collect_sorted_tuples(merged_df)


def test_merge_ignores_stale_out_of_order_messages(spark, tmp_path):
    current = CurrentSales(spark, str(tmp_path))
    current.load(documents(spark, [sale()]))
    current.merge(
        create_df(
            spark,
            [
                make_message(9, payload(productPrice=9.0)),
                make_message(8, None, key="t2"),
            ],
            MESSAGE_SCHEMA,
        )
    )
    stale_messages = [
        make_message(1, payload(productPrice=1.0)),
        make_message(2, payload(transactionId="t2")),
        make_message(3, None, key="t1"),
    ]
    current.merge(create_df(spark, stale_messages, MESSAGE_SCHEMA))
    assert collect_sorted_tuples(
        current.read(), "transactionId", "productPrice", "origin"
    ) == [("t1", 9.0, "updated")]


def test_rollup_counts_each_message_exactly_once(spark, tmp_path):
    def create_messages_df(*positions):
        rows = [
            make_message(offset, payload(), partition=partition)
            for partition, offset in positions
        ]
        return create_df(spark, rows, MESSAGE_SCHEMA)

    def refresh_totals(messages_df):
        rollup.refresh(messages_df)
        return collect_sorted_tuples(
            rollup.read(), "transactions", "added", "total_revenue"
        )

    rollup = DailyRollup(spark, str(tmp_path))
    rollup.load(documents(spark, [sale()]))
    assert (
        refresh_totals(create_messages_df((0, 5), (1, 0)))
        == refresh_totals(create_messages_df((0, 5), (1, 0)))
        == [(3, 2, 179.91)]
    )
    with pytest.raises(Exception, match="lost the broker"):
        rollup.refresh(with_failing_payloads(create_messages_df((0, 6))))
    assert refresh_totals(create_messages_df((0, 5), (0, 6))) == [(4, 3, 239.88)]
    assert refresh_totals(create_messages_df((1, 0), (2, 0))) == [(5, 4, 299.85)]


def test_rollup_pushes_down_offset_filters(spark, tmp_path):
    rollup = DailyRollup(spark, f"{tmp_path}/rollup")
    topic = FolderTopic(f"{tmp_path}/topic")
    rollup.load(documents(spark, []))
    for offset in (5, 8):
        write_file_atomically(topic.path, [make_message(offset, payload())])
        with executed_plans(spark) as plans:
            rollup.refresh(topic.read(spark))
    assert "GreaterThan(offset,5)" in get_pushed_filters(
        plans
    ) and "GreaterThanOrEqual(offset,8)" in get_pushed_filters(plans)
    with executed_plans(spark) as plans:
        rollup.refresh(topic.read(spark))
    assert len(plans) == 1 and "value:binary" not in plans[0]


def test_pipeline_does_not_republish_after_crash(
    spark, tiny_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("tillstream.batch.publish.start_ingest", None)
        publishing.publish_ingest_report(spark, tiny_dir, str(tmp_path))
    for _ in range(2):
        report_df = publishing.publish_ingest_report(spark, tiny_dir, str(tmp_path))
        assert_matches_sql(report_df, tiny_dir, "publishing/publish_ingest_report")


@pytest.mark.parametrize("delivered", [0, 2, 4])
def test_publish_retry_sends_only_undelivered_messages(
    spark, tmp_path, monkeypatch, delivered
):
    rows = [sale(), sale(transactionId=None), sale(), sale(transactionId="t2")]
    sales_df = create_df(spark, rows, TRANSACTION_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/topic")
    original_send = FolderTopic.send

    def send_then_fail(topic, messages_df):
        if delivered:
            original_send(topic, messages_df.limit(delivered))
        raise ConnectionError

    # A new state directory starts a separate publish of the same sales, which must not count the first one's messages.
    for state_dir in (f"{tmp_path}/first", f"{tmp_path}/second"):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(FolderTopic, "send", send_then_fail)
            publish_idempotently(sales_df, topic, state_dir)
        publish_idempotently(sales_df, topic, state_dir)
    assert Counter(
        collect_sorted_tuples(topic.read(spark), col("key").cast("string"))
    ) == {("t1",): 4, ("t2",): 2, (None,): 2}


def test_publish_ignores_temporary_files_from_killed_job(spark, tmp_path):
    (tmp_path / "topic/_temporary/0").mkdir(parents=True)
    write_file_atomically(
        tmp_path / "topic/_temporary/0/task_202407010000_0001_m_000000",
        [make_message(0, payload())],
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    assert (
        publish(create_df(spark, [sale()], TRANSACTION_SCHEMA), topic)
        == topic.read(spark).count()
        == 1
    )


def test_each_pending_sale_gets_receipt_with_its_partition_and_offset(
    spark, awkward_dir
):
    receipts = collect_dicts(publishing.publish_delivery_log(spark, awkward_dir))
    get_sale_key = itemgetter("transactionId", "productId", "transactionDate")
    assert Counter(map(get_sale_key, receipts)) == Counter(
        map(get_sale_key, read_table(awkward_dir, "pending_transactions"))
    )
    assert all(
        row["message_key"] == row["transactionId"] and row["reported_at"]
        for row in receipts
    )
    partition_sizes = Counter(row["partition"] for row in receipts)
    assert {(row["partition"], row["offset"]) for row in receipts} == {
        (p, n) for p in partition_sizes for n in range(partition_sizes[p])
    }


def test_failed_sends_are_logged_and_audit_detects_discrepancies(spark, tmp_path):
    sales_df = create_df(spark, [sale(), sale(transactionId=None)], TRANSACTION_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/topic")
    receipt_store = FolderStore(f"{tmp_path}/log")
    (tmp_path / "taken/_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="output of a stream"):
        publish_with_receipts(sales_df, FolderTopic(f"{tmp_path}/taken"), receipt_store)
    failures = collect_sorted_tuples(
        receipt_store.read(spark, RECEIPT_SCHEMA),
        "message_key",
        "partition",
        "offset",
        col("error").contains("stream"),
    )
    assert failures == [(None, None, None, True), ("t1", None, None, True)]
    assert publish_with_receipts(sales_df, topic, receipt_store) == 2
    publish(sales_df, topic)
    retained_df = topic.read(spark).filter(col("key").isNull())
    assert collect_sorted_tuples(
        audit_receipts(receipt_store.read(spark, RECEIPT_SCHEMA), retained_df)
    ) == [(1, 1, 1)]


def test_compaction_writes_fewer_files_with_contiguous_time_ranges(
    spark, awkward_dir, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    stored_df = stored_transactions(spark, awkward_dir)
    table.append(stored_df.repartition(30))
    rows_per_file = stored_df.count() // 5
    for files_before in (30, 5):
        assert compact_by_sale_time(table, rows_per_file) == (files_before, 5)
        assert_same_rows(collect_dicts(table.read()), collect_dicts(stored_df))
    sorted_rows = collect_sorted_tuples(
        with_data_file(table.read()), "transactionDate", "_id", "data_file"
    )
    run_lengths = [
        len(list(rows)) for _, rows in groupby(sorted_rows, key=lambda row: row[2])
    ]
    assert len(run_lengths) == 5 and max(run_lengths) <= 2 * rows_per_file


def test_compaction_with_data_loss_is_not_committed(spark, tmp_path):
    class LossyTable(VersionedTable):
        def replace(self, df, label="", **options):
            return super().replace(df.limit(1), label, **options)

    VersionedTable(spark, str(tmp_path)).append(documents(spark, [sale(), sale()]))
    with pytest.raises(RuntimeError, match="differ"):
        compact_by_sale_time(LossyTable(spark, str(tmp_path)), 100)
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2


def test_deduplication_accounts_for_every_document(spark, awkward_dir, tmp_path):
    stored_df = stored_transactions(spark, awkward_dir)
    deduplicated_df = upkeep.store_deduplicate(spark, awkward_dir, str(tmp_path))
    removed_df = VersionedTable(spark, f"{tmp_path}/removed").read()
    assert sorted(
        collect_sorted_tuples(deduplicated_df, "_id")
        + collect_sorted_tuples(removed_df, "_id")
    ) == collect_sorted_tuples(stored_df, "_id")
    assert set(collect_sorted_tuples(removed_df, "kept_id")) == set(
        collect_sorted_tuples(deduplicated_df.filter("copies > 1"), "_id")
    )
    assert split_duplicates(deduplicated_df.drop("copies"))[1].isEmpty()


def test_export_is_partitioned_by_month(spark, awkward_dir, tmp_path):
    exported_df = scan_transactions(spark, awkward_dir, str(tmp_path))
    assert (
        len(list(tmp_path.glob("by_month/*/sale_month=*")))
        == exported_df.select("sale_month").distinct().count()
    )
