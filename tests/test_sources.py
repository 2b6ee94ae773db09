"""Test versioned tables, topics, stores and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, md5
from pyspark.sql.types import BooleanType, LongType, StringType

from tests.support import create_df, sale, collect_sorted_tuples
from tillstream.batch.publish import publish
from tillstream.schema import SALE_SCHEMA, TRANSACTION_SCHEMA, build_struct_type
from tillstream.session import scoped_settings
from tillstream.sources.stores import FolderStore
from tillstream.sources.topics import FolderTopic
from tillstream.sources.versioned import VersionedTable
from tillstream.sources.workspace import materialize, create_scratch_folder
from tillstream.streaming.ingest import start_ingest
from tillstream.streaming.runner import await_termination

ROW_SCHEMA = build_struct_type(key=StringType(), value=LongType(), gone=BooleanType())


def changes(spark, values):
    """Build a DataFrame of change records from a mapping, where a None value marks the key for deletion."""
    return create_df(
        spark,
        [
            {"key": key, "value": value, "gone": value is None}
            for key, value in values.items()
        ],
        ROW_SCHEMA,
    )


@pytest.mark.parametrize("compact_every", [2, 100])
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, compact_every):
    table, expected = VersionedTable(spark, str(tmp_path), ["key"], compact_every), {}
    batches = [
        {"a": 1, None: 2, "z": None},
        {"a": 3, "b": 4},
        {None: 5, "b": None},
        {},
        {"b": 6, None: None},
    ]
    for batch_index, batch in enumerate(batches):
        table.upsert(changes(spark, batch), f"step-{batch_index}", delete_when="gone")
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert sorted(collect_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert table.last_label() == f"step-{batch_index}"
    assert bool(table.superseded_folders()) == (compact_every == 2)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    snapshot_df = table.replace(spark.range(3))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "the disk is full").isNull()
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="the disk is full"):
            write(failing_df)
        assert table.read().count() == 3
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)


def test_append_is_skipped_when_label_is_already_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for label in ("first", "first", "second", "", ""):
        assert table.append(spark.range(2), label).count() == 2
    assert table.read().count() == 8


def test_small_writes_are_compacted_without_listing_earlier_versions(
    spark, tmp_path, monkeypatch
):
    append_table, keyed_table = (
        VersionedTable(spark, f"{tmp_path}/{len(keys)}", keys, compact_every=3)
        for keys in ([], ["key"])
    )
    append_table.append(spark.range(1), "0")
    keyed_table.upsert(
        spark.range(20_000).select(
            md5(col("id").cast("string")).alias("key"), col("id").alias("value")
        )
    )
    with monkeypatch.context() as patched:
        patched.setattr("tillstream.sources.files.find", None)
        for i in range(1, 8):
            for _ in range(2):
                assert collect_sorted_tuples(
                    append_table.append(spark.range(i, i + 1), str(i))
                ) == [(i,)]
            keyed_table.upsert(
                changes(spark, {"a": i, "b": i if i % 3 == 0 else None}),
                delete_when="gone",
            )
        assert collect_sorted_tuples(append_table.read()) == [(i,) for i in range(8)]
        assert collect_sorted_tuples(keyed_table.read().filter("length(key) = 1")) == [
            ("a", 7)
        ]
    for table in (append_table, keyed_table):
        active_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
        assert len(active_dirs) <= 3 and active_dirs.isdisjoint(
            Path(path).name for path in table.superseded_folders()
        )


def test_corrupt_version_hint_falls_back_to_listing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(2))
        # Deliberately corrupt the version hint file.
        (tmp_path / "_latest").write_text("?")
    assert table.read().count() == 4


def test_reading_upserted_table_requires_key_columns(spark, tmp_path):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(2))
    with pytest.raises(ValueError, match="keys"):
        VersionedTable(spark, str(tmp_path)).read()


def test_reading_missing_table_requires_fallback_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "missing"))
    assert not table.exists()
    assert table.read(if_unwritten=ROW_SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_folder_topic_partitions_by_key_with_contiguous_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), partitions=3)
    sales_df = create_df(
        spark, [sale(transactionId=f"t{i}") for i in range(20)], TRANSACTION_SCHEMA
    )
    assert publish(sales_df, topic) == 20
    initial_positions = collect_sorted_tuples(topic.read(spark), "partition", "offset")
    assert publish(sales_df, topic) == 20
    assert publish(sales_df.filter("false"), topic) == 0
    sizes = sorted(Counter(partition for partition, _ in initial_positions).items())
    for publish_count, positions in enumerate(
        [
            initial_positions,
            collect_sorted_tuples(topic.read(spark), "partition", "offset"),
        ],
        start=1,
    ):
        assert positions == [
            (partition, offset)
            for partition, size in sizes
            for offset in range(publish_count * size)
        ]
    assert len(set(collect_sorted_tuples(topic.read(spark), "key", "partition"))) == 20


def test_batch_and_stream_output_cannot_share_a_folder(spark, tmp_path):
    sales_df = create_df(spark, [sale()], TRANSACTION_SCHEMA)
    topic = FolderTopic(str(tmp_path / "topic"))
    stream_store = FolderStore(str(tmp_path / "streamed"))
    batch_store = FolderStore(str(tmp_path / "batched"))
    publish(sales_df, topic)
    await_termination(
        start_ingest(topic.stream(spark), stream_store, str(tmp_path / "first"))
    )
    batch_store.append(stream_store.read(spark, SALE_SCHEMA))
    with pytest.raises(ValueError, match="cannot take batch writes"):
        stream_store.append(sales_df)
    with pytest.raises(ValueError, match="holds batch output"):
        start_ingest(topic.stream(spark), batch_store, str(tmp_path / "second"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(stub_spark)


def test_scoped_settings_are_restored_on_exit(spark):
    with scoped_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "9"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
