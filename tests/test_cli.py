"""End-to-end CLI tests, from data generation to reports."""

import pytest

from tests.support import (
    at,
    make_progress_record,
    write_file_atomically,
    make_message,
    payload,
    make_receipt,
    sale,
    collect_sorted_tuples,
)
from tillstream.cli import main
from tillstream.plans.catalog import get_named_queries
from tillstream.schema import PROGRESS_SCHEMA, RECEIPT_SCHEMA, TRANSACTION_SCHEMA
from tillstream.sources.versioned import VersionedTable


@pytest.fixture
def tillstream(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` in the command to `tmp_path` and returns the captured stdout."""

    def run(command, *extra_args):
        main(
            [
                *(arg.replace("~", str(tmp_path)) for arg in command.split()),
                *extra_args,
            ],
            spark,
        )
        return capsys.readouterr().out

    return run


@pytest.fixture
def topic(tmp_path):
    write_file_atomically(
        tmp_path / "topic",
        [
            make_message(0, payload()),
            make_message(1, "{"),
            make_message(2, payload(transactionId="t2")),
        ],
    )


def test_generate_publish_ingest_and_query(tillstream):
    tillstream(
        "generate --rows 50 --seed 1 --start 2024-01-01 --end 2024-01-02 --target ~/sales --format json"
    )
    output = tillstream(
        "publish --source ~/sales --format json --target ~/t --topic shop"
    )
    assert output == "delivered 50 messages to shop\n"
    tillstream("ingest --source ~/t --target ~/store --checkpoint ~/checkpoint --once")
    query = (
        "SELECT count(*) AS sales FROM sales WHERE revenue >= 10 AND currency <> :other"
    )
    assert "|   50|" in tillstream("sql --source ~/store --parameter other=EUR", query)
    assert "Headline totals" in tillstream("dashboard --source ~/store --show 500")
    assert "2024-01-01" in tillstream("export --source ~/store --target ~/by_month")


def test_feed_and_flow_produce_same_sales(spark, tillstream, tmp_path):
    tillstream(
        "feed --rows 9 --rate 5 --interval 0.5 --target ~/fed --checkpoint ~/feeding"
    )
    tillstream("ingest --source ~/fed --target ~/sales --checkpoint ~/ingesting --once")
    tillstream(
        "flow --source ~/sales --via ~/again --target ~/store --checkpoint ~/flowing --save ~/report"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/store")
    ) == collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/sales"))
    assert (
        sum(
            count
            for (count,) in collect_sorted_tuples(
                spark.read.parquet(f"{tmp_path}/report"), "transactions"
            )
        )
        == 9
    )


def test_live_feed_stores_recent_sales_and_publish_logs_receipts(tillstream):
    tillstream(
        "live-feed --rows 6 --rate 3 --interval 0 --look-back 0.5 --via ~/fed --target ~/sales --checkpoint ~/c"
    )
    recent_sales_sql = "SELECT count(*) AS sales FROM sales WHERE transactionDate BETWEEN now() - INTERVAL 13 HOURS AND now()"
    assert "|    6|" in tillstream("sql --source ~/sales", recent_sales_sql)
    assert "6 confirmed, 0 lost, 0 unconfirmed" in tillstream(
        "publish --source ~/sales --target ~/t --receipts ~/log"
    )


@pytest.mark.usefixtures("topic")
def test_compacts_ingested_table(tillstream, tmp_path):
    for offset in (3, 4):
        write_file_atomically(tmp_path / "topic", [make_message(offset, payload())])
        tillstream(
            "upsert --once --source ~/topic --target ~/table --checkpoint ~/checkpoint"
        )
    assert (
        tillstream("compact --target ~/table --file-rows 100")
        == "compacted 3 files into 1\n"
    )


@pytest.mark.usefixtures("topic")
@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("upsert --once", 3),
        ("deduplicate --once", 3),
        ("validate --once --quarantine ~/bad", 2),
        ("catch-up --max-per-batch 2", 3),
    ],
)
def test_ingests_into_tables(spark, tillstream, tmp_path, command, rows):
    tillstream(f"{command} --source ~/topic --target ~/table --checkpoint ~/checkpoint")
    assert VersionedTable(spark, f"{tmp_path}/table").read().count() == rows


@pytest.mark.usefixtures("topic")
def test_resume_and_backfill(spark, tillstream, tmp_path):
    write_file_atomically(
        tmp_path / "log", [make_progress_record(0, 2)], PROGRESS_SCHEMA
    )
    tillstream(
        "resume --source ~/topic --progress ~/log --target ~/store --checkpoint ~/checkpoint --once"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/store"), "transactionId"
    ) == [("t2",)]
    assert "t2" in tillstream(
        "backfill --source ~/topic --first-day 2024-07-02 --end-day 2024-07-03 --target ~/days"
    )


@pytest.mark.usefixtures("topic")
def test_live_tables(tillstream, tmp_path):
    write_file_atomically(
        tmp_path / "receipts", [make_receipt(0, at(seconds=7.25))], RECEIPT_SCHEMA
    )
    write_file_atomically(
        tmp_path / "history", [sale(productPrice=5.0)], TRANSACTION_SCHEMA
    )
    assert "119.94" in tillstream(
        "live hourly_revenue --source ~/topic --target ~/hours --once"
    )
    assert "7.25" in tillstream(
        "live receipt_matches --source ~/topic --against ~/receipts --target ~/matches --once"
    )
    assert "high" in tillstream(
        "live price_checks --source ~/topic --against ~/history --target ~/checks --once"
    )


def test_lists_and_runs_named_queries(tillstream, tiny_dir):
    assert [line.split()[0] for line in tillstream("list").splitlines()] == list(
        get_named_queries()
    )
    assert "rolled_up" in tillstream(
        "run revenue_cube --output ~/cube --data", tiny_dir
    )


@pytest.mark.parametrize(
    ("command", "hint"),
    [
        ("run sales_summary --data ~ --output ~", "--save"),
        ("generate --rows 1 --target mongodb:shop", "DATABASE."),
    ],
)
def test_invalid_arguments_exit_with_hint(tillstream, capsys, command, hint):
    with pytest.raises(SystemExit, match="2"):
        tillstream(command)
    assert hint in capsys.readouterr().err
