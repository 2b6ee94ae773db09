"""Helpers for building test data and comparing results."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.plans.catalog import statement
from tillstream.schema import (
    DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    PROGRESS_SCHEMA,
    RECEIPT_SCHEMA,
    TRANSACTION_SCHEMA,
)

TABLE_SCHEMAS = {
    "stored_transactions": DOCUMENT_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "pending_transactions": TRANSACTION_SCHEMA,
    "delivery_receipts": RECEIPT_SCHEMA,
    "checkpoint_offsets": PROGRESS_SCHEMA,
}
NOON = datetime(2024, 7, 2, 12, tzinfo=UTC)


def at(**timedelta_kwargs):
    return NOON + timedelta(**timedelta_kwargs)


def sale(**changes):
    """Build a valid synthetic sale, with `changes` overriding the default fields."""
    return {
        "transactionId": "t1",
        "productId": "product1",
        "productName": "kettle",
        "productCategory": "home",
        "productPrice": 19.99,
        "productQuantity": 3,
        "productBrand": "acme",
        "currency": "USD",
        "customerId": "ann",
        "transactionDate": NOON,
        "paymentMethod": "credit_card",
    } | changes


def payload(**changes):
    return json.dumps(
        sale(**changes),
        default=lambda timestamp: timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f"),
    )


def make_message(offset, value, key=None, partition=0, topic="sales", timestamp=NOON):
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    position = {"topic": topic, "partition": partition, "offset": offset}
    return {
        "key": key,
        "value": value,
        **position,
        "timestamp": timestamp,
        "timestampType": 0,
    }


def make_receipt(offset, reported_at, error=None, key=None, partition=0, topic="sales"):
    position = {"topic": topic, "partition": partition, "offset": offset}
    return {"message_key": key, **position, "error": error, "reported_at": reported_at}


def make_progress_record(
    batch_id, end_offset, committed_at=NOON, partition=0, topic="sales"
):
    position = {"topic": topic, "partition": partition, "end_offset": end_offset}
    return {
        "batch_id": batch_id,
        **position,
        "started_at": NOON,
        "committed_at": committed_at,
    }


def with_ids(sales):
    return [{"_id": f"{index:024x}", **fields} for index, fields in enumerate(sales)]


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def documents(spark, sales):
    return create_df(spark, with_ids(sales), DOCUMENT_SCHEMA)


def messages(spark, payloads):
    return create_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def write_file_atomically(output_dir, rows, schema=MESSAGE_SCHEMA):
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    output_dir = Path(output_dir)
    output_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(rows, schema), output_dir / f".{filename}")
    (output_dir / f".{filename}").rename(output_dir / filename)


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = str(
        max(int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit())
    )
    for entry in commits_dir.iterdir():
        if entry.name.lstrip(".").partition(".")[0] == last_batch_id:
            entry.unlink()


def write_tables(data_dir, **tables):
    """Write the tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns) if columns else df)
        ),
        key=_sort_key,
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of each query run in the `with` block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        newest_first = store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    plans = []
    last_id = next((execution.executionId() for execution in iter_executions()), -1)
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in takewhile(lambda run: run.executionId() > last_id, iter_executions())
    ]


def get_pushed_filters(plans):
    return "\n".join(
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("PushedFilters")
    )


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. NaN equals NaN, and doubles are compared with a relative tolerance."""
    actual, expected = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query_name):
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, statement(query_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    """Return a key that compares exact values before doubles, so rounding error does not determine row order."""
    exact = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    doubles = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [isinstance(value, float) for value in row], exact, doubles
