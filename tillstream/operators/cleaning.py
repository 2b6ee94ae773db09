"""Deduplication, change handling, standardization and profiling for the append-only store."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    lower,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, TimestampType

from tillstream.functions.text import (
    ascii_upper,
    normalize_nfc,
    normalize_nfd,
    normalize_whitespace,
    decode_utf8,
)
from tillstream.functions.times import to_seconds
from tillstream.operators.codec import parse_fields, with_revenue
from tillstream.operators.joins import with_group_aggregates
from tillstream.schema import FIELD_TYPES, FIELDS, POSITION_COLUMNS

DETAIL_FIELDS = tuple(name for name in FIELDS if name != "transactionId")
PUBLISH_ORDER = ("timestamp", *POSITION_COLUMNS)
_CASE_RULES = {
    "productName": lower,
    "productCategory": lower,
    "productBrand": lower,
    "currency": ascii_upper,
    "paymentMethod": lower,
}


def get_latest_documents(
    documents: DataFrame, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Return the last-written document's `fields` and the `copies` count per non-null transaction id."""
    return _get_latest_per_id(documents, col("_id"), fields)


def with_copies(documents: DataFrame) -> DataFrame:
    """Add each transaction's document count (`copies`) and latest document id (`kept_id`).

    A document without a transaction id is treated as unique.
    """
    aggregates = {"kept_id": F.max("_id"), "copies": count("*")}
    annotated = with_group_aggregates(
        documents, "transactionId", {(): aggregates}, spread_by="_id"
    )
    return annotated.withColumns(
        {"kept_id": coalesce("kept_id", "_id"), "copies": coalesce("copies", lit(1))}
    )


def split_duplicates(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into the latest per transaction (with `copies`) and superseded duplicates (with `kept_id`)."""
    annotated = with_copies(with_revenue(documents))
    columns = ["_id", *FIELDS, "revenue"]
    is_latest = col("_id") == col("kept_id")
    return annotated.filter(is_latest).select(*columns, "copies"), annotated.filter(
        ~is_latest
    ).select(*columns, "kept_id")


def parse_change_events(messages: DataFrame) -> DataFrame:
    """Parse messages into upsert and delete (`withdrawn`) events, with their timestamp and position.

    A tombstone (null value) deletes the id in its key. Messages with no transaction id are dropped.
    """
    is_tombstone = col("value").isNull()
    flagged = messages.withColumns(
        {
            "withdrawn": is_tombstone,
            "withdrawn_id": when(is_tombstone, decode_utf8(col("key"))),
        }
    )
    changes = parse_fields(flagged, keep=[*PUBLISH_ORDER, "withdrawn", "withdrawn_id"])
    changes = changes.withColumn(
        "transactionId", coalesce("transactionId", "withdrawn_id")
    )
    return changes.filter(col("transactionId").isNotNull()).drop("withdrawn_id")


def get_latest_changes(messages: DataFrame) -> DataFrame:
    """Return the latest change event per transaction id, with its timestamp and position as `published`."""
    changes = parse_change_events(messages).withColumn(
        "published", struct(*PUBLISH_ORDER)
    )
    return _get_latest_per_id(
        changes, col("published"), [*DETAIL_FIELDS, "withdrawn", "published"]
    ).drop("copies")


def reconcile_with_topic(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare the latest message with the latest stored document for each transaction id.

    `status` is "topic_only", "store_only", "same" or "changed"; `changed_fields` lists the fields that differ.
    """
    published = _get_latest_per_id(
        parse_fields(messages, keep=PUBLISH_ORDER),
        struct(*PUBLISH_ORDER),
        DETAIL_FIELDS,
    )
    joined = published.alias("published").join(
        get_latest_documents(documents).alias("stored"), "transactionId", "full"
    )
    changed_fields = concat_ws(
        ",",
        *[
            when(~col(f"published.{name}").eqNullSafe(col(f"stored.{name}")), name)
            for name in DETAIL_FIELDS
        ],
    )
    compared = joined.select(
        "transactionId",
        zeroifnull("published.copies").alias("messages"),
        zeroifnull("stored.copies").alias("documents"),
        changed_fields.alias("differing"),
    )
    status = (
        when(col("documents") == 0, "topic_only")
        .when(col("messages") == 0, "store_only")
        .when(col("differing") == "", "same")
        .otherwise("changed")
    )
    status_columns = {
        "status": status,
        "changed_fields": when(status == "changed", col("differing")),
    }
    return compared.withColumns(status_columns).drop("differing")


def standardize(sales: DataFrame) -> DataFrame:
    """Normalize dimension values, and add `revenue` and a `changed` flag.

    Collapses whitespace, uppercases currencies, lowercases the other values, normalizes to NFC and
    converts empty strings to null. Case conversion runs on the NFD form, so composed and decomposed
    accents give the same result. The operation is idempotent.
    """
    whitespace_normalized = {
        f"_{name}": normalize_whitespace(col(name)) for name in _CASE_RULES
    }
    case_normalized = {
        f"_{name}": convert_case(normalize_nfd(col(f"_{name}")))
        for name, convert_case in _CASE_RULES.items()
    }
    nfc_normalized = {
        name: when(col(name) != "", normalize_nfc(col(name)))
        for name in case_normalized
    }
    standardized = {name: col(f"_{name}") for name in _CASE_RULES}
    is_changed = reduce(
        or_, [~value.eqNullSafe(col(name)) for name, value in standardized.items()]
    )
    staged = (
        with_revenue(sales)
        .withColumns(whitespace_normalized)
        .withColumns(case_normalized)
        .withColumns(nfc_normalized)
    )
    return staged.withColumns({**standardized, "changed": is_changed}).drop(
        *case_normalized
    )


def profile(sales: DataFrame) -> DataFrame:
    """Profile each field: null count, exact distinct count, top value frequency, max length and numeric range."""
    unpivoted = inline(array(*[_to_profile_struct(name) for name in FIELDS]))
    value_counts = (
        sales.select(unpivoted)
        .groupBy("column_name", "text", "number", "micros")
        .agg(count("*").alias("rows"))
    )
    # Ensure every field has an output row, even when the table is empty.
    placeholder_rows = (
        sales.sparkSession.tvf.explode(lit(list(FIELDS)))
        .toDF("column_name")
        .withColumn("rows", lit(0))
    )
    number = coalesce("number", to_seconds(col("micros")))
    is_null = col("text").isNull() & number.isNull()
    finite_number = when(F.abs(number) < float("inf"), number)
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows"))).alias("nulls"),
            count_if(~is_null).alias("distinct_values"),
            F.max(when(is_null, 0).otherwise(col("rows"))).alias("top_count"),
            F.max(length("text")).alias("max_length"),
            F.min(finite_number).alias("min_value"),
            F.max(finite_number).alias("max_value"),
        )
    )


def _to_profile_struct(name: str) -> Column:
    """Wrap a column in a struct with a common schema, using the field that holds its type losslessly."""
    field_type = FIELD_TYPES[name]
    null_value = lit(None)
    is_string = field_type == StringType()
    is_timestamp = field_type == TimestampType()
    return struct(
        lit(name).alias("column_name"),
        (col(name) if is_string else null_value).cast("string").alias("text"),
        (null_value if is_string or is_timestamp else col(name))
        .cast(DoubleType())
        .alias("number"),
        (unix_micros(name) if is_timestamp else null_value)
        .cast("long")
        .alias("micros"),
    )


def _get_latest_per_id(
    df: DataFrame, order_by: Column, fields: Sequence[str]
) -> DataFrame:
    # Unlike a window function, partial aggregation reduces duplicate ids in each task before the shuffle.
    return (
        df.filter(col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(
            max_by(struct(*fields), order_by).alias("latest"),
            count("*").alias("copies"),
        )
        .select("transactionId", "latest.*", "copies")
    )
