"""Duplicate charge detection, return matching and their effect on revenue.

Documents are first deduplicated to the latest per transaction, so replays and corrections are
never mistaken for a second sale.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tillstream.functions.money import has_revenue, revenue_cents, to_amount
from tillstream.functions.times import micros, micros_between, to_seconds
from tillstream.operators.cleaning import get_latest_documents, with_copies
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import with_previous_row
from tillstream.operators.reports import with_sale_month
from tillstream.sources.workspace import materialize

_RETURN_MATCH_KEYS = ["customerId", "productId", "currency"]
_DUPLICATE_CHARGE_KEYS = [*_RETURN_MATCH_KEYS, "productPrice", "productQuantity"]
_CHARGE_COLUMNS = [*_DUPLICATE_CHARGE_KEYS, "transactionDate", "transactionId"]
_DUPLICATE_CHARGE_WINDOW = timedelta(seconds=60)


def double_charges(
    documents: DataFrame,
    max_gap: timedelta = _DUPLICATE_CHARGE_WINDOW,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return purchases that duplicate the previous one under a new transaction id within `max_gap`.

    Each row starts with the `keep` columns of the duplicate document.
    """
    return _find_duplicate_charges(_with_latest_flag(documents), max_gap, keep)


def _find_duplicate_charges(
    documents: DataFrame, max_gap: timedelta, keep: Sequence[str]
) -> DataFrame:
    """Compute `double_charges` for documents that already have an `is_latest` column."""
    purchases = documents.filter(
        col("is_latest") & (col("productQuantity") > 0)
    ).dropna(subset=_CHARGE_COLUMNS)
    # Duplicates are rare, so count by key hash to filter out unique purchases before sorting.
    fingerprint = xxhash64(*_DUPLICATE_CHARGE_KEYS).alias("fingerprint")
    purchases = purchases.select(*dict.fromkeys([*keep, *_CHARGE_COLUMNS]), fingerprint)
    duplicate_fingerprints = (
        purchases.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    candidates = materialize(
        look_up(purchases, duplicate_fingerprints, ["fingerprint"], "inner")
    )
    return (
        with_previous_row(
            candidates, _DUPLICATE_CHARGE_KEYS, ["transactionDate", "transactionId"]
        )
        .filter(_micros_since_previous() <= micros(max_gap))
        .select(
            *keep,
            "transactionId",
            "customerId",
            "transactionDate",
            col("previous.transactionId").alias("previous_id"),
            to_seconds(_micros_since_previous()).alias("gap_seconds"),
        )
    )


def match_returns(
    documents: DataFrame, max_gap: timedelta = timedelta(hours=720)
) -> DataFrame:
    """Match each return to the customer's latest purchase of that product, at most `max_gap` earlier.

    Timestamp ties resolve to the greatest transaction id. The purchase columns are null for
    unmatched returns. Returns and purchases are sorted together instead of being joined, which
    avoids generating every return-purchase pair.
    """
    quantity = col("productQuantity")
    is_return = col("is_return")
    latest = get_latest_documents(
        documents, [*_RETURN_MATCH_KEYS, "productQuantity", "transactionDate"]
    ).drop("copies")
    # Returns are rare, so this filters out most purchases before sorting, including all with a null join key.
    returned_keys = (
        documents.filter(quantity < 0)
        .groupBy(*_RETURN_MATCH_KEYS)
        .agg(lit(True).alias("ever_returned"))
    )
    flagged = look_up(
        latest.withColumn("is_return", quantity < 0), returned_keys, _RETURN_MATCH_KEYS
    )
    sales = materialize(
        flagged.filter(is_return | ((quantity > 0) & col("ever_returned")))
    )

    order_by = ["transactionDate", "is_return", "transactionId"]
    returns = with_previous_row(
        sales, _RETURN_MATCH_KEYS, order_by, ["productQuantity"], among=~is_return
    ).filter(is_return)
    matched_purchase = when(
        _micros_since_previous() <= micros(max_gap), col("previous")
    )
    return returns.select(
        "transactionId",
        "customerId",
        "productId",
        matched_purchase["transactionId"].alias("purchase_id"),
        matched_purchase["transactionDate"].alias("purchased_at"),
        (matched_purchase["productQuantity"] + quantity < 0).alias("exceeds_purchase"),
    )


def revenue_bridge(documents: DataFrame) -> DataFrame:
    """Reconcile stored revenue to net revenue per currency and month.

    `stored_revenue` minus `superseded` documents, `double_charged` purchases and `refunded` returns
    equals `net_revenue` exactly. Null currencies and months form their own groups.
    """
    # Flag duplicates once and materialize, so later steps read only this narrow table.
    ledger = materialize(
        _with_latest_flag(documents)
        .filter(has_revenue())
        .select(*_CHARGE_COLUMNS, "is_latest")
    )
    kind = (
        when(~col("is_latest"), "superseded")
        .when(col("productQuantity") < 0, "return")
        .otherwise("purchase")
    )
    amount_columns = ["currency", "productPrice", "productQuantity"]
    entries = ledger.select(*amount_columns, "transactionDate", kind.alias("kind"))
    # Append duplicate charges as extra entries to subtract from purchases, which avoids a join.
    duplicates = _find_duplicate_charges(
        ledger, _DUPLICATE_CHARGE_WINDOW, amount_columns
    ).select(*amount_columns, "transactionDate", lit("double_charged"))
    totals = (
        with_sale_month(entries.union(duplicates))
        .groupBy("currency", "sale_month", "kind")
        .agg(F.sum(revenue_cents()).alias("cents"))
    )

    def sum_cents(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("cents")).otherwise(0))

    return totals.groupBy("currency", "sale_month").agg(
        to_amount(sum_cents("superseded", "purchase", "return")).alias(
            "stored_revenue"
        ),
        to_amount(sum_cents("superseded")).alias("superseded"),
        to_amount(sum_cents("double_charged")).alias("double_charged"),
        to_amount(-sum_cents("return")).alias("refunded"),
        to_amount(sum_cents("purchase", "return") - sum_cents("double_charged")).alias(
            "net_revenue"
        ),
    )


def _with_latest_flag(documents: DataFrame) -> DataFrame:
    return with_copies(documents).withColumn("is_latest", col("_id") == col("kept_id"))


def _micros_since_previous() -> Column:
    return micros_between("previous.transactionDate", "transactionDate")
