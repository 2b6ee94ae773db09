"""Change data capture (CDC) audit log of sale inserts, updates and deletes."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, concat_ws, count, lit, struct, when

from tillstream.operators.cleaning import (
    DETAIL_FIELDS,
    PUBLISH_ORDER,
    get_latest_documents,
    parse_change_events,
)
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import (
    BLOCK_COLUMN,
    HOT_KEY_COLUMN,
    with_previous_row,
    with_prefix_sums,
)
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.workspace import materialize

_TRANSACTION_KEYS = ["transactionId"]


def change_log(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per message that inserts, updates or deletes a sale, starting from its latest stored document.

    Each message upserts or deletes a whole row, so its diff depends only on the previous event.
    No-op upserts and deletes of nonexistent sales are dropped. `change_number` numbers a sale's changes from 1,
    and `changed_fields` lists the fields an update modified. To handle skew, hot keys (IDs with more messages
    than an average shuffle partition) are split into blocks. All other keys are diffed and numbered in one shuffle.
    """
    # Detect hot keys by observing two writes that are needed anyway. There are fewer hot keys than partitions.
    count_observation = Observation()
    hot_key_observation = Observation()
    change_events = materialize(
        parse_change_events(messages).observe(
            count_observation, count("*").alias("requests")
        )
    )
    rows_per_partition = count_observation.get["requests"] // int(
        messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = collect_set(
        when(col("count") > rows_per_partition, col("transactionId"))
    )
    ids = (
        change_events.groupBy(*_TRANSACTION_KEYS)
        .count()
        .observe(hot_key_observation, hot_keys.alias("ids"))
        .drop("count")
    )
    affected_documents = look_up(documents, ids, _TRANSACTION_KEYS, "left_semi")
    is_hot_key = col("transactionId").isin(hot_key_observation.get["ids"])

    # Stored rows have a null publish time, so they sort before all change events.
    initial_state = materialize(
        get_latest_documents(affected_documents)
        .drop("copies")
        .withColumn("withdrawn", lit(False))
    )
    events = change_events.unionByName(initial_state, allowMissingColumns=True)
    events = events.select(
        *_TRANSACTION_KEYS,
        *PUBLISH_ORDER,
        when(~col("withdrawn"), struct(*DETAIL_FIELDS)).alias("sale"),
    )

    old, new = col("previous.sale"), col("sale")
    changed_fields = concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), name) for name in DETAIL_FIELDS]
    )
    is_update = old.isNotNull() & new.isNotNull() & (changed_fields != "")
    changes = (
        with_previous_row(
            events, _TRANSACTION_KEYS, PUBLISH_ORDER, ["sale"], busy=is_hot_key
        )
        .filter(
            col("offset").isNotNull() & (is_update | (old.isNull() != new.isNull()))
        )
        .select(
            *_TRANSACTION_KEYS,
            BLOCK_COLUMN,
            HOT_KEY_COLUMN,
            *PUBLISH_ORDER,
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            when(is_update, changed_fields).alias("changed_fields"),
            _revenue(old).alias("old_revenue"),
            _revenue(new).alias("new_revenue"),
            lit(1).alias("changes"),
        )
    )
    return with_prefix_sums(
        changes, _TRANSACTION_KEYS, PUBLISH_ORDER, ["changes"]
    ).select(
        *POSITION_COLUMNS,
        col("timestamp").alias("changed_at"),
        *_TRANSACTION_KEYS,
        (col("changes_before") + 1).alias("change_number"),
        "change_type",
        "changed_fields",
        "old_revenue",
        "new_revenue",
    )


def _revenue(sale: Column) -> Column:
    return sale["productPrice"] * sale["productQuantity"]
