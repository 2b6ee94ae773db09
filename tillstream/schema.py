"""Schemas shared by publishers, ingestion jobs and reports."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct_type(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Message payload for a single-product sale. The field names and their order define the wire format.
FIELD_TYPES = {
    "transactionId": StringType(),
    "productId": StringType(),
    "productName": StringType(),
    "productCategory": StringType(),
    "productPrice": DoubleType(),
    "productQuantity": IntegerType(),
    "productBrand": StringType(),
    "currency": StringType(),
    "customerId": StringType(),
    "transactionDate": TimestampType(),
    "paymentMethod": StringType(),
}
FIELDS = tuple(FIELD_TYPES)

TRANSACTION_SCHEMA = build_struct_type(**FIELD_TYPES)
SALE_SCHEMA = build_struct_type(**FIELD_TYPES, revenue=DoubleType())
DOCUMENT_SCHEMA = build_struct_type(_id=StringType(), **FIELD_TYPES)

# Sales are published to this topic unless the caller overrides it.
DEFAULT_TOPIC = "financialtransactions"

# Schema returned by topic readers. Topic, partition and offset uniquely identify a message.
MESSAGE_SCHEMA = build_struct_type(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
    timestampType=IntegerType(),
)
TOPIC_PARTITION_COLUMNS = ("topic", "partition")
POSITION_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "offset")
SALE_WITH_POSITION_SCHEMA = StructType(
    [*(MESSAGE_SCHEMA[name] for name in POSITION_COLUMNS), *SALE_SCHEMA]
)

# Publisher delivery log: one row per send attempt, with either the message position or an error.
RECEIPT_SCHEMA = build_struct_type(
    message_key=StringType(),
    topic=StringType(),
    partition=IntegerType(),
    offset=LongType(),
    error=StringType(),
    reported_at=TimestampType(),
)

# Ingestion progress log: one row per micro-batch and partition. `end_offset` is exclusive.
PROGRESS_SCHEMA = build_struct_type(
    batch_id=LongType(),
    topic=StringType(),
    partition=IntegerType(),
    end_offset=LongType(),
    started_at=TimestampType(),
    committed_at=TimestampType(),
)
