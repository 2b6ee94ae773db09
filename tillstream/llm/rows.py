"""Helpers for passing input columns through an operator without name collisions with its working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct

ROW_COLUMN = "row"


def nest(rows: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Pack all columns of `rows` into the `ROW_COLUMN` struct and add `working_columns`."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def unnest(rows: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Restore the columns packed by `nest` and append `result_columns`, replacing any with the same name."""
    passthrough_names = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    # Compute the results in a separate select first, so a passthrough column cannot shadow a working column.
    with_results = rows.select(
        ROW_COLUMN, *[column.alias(name) for name, column in result_columns.items()]
    )
    return with_results.select(
        *[with_results[ROW_COLUMN][name].alias(name) for name in passthrough_names],
        *result_columns,
    )


def source_key() -> Column:
    """Return a non-null key for `source` that sorts by code point, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
