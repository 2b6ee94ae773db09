"""Export the document store to a columnar table for analysis."""

from pyspark.sql import DataFrame

from tillstream.operators.codec import with_revenue
from tillstream.operators.reports import with_sale_month
from tillstream.schema import DOCUMENT_SCHEMA
from tillstream.sources.stores import Store
from tillstream.sources.versioned import VersionedTable


def export_by_month(store: Store, table: VersionedTable) -> DataFrame:
    """Overwrite `table` with all stored documents and their revenue, partitioned by `sale_month`.

    Documents are stored in roughly chronological order, so each task writes to few partitions and no
    shuffle is needed. Returns the table's new contents.
    """
    documents = with_sale_month(with_revenue(store.read(table.spark, DOCUMENT_SCHEMA)))
    return table.replace(documents, partition_by=["sale_month"])
