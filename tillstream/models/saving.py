"""Persistence for models with a small number of numeric parameters."""

from dataclasses import asdict
from typing import Self

from pyspark.sql.functions import lit

from tillstream.sources.versioned import VersionedTable


class SingleRowPersistenceMixin:
    """Persists a dataclass of numbers and lists as a single-row table with one column per field."""

    def save(self, table: VersionedTable) -> None:
        """Overwrite the table with this model. Previous models remain in older table versions."""
        columns = [lit(value).alias(name) for name, value in asdict(self).items()]
        table.replace(table.spark.range(0, 1, numPartitions=1).select(*columns))

    @classmethod
    def load(cls, table: VersionedTable) -> Self:
        """Load the most recently saved model from the table."""
        return cls(**table.read().first().asDict())
