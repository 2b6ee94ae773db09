"""A result table maintained incrementally by a streaming query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.folders import is_new_checkpoint
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.runner import (
    batch_label,
    await_termination,
    start_foreach_batch,
)


@dataclass(frozen=True)
class LiveTable:
    """A table keyed by `keys`, stored in `folder` alongside its streaming checkpoint.

    `apply` takes the table, a micro-batch of `changes` and the batch label. It must be
    idempotent, and defaults to a plain upsert.
    """

    changes: DataFrame
    folder: str
    keys: Sequence[str] = ()
    apply: Callable[[VersionedTable, DataFrame, str], object] = VersionedTable.upsert
    output_mode: str = "update"

    @property
    def table(self) -> VersionedTable:
        """The result table, which can be read while the stream runs."""
        return VersionedTable(
            self.changes.sparkSession, f"{self.folder}/table", self.keys
        )

    def start(self, follow: bool = True) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. By default, it runs until stopped."""
        checkpoint = f"{self.folder}/checkpoint"
        if self.table.exists() and is_new_checkpoint(self.table.spark, checkpoint):
            raise ValueError(
                f"{checkpoint} is gone, and starting over would count messages twice; use a new folder"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(self.table, batch, batch_label(batch, batch_id))

        return start_foreach_batch(
            self.changes, process_batch, checkpoint, follow, self.output_mode
        )

    def refresh(self) -> DataFrame:
        """Process all available data, then return the table's contents."""
        await_termination(self.start(follow=False))
        return self.table.read()
