"""Versioned Parquet result tables with atomic replace, append and upsert.

Each write goes to a new version directory and is committed by a manifest listing the table's active
directories. Data is never overwritten or deleted, so a failed write leaves the table unchanged and
in-flight reads are unaffected. Upserts are merge-on-read: only the changed rows are written, and
reads merge them with the base data. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tillstream.session import scoped_settings
from tillstream.sources import files

_VERSION, _DELETED = "_version", "_deleted"
_MANIFEST, _HINT = "_manifest.json", "_latest"
_LARGE_THRESHOLD_BYTES = 256 * 2**20

# A directory's version number and size in bytes.
_Part = tuple[int, int]


class _Manifest(NamedTuple):
    label: str
    schema: dict
    last_written: _Part
    base: list[_Part]
    changes: list[_Part]


@dataclass(frozen=True)
class VersionedTable:
    """A table stored at `path`. Supports upserts if `keys` is set, and appends otherwise.

    A write can include a `label`, which is committed atomically with its rows. A restarted job can
    check `last_label` to find out whether its interrupted step was committed.

    Once `compact_every` small writes accumulate, those of similar size are merged. Changes are compacted
    into the base once they outgrow it. This keeps reads and writes from slowing down as versions accumulate.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    compact_every: int = 16

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest() is not None

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        manifest = self._manifest()
        return manifest and manifest.label

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return a scan of the written data.

        `check` validates the written rows before the commit and can abort it by raising.
        """
        part = self._write(rows, partition_by)
        written = self._scan([part], rows.schema)
        if check:
            check(written)
        self._commit(part, _Manifest(label, rows.schema.jsonValue(), part, [part], []))
        return written

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append `rows` and return a scan of them. Skips the write if a non-empty `label` matches the latest commit."""
        if self.keys:
            raise ValueError("a table with keys takes upserts, not appends")
        manifest = self._manifest()
        if not manifest:
            return self.replace(rows, label)
        if label and label == manifest.label:
            return self._scan([manifest.last_written], rows.schema)
        part = self._write(rows)
        manifest = self._commit(
            part,
            manifest._replace(
                label=label, last_written=part, base=[*manifest.base, part]
            ),
        )
        if merged_parts := self._merged(manifest.base, rows.schema):
            self._commit(merged_parts[-1], manifest._replace(base=merged_parts))
        return self._scan([part], rows.schema)

    def upsert(
        self, rows: DataFrame, label: str = "", delete_when: str | None = None
    ) -> None:
        """Upsert `rows`, which must have unique keys. Key matching is null-safe.

        `delete_when` names a boolean column that marks a row as a tombstone, deleting its key.
        """
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        rows = (
            rows.withColumnRenamed(delete_when, _DELETED)
            if delete_when
            else rows.withColumn(_DELETED, lit(False))
        )
        manifest = self._manifest()
        if not manifest:
            self.replace(rows.filter(~col(_DELETED)).drop(_DELETED), label)
            return
        rows = rows.withColumn(_VERSION, lit(manifest.last_written[0]).cast("long"))
        part = self._write(rows)
        changes = [*manifest.changes, part]
        manifest = self._commit(
            part, manifest._replace(label=label, last_written=part, changes=changes)
        )
        threshold_reached = (
            len(changes) >= self.compact_every
            or _total_bytes(changes) >= _LARGE_THRESHOLD_BYTES
        )
        if threshold_reached and _total_bytes(changes) >= _total_bytes(manifest.base):
            self.compact()
        elif merged_parts := self._merged(changes, rows.schema):
            self._commit(merged_parts[-1], manifest._replace(changes=merged_parts))

    def compact(self) -> None:
        """Rewrite the current snapshot into a single directory."""
        self.replace(self.read(), self.last_label())

    def read(self, if_unwritten: StructType | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If there are no commits, return an empty DataFrame with schema `if_unwritten`, or raise if none is given.
        """
        manifest = self._manifest()
        if not manifest and if_unwritten:
            return self.spark.createDataFrame([], if_unwritten)
        if not manifest:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema)
        base = self._scan(manifest.base, schema)
        if not manifest.changes:
            return base
        if not self.keys:
            raise ValueError(
                f"{self.path} holds upserts, so it can only be read with its keys"
            )
        changes = self._scan(
            manifest.changes, schema.add(_DELETED, "boolean").add(_VERSION, "long")
        )
        unchanged = base.join(
            changes,
            [base[key].eqNullSafe(changes[key]) for key in self.keys],
            "left_anti",
        )
        # Each key has at most one row per version, so this window has no hot keys.
        latest_first = Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        changes = changes.withColumn(_VERSION, row_number().over(latest_first)).filter(
            col(_VERSION) == 1
        )
        return unchanged.unionByName(
            changes.filter(~col(_DELETED)).drop(_VERSION, _DELETED)
        )

    def superseded_folders(self) -> list[str]:
        """List obsolete version directories, which a retention job can delete once in-flight reads finish."""
        manifest = self._manifest()
        active_parts = (
            [manifest.last_written, *manifest.base, *manifest.changes]
            if manifest
            else []
        )
        referenced = {version for version, _ in active_parts}
        return [
            self._folder(v)
            for v in self._listed()
            if v < max(referenced, default=0) and v not in referenced
        ]

    def _merged(self, parts: list[_Part], schema: StructType) -> list[_Part] | None:
        """Merge the most recent small parts and return the updated part list, or None if there are too few.

        Leading parts larger than all later parts combined are skipped to limit write amplification.
        """
        start = max(
            (
                i + 1
                for i, (_, size) in enumerate(parts)
                if size >= _LARGE_THRESHOLD_BYTES
            ),
            default=0,
        )
        if len(parts) - start < max(self.compact_every, 2):
            return None
        while start < len(parts) - 2 and parts[start][1] > _total_bytes(
            parts[start + 1 :]
        ):
            start += 1
        rows = self._scan(parts[start:], schema).coalesce(
            1 + 4 * _total_bytes(parts[start:]) // _LARGE_THRESHOLD_BYTES
        )
        return [*parts[:start], self._write(rows)]

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _listed(self) -> list[int]:
        return [
            int(path[-10:]) for path in files.find(self.spark, self.path, "[0-9]" * 10)
        ]

    def _last_attempt(self) -> int:
        """Return the highest version number, whether or not it was committed.

        The hint file avoids listing all versions, but it may be stale or truncated, so it is only a starting point.
        """
        try:
            version = int(files.read_text(self.spark, f"{self.path}/{_HINT}") or "")
        except (ValueError, Py4JJavaError):
            version = max(self._listed(), default=0)
        while files.exists(self.spark, self._folder(version + 1)):
            version += 1
        return version

    def _manifest(self) -> _Manifest | None:
        for version in range(self._last_attempt(), 0, -1):
            if manifest_json := files.read_text(
                self.spark, f"{self._folder(version)}/{_MANIFEST}"
            ):
                return _Manifest(**json.loads(manifest_json))
        return None

    def _scan(self, parts: list[_Part], schema: StructType) -> DataFrame:
        paths = [self._folder(version) for version, _ in parts]
        return (
            self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> _Part:
        version = self._last_attempt() + 1
        # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
        with scoped_settings(
            rows.sparkSession,
            {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
        ):
            rows.write.partitionBy(*partition_by).parquet(self._folder(version))
        return version, files.size(self.spark, self._folder(version))

    def _commit(self, part: _Part, manifest: _Manifest) -> _Manifest:
        files.create_text_atomically(
            self.spark,
            f"{self._folder(part[0])}/{_MANIFEST}",
            json.dumps(manifest._asdict()),
        )
        files.write_text(self.spark, f"{self.path}/{_HINT}", str(part[0]))
        return manifest


def _total_bytes(parts: list[_Part]) -> int:
    return sum(size for _, size in parts)
