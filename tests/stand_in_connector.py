"""A file-backed Spark data source that fakes the Kafka and MongoDB connectors.

Messages are read from `payloads.json` in the directory given by the `folder` option. Each reader and
writer records its options in that directory, and writers also record their rows.
"""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def record_event(options, event_type, content):
    (Path(options["folder"]) / f"{event_type}-{uuid.uuid4().hex}.json").write_text(
        json.dumps(content, default=_to_text)
    )


def _to_text(value):
    return value.decode() if isinstance(value, bytes | bytearray) else str(value)


class FakeConnector(DataSource):
    def schema(self):
        return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

    def reader(self, schema):
        return _BatchReader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _BatchWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self.options)


class _BaseReader:
    def __init__(self, options):
        record_event(options, "read", dict(options))
        payloads = json.loads((Path(options["folder"]) / "payloads.json").read_text())
        published_at = datetime(2024, 7, 2, tzinfo=UTC)
        self.messages = [
            (None, text.encode(), "sales", 0, offset, published_at)
            for offset, text in enumerate(payloads)
        ]


class _BatchReader(_BaseReader, DataSourceReader):
    def read(self, partition):
        return iter(self.messages)


class _StreamReader(_BaseReader, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        return iter(self.messages[start["next"] :]), {"next": len(self.messages)}

    def readBetweenOffsets(self, start, end):
        return iter(self.messages[start["next"] : end["next"]])


class _BaseWriter:
    def __init__(self, options):
        self.options = dict(options)
        record_event(options, "write", self.options)

    def write(self, rows):
        for row in rows:
            record_event(self.options, "row", row.asDict())
        return WriterCommitMessage()


class _BatchWriter(_BaseWriter, DataSourceWriter):
    pass


class _StreamWriter(_BaseWriter, DataSourceStreamWriter):
    pass
