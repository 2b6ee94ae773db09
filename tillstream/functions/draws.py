"""Deterministic pseudorandom column expressions.

Spark's seeded `rand` and `uuid` depend on the number of partitions. These expressions hash the seed,
field name and row id instead, so values are reproducible across clusters and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    md5,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tillstream.functions.times import as_utc, timestamp_literal, micros

_SECOND = timedelta(seconds=1)
# Prefixes and suffixes for synthetic usernames.
_NAME_PREFIXES = (
    "amber",
    "brisk",
    "calm",
    "dusky",
    "eager",
    "fuzzy",
    "green",
    "happy",
    "icy",
    "jolly",
    "keen",
    "lucky",
)
_NAME_SUFFIXES = (
    "badger",
    "crane",
    "dingo",
    "finch",
    "gecko",
    "heron",
    "ibis",
    "koala",
    "lynx",
    "moose",
    "newt",
    "otter",
)


@dataclass(frozen=True, eq=False)
class RowRandomGenerator:
    """Generates uniform random values for the row identified by `row_id`, independently for each field."""

    row_id: Column
    seed: int

    def integer(self, field: str, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        if high < low:
            raise ValueError(f"the range of {field} is empty")
        hash_value = xxhash64(lit(self.seed).cast("long"), lit(field), self.row_id)
        return pmod(hash_value, lit(high - low + 1)) + low

    def choice(self, field: str, values: Sequence[str]) -> Column:
        """Return a random element of `values`."""
        return lit(list(values))[self.integer(field, 0, len(values) - 1).cast("int")]

    def amount(self, field: str, low: float, high: float) -> Column:
        """Return a random monetary amount between `low` and `high`, inclusive, with cent precision."""
        return self.integer(field, round(low * 100), round(high * 100)) / 100

    def moment(self, field: str, start: datetime, end: datetime) -> Column:
        """Return a random timestamp between `start` and `end`, inclusive, in one-second steps from `start`."""
        seconds = self.integer(field, 0, (as_utc(end) - as_utc(start)) // _SECOND)
        return timestamp_micros(
            unix_micros(timestamp_literal(start)) + seconds * micros(_SECOND)
        )

    def user_name(self, field: str) -> Column:
        """Return a random username such as `calmotter4071`. Names are not guaranteed to be unique."""
        return concat(
            self.choice(f"{field} start", _NAME_PREFIXES),
            self.choice(f"{field} end", _NAME_SUFFIXES),
            self.integer(f"{field} number", 0, 99_999).cast("string"),
        )

    def uuid(self, field: str) -> Column:
        """Return a lowercase version 4 UUID with all 122 random bits populated."""
        hex_digest = md5(
            concat(lit(f"{self.seed}:{field}:"), self.row_id.cast("string"))
        )
        variant = self.choice(f"{field} variant", ("8", "9", "a", "b"))
        return concat_ws(
            "-",
            hex_digest.substr(1, 8),
            hex_digest.substr(9, 4),
            concat(lit("4"), hex_digest.substr(13, 3)),
            concat(variant, hex_digest.substr(16, 3)),
            hex_digest.substr(19, 12),
        )
