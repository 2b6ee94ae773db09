"""Text normalization for values that users and tills format inconsistently."""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return make_valid_utf8(raw.cast("string"))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of spaces, tabs and line breaks into a single space, then trim the result."""
    # Substring checks are much cheaper than the regex and let nearly every value skip it.
    needs_cleanup = reduce(
        or_, [text.contains(whitespace) for whitespace in ("  ", "\t", "\r", "\n")]
    )
    return trim(
        when(needs_cleanup, regexp_replace(text, r"[ \t\r\n]+", " ")).otherwise(text)
    )


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC."""
    return _normalize_unicode(text, "compose")


def normalize_nfd(text: Column) -> Column:
    """Normalize text to Unicode NFD."""
    return _normalize_unicode(text, "decompose")


def _normalize_unicode(text: Column, method: str) -> Column:
    """Normalize text using the ICU library bundled with Spark, skipping the call for ASCII text."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit(method), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)
