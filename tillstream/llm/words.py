"""Text helpers for Spark columns and Arrow arrays. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tillstream.llm.arrays import lengths_to_offsets, slices_by_size

WHITESPACE = " \t\n\x0b\x0c\r"
BATCH_BYTES = 4 * 2**20


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(f"[^{WHITESPACE}]+")).cast("long")


def text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) batches of about `batch_bytes` without splitting a text. Nulls become empty strings."""
    for row_slice in slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
    ):
        yield row_slice, texts[row_slice].fill_null("")
    # Workers are reused, so release Arrow's unused memory for later jobs that need it for NumPy.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and the offsets marking each text's boundaries in it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Arrow emits empty strings for empty texts and for leading or trailing whitespace.
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if is_nonempty.all()
        else (words.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets])
    )
