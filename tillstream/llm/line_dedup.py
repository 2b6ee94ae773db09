"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillstream.llm.rows import ROW_COLUMN, nest, unnest
from tillstream.llm.words import WHITESPACE
from tillstream.operators.joins import look_up
from tillstream.sources.workspace import materialize


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop lines found in at least `min_documents` documents, adding `kept_text`, `n_lines` and `n_dropped`.

    Lines are split on line feeds and compared ignoring ASCII case and surrounding ASCII whitespace.
    Lines shorter than `min_length` code points after trimming are always kept. A null or empty text counts
    as one empty line, and `kept_text` is empty if every line is dropped. Rows with the same `doc_id`
    (including null) count as one document, but each row is returned with its own text.

    Counting shuffles 128-bit hashes instead of lines. A single join attaches the positions to drop, so
    each text is shuffled at most once, and lines are never collected across documents.
    """
    doc_keys = {"document": xxhash64("doc_id"), "version": xxhash64("text")}
    lines = (
        docs.select(*[column.alias(name) for name, column in doc_keys.items()], "text")
        .select(
            *doc_keys, posexplode(_split_lines(col("text"))).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_length)
    )
    hashed = materialize(
        lines.select(
            *doc_keys, "position", unhex(md5(_ascii_lower(col("line")))).alias("hash")
        )
    )
    doc_counts = hashed.groupBy("hash").agg(
        count_distinct("document").alias("documents")
    )
    repeated_hashes = doc_counts.filter(col("documents") >= min_documents).select(
        "hash"
    )
    to_drop = look_up(hashed, repeated_hashes, ["hash"], "left_semi").groupBy(*doc_keys)

    joined = look_up(
        nest(docs, **doc_keys),
        to_drop.agg(collect_set("position").alias("dropped")),
        list(doc_keys),
    )
    joined = joined.withColumns(
        {
            "lines": _split_lines(col(ROW_COLUMN)["text"]),
            "dropped": coalesce("dropped", array()),
        }
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unnest(
        joined,
        kept_text=array_join(
            transform(kept_positions, lambda position: col("lines")[position]), "\n"
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=size("dropped").cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but would also change non-ASCII letters."""
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
