"""A five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and depends only on `docs`. All but the last return the five
document columns; extra columns are ignored and dropped. Every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER RESULT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillstream.llm import queries
from tillstream.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_tagger,
)
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.mixing import apply_mix_plan
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.session import build_session
from tillstream.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language, using a tagger trained on the labelled documents.

    Retained rows are unchanged. Rows whose text is null, empty or has no letters are dropped. A null
    `lang` alone does not exclude a row, but if every `lang` is null, the tagger learns no languages
    and the result is empty. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(identify_language(docs, train_tagger(docs))).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and update `n_chars`.

    All rows are kept, even if their text becomes empty. Rows with no removed lines are unchanged, including nulls.
    """
    cleaned_df = drop_repeated_lines(
        docs.select(*DOCUMENT_COLUMNS), queries.LINE_MIN_DOCUMENTS
    )
    is_unchanged = col("n_dropped") == 0
    return (
        cleaned_df.withColumn(
            "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
        )
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each group of near duplicates.

    Null and empty texts form one group. Identical rows are deduplicated, and rows with a null `doc_id` are dropped.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its target word count.

    Copies keep their `doc_id`. A null `source` is a separate source, and null or empty text counts as zero words.
    """
    return apply_mix_plan(
        docs.select(*DOCUMENT_COLUMNS),
        queries.plan_standard_mix(queries.compute_word_counts(docs)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token chunk of each row to a sequence and an offset within it.

    Upsampled documents are packed once per copy. Null or empty text yields only the end-of-text token.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "result", help="a new folder for the places of the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
