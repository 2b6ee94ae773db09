"""Command-line interface for the training-data operators. Each reads a Parquet table and writes a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillstream.llm import queries
from tillstream.llm.exact_search import top_inner_products
from tillstream.llm.language_id import identify_language, train_tagger
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.lm_scoring import score_documents
from tillstream.llm.mixing import plan_mix, apply_mix_plan
from tillstream.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tillstream.llm.prefix_forest import nearest_neighbours
from tillstream.llm.sharding import write_shards
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.token_files import write_token_files
from tillstream.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using `spark`, defaulting to a session with the recommended settings."""
    options = _build_parser().parse_args(argv)
    options.job((spark or build_session()).read.parquet(options.source), options)


def _tokenize(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write the documents as compact token files, ordered by doc_id."""
    write_token_files(docs, options.target, options.vocabulary, options.end_id)


def _dedup_lines(docs: DataFrame, options: argparse.Namespace) -> None:
    """Remove lines that are repeated across many documents."""
    cleaned_df = drop_repeated_lines(docs, options.min_documents)
    cleaned_df.withColumn("text", col("kept_text")).drop("kept_text").write.parquet(
        options.target
    )


def _identify_language(docs: DataFrame, options: argparse.Namespace) -> None:
    """Predict each document's language using a model trained on documents with a lang label."""
    labelled_df = docs.sparkSession.read.parquet(options.labelled or options.source)
    identify_language(docs, train_tagger(labelled_df)).write.parquet(options.target)


def _score(docs: DataFrame, options: argparse.Namespace) -> None:
    """Compute each document's log10 probability under a trigram model of the corpus."""
    score_documents(docs, expr(options.train_where)).write.parquet(options.target)


def _dedup(docs: DataFrame, options: argparse.Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    ).write.parquet(options.target)


def _mix(docs: DataFrame, options: argparse.Namespace) -> None:
    """Upsample and downsample documents so that each source's share of words matches its weight."""
    weights_df = docs.sparkSession.createDataFrame(
        options.weight, "source string, weight double"
    )
    plan = plan_mix(
        queries.compute_word_counts(docs),
        weights_df,
        options.budget,
        options.max_epochs,
        options.seed,
    )
    apply_mix_plan(docs, plan).write.parquet(options.target)


def _pack(docs: DataFrame, options: argparse.Namespace) -> None:
    """Pack the documents into training sequences with little padding."""
    chunks_df = chunk_documents(
        docs, options.vocabulary, options.end_id, options.capacity
    )
    assemble_sequences(
        pack_chunks(chunks_df, options.capacity, options.seed)
    ).write.parquet(options.target)


def _shard(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write shuffled shards, stratified by source."""
    write_shards(docs, options.target, options.shards, options.seed)


def _top_k(vectors: DataFrame, options: argparse.Namespace) -> None:
    """Find the exact top-k vectors for each query by inner product."""
    queries_df = vectors.sparkSession.read.parquet(options.queries)
    top_inner_products(queries_df, vectors, options.k).write.parquet(options.target)


def _neighbours(vectors: DataFrame, options: argparse.Namespace) -> None:
    """Find the approximate nearest neighbours of each query by cosine similarity."""
    queries_df = vectors.sparkSession.read.parquet(options.queries)
    nearest_neighbours(queries_df, vectors, options.k).write.parquet(options.target)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[DataFrame, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="the Parquet table to read"
        )
        subparser.add_argument(
            "--target", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
        return subparser

    tokenize = add_command("tokenize", _tokenize)
    lines = add_command("dedup-lines", _dedup_lines)
    lines.add_argument(
        "--min-documents",
        type=int,
        default=queries.LINE_MIN_DOCUMENTS,
        help="that must share a line",
    )
    identify = add_command("identify", _identify_language)
    identify.add_argument(
        "--labelled", help="the documents to learn from, if not the source"
    )
    score = add_command("score", _score)
    score.add_argument(
        "--train-where",
        default="true",
        help="a SQL condition on the documents to learn from",
    )
    dedup = add_command("dedup", _dedup)
    dedup.add_argument(
        "--shingle-words",
        type=int,
        default=queries.SHINGLE_WORDS,
        help="words hashed together",
    )
    dedup.add_argument(
        "--max-distance",
        type=int,
        default=queries.MAX_BIT_DISTANCE,
        help="bits that may differ",
    )
    mix = add_command("mix", _mix)
    mix.add_argument(
        "--weight",
        type=_parse_source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=queries.MIX_BUDGET,
        help="size of the mix over that of the corpus",
    )
    mix.add_argument(
        "--max-epochs",
        type=int,
        default=queries.MAX_EPOCHS,
        help="most copies of one document",
    )
    pack = add_command("pack", _pack)
    pack.add_argument(
        "--capacity",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="tokens per sequence",
    )
    shard = add_command("shard", _shard)
    shard.add_argument(
        "--shards", type=int, default=queries.SHARDS, help="how many to write"
    )

    for search_cmd in (
        add_command("top-k", _top_k),
        add_command("neighbours", _neighbours),
    ):
        search_cmd.add_argument(
            "--queries",
            required=True,
            help="the Parquet table of vectors to search for",
        )
        search_cmd.add_argument(
            "-k", type=int, default=queries.NEIGHBOURS, help="results per query"
        )
    for tokenizer_cmd in (tokenize, pack):
        tokenizer_cmd.add_argument(
            "--vocabulary", required=True, help="a file of the tokenizers library"
        )
        tokenizer_cmd.add_argument(
            "--end-id", type=int, required=True, help="the id that closes each document"
        )
    for seeded_cmd in (mix, pack, shard):
        seeded_cmd.add_argument(
            "--seed", type=int, default=0, help="the same seed gives the same result"
        )
    return parser
