"""Test language model scores against a recursive reference implementation of the n-gram model."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    create_corpus_df,
    document,
    assign_fold,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table, collect_dicts, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.lm_scoring import score_documents

BEGIN, END = "<the begin>", "<the end>"
METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


class ReferenceNgramModel:
    def __init__(self, texts, order=3, interpolation=30.0):
        self.order = order
        self.interpolation = interpolation
        self.counts, self.followed = Counter(), Counter()
        for context, token in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(context) + 1):
                self.counts[context[start:], token] += 1
                self.followed[context[start:]] += 1
        self.vocabulary = [token for context, token in self.counts if not context]

    def events(self, text):
        tokens = (BEGIN, *split_words(text), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        ngram_count = self.counts[context, token]
        context_count = self.followed[context]
        if not context:
            return (ngram_count + 0.1) / (
                context_count + 0.1 * (len(self.vocabulary) + 1)
            )
        lower_order_prob = self.probability(context[1:], token)
        prior_weight = self.interpolation * math.sqrt(context_count)
        return (
            (ngram_count + prior_weight * lower_order_prob)
            / (context_count + prior_weight)
            if context_count
            else lower_order_prob
        )

    def figures(self, text):
        ngrams = self.events(text)
        n_known = sum(self.counts[(), token] > 0 for _, token in ngrams)
        base_score = sum(math.log10(self.probability((), token)) for _, token in ngrams)
        return (
            len(ngrams),
            n_known,
            self.followed[()],
            base_score,
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores_match(scores_df, model, rows):
    expected = sorted((str(row["doc_id"]), model.figures(row["text"])) for row in rows)
    actual = sorted(
        (str(row[0]), row[1:])
        for row in collect_sorted_tuples(scores_df, "doc_id", *METRIC_COLUMNS)
    )
    assert actual == [
        (doc_id, pytest.approx(metrics, rel=1e-10)) for doc_id, metrics in expected
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a b c", "b a", "", "c c c"])
    for context in [(BEGIN,), (BEGIN, "a"), ("a", "b"), ("c", "a"), ("x", "y")]:
        assert sum(
            model.probability(context, token) for token in [*model.vocabulary, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_edge_case_rows_across_many_blocks(spark, order):
    rows = make_edge_case_documents() + [
        document(100 + n, generate_text(n % 50, 9 * n, ("a", "b", "Ü")))
        for n in range(60)
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    scores_df = score_documents(
        docs, col("doc_id") % 4 != 0, order, interpolation=2.0, block_bytes=3000
    )
    training_texts = [
        row["text"] for row in rows if row["doc_id"] is not None and row["doc_id"] % 4
    ]
    assert_scores_match(
        scores_df, ReferenceNgramModel(training_texts, order, 2.0), rows
    )


def test_intermediate_count_aggregation_preserves_scores(spark):
    rows = [document(n, generate_text(n % 9, 40, ("a", "b", "c"))) for n in range(24)]
    scores_df = score_documents(
        create_corpus_df(spark, rows),
        col("doc_id") > 3,
        order=2,
        block_bytes=1,
        fan_in=5,
    )
    assert_scores_match(
        scores_df, ReferenceNgramModel([row["text"] for row in rows[4:]], order=2), rows
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        create_corpus_df(spark, [document(1, "two words")]), lit(False), order=2
    )
    assert collect_sorted_tuples(untrained_scores_df, *METRIC_COLUMNS) == [
        (3, 0, 0, 0.0, 0.0)
    ]
    assert score_documents(create_corpus_df(spark, []), lit(True), order=2).isEmpty()


def test_query_matches_reference_model_on_sample_data(spark, tiny_dir):
    rows = read_table(tiny_dir, "documents")
    scores_df = queries.lm_scores(spark, tiny_dir)
    assert_scores_match(
        scores_df,
        ReferenceNgramModel(
            [row["text"] for row in rows if assign_fold(row["doc_id"], 10)]
        ),
        rows,
    )
    assert all(
        held_out == (assign_fold(doc_id, 10) == 0)
        for doc_id, held_out in collect_sorted_tuples(scores_df, "doc_id", "held_out")
    )


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = collect_dicts(queries.lm_scores(spark, sample_dir).filter("held_out"))
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
