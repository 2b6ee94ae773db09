"""Tests for the language tagger: exact inference, held-out accuracy and code-switched text."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    create_corpus_df,
    document,
    assign_fold,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_dicts, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.crf import forward_backward
from tillstream.llm.language_id import (
    identify_language,
    filter_by_language_score,
    label_words,
    train_tagger,
)

# Three synthetic languages that all share the word "na".
SYLLABLES = {
    "aa": ("ka", "ri", "mo", "tu", "na"),
    "bb": ("sch", "ung", "ei", "öl", "na"),
    "cc": ("жа", "ло", "ми", "тр", "na"),
}


def generate_language_text(language, seed, num_words):
    return generate_text(f"{language}{seed}", num_words, SYLLABLES[language])


def make_labelled_rows():
    languages = ["aa"] * 30 + ["bb"] * 8 + ["cc"] * 4
    rows = [
        document(n, generate_language_text(language, n, 120), language)
        for n, language in enumerate(languages)
    ]
    return rows + [
        document(90, None, "dd"),
        document(91, "12 34", "dd"),
        document(92, generate_language_text("aa", 92, 50), None),
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        with_conflicting_columns(create_corpus_df(spark, make_labelled_rows()))
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        paths = list(product(range(3), repeat=length))
        weights = [
            np.prod([potentials[start + i, label] for i, label in enumerate(path)])
            * np.exp(sum(transitions[label_pair] for label_pair in pairwise(path)))
            for path in paths
        ]
        for path, probability in zip(paths, weights / np.sum(weights)):
            for i, label in enumerate(path):
                marginals[start + i, label] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability
    for actual, expected in zip(
        forward_backward(potentials, lengths, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_training_uses_only_labelled_text_with_letters_and_ignores_row_order_and_partitioning(
    spark, tagger
):
    assert tagger.languages == ("aa", "bb", "cc")
    assert (tagger.transitions.argmax(axis=1) == [0, 1, 2]).all()
    retrained_tagger = train_tagger(
        create_corpus_df(spark, make_labelled_rows()[::-1], partitions=5)
    )
    np.testing.assert_array_equal(retrained_tagger.weights, tagger.weights)


def test_labels_code_switched_text_and_disambiguates_shared_words_by_context(
    spark, tagger
):
    languages = ["aa", "bb", "cc", "bb"]
    segments = [
        f"{generate_language_text(language, 1, 6)} NA, 42 {generate_language_text(language, 2, 6)}"
        for language in languages
    ]
    docs = create_corpus_df(spark, [document(1, " ".join(segments)), document(2, None)])
    labelled = collect_dicts(label_words(docs, tagger).sort("doc_id"))
    assert [label["lang"] for label in labelled[0]["labels"]][6::13] == languages
    assert {label["word"] for label in labelled[0]["labels"][6::13]} == {"na"}
    assert (
        np.mean(
            [label["lang"] for label in labelled[0]["labels"]]
            == np.repeat(languages, 13)
        )
        > 0.9
    )
    assert labelled[1]["labels"] == []


def test_scores_and_filters_by_dominant_language_share(spark, tagger):
    def generate_mixed_text(**word_counts):
        return " ".join(
            generate_language_text(language, 500, num_words)
            for language, num_words in word_counts.items()
        )

    texts = [
        generate_mixed_text(bb=300, aa=100),
        generate_mixed_text(aa=100, cc=101),
        generate_mixed_text(aa=100, bb=100, cc=103),
        "?!",
    ]
    predictions_df = identify_language(
        create_corpus_df(spark, [document(*row) for row in enumerate(texts)]), tagger
    )
    assert collect_sorted_tuples(
        predictions_df.filter("doc_id = 0"), "lang_pred", "score"
    ) == [("bb", pytest.approx(0.75, abs=0.02))]
    assert collect_sorted_tuples(
        filter_by_language_score(predictions_df), "doc_id"
    ) == [(0,), (1,)]
    assert (
        get_executed_plan(filter_by_language_score(predictions_df)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_edge_case_rows_get_a_language_iff_text_contains_a_letter(spark, tagger):
    predictions = collect_dicts(
        identify_language(
            with_conflicting_columns(
                create_corpus_df(spark, make_edge_case_documents(), 12)
            ),
            tagger,
        )
    )
    assert len(predictions) == len(make_edge_case_documents())
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in tagger.languages and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        assert row["prediction"] == "clash"


def test_handles_empty_inputs_and_single_language(spark, tagger):
    single_doc_df = create_corpus_df(spark, [document(1, "a")])
    assert identify_language(create_corpus_df(spark, []), tagger).isEmpty()
    assert collect_sorted_tuples(
        identify_language(single_doc_df, train_tagger(create_corpus_df(spark, []))),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert collect_sorted_tuples(
        identify_language(single_doc_df, train_tagger(single_doc_df)),
        "lang_pred",
        "score",
    ) == [("en", 1)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")
    }
    predictions = collect_dicts(queries.language_id(spark, sample_dir))
    expected_split = sorted(
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in true_labels
    )
    assert (
        sorted((row["doc_id"], row["held_out"]) for row in predictions)
        == expected_split
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
