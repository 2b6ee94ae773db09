"""Document-level and word-level language identification, with support for code-switched text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.crf import LanguageTagger, Spellings, fit_tagger
from tillstream.llm.rows import nest, unnest
from tillstream.llm.words import BATCH_BYTES, text_batches
from tillstream.operators.ordered import top_k_per_group

UNDETERMINED = "und"

# Match up to 400 characters, breaking at whitespace where possible.
_PASSAGE_PATTERN = r"(?s).{1,399}(?:\s|\z)|.{1,400}"
_SAMPLING_RANGE = 2**53


def train_tagger(
    labelled: DataFrame,
    passages_per_language: int = 1000,
    max_languages: int = 128,
    seed: int = 0,
) -> LanguageTagger:
    """Train a tagger on `text` and `lang` from a seeded, stratified sample of `labelled`, skipping null labels.

    The sample is bounded regardless of corpus size. Each of the `max_languages` most frequent languages
    contributes at most `passages_per_language` distinct passages of up to 400 characters, drawn from any
    position in roughly that many documents. This balances rare and common languages and counts duplicates
    once. Passages without letters are dropped, and an empty sample gives a tagger with no languages.
    """
    labelled = labelled.filter(col("lang").isNotNull()).select("doc_id", "lang", "text")
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    rates = create_map(
        *[
            lit(x)
            for lang, count in lang_counts
            for x in (lang, passages_per_language / count)
        ]
    )
    sample_key = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
    )
    passages = (
        labelled.filter(sample_key < rates.cast("map<string, double>")[col("lang")])
        .select(
            "lang",
            explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
                "passage"
            ),
        )
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    order_by = [xxhash64(lit(seed), "passage"), "passage"]
    sample = top_k_per_group(
        passages, ["lang"], order_by, passages_per_language, "rank"
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
    return fit_tagger(
        sample["passage"].combine_chunks(), sample["lang"].to_pylist(), seed
    )


def identify_language(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add `lang_pred`, the predicted dominant language, and `score`, the expected fraction of words in it.

    Only `text` is read. Ties go to the language that sorts first. Null texts and texts without letters
    get `und` with a score of 0, as do all texts if the tagger has no languages.
    """
    langs = pa.array([UNDETERMINED, *tagger.languages])

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(langs)))
        for rows, spellings, posteriors in _tag_batches(texts, tagger):
            non_empty = np.flatnonzero(spellings.lengths)
            totals = np.add.reduceat(
                posteriors,
                lengths_to_offsets(spellings.lengths)[non_empty],
                dtype=float,
            )
            scores[rows.start + non_empty, 1:] = totals / totals.sum(
                axis=1, keepdims=True
            )
        return pa.StructArray.from_arrays(
            [langs.take(scores.argmax(axis=1)), scores.max(axis=1)], ["lang", "score"]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    predicted = nest(docs, prediction=predict.asNondeterministic()("text"))
    return unnest(
        predicted, lang_pred=col("prediction.lang"), score=col("prediction.score")
    )


def label_words(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add `labels`, an array of each `word` and its most likely `lang`, in text order.

    Words are lowercased and stripped of non-letters; words without letters are omitted. The array is
    empty where `identify_language` returns `und`.
    """
    langs = pa.array(tagger.languages, pa.string())
    arrow_type = pa.list_(pa.struct({"word": pa.string(), "lang": pa.string()}))

    @arrow_udf("array<struct<word string, lang string>>")
    def predict_labels(texts: pa.Array) -> pa.Array:
        chunks = []
        for _, spellings, posteriors in _tag_batches(texts, tagger):
            fields = [
                spellings.distinct.take(spellings.index),
                langs.take(posteriors.argmax(axis=1)),
            ]
            words = pa.StructArray.from_arrays(fields, ["word", "lang"])
            chunks.append(
                pa.ListArray.from_arrays(lengths_to_offsets(spellings.lengths), words)
            )
        return (
            pa.concat_arrays(chunks)
            if chunks
            else pa.array([[]] * len(texts), arrow_type)
        )

    return docs.withColumn("labels", predict_labels("text"))


def filter_by_language_score(
    predictions: DataFrame, min_score: float = 0.4
) -> DataFrame:
    """Keep `identify_language` rows with a clear dominant language. The default allows an even two-language split."""
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )


def _tag_batches(
    texts: pa.Array, tagger: LanguageTagger
) -> Iterator[tuple[slice, Spellings, np.ndarray]]:
    if tagger.languages:
        # Memory scales with words times languages, so use smaller batches when there are more languages.
        for rows, batch in text_batches(
            texts, BATCH_BYTES * 2 // max(4, len(tagger.languages))
        ):
            spellings = Spellings.of(batch)
            yield rows, spellings, tagger.posteriors(spellings)
