"""Text tokenization using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.words import split_words

_WHITESPACE_PROBE = " It's  a\ttest,\n\n12 Ünïcode\r\nwords\x0b- \x0cno more. "
_REMEMBERED_WORDS = 4_000_000
_MAX_CACHE_BYTES = 128 * 2**20
_WORDS_PER_CALL = 50


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as token ids without adding special tokens, then appends `end_id` to each.

    If the tokenizer discards whitespace, a word's encoding is independent of its context, so each
    distinct word is tokenized once and stored in a size-bounded cache. Otherwise, texts are passed
    to the tokenizer unchanged.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *per_word_ids = self._call(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._drops_white_space = full_text_ids == list(
            chain.from_iterable(per_word_ids)
        )
        if self._drops_white_space:
            self._tokenizer.add_special_tokens(["\n"])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and the token count per text."""
        if self._drops_white_space:
            words, word_offsets = split_words(texts)
            dict_encoded = words.dictionary_encode()
            id_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = id_lists.offsets.to_numpy()[word_offsets]
        else:
            id_lists = pa.array(
                [self._call([text])[0] for text in texts.to_pylist()],
                pa.list_(pa.uint32()),
            )
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids.astype("<u4", copy=False), np.diff(offsets).astype(np.int64) + 1

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget()
        distinct_words = distinct_words.cast(pa.string())
        cache_hits = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.to_pylist())]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Tokenize words in batches. Newline is a safe delimiter because no word contains one."""
        batches = (
            "\n".join(words[start : start + _WORDS_PER_CALL]) + "\n"
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._call([batch])[0] for batch in batches),
            dtype=np.uint32,
        )
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        lengths = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids[~is_delimiter])

    def _call(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def broadcast_encoder(
    spark: SparkSession, vocab_path: str, end_id: int
) -> Callable[[], TextEncoder]:
    """Broadcast the vocabulary and return a getter for the per-worker encoder. Executors do not need the file."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(vocab_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        # Python workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"], end_id
            )
        return broadcast_state.value["encoder"]

    return get_encoder
