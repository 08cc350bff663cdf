"""Subword tokenization using a pretrained tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from imageframe.llm.ragged import Ragged
from imageframe.llm.words import positions_in, rebatch_by_size, split_words
from imageframe.runtime import prepare_session

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
DEFAULT_FILE = "word_bpe_49k.json"
DEFAULT_END_ID = 2

_CACHE_BYTES = 64 << 20
_TEXTS_PER_CALL = 1024
_WORDS_PER_LINE = 256
# A rare word that encodes to a single token in most vocabularies.
_SEPARATOR = "~"
# Sample text with varied whitespace, used to detect whether a tokenizer is whitespace-sensitive.
_SPACING_PROBE = " It's  a\ttest,\n\nof 12 words\r\n\x0b(déjà\x0cvu) ! "
# Latin-1 letters, which remain single characters after Unicode composition or lowercasing.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Sample words used to detect whether a tokenizer ignores case and splits letters from punctuation.
_PLAIN_PROBE = [
    *(word for letter in _LETTERS for word in (letter, f"{letter}ing", f"th{letter}.")),
    *(
        word
        for punct in string.punctuation
        for word in (f"Tests{punct}", f"camelCASE{punct * 3}")
    ),
]


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words of letters followed by punctuation into a lowercase stem and a suffix.

    Any other word is returned unchanged as the stem, with an empty suffix.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    can_split = pc.equal(pc.binary_join_element_wise(stems, suffixes, ""), words)
    return pc.if_else(can_split, pc.utf8_lower(stems), words), pc.if_else(
        can_split, suffixes, ""
    )


def _encode_in_chunks(
    encode: Callable[[list[str]], Ragged], words: pa.Array
) -> Iterator[Ragged]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(word_list), _WORDS_PER_LINE):
        yield encode(word_list[start : start + _WORDS_PER_LINE])


class _Encoder:
    """A per-worker tokenizer that caches token ids by word.

    Most words in a corpus repeat, so a tokenizer that discards whitespace is run only on cache
    misses, which is many times faster and gives the same ids. Other tokenizers encode full texts.
    If the tokenizer also ignores case and marks word endings, "Cat", "cat," and "CAT!" share one
    cached stem.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        text_ids = self._run([_SPACING_PROBE])
        word_ids = self._run(_SPACING_PROBE.split())
        self.drops_spacing = np.array_equal(text_ids.values, word_ids.values)
        self.separator_ids = self._run([_SEPARATOR]).values
        self.words, self.word_ids = pa.array([], pa.string()), self._run([])
        self.ends_word = self._word_ends()
        self.shares_stems = self.ends_word is not None and self._stems_keep_ids()

    def _word_ends(self) -> np.ndarray | None:
        """Return an end-of-word mask by token id, or None if the tokenizer has no such marker."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocab = self.tokenizer.get_vocab()
        ends_word = np.zeros(max(vocab.values()) + 1, bool)
        ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        return ends_word

    def _stems_keep_ids(self) -> bool:
        """Check whether encoding stems and trailing punctuation separately gives the same ids."""
        added = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        if not all(
            token.lstrip(_LETTERS).rstrip(string.punctuation) for token in added
        ):
            return False
        stems, suffixes = (
            part.to_pylist()
            for part in _split_trailing_punctuation(pa.array(_PLAIN_PROBE))
        )
        part_ids = self._run([*itertools.chain.from_iterable(zip(stems, suffixes))])
        has_end_markers = all(
            self.ends_word[ids[-1:]].any() for ids in self._run(stems)
        )
        return has_end_markers and np.array_equal(
            part_ids.values, self._run(_PLAIN_PROBE).values
        )

    def _run(self, texts: list[str]) -> Ragged:
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(itertools.chain.from_iterable(batch_ids), ID_TYPE))
            lengths += map(len, batch_ids)
        return Ragged.of_lengths(np.concatenate(ids), np.array(lengths, np.int64))

    def _run_as_line(self, words: list[str]) -> Ragged:
        """Encode words as one delimited string and split the ids, which is cheaper than one by one.

        Falls back to per-word encoding if a word contains the separator id, which breaks the split.
        """
        ids = self._run([f" {_SEPARATOR} ".join([*words, ""])]).values
        ends = np.flatnonzero(np.isin(ids, self.separator_ids, kind="sort"))
        if len(ends) != len(words):
            return self._run(words)
        return Ragged(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    def _run_stems(self, stems: list[str]) -> Ragged:
        """Like :meth:`_run_as_line`, but for alphabetic words, which need no separator."""
        ids = self._run([" ".join(stems)]).values
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            Ragged(ids, np.append(0, ends))
            if len(ends) == len(stems)
            else self._run(stems)
        )

    def _look_up(self, words: pa.Array) -> Ragged:
        if self.words.nbytes + self.word_ids.values.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            retained = np.arange(len(self.words) // 2)
            self.words, self.word_ids = self.words.take(retained), self.word_ids.take(
                retained
            )
        cache_indices = positions_in(words, self.words)
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses)
        is_stem = pc.match_substring_regex(new_words, f"^[{_LETTERS}]+$")
        is_stem = is_stem.to_numpy(zero_copy_only=False) & self.shares_stems
        insert_order = np.append(misses[is_stem], misses[~is_stem])
        cache_indices[insert_order] = len(self.words) + np.arange(len(misses))
        stems = new_words.filter(is_stem)
        others = new_words.filter(~is_stem)
        chunks = *_encode_in_chunks(self._run_stems, stems), *_encode_in_chunks(
            self._run_as_line, others
        )
        self.word_ids = Ragged.concatenate([self.word_ids, *chunks])
        self.words = pa.concat_arrays([self.words, stems, others])
        return self.word_ids.take(cache_indices)

    def _look_up_by_parts(self, words: pa.Array) -> Ragged:
        parts = pc.dictionary_encode(
            pa.concat_arrays(_split_trailing_punctuation(words))
        )
        interleaved_indices = parts.indices.to_numpy().reshape(2, len(words)).T.ravel()
        ids = self._look_up(parts.dictionary).take(interleaved_indices)
        return Ragged(ids.values, ids.offsets[::2].copy())

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.drops_spacing:
            return self._run(texts.to_pylist())
        vocabulary, words = split_words(texts.cast(pa.string()))
        look_up = self._look_up_by_parts if self.shares_stems else self._look_up
        word_ids = look_up(vocabulary).take(words.values)
        return Ragged(word_ids.values, word_ids.offsets[words.offsets])


_get_cached_encoder = lru_cache(maxsize=1)(_Encoder)


class SubwordTokenizer:
    """A tokenizer for use in Spark tasks that appends ``end_id`` to every document.

    ``path`` is a tokenizer file on the driver. It defaults to ``word_bpe_49k.json`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = DEFAULT_END_ID
    ) -> None:
        prepare_session(spark)
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
        self.end_id = end_id
        self.n_ids = max(
            Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1
        )
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode non-null texts without adding special tokens, then append ``end_id`` to each."""
        ids = _get_cached_encoder(self._definition.value).encode(texts)
        ids_with_end = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged.of_lengths(ids_with_end, ids.lengths + 1)

    def tokenize(self, texts: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with a binary ``ids`` column."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches):
                ids = self.encode(batch["text"]).to_binary()
                yield batch.drop_columns("text").append_column("ids", ids)

        return texts.mapInArrow(
            encode_batches, texts.drop("text").schema.add("ids", "binary")
        )
