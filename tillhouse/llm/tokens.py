"""Tokenize text using a vocabulary file from the `tokenizers` library.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.frames import map_texts
from tillhouse.llm.hashing import in_range, is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

CHUNK_BYTES = 2 << 20
WORDS_PER_CALL = 128

# Each worker caches the token ids of the first short words it sees, which include the common ones.
# The cache is reset after MAX_LOOKUPS misses, since the word distribution may have drifted.
MAX_WORDS = 600_000
MAX_WORD_BYTES = 40
MAX_LOOKUPS = 10 * MAX_WORDS

# UTF-8 lead bytes of characters that are never whitespace. All non-ASCII whitespace starts with C2 or E1 to E3.
IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^`{|}~'))

# Word-by-word encoding is enabled only if it matches whole-text encoding on this sample.
PROBE_TEXT = "It's  the\n\nend, isn't it?\r\n\tOf  1984 (x-y).\n \nÉté é 中文 a.b/c  in the end...\nSo "


class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    The file is read on the driver and broadcast to the executors. A relative `file` is resolved against
    the TOKENIZER_DIR environment variable. No special tokens are added, and nothing is truncated.
    """

    def __init__(self, spark: SparkSession, file: str, end_id: int):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text("utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self.end_id = end_id

    def encode(self, texts: Ragged) -> Ragged:
        """Return each text's token ids followed by `end_id`. Runs inside a task."""
        ids = _get_cached_encoder(self._definition.value).encode(texts)
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )

    def per_document(self, func: Callable[[Ragged], pa.Array], kind: str) -> Column:
        """Apply `func` to the token ids of `text`, returning a column of type `kind`. Null text encodes to just `end_id`."""
        return map_texts(lambda texts: func(self.encode(texts)), kind, CHUNK_BYTES)

    def count(self) -> Column:
        """Return the token count of `text`, including the end-of-document token."""
        return self.per_document(lambda ids: pa.array(ids.lengths), "long")


class WordEncoder:
    """A caching tokenizer wrapper that produces the same ids but encodes each distinct word only once.

    Common pre-tokenizers never let a token span words, so a text's ids are the concatenation of its
    words' ids. Other tokenizers, and texts containing a special token, fall back to whole-text encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._special = [
            re.escape(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}
        self._lookups = 0

        self.by_word = True
        probe_ids = self.encode(Ragged.from_binary(pa.array([PROBE_TEXT])))
        if [probe_ids.values.tobytes()] != self._ask([PROBE_TEXT], together=False):
            self.by_word, self._known = False, {}

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        words = Ragged(texts.values, self._cuts(texts)) if self.by_word else texts
        dict_encoded = words.to_binary().dictionary_encode()
        ids_per_word = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Ragged.from_binary(
            pa.array(ids_per_word, pa.binary()), TOKEN_ID_DTYPE
        ).take(dict_encoded.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return split offsets: before the last whitespace preceding a word, after it unless it is a space, and before punctuation."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        separators = np.flatnonzero(is_space(data[:-1]) > is_boundary[1:-1])
        separators = separators[IS_VISIBLE[data[separators + 1]]]
        is_boundary[separators] = is_boundary[
            separators[data[separators] != ord(" ")] + 1
        ] = True
        is_letter = in_range(data | 32, "a", "z")
        word_ends = (
            np.flatnonzero(is_letter[:-1] > (is_letter | is_boundary[:-1])[1:]) + 1
        )
        is_boundary[word_ends[IS_PUNCTUATION[data[word_ends]]]] = True

        special_token_offsets = [
            match.start()
            for pattern in self._special
            for match in re.finditer(pattern, data)
        ]
        for row in np.unique(texts.row_at(special_token_offsets)):
            is_boundary[texts.offsets[row] + 1 : texts.offsets[row + 1]] = False
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct word, calling the tokenizer on cache misses."""
        ids_per_word = list(map(self._known.get, words))
        plain_misses, other_misses = {}, {}
        for index in (index for index, ids in enumerate(ids_per_word) if ids is None):
            word = words[index].decode(errors="replace")
            (
                plain_misses
                if self.by_word and word[:1] == " " and word[1:].isalpha()
                else other_misses
            )[index] = word
        for misses in (plain_misses, other_misses):
            indices, texts = list(misses), list(misses.values())
            for start in range(0, len(misses), WORDS_PER_CALL):
                chunk = slice(start, start + WORDS_PER_CALL)
                for index, ids in zip(
                    indices[chunk],
                    self._ask(texts[chunk], together=misses is plain_misses),
                ):
                    ids_per_word[index] = ids
            self._remember([(words[index], ids_per_word[index]) for index in indices])
        return ids_per_word

    def _ask(self, words: list[str], together: bool) -> list[bytes]:
        """Tokenize `words`. `together` joins them into one text for speed, retrying separately if the word count changes."""
        sequence = "".join(words) if together else words
        encoding = self._tokenizer.encode(
            sequence, is_pretokenized=not together, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        if together and (len(lengths) > len(words) or not lengths.all()):
            return self._ask(words, together=False)
        ids = Ragged.of_lengths(np.array(encoding.ids, TOKEN_ID_DTYPE), lengths)
        return ids.to_binary().to_numpy(zero_copy_only=False).tolist()

    def _remember(self, entries: list[tuple[bytes, bytes]]) -> None:
        self._lookups += len(entries)
        if self._lookups > MAX_LOOKUPS:
            self._known, self._lookups = {}, 0
        free_slots = MAX_WORDS - len(self._known)
        self._known.update(
            entry for entry in entries[:free_slots] if len(entry[0]) <= MAX_WORD_BYTES
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> WordEncoder:
    """Return this worker's encoder, which is reused across tasks."""
    return WordEncoder(Tokenizer.from_str(definition))
