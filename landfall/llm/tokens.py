"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landfall.llm.arrays import flatten_bytes, from_flat_bytes, split_words

TOKEN_BATCH_BYTES = 2 << 20
TEXTS_PER_CALL = 512
REMEMBERED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 40

LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Encoder:
    """Text encoder backed by a tokenizer file that every executor can read at ``path``. No special tokens are added.

    Set ``by_word`` only if the tokenizer drops whitespace and encodes each run of letters independently. Each distinct
    word is then encoded once and cached, which produces the same ids several times faster.
    """

    path: str
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the end of the last."""
        if self.by_word:
            words, rows = split_words(_separate_punctuation(texts))
            dict_encoded = words.dictionary_encode()
            packed = (
                _load_tokenizer(self.path)
                .encode_words(dict_encoded.dictionary)
                .take(dict_encoded.indices)
            )
            text_starts = np.searchsorted(rows, np.arange(len(texts) + 1))
        else:
            packed = pa.array(
                _load_tokenizer(self.path).encode_texts(texts.to_pylist()),
                pa.large_binary(),
            )
            text_starts = np.arange(len(texts) + 1)
        data, offsets = flatten_bytes(packed)
        return data.view(np.uint32), offsets[text_starts] // 4


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following full stop or comma to avoid caching punctuated variants."""
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[IS_ASCII_LETTER[data[positions - 1]]]
    return from_flat_bytes(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
        pa.large_string(),
    )


class _CachingTokenizer:
    """A tokenizer with a per-word cache. Token ids are packed as four bytes each."""

    def __init__(self, path: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Map Latin letters to their normalized, pre-tokenized form, omitting those that do not stay alphabetic."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in LATIN_LETTERS
            if normalize(letter).isalpha()
        }

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), TEXTS_PER_CALL)
            for encoding in encode(
                texts[start : start + TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    def encode_words(self, distinct: pa.Array) -> pa.Array:
        words = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            cache_misses,
            self._encode_new([words[index].decode() for index in cache_misses]),
            strict=True,
        ):
            ids[index] = encoded
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = encoded
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - REMEMBERED_WORDS * 9 // 10):
                self._known.popitem()
        return pa.array(ids, pa.large_binary())

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Encode uncached words. Words of only Latin letters go directly to the model, avoiding most call overhead."""
        char_map = self._spellings
        tokenize = self._tokenizer.model.tokenize
        latin_matches = list(
            map(re.compile(f"[{''.join(map(chr, char_map))}]+").fullmatch, words)
        )
        fallback_ids = iter(
            self.encode_texts(
                [
                    word
                    for word, is_latin in zip(words, latin_matches, strict=True)
                    if not is_latin
                ]
            )
        )
        return [
            (
                array(
                    "I", [token.id for token in tokenize(word.translate(char_map))]
                ).tobytes()
                if is_latin
                else next(fallback_ids)
            )
            for word, is_latin in zip(words, latin_matches, strict=True)
        ]


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> _CachingTokenizer:
    return _CachingTokenizer(path)
