"""Encode texts with a ``tokenizers`` file, caching token ids per word to avoid repeated work."""

import os
import re
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barlake.llm.texts import (
    WHITE_SPACE,
    to_binary_array,
    lengths_to_offsets,
    to_utf8_buffer,
)

# The dtype of token ids in binary columns.
TOKEN_TYPE = np.dtype("<u4")

# Bytes of text to encode per call. Each call scans the whole word cache once.
ENCODE_BYTES = 2 << 20

_CACHE_BYTES = 48 << 20
_WORD_BATCH_SIZE = 4096

# Fast path: words of these letters go directly to the tokenizer's model, in under half the time.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Punctuation that does not appear in contractions or common special tokens.
_WORD_TERMINATORS = '!"#$%&()*+,-./:;=?@'

# Sample text used to check that a tokenizer encodes words independently of their context.
_PROBE_TEXT = " It's 1,234.5 of the  Émigrés, e.g. ΟΔΟΣ.\n\n\tnew line   x... 'll y;z?! 数据 a\r\nb\nc "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "TextEncoder"]:
    """Broadcast a tokenizer and return a getter for its encoder. Executors do not need the file.

    Python workers retain broadcast values across tasks, so the encoder's cache is reused too.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                Tokenizer.from_str(broadcast.value["definition"])
            )
        return broadcast.value["encoder"]

    return get_encoder


class TextEncoder:
    """Produce the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Texts are split at boundaries no token can span, and each distinct word is tokenized only once
    while it stays cached. Falls back to whole texts if tokenization depends on adjacent words.
    """

    def __init__(self, tokenizer: Tokenizer, remembered_bytes: int = _CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered_bytes = remembered_bytes
        self._spelling = _spelling(tokenizer)
        self._by_word = True
        self._memory = pa.table(
            {"word": pa.array([], pa.binary()), "ids": self._tokenize([])}
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *added_tokens,
                _LETTERS,
                *_LETTERS,
                "a".join(_WORD_TERMINATORS),
                _PROBE_TEXT,
            ]
        )
        per_word_ids = self.encode(pa.array([probe]), end_id=0)[0][:-1].tolist()
        self._by_word = (
            per_word_ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, plus text offsets."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = (
            _word_boundaries(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(
            np.frombuffer(data, np.uint8), boundaries
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        tokens = np.insert(ids.values.to_numpy(), token_offsets[1:], end_id)
        return tokens.astype(TOKEN_TYPE, copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, tokenizing only the cache misses."""
        if self._memory.nbytes > self._remembered_bytes:
            self._memory = self._memory.schema.empty_table()
        word_indices = pc.index_in(self._memory["word"], value_set=words)
        hits = word_indices.drop_null().to_numpy()
        cached_ids = self._memory["ids"].filter(word_indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._tokenize(new_words.cast(pa.string()).to_numpy(False).tolist())
        if len(misses):
            new_entries = pa.table({"word": new_words, "ids": new_ids})
            self._memory = pa.concat_tables([self._memory, new_entries])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _tokenize(self, words: list[str]) -> pa.ListArray:
        tokenizer = self._tokenizer
        model = self._tokenizer.model

        def encode_word(word: str) -> list[int]:
            if self._by_word and _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in model.tokenize(word.translate(self._spelling))
                ]
            return tokenizer.encode(word, add_special_tokens=False).ids

        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch_ids = list(map(encode_word, words[start : start + _WORD_BATCH_SIZE]))
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), np.concatenate(ids))


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each fast-path letter, and a leading space, to its normalized, pre-tokenized form."""

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is not None:
            text = "".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    return {
        ord(char): preprocess(f"{char}a").removesuffix("a") for char in f" {_LETTERS}"
    }


def _word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of safe split points: at the end of a word, and after an isolated newline."""

    def char_mask(characters: str) -> np.ndarray:
        table = bytes(chr(code) in characters for code in range(256))
        return np.frombuffer(data.translate(table), bool)

    codes = np.frombuffer(data, np.uint8)
    # UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    is_lead_byte = (codes >= 0xC3) & (codes <= 0xDF)
    is_visible = (codes > 0x20) & (codes < 0x7F) | is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_alnum = char_mask(string.ascii_letters + string.digits).copy()
    is_alnum[1:] |= (codes[:-1] == 0xC3) & (codes[1:] != 0x97) & (codes[1:] != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & char_mask(WHITE_SPACE)[1:]
        | is_alnum[:-1] & char_mask(_WORD_TERMINATORS)[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & (codes[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary
