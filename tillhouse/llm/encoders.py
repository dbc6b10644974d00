"""A common interface for encoding batches of text into token ids with pretrained tokenizers."""

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.bpe import TOKEN_ID, load_ranks

ENCODE_BYTES = 4 << 20

_REMEMBERED_BYTES = 32 << 20
_STRINGS_PER_CALL = 5_000
_WORDS_PER_STRING = 256
_SEPARATOR = "^"
_PROBE_TEXT = (
    " It's  a\tsmall\r\n\nprobe , of 12 345 wörds: (the end) . of the end\x0b\x0c"
)


class Vocabulary:
    """A ``.tiktoken`` rank file or a ``.json`` file of the tokenizers library, read on the driver and sent to tasks."""

    def __init__(self, path: str):
        self._is_ranks = Path(path).suffix == ".tiktoken"
        self._content = Path(path).read_bytes()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        return (load_ranks if self._is_ranks else _load_tokenizer)(
            self._content
        ).encode(texts)


class _CachingTokenizer:
    """A tokenizer wrapper with a bounded per-word cache, used only if the tokenizer discards whitespace."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._encode_each(pa.array(parts)).values
            for parts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = np.array_equal(text_ids, word_ids)
        separator_ids = self._encode_each(pa.array([_SEPARATOR])).values
        self._divider = separator_ids[0] if len(separator_ids) == 1 else -1
        self._words = pa.array([], pa.large_string())
        self._ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._drops_white_space:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        return (
            self._ids.take(cache_indices)
            .take(dict_encoded.indices)
            .joined(words.offsets.to_numpy())
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any that are missing."""
        while self._words.nbytes + self._ids.values.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            n_retained = len(self._words) // 2
            self._words = self._words[:n_retained]
            self._ids = Ragged(
                self._ids.values[: self._ids.offsets[n_retained]],
                self._ids.offsets[: n_retained + 1],
            )
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = self._encode_words(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = Ragged(
            np.concatenate([self._ids.values, ids.values]),
            np.concatenate(
                [self._ids.offsets, self._ids.offsets[-1] + ids.offsets[1:]]
            ),
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word, joining words with a separator to reduce the high per-string overhead.

        If a word itself produces the separator's id, the words in that chunk are encoded individually.
        """
        parts = [self._encode_each(words[:0])]
        for start in range(0, len(words), _WORDS_PER_STRING):
            chunk = words[start : start + _WORDS_PER_STRING]
            ids = self._encode_each(
                pa.array([f" {_SEPARATOR} ".join([*chunk.to_pylist(), ""])])
            ).values
            ends = np.flatnonzero(ids == self._divider)
            word_tokens = Ragged.of_lengths(
                np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
            )
            parts.append(
                word_tokens if len(ends) == len(chunk) else self._encode_each(chunk)
            )
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return Ragged.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def _encode_each(self, strings: pa.Array) -> Ragged:
        ids, offsets = array("I"), [0]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            chunk = strings[start : start + _STRINGS_PER_CALL].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return Ragged(np.asarray(ids, TOKEN_ID), np.array(offsets))


_load_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)
