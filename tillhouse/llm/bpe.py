"""Byte-level BPE encoding and decoding from a token rank file, producing the same ids as the tiktoken library.

Words are encoded in batches. Each task concatenates the distinct words from several megabytes of text, indexes
the positions of all mergeable token pairs, and applies the merges in rank order in one pass over the whole batch.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, the format training loaders read.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from functools import cached_property, lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import Ragged, run_start_indices
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.texts import clean_text

# Pre-tokenization regex: splits a text into words that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID = np.dtype("<u4")
REPLAY_BYTES = 8 << 20


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id``, ``n_tokens`` and ``ids``, preserving duplicate rows and null document ids.

    ``text`` is never truncated; null or empty text produces no tokens. Special tokens are not used.
    """
    ranks = Path(ranks_file).read_bytes()

    def encode_batch(batch: pa.RecordBatch):
        ids = load_ranks(ranks, pattern).encode(batch["text"])
        return batch["doc_id"], ids.lengths, ids.to_binary()

    texts = docs.select(col("doc_id").cast("long"), clean_text())
    schema = "doc_id long, n_tokens long, ids binary"
    return map_batches(
        texts, encode_batch, schema, sized_by="text", most_bytes=REPLAY_BYTES
    )


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes per row. Null ids count as empty; an unknown id raises."""
    ranks = Path(ranks_file).read_bytes()

    def decode_batch(batch: pa.RecordBatch):
        decoded = load_ranks(ranks).decode(Ragged.of_binary(batch["ids"], TOKEN_ID))
        return batch["doc_id"], batch["ids"], decoded.to_binary()

    ids = encoded.select(col("doc_id").cast("long"), "ids")
    return map_batches(
        ids, decode_batch, "doc_id long, ids binary, decoded binary", sized_by="ids"
    )


@lru_cache(maxsize=2)
def load_ranks(content: bytes, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
    """Parse a rank file into a vocabulary. Each line holds a base64-encoded token and its rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return ByteBpe(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


class ByteBpe:
    """A BPE vocabulary covering all single bytes. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.no_token = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(pattern).findall

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        word_to_index = defaultdict(count().__next__)
        word_indices, offsets = array("i"), [0]
        for text in texts.to_pylist():
            word_indices.extend(map(word_to_index.__getitem__, self._split(text)))
            offsets.append(len(word_indices))
        word_tokens = _MergeIndex(self, [word.encode() for word in word_to_index]).run()
        return word_tokens.take(np.asarray(word_indices)).joined(offsets)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes."""
        tokens = self._token_bytes.take(np.minimum(ids.values, self.no_token))
        if not tokens.lengths.all():
            raise ValueError(
                f"id {ids.values[tokens.lengths.argmin()]} is not in the vocabulary"
            )
        return tokens.joined(ids.offsets)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or ``no_token`` if the pair cannot merge."""
        pair_keys, merged_ids = self._merges
        lookup_keys = left.astype(np.int64) << 32 | right
        indices = pair_keys.searchsorted(lookup_keys)
        return np.where(
            pair_keys[indices] == lookup_keys, merged_ids[indices], self.no_token
        )

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray]:
        """The merge table: sorted keys of all mergeable token pairs, ending in a sentinel, and their merged ids."""
        ranks = self.ranks
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ids = zip(*merges, (np.iinfo(np.int64).max, self.no_token))
        return np.array(pair_keys, np.int64), np.array(merged_ids, np.int32)

    @cached_property
    def _token_bytes(self) -> Ragged:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return Ragged.of_binary(
            pa.array([tokens.get(rank, b"") for rank in range(self.no_token + 1)]),
            np.uint8,
        )


class _MergeIndex:
    """A linked list of the tokens of all words, with an index from each pending merge to the nodes it applies to.

    A sentinel node before and after every word prevents merges across word boundaries.
    """

    def __init__(self, vocabulary: ByteBpe, words: list[bytes]):
        self._vocabulary = vocabulary
        self._empty = vocabulary.no_token
        # A word that is already a token gets a single node, even if no sequence of merges produces it.
        word_ids = np.array(
            [vocabulary.ranks.get(word, self._empty) for word in words], np.int32
        )
        is_token = word_ids != self._empty
        segments = [
            b" " if in_vocab else word
            for word, in_vocab in zip(words, is_token.tolist())
        ]
        self._gaps = np.cumsum([0, *(len(word) + 1 for word in segments)])
        self._tokens = vocabulary.byte_ids[
            np.frombuffer(b" ".join([b"", *segments, b""]), np.uint8)
        ]
        self._tokens[self._gaps] = self._empty
        self._tokens[self._gaps[:-1][is_token] + 1] = word_ids[is_token]

        nodes = np.arange(len(self._tokens), dtype=np.int32)
        self._next, self._previous = nodes + 1, nodes - 1
        self._waiting = np.full(len(nodes), self._empty, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._turns: list[int] = []
        for chunk in np.array_split(nodes[:-1], len(nodes) // 500_000 + 1):
            self._index_pairs(chunk)

    def run(self) -> Ragged:
        """Apply all merges and return the token ids of each word."""
        while self._turns:
            rank = heapq.heappop(self._turns)
            candidates = np.concatenate(self._index.pop(rank))
            pending = np.sort(candidates[self._waiting[candidates] == rank])
            if len(pending):
                self._merge(rank, pending)
        ids = Ragged(self._tokens, self._gaps).where(self._tokens != self._empty)
        return Ragged(ids.values.astype(TOKEN_ID), ids.offsets)

    def _merge(self, rank: int, pending: np.ndarray) -> None:
        """Merge the pairs starting at the ``pending`` nodes and index the new pairs formed on either side."""
        disjoint = self._without_overlaps(pending)
        left = self._until_overtaken(rank, disjoint)
        right = self._next[left]
        following = self._next[right]
        self._tokens[left] = rank
        self._tokens[right] = self._waiting[right] = self._empty
        self._next[left], self._previous[following] = following, left
        preceding = self._previous[left]
        self._index_pairs(
            np.concatenate(
                [preceding[:1], preceding[1:][preceding[1:] != left[:-1]], left]
            )
        )
        if len(left) < len(disjoint):
            self._index_pairs(pending[self._waiting[pending] == rank])

    def _without_overlaps(self, pending: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical tokens, keep every other pair starting from the left."""
        is_start = np.concatenate([[True], pending[1:] != self._next[pending[:-1]]])
        return (
            pending
            if is_start.all()
            else pending[
                (np.arange(len(pending)) - run_start_indices(is_start)) % 2 == 0
            ]
        )

    def _until_overtaken(self, rank: int, pending: np.ndarray) -> np.ndarray:
        """Keep each word's merges through the first that forms a lower-ranked pair, which must merge before the rest."""
        word_indices = self._gaps.searchsorted(pending)
        non_final = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        if not len(non_final):
            return pending
        nodes = pending[non_final]
        is_adjacent = self._previous[nodes] == self._next[pending[non_final - 1]]
        prev_ids = np.where(is_adjacent, rank, self._tokens[self._previous[nodes]])
        new_ids = np.full(len(nodes), rank)
        next_ids = self._tokens[self._next[self._next[nodes]]]
        min_ranks = np.minimum(
            self._vocabulary.merged(prev_ids, new_ids),
            self._vocabulary.merged(new_ids, next_ids),
        )
        preempted = np.zeros(len(pending), np.int64)
        preempted[non_final[min_ranks < rank] + 1] = word_indices[
            non_final[min_ranks < rank]
        ]
        return pending[np.maximum.accumulate(preempted) != word_indices]

    def _index_pairs(self, nodes: np.ndarray) -> None:
        """Index each node by the rank of its merge with the next token. Stale entries are skipped later."""
        ranks = self._waiting[nodes] = self._vocabulary.merged(
            self._tokens[nodes], self._tokens[self._next[nodes]]
        )
        mergeable = ranks != self._empty
        entries = np.sort(ranks[mergeable].astype(np.int64) << 32 | nodes[mergeable])
        if not len(entries):
            return
        ranks = entries >> 32
        nodes = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(nodes)]
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._turns, rank)
            self._index[rank].append(nodes[start:stop])
