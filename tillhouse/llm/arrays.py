"""Ragged arrays backed by a flat buffer, and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Lookup table that is True for every byte except ASCII whitespace.
IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Build a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_binary(cls, column: pa.Array | pa.ChunkedArray, dtype) -> "Ragged":
        """Reinterpret the bytes of each string or binary value as a row of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        selected = self.to_lists().take(indices)
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def joined(self, boundaries) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``boundaries`` into one row."""
        return Ragged(self.values, self.offsets[boundaries])

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, stop in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:stop].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first_occurrence[:-1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow array with each row's bytes as one binary value."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(length)`` for each of ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the index of the latest run start at or before each position, or 0 if there is none."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of values."""
    return mix64(
        first.astype(np.uint64, copy=False) * _GOLDEN_GAMMA
        + second.astype(np.uint64, copy=False)
    )


def row_sums(rows: Ragged) -> np.ndarray:
    """Sum each row of uint64 values, wrapping on overflow."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(rows.values)])
    return np.diff(prefix_sums[rows.offsets])


class WordSpans:
    """Byte spans of the words in a batch of texts. ``is_word_byte`` flags the byte values that can occur in a word."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = IS_WORD_BYTE):
        data, text_offsets = Ragged.of_binary(texts, np.uint8)
        in_word = is_word_byte[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, text_offsets)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Hash every word in each text, using only the word's first ``prefix_bytes`` bytes if given."""
        sizes = (
            self.sizes if prefix_bytes is None else np.minimum(self.sizes, prefix_bytes)
        )
        chunk_counts = (sizes + 7) // 8
        chunk_offsets = 8 * positions_within(chunk_counts)
        remaining = np.repeat(sizes, chunk_counts) - chunk_offsets
        chunks = (
            self._eight_bytes_at[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return Ragged(
            row_sums(
                Ragged.of_lengths(combine_hashes(remaining, chunks), chunk_counts)
            ),
            self.offsets,
        )


def window_hashes(
    words: Ragged, window_size: int, *, short_as_one: bool = False
) -> Ragged:
    """Hash each row's sliding windows. A non-empty row shorter than the window gets one hash if ``short_as_one``."""
    lengths = words.lengths
    counts = np.maximum(
        lengths - window_size + 1, np.minimum(lengths, int(short_as_one))
    )
    # Zero-pad each row so that a short row's window cannot read into the next row.
    row_starts = words.offsets[:-1] + window_size * np.arange(len(lengths))
    padded = np.zeros(len(words.values) + window_size * (len(lengths) + 1), np.uint64)
    padded[np.arange(len(words.values)) + window_size * words.owners()] = words.values
    hashes = np.zeros(len(padded) - window_size, np.uint64)
    for shift in range(window_size):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    return Ragged.of_lengths(
        mix64(hashes[np.repeat(row_starts, counts) + positions_within(counts)]), counts
    )
