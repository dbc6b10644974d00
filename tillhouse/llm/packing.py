"""Pack documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999). Chunks of equal
length are interchangeable, so packing is planned on the length histogram, which has at most ``capacity`` rows
regardless of corpus size. Spark then ranks the chunks of each length and looks up the placement for each rank.

Some lengths pack poorly, such as many copies of a text just over half the sequence length. Packing patterns with too
much slack are therefore concatenated after the others and split at sequence boundaries.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, positions_within
from tillhouse.llm.bpe import TOKEN_ID
from tillhouse.llm.encoders import ENCODE_BYTES, Vocabulary
from tillhouse.llm.lookups import filter_by_keys
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.texts import clean_text
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import with_rank
from tillhouse.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
MAX_PADDING = 0.01

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_position",
    "stride",
]
_CHUNK_DIGEST_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only documents longer than ``capacity``.

    Each chunk has a ``doc_id``, a ``start`` offset within the document's ``doc_tokens``, a ``length`` and ``ids``. Null
    or empty text yields only the EOS token. Every row counts as a document, including duplicates and null ids.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def tokenize_batch(batch: pa.RecordBatch):
        ids = vocabulary.encode(batch["text"])
        token_counts = ids.lengths + 1
        chunk_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
        starts = capacity * positions_within(chunk_counts)
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        chunks = Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], eos_id), lengths
        )
        return (
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            token_counts[doc_indices],
            chunks.to_binary(),
        )

    texts = docs.select(col("doc_id").cast("long"), clean_text())
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        texts, tokenize_batch, schema, sized_by="text", most_bytes=ENCODE_BYTES
    )


def pack_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Sequences are numbered from 0 and filled contiguously from offset 0. The padding fraction is at most ``max_padding``
    in all but the last sequence. Chunks are split in two only to meet that limit, so a value of 1 disables splitting.
    Chunks of equal ``length`` are placed in ``doc_id``, ``start`` order. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``.
    """
    return _split_at_sequence_boundaries(
        _assign_sequence_offsets(chunks, capacity, max_padding), capacity
    )


def build_manifest(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return the result of :func:`tokenize_and_chunk` and :func:`pack_sequences`, with ``ids_crc32`` replacing ``ids``.

    Only the checksums are materialized and sorted. Documents with a chunk that needs splitting are tokenized again.
    """

    def build_chunks(df: DataFrame) -> DataFrame:
        return _with_checksum(tokenize_and_chunk(df, vocabulary, eos_id, capacity))

    placed = materialize(
        _assign_sequence_offsets(
            build_chunks(docs).select(_CHUNK_DIGEST_COLUMNS), capacity, max_padding
        )
    )
    fits = col("offset") + col("length") <= capacity
    overflow = placed.where(~fits)
    if overflow.isEmpty():
        return placed
    id_hash = xxhash64(col("doc_id").cast("long")).alias("id_hash")
    retokenized = build_chunks(
        filter_by_keys(
            docs.select("doc_id", "text", id_hash), overflow.select(id_hash), "semi"
        )
    )
    with_ids = skew_join(
        overflow,
        retokenized.dropDuplicates(_CHUNK_DIGEST_COLUMNS),
        _CHUNK_DIGEST_COLUMNS,
        null_safe=True,
    )
    return placed.where(fits).unionByName(
        _with_checksum(_split_at_sequence_boundaries(with_ids, capacity)).drop("ids")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, chunk ``offsets`` and padded ``ids``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, capacity * TOKEN_ID.itemsize, lit(np.array(pad_id, TOKEN_ID).tobytes())
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


def generate_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (the lengths that share a sequence) and repeat counts covering a length histogram.

    Each pattern combines the longest remaining chunk with those that minimize slack. Repeating it as often as possible
    at least halves some length's remaining count and takes it below the capacity, so there are at most
    ``capacity * (log2(capacity) + 1)`` patterns, and in practice about one per length.
    """
    remaining = dict(counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        pattern = _solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def _solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], max_sum: int
) -> Counter:
    """Return the multiset of lengths with the largest sum up to ``max_sum``, reserving one copy of the longest.

    Bit ``n`` of ``reachable`` is set if some multiset sums to ``n``. Copies are added in batches of 1, 2, 4 and so on
    (binary splitting). Long chunks are tried first, leaving the short ones to fill smaller gaps.
    """
    reachable, mask = 1, (2 << max_sum) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        available = min(counts[length] - (length == lengths[-1]), max_sum // length)
        batch_size = 1
        while available:
            batch_size = min(batch_size, available)
            history.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & mask
            available = available - batch_size
            batch_size = 2 * batch_size
        if reachable >> max_sum:
            break
    pattern = Counter()
    total = reachable.bit_length() - 1
    for length, batch_size, reachable_before in reversed(history):
        if not reachable_before >> total & 1:
            pattern[length] += batch_size
            total -= length * batch_size
    return pattern


def _plan_placements(
    counts: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_COLUMNS`` row per pattern and length, mapping a range of chunk ranks to positions.

    Positions are global across all sequences. A pattern repeats at a ``stride`` of one sequence, or of its own size if
    that would leave too much padding.
    """

    def get_stride(pattern: Counter) -> int:
        size = sum(length * copies for length, copies in pattern.items())
        return capacity if capacity - size <= max_padding * capacity else size

    plan = [
        (get_stride(pattern), pattern, repeats)
        for pattern, repeats in generate_packing_patterns(counts, capacity)
    ]
    n_placed, position = Counter(), 0
    for stride, pattern, repeats in sorted(plan, key=lambda entry: entry[0] < capacity):
        first_position = position
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, n_placed[length] + 1, n_placed[
                length
            ] + repeats * copies, copies, first_position, stride
            n_placed[length] += repeats * copies
            first_position += length * copies
        position += repeats * stride


def _assign_sequence_offsets(
    chunks: DataFrame, capacity: int, max_padding: float
) -> DataFrame:
    """Add the ``sequence_id`` and ``offset`` at which each chunk starts. A chunk may overflow into the next sequence.

    Only a few numeric columns are sorted. The chunks are materialized once and joined to their placements at the end.
    """
    wrapped = chunks.drop("sequence_id", "offset").select(
        "length", "doc_id", "start", struct("*").alias("piece")
    )
    key_columns = {
        "piece_hash": xxhash64("piece"),
        "serial": monotonically_increasing_id(),
    }
    stored = materialize(wrapped.withColumns(key_columns))
    counts = dict(stored.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    plan = np.array(
        list(_plan_placements(counts, capacity, max_padding)), np.int64
    ).reshape(-1, len(_PLACEMENT_COLUMNS))
    placements = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, plan.T)))
    )

    ranked = with_rank(
        stored.drop("piece"),
        "rank",
        by=["length"],
        order=["doc_id", "start", "piece_hash"],
    )
    # Safe to broadcast: the plan size is bounded by the capacity, not the corpus. See generate_packing_patterns().
    placed = ranked.join(broadcast(placements), "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    position = "(first_position + (rank - first_rank) div copies * stride + (rank - first_rank) % copies * length)"
    exprs = (
        f"{position} div {capacity} AS sequence_id",
        f"{position} % {capacity} AS offset",
    )
    joined = stored.select("serial", "piece").join(
        placed.selectExpr("serial", *exprs).hint("shuffle_hash"), "serial"
    )
    return joined.select("piece.*", "sequence_id", "offset")


def _split_at_sequence_boundaries(placed: DataFrame, capacity: int) -> DataFrame:
    """Split each chunk that crosses a sequence boundary into two."""
    available = capacity - col("offset")
    split_offsets = when(col("length") > available, array(lit(0), available)).otherwise(
        array(lit(0))
    )
    exploded = placed.select(
        struct("*").alias("piece"), explode(split_offsets).alias("skipped")
    )
    chunk = col("piece")
    split_offset = col("skipped")
    offset = (chunk["offset"] + split_offset) % capacity
    length = least(chunk["length"] - split_offset, capacity - offset)
    updated_columns = {
        "start": chunk["start"] + split_offset,
        "length": length,
        "ids": substring(
            chunk["ids"],
            split_offset * TOKEN_ID.itemsize + 1,
            length * TOKEN_ID.itemsize,
        ),
        "sequence_id": chunk["sequence_id"] + (split_offset > 0).cast("long"),
        "offset": offset,
    }
    return exploded.select(
        *(updated_columns.get(name, chunk[name]).alias(name) for name in placed.columns)
    )


def _with_checksum(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("ids_crc32", crc32("ids"))
