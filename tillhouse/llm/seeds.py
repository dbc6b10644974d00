"""Match every word k-mer in a corpus to its first occurrence.

There are as many k-mers as words and most occur once, so they are shuffled as one packed binary value per batch and
hash bucket. Only k-mers shared by multiple documents are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    octet_length,
    struct,
    when,
)

from tillhouse.llm.arrays import (
    Ragged,
    WordSpans,
    changes,
    combine_hashes,
    mix64,
    positions_within,
    run_start_indices,
    window_hashes,
)
from tillhouse.llm.tasks import map_batches, map_groups, ship_package
from tillhouse.llm.texts import clean_text
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, materialize_and_release

_TEXT_BYTES_PER_BUCKET = 4 << 20
_KMER_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("turn", "<i4"),
        ("crowded", "?"),
    ]
)
_NOT_FIRST_OCCURRENCE = "doc_id != source_doc_id OR position != source_position"
_SHARED_SEED_SCHEMA = "doc_id long, position int, seed long, source_doc_id long, source_position int, crowded boolean, looping boolean"
_SOURCE_STRUCT = "struct<source_doc_id long, source_position int>"
_LINKED_SEED_SCHEMA = f"doc_id long, position int, first {_SOURCE_STRUCT}, previous {_SOURCE_STRUCT}, edge_seed long, slice int, closing boolean"


def find_seed_matches(texts: DataFrame, seed_words: int, loop_words: int) -> DataFrame:
    """Return a scratch table matching each later occurrence of a cross-document k-mer to its first occurrence.

    In repetitive text, a k-mer recurs within ``loop_words``. Hashing in its offset from the start of the loop gives
    each repetition its own seed, so two repetitive texts match along a single diagonal. A repetition beyond those in
    all earlier texts still duplicates their words, so it is kept as a self-match.
    """
    texts = texts.select("doc_id", clean_text())
    num_buckets = (
        1
        + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // _TEXT_BYTES_PER_BUCKET
    )

    def pack_kmers(batch: pa.RecordBatch):
        hashes = window_hashes(WordSpans(batch["text"]).hashes(), seed_words)
        kmers, bucket_keys = _assign_kmer_buckets(
            batch["doc_id"].to_numpy(), hashes, loop_words
        )
        return _serialize_buckets(
            kmers,
            (bucket_keys % np.uint64(num_buckets)).astype(
                np.min_scalar_type(num_buckets)
            ),
        )

    packed = map_batches(
        texts, pack_kmers, "bucket long, kmers binary", sized_by="text"
    )
    shared = materialize(
        map_groups(packed, ["bucket"], _find_shared_kmers, _SHARED_SEED_SCHEMA)
    )
    hot_seeds = _with_first_occurrence(
        shared.where("crowded").drop("source_doc_id", "source_position")
    )
    hot_seeds = hot_seeds.where(f"looping OR {_NOT_FIRST_OCCURRENCE}")
    return materialize_and_release(
        shared,
        shared.where("NOT crowded").unionByName(hot_seeds).drop("crowded", "looping"),
    )


def find_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Return the ``source_doc_id`` and ``source_position`` of the first occurrence of each ``seed``."""
    return (
        seeds.groupBy("seed")
        .agg(F.min(_source_struct()).alias("first"))
        .select("seed", "first.*")
    )


def match_earlier_occurrences(seeds: DataFrame) -> DataFrame:
    """Match each occurrence to its seed's first position in the earliest and nearest preceding documents containing it.

    A single sort finds both. A frequent seed can span several range partitions, so boundary state is carried forward
    from the preceding partitions.
    """
    ship_package(seeds.sparkSession)
    sorted_seeds = seeds.repartitionByRange("seed", "doc_id").sortWithinPartitions(
        "seed", "doc_id", "position"
    )
    linked = materialize(
        sorted_seeds.mapInArrow(_link_seeds_in_partition, _LINKED_SEED_SCHEMA)
    )
    partition_ends = linked.where("closing").withColumnRenamed("slice", "ended")
    join_keys = ["edge_seed", "slice"]
    spanning_seeds = (
        linked.select(join_keys)
        .dropna()
        .distinct()
        .join(partition_ends, "edge_seed")
        .where("ended < slice")
    )
    carryover = spanning_seeds.groupBy(join_keys).agg(
        F.min("first").alias("earliest"), F.max(_source_struct()).alias("latest")
    )

    first = coalesce("earliest", "first")
    previous = when(
        col("previous.source_doc_id") < col("doc_id"), col("previous")
    ).otherwise(col("latest"))
    sources = inline(array(first, when(previous != first, previous)))
    occurrences = linked.where("NOT closing").join(
        broadcast(carryover), join_keys, "left"
    )
    return occurrences.select("doc_id", "position", sources).where(
        "source_doc_id < doc_id"
    )


def _link_seeds_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link a partition's sorted seeds to their earlier occurrences, yielding ``_LINKED_SEED_SCHEMA`` rows.

    Emits occurrences whose seed appears in an earlier document, plus all occurrences of the partition's first seed.
    An extra ``closing`` row records the last document containing the last seed. ``edge_seed`` is set only on that row
    and on the rows of the first seed.
    """

    def build_linked_batch(row_indices: np.ndarray, is_closing: bool) -> pa.RecordBatch:
        def take_sources(indices: np.ndarray) -> pa.Array:
            return pa.StructArray.from_arrays(
                [doc_ids[indices], positions[indices]],
                ["source_doc_id", "source_position"],
            )

        columns = {
            "doc_id": doc_ids[row_indices],
            "position": positions[row_indices],
            "first": take_sources(seed_starts[row_indices]),
            "previous": take_sources(prev_doc_starts[row_indices]),
            "edge_seed": pa.array(
                seeds[row_indices],
                mask=None if is_closing else seeds[row_indices] != first_seed,
            ),
            "slice": np.full(
                len(row_indices), TaskContext.get().partitionId(), np.int32
            ),
            "closing": np.full(len(row_indices), is_closing),
        }
        return pa.record_batch(columns)

    carryover = None
    for batch in batches:
        if carryover is None:
            carryover, first_seed = pa.table(batch[:0]), batch["seed"][0].as_py()
        table = pa.concat_tables([carryover, pa.table(batch)])
        doc_ids, positions, seeds = (
            table[name].to_numpy() for name in ("doc_id", "position", "seed")
        )
        seed_starts, doc_starts = run_start_indices(changes(seeds)), run_start_indices(
            changes(seeds) | changes(doc_ids)
        )
        prev_doc_starts = doc_starts[np.maximum(doc_starts - 1, seed_starts)]
        output_indices = np.flatnonzero(
            (doc_starts > seed_starts) | (seeds == first_seed)
        )
        yield build_linked_batch(
            output_indices[output_indices >= len(carryover)], is_closing=False
        )
        carryover = table.take([seed_starts[-1], prev_doc_starts[-1], doc_starts[-1]])
    if carryover is not None:
        yield build_linked_batch(doc_starts[-1:], is_closing=True)


def _with_first_occurrence(seeds: DataFrame) -> DataFrame:
    return skew_join(seeds, find_first_occurrences(seeds), "seed")


def _source_struct() -> Column:
    return struct(
        col("doc_id").alias("source_doc_id"), col("position").alias("source_position")
    )


def _assign_kmer_buckets(
    doc_ids: np.ndarray, hashes: Ragged, loop_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-mers of a batch and their bucket keys.

    A k-mer found in multiple documents of the batch is flagged as hot (``crowded``). One occurrence is bucketed by hash
    to propagate the flag to that bucket. The rest are bucketed by document, so frequent k-mers do not cause skew.
    """
    kmers = np.zeros(len(hashes.values), _KMER_DTYPE)
    doc_indices = hashes.owners()
    kmers["hash"], kmers["doc_id"], kmers["position"] = (
        hashes.values,
        doc_ids[doc_indices],
        positions_within(hashes.lengths),
    )
    order = np.argsort(hashes.values, kind="stable")
    is_new_hash = changes(hashes.values[order])
    positions = kmers["position"][order]
    is_loop_start = (
        is_new_hash
        | changes(doc_indices[order])
        | (np.diff(positions, prepend=0) >= loop_words)
    )
    is_hot = _any_per_run(is_new_hash, ~is_new_hash & changes(kmers["doc_id"][order]))
    kmers["turn"][order], kmers["crowded"][order] = (
        positions - positions[run_start_indices(is_loop_start)],
        is_hot,
    )
    bucket_keys = hashes.values.copy()
    rebucket_indices = order[is_hot & ~is_new_hash]
    bucket_keys[rebucket_indices] = mix64(
        kmers["doc_id"][rebucket_indices].view(np.uint64)
    )
    return kmers, bucket_keys


def _serialize_buckets(kmers: np.ndarray, bucket_ids: np.ndarray) -> tuple[list, list]:
    """Return the bucket ids and each bucket's serialized k-mers, byte-transposed for better compression."""
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(changes(bucket_ids[order]))
    kmer_bytes = (
        kmers.view(np.uint8).reshape(-1, _KMER_DTYPE.itemsize).take(order, axis=0)
    )
    return bucket_ids[order[starts]].tolist(), [
        chunk.T.tobytes() for chunk in np.split(kmer_bytes, starts)[1:]
    ]


def _find_shared_kmers(bucket: pa.Table) -> tuple:
    """Return a bucket's cross-document k-mers as ``_SHARED_SEED_SCHEMA`` columns.

    Hot (``crowded``) k-mers also occur in other buckets, so their source must be resolved later.
    """
    chunks = [
        np.frombuffer(chunk, np.uint8).reshape(_KMER_DTYPE.itemsize, -1).T
        for chunk in bucket["kmers"].to_pylist()
    ]
    kmers = np.ascontiguousarray(np.concatenate(chunks)).view(_KMER_DTYPE).ravel()
    order = np.argsort(kmers["hash"])
    is_new_hash = changes(kmers["hash"][order])
    kmers["crowded"][order] = is_hot = _any_per_run(
        is_new_hash, kmers["crowded"][order]
    )
    kmers = kmers.take(
        order[
            is_hot
            | _any_per_run(is_new_hash, ~is_new_hash & changes(kmers["doc_id"][order]))
        ]
    )
    kmers = kmers.take(np.lexsort((kmers["position"], kmers["doc_id"])))

    doc_ids = kmers["doc_id"]
    positions = kmers["position"]
    seeds = combine_hashes(kmers["turn"], kmers["hash"]).view(np.int64)
    _, first_indices, group_ids = np.unique(
        seeds, return_index=True, return_inverse=True
    )
    source_ids = doc_ids[first_indices[group_ids]]
    source_positions = positions[first_indices[group_ids]]
    is_hot, is_looping = kmers["crowded"], kmers["turn"] > 0
    keep_mask = (
        is_hot | is_looping | (doc_ids != source_ids) | (positions != source_positions)
    )
    return tuple(
        column[keep_mask]
        for column in (
            doc_ids,
            positions,
            seeds,
            source_ids,
            source_positions,
            is_hot,
            is_looping,
        )
    )


def _any_per_run(is_run_start: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return, for each element, whether any flag in its run is set."""
    return np.logical_or.reduceat(flags, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
