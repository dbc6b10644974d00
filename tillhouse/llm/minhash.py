"""Near-duplicate detection using MinHash LSH, with every match verified against the full shingle sets.

See Broder, "On the resemblance and containment of documents" (1997). No step materializes all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated.
2. Bucket members are compared with the bucket's hub (its most central document), first by signature and then by
   shingle set. This resolves a near-duplicate cluster of any size with about one comparison per document.
3. Any members of a hub's buckets that are not yet known to be connected are compared exactly with all members of
   those buckets, in tiles of bounded size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Ragged,
    WordSpans,
    combine_hashes,
    mix64,
    row_sums,
    window_hashes,
)
from tillhouse.llm.lookups import filter_by_keys
from tillhouse.llm.stars import find_local_roots, star_components
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.texts import clean_text
from tillhouse.llm.tiles import compute_block_count, map_tiles, replicate_to_tiles
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, release, materialize_and_release

# Approximate shingle limit for each side of a tile, and the fixed per-document overhead that counts towards it.
_BLOCK_SHINGLES, _DOCUMENT_OVERHEAD = 700_000, 350
_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Documents match when their shingle sets have a Jaccard similarity of at least ``percent``.

    Each band has ``band_rows`` hash values. The number of bands is chosen so that the false negative probability for a
    pair exactly at the threshold is at most ``miss``. It is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_match_prob = (min(self.percent, 99) / 100) ** self.band_rows
        return math.ceil(math.log(self.miss) / math.log1p(-band_match_prob))

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        word_hashes = WordSpans(pc.ascii_lower(texts)).hashes()
        return window_hashes(
            word_hashes, self.shingle_words, short_as_one=True
        ).distinct()

    def minima(self, shingles: Ragged) -> np.ndarray:
        """Return one signature row per set: its minimum under each hash function ``(a * x + b) mod 2**32``."""
        parameters = (
            mix64(np.arange(1, 2 * self.hashes + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        values = shingles.values.astype(np.uint32)
        non_empty = np.flatnonzero(shingles.lengths)
        starts = shingles.offsets[non_empty]
        hashed = np.empty_like(values)
        minima = np.zeros((len(shingles.lengths), self.hashes), np.uint32)
        for hash_index, (multiplier, increment) in enumerate(parameters):
            np.multiply(values, multiplier | 1, out=hashed)
            hashed += increment
            minima[non_empty, hash_index] = np.minimum.reduceat(hashed, starts)
        return minima

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature, hashing each band's index and values."""
        keys = np.tile(np.arange(self.bands), (len(minima), 1))
        for row in range(self.band_rows):
            keys = combine_hashes(keys, minima[:, row :: self.band_rows])
        return keys.view(np.int64)

    def plausible(self, signature: Column, other: Column) -> Column:
        """Check whether two signatures (one byte per hash) agree enough to be a candidate, by Hoeffding's bound."""
        cutoff = self.hashes * self.percent / 100 - math.sqrt(
            -self.hashes * math.log(self.miss) / 2
        )
        indices = sequence(lit(1), lit(self.hashes))
        return (
            F.size(
                F.filter(
                    indices,
                    lambda i: substring(signature, i, 1) == substring(other, i, 1),
                )
            )
            >= cutoff
        )

    def linked(self, overlap, size, other_size):
        """Check whether sets with ``overlap`` shared shingles meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    The whole ``text`` is split on ASCII whitespace, with only A to Z lowercased. A text with too few words yields one
    shingle. A null, empty or blank text yields none, matches nothing and is ``kept``. Rows that share an id count as
    one document, which can match through any of its texts. Rows with a null id are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sketches = materialize(_compute_signatures(texts, minhash))
    non_empty = sketches.where("n_shingles > 0")
    unique_docs = materialize(
        non_empty.groupBy(*non_empty.drop("doc_id").columns).agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_edges = skew_join(
        non_empty.select("doc_id", "digest"),
        unique_docs.selectExpr("digest", "doc_id AS hub"),
        "digest",
    )

    members = materialize(_bucket_members(unique_docs))
    sets = materialize(
        _shingle_sets(
            filter_by_keys(
                texts, members.select("doc_id").distinct(), "semi"
            ).distinct(),
            minhash,
        )
    )
    candidates = materialize_and_release(members, _hub_candidate_pairs(members))
    hub_edges = materialize(_verified_hub_edges(candidates, unique_docs, sets, minhash))
    non_hub_edges = materialize(
        _verified_non_hub_edges(candidates, hub_edges, sets, minhash)
    )
    roots = star_components(
        exact_edges.drop("digest")
        .union(hub_edges.select("doc_id", "hub"))
        .union(non_hub_edges)
    )
    release(unique_docs, sets, candidates, hub_edges, non_hub_edges)

    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return shingle_counts.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, without repeats, and all rows with a null id."""
    dropped_ids = (
        find_near_duplicates(docs, minhash).where(~col("kept")).select("doc_id")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    repeated_ids = rows.groupBy("doc_id").count().where("count > 1").drop("count")
    ids_to_dedup = materialize(repeated_ids.join(dropped_ids, "doc_id", "anti"))
    window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy("doc_id")
    deduped = (
        filter_by_keys(rows, ids_to_dedup, "semi")
        .withColumn("repeat", row_number().over(window))
        .where("repeat = 1")
    )
    return (
        filter_by_keys(rows, materialize(dropped_ids.union(ids_to_dedup)), "anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's shingle count, 128-bit set digest, signature (low byte of each minimum) and LSH buckets."""

    def sketch_batch(batch: pa.RecordBatch):
        shingles = minhash.shingles(batch["text"])
        minima = minhash.minima(shingles)
        digests = np.column_stack(
            [
                row_sums(shingles),
                row_sums(Ragged(mix64(shingles.values), shingles.offsets)),
            ]
        )
        digests, signatures = (
            Ragged.of_matrix(matrix).to_binary()
            for matrix in (digests, minima.astype(np.uint8))
        )
        buckets = Ragged.of_matrix(minhash.buckets(minima)).to_lists()
        return batch["doc_id"], shingles.lengths, digests, signatures, buckets

    schema = "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>"
    return map_batches(
        texts.select("doc_id", clean_text()), sketch_batch, schema, sized_by="text"
    )


def _shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute full shingle sets. They are larger than the texts, so are only built for documents sharing a bucket."""

    def shingle_batch(batch: pa.RecordBatch):
        return batch["doc_id"], minhash.shingles(batch["text"]).to_binary()

    return map_batches(
        texts.select("doc_id", clean_text()),
        shingle_batch,
        "doc_id long, shingles binary",
        sized_by="text",
    )


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return the members of shared buckets. ``pull`` is a document's centrality: its shared buckets' total size."""
    entries = unique_docs.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return skew_join(entries, shared_buckets, "bucket").select(
        *entries.columns, centrality.alias("pull")
    )


def _hub_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket's most central document, its ``hub``, with the other members, and deduplicate the pairs."""
    hubs = members.groupBy("bucket").agg(
        F.max(struct("pull", col("doc_id").alias("hub"))).alias("best")
    )
    joined = skew_join(members.drop("pull"), hubs.select("bucket", "best.*"), "bucket")
    return joined.where("doc_id != hub").drop("bucket").distinct()


def _verified_hub_edges(
    candidates: DataFrame, unique_docs: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges between ``doc_id`` and ``hub``, with the hub's centrality as ``pull``."""

    def join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        values = lookup.select("doc_id", column)
        return skew_join(
            skew_join(pairs, values.toDF("doc_id", "own"), "doc_id"),
            values.toDF("hub", "other"),
            "hub",
        )

    def verify(batch: pa.RecordBatch):
        left, right = (
            Ragged.of_binary(batch[side], np.uint64) for side in ("own", "other")
        )
        overlaps = [
            len(np.intersect1d(left.row(i), right.row(i), assume_unique=True))
            for i in range(len(batch))
        ]
        return (
            batch.select(columns)
            .filter(minhash.linked(np.array(overlaps), left.lengths, right.lengths))
            .columns
        )

    columns = ["doc_id", "hub", "pull"]
    with_signatures = join_both_sides(
        candidates.select(columns), unique_docs, "signature"
    )
    filtered = with_signatures.where(
        minhash.plausible(col("own"), col("other"))
    ).select(columns)
    return map_batches(
        join_both_sides(filtered, sets, "shingles"),
        verify,
        "doc_id long, hub long, pull long",
        sized_by="own",
    )


def _verified_non_hub_edges(
    candidates: DataFrame, hub_edges: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges connecting the remaining similar members of each bucket. Buckets are grouped by hub.

    A document's cluster label (``camp``) is the most central hub it matches, or its own id. Members of the same cluster
    need no comparison, so each hub's largest cluster only appears on the column side of the tiles.
    """

    def compare_tile(tile: pa.Table):
        shingles = Ragged.of_binary(tile["shingles"], np.uint64)
        rows, columns = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("as_row", "as_column")
        )
        sizes = shingles.lengths
        overlaps = _intersection_sizes(shingles, rows, columns)
        left, right = np.nonzero(
            minhash.linked(overlaps, sizes[rows, None], sizes[columns])
        )
        labels, label_indices = np.unique(tile["camp"].to_numpy(), return_inverse=True)
        roots = labels[
            find_local_roots(
                len(labels), label_indices[rows[left]], label_indices[columns[right]]
            )
        ]
        return labels[roots != labels], roots[roots != labels]

    clusters = hub_edges.groupBy("doc_id").agg(
        F.max(struct("pull", "hub"))["hub"].alias("camp")
    )
    members = candidates.join(clusters, "doc_id", "left").withColumn(
        "camp", coalesce("camp", "doc_id")
    )
    weights = members.groupBy("hub", "camp").agg(
        F.sum(col("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight")
    )
    block_counts = weights.groupBy("hub").agg(
        F.max(struct("weight", "camp"))["camp"].alias("largest"),
        compute_block_count(F.sum("weight") - F.max("weight"), _BLOCK_SHINGLES).alias(
            "row_blocks"
        ),
        compute_block_count(F.sum("weight"), _BLOCK_SHINGLES).alias("column_blocks"),
    )
    unresolved = skew_join(members, block_counts.where("row_blocks > 0"), "hub")
    tiles = replicate_to_tiles(
        unresolved,
        "doc_id",
        expr("camp != largest"),
        col("row_blocks"),
        col("column_blocks"),
    )
    with_shingles = skew_join(
        tiles.select("hub", "tile", "as_row", "as_column", "camp", "doc_id"),
        sets,
        "doc_id",
    )
    return map_tiles(with_shingles, ["hub"], compare_tile, "camp long, root long")


def _intersection_sizes(
    sets: Ragged, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the values each set in ``rows`` shares with each other set in ``columns``, using incidence matrices."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = sets.owners()[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    value_ids = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    n_shared = value_ids[-1] + 1 if len(value_ids) else 0
    width = max(1, min(n_shared, _MATRIX_CELLS // len(sets.lengths)))
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, n_shared, width):
        block = slice(*np.searchsorted(value_ids, [start, start + width]))
        incidence = np.zeros((len(sets.lengths), width), np.float32)
        incidence[set_ids[block], value_ids[block] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps
