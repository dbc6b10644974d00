"""Near-duplicate embedding detection with a product-quantised inverted index (IVF-PQ) and exact cosine reranking.

Identical vectors are deduplicated first. Each remaining vector is assigned to its nearest inverted list, and only its
PQ code is replicated to the other lists it probes. Lookup tables select candidates there, and only the candidates'
vectors are fetched for exact comparison. Large lists are split into tiles, each of which emits counts and one link per
vector, so a large cluster of near-duplicates is never enumerated pairwise.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, positions_within
from tillhouse.llm.quantization import (
    QuantizedVectors,
    ProductQuantizer,
    padded_dimension,
)
from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.stars import find_local_roots, star_components
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.tiles import compute_block_count, map_tiles, replicate_to_tiles
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, release

_BLOCK_VECTORS = 1_600
_IVF_LIST_KEYS = ["space", "list"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    recall: float = 0.999,
    sample_size: int = 20_000,
    lists: int | None = None,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, the smallest id in its component, and whether that id is its own.

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine is at least
    ``min_cosine``. The index is trained on up to ``sample_size`` vectors and contains all vectors. It has about
    ``lists`` inverted lists, by default the square root of the largest label's vector count, and probes enough of them
    to reach ``recall`` at the threshold; recall is higher for closer pairs. :func:`estimate_link_recall` measures it.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null label.
    Duplicate ids are resolved by keeping the greatest row, and rows with a null id are dropped.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vectors = materialize(_prepare_vectors(embeddings))
    valid_vectors = vectors.dropna(subset="space")
    grouped = valid_vectors.groupBy("digest", "space", "embedding")
    deduplicated = materialize(
        grouped.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    matches = materialize(
        _search_neighbours(deduplicated, min_cosine, recall, sample_size, lists)
    )

    totals = deduplicated.join(
        matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")),
        "vec_id",
        "left",
    )
    totals = totals.selectExpr(
        "digest", "vec_id AS original", "copies - 1 + coalesce(n_links, 0) AS n_links"
    )
    link_counts = materialize(
        skew_join(valid_vectors.select("vec_id", "digest"), totals, "digest").drop(
            "digest"
        )
    )
    roots = star_components(
        link_counts.select("vec_id", "original").union(matches.select("vec_id", "root"))
    )
    release(deduplicated, matches)
    joined = vectors.join(link_counts, "vec_id", "left").join(
        roots.toDF("vec_id", "root"), "vec_id", "left"
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "root IS NULL AS kept",
    )


def estimate_link_recall(
    embeddings: DataFrame, result: DataFrame, min_cosine: float, queries: int = 1_000
) -> float:
    """Estimate the link recall of ``result`` on up to ``queries`` vectors. Return 1 if they have no true links.

    Ground truth comes from a brute-force comparison of the sampled vectors with all rows.
    """
    vectors = materialize(_prepare_vectors(embeddings).dropna(subset="space"))
    sample = bounded_sample(
        vectors.join(result.select("vec_id", "n_links"), "vec_id"), "vec_id", queries
    ).toArrow()

    def count_links(batch: pa.RecordBatch):
        links = 0
        for space in set(batch["space"].to_pylist()) & set(sample["space"].to_pylist()):
            rows, query_rows = (
                side.filter(pc.equal(side["space"], space)) for side in (batch, sample)
            )
            not_self = np.asarray(rows["vec_id"])[:, None] != np.asarray(
                query_rows["vec_id"]
            )
            links += np.sum(
                not_self
                & (
                    _normalize_vectors(rows["embedding"])
                    @ _normalize_vectors(query_rows["embedding"]).T
                    >= min_cosine
                )
            )
        return [[links]]

    true_links = (
        map_batches(vectors, count_links, "links long").agg(F.sum("links")).first()[0]
    )
    release(vectors)
    return pc.sum(sample["n_links"]).as_py() / true_links if true_links else 1.0


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one vector per id, with its blocking key ``space`` (null if invalid) and a ``digest`` of both."""
    rows = embeddings.select(
        col("vec_id").cast("long"), struct("label", "embedding").alias("row")
    )
    unique = (
        rows.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    space = when(
        is_valid, concat_ws(" ", size("embedding"), col("label").cast("string"))
    )
    digest = struct(
        xxhash64("space", "embedding").alias("a"),
        xxhash64("embedding", "space").alias("b"),
    )
    return unique.select("vec_id", "embedding", space.alias("space")).withColumn(
        "digest", digest
    )


def _normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Scale vectors to unit L2 norm in double precision, then truncate or zero-pad them to ``width``."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    rows = Ragged.of_lengths(
        np.asarray(pc.list_flatten(embeddings), np.float64), lengths
    )
    row_ids = rows.owners()
    col_ids = positions_within(lengths)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    values = np.ldexp(
        rows.values,
        -np.frexp(np.maximum.reduceat(np.abs(rows.values), rows.offsets[:-1]))[1][
            row_ids
        ],
    )
    values /= np.sqrt(np.add.reduceat(values**2, rows.offsets[:-1]))[row_ids]
    matrix = np.zeros((len(lengths), width or lengths.max()))
    in_bounds = col_ids < matrix.shape[1]
    matrix[row_ids[in_bounds], col_ids[in_bounds]] = values[in_bounds]
    return matrix


def _search_neighbours(
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_size: int,
    lists: int | None,
) -> DataFrame:
    """Return rows of ``vec_id``, a partial ``n_links`` count, and a ``root`` in the same connected component."""
    space_counts = vectors.groupBy(
        "space", size("embedding").alias("dimensions")
    ).count()
    largest = space_counts.orderBy(desc("count"), "space").first()
    if largest is None:
        return vectors.selectExpr("vec_id", "0L AS n_links", "vec_id AS root")
    sample_table = (
        bounded_sample(vectors, "vec_id", sample_size).select("embedding").toArrow()
    )
    sample = _normalize_vectors(
        sample_table["embedding"], padded_dimension(largest["dimensions"])
    ).astype(np.float32)
    # Centroids are biased towards their training vectors, so tune the probe count on a 20% holdout.
    split = 4 * len(sample) // 5
    quantizer = ProductQuantizer.fit(
        sample[: split or 1], lists or math.isqrt(largest["count"])
    )
    n_probes = quantizer.sufficient_probes(sample[split:], min_cosine, recall)
    index = materialize(_build_ivf_index(vectors, quantizer, n_probes))
    candidates = _select_candidates(index, quantizer, min_cosine)
    candidate_vectors = skew_join(
        candidates, index.select("vec_id", "copies", "probes", "embedding"), "vec_id"
    )
    return _rerank_candidates(candidate_vectors, min_cosine)


def _build_ivf_index(
    df: DataFrame, quantizer: ProductQuantizer, n_probes: int
) -> DataFrame:
    """Add each vector's PQ code and the lists it ``probes``, the first of which is its assigned list (``home``)."""
    rows = df.select("vec_id", "space", "copies", "embedding")

    def encode_batch(batch: pa.RecordBatch):
        vectors = _normalize_vectors(batch["embedding"], quantizer.width).astype(
            np.float32
        )
        nearest = quantizer.nearest_lists(vectors, n_probes)
        list_ids, codewords, squares, errors = quantizer.encode(vectors, nearest[:, 0])
        probes = Ragged.of_matrix(nearest).to_lists()
        codes = Ragged.of_matrix(codewords).to_binary()
        return *batch.columns, probes, list_ids, codes, squares, errors

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    return map_batches(
        rows,
        encode_batch,
        f"{input_schema}, probes array<int>, home int, code binary, square float, error float",
    )


def _select_candidates(
    index: DataFrame, quantizer: ProductQuantizer, min_cosine: float
) -> DataFrame:
    """Return the list members (``as_row``) and query vectors (``as_column``) that may have a link in each tile."""

    def filter_tile(tile: pa.Table):
        as_row, as_column = (np.array(tile[side]) for side in ("as_row", "as_column"))
        members = tile.filter(as_row)
        queries = tile.filter(as_column)
        may_link = np.asarray(queries["vec_id"])[:, None] != np.asarray(
            members["vec_id"]
        )
        if may_link.any():
            codewords = Ragged.of_binary(queries["code"], np.uint8).values.reshape(
                len(queries), -1
            )
            list_ids, squares, errors = (
                np.asarray(queries[name]) for name in ("home", "square", "error")
            )
            vectors = _normalize_vectors(members["embedding"], quantizer.width).astype(
                np.float32
            )
            may_link &= quantizer.may_reach(
                QuantizedVectors(list_ids, codewords, squares, errors),
                vectors,
                min_cosine,
            )
        as_row[as_row.copy()], as_column[as_column.copy()] = may_link.any(
            axis=0
        ), may_link.any(axis=1)
        mask = as_row | as_column
        return (
            *tile.select([*_IVF_LIST_KEYS, "tile", "vec_id"]).filter(mask).columns,
            as_row[mask],
            as_column[mask],
        )

    is_member = col("list") == col("home")
    probes = index.withColumn("list", explode("probes")).withColumn(
        "embedding", when(is_member, col("embedding"))
    )
    block_counts = probes.groupBy(*_IVF_LIST_KEYS).agg(
        compute_block_count(count_if(is_member), _BLOCK_VECTORS).alias("row_blocks"),
        compute_block_count(count("*"), _BLOCK_VECTORS).alias("column_blocks"),
    )
    joined = skew_join(
        probes.drop("probes", "copies"),
        block_counts.where("row_blocks > 0"),
        _IVF_LIST_KEYS,
    )
    tiles = replicate_to_tiles(
        joined, "vec_id", is_member, col("row_blocks"), col("column_blocks")
    )
    schema = "space string, list int, tile long, vec_id long, as_row boolean, as_column boolean"
    return map_tiles(
        tiles.drop("row_blocks", "column_blocks"), _IVF_LIST_KEYS, filter_tile, schema
    )


def _rerank_candidates(candidates: DataFrame, min_cosine: float) -> DataFrame:
    def rerank_tile(tile: pa.Table):
        ids = np.asarray(tile["vec_id"])
        copies = np.asarray(tile["copies"])
        vectors = _normalize_vectors(tile["embedding"])
        probes = np.asarray(pc.list_flatten(tile["probes"])).reshape(len(ids), -1)
        members, queries = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("as_row", "as_column")
        )
        # Vectors that probe each other's lists are compared twice; count the pair only in the smaller id's list.
        list_ids, inverse = np.unique(probes[queries, 0], return_inverse=True)
        is_mutual = np.column_stack(
            [(probes[members] == list_id).any(axis=1) for list_id in list_ids]
        )[:, inverse]
        should_count = ~is_mutual | (ids[members, None] < ids[queries])
        rows, columns = np.nonzero(
            should_count & (vectors[members] @ vectors[queries].T >= min_cosine)
        )
        src, dst = members[rows], queries[columns]
        links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        return (
            ids[links > 0],
            links[links > 0].astype(np.int64),
            ids[find_local_roots(len(ids), src, dst)][links > 0],
        )

    return map_tiles(
        candidates, _IVF_LIST_KEYS, rerank_tile, "vec_id long, n_links long, root long"
    )
