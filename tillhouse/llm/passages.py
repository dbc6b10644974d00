"""Detect exact and near-duplicate passages across documents with seed-chain-align, and remove the later copies.

1. Every word k-mer is a seed. Seeds are short enough that the edits allowed in a passage cannot break all of them.
2. Every occurrence of a shared seed is matched with the seed's first occurrence, so the number of matches is linear
   rather than quadratic in the number of documents that contain a passage.
3. The matches of each document pair are chained, and only the words around each chain are fetched and aligned. Pairs
   with many matches are processed first. Outside the resulting passages, a single match triggers an alignment,
   unless a prefilter on one-byte hashes of the surrounding words rules out a passage.
4. Earlier documents that contain only fragments of a passage can capture all of its matches. The remaining seeds are
   therefore also matched with their first remaining occurrence and their previous occurrence, as are seed pairs that
   are too far apart to fit in a fragment.
5. Every minimum-length window that may still be a duplicate is looked up among all windows of the corpus. This catches
   any remaining exact copy, including the extra repetitions of periodic text that is longer than all earlier copies.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    greatest,
    lag,
    lead,
    length,
    lit,
    pmod,
    struct,
    substring,
    udf,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    Ragged,
    WordSpans,
    changes,
    positions_within,
    window_hashes,
)
from tillhouse.llm.chaining import (
    align_chain,
    chain_runs,
    find_diagonal_runs,
    may_align,
)
from tillhouse.llm.lookups import filter_by_keys, build_bloom_filter
from tillhouse.llm.seeds import (
    find_first_occurrences,
    match_earlier_occurrences,
    find_seed_matches,
)
from tillhouse.llm.tasks import (
    rows_to_columns,
    map_batches,
    map_batched_groups,
    ship_package,
)
from tillhouse.llm.texts import WORD_PATTERN, clean_text
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    release,
    shuffles_freed,
    materialize_and_release,
)

_WORD_DTYPE = np.dtype(np.uint32)
_SEED_SCHEMA = "doc_id long, position int, seed long"

# Excerpts up to this total size are shuffled in a single pass, even for a small corpus.
_LEAST_PASS_BYTES = 256 << 20


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters for repeated passage detection.

    A passage has at least ``min_words`` words, of which a fraction ``identity`` must match its source without edits.
    Seeds are k-mers of ``seed_words`` words, and matches within ``window`` words on a diagonal are merged into one run.
    Chaining applies a penalty of ``gap_cost`` per word between seeds and skips at most ``max_gap`` words. An alignment
    stops after more than ``max_edit_run`` consecutive edits.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 4
    window: int = 16
    gap_cost: float = 0.05
    max_gap: int = 100
    max_edit_run: int = 6

    def __post_init__(self):
        if (
            min(self.seed_words, self.window, self.least_seeds(self.min_words)) < 1
            or self.max_gap < self.min_words
        ):
            raise ValueError(
                f"a passage must keep a seed whatever its edits, and fit into a gap: {self}"
            )

    def least_seeds(self, words: int) -> int:
        """Return the minimum number of seeds that a passage of this length shares with its source.

        Each edit breaks up to ``seed_words`` seeds.
        """
        return math.ceil(
            words * (1 - self.seed_words * (1 - self.identity))
            - self.seed_words
            + 1
            - 1e-9
        )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row for each passage that duplicates a passage in a document with a smaller id.

    A passage spans the zero-based word range [``start_word``, ``end_word``) and differs by ``n_edits`` edits from the
    range [``source_start_word``, ``source_end_word``) of ``source_doc_id``. Passages may overlap but are never nested.
    They cover every window of ``min_words`` words that appears verbatim in an earlier document, so periodic text that
    is longer than its source yields several rows with the same source range. Repetition within a single document is
    handled by the quality rules.

    Texts are searched in full; null, empty and short texts have no passages. Rows with a null id are ignored. If rows
    share an id, only the lexicographically greatest text is searched, and ``text_hash`` identifies it.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    with shuffles_freed(docs.sparkSession):
        matches = find_seed_matches(texts, search.seed_words, search.min_words)
        words = materialize(_hash_words(texts))
        strong_passages = materialize_with_cleanup(
            _find_strong_match_passages, matches, words, search
        )

        uncovered_matches = materialize_and_release(
            matches, _filter_uncovered_seeds(matches, strong_passages, search)
        )
        weak_passages = materialize_with_cleanup(
            _find_weak_match_passages, uncovered_matches, words, search
        )

        windows = materialize_with_cleanup(
            _find_exact_window_matches,
            uncovered_matches,
            strong_passages.union(weak_passages),
            words,
            search,
        )
        release(uncovered_matches)
        window_passages = _align_matches(windows, words, search)
        passages = materialize(
            _drop_nested_passages(
                union_by_name(
                    [
                        strong_passages,
                        weak_passages,
                        window_passages,
                        _windows_to_passages(windows, search),
                    ]
                )
            )
        )
    release(words, strong_passages, weak_passages, windows, window_passages)
    return passages


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Replace the given passages in ``docs`` with line breaks, and update ``n_chars`` if that column exists.

    Documents left with no words are dropped. All other rows are kept, and rows without a passage are unchanged.
    """
    ship_package(docs.sparkSession)
    join_keys = ["doc_id", "text_hash"]
    spans = passages.groupBy(join_keys).agg(
        collect_list(array("start_word", "end_word")).alias("spans")
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    # Mark the UDF as nondeterministic, or Spark evaluates it twice: once for the filter and once for the projection.
    remaining_text = udf(_remove_spans, "string", useArrow=True).asNondeterministic()(
        clean_text("row.text"), "spans"
    )
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("rest").cast(docs.schema["n_chars"].dataType)
        )
    affected_keys = passages.select(join_keys).distinct()
    trimmed_docs = skew_join(
        filter_by_keys(keyed_docs, affected_keys, "semi"), spans, join_keys
    ).select("row", remaining_text.alias("rest"))
    unchanged_docs = filter_by_keys(keyed_docs, affected_keys, "anti").select("row")
    return unchanged_docs.union(
        trimmed_docs.where("rest != ''").select(updated_row)
    ).select("row.*")


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    word_offsets = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    parts, cursor = [], 0
    for start, end in [
        *sorted(map(tuple, spans)),
        (len(word_offsets), len(word_offsets)),
    ]:
        if start > cursor:
            parts.append(text[word_offsets[cursor][0] : word_offsets[start - 1][1]])
        cursor = max(cursor, end)
    return "\n".join(parts)


def _filter_dense_seeds(seeds: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Keep the seeds in regions dense enough to be a passage, which eliminates most chance matches.

    Any passage of twice the minimum length has a half that is also a passage, so longer ranges need not be checked.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    position = col("position")
    max_words_by_seed_count = {
        search.least_seeds(n_words): n_words
        for n_words in range(search.min_words, 2 * search.min_words)
    }
    last_positions = {
        n_words: lead(position, count - 1).over(doc_window)
        for count, n_words in max_words_by_seed_count.items()
    }
    region_ends = [
        when(last + search.seed_words - position <= n_words, last)
        for n_words, last in last_positions.items()
    ]
    annotated = seeds.withColumn("reach", greatest(lit(-1), *region_ends)).withColumn(
        "reach", F.max("reach").over(doc_window)
    )
    return annotated.where("position <= reach").drop("reach")


def _hash_words(texts: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch):
        hashes = WordSpans(batch["text"]).hashes()
        truncated_hashes = (
            Ragged(hashes.values.astype(dtype), hashes.offsets).to_binary()
            for dtype in (_WORD_DTYPE, np.uint8)
        )
        return batch["doc_id"], batch["text_hash"], *truncated_hashes

    deduplicated = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    cleaned = deduplicated.select(
        "doc_id", xxhash64("text").alias("text_hash"), clean_text()
    )
    return map_batches(
        cleaned,
        hash_batch,
        "doc_id long, text_hash long, words binary, word_bytes binary",
        sized_by="text",
    )


def _find_strong_match_passages(
    matches: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages in document pairs whose match count reaches the minimum seed count of a passage."""
    chains = materialize(
        _chain_matches(matches, search, search.least_seeds(search.min_words))
    )
    is_short = element_at("xs", -1) - element_at("xs", 1) < search.min_words
    return _aligned(
        chains.where(~is_short).union(
            _filter_candidate_chains(chains.where(is_short), words, search)
        ),
        words,
        search,
    )


def _find_weak_match_passages(
    matches: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages anchored by any single match, or by a match of its seed with another occurrence."""
    chains = materialize_with_cleanup(_chain_weak_matches, matches, search)
    return _aligned(_filter_candidate_chains(chains, words, search), words, search)


def _chain_weak_matches(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    matches = materialize(_filter_dense_seeds(matches, search))
    seeds = matches.select("doc_id", "position", "seed")
    seeds = materialize(seeds.union(_build_paired_seeds(seeds, search)))
    all_matches = union_by_name([matches, match_earlier_occurrences(seeds)])
    release(seeds)
    return _chain_matches(all_matches, search, least_matches=1)


def _build_paired_seeds(seeds: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Build a composite seed from each pair that could start and end a minimum-length passage, allowing insertions."""
    min_offset = search.min_words - search.seed_words
    max_insertions = round(search.min_words * (1 - search.identity))
    lookahead_window = (
        Window.partitionBy("doc_id")
        .orderBy("position")
        .rangeBetween(min_offset, min_offset + max_insertions)
    )
    pairs = seeds.withColumn(
        "ends", collect_list("seed").over(lookahead_window)
    ).withColumn("end", explode("ends"))
    return pairs.select("doc_id", "position", xxhash64("seed", "end").alias("seed"))


def _align_matches(
    matches: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Chain and align the matches, and return the resulting passages as a scratch table."""
    # Materialize the chains, or chaining and alignment may run in the same task, which then needs two Python workers.
    chains = materialize(_chain_matches(matches, search, least_matches=1))
    return materialize_and_release(chains, _aligned(chains, words, search))


def _chain_matches(
    matches: DataFrame, search: PassageSearchConfig, least_matches: int
) -> DataFrame:
    """Return one row per chain, with its surrounding word range in both documents and its anchors relative to each."""

    def chain_batch(batch: pa.Table):
        doc_ids, source_ids, xs, ys = (column.to_numpy() for column in batch.columns)
        order = np.lexsort((xs, ys - xs, source_ids, doc_ids))
        pair_ids = np.cumsum(changes(doc_ids[order]) | changes(source_ids[order]))
        is_distinct = changes(pair_ids) | changes(xs[order]) | changes(ys[order])
        keep_mask = is_distinct & (np.bincount(pair_ids)[pair_ids] >= least_matches)
        order = order[keep_mask]
        pair_ids = pair_ids[keep_mask]
        doc_ids, source_ids, xs, ys = (
            doc_ids[order],
            source_ids[order],
            xs[order],
            ys[order],
        )

        runs = find_diagonal_runs(pair_ids, xs, ys, search.window)
        chains = chain_runs(
            runs, pair_ids, xs, ys, search.seed_words, search.gap_cost, search.max_gap
        )
        first = chains.values[chains.offsets[:-1]]
        last = chains.values[chains.offsets[1:] - 1]
        x, y = (
            np.maximum(positions[first] - search.max_gap, 0) for positions in (xs, ys)
        )
        end_padding = search.seed_words + search.max_gap
        chain_ids = chains.owners()
        anchors = xs[chains.values] - x[chain_ids], ys[chains.values] - y[chain_ids]
        anchor_lists = (
            Ragged(positions, chains.offsets).to_lists() for positions in anchors
        )
        return (
            doc_ids[first],
            x,
            xs[last] + end_padding,
            source_ids[first],
            y,
            ys[last] + end_padding,
            *anchor_lists,
        )

    # A document has at most three matches per seed.
    cross_doc_matches = matches.where("doc_id != source_doc_id").select(
        "doc_id", "source_doc_id", "position", "source_position"
    )
    schema = "doc_id long, x int, x_end int, source_doc_id long, y int, y_end int, xs array<int>, ys array<int>"
    return map_batched_groups(cross_doc_matches, "doc_id", chain_batch, schema)


def _filter_candidate_chains(
    chains: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Keep the chains that may contain a passage. Most chains only cover a line or phrase shared by two documents.

    Excerpts overlap and can total many times the corpus size, so they are processed in passes that each shuffle no
    more than the size of ``words``.
    """
    columns = chains.columns
    schema = chains.schema.toDDL()

    def filter_batch(batch: pa.RecordBatch):
        sequences = (
            Ragged.of_binary(batch[column], np.uint8)
            for column in ("words", "source_words")
        )
        return (
            batch.select(columns)
            .filter(may_align(*sequences, search.identity, search.min_words))
            .columns
        )

    byte_hashes = words.selectExpr("doc_id", "word_bytes AS words")
    bytes_per_pass = max(
        _WORD_DTYPE.itemsize
        * (byte_hashes.agg(F.sum(length("words"))).first()[0] or 0),
        _LEAST_PASS_BYTES,
    )
    n_passes = (
        1
        + (chains.agg(F.sum(col("y_end") - col("y"))).first()[0] or 0) // bytes_per_pass
    )
    buckets = (
        chains.where(pmod(xxhash64("doc_id"), n_passes) == bucket)
        for bucket in range(n_passes)
    )
    excerpts = (_with_excerpts(bucket, byte_hashes, word_size=1) for bucket in buckets)
    return union_by_name(
        materialize(map_batches(bucket, filter_batch, schema, sized_by="words"))
        for bucket in excerpts
    )


def _with_excerpts(chains: DataFrame, words: DataFrame, word_size: int) -> DataFrame:
    """Add ``words`` and ``source_words`` columns, sliced to each chain's word ranges."""

    def slice_words(column: str, start_col: str):
        return substring(
            column,
            word_size * col(start_col) + 1,
            word_size * (col(f"{start_col}_end") - col(start_col)),
        )

    sources = words.selectExpr("doc_id AS source_doc_id", "words AS source_words")
    sources = filter_by_keys(sources, chains.select("source_doc_id").distinct(), "semi")
    words = filter_by_keys(words, chains.select("doc_id").distinct(), "semi")
    chains = skew_join(chains, sources, "source_doc_id").withColumn(
        "source_words", slice_words("source_words", "y")
    )
    return skew_join(chains, words, "doc_id").withColumn(
        "words", slice_words("words", "x")
    )


def _aligned(
    chains: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Align each chain and return the resulting passages."""

    def iter_passages(chain: dict):
        doc_words, source_words = (
            np.frombuffer(chain[column], _WORD_DTYPE).tolist()
            for column in ("words", "source_words")
        )
        x = chain["x"]
        y = chain["y"]
        anchors = zip(chain["xs"], chain["ys"])
        for alignment in align_chain(
            doc_words,
            source_words,
            anchors,
            search.identity,
            search.max_edit_run,
            search.min_words,
        ):
            if alignment.x_end - alignment.x >= search.min_words:
                source_span = (
                    chain["source_doc_id"],
                    y + alignment.y,
                    y + alignment.y_end,
                )
                yield chain[
                    "doc_id"
                ], x + alignment.x, x + alignment.x_end, *source_span, alignment.edits, chain[
                    "text_hash"
                ]

    def align_batch(batch: pa.RecordBatch):
        return rows_to_columns(
            (
                passage
                for chain in batch.to_pylist()
                for passage in iter_passages(chain)
            ),
            8,
        )

    chains = _with_excerpts(chains, words.drop("word_bytes"), _WORD_DTYPE.itemsize)
    schema = (
        "doc_id long, start_word long, end_word long, source_doc_id long, source_start_word long, "
        "source_end_word long, n_edits long, text_hash long"
    )
    return map_batches(chains, align_batch, schema, sized_by="words")


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, prefer the fewest edits, then the earliest source."""
    sort_keys = (
        "start_word",
        desc("end_word"),
        "n_edits",
        "source_doc_id",
        "source_start_word",
        "source_end_word",
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = passages.withColumn(
        "covered_to", zeroifnull(F.max("end_word").over(preceding_window))
    )
    return with_coverage.where("end_word > covered_to").drop("covered_to")


def _filter_uncovered_seeds(
    seeds: DataFrame, passages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Keep the seeds that are not fully contained in any passage of their document."""
    seeds_and_spans = union_by_name(
        [
            seeds,
            passages.selectExpr("doc_id", "int(start_word) AS position", "end_word"),
        ]
    )
    covered_to = F.max("end_word").over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    with_coverage = seeds_and_spans.withColumn("covered_to", zeroifnull(covered_to))
    return with_coverage.where(
        f"seed IS NOT NULL AND position + {search.seed_words} > covered_to"
    ).select(seeds.columns)


def _find_exact_window_matches(
    seeds: DataFrame, passages: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Match uncovered windows with exact copies in earlier documents.

    For a run of consecutive windows, keep only enough matches to cover the run.
    """

    def probe_batch(batch: pa.RecordBatch):
        windows = window_hashes(
            Ragged.of_binary(batch["words"], _WORD_DTYPE), search.min_words
        )
        hashes = windows.values.view(np.int64)
        keep_mask = might_contain(hashes)
        return (
            batch["doc_id"].take(windows.owners()[keep_mask]),
            positions_within(windows.lengths)[keep_mask],
            hashes[keep_mask],
        )

    words = words.drop("word_bytes")
    uncovered_windows = materialize(
        _find_uncovered_windows(seeds, passages, words, search)
    )
    might_contain = build_bloom_filter(uncovered_windows, "seed")
    occurrences = filter_by_keys(
        map_batches(words, probe_batch, _SEED_SCHEMA, sized_by="words"),
        uncovered_windows.select("seed").distinct(),
        "semi",
    )
    matches = skew_join(
        uncovered_windows, find_first_occurrences(occurrences), "seed"
    ).where("source_doc_id < doc_id")
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    position = col("position")
    is_interior = (
        lead(position).over(doc_window) - lag(position).over(doc_window)
    ).eqNullSafe(2)
    return (
        matches.withColumn("needed", ~is_interior | (position % search.min_words == 0))
        .where("needed")
        .drop("needed")
    )


def _find_uncovered_windows(
    seeds: DataFrame, passages: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the windows of ``min_words`` words that may still be duplicates, as seed rows.

    A window qualifies if it has a word outside all passages and each of its k-mers is in a passage or in ``seeds``.
    """

    def rolling_sum(mask: np.ndarray, width: int) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(mask)])
        return prefix_sums[width:] - prefix_sums[:-width]

    def select_windows(batch: pa.RecordBatch):
        windows = window_hashes(
            Ragged.of_binary(batch["words"], _WORD_DTYPE), search.min_words
        )
        selected = Ragged(np.zeros(len(windows.values), bool), windows.offsets)
        for row, (positions, spans) in enumerate(
            zip(batch["positions"].to_pylist(), batch["spans"].to_pylist())
        ):
            is_uncovered = np.ones(len(selected.row(row)) + search.min_words - 1, bool)
            is_unmatched = ~np.isin(
                np.arange(len(is_uncovered) - search.seed_words + 1), positions
            )
            for start, end in spans:
                is_uncovered[start:end] = is_unmatched[
                    start : end - search.seed_words + 1
                ] = False
            all_matched = (
                rolling_sum(is_unmatched, search.min_words - search.seed_words + 1) == 0
            )
            selected.row(row)[:] = all_matched & (
                rolling_sum(is_uncovered, search.min_words) > 0
            )
        row_indices = windows.owners()[selected.values]
        starts = positions_within(windows.lengths)[selected.values]
        hashes = windows.values[selected.values].view(np.int64)
        return (
            batch["doc_id"].take(row_indices),
            starts,
            hashes,
            batch["text_hash"].take(row_indices),
        )

    spans = passages.select("doc_id", array("start_word", "end_word").alias("span"))
    aggregations = collect_list("position").alias("positions"), collect_list(
        "span"
    ).alias("spans")
    candidate_docs = (
        union_by_name([seeds.select("doc_id", "position"), spans])
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    candidate_docs = candidate_docs.where(
        f"size(positions) > if(size(spans) > 0, 0, {search.min_words - search.seed_words})"
    )
    return map_batches(
        candidate_docs.join(words, "doc_id"),
        select_windows,
        f"{_SEED_SCHEMA}, text_hash long",
        sized_by="words",
    )


def _windows_to_passages(windows: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Convert matched windows to passage rows.

    This is needed because chain alignment skips a window that starts inside the previous alignment.
    """
    return windows.selectExpr(
        "doc_id",
        "bigint(position) AS start_word",
        f"bigint(position) + {search.min_words} AS end_word",
        "source_doc_id",
        "bigint(source_position) AS source_start_word",
        f"bigint(source_position) + {search.min_words} AS source_end_word",
        "0L AS n_edits",
        "text_hash",
    )
