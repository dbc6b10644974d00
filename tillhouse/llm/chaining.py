"""Collinear chaining and alignment of the seed matches between two documents.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison" (2005), and seed
extension follows Zhang et al., "A greedy algorithm for aligning DNA sequences" (2000). Throughout, ``x`` is a
word position in the document and ``y`` is a word position in the source it is compared with.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import nlargest
from itertools import pairwise, product
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import Ragged, changes

_NO_PREDECESSOR = (float("-inf"), -1)

# A single matching word shortly after the end of a copied passage is usually a coincidence.
_END_WORDS = 2


class DiagonalRun(NamedTuple):
    """Seed matches on one diagonal. ``steps`` holds their offsets from ``x`` and ``y``."""

    x: int
    y: int
    steps: list[int]

    @property
    def span(self) -> int:
        """The distance from the first match to the last."""
        return self.steps[-1]


class Alignment(NamedTuple):
    """Word ranges ``[x, x_end)`` and ``[y, y_end)``, aligned with ``edits`` insertions, deletions and substitutions."""

    x: int
    x_end: int
    y: int
    y_end: int
    edits: int


class _Extension(NamedTuple):
    """The number of words an extension covers in each text, with its edit count and score."""

    x: int
    y: int
    edits: int
    score: float


class _MaxFenwickTree:
    """A Fenwick tree for exclusive prefix maximum queries."""

    def __init__(self, size: int):
        self._nodes = [_NO_PREDECESSOR] * (size + 1)

    def offer(self, position: int, value: tuple) -> None:
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def below(self, position: int) -> tuple:
        best = _NO_PREDECESSOR
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def find_diagonal_runs(
    pairs: np.ndarray, xs: np.ndarray, ys: np.ndarray, max_gap: int
) -> Ragged:
    """Group distinct matches, sorted by document pair, diagonal and ``x``, into runs, so a long copy chains as one item.

    A run keeps only the endpoints of each contiguous segment, since the matches between them align the same way.
    """
    is_new_diagonal = changes(pairs) | changes(ys - xs)
    gaps = np.diff(xs, prepend=0)
    runs = Ragged(
        np.arange(len(xs)),
        np.append(np.flatnonzero(is_new_diagonal | (gaps > max_gap)), len(xs)),
    )
    is_segment_start = is_new_diagonal | (gaps > 1)
    return runs.where(is_segment_start | np.roll(is_segment_start, -1))


def chain_runs(
    runs: Ragged,
    pairs: np.ndarray,
    xs: np.ndarray,
    ys: np.ndarray,
    seed_words: int,
    gap_cost: float,
    max_gap: int,
) -> Ragged:
    """Return the matches of each chain from :func:`find_best_chains`. Most pairs have one run, which is their chain."""
    firsts = runs.values[runs.offsets[:-1]]
    lasts = runs.values[runs.offsets[1:] - 1]
    is_pair_start = changes(pairs[firsts])
    is_singleton = is_pair_start & np.roll(is_pair_start, -1)
    run_indices = np.flatnonzero(is_singleton).tolist()
    offsets = list(range(len(run_indices) + 1))

    order = np.lexsort((ys[firsts], xs[firsts], pairs[firsts]))[~is_singleton]
    firsts, lasts = firsts[order], lasts[order]
    run_records = np.column_stack(
        [order, xs[firsts], ys[firsts], xs[lasts] - xs[firsts]]
    ).tolist()
    for start, stop in pairwise(
        [*np.flatnonzero(changes(pairs[firsts])).tolist(), len(order)]
    ):
        index_by_start = {(x, y): index for index, x, y, _ in run_records[start:stop]}
        pair_runs = [
            DiagonalRun(x, y, [0, span]) for _, x, y, span in run_records[start:stop]
        ]
        for chain in find_best_chains(pair_runs, seed_words, gap_cost, max_gap):
            run_indices += [index_by_start[run.x, run.y] for run in chain]
            offsets.append(len(run_indices))
    return runs.take(np.array(run_indices, np.int64)).joined(offsets)


def find_best_chains(
    runs: Sequence[DiagonalRun], seed_words: int, gap_cost: float, max_gap: int
) -> Iterator[list[DiagonalRun]]:
    """Partition runs, sorted by ``x``, into collinear chains and yield the highest-scoring chain first.

    A chain's score is the number of words in its runs minus ``gap_cost`` per gap word in either document. The gap cost
    separates into one term for each of the two runs, so the best predecessor is a prefix maximum over ``y``.
    """
    y_ends = sorted({run.y + run.span for run in runs})
    tree = _MaxFenwickTree(len(y_ends))
    pending = sorted(
        ((run.x + run.span, run.y + run.span, index) for index, run in enumerate(runs)),
        reverse=True,
    )
    scores, predecessors = [], {}
    for index, run in enumerate(runs):
        while pending[-1][0] < run.x:
            x_end, y_end, ended_index = pending.pop()
            tree.offer(
                bisect_left(y_ends, y_end),
                (scores[ended_index] + gap_cost * (x_end + y_end), ended_index),
            )
        value, best = tree.below(bisect_left(y_ends, run.y))
        gain = value - gap_cost * (run.x + run.y)
        extends_chain = (
            gain > 0
            and max(run.x - runs[best].x, run.y - runs[best].y) - runs[best].span
            <= max_gap
        )
        scores.append(run.span + seed_words + (gain if extends_chain else 0))
        predecessors[index] = best if extends_chain else None
    for index in sorted(predecessors, key=scores.__getitem__, reverse=True):
        chain = []
        while index in predecessors:
            chain.append(runs[index])
            index = predecessors.pop(index)
        if chain:
            yield chain[::-1]


def may_align(
    words: Ragged, source: Ragged, identity: float, min_words: int
) -> np.ndarray:
    """Flag the rows where :func:`align_chain` could align at least ``min_words`` words, using one byte per word.

    An edit breaks at most two bigrams, and every other bigram of an alignment occurs in the source. A row with no
    span containing enough source bigrams can therefore be pruned without false negatives.
    """
    bigrams, source_bigrams = (
        side.values.astype(np.intp) << 8 | np.roll(side.values, -1)
        for side in (words, source)
    )
    row_by_bigram = np.full(1 << 16, -1, np.int32)
    last_seen_rows = np.empty(len(bigrams), np.int32)
    bounds = zip(pairwise(words.offsets.tolist()), pairwise(source.offsets.tolist()))
    for row, ((start, stop), (source_start, source_stop)) in enumerate(bounds):
        row_by_bigram[source_bigrams[source_start:source_stop]] = row
        last_seen_rows[start:stop] = row_by_bigram[bigrams[start:stop]]
    rows = words.owners()
    max_miss_rate = 2 * (1 - identity)
    gains = max_miss_rate - (last_seen_rows != rows)
    # Offset each row far enough below the previous one that no span crossing a row boundary can qualify.
    prefix_sums = np.cumsum(gains) - gains - 4.0 * len(rows) * rows
    end_sums = prefix_sums[min_words - 1 :]
    qualifies = (
        end_sums - np.minimum.accumulate(prefix_sums[: len(end_sums)])
        >= -max_miss_rate - 1e-3
    )
    return (
        np.bincount(rows[min_words - 1 :][qualifies], minlength=len(words.lengths)) > 0
    )


def align_chain(
    words: list[int],
    source: list[int],
    anchors: Iterable[tuple[int, int]],
    identity: float,
    max_edit_run: int,
    min_words: int = 0,
) -> list[Alignment]:
    """Return the alignments around a chain's anchors whose fraction of unedited words is at least ``identity``.

    An alignment extends from an anchor in both directions and starts and ends on matching words. It is merged with
    the previous one if the gap is at most ``max_edit_run`` document words and the result still meets ``identity``.

    Maximising the score trims ends with many edits. If that leaves fewer than ``min_words`` words, the longest
    alignment that meets both ``identity`` and ``min_words`` is also returned, if there is one.
    """
    edit_cost = 1 / max(1 - identity, 1e-9)
    max_drop = max_edit_run * (edit_cost - 1)
    reversed_texts = words[::-1], source[::-1]
    alignments: list[Alignment] = []
    fallbacks: list[Alignment] = []
    for x, y in anchors:
        if (
            x >= len(words)
            or y >= len(source)
            or (alignments and x < alignments[-1].x_end)
        ):
            continue
        lefts = _extend_alignment(
            *reversed_texts,
            len(words) - x,
            len(source) - y,
            edit_cost,
            max_drop,
            2 * min_words
        )
        rights = _extend_alignment(
            words, source, x, y, edit_cost, max_drop, 2 * min_words
        )
        alignment = _merge_extensions(
            x, y, *(max(side, key=attrgetter("score")) for side in (lefts, rights))
        )
        if alignments:
            previous = alignments[-1]
            x_gap = alignment.x - previous.x_end
            y_gap = alignment.y - previous.y_end
            edits = previous.edits + max(x_gap, y_gap) + alignment.edits
            if (
                0 <= x_gap <= max_edit_run
                and y_gap >= 0
                and edits * edit_cost <= alignment.x_end - previous.x
            ):
                alignment = alignments.pop()._replace(
                    x_end=alignment.x_end, y_end=alignment.y_end, edits=edits
                )
        alignments.append(alignment)
        if alignment.x_end - alignment.x < min_words and not (
            fallbacks and x < fallbacks[-1].x_end
        ):
            candidates = (
                _merge_extensions(x, y, left, right)
                for left, right in product(lefts, rights)
                if left.x + right.x
                >= max(min_words, (left.edits + right.edits) * edit_cost - 1e-9)
            )
            fallbacks += nlargest(
                1, candidates, key=lambda match: (match.x_end - match.x, -match.edits)
            )
    return alignments + fallbacks


def _merge_extensions(x: int, y: int, left: _Extension, right: _Extension) -> Alignment:
    return Alignment(
        x - left.x, x + right.x, y - left.y, y + right.y, left.edits + right.edits
    )


def _extend_alignment(
    words: list[int],
    source: list[int],
    x_start: int,
    y_start: int,
    edit_cost: float,
    max_drop: float,
    window: int,
) -> list[_Extension]:
    """Run a greedy X-drop extension from a pair of positions and return its possible endpoints, ordered by edit count.

    For each edit count, only the furthest point on each diagonal is extended, until its score (words covered minus
    edit cost) falls more than ``max_drop`` below the best. Within ``window`` words of the start, the drop is measured
    from the furthest endpoint instead, because a short passage may need both sides of a cluster of edits.
    """
    x_limit, y_limit = len(words), len(source)
    best_score = 0.0
    min_score = -max_drop
    max_length = 0
    extensions = [_Extension(0, 0, 0, 0.0)]
    frontier, edits = {y_start - x_start: x_start}, 0
    while frontier:
        next_frontier = {}
        for diagonal, x_entry in frontier.items():
            x, y = x_entry, x_entry + diagonal
            while x < x_limit and y < y_limit and words[x] == source[y]:
                x, y = x + 1, y + 1
            length = min(x - x_start, y - y_start)
            score = length - edit_cost * edits
            can_end = (
                x > x_entry
                and length >= _END_WORDS
                and words[x - _END_WORDS : x] == source[y - _END_WORDS : y]
            )
            if can_end or score > best_score:
                if score > best_score or max_length < length < window:
                    min_score = score - max_drop
                best_score = max(best_score, score)
                max_length = max(max_length, length)
                extensions.append(_Extension(x - x_start, y - y_start, edits, score))
            if score >= min_score:
                for next_diagonal, next_x in (
                    (diagonal, x + 1),
                    (diagonal - 1, x + 1),
                    (diagonal + 1, x),
                ):
                    if (
                        next_frontier.get(next_diagonal, -1) < next_x <= x_limit
                        and next_x + next_diagonal <= y_limit
                    ):
                        next_frontier[next_diagonal] = next_x
        frontier, edits = next_frontier, edits + 1
    return extensions
