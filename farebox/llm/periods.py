"""Stretches of words that repeat themselves at once, such as a phrase looped many times.

Found with an enhanced suffix array. Each interval of suffixes that begin with
the same d words is asked for squares of period d that can't move right: a
suffix i of one of its smaller children with i + d or i - d elsewhere in the
interval. Each run holds exactly one such square for its period, from which
it is followed to the left; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.bytewords import SpanHash, mix, slices, utf8, word_bounds, word_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3


def _ragged(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``count`` numbers from ``first``: the range each number is in, and the number."""
    each = np.repeat(np.arange(len(first)), count)
    return each, first[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)


def in_question(hashes: np.ndarray, word_at: np.ndarray, stretch: int) -> np.ndarray:
    """Marks the words that lie in a stretch of ``stretch`` words which its text holds twice.

    A run of at least m words and x periods begins with m * (1 - 1/x) words
    that recur one period later, and ends likewise, so it lies in such
    stretches as a whole. The words of most texts are ruled out here.
    """
    n = len(hashes)
    text = np.repeat(np.arange(len(word_at) - 1), np.diff(word_at))
    begin = np.flatnonzero(np.arange(n) + stretch <= word_at[text + 1]) if n else np.zeros(0, dtype=np.int64)
    seeds = SpanHash(hashes)(begin, begin + stretch) ^ mix(text[begin].astype(np.uint64))
    order = np.argsort(seeds)
    same = seeds[order][1:] == seeds[order][:-1]
    twice = begin[order[np.append(same, False) | np.append(False, same)]] if len(begin) else begin
    change = np.bincount(twice, minlength=n + 1) - np.bincount(twice + stretch, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def suffix_array(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order and the rank of each, by doubling the length that is compared."""
    n, step = len(values), 1
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    while True:
        pair = rank * (n + 1)
        pair[: max(n - step, 0)] += rank[step:] + 1
        order = np.argsort(pair)
        ranked = pair[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        if rank[order[-1]] == n - 1:
            return order, rank
        step *= 2


def _common(spans: SpanHash, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words, at most ``most``, are the same from ``a`` and from ``b`` on, or before them if ``back``."""
    same = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        open_ = np.flatnonzero(same + step <= most)
        x, y, far = a[open_], b[open_], same[open_]
        if back:
            equal = spans(x - far - step, x - far) == spans(y - far - step, y - far)
        else:
            equal = spans(x + far, x + far + step) == spans(y + far, y + far + step)
        same[open_[equal]] += step
    return same


def smaller_children(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Children of the intervals of an LCP array but one largest of each.

    ``shared[k]`` counts the words that suffixes k - 1 and k in order share.
    Returns the depth, the first and the last place of the interval, and the
    first and the last place of the child.
    """
    depths = shared.tolist()
    ends, lefts, stack = [len(depths)] * len(depths), [0] * len(depths), [0]
    for k in range(1, len(depths)):
        depth = depths[k]
        while len(stack) > 1 and depths[stack[-1]] >= depth:
            ends[stack.pop()] = k
        lefts[k] = stack[-1]
        stack.append(k)
    cut = np.flatnonzero(shared > 0)
    left, end, depth = np.array(lefts)[cut], np.array(ends)[cut], shared[cut]
    order = np.lexsort((cut, depth, left))
    cut, left, end, depth = cut[order], left[order], end[order], depth[order]
    if not len(cut):
        return cut, cut, cut, cut, cut
    fresh = np.append(True, (left[1:] != left[:-1]) | (depth[1:] != depth[:-1]))
    first = np.flatnonzero(fresh)
    interval = np.cumsum(fresh) - 1
    last = end[np.append(first[1:], len(cut)) - 1] - 1
    of = np.concatenate([interval, np.arange(len(first))])
    begin = np.concatenate([cut, left[first]])
    finish = np.concatenate([end - 1, cut[first] - 1])
    by_size = np.lexsort((finish - begin, of))
    smaller = by_size[:-1][of[by_size[1:]] == of[by_size[:-1]]]
    v = of[smaller]
    return depth[first][v], left[first][v], last[v], begin[smaller], finish[smaller]


def tandem_runs(values: np.ndarray, least: int = LEAST_WORDS, periods: float = LEAST_PERIODS) -> np.ndarray:
    """Start, length and smallest period of every run in a sequence, in order.

    A run is a longest stretch with that period, of at least ``least`` values
    and ``periods`` periods.
    """
    n = len(values)
    if n < 2:
        return np.zeros((0, 3), dtype=np.int64)
    order, rank = suffix_array(values)
    spans = SpanHash(mix(values.astype(np.uint64) + np.uint64(1)))
    shared = np.zeros(n, dtype=np.int64)
    shared[1:] = _common(spans, order[:-1], order[1:], n - np.maximum(order[:-1], order[1:]))
    depth, low, high, begin, end = smaller_children(shared)
    child, place = _ragged(begin, end - begin + 1)
    squares = []
    for sign in (1, -1):
        other = order[place] + sign * depth[child]
        inside = np.flatnonzero((other >= 0) & (other < n))
        at, c = rank[other[inside]], child[inside]
        inside = inside[(at >= low[c]) & (at <= high[c]) & ((at < begin[c]) | (at > end[c]))]
        squares.append(np.stack([np.minimum(order[place[inside]], other[inside]), depth[child[inside]]], axis=1))
    start, period = np.unique(np.concatenate(squares), axis=0).T
    stop = start + 2 * period
    start = start - _common(spans, start, start + period, start, back=True)
    long_ = stop - start >= np.maximum(least, periods * period)
    start, stop, period = start[long_], stop[long_], period[long_]
    # A run is found once for each multiple of its period; the smallest comes first.
    by = np.lexsort((period, stop, start))
    start, stop, period = start[by], stop[by], period[by]
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    found = np.stack([start, stop - start, period], axis=1)[fresh]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(hashes: np.ndarray, word_at: np.ndarray, least: int, periods: float) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many texts at once: text numbers, and start, length and period within the text."""
    asked = np.flatnonzero(in_question(hashes, word_at, max(1, ceil(least * (1 - 1 / periods)))))
    text = np.searchsorted(word_at, asked, side="right") - 1
    # Words of different texts differ, and after each stretch stands a word that occurs once: nothing runs past it.
    words = np.unique(hashes[asked] ^ mix(text.astype(np.uint64)), return_inverse=True)[1]
    gap = np.flatnonzero(np.append((np.diff(asked) > 1) | (np.diff(text) > 0), len(asked) > 0)) + 1
    values = np.insert(words, gap, len(words) + np.arange(len(gap)))
    place = np.insert(asked, gap, -1)
    runs = tandem_runs(values, least, periods)
    first = place[runs[:, 0]]
    of = np.searchsorted(word_at, first, side="right") - 1
    return of, np.stack([first - word_at[of], runs[:, 1], runs[:, 2]], axis=1)


def _collapse(least: int, periods: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            for part in slices(batch, "_text"):
                data, at = utf8(part.column("_text"))
                starts, ends, word_at = word_bounds(data, at)
                of, runs = text_runs(word_hashes(data, starts, ends), word_at, least, periods)
                bounds = np.searchsorted(of, np.arange(part.num_rows + 1))
                left = []
                for i, text in enumerate(part.column("_text").to_pylist()):
                    words = (text or "").encode().split()
                    if bounds[i] < bounds[i + 1]:
                        start, length, period = runs[bounds[i] : bounds[i + 1]].T
                        change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    left.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_id"),
                        pa.array(np.diff(word_at), pa.int64()),
                        pa.ListArray.from_arrays(
                            pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(runs[:, k], pa.int64()) for k in range(3)], fields=list(run))
                        ),
                        pa.array(left, pa.binary()).cast(pa.string()),
                    ],
                    names=["_id", "n_words", "runs", "collapsed"],
                )

    return scan


def collapse_runs(
    docs: DataFrame, least: int = LEAST_WORDS, periods: float = LEAST_PERIODS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_words``, its ``runs`` and the ``collapsed`` text.

    A run is a longest stretch of words in which every word equals the one a
    period later, with the smallest such period, at least ``least`` words and
    ``periods`` (2 or more) periods long. ``runs`` lists start (a word number
    from 0), length and period by start, then period. ``collapsed`` leaves
    out the words that a run holds after its first period; the others are
    joined by one space. Null and empty texts have no words. Each row is read
    on its own, so repeated rows give repeated results.
    """
    if periods < 2:
        raise ValueError("a run has at least two periods")
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = f"_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .mapInArrow(_collapse(least, periods), schema)
        .withColumnRenamed("_id", id_col)
    )
