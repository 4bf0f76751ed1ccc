"""Removing passages that repeat across or within documents, by seed and extend.

Seeds are hashes of a few consecutive words. Of the seeds in each window of
words the smallest is its anchor, so equal windows have equal anchors and
only documents that share an anchor can share a window. Consecutive windows
with one anchor form a run, which reaches as far to both sides of the anchor
as its windows do. Runs that are equal as a whole repeat entirely; where only
the anchor repeats, the run is extended word by word, that is, its windows are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.bytewords import SpanHash, mix, slices, utf8, word_bounds, word_hashes
from farebox.llm.tables import kept, text_key
from farebox.operators.sizing import broadcast_bounded

WINDOW = 35
SEED = 8
# Most documents whose open runs are sent to every task instead of moving the texts to them.
BROADCAST_DOCS = 200_000


def anchors(hashes: np.ndarray, word_at: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows by anchor over the words of several texts: text, first word, windows, anchor and run hash."""
    n = len(hashes)
    none = np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(word_at) - 1), np.diff(word_at))
    starts = np.flatnonzero(np.arange(n) + window <= word_at[text + 1]) if n else none
    if not len(starts):
        return none, none, none, none, none
    spans = SpanHash(hashes)
    at = np.arange(n - seed + 1)
    seeds = spans(at, at + seed)
    # The hash's upper half decides, then the leftmost place.
    least = (seeds & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, span = window - seed + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = np.ones(len(starts), dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return text[begin], begin - word_at[text[begin]], count, seeds[anchor[first]].view(np.int64), spans(begin, begin + count - 1 + window).view(np.int64)


def _runs(window: int, seed: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                data, at = utf8(part.column("_text"))
                starts, ends, word_at = word_bounds(data, at)
                text, first, count, anchor, run = anchors(word_hashes(data, starts, ends), word_at, window, seed)
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id").take(rows), part.column("_key").take(rows), pa.array(first, pa.int32()), pa.array(count, pa.int32()), pa.array(anchor), pa.array(run)],
                    names=["_id", "_key", "first", "count", "anchor", "run"],
                )

    return scan


def _windows(window: int):
    """The hash of every window of the given runs, with the copies its run already has."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                data, at = utf8(part.column("_text"))
                starts, ends, word_at = word_bounds(data, at)
                spans = SpanHash(word_hashes(data, starts, ends))
                runs = part.column("open")
                row = np.repeat(np.arange(part.num_rows), np.diff(runs.offsets.to_numpy()))
                first, count, copies = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in ("first", "count", "copies"))
                each = np.repeat(np.arange(len(row)), count)
                place = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                begin = place + word_at[row[each]]
                rows = pa.array(row[each])
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id").take(rows), part.column("_key").take(rows), pa.array(place, pa.int32()), pa.array(copies[each]), pa.array(mix(spans(begin, begin + window)).view(np.int64))],
                    names=["_id", "_key", "first", "copies", "window"],
                )

    return scan


def repeated_runs(texts: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Runs of windows that start more than once: ``_id``, ``_key``, ``first`` word and ``count`` of windows.

    ``texts`` has ``_id``, ``_key`` and ``_text``. Counting is by hash with
    partial aggregation, never by pairs of occurrences.
    """
    id_type = texts.schema["_id"].dataType.simpleString()
    row = f"_id {id_type}, _key bigint, first int"
    runs = kept(texts.mapInArrow(_runs(window, seed), f"{row}, count int, anchor bigint, run bigint"), "runs")
    by_run = runs.groupBy("anchor", "run").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("_id", "_key", "first", "count")).alias("at")
    )
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n"), F.min("run").alias("_a"), F.max("run").alias("_b"))
    shared = shared.filter("_n > 1").select("anchor", (F.col("_a") != F.col("_b")).alias("varied"))
    live = kept(by_run.join(shared, "anchor"), "live-runs")
    whole = runs.join(live.filter("copies > 1").select("anchor", "run"), ["anchor", "run"]).select("_id", "_key", "first", "count")
    opened = kept(
        live.filter("varied")
        .groupBy("at._id", "at._key")
        .agg(F.collect_list(F.struct("at.first", "at.count", "copies")).alias("open")),
        "open-runs",
    )
    again = texts.join(
        broadcast_bounded(opened.withColumnsRenamed({"_id": "_i", "_key": "_k"}), opened.count(), BROADCAST_DOCS),
        F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_key") == F.col("_k")),
    )
    # A row repeated in full would count its windows twice: its runs are whole, so one copy speaks for all.
    windows = kept(again.select("_id", "_key", "_text", "open").mapInArrow(_windows(window), f"{row}, copies bigint, window bigint").distinct(), "windows")
    found = windows.groupBy("window").agg(F.sum("copies").alias("_n")).filter("_n > 1").select("window")
    single = windows.filter("copies = 1").join(found, "window").select("_id", "_key", "first", F.lit(1).alias("count"))
    return whole.unionByName(single)


def _without(window: int):
    """The words left of each text, joined by one space, with the counts of its words and of those removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                texts, total, removed = [], [], []
                for text, runs in zip(part.column("_text").to_pylist(), part.column("runs")):
                    words = (text or "").encode().split()
                    total.append(len(words))
                    if not runs.is_valid:
                        texts.append(b" ".join(words))
                        removed.append(0)
                        continue
                    first, count = (runs.values.field(k).to_numpy().astype(np.int64) for k in ("first", "count"))
                    cover = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + count - 1 + window, -1)
                    stays = np.cumsum(cover[:-1]) == 0
                    removed.append(len(words) - int(stays.sum()))
                    texts.append(b" ".join(words[i] for i in np.flatnonzero(stays)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    names=["_id", "kept_text", "n_words", "n_removed"],
                )

    return cut


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``kept_text``, ``n_words`` and ``n_removed``.

    Every word goes that lies in a window of ``window`` words whose sequence
    also starts anywhere else, in the same document or another, the first
    occurrence included. A null or empty text has no words. Equal rows count
    as occurrences of each other.
    """
    texts = docs.select(F.col(id_col).alias("_id"), text_key(F.col(text_col)).alias("_key"), F.col(text_col).alias("_text"))
    runs = (
        repeated_runs(texts, window, seed)
        .groupBy(F.col("_id").alias("_i"), F.col("_key").alias("_k"))
        .agg(F.collect_set(F.struct("first", "count")).alias("runs"))
    )
    matched = texts.join(runs, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_key") == F.col("_k")), "left")
    id_type = texts.schema["_id"].dataType.simpleString()
    return (
        matched.select("_id", "_text", "runs")
        .mapInArrow(_without(window), f"_id {id_type}, kept_text string, n_words bigint, n_removed bigint")
        .withColumnRenamed("_id", id_col)
    )
