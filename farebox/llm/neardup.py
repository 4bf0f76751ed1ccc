"""Near duplicates by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.bytewords import SpanHash, mix, slices, utf8, word_bounds, word_hashes
from farebox.llm.components import components
from farebox.llm.tables import column, kept, text_key, whole_row
from farebox.operators.sizing import broadcast_bounded

SHINGLE = 5
SIMILARITY = 0.8
# Of pairs at similarity 0.8, all but 5 in 100,000 agree in a whole band.
BANDS, ROWS = 25, 5
# Shingles that one side of a verification task holds, on average.
BLOCK_SHINGLES = 2_000_000


def shingles(column: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of ``width`` words, and a hash of each text's whole word sequence.

    A text with fewer words is one shingle; one without words has none.
    """
    data, at = utf8(column)
    starts, ends, word_at = word_bounds(data, at)
    spans = SpanHash(word_hashes(data, starts, ends))
    sizes = np.diff(word_at)
    each = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(sizes)), each)
    begin = word_at[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return text, spans(begin, np.minimum(begin + width, word_at[1:][text])), spans(word_at[:-1], word_at[1:])


def prob_minhash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures: each register holds the element that arrives there first.

    An element of weight w arrives as a Poisson process of rate w, each time
    at a random register; all randomness comes from the element's hash. Two
    texts agree in a register with the probability Jaccard similarity of
    their weights. An element is done once its next arrival is later than
    all first arrivals of its text, so most elements arrive once or twice.
    """
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, dtype=np.uint64)
    when, turn = np.zeros(len(element)), np.uint64(0)
    while len(element):
        turn += np.uint64(1)
        random = mix(element + turn * np.uint64(0xA0761D6478BD642F))
        when = when - np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weight
        cell = text * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        early = np.flatnonzero(when < first[cell])
        early = early[np.argsort(-when[early], kind="stable")]
        # Later assignments win, so the earliest arrival of each cell stays.
        first[cell[early]] = when[early]
        winner[cell[early]] = element[early]
        left = np.unique(text)
        latest = np.zeros(texts)
        latest[left] = first.reshape(texts, registers)[left].max(axis=1)
        going = when < latest[text]
        text, element, weight, when = text[going], element[going], weight[going], when[going]
    return winner.reshape(texts, registers)


def _signatures(width: int, bands: int, rows: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                text, element, content = shingles(part.column("_text"), width)
                order = np.lexsort((element, text))
                text, element = text[order], element[order]
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (element[1:] != element[:-1])
                text, element = text[new], element[new]
                signature = prob_minhash(text, element, np.ones(len(text)), part.num_rows, bands * rows)
                lead = SpanHash(signature.ravel())
                begin = np.arange(0, signature.size, rows)
                band = mix(lead(begin, begin + rows) + np.tile(np.arange(bands, dtype=np.uint64), part.num_rows))
                count = np.bincount(text, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_id"),
                        part.column("_key"),
                        pa.array(count),
                        pa.array(content.view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, len(band) + 1, bands, dtype=np.int32), pa.array(band.view(np.int64))),
                    ],
                    names=["_id", "_key", "shingles", "content", "bands"],
                )

    return scan


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle of each text, by text."""
    text, element, _ = shingles(column, width)
    order = np.lexsort((element, text))
    text, element = text[order], element[order]
    new = np.append(True, (text[1:] != text[:-1]) | (element[1:] != element[:-1]))[: len(text)]
    return text[new], element[new]


def _telling(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many of its first shingles, in an order common to all texts, a text shares at least one of with any similar one."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def linked(members: pd.DataFrame, similarity: float, width: int = SHINGLE) -> pd.DataFrame:
    """Links that connect all members of one group that are similar, directly or through others.

    A member is compared with those that share one of its rarest shingles
    and are not yet connected to it, at once. Similar texts always do, while
    texts that only follow one template never meet. Members of what becomes
    the largest component need no turn of their own once all others have had
    theirs, and no pair is listed more than needed.
    """
    text, element = _sets(pa.array(members["_text"], pa.large_string()), width)
    _, codes, often = np.unique(element, return_inverse=True, return_counts=True)
    place = np.empty(len(often), dtype=np.int64)
    place[np.argsort(often, kind="stable")] = np.arange(len(often))
    codes = place[codes]
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    size = np.bincount(text, minlength=len(members))
    at = np.append(0, np.cumsum(size))
    telling = np.arange(len(text)) - at[text] < _telling(size, similarity)[text]
    by_code = np.argsort(codes[telling], kind="stable")
    holders = text[telling][by_code]
    first = np.searchsorted(codes[telling][by_code], np.arange(len(often) + 1))
    nodes, side = members["content"].to_numpy(), members["side"].to_numpy()
    root, links = np.arange(len(members)), []
    waiting = np.zeros(len(members), dtype=bool)
    waiting[text[telling & (np.diff(first)[codes] > 1)]] = True
    mark = np.zeros(len(often), dtype=bool)
    # Texts whose shingles are common in the group come first: most others link to them.
    common = np.add.reduceat(np.sort(often)[codes], at[:-1]) / size

    def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())

    while (turn := waiting & (root != np.bincount(root).argmax())).any():
        i = int(np.where(turn, common, -1).argmax())
        waiting[i] = False
        own = codes[at[i] : at[i + 1]]
        asked = own[: np.count_nonzero(telling[at[i] : at[i + 1]])]
        met = np.unique(holders[ranges(first[asked], first[asked + 1] - first[asked])])
        met = met[(root[met] != root[i]) & ((side[met] != side[i]) | (side[met] == 2))]
        if not len(met):
            continue
        mark[own] = True
        both = np.add.reduceat(mark[codes[ranges(at[met], size[met])]].astype(np.int64), np.cumsum(size[met]) - size[met])
        mark[own] = False
        for j in met[both >= similarity * (size[met] + size[i] - both) - 1e-9]:
            if root[j] != root[i]:
                links.append((nodes[i], nodes[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _elements(width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                text, element = _sets(part.column("_text"), width)
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("cluster").take(rows), part.column("content").take(rows), pa.array(element.view(np.int64))],
                    names=["cluster", "content", "element"],
                )

    return scan


def _found(texts: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each row of ``members``, with its columns."""
    return texts.join(
        broadcast_bounded(members.withColumnsRenamed({"_id": "_i", "_key": "_k"}), members.count()),
        F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_key") == F.col("_k")),
    ).dropDuplicates(["content"])


def split_clusters(texts: DataFrame, members: DataFrame, similarity: float, width: int = SHINGLE) -> DataFrame:
    """``members`` with clusters too large for one task split where no similar texts can be.

    Similar texts share one of their rarest shingles, counted over the
    cluster. Clusters are cut to what hangs together by those, so the many
    texts of one template, alike only in what all of them say, fall apart
    before any is compared. The work grows with the shingles in question.
    """
    large = members.groupBy(F.col("cluster").alias("_c")).agg(F.sum("shingles").alias("_total")).filter(F.col("_total") > BLOCK_SHINGLES).select("_c")
    large = kept(large, "large-clusters")
    if large.isEmpty():
        return members
    asked = members.join(F.broadcast(large), F.col("cluster") == F.col("_c")).drop("_c")
    elements = kept(
        _found(texts, asked).select("cluster", "content", "_text").mapInArrow(_elements(width), "cluster bigint, content bigint, element bigint"), "elements"
    )
    often = elements.groupBy("cluster", "element").agg(F.count(F.lit(1)).alias("n"))
    size = F.size("_all")
    rarest = F.slice(F.array_sort("_all"), 1, size - F.ceil(F.lit(similarity) * size - 1e-9).cast("int") + 1)
    telling = (
        elements.join(often, ["cluster", "element"])
        .groupBy("cluster", "content")
        .agg(F.collect_list(F.struct("n", "element")).alias("_all"))
        .select("cluster", "content", F.explode(rarest).alias("_rare"))
        .filter("_rare.n > 1")
        .select("cluster", "content", "_rare.element")
    )
    telling = kept(telling, "telling")
    first = telling.groupBy("cluster", "element").agg(F.min("content").alias("a"))
    parts = components(telling.join(first, ["cluster", "element"]).select("a", F.col("content").alias("b")))
    split = asked.drop("cluster").join(parts, F.col("content") == F.col("node")).withColumn("cluster", F.col("root"))
    rest = members.join(F.broadcast(large), F.col("cluster") == F.col("_c"), "left_anti")
    return kept(rest.unionByName(split.select(*members.columns)), "split-members")


def similar_links(texts: DataFrame, members: DataFrame, similarity: float, width: int = SHINGLE) -> DataFrame:
    """Links ``(a, b)`` between the members of each candidate cluster, checked on their whole texts.

    Large clusters are compared block by block, so that no task holds more
    than two blocks of shingles, however many texts a cluster has.
    """
    blocks = members.groupBy(F.col("cluster").alias("_c")).agg(F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = members.join(blocks, F.col("cluster") == F.col("_c")).withColumn("_own", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    pairs = (
        _found(texts, dealt)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("_low", F.least("_own", "_other"))
        .withColumn("_high", F.greatest("_own", "_other"))
        .withColumn("side", F.when(F.col("_own") == F.col("_other"), 2).otherwise((F.col("_own") > F.col("_other")).cast("int")))
    )
    return (
        pairs.select("cluster", "_low", "_high", "side", "content", "_text")
        .groupBy("cluster", "_low", "_high")
        .applyInPandas(lambda group: linked(group, similarity, width), "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``_key`` of its text, ``class_id``, ``class_size`` and ``leads``.

    Documents are in one class if their sets of ``width``-word shingles have
    a Jaccard similarity of ``similarity`` or more, directly or through
    others. ``class_id`` is the smallest id in the class, and ``leads`` marks
    the rows with it (its text's smallest key, should that id have several).
    Signatures weight every distinct shingle the same, so they estimate the
    similarity that is checked. Equal word sequences are one node from the
    start, so copies never form pairs. Texts without words, null ones
    included, are equal to each other.
    """
    texts = docs.select(column(id_col).alias("_id"), text_key(column(text_col)).alias("_key"), column(text_col).alias("_text"))
    id_type = texts.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, _key bigint, shingles bigint, content bigint, bands array<bigint>"
    signed = kept(texts.mapInArrow(_signatures(width, BANDS, ROWS), schema), "signatures")
    banded = signed.filter("shingles > 0").select("content", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("content").alias("a"), F.max("content").alias("_z")).filter("a < _z")
    near = components(banded.join(first.select("band", "a"), "band").select("a", F.col("content").alias("b")))
    nodes = signed.groupBy("content").agg(F.min(F.struct("_id", "_key", "shingles")).alias("at"))
    members = kept(
        near.join(nodes, F.col("node") == F.col("content")).select(F.col("root").alias("cluster"), "content", "at.*"), "near-members"
    )
    classes = components(similar_links(texts, split_clusters(texts, members, similarity, width), similarity, width))
    labelled = signed.join(classes, F.col("content") == F.col("node"), "left").select(
        "_id", "_key", F.coalesce("root", "content").alias("_class")
    )
    labelled = kept(labelled, "near-classes")
    leads = labelled.groupBy(F.col("_class").alias("_c")).agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("lead"), F.count(F.lit(1)).alias("class_size")
    )
    return labelled.join(leads, F.col("_class") == F.col("_c")).select(
        F.col("_id").alias(id_col),
        "_key",
        F.col("lead._id").alias("class_id"),
        "class_size",
        (F.col("_id").eqNullSafe(F.col("lead._id")) & (F.col("_key") == F.col("lead._key"))).alias("leads"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that lead their class of near duplicates, with all their columns; of equal rows, one."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    gone = kept(found.filter("class_size > 1").select(column(id_col).alias("_i"), F.col("_key").alias("_k"), F.col("leads").alias("_leads")).distinct(), "near-rows")
    marked = docs.select(whole_row(docs).alias("_row"), column(id_col).alias("_id"), text_key(column(text_col)).alias("_key")).join(
        broadcast_bounded(gone, gone.count()), F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_key") == F.col("_k")), "left"
    )
    alone = marked.filter(F.col("_k").isNull()).select("_row.*")
    return alone.unionByName(marked.filter("_leads").dropDuplicates(["_id", "_key"]).select("_row.*"))
