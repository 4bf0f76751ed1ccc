"""Packing tokenised documents into fixed-length sequences by best-fit decreasing."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.tables import kept

WINDOW = 1024
END_ID = 0
# Remainders that one packing task holds, on average.
GROUP_ROWS = 50_000
# How byte-level pair encoding cuts a text before it merges bytes.
_CUTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_pairs(path: str) -> tiktoken.Encoding | None:
    """The tokenizer of a file as a ``tiktoken`` encoding, which gives the same ids several times faster.

    None where that encoding could differ: for other kinds of tokenizers, and
    where later merges have smaller ids.
    """
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    model, added = made["model"], made["added_tokens"]
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    if model.get("type") != "BPE" or made["normalizer"] or any(map(model.get, options)):
        return None
    if usual.items() - (made["pre_tokenizer"] or {}).items() or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # The file writes each byte as a character: printable ones as themselves, the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(printable)))}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding(path, pat_str=_CUTS, mergeable_ranks=ranks, special_tokens=special)


class TokenBytes:
    """Token ids of texts as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        self.tokenizer, self.fast = Tokenizer.from_file(path), byte_pairs(path)

    def encode(self, text: str) -> bytes:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:
                # Its patterns give up on white space of about a million characters; the tokenizer itself does not.
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


_encoders: dict[str, TokenBytes] = {}


def _pieces(tokenizer: str, window: int, with_ids: bool):
    """Cuts each document's ids into full windows and a remainder, one row per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _encoders:
            _encoders[tokenizer] = TokenBytes(tokenizer)
        encoder = _encoders[tokenizer]
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                row, start, length, crc, total, full, ids = [], [], [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    data = encoder.encode(text or "") + END_ID.to_bytes(4, "little")
                    n = len(data) // 4
                    for at in range(0, n, window):
                        piece = data[4 * at : 4 * (at + window)]
                        row.append(i)
                        start.append(at)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(n)
                        full.append(sequence * 2 if len(piece) == 4 * window else None)
                        sequence += 1
                        if with_ids:
                            ids.append(np.frombuffer(piece, dtype="<i4"))
                columns = [part.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total, full))]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=["_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "ids"][: len(columns)])

    return cut


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; the longest piece goes first, into the tightest open sequence.

    A segment tree over remaining capacities 0 to ``window`` counts the open
    sequences; descending it finds the smallest capacity that still fits.
    """
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)
    open_at: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def change(capacity: int, by: int) -> None:
        node = leaves + capacity
        while node:
            tree[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        node = leaves + size
        if not tree[node]:
            # Up to the first ancestor with open sequences to the right, then down its left edge.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - leaves
            into = open_at[room].pop()
            change(room, -1)
        else:
            room, into = window, made
            made += 1
        sequence[i], offset[i] = into, window - room
        if room > size:
            open_at[room - size].append(into)
            change(room - size, 1)
    return sequence, offset


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: where a run of a document's token ids lies in which sequence.

    A document is its ids followed by id 0; a null text is just that id.
    Full windows become sequences of their own as they are cut; remainders
    are packed by best-fit decreasing in groups of bounded size. Texts are
    read once and do not move. ``with_ids`` adds the ids of each piece, so
    that a sequence is its pieces by ``offset``. The rest of a sequence is
    padding. Columns: the id, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and, if asked for, ``ids``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    extra = ", ids array<int>" if with_ids else ""
    schema = f"_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint{extra}"
    pieces = kept(docs.select(id_col, text_col).mapInArrow(_pieces(tokenizer, window, with_ids), schema), "pieces")
    full = pieces.filter("sequence_id is not null").withColumn("offset", F.lit(0).cast("bigint"))
    rest = pieces.filter("sequence_id is null")
    groups = ceil(rest.count() / GROUP_ROWS) or 1

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_id", "start", "ids_crc32", "length"], ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), window)
        return group.assign(sequence_id=2 * ((int(key[0]) << 33) + sequence) + 1, offset=offset).drop(columns="_group")

    packed = (
        rest.withColumn("_group", F.pmod(F.xxhash64("_id", "ids_crc32", "length", "doc_tokens"), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(fit, f"{schema}, offset bigint")
    )
    return full.unionByName(packed).withColumnRenamed("_id", id_col)
