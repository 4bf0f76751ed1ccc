"""Text quality from compression: good text compresses better after good examples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import kept, learning_sample

# Bounds of the learning data: labelled documents read per class, and bytes of a dictionary.
SAMPLE_DOCS, DICTIONARY_BYTES = 1500, 400_000
# Long texts are compressed in blocks, as a block soon serves as its own dictionary.
BLOCK_BYTES = 1024
LEVEL = 3


def logistic(features: np.ndarray, truth: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the last one constant, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge * np.eye(len(w)), x.T @ (p - truth) + ridge * w)
    return w


class CompressionScorer:
    """Scores texts by how much smaller they get with a dictionary of good text than with one of bad text."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self.dictionaries = [self._dictionary(good), self._dictionary(bad)]
        self.weights = np.zeros(3)

    @staticmethod
    def _dictionary(texts: list[bytes]) -> bytes:
        """Blocks drawn from all places of all texts, until the dictionary is full; the compressor finds matches anywhere in it."""
        blocks = [t[lo : lo + BLOCK_BYTES] for t in texts for lo in range(0, len(t), BLOCK_BYTES)]
        blocks = [blocks[i] for i in np.random.default_rng(6).permutation(len(blocks))]
        size = np.cumsum([len(b) for b in blocks])
        return b"\n".join(blocks[: int(np.searchsorted(size, DICTIONARY_BYTES)) + 1])

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.dictionaries:
            held = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))
        return made

    @staticmethod
    def sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
        """Per byte of text: compressed size with bad text minus that with good text, and the latter."""
        blocks = [text[lo : lo + BLOCK_BYTES] for lo in range(0, len(text), BLOCK_BYTES)]
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in compressors)
        return (bad - good) / max(len(text), 1), good / max(len(text), 1)

    def calibrate(self, texts: list[bytes], truth: np.ndarray, prior: float) -> None:
        """Fits the chance of good text to the difference, given how compressible the text is at all.

        ``prior`` is the log odds of good text where the texts come from; the sample has its own balance.
        """
        compressors = self.compressors()
        self.weights = logistic(np.array([self.sizes(t, compressors) for t in texts]), truth)
        self.weights[-1] += prior - np.log(truth.sum() / (1 - truth).sum())

    def score(self, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sizes @ self.weights[:-1] + self.weights[-1], -30, 30)))


def labelled_samples(
    docs: DataFrame, labels: DataFrame, learn: Column, most: int, id_col: str, text_col: str, label_col: str
) -> tuple[list[pd.DataFrame], float]:
    """At most about ``most`` texts labelled 0 and as many labelled 1, and the log odds of 1 among all labels to learn from.

    The sample is drawn from ids and labels, so only its own texts move.
    """
    usable = labels.filter(learn & F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).alias("_label")).distinct()
    known = kept(usable.join(docs.select(id_col), id_col, "left_semi"), "labels")
    ones, count = known.agg(F.sum("_label"), F.count(F.lit(1))).first()
    drawn = [learning_sample(known.filter(F.col("_label") == k), F.col(id_col), most) for k in (0, 1)]
    texts = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), id_col)
    sample = texts.filter("_text is not null").toPandas().sort_values([id_col, "_text"])
    return [sample[sample["_label"] == k] for k in (0, 1)], float(np.log(((ones or 0) + 0.5) / (count - (ones or 0) + 0.5)))


def train_scorer(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str, text_col: str, label_col: str) -> CompressionScorer | None:
    """Dictionaries from one half of a bounded labelled sample, calibration on the other half."""
    samples, prior = labelled_samples(docs, labels, learn, SAMPLE_DOCS, id_col, text_col, label_col)
    halves: list[tuple[list[bytes], list[bytes]]] = []
    for sample in reversed(samples):
        texts = [t.encode() for t in sample["_text"]]
        np.random.default_rng(2).shuffle(texts)
        halves.append((texts[::2], texts[1::2] or texts))
    if not all(first for first, _ in halves):
        return None
    scorer = CompressionScorer(halves[0][0], halves[1][0])
    scorer.calibrate(halves[0][1] + halves[1][1], np.repeat([1.0, 0.0], [len(second) for _, second in halves]), prior)
    return scorer


def score_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """The id of every document with ``score``, the chance that its label is 1, from its whole text.

    ``learn`` says, by id, which labels may be learned from. The sample has as
    many good as bad texts where there are enough. Null and empty texts have
    size 0 and get the score of that; without both labels all get 0.5.
    """
    scorer = train_scorer(docs, labels, learn, id_col, text_col, label_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = scorer.compressors() if scorer else []
        for batch in batches:
            found = np.zeros((batch.num_rows, 2))
            if scorer:
                for i, text in enumerate(batch.column("_text")):
                    found[i] = scorer.sizes((text.as_py() or "").encode(), compressors)
            scores = scorer.score(found) if scorer else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(scores)], names=["_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .mapInArrow(score, f"_id {id_type}, score double")
        .withColumnRenamed("_id", id_col)
    )
