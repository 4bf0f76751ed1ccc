"""Toxicity from subword vectors averaged over a few words into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.bytewords import slices, utf8, word_bounds
from farebox.llm.quality import labelled_samples, logistic

# Bounds of the learning data: labelled documents read per class.
SAMPLE_DOCS = 400
SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMS = 8
# Words whose subwords are averaged together. A text is as toxic as its worst span.
SPAN = 2
_PRIMES = np.random.default_rng(7).integers(1, 1 << 31, 256, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SPACE = np.ones(256, dtype=bool)
_SPACE[ord("0") : ord("9") + 1] = _SPACE[ord("a") : ord("z") + 1] = _SPACE[128:] = False


class Subwords:
    """Byte n-grams of the words of some texts, borders included, by place and by span of words."""

    def __init__(self, column: pa.Array):
        lower = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
        data, at = utf8(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), lower, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())))
        starts, _, word_at = word_bounds(data, at, _SPACE)
        self.spaces = np.append(0, np.cumsum(_SPACE[data], dtype=np.int32))
        self.codes = _PRIMES[np.where(_SPACE[data], 32, data)]
        # Span i covers words i to i + SPAN - 1 of its text.
        last = np.minimum(np.arange(len(starts)) + SPAN, np.repeat(word_at[1:], np.diff(word_at)))
        edges = np.append(starts, len(data))
        self.begin, self.end = starts - 1, np.minimum(edges[last], np.repeat(at[1:], np.diff(word_at))) - 1
        self.text = np.repeat(np.arange(len(at) - 1), np.diff(word_at))
        self.starts = starts

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size: the places where an n-gram of one word begins, and its bucket."""
        code = self.codes
        for size in range(2, SIZES[-1] + 1):
            code = (code[:-1] * np.uint32(0x01000193)) ^ self.codes[size - 1 :]
            if size in SIZES and len(code):
                place = np.flatnonzero(self.spaces[size - 1 : -1] == self.spaces[1 : len(code) + 1]).astype(np.int32)
                mixed = code[place] * np.uint32(0x85EBCA6B)
                yield place, (mixed >> np.uint32(14)).astype(np.int32)

    def means(self, values: np.ndarray) -> np.ndarray:
        """The mean over each span of one value per bucket."""
        total, count = np.zeros(len(self.codes) + 1, np.float32), np.zeros(len(self.codes) + 1, np.int32)
        for place, bucket in self.grams():
            total[place + 1] += values[bucket]
            count[place + 1] += 1
        total, count = np.cumsum(total, dtype=np.float64), np.cumsum(count, dtype=np.int32)
        return (total[self.end] - total[self.begin]) / np.maximum(count[self.end] - count[self.begin], 1)


def worst(spans: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest span value of each text (low for texts without words) and where it is, or -1."""
    order = np.lexsort((spans, text))
    last = np.flatnonzero(np.append(text[order][1:] != text[order][:-1], True)) if len(order) else order
    value, where = np.full(texts, -30.0), np.full(texts, -1)
    where[text[order[last]]] = order[last]
    value[where >= 0] = spans[where[where >= 0]]
    return value, where


class SubwordClassifier:
    """Subword vectors and a linear softmax over their average, trained together.

    Labels are for whole texts, while a few words make a text toxic. Training
    starts from how much more often toxic texts hold a subword, then repeats:
    find the worst span of every text, and learn from these spans.
    """

    def __init__(self, column: pa.Array, truth: np.ndarray, rounds: int = 3, epochs: int = 30, rate: float = 0.5):
        words = Subwords(column)
        self.word_of = np.repeat(np.arange(-1, len(words.starts), dtype=np.int32), np.diff(np.concatenate([[0], np.maximum(words.starts - 1, 0), [len(words.codes)]])))
        held = np.full((2, BUCKETS), 0.5)
        for place, bucket in words.grams():
            label = truth[words.text[self.word_of[place]]]
            for k in (0, 1):
                held[k] += np.bincount(bucket[label == k], minlength=BUCKETS)
        share = held / held.sum(axis=1, keepdims=True)
        rng = np.random.default_rng(4)
        self.vectors = rng.normal(0, 0.05, (BUCKETS, DIMS))
        self.vectors[:, 0] = np.log(share[1] / share[0])
        self.softmax = rng.normal(0, 0.05, (DIMS, 2))
        self.softmax[0] = (-1.0, 1.0)
        self.bias = np.zeros(2)
        for _ in range(rounds):
            where = worst(words.means(self.values()), words.text, len(truth))[1]
            drawn = rng.integers(0, max(len(words.text), 1), len(truth)) if len(words.text) else np.zeros(0, int)
            drawn = drawn[truth[words.text[drawn]] == 0] if len(drawn) else drawn
            self._learn(np.concatenate([where[where >= 0], drawn]), words, truth, epochs, rate)
        del self.word_of
        value, _ = worst(words.means(self.values()), words.text, len(truth))
        self.scale = logistic(value[:, None], truth.astype(float), ridge=1e-2)

    def values(self) -> np.ndarray:
        """What each subword adds to the log odds of toxic, as softmax and average are linear."""
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])

    def _learn(self, spans: np.ndarray, words: Subwords, truth: np.ndarray, epochs: int, rate: float) -> None:
        """Gradient steps on vectors and softmax over the subwords of the chosen spans."""
        text, chosen = words.text, np.zeros(len(words.text) + SPAN, dtype=bool)
        for k in range(SPAN):
            chosen[spans + k] = True
        grams = [np.stack([self.word_of[p], b])[:, chosen[self.word_of[p]]] for p, b in words.grams()]
        owner, bucket = np.concatenate(grams, axis=1)
        order = np.argsort(owner, kind="stable")
        owner, bucket = owner[order], bucket[order]
        rows, parts = [], []
        for k in range(SPAN):
            word = np.minimum(spans + k, len(text) - 1)
            lo = np.searchsorted(owner, word)
            count = np.where((text[word] == text[spans]) & (word == spans + k), np.searchsorted(owner, word, "right") - lo, 0)
            row = np.repeat(np.arange(len(spans)), count)
            rows.append(row)
            parts.append(bucket[lo[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)])
        row, gram = np.concatenate(rows), np.concatenate(parts)
        some, gram = np.unique(gram, return_inverse=True)
        size = np.maximum(np.bincount(row, minlength=len(spans)), 1)
        label = truth[text[spans]]
        balance = len(label) / (2 * np.maximum(np.bincount(label, minlength=2), 1))[label] / max(len(label), 1)

        def average(vectors: np.ndarray, by: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
            return np.stack([np.bincount(by, weights=v, minlength=n) for v in vectors.T[:, of]], axis=1)

        for _ in range(epochs):
            mean = average(self.vectors[some], row, gram, len(spans)) / size[:, None]
            score = mean @ self.softmax + self.bias
            odds = np.exp(score - score.max(axis=1, keepdims=True))
            wrong = odds / odds.sum(axis=1, keepdims=True)
            wrong[np.arange(len(label)), label] -= 1
            wrong *= balance[:, None]
            back = wrong @ self.softmax.T / size[:, None]
            self.softmax -= rate * mean.T @ wrong
            self.bias -= rate * wrong.sum(axis=0)
            self.vectors[some] -= rate * len(spans) ** 0.5 * average(back, gram, row, len(some))


class TextScorer:
    """The chance that each text of a column is toxic; 0 for all if there were no labels to learn from."""

    def __init__(self, docs: DataFrame, labels: DataFrame, learn: Column, id_col: str, text_col: str, label_col: str):
        samples, prior = labelled_samples(docs, labels, learn, SAMPLE_DOCS, id_col, text_col, label_col)
        values, self.scale = None, np.zeros(2)
        if all(map(len, samples)):
            texts = [t for s in samples for t in s["_text"]]
            model = SubwordClassifier(pa.array(texts, pa.large_string()), np.repeat([0, 1], list(map(len, samples))))
            values, self.scale = model.values().astype(np.float32), model.scale
            self.scale[1] += prior - np.log(len(samples[1]) / len(samples[0]))
        self.sent = docs.sparkSession.sparkContext.broadcast(values)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self.sent.value is None:
            return np.zeros(len(texts))
        words = Subwords(texts)
        value, _ = worst(words.means(self.sent.value), words.text, len(texts))
        return 1 / (1 + np.exp(-np.clip(value * self.scale[0] + self.scale[1], -30, 30)))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """The id of every document with ``score``, the chance that its text is toxic.

    Every span of words of the whole text is scored and the worst one counts,
    so an insult weighs as much in a long text as in a short one. ``learn``
    says, by id, which labels may be learned from. Null texts and texts without
    words are not toxic; without both labels to learn from all get 0.
    """
    scorer = TextScorer(docs, labels, learn, id_col, text_col, label_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(scorer(part.column("_text")))], names=["_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .mapInArrow(score, f"_id {id_type}, score double")
        .withColumnRenamed("_id", id_col)
    )


def drop_toxic_documents(
    docs: DataFrame, labels: DataFrame, learn: Column, limit: float = 0.5, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``limit``."""
    scorer = TextScorer(docs, labels, learn, id_col, text_col, label_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(scorer(part.column(text_col)) < limit))

    return docs.mapInArrow(clean, docs.schema)
