"""Language identification by a small bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.bytewords import slices, utf8, word_bounds, word_hashes
from farebox.llm.tables import kept
from farebox.operators.sizing import broadcast_bounded

UNKNOWN = "und"
HIDDEN = 10
# Longest run of letters that the network reads in one go.
REACH = 24
# Bounds of the learning data: documents read per language, and words drawn over all languages, but never fewer of one than the last.
SAMPLE_DOCS, SAMPLE_WORDS, LEAST_WORDS = 2000, 40_000, 10_000
_OTHER = np.ones(256, dtype=bool)
_OTHER[ord("a") : ord("z") + 1] = False
_OTHER[128:] = False


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Reader:
    """One direction of gated recurrent units: byte codes in, a state after every byte out.

    Words come longest first, so those still being read are always the first.
    """

    def __init__(self, rng: np.random.Generator):
        h = HIDDEN
        self.weights = [
            rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32),
            rng.normal(0, h**-0.5, (h, 2 * h)).astype(np.float32),
            rng.normal(0, h**-0.5, (h, h)).astype(np.float32),
        ]

    def states(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list]:
        enter, gates, update = self.weights
        h, out, trail = HIDDEN, np.zeros((*codes.shape, HIDDEN), np.float32), []
        state = np.zeros((codes.shape[1], h), np.float32)
        for t in range(len(codes)):
            n = int(np.searchsorted(-sizes, -t))
            before, x = state[:n], enter[codes[t, :n]]
            zr = _sigmoid(x[:, : 2 * h] + before @ gates)
            z, r = zr[:, :h], zr[:, h:]
            new = np.tanh(x[:, 2 * h :] + (r * before) @ update)
            state = new + z * (before - new)
            out[t, :n] = state
            trail.append((before, z, r, new))
        return out, trail

    def gradients(self, codes: np.ndarray, trail: list, outer: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time from the loss gradient of every state."""
        _, gates, update = self.weights
        h, grads = HIDDEN, [np.zeros_like(w) for w in self.weights]
        back = np.zeros((codes.shape[1], h), np.float32)
        for t in reversed(range(len(codes))):
            before, z, r, new = trail[t]
            n = len(before)
            d = outer[t, :n] + back[:n]
            dn = d * (1 - z) * (1 - new * new)
            inner = dn @ update.T
            dzr = np.hstack([d * (before - new) * z * (1 - z), inner * before * r * (1 - r)])
            np.add.at(grads[0], codes[t, :n], np.hstack([dzr, dn]))
            grads[1] += before.T @ dzr
            grads[2] += (r * before).T @ dn
            back[:n] = d * z + inner * r + dzr @ gates.T
        return grads


class ByteTagger:
    """Labels every byte of a word with language probabilities, from the bytes on both sides of it."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.forth, self.back = languages, Reader(rng), Reader(rng)
        self.out = [rng.normal(0, 0.3, (2 * HIDDEN, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]

    @staticmethod
    def _laid(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes by place and word, which places are filled, and each place counted from the word's end."""
        place = np.arange(int(sizes.max()))[:, None]
        filled = place < sizes
        return data[np.where(filled, starts + place, 0)], filled, np.where(filled, sizes - 1 - place, place)

    def _run(self, codes: np.ndarray, turned: np.ndarray, sizes: np.ndarray):
        words = np.arange(len(sizes))
        ahead, trail = self.forth.states(codes, sizes)
        behind, other = self.back.states(codes[turned, words], sizes)
        seen = np.concatenate([ahead, behind[turned, words]], axis=2)
        score = seen @ self.out[0] + self.out[1]
        odds = np.exp(score - score.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), seen, trail, other

    def label(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The sum of each word's byte labels."""
        total = np.zeros((len(starts), len(self.languages)))
        order = np.argsort(-sizes, kind="stable")
        for lo in range(0, len(order), 8192):
            part = order[lo : lo + 8192]
            codes, filled, turned = self._laid(data, starts[part], sizes[part])
            labels = self._run(codes, turned, sizes[part])[0]
            total[part] = (labels * filled[:, :, None]).sum(axis=0)
        return total

    def learn(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, truth: np.ndarray, rounds: int = 3, rate: float = 0.02) -> None:
        weights = [*self.forth.weights, *self.back.weights, *self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rng, step = np.random.default_rng(5), 0
        for _ in range(rounds):
            mixed = rng.permutation(len(starts))
            for lo in range(0, len(mixed), 512):
                part = mixed[lo : lo + 512]
                part = part[np.argsort(-sizes[part], kind="stable")]
                codes, filled, turned = self._laid(data, starts[part], sizes[part])
                words = np.arange(len(part))
                labels, seen, trail, other = self._run(codes, turned, sizes[part])
                wrong = labels.copy()
                wrong[:, words, truth[part]] -= 1
                wrong *= (filled / filled.sum())[:, :, None].astype(np.float32)
                inner = wrong @ self.out[0].T
                flat = wrong.reshape(-1, wrong.shape[2])
                grads = [
                    *self.forth.gradients(codes, trail, inner[:, :, :HIDDEN]),
                    *self.back.gradients(codes[turned, words], other, inner[turned, words, HIDDEN:]),
                    seen.reshape(len(flat), -1).T @ flat,
                    flat.sum(axis=0),
                ]
                step += 1
                for w, g, a, b in zip(weights, grads, first, second):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lowercased bytes and, for each run of letters of at most ``REACH`` bytes, start, size and text."""
    data, at = utf8(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")))
    starts, ends, word_at = word_bounds(data, at, _OTHER)
    text = np.repeat(np.arange(len(at) - 1), np.diff(word_at))
    pieces = -(-(ends - starts) // REACH)
    each = np.repeat(np.arange(len(starts)), pieces)
    begin = starts[each] + REACH * (np.arange(len(each)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return data, begin, np.minimum(begin + REACH, ends[each]) - begin, text[each]


def train_tagger(docs: DataFrame, learn: Column, id_col: str, text_col: str, lang_col: str) -> ByteTagger | None:
    """A tagger of all languages among the rows for which ``learn`` holds, learned from a bounded sample of each.

    A language with few documents is learned from all of them. The samples
    come one at a time, so memory does not grow with the number of languages.
    """
    known = docs.filter(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    ranked = known.select(id_col, text_col, lang_col, F.xxhash64(id_col, text_col).alias("_h"))
    counts = kept(ranked.groupBy(lang_col).agg(F.count(F.lit(1)).alias("_n"), F.min("_h").alias("_least")), "language-sizes")
    languages = sorted(row[0] for row in counts.select(lang_col).collect())
    if not languages:
        return None
    # Hashes are spread evenly, so this share of them is about SAMPLE_DOCS rows; the least one always stays.
    chosen = (F.col("_h") / 2.0**64 + 0.5 <= SAMPLE_DOCS / F.col("_n")) | (F.col("_h") == F.col("_least"))
    sample = kept(ranked.join(broadcast_bounded(counts, len(languages)), lang_col).filter(chosen).dropDuplicates([lang_col, "_h"]), "language-sample")
    # As many words of each language, so that common ones are not favoured.
    rng, most = np.random.default_rng(1), max(LEAST_WORDS, SAMPLE_WORDS // len(languages))
    letters, lengths, truth = [], [], []
    for k, name in enumerate(languages):
        texts = sample.filter(F.col(lang_col) == name).select("_h", text_col).toPandas().sort_values("_h")[text_col]
        data, starts, sizes, _ = letter_runs(pa.array(texts, pa.large_string()))
        if len(starts):
            pick = np.resize(rng.permutation(len(starts))[:most], most)
            size = sizes[pick]
            ends = np.cumsum(size)
            letters.append(data[np.repeat(starts[pick] + size - ends, size) + np.arange(ends[-1])])
            lengths.append(size)
            truth.append(np.full(most, k))
    if not letters:
        return None
    size = np.concatenate(lengths)
    tagger = ByteTagger(languages)
    tagger.learn(np.concatenate(letters), np.cumsum(size) - size, size, np.concatenate(truth))
    return tagger


def identify_languages(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the id of every document.

    The network reads each run of letters by itself, forwards and backwards,
    and labels every byte; a text's probabilities are the mean of its labels,
    over the whole text. As equal words have equal labels, a task labels a
    word once however often its texts hold it. Texts that are null or have no
    letter get ``und`` and 0, as do all if there is nothing to learn from.
    """
    tagger = train_tagger(docs, learn, id_col, text_col, lang_col)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", 16_000_000):
                language, score = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                data, starts, sizes, text = letter_runs(part.column("_text"))
                if tagger and len(starts):
                    _, some, which = np.unique(word_hashes(data, starts, starts + sizes), return_index=True, return_inverse=True)
                    labels = tagger.label(data, starts[some], sizes[some])
                    count = np.bincount(text, weights=sizes, minlength=part.num_rows)
                    share = np.stack([np.bincount(text, weights=x[which], minlength=part.num_rows) for x in labels.T], axis=1)
                    share /= np.maximum(count, 1)[:, None]
                    lettered = pc.match_substring_regex(part.column("_text"), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                    sure = (count > 0) & lettered
                    language[sure] = np.array(tagger.languages, dtype=object)[share.argmax(axis=1)[sure]]
                    score[sure] = np.clip(share.max(axis=1)[sure], 0, 1)
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(language, pa.string()), pa.array(score)], names=["_id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .mapInArrow(tag, f"_id {id_type}, lang_pred string, score double")
        .withColumnRenamed("_id", id_col)
    )
