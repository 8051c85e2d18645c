"""Identify the language of texts by multinomial logistic regression on character n-grams.

Features are runs of one to three letters, hashed into a fixed number of slots and weighted by
term frequency times inverse document frequency. The weights are learned by the follow-the-
regularised-leader method with an elastic-net penalty, which leaves most of them zero. A
temperature fitted on texts the training has not seen turns scores into probabilities.

Document frequencies cover all labelled texts and are counted in Spark tasks. The regression sees
a bounded number of texts per language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.texts import map_texts, slices
from starforge.session import materialise

UNKNOWN = "und"
SLOTS = 1 << 15
SAMPLE_PER_LANGUAGE = 1_000
_LENGTHS = (1, 2, 3)
_SCALE = 10.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, 32 for every other character."""
    plain = [chr(c) for c in range(sys.maxunicode + 1)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in plain], np.uint32)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and end of each text, its number of letters, and the slot of the run at every position."""
    # Two spaces after each text keep runs of up to three characters inside it.
    joined = b"".join(t + b"  " for t in texts).decode("utf-8", "replace")
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    table = _letters()
    codes = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)
    sizes = np.array([len(t.decode("utf-8", "replace")) for t in texts], np.int64)
    ends = np.cumsum(sizes + 2) - 2
    starts = ends - sizes
    letters = np.r_[0, np.cumsum(codes != 32)]
    found, run = [], np.zeros(len(codes), np.uint64)
    padded = np.r_[codes, np.zeros(len(_LENGTHS), np.uint32)].astype(np.uint64)
    for n in _LENGTHS:
        run = (run + padded[n - 1 : n - 1 + len(codes)] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(((run ^ run >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64))
    return starts, ends, letters[ends] - letters[starts], found


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weight of each slot and language times the slot's rarity, and the rarities."""

    languages: tuple[str, ...]
    weights: np.ndarray
    rarity: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        starts, ends, letters, slots = _grams(texts)
        if not self.languages or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))

        def total(values: np.ndarray) -> np.ndarray:
            sums = sum(np.add.reduceat(values[s], starts, dtype=np.float64) - _between(values, s, ends) for s in slots)
            return np.where(ends > starts, sums, 0.0)

        size = np.maximum(total(self.rarity), 1e-9)
        scores = np.stack([total(w) / size for w in self.weights], axis=1) * _SCALE + self.bias
        chances = _softmax(scores / self.temperature)
        best = chances.argmax(axis=1)
        known = letters > 0
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
        return names, np.where(known, chances[np.arange(len(best)), best], 0.0)


def _between(values: np.ndarray, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the two separators after each text add to its sum."""
    return values[slots[ends]].astype(np.float64) + values[slots[ends + 1]]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row of ``docs``, with lang_pred and score (its probability).

    Texts that are null or have no letter are ``und`` with score 0. Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def predict(texts: pa.Array) -> list[pa.Array]:
            names, scores = shared.value.predict([t or b"" for t in texts.to_pylist()])
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return predict

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(docs, text, keep, fields, make)


def learn_languages(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a text and a language.

    The regression sees about ``per_language`` texts of each language, chosen by a hash of the
    text. Texts without a letter teach nothing. Without labelled rows every text is unknown.
    """
    rows = docs.select(F.col(f"`{language}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text"))
    rows = rows.where("lang is not null and text is not null")
    counted = rows.select("text").mapInArrow(_document_frequencies, "slot int, n long")
    seen = {r.slot: r.n for r in counted.groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    n = seen.pop(-1, 0)
    frequency = np.zeros(SLOTS)
    frequency[list(seen)] = list(seen.values())
    rarity = np.log((1 + n) / (1 + frequency)) + 0.1

    shares = rows.groupBy(F.col("lang").alias("l")).agg((per_language / F.count(F.lit(1))).alias("share"))
    shares = materialise(shares, "languages")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    chosen = rows.join(shares, F.col("lang") == F.col("l")).where(drawn < F.col("share"))
    sample = map_texts(chosen, "text", ["lang"], [T.StructField("slots", T.BinaryType())], lambda: _slot_counts)
    sample = sorted(((r.lang, bytes(r.slots)) for r in sample.collect() if r.slots), key=lambda r: (hash_order(r[1]), r))
    languages = tuple(sorted({lang for lang, _ in sample}))
    if not languages:
        return LanguageModel((), np.zeros((0, SLOTS), np.float32), rarity.astype(np.float32), np.zeros(0))
    vectors = []
    for lang, packed in sample:
        slots, counts = np.frombuffer(packed, "<u4").reshape(2, -1)
        x = counts * rarity[slots]
        vectors.append((slots, _SCALE * x / x.sum(), languages.index(lang)))
    held = vectors[::10] if len(vectors) >= 100 else []
    weights, bias = follow_the_leader([v for k, v in enumerate(vectors) if not held or k % 10], len(languages))
    scores = np.array([x @ weights[slots] + bias for slots, x, _ in held or vectors])
    temperature = _temperature(scores, np.array([y for _, _, y in held or vectors]))
    return LanguageModel(languages, (weights.T * rarity).astype(np.float32), rarity.astype(np.float32), bias, temperature)


def hash_order(packed: bytes) -> int:
    """An order of training texts that mixes languages and does not depend on partitions."""
    from zlib import crc32

    return crc32(packed)


def _slot_counts(texts: pa.Array) -> list[pa.Array]:
    """Slots of each text and how often they occur, as two rows of 32-bit integers; null without letters."""
    starts, ends, letters, slots = _grams([t or b"" for t in texts.to_pylist()])
    packed = []
    for a, b, n in zip(starts, ends, letters):
        found, counts = np.unique(np.concatenate([s[a:b] for s in slots]), return_counts=True)
        packed.append(np.stack([found, counts]).astype("<u4").tobytes() if n else None)
    return [pa.array(packed, pa.binary())]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task each slot occurs; slot -1 counts the texts."""
    total, n = np.zeros(SLOTS, np.int64), 0
    for batch in batches:
        for part in slices(batch, 0):
            starts, ends, _, slots = _grams(part.column(0).cast(pa.large_binary()).to_pylist())
            for a, b in zip(starts, ends):
                present = np.zeros(SLOTS, bool)
                for s in slots:
                    present[s[a:b]] = True
                total += present
            n += len(starts)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.r_[-1, used], pa.int32()), pa.array(np.r_[n, total[used]], pa.int64())], names=["slot", "n"]
    )


def follow_the_leader(
    vectors: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
    passes: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal for a softmax over sparse vectors (slots, values, class): weights and biases."""
    z, n = np.zeros((SLOTS + 1, classes)), np.zeros((SLOTS + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for slots, x, y in vectors:
            at, values = np.r_[slots, SLOTS], np.r_[x, 1.0]
            w = weights(at)
            error = _softmax(values @ w)
            error[y] -= 1
            g = np.outer(values, error)
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    learned = weights(slice(None))
    return learned[:SLOTS], learned[SLOTS]


def _temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of scores that makes the true classes likeliest."""
    options = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    at = np.arange(len(truth))
    losses = [-np.log(np.maximum(_softmax(scores / t)[at, truth], 1e-12)).mean() for t in options]
    return float(options[int(np.argmin(losses))])
