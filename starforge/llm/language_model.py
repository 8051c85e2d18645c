"""An interpolated modified Kneser-Ney model of word pairs, learned from all texts and kept on disk.

Tokens are words between white space, with A-Z in lower case, and one end after each text. Words
and pairs are known by 64-bit hashes. The model is a set of sorted arrays of them, cut into shards by
their first bits. Workers memory-map these, so none holds the model, and a slice of text reads each
shard in order.

Learning reads the texts twice. First, pairs and words are counted: tasks add up what they see, and
one task per shard joins their sorted arrays. Then every occurrence of a pair with count ``c`` adds
``1 / c`` to its second word and ``discount(c) / c`` to its first. Over all occurrences that gives the
number of different words before a word, and the mass that a word leaves to unseen followers,
without ever gathering the pairs of one word, however frequent it is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.texts import map_texts, mix, raw, slices, word_hashes, words

SHARD_BYTES = 64 << 20
_MOST_KEYS = 2_000_000
_START, _END = np.uint64(1), np.uint64(2)
_PAIR = np.uint64(0xD1342543DE82EF95)
WORDS, PAIRS = "words", "pairs"

#: Lower-cases A-Z and turns the six white-space characters of ASCII into plain spaces.
TOKEN_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


@dataclass(frozen=True)
class Discounts:
    """What is taken from counts of one, two and more, estimated from how many keys have counts 1 to 4."""

    values: tuple[float, float, float]

    @classmethod
    def estimate(cls, n: list[int]) -> Discounts:
        """Counts that never occur, as in tiny corpora, leave half of what there is to take."""
        if min(n) == 0:
            return cls((0.5, 1.0, 1.5))
        y = n[0] / (n[0] + 2 * n[1])
        return cls(tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3)))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.values])[np.minimum(counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays are, and what is the same for all words.

    ``tokens`` and ``vocabulary`` count all and different training tokens. ``pairs`` counts different
    pairs; ``spare`` is the probability that first words leave to all words alike.
    """

    folder: str
    bits: int
    tokens: int
    vocabulary: int
    pairs: int
    spare: float
    pair_discounts: Discounts
    word_discounts: Discounts


def learn_model(texts: DataFrame, folder: str, text: str = "text", shard_bytes: int = SHARD_BYTES) -> LanguageModel:
    """Learn from the whole column ``text`` and store the arrays in the new ``folder``.

    All workers must mount the folder's file system, because they memory-map the files. Null texts
    count as empty ones, repeated rows count each time, and an empty table gives a model that
    knows no word. About ``shard_bytes`` of text make one shard. ``texts`` is read twice and must give the
    same rows both times.
    """
    where = urlsplit(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"workers cannot memory-map files in {folder}; name a folder that all of them mount")
    path = unquote(where.path)
    os.makedirs(path, exist_ok=True)
    column = texts.select(F.col(f"`{text}`").cast("string").alias("text"))
    size = column.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // shard_bytes).bit_length())

    def counts(tokens: np.ndarray, pairs: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[str, tuple]]:
        starts = np.full((firsts == _START).sum(), _START)
        for kind, keys in ((WORDS, np.concatenate([tokens, starts])), (PAIRS, pairs)):
            keys, n = np.unique(keys, return_counts=True)
            yield kind, (keys, n[:, None].astype(np.int64))

    def store_counts(kind: str, shard: int, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        _save(path, kind, shard, keys=keys, counts=n[:, 0])
        return n[:, 0]

    found = _gather(column, bits, np.int64, counts, store_counts)
    total, different = found.get(WORDS, [0] * 7)[:2]
    n_texts = total and int(_find(path, WORDS, bits, np.array([_START]), "counts")[0][0])
    pair_stats = found.get(PAIRS, [0] * 7)
    taken = Discounts.estimate(pair_stats[2:6])

    def shares(tokens: np.ndarray, pairs: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[str, tuple]]:
        keys, at = np.unique(pairs, return_inverse=True)
        n = _find(path, PAIRS, bits, keys, "counts")[0][at]
        both, at = np.unique(np.concatenate([tokens, firsts]), return_inverse=True)
        before = np.bincount(at[: len(n)], 1 / n, len(both))
        left = np.bincount(at[len(n) :], taken.of(n) / n, len(both))
        yield WORDS, (both, np.stack([before, left], 1))

    def store_shares(kind: str, shard: int, keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
        before = np.rint(sums[:, 0]).astype(np.int64)  # the keys are those of the counted words
        _save(path, kind, shard, before=before, left=sums[:, 1])
        return before

    before = _gather(column, bits, np.float64, shares, store_shares).get(WORDS, [0] * 7)
    spared = Discounts.estimate(before[2:6])
    by_count = [before[2], before[3], before[6] - before[2] - before[3]]
    spare = sum(d * n for d, n in zip(spared.values, by_count)) / before[0] if before[0] else 1.0
    return LanguageModel(
        path, bits, total - n_texts, max(0, different - 1), before[0], spare, taken, spared
    )


def score_texts(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, and how likely the model finds each whole text.

    Adds n_tokens, n_known (tokens seen in training), base_score and score: log10 probabilities of
    the text with its end, by word counts plus one and by the model. A null text is an empty one.
    """
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
              T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())]

    def score(texts: pa.Array) -> list[pa.Array]:
        tokens, pairs, firsts, starts = _tokens(texts)
        both, at = np.unique(np.concatenate([tokens, firsts]), return_inverse=True)
        found = _find(model.folder, WORDS, model.bits, both, "counts", "before", "left")
        counts, before, _ = (f[at[: len(tokens)]] for f in found)
        first_counts, _, left = (f[at[len(tokens) :]] for f in found)
        keys, at = np.unique(pairs, return_inverse=True)
        together = _find(model.folder, PAIRS, model.bits, keys, "counts")[0][at]
        words_alone = (before - model.word_discounts.of(before)) / max(model.pairs, 1)
        words_alone += model.spare / (model.vocabulary + 1)
        seen = np.maximum(first_counts, 1)
        likely = (together - model.pair_discounts.of(together)) / seen
        likely += np.where(first_counts > 0, left / seen, 1.0) * words_alone
        base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
        n_tokens = np.diff(np.append(starts, len(tokens)))
        sums = [np.add.reduceat(v, starts) for v in ((counts > 0).astype(np.int64), base, np.log10(likely))]
        return [pa.array(v) for v in (n_tokens, *sums)]

    return map_texts(docs, text, keep, fields, lambda: score)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of all pairs and of their first words, and where each text begins."""
    data, offsets = raw(texts)
    folded, begins, ends, first = words(data, offsets, TOKEN_BYTES)
    tokens = np.insert(word_hashes(folded, begins, ends), first[1:], _END)
    starts = first[:-1] + np.arange(len(texts))
    firsts = np.roll(tokens, 1)
    firsts[starts] = _START
    return tokens, mix(firsts * _PAIR + tokens), firsts, starts


def _gather(
    column: DataFrame,
    bits: int,
    kind_of_sum: type,
    collect: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[str, tuple[np.ndarray, np.ndarray]]]],
    store: Callable[[str, int, np.ndarray, np.ndarray], np.ndarray],
) -> dict[str, list[int]]:
    """Add up by key what ``collect`` finds in all texts, and ``store`` the sums of each shard.

    Returns for each kind the total of the stored numbers, how many keys there are, how many have
    the numbers 1 to 4, and how many have one above 0.
    """

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, 0):
                tokens, pairs, firsts, _ = _tokens(part.column(0).cast(pa.large_binary()))
                for kind, sums in collect(tokens, pairs, firsts):
                    waiting.setdefault(kind, []).append(sums)
                    size[kind] = size.get(kind, 0) + len(sums[0])
                    if size[kind] > _MOST_KEYS:
                        waiting[kind] = [_added(waiting[kind])]
                        size[kind] = len(waiting[kind][0][0])
                        if size[kind] > _MOST_KEYS // 2:
                            yield _by_shard(kind, *waiting.pop(kind)[0], bits)
                            size[kind] = 0
            pa.default_memory_pool().release_unused()
        for kind, parts in waiting.items():
            yield _by_shard(kind, *_added(parts), bits)

    def join(found: pa.Table) -> pa.Table:
        kind, shard = found["kind"][0].as_py(), found["shard"][0].as_py()
        parts = []
        for keys, sums in zip(found["keys"], found["sums"]):
            keys = np.frombuffer(keys.as_buffer(), np.uint64)
            parts.append((keys, np.frombuffer(sums.as_buffer(), kind_of_sum).reshape(len(keys), -1)))
        n = store(kind, shard, *_added(parts))
        stats = [n.sum(), len(n), *[(n == k).sum() for k in (1, 2, 3, 4)], (n > 0).sum()]
        return pa.table({"kind": [kind], **{f"n{k}": [int(v)] for k, v in enumerate(stats)}})

    packed = column.mapInArrow(partial_sums, "kind string, shard int, keys binary, sums binary")
    stats = packed.groupBy("kind", "shard").applyInArrow(join, "kind string, " + ", ".join(f"n{k} long" for k in range(7)))
    return {r[0]: list(r[1:]) for r in stats.groupBy("kind").agg(*[F.sum(f"n{k}") for k in range(7)]).collect()}


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys, each with the sum of its rows."""
    keys, sums = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(sums[order], first)


def _edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard begins in sorted keys, and their end."""
    inner = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.r_[0, np.searchsorted(keys, inner), len(keys)]


def _by_shard(kind: str, keys: np.ndarray, sums: np.ndarray, bits: int) -> pa.RecordBatch:
    edges = _edges(keys, bits)
    shards = np.flatnonzero(np.diff(edges))
    cut = [(keys[edges[s] : edges[s + 1]].tobytes(), sums[edges[s] : edges[s + 1]].tobytes()) for s in shards]
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(cut)), pa.array(shards, pa.int32()), *[pa.array(c, pa.binary()) for c in zip(*cut)]],
        names=["kind", "shard", "keys", "sums"],
    )


def _file(folder: str, kind: str, shard: int, name: str) -> str:
    return f"{folder}/{kind}-{shard:06d}-{name}.npy"


def _save(folder: str, kind: str, shard: int, **arrays: np.ndarray) -> None:
    """Store arrays in the smallest type that holds them; a repeated task replaces them by equal ones."""
    for name, values in arrays.items():
        if values.dtype == np.int64:
            values = values.astype(np.min_scalar_type(int(values.max())))
        part = f"{_file(folder, kind, shard, name)}.{os.getpid()}.part"
        with open(part, "wb") as file:
            np.save(file, values)
        os.replace(part, _file(folder, kind, shard, name))


def _find(folder: str, kind: str, bits: int, keys: np.ndarray, *names: str) -> list[np.ndarray]:
    """The stored numbers of sorted keys, 0 for unknown ones."""
    found = [np.zeros(len(keys)) for _ in names]
    edges = _edges(keys, bits)
    for s in np.flatnonzero(np.diff(edges)):
        if not os.path.exists(_file(folder, kind, s, "keys")):
            continue
        stored = np.load(_file(folder, kind, s, "keys"), mmap_mode="r")
        wanted = keys[edges[s] : edges[s + 1]]
        at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
        known = np.flatnonzero(stored[at] == wanted)
        for values, name in zip(found, names):
            values[edges[s] + known] = np.load(_file(folder, kind, s, name), mmap_mode="r")[at[known]]
    return found
