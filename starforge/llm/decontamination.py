"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Items and documents are reduced to words: A-Z in lower case, digits and non-ASCII characters
stay, everything else separates words. Every run of ``window`` words of an item is a passage; an
item with fewer words is one passage. The automaton holds each item once, cut into blocks of half a
passage: every passage contains a whole block, so a block found in a document is extended word by
word on both sides, and counts if it grows to a passage. A document is read once, whatever the
number of items. Matches are counted in words and mapped back to character offsets of the original.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.texts import WORD_BYTES, map_texts, words, worker_model

WINDOW = 13
#: UTF-8 bytes of items in one automaton, which takes about 50 bytes of memory for each.
BLOCK_BYTES = 4 << 20

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_words", _SPANS),
    T.StructField("hit_chars", _SPANS),
    T.StructField("items", T.ArrayType(T.StringType())),
]
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` and what of it occurs in the benchmark.

    New columns: n_words; n_hit, the words inside any occurrence of a passage; hit_words and
    hit_chars, the merged occurrences as half-open ranges of words and of characters; items, the
    ids (as strings, sorted, each once) of the items that have an occurring passage. Null, empty
    and wordless texts have no words and no hits. Items without words match nothing; items
    without an id count as hits and are not listed. Repeated rows are each answered.

    The items reach the executors in blocks of bounded size. One block, the usual case, needs no
    shuffle. More blocks are separate passes over the documents, merged afterwards; character
    ranges that different passes found next to each other then stay separate.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("i"), F.col(f"`{item_text}`").alias("t"))
    items = items.distinct()
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).where("t is not null")
        rows = tuple(sorted(((r.i, r.t) for r in rows.collect()), key=repr))
        found.append(_scan(docs, rows, keep, text, window, blocks > 1))
    return found[0] if blocks == 1 else _merge(found, keep)


def _scan(docs: DataFrame, items: tuple, keep: Sequence[str], text: str, window: int, keyed: bool) -> DataFrame:
    if keyed:
        docs, keep = docs.withColumn("__text_key", F.xxhash64(f"`{text}`")), [*keep, "__text_key"]
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def make():
        passages = worker_model(("passages", shared.value, window), lambda: Passages(shared.value, window))

        def scan(texts: pa.Array) -> list[pa.Array]:
            rows = [_hits(x or b"", passages) for x in texts.to_pylist()]
            n_words, n_hit, hit_words, hit_chars, ids = zip(*rows) if rows else ([],) * 5
            return [
                pa.array(n_words, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array(hit_words, _ARROW_SPANS),
                pa.array(hit_chars, _ARROW_SPANS),
                pa.array(ids, pa.list_(pa.string())),
            ]

        return scan

    return map_texts(docs, text, keep, FIELDS, make)


def _joined(text: bytes) -> tuple[str, int]:
    """The words of a text with one space before and after each, one character per byte."""
    found = text.translate(WORD_BYTES).split()
    return (b" " + b" ".join(found) + b" ").decode("latin-1"), len(found)


class Passages:
    """Benchmark items as numbered words, and one automaton of their blocks."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        import ahocorasick

        self.window, self.block = window, (window + 1) // 2
        self.names: list[str | None] = []
        self.numbers: dict[str, int] = {}
        every, owners = array("i"), array("i")
        blocks: dict[str, list[int]] = {}
        reach = [0] * window  # between items, so that no extension leaves its item
        for name, text in items:
            joined, n = _joined(text.encode())
            if not n:
                continue
            own = joined[1:-1].split(" ")
            every.extend(reach)
            owners.extend([len(self.names)] * (window + len(own)))
            start, size = len(every), self.block if len(own) >= window else len(own)
            for k in range(0, len(own) - size + 1, size):
                blocks.setdefault(f" {' '.join(own[k : k + size])} ", []).append(start + k)
            every.extend([self.numbers.setdefault(w, len(self.numbers) + 1) for w in own])
            self.names.append(name)
        every.extend(reach)
        owners.extend(reach)
        self.words, self.owners = np.frombuffer(every, np.int32), np.frombuffer(owners, np.int32)
        self.automaton = ahocorasick.Automaton() if blocks else None
        for block, places in blocks.items():
            self.automaton.add_word(block, (len(block), block.count(" ") - 1, array("i", places)))
        if blocks:
            self.automaton.make_automaton()

    def find(self, joined: str, n: int) -> tuple[np.ndarray, set]:
        """Which of the ``n`` words of a joined text lie in passages, and the items these are from."""
        found = list(self.automaton.iter(joined)) if self.automaton and n else []
        change, ids = np.zeros(n + 1, np.int64), set()
        if found:
            # Words that no item has are -1, which also surrounds the text.
            known = np.full(n + 2 * self.window, -1, np.int32)
            known[self.window : -self.window] = [self.numbers.get(w, -1) for w in joined[1:-1].split(" ")]
            spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
            first = np.searchsorted(spaces, [end - length + 1 for end, (length, _, _) in found])
            for at, (_, (_, size, places)) in zip(first.tolist(), found):
                low, high, owners = self._extend(known, at + self.window, size, np.frombuffer(places, np.int32))
                if len(owners):
                    np.add.at(change, at - low, 1)
                    np.add.at(change, at + size + high, -1)
                    ids.update(self.names[k] for k in np.unique(owners).tolist())
        return np.cumsum(change[:-1]) > 0, ids

    def _extend(self, known: np.ndarray, at: int, size: int, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words by which a block grows to the left and right at each of its places, and their items.

        Only places where it grows to a passage, or is a whole short item, are returned.
        """
        more = self.window - size
        sides = []
        for step, edge in ((-1, 0), (1, size - 1)):
            same, grown = np.ones(len(places), bool), np.zeros(len(places), np.int64)
            for k in range(1, more + 1):
                same &= self.words[places + edge + step * k] == known[at + edge + step * k]
                if not same.any():
                    break
                grown += same
            sides.append(grown)
        low, high = sides
        whole = (self.words[places - 1] == 0) & (self.words[places + size] == 0)
        low[whole], high[whole] = 0, 0
        passage = whole | (low + size + high >= self.window)
        return low[passage], high[passage], self.owners[places[passage]]


def _hits(text: bytes, passages: Passages) -> tuple[int, int, list, list, list]:
    joined, n = _joined(text)
    inside, names = passages.find(joined, n)
    if not inside.any():
        return n, 0, [], [], []
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    data = np.frombuffer(text, np.uint8)
    _, starts, ends, _ = words(data, np.array([0, len(data)]))
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]  # characters before each byte
    return (
        n,
        int(inside.sum()),
        [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)],
        [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in edges.reshape(-1, 2)],
        sorted(names - {None}),
    )


def _merge(found: list[DataFrame], keep: Sequence[str]) -> DataFrame:
    """Unite the hits that several passes found in the same rows."""
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    names = {f.name for f in FIELDS}
    keys = [c for c in keep if c.lower() not in names]
    united = rows.groupBy(*keys, "__text_key").agg(
        F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_set("hit_words"))).alias("w"),
        F.array_distinct(F.flatten(F.collect_set("hit_chars"))).alias("c"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count(F.lit(1)) / len(found)).cast("int").alias("copies"),
    )
    merged = united.select(*keys, "n_words", _union("w").alias("hit_words"), _union("c").alias("hit_chars"), "items",
                           F.explode(F.sequence(F.lit(1), "copies")))
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return merged.select(*keys, "n_words", n_hit.alias("n_hit"), "hit_words", "hit_chars", "items")


def _union(ranges: str):
    """Sorted ranges in which no two overlap."""
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    return F.aggregate(
        F.array_sort(ranges),
        none,
        lambda done, r: F.when((F.size(done) > 0) & (r["start"] <= F.try_element_at(done, F.lit(-1))["end"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"],
                F.greatest(F.try_element_at(done, F.lit(-1))["end"], r["end"]),
            )).cast("array<struct<start:int,end:int>>"),
        )).otherwise(F.concat(done, F.array(r))),
    )


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit", share: int = 20):
    """Whether at least one in ``share`` words of a text lies inside a benchmark passage."""
    return (F.col(n_hit) > 0) & (share * F.col(n_hit) >= F.col(n_words))
