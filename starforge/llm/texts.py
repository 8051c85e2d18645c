"""Run a function over text columns in Arrow batches, and find words in raw UTF-8.

Text is handled as the UTF-8 bytes that Arrow already holds, in slices of bounded size, so a
worker's memory follows the slice (or the longest single text) and not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_Model = TypeVar("_Model")
_held: dict[Hashable, object] = {}

SLICE_BYTES = 2 << 20
_TEXT = "__text"

#: Lower-cases A-Z, keeps a-z, digits and every byte of a non-ASCII character, blanks the rest.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def worker_model(key: Hashable, build: Callable[[], _Model]) -> _Model:
    """The model ``key`` of this worker process, built once for all its tasks.

    Workers outlive the job that started them, so a worker holds one model only: the one before it
    is released first.
    """
    if key not in _held:
        release_model()
        _held[key] = build()
    return _held[key]


def release_model() -> None:
    """Free the memory of this worker's model."""
    _held.clear()


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: Sequence[T.StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and new ``fields``, computed from the column ``text``.

    ``make()`` runs once per task and returns a function from a ``large_binary`` array of texts
    (null texts stay null) to one Arrow array per field. A kept column that has the name of a new
    field is replaced by it, as ``withColumn`` does.
    """
    names = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in names]
    schema = T.StructType([docs.select(F.col(f"`{c}`")).schema[0] for c in keep] + list(fields))
    inputs = docs.select(*[F.col(f"`{c}`") for c in keep])
    if text in keep:  # then it travels once
        at = keep.index(text)
    else:
        at, inputs = len(keep), docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias(_TEXT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, at):
                made = compute(part.columns[at].cast(pa.large_binary()))
                yield pa.RecordBatch.from_arrays(part.columns[: len(keep)] + made, names=schema.names)
            pa.default_memory_pool().release_unused()

    return inputs.mapInArrow(run, schema)


def filter_texts(
    docs: DataFrame, text: str, annotate: Callable[[DataFrame, list[str], str], DataFrame], keep: Column
) -> DataFrame:
    """The rows of ``docs`` for which ``keep`` holds over the columns that ``annotate`` adds.

    ``annotate(rows, columns to keep, text column)`` sees the columns under numbered names, so
    none of ``docs``, whatever its name, can clash with an added one. Rows are not shuffled.
    """
    names = [f"__column{k}" for k in range(len(docs.columns))]
    kept = annotate(docs.toDF(*names), names, names[docs.columns.index(text)]).where(keep)
    return kept.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` with about ``max_bytes`` of text each, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = raw(batch.column(column).cast(pa.large_binary()))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a ``large_binary`` array in one piece, and where each value begins and ends."""
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(
    data: np.ndarray, offsets: np.ndarray, fold: bytes = WORD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, start and end of every word, and the first word of every text (plus the total).

    ``fold`` maps each byte; words lie between plain spaces.
    """
    folded = np.frombuffer(data.tobytes().translate(fold), np.uint8)
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 32
    border = np.zeros(len(folded) + 1, bool)
    border[offsets] = True
    here, before = inside[1:], inside[:-1]
    starts = np.flatnonzero(here & (~before | border))
    ends = np.flatnonzero(before & (~here | border))
    return folded, starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64): spreads every input bit over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def word_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from prefix sums of a polynomial modulo 2**64."""
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(_POWERS[0]) < len(folded):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(len(folded), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    up, down = _POWERS
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * up[: len(folded)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def list_of(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: consecutive runs of ``values``, ``counts`` long."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values, kind))
