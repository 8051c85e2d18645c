"""Compress vectors to one byte per part, with codebooks that come out the same on every machine.

Components become integers, so sums and distances have no rounding. Distances are matrix products:
each integer is split into two limbs so small that float64 holds every sum of their products
exactly (below 2**53), the limbs are multiplied by BLAS, and the products are put together as 64-bit
integers. The order in which a library adds them up can therefore not change a code.

Codebooks are improved by rounds of assigning all vectors and averaging them. A task sends one sum
per codebook entry, whatever its number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers below 2**31 in size, exact as long as the result fits 64 bits."""
    width = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(_limbs(a, width)):
        for j, right in enumerate(_limbs(b, width)):
            if left.any() and right.any():
                total += (left @ right.T).astype(np.int64) << width * (i + j)
    return total


def _limbs(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    high = values + (1 << width - 1) >> width
    return (values - (high << width)).astype(float), high.astype(float)


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries for each vector, and its squared distance."""
    scores = (entries * entries).sum(1) - 2 * exact_products(vectors, entries)
    best = scores.argmin(1)
    return best, scores[np.arange(len(vectors)), best] + (vectors * vectors).sum(1)


def learn_codebooks(
    vectors: DataFrame, vec_id: str, values: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (part, entry, component) for the integer vectors of the column ``values``.

    They start as the vectors with the smallest ids; with fewer vectors there are fewer entries.
    An entry that no vector chose stays as it is. An empty table gives no entries. All vectors must
    have one length, a multiple of ``parts``, and components small enough for exact distances.
    """
    first = vectors.select(F.col(vec_id), F.col(values)).orderBy(vec_id, values).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = _cut(np.array([v for r in first for v in r[1]], np.int64), len(first), len(first[0][1]), parts)
    for _ in range(rounds):
        books = _improved(vectors.select(values), books)
    return books


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for k, part in enumerate(_read(batch.column(0), books)):
                code, _ = nearest(part, books[k])
                np.add.at(total[k], code, part)
                count[k] += np.bincount(code, minlength=entries)
        part, entry = np.nonzero(count)
        if len(part):
            lists = pa.FixedSizeListArray.from_arrays(total[part, entry].ravel(), width).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(count[part, entry]), lists],
                names=["part", "entry", "n", "total"],
            )

    found = vectors.mapInArrow(sums, "part long, entry long, n long, total array<long>")
    places = found.select("part", "entry", "n", F.posexplode("total").alias("place", "value"))
    means = places.groupBy("part", "entry", "place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    )
    improved = books.copy()
    for r in means.collect():  # one number per component of a codebook
        improved[r.part, r.entry, r.place] = int(r.total) // r.n
    return improved


def encode_vectors(vectors: DataFrame, values: str, books: np.ndarray) -> DataFrame:
    """Add ``code`` (two hexadecimal digits per part) and ``error`` (the squared distance to what it stands for)."""
    kept = [c for c in vectors.columns if c.lower() not in ("code", "error")]
    rows = vectors.select(*[F.col(f"`{c}`") for c in kept])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, books[k]) for k, part in enumerate(_read(batch.column(kept.index(values)), books))]
            text = np.stack([code for code, _ in found], 1).astype(np.uint8).tobytes().hex()
            size = 2 * len(found)
            codes = pa.array([text[i : i + size] for i in range(0, len(text), size)], pa.string())
            error = pa.array(sum(distance for _, distance in found), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, codes, error], names=[*kept, "code", "error"])

    schema = rows.withColumn("code", F.lit("")).withColumn("error", F.lit(0).cast("long")).schema
    return rows.mapInArrow(encode, schema)


def _read(column: pa.Array, books: np.ndarray) -> np.ndarray:
    parts, _, width = books.shape
    return _cut(column.flatten().to_numpy(), len(column), parts * width, parts)


def _cut(flat: np.ndarray, n: int, length: int, parts: int) -> np.ndarray:
    """Integer vectors as (part, vector, component)."""
    if len(flat) != n * length or length % parts:
        raise ValueError(f"vectors must all have one length that is a multiple of {parts}")
    if len(flat) and max(-int(flat.min()), int(flat.max())) > min(isqrt((1 << 61) // length), 1 << 30):
        raise ValueError("components are too large for exact distances; use a smaller scale")
    return np.ascontiguousarray(flat.reshape(n, parts, length // parts).transpose(1, 0, 2))
