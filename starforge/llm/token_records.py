"""Write token ids as length-delimited binary records, and read them back through an index.

One record per document, in ascending id order over all files:

    bytes 0-7    length of the payload, unsigned little-endian
    bytes 8-11   masked crc32 of those eight bytes
    payload      document id (signed 64 bits), bytes per token (one byte: 2 or 4), token ids
    4 bytes      masked crc32 of the payload
    1 byte       line feed

All integers are little-endian. A masked checksum is the crc32 rotated right by 15 bits plus
0xa282ead8, so that a checksum over data that holds checksums stays useful. Files are written by
Spark's own writer: they reach any store that Spark can write, and a retried task leaves one copy.
The index is a Parquet table with the file, offset and length of each record, so a training run
can read records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.llm.texts import release_model, slices
from starforge.llm.tokens import word_encoder

FILE_BYTES = 16 << 20
_HEAD, _TAIL = 12, 5
_INDEX = (
    "doc_id long, file string, offset long, length long, tokens_before long, n_tokens long, ids_crc32 long"
)


def masked(crc: int) -> int:
    """A crc32 as it is stored."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: bytes, width: int) -> bytes:
    """One record without its closing line feed."""
    payload = struct.pack("<qB", doc_id, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked(zlib.crc32(length))), payload, struct.pack("<I", masked(zlib.crc32(payload))))
    )


def read_record(data: bytes | memoryview, offset: int = 0) -> tuple[int, np.ndarray, int]:
    """Document id, token ids and the offset of the next record; ValueError if a checksum is wrong."""
    length = bytes(data[offset : offset + 8])
    (n,) = struct.unpack("<Q", length)
    start = offset + _HEAD
    payload = data[start : start + n]
    sums = bytes(data[offset + 8 : start]) + bytes(data[start + n : start + n + 4])
    if sums != struct.pack("<II", masked(zlib.crc32(length)), masked(zlib.crc32(payload))):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, width = struct.unpack("<qB", payload[:9])
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=9), start + n + _TAIL


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Encode every text, append ``end_id`` and write the records below the new ``folder``.

    Null and empty texts are records that hold only ``end_id``. Rows that share an id, repeated
    rows included, are records of their own in the order of their text's hash; a null id is
    written as the smallest 64-bit number. An empty table writes no record. ``file_bytes`` of text
    make about one file, whatever the size of the table.

    Texts are encoded where they are read, and only finished records are shuffled. Every file holds
    a range of ids between two approximate quantiles, so no text is encoded twice to find ranges.
    """
    key = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(-(1 << 63)).cast("long"))
    rows = docs.select(key.alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    files = 1 + size // file_bytes
    cuts = [k / files for k in range(1, files)] or [0.5]
    bounds = np.array(rows.agg(F.percentile_approx("doc_id", cuts, max(10_000, 8 * files))).first()[0] or [], np.int64)
    bounds = bounds[: files - 1]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = end_id.to_bytes(encoder.width, "little")
        for batch in batches:
            for part in slices(batch, 2):
                ids, ties = part.column(0), part.column(1)
                encoded = encoder.encode(part.column(2).to_pylist())
                made = [frame(k, tokens + end, encoder.width) for k, tokens in zip(ids.to_pylist(), encoded)]
                number = pa.array(_file_numbers(ids.to_numpy(), ties.to_numpy(), bounds), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [number, ids, ties, pa.array(made, pa.binary())], names=["number", "doc_id", "tie", "record"]
                )
            pa.default_memory_pool().release_unused()

    framed = rows.select("doc_id", F.xxhash64("text").alias("tie"), "text").mapInArrow(
        records, "number int, doc_id long, tie long, record binary"
    )
    ordered = framed.repartitionById(files, "number").sortWithinPartitions("doc_id", "tie")
    # Spark keeps the bytes of a binary value that is cast to text, and ends each with a line feed.
    ordered.select(F.col("record").cast("string")).write.text(folder)


def _file_numbers(ids: np.ndarray, ties: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The file of each row; files follow (id, tie). An id that fills several files is spread by its ties."""
    first, last = np.searchsorted(bounds, ids, "left"), np.searchsorted(bounds, ids, "right")
    share = (ties >> 32) + (1 << 31)
    return first + (share * (last - first + 1) >> 32)


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record below ``folder``, check it, and say where it is and what it holds.

    Columns: doc_id, file, offset and length (in bytes), tokens_before (in the same file),
    n_tokens, ids_crc32 (of the ids as unsigned 32-bit integers).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5]
    names = [part.split()[0] for part in _INDEX.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_model()  # a worker that has written records needs its encoder no more
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                data, rows, at, before = memoryview(content.as_buffer()), [], 0, 0
                while at < len(data):
                    doc_id, ids, after = read_record(data, at)
                    crc = zlib.crc32(ids.astype("<u4", copy=False))
                    rows.append((doc_id, path.as_py(), at, after - at, before, len(ids), crc))
                    at, before = after, before + len(ids)
                if rows:
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return files.mapInArrow(read, _INDEX)


def with_global_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of token ids in all records before this one, over all files.

    Files are ordered by their first document. The only unpartitioned window has one row per file.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = W.orderBy("first", "file").rowsBetween(W.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").withColumn("start", F.col("file_start") + F.col("tokens_before"))
