"""Near-duplicate documents by DartMinHash signatures and an exact check.

A document is the multiset of its runs of five words, so a run that occurs three times weighs 3.
Every unit of weight throws darts: arrival times of a Poisson process seeded by a hash of the run
and of the unit's number. Each dart falls into one of the signature's coordinates, and each
coordinate keeps its earliest dart (Christiani, "DartMinHash: Fast Sketching for Weighted Sets").
Only arrivals up to a limit that shrinks with the document's weight are drawn, so a signature
costs about one hash per run plus a fixed number of darts, whatever the weights. Two documents
agree in a coordinate with a probability equal to their weighted Jaccard similarity.

Bands of coordinates propose groups, and documents with equal multisets are one member. First
each member is compared exactly with one pivot of its group, another in each band, which connects
nearly all of a large group of copies in linear time. Only groups that still fall apart are then
compared in full: in pairs of tiles of bounded size, of which each returns a spanning forest and
not its pairs. Connected components of all links give the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.components import components
from starforge.llm.texts import list_of, map_texts, mix, raw, word_hashes, words
from starforge.session import materialise, new_work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 25 bands of 5: a pair at 0.8 shares no band with a probability of 5 in 100,000.
BANDS, BAND_ROWS = 25, 5
TILE_DOCUMENTS, TILE_UNITS = 512, 4 << 20

_FIELDS = [
    T.StructField("n_units", T.LongType()),
    T.StructField("key1", T.LongType()),
    T.StructField("key2", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("units", T.BinaryType()),
]


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, group_id, kept.

    Documents with the same multiset of word runs share a class_id. Classes whose weighted Jaccard
    similarity is at least ``threshold``, directly or over others, share a group_id. Both are the
    smallest id in them, and kept says whether that group id is the document's own. A text of one
    to four words is one run. Null, empty and wordless texts are alone in their group, as are
    rows without an id. Rows that repeat an id are answered each. Other columns are not read.
    """
    return _resolved(docs, doc_id, text, threshold, tile_documents)[0]


def _resolved(
    docs: DataFrame, doc_id: str, text: str, threshold: float = THRESHOLD, tile_documents: int = TILE_DOCUMENTS
) -> tuple[DataFrame, str]:
    """The result of ``near_duplicates`` and the folder of the sketches that it reads."""
    ids = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    sketched, folder = _stored(map_texts(ids, "text", ["doc_id"], _FIELDS, lambda: _sketch), "sketches")
    keys = ["key1", "key2", "n_units"]
    members = sketched.where("n_units > 0 and doc_id is not null").select("doc_id", *keys)
    classes = materialise(members.groupBy(*keys).agg(F.min("doc_id").alias("class_id")), "classes")

    one_each = sketched.join(classes.select(F.col("class_id").alias("doc_id"), *keys), ["doc_id", *keys], "left_semi")
    members, own = _stored(one_each, "members")
    merged = components(_links(members, threshold, tile_documents))
    _remove(docs.sparkSession, own)  # all links are stored by now

    resolved = classes.join(merged, F.col("class_id") == F.col("node"), "left").select(
        *keys, "class_id", F.coalesce("component", "class_id").alias("group_id")
    )
    resolved = materialise(resolved, "groups")
    found = sketched.select("doc_id", *keys).join(resolved, keys, "left")
    alone = F.col("doc_id").isNull() | F.col("group_id").isNull()
    result = found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        (alone | (F.col("group_id") == F.col("doc_id"))).alias("kept"),
    )
    return result, folder


def _stored(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` written to a new folder below the shared one and read back, and that folder."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder), folder


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``_stored`` has just made and that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each group stays.

    Of rows that repeat an id and its text one stays. Rows that share an id but not their text all
    stay if one of them does, so no document is lost to another's number. Rows without an id all stay.
    Takes the options of ``near_duplicates``.
    """
    found, folder = _resolved(docs, doc_id, text, **options)
    kept = found.where("kept and doc_id is not null").select(F.col("doc_id").alias("__kept"))
    kept = materialise(kept.distinct(), "kept")
    _remove(docs.sparkSession, folder)
    named = docs.join(kept.hint("merge"), F.col(f"`{doc_id}`") == F.col("__kept"), "left_semi")
    single = named.withColumn("__text", F.xxhash64(F.col(f"`{text}`"))).dropDuplicates([doc_id, "__text"]).drop("__text")
    return single.unionByName(docs.where(F.col(f"`{doc_id}`").isNull()))


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all units of weight, and how many each text has."""
    folded, starts, ends, first = words(*raw(texts))
    hashes = word_hashes(folded, starts, ends)
    n_words = np.diff(first)
    n_runs = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        step = np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
        runs[: max(0, len(hashes) - k)] += hashes[k:] * step
    doc = np.repeat(np.arange(len(n_runs)), n_runs)
    at = first[:-1][doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    runs = runs[at]
    for d in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):  # their run would reach into the next text
        own = hashes[first[d] : first[d + 1]]
        steps = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(len(own))], np.uint64)
        runs[np.searchsorted(doc, d)] = (own * steps).sum(dtype=np.uint64)
    # The second and later copies of a run in a text are units of their own.
    runs = mix(runs)
    order = np.lexsort((runs, doc))
    runs, doc = runs[order], doc[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])][: len(runs)]
    at = np.arange(len(runs))
    copy = at - np.maximum.accumulate(np.where(new, at, 0)) if len(at) else at
    return mix(runs + copy.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), n_runs


def _earliest(units: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each coordinate for each text; infinite for texts without units."""
    earliest = np.full(len(counts) * size, np.inf)
    open_ = counts > 0
    limit = size * (log(size) + 4) / np.maximum(counts, 1)
    while open_.any():
        doc = np.repeat(np.arange(len(counts)), counts)
        live = open_[doc]
        seed, doc, time = units[live], doc[live], 0.0
        while len(seed):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            soon = time <= limit[doc]
            seed, doc, time = seed[soon], doc[soon], time[soon]
            np.minimum.at(earliest, doc * size + (mix(seed) % np.uint64(size)).astype(np.int64), time)
        open_ &= np.isinf(earliest).reshape(-1, size).any(axis=1)
        limit = np.where(open_, limit * 2, limit)
    return earliest.reshape(-1, size)


def _sketch(texts: pa.Array) -> list[pa.Array]:
    units, counts = _units(texts)
    darts = _earliest(units, counts, BANDS * BAND_ROWS).view(np.uint64).reshape(len(counts), BANDS, BAND_ROWS)
    bands = np.zeros((len(counts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + darts[:, :, k])
    ends = np.r_[0, np.cumsum(counts)]
    sums = [np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)] for x in (units, mix(units))]
    keys = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
    short = (units >> np.uint64(32)).astype("<u4")
    stored = [np.sort(short[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
    filled = np.where(counts > 0, BANDS, 0)
    return [
        pa.array(counts.astype(np.int64)),
        *[pa.array(k) for k in keys],
        list_of(bands[counts > 0].ravel().view(np.int64), filled, pa.int64()),
        pa.array(stored, pa.binary()),
    ]


def _links(members: DataFrame, threshold: float, tile_documents: int) -> DataFrame:
    """Links (a, b) between similar documents that connect all whom similar pairs in a group connect."""
    banded = members.select("doc_id", "n_units", F.explode("bands").alias("band"))
    number = F.xxhash64("doc_id").cast("decimal(38,0)")
    # The pivot is the smallest id after a bitwise XOR with the band's hash: another one in each band.
    groups = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("n_units").alias("units"),
        F.sum(number).alias("members"),
        F.min(F.col("doc_id").bitwiseXOR(F.col("band"))).bitwiseXOR(F.col("band")).alias("pivot"),
    )
    groups = materialise(groups.where("n > 1"), "groups")
    grouped = materialise(banded.join(groups, "band").select("doc_id", "band", "n", "pivot"), "grouped")

    pairs = grouped.where("doc_id != pivot").select(
        F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")
    )
    units = members.select("doc_id", "units")
    sides = (
        pairs.distinct()
        .join(units.select(F.col("doc_id").alias("a"), F.col("units").alias("x")), "a")
        .join(units.select(F.col("doc_id").alias("b"), F.col("units").alias("y")), "b")
    )
    near = materialise(sides.select("a", "b", "x", "y").mapInArrow(_similar(threshold), "a long, b long"), "links")

    # Members of groups that the pivots have not connected, each with its component so far.
    known = components(near).withColumnRenamed("node", "doc_id")
    open_ = grouped.where("n > 2").join(known, "doc_id", "left").select(
        "doc_id", "band", F.coalesce("component", "doc_id").alias("component")
    )
    open_ = materialise(open_, "open")
    apart = open_.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    tiles = F.greatest(F.ceil(F.col("n") / tile_documents), F.ceil(F.col("units") / TILE_UNITS)).cast("int")
    # A group that has the same members in several bands is compared once.
    once = (
        apart.where("low != high").join(groups, "band").groupBy("n", "members")
        .agg(F.min("band").alias("band"), F.max(tiles).alias("tiles"))
    )
    once = materialise(once.select("band", "tiles"), "apart")
    tile = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("tiles")).cast("int")
    others = F.filter(
        F.sequence(F.lit(0), F.col("tiles") - 1), lambda x: (x != F.col("tile")) | (F.col("tiles") == 1)
    )
    jobs = (
        open_.join(once, "band").withColumn("tile", tile)
        .select("doc_id", "component", "band", "tile", F.explode(others).alias("other"))
        .select("doc_id", "component",
                F.xxhash64("band", F.least("tile", "other"), F.greatest("tile", "other")).alias("job"))
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        _, before = np.unique(frame["component"].to_numpy(), return_inverse=True)
        return pd.DataFrame(_connect([np.frombuffer(u, "<u4") for u in frame["units"]], ids, before, threshold),
                            columns=["a", "b"])

    rest = jobs.join(units, "doc_id").groupBy("job").applyInPandas(compare, "a long, b long")
    return near.unionByName(materialise(rest, "links"))


def _similar(threshold: float):
    """Keep the pairs (a, b) whose units x and y are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v, "<u4") for v in batch.column(k).to_pylist()] for k in (2, 3))
            keep = [bool(similarity(one, [two])[0] >= threshold - 1e-9) for one, two in zip(x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def similarity(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of a sorted array of units with each of several others."""
    sizes = np.array([len(o) for o in others])
    values = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, values), len(one) - 1)
    common = np.add.reduceat((one[place] == values).astype(np.int64), np.r_[0, np.cumsum(sizes)[:-1]])
    return common / (sizes + len(one) - common)


def _connect(sets: list[np.ndarray], ids: np.ndarray, part: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join the given parts of a group as far as similar pairs do.

    One document after the other is compared with all that are in other parts at that time, so no
    pair across parts is left undecided.
    """
    sizes, links = np.array([len(s) for s in sets]), []
    for k in range(len(sets)):
        rest = k + 1 + np.flatnonzero(part[k + 1 :] != part[k])
        # Sets of very different size cannot be similar.
        rest = rest[np.minimum(sizes[rest], sizes[k]) >= threshold * np.maximum(sizes[rest], sizes[k]) - 1e-9]
        if len(rest):
            near = rest[similarity(sets[k], [sets[r] for r in rest]) >= threshold - 1e-9]
            links += [(int(ids[k]), int(ids[r])) for r in near]
            part[np.isin(part, part[near])] = part[k]
    return links
