"""Link embeddings whose cosine reaches a threshold, by comparing tiles of principal components.

Unit vectors are rotated so that their leading coordinates carry most variance. Each label's
vectors are cut into tiles along the first coordinate. Two tiles are compared only where their
ranges come close enough for the threshold. Inside a pair of tiles the products of the leading
coordinates are accumulated first; what the rest can still add is bounded by the product of the
remaining norms (Cauchy-Schwarz), and a pair stops as soon as it cannot reach the threshold. Pairs
that survive are decided on the original vectors in double precision.

Equal vectors are compared once. A tile pair returns the number of links of each vector and a
spanning forest of its links, never the links themselves, so a dense group stays linear in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.llm.components import components
from starforge.session import materialise

THRESHOLD = 0.98
TILE_ROWS = 4096
_BLOCK_ROWS = 64  # rows compared with a whole tile at once
_STEPS = (8, 16, 32)
_SLACK = 1e-9  # above the rounding of products in double precision


def link_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors are linked when their labels are equal and not null, they have as many
    components, and their cosine is at least ``threshold``. n_links counts the other vectors linked
    directly, component_id is the smallest id reachable over links, and kept says whether that is
    the vector's own. A vector that is null, empty, zero or holds a null or non-finite component has
    no links, and neither has one with a null label or id. Ids are expected to be unique: rows that
    repeat an id count as links of each other and are each answered. Other columns are not read.
    """
    value = F.transform(F.col(f"`{embedding}`"), lambda x: F.coalesce(x.cast("double"), F.lit(float("nan"))))
    rows = vectors.select(
        F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{label}`").cast("string").alias("label"), value.alias("v")
    )
    finite = F.forall("v", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.withColumn("v", F.when(usable, F.transform("v", lambda x: x + F.lit(0.0))))
    rows = materialise(rows, "vectors")

    # Equal vectors form a class, named by its smallest id.
    classes = rows.where("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("n"))
    classes = materialise(classes, "classes")
    basis = principal_axes(classes)
    tiled = materialise(_tiles(classes, basis, tile_rows), "tiles")
    found = materialise(_compare(tiled, basis, threshold), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    of_class = (
        classes.select("class", "n", F.col("label").alias("l"), F.col("v").alias("w"))
        .join(links, F.col("class") == F.col("node"), "left")
        .drop("node")
        .join(groups, F.col("class") == F.col("node"), "left")
        .select("l", "w", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "class").alias("component"))
    )
    joined = rows.join(of_class, (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors from a list column whose lists have equal length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    scaled = flat / np.abs(flat).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(classes: DataFrame) -> np.ndarray:
    """Principal axes, as columns, of all vectors of the most common length; only these reach the driver."""
    sizes = classes.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return np.eye(1)
    d = sizes["d"]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            x = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, d))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(d * d), pa.int32()), pa.array(total.ravel())], names=["cell", "x"]
        )

    cells = classes.where(F.size("v") == d).select("v").mapInArrow(products, "cell int, x double")
    summed = cells.groupBy("cell").agg(F.sum("x").alias("x")).orderBy("cell").collect()
    _, axes = np.linalg.eigh(np.array([r["x"] for r in summed]).reshape(d, d))
    return axes[:, ::-1]


def _rotated(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Coordinates along the principal axes; vectors of another length keep their own."""
    return x @ basis if x.shape[1] == len(basis) else x


def _tiles(classes: DataFrame, basis: np.ndarray, tile_rows: int) -> DataFrame:
    """Number tiles of about ``tile_rows`` vectors along the first principal coordinate.

    A tile is a range of that coordinate. Its width follows from the counts of a fine histogram
    per label and length, so no label is sorted or gathered in one task.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.empty(batch.num_rows)
            size = batch.column("d").to_numpy()
            for d in np.unique(size):
                at = np.flatnonzero(size == d)
                x[at] = _rotated(_matrix(batch.column("v").take(pa.array(at))), basis)[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(x)], names=[*batch.schema.names, "x"])

    sized = classes.select("class", "n", "label", F.size("v").alias("d"), "v")
    placed = sized.mapInArrow(first, "class long, n long, label string, d int, v array<double>, x double")
    placed = materialise(placed.withColumn("bin", F.floor(F.col("x") * 2048)), "places")
    before = W.partitionBy("label", "d").orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    bins = placed.groupBy("label", "d", "bin").agg(F.count(F.lit(1)).alias("size"))
    tile = F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / tile_rows)
    # A bin larger than a tile is dealt over as many tiles of the same range.
    split = F.ceil(F.col("size") / tile_rows)
    bins = materialise(bins.select("label", "d", "bin", tile.alias("tile"), split.alias("split")), "bins")
    part = F.when(F.col("split") > 1, F.pmod(F.xxhash64("class"), F.col("split"))).otherwise(0)
    return placed.join(bins, ["label", "d", "bin"]).withColumn("part", part.cast("int")).drop("bin", "split")


def _compare(tiled: DataFrame, basis: np.ndarray, threshold: float) -> DataFrame:
    """Links per vector and a spanning forest (node, other), from every pair of tiles that can hold links."""
    # Unit vectors with this cosine are at most so far apart, in any one coordinate too.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _SLACK
    tile = ["label", "d", "tile", "part"]
    boxes = materialise(tiled.groupBy(*tile).agg(F.min("x").alias("low"), F.max("x").alias("high")), "boxes")
    one = boxes.select(*[F.col(c).alias(f"{c}1") for c in boxes.columns])
    two = boxes.select(*[F.col(c).alias(f"{c}2") for c in boxes.columns])
    close = (
        (F.col("label1") == F.col("label2"))
        & (F.col("d1") == F.col("d2"))
        & ((F.col("tile1") < F.col("tile2")) | ((F.col("tile1") == F.col("tile2")) & (F.col("part1") <= F.col("part2"))))
        & (F.col("low2") - F.col("high1") <= reach)
        & (F.col("low1") - F.col("high2") <= reach)
    )
    pairs = one.join(two, close).select(
        F.col("label1").alias("label"), F.col("d1").alias("d"),
        F.array_distinct(F.array(*[
            F.struct(F.col(f"tile{k}").alias("tile"), F.col(f"part{k}").alias("part")) for k in (1, 2)
        ])).alias("sides"),
    )
    pairs = materialise(pairs.withColumn("pair", F.xxhash64("label", "d", "sides")), "tile-pairs")
    sides = pairs.select("label", "d", "pair", F.posexplode("sides").alias("side", "t")).select(
        "label", "d", "pair", "side", "t.tile", "t.part"
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("class")
        sides = [frame[frame["side"] == k] for k in (0, 1)]
        return _linked(sides[0], sides[1] if len(sides[1]) else None, basis, threshold)

    members = tiled.select(*tile, "class", "n", "v").join(sides, tile).select("pair", "side", "class", "n", "v")
    return members.groupBy("pair").applyInPandas(compare, "node long, other long, links long")


def _linked(one: pd.DataFrame, two: pd.DataFrame | None, basis: np.ndarray, threshold: float) -> pd.DataFrame:
    """Compare two tiles, or one with itself, in blocks of rows."""
    rows = [t for t in (one, two) if t is not None]
    ids = np.concatenate([t["class"].to_numpy() for t in rows])
    sizes = np.concatenate([t["n"].to_numpy() for t in rows])
    unit = [np.stack(t["v"].to_numpy()) for t in rows]
    unit = [x / np.abs(x).max(axis=1, keepdims=True) for x in unit]
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in unit]
    turned = [_rotated(x, basis) for x in unit]
    a, b = turned[0], turned[-1]
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    shift = 0 if two is None else len(one)
    for start in range(0, len(a), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        i, j = _candidates(a[block], b, threshold)
        i += start
        if two is None:
            i, j = i[i < j], j[i < j]
        exact = np.einsum("ij,ij->i", unit[0][i], unit[-1][j]) >= threshold
        i, j = i[exact], j[exact] + shift
        np.add.at(links, i, sizes[j])
        np.add.at(links, j, sizes[i])
        _unite(root, i, j)
    while not np.array_equal(root, root[root]):
        root = root[root]
    linked = links > 0
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return pd.DataFrame({"node": ids[linked], "other": least[root][linked], "links": links[linked]})


def _candidates(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that the leading coordinates and the norms of the rest leave possible."""
    steps = [s for s in _STEPS if s < a.shape[1]]
    if not steps:
        return np.nonzero(a @ b.T >= threshold - _SLACK)
    done = steps[0]
    dots = a[:, :done] @ b[:, :done].T
    bound = np.outer(np.linalg.norm(a[:, done:], axis=1), np.linalg.norm(b[:, done:], axis=1))
    i, j = np.nonzero(dots + bound >= threshold - _SLACK)
    dots = dots[i, j]
    for upto in [*steps[1:], a.shape[1]]:
        dots = dots + np.einsum("ij,ij->i", a[i, done:upto], b[j, done:upto])
        rest = np.linalg.norm(a[:, upto:], axis=1)[i] * np.linalg.norm(b[:, upto:], axis=1)[j]
        open_ = dots + rest >= threshold - _SLACK
        i, j, dots, done = i[open_], j[open_], dots[open_], upto
    return i, j


def _unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the trees of every pair (i, j); ``root`` points to smaller positions."""
    while len(i):
        while not np.array_equal(root, up := root[root]):
            root[:] = up
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        i, j, low, high = i[apart], j[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
