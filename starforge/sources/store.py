"""A folder of layered tables with atomic publishing.

Every publish of a table writes a new version folder; Spark's job commit
writes ``_SUCCESS`` only after all tasks have committed, so a version without
that marker is unfinished and readers never see it. Readers always take the
newest committed version. A job that fails part way leaves the previous
version current, and a restarted job simply writes the next one.

Partitioned tables can also be updated in place partition by partition
(dynamic partition overwrite), so an incremental run rewrites only the
partitions its rows touch.

Large tables that an incremental run changes in a few partitions (the sales
fact and silver sales, by month) are kept as *partition sets*: each version
folder holds only the partitions rewritten by that version, and a small
manifest, written after Spark commits the data, maps every live partition to
the folder that holds it. Publishing a version is writing its manifest, so a
reader sees all of a run's partitions or none of them, and a partition that
becomes empty simply drops out of the manifest.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.sources import fs

log = logging.getLogger(__name__)

SUCCESS = "_SUCCESS"
PART = "__part"
NULL_PART = "null"
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_writers(spark: SparkSession, number: int = 200) -> Iterator[None]:
    """Let a task write up to ``number`` partitions side by side, without sorting its rows by partition first."""
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, str(max(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def partition_key(value) -> str:
    """Manifest key of a partition value (dates and numbers by their text; null as ``null``)."""
    return NULL_PART if value is None else (value.isoformat() if hasattr(value, "isoformat") else str(value))


class TableStore:
    """Tables under ``root``, addressed by (layer, name)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create_layers(self, layers: Sequence[str]) -> None:
        for layer in layers:
            fs.mkdirs(self.spark, f"{self.root}/{layer}")

    def _versions(self, layer: str, name: str) -> list[str]:
        return [d for d in fs.list_dirs(self.spark, self.table_dir(layer, name)) if d.startswith("v")]

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        for version in reversed(self._versions(layer, name)):
            path = f"{self.table_dir(layer, name)}/{version}"
            if fs.exists(self.spark, f"{path}/{SUCCESS}"):
                return path
        return None

    def version(self, layer: str, name: str) -> str | None:
        """The newest complete version of a table or partition set, or None."""
        path = self.current_path(layer, name)
        return self.partition_version(layer, name) or (path and path.rsplit("/", 1)[1])

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def _schema_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.table_dir(layer, name)}/_schemas/{version}.json"

    def read(self, layer: str, name: str, version: str | None = None) -> DataFrame:
        """The newest committed version of a table, or the given one."""
        path = f"{self.table_dir(layer, name)}/{version}" if version else self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return self._read_version(layer, name, path)

    def _read_version(self, layer: str, name: str, path: str) -> DataFrame:
        text = fs.read_text(self.spark, self._schema_path(layer, name, path.rsplit("/", 1)[1]))
        if text is None:
            return self.spark.read.parquet(path)
        schema = StructType.fromJson(json.loads(text))
        return self.spark.read.schema(schema).parquet(path)

    def publish(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the next version of the table and return it as read back."""
        versions = self._versions(layer, name)
        nxt = int(versions[-1][1:]) + 1 if versions else 1
        version = f"v{nxt:06d}"
        path = f"{self.table_dir(layer, name)}/{version}"
        # The schema is recorded first, so even a version without rows reads back typed.
        ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        fs.write_text_atomic(self.spark, self._schema_path(layer, name, version), ordered.schema.json())
        counted = Observation()
        rows = ordered.observe(counted, F.count(F.lit(1)).alias("rows"))
        writer = rows.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # Spark may report nothing where it finds while running that there is nothing to write.
        n = counted.get.get("rows")
        if n is not None:
            fs.write_text_atomic(self.spark, self._count_path(layer, name, version), str(n))
        log.info("%s.%s %s: %d rows", layer, name, version, n or 0)
        return self._read_version(layer, name, path)

    def _count_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.table_dir(layer, name)}/_counts/{version}.txt"

    def row_count(self, layer: str, name: str, version: str | None = None) -> int:
        """Rows of the newest or given version of a table, as counted while it was written.

        Versions whose partitions were replaced later, or whose count was not stored before a run
        stopped, are counted now.
        """
        version = version or self.version(layer, name)
        path = version and self._count_path(layer, name, version)
        text = path and not fs.exists(self.spark, f"{path}.replaced") and fs.read_text(self.spark, path)
        return int(text) if text else self.read(layer, name, version).count()

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> DataFrame:
        """Overwrite, in the current version, exactly the partitions present in ``df``."""
        path = self.current_path(layer, name)
        if path is None:
            return self.publish(df, layer, name, partition_by)
        # The stored count no longer holds, whether or not the write below completes.
        replaced = self._count_path(layer, name, path.rsplit("/", 1)[1]) + ".replaced"
        if not fs.exists(self.spark, replaced):
            fs.write_text_atomic(self.spark, replaced, "")
        df = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        with open_writers(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
        return self._read_version(layer, name, path)

    def data_path(self, layer: str, name: str, version: str | None = None) -> str | None:
        """A path or glob of exactly the files of the newest or given version, for SQL; None without files."""
        folder = self.table_dir(layer, name)
        if not self.has_partitions(layer, name):
            return f"{folder}/{version}" if version else self.current_path(layer, name)
        parts = [p[len(folder) + 1 :] for p in sorted(self._manifest(layer, name, version)[1].values())]
        return f"{folder}/{{{','.join(parts)}}}" if parts else None

    # partition sets ------------------------------------------------------------

    def _manifest_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_manifests"

    def _manifest(self, layer: str, name: str, version: str | None = None) -> tuple[str | None, dict[str, str]]:
        """(newest or given published version, its partition map); (None, {}) when none."""
        if version is not None:
            text = fs.read_text(self.spark, f"{self._manifest_dir(layer, name)}/{version}.json")
            return version, json.loads(text)
        names = [f for f in fs.list_files(self.spark, self._manifest_dir(layer, name), ".json")]
        if not names:
            return None, {}
        newest = sorted(names)[-1]
        return newest.rsplit("/", 1)[1][: -len(".json")], json.loads(fs.read_text(self.spark, newest))

    def partition_version(self, layer: str, name: str) -> str | None:
        """The newest published version, or None."""
        return self._manifest(layer, name)[0]

    def has_partitions(self, layer: str, name: str) -> bool:
        return self.partition_version(layer, name) is not None

    def partition_keys(self, layer: str, name: str) -> list[str]:
        return sorted(self._manifest(layer, name)[1])

    def publish_partitions(
        self, df: DataFrame, layer: str, name: str, partition_col: str, replaced: Sequence[str] = ()
    ) -> DataFrame:
        """Publish the partitions present in ``df`` plus the removal of ``replaced`` ones.

        Partitions of the previous version that are neither in ``df`` nor in
        ``replaced`` stay as they are, without being read or copied. Each task writes its rows
        straight into their partitions: the table is neither shuffled nor sorted for that, and a
        partition gets one file from each task that holds rows of it.
        """
        current, manifest = self._manifest(layer, name)
        versions = self._versions(layer, name)
        nxt = int(versions[-1][1:]) + 1 if versions else 1
        version = f"v{nxt:06d}"
        path = f"{self.table_dir(layer, name)}/{version}"
        fs.write_text_atomic(self.spark, self._schema_path(layer, name, version), df.schema.json())
        keyed = df.withColumn(PART, F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_PART)))
        with open_writers(df.sparkSession):
            keyed.write.mode("errorifexists").option("compression", "zstd").partitionBy(PART).parquet(path)
        written = {
            d.split("=", 1)[1]: f"{path}/{d}" for d in fs.list_dirs(self.spark, path) if d.startswith(PART + "=")
        }
        dropped = set(replaced) | set(written)
        new_manifest = {k: v for k, v in manifest.items() if k not in dropped}
        new_manifest.update(written)
        fs.write_text_atomic(self.spark, f"{self._manifest_dir(layer, name)}/{version}.json", json.dumps(new_manifest))
        return self.read_partitions(layer, name)

    def read_partitions(
        self, layer: str, name: str, keys: Sequence[str] | None = None, version: str | None = None
    ) -> DataFrame:
        """The rows of the newest or given version, or only those of the partitions with the given keys."""
        version, manifest = self._manifest(layer, name, version)
        if version is None:
            raise FileNotFoundError(f"no published version of {layer}.{name} under {self.root}")
        schema = StructType.fromJson(json.loads(fs.read_text(self.spark, self._schema_path(layer, name, version))))
        paths = [manifest[k] for k in (sorted(manifest) if keys is None else keys) if k in manifest]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
