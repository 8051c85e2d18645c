"""Session helpers: checkpoint folder and per-run work folders.

Jobs that cut lineage (dense key numbering, SCD2 batches) use reliable
checkpoints, so the cluster must name a shared folder in
``spark.checkpoint.dir``. Work tables written by a job go below that same
shared folder unless the caller passes an explicit target.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; set it on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured is None and current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
                "(for example on HDFS or an object store) in the session configuration"
            )
        # In local mode the one machine is the whole cluster, so a fresh local folder is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    if current is None:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)
_removable: set[str] = set()


def new_work_dir(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """A fresh folder below the shared checkpoint folder for one job run.

    ``lasting`` marks a folder that is itself a result, which :func:`passing_work_dirs` leaves out.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/work/{label}-{uuid.uuid4().hex[:12]}"
    passing = _passing.get()
    if passing is not None and not lasting:
        passing.append(path)
        _removable.add(path)
    return path


@contextmanager
def passing_work_dirs() -> Iterator[list[str]]:
    """Collect the folders of intermediate tables that the enclosed code makes, oldest first."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield made
    finally:
        _passing.reset(token)


def remove_work_dirs(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete folders that :func:`passing_work_dirs` collected in this process, and no others.

    Call it once nothing will read them again: lost executors recompute from these folders.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        if path not in _removable:
            raise ValueError(f"{path} is no intermediate table of this run")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
        _removable.discard(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage: later stages, retries and lost executors read the
    stored rows instead of recomputing a plan whose result could differ (for
    example one with sampled range bounds or partition-dependent ids).
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
