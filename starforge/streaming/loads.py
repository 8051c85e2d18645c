"""Feed a stored table to a stream in arrival order, one load after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources import fs
from starforge.sources.store import open_writers
from starforge.streaming.sinks import read_stream, run_until_caught_up

DAYS_PER_LOAD = 730


def stream_in_loads(table: DataFrame, arrived: str, sink, folder: str, days: int = DAYS_PER_LOAD) -> None:
    """Run ``sink`` over ``table`` as a stream of loads, ordered by the time column ``arrived``.

    A load holds ``days`` days of arrivals and reaches the stream as a whole; use 1 for daily
    loads. Rows without an arrival time come first. The stream stops after each load and resumes
    from its checkpoint. Loads and checkpoint are kept below the new ``folder``.
    """
    spark = table.sparkSession
    day = F.unix_date(F.to_date(F.col(arrived)))
    load = F.coalesce(F.floor(day / days), F.lit(-1)).cast("int")
    staged, landing = f"{folder}/_staged", f"{folder}/_landing"
    with open_writers(spark):
        table.withColumn("load", load).write.option("compression", "zstd").partitionBy("load").parquet(staged)
    fs.mkdirs(spark, landing)
    stream = read_stream(spark, landing, table.schema, "*.parquet")
    loads = [name for name in fs.list_dirs(spark, staged) if name.startswith("load=")]
    for name in sorted(loads, key=lambda n: int(n.split("=")[1])):
        fs.move(spark, f"{staged}/{name}", f"{landing}/{name}")
        run_until_caught_up(stream, sink, f"{folder}/_checkpoint")
    if not loads:
        run_until_caught_up(stream, sink, f"{folder}/_checkpoint")
