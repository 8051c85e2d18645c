"""The table store: atomic versions and partition sets.

All ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import logging
import tempfile

import pytest
from starforge.session import materialise, new_work_dir, passing_work_dirs, remove_work_dirs
from starforge.sources import fs, tables
from starforge.sources.store import OPEN_WRITERS, TableStore

D = dt.date


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_versions_publish_atomically_and_empty_tables_keep_their_schema(spark):
    store = _store(spark)
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    store.publish(df, "gold", "t")
    store.publish(df.limit(0), "gold", "t")
    back = store.read("gold", "t")
    assert back.count() == 0 and back.dtypes == [("id", "bigint"), ("v", "string")]


def test_partitions_are_written_by_the_tasks_that_hold_their_rows(spark):
    store = _store(spark)
    rows = spark.range(40, numPartitions=2).selectExpr("id", "id % 2 AS part")
    before = spark.conf.get(OPEN_WRITERS)
    store.publish_partitions(rows, "silver", "s", "part")
    for part in ("0", "1"):
        assert len(store.read_partitions("silver", "s", [part]).inputFiles()) == 2  # no shuffle gathered them
    assert store.read_partitions("silver", "s").count() == 40 and spark.conf.get(OPEN_WRITERS) == before


def test_a_csv_table_is_cut_into_files_that_one_task_can_read(spark, monkeypatch):
    monkeypatch.setattr(tables, "RECORDS_PER_CSV_FILE", 2)
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/csv"
    tables.write_table(spark.range(5).coalesce(1).selectExpr("id", "'a\\nb' AS text"), folder, "csv")
    back = tables.read_table(spark, folder, "csv", schema="id long, text string")
    assert len(back.inputFiles()) == 3 and sorted(map(tuple, back.collect())) == [(n, "a\nb") for n in range(5)]


def test_rows_are_counted_while_a_table_is_written(spark, caplog, monkeypatch):
    store = _store(spark)
    rows = spark.range(1000).selectExpr("id", "id % 4 AS part")
    with caplog.at_level(logging.INFO, logger="starforge.sources.store"):
        store.publish(rows, "silver", "t")
    assert "silver.t v000001: 1000 rows" in caplog.text
    store.publish(rows.where("id < 0"), "silver", "t")
    assert (store.row_count("silver", "t"), store.row_count("silver", "t", "v000001")) == (0, 1000)
    store.publish(rows, "silver", "p", ["part"])
    with monkeypatch.context() as patched:
        patched.setattr(store, "read", None)  # a stored count needs no table
        assert store.row_count("silver", "p") == 1000
    # Replacing partitions makes the stored count stale.
    for _ in range(2):
        store.replace_partitions(spark.createDataFrame([(1, 3)], "id long, part long"), "silver", "p", ["part"])
    assert store.row_count("silver", "p") == 751


def test_only_collected_intermediate_tables_are_removed(spark):
    before = materialise(spark.range(3), "before")
    with passing_work_dirs() as made:
        lasting = new_work_dir(spark, "result", lasting=True)
        spark.range(2).write.parquet(lasting)
        materialise(spark.range(4), "inside")
    materialise(spark.range(5), "after")
    assert len(made) == 1 and fs.exists(spark, made[0])
    remove_work_dirs(spark, made)
    assert not fs.exists(spark, made[0]) and fs.exists(spark, lasting) and before.count() == 3
    for path in (lasting, made[0]):
        with pytest.raises(ValueError):
            remove_work_dirs(spark, [path])


def test_a_conversion_bounds_what_one_task_reads(spark, monkeypatch, tmp_path):
    spark.range(6).repartition(6).write.option("header", "true").csv(f"{tmp_path}/csv")
    packing = {"maxPartitionBytes": "1g", "openCostInBytes": "0", "minPartitionNum": "1"}
    before = {k: spark.conf.get(f"spark.sql.files.{k}", None) for k in packing}
    for k, v in packing.items():
        spark.conf.set(f"spark.sql.files.{k}", v)
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 1)
    try:
        ids = tables.convert_to_parquet(spark, f"{tmp_path}/csv", f"{tmp_path}/out", "ids", "id long")
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
        files, read = len(ids.inputFiles()), sorted(r[0] for r in ids.collect())
    finally:
        for k, v in before.items():
            spark.conf.unset(f"spark.sql.files.{k}") if v is None else spark.conf.set(f"spark.sql.files.{k}", v)
    # The session would read all files in one task.
    assert files > 1 and read == list(range(6))
