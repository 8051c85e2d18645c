"""Delivered lines and CSV files: every value survives, and malformed lines are reported whole."""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.operators.keys import delivery_order_keys
from starforge.plans import jobs
from starforge.session import new_work_dir
from starforge.sources.lines import MalformedLines, load_lines, read_lines
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table, read_with_rejects
from tests.conftest import data_dir


def plain_fields(line):
    """The fields of one line read character by character, or None where a quote is left open."""
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            text, at = "", at + 1
            while line[at : at + 2] == '""' or line[at : at + 1] not in ('"', ""):
                step = 2 if line[at : at + 2] == '""' else 1
                text, at = text + line[at], at + step
            if at == len(line) or line[at + 1 : at + 2] not in (",", ""):
                return None
            at += 1
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            text, at = line[at:end], end
        fields.append(text or None)
        if at == len(line):
            return fields
        at += 1


def plain_row(line, width):
    fields = plain_fields(line)
    if fields is None:
        return ("bad_quote", line, *[None] * width)
    if len(fields) != width:
        return ("field_count", line, *[None] * width)
    digits = (fields[0] or "").removeprefix("-")
    if not (digits.isascii() and digits.isdigit() and -(1 << 63) <= int(fields[0]) < 1 << 63):
        return ("bad_sale_id", line, *[None] * width)
    return (None, None, int(fields[0]), *fields[1:])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_files_equal_a_plain_reader(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/sales_files.parquet").collect()
    expected = [(r.file_name, *plain_row(r.line, 7)) for r in lines if r.line]
    found = [tuple(r) for r in jobs.sales_files_load(spark, data_dir(folder)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {r[1] for r in found} >= {None, "bad_quote", "field_count"}


def test_odd_lines_and_failing_loads(spark):
    # Made-up lines with quotes, commas and line ends in unusual places.
    lines = ['1,"a, ""b""",c', "2,,", ',a,b', '3,"open,b', '4,"a"b,c', '5,a"b,"c"', "6,a", "7,a,b,c", "x,a,b", "",
             "99999999999999999999,a,b", '"8","",\n', "-9, a ,é", '"', "10," + "y" * 100_000 + ',"' + '""' * 20_000 + '"']
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    read = read_lines(table, "line", ["sale_id", "a", "b"], keys=["sale_id"])
    assert sorted(map(tuple, read.collect()), key=repr) == sorted((plain_row(x, 3) for x in lines if x), key=repr)
    store = TableStore(spark, new_work_dir(spark, "lines"))
    with pytest.raises(MalformedLines, match="in line"):
        load_lines(store, read, "sales")
    assert not store.exists("bronze", "sales")
    assert load_lines(store, read.where("reason is null"), "sales").count() == store.read("bronze", "sales").count() == 6
    load_lines(store, read, "sales", quarantine=True)
    assert store.read("bronze", "sales_rejects").count() == 8


@pytest.mark.parametrize("line", ["3,c,extra", "3", "three,c"])
def test_malformed_csv_fails_or_is_set_aside(spark, line):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w") as file:
        file.write(f"id,name\n1,a\n2,b\n{line}\n")
    schema = "id int, name string"
    with pytest.raises(Exception, match="(?i)malformed"):
        read_table(spark, folder, "csv", schema=schema).select("id").collect()
    for multi_line in (True, False):
        good, rejects = read_with_rejects(spark, folder, schema, multi_line=multi_line)
        assert sorted(map(tuple, good.collect())) == [(1, "a"), (2, "b")]
        assert [tuple(r) for r in rejects.collect()] == [("a.csv", line)]


def test_keys_follow_the_order_of_csv_files(spark):
    # Made-up ids, in two files that Spark splits into many blocks.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = [f"C{k * 7919 % 5003}" for k in range(9000)]
    ids[5] = " " + ids[3] + " "
    ids[6] = "  "
    for name, part in (("b.csv", ids[4000:]), ("a.csv", ids[:4000])):
        with open(os.path.join(folder, name), "w") as f:
            f.write("customer_id,note\n" + "".join(f"{i},x\n" for i in part))
    expected = {i: k for k, i in enumerate(dict.fromkeys(i.strip() for i in ids if i.strip()), 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        delivered = read_table(spark, folder, "csv", "customer_id string, note string", multi_line=False)
        assert delivered.rdd.getNumPartitions() > 10
        keyed = delivery_order_keys(delivered, "customer_id", "customer_sk").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.customer_id: r.customer_sk for r in keyed} == expected and len(keyed) == len(expected)
