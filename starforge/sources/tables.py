"""Reading and writing tables: CSV, Parquet and catalog tables.

CSV is written and read so that text survives byte for byte: no trimming on
either side, quotes doubled as in RFC 4180, records may span lines and empty
text is a quoted ``""``. Null is written as a token that no value of the
table equals (checked before writing), because Spark reads a quoted empty
field as null when the null token is the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.session import materialise

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

#: One task reads a whole file whose values may hold line breaks, so this bounds what a task reads.
RECORDS_PER_CSV_FILE = 1_000_000

#: Spark packs several whole files into one task, up to this many bytes or fewer if the session says so.
BYTES_PER_TASK = 128 * 1024 * 1024
TASK_BYTES = "spark.sql.files.maxPartitionBytes"

#: Spark otherwise parses only the columns that a query reads, and overlooks malformed lines.
_EVERY_FIELD = {"columnPruning": "false"}
_BAD_LINE = "__bad_line"


@contextmanager
def bounded_reads(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside read at most ``BYTES_PER_TASK`` in one task, or one file that cannot be split."""
    before = spark.conf.get(TASK_BYTES)
    allowed = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(TASK_BYTES, str(min(allowed, BYTES_PER_TASK)))
    try:
        yield
    finally:
        spark.conf.set(TASK_BYTES, before)


def read_table(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
    null_values: Sequence[str] = (),
    null_token: str = "",
    multi_line: bool = True,
) -> DataFrame:
    """A headered CSV folder, a Parquet folder or a catalog table as a DataFrame.

    CSV is read with the declared ``schema`` (no inference when given); extra
    ``null_values`` become null in text columns. A line with too few or too many fields, or with
    a value that its column's type cannot hold, fails the read (see :func:`read_with_rejects`).
    Where no value holds a line break, ``multi_line=False`` lets several tasks read one file.
    """
    if format == "table":
        return spark.table(source)
    if format == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(source)
    if format != "csv":
        raise ValueError(f"unknown format {format!r}")
    reader = spark.read.options(**CSV_OPTIONS, **_EVERY_FIELD).option("nullValue", null_token)
    reader = reader.option("mode", "FAILFAST").option("multiLine", multi_line)
    reader = reader.schema(schema).option("enforceSchema", "false") if schema is not None else reader.option(
        "inferSchema", "true"
    )
    df = reader.csv(source)
    if null_values:
        tokens = list(null_values)
        df = df.select(
            *[
                F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                for c, t in df.dtypes
            ]
        )
    return df


def read_with_rejects(
    spark: SparkSession, source: str, schema: StructType | str, null_token: str = "", multi_line: bool = True
) -> tuple[DataFrame, DataFrame]:
    """The well-formed rows of a CSV folder, and its malformed lines as ``file_name`` and ``bad_line``.

    The files are parsed once; both results read the stored rows.
    """
    declared = spark.createDataFrame([], schema).schema
    reader = spark.read.options(**CSV_OPTIONS, **_EVERY_FIELD).option("nullValue", null_token)
    reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _BAD_LINE).option("multiLine", multi_line)
    rows = reader.schema(StructType([*declared, *StructType.fromDDL(f"{_BAD_LINE} string")])).csv(source)
    stored = materialise(rows.withColumn("file_name", F.col("_metadata.file_name")), "csv-rows")
    bad = F.col(_BAD_LINE).isNotNull()
    return (
        stored.where(~bad).select(*declared.names),
        stored.where(bad).select("file_name", F.col(_BAD_LINE).alias("bad_line")),
    )


def write_table(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    null_token: str = "",
) -> None:
    """Write (overwrite or append) a Parquet folder, a CSV folder or a catalog table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "table":
        writer.saveAsTable(target)
    elif format == "parquet":
        writer.option("compression", "snappy").parquet(target)
    elif format == "csv":
        writer = writer.option("maxRecordsPerFile", RECORDS_PER_CSV_FILE)
        writer.options(**CSV_OPTIONS).option("nullValue", null_token).csv(target)
    else:
        raise ValueError(f"unknown format {format!r}")


def safe_null_token(df: DataFrame, base: str = "\\N") -> str:
    """A null token for CSV that no text value of ``df`` equals."""
    text_cols = [c for c, t in df.dtypes if t == "string"]
    token = base
    while text_cols:
        hit = df.where(F.greatest(*[F.col(c) == token for c in text_cols]) if len(text_cols) > 1
                       else F.col(text_cols[0]) == token)
        if hit.limit(1).count() == 0:
            break
        token += base
    return token


def convert_to_parquet(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    name: str,
    schema: StructType | str | None,
    null_token: str = "",
) -> DataFrame:
    """Read a CSV table with its declared schema and store it as Snappy Parquet named ``name``."""
    target = f"{out_dir.rstrip('/')}/{name}"
    with bounded_reads(spark):
        df = read_table(spark, csv_dir, "csv", schema=schema, null_token=null_token)
        write_table(df, target, "parquet", "errorifexists")
    return spark.read.parquet(target)


def convert_all_to_parquet(
    spark: SparkSession,
    sources: dict[str, str],
    out_dir: str,
    schemas: dict[str, StructType | str] | None = None,
    null_token: str = "",
) -> dict[str, DataFrame]:
    """Each CSV table of ``sources`` (name to folder) as a Snappy Parquet table of the same name.

    Tables without a declared schema are read with inference.
    """
    schemas = schemas or {}
    return {
        name: convert_to_parquet(spark, folder, out_dir, name, schemas.get(name), null_token)
        for name, folder in sources.items()
    }


def content_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-independent hash sum over every row (one scan, no shuffle)."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("hash_sum"))
