"""File-system checks through the session's Hadoop FileSystem.

Paths may be local, HDFS or any other scheme Hadoop is configured for; the
same calls work on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist yet."""
    fs, p = _fs_and_path(spark, source)
    if not fs.rename(p, _fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the data files directly below ``path`` ending in ``suffix``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole content of a small text file, or None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name, then rename it into place."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + jvm.java.util.UUID.randomUUID().toString())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise OSError(f"cannot write {path}")


def newest_record(spark: SparkSession, folder: str) -> str | None:
    """The last text that :func:`add_record` stored in ``folder``, or None."""
    names = list_files(spark, folder, ".json")
    return read_text(spark, names[-1]) if names else None


def add_record(spark: SparkSession, folder: str, text: str) -> None:
    """Store a small text under the next number; readers see the one before until it is complete."""
    names = list_files(spark, folder, ".json")
    number = int(names[-1].rsplit("/", 1)[1][: -len(".json")]) + 1 if names else 1
    write_text_atomic(spark, f"{folder}/{number:09d}.json", text)
