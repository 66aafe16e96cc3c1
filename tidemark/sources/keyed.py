"""Versioned tables in a folder, written without ever deleting.

Each version lives in ``<base>/version=<n>/attempt=<id>``: a write goes to
a fresh attempt folder, and a version counts once one of its attempts is
complete (holds ``_SUCCESS``).  A replayed stream batch produces the same
content in a further attempt, of which readers take one, so replays neither
repeat nor delete anything, and a reader of version ``n`` is never disturbed
while ``n + 1`` is written.

The same layout holds the per-batch outputs of streams (``batch_id=<n>``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"
BATCH = "batch_id"


def file_system(spark: SparkSession, path: str):
    """The JVM, the path as Hadoop knows it and its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders(spark: SparkSession, base: str, label: str) -> dict[int, str]:
    """``{n: path}`` of the ``label=n`` folders under ``base``."""
    _, root, fs = file_system(spark, base)
    if not fs.exists(root):
        return {}
    named = [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(root) if s.isDirectory()]
    return {int(name[len(label) + 1:]): path for name, path in named if name.startswith(f"{label}=")}


def _complete(spark: SparkSession, folder: str) -> str | None:
    """The first complete attempt in the folder of a version or batch."""
    jvm, root, fs = file_system(spark, folder)
    attempts = sorted(a.getPath().toString() for a in fs.listStatus(root) if a.isDirectory()) if fs.exists(root) else []
    return next((a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(a, "_SUCCESS"))), None)


def _folder(base: str, number: int, label: str) -> str:
    return f"{base.rstrip('/')}/{label}={int(number):012d}"


def write_numbered(df: DataFrame, base: str, number: int, label: str = VERSION,
                   partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new attempt of ``label=number`` and return its path.

    A replayed stream batch is always run in full, so that its state and
    watermark are committed; readers take one complete attempt."""
    path = f"{_folder(base, number, label)}/attempt={uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def write_version(df: DataFrame, base: str, version: int) -> str:
    """Write a table version unless it is complete already; a version, once
    read by others, never changes."""
    done = _complete(df.sparkSession, _folder(base, version, VERSION))
    return done or write_numbered(df, base, version, VERSION)


def read_version(spark: SparkSession, base: str, version: int) -> DataFrame:
    path = _complete(spark, _folder(base, version, VERSION))
    if path is None:
        raise FileNotFoundError(f"no complete version {version} in {base}")
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> int | None:
    """The highest complete version (below ``below`` if given), or None."""
    found = folders(spark, base, VERSION)
    numbers = sorted((v for v in found if below is None or v < below), reverse=True)
    return next((v for v in numbers if _complete(spark, found[v])), None)


def begin(table: DataFrame, base: str) -> None:
    """Keep ``table`` as the start of the versions under ``base``, once."""
    write_version(table, f"{base.rstrip('/')}/start", 0)


def start_of(spark: SparkSession, base: str) -> DataFrame:
    """The table that the versions under ``base`` start from."""
    return read_version(spark, f"{base.rstrip('/')}/start", 0)


def newest(spark: SparkSession, base: str, below: int | None = None) -> DataFrame:
    """The newest version (below ``below`` if given), else the starting table."""
    version = latest_version(spark, base, below)
    return start_of(spark, base) if version is None else read_version(spark, base, version)


def read_all(spark: SparkSession, base: str, label: str = BATCH, below: int | None = None) -> DataFrame:
    """Every complete ``label=n`` output under ``base`` (with ``n`` below
    ``below`` if given) as one table."""
    numbered = sorted(folders(spark, base, label).items())
    found = [_complete(spark, path) for n, path in numbered if below is None or n < below]
    paths = [path for path in found if path]
    if not paths:
        raise FileNotFoundError(f"no complete output in {base}")
    return spark.read.option("basePath", base).parquet(*paths).drop(label, "attempt")
