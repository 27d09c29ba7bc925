"""Atomic table replacement on any Hadoop-compatible file system.

A stored table is a folder of numbered versions. Each write goes to a fresh
folder ``v<number>_<attempt>``; it counts once Spark's commit has written its
``_SUCCESS`` marker, and readers always open the newest committed version. A
new version never touches the current one, so a job that stops half way
leaves readers on the complete old contents, and re-running it ends in the
same new contents. Nothing is ever deleted here: an abandoned attempt stays
invisible, and retention of old versions is left to whoever owns the folder.
Each table expects one writer at a time.

Tables can also be stored bucketed by a key. Spark then reads them already
hash partitioned by that key, so joins and aggregations on it need no
shuffle; the session catalog entry that carries the bucket spec is recreated
from the folder name whenever a session opens the table.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})_[0-9a-f]{12}(?:_by-(\w+)-(\d+))?$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files at or below ``path``."""
    _, fs, place = _fs(spark, path)
    return fs.getContentSummary(place).getLength()


def _folders(spark: SparkSession, root: str, committed_only: bool) -> list[tuple[int, str]]:
    """(version, folder name) pairs below ``root``, in ascending order."""
    jvm, fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if not match or not status.isDirectory():
            continue
        if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(),
                                                                           "_SUCCESS")):
            continue
        found.append((int(match.group(1)), name))
    return sorted(found)


def versions(spark: SparkSession, root: str, committed_only: bool = True) -> list[int]:
    """Version numbers present below ``root``, ascending."""
    return sorted({v for v, _ in _folders(spark, root, committed_only)})


def write_version(df: DataFrame, root: str, version: int, partition_by=None,
                  bucket_by: str | None = None, buckets: int | None = None) -> str:
    """Write ``df`` as (another attempt at) version ``version``.

    Attempts at the same version are meant to hold the same rows; readers
    take any committed one. With ``bucket_by`` the rows are stored in
    ``buckets`` hash buckets of that column (Spark's bucketing), and the
    folder name records the column and count so any later session can read
    the table as bucketed.
    """
    target = f"{root.rstrip('/')}/v{version:08d}_{uuid.uuid4().hex[:12]}"
    if bucket_by:
        target += f"_by-{bucket_by}-{buckets}"
        (df.repartition(buckets, bucket_by).write.mode("errorifexists")
         .bucketBy(buckets, bucket_by).sortBy(bucket_by).option("path", target).option("compression", "zstd")
         .saveAsTable(_table_name(target)))
        return target
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def replace_table(spark: SparkSession, df: DataFrame, root: str, partition_by=None,
                  bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as the table's next version and return the table read back."""
    existing = versions(spark, root, committed_only=False)
    write_version(df, root, (existing[-1] + 1) if existing else 1, partition_by,
                  bucket_by, buckets)
    return read_table(spark, root)


def _table_name(path: str) -> str:
    """A catalog name that stands for one stored version folder."""
    return "marketlens_" + hashlib.sha1(path.encode()).hexdigest()[:20]


def _open_bucketed(spark: SparkSession, path: str, column: str, buckets: int,
                   schema=None) -> DataFrame:
    """Register a bucketed version folder in the session catalog and open it."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = (schema or spark.read.parquet(path).schema).toDDL()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
    return spark.table(name)


def current_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Newest committed version (optionally the newest below ``below``)."""
    found = [v for v in versions(spark, root) if below is None or v < below]
    return found[-1] if found else None


def version_path(spark: SparkSession, root: str, version: int) -> str:
    """Folder of a committed attempt at ``version``."""
    names = [n for v, n in _folders(spark, root, True) if v == version]
    if not names:
        raise FileNotFoundError(f"no committed version {version} below {root}")
    return f"{root.rstrip('/')}/{names[-1]}"


def read_table(spark: SparkSession, root: str, schema=None, below: int | None = None) -> DataFrame:
    """Open the newest committed version of a stored table."""
    version = current_version(spark, root, below)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version below {root}")
        return spark.createDataFrame([], schema)
    path = version_path(spark, root, version)
    match = _VERSION.match(path.rsplit("/", 1)[-1])
    if match.group(2):
        return _open_bucketed(spark, path, match.group(2), int(match.group(3)), schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def bucketing(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """(column, buckets) of the current version, if it is stored bucketed."""
    version = current_version(spark, root)
    if version is None:
        return None
    match = _VERSION.match(version_path(spark, root, version).rsplit("/", 1)[-1])
    return (match.group(2), int(match.group(3))) if match.group(2) else None


def exists(spark: SparkSession, root: str) -> bool:
    """Whether the table has a committed version."""
    return current_version(spark, root) is not None
