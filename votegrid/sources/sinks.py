"""Sinks: stored tables, published report tabs and exported lists.

Every sink replaces what it owns whole, so rerunning a job on the same input
leaves the same stored content. Executors write in parallel; nothing passes
through the driver except counts and a handful of audit rows.

A stored table or report is a folder of versions. A rebuild writes a new one
beside the old; readers take the newest that is complete, so a failed write
changes nothing and a result already handed out stays readable.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Versions written by this process, oldest first, by path: the only ones that
# it may remove.
_written: dict[str, list[str]] = {}


def clustered(df: DataFrame, sort_by: Sequence[str] = (), key: Sequence[str] = ()) -> DataFrame:
    """Order rows across the whole table by ``sort_by``, file by file.

    Each file holds its own range of the order, so later readers skip files
    and row groups by their min/max statistics. ``key`` names further columns
    that may split a large group of equal ``sort_by`` over several files.
    """
    if not sort_by:
        return df.repartition(*key) if key else df
    return df.repartitionByRange(*sort_by, *key).sortWithinPartitions(*sort_by)


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system, whatever store it is in."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def stored_versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions under ``path``, oldest first."""
    folder, files = _path(spark, path)
    if not files.exists(folder):
        return []
    found = sorted(s.getPath().getName() for s in files.listStatus(folder))
    return [f"{path}/{v}" for v in found
            if v.startswith("version-") and files.exists(_path(spark, f"{path}/{v}/_SUCCESS")[0])]


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of the table stored at ``path``."""
    versions = stored_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"nothing is stored at {path}")
    return spark.read.format(fmt).option("header", True).load(versions[-1])


def materialize_table(df: DataFrame, path: str, sort_by: Sequence[str] = (),
                      key: Sequence[str] = (), fmt: str = "parquet") -> Observation:
    """Store ``df`` as the new version of the table at ``path``.

    Returns an Observation whose ``rows`` metric is filled by the same pass
    that writes, so counting costs no second job. Of the versions written by
    this process, the one before stays for readers that hold it; earlier ones
    are removed.
    """
    path, obs = path.rstrip("/"), Observation()
    version = f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (clustered(df, sort_by, key)
     .observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.format(fmt).option("header", True).save(version))
    own = _written.setdefault(path, [])
    own.append(version)
    while len(own) > 2:
        old, files = _path(df.sparkSession, own.pop(0))
        files.delete(old, True)
    return obs


def publish_report(df: DataFrame, target: str, tab: str, fmt: str = "parquet",
                   audit_rows: int = 5) -> int:
    """Replace report tab ``tab`` under ``target`` with ``df``.

    Parquet (the default) stores values exactly as computed; ``fmt='csv'``
    writes header-led text for spreadsheet tools. The row count is observed
    during the write; it and the first ``audit_rows`` rows, read back from
    what was written, are logged.
    """
    path = f"{target.rstrip('/')}/{tab}"
    rows = int(materialize_table(df, path, fmt=fmt).get["rows"])
    log.info("%s: %d rows found.", tab, rows)
    if audit_rows and rows:
        head = read_stored(df.sparkSession, path, fmt).take(audit_rows)
        log.info("%s: first rows %s", tab, [r.asDict() for r in head])
    return rows


def export_lists(df: DataFrame, target: str, list_column: str,
                 list_values: Sequence, value_columns: Sequence[str]) -> dict:
    """Write one CSV list per value of ``list_column`` under ``target``.

    Each list is the folder ``<list_column>=<value>`` of CSV parts written in
    parallel; joined in order of name they are one header line and then the
    rows. Dynamic partition overwrite replaces only the lists that have rows
    now; a list with no rows writes nothing, so its earlier copy stays as it
    was. Row counts per list are observed during the write itself. Any failed
    write raises.
    """
    obs = Observation()
    metrics = [F.count_if(F.col(list_column) == F.lit(v)).alias(f"n{i}")
               for i, v in enumerate(list_values)]
    rows = df.select(list_column, *(F.col(c).cast("string").alias(c) for c in value_columns))
    # The first partition of the union writes the first file of every list.
    headers = (df.select(list_column).distinct().coalesce(1)
               .select(list_column, *(F.lit(c).alias(c) for c in value_columns)))
    (headers.unionByName(rows.observe(obs, *metrics))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(list_column)
     .csv(target))
    counts = obs.get
    result = {v: int(counts[f"n{i}"]) for i, v in enumerate(list_values)}
    for v, n in result.items():
        log.info("list %s=%s: %d rows", list_column, v, n)
    return result


def is_single_file(spark: SparkSession, path: str) -> bool:
    where, files = _path(spark, path)
    return files.exists(where) and files.getFileStatus(where).isFile()


def input_stamp(spark: SparkSession, path: str) -> str:
    """The path of an input, with its size and time of change if it is one file."""
    if not is_single_file(spark, path):
        return path
    where, files = _path(spark, path)
    status = files.getFileStatus(where)
    return f"{path}:{status.getLen()}:{status.getModificationTime()}"


def content_stamp(spark: SparkSession, path: str) -> str:
    """The path of an input, with a digest of its files' names, sizes and times of change."""
    where, files = _path(spark, path)
    found, names = files.listFiles(where, True), []
    while found.hasNext():
        status = found.next()
        names.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return f"{path}:{hashlib.sha1('|'.join(sorted(names)).encode()).hexdigest()}"


def stored_bucketed(spark: SparkSession, build: Callable[[], DataFrame], name: str, path: str,
                    keys: Sequence[str], buckets: int) -> DataFrame:
    """Catalog table ``name`` at ``path``, hash-bucketed and sorted on ``keys``.

    It is built if nothing is stored there yet, and otherwise only entered
    into the session's catalog. Joins on ``keys`` whose other side is shuffled
    into the same number of partitions read this side in place: a
    stream-static join then shuffles only each micro-batch, never the stored
    table again.
    """
    done, files = _path(spark, f"{path}/_SUCCESS")
    if not files.exists(done):
        (build().write.mode("overwrite").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", path).saveAsTable(name))
    elif not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                            for f in spark.read.parquet(path).schema)
        by = ", ".join(keys)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) "
                  f"SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
