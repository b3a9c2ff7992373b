"""Where the warehouse keeps its tables, and atomic replace-by-attempt writes.

Each write goes to a new attempt directory; Spark's committer marks a
finished attempt with ``_SUCCESS``.  Readers take, per table (or per
partition), the newest finished attempt, so

* a reader never sees a half-written table (an unfinished attempt has no
  marker and is ignored),
* re-writing a load date's partition replaces it without deleting the older
  attempt, and a stopped run can simply be started again.

Many partitions can also be written by one job.  Their files lack the
partition's column then, so readers take it from the path.

Layout under the warehouse root::

    <table>/run=<id>/                      snapshot tables (staging)
    <table>/<key>=<value>/run=<id>/        partitioned tables and dimension batches

Paths work on any Hadoop file system (``file:``, ``hdfs:``, ``s3a:``).
"""

from __future__ import annotations

import time
import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

RUN_PREFIX = "run="


def new_run_id() -> str:
    """Sortable attempt id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Store:
    """A warehouse root on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # file-system helpers ---------------------------------------------------
    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        return self._fs.exists(self._Path(f"{path}/_SUCCESS"))

    def _commit(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))
        self._fs.create(self._Path(f"{path}/_SUCCESS"), False).close()

    def _latest_attempt(self, path: str) -> str | None:
        runs = [c for c in self._children(path) if c.startswith(RUN_PREFIX)]
        for run in reversed(runs):
            if self._committed(f"{path}/{run}"):
                return f"{path}/{run}"
        return None

    def ensure_table(self, table: str) -> None:
        """Create the table's directory if it is missing."""
        self._fs.mkdirs(self._Path(f"{self.root}/{table}"))

    # snapshot tables --------------------------------------------------------
    def write_snapshot(self, table: str, df: DataFrame) -> str:
        """Replace a table's contents with ``df`` (one new attempt)."""
        path = f"{self.root}/{table}/{RUN_PREFIX}{new_run_id()}"
        df.write.parquet(path)
        return path

    def write_empty_snapshot(self, table: str) -> str:
        """Replace a table's contents with no rows: a committed attempt holding no files."""
        path = f"{self.root}/{table}/{RUN_PREFIX}{new_run_id()}"
        self._commit(path)
        return path

    def read_snapshot(self, table: str, schema: T.StructType) -> DataFrame:
        path = self._latest_attempt(f"{self.root}/{table}")
        return self._read(table, [path] if path else [], schema)

    # partitioned tables -----------------------------------------------------
    def write_partition(self, table: str, key: str, value: str, df: DataFrame) -> str:
        """Replace one partition of a table with ``df`` (one new attempt)."""
        path = f"{self.root}/{table}/{key}={value}/{RUN_PREFIX}{new_run_id()}"
        df.write.parquet(path)
        return path

    def write_partitions(self, table: str, key: str, values: Sequence[str], df: DataFrame) -> None:
        """Replace the partitions ``values`` of a table with the rows of ``df`` that have them in column ``key``.

        One job writes them all.  Each partition is replaced once the job has ended, also by no rows.
        """
        run, column = new_run_id(), RUN_PREFIX.rstrip("=")
        (df.filter(F.col(key).cast("string").isin(*values)).hint("rebalance", F.col(key)).withColumn(column, F.lit(run))
         .write.mode("append").partitionBy(key, column).parquet(f"{self.root}/{table}"))
        for value in values:
            path = f"{self.root}/{table}/{key}={value}/{RUN_PREFIX}{run}"
            if self._fs.exists(self._Path(path)):
                self._commit(path)
            else:
                self.write_partition(table, key, value, self.spark.createDataFrame([], df.schema))

    def withdraw_partition(self, table: str, key: str, value: str) -> str:
        """Take one partition out of a table: its newest attempt then holds no files at all."""
        return self.write_empty_snapshot(f"{table}/{key}={value}")

    def partitions(self, table: str, key: str) -> list[str]:
        """Values of the committed partitions of a table, ascending, without withdrawn ones."""
        out = []
        for child in self._children(f"{self.root}/{table}"):
            attempt = self._latest_attempt(f"{self.root}/{table}/{child}") if child.startswith(f"{key}=") else None
            if attempt and self._has_files(attempt):
                out.append(child[len(key) + 1:])
        return out

    def read_partitions(self, table: str, key: str, schema: T.StructType, upto: str | None = None,
                        before: str | None = None, after: str | None = None) -> DataFrame:
        """Newest committed attempt of each partition, optionally only values <= upto, < before or > after."""
        paths = []
        for value in self.partitions(table, key):
            if (upto is not None and value > upto) or (before is not None and value >= before) \
                    or (after is not None and value <= after):
                continue
            paths.append(self._latest_attempt(f"{self.root}/{table}/{key}={value}"))
        return self._read(table, paths, schema)

    def read_partition(self, table: str, key: str, value: str, schema: T.StructType) -> DataFrame:
        """The newest committed attempt of one partition (empty when there is none)."""
        path = self._latest_attempt(f"{self.root}/{table}/{key}={value}")
        return self._read(table, [path] if path else [], schema)

    def latest_partition_before(self, table: str, key: str, before: str, schema: T.StructType) -> DataFrame:
        """The newest partition whose value is below ``before`` (used for dimension batches)."""
        values = [v for v in self.partitions(table, key) if v < before]
        if not values:
            return self._read(table, [], schema)
        return self._read(table, [self._latest_attempt(f"{self.root}/{table}/{key}={values[-1]}")], schema)

    def latest_partition(self, table: str, key: str, schema: T.StructType) -> DataFrame:
        values = self.partitions(table, key)
        if not values:
            return self._read(table, [], schema)
        return self._read(table, [self._latest_attempt(f"{self.root}/{table}/{key}={values[-1]}")], schema)

    def _has_files(self, path: str) -> bool:
        return any(not s.getPath().getName().startswith(("_", "."))
                   for s in self._fs.listStatus(self._Path(path)))

    def _read(self, table: str, paths: list[str], schema: T.StructType) -> DataFrame:
        paths = [p for p in paths if self._has_files(p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return rows.select(*schema.names)
