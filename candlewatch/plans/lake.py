"""Where jobs write their tables, and how.

All outputs of one input folder live under one lake folder:

* ``spark.candlewatch.lakeRoot`` when set, else a folder inside the shared
  checkpoint folder the cluster names (``spark.checkpoint.dir``), else the
  session's warehouse folder. A job never picks a machine-local temporary
  folder itself.
* Inside the root, one sub-folder per input folder, so runs over different
  inputs never mix.

Writes are plain Parquet, compressed with ``CODEC``:

* ``publish`` writes a new version of a derived table and returns it read back;
  ``overwrite`` replaces a table that only one job reads.
* ``append_new`` appends only rows whose key is not in the table yet, so a
  rerun appends nothing (outboxes, dead letters).
* ``commit_version`` writes a new numbered version of a stateful table; a
  version counts once its ``_SUCCESS`` marker exists, so a stopped run
  resumes from the last committed version.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewatch.session import checkpoint_dir

LAKE_ROOT_CONF = "spark.candlewatch.lakeRoot"
#: Chart series and replay states repeat themselves a lot, which this codec uses best.
CODEC = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


class Lake:
    """The output folder of jobs over one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> Lake:
        root = (root or spark.conf.get(LAKE_ROOT_CONF, None) or checkpoint_dir(spark)
                or spark.conf.get("spark.sql.warehouse.dir"))
        tag = hashlib.sha1(str(data_dir).rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, posixpath.join(root, f"candlewatch-{tag}"))

    def path(self, table: str) -> str:
        return posixpath.join(self.root, table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None
                  ) -> DataFrame:
        writer = df.write.mode("overwrite").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table)

    def work_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once and read it back.

        Used where a plan would otherwise recompute an expensive input (such
        as parsed response bodies) for several consumers. Each call writes a
        fresh folder, so concurrent or lazily consumed results never see
        each other's files; the Parquet scan keeps column pruning and size
        statistics for the planner.
        """
        path = posixpath.join(self.root, "work", name, uuid.uuid4().hex)
        df.write.option("compression", CODEC).parquet(path)
        return self.spark.read.parquet(path)

    def append_new(self, df: DataFrame, table: str, key: list[str]) -> DataFrame:
        """Append the rows of ``df`` whose ``key`` the table does not hold yet;
        returns the table's rows for the keys of ``df``."""
        if not path_exists(self.spark, self.path(table)):
            # All rows are new, and the table holds no others yet.
            df.write.mode("append").option("compression", CODEC).parquet(self.path(table))
            return self.read(table)
        df = self.work_table(df, table)
        # The schema is given, as a first write that broke off may have left no file.
        existing = self.spark.read.schema(df.schema).parquet(self.path(table)).select(*key)
        new = df.join(existing, key, "left_anti")
        new.write.mode("append").option("compression", CODEC).parquet(self.path(table))
        return self.read(table).join(df.select(*key).distinct(), key, "left_semi")

    # Versioned tables -------------------------------------------------

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Write the next version of a derived table; results that still read an
        earlier version stay valid."""
        return self.commit_version(df, table, max(self.versions(table), default=0) + 1)

    def versions(self, table: str) -> list[int]:
        found = []
        for name in list_names(self.spark, self.path(table)):
            if name.startswith("v=") and path_exists(
                    self.spark, posixpath.join(self.path(table), name, "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def version_path(self, table: str, version: int) -> str:
        return posixpath.join(self.path(table), f"v={version:08d}")

    def read_version(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(table, version))

    def commit_version(self, df: DataFrame, table: str, version: int,
                       partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(table, version))
        return self.read_version(table, version)
