"""Where tables live: the lakehouse folder layout and the checkpoint folder.

A Lakehouse is a root folder holding one sub-folder per layer (bronze,
silver, gold, quarantine, ops) and one folder per table. Tables are plain
Parquet folders, optionally partitioned, so any Spark cluster can read them
from shared storage. The root comes from the caller; jobs that are run
without one take it from the session (``spark.salesmart.lakehouse.dir``, else
the SQL warehouse folder), which on a cluster is shared storage.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAKEHOUSE_CONF = "spark.salesmart.lakehouse.dir"
# Sales compress to about two thirds of what Spark's default codec leaves.
CODEC = "zstd"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, ``spark.checkpoint.dir``.

    A local session may leave it unset and then gets a folder under its
    warehouse. On a cluster that folder could be one machine's own disk, so
    there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for staged tables."""
    return f"{checkpoint_dir(spark)}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """A fresh folder of staged tables under the checkpoint folder.

    Staging a table computes it once for all its readers and cuts its
    lineage: after losing an executor, Spark reads the files again instead of
    repeating the shuffles behind them. ``close`` deletes the folder; use it
    (or a ``with`` block) once nothing reads the staged tables any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = scratch_path(spark, name)
        self._tables = 0

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        self._tables += 1
        path = f"{self.path}/{self._tables}"
        df.write.option("compression", CODEC).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, staged: DataFrame) -> None:
        """Delete one table that ``stage`` returned, once nothing reads it any more."""
        folders = {os.path.dirname(f) for f in staged.inputFiles()}
        for n in range(1, self._tables + 1):
            if any(f.endswith(f"{self.path.split(':')[-1]}/{n}") for f in folders):
                remove_folder(self.spark, f"{self.path}/{n}")

    def close(self) -> None:
        remove_folder(self.spark, self.path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on its own file system; callers pass only folders they made."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back, for results that are read lazily."""
    return Scratch(df.sparkSession, name).stage(df)


class Lakehouse:
    """Bronze/silver/gold folder layout under one root."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
        dynamic: bool = False,
        rebalance: bool = True,
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> str:
        """Write a table; ``dynamic`` replaces only the partitions present in ``df``.

        A partitioned write first rebalances rows on the partition columns:
        adaptive execution then splits a partition value holding many rows
        over several tasks and files, and packs small ones together, so a
        hot day neither lands in one task nor leaves a file per task per day.
        Without ``rebalance`` rows stay in their tasks, which suits few partition values or rows that lie
        together already. ``derive`` adds columns last, so that they are not shuffled.
        """
        target = self.path(layer, name)
        if partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        if derive is not None:
            df = derive(df)
        writer = df.write.format(self.fmt).mode(mode).option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        # Said explicitly, because the session may have either mode as its default.
        writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").save(target)
        return target

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str, values: list, found: DataFrame | None = None, **how) -> None:
        """Make ``df`` the whole content of the partitions ``column`` = each of ``values``.

        Partitions without a row in ``df`` end up empty; all others stay as they are. ``df`` may read the
        table itself, because new partitions take the place of the old ones only when all are written.
        ``found`` has the same values of ``column`` as ``df`` where those are cheaper to get. ``how`` goes to ``write``.
        """
        filled = {r[0] for r in (df if found is None else found).select(F.col(column).cast("string")).distinct().collect()}
        target = self.write(df, layer, name, "overwrite", [column], dynamic=True, **how)
        for value in values:
            text = None if value is None else str(value)
            folder = f"{target}/{column}={'__HIVE_DEFAULT_PARTITION__' if text is None else text}"
            if text not in filled and path_exists(self.spark, folder):
                df.drop(column).where("false").write.format(self.fmt).mode("overwrite").save(folder)

    def read(self, layer: str, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table's folder exists, asked of the folder's own file system."""
        return path_exists(self.spark, self.path(layer, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a glob is allowed) matches anything on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop_path)
    return found is not None and len(found) > 0


def job_lakehouse(spark: SparkSession, job: str, source_dir: str) -> Lakehouse:
    """The lakehouse a named job writes to when run over the tables in ``source_dir``.

    Each (job, source folder) pair gets its own root, so jobs over different
    inputs never overwrite each other's tables, and a rerun of the same job
    replaces its own tables.
    """
    base = spark.conf.get(LAKEHOUSE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salesmart"
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    return Lakehouse(spark, f"{base.rstrip('/')}/{job}/{tag}")
