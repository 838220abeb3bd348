"""Session helpers: building a session, resolving the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the library assumes: UTC session zone, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName("hourglass")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (upsert targets, staged rewrites, checkpoints).

    The cluster names it in ``spark.checkpoint.dir``.  When that is unset (a local session),
    the folder is placed beside the SQL warehouse and registered as the checkpoint folder, so
    ``DataFrame.checkpoint`` and the stored tables land in one place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_hourglass_work"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique table location under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table under :func:`work_root` and continue from it.

    Used where a job reads one intermediate result several times (self-joins of a cleaned
    table, an event stream feeding both a spine and an overlap table, a table rewritten from
    its own rows): without it every use re-runs the whole lineage and rescans the raw tables.
    A written table is computed once (an eager ``checkpoint()`` computes its input twice unless
    it is also cached), is read back with column pruning and filter pushdown, and cuts the
    lineage, so a lost executor costs a re-read of the copy, not a recomputation.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """:func:`materialize` for the body of a ``with`` statement, which must be done with the copy at its end.

    The copy is removed after the body; when the body fails it stays, as it may hold the only whole set of rows."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
