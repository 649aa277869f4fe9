"""Session helpers: the shared folder for intermediate tables, and defaults for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A machine-local folder would not survive a lost
    executor on a cluster, so one is only created when the session runs in
    local mode and names none; on a cluster an unset folder is an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder name under the shared folder."""
    return f"{shared_dir(spark)}/tertulia-{label}-{uuid.uuid4().hex}"


def keep_table(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Everything built on the copy sees the same rows, also values that
    depend on how they were partitioned, and lost executors cost no recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deal_out(df: DataFrame, *columns: str) -> DataFrame:
    """Spread rows by ``columns`` over as many tasks as the session sets for shuffles.

    With the number given, Spark does not join small shares into large ones
    afterwards, so a task can sort its share in memory.
    """
    return df.repartition(shuffle_parts(df.sparkSession), *columns)


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_session(app: str = "tertulia", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library is tested under.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    shuffle partitions sized to the cores, and the UI off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
