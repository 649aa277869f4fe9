"""Reading a warehouse table from a relational database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int = 8,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan ``table`` in ``partitions`` ranges of the numeric ``key``.

    The key's bounds come from one ``min``/``max`` query the database answers;
    each task then reads its own key range, so no task reads the whole table
    and filters given later are pushed into each range's query.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .options(**props).load().first()
    )
    lo, hi = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", str(fetch_size)).options(**props)
    if lo is None or hi is None or partitions <= 1 or lo == hi:
        return reader.load()
    return (
        reader.option("partitionColumn", key).option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
        .option("numPartitions", str(partitions)).load()
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 5_000,
               mode: str = "append") -> None:
    """Write rows to a database table in batched statements."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)).options(**(properties or {})).mode(mode).save()
