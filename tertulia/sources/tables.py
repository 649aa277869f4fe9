"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tertulia.schemas import RAW_DDL, raw_schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table (one Parquet file or folder per table) with its declared schema.

    The schema is never inferred: a missing column reads as NULL, and Parquet
    filters and column pruning still reach the scan.
    """
    if name not in RAW_DDL:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(raw_schema(name)).parquet(table_path(tables_dir, name))


def read_raw_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several raw tables into a name -> DataFrame mapping."""
    wanted = list(names) if names is not None else list(RAW_DDL)
    return {n: read_raw(spark, tables_dir, n) for n in wanted}
