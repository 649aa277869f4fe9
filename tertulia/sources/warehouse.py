"""Warehouse storage on plain Parquet, replaced all-or-nothing.

Parquet has no MERGE and a path cannot be overwritten while it is read, so
every write goes into a folder of its own and is published by a new
*manifest version*, which lists the folders that make up the table. Readers
take the highest version; data of an unfinished write is in no manifest, so a
failed write leaves the table as it was and never stands in the way of the next.

Layout of a table under the warehouse root::

    <table>/data/version=<v>/created_day=<d>/part-*.parquet   partitioned facts
    <table>/data/version=<v>/part-*.parquet                   dimensions
    <table>/removed/change=<v>/part-*.parquet                 keys of removed rows, with the folder each lies in
    <table>/manifest/version=<n>/part-*.parquet               (day, data_version, home)
    _joint/version=<n>/part-*.parquet                         manifests of several tables in one file

An upsert that touches a few days writes only those days anew (a moved row's
old and new day both count as touched); an append adds a folder with the new
rows alone. Rows are removed by listing their keys, which readers leave out; a
later row with the same key lies in another folder and counts. A manifest may also list folders of another warehouse (``home``),
so a table is copied without copying its rows. Tables that must change
together are published by one joint manifest. Nothing is ever deleted;
superseded data can be expired by retention. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tertulia.schemas import TABLES, warehouse_schema
from tertulia.session import shuffle_parts

_MANIFEST_DDL = "day date, data_version long, home string"
JOINT_TABLES = ("fact_bookings", "fact_booking_events")
FOLDER_COLUMN = "_folder"
Entries = list[tuple]


@dataclass(frozen=True)
class TableStore:
    root: str
    name: str

    @property
    def data_root(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/data"

    @property
    def removed_root(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/removed"

    @property
    def manifest_root(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/manifest"

    @property
    def joint_root(self) -> str:
        return f"{self.root.rstrip('/')}/_joint"

    @property
    def partition_by(self) -> str | None:
        model = TABLES.get(self.name)
        return model.partition_by if model else None

    def schema(self) -> StructType:
        return warehouse_schema(self.name)


def _read_if_there(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException:
        return None


def _joint_manifests(spark: SparkSession, store: TableStore) -> DataFrame | None:
    found = _read_if_there(spark, store.joint_root, f"name string, table_version int, mark string, {_MANIFEST_DDL}")
    return found and found.drop("version")


def _current_manifest(spark: SparkSession, store: TableStore) -> tuple[int | None, Entries]:
    found = [_read_if_there(spark, store.manifest_root, f"{_MANIFEST_DDL}, version int")]
    if store.name in JOINT_TABLES and (joint := _joint_manifests(spark, store)) is not None:
        found.append(joint.filter(F.col("name") == store.name).withColumnRenamed("table_version", "version"))
    latest: tuple[int | None, Entries] = (None, [])
    for manifests in found:
        v = None if manifests is None else manifests.agg(F.max("version")).first()[0]
        if v is not None and (latest[0] is None or v > latest[0]):
            # One row per day partition and append: metadata, not table rows.
            rows = manifests.filter(F.col("version") == v).select("day", "data_version", "home").collect()
            latest = int(v), [tuple(r) for r in rows]
    return latest


def _lists_removed(entry: tuple) -> bool:
    return entry[2] is not None and entry[2].endswith("/removed")


def _data_entries(store: TableStore, entries: Entries) -> Entries:
    """Entries that name data or removed keys; a row without either only records that the version exists."""
    return [e for e in entries if e[1] is not None and (store.partition_by is None or e[0] is not None or _lists_removed(e))]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a warehouse table (empty if it was never written)."""
    return read_entries(spark, root, name, *_current_manifest(spark, TableStore(root, name)))


def read_located(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table with the folder each row lies in, as :func:`change_rows` needs it."""
    return read_entries(spark, root, name, *_current_manifest(spark, TableStore(root, name)), located=True)


def read_entries(spark: SparkSession, root: str, name: str, version: int | None, entries: Entries,
                 located: bool = False) -> DataFrame:
    """Read a table version from its manifest entries ``(day, data_version, home)``."""
    store = TableStore(root, name)
    schema, part = store.schema(), store.partition_by
    with_version = StructType([*schema.fields, StructField("version", LongType(), True)])
    out = None
    listed = _data_entries(store, entries) if version is not None else []
    data = [e for e in listed if not _lists_removed(e)]
    for home in sorted({h or store.data_root for _, _, h in data}):
        paths = [f"{home}/version={v}" + (f"/{part}={day.isoformat()}" if part else "")
                 for day, v, h in data if (h or store.data_root) == home]
        df = spark.read.option("basePath", home).schema(with_version).parquet(*paths)
        out = df if out is None else out.unionByName(df)
    if out is None:
        out = spark.createDataFrame([], with_version)
    if removed := [f"{e[2]}/change={e[1]}" for e in listed if _lists_removed(e)]:
        key = [*TABLES[name].key, "version"]
        keys = spark.read.schema(StructType([with_version[k] for k in key])).parquet(*removed)
        out = out.join(keys, key, "left_anti")
    return out.select(*schema.fieldNames(), *([F.col("version").alias(FOLDER_COLUMN)] if located else []))


def _write_manifest(spark: SparkSession, store: TableStore, version: int, entries: Entries) -> None:
    # The row without data records the version itself, so an empty table still has one.
    rows = [*_data_entries(store, entries), (None, None, None)]
    spark.createDataFrame(rows, _MANIFEST_DDL).coalesce(1).write.mode("append").parquet(
        f"{store.manifest_root}/version={version}"
    )


def publish_together(spark: SparkSession, root: str, written: dict[str, tuple[int, Entries]], mark: str) -> None:
    """Publish what :func:`write_data` returned for several of ``JOINT_TABLES``: all of it, or nothing after a stop.

    ``mark`` names the change, for :func:`is_published`.
    """
    rows = [(name, version, mark, *entry) for name, (version, entries) in written.items()
            for entry in [*_data_entries(TableStore(root, name), entries), (None, None, None)]]
    joint = TableStore(root, "").joint_root
    spark.createDataFrame(rows, f"name string, table_version int, mark string, {_MANIFEST_DDL}").coalesce(1).write.mode(
        "append").parquet(f"{joint}/version={max(v for v, _ in written.values())}")


def is_published(spark: SparkSession, root: str, mark: str) -> bool:
    """Whether a joint change of that name has been published."""
    joint = _joint_manifests(spark, TableStore(root, ""))
    return joint is not None and not joint.filter(F.col("mark") == mark).isEmpty()


def copy_table(spark: SparkSession, source_root: str, root: str, name: str) -> None:
    """Make ``name`` under ``root`` hold what it holds under ``source_root``, by listing the same files."""
    source, store = TableStore(source_root, name), TableStore(root, name)
    _, entries = _current_manifest(spark, source)
    current, _ = _current_manifest(spark, store)
    _write_manifest(spark, store, (current or 0) + 1, [(d, v, h or source.data_root) for d, v, h in _data_entries(source, entries)])


def _written_days(spark: SparkSession, store: TableStore, version: int) -> list:
    """Day partitions present in a written data version, from the file listing alone."""
    import datetime as _dt
    import re

    part = store.partition_by
    path = f"{store.data_root}/version={version}"
    try:
        files = spark.read.schema(store.schema()).parquet(path).inputFiles()
    except AnalysisException:
        return []
    days = {m.group(1) for f in files if (m := re.search(rf"/{part}=(\d{{4}}-\d{{2}}-\d{{2}})/", f))}
    return sorted(_dt.date.fromisoformat(d) for d in days)


def _prepare(df: DataFrame, store: TableStore) -> DataFrame:
    """Lay rows out for writing: range-partitioned by (day, key) so a hot day spans several tasks."""
    part = store.partition_by
    if part is None:
        return df
    model = TABLES[store.name]
    parts = shuffle_parts(df.sparkSession)
    return df.repartitionByRange(parts, F.col(part), *[F.col(k) for k in model.key]).sortWithinPartitions(
        part, *model.key
    )


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    replace_days: list | None = None,
    observation: Observation | None = None,
    observed: list | None = None,
    known: tuple[int | None, Entries] | None = None,
) -> tuple[int, Entries]:
    """Write ``df`` as the next version of a warehouse table and publish it; returns that version.

    With ``replace_days`` (facts only) ``df`` holds the new contents of exactly
    those day partitions; every other day keeps its current files. Otherwise
    ``df`` replaces the whole table. ``observation`` with ``observed``
    aggregate columns is attached to the written plan, so metrics such as row
    counts are collected in the same pass as the write. ``known`` is the
    current ``(version, entries)`` when the caller already has it. Returns the
    new version and its manifest entries.
    """
    version, entries = write_data(df, root, name, replace_days, observation, observed, known)
    _write_manifest(df.sparkSession, TableStore(root, name), version, entries)
    return version, entries


def write_data(
    df: DataFrame,
    root: str,
    name: str,
    replace_days: list | None = None,
    observation: Observation | None = None,
    observed: list | None = None,
    known: tuple[int | None, Entries] | None = None,
    append: bool = False,
) -> tuple[int, Entries]:
    """:func:`write_table` without publishing: what it returns is the table's next version and its manifest entries.

    With ``append`` the table keeps all it has and ``df`` comes on top.
    """
    spark = df.sparkSession
    store = TableStore(root, name)
    schema = store.schema()
    current, entries = known if known is not None else _current_manifest(spark, store)
    version = 1 if current is None else current + 1
    folder = uuid.uuid4().int >> 66  # of this write alone, whatever an interrupted one left behind
    extra = [c for c in df.columns if c.startswith("_")]
    out = _prepare(df.select(*schema.fieldNames(), *extra), store)
    if observation is not None:
        # Attached above the range partitioning, so its sampling pass is not observed.
        out = out.observe(observation, *observed)
    out = out.select(*schema.fieldNames())
    part = store.partition_by
    target = f"{store.data_root}/version={folder}"
    if part is None:
        out.write.mode("error").parquet(target)
        return version, [*(_data_entries(store, entries) if append else []), (None, folder, None)]
    out.write.mode("error").partitionBy(part).parquet(target)
    new = [(d, folder, None) for d in _written_days(spark, store, folder)]
    if append:
        return version, _data_entries(store, entries) + new
    touched = set(replace_days or [])
    kept = [] if replace_days is None else [e for e in _data_entries(store, entries) if e[0] not in touched]
    return version, kept + new


def manifest_of(spark: SparkSession, root: str, name: str) -> tuple[int | None, Entries]:
    """The current version of a table and its manifest entries."""
    return _current_manifest(spark, TableStore(root, name))


def append_rows(df: DataFrame, root: str, name: str) -> int:
    """Append rows to a warehouse table, writing nothing else; returns the new version."""
    version, entries = write_data(df, root, name, append=True)
    _write_manifest(df.sparkSession, TableStore(root, name), version, entries)
    return version


def change_rows(replaced: DataFrame, rows: DataFrame, root: str, name: str) -> None:
    """Remove the ``replaced`` rows of a table and add ``rows``, in one step that writes nothing else.

    ``replaced`` holds keys and folders as :func:`read_located` gives them.
    """
    spark, store = replaced.sparkSession, TableStore(root, name)
    if replaced.isEmpty():
        return
    change = uuid.uuid4().int >> 66
    replaced.select(*TABLES[name].key, F.col(FOLDER_COLUMN).alias("version")).write.parquet(
        f"{store.removed_root}/change={change}")
    version, entries = write_data(rows, root, name, append=True)
    _write_manifest(spark, store, version, [*entries, (None, change, store.removed_root)])


def export_report(df: DataFrame, path: str) -> None:
    """Save a report folder, replacing the previous copy of that report.

    The report is computed from warehouse tables, never from ``path`` itself,
    so overwriting the folder is safe.
    """
    df.write.mode("overwrite").parquet(path)
