"""Paged sources: the service's paged HTTP listings and landed page envelopes.

The service returns lists as JSON page envelopes, either in full
``{items, total, page, page_size, total_pages}`` or short ``{items,
total_pages}`` form. Two readers turn them into raw entity rows:

* :func:`decode_pages` decodes envelopes already landed as text (one JSON
  object per line), in parallel over the files, with ``from_json`` and
  ``posexplode``.
* :class:`PagedApiSource` is a Python data source that reads every page of a
  resource straight from the interface. Page 1 gives the page count; the
  remaining pages are split into input partitions of consecutive pages, so
  executors fetch them in parallel and a failed task refetches only its pages.

:mod:`tertulia.sources.extract` reads whole extracts, child listings included.

The HTTP call itself is injected as ``fetch(resource, page, page_size) ->
envelope dict``, named as ``"module:function"`` so executors can import it.
"""

from __future__ import annotations

import importlib
from itertools import count
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tertulia.schemas import RAW_DDL

DEFAULT_PAGE_SIZE = 250


def item_ddl(entity: str) -> str:
    """Raw columns of an entity as they appear in page items (no ``seq``)."""
    return ", ".join(c for c in RAW_DDL[entity].split(", ") if not c.startswith("seq "))


def _struct_ddl(entity: str) -> str:
    return ", ".join(f"{c.split(' ')[0]}: {c.split(' ')[1]}" for c in item_ddl(entity).split(", "))


def decode_pages(pages: DataFrame, entity: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Entity rows from landed envelopes ``(page, value)``, in arrival order.

    ``page`` is the page number the envelope was fetched as (used when the
    envelope is the short form without one). Each item keeps its position;
    ``seq = (page - 1) * page_size + position`` restores arrival order.
    """
    schema = f"items array<struct<{_struct_ddl(entity)}>>, total bigint, page int, page_size int, total_pages int"
    env = pages.select(F.col("page").alias("_landed"), F.from_json("value", schema).alias("e"))
    size = F.coalesce(F.col("e.page_size"), F.lit(page_size))
    page = F.coalesce(F.col("e.page"), F.col("_landed")).cast("int")
    rows = env.select(page.alias("page"), size.alias("_size"), F.posexplode("e.items").alias("position", "item"))
    cols = [c.split(" ")[0] for c in item_ddl(entity).split(", ")]
    return rows.select(
        F.lit(entity).alias("entity"), "page", F.col("position").cast("int"),
        ((F.col("page") - 1) * F.col("_size") + F.col("position")).cast("long").alias("seq"),
        *[F.col(f"item.{c}").alias(c) for c in cols],
    )


def resolve(fetch: str) -> Callable:
    module, func = fetch.split(":")
    return getattr(importlib.import_module(module), func)


class PageRange(InputPartition):
    def __init__(self, first: int, last: int | None):
        self.first, self.last = first, last


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.resource = options["resource"]
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.pages_per_partition = int(options.get("pages_per_partition", 4))
        self.fetch = options["fetch"]
        self.columns = schema.fieldNames()

    def partitions(self):
        first = resolve(self.fetch)(self.resource, 1, self.page_size)
        total = pages_of(first, self.page_size)
        if total is None:  # only an empty page tells the end, so one task reads on until it comes
            return [PageRange(1, None)]
        step = self.pages_per_partition
        return [PageRange(p, min(p + step - 1, total)) for p in range(1, total + 1, step)] or [PageRange(1, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        fetch = resolve(self.fetch)
        for page in range(partition.first, partition.last + 1) if partition.last is not None else count(partition.first):
            env = fetch(self.resource, page, self.page_size)
            items = env.get("items") or []
            if not items and partition.last is None:
                return
            for pos, item in enumerate(items):
                seq = (page - 1) * self.page_size + pos
                yield tuple(seq if c == "seq" else item.get(c) for c in self.columns)


def pages_of(envelope: dict, page_size: int) -> int | None:
    """Page count of a listing from its first envelope: total_pages, else from total; None if it has neither."""
    if envelope.get("total_pages") is not None:
        return int(envelope["total_pages"])
    total = envelope.get("total")
    if total is None:
        return None if envelope.get("items") else 0
    # a service may give fewer items a page than asked for
    return -(-int(total) // max(1, min(page_size, len(envelope.get("items") or []) or page_size)))


class PagedApiSource(DataSource):
    """``spark.read.format("tertulia_pages")`` with options resource, fetch, page_size, entity."""

    @classmethod
    def name(cls) -> str:
        return "tertulia_pages"

    def schema(self) -> str:
        return RAW_DDL[self.options.get("entity", self.options["resource"])]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PagedReader(self.options, schema)


def read_paged(spark, resource: str, fetch: str, entity: str | None = None, page_size: int = DEFAULT_PAGE_SIZE,
               pages_per_partition: int = 4) -> DataFrame:
    """Every page of a top-level resource as raw rows with ``seq`` in arrival order."""
    spark.dataSource.register(PagedApiSource)
    return (
        spark.read.format("tertulia_pages").option("resource", resource).option("fetch", fetch)
        .option("entity", entity or resource).option("page_size", str(page_size))
        .option("pages_per_partition", str(pages_per_partition)).load()
    )


def fetch_landed_page(resource: str, page: int, page_size: int) -> dict:
    """A ``fetch`` that serves pages landed in a folder instead of calling the service.

    ``resource`` is the folder a listing was landed in (on a mount every
    executor can read), one envelope per ``page=<n>`` subfolder (as ``DataFrame.write.partitionBy("page").text``
    writes them); a missing page is an empty envelope. Replaying a landing
    folder through the paged readers reproduces an extract without the service.
    """
    import glob
    import json

    for name in sorted(glob.glob(f"{resource}/page={page}/part-*")):
        with open(name, encoding="utf-8") as fh:
            line = fh.readline()
            if line.strip():
                return json.loads(line)
    return {"items": [], "total_pages": 0}
