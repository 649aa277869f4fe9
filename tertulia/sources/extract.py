"""Whole extracts from the service's paged interface: listings, and the child listings of all they name.

Requests are rows (resource, parent_id, page), and whoever answers them adds
each page's envelope as JSON text: calls to the service spread over the tasks
(:func:`by_calls`), or pages landed earlier (:func:`by_landing`). A listing's
first page tells how many there are; the others are then asked for one by one,
so the pages of one long child listing are spread over all tasks. Received
pages are written down at once: a lost executor repeats only its own calls.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia.schemas import RAW_DDL
from tertulia.session import keep_table
from tertulia.sources.pages import DEFAULT_PAGE_SIZE

Ask = Callable[[DataFrame], DataFrame]

LISTINGS = ("users", "chats", "bookings", "booking_events")
CHILDREN = {"members": "chats", "messages": "chats", "reactions": "messages"}
PAGE = ["resource", "parent_id", "page"]


def listing_path(resource: str, parent_id: int | None) -> str:
    """Where the service serves a listing: ``users``, or ``chats/7/members``."""
    return resource if parent_id is None else f"{CHILDREN[resource]}/{parent_id}/{resource}"


def by_calls(fetch: Callable[[str, int, int], dict], page_size: int = DEFAULT_PAGE_SIZE, parallelism: int = 32) -> Ask:
    """Answers from ``fetch(path, page, page_size)``, at most ``parallelism`` calls at a time; its errors fail the run."""

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 50):
                batch = whole.slice(i, 50)
                values = [json.dumps(fetch(listing_path(r["resource"], r["parent_id"]), r["page"], page_size)) for r in batch.to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, type=pa.string())], names=[*PAGE, "value"])

    return lambda requests: requests.select(*PAGE).repartition(parallelism, *PAGE).mapInArrow(
        call, "resource string, parent_id bigint, page int, value string")


def by_landing(pages: DataFrame) -> Ask:
    """Answers from landed pages (resource, parent_id, page, value).

    A listing that wasn't landed is empty; a page missing from a landed one fails the run.
    Only pages of the resources asked for are joined, and first pages apart from later ones,
    so that an extract moves each landed page about once.
    """

    def ask(requests: DataFrame) -> DataFrame:
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in PAGE]
        kinds = requests.select("resource", (F.col("page") == 1).alias("first")).distinct().collect()  # a few names
        wanted = reduce(Column.__or__, [(F.col("resource") == k["resource"]) & ((F.col("page") == 1) == k["first"]) for k in kinds], F.lit(False))
        missing = F.when(F.col("r.page") == 1, F.lit('{"items": [], "total_pages": 0}')).otherwise(
            F.raise_error(F.concat_ws(" ", F.lit("no page"), *[F.col(f"r.{c}").cast("string") for c in PAGE])))
        return requests.alias("r").join(pages.where(wanted).alias("p"), same[0] & same[1] & same[2], "left").select(
            *[F.col(f"r.{c}").alias(c) for c in PAGE], F.coalesce("p.value", missing).alias("value"))

    return ask


def all_pages(listings: DataFrame, ask: Ask) -> DataFrame:
    """Every page of each listing (resource, parent_id).

    ``total_pages`` says how many there are, else ``total`` and the size of the
    first page; a listing with neither ends at its first empty page.
    """
    whole = F.from_json("value", "total bigint, total_pages int, items array<string>", {"mode": "FAILFAST"})
    received = keep_table(ask(listings.withColumn("page", F.lit(1))), "first-pages")
    heads = received.select("resource", "parent_id", whole.alias("e")).select(
        "resource", "parent_id", F.coalesce(F.size("e.items"), F.lit(0)).alias("size"),
        F.coalesce("e.total_pages", F.ceil(F.col("e.total") / F.greatest(F.size("e.items"), F.lit(1))).cast("int")).alias("pages"))
    others = heads.where("pages >= 2").select("resource", "parent_id", F.explode(F.sequence(F.lit(2), F.col("pages"))).alias("page"))
    received = received.unionByName(keep_table(ask(others), "other-pages"))
    endless, first = heads.where("pages IS NULL AND size > 0").select("resource", "parent_id"), 2
    while not endless.isEmpty():
        more = keep_table(ask(endless.withColumn("page", F.explode(F.sequence(F.lit(first), F.lit(2 * first - 1))))), "other-pages")
        received, first = received.unionByName(more), 2 * first
        filled = more.where(F.size(whole["items"]) > 0).groupBy("resource", "parent_id").count()
        endless = keep_table(filled.where(F.col("count") == first // 2).select("resource", "parent_id"), "endless-listings")
    return received


def items(pages: DataFrame, resource: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A resource's raw rows with the parent they were listed under; unreadable pages fail the run.

    Where the service gives no ``seq``, it is the item's place in its listing.
    """
    columns = [c.split(" ") for c in RAW_DDL[resource].split(", ")]
    schema = f"items array<struct<{', '.join(f'{name}: {kind}' for name, kind in columns)}>>"
    rows = pages.where(F.col("resource") == resource).select(
        "parent_id", "page", F.posexplode(F.from_json("value", schema, {"mode": "FAILFAST"})["items"]).alias("place", "item"))
    place = (F.col("page").cast("long") - 1) * page_size + F.col("place")
    return rows.select("parent_id", *[(F.coalesce("item.seq", place) if name == "seq" else F.col(f"item.{name}")).alias(name) for name, _ in columns])


def extract(ask: Ask, listings: DataFrame, root: str, page_size: int = DEFAULT_PAGE_SIZE) -> dict[str, DataFrame]:
    """Read the named top listings (resource), then the children of every id in them, into raw tables under ``root``.

    Each table has its raw columns and ``parent_id``, the id its listing was
    asked for (null at the top). Missing ids (null, 0) have no children, and a
    repeated id is followed once.
    """
    spark = listings.sparkSession
    tables: dict[str, DataFrame] = {}

    def save(pages: DataFrame, resources: Iterable[str]) -> None:
        for resource in resources:
            path = f"{root}/{resource}.parquet"
            items(pages, resource, page_size).write.parquet(path)
            tables[resource] = spark.read.schema(f"parent_id bigint, {RAW_DDL[resource]}").parquet(path)

    top = [r["resource"] for r in listings.select("resource").distinct().collect()]  # a few names
    save(all_pages(listings.select("resource", F.lit(None).cast("long").alias("parent_id")), ask), top)
    while children := [c for c, parent in CHILDREN.items() if parent in tables and c not in tables]:
        parents = {CHILDREN[c] for c in children}
        asked = None
        for parent in parents:
            ids = tables[parent].where("id != 0").select(F.col("id").alias("parent_id")).distinct()
            named = ids.withColumn("resource", F.explode(F.array(*[F.lit(c) for c in children if CHILDREN[c] == parent])))
            asked = named if asked is None else asked.unionByName(named)
        save(all_pages(asked.select("resource", "parent_id"), ask), children)
    return tables


def received_items(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per item of an extract: resource, parent_id, seq."""
    out = None
    for resource, table in tables.items():
        rows = table.select(F.lit(resource).alias("resource"), "parent_id", "seq")
        out = rows if out is None else out.unionByName(rows)
    return out
