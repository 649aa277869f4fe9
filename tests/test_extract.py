"""Whole extracts: from calls to a made-up service over the given tables, and from landed pages."""

import json

import pytest
from pyspark.errors import PySparkException

from tertulia.schemas import RAW_DDL
from tertulia.sources.extract import CHILDREN, LISTINGS, all_pages, by_calls, by_landing, extract, received_items
from tertulia.sources.tables import read_raw

PARENT = {"members": "chat_id", "messages": "chat_id", "reactions": "message_id"}


def service(tables, most):
    """Serves rows in seq order, ``most`` a page however many are asked for; every third page is empty."""
    listings = {}
    for name, rows in tables.items():
        for row in sorted(rows, key=lambda r: r["seq"]):
            parent = row[PARENT[name]] if name in PARENT else None
            path = name if name not in PARENT else f"{CHILDREN[name]}/{parent}/{name}"
            listings.setdefault(path, []).append(row)

    def fetch(path, page, page_size):
        rows = listings.get(path, [])
        size = min(most, page_size)
        full = -(-len(rows) // size)
        pages = full + max(0, (full - 1) // 2)
        if page > max(pages, 1):
            raise RuntimeError(f"asked for page {page} of {pages}")
        before = page - 1 - page // 3
        return {"items": [] if page % 3 == 0 else rows[before * size : (before + 1) * size], "total_pages": pages}

    return fetch


def test_an_extract_holds_all_that_is_listed(spark, small, scratch):
    raw = {name: [r.asDict() for r in read_raw(spark, small, name).collect()] for name in (*LISTINGS, *CHILDREN)}
    top = spark.createDataFrame([(n,) for n in LISTINGS], "resource string")
    tables = extract(by_calls(service(raw, 20), parallelism=8), top, scratch)
    expected = {name: {(None, r["seq"]) for r in raw[name]} for name in LISTINGS}
    for name, parent in CHILDREN.items():
        listed = {seq for _, seq in expected[parent]}
        ids = {r["id"] for r in raw[parent] if r["seq"] in listed} - {None, 0}
        expected[name] = {(r[PARENT[name]], r["seq"]) for r in raw[name] if r[PARENT[name]] in ids}
    got = received_items(tables).collect()
    assert {(r.resource, r.parent_id, r.seq) for r in got} == {(n, *x) for n, rows in expected.items() for x in rows}
    assert len(got) == sum(map(len, expected.values()))
    for name in raw:
        columns = [c.split(" ")[0] for c in RAW_DDL[name].split(", ")]
        kept = {s for _, s in expected[name]}
        assert {tuple(r) for r in read_raw(spark, scratch, name).collect()} == {tuple(r[c] for c in columns) for r in raw[name] if r["seq"] in kept}


def test_a_long_child_listing_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    ask = by_calls(lambda path, page, size: {"items": [], "total_pages": 400}, parallelism=8)
    listing = spark.createDataFrame([("messages", 1)], "resource string, parent_id bigint")
    tasks = {}

    def noted(requests):
        answers = ask(requests).withColumn("task", F.spark_partition_id())
        tasks.update({r["task"]: r["count"] for r in answers.groupBy("task").count().collect()})
        return answers.drop("task")

    assert all_pages(listing, noted).count() == 400
    assert len(tasks) == 8 and max(tasks.values()) < 100


def test_landed_pages_and_their_ends(spark):
    page = lambda ids, **more: json.dumps({"items": [{"id": i} for i in ids], **more})
    landed = spark.createDataFrame([
        ("users", None, 1, page([1, 2], total=5)), ("users", None, 2, page([3, 4])), ("users", None, 3, page([5])),
        ("chats", None, 1, page([1], total_pages=2)), ("messages", 7, 1, page([1]))] + [
        ("messages", 7, n, page([n] if n < 6 else [])) for n in range(2, 8)], "resource string, parent_id bigint, page int, value string")
    asked = lambda *rows: spark.createDataFrame(rows, "resource string, parent_id bigint")
    sizes = lambda *rows: sorted((r.resource, r.page) for r in all_pages(asked(*rows), by_landing(landed)).collect())
    assert sizes(("users", None), ("members", 3)) == [("members", 1), ("users", 1), ("users", 2), ("users", 3)]
    assert [p for _, p in sizes(("messages", 7))] == [1, 2, 3, 4, 5, 6, 7]
    with pytest.raises(PySparkException, match="no page chats 2"):
        sizes(("chats", None))


def test_only_the_resources_asked_for_are_read(spark, scratch):
    rows = [(name, None, page, '{"items": []}') for name in ("users", "chats") for page in (1, 2)]
    spark.createDataFrame(rows, "resource string, parent_id bigint, page int, value string").write.parquet(f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    requests = spark.createDataFrame([("users", None, 1)], "resource string, parent_id bigint, page int")
    plan = by_landing(landed)(requests)._jdf.queryExecution().optimizedPlan().toString()
    assert "= users)" in plan and "= 1)" in plan
