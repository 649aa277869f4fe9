"""Paged readers over landed envelopes (the pages are made up for the tests)."""

import json
import os

from tertulia.sources.pages import decode_pages, read_paged

FETCH = "tertulia.sources.pages:fetch_landed_page"


def land(folder, pages):
    for n, env in pages.items():
        os.makedirs(f"{folder}/page={n}", exist_ok=True)
        with open(f"{folder}/page={n}/part-00000.txt", "w", encoding="utf-8") as fh:
            fh.write(json.dumps(env) + "\n")


def user(i):
    return {"id": i, "handle": f"h{i}", "display_name": None, "created_at": "2024-01-01T00:00:00"}


def test_read_paged_and_decode_agree(spark, scratch):
    folder = f"{scratch}/users"
    land(folder, {1: {"items": [user(1), user(2)], "total": 5, "page": 1, "page_size": 2, "total_pages": 3},
                  2: {"items": [user(3), user(4)], "total": 5, "page": 2, "page_size": 2, "total_pages": 3},
                  3: {"items": [user(5)], "total": 5, "page": 3, "page_size": 2, "total_pages": 3}})
    rows = read_paged(spark, folder, FETCH, entity="users", page_size=2, pages_per_partition=2).collect()
    assert sorted((r.seq, r.id) for r in rows) == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]
    decoded = decode_pages(spark.read.text(folder), "users", page_size=2).collect()
    assert sorted((r.seq, r.id, r.handle) for r in decoded) == sorted((r.seq, r.id, r.handle) for r in rows)


def test_short_and_empty_pages_lose_nothing(spark, scratch):
    capped = [[1, 2], [], [3, 4], [5]]  # a service that gives two rows a page, however many are asked for
    land(f"{scratch}/capped", {n: {"items": [user(i) for i in ids], "total_pages": 4} for n, ids in enumerate(capped, 1)})
    whole = read_paged(spark, f"{scratch}/capped", FETCH, entity="users", page_size=3, pages_per_partition=4)
    assert sorted(r.id for r in whole.collect()) == [1, 2, 3, 4, 5]


def test_a_listing_without_totals_is_read_to_its_empty_page(spark, scratch):
    land(f"{scratch}/open", {n: {"items": [user(n)]} for n in (1, 2, 3)})
    assert sorted(r.id for r in read_paged(spark, f"{scratch}/open", FETCH, entity="users", page_size=1).collect()) == [1, 2, 3]
