"""Upsert semantics: last row wins for updated columns, first row for frozen ones, idempotence."""

from datetime import date

from helpers import as_rows, utc
from tertulia.operators import cleanse as C
from tertulia.operators.merge import upsert_messages, upsert_users
from tertulia.schemas import RAW_DDL
from tertulia.sources.warehouse import read_table

NOW = utc(2024, 2, 3, 12)


def messages(spark, rows):
    return C.clean_messages(spark.createDataFrame(rows, RAW_DDL["messages"]), NOW)


def test_owner_is_frozen_unless_overwritten(spark):
    batch = messages(spark, [(9, 1, 5, "a", "2024-01-01T10:00:00", None, None, 1),
                             (9, 2, 6, "b", "2024-01-01T10:00:00", None, None, 2)])
    frozen = upsert_messages(None, batch).first()
    assert (frozen.chat_id, frozen.sender_id, frozen.body) == (1, 5, "b")
    moved = upsert_messages(None, batch, overwrite_owner=True).first()
    assert (moved.chat_id, moved.sender_id, moved.body) == (2, 6, "b")


def test_upsert_twice_equals_once_and_split_equals_whole(spark, small):
    from tertulia.sources.tables import read_raw

    batch = C.clean_users(read_raw(spark, small, "users"))
    once = upsert_users(None, batch)
    twice = upsert_users(once, batch)
    assert as_rows(once.collect()) == as_rows(twice.collect())
    cut = batch.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq) AS s").first()[0]
    split = upsert_users(upsert_users(None, batch.filter(f"seq <= {cut}")), batch.filter(f"seq > {cut}"))
    assert as_rows(once.collect()) == as_rows(split.collect())


def test_null_overwrites_stored_value(spark):
    rows = [(1, "h", "Name", "2024-01-01T00:00:00", 1)]
    first = upsert_users(None, C.clean_users(spark.createDataFrame(rows, RAW_DDL["users"]), NOW))
    later = C.clean_users(spark.createDataFrame([(1, "h", None, "2024-01-02T00:00:00", 2)], RAW_DDL["users"]), NOW)
    r = upsert_users(first, later).first()
    assert r.display_name == "" and r.created_at.replace(tzinfo=None) == utc(2024, 1, 2).replace(tzinfo=None)


def test_full_load_twice_gives_same_counts(spark, small, scratch):
    from tertulia.plans.warehouse import full_load
    from tertulia.sources.tables import read_raw_tables

    raw = read_raw_tables(spark, small, ["users", "chats", "members", "messages", "reactions", "bookings",
                                         "booking_events"])
    first = full_load(spark, raw, f"{scratch}/wh")
    rows_first = {t: as_rows(df.collect()) for t, df in first.tables.items()}
    second = full_load(spark, raw, f"{scratch}/wh")
    assert first.load_counts == second.load_counts
    from tertulia.operators.bookings import max_id

    for table, key in (("dim_users", "user_id"), ("fact_messages", "message_id"), ("fact_bookings", "booking_id")):
        assert second.max_keys[table] == max_id(second[table], key)
    assert {t: as_rows(df.collect()) for t, df in second.tables.items()} == rows_first


def test_rows_are_dealt_out_before_they_are_sorted(spark):
    batch = spark.createDataFrame([(0, 1, "a", "A", None)], "seq long, user_id long, handle string, display_name string, created_at timestamp")
    plan = upsert_users(None, batch)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("SortAggregate") < plan.index("Exchange")
