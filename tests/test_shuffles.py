"""Checks of ids against large tables must not send whole rows through a shuffle."""

import pytest
from pyspark.sql import functions as F

from tertulia.operators import integrity
from tertulia.operators.operations import append_messages
from tertulia.plans import warehouse
from tertulia.session import keep_table, scratch_path
from tertulia.sources.tables import read_raw_tables


@pytest.fixture()
def parents_too_large_to_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "16k")
    yield
    spark.conf.set(name, before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def kept_plans(monkeypatch):
    """Plans of the tables written out on the way, by label."""
    plans = {}

    def keep(df, label):
        plans.setdefault(label, []).append(plan_of(df))
        return keep_table(df, label)

    monkeypatch.setattr(warehouse, "keep_table", keep)
    monkeypatch.setattr(integrity, "keep_table", keep)
    return plans


def test_requests_are_checked_without_shuffling_their_texts(spark, parents_too_large_to_broadcast):
    ids = keep_table(spark.range(1, 50_001), "ids")
    requests = keep_table(spark.createDataFrame(  # requests made up for the test
        [(0, 1, 1, "a", None), (1, 60_000, 1, "b", None), (2, 1, None, "c", None), (3, 1, 2, "d", 60_000), (4, 2, 3, "e", 7)],
        "seq bigint, chat_id bigint, sender_id bigint, body string, reply_to_id bigint"), "requests")
    out = append_messages(ids.select(F.col("id").alias("chat_id")), ids.select(F.col("id").alias("user_id")),
                          ids.select(F.col("id").alias("message_id")), requests, last_message_id=50_000)
    assert "SortMergeJoin" not in plan_of(out)
    assert [tuple(r) for r in out.orderBy("seq").select("outcome", "message_id").collect()] == [
        ("created", 50_001), ("chat_not_found", None), ("sender_not_found", None), ("reply_not_found", None), ("created", 50_002)]


def test_load_moves_messages_by_their_key_alone(spark, small, kept_plans, parents_too_large_to_broadcast):
    raw = read_raw_tables(spark, small)
    # users made up for the test: too many to broadcast
    more = spark.range(10**6, 10**6 + 50_000).select(
        "id", F.lit("h").alias("handle"), F.lit("n").alias("display_name"), F.lit(None).cast("string").alias("created_at"),
        F.col("id").alias("seq"))
    raw["users"] = raw["users"].unionByName(more)
    warehouse.full_load(spark, raw, scratch_path(spark, "warehouse"))
    messages = [p for p in kept_plans["merged"] if "sender_id" in p]
    assert len(messages) == 1 and "SortMergeJoin" not in messages[0]


def test_deleting_listed_users_does_not_shuffle_the_tables(spark, kept_plans, parents_too_large_to_broadcast):
    def empty(name):
        return spark.createDataFrame([], warehouse.read_table(spark, scratch_path(spark, "none"), name).schema)

    changes = integrity.cascade_delete({name: empty(name) for name in warehouse.LOAD_ORDER}, [1], [2])
    assert changes["fact_messages"].isEmpty()
    assert all("SortMergeJoin" not in plan for plan in kept_plans["deleted"][:4])
