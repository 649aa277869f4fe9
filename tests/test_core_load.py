"""The load that accepts no invalid message."""

import os

import pytest

from tertulia.operators.cleanse import InvalidMessageError, invalid_message_rule
from tertulia.plans import jobs
from tertulia.session import scratch_path
from tertulia.sources.tables import read_raw_tables


def test_an_invalid_message_stops_the_load_before_it_writes(spark, small, scratch):
    messages = read_raw_tables(spark, small)["messages"]
    first = messages.where(invalid_message_rule().isNotNull()).agg({"seq": "min"}).first()[0]
    with pytest.raises(InvalidMessageError, match=f"seq {first}:"):
        jobs.core_load(spark, small, warehouse_dir=f"{scratch}/warehouse")
    assert not os.path.exists(f"{scratch}/warehouse")


def test_valid_messages_load(spark, small):
    clean, raw = scratch_path(spark, "clean"), read_raw_tables(spark, small)
    raw["messages"] = raw["messages"].where(invalid_message_rule().isNull())
    for name, table in raw.items():
        table.write.parquet(f"{clean}/{name}.parquet")
    loaded = {r.entity: r.rows_loaded for r in jobs.core_load(spark, clean).collect()}
    assert list(loaded) == ["users", "chats", "members", "messages"]
    known = raw["chats"].select(raw["chats"].id.alias("chat_id")).where("chat_id != 0")
    # the report counts the rows received for the messages that are kept, repeats included
    assert 0 < loaded["messages"] <= raw["messages"].join(known, "chat_id", "left_semi").count()


def test_each_broken_rule_is_named(spark):
    good = "2024-01-01T10:00:00Z"
    rows = [(1, 7, 3, "hi", good, None), (2, 7, 3, "", good, good), (3, 7, 3, None, good, None), (4, 7, 3, "hi", good, "soon"),
            (5, 7, 3, "hi", good, ""), (6, 0, 3, "hi", good, None), (7, 7, None, "hi", good, None), (8, 7, 3, "hi", None, None)]
    raw = spark.createDataFrame(rows, "seq long, id long, chat_id long, body string, created_at string, edited_at string")
    assert [r[0] for r in raw.orderBy("seq").select(invalid_message_rule()).collect()] == [
        None, None, "missing body", "invalid edited_at", "invalid edited_at", "missing id", "missing chat_id", "invalid created_at"]
