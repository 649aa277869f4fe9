"""Appends write only new rows, share what is there, and continue its ids."""

from tertulia.plans import jobs
from tertulia.sources.tables import read_raw
from tertulia.sources.warehouse import append_rows, copy_table, read_table


def test_posting_twice_gives_new_ids_and_writes_new_rows(spark, small, scratch):
    wh = jobs.warehouse_for(spark, small)
    copy_table(spark, wh.root, scratch, "fact_messages")
    before = read_table(spark, scratch, "fact_messages").count()
    assert before == wh.messages.count()
    requests = read_raw(spark, small, "messages").select("seq", "chat_id", "sender_id", "body", "reply_to_id")
    ids = []
    for _ in range(2):
        ids += [r.message_id for r in jobs.append_messages(spark, small, requests, scratch).collect() if r.message_id]
    assert len(set(ids)) == len(ids) > 0
    assert read_table(spark, scratch, "fact_messages").count() == before + len(ids)
    assert spark.read.parquet(f"{scratch}/fact_messages/data").count() == len(ids)


def test_dimension_appends_add_up(spark, small, scratch):
    users = jobs.warehouse_for(spark, small).users
    append_rows(users.where("user_id % 2 = 0"), scratch, "dim_users")
    append_rows(users.where("user_id % 2 = 1"), scratch, "dim_users")
    assert sorted(map(tuple, read_table(spark, scratch, "dim_users").collect())) == sorted(map(tuple, users.collect()))
    outcomes = jobs.register_users(spark, small, scratch)
    again = jobs.register_users(spark, small, scratch)
    assert not [r for r in again.collect() if r.outcome == "created"]
    assert outcomes.where("outcome = 'created'").count() == read_table(spark, scratch, "dim_users").count() - users.count()
