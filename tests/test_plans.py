"""Physical plans: cut-offs reach the scan, no cartesian products, no Python in report plans."""

import pytest

from tertulia.operators import reports as R
from tertulia.plans.warehouse import full_load, read_warehouse
from tertulia.sources.tables import read_raw_tables


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh"))
    raw = read_raw_tables(spark, small, ["users", "chats", "members", "messages", "reactions", "bookings",
                                         "booking_events"])
    full_load(spark, raw, root)
    return read_warehouse(spark, root)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_cutoff_prunes_partitions(stored):
    text = plan(R.messages_by_day(stored.messages))
    assert "PartitionFilters: [isnotnull(created_day" in text and "2024-01-04" in text


def test_scan_reads_only_needed_columns(stored):
    text = plan(R.message_length_stats(stored.messages))
    assert "ReadSchema: struct<message_length:int>" in text


@pytest.mark.parametrize("name", ["top_users", "engagement_score", "warehouse_gap_counts", "dm_vs_group",
                                  "weekly_comparison", "chat_participation"])
def test_no_cartesian_or_python(stored, name):
    wh = stored
    args = {
        "top_users": (wh.users, wh.messages, wh.reactions),
        "engagement_score": (wh.users, wh.messages, wh.reactions, wh.bookings),
        "warehouse_gap_counts": (wh.chats, wh.users, wh.messages, wh.reactions),
        "dm_vs_group": (wh.chats, wh.messages, wh.members),
        "weekly_comparison": (wh.messages, wh.reactions, wh.bookings),
        "chat_participation": (wh.chats, wh.members, wh.messages),
    }[name]
    text = plan(getattr(R, name)(*args))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_per_chat_top_n_is_cut_before_the_shuffle(stored):
    from tertulia.operators import operations as O

    assert "WindowGroupLimit" in plan(O.chat_timeline(stored.messages, stored.reactions))
