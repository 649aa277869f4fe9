"""Report edge cases on small warehouse tables written for the tests."""

from datetime import date, datetime

import pytest

from tertulia.functions.numeric import half_up
from tertulia.operators import reports as R

MSG = ("message_id bigint, chat_id bigint, sender_id bigint, body string, message_length int, created_at timestamp, "
       "edited_at timestamp, reply_to_id bigint, created_day date, created_hour int")


def msgs(spark, rows):
    full = [(m, c, s, "x", 1, t or datetime(2024, 1, 10), None, r, date(2024, 1, 10), 0) for m, c, s, t, r in rows]
    return spark.createDataFrame(full, MSG)


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (-1, 8), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(half_up(df.a, df.b)).collect()]
    assert got == [1.01, 0.33, 0.67, -0.13, None]


def test_user_message_bands(spark):
    counts = {1: 0, 2: 10, 3: 11, 4: 500, 5: 501}
    users = spark.createDataFrame([(u, f"u{u}", "", datetime(2024, 1, 1)) for u in counts],
                                  "user_id bigint, handle string, display_name string, created_at timestamp")
    rows, mid = [], 0
    for u, n in counts.items():
        for _ in range(n):
            mid += 1
            rows.append((mid, 1, u, None, None))
    got = [tuple(r) for r in R.users_by_message_bucket(users, msgs(spark, rows)).collect()]
    assert got == [("0", 1), ("1-10", 1), ("11-50", 1), ("101-500", 1), ("500+", 1)]


def test_messages_per_chat_type_ignores_empty_chats(spark):
    chats = spark.createDataFrame([(1, "group"), (2, "group"), (3, "group"), (4, "dm")], "chat_id bigint, type string")
    m = msgs(spark, [(1, 2, 1, None, None), (2, 2, 1, None, None)] + [(i, 3, 1, None, None) for i in range(3, 7)])
    got = {r.type: (r.avg_messages, r.max_messages, r.min_messages) for r in R.messages_per_chat_type(chats, m).collect()}
    assert got == {"group": (3.0, 4, 2), "dm": (None, None, None)}


def test_chat_participation_inflated_and_corrected(spark):
    chats = spark.createDataFrame([(1, "t", "group")], "chat_id bigint, title string, type string")
    members = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "chat_id bigint, user_id bigint")
    m = msgs(spark, [(1, 1, 1, None, None), (2, 1, 1, None, None), (3, 1, 2, None, None), (4, 1, 2, None, None)])
    row = R.chat_participation(chats, members, m).first()
    assert (row.messages, row.participation_pct, row.messages_per_member) == (12, 66.67, 4.0)
    row = R.chat_participation(chats, members, m, corrected=True).first()
    assert (row.messages, row.messages_per_member) == (4, 1.33)


def test_reply_delays_keep_negative_and_exclude_seven_days(spark):
    t0 = datetime(2024, 1, 10, 12)
    m = msgs(spark, [(1, 1, 1, t0, None), (2, 1, 2, datetime(2024, 1, 10, 11, 59), 1),
                     (3, 1, 2, datetime(2024, 1, 17, 12), 1)])
    users = spark.createDataFrame([(1, "a"), (2, "b")], "user_id bigint, handle string")
    got = [(r.reply_id, r.minutes, r.sender, r.replier) for r in R.fastest_replies(m, users).collect()]
    assert got == [(2, -1.0, "a", "b")]
    avg = R.avg_reply_time(m).first()
    assert (avg.avg_minutes, avg.avg_hours) == (-1.0, -0.02)


def test_gap_counts_are_true_counts(spark):
    chats = spark.createDataFrame([(1,), (2,)], "chat_id bigint")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    m = msgs(spark, [(1, 1, 1, None, None), (2, 9, 0, None, None), (3, 1, None, None, None)])
    reactions = spark.createDataFrame([(1, 2), (99, 2)], "message_id bigint, user_id bigint")
    r = R.warehouse_gap_counts(chats, users, m, reactions).first()
    assert (r.empty_chats, r.inactive_users, r.orphan_chat, r.orphan_sender, r.orphan_reaction) == (1, 1, 1, 1, 1)


@pytest.fixture(scope="module")
def service(spark):
    """A made-up service: a busy group, a direct chat, an empty group; one user does nothing."""
    body = {1: "hello", 2: "é" * 90, 3: "hi", 4: "x" * 120, 5: "sys", 6: ""}
    rows = [(1, 1, 1, 10), (2, 1, 2, 30), (3, 1, 1, 30), (4, 2, 2, 30), (5, 1, None, 2), (6, 2, 1, 27)]
    frame = spark.createDataFrame
    return {
        "users": frame([(1, "ana", "Ana"), (2, "bo", ""), (3, "cy", "Cy"), (4, "di", "Di")], "user_id bigint, handle string, display_name string"),
        "chats": frame([(1, "group", "G"), (2, "dm", None), (3, "group", "")], "chat_id bigint, type string, title string"),
        "members": frame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)], "chat_id bigint, user_id bigint"),
        "messages": frame([(m, c, s, body[m], len(body[m]), datetime(2024, 1, d), None, None, date(2024, 1, d), 0) for m, c, s, d in rows], MSG),
        "reactions": frame([(1, 2, "a"), (1, 3, "a"), (1, 2, "b"), (4, 1, "a"), (5, 1, "c")], "message_id bigint, user_id bigint, emoji string"),
        "bookings": frame([(1, 1, "CONFIRMED"), (2, 1, "PENDING"), (3, 2, "confirmed"), (4, 9, "PENDING")],
                          "booking_id bigint, user_id bigint, status string"),
    }


LAST = datetime(2024, 1, 30)


@pytest.mark.parametrize("report, tables, expected", [
    (R.top_users, "users messages reactions",
     [(1, "ana", "Ana", 3, 2, 2), (2, "bo", "", 2, 2, 1), (3, "cy", "Cy", 0, 0, 1), (4, "di", "Di", 0, 0, 0)]),
    (R.users_by_message_bucket, "users messages", [("0", 2), ("1-10", 2)]),
    (R.top_bookers, "users bookings", [(1, "ana", "Ana", 2, 1, 1), (2, "bo", "", 1, 0, 0)]),
    (R.engagement_score, "users messages reactions bookings",
     [(1, "ana", "Ana", 3, 2, 2, 2, 14.0), (2, "bo", "", 2, 1, 2, 1, 9.5), (3, "cy", "Cy", 0, 1, 0, 0, 0.5)]),
    (R.top_chats, "chats messages reactions",
     [(1, "group", "G", 4, 2, 2, LAST), (2, "dm", None, 2, 2, 1, LAST), (3, "group", "", 0, 0, 0, None)]),
    (R.dm_vs_group, "chats messages members", [("dm", 1, 2, 2, 2.0, 1.0), ("group", 2, 4, 3, 2.0, 1.33)]),
    (R.most_reacted_messages, "messages reactions chats users",
     [(1, 1, "G", "ana", "hello", 2, 3, 2), (4, 2, None, "bo", "x" * 80, 1, 1, 1), (5, 1, "G", None, "sys", 1, 1, 1)]),
    (R.daily_messages_reactions, "messages reactions",
     [(date(2024, 1, 10), 1, 1, 3), (date(2024, 1, 27), 1, 0, 0), (date(2024, 1, 30), 3, 1, 1)]),
    (R.reaction_rate, "messages reactions", [(6, 3, 50.0, 0.83)]),
    (R.longest_messages, "messages chats users",
     [(4, 2, None, "bo", 120, "x" * 100), (2, 1, "G", "bo", 90, "é" * 90), (1, 1, "G", "ana", 5, "hello"), (5, 1, "G", None, 3, "sys"),
      (3, 1, "G", "ana", 2, "hi"), (6, 2, None, "ana", 0, "")]),
    (R.chats_by_size_bucket, "chats messages", [("0", 1), ("1-50", 2)]),
    (R.messages_per_chat_type, "chats messages", [("dm", 2.0, 2, 2), ("group", 4.0, 4, 4)]),
    (R.recently_active_chats, "chats messages", [(1, "G", "group", 2, LAST, 2), (2, None, "dm", 2, LAST, 2)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_of_a_small_service(service, report, tables, expected):
    got = [tuple(r) for r in report(*[service[t] for t in tables.split()]).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
