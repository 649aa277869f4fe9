"""Cleansing rules on hand-written raw rows (all rows are made up for the tests)."""

from datetime import date

from helpers import utc
from tertulia.operators import cleanse as C
from tertulia.schemas import RAW_DDL

NOW = utc(2024, 2, 3, 12)


def frame(spark, entity, rows):
    return spark.createDataFrame(rows, RAW_DDL[entity])


def test_time_text_forms(spark):
    rows = [("2024-01-01T23:30:00-06:00",), ("2024-01-05 10:22:33",), ("2024-01-05T10:22:33.123Z",),
            ("2024-02-30T10:00:00",), ("N/A",), ("31/12/2023 10:00",), ("",), (None,), ("2024-01-01T24:00:00",),
            ("2024-01-05T10:22:33+05:30",)]
    df = spark.createDataFrame(rows, "t string")
    p = C.parse_time(df["t"])
    got = df.select(p.state, p.instant, p.wall_day, p.wall_hour).collect()
    assert (got[0][0], got[0][2], got[0][3]) == ("ok", date(2024, 1, 1), 23)
    assert got[0][1].replace(tzinfo=None) == utc(2024, 1, 2, 5, 30).replace(tzinfo=None)
    assert [r[0] for r in got] == ["ok", "ok", "ok", "bad", "bad", "bad", "missing", "missing", "bad", "ok"]
    assert got[2][1].microsecond == 123000
    assert got[9][1].replace(tzinfo=None) == utc(2024, 1, 5, 4, 52, 33).replace(tzinfo=None)
    assert got[9][3] == 10


def test_users_drop_missing_ids_and_strip_names(spark):
    raw = frame(spark, "users", [
        (0, "a", "A", "2024-01-01T00:00:00", 1),
        (None, "b", "B", "2024-01-01T00:00:00", 2),
        (5, "\t ana  ", None, "garbage", 3),
    ])
    rows = C.clean_users(raw, NOW).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.user_id, r.handle, r.display_name) == (5, "ana", "")
    assert r.created_at.replace(tzinfo=None) == NOW.replace(tzinfo=None)


def test_members_default_role(spark):
    raw = frame(spark, "members", [(1, 2, "", "2024-01-01T00:00:00", 1), (1, 3, None, None, 2),
                                   (1, 4, "Member ", "2024-01-01T00:00:00", 3), (0, 4, "admin", None, 4)])
    roles = sorted((r.user_id, r.role) for r in C.clean_members(raw, NOW).collect())
    assert roles == [(2, "member"), (3, "member"), (4, "Member ")]


def test_messages_required_time_body_and_length(spark):
    raw = frame(spark, "messages", [
        (1, 1, 1, None, None, None, None, 1),
        (2, 1, 1, "x", "garbage", "N/A", None, 2),
        (3, 1, None, "❤️", "2024-01-01T23:30:00-06:00", "", None, 3),
        (4, 1, 0, "hi", "", None, None, 4),
    ])
    rows = {r.message_id: r for r in C.clean_messages(raw, NOW).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].created_at.replace(tzinfo=None) == NOW.replace(tzinfo=None)
    assert (rows[2].created_day, rows[2].created_hour, rows[2].edited_at) == (date(2024, 2, 3), 12, None)
    assert rows[3].message_length == 2
    assert (rows[3].created_day, rows[3].created_hour) == (date(2024, 1, 1), 23)


def test_null_body_has_length_zero(spark):
    raw = frame(spark, "messages", [(7, 1, 1, None, "2024-01-01T00:00:00", None, None, 1)])
    r = C.clean_messages(raw, NOW).first()
    assert (r.body, r.message_length) == ("", 0)


def test_reactions_strip_emoji_and_need_known_message(spark):
    msgs = spark.createDataFrame([(10, 7)], "message_id bigint, chat_id bigint")
    raw = frame(spark, "reactions", [(10, 1, "  ", None, 1), (10, 1, " \U0001F44D ", None, 2),
                                     (11, 1, "x", None, 3), (10, 0, "x", None, 4), (10, 2, None, None, 5)])
    rows = C.clean_reactions(raw, msgs, NOW).collect()
    assert [(r.message_id, r.chat_id, r.emoji) for r in rows] == [(10, 7, "\U0001F44D")]


def test_bookings_empty_status_dropped(spark):
    raw = frame(spark, "bookings", [(1, 1, 1, None, "room", None, "", "2024-01-01T00:00:00", 1),
                                    (2, 1, 1, None, None, "bad", "confirmed", "2024-01-01T00:00:00", 2)])
    rows = C.clean_bookings(raw, NOW).collect()
    assert [(r.booking_id, r.status, r.booking_date) for r in rows] == [(2, "confirmed", None)]


def test_reject_report_counts_add_up(spark, small):
    from tertulia.operators.merge import upsert_messages
    from tertulia.sources.tables import read_raw_tables

    raw = read_raw_tables(spark, small, ["users", "chats", "members", "messages", "reactions", "bookings",
                                         "booking_events"])
    report = C.reject_report(raw, upsert_messages(None, C.clean_messages(raw["messages"])))
    totals = {}
    for r in report.filter("severity != 'warn'").collect():
        totals[r.entity] = totals.get(r.entity, 0) + r.rows
    for entity, df in raw.items():
        assert totals[entity] == df.count()
