"""Application-table operators against brute-force replays on rows written for the tests."""

import random

from tertulia.operators import operations as O

KEY = "message_id bigint, user_id bigint, emoji string"


def replay(initial, known, changes):
    present = set(initial)
    out = {}
    for seq, m, u, e, op in sorted(changes):
        k = (m, u, e)
        if op == "add":
            if m not in known:
                out[seq] = ("message_not_found", k in present)
            elif k in present:
                out[seq] = ("conflict", True)
            else:
                present.add(k)
                out[seq] = ("added", True)
        elif op == "remove":
            out[seq] = ("removed", False) if k in present else ("not_found", False)
            present.discard(k)
        else:
            out[seq] = ("invalid", k in present)
    return out


def test_reaction_changes_match_replay(spark):
    rng = random.Random(7)
    initial = {(1, 1, "a"), (2, 1, "b")}
    known = {1, 2, 3}
    changes = [(s, rng.choice([1, 2, 3, 4]), rng.choice([1, 2]), rng.choice(["a", "b"]),
                rng.choice(["add", "remove", None, "ADD"])) for s in range(300)]
    reactions = spark.createDataFrame(sorted(initial), KEY)
    messages = spark.createDataFrame([(m,) for m in known], "message_id bigint")
    ch = spark.createDataFrame(changes, f"seq bigint, {KEY}, op string")
    got = {r.seq: (r.outcome, r.present_after) for r in O.apply_reaction_changes(reactions, messages, ch).collect()}
    assert got == replay(initial, known, changes)


def test_toggles_flip_by_parity(spark):
    reactions = spark.createDataFrame([(1, 1, "a")], KEY)
    messages = spark.createDataFrame([(1,)], "message_id bigint")
    clicks = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (9, 1, "a")], KEY)
    got = sorted(tuple(r) for r in O.toggle_reactions(reactions, messages, clicks).collect())
    assert got == [(1, 1, "a", 3, False), (1, 2, "a", 1, True)]


def test_dm_label_is_latest_other_member(spark):
    from datetime import datetime

    chats = spark.createDataFrame([(1, "dm", None), (2, "group", "")], "chat_id bigint, type string, title string")
    members = spark.createDataFrame(
        [(1, 1, datetime(2024, 1, 1)), (1, 2, datetime(2024, 1, 2)), (1, 3, datetime(2024, 1, 2)), (2, 1, datetime(2024, 1, 1))],
        "chat_id bigint, user_id bigint, joined_at timestamp")
    users = spark.createDataFrame([(1, "Ana"), (2, "Bo"), (3, "")], "user_id bigint, display_name string")
    got = sorted(tuple(r) for r in O.chat_labels(chats, members, users).collect())
    # (viewer, chat, label): user 3 is the latest other member for viewers 1 and 2, and has no name.
    assert got == [(1, 1, "unknown user"), (1, 2, "untitled group"), (2, 1, "unknown user"), (3, 1, "Bo")]


def test_sign_ups_in_order(spark):
    users = spark.createDataFrame([(5, "ana")], "user_id bigint, handle string")
    reqs = spark.createDataFrame([(1, "bo", "B"), (2, "ana", "A"), (3, "bo", "B2"), (4, "", ""), (5, "Ana", "X")],
                                 "seq bigint, handle string, display_name string")
    outcomes, created = O.register_users(users, reqs)
    got = sorted(tuple(r) for r in outcomes.collect())
    assert got == [(1, "bo", 6, "created"), (2, "ana", 5, "conflict"), (3, "bo", 6, "conflict"),
                   (4, "", None, "rejected"), (5, "Ana", 7, "created")]
    assert sorted((r.user_id, r.handle, r.display_name) for r in created.collect()) == [(6, "bo", "B"), (7, "Ana", "X")]


def test_search_is_case_insensitive_without_accent_folding(spark):
    users = spark.createDataFrame([(1, "LOla", ""), (2, "x", "ló x"), (3, "ka", "")],
                                  "user_id bigint, handle string, display_name string")
    got = sorted(tuple(r) for r in O.search_users(users, searcher=3, queries=["lo", "ló ", "  ", "KA"]).collect())
    assert got == [("lo", 1), ("ló ", 2)]


def test_reaction_changes_on_one_hot_key_match_replay(spark):
    # One key gets every request, so its run is split across all range partitions.
    rng = random.Random(11)
    changes = [(s, 1, 1, "a", rng.choice(["add", "remove", "add", None])) for s in range(2000)]
    reactions = spark.createDataFrame([], KEY)
    messages = spark.createDataFrame([(1,)], "message_id bigint")
    ch = spark.createDataFrame(changes, f"seq bigint, {KEY}, op string").repartition(8)
    got = {r.seq: (r.outcome, r.present_after) for r in O.apply_reaction_changes(reactions, messages, ch).collect()}
    assert got == replay(set(), {1}, changes)
