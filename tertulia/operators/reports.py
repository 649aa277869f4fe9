"""Activity, engagement, booking and data-quality reports over the warehouse.

Conventions shared by every report:

* Percentages ``100*a/b``, ratios and averages are rounded half-up to two
  places with exact integer arithmetic; a zero divisor gives NULL.
* "Last N days" keeps ``day >= date(as_of) - N`` with no upper bound. The
  cut-off is a literal date, so it prunes ``created_day`` partitions at the scan.
* Days, hours and bands without rows are absent, never zero.
* Top-k lists break ties by the row's key ascending, and take the top-k
  before joining in display columns, so decorating joins touch k rows only.
* Facts are aggregated to the join key *before* they meet another table
  ("pre-aggregation"), which gives the numbers a join-then-count-distinct
  query would give without multiplying fact rows by each other.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tertulia import DEFAULT_AS_OF
from tertulia.functions.numeric import half_up, pct, ratio
from tertulia.functions.timeparse import utc_date, utc_hour

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_SEVEN_DAYS_MICROS = 7 * 24 * _MICROS_PER_HOUR

# Message-count bands of users, of chats, and message-length bands:
# (label, lowest count in the band); each band ends where the next begins.
USER_MESSAGE_BANDS = (("0", 0), ("1-10", 1), ("11-50", 11), ("51-100", 51), ("101-500", 101), ("500+", 501))
CHAT_SIZE_BANDS = (("0", 0), ("1-50", 1), ("51-200", 51), ("201-500", 201), ("501-1000", 501), ("1000+", 1001))
LENGTH_BANDS = (("0", 0), ("1-50", 1), ("51-100", 51), ("101-200", 101), ("201-500", 201), ("500+", 501))


def as_of_date(as_of: datetime) -> date:
    return as_of.astimezone(timezone.utc).date()


def cutoff(as_of: datetime, days: int) -> date:
    """``date(as_of) - days``: the first day kept by a "last N days" report."""
    return as_of_date(as_of) - timedelta(days=days)


def band(value: Column, bands) -> tuple[Column, Column]:
    """Label and lower bound of the band a count falls in."""
    label = None
    low = None
    for name, lo in reversed(bands):
        cond = value >= lo
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        low = F.when(cond, F.lit(lo)) if low is None else low.when(cond, F.lit(lo))
    return label, low


def _band_order(bands) -> Column:
    """Sort key giving each band label its lower bound."""
    expr = None
    for name, lo in bands:
        cond = F.col("bucket") == name
        expr = F.when(cond, F.lit(lo)) if expr is None else expr.when(cond, F.lit(lo))
    return expr


def one_row(**values: DataFrame) -> DataFrame:
    """Fold single-value aggregates into one row without joining them.

    Each argument is a one-row, one-column DataFrame; they are stacked as
    ``(name, value)`` rows and pivoted back with a grouped ``max``.
    """
    parts = [
        df.select(F.lit(name).alias("_name"), F.col(df.columns[0]).cast("long").alias("_value"))
        for name, df in values.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in values]
    )


def _count(df: DataFrame, alias: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def _messages_per_chat(messages: DataFrame) -> DataFrame:
    return messages.groupBy("chat_id").agg(F.count(F.lit(1)).alias("n"))


def _reactions_per_message(reactions: DataFrame) -> DataFrame:
    return reactions.groupBy("message_id").agg(F.count(F.lit(1)).alias("reactions"))


def _sent_per_user(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("sender_id").isNotNull()).groupBy(F.col("sender_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("chat_id").alias("chats")
    )


def _reacted_per_user(reactions: DataFrame) -> DataFrame:
    return reactions.groupBy("user_id").agg(F.countDistinct("message_id").alias("messages_reacted_to"))


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


# --- totals and averages ---------------------------------------------------------------


def entity_totals(users: DataFrame, chats: DataFrame, messages: DataFrame, reactions: DataFrame,
                  bookings: DataFrame) -> DataFrame:
    """Row counts of the user, chat, message, reaction and booking tables."""
    parts = [
        _count(df, "total").select(F.lit(name).alias("entity"), F.col("total").cast("long"))
        for name, df in (("users", users), ("chats", chats), ("messages", messages),
                         ("reactions", reactions), ("bookings", bookings))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def avg_messages_per_chat(messages: DataFrame) -> DataFrame:
    """Mean message count over chats that have at least one message."""
    per_chat = _messages_per_chat(messages)
    return per_chat.agg(ratio(F.sum("n"), F.count(F.lit(1))).alias("avg_messages"))


# --- time series -------------------------------------------------------------------------


def messages_by_day(messages: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return (
        messages.filter(F.col("created_day") >= F.lit(cutoff(as_of, days)))
        .groupBy(F.col("created_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .orderBy("day")
    )


def messages_by_hour(messages: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return (
        messages.filter(F.col("created_day") >= F.lit(cutoff(as_of, days)))
        .groupBy(F.col("created_hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .orderBy("hour")
    )


def user_growth(users: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Daily sign-ups with a running total that starts at the window.

    The running sum runs over the per-day aggregate, at most one row per
    day, so its single ordered window stays small at any data size.
    """
    daily = (
        users.select(utc_date(F.col("created_at")).alias("day"))
        .filter(F.col("day") >= F.lit(cutoff(as_of, days)))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("new_users").over(w).cast("long")).orderBy("day")


def daily_messages_reactions(messages: DataFrame, reactions: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                             days: int = 30) -> DataFrame:
    recent = messages.filter(F.col("created_day") >= F.lit(cutoff(as_of, days))).select("message_id", "created_day")
    joined = recent.join(_reactions_per_message(reactions), "message_id", "left")
    return (
        joined.groupBy(F.col("created_day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("reactions").alias("reacted_messages"),
            F.coalesce(F.sum("reactions"), F.lit(0)).cast("long").alias("reactions"),
        )
        .orderBy("day")
    )


def new_users_by_month(users: DataFrame, as_of: datetime = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    start = F.add_months(F.lit(as_of_date(as_of)), -months)
    return (
        users.select(utc_date(F.col("created_at")).alias("day"))
        .filter(F.col("day") >= start)
        .groupBy(F.date_format("day", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
        .orderBy("month")
    )


def reactions_by_day(reactions: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return (
        reactions.filter(F.col("created_day") >= F.lit(cutoff(as_of, days)))
        .groupBy(F.col("created_day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("reactions"),
            F.countDistinct("message_id").alias("messages"),
            F.countDistinct("user_id").alias("users"),
        )
        .orderBy("day")
    )


def bookings_by_day(bookings: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return (
        bookings.filter(F.col("created_day") >= F.lit(cutoff(as_of, days)))
        .groupBy(F.col("created_day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("status") == "CONFIRMED").alias("confirmed"),
            F.count_if(F.col("status") == "PENDING").alias("pending"),
        )
        .orderBy("day")
    )


def weekly_comparison(messages: DataFrame, reactions: DataFrame, bookings: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF, days: int = 84) -> DataFrame:
    """Per Monday-based week: messages, distinct reacted messages and bookings, each by its own day.

    Each fact is aggregated to its week first, so the full outer join pairs
    at most one row per week from each side.
    """
    start = F.lit(cutoff(as_of, days))

    def weekly(df: DataFrame, agg: Column, name: str) -> DataFrame:
        return df.filter(F.col("created_day") >= start).groupBy(F.trunc("created_day", "week").alias("week")).agg(
            agg.alias(name)
        )

    m = weekly(messages, F.count(F.lit(1)), "messages")
    r = weekly(reactions, F.countDistinct("message_id"), "reacted_messages")
    b = weekly(bookings, F.count(F.lit(1)), "bookings")
    out = m.join(r, "week", "full_outer").join(b, "week", "full_outer")
    return out.select(
        "week",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("reacted_messages", F.lit(0)).cast("long").alias("reacted_messages"),
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
    ).orderBy("week")


def messages_by_weekday(messages: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    per_day = (
        messages.filter(F.col("created_day") >= F.lit(cutoff(as_of, days)))
        .groupBy((F.dayofweek("created_day") - 1).alias("weekday_number"))
        .agg(F.count(F.lit(1)).alias("messages"), F.first("created_day").alias("_day"))
    )
    everything = Window.partitionBy()
    return per_day.select(
        F.rpad(F.date_format("_day", "EEEE"), 9, " ").alias("weekday"),
        F.col("weekday_number").cast("int"),
        "messages",
        ratio(F.sum("messages").over(everything), F.count(F.lit(1)).over(everything)).alias("avg_messages"),
    ).orderBy("weekday_number")


def messages_by_sender(messages: DataFrame) -> DataFrame:
    return messages.groupBy("sender_id").agg(F.count(F.lit(1)).alias("messages")).orderBy(
        F.desc("messages"), F.asc_nulls_first("sender_id")
    )


def hourly_heatmap(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy(utc_hour(F.col("created_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .orderBy("hour")
    )


# --- users ---------------------------------------------------------------------------------


def top_users(users: DataFrame, messages: DataFrame, reactions: DataFrame, k: int = 10) -> DataFrame:
    """The users who sent most messages, with chats posted in and distinct messages reacted to."""
    sent = _sent_per_user(messages)
    ranked = users.select("user_id").join(sent, "user_id", "left").select(
        "user_id",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("chats", F.lit(0)).alias("chats"),
    )
    # The k-row top feeds two branches; caching it keeps the message aggregate to one pass.
    top = _top(ranked, k, F.desc("messages"), F.asc("user_id")).cache()
    reacted = _reacted_per_user(reactions.join(top.select("user_id"), "user_id", "left_semi"))
    return (
        top.join(users.select("user_id", "handle", "display_name"), "user_id")
        .join(reacted, "user_id", "left")
        .select(
            "user_id", "handle", "display_name",
            F.col("messages").cast("long"), F.col("chats").cast("long"),
            F.coalesce("messages_reacted_to", F.lit(0)).cast("long").alias("messages_reacted_to"),
        )
        .orderBy(F.desc("messages"), F.asc("user_id"))
    )


def users_by_message_bucket(users: DataFrame, messages: DataFrame) -> DataFrame:
    sent = _sent_per_user(messages).select("user_id", "messages")
    counts = users.select("user_id").join(sent, "user_id", "left").select(
        F.coalesce("messages", F.lit(0)).alias("n")
    )
    label, _ = band(F.col("n"), USER_MESSAGE_BANDS)
    return (
        counts.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("users"))
        .orderBy(_band_order(USER_MESSAGE_BANDS))
    )


def top_bookers(users: DataFrame, bookings: DataFrame, k: int = 10) -> DataFrame:
    per_user = bookings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "CONFIRMED").alias("confirmed"),
        F.count_if(F.col("status") == "PENDING").alias("pending"),
    )
    known = per_user.join(users.select("user_id"), "user_id", "left_semi")
    top = _top(known, k, F.desc("bookings"), F.asc("user_id"))
    return top.join(users.select("user_id", "handle", "display_name"), "user_id").select(
        "user_id", "handle", "display_name", "bookings", "confirmed", "pending"
    ).orderBy(F.desc("bookings"), F.asc("user_id"))


def engagement_score(users: DataFrame, messages: DataFrame, reactions: DataFrame, bookings: DataFrame,
                     k: int = 20) -> DataFrame:
    """Top users by 1*messages + 0.5*messages reacted to + 2*chats posted in + 3*bookings."""
    sent = _sent_per_user(messages)
    reacted = _reacted_per_user(reactions)
    booked = bookings.groupBy("user_id").agg(F.count(F.lit(1)).alias("bookings"))
    active = sent.select("user_id").unionByName(reacted.select("user_id")).distinct()
    scored = (
        users.select("user_id").join(active, "user_id", "left_semi")
        .join(sent, "user_id", "left").join(reacted, "user_id", "left").join(booked, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.coalesce("messages_reacted_to", F.lit(0)).cast("long").alias("messages_reacted_to"),
            F.coalesce("chats", F.lit(0)).cast("long").alias("chats"),
            F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        )
    )
    # Twice the score is an exact integer; halving it is exact in a double.
    twice = F.col("messages") * 2 + F.col("messages_reacted_to") + F.col("chats") * 4 + F.col("bookings") * 6
    scored = scored.withColumn("score", (twice.cast("double") / 2.0))
    top = _top(scored, k, F.desc("score"), F.asc("user_id"))
    return top.join(users.select("user_id", "handle", "display_name"), "user_id").select(
        "user_id", "handle", "display_name", "messages", "messages_reacted_to", "chats", "bookings", "score"
    ).orderBy(F.desc("score"), F.asc("user_id"))


# --- chats -------------------------------------------------------------------------------


def top_chats(chats: DataFrame, messages: DataFrame, reactions: DataFrame, k: int = 10) -> DataFrame:
    reacted = reactions.select("message_id").distinct().withColumn("_reacted", F.lit(1))
    per_chat = (
        messages.select("message_id", "chat_id", "sender_id", "created_at")
        .join(reacted, "message_id", "left")
        .groupBy("chat_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("sender_id").alias("senders"),
            F.count("_reacted").alias("reacted_messages"),
            F.max("created_at").alias("last_message_at"),
        )
    )
    ranked = chats.select("chat_id").join(per_chat, "chat_id", "left").select(
        "chat_id",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("senders", F.lit(0)).cast("long").alias("senders"),
        F.coalesce("reacted_messages", F.lit(0)).cast("long").alias("reacted_messages"),
        "last_message_at",
    )
    top = _top(ranked, k, F.desc("messages"), F.asc("chat_id"))
    return top.join(chats.select("chat_id", "type", "title"), "chat_id").select(
        "chat_id", "type", "title", "messages", "senders", "reacted_messages", "last_message_at"
    ).orderBy(F.desc("messages"), F.asc("chat_id"))


def chat_type_share(chats: DataFrame) -> DataFrame:
    everything = Window.partitionBy()
    return (
        chats.groupBy("type").agg(F.count(F.lit(1)).alias("chats"))
        .select("type", "chats", pct(F.col("chats"), F.sum("chats").over(everything)).alias("pct"))
        .orderBy(F.desc("chats"), F.asc("type"))
    )


def messages_per_chat_type(chats: DataFrame, messages: DataFrame) -> DataFrame:
    counts = chats.select("chat_id", "type").join(_messages_per_chat(messages), "chat_id", "left")
    return counts.groupBy("type").agg(
        ratio(F.sum("n"), F.count("n")).alias("avg_messages"),
        F.max("n").cast("long").alias("max_messages"),
        F.min("n").cast("long").alias("min_messages"),
    ).orderBy("type")


def chats_by_size_bucket(chats: DataFrame, messages: DataFrame) -> DataFrame:
    counts = chats.select("chat_id").join(_messages_per_chat(messages), "chat_id", "left").select(
        F.coalesce("n", F.lit(0)).alias("n")
    )
    label, _ = band(F.col("n"), CHAT_SIZE_BANDS)
    return counts.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("chats")).orderBy(
        _band_order(CHAT_SIZE_BANDS)
    )


def chat_participation(chats: DataFrame, members: DataFrame, messages: DataFrame, corrected: bool = False,
                       k: int = 20) -> DataFrame:
    """Chats by share of members who sent messages.

    By default the message count is the dashboard's: each message counted
    once per member, because its query joins messages to members; with
    ``corrected`` it is the true count. Both come from per-chat aggregates,
    so no message row is ever multiplied.
    """
    per_members = members.groupBy("chat_id").agg(F.countDistinct("user_id").alias("members"))
    per_msgs = messages.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("sender_id").alias("active_members")
    )
    joined = (
        chats.select("chat_id", "title", "type").join(per_members, "chat_id", "inner")
        .join(per_msgs, "chat_id", "left")
        .select(
            "chat_id", "title", "type", F.col("members").cast("long"),
            F.coalesce("active_members", F.lit(0)).cast("long").alias("active_members"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )
    shown = F.col("n") if corrected else F.col("n") * F.col("members")
    scored = joined.select(
        "chat_id", "title", "type", "members", "active_members",
        shown.cast("long").alias("messages"),
        pct(F.col("active_members"), F.col("members")).alias("participation_pct"),
        ratio(shown, F.col("members")).alias("messages_per_member"),
    )
    return _top(scored, k, F.desc("participation_pct"), F.asc("chat_id"))


def dm_vs_group(chats: DataFrame, messages: DataFrame, members: DataFrame) -> DataFrame:
    typed = chats.select("chat_id", "type")
    per_chat = typed.join(_messages_per_chat(messages), "chat_id", "left").groupBy("type").agg(
        F.count(F.lit(1)).alias("chats"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("messages")
    )
    per_member = (
        members.select("chat_id", "user_id").join(typed, "chat_id").groupBy("type")
        .agg(F.countDistinct("user_id").alias("members"))
    )
    return (
        per_chat.join(per_member, "type", "left")
        .select(
            "type", F.col("chats").cast("long"), "messages",
            F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        )
        .select(
            "*",
            ratio(F.col("messages"), F.col("chats")).alias("messages_per_chat"),
            ratio(F.col("messages"), F.col("members")).alias("messages_per_member"),
        )
        .orderBy("type")
    )


def recently_active_chats(chats: DataFrame, messages: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                          days: int = 7, k: int = 20) -> DataFrame:
    recent = (
        messages.filter(F.col("created_day") >= F.lit(cutoff(as_of, days)))
        .join(chats.select("chat_id"), "chat_id", "left_semi")
        .groupBy("chat_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.max("created_at").alias("last_message_at"),
            F.countDistinct("sender_id").alias("senders"),
        )
    )
    top = _top(recent, k, F.desc("messages"), F.asc("chat_id"))
    return top.join(chats.select("chat_id", "title", "type"), "chat_id").select(
        "chat_id", "title", "type", "messages", "last_message_at", "senders"
    ).orderBy(F.desc("messages"), F.asc("chat_id"))


# --- messages ------------------------------------------------------------------------------


def message_length_stats(messages: DataFrame) -> DataFrame:
    return messages.agg(
        ratio(F.sum("message_length"), F.count(F.lit(1))).alias("avg_length"),
        F.min("message_length").cast("int").alias("min_length"),
        F.max("message_length").cast("int").alias("max_length"),
    )


def message_length_histogram(messages: DataFrame) -> DataFrame:
    label, _ = band(F.col("message_length"), LENGTH_BANDS)
    everything = Window.partitionBy()
    return (
        messages.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))
        .select("bucket", "messages", pct(F.col("messages"), F.sum("messages").over(everything)).alias("pct"))
        .orderBy(_band_order(LENGTH_BANDS))
    )


def message_flag_rates(messages: DataFrame) -> DataFrame:
    counts = messages.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("reply_to_id").alias("replies"),
        F.count("edited_at").alias("edited"),
        F.count_if(F.col("sender_id").isNull()).alias("no_sender"),
    )
    return counts.select(
        "messages", "replies",
        (F.col("messages") - F.col("replies")).alias("non_replies"),
        pct(F.col("replies"), F.col("messages")).alias("reply_pct"),
        "edited",
        pct(F.col("edited"), F.col("messages")).alias("edit_pct"),
        "no_sender",
        pct(F.col("no_sender"), F.col("messages")).alias("no_sender_pct"),
    )


def _decorate_message(top: DataFrame, chats: DataFrame, users: DataFrame) -> DataFrame:
    titles = chats.select("chat_id", F.col("title").alias("chat_title"))
    handles = users.select(F.col("user_id").alias("sender_id"), F.col("handle").alias("sender"))
    return top.join(titles, "chat_id", "left").join(handles, "sender_id", "left")


def longest_messages(messages: DataFrame, chats: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    top = _top(
        messages.select("message_id", "chat_id", "sender_id", "message_length", "body"),
        k, F.desc("message_length"), F.asc("message_id"),
    )
    return _decorate_message(top, chats, users).select(
        "message_id", "chat_id", "chat_title", "sender", "message_length",
        F.substring("body", 1, 100).alias("preview"),
    ).orderBy(F.desc("message_length"), F.asc("message_id"))


def fastest_replies(messages: DataFrame, users: DataFrame, k: int = 50) -> DataFrame:
    pairs = reply_pairs(messages)
    top = _top(pairs, k, F.asc("minutes"), F.asc("reply_id"))
    handles = users.select("user_id", "handle")
    return (
        top.join(handles.select(F.col("user_id").alias("sender_id"), F.col("handle").alias("sender")), "sender_id", "left")
        .join(handles.select(F.col("user_id").alias("replier_id"), F.col("handle").alias("replier")), "replier_id", "left")
        .select("message_id", "chat_id", "sender", "reply_id", "replier", "minutes")
        .orderBy(F.asc("minutes"), F.asc("reply_id"))
    )


def reply_pairs(messages: DataFrame) -> DataFrame:
    """Original/reply pairs with a delay strictly under seven days (negative delays kept)."""
    replies = messages.filter(F.col("reply_to_id").isNotNull()).select(
        F.col("message_id").alias("reply_id"),
        F.col("reply_to_id").alias("message_id"),
        F.col("sender_id").alias("replier_id"),
        F.unix_micros("created_at").alias("_replied"),
    )
    originals = messages.select(
        "message_id", "chat_id", "sender_id", F.unix_micros("created_at").alias("_sent")
    )
    pairs = replies.join(originals, "message_id").withColumn("delay", F.col("_replied") - F.col("_sent"))
    return pairs.filter(F.col("delay") < _SEVEN_DAYS_MICROS).select(
        "message_id", "chat_id", "sender_id", "reply_id", "replier_id", "delay",
        (F.col("delay") / F.lit(float(_MICROS_PER_MINUTE))).alias("minutes"),
    )


def avg_reply_time(messages: DataFrame) -> DataFrame:
    pairs = reply_pairs(messages)
    totals = pairs.agg(F.sum(F.col("delay").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("c"))
    return totals.select(
        half_up(F.col("s"), F.col("c") * _MICROS_PER_MINUTE).alias("avg_minutes"),
        half_up(F.col("s"), F.col("c") * _MICROS_PER_HOUR).alias("avg_hours"),
    )


# --- reactions -----------------------------------------------------------------------------


def top_emojis(reactions: DataFrame, k: int = 20) -> DataFrame:
    per = reactions.groupBy("emoji").agg(
        F.count(F.lit(1)).alias("uses"),
        F.countDistinct("message_id").alias("messages"),
        F.countDistinct("user_id").alias("users"),
    )
    return _top(per, k, F.desc("uses"), F.asc("emoji"))


def most_reacted_messages(messages: DataFrame, reactions: DataFrame, chats: DataFrame, users: DataFrame,
                          k: int = 20) -> DataFrame:
    per = reactions.groupBy("message_id").agg(
        F.countDistinct("user_id").alias("reactors"),
        F.count(F.lit(1)).alias("reactions"),
        F.countDistinct("emoji").alias("emojis"),
    )
    known = per.join(messages.select("message_id"), "message_id", "left_semi")
    top = _top(known, k, F.desc("reactions"), F.asc("message_id"))
    with_msg = top.join(messages.select("message_id", "chat_id", "sender_id", "body"), "message_id")
    return _decorate_message(with_msg, chats, users).select(
        "message_id", "chat_id", "chat_title", "sender", F.substring("body", 1, 80).alias("preview"),
        "reactors", "reactions", "emojis",
    ).orderBy(F.desc("reactions"), F.asc("message_id"))


def reaction_rate(messages: DataFrame, reactions: DataFrame) -> DataFrame:
    per = _reactions_per_message(reactions)
    joined = messages.select("message_id").join(per, "message_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("reactions").alias("reacted_messages"),
        F.coalesce(F.sum("reactions"), F.lit(0)).alias("r"),
    )
    return counts.select(
        "messages", "reacted_messages",
        pct(F.col("reacted_messages"), F.col("messages")).alias("pct"),
        ratio(F.col("r"), F.col("messages")).alias("reactions_per_message"),
    )


# --- bookings ------------------------------------------------------------------------------


def bookings_by_status(bookings: DataFrame) -> DataFrame:
    everything = Window.partitionBy()
    return (
        bookings.groupBy("status").agg(F.count(F.lit(1)).alias("bookings"))
        .select("status", "bookings", pct(F.col("bookings"), F.sum("bookings").over(everything)).alias("pct"))
        .orderBy(F.desc("bookings"), F.asc("status"))
    )


def bookings_by_type(bookings: DataFrame) -> DataFrame:
    return (
        bookings.groupBy(F.coalesce("booking_type", F.lit("untyped")).alias("booking_type"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("status") == "CONFIRMED").alias("confirmed"),
            F.count_if(F.col("status") == "PENDING").alias("pending"),
            F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        )
        .orderBy(F.desc("bookings"), F.asc("booking_type"))
    )


def booking_events_by_type(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("booking_id").alias("bookings"))
        .orderBy(F.desc("events"), F.asc("event_type"))
    )


# --- data quality ----------------------------------------------------------------------------


def warehouse_gap_counts(chats: DataFrame, users: DataFrame, messages: DataFrame,
                         reactions: DataFrame) -> DataFrame:
    """Chats without messages, inactive users, and orphan messages and reactions, as true counts."""
    # distinct keys: a chat or user with a large share of the rows is one row on the joins' right side
    senders = messages.select(F.col("sender_id").alias("user_id")).distinct()
    reactors = reactions.select("user_id").distinct()
    return one_row(
        empty_chats=_count(chats.select("chat_id").join(messages.select("chat_id").distinct(), "chat_id", "left_anti")),
        inactive_users=_count(
            users.select("user_id").join(senders, "user_id", "left_anti").join(reactors, "user_id", "left_anti")
        ),
        orphan_chat=_count(messages.select("chat_id").join(chats.select("chat_id"), "chat_id", "left_anti")),
        orphan_sender=_count(
            messages.filter(F.col("sender_id").isNotNull()).select(F.col("sender_id").alias("user_id"))
            .join(users.select("user_id"), "user_id", "left_anti")
        ),
        orphan_reaction=_count(
            reactions.select("message_id").join(messages.select("message_id"), "message_id", "left_anti")
        ),
    )


def booking_funnel(bookings: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Per booking type and creation week: outcomes, and the share confirmed within ``days``.

    ``confirmed_in_time`` counts bookings with a 'confirmed' event less than
    ``days`` after the booking was created. Events are reduced to one first
    confirmation per booking before meeting the bookings.
    """
    first_confirm = events.filter(F.col("event_type") == "confirmed").groupBy("booking_id").agg(
        F.min("created_at").alias("_confirmed_at")
    )
    joined = bookings.join(first_confirm, "booking_id", "left")
    in_time = (F.unix_micros("_confirmed_at") - F.unix_micros("created_at")) < F.lit(days * 86_400_000_000)
    per = joined.groupBy(
        F.coalesce("booking_type", F.lit("untyped")).alias("booking_type"),
        F.trunc("created_day", "week").alias("week"),
    ).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "CONFIRMED").alias("confirmed"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        F.count_if(F.col("status") == "PENDING").alias("pending"),
        F.count_if(F.col("_confirmed_at").isNotNull() & in_time).alias("confirmed_in_time"),
    )
    return per.withColumn("pct_confirmed_in_time", pct(F.col("confirmed_in_time"), F.col("bookings"))).orderBy(
        "week", "booking_type")
