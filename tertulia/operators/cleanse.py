"""Cleansing of raw entity rows into warehouse rows.

Each cleanser keeps every usable raw row (repeated keys included: merging
them is the upsert's job), carries ``seq`` and renames ``id`` to the
warehouse key. "Missing" follows the service's Python falsiness: NULL, ``0``
for ids and ``''`` for text. Bad or missing required times become ``as_of``;
bad optional times become NULL.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia.functions.text import is_missing_id, is_missing_text, py_strip
from tertulia.functions.timeparse import parse_time
from tertulia import DEFAULT_AS_OF
from tertulia.session import deal_out

#: Every time column of the seven raw entity tables.
TIME_COLUMNS = (
    ("users", "created_at"),
    ("chats", "created_at"),
    ("members", "joined_at"),
    ("messages", "created_at"),
    ("messages", "edited_at"),
    ("reactions", "created_at"),
    ("bookings", "created_at"),
    ("bookings", "booking_date"),
    ("booking_events", "created_at"),
)


def _as_of_lit(as_of: datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def _required_time(text: Column, as_of: datetime) -> tuple[Column, Column, Column]:
    """Instant, wall day and wall hour of a required time; ``as_of`` when missing or bad."""
    p = parse_time(text)
    wall_as_of = as_of.astimezone(timezone.utc)
    return (
        F.coalesce(p.instant, _as_of_lit(as_of)),
        F.coalesce(p.wall_day, F.lit(wall_as_of.date())),
        F.coalesce(p.wall_hour, F.lit(wall_as_of.hour)),
    )


def _optional_time(text: Column) -> Column:
    return parse_time(text).instant


def normalize_timestamps(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row and time column: the text, its state, UTC instant and wall-clock parts."""
    parts = []
    for table, column in TIME_COLUMNS:
        df = raw[table]
        p = parse_time(F.col(column))
        parts.append(
            df.select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.col("seq"),
                F.col(column).alias("text"),
                p.state.alias("state"),
                p.instant.alias("instant"),
                p.wall_day.alias("wall_day"),
                p.wall_hour.alias("wall_hour"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_users(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    created_at, _, _ = _required_time(F.col("created_at"), as_of)
    return raw.filter(~is_missing_id(F.col("id"))).select(
        "seq",
        F.col("id").alias("user_id"),
        py_strip(F.coalesce(F.col("handle"), F.lit(""))).alias("handle"),
        py_strip(F.coalesce(F.col("display_name"), F.lit(""))).alias("display_name"),
        created_at.alias("created_at"),
    )


def clean_chats(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    created_at, _, _ = _required_time(F.col("created_at"), as_of)
    return raw.filter(~is_missing_id(F.col("id"))).select(
        "seq",
        F.col("id").alias("chat_id"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        F.col("title"),
        created_at.alias("created_at"),
    )


def clean_members(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    joined_at, _, _ = _required_time(F.col("joined_at"), as_of)
    return raw.filter(~is_missing_id(F.col("chat_id")) & ~is_missing_id(F.col("user_id"))).select(
        "seq",
        "chat_id",
        "user_id",
        F.when(is_missing_text(F.col("role")), F.lit("member")).otherwise(F.col("role")).alias("role"),
        joined_at.alias("joined_at"),
    )


def _message_columns(as_of: datetime) -> list[Column]:
    created_at, day, hour = _required_time(F.col("created_at"), as_of)
    body = F.coalesce(F.col("body"), F.lit(""))
    return [
        F.col("seq"),
        F.col("id").alias("message_id"),
        F.col("chat_id"),
        F.col("sender_id"),
        body.alias("body"),
        F.length(body).cast("int").alias("message_length"),
        created_at.alias("created_at"),
        _optional_time(F.col("edited_at")).alias("edited_at"),
        F.col("reply_to_id"),
        day.alias("created_day"),
        hour.cast("int").alias("created_hour"),
    ]


def clean_messages(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Cleanse messages; with ``strict`` any invalid row fails the job instead of being dropped.

    Strict validation runs one aggregate over the batch before any row is
    produced and raises :class:`InvalidMessageError` naming the lowest
    offending ``seq``, so nothing is written when the batch is invalid.
    """
    if strict:
        return _strict_messages(raw, as_of)
    usable = (
        ~is_missing_id(F.col("id"))
        & ~is_missing_id(F.col("chat_id"))
        & ~is_missing_text(F.col("created_at"))
    )
    return raw.filter(usable).select(*_message_columns(as_of))


def invalid_message_rule() -> Column:
    """The first strict-validation rule a raw message row breaks, or NULL."""
    created, edited = parse_time(F.col("created_at")).state, parse_time(F.col("edited_at")).state
    return (
        F.when(is_missing_id(F.col("id")), F.lit("missing id"))
        .when(is_missing_id(F.col("chat_id")), F.lit("missing chat_id"))
        .when(F.col("body").isNull(), F.lit("missing body"))
        .when(created != "ok", F.lit("invalid created_at"))
        .when(F.col("edited_at").isNotNull() & (edited != "ok"), F.lit("invalid edited_at"))
    )


class InvalidMessageError(ValueError):
    """Raised by strict message validation; ``seq`` is the first offending row's."""

    def __init__(self, seq: int, rule: str):
        super().__init__(f"invalid message at seq {seq}: {rule}")
        self.seq = seq


def _strict_messages(raw: DataFrame, as_of: datetime) -> DataFrame:
    # One aggregate finds the lowest offending seq; it returns a single row,
    # so only that row reaches the driver.
    first_bad = (
        raw.withColumn("_rule", invalid_message_rule())
        .filter(F.col("_rule").isNotNull())
        .agg(F.min_by(F.struct("seq", "_rule"), F.col("seq")).alias("bad"))
        .first()
    )
    if first_bad is not None and first_bad["bad"] is not None:
        raise InvalidMessageError(first_bad["bad"]["seq"], first_bad["bad"]["_rule"])
    return raw.select(*_message_columns(as_of))


def clean_reactions(raw: DataFrame, messages: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleanse reactions and attach the chat of their message.

    ``messages`` is the message fact (one row per ``message_id``); reactions on
    messages that are not there are dropped. The join is on a unique key, so it
    cannot fan out, and its result lies ready for merging by key.
    """
    created_at, day, hour = _required_time(F.col("created_at"), as_of)
    emoji = py_strip(F.col("emoji"))
    kept = raw.filter(
        ~is_missing_id(F.col("message_id"))
        & ~is_missing_id(F.col("user_id"))
        & F.col("emoji").isNotNull()
        & (emoji != "")
    ).select(
        "seq",
        "message_id",
        "user_id",
        emoji.alias("emoji"),
        created_at.alias("created_at"),
        day.alias("created_day"),
        hour.cast("int").alias("created_hour"),
    )
    parents = messages.select("message_id", "chat_id")
    return deal_out(kept, "message_id").join(parents, "message_id", "inner").select(
        "seq", "message_id", "chat_id", "user_id", "emoji", "created_at", "created_day", "created_hour"
    )


def clean_bookings(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    created_at, day, hour = _required_time(F.col("created_at"), as_of)
    usable = (
        ~is_missing_id(F.col("id"))
        & ~is_missing_text(F.col("status"))
        & ~is_missing_text(F.col("created_at"))
    )
    return raw.filter(usable).select(
        "seq",
        F.col("id").alias("booking_id"),
        "chat_id",
        "user_id",
        "message_id",
        "booking_type",
        _optional_time(F.col("booking_date")).alias("booking_date"),
        "status",
        created_at.alias("created_at"),
        day.alias("created_day"),
        hour.cast("int").alias("created_hour"),
    )


def clean_booking_events(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    created_at, day, hour = _required_time(F.col("created_at"), as_of)
    usable = (
        ~is_missing_id(F.col("id"))
        & ~is_missing_id(F.col("booking_id"))
        & ~is_missing_text(F.col("event_type"))
    )
    return raw.filter(usable).select(
        "seq",
        F.col("id").alias("event_id"),
        "booking_id",
        "event_type",
        created_at.alias("created_at"),
        day.alias("created_day"),
        hour.cast("int").alias("created_hour"),
    )


# Cleansing rules in the order they are checked; a dropped row is reported
# under the first rule it fails. "warn" rules keep the row.
def _reject_rules(messages: DataFrame | None) -> dict[str, list[tuple[str, Column]]]:
    def mid(c: str) -> Column:
        return is_missing_id(F.col(c))

    def txt(c: str) -> Column:
        return is_missing_text(F.col(c))

    return {
        "users": [("missing_id", mid("id"))],
        "chats": [("missing_id", mid("id"))],
        "members": [("missing_chat_id", mid("chat_id")), ("missing_user_id", mid("user_id"))],
        "messages": [
            ("missing_id", mid("id")),
            ("missing_chat_id", mid("chat_id")),
            ("missing_created_at", txt("created_at")),
        ],
        "reactions": [
            ("missing_message_id", mid("message_id")),
            ("missing_user_id", mid("user_id")),
            ("empty_emoji", F.col("emoji").isNull() | (py_strip(F.col("emoji")) == "")),
            ("unknown_message", F.col("_known").isNull()),
        ],
        "bookings": [
            ("missing_id", mid("id")),
            ("missing_status", txt("status")),
            ("missing_created_at", txt("created_at")),
        ],
        "booking_events": [
            ("missing_id", mid("id")),
            ("missing_booking_id", mid("booking_id")),
            ("missing_event_type", txt("event_type")),
        ],
    }


def _warn_rules() -> dict[str, tuple[str, Column]]:
    return {
        "users": ("no_names", is_missing_text(F.col("handle")) & is_missing_text(F.col("display_name"))),
        "chats": ("no_type", is_missing_text(F.col("type"))),
        "messages": ("no_body", is_missing_text(F.col("body"))),
    }


def reject_report(raw: dict[str, DataFrame], messages: DataFrame) -> DataFrame:
    """Per entity: rows kept, rows dropped under their first failing rule, and warnings.

    ``messages`` is the message fact used to decide whether a reaction's
    message is known. Each entity is one pass with an ordered ``CASE`` and a
    grouped count; kept plus drops equals the input rows.
    """
    rules = _reject_rules(messages)
    parts = []
    for entity in ("users", "chats", "members", "messages", "reactions", "bookings", "booking_events"):
        df = raw[entity]
        if entity == "reactions":
            known = messages.select("message_id", F.lit(True).alias("_known"))
            df = df.join(known, "message_id", "left")
        reason = None
        for name, cond in rules[entity]:
            reason = (F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name)))
        reason = reason.otherwise(F.lit("kept"))
        warn = _warn_rules().get(entity)
        warn_col = F.when((reason == "kept") & warn[1], F.lit(warn[0])) if warn else F.lit(None)
        tagged = df.select(reason.alias("reason"), warn_col.cast("string").alias("warn"))
        counts = tagged.groupBy("reason", "warn").count()
        main = counts.groupBy("reason").agg(F.sum("count").alias("rows")).select(
            F.lit(entity).alias("entity"),
            F.when(F.col("reason") == "kept", F.lit("kept")).otherwise(F.lit("drop")).alias("severity"),
            "reason",
            "rows",
        )
        warns = counts.filter(F.col("warn").isNotNull()).groupBy("warn").agg(F.sum("count").alias("rows"))
        warns = warns.select(
            F.lit(entity).alias("entity"), F.lit("warn").alias("severity"),
            F.col("warn").alias("reason"), "rows",
        )
        parts.append(main.unionByName(warns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "severity", "reason", F.col("rows").cast("long").alias("rows"))
