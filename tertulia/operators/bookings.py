"""Booking detection in message text, booking creation and booking details.

All detectors match plain substrings of the lower-cased body, with no word
boundaries and no accent folding, so "facebook" contains "book" and
"habitacion" (without the accent) does not contain "habitación".
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia import DEFAULT_AS_OF
from tertulia.functions.ranking import position_in_group, sequential_ids
from tertulia.functions.timeparse import utc_date

# Booking keywords of the chat client, as it lists them.
BOOKING_KEYWORDS = (
    "reservar", "reserva", "reservación", "reservacion", "booking", "book", "agendar", "agenda",
    "agendamiento", "cita", "citas", "reservar sala", "reservar habitación", "reservar cuarto",
    "sala disponible", "habitación disponible", "necesito sala", "necesito habitación",
    "disponible", "disponibilidad",
)

# Words that decide a booking's type, in order of precedence (first match wins).
WORKER_PRECEDENCE = (("room", ("sala", "room")), ("tour", ("tour",)), ("table", ("mesa", "table")))
SEEDER_PRECEDENCE = (("room", ("sala", "room")), ("table", ("mesa", "table")), ("tour", ("tour",)))

# Words that mean "tomorrow".
TOMORROW_WORDS = ("mañana", "tomorrow")

# Text of the bot's confirmation message: leading space, booking id, optional final period.
CONFIRMATION_TEMPLATE = " Booking #%d creado exitosamente."
CONFIRMATION_PATTERN = r"^ Booking #\d+ creado exitosamente\.?$"
BOT_USER_ID = 1


def _any_substring(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def intent(body: Column, keywords=BOOKING_KEYWORDS) -> Column:
    """True when the lower-cased body contains any keyword as a plain substring."""
    return F.coalesce(_any_substring(F.lower(body), keywords), F.lit(False))


def detect_booking_intent(messages: DataFrame, keywords=BOOKING_KEYWORDS) -> DataFrame:
    return messages.select("message_id", intent(F.col("body"), keywords).alias("has_intent"))


def booking_type(body: Column, precedence: str = "worker") -> Column:
    rules = WORKER_PRECEDENCE if precedence == "worker" else SEEDER_PRECEDENCE
    text = F.lower(F.coalesce(body, F.lit("")))
    out = None
    for label, words in rules:
        cond = _any_substring(text, words)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("generic"))


def classify_booking_type(messages: DataFrame, precedence: str = "worker") -> DataFrame:
    if precedence not in ("worker", "seeder"):
        raise ValueError("precedence must be 'worker' or 'seeder'")
    return messages.select("message_id", booking_type(F.col("body"), precedence).alias("booking_type"))


def booking_date(body: Column, now: Column, explicit: bool = True) -> Column:
    """Tentative booking time from the text, relative to ``now``.

    (1) A tomorrow word gives ``now`` + 1 day. With ``explicit``: (2) the first
    ``dddd-dd-dd``, if a valid date, replaces it with that date at 00:00 UTC;
    (3) the first ``d:dd``/``dd:dd``, if a valid time, sets hour and minute
    (seconds zero) on the result so far, or on ``now``. Invalid matches are
    ignored; no result gives NULL.
    """
    text = F.lower(F.coalesce(body, F.lit("")))
    next_day = F.timestamp_micros(F.unix_micros(now) + F.lit(86_400_000_000))
    result = F.when(_any_substring(text, TOMORROW_WORDS), next_day)
    if not explicit:
        return result
    date_text = F.regexp_extract(text, r"(\d{4}-\d{2}-\d{2})", 1)
    explicit_day = F.when(
        date_text != "",
        F.try_make_timestamp(
            F.substring(date_text, 1, 4).try_cast("int"),
            F.substring(date_text, 6, 2).try_cast("int"),
            F.substring(date_text, 9, 2).try_cast("int"),
            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
        ),
    )
    result = F.coalesce(explicit_day, result)
    hh = F.regexp_extract(text, r"(\d{1,2}):(\d{2})", 1)
    mm = F.regexp_extract(text, r"(\d{1,2}):(\d{2})", 2)
    valid_time = (hh != "") & (hh.try_cast("int") <= 23) & (mm.try_cast("int") <= 59)
    base = F.coalesce(result, now)
    day = utc_date(base)
    with_time = F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), hh.try_cast("int"), mm.try_cast("int"), F.lit(0), F.lit("UTC")
    )
    return F.when(valid_time, with_time).otherwise(result)


def extract_booking_date(messages: DataFrame, explicit: bool = True, now: Column | None = None) -> DataFrame:
    now_col = now if now is not None else F.col("created_at")
    return messages.select("message_id", booking_date(F.col("body"), now_col, explicit).alias("booking_date"))


def is_confirmation(sender_id: Column, body: Column) -> Column:
    """The bot's own confirmation messages, which must never trigger a booking."""
    return (sender_id == BOT_USER_ID) & F.coalesce(body.rlike(CONFIRMATION_PATTERN), F.lit(False))


def max_id(df: DataFrame, column: str) -> int:
    """The largest id of a table (0 when empty): a one-row aggregate read on the driver."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def booking_candidates(messages: DataFrame, bookings: DataFrame, trigger: str = "keyword") -> DataFrame:
    """Messages that would get a booking, with its type and date; not yet numbered."""
    booked = bookings.filter(F.col("message_id").isNotNull()).select("message_id")
    eligible = messages.filter(F.col("sender_id").isNotNull() & ~is_confirmation(F.col("sender_id"), F.col("body")))
    eligible = eligible.join(booked, "message_id", "left_anti")
    if trigger == "keyword":
        picked = eligible.filter(intent(F.col("body"))).select(
            "*", F.lit("room").alias("booking_type"), F.lit(None).cast("timestamp").alias("booking_date")
        )
    elif trigger == "typed":
        typed = eligible.select(
            "*", booking_type(F.col("body"), "seeder").alias("booking_type"),
            booking_date(F.col("body"), F.col("created_at"), explicit=True).alias("booking_date"),
        )
        picked = typed.filter(F.col("booking_type") != "generic")
    elif trigger == "all":
        picked = eligible.select(
            "*", booking_type(F.col("body"), "worker").alias("booking_type"),
            booking_date(F.col("body"), F.col("created_at"), explicit=False).alias("booking_date"),
        )
    else:
        raise ValueError("trigger must be 'keyword', 'typed' or 'all'")
    return picked.select("message_id", "chat_id", "sender_id", "created_at", "booking_type", "booking_date")


def create_bookings(messages: DataFrame, bookings: DataFrame, events: DataFrame, trigger: str = "keyword",
                    as_of: datetime = DEFAULT_AS_OF, last_ids: tuple[int, int] | None = None) -> DataFrame:
    """One PENDING booking and one 'created' event per triggering message not yet booked.

    Ids continue after the tables' largest ids in (created_at, message_id)
    order. Messages already booked are excluded, so running again after the
    new rows are appended creates nothing more. ``last_ids`` gives the
    largest booking and event ids when they are already known (saving a
    scan of both tables).
    """
    picked = booking_candidates(messages, bookings, trigger)
    numbered = sequential_ids(picked, [F.col("created_at"), F.col("message_id")], name="_rank")
    base_b, base_e = last_ids if last_ids is not None else (max_id(bookings, "booking_id"), max_id(events, "event_id"))
    return numbered.select(
        (F.lit(base_b) + F.col("_rank")).cast("long").alias("booking_id"),
        "message_id", "chat_id",
        F.col("sender_id").alias("user_id"),
        "booking_type", "booking_date",
        F.lit("PENDING").alias("status"),
        (F.lit(base_e) + F.col("_rank")).cast("long").alias("event_id"),
    )


def new_booking_rows(created: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Warehouse rows for created bookings and their 'created' events."""
    at = F.lit(as_of).cast("timestamp")
    day, hour = F.lit(as_of.date()), F.lit(as_of.hour)
    b = created.select(
        "booking_id", "chat_id", "user_id", "message_id", "booking_type", "booking_date", "status",
        at.alias("created_at"), day.alias("created_day"), hour.cast("int").alias("created_hour"),
    )
    e = created.select(
        "event_id", "booking_id", F.lit("created").alias("event_type"),
        at.alias("created_at"), day.alias("created_day"), hour.cast("int").alias("created_hour"),
    )
    return b, e


def booking_confirmations(bookings: DataFrame, messages: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                          bot_id: int = BOT_USER_ID, last_message_id: int | None = None) -> DataFrame:
    """One bot message per booking in its chat, numbered after the message fact's largest id."""
    numbered = sequential_ids(bookings.select("booking_id", "chat_id"), [F.col("booking_id")], name="_rank")
    base = last_message_id if last_message_id is not None else max_id(messages, "message_id")
    return numbered.select(
        "booking_id",
        (F.lit(base) + F.col("_rank")).cast("long").alias("message_id"),
        "chat_id",
        F.lit(bot_id).cast("long").alias("sender_id"),
        F.format_string(CONFIRMATION_TEMPLATE, F.col("booking_id")).alias("body"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )


def booking_details(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Each booking with its events in (created_at, event_id) order; no events gives one row with pos 0."""
    ev = events.join(bookings.select("booking_id"), "booking_id", "left_semi").select(
        "booking_id", "event_id", "event_type", "created_at"
    )
    placed = position_in_group(ev, ["booking_id"], [F.col("created_at"), F.col("event_id")])
    heads = bookings.select("booking_id", "chat_id", "user_id", "status")
    with_events = heads.join(placed, "booking_id", "inner")
    without = heads.join(ev.select("booking_id"), "booking_id", "left_anti").select(
        "booking_id", "chat_id", "user_id", "status",
        F.lit(None).cast("long").alias("event_id"), F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(0).alias("pos"),
    )
    cols = ["booking_id", "pos", "chat_id", "user_id", "status", "event_id", "event_type", "created_at"]
    return with_events.select(*cols).unionByName(without.select(*cols))
