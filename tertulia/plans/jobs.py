"""Job entry points: each takes a session and a folder of raw tables and returns a DataFrame.

These are the functions a scheduler or notebook calls. Reports run over the
warehouse a full load builds from the raw tables; within one session that
warehouse is built once (checkpointed to the shared checkpoint folder) and
shared by every report over the same folder and load time.
"""

from __future__ import annotations

import os
import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia import DEFAULT_AS_OF
from tertulia.functions.timeparse import utc_date, utc_hour
from tertulia.operators import bookings as B
from tertulia.operators import cleanse as C
from tertulia.operators import integrity as I
from tertulia.operators import logs as LG
from tertulia.operators import merge as M
from tertulia.operators import metrics as MT
from tertulia.operators import operations as O
from tertulia.operators import reports as R
from tertulia.plans import loads as LD
from tertulia.plans import warehouse as W
from tertulia.plans.warehouse import Warehouse
from tertulia.session import keep_table, scratch_path, shared_dir
from tertulia.sources.warehouse import append_rows, copy_table, publish_together, read_table, write_data, write_table
from tertulia.streaming import live as ST
from tertulia.sources.tables import read_raw, read_raw_tables

_CACHE: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> Warehouse:
    """The full-load warehouse of ``tables_dir``, built once per session and load time.

    The warehouse is written as partitioned Parquet under the shared folder,
    so reports read it with partition and column pruning.
    """
    key = (spark.sparkContext.applicationId, os.path.realpath(tables_dir), as_of)
    with _LOCK:
        wh = _CACHE.get(key)
        if wh is None:
            raw = read_raw_tables(spark, tables_dir, [
                "users", "chats", "members", "messages", "reactions", "bookings", "booking_events"])
            wh = W.full_load(spark, raw, scratch_path(spark, "warehouse"), as_of)
            _CACHE[key] = wh
        return wh


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw(spark, tables_dir, name)


# --- dashboard reports ---------------------------------------------------------------------


def entity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.entity_totals(wh.users, wh.chats, wh.messages, wh.reactions, wh.bookings)


def avg_messages_per_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_messages_per_chat(warehouse_for(spark, tables_dir).messages)


def messages_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.messages_by_day(warehouse_for(spark, tables_dir).messages)


def messages_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.messages_by_hour(warehouse_for(spark, tables_dir).messages)


def user_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_growth(warehouse_for(spark, tables_dir).users)


def daily_messages_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.daily_messages_reactions(wh.messages, wh.reactions)


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.top_users(wh.users, wh.messages, wh.reactions)


def users_by_message_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.users_by_message_bucket(wh.users, wh.messages)


def new_users_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.new_users_by_month(warehouse_for(spark, tables_dir).users)


def top_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.top_chats(wh.chats, wh.messages, wh.reactions)


def reactions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reactions_by_day(warehouse_for(spark, tables_dir).reactions)


def bookings_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.bookings_by_status(warehouse_for(spark, tables_dir).bookings)


def bookings_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.bookings_by_type(warehouse_for(spark, tables_dir).bookings)


def bookings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.bookings_by_day(warehouse_for(spark, tables_dir).bookings)


def top_bookers(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.top_bookers(wh.users, wh.bookings)


def booking_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.booking_events_by_type(warehouse_for(spark, tables_dir).events)


def chat_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.chat_participation(wh.chats, wh.members, wh.messages)


def engagement_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.engagement_score(wh.users, wh.messages, wh.reactions, wh.bookings)


def weekly_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.weekly_comparison(wh.messages, wh.reactions, wh.bookings)


def messages_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.messages_by_weekday(warehouse_for(spark, tables_dir).messages)


def chat_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.chat_type_share(warehouse_for(spark, tables_dir).chats)


def messages_per_chat_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.messages_per_chat_type(wh.chats, wh.messages)


def chats_by_size_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.chats_by_size_bucket(wh.chats, wh.messages)


def message_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.message_length_stats(warehouse_for(spark, tables_dir).messages)


def message_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.message_length_histogram(warehouse_for(spark, tables_dir).messages)


def message_flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.message_flag_rates(warehouse_for(spark, tables_dir).messages)


def longest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.longest_messages(wh.messages, wh.chats, wh.users)


def top_emojis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_emojis(warehouse_for(spark, tables_dir).reactions)


def most_reacted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.most_reacted_messages(wh.messages, wh.reactions, wh.chats, wh.users)


def reaction_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.reaction_rate(wh.messages, wh.reactions)


def dm_vs_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.dm_vs_group(wh.chats, wh.messages, wh.members)


def warehouse_gap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.warehouse_gap_counts(wh.chats, wh.users, wh.messages, wh.reactions)


def fastest_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.fastest_replies(wh.messages, wh.users)


def avg_reply_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_reply_time(warehouse_for(spark, tables_dir).messages)


def recently_active_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return R.recently_active_chats(wh.chats, wh.messages)


def messages_by_sender(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """All-time messages per sender, also saved as a report folder replacing the last copy."""
    df = R.messages_by_sender(warehouse_for(spark, tables_dir).messages)
    saved = _saved(spark, df, "messages_by_sender", report_dir)
    return saved.orderBy(F.desc("messages"), F.asc_nulls_first("sender_id"))


def hourly_heatmap(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """All-time messages per UTC hour, also saved as a report folder replacing the last copy."""
    df = R.hourly_heatmap(warehouse_for(spark, tables_dir).messages)
    return _saved(spark, df, "hourly_heatmap", report_dir).orderBy("hour")


def _saved(spark: SparkSession, df: DataFrame, name: str, report_dir: str | None) -> DataFrame:
    from tertulia.sources.warehouse import export_report

    folder = report_dir or f"{shared_dir(spark)}/tertulia-reports"
    path = f"{folder.rstrip('/')}/{name}"
    export_report(df, path)
    return spark.read.schema(df.schema).parquet(path)


# --- cleansing and upserts -----------------------------------------------------------------

_ENTITY_TABLES = ["users", "chats", "members", "messages", "reactions", "bookings", "booking_events"]


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, tables_dir, _ENTITY_TABLES)


def unfiltered_upserts(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every entity cleansed and upserted on its own, without parent filtering or quarantine."""
    raw = _raw(spark, tables_dir)
    out = {
        "dim_users": M.upsert_users(None, C.clean_users(raw["users"], as_of)),
        "dim_chats": M.upsert_chats(None, C.clean_chats(raw["chats"], as_of)),
        "bridge_chat_members": M.upsert_members(None, C.clean_members(raw["members"], as_of)),
        "fact_messages": M.upsert_messages(None, C.clean_messages(raw["messages"], as_of)),
        "fact_bookings": M.upsert_bookings(None, C.clean_bookings(raw["bookings"], as_of)),
        "fact_booking_events": M.upsert_booking_events(None, C.clean_booking_events(raw["booking_events"], as_of)),
    }
    out["fact_reactions"] = M.upsert_reactions(None, C.clean_reactions(raw["reactions"], out["fact_messages"], as_of))
    return out


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_timestamps(_raw(spark, tables_dir))


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_users(read_raw(spark, tables_dir, "users"))


def clean_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_chats(read_raw(spark, tables_dir, "chats"))


def clean_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_members(read_raw(spark, tables_dir, "members"))


def clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_messages(read_raw(spark, tables_dir, "messages"))


def clean_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed reactions with the chat of their message in the (unfiltered) message fact."""
    messages = M.upsert_messages(None, C.clean_messages(read_raw(spark, tables_dir, "messages")))
    return C.clean_reactions(read_raw(spark, tables_dir, "reactions"), messages)


def clean_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_bookings(read_raw(spark, tables_dir, "bookings"))


def clean_booking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_booking_events(read_raw(spark, tables_dir, "booking_events"))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    messages = M.upsert_messages(None, C.clean_messages(raw["messages"]))
    return C.reject_report(raw, messages)


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_users(None, C.clean_users(read_raw(spark, tables_dir, "users")))


def upsert_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_chats(None, C.clean_chats(read_raw(spark, tables_dir, "chats")))


def upsert_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_members(None, C.clean_members(read_raw(spark, tables_dir, "members")))


def upsert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_messages(None, C.clean_messages(read_raw(spark, tables_dir, "messages")))


def upsert_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_reactions(None, clean_reactions(spark, tables_dir))


def upsert_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_bookings(None, C.clean_bookings(read_raw(spark, tables_dir, "bookings")))


def upsert_booking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.upsert_booking_events(None, C.clean_booking_events(read_raw(spark, tables_dir, "booking_events")))


def check_constraints(spark: SparkSession, tables_dir: str, violations_dir: str | None = None) -> DataFrame:
    """Constraint violation counts of the upserted tables; the offending rows are saved beside them."""
    from pyspark import StorageLevel

    # Each upserted table feeds both the violation rows and the counts: merge it once.
    tables = {t: df.persist(StorageLevel.MEMORY_AND_DISK) for t, df in unfiltered_upserts(spark, tables_dir).items()}
    folder = violations_dir or scratch_path(spark, "violations")
    I.constraint_violations(tables).write.mode("overwrite").parquet(folder)
    counts = I.check_constraints(tables).checkpoint(eager=True)
    for df in tables.values():
        df.unpersist()
    return counts


# --- loads ---------------------------------------------------------------------------------


def full_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the seven raw entities into a durable warehouse and report rows loaded per entity."""
    root = warehouse_dir or scratch_path(spark, "warehouse")
    wh = W.full_load(spark, _raw(spark, tables_dir), root)
    return W.load_counts_frame(spark, wh, tuple(_ENTITY_TABLES))


def core_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Users, chats, members and messages with strict message validation and owner-overwriting upserts.

    Fails with :class:`tertulia.operators.cleanse.InvalidMessageError`, writing
    nothing, when any message row is invalid.
    """
    return load_core_tables(spark, _raw(spark, tables_dir), warehouse_dir or scratch_path(spark, "warehouse"))


def load_core_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """:func:`core_load` of raw tables that are already read."""
    core = ("dim_users", "dim_chats", "bridge_chat_members", "fact_messages")
    # Validate before anything is written, so a bad batch leaves no table behind.
    C.clean_messages(raw["messages"], strict=True)
    wh = W.full_load(spark, raw, root, tables=core, overwrite_owner=True)
    return W.load_counts_frame(spark, wh, ("users", "chats", "members", "messages"))


def cascade_delete(spark: SparkSession, tables_dir: str, chat_ids=(1,), user_ids=None,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Remove chats and users with the schema's on-delete rules; report table sizes before and after.

    ``user_ids`` defaults to the three users with most messages (ties by lower
    id). The warehouse in ``warehouse_dir`` then holds the loaded tables without them.
    """
    wh = warehouse_for(spark, tables_dir)
    if user_ids is None:
        top = R.top_users(wh.users, wh.messages, wh.reactions, k=3)
        user_ids = [row["user_id"] for row in top.select("user_id").collect()]
    root = warehouse_dir or scratch_path(spark, "warehouse")
    for name in W.LOAD_ORDER:
        copy_table(spark, wh.root, root, name)
    changes = LD.delete_cascading(spark, root, chat_ids, user_ids)
    unset = {name: changes[name].filter(~F.col(I.REMOVED_COLUMN)) for name in ("fact_messages", "fact_bookings")}
    return I.table_sizes_before_after(wh.tables, W.read_warehouse(spark, root).tables, unset)


# --- bookings ------------------------------------------------------------------------------


def detect_booking_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.detect_booking_intent(warehouse_for(spark, tables_dir).messages)


def classify_booking_type(spark: SparkSession, tables_dir: str, precedence: str = "worker") -> DataFrame:
    return B.classify_booking_type(warehouse_for(spark, tables_dir).messages, precedence)


def extract_booking_date(spark: SparkSession, tables_dir: str, explicit: bool = True) -> DataFrame:
    return B.extract_booking_date(warehouse_for(spark, tables_dir).messages, explicit)


def _scratch_warehouse(spark: SparkSession, wh: Warehouse, tables: tuple[str, ...], root: str | None) -> str:
    """Tables to append to, when no warehouse folder is given: the loaded ones, with their files shared."""
    if root is not None:
        return root
    root = scratch_path(spark, "warehouse")
    for name in tables:
        copy_table(spark, wh.root, root, name)
    return root


def _append_bookings(spark: SparkSession, created: DataFrame, root: str) -> None:
    """Append bookings and their events in one step."""
    new_b, new_e = B.new_booking_rows(created)
    publish_together(spark, root, {
        "fact_bookings": write_data(new_b, root, "fact_bookings", append=True),
        "fact_booking_events": write_data(new_e, root, "fact_booking_events", append=True)}, f"bookings-{uuid.uuid4().hex}")


def create_bookings(spark: SparkSession, tables_dir: str, trigger: str = "keyword",
                    warehouse_dir: str | None = None) -> DataFrame:
    """Book every triggering message not yet booked and append the bookings and events."""
    wh = warehouse_for(spark, tables_dir)
    if warehouse_dir is None:
        bookings, events = wh.bookings, wh.events
        last = (wh.max_key("fact_bookings"), wh.max_key("fact_booking_events"))
    else:  # what earlier runs appended there counts as booked
        bookings, events = (read_table(spark, warehouse_dir, t) for t in ("fact_bookings", "fact_booking_events"))
        last = None
    created = B.create_bookings(wh.messages, bookings, events, trigger, last_ids=last).checkpoint(eager=True)
    root = _scratch_warehouse(spark, wh, ("fact_bookings", "fact_booking_events"), warehouse_dir)
    _append_bookings(spark, created, root)
    return created


def booking_confirmations(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """One bot confirmation per booking, appended to the message fact."""
    wh = warehouse_for(spark, tables_dir)
    last = wh.max_key("fact_messages")
    if warehouse_dir is not None:
        last = B.max_id(read_table(spark, warehouse_dir, "fact_messages"), "message_id")
    out = B.booking_confirmations(wh.bookings, wh.messages, last_message_id=last).checkpoint(eager=True)
    root = _scratch_warehouse(spark, wh, ("fact_messages",), warehouse_dir)
    rows = out.select(
        "message_id", "chat_id", "sender_id", "body", F.length("body").cast("int").alias("message_length"),
        "created_at", F.lit(None).cast("timestamp").alias("edited_at"), F.lit(None).cast("long").alias("reply_to_id"),
        utc_date(F.col("created_at")).alias("created_day"), utc_hour(F.col("created_at")).alias("created_hour"),
    )
    append_rows(rows, root, "fact_messages")
    return out


def booking_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return B.booking_details(wh.bookings, wh.events)


# --- application-table operations ----------------------------------------------------------


def list_page(spark: SparkSession, tables_dir: str, page: int = 3) -> DataFrame:
    return O.list_page(warehouse_for(spark, tables_dir).tables, page)


def list_child_pages(spark: SparkSession, tables_dir: str, page: int = 2, page_size: int = 50) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return O.list_child_pages(wh.members, wh.messages, wh.reactions, page, page_size)


def page_totals(spark: SparkSession, tables_dir: str, page_size: int = 250) -> DataFrame:
    return O.page_totals(warehouse_for(spark, tables_dir).tables, page_size)


def lookup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.lookup_by_key(warehouse_for(spark, tables_dir).users, read_raw(spark, tables_dir, "user_requests"))


def register_users(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Apply sign-up requests and append the created users to the user dimension."""
    wh = warehouse_for(spark, tables_dir)
    users, last = wh.users, wh.max_key("dim_users")
    if warehouse_dir is not None:  # earlier sign-ups there count
        users = read_table(spark, warehouse_dir, "dim_users")
        last = B.max_id(users, "user_id")
    outcomes, created = O.register_users(users, read_raw(spark, tables_dir, "user_requests"), last_user_id=last)
    outcomes = outcomes.checkpoint(eager=True)
    root = _scratch_warehouse(spark, wh, ("dim_users",), warehouse_dir)
    new_users = created.select(
        "user_id", "handle", F.coalesce("display_name", F.lit("")).alias("display_name"),
        F.lit(DEFAULT_AS_OF).cast("timestamp").alias("created_at"),
    )
    append_rows(new_users, root, "dim_users")
    return outcomes


def create_chats(spark: SparkSession, requests: DataFrame, request_members: DataFrame,
                 warehouse_dir: str) -> DataFrame:
    """Create chats and their member rows from request tables and append them to the warehouse."""
    outcomes, chats, members = O.create_chats(requests, request_members)
    outcomes = outcomes.checkpoint(eager=True)
    append_rows(chats, warehouse_dir, "dim_chats")
    append_rows(members, warehouse_dir, "bridge_chat_members")
    return outcomes


def append_messages(spark: SparkSession, tables_dir: str, requests: DataFrame,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Accept message requests, append the created ones to the message fact; outcome per request."""
    wh = warehouse_for(spark, tables_dir)
    messages, last = wh.messages, wh.max_key("fact_messages")
    if warehouse_dir is not None:  # messages posted there earlier can be replied to, and keep their ids
        messages = read_table(spark, warehouse_dir, "fact_messages")
        last = B.max_id(messages, "message_id")
    result = keep_table(O.append_messages(wh.chats, wh.users, messages, requests, last_message_id=last), "requests")
    root = _scratch_warehouse(spark, wh, ("fact_messages",), warehouse_dir)
    created = result.filter(F.col("outcome") == "created")
    body = F.coalesce(F.col("body"), F.lit(""))
    at = F.lit(DEFAULT_AS_OF).cast("timestamp")
    append_rows(created.select(
        "message_id", "chat_id", "sender_id", body.alias("body"), F.length(body).cast("int").alias("message_length"),
        at.alias("created_at"), F.lit(None).cast("timestamp").alias("edited_at"), "reply_to_id",
        utc_date(at).alias("created_day"), utc_hour(at).alias("created_hour"),
    ), root, "fact_messages")
    return result.select("seq", "outcome", "message_id")


def apply_reaction_changes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Outcome of each ordered add/remove request; the resulting reaction keys are saved."""
    wh = warehouse_for(spark, tables_dir)
    out = O.apply_reaction_changes(wh.reactions, wh.messages, read_raw(spark, tables_dir, "reaction_changes"))
    out = out.checkpoint(eager=True)
    O.reaction_state_after(wh.reactions, out).write.mode("overwrite").parquet(
        state_dir or scratch_path(spark, "reactions"))
    return out.select("seq", "outcome", "present_after")


def toggle_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return O.toggle_reactions(wh.reactions, wh.messages, read_raw(spark, tables_dir, "reaction_changes"))


def reaction_tally(spark: SparkSession, tables_dir: str, viewer: int = 2) -> DataFrame:
    return O.reaction_tally(warehouse_for(spark, tables_dir).reactions, viewer)


def chat_timeline(spark: SparkSession, tables_dir: str, viewer: int = 2, n: int = 100) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return O.chat_timeline(wh.messages, wh.reactions, viewer, n)


def chat_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return O.chat_labels(wh.chats, wh.members, wh.users)


def search_users(spark: SparkSession, tables_dir: str, searcher: int = 2, queries=O.DEFAULT_SEARCHES) -> DataFrame:
    return O.search_users(warehouse_for(spark, tables_dir).users, searcher, queries)


def classify_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return O.classify_subscriptions(read_raw(spark, tables_dir, "connection_events"), wh.chats, wh.members)


def activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse_for(spark, tables_dir)
    return O.activity_feed(wh.chats, wh.messages, wh.reactions, wh.bookings)


# --- metrics and logs ----------------------------------------------------------------------


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "metric_samples")


def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.select_series(_samples(spark, tables_dir))


def gauge_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.gauge_by(_samples(spark, tables_dir))


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.counter_rate(_samples(spark, tables_dir))


def cpu_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.cpu_usage(_samples(spark, tables_dir))


def histogram_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.histogram_quantile(_samples(spark, tables_dir))


def rate_ratio(spark: SparkSession, tables_dir: str, scale: float = 1.0) -> DataFrame:
    return MT.rate_ratio(_samples(spark, tables_dir), scale)


def combine_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.combine_series(_samples(spark, tables_dir))


def summarize_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.summarize_series(MT.cpu_usage(_samples(spark, tables_dir)))


def route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.route_logs(read_raw(spark, tables_dir, "log_lines"))


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.parse_logs(LG.route_logs(read_raw(spark, tables_dir, "log_lines")))


def tail_logs(spark: SparkSession, tables_dir: str, matchers=(("job", "=", "temporal"),), limit: int = 1000) -> DataFrame:
    return LG.tail_logs(LG.route_logs(read_raw(spark, tables_dir, "log_lines")), matchers, limit)


def apply_retention(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep log lines of the last 168 hours and samples of the last 200 hours; write what is kept.

    Kept rows are written partitioned by UTC day, so later retention runs
    drop whole expired days by partition pruning.
    """
    logs = read_raw(spark, tables_dir, "log_lines")
    samples = _samples(spark, tables_dir)
    root = out_dir or scratch_path(spark, "retained")
    for name, df, hours in (("log_lines", logs, 168), ("metric_samples", samples, 200)):
        kept, _ = LG.apply_retention(df, hours)
        kept.withColumn("day", utc_date(F.col("ts"))).write.mode("overwrite").partitionBy("day").parquet(
            f"{root}/{name}")
    return LG.retention_counts("log_lines", logs, 168).unionByName(
        LG.retention_counts("metric_samples", samples, 200))


# --- incremental loads and backfills -------------------------------------------------------


def incremental_extract(spark: SparkSession, tables_dir: str, since: str | None = "2024-01-27T00:00:00Z",
                        cursors: DataFrame | None = None) -> DataFrame:
    """Cleansed rows of each entity changed since a time, 'watermark:auto' (per-entity cursors) or nothing."""
    raw = _raw(spark, tables_dir)
    start = LD.resolve_since(spark, since, cursors)
    messages = M.upsert_messages(None, C.clean_messages(raw["messages"]))
    return LD.extract_summary(LD.incremental_extract(raw, start, messages))


def advance_watermarks(spark: SparkSession, tables_dir: str, since: str = "2024-01-27T00:00:00Z",
                       root: str | None = None) -> DataFrame:
    """Advance per-entity load cursors from the rows selected since a time; cursors never move back.

    Starts from a cursor table holding only users = 2024-01-30 00:00 UTC when
    no warehouse folder with cursors is given; the new cursors are written there.
    """
    root = root or scratch_path(spark, "warehouse")
    cursors = read_table(spark, root, "etl_watermarks")
    if cursors.isEmpty():
        start = datetime(2024, 1, 30, tzinfo=timezone.utc)
        cursors = spark.createDataFrame([("users", start, start)], "key string, value timestamp, updated_at timestamp")
    raw = _raw(spark, tables_dir)
    messages = M.upsert_messages(None, C.clean_messages(raw["messages"]))
    selected = LD.incremental_extract(raw, LD.resolve_since(spark, since, None), messages)
    new = LD.advance_watermarks(cursors, LD.cursor_candidates(selected), list(LD.INCREMENTAL_ENTITIES))
    new = new.checkpoint(eager=True)
    write_table(new, root, "etl_watermarks")
    return read_table(spark, root, "etl_watermarks")


def incremental_load(spark: SparkSession, tables_dir: str, since: str = "watermark:auto",
                     warehouse_dir: str | None = None) -> DataFrame:
    """Incremental run into a warehouse folder (a fresh one by default); rows loaded per entity."""
    root = warehouse_dir or scratch_path(spark, "warehouse")
    counts = LD.incremental_load(spark, _raw(spark, tables_dir), root, since)
    return spark.createDataFrame([(e, int(counts.get(e, 0))) for e in LD.INCREMENTAL_ENTITIES],
                                 "entity string, rows_loaded bigint")


def backfill_messages(spark: SparkSession, tables_dir: str, ranges=None, page_size: int = 250,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Reload page ranges of chats' messages and their reactions.

    Default ranges: pages 2-3 of chat 1, and page 1 of the chat with the
    second most messages.
    """
    raw = _raw(spark, tables_dir)
    if ranges is None:
        messages = M.upsert_messages(None, C.clean_messages(raw["messages"]))
        top = messages.groupBy("chat_id").count().orderBy(F.desc("count"), F.asc("chat_id")).limit(2).collect()
        second = top[1]["chat_id"] if len(top) > 1 else None
        ranges = [(1, 2, 3)] + ([(second, 1, None)] if second is not None else [])
    root = warehouse_dir or scratch_path(spark, "warehouse")
    return LD.backfill_messages(spark, raw, root, ranges, page_size)


# --- streams -------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_path(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_message_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "ingest")
    return ST.stream_message_ingest(spark, tables_dir, warehouse_dir or out, checkpoint or ck)


def stream_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "dedup")
    return ST.stream_dedup(spark, tables_dir, out_dir or out, checkpoint or ck)


def stream_fanout(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "fanout")
    return ST.stream_fanout(spark, tables_dir, out_dir or out, checkpoint or ck)


def stream_active_connections(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "connections")
    return ST.stream_active_connections(spark, tables_dir, out_dir or out, checkpoint or ck)


def stream_traffic_rates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "traffic")
    return ST.stream_traffic_rates(spark, tables_dir, out_dir or out, checkpoint or ck)


def stream_bookings(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Book keyword messages as they arrive, against the full load's bookings."""
    wh = warehouse_for(spark, tables_dir)
    out, ck = _stream_dirs(spark, "bookings")
    root = _scratch_warehouse(spark, wh, ("fact_bookings", "fact_booking_events"), warehouse_dir)
    return ST.stream_bookings(spark, tables_dir, root, checkpoint or ck, wh.chats, wh.users)


def booking_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly booking outcomes per type, with the share confirmed within seven days."""
    wh = warehouse_for(spark, tables_dir)
    return R.booking_funnel(wh.bookings, wh.events)
