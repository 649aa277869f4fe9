"""The service's application-table operations, applied to whole tables at once.

Each request handler of the chat service (list a page, look a user up, sign
up, create a chat, post a message, react, open a live connection) becomes a
DataFrame operator over a whole table of requests. An HTTP 404 or 409 becomes
an ``outcome`` value; new ids continue after the table's largest id in
request order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tertulia import DEFAULT_AS_OF
from tertulia.session import keep_table
from tertulia.functions.ranking import rows_at_positions, sequential_ids
from tertulia.functions.text import PY_WHITESPACE, is_missing_id
from tertulia.operators.bookings import max_id
from tertulia.operators.integrity import flag_unknown, unknown_keys

# Listing orders and page-size limits of the top-level resources:
# resource -> (table, id column, order, default page size, largest page size).
LISTINGS = {
    "users": ("dim_users", "user_id", "newest", 50, 250),
    "chats": ("dim_chats", "chat_id", "newest", 50, 250),
    "bookings": ("fact_bookings", "booking_id", "id", 250, 1000),
    "booking_events": ("fact_booking_events", "event_id", "id", 250, 1000),
}


def _listing_order(id_col: str, kind: str) -> list[Column]:
    if kind == "newest":
        return [F.desc("created_at"), F.desc(id_col)]
    return [F.asc(id_col)]


def list_page(tables: dict[str, DataFrame], page: int = 3, page_sizes: dict[str, int] | None = None) -> DataFrame:
    """One numbered page of each top-level resource in its listing order.

    The page is a top-k of ``page * page_size`` rows followed by an offset, so
    only that many rows per task are kept, whatever the table size.
    """
    if page < 1:
        raise ValueError("page starts at 1")
    parts = []
    for resource, (table, id_col, kind, default_size, largest) in LISTINGS.items():
        size = (page_sizes or {}).get(resource, default_size)
        if size < 1 or size > largest:
            raise ValueError(f"page_size for {resource} must be between 1 and {largest}")
        order = _listing_order(id_col, kind)
        rows = tables[table].select(id_col, *(["created_at"] if kind == "newest" else []))
        window = rows.orderBy(*order).offset((page - 1) * size).limit(size)
        placed = window.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
        parts.append(placed.select(F.lit(resource).alias("resource"), "position", F.col(id_col).alias("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _child_page(df: DataFrame, resource: str, parent: str, order: list[Column], lo: int, hi: int,
                cols: dict[str, Column]) -> DataFrame:
    kept = rows_at_positions(df, [parent], order, lo, hi, "_rn")
    return kept.select(
        F.lit(resource).alias("resource"),
        F.col(parent).alias("parent_id"),
        (F.col("_rn") - lo).cast("int").alias("position"),
        cols.get("user_id", F.lit(None).cast("long")).alias("user_id"),
        cols.get("message_id", F.lit(None).cast("long")).alias("message_id"),
        cols.get("emoji", F.lit(None).cast("string")).alias("emoji"),
    )


def list_child_pages(members: DataFrame, messages: DataFrame, reactions: DataFrame, page: int = 2,
                     page_size: int = 50) -> DataFrame:
    """The same numbered page within every parent, newest first."""
    if page < 1 or page_size < 1 or page_size > 250:
        raise ValueError("page starts at 1 and page_size is between 1 and 250")
    lo, hi = (page - 1) * page_size, page * page_size
    m = _child_page(members, "members", "chat_id", [F.desc("joined_at"), F.desc("user_id")], lo, hi,
                    {"user_id": F.col("user_id")})
    g = _child_page(messages, "messages", "chat_id", [F.desc("created_at"), F.desc("message_id")], lo, hi,
                    {"message_id": F.col("message_id")})
    r = _child_page(reactions, "reactions", "message_id",
                    [F.desc("created_at"), F.desc("user_id"), F.desc("emoji")], lo, hi,
                    {"user_id": F.col("user_id"), "emoji": F.col("emoji")})
    return m.unionByName(g).unionByName(r)


def _pages(total: Column, page_size: int, at_least: int) -> Column:
    pages = F.ceil(total / F.lit(page_size)).cast("long")
    return F.greatest(pages, F.lit(at_least).cast("long"))


def page_totals(tables: dict[str, DataFrame], page_size: int = 250) -> DataFrame:
    """Item totals and page counts of every listing; empty lists have 0 pages, bookings at least 1."""
    parts = []
    for resource, (table, _, _, _, _) in LISTINGS.items():
        at_least = 1 if resource in ("bookings", "booking_events") else 0
        cnt = tables[table].agg(F.count(F.lit(1)).alias("total"))
        parts.append(cnt.select(
            F.lit(resource).alias("resource"), F.lit(None).cast("long").alias("parent_id"),
            F.col("total").cast("long"), _pages(F.col("total"), page_size, at_least).alias("total_pages"),
        ))
    chats = tables["dim_chats"].select("chat_id")
    for resource, table in (("members", "bridge_chat_members"), ("messages", "fact_messages")):
        per = tables[table].groupBy("chat_id").agg(F.count(F.lit(1)).alias("n"))
        joined = chats.join(per, "chat_id", "left").select(
            F.lit(resource).alias("resource"), F.col("chat_id").alias("parent_id"),
            F.coalesce("n", F.lit(0)).cast("long").alias("total"),
        )
        parts.append(joined.withColumn("total_pages", _pages(F.col("total"), page_size, 0)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _handles(users: DataFrame) -> DataFrame:
    """Lowest user id per exact handle; empty handles never match."""
    return users.filter(F.col("handle").isNotNull() & (F.col("handle") != "")).groupBy("handle").agg(
        F.min("user_id").alias("user_id")
    )


def lookup_by_key(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve requested handles by exact, case-sensitive match; mark misses."""
    return requests.select("seq", "handle").join(_handles(users), "handle", "left").select(
        "seq", "handle", "user_id", F.col("user_id").isNotNull().alias("found")
    )


def register_users(users: DataFrame, requests: DataFrame, last_user_id: int | None = None,
                   ) -> tuple[DataFrame, DataFrame]:
    """Apply sign-up requests in seq order: new handles create users, taken ones resolve to them.

    Returns ``(outcomes, created)``: one outcome row per request, and the new
    users (handle and display name of each handle's first request).
    """
    reqs = requests.select("seq", "handle", "display_name")
    usable = reqs.filter(F.col("handle").isNotNull() & (F.col("handle") != ""))
    existing = _handles(users)
    fresh = usable.join(existing.select("handle"), "handle", "left_anti")
    firsts = fresh.groupBy("handle").agg(
        F.min("seq").alias("first_seq"), F.min_by("display_name", F.col("seq")).alias("display_name")
    )
    base = last_user_id if last_user_id is not None else max_id(users, "user_id")
    created = sequential_ids(firsts, [F.col("first_seq")], name="_rank").select(
        (F.lit(base) + F.col("_rank")).cast("long").alias("user_id"), "handle", "display_name", "first_seq"
    )
    known = existing.select("handle", F.col("user_id").alias("_old")).join(
        created.select("handle", F.col("user_id").alias("_new"), "first_seq"), "handle", "full_outer"
    )
    joined = reqs.join(known, "handle", "left")
    outcome = (
        F.when(F.col("handle").isNull() | (F.col("handle") == ""), F.lit("rejected"))
        .when(F.col("_old").isNotNull(), F.lit("conflict"))
        .when(F.col("seq") == F.col("first_seq"), F.lit("created"))
        .otherwise(F.lit("conflict"))
    )
    outcomes = joined.select(
        "seq", "handle",
        F.when(F.col("handle").isNull() | (F.col("handle") == ""), F.lit(None).cast("long"))
        .otherwise(F.coalesce("_old", "_new")).alias("user_id"),
        outcome.alias("outcome"),
    )
    return outcomes, created.drop("first_seq")


def create_chats(requests: DataFrame, request_members: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 first_chat_id: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create chats from requests ``(request_id, order, type, title)`` and their listed members.

    ``request_members`` holds ``(request_id, user_id)``; a request's member
    list may also be given as an array column ``members``, exploded first.
    Only types ``dm`` and ``group`` are accepted; accepted requests get chat
    ids in request order from ``first_chat_id``. Returns ``(outcomes, chats,
    members)``.
    """
    accepted = requests.filter(F.col("type").isin("dm", "group"))
    numbered = sequential_ids(accepted.select("request_id", "order"), [F.col("order"), F.col("request_id")],
                              name="_rank")
    ids = numbered.select("request_id", (F.col("_rank") + F.lit(first_chat_id - 1)).cast("long").alias("chat_id"))
    listed = request_members.select("request_id", "user_id").distinct()
    new_members = listed.join(ids, "request_id").select(
        "chat_id", "user_id", F.lit("member").alias("role"), F.lit(as_of).cast("timestamp").alias("joined_at")
    )
    counts = listed.join(ids, "request_id").groupBy("request_id").agg(F.count(F.lit(1)).alias("members"))
    outcomes = requests.select("request_id").join(ids, "request_id", "left").join(counts, "request_id", "left").select(
        "request_id", "chat_id",
        F.when(F.col("chat_id").isNotNull(), F.lit("created")).otherwise(F.lit("rejected")).alias("outcome"),
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
    )
    chats = accepted.join(ids, "request_id").select(
        "chat_id", "type", "title", F.lit(as_of).cast("timestamp").alias("created_at")
    )
    return outcomes, chats, new_members


def append_messages(chats: DataFrame, users: DataFrame, messages: DataFrame, requests: DataFrame,
                    last_message_id: int | None = None) -> DataFrame:
    """Accept message requests whose chat, sender and reply target exist; number them in seq order.

    The ids that name nothing are found first and flag the requests, so message
    texts need not be shuffled for the checks; membership is not checked.
    """
    parents = {"chat_id": chats.select("chat_id"), "sender_id": users.select("user_id"),
               "reply_to_id": messages.select("message_id")}
    unknown = unknown_keys([requests], parents)
    checked = requests
    for column in parents:
        checked = flag_unknown(checked, column, unknown, f"_no_{column}")
    outcome = (
        F.when(F.col("chat_id").isNull() | F.col("_no_chat_id").isNotNull(), F.lit("chat_not_found"))
        .when(F.col("sender_id").isNull() | F.col("_no_sender_id").isNotNull(), F.lit("sender_not_found"))
        .when(F.col("_no_reply_to_id").isNotNull(), F.lit("reply_not_found"))
        .otherwise(F.lit("created"))
    )
    tagged = checked.withColumn("outcome", outcome)
    base = last_message_id if last_message_id is not None else max_id(messages, "message_id")
    created = sequential_ids(tagged.filter(F.col("outcome") == "created"), [F.col("seq")], name="_rank").withColumn(
        "message_id", (F.lit(base) + F.col("_rank")).cast("long")
    ).drop("_rank")
    rejected = tagged.filter(F.col("outcome") != "created").withColumn("message_id", F.lit(None).cast("long"))
    return created.unionByName(rejected).drop(*[f"_no_{column}" for column in parents])


def apply_reaction_changes(reactions: DataFrame, messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ordered add/remove requests per (message, user, emoji) and give each its outcome.

    A request's outcome depends only on whether its key is present before it,
    which is the effect of the last *effective* request before it (an add on
    a known message makes the key present, a remove makes it absent) or else
    the starting state.

    The log is range-partitioned by (key, seq), so a key with a huge run of
    requests spans several partitions. Within a partition the last effect so
    far comes from a window over that partition's rows of the key; across
    partitions it is carried from a window over one summary row per
    (partition, key), which for any key has at most one row per partition.
    """
    key = ["message_id", "user_id", "emoji"]
    present0 = reactions.select(*key).distinct().withColumn("_initial", F.lit(True))
    known = messages.select("message_id", F.lit(True).alias("_known"))
    c = changes.select(*key, "op", "seq").join(known, "message_id", "left").join(present0, key, "left")
    effect = (
        F.when((F.col("op") == "add") & F.col("_known").isNotNull(), F.lit(True))
        .when(F.col("op") == "remove", F.lit(False))
    )
    c = c.withColumn("_initial", F.coalesce("_initial", F.lit(False))).withColumn("_effect", effect)
    ranged = keep_table(
        c.repartitionByRange(*[F.col(k) for k in key], F.col("seq")).withColumn("_pid", F.spark_partition_id()), "changes"
    )
    earlier = Window.partitionBy("_pid", *key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.last("_effect", ignorenulls=True).over(earlier))
    before_part = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_pid", *key).agg(F.max_by("_effect", F.when(F.col("_effect").isNotNull(), F.col("seq"))).alias("_last"))
    carries = parts.withColumn("_carry", F.last("_last", ignorenulls=True).over(before_part)).drop("_last")
    carries = carries.select([F.col(k).alias(f"_c{k}") for k in ("_pid", *key)] + ["_carry"])
    same = [F.col(k).eqNullSafe(F.col(f"_c{k}")) for k in ("_pid", *key)]
    c = local.join(carries, same, "left").withColumn(
        "_before", F.coalesce(F.col("_local"), F.col("_carry"), F.col("_initial")))
    outcome = (
        F.when(F.col("op") == "add",
               F.when(F.col("_known").isNull(), F.lit("message_not_found"))
               .when(F.col("_before"), F.lit("conflict")).otherwise(F.lit("added")))
        .when(F.col("op") == "remove", F.when(F.col("_before"), F.lit("removed")).otherwise(F.lit("not_found")))
        .otherwise(F.lit("invalid"))
    )
    return c.select(
        "seq", *key, outcome.alias("outcome"), F.coalesce(F.col("_effect"), F.col("_before")).alias("present_after")
    )


def reaction_state_after(reactions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The reaction keys present after applying changes: untouched keys plus each changed key's last state."""
    key = ["message_id", "user_id", "emoji"]
    last = outcomes.groupBy(*key).agg(F.max_by("present_after", F.col("seq")).alias("present"))
    untouched = reactions.select(*key).join(last.select(*key), key, "left_anti")
    return untouched.unionByName(last.filter(F.col("present")).select(*key))


def toggle_reactions(reactions: DataFrame, messages: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each request is a click toggling its key; a key ends present when its click count flips it on."""
    key = ["message_id", "user_id", "emoji"]
    on_known = clicks.join(messages.select("message_id"), "message_id", "left_semi")
    counted = on_known.groupBy(*key).agg(F.count(F.lit(1)).alias("clicks"))
    initial = reactions.select(*key).distinct().withColumn("_was", F.lit(True))
    joined = counted.join(initial, key, "left")
    odd = (F.col("clicks") % 2) == 1
    return joined.select(*key, "clicks", (F.coalesce("_was", F.lit(False)) != odd).alias("present"))


def reaction_tally(reactions: DataFrame, viewer: int = 2) -> DataFrame:
    return reactions.groupBy("message_id", "emoji").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("user_id") == viewer).alias("mine")
    )


def chat_timeline(messages: DataFrame, reactions: DataFrame, viewer: int = 2, n: int = 100) -> DataFrame:
    """Each chat's latest ``n`` messages, oldest first, with reaction counts and an own-message flag."""
    latest = Window.partitionBy("chat_id").orderBy(F.desc("created_at"), F.desc("message_id"))
    top = messages.select("chat_id", "message_id", "sender_id", "created_at").withColumn(
        "_rn", F.row_number().over(latest)
    ).filter(F.col("_rn") <= n)
    oldest = Window.partitionBy("chat_id").orderBy("created_at", "message_id")
    placed = top.withColumn("position", F.row_number().over(oldest).cast("int"))
    counts = reactions.join(top.select("message_id"), "message_id", "left_semi").groupBy("message_id").agg(
        F.count(F.lit(1)).alias("reactions")
    )
    return placed.join(counts, "message_id", "left").select(
        "chat_id", "position", "message_id", "sender_id", "created_at",
        F.coalesce("reactions", F.lit(0)).cast("long").alias("reactions"),
        F.coalesce(F.col("sender_id") == viewer, F.lit(False)).alias("own"),
    )


def chat_labels(chats: DataFrame, members: DataFrame, users: DataFrame) -> DataFrame:
    """The label each member sees for each chat: the other member's name in a DM, the title otherwise.

    The other member of a DM is the latest-joined member who is not the
    viewer, so per chat only its two latest members are needed: the top one,
    or the runner-up when the viewer is the top one. No member pairs are built.
    """
    latest = F.struct("joined_at", "user_id")
    first = members.groupBy("chat_id").agg(F.max(latest).alias("_t1"))
    second = (
        members.join(first, "chat_id").filter(F.col("user_id") != F.col("_t1.user_id"))
        .groupBy("chat_id").agg(F.max(latest).alias("_t2"))
    )
    rows = (
        members.select(F.col("user_id").alias("viewer_id"), "chat_id")
        .join(chats.select("chat_id", "type", "title"), "chat_id")
        .join(first, "chat_id", "left").join(second, "chat_id", "left")
    )
    other = F.when(F.col("_t1.user_id") != F.col("viewer_id"), F.col("_t1.user_id")).otherwise(F.col("_t2.user_id"))
    names = users.select(F.col("user_id").alias("_other"), F.col("display_name").alias("_name"))
    labelled = rows.withColumn("_other", other).join(names, "_other", "left")
    dm_label = F.when(F.col("_name").isNotNull() & (F.col("_name") != ""), F.col("_name")).otherwise(
        F.lit("unknown user")
    )
    group_label = F.when(F.col("title").isNotNull() & (F.col("title") != ""), F.col("title")).otherwise(
        F.lit("untitled group")
    )
    return labelled.select(
        "viewer_id", "chat_id", F.when(F.col("type") == "dm", dm_label).otherwise(group_label).alias("label")
    )


DEFAULT_SEARCHES = ("ka", "ÑE", "ló ", "   ", "tequixi")


def search_users(users: DataFrame, searcher: int = 2, queries=DEFAULT_SEARCHES) -> DataFrame:
    """Case-insensitive substring search of handles and display names, excluding the searcher.

    Queries are a caller's parameter list: each becomes one filter over the
    user table, and the filters are unioned, so no join is needed.
    """
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    handle, name = F.lower(F.col("handle")), F.lower(F.col("display_name"))
    others = users.filter(F.col("user_id") != searcher)
    parts = []
    for q in queries:
        if q is None or q.strip(PY_WHITESPACE) == "":
            continue
        needle = q.lower()
        hit = F.coalesce(handle.contains(needle), F.lit(False)) | F.coalesce(name.contains(needle), F.lit(False))
        parts.append(others.filter(hit).select(F.lit(q).alias("query"), "user_id"))
    if not parts:
        schema = StructType([StructField("query", StringType()), StructField("user_id", LongType())])
        return users.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def connection_requests(events: DataFrame) -> DataFrame:
    """One subscription request per connection: its earliest distinct 'connected' event."""
    return events.filter(F.col("status") == "connected").groupBy("connection_id").agg(
        F.min_by(F.struct("chat_id", "user_id"), F.col("ts")).alias("_r")
    ).select("connection_id", "_r.chat_id", "_r.user_id")


def classify_subscriptions(events: DataFrame, chats: DataFrame, members: DataFrame) -> DataFrame:
    """Rejected for an unknown chat; else anonymous, member or non-member (read-only)."""
    reqs = connection_requests(events)
    known = chats.select("chat_id", F.lit(True).alias("_chat"))
    member = members.select("chat_id", "user_id", F.lit(True).alias("_member"))
    joined = reqs.join(known, "chat_id", "left").join(member, ["chat_id", "user_id"], "left")
    access = (
        F.when(F.col("_chat").isNull(), F.lit("rejected"))
        .when(is_missing_id(F.col("user_id")), F.lit("anonymous"))
        .when(F.col("_member").isNotNull(), F.lit("member"))
        .otherwise(F.lit("non_member"))
    )
    return joined.select("connection_id", "chat_id", "user_id", access.alias("access"))


def _props(**fields: Column) -> Column:
    """JSON object text with string values, keys sorted, NULL values left out."""
    return F.to_json(F.struct(*[fields[k].cast("string").alias(k) for k in sorted(fields)]))


def activity_feed(chats: DataFrame, messages: DataFrame, reactions: DataFrame, bookings: DataFrame) -> DataFrame:
    """One product-event log from the warehouse: chats created, messages sent, reactions, bookings."""
    cols = ["event", "ts", "user_id", "props"]
    c = chats.select(F.lit("Chat Created").alias("event"), F.col("created_at").alias("ts"),
                     F.lit(None).cast("long").alias("user_id"), _props(type=F.col("type")).alias("props"))
    m = messages.select(
        F.lit("Message Sent").alias("event"), F.col("created_at").alias("ts"), F.col("sender_id").alias("user_id"),
        _props(length=F.col("message_length"),
               has_reply=F.when(F.col("reply_to_id").isNotNull(), F.lit("true")).otherwise(F.lit("false"))
               ).alias("props"),
    )
    r = reactions.select(F.lit("Reaction Added").alias("event"), F.col("created_at").alias("ts"), "user_id",
                         _props(emoji=F.col("emoji")).alias("props"))
    b = bookings.select(F.lit("Booking Created").alias("event"), F.col("created_at").alias("ts"), "user_id",
                        _props(booking_type=F.col("booking_type")).alias("props"))
    return c.select(*cols).unionByName(m.select(*cols)).unionByName(r.select(*cols)).unionByName(b.select(*cols))

