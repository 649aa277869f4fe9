"""Declared schemas and the table model: keys, frozen columns and foreign keys.

Raw tables are read with these schemas, never inferred. The warehouse model
drives the upserts (which columns are keys, which keep their first value and
which follow the latest row) and the constraint checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Raw records as the service's loaders receive them; times are ISO-8601 text
# and ``seq`` is arrival order.
RAW_DDL = {
    "users": "id bigint, handle string, display_name string, created_at string, seq bigint",
    "chats": "id bigint, type string, title string, created_at string, seq bigint",
    "members": "chat_id bigint, user_id bigint, role string, joined_at string, seq bigint",
    "messages": (
        "id bigint, chat_id bigint, sender_id bigint, body string, created_at string, "
        "edited_at string, reply_to_id bigint, seq bigint"
    ),
    "reactions": "message_id bigint, user_id bigint, emoji string, created_at string, seq bigint",
    "bookings": (
        "id bigint, chat_id bigint, user_id bigint, message_id bigint, booking_type string, "
        "booking_date string, status string, created_at string, seq bigint"
    ),
    "booking_events": "id bigint, booking_id bigint, event_type string, created_at string, seq bigint",
    "reaction_changes": "message_id bigint, user_id bigint, emoji string, op string, seq bigint",
    "user_requests": "handle string, display_name string, seq bigint",
    "connection_events": (
        "connection_id bigint, chat_id bigint, user_id bigint, status string, ts timestamp"
    ),
    "metric_samples": "metric string, labels string, ts timestamp, value double",
    "log_lines": "ts timestamp, service string, container string, line string",
}

WAREHOUSE_DDL = {
    "dim_users": "user_id bigint, handle string, display_name string, created_at timestamp",
    "dim_chats": "chat_id bigint, type string, title string, created_at timestamp",
    "bridge_chat_members": "chat_id bigint, user_id bigint, role string, joined_at timestamp",
    "fact_messages": (
        "message_id bigint, chat_id bigint, sender_id bigint, body string, message_length int, "
        "created_at timestamp, edited_at timestamp, reply_to_id bigint, created_day date, "
        "created_hour int"
    ),
    "fact_reactions": (
        "message_id bigint, user_id bigint, emoji string, chat_id bigint, created_at timestamp, "
        "created_day date, created_hour int"
    ),
    "fact_bookings": (
        "booking_id bigint, chat_id bigint, user_id bigint, message_id bigint, "
        "booking_type string, booking_date timestamp, status string, created_at timestamp, "
        "created_day date, created_hour int"
    ),
    "fact_booking_events": (
        "event_id bigint, booking_id bigint, event_type string, created_at timestamp, "
        "created_day date, created_hour int"
    ),
    "etl_watermarks": "key string, value timestamp, updated_at timestamp",
    # keys of entities whose rows wait for a parent that hasn't arrived; each uses the key columns it has
    "etl_waiting": "entity string, parent string, parent_id bigint, chat_id bigint, user_id bigint, message_id bigint, emoji string",
}


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a flat DDL string, without needing a Spark session."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])


def warehouse_schema(name: str) -> StructType:
    return StructType.fromDDL(WAREHOUSE_DDL[name])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str  # warehouse table
    parent_column: str
    on_delete: str  # 'cascade' or 'set_null'


@dataclass(frozen=True)
class TableModel:
    """How a warehouse table is keyed, merged, partitioned and constrained."""

    name: str
    entity: str  # raw entity it is loaded from
    key: tuple[str, ...]
    frozen: tuple[str, ...] = ()  # columns that keep the value of the first row by seq
    nullable: tuple[str, ...] = ()  # columns without a NOT NULL constraint
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return ddl_columns(WAREHOUSE_DDL[self.name])

    @property
    def updated(self) -> tuple[str, ...]:
        """Columns that follow the row with the highest seq."""
        return tuple(c for c in self.columns if c not in self.key and c not in self.frozen)


TABLES: dict[str, TableModel] = {
    "dim_users": TableModel("dim_users", "users", ("user_id",)),
    "dim_chats": TableModel("dim_chats", "chats", ("chat_id",), nullable=("title",)),
    "bridge_chat_members": TableModel(
        "bridge_chat_members",
        "members",
        ("chat_id", "user_id"),
        foreign_keys=(
            ForeignKey("chat_id", "dim_chats", "chat_id", "cascade"),
            ForeignKey("user_id", "dim_users", "user_id", "cascade"),
        ),
    ),
    "fact_messages": TableModel(
        "fact_messages",
        "messages",
        ("message_id",),
        frozen=("chat_id", "sender_id"),
        nullable=("sender_id", "edited_at", "reply_to_id"),
        foreign_keys=(
            ForeignKey("chat_id", "dim_chats", "chat_id", "cascade"),
            ForeignKey("sender_id", "dim_users", "user_id", "set_null"),
        ),
        partition_by="created_day",
    ),
    "fact_reactions": TableModel(
        "fact_reactions",
        "reactions",
        ("message_id", "user_id", "emoji"),
        frozen=("chat_id",),
        foreign_keys=(
            ForeignKey("message_id", "fact_messages", "message_id", "cascade"),
            ForeignKey("chat_id", "dim_chats", "chat_id", "cascade"),
            ForeignKey("user_id", "dim_users", "user_id", "cascade"),
        ),
        partition_by="created_day",
    ),
    "fact_bookings": TableModel(
        "fact_bookings",
        "bookings",
        ("booking_id",),
        frozen=("chat_id", "user_id", "message_id"),
        nullable=("message_id", "booking_type", "booking_date"),
        foreign_keys=(
            ForeignKey("chat_id", "dim_chats", "chat_id", "cascade"),
            ForeignKey("user_id", "dim_users", "user_id", "cascade"),
            ForeignKey("message_id", "fact_messages", "message_id", "set_null"),
        ),
        partition_by="created_day",
    ),
    "fact_booking_events": TableModel(
        "fact_booking_events",
        "booking_events",
        ("event_id",),
        foreign_keys=(ForeignKey("booking_id", "fact_bookings", "booking_id", "cascade"),),
        partition_by="created_day",
    ),
}

#: Load order: parents before children.
LOAD_ORDER = (
    "dim_users",
    "dim_chats",
    "bridge_chat_members",
    "fact_messages",
    "fact_reactions",
    "fact_bookings",
    "fact_booking_events",
)

ENTITY_OF = {t: TABLES[t].entity for t in LOAD_ORDER}
TABLE_OF = {e: t for t, e in ENTITY_OF.items()}
