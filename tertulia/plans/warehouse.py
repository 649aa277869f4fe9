"""The full load: raw tables -> cleansed, merged, constraint-checked star schema.

Tables are loaded parents first (users, chats, members, messages, reactions,
bookings, booking events). For each table the plan is: cleanse, keep only
children of loaded parents (members and messages need a loaded chat;
reactions a loaded message), merge into the stored table by key, quarantine
merged rows whose foreign keys name no parent, and write the result as a new
table version. Each written table is read back before its children are
loaded, which cuts the lineage at every table boundary: a lost executor only
recomputes the current table, never the whole chain.

``rows_loaded`` counts rows submitted to each upsert (repeats included), less
the rows of quarantined keys; the counts are observed during the writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tertulia import DEFAULT_AS_OF
from tertulia.operators import cleanse
from tertulia.operators.integrity import BROKEN_COLUMN, flag_broken_keys, parent_keys, unknown_keys
from tertulia.operators.merge import ROWS_COLUMN, merge
from tertulia.schemas import ENTITY_OF, LOAD_ORDER, TABLES
from tertulia.session import keep_table

#: Load order in levels: each table's parents are in earlier levels.
LOAD_LEVELS = (
    ("dim_users", "dim_chats"),
    ("bridge_chat_members", "fact_messages"),
    ("fact_reactions", "fact_bookings"),
    ("fact_booking_events",),
)
from tertulia.sources.warehouse import read_table, write_table


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames, by warehouse name."""

    tables: dict[str, DataFrame]
    root: str | None = None
    load_counts: dict[str, int] = field(default_factory=dict)
    flagged: dict[str, DataFrame] = field(default_factory=dict)
    #: Largest key of each single-key table, observed while it was written.
    max_keys: dict[str, int] = field(default_factory=dict)

    def max_key(self, name: str) -> int:
        """The table's largest key (0 when empty), from the load if it was observed, else by a scan."""
        if name in self.max_keys:
            return self.max_keys[name]
        from tertulia.operators.bookings import max_id

        return max_id(self.tables[name], TABLES[name].key[0])

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def users(self) -> DataFrame:
        return self.tables["dim_users"]

    @property
    def chats(self) -> DataFrame:
        return self.tables["dim_chats"]

    @property
    def members(self) -> DataFrame:
        return self.tables["bridge_chat_members"]

    @property
    def messages(self) -> DataFrame:
        return self.tables["fact_messages"]

    @property
    def reactions(self) -> DataFrame:
        return self.tables["fact_reactions"]

    @property
    def bookings(self) -> DataFrame:
        return self.tables["fact_bookings"]

    @property
    def events(self) -> DataFrame:
        return self.tables["fact_booking_events"]

    def register_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view so ``spark.sql`` can query it."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(f"{prefix}{name}")


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse({t: read_table(spark, root, t) for t in LOAD_ORDER}, root=root)


def cleansed_batch(
    table: str,
    raw: dict[str, DataFrame],
    loaded: dict[str, DataFrame],
    as_of: datetime,
    strict_messages: bool = False,
    unknown: DataFrame | None = None,
) -> DataFrame:
    """Cleansed rows of one entity, restricted to children of loaded parents.

    ``unknown`` holds the raw rows' ids that name no parent (:func:`unknown_keys`), if they were looked up before.
    """
    entity = ENTITY_OF[table]
    src = raw[entity]
    if table == "dim_users":
        return cleanse.clean_users(src, as_of)
    if table == "dim_chats":
        return cleanse.clean_chats(src, as_of)
    chats, having = loaded["dim_chats"].select("chat_id"), "left_semi"
    if unknown is not None:  # far fewer than the chats
        chats, having = unknown.filter(F.col("column") == "chat_id").select(F.col("id").alias("chat_id")), "left_anti"
    if table == "bridge_chat_members":
        return cleanse.clean_members(src, as_of).join(chats, "chat_id", having)
    if table == "fact_messages":
        return cleanse.clean_messages(src, as_of, strict=strict_messages).join(chats, "chat_id", having)
    if table == "fact_reactions":
        return cleanse.clean_reactions(src, loaded["fact_messages"], as_of)
    if table == "fact_bookings":
        return cleanse.clean_bookings(src, as_of)
    if table == "fact_booking_events":
        return cleanse.clean_booking_events(src, as_of)
    raise KeyError(table)


def merged_batch(
    table: str,
    batch: DataFrame,
    loaded: dict[str, DataFrame],
    target: DataFrame | None = None,
    frozen: tuple[str, ...] | None = None,
    unknown: DataFrame | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` and flag rows whose foreign keys name no loaded parent.

    The result carries ``_rows`` (batch rows submitted for the key) and
    ``_broken`` (the first broken foreign key, NULL for rows that load).
    """
    model = TABLES[table]
    merged = merge(model, batch, target, frozen=frozen, count_rows=True)
    return flag_broken_keys(model, merged, loaded, unknown)


def build_warehouse(
    raw: dict[str, DataFrame],
    as_of: datetime = DEFAULT_AS_OF,
    tables: tuple[str, ...] = LOAD_ORDER,
    strict_messages: bool = False,
    overwrite_owner: bool = False,
    materialize: bool = True,
) -> Warehouse:
    """The warehouse a full load builds, as checkpointed DataFrames in this session.

    Each table is checkpointed to the session's shared checkpoint folder as
    soon as it is merged, before its children use it as their parent, which
    cuts the lineage at every table and keeps the merge's hash partitioning
    by key for later joins and aggregates on that key. With
    ``materialize=False`` the tables stay one lazy plan.
    """
    loaded: dict[str, DataFrame] = {}
    flagged_all: dict[str, DataFrame] = {}
    for table in tables:
        batch = cleansed_batch(table, raw, loaded, as_of, strict_messages=strict_messages)
        frozen = () if (table == "fact_messages" and overwrite_owner) else None
        flagged = merged_batch(table, batch, loaded, frozen=frozen)
        if materialize:
            flagged = flagged.checkpoint(eager=True)
        flagged_all[table] = flagged
        loaded[table] = flagged.filter(F.col(BROKEN_COLUMN).isNull()).select(*TABLES[table].columns)
    wh = Warehouse(loaded)
    wh.flagged = flagged_all
    return wh


def load_counts(wh: Warehouse) -> DataFrame:
    """``(entity, rows_loaded)``: rows submitted per upsert, less rows of quarantined keys."""
    parts = []
    for table, flagged in wh.flagged.items():
        parts.append(
            flagged.filter(F.col(BROKEN_COLUMN).isNull()).agg(
                F.coalesce(F.sum(ROWS_COLUMN), F.lit(0)).cast("long").alias("rows_loaded")
            ).select(F.lit(ENTITY_OF[table]).alias("entity"), "rows_loaded")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantined_rows(wh: Warehouse) -> DataFrame:
    """Merged rows kept out of the warehouse, as ``(table, constraint, row)`` with the row as JSON."""
    parts = []
    for table, flagged in wh.flagged.items():
        cols = TABLES[table].columns
        parts.append(
            flagged.filter(F.col(BROKEN_COLUMN).isNotNull()).select(
                F.lit(table).alias("table"),
                F.col(BROKEN_COLUMN).alias("constraint"),
                F.to_json(F.struct(*cols)).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_load(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    tables: tuple[str, ...] = LOAD_ORDER,
    strict_messages: bool = False,
    overwrite_owner: bool = False,
) -> Warehouse:
    """Load the raw entities into the durable warehouse at ``root``.

    Each table is merged into its stored version, its foreign-key violations
    are quarantined beside it (with the rule broken), and it is written as a
    new version all-or-nothing; facts are partitioned by ``created_day``.
    The merged table is kept in the shared folder and feeds both the table
    write and the quarantine write; held in memory, it would leave the sorts
    too little and make them spill. Children then read their parents back from storage.
    Running the load again over the same input leaves the same warehouse and
    counts, because every upsert is idempotent. Quarantined rows are kept per
    table version, so those of one load can be told from those of a rerun. Returns the warehouse as
    written, with ``load_counts`` filled in.
    """
    from concurrent.futures import ThreadPoolExecutor

    from tertulia.sources.warehouse import manifest_of, read_entries

    loaded: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    max_keys: dict[str, int] = {}

    def load_one(table: str) -> tuple[str, DataFrame, int]:
        frozen = () if (table == "fact_messages" and overwrite_owner) else None
        known = manifest_of(spark, root, table)
        target = read_entries(spark, root, table, *known) if known[0] is not None else None
        model = TABLES[table]
        unknown = None
        if model.foreign_keys:
            # Cleansing leaves these ids as they are, so the raw rows show which name no parent.
            rows = raw[ENTITY_OF[table]]
            if table == "fact_reactions":
                rows = rows.drop("message_id")  # cleansing joins the messages anyway
            unknown = unknown_keys([rows] if target is None else [rows, target],
                                   {fk.column: parent_keys(loaded, fk) for fk in model.foreign_keys})
        batch = cleansed_batch(table, raw, loaded, as_of, strict_messages, unknown)
        flagged = keep_table(merged_batch(table, batch, loaded, target, frozen, unknown), "merged")
        kept = flagged.filter(F.col(BROKEN_COLUMN).isNull())
        obs = Observation(f"load_{table}")
        observed = [F.coalesce(F.sum(ROWS_COLUMN), F.lit(0)).alias("rows")]
        if len(model.key) == 1:
            observed.append(F.coalesce(F.max(model.key[0]), F.lit(0)).alias("max_key"))
        version, entries = write_table(kept, root, table, observation=obs, known=known, observed=observed)
        metrics = obs.get
        rows = int(metrics.get("rows", 0) or 0)
        if "max_key" in metrics:
            max_keys[table] = int(metrics["max_key"] or 0)
        if model.foreign_keys:
            flagged.filter(F.col(BROKEN_COLUMN).isNotNull()).select(
                *model.columns, F.col(BROKEN_COLUMN).alias("constraint")
            ).write.parquet(f"{root.rstrip('/')}/_quarantine/{table}/version={version}")
        return table, read_entries(spark, root, table, version, entries), rows

    # Tables of one level depend only on earlier levels, so their jobs run side by side.
    for level in LOAD_LEVELS:
        wanted = [t for t in level if t in tables]
        if not wanted:
            continue
        with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
            for table, df, rows in pool.map(load_one, wanted):
                loaded[table] = df
                counts[ENTITY_OF[table]] = rows
    return Warehouse(loaded, root=root, load_counts=counts, max_keys=max_keys)


def load_counts_frame(spark: SparkSession, wh: Warehouse, entities: tuple[str, ...]) -> DataFrame:
    """The per-entity ``rows_loaded`` report of a durable load."""
    rows = [(e, int(wh.load_counts.get(e, 0))) for e in entities]
    return spark.createDataFrame(rows, "entity string, rows_loaded bigint")
