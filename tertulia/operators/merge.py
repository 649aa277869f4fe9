"""Upserts: insert-or-update by key, in arrival order, never deleting.

Loading a batch row by row in ``seq`` order means that, per key, *updated*
columns end up with the value of the last row and *frozen* columns with the
value of the first row (or of the row already stored). That is one grouped
aggregate: ``max_by(struct(updated), seq)`` and ``min_by(struct(frozen), seq)``.
Spark sorts rows for such aggregates. Keys seldom repeat, so combining rows
before the shuffle would sort every input file for nothing, and spill; rows
are dealt out by key first, and each task sorts its small share once.

Stored rows take part with ``seq`` below any batch row, so they keep their
frozen columns and lose their updated ones to the batch. This makes upserts
idempotent and lets a load be split into batches at any ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.schemas import TABLES, TableModel
from tertulia.session import deal_out

_STORED_SEQ = -(2**63)

#: Column holding how many batch rows were submitted for a key.
ROWS_COLUMN = "_rows"


def merge(
    model: TableModel,
    batch: DataFrame,
    target: DataFrame | None = None,
    frozen: tuple[str, ...] | None = None,
    count_rows: bool = False,
) -> DataFrame:
    """Upsert cleansed ``batch`` rows (carrying ``seq``) into ``target`` by ``model.key``.

    ``frozen`` overrides the model's frozen columns. With ``count_rows`` the
    result carries ``_rows``, the number of batch rows submitted for the key.
    """
    frozen = model.frozen if frozen is None else frozen
    columns = model.columns
    key = list(model.key)
    updated = [c for c in columns if c not in key and c not in frozen]
    rows = batch.select(*columns, "seq", F.lit(1).alias("_n"))
    if target is not None:
        stored = target.select(*columns, F.lit(_STORED_SEQ).alias("seq"), F.lit(0).alias("_n"))
        rows = stored.unionByName(rows)
    aggs = [F.sum("_n").alias(ROWS_COLUMN)]
    if updated:
        aggs.append(F.max_by(F.struct(*updated), F.col("seq")).alias("_last"))
    if frozen:
        aggs.append(F.min_by(F.struct(*frozen), F.col("seq")).alias("_first"))
    if len(key) == 1:  # rows with longer keys come from a join that dealt them out by part of the key
        rows = deal_out(rows, *key)
    merged = rows.groupBy(*key).agg(*aggs)
    out_cols = []
    for c in columns:
        if c in key:
            out_cols.append(F.col(c))
        elif c in frozen:
            out_cols.append(F.col(f"_first.{c}").alias(c))
        else:
            out_cols.append(F.col(f"_last.{c}").alias(c))
    if count_rows:
        out_cols.append(F.col(ROWS_COLUMN).cast("long").alias(ROWS_COLUMN))
    return merged.select(*out_cols)


def upsert_users(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Every non-key column follows the latest row."""
    return merge(TABLES["dim_users"], batch, target)


def upsert_chats(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Type, title and created_at follow the latest row; a later NULL title clears it."""
    return merge(TABLES["dim_chats"], batch, target)


def upsert_members(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Role and joined_at follow the latest row of each (chat_id, user_id)."""
    return merge(TABLES["bridge_chat_members"], batch, target)


def upsert_messages(
    target: DataFrame | None, batch: DataFrame, overwrite_owner: bool = False
) -> DataFrame:
    """chat_id and sender_id stay as first loaded unless ``overwrite_owner``; the rest follow the latest row."""
    frozen = () if overwrite_owner else None
    return merge(TABLES["fact_messages"], batch, target, frozen=frozen)


def upsert_reactions(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """chat_id stays as first loaded; the time columns follow the latest row."""
    return merge(TABLES["fact_reactions"], batch, target)


def upsert_bookings(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Owner columns stay as first loaded; type, date, status and times follow the latest row."""
    return merge(TABLES["fact_bookings"], batch, target)


def upsert_booking_events(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Every non-key column follows the latest row."""
    return merge(TABLES["fact_booking_events"], batch, target)
