"""Constraint checks and on-delete rules of the warehouse schema.

Spark enforces no constraints, so they are checked as joins: NOT NULL with
conditional counts, primary keys with a grouped count, foreign keys with
anti joins against the parent keys (a NULL foreign key passes, ``0`` fails).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia.schemas import LOAD_ORDER, TABLES, ForeignKey, TableModel
from tertulia.session import keep_table


def parent_keys(tables: dict[str, DataFrame], fk: ForeignKey) -> DataFrame:
    """The parent's key column. Parents are merged by that key, so it is already unique."""
    return tables[fk.parent].select(F.col(fk.parent_column).alias("_pk"))


def fk_satisfied(df: DataFrame, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    """Rows of ``df`` whose foreign key is NULL or names an existing parent."""
    known = parents.select(F.col("_pk").alias(fk.column), F.lit(True).alias("_fk_ok"))
    joined = df.join(known, fk.column, "left")
    return joined.filter(F.col(fk.column).isNull() | F.col("_fk_ok").isNotNull()).drop("_fk_ok")


def fk_violations(df: DataFrame, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    """Rows of ``df`` whose non-NULL foreign key names no parent."""
    return df.filter(F.col(fk.column).isNotNull()).join(
        parents.select(F.col("_pk").alias(fk.column)), fk.column, "left_anti"
    )


BROKEN_COLUMN = "_broken"
REMOVED_COLUMN = "_removed"


def unknown_keys(rows: list[DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """The ids in ``rows`` that name no parent, once each, as ``(column, id)``.

    ``parents`` holds the parents' ids (in the first column) by the column
    that refers to them; each of ``rows`` has some of these columns. Only ids
    are shuffled. The result is written out, so Spark knows how few there are
    and flags whole rows by it without shuffling them.
    """
    parts = []
    for column, known in parents.items():
        held = [r.select(F.col(column).alias("id")) for r in rows if column in r.columns]
        if held:
            ids = reduce(DataFrame.union, held).filter(F.col("id").isNotNull()).distinct()
            parts.append(ids.join(known.select(F.col(known.columns[0]).alias("id")), "id", "left_anti").select(
                F.lit(column).alias("column"), "id"))
    return keep_table(reduce(DataFrame.union, parts), "unknown")


def flag_unknown(df: DataFrame, column: str, unknown: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true where ``column`` holds one of the :func:`unknown_keys`, else NULL."""
    ids = unknown.filter(F.col("column") == column).select(F.col("id").alias(column), F.lit(True).alias(flag))
    return df.join(ids, column, "left")


def flag_broken_keys(model: TableModel, df: DataFrame, tables: dict[str, DataFrame],
                     unknown: DataFrame | None = None) -> DataFrame:
    """Add ``_broken``: the first foreign key of the row that names no parent, else NULL.

    Parent keys are unique, so each left join adds a flag without fanning out;
    small parents are broadcast by the planner when their size allows it.
    With ``unknown``, the :func:`unknown_keys` of the rows, parents are not joined again.
    """
    broken = None
    out = df
    for i, fk in enumerate(model.foreign_keys):
        flag = f"_ok{i}"
        if unknown is not None:
            out = flag_unknown(out, fk.column, unknown, flag)
            bad = F.col(flag).isNotNull()
        else:
            known = parent_keys(tables, fk).select(F.col("_pk").alias(fk.column), F.lit(True).alias(flag))
            out = out.join(known, fk.column, "left")
            bad = F.col(fk.column).isNotNull() & F.col(flag).isNull()
        rule = F.lit(f"fk_{fk.column}")
        broken = F.when(bad, rule) if broken is None else broken.when(bad, rule)
    flagged = out.withColumn(BROKEN_COLUMN, broken if broken is not None else F.lit(None).cast("string"))
    return flagged.select(*df.columns, BROKEN_COLUMN)


def quarantine(
    model: TableModel, merged: DataFrame, tables: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split merged rows into those that satisfy every foreign key and the rest.

    Returns ``(kept, rejected)``; rejected rows carry ``constraint``, the
    first foreign key they break.
    """
    flagged = flag_broken_keys(model, merged, tables)
    kept = flagged.filter(F.col(BROKEN_COLUMN).isNull()).drop(BROKEN_COLUMN)
    rejected = flagged.filter(F.col(BROKEN_COLUMN).isNotNull()).withColumnRenamed(BROKEN_COLUMN, "constraint")
    return kept, rejected


def _not_null_columns(model: TableModel) -> list[str]:
    return [c for c in model.columns if c not in model.nullable]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """The offending rows of every constraint, as ``(table, constraint, row)``.

    ``row`` is the offending row as JSON text, so rows of all tables share one
    schema. For the primary key, every row of a repeated key is returned.
    """
    parts = []
    for name in LOAD_ORDER:
        model = TABLES[name]
        df = tables[name]
        as_json = F.to_json(F.struct(*model.columns))
        # Rows of keys that occur more than once; the grouped count combines map-side.
        repeated = df.groupBy(*model.key).count().filter(F.col("count") > 1).drop("count")
        parts.append(
            df.join(repeated, list(model.key), "left_semi").select(
                F.lit(name).alias("table"), F.lit("primary_key").alias("constraint"), as_json.alias("row")
            )
        )
        # All NOT NULL rules of a table in one pass: the names of the rules a row breaks.
        broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null_{c}"))
                                           for c in _not_null_columns(model)]))
        parts.append(
            df.select(F.explode(broken).alias("constraint"), as_json.alias("row")).select(
                F.lit(name).alias("table"), "constraint", "row"
            )
        )
        for fk in model.foreign_keys:
            parts.append(
                fk_violations(df, fk, parent_keys(tables, fk)).select(
                    F.lit(name).alias("table"), F.lit(f"fk_{fk.column}").alias("constraint"), as_json.alias("row")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table and constraint, zero counts included.

    Counts come from aggregates (conditional counts and grouped key counts),
    not from the offending rows, so each table is scanned once per kind of check.
    """
    parts = []
    for name in LOAD_ORDER:
        model = TABLES[name]
        df = tables[name]
        nn = _not_null_columns(model)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        stack = ", ".join(f"'not_null_{c}', `{c}`" for c in nn)
        parts.append(
            counts.selectExpr(f"stack({len(nn)}, {stack}) as (constraint, violations)").select(
                F.lit(name).alias("table"), "constraint", F.col("violations").cast("long")
            )
        )
        dups = (
            df.groupBy(*model.key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))
        )
        parts.append(
            dups.select(F.lit(name).alias("table"), F.lit("primary_key").alias("constraint"),
                        F.col("violations").cast("long"))
        )
        for fk in model.foreign_keys:
            v = fk_violations(df, fk, parent_keys(tables, fk)).agg(F.count(F.lit(1)).alias("violations"))
            parts.append(
                v.select(F.lit(name).alias("table"), F.lit(f"fk_{fk.column}").alias("constraint"),
                         F.col("violations").cast("long"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ids_frame(tables: dict[str, DataFrame], table: str, column: str, ids) -> DataFrame:
    spark = tables[table].sparkSession
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias(column)).distinct()
    return F.broadcast(spark.createDataFrame([(int(i),) for i in ids], f"{column} bigint"))  # a list is short; the tables needn't move


def cascade_delete(tables: dict[str, DataFrame], chat_ids=(), user_ids=()) -> dict[str, DataFrame]:
    """The rows that change when chats and users are removed under the schema's ON DELETE rules.

    Deleting a chat removes its members, messages, reactions and bookings;
    deleting a user removes their memberships, reactions and bookings and sets
    ``sender_id`` NULL on their messages; a removed message removes its
    reactions and sets ``message_id`` NULL on its bookings; a removed booking
    removes its events. Following the tables in dependency order applies every
    rule exactly once, because each rule only points from a table to tables
    earlier in that order.

    Returns by table the touched rows with all their columns and ``_removed``:
    true for a row to remove, false for one that stays with a column set NULL.
    """
    gone_chats = _ids_frame(tables, "dim_chats", "chat_id", chat_ids)
    gone_users = _ids_frame(tables, "dim_users", "user_id", user_ids)

    def touched(name: str, removed_with: dict[str, DataFrame], unset_with: dict[str, DataFrame] | None = None) -> DataFrame:
        rows, unset_with = tables[name], unset_with or {}
        for column, ids in (removed_with | unset_with).items():
            rows = rows.join(ids.select(F.col(ids.columns[0]).alias(column), F.lit(True).alias(f"_gone_{column}")), column, "left")
        gone = {column: F.col(f"_gone_{column}").isNotNull() for column in removed_with | unset_with}
        rows = rows.filter(reduce(Column.__or__, gone.values())).withColumn(
            REMOVED_COLUMN, reduce(Column.__or__, [gone[column] for column in removed_with]))
        for column in unset_with:
            rows = rows.withColumn(column, F.when(~gone[column], F.col(column)))
        return keep_table(rows.select(*tables[name].columns, REMOVED_COLUMN), "deleted")

    out = {
        "dim_users": touched("dim_users", {"user_id": gone_users}),
        "dim_chats": touched("dim_chats", {"chat_id": gone_chats}),
        "bridge_chat_members": touched("bridge_chat_members", {"chat_id": gone_chats, "user_id": gone_users}),
        "fact_messages": touched("fact_messages", {"chat_id": gone_chats}, {"sender_id": gone_users}),
    }
    gone_messages = out["fact_messages"].filter(REMOVED_COLUMN).select("message_id")
    out["fact_reactions"] = touched(
        "fact_reactions", {"chat_id": gone_chats, "user_id": gone_users, "message_id": gone_messages})
    out["fact_bookings"] = touched(
        "fact_bookings", {"chat_id": gone_chats, "user_id": gone_users}, {"message_id": gone_messages})
    gone_bookings = out["fact_bookings"].filter(REMOVED_COLUMN).select("booking_id")
    out["fact_booking_events"] = touched("fact_booking_events", {"booking_id": gone_bookings})
    return out


def table_sizes_before_after(
    before: dict[str, DataFrame], after: dict[str, DataFrame], nulled: dict[str, DataFrame]
) -> DataFrame:
    parts = []
    for name in LOAD_ORDER:
        b = before[name].agg(F.count(F.lit(1)).alias("rows_before"))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        if name in nulled:
            n = nulled[name].agg(F.count(F.lit(1)).alias("rows_nulled"))
        else:
            n = b.select(F.lit(0).cast("long").alias("rows_nulled"))
        parts.append(_one_row(name, b, a, n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_row(name: str, b: DataFrame, a: DataFrame, n: DataFrame) -> DataFrame:
    """Combine three one-row aggregates into one row by a constant key."""
    k = F.lit(1).alias("_k")
    return (
        b.select(k, "*")
        .join(a.select(k, "*"), "_k")
        .join(n.select(k, "*"), "_k")
        .select(
            F.lit(name).alias("table"),
            F.col("rows_before").cast("long"),
            F.col("rows_after").cast("long"),
            F.col("rows_nulled").cast("long"),
        )
    )

