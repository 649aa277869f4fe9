"""Consecutive numbering at scale.

An unpartitioned ``row_number()`` runs in a single task. Instead, rows are
range-partitioned by the ordering (balanced by sampling, so no task gets more
than its share even when one group is huge), numbered within each range, and
shifted by the row count of all earlier ranges. The per-range counts are one
row per partition, so broadcasting them is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tertulia.session import keep_table

# Positions up to which a task's candidates of one group are few enough to sort together.
SHALLOW = 10_000


def sequential_ids(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, which must be a total order.

    ``order`` must end in a unique key, so the numbering is deterministic and a
    recomputed task reproduces it. The numbered ranges are written once:
    planned twice, they could be cut at other bounds for the counts.
    """
    # partition number in the upper bits, row number within it in the lower 33: no second shuffle, as a window would need
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    local = keep_table(placed, "numbering").withColumn("_pid", F.shiftright("_place", 33)).withColumn(
        "_local", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_place")
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def position_in_group(df: DataFrame, group: list[str], order: list[Column], name: str = "pos",
                      size: str | None = None) -> DataFrame:
    """1-based position of each row within its group, in ``order``, without a per-group window.

    The global rank over ``(group, order)`` minus the rank of the group's first
    row gives the position; the group start is a grouped ``min``, which is
    combined map-side, so even a group holding most rows is split across tasks.
    ``size`` names a column for the number of rows in the group.
    """
    ranked = sequential_ids(df, [F.col(g) for g in group] + order, name="_g")
    starts = ranked.groupBy(*group).agg(F.min("_g").alias("_g0"), *([F.count(F.lit(1)).alias(size)] if size else []))
    return ranked.join(starts, group).withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("int")).drop(
        "_g", "_g0"
    )


def rows_at_positions(df: DataFrame, group: list[str], order: list[Column], after: int, upto: int,
                      name: str = "pos", shallow: int = SHALLOW) -> DataFrame:
    """Rows at the positions ``after + 1`` to ``upto`` of each group, in ``order``, which must be total within a group.

    Near the start (``upto`` at most ``shallow``) each task sends on only its
    first rows of a group. Deeper down, rows are dealt into ranges of the
    order, their counts tell which ranges hold the positions, and only those
    are sorted, each by itself: no task sorts a whole group.
    """
    if upto <= shallow:
        ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        return ranked.filter((F.col(name) <= upto) & (F.col(name) > after))
    ranged = keep_table(
        df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    holding = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).filter(
        (F.col("_before") < upto) & (F.col("_before") + F.col("_n") > after)
    ).drop("_n")
    matched = F.lit(True)
    for g in group:
        matched = matched & F.col(f"r.{g}").eqNullSafe(F.col(f"h.{g}"))
    rows = ranged.alias("r").join(holding.alias("h"), matched & (F.col("r._range") == F.col("h._range"))).select(
        "r.*", "h._before"
    )
    within = Window.partitionBy(*group, "_range").orderBy(*order)
    placed = rows.withColumn(name, (F.col("_before") + F.row_number().over(within)).cast("int"))
    return placed.filter(F.col(name).between(after + 1, upto)).drop("_range", "_before")


def with_previous(df: DataFrame, group: list[str], order: str, carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Each row with the ``carry`` columns of the previous row of its group by ``order``.

    The rows are numbered in ``(group, order)`` order and joined to the row
    numbered one less within the same group: an equi-join on a unique number,
    so a group holding most rows is spread over all tasks (a ``lag`` window
    would put it in one). ``order`` must be unique within a group.
    """
    ranked = sequential_ids(df, [F.col(g) for g in group] + [F.col(order)], name="_g")
    previous = ranked.select(
        *group, (F.col("_g") + 1).alias("_g"), *[F.col(c).alias(f"{prefix}{c}") for c in carry]
    )
    return ranked.join(previous, group + ["_g"], "left").drop("_g")
