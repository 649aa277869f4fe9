"""Numbering and reaction outcomes over more rows than one partition holds."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tertulia.functions import ranking
from tertulia.functions.ranking import rows_at_positions, sequential_ids, with_previous


def wide(spark, rows):
    return spark.range(rows, numPartitions=16).select(
        F.xxhash64("id").alias("key"), F.repeat(F.col("id").cast("string"), 20).alias("filler"), (F.col("id") % 3).alias("series"))


def test_many_wide_rows_get_exactly_one_to_n(spark):
    n = 1_000_000
    got = sequential_ids(wide(spark, n), [F.col("key")]).agg(
        F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (n, n, 1, n)


def test_numbering_shuffles_rows_once(spark, monkeypatch):
    plans, real = [], ranking.keep_table
    monkeypatch.setattr(ranking, "keep_table", lambda df, label: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()) or real(df, label))
    assert sequential_ids(wide(spark, 100), [F.col("key")]).count() == 100
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1


def test_previous_row_is_that_of_a_window(spark):
    df = wide(spark, 200_000)
    joined = with_previous(df, ["series"], "key", ["key"]).select("series", "key", "prev_key")
    plain = df.select("series", "key", F.lag("key").over(Window.partitionBy("series").orderBy("key")).alias("prev_key"))
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()


def test_deep_positions_are_those_of_a_window(spark):
    # one group holds most rows, many tie in time, and one group has no key
    df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 7 == 0, F.col("id") % 5).otherwise(9).alias("chat"),
        (F.xxhash64("id") % 20).alias("at"), "id")
    order = [F.desc("at"), F.desc("id")]
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("chat").orderBy(*order)))
    for after, upto in ((0, 10), (1_000, 1_250), (40_000, 70_000), (90_000, 90_010)):
        wanted = plain.filter(F.col("pos").between(after + 1, upto))
        for shallow in (0, 100_000):
            got = rows_at_positions(df, ["chat"], order, after, upto, shallow=shallow).select(*plain.columns)
            assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
