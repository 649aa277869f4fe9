"""What the corpus operators share: folds, Arrow batches, bounded label samples and tables kept between stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.session import scratch_path

LINE_SPACE = "[\\x20\\x09-\\x0D]+"


def fold(doc_id: str, folds: int) -> Column:
    """crc32 of the id's text modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, so that lost executors cost no recomputation."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_batches(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str
) -> DataFrame:
    """Run ``work`` over a partition's Arrow batches; it yields dicts of columns named as in ``schema``."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in work(batches):
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(map(out.get, names), types)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    types = [_arrow_type(c.split(" ", 1)[1]) for c in schema.split(", ")]
    return df.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, test: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows, with all their columns, whose text passes ``test``, which gets a few thousand texts at once."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                batch = whole.slice(i, 2000)
                yield batch.filter(pa.array(test(batch.column(text).to_pylist()), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {
        "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
        "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
    }[name]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Documents with a label, at most ``most`` of each value of it, chosen by a hash of the id.

    Only ids are sorted, and the chosen ones (at most ``2 * most`` pairs of
    numbers) are sent to every task, so no text is shuffled. Labels other
    than 0 and 1 and null ids are left out; of several labels for one id the
    largest counts.
    """
    one = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    chosen = [
        one.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for v in (0, 1)
    ]
    return docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def broadcast(spark: SparkSession, value: object):
    """Send a model of bounded size to every executor once."""
    return spark.sparkContext.broadcast(value)
