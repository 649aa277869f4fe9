"""Exact top-k inner products by a Voronoi join.

Pivots, a bounded sample of the vectors, divide the space into cells. A
cell's summary (its rows, and how far its farthest vector lies from the pivot)
bounds every score a query can reach in it. A query also has k scores already,
among the sample; it is sent only to cells whose bound isn't below the k-th of
these. Cells with many rows are split into blocks, so repeated vectors share no
task, and each block meets its queries in one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tertulia.llm.common import broadcast, in_batches, keep

PIVOTS = 128
SAMPLE = 2048
BLOCK_ROWS = 4096
QUERIES_TOGETHER = 8192


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and floor(scale * x) of each component, as packed 64-bit numbers.

    Rows with a null id, a null vector, or a null or non-finite component
    are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids, out = [], []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                if v.is_valid and i is not None and not v.values.null_count:
                    x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(x).all():
                        ids.append(i)
                        out.append(np.floor(scale * x).astype("<i8").tobytes())
            yield {"vec_id": ids, "vector": out}

    return in_batches(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), convert, "vec_id long, vector binary")


def matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros, which adds nothing to a product."""
    out = np.zeros((len(packed), width))
    for i, v in enumerate(packed):
        out[i, : len(v) // 8] = np.frombuffer(v, dtype="<i8")
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where that is exact."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T).astype(np.int64) if largest < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        line = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= line)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    Both tables are as from ``integer_vectors``. Rows with the query's own id
    aren't its candidates; ties go to smaller ids; with fewer candidates all
    are returned. A repeated candidate row counts as often as it occurs; of a
    repeated query id one row asks. Empty tables give no rows.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).toArrow()
    width = vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 0
    width //= 8
    known_ids, known = sample["vec_id"].to_numpy(), matrix(sample["vector"].to_pylist(), width)
    pivots = np.unique(known[:PIVOTS], axis=0)
    shared = broadcast(vectors.sparkSession, (known_ids, known, pivots))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        centres = shared.value[2]
        squares = (centres**2).sum(axis=1)
        for batch in batches:
            own = matrix(batch.column(1).to_pylist(), width)
            if len(own):
                cell = (squares - 2 * own @ centres.T).argmin(axis=1)
                yield {"vec_id": batch.column(0), "vector": batch.column(1), "cell": cell,
                       "reach": np.sqrt(((own - centres[cell]) ** 2).sum(axis=1))}

    placed = keep(in_batches(vectors, place, "vec_id long, vector binary, cell int, reach double"), "placed-vectors")
    cells = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("reach").alias("reach")).toPandas()  # one per pivot
    asking = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    parts = max(1, -(-asking.count() // QUERIES_TOGETHER))
    blocks = {int(c): int(-(-n // BLOCK_ROWS)) for c, n in zip(cells["cell"], cells["rows"])}
    bounds = broadcast(vectors.sparkSession, (cells["cell"].to_numpy(dtype=int), cells["reach"].to_numpy(dtype=float), blocks))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """A row for each block whose bound reaches the query's k-th score among the sample."""
        ids, rows, centres = shared.value
        cell, reach, split = bounds.value
        for whole in batches:
            for i in range(0, whole.num_rows, 512):
                batch = whole.slice(i, 512)
                own_ids, own = batch.column(0).to_numpy(), matrix(batch.column(1).to_pylist(), width)
                scores = np.where(ids == own_ids[:, None], -np.inf, products(own, rows).astype(float))
                least = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(own), -np.inf)
                most = own @ centres[cell].T + np.sqrt((own**2).sum(axis=1))[:, None] * reach
                asks, where = np.nonzero(most * (1 + 1e-9 * np.sign(most)) + 1 >= least[:, None])
                out = [(q, int(cell[w]), b) for q, w in zip(asks.tolist(), where.tolist()) for b in range(split[int(cell[w])])]
                if out:
                    q, to, block = zip(*out)
                    yield {"query_id": own_ids[list(q)], "query": [batch.column(1)[j].as_py() for j in q], "cell": to,
                           "block": block, "least": least[list(q)]}

    sent = in_batches(asking, send, "query_id long, query binary, cell int, block int, least double").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), F.lit(parts).cast("long")))
    count = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else F.create_map(F.lit(0), F.lit(1))
    data = placed.select(
        "vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id", "vector", F.monotonically_increasing_id()), count[F.col("cell")]).cast("int").alias("block"),
        F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, rows = held["vec_id"].to_numpy(), matrix(held["vector"].to_pylist(), width)
        found: list[tuple[np.ndarray, ...]] = []
        for i in range(0, asked.num_rows if len(ids) else 0, 512):
            part = asked.slice(i, 512)
            scores = products(matrix(part["query"].to_pylist(), width), rows)
            for own, least, mine in zip(part["query_id"].to_pylist(), part["least"].to_pylist(), scores):
                fit = np.flatnonzero((ids != own) & (mine >= least))
                top = fit[best(mine[fit], ids[fit], k)]
                found.append((np.full(len(top), own), ids[top], mine[top]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["cell", "block", "part"]
    local = sent.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
