"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Every task keeps the eigenvalues and eigenvectors of the scatter of the
vectors it has seen. A new vector, centred on their mean, changes the scatter
by a matrix of rank one; the new eigenvalues are the roots of a secular
equation, after directions that the vector doesn't touch and equal
eigenvalues are set aside (deflation). The tasks' spectra are combined in
groups, again by successive rank-one updates. Last, the corpus's covariance is
measured once in the basis found, centred on the exact mean, and solved there
(Rayleigh-Ritz), so that no rounding of the many updates remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import broadcast, in_batches, keep

SCALE = 1024
SHIFT = 100_000
TOGETHER = 32
EPS = np.finfo(float).eps


def finite_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and x = floor(1024 * c) + 100000 of each component c, as packed 64-bit numbers.

    Rows whose vector is null, or holds a null or non-finite component, are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids, out = [], []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                if v.is_valid and not v.values.null_count:
                    c = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(c).all():
                        ids.append(i)
                        out.append((np.floor(SCALE * c).astype("<i8") + SHIFT).tobytes())
            yield {"vec_id": ids, "vector": out}

    return in_batches(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), convert, "vec_id long, vector binary")


def matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled up with what a component of 0 becomes."""
    if all(len(v) == 8 * width for v in packed):
        return np.frombuffer(b"".join(packed), dtype="<i8").reshape(-1, width)
    out = np.full((len(packed), width), SHIFT, dtype=np.int64)
    for i, v in enumerate(packed):
        out[i, : len(v) // 8] = np.frombuffer(v, dtype="<i8")
    return out


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) = 0, for rising poles and positive weights.

    One root lies between each pole and the next, the last beyond the last
    pole. A root is given as the nearest pole's place and the distance from
    it, which keeps differences between roots and poles exact.
    """
    n = len(poles)
    every = np.arange(n)
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    near = np.where((middle < 0) & (every < n - 1), every + 1, every)
    shifted = poles - poles[near][:, None]
    after = near > every
    low, high = np.where(after, -gaps / 2, 0.0), np.where(after, 0.0, gaps)
    left, right = shifted[every, every], shifted[every, np.minimum(every + 1, n - 1)]
    x = (low + high) / 2
    for _ in range(60):
        apart = shifted - x[:, None]
        terms = weights / apart
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        done = np.abs(value) <= 8 * EPS * n * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        # in place of the sums on either side of a root, one pole each of equal value and slope: a + p / (dl - t) + q / (dr - t)
        slopes = terms / apart
        below = np.cumsum(slopes, axis=1)[every, every]
        above = slopes.sum(axis=1) - below
        dl, dr = left - x, right - x
        a = value - below * dl - above * dr
        b, c = a * (dl + dr) + below * dl**2 + above * dr**2, value * dl * dr
        root = np.sqrt(np.maximum(b * b - 4 * a * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(b > 0, 2 * c / (b + root), (b - root) / (2 * a))
        step[-1] = value[-1] * dl[-1] / (value[-1] - below[-1] * dl[-1])  # no pole beyond the last root
        new = x + step
        inside = np.isfinite(new) & (new > low) & (new < high)
        x = np.where(done, x, np.where(inside, new, (low + high) / 2))
    return near, x


class Spectrum:
    """Rows seen, their mean, and the eigenvalues (rising) and eigenvectors (columns) of their scatter."""

    def __init__(self, width: int):
        self.n, self.mean = 0, np.zeros(width)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def add_square(self, v: np.ndarray, weight: float) -> None:
        """Add weight * v v' to the scatter."""
        z = v @ self.vectors
        size = float(z @ z)
        if weight * size <= 0:
            return
        # equal eigenvalues: turn their eigenvectors so that one of them takes the whole of v's part
        tiny = 8 * EPS * max(float(self.values[-1]), weight * size)
        start = np.flatnonzero(np.append(True, np.diff(self.values) > tiny))
        for a, b in zip(start, np.append(start[1:], len(z))):
            part = z[a:b]
            if b - a > 1 and np.abs(part[:-1]).max() > 0:
                mirror = part.copy()
                mirror[-1] += np.copysign(np.linalg.norm(part), part[-1])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, a:b] -= 2 * np.outer(self.vectors[:, a:b] @ mirror, mirror)
                z[a:b] = part - 2 * (part @ mirror) * mirror
                z[a : b - 1] = 0
        touched = np.flatnonzero(weight * np.abs(z) * np.sqrt(size) > tiny)
        poles, weights = self.values[touched], weight * z[touched] ** 2
        near, apart = secular_roots(poles, weights)
        gaps = (poles - poles[near][:, None]) - apart[:, None]  # pole j - root i
        # the z for which these roots are exact keeps the eigenvectors orthogonal
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1.0)
        ratios = -gaps.T / np.where(between == 0, 1.0, -between)
        exact = np.sqrt(np.abs(ratios.prod(axis=1)))
        columns = (np.copysign(exact, z[touched]) / gaps).T
        columns /= np.sqrt((columns**2).sum(axis=0))
        self.vectors[:, touched] = self.vectors[:, touched] @ columns
        self.values[touched] = poles[near] + apart
        if (np.diff(self.values) < 0).any():
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, x: np.ndarray, times: int = 1) -> None:
        """Add a vector that occurs ``times`` times."""
        away = x - self.mean
        self.add_square(away, self.n * times / (self.n + times))
        self.n += times
        self.mean += away * (times / self.n)

    def merge(self, other: Spectrum) -> None:
        """Add all that another spectrum has seen."""
        if other.n:
            for value, vector in zip(other.values, other.vectors.T):
                self.add_square(vector, float(value))
            away = other.mean - self.mean
            self.add_square(away, self.n * other.n / (self.n + other.n))
            self.n += other.n
            self.mean += away * (other.n / self.n)

    def packed(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def unpacked(cls, data: bytes, width: int) -> Spectrum:
        numbers, out = np.frombuffer(data), cls(width)
        out.n, out.mean = int(numbers[0]), numbers[1 : width + 1].copy()
        out.values, out.vectors = numbers[width + 1 : 2 * width + 1].copy(), numbers[2 * width + 1 :].reshape(width, width).copy()
        return out


def corpus_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all vectors, less ``SHIFT``: one per task, then combined 32 at a time until one is left."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = Spectrum(width)
        for batch in batches:
            repeated = batch.column(0).value_counts()
            rows = matrix(repeated.field("values").to_pylist(), width).astype(float) - SHIFT
            for x, times in zip(rows, repeated.field("counts").to_pylist()):
                own.add(x, times)
        if own.n:
            yield {"data": [own.packed()]}

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        out = Spectrum(width)
        for data in group["data"]:
            out.merge(Spectrum.unpacked(data, width))
        return pd.DataFrame({"data": [out.packed()]})

    spectra = keep(in_batches(vectors.select("vector"), grow, "data binary").withColumn("place", F.spark_partition_id()), "spectra")
    left = spectra.count()
    while left > 1:
        bins = -(-left // TOGETHER)
        spectra = keep(
            spectra.groupBy((F.col("place") % bins).alias("bin")).applyInPandas(combine, "data binary")
            .withColumn("place", F.monotonically_increasing_id()), "spectra")
        left = spectra.count()
    found = spectra.first()
    return Spectrum.unpacked(bytes(found["data"]), width) if found else Spectrum(width)


def summed_products(vectors: DataFrame, width: int, project, size: int) -> np.ndarray:
    """The sum over all rows of the outer products of what ``project`` makes of them, as a matrix of ``size``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros((size, size))
        for batch in batches:
            own = project(matrix(batch.column(0).to_pylist(), width))
            total += own.T @ own
        yield {"place": np.arange(size * size, dtype=np.int32), "value": total.ravel()}

    cells = in_batches(vectors.select("vector"), measure, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    found = cells.toPandas()  # one row per cell of the matrix
    out[found["place"]] = found["value"]
    return out.reshape(size, size)


def whitened(rows: DataFrame, most: int = 8) -> DataFrame:
    """Every vector on the ``most`` leading components, each scaled to variance 1.

    One row per vector and component: vec_id, component (from 1), n (vectors
    in all), deviation (the exact sum over dimensions of (n * x - S)^2, S
    being the sum of x), whitened, explained (the component's share of the
    variance) and identity_error (the largest difference between the whitened
    rows' covariance and the identity matrix, measured over all rows).

    Rows whose vector is null, or holds null or non-finite components, are
    left out. Shorter vectors are filled up with zeros. Repeated rows and null
    ids take part like others. Directions without variance are no components:
    equal vectors, a single one or none at all give no rows.
    """
    vectors = keep(finite_vectors(rows), "finite-vectors")
    width = (vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        n, total = 0, np.zeros(width, dtype=np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + matrix(batch.column(0).to_pylist(), width).sum(axis=0)
        yield {"place": np.arange(-1, width, dtype=np.int32), "value": np.append(n, total)}

    by_place = {r["place"]: r["value"] for r in in_batches(vectors.select("vector"), sums, "place int, value long")
                .groupBy("place").agg(F.sum("value").alias("value")).collect()}  # one row per dimension
    n, total = by_place.get(-1, 0), np.array([by_place.get(i, 0) for i in range(width)], dtype=np.int64)
    names = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n or not width:
        return rows.sparkSession.createDataFrame([], names)

    basis = corpus_spectrum(vectors, width).vectors
    in_basis = summed_products(vectors, width, lambda x: (x * n - total) / n @ basis, width) / n
    values, turned = np.linalg.eigh((in_basis + in_basis.T) / 2)
    leading = [i for i in np.argsort(-values)[:most] if values[i] > width * EPS * values.max() and values.max() > 0]
    if not leading:
        return rows.sparkSession.createDataFrame([], names)
    scaled = basis @ turned[:, leading] / np.sqrt(values[leading])
    explained = values[leading] / np.trace(in_basis)
    covariance = summed_products(vectors, width, lambda x: (x * n - total) / n @ scaled, len(leading)) / n
    error = float(np.abs(covariance - np.eye(len(leading))).max())
    shared = broadcast(rows.sparkSession, (scaled, explained))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        scaled, explained = shared.value
        many = len(explained)
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                batch = whole.slice(i, 2000)
                away = matrix(batch.column(1).to_pylist(), width) * n - total
                exact = away if float(np.abs(away).max()) ** 2 * width < 2**62 else away.astype(object)
                deviation = [str(d) for d in (exact * exact).sum(axis=1)]
                yield {
                    "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), many))),
                    "component": np.tile(np.arange(1, many + 1, dtype=np.int32), batch.num_rows),
                    "deviation": np.repeat(deviation, many).tolist(), "whitened": (away / n @ scaled).ravel(),
                    "explained": np.tile(explained, batch.num_rows),
                }

    out = in_batches(vectors, project, "vec_id long, component int, deviation string, whitened double, explained double")
    return out.select("vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                      "whitened", "explained", F.lit(error).alias("identity_error"))
