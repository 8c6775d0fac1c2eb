"""Whiten embeddings: uncorrelated components of variance one, from an exact covariance.

The covariance comes from variances alone. For each dimension, and for the sum of each pair of
dimensions, the squares of the centred values are added up; the variance of a sum exceeds those of
its two dimensions by twice their covariance. Vectors are whole numbers, so every sum is exact, no
matter how many rows there are or in which order they come.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table

COMPONENTS = 32
LEAST_SHARE = 1e-12  #: of the total variance; a component with less has no direction of its own
LARGEST_ENTRY = 1 << 40  #: sums of squares of such entries still fit 38 digits
SAFE_ENTRY = 1 << 20  #: distance from the centre up to which 64 bits hold the sums of a batch


def fixed_point(vector: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """The vector's entries times ``scale``, rounded down, plus ``offset``.

    Null if an entry is null, not finite or, after scaling, ``LARGEST_ENTRY`` or more.
    """
    vector = F.col(vector)
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY / scale), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def _matrix(column, length: int) -> np.ndarray:
    """An Arrow column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def _length_and_sums(vectors: DataFrame) -> tuple[int, int, list[int]]:
    """The most frequent length of a vector, how many vectors have it, and their sum by dimension."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None or not lengths["length"]:
        return 0, 0, []
    found = vectors.where(F.size("vector") == lengths["length"]).select(F.posexplode("vector")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    return lengths["length"], lengths["count"], [int(r["total"]) for r in found]


def pair_squares(vectors: DataFrame, centre: list[int]) -> np.ndarray:
    """For each pair of dimensions, the sum over all vectors of (a + b)^2, and on the diagonal of a^2.

    ``a`` and ``b`` are the entries less ``centre``. Each task adds up its own rows; sums are exact.
    """
    size = len(centre)
    upper = np.triu_indices(size)

    def run(batches):
        total = np.zeros(len(upper[0]), dtype=object)
        for batch in batches:
            rows = _matrix(batch.column("vector"), size) - np.array(centre)
            if len(rows) and np.abs(rows).max() >= SAFE_ENTRY:
                rows = rows.astype(object)
            sums = [((rows[:, i:] + np.where(np.arange(i, size) == i, 0, rows[:, i:i + 1])) ** 2).sum(0) for i in range(size)]
            total = total + np.concatenate(sums).astype(object)
        yield pa.RecordBatch.from_pydict({
            "pair": pa.array(range(len(total)), pa.int32()), "squares": pa.array(map(Decimal, total), pa.decimal128(38, 0))})

    sums = vectors.select("vector").mapInArrow(run, "pair int, squares decimal(38,0)").groupBy("pair").agg(F.sum("squares")).collect()
    out = np.zeros((size, size), dtype=object)
    for pair, squares in sums:
        i, j = upper[0][pair], upper[1][pair]
        out[i, j] = out[j, i] = int(squares)
    return out


def covariance(squares: np.ndarray, rest: list[int], n: int) -> np.ndarray:
    """The covariance, from the sums of ``pair_squares`` over ``n`` vectors.

    ``rest`` is the sum of the centred values by dimension, what whole-number centres leave of the
    mean. Each entry is rounded once, when the exact numerator is divided.
    """
    size = len(rest)
    variance = [n * squares[i, i] - rest[i] ** 2 for i in range(size)]
    out = np.zeros((size, size))
    for i in range(size):
        out[i, i] = variance[i] / n ** 2
        for j in range(i):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - variance[i] - variance[j]) / (2 * n ** 2)
    return out


def whiten(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vector``, a column of whole-number arrays, by the covariance of all its rows.

    Returns for each row ``key``, ``n`` (how many vectors there are), ``deviation`` (sum over the
    dimensions of (n * entry - sum)^2, exact; null beyond 38 digits), ``whitened`` (its components, numbered by falling
    variance), ``explained`` (each component's share of the variance) and ``identity_error``: the
    largest difference between the covariance of all whitened rows and the identity.

    Null vectors, those with a null entry and those of another length than most are left out; so are
    components without variance, which is all of them if the rows are equal. Repeated rows and keys
    count and come back each time; other columns are left out.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector")).where(
        "vector is not null and forall(vector, c -> c is not null)")
    length, n, sums = _length_and_sums(rows)
    rows = rows.where(F.size("vector") == length)
    centre = [total // n for total in sums]
    rest = [total - n * c for total, c in zip(sums, centre)]
    share, axes = np.zeros(0), np.zeros((length, 0))
    if n:
        found = covariance(pair_squares(rows, centre), rest, n)
        variance, directions = np.linalg.eigh(found)
        order = [i for i in np.argsort(-variance, kind="stable")[:components] if variance[i] > LEAST_SHARE * np.trace(found)]
        share, axes = variance[order] / max(np.trace(found), 1e-300), directions[:, order] / np.sqrt(variance[order])
    squared_rest = sum(r * r for r in rest)

    def project(batches):
        for batch in batches:
            off = _matrix(batch.column("vector"), length) - np.array(centre, dtype=np.int64)
            exact = off if not len(off) or np.abs(off).max() < SAFE_ENTRY else off.astype(object)
            squares, cross = (exact * exact).sum(1), exact.astype(object) @ np.array(rest, dtype=object)
            deviation = [n * n * int(s) - 2 * n * int(c) + squared_rest for s, c in zip(squares, cross)]
            deviation = [Decimal(d) if d < 10 ** 38 else None for d in deviation]
            values = (off - np.array(rest) / max(n, 1)) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(values), pa.list_(pa.float64()))],
                names=["key", "deviation", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    whitened = rows.mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    error = identity_error(whitened, len(share))
    return whitened.select(F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                           F.lit(share.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def identity_error(whitened: DataFrame, size: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity, measured over all rows."""
    def run(batches):
        n, sums, products = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column("whitened"), size)
            n, sums, products = n + len(rows), sums + rows.sum(0), products + rows.T @ rows
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(1 + size + size * size), pa.int32()),
                                          "total": np.concatenate([[n], sums, products.ravel()])})

    if not size:
        return 0.0
    found = whitened.select("whitened").mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total")).collect()
    total = np.array([value for _, value in sorted(found)])
    n, means = total[0], total[1:1 + size] / total[0]
    return float(np.abs(total[1 + size:].reshape(size, size) / n - np.outer(means, means) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding in whitened components, one row for each; ``deviation`` is null where 64 bits can't hold it."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", fixed_point("embedding").alias("vector"))
    rows = whiten(vectors, "vec_id", "vector")
    parts = rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
