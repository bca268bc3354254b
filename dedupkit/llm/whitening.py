"""Whitening embeddings: uncorrelated components of equal variance.

The covariance matrix comes from variances alone. For every dimension, and
for the sum of every pair of dimensions, the squares of the centred values
are added up. As (a + b)**2 = a**2 + 2ab + b**2, a pair's sum less those of its
two dimensions is twice their covariance (polarisation).

Vectors are first rounded down to whole 1/64 steps. All sums are then sums of
integers: exact, and the same in whatever order partitions arrive. Only the
finished matrix, one number per pair of dimensions, goes to the driver, which
takes its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.texts import stored
from dedupkit.sources.tables import table

STEPS, OFFSET = 64, 1_000_000
ROWS = 4096
#: Components with a smaller share of the largest variance are rounding errors of dimensions that depend on others.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """``n`` vectors with the exact sums ``sums``; ``axes`` holds one unit eigenvector per column, ``variances`` its variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def steps(column: pa.Array) -> np.ndarray:
    """The vectors as integers, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    scaled = np.floor(STEPS * values)
    if len(scaled) and np.abs(scaled).max() > 2.0**62:
        raise ValueError("a vector's entry is too large for whole steps")
    return scaled.astype(np.int64).reshape(len(column), -1) + OFFSET


def _exact(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` as they are if the squared sum of two, added up over ``rows``, fits 64 bits; else as Python integers."""
    return values if 4 * int(np.abs(values).max(initial=0)) ** 2 * rows < 1 << 63 else values.astype(object)


def _totals(vectors: DataFrame, vector: str, sums: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """Exact totals, by place, of what ``sums`` gives for blocks of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                total = total + np.array([int(v) for v in sums(steps(batch.column(0).slice(at, ROWS)))], object)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([Decimal(v) for v in total], pa.decimal128(38, 0))], names=["at", "total"])

    rows = vectors.select(vector).mapInArrow(run, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return {r["at"]: int(r["total"]) for r in rows.collect()}


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening:
    """Whitening for ``usable`` vectors of one length, with the ``components`` of largest variance.

    Dimensions that are constant or follow from others have no variance of
    their own; there are then fewer components. All vectors the same, or none
    at all, give none.
    """
    lengths = vectors.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if lengths[0] is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    width = lengths[0]
    if lengths[1] != width:
        raise ValueError(f"vectors have from {width} to {lengths[1]} entries")
    found = _totals(vectors, vector, lambda x: np.append(_exact(x, len(x)).sum(0), len(x)))
    n, sums = found[width], [found[i] for i in range(width)]
    middle = np.array([round(Fraction(s, n)) for s in sums])
    pairs = [(i, j) for i in range(width) for j in range(i, width)]

    def squares(x: np.ndarray) -> np.ndarray:
        # Centred on the mean in whole steps; the rest of it, under one step, is taken out below.
        centred = _exact(x - middle, len(x))
        return np.concatenate([[(centred[:, i] ** 2).sum()] if i == width - 1 else np.append((centred[:, i] ** 2).sum(), ((centred[:, i + 1 :] + centred[:, i : i + 1]) ** 2).sum(0)) for i in range(width)])

    squared = dict(zip(pairs, (v for _, v in sorted(_totals(vectors, vector, squares).items()))))
    off = [s - n * int(m) for s, m in zip(sums, middle)]
    # n * n times the variance of each dimension and of each sum of two.
    spread = {(i, j): n * q - (off[i] + (off[j] if i != j else 0)) ** 2 for (i, j), q in squared.items()}
    covariance = np.zeros((width, width))
    for i, j in pairs:
        twice = 2 * spread[i, j] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = Fraction(twice, 2 * n * n)
    variances, axes = np.linalg.eigh(covariance)
    kept = [i for i in range(width - 1, -1, -1) if variances[i] > LEAST_SHARE * variances[-1]][:components]
    trace = float(Fraction(sum(spread[i, i] for i in range(width)), n * n))
    return Whitening(n, sums, axes[:, kept], variances[kept], trace)




def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Append ``whitened``, an array with a value per component, and ``deviation`` to ``usable`` vectors.

    ``deviation`` is the exact squared distance from the mean, in steps times
    the number of fitted vectors. Input columns of these names are replaced.
    """
    kept = [c for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    source = vectors.select(*(F.col(f"`{c}`") for c in kept), F.col(vector).alias("vector to whiten"))
    names = [*kept, "deviation", "whitened"]

    n = model.n
    middle, rest = np.array([s // n for s in model.sums], np.int64), np.array([s % n for s in model.sums], np.int64)
    scaled_axes = model.axes / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                centred = steps(part.column(len(kept))) - middle
                deviation = (_exact(_exact(centred, n * n) * n - rest, len(middle)) ** 2).sum(1)
                values = (centred - rest / n) @ scaled_axes
                ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], names=names
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[: len(kept)])
    return source.mapInArrow(run, f"{fields}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """How far the covariance of whitened vectors is from the identity matrix: its largest difference."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
                total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    rows = whitened.select(column).mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total")).collect()
    width = round(len(rows) ** 0.5)
    if width < 2:
        return None
    total = np.array([r[1] for r in sorted(rows)]).reshape(width, width)
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(width - 1)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 components of all usable ``embeddings``, one row each, with the quality of the whole fit.

    ``explained`` is a component's share of the variance; ``identity_error`` is
    measured on the whitened rows themselves.
    """
    vectors = usable(table(spark, data_dir, "embeddings"))
    model = fit(vectors)
    rows = stored(whiten(vectors.select("vec_id", "embedding"), model).drop("embedding"), "whitening")
    shares = F.array(*(F.lit(float(v) / model.trace) for v in model.variances)) if len(model.variances) else F.lit(None).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), F.col("deviation").cast("bigint").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(rows)).cast("double").alias("identity_error"),
    )
