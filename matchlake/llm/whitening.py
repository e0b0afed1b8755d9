"""Whitening of embeddings along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration: a block of
trial directions Q is multiplied by the covariance in passes over the data,
each of which sums the small matrix ``X'XQ`` of centred vectors over all tasks.
A Chebyshev polynomial of the covariance, built pass by pass from its
recurrence, damps the spectrum below the block; then QR and a Rayleigh-Ritz
step turn the block into eigenvector estimates. Rounds repeat until every
wanted component satisfies its eigenvector equation to rounding.

The driver holds only matrices of one vector length by the block's width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.storage import read_table, stored

COMPONENTS = 32
# Entries become whole steps of 1/64 above this offset.
STEPS, OFFSET = 64, 1_000_000
# Entries beyond this many steps don't fit the exact sums.
MOST_STEPS = 2**31
# Trial directions beside the wanted ones: the wider the block, the faster it converges.
GUARD = 24
# A filter's degree, and how much it may raise the largest component over the damped ones.
MOST_DEGREE, MOST_GROWTH = 10, 1e10
# Greatest length of ``Vq - eq``, relative to the largest eigenvalue, of a certified component.
RESIDUAL = 1e-13

COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

Multiply = Callable[[np.ndarray], np.ndarray]


def usable(vector: Column) -> Column:
    """Whether a vector has entries and each of them is finite and within the exact range."""
    entry_fits = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * STEPS) < MOST_STEPS))
    return F.coalesce(entry_fits & (F.size(vector) > 0), F.lit(False))


def stepped(vector: Column) -> Column:
    """Entries as whole numbers: ``floor(64 * c) + 1000000``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(OFFSET))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the flat arrays that ``part`` makes of a batch; tasks send one array each."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(_rows(b)) for b in batches if b.num_rows]
        if parts:
            total = reduce(np.add, parts)
            yield pa.record_batch({"at": np.arange(total.size, dtype=np.int32), "value": total})

    sums = vectors.select("x").mapInArrow(per_task, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    table = sums.toArrow().sort_by("at")
    return table.column("value").to_numpy()


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; the difference is taken in whole numbers, where it is exact."""
    return (x * n - sums) / n


def _filtered(multiply: Multiply, q: np.ndarray, low: float, cut: float, top: float, probe: np.ndarray | None):
    """Chebyshev polynomial of the covariance applied to ``q``; damps eigenvalues in [low, cut].

    With a ``probe`` vector, Lanczos steps ride along in the same passes.
    Returns the filtered block and their lower bound of the spectrum.
    """
    centre, half = (cut + low) / 2, (cut - low) / 2
    growth = np.arccosh(max((top - centre) / half, 1.0 + 1e-9))
    degree = int(np.clip(np.log(MOST_GROWTH) / growth, 2, MOST_DEGREE))
    before, now = np.zeros_like(q), q
    basis, diagonal, beside = [], [], []
    for step in range(degree):
        if probe is None:
            product = multiply(now)
        else:
            both = multiply(np.column_stack([now, probe]))
            product, image = both[:, :-1], both[:, -1]
            basis.append(probe)
            diagonal.append(probe @ image)
            known = np.array(basis)
            rest = image - known.T @ (known @ image)
            rest -= known.T @ (known @ rest)
            beside.append(np.linalg.norm(rest))
            probe = rest / beside[-1] if beside[-1] > 1e-9 * top else None
        scale = (1 if step == 0 else 2) / half
        before, now = now, scale * (product - centre * now) - (0 if step == 0 else before)
    if not basis:
        return now, low
    tridiagonal = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return now, max(0.0, np.linalg.eigvalsh(tridiagonal)[0] - beside[-1])


def leading_components(multiply: Multiply, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    ``multiply`` returns the covariance times a matrix. A round that brings
    little progress, as when many eigenvalues are equal, widens the block; at
    full width a single Rayleigh-Ritz step is exact.
    """
    rng = np.random.default_rng(0)
    q = np.linalg.qr(rng.standard_normal((length, min(length, count + GUARD))))[0]
    probe = rng.standard_normal(length)
    probe /= np.linalg.norm(probe)
    low, last = 0.0, np.inf
    while True:
        product = multiply(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        off = np.linalg.norm(product - q * values, axis=0)[:count].max()
        if q.shape[1] == length or off <= RESIDUAL * values[0] or values[0] <= 0:
            return values[:count], q[:, :count]
        if off > last / 4:
            q = np.column_stack([q, rng.standard_normal((length, min(GUARD, length - q.shape[1])))])
        last = off
        cut = max(values[-1], low + 1e-6 * values[0])
        q, low = _filtered(multiply, q, low, cut, values[0], probe)
        probe = None
        q = np.linalg.qr(q / np.linalg.norm(q, axis=0))[0]


def _whiten_one_length(vectors: DataFrame, length: int, count: int) -> DataFrame:
    n = vectors.count()
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long")

    def multiply(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            d = _centred(x, n, sums)
            return (d.T @ (d @ q)).ravel()

        return _summed(vectors, part, "double").reshape(q.shape) / n

    trace = _summed(vectors, lambda x: np.array([np.square(_centred(x, n, sums)).sum()]), "double")[0] / n
    values, directions = leading_components(multiply, length, min(count, length))
    # A direction without variance can't be scaled to variance one.
    real = values > 1e-12 * max(trace, 1e-300)
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch)
                d = x * n - sums
                too_large = np.square(d.astype(np.float64)).sum(axis=1) >= 2.0**63
                white = (d / n) @ scaled
                places = np.arange(batch.num_rows + 1, dtype=np.int32) * len(values)
                yield pa.record_batch(
                    {
                        "vec_id": batch.column("vec_id"),
                        "deviation": pa.array(np.square(d).sum(axis=1), mask=too_large),
                        "white": pa.ListArray.from_arrays(places, white.ravel()),
                    }
                )

    rows = vectors.select("vec_id", "x").mapInArrow(project, "vec_id long, deviation long, white array<double>")
    shares = F.lit([float(v) for v in values / trace]) if len(values) else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten(table: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector along up to ``count`` leading components.

    Takes vec_id and embedding; other columns are ignored. Returns one row per
    vector and component: vec_id, component (from 1, by falling variance), n
    (vectors fitted), deviation (exact sum of squares of ``n * x - sums``),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the whitened covariance is from the identity,
    measured over all rows).

    Vectors that are null or empty, or hold an entry that is null, not finite
    or beyond ``MOST_STEPS`` steps, take no part. Vectors of different lengths
    are different spaces, each fitted on its own. Repeated rows count each
    time. Components without variance are left out, so equal vectors give no
    rows. ``deviation`` is null where it exceeds 64 bits, which takes some
    tens of millions of vectors.
    """
    rows = table.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), stepped(F.col("embedding")).alias("x"))
    vectors = stored(rows.withColumn("length", F.size("x")), "whitening")
    lengths = [r.length for r in vectors.select("length").distinct().orderBy("length").collect()]
    spaces = [_whiten_one_length(vectors.where(F.col("length") == length), length, count) for length in lengths]
    return reduce(DataFrame.unionByName, spaces) if spaces else table.sparkSession.createDataFrame([], COLUMNS)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, whitened along their 32 leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
