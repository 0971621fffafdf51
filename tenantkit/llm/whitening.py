"""Whitening of vectors: uncorrelated components of unit variance, largest first.

Every distinct vector counts once. Blocks of centred vectors are reduced to
triangular matrices (QR), and these, a few at a time, to a single one, whose
singular vectors are the components. The covariance matrix is never formed, so
small components keep their digits. The triangular matrix is as large as the
square of a vector's length, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.singular_values import right_singular_vectors
from tenantkit.llm.staging import stage

ship_by_value(__name__)

BLOCK_ROWS = 4096
MERGED = 16  # triangular matrices put together in one task
_RANK = 1e-14  # variances below this share of the largest one are rounding


class Whitening(NamedTuple):
    """What ``fit_whitening`` learns from ``n`` distinct vectors."""

    n: int
    sums: np.ndarray  # exact, for each dimension
    vectors: np.ndarray  # a column for each component
    variances: np.ndarray
    total_variance: float
    identity_error: float  # of the covariance of the whitened distinct vectors


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exact; in Python integers where 64 bits are too few."""
    if (float(np.abs(x).max(initial=0)) * n + float(max(map(abs, sums.tolist()), default=0))) < 2.0**62:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums.astype(object)


def _stacked(column: pd.Series) -> Iterator[np.ndarray]:
    for k in range(0, len(column), BLOCK_ROWS):
        yield np.stack(column.iloc[k : k + BLOCK_ROWS].to_numpy())


def _reduce(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular matrix r of all centred rows, with r'r = the sum of their squares and products."""
    width = len(sums)

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, width))
        for batch in batches:
            for x in _stacked(batch["x"]):
                r = np.linalg.qr(np.concatenate([r, (_deviations(x, n, sums) / n).astype(float)]), "r")
        if len(r):
            yield pd.DataFrame({"r": [r.tobytes()]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        ordered = sorted(group["r"])  # so that the result doesn't depend on which task ended first
        r = np.linalg.qr(np.concatenate([np.frombuffer(x).reshape(-1, width) for x in ordered]), "r")
        return pd.DataFrame({"r": [r.tobytes()]})

    parts = stage(rows.mapInPandas(reduce_rows, "r binary"), "triangles")
    while (count := parts.count()) > 1:
        groups = F.pmod(F.xxhash64("r"), F.lit(-(-count // MERGED)))
        parts = stage(parts.groupBy(groups.alias("g")).applyInPandas(merge, "r binary"), "triangles")
    r = np.zeros((width, width))
    found = np.frombuffer(bytes(parts.first().r)).reshape(-1, width)
    r[: len(found)] = found
    return r


def fit_whitening(vectors: DataFrame, components: int, column: str = "x") -> Whitening | None:
    """Learn at most ``components`` components from the distinct vectors of integers in ``column``.

    All vectors must have the same length. Directions without variance are no
    components. None if there is no vector.
    """
    distinct = stage(vectors.select(F.col(column).cast("array<long>").alias("x")).distinct(), "distinct-vectors")
    sizes = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, shortest, longest = sizes
    if not n:
        return None
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} entries")
    places = distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum(F.col("value").cast("decimal(38)")).alias("total"))
    sums = np.array([int(r.total) for r in places.orderBy("place").collect()], object)  # one row for each dimension
    squares, axes = right_singular_vectors(_reduce(distinct, n, sums), components)
    total, kept = float(squares.sum()) / n, min(axes.shape[1], int(np.count_nonzero(squares > _RANK * squares.max(initial=0))))
    model = Whitening(n, sums, axes[:, :kept], squares[:kept] / n, total, 0.0)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in _stacked(batch["x"]):
                w = whitened(x, tuple(model))
                yield pd.DataFrame({"place": np.arange(kept * kept), "value": (w.T @ w).ravel()})

    covariance = distinct.mapInPandas(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(kept * kept)
    for row in covariance.collect():  # one row for each pair of components
        found[row.place] = row.value / n
    return model._replace(identity_error=float(np.abs(found.reshape(kept, kept) - np.eye(kept)).max(initial=0)))


def whitened(x: np.ndarray, model: tuple) -> np.ndarray:
    """The components of each row of ``x``; ``model`` has the fields of ``Whitening``."""
    n, sums, axes, variances, *_ = model
    return (_deviations(x, n, sums) / n).astype(float) @ axes / np.sqrt(variances)


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "x") -> DataFrame:
    """key, n, deviation and components (component, whitened, explained, identity_error) of every vector.

    ``deviation`` is the exact sum over the dimensions of (n * x - S) squared, S
    being the sums of the distinct vectors; null where it exceeds 64 bits. Rows
    whose vector is null are left out; repeated ones each get a row. Without a
    model the result is empty.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, n long, deviation long, components array<struct<component: int, whitened: double, explained: double, identity_error: double>>"
    plain = tuple(model) if model else None  # workers get arrays, no class of this module

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, _, variances, total, error = plain
        shares = (variances / total).tolist()
        for batch in batches:
            at = 0
            for x in _stacked(batch["x"]):
                far = _deviations(x, n, sums)
                if float(np.abs(far).max(initial=0)) ** 2 * max(1, far.shape[1]) >= 2.0**62:
                    far = far.astype(object)
                squares = [int(s) if s < 1 << 63 else None for s in (far * far).sum(axis=1)]
                components = [
                    [{"component": k, "whitened": w, "explained": s, "identity_error": error} for k, (w, s) in enumerate(zip(row, shares, strict=True), 1)]
                    for row in whitened(x, plain).tolist()
                ]
                keys = batch["key"].iloc[at : at + len(x)].array
                yield pd.DataFrame({"key": keys, "n": n, "deviation": pd.array(squares, "Int64"), "components": components})
                at += len(x)

    rows = vectors.where(F.col(column).isNotNull()).select(F.col(key).alias("key"), F.col(column).cast("array<long>").alias("x"))
    return (rows if model else rows.limit(0)).mapInPandas(project, schema).withColumnRenamed("key", key)
