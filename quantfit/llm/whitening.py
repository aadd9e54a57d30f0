"""Whitening embeddings: uncorrelated components of variance one, the widest first.

Corpora repeat themselves, and so do their embeddings. Equal vectors are grouped
first; each distinct one then enters the covariance once, weighted by its count, is
whitened once, and the result is joined back to the rows. All sums run over integers
or centred values, so vectors far from zero lose no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfit.llm.exact_topk import fixed_point, matrix
from quantfit.llm.tables import stored

#: A vector with a larger share of the rows than one in so many is joined by broadcast.
HEAVY = 1000
WHITE = ("x array<long>, copies long, weight long, dims int, deviation decimal(38,0), "
         "components array<struct<component: int, whitened: double, explained: double>>")


class Whitener(NamedTuple):
    """Fitted on vectors of one length: their number, sums, and the scaled components as columns."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray


def integers(vector: F.Column, scale: int, shift: int) -> F.Column:
    """``floor(scale * x) + shift`` of every component; null for vectors that are null or not finite."""
    return F.transform(fixed_point(vector, scale), lambda x: x + F.lit(shift).cast("long"))


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table]]:
    """The rows of a batch by their vectors' length."""
    for dims in pc.unique(batch["dims"]).to_pylist():
        yield dims, pa.Table.from_batches([batch.filter(pc.equal(batch["dims"], dims))])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector's distance from the mean, exact."""
    return n * x - sums


def weighted_sums(distinct: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Rows and sums of each dimension, by length of the vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for dims, rows in (part for batch in batches for part in by_length(batch)):
            weight, x = rows["weight"].to_numpy(), matrix(rows["x"], rows.num_rows)
            total[dims] = total.get(dims, 0) + np.concatenate([weight @ x, [weight.sum()]])
        for dims, values in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([dims] * len(values), pa.int32()), pa.array(range(len(values)), pa.int32()),
                                              pa.array(values)], ["dims", "i", "value"])

    sums = distinct.mapInArrow(run, "dims int, i int, value long").groupBy("dims", "i").agg(F.sum("value"))
    found: dict[int, np.ndarray] = {}
    for dims, i, value in sums.collect():
        found.setdefault(dims, np.zeros(dims + 1, np.int64))[i] = value
    return {dims: (int(v[-1]), v[:-1]) for dims, v in found.items()}


def covariances(distinct: DataFrame, totals: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Covariance of the weighted vectors, divisor ``n``, by length; each task sends one partial matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial: dict[int, np.ndarray] = {}
        for dims, rows in (part for batch in batches for part in by_length(batch)):
            n, sums = totals[dims]
            off = centred(matrix(rows["x"], rows.num_rows), n, sums) / n
            partial[dims] = partial.get(dims, 0) + (off * rows["weight"].to_numpy()[:, None]).T @ off
        for dims, values in partial.items():
            i, j = np.tril_indices(dims)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), dims, np.int32)), pa.array(i.astype(np.int32)),
                                              pa.array(j.astype(np.int32)), pa.array(values[i, j])], ["dims", "i", "j", "value"])

    found = {dims: np.zeros((dims, dims)) for dims in totals}
    sums = distinct.mapInArrow(run, "dims int, i int, j int, value double").groupBy("dims", "i", "j").agg(F.sum("value"))
    for dims, i, j, value in sums.collect():
        found[dims][i, j] = found[dims][j, i] = value / totals[dims][0]
    return found


def fit_whitener(distinct: DataFrame, components: int) -> dict[int, Whitener]:
    """One ``Whitener`` per vector length from ``x, weight, dims``; directions without variance are left out."""
    totals = weighted_sums(distinct)
    models = {}
    for dims, covariance in covariances(distinct, totals).items():
        variance, vectors = np.linalg.eigh(covariance)
        variance, vectors = variance[::-1], vectors[:, ::-1]
        real = min(components, int(np.sum(variance > variance[0] * dims * np.finfo(float).eps)))
        variance, vectors = variance[:real], vectors[:, :real]
        largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(real)]  # a fixed sign, so reruns agree
        models[dims] = Whitener(*totals[dims], vectors * np.sign(largest) / np.sqrt(variance),
                                variance / np.trace(covariance) if real else variance)
    return models


def squares(off: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null beyond 38 digits."""
    if np.abs(off.astype(float)).max(initial=0) ** 2 * off.shape[1] < 2.0**62:
        return pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))
    sums = [sum(v * v for v in row) for row in off.tolist()]
    return pc.cast(pa.array([str(s) if s < 10**38 else None for s in sums], pa.string()), pa.decimal128(38, 0))


def whitened(distinct: DataFrame, models: dict[int, Whitener]) -> DataFrame:
    """Every distinct vector with its components and exact squared distance from the mean, times ``n`` squared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, rows in (part for batch in batches for part in by_length(batch)):
            n, sums, scaled, explained = models[dims]
            off = centred(matrix(rows["x"], rows.num_rows), n, sums)
            white, count = off / n @ scaled, scaled.shape[1]
            parts = pa.StructArray.from_arrays(
                [pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(white))), pa.array(white.ravel()),
                 pa.array(np.tile(explained, len(white)))], ["component", "whitened", "explained"])
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * count)
            table = rows.append_column("deviation", squares(off)).append_column("components", pa.ListArray.from_arrays(ends, parts))
            yield from table.select(["x", "copies", "weight", "dims", "deviation", "components"]).to_batches()

    return distinct.mapInArrow(run, WHITE)


def identity_errors(white: DataFrame, components: int) -> dict[int, float]:
    """How far the whitened rows' covariance is from the identity at most, by vector length."""
    z = [F.get("components", i)["whitened"] for i in range(components)]
    w = F.col("weight")
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    sums = white.groupBy("dims").agg(F.sum(w).alias("n"), *[F.sum(w * z[i]).alias(f"s{i}") for i in range(components)],
                                     *[F.sum(w * z[i] * z[j]).alias(f"s{i}_{j}") for i, j in pairs]).collect()
    return {r["dims"]: max((abs(r[f"s{i}_{j}"] / r["n"] - r[f"s{i}"] * r[f"s{j}"] / r["n"] ** 2 - (i == j))
                            for i, j in pairs if r[f"s{i}"] is not None), default=0.0) for r in sums}


def whiten(vectors: DataFrame, components: int = 8, *, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024, shift: int = 0, count_copies: bool = True) -> DataFrame:
    """Up to ``components`` whitened components of every vector, one row each.

    Vectors are taken as integers, ``floor(scale * x) + shift``. Returns ``vec_id, component``
    (from 1, by falling variance), ``n`` (rows fitted on), ``deviation`` (sum of squares of ``n``
    times the distance from the mean, exact), ``whitened, explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the identity).

    With ``count_copies`` equal vectors weigh as often as they occur, else once. Vectors that are
    null, empty or hold a null or non-finite component take no part. Vectors of another length are
    whitened apart. Directions without variance have no component, so vectors that are all equal
    have no rows. Rows may share an id or lack one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), integers(F.col(vector_col), scale, shift).alias("x")).where(
        "size(x) > 0")
    distinct = rows.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = stored(distinct.withColumns({"weight": weight, "dims": F.size("x")}), "distinct-vectors")
    models = fit_whitener(distinct, components)
    white = stored(whitened(distinct, models), "white-vectors")
    errors = identity_errors(white, components)
    facts = spark.createDataFrame([(dims, model.n, errors[dims]) for dims, model in models.items()],
                                  "dims int, n long, identity_error double")

    # At most HEAVY vectors can have so many copies; the others spread evenly when joined by value.
    heavy = F.col("copies") * HEAVY > (white.agg(F.sum("copies")).first()[0] or 0)
    values = white.select("x", "dims", "deviation", "components", heavy.alias("heavy"))
    common = F.broadcast(values.where("heavy"))
    found = rows.join(common, "x").union(rows.join(common, "x", "left_anti").join(values.where("not heavy"), "x"))
    return found.join(F.broadcast(facts), "dims").select("vec_id", "n", "deviation", "identity_error", F.inline("components")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
