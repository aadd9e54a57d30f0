"""Quantile fits with a coefficient for every level of very long columns, such as dealer or city.

One dense column per level would make the normal equations as wide as the column is
long. Here the levels stay rows of a table. The check loss is smoothed near zero and
minimised by Newton steps; the levels' block of the Gram matrix is diagonal, so each
step folds it into the small dense block and solves only that on the driver. Each
level's own step then follows from its sums. The smoothing shrinks until the loss is
within a tolerance of a lower bound: at the minimum of the smoothed loss, the scores
are a solution of the dual problem.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfit.operators.design import dot
from quantfit.operators.quantiles import counted_quantiles
from quantfit.session import written

log = logging.getLogger(__name__)

#: Step lengths tried after each Newton step.
STEPS = (1.5, 1.0, 0.5, 0.25, 0.1, 0.03, 0.01)


class EffectsFit(NamedTuple):
    """Dense coefficients, one ``level, effect, n`` table per long column, rows and mean check loss."""

    beta: np.ndarray
    effects: dict[str, DataFrame]
    n: int
    loss: float


class Smoothing(NamedTuple):
    """The check loss at ``tau``, rounded off within about ``width`` of zero; ``floor`` keeps curvature everywhere.

    Without a width it is the squared loss, which gives the start.
    """

    tau: float
    width: float | None
    floor: float = 0.0

    def loss(self, r: np.ndarray) -> np.ndarray:
        if self.width is None:
            return r * r / 2
        return (self.tau - 0.5) * r + 0.5 * np.hypot(r, self.width)

    def slopes(self, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and second derivative."""
        if self.width is None:
            return r, np.ones_like(r)
        size = np.hypot(r, self.width)
        return self.tau - 0.5 + 0.5 * r / size, 0.5 * self.width**2 / size**3 + self.floor


def with_effects(rows: DataFrame, effects: dict[str, DataFrame], name: str = "effect", total: str = "known") -> DataFrame:
    """Add the sum of the rows' level effects as column ``total``."""
    out, parts = rows, []
    for i, (column, table) in enumerate(effects.items()):
        own = table.select(F.col("level").alias(f"_level{i}"), F.col(name).alias(f"_part{i}"))
        out, parts = out.join(own, F.col(column) == F.col(f"_level{i}")), [*parts, F.col(f"_part{i}")]
    return out.withColumn(total, sum(parts, F.lit(0.0))).drop(*[f"_{kind}{i}" for kind in ("level", "part") for i in range(len(parts))])


def blocks(batches: Iterator[pa.RecordBatch], p: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that hold rows, with their design as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, p)


def level_sums(rows: DataFrame, column: str, beta: np.ndarray, smooth: Smoothing) -> DataFrame:
    """Sums of curvature, score and weighted design rows, by level of ``column`` and over all rows.

    Returns ``level, part, sums``. Per level (``part`` 0): curvature, score, curvature times x.
    Over all rows (``level`` null): row ``part`` of the Gram matrix, closed by its score; then one
    row with the check loss, its lower bound and the count.
    """
    p = len(beta)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(levels: list, parts, values: np.ndarray) -> pa.RecordBatch:
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * (p + 2))
            return pa.RecordBatch.from_arrays([pa.array(levels, pa.string()), pa.array(parts, pa.int32()),
                                               pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["level", "part", "sums"])

        total = np.zeros((p + 1, p + 2))
        for batch, x in blocks(batches, p):
            r = batch["y"].to_numpy() - batch["known"].to_numpy() - x @ beta
            score, curve = smooth.slopes(r)
            total[:p, :p] += (x * curve[:, None]).T @ x
            total[:p, p] += x.T @ score
            total[p, :3] += (r * (smooth.tau - (r < 0))).sum(), (score * r).sum(), len(r)
            coded = batch[column].dictionary_encode()
            code = coded.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            starts = np.flatnonzero(np.diff(code[order], prepend=-1))
            held = np.column_stack([curve, score, x * curve[:, None]])[order]
            yield rows_of(coded.dictionary.to_pylist(), [0] * len(starts), np.add.reduceat(held, starts))
        yield rows_of([None] * (p + 1), range(p + 1), total)

    partial = rows.select("y", "x", "known", column).mapInArrow(run, "level string, part int, sums array<double>")
    sums = partial.groupBy("level", "part").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(p + 2)])
    return written(sums.select("level", "part", F.array(*[f"s{k}" for k in range(p + 2)]).alias("sums")), "level-sums")


def newton_step(sums: DataFrame, p: int) -> tuple[np.ndarray, DataFrame, dict[str, float]]:
    """The joint step of dense terms and levels from ``level_sums``; and the mean loss with its distance from the bound."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((p + 1, p + 2))
        for batch in (b for b in batches if b.num_rows):
            values = batch["sums"].flatten().to_numpy().reshape(-1, p + 2)
            dense = batch["level"].is_null().to_numpy(zero_copy_only=False)
            np.add.at(total, batch["part"].to_numpy()[dense], values[dense])
            # Solved for its own step, each level takes an outer product, divided by its curvature, from the dense block.
            curve, score, x = np.split(values[~dense], [1, 2], axis=1)
            total[:p, :p + 1] -= (x / curve).T @ np.hstack([x, score])
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    total = np.zeros((p + 1, p + 2))
    for i, j, value in sums.mapInArrow(fold, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value
    step = np.linalg.lstsq(total[:p, :p], total[:p, p], rcond=1e-10)[0]
    moved = dot(F.slice("sums", 3, p), step)
    loss, bound, n = total[p, :3]
    return step, sums.where("level is not null").select("level", ((F.col("sums")[1] - moved) / F.col("sums")[0]).alias("step")), {
        "loss": loss / n, "gap": (loss - bound) / n}


def losses_along(rows: DataFrame, beta: np.ndarray, step: np.ndarray, smooth: Smoothing) -> np.ndarray:
    """Smoothed loss at no step and at each of ``STEPS``; ``rows`` hold ``known`` and the levels' ``move``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(STEPS) + 1)
        for batch, x in blocks(batches, len(beta)):
            r = batch["y"].to_numpy() - batch["known"].to_numpy() - x @ beta
            move = batch["move"].to_numpy() + x @ step
            total += [smooth.loss(r - t * move).sum() for t in (0.0, *STEPS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "loss"])

    found = rows.select("y", "x", "known", "move").mapInArrow(run, "at int, loss double").groupBy("at").agg(F.sum("loss"))
    return np.array([value for _, value in sorted(found.collect())])


def fit_with_effects(rows: DataFrame, p: int, tau: float, columns, tolerance: float = 5e-4, most_steps: int = 60) -> EffectsFit:
    """Minimise the check loss of ``y - x'beta - (effects of the row's levels)`` over all rows.

    ``rows`` hold ``y``, ``x`` (``p`` numbers, no intercept) and the string ``columns``, none null.
    Every level has an effect, however many there are; only sums sized by ``p`` reach the driver.
    The mean loss ends within ``tolerance`` of the least possible one, relative to it, or a warning says
    by how much it may miss. Last, each level's effect becomes the exact quantile of what the other
    coefficients leave, column by column. With several columns the effects are fitted in turn,
    and only sums of effects are determined, as each column could give a constant to another.
    """
    columns, rows = list(columns), rows.select("y", "x", *columns).persist()
    beta, effects = np.zeros(p), {}
    try:
        if rows.isEmpty():
            raise ValueError("there are no rows to fit")
        for column in columns:  # start from least squares
            step, moves, facts = newton_step(level_sums(with_effects(rows, effects), column, beta, Smoothing(tau, None)), p)
            beta, effects[column] = beta + step, written(moves.withColumnRenamed("step", "effect"), "effects")
        known = with_effects(rows, effects)
        spread = known.agg(F.avg(F.abs(F.col("y") - F.col("known") - dot(F.col("x"), beta)))).first()[0]
        smooth, settled = Smoothing(tau, spread, 5e-4 / max(spread, 1e-300)), 0
        for turn in range(most_steps if spread > 1e-12 else 0):
            column, known = columns[turn % len(columns)], with_effects(rows, effects)
            step, moves, facts = newton_step(level_sums(known, column, beta, smooth), p)
            along = losses_along(with_effects(known, {column: moves}, "step", "move"), beta, step, smooth)
            best = int(along.argmin())
            length = (0.0, *STEPS)[best]
            beta = beta + length * step
            effects[column] = written(effects[column].join(moves, "level").select(
                "level", (F.col("effect") + length * F.col("step")).alias("effect")), "effects")
            log.info("effects fit: step %d, loss %.6g, gap %.2g", turn, facts["loss"], facts["gap"])
            close = facts["gap"] <= tolerance * facts["loss"]
            # A joint step need not settle at every width, but columns fitted in turn must.
            enough = tolerance / 5 if close or len(columns) > 1 else 0.01
            settled = settled + 1 if along[0] - along[best] <= enough * abs(along[0]) else 0
            if settled == len(columns):
                if close:
                    break
                smooth, settled = smooth._replace(width=smooth.width * 0.3), 0
        else:
            if spread > 1e-12:
                log.warning("effects fit: the loss %.6g may be %.2g above the least one", facts["loss"], facts["gap"])
        for column in reversed(columns):
            others = with_effects(rows, {c: t for c, t in effects.items() if c != column})
            left = others.select(column, (F.col("y") - F.col("known") - dot(F.col("x"), beta)).alias("left"))
            own = counted_quantiles(left, "left", [tau], by=[column])
            effects[column] = written(own.select(F.col(column).alias("level"), F.col("q").alias("effect"), "n"), "effects")
        r = with_effects(rows, effects).select((F.col("y") - F.col("known") - dot(F.col("x"), beta)).alias("r"))
        n, loss = r.agg(F.count("r"), F.avg(F.col("r") * (F.lit(tau) - (F.col("r") < 0).cast("double")))).first()
    finally:
        rows.unpersist()
    return EffectsFit(beta, effects, n, loss)
