"""Per-group order statistics: exact (discrete) and approximate quantiles.

Both are aggregate functions with partial aggregation, so a group holding a
large share of the rows is summarised in every task before the shuffle rather
than gathered into one. The exact form keeps one count per distinct value of
a group; the approximate form keeps a fixed-size sketch. ``counted_quantiles``
is exact as well but only keeps values near the answer, for groups with very
many distinct values.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfit.session import written


def quantile_disc(value: str, tau: float) -> Column:
    """Smallest value v with at least ceil(tau n) of the group's values <= v."""
    return F.expr(f"percentile_disc({float(tau)!r}) WITHIN GROUP (ORDER BY `{value}`)")


def exact_quantiles(df: DataFrame, value: str, by, taus, long: bool = True) -> DataFrame:
    """(by..., tau, n, q): exact discrete quantiles per group; ``long=False`` keeps one row per group."""
    aggs = [F.count(F.lit(1)).alias("n")] + [quantile_disc(value, t).alias(f"q{k}") for k, t in enumerate(taus)]
    wide = df.groupBy(*by).agg(*aggs)
    if not long:
        return wide
    arr = F.array(*[F.struct(F.lit(float(t)).alias("tau"), F.col(f"q{k}").alias("q")) for k, t in enumerate(taus)])
    return wide.select(*by, "n", F.inline(arr))


def approx_quantiles(df: DataFrame, value: str, by, ps, accuracy: int = 10000) -> DataFrame:
    """(by..., p, n, q): quantiles from a mergeable sketch; rank error at most n / accuracy."""
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx(value, [float(p) for p in ps], accuracy).alias("_q"))
    arr = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_q").alias("q"))
    return wide.select(*by, "n", F.inline(arr))


def counted_quantiles(df: DataFrame, value: str, taus, by=(), accuracy: int = 10000) -> DataFrame:
    """(by..., tau, n, q): ``exact_quantiles`` for groups of any size, in two passes.

    The first pass brackets each quantile by a sketch. The second counts the rows
    below the bracket and each value inside it, about ``4 / accuracy`` of the rows;
    the answer is where the running count reaches its rank. Nulls are left out.
    """
    by, reach = list(by), 2.0 / accuracy
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    shares = [min(1.0, max(0.0, t + side * reach)) for t in taus for side in (-1, 1)]
    sketch = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", shares, accuracy).alias("_b"))
    ranges = F.array(*[
        F.struct(F.lit(float(t)).alias("tau"), F.greatest(F.lit(1), F.ceil(F.lit(float(t)) * F.col("n") - 1e-9)).alias("_rank"),
                 F.col("_b")[2 * i].alias("_low"), F.col("_b")[2 * i + 1].alias("_high")) for i, t in enumerate(taus)])
    # Sketches need not repeat exactly, so the brackets are fixed before rows are counted against them.
    bounds = written(sketch.where("n > 0").select(*[F.col(c).alias(f"_{c}") for c in by], "n", ranges.alias("_ranges")),
                     "quantile-brackets")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], F.lit(True))
    if by:
        placed = rows.join(bounds, same)
    else:
        one = bounds.first()
        if one is None:
            return df.sparkSession.createDataFrame([], f"tau double, n long, q {df.schema[value].dataType.simpleString()}")
        placed = rows.withColumns({"n": F.lit(one["n"]), "_ranges": F.array(*[
            F.struct(*[F.lit(r[c]).alias(c) for c in ("tau", "_rank", "_low", "_high")]) for r in one["_ranges"]])})
    near = placed.select(*by, "n", "_v", F.inline("_ranges")).where(F.col("_v") <= F.col("_high"))
    keys = [*by, "tau", "n", "_rank"]
    counts = near.groupBy(*keys, F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")).count()
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("_so_far", F.sum("count").over(order)).where(F.col("_so_far") >= F.col("_rank"))
    return reached.groupBy(*keys).agg(F.min("_v").alias("q")).drop("_rank")


def interpolated_quantiles(df: DataFrame, value: str, shares, n: int) -> list[float]:
    """Quantiles interpolated between neighbours in the order of all ``n`` values."""
    places = [share * (n - 1) for share in shares]
    ranks = sorted({min(n, math.floor(at) + side) for at in places for side in (1, 2)})
    found = counted_quantiles(df, value, [(rank - 0.5) / n for rank in ranks]).orderBy("tau").collect()
    held = {rank: r["q"] for rank, r in zip(ranks, found, strict=True)}
    below = [(held[math.floor(at) + 1], held[min(n, math.floor(at) + 2)], at - math.floor(at)) for at in places]
    return [low + part * (high - low) for low, high, part in below]
