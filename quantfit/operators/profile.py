"""Descriptive aggregates: column statistics, shape moments, histograms, trend lines.

Each is a single aggregate pass with partial (map-side) aggregation; only
summaries sized by the number of columns or bins reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATS_COLUMNS = ("column_name", "n", "mean", "stddev", "min", "max")


def column_stats(df: DataFrame, columns) -> DataFrame:
    """One row per column: count, mean, sample standard deviation, minimum, maximum."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"struct('{c}' as column_name, `{c}__n` as n, `{c}__mean` as mean, `{c}__sd` as stddev, "
        f"`{c}__min` as min, `{c}__max` as max)"
        for c in columns
    )
    return wide.selectExpr(f"inline(array({rows}))")


def merge_stats(*parts: DataFrame) -> DataFrame:
    """Statistics of several row sets taken together, from the ``column_stats`` of each.

    A column that only some of them have keeps theirs. The sums of squares are
    taken around the common mean, so columns far from zero lose no precision.
    """
    rows = parts[0].select(*STATS_COLUMNS)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*STATS_COLUMNS))
    column = Window.partitionBy("column_name")
    centre = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(column), F.sum("n").over(column))
    squares = F.coalesce((F.col("n") - 1) * F.col("stddev") ** 2, F.lit(0.0)) + F.col("n") * (F.col("mean") - F.col("centre")) ** 2
    rows = rows.repartition("column_name")  # a union's own partitions may keep a column's rows apart
    return rows.withColumn("centre", centre).withColumn("squares", squares).groupBy("column_name").agg(
        F.sum("n").alias("n"), F.first("centre").alias("mean"), F.sum("squares").alias("squares"), F.min("min").alias("min"),
        F.max("max").alias("max")).select("column_name", "n", "mean", F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias(
            "stddev"), "min", "max")


def stats_by_name(stats: DataFrame) -> dict[str, dict]:
    """Collect a statistics table (one row per column) into a dict keyed by column name."""
    return {r["column_name"]: r.asDict() for r in stats.collect()}


def standardize(df: DataFrame, columns, stats: dict[str, dict], keep=()) -> DataFrame:
    """Replace each column by ``(x - mean) / stddev`` using the given statistics.

    The statistics become literals, so the projection is constant-folded and
    stays inside generated code. Zero or missing spread is an error.
    """
    missing = [c for c in columns if c not in stats]
    if missing:
        raise ValueError(f"no saved statistics for columns: {', '.join(missing)}")
    flat = [c for c in columns if not stats[c]["stddev"] or not stats[c]["stddev"] > 0]
    if flat:
        raise ValueError(f"columns with zero spread cannot be standardized: {', '.join(flat)}")
    out = []
    for c in df.columns:
        if c in columns:
            s = stats[c]
            out.append(((F.col(c) - F.lit(float(s["mean"]))) / F.lit(float(s["stddev"]))).alias(c))
        elif not keep or c in keep:
            out.append(F.col(c))
    return df.select(*out)


def shape_moments(df: DataFrame, scales: dict[str, str]) -> DataFrame:
    """Skewness m3/m2^1.5 and non-excess kurtosis m4/m2^2 (divisor n) per named column."""
    aggs = []
    for scale, c in scales.items():
        aggs += [
            F.count(F.col(c)).alias(f"{scale}__n"),
            F.skewness(c).alias(f"{scale}__skew"),
            (F.kurtosis(c) + F.lit(3.0)).alias(f"{scale}__kurt"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"struct('{s}' as scale, `{s}__n` as n, `{s}__skew` as skewness, `{s}__kurt` as kurtosis)"
        for s in scales
    )
    return wide.selectExpr(f"inline(array({rows}))")


def sturges_bins(n: int) -> int:
    return int(math.ceil(math.log2(n) + 1)) if n > 0 else 1


def histogram(df: DataFrame, column: str, bins: int | None = None) -> DataFrame:
    """Counts in equal-width, right-closed bins from the least to the greatest value.

    ``bins`` defaults to Sturges' rule. Bin 1 also holds the least value; all
    bins are returned, empty ones with n = 0. Two passes: one for the range and
    count, one grouped count of bin numbers (partially aggregated per task).
    """
    spark = df.sparkSession
    lo, hi, n = df.agg(F.min(column), F.max(column), F.count(F.col(column))).first()
    k = bins if bins is not None else sturges_bins(n)
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    if n == 0:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / k
    v = F.col(column)
    if width > 0:
        raw = F.ceil((v - F.lit(lo)) / F.lit(width)).cast("int")
        b = F.least(F.greatest(raw, F.lit(1)), F.lit(k))
    else:
        b = F.lit(1)
    counts = df.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def linear_trend(df: DataFrame, y: str, x: str, by=(), at=()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group, with predictions at the given x values."""
    fit = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
    )
    for i, value in enumerate(at):
        fit = fit.withColumn(f"predicted_{i}", F.col("intercept") + F.col("slope") * F.lit(float(value)))
    return fit
