"""Sampling, shards and ranks without a global window.

Positions in a sorted order are computed the way a distributed sort does it:
range-partition on the sort key, number rows inside each partition, add the
row counts of the partitions (and groups) before. No step puts a whole table
or a whole group in one task, so a group holding a third of the rows is
spread over many tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfit.session import checkpoint_root


def pilot_size(n: F.Column) -> F.Column:
    """round(sqrt(N) ln N), capped at N (half-up rounding)."""
    n = n.cast("double")
    return F.least(F.round(F.sqrt(n) * F.log(n)), n).cast("long")


def smallest_by(df: DataFrame, score: str, n, tie=(), by=(), slack: float = 4.0) -> DataFrame:
    """The ``n`` rows with the smallest ``score`` per group (ties by ``tie``), exactly.

    ``score`` must be uniform on [0, 1). ``n`` is an int or a function of the
    group's row count column. A threshold first keeps about ``n + slack sqrt(n)``
    rows per group, so the ranking window only sees those; when a group keeps
    too few rows the threshold widens and the step repeats.
    """
    by = list(by)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_total"))
    target = n(F.col("_total")) if callable(n) else F.lit(int(n))
    want = counts.withColumn("_want", F.least(target.cast("long"), F.col("_total")))
    if by:
        data = df.join(want, by)
    else:  # two numbers, read once and used as constants
        numbers = want.first()
        data = df.withColumns({c: F.lit(numbers[c]).cast("long") for c in ("_total", "_want")})
    factor = 1.0
    while True:
        thr = F.least(F.lit(1.0), (F.col("_want") + F.lit(slack * factor) * F.sqrt("_want") + F.lit(10.0 * factor))
                      / F.col("_total"))
        kept = data.filter(F.col(score) < thr)
        if by:
            got = kept.groupBy(*by).agg(F.count(F.lit(1)).alias("_got"))
            short = not want.join(got, by, "left").filter(F.coalesce("_got", F.lit(0)) < F.col("_want")).isEmpty()
        else:
            short = kept.count() < numbers["_want"]
        if not short:
            break
        factor *= 4.0
    w = Window.partitionBy(*by).orderBy(F.col(score), *[F.col(c) for c in tie])
    ranked = kept.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= F.col("_want"))
    return ranked.drop("_total", "_want", "_rank")


_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index in partition


def _tag_rows(df: DataFrame) -> DataFrame:
    """Partition index and 0-based row index within the partition, without leaving the JVM."""
    mid = F.monotonically_increasing_id()
    return (df.withColumn("_mid", mid)
            .withColumn("_pid", F.shiftrightunsigned("_mid", _LOCAL_BITS))
            .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
            .drop("_mid"))


def numbered_partitions(df: DataFrame, order, by, k: int) -> DataFrame:
    """Rows range-partitioned on (group, order), sorted, and numbered within each partition."""
    by, order = list(by), list(order)
    return _tag_rows(df.repartitionByRange(k, *by, *order).sortWithinPartitions(*by, *order))


def positions(df: DataFrame, order, by=(), name: str = "pos", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` within its group (or the whole table).

    ``order`` must make rows unique within a group (rows equal in it are
    interchangeable). Range partitioning on (group, order) spreads any large
    group over several partitions; each row gets its index within its sorted
    partition, and a small table of per-(partition, group) counts turns those
    into positions with a window over that table only.
    """
    spark = df.sparkSession
    by = list(by)
    order = list(order)
    k = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The range bounds come from a sample of the input, so two executions of the
    # same exchange over input in a different order could cut differently. The
    # numbered partitions are therefore written to the checkpoint folder once and
    # both the counts and the final join read that copy.
    checkpoint_root(spark)
    cached = numbered_partitions(df, order, by, k).persist()
    ranged = cached.checkpoint(eager=True)
    cached.unpersist()
    blocks = ranged.groupBy("_pid", *by).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    out = (ranged.join(offsets, ["_pid", *by])
           .withColumn(name, (F.col("_off") + F.col("_local") - F.col("_first") + 1).cast("long"))
           .drop("_pid", "_local", "_first", "_off"))
    return out


def row_numbers(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Dense 0-based numbers in storage order, without a shuffle of the rows.

    Each row's partition and index come from ``monotonically_increasing_id``;
    the per-partition offsets (one number per input partition) are the only
    thing joined back, broadcast because their count is the number of
    partitions.
    """
    # Numbered once and read twice (counts and join), so an input whose row order
    # could change between executions still gets one consistent numbering.
    checkpoint_root(df.sparkSession)
    cached = _tag_rows(df).persist()
    tagged = cached.checkpoint(eager=True)
    cached.unpersist()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))


def systematic_shards(df: DataFrame, rows_per_shard: int = 10000, name: str = "shard"):
    """Shard = row number mod K with K = ceil(N / rows_per_shard). Returns (df, K)."""
    n = df.count()
    k = max(1, -(-n // rows_per_shard))
    numbered = row_numbers(df, "_row")
    return numbered.withColumn(name, F.pmod(F.col("_row"), F.lit(k)).cast("long")).drop("_row"), k


def block_shards(df: DataFrame, position: str, blocks: int = 10, by=(), name: str = "shard") -> DataFrame:
    """Consecutive blocks of ceil(n / blocks) rows by a 1-based position column, per group."""
    by = list(by)
    keys = by if by else ["_g"]
    data = df if by else df.withColumn("_g", F.lit(0))
    sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    size = F.ceil(F.col("_n") / F.lit(float(blocks)))
    out = data.join(sizes, keys).withColumn(name, F.floor((F.col(position) - 1) / size).cast("int"))
    return out.drop("_n", *([] if by else ["_g"]))
