"""Categorical encoding: level counts, rare-level lumping, level order and indicators.

The learning steps work on the table of level counts (one row per column and
level), never on data rows, so their windows are partitioned by column over a
small table. Applying a dictionary is a projection: kept levels become an
``InSet`` membership test. Only levels with an indicator of their own reach the
driver; ``lump_by_dictionary`` joins columns that keep very many.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfit.operators.solver import SingularDesignError
from quantfit.schema import MIN_LEVEL_SHARE, OTHER_LEVEL, keep_top_for
from quantfit.session import scratch_path
from quantfit.sources import stores

# Columns that keep up to this many levels are compared with literals when lumping.
INLINE_LEVELS = 5000


def level_text(c: Column) -> Column:
    """A category as text; doubles use their decimal text such as '5.0'."""
    return c.cast("string")


def level_counts(df: DataFrame, columns) -> DataFrame:
    """(column_name, level, n): frequency of every level of every listed column.

    One unpivot and one grouped count; the count is partially aggregated in
    each task before the shuffle, so a hot level costs no more than any other.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), level_text(F.col(c)).alias("level")) for c in columns]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cumulative_share(counts: DataFrame) -> DataFrame:
    """Rank levels by n descending (ties by level) with running count and share."""
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("level"))
    total = Window.partitionBy("column_name")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .withColumn("running_n", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total_n", F.sum("n").over(total))
        .withColumn("cum_share", F.col("running_n") / F.col("total_n"))
    )


def top_levels(counts: DataFrame, keep_top=None, min_share: float = MIN_LEVEL_SHARE, columns=None) -> DataFrame:
    """Mark the levels that keep their own indicator.

    A level is kept when its cumulative share (most frequent first) is at most
    the column's ``keep_top``, or when it alone holds at least ``min_share`` of
    the rows. The level whose share crosses the threshold is dropped unless the
    second test saves it. A null level is never kept.
    """
    ranked = cumulative_share(counts)
    spec = keep_top or {}
    if columns is None:
        columns = [r[0] for r in counts.select("column_name").distinct().collect()]
    threshold = F.lit(None).cast("double")
    for c in columns:
        value = spec.get(c, keep_top_for(c)) if isinstance(spec, dict) else float(spec)
        threshold = F.when(F.col("column_name") == c, F.lit(float(value))).otherwise(threshold)
    share = F.col("n") / F.col("total_n")
    kept = ((F.col("cum_share") <= threshold) | (share >= F.lit(min_share))) & F.col("level").isNotNull()
    return ranked.withColumn("share", share).withColumn("keep_top", threshold).withColumn("kept", kept)


def level_index(decided: DataFrame) -> DataFrame:
    """Encoding order after lumping: kept levels plus the lumped total, most frequent first.

    000_OTHERS carries the total of all lumped rows and appears only when some
    row was lumped; ties are ordered by level, so 000_OTHERS precedes letters.
    The last position is the baseline.
    """
    label = F.when(F.col("kept"), F.col("level")).otherwise(F.lit(OTHER_LEVEL))
    lumped = decided.groupBy("column_name", label.alias("level")).agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("level"))
    last = Window.partitionBy("column_name")
    return (
        lumped.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
        .withColumn("baseline", F.col("position") == F.max("position").over(last))
    )


def level_dictionary(decided: DataFrame) -> DataFrame:
    """Saved form of a learned dictionary: every seen level, plus 000_OTHERS when used.

    Columns ``column_name, level, n, kept, position``; position is null for
    lumped levels.
    """
    index = level_index(decided).select("column_name", "level", F.col("n").alias("n_lumped"), "position")
    rows = decided.select("column_name", "level", "n", "kept").join(index, ["column_name", "level"], "full_outer")
    kept = F.coalesce("kept", F.lit(True))
    return rows.select("column_name", "level", F.coalesce("n", "n_lumped").cast("long").alias("n"), kept.alias("kept"),
                       F.when(kept, F.col("position")).cast("int").alias("position"))


@dataclass(frozen=True)
class Encoding:
    """Kept levels and indicator order per column, small enough to hold on the driver."""

    columns: tuple[str, ...]
    kept: dict[str, tuple[str, ...]]
    order: dict[str, tuple[str, ...]]  # encoding positions, baseline last
    drop_baseline: bool = True

    def indicator_levels(self, column: str) -> tuple[str, ...]:
        levels = self.order.get(column, ())
        return levels[:-1] if self.drop_baseline else levels

    def names(self) -> list[str]:
        return [f"{c}_{lv}" for c in self.columns for lv in self.indicator_levels(c)]


def encoding_from_rows(rows, columns, drop_baseline: bool = True) -> Encoding:
    """Build an Encoding from dictionary rows (``column_name, level, kept, position``).

    Only kept levels count; the greatest position of a column is its baseline.
    """
    wanted = set(columns)
    kept: dict[str, set] = {c: set() for c in columns}
    order: dict[str, dict] = {c: {} for c in columns}
    for r in rows:
        c, level = r["column_name"], r["level"]
        if c not in wanted or not r["kept"] or level is None:
            continue
        if level != OTHER_LEVEL:
            kept[c].add(level)
        if r["position"] is not None:
            order[c][level] = r["position"]
    return Encoding(
        columns=tuple(columns),
        kept={c: tuple(sorted(v)) for c, v in kept.items()},
        order={c: tuple(lv for lv, _ in sorted(v.items(), key=lambda kv: (kv[1], kv[0]))) for c, v in order.items()},
        drop_baseline=drop_baseline,
    )


def encoding_from_dictionary(dictionary: DataFrame, columns, drop_baseline: bool = True) -> Encoding:
    """Build an Encoding from the kept levels of a dictionary table; repeated rows are read once."""
    kept = dictionary.filter(F.col("kept") & F.col("column_name").isin(list(columns)))
    rows = kept.select("column_name", "level", "kept", "position").distinct().collect()
    return encoding_from_rows(rows, columns, drop_baseline)


def with_present_baselines(encoding: Encoding, df: DataFrame) -> Encoding:
    """A saved encoding fitted to the levels that ``df`` has once lumped.

    The last saved level that occurs becomes the baseline; those after it get no
    indicator. Any other saved level without rows would leave an empty column, so
    such levels raise an error that names their terms.
    """
    columns = list(encoding.columns)
    counted = level_counts(lump_levels(df.select(*columns), encoding), columns).select("column_name", "level")
    present = {(r["column_name"], r["level"]) for r in counted.collect()}  # kept levels only
    order, absent = {}, []
    for c in columns:
        levels = list(encoding.order.get(c, ()))
        while levels and (c, levels[-1]) not in present:
            levels.pop()
        absent += [f"{c}_{level}" for level in levels if (c, level) not in present]
        order[c] = tuple(levels)
    if absent:
        raise SingularDesignError(absent)
    return replace(encoding, order=order)


def merge_level_counts(dictionary: DataFrame, counts: DataFrame) -> DataFrame:
    """Level counts of the rows behind a saved dictionary and of new rows taken together."""
    old = dictionary.where(~F.col("level").eqNullSafe(OTHER_LEVEL)).dropDuplicates(["column_name", "level"])
    both = old.select("column_name", "level", "n").unionByName(counts.select("column_name", "level", "n"))
    # Spark takes a union of equally partitioned tables to be partitioned as well, but may merge their
    # partitions differently. Shuffling anew keeps the rows of a level together.
    return both.repartition("column_name", "level").groupBy("column_name", "level").agg(F.sum("n").alias("n"))


def learn_dictionary(df: DataFrame, columns, keep_top=None) -> DataFrame:
    """The level dictionary of ``df``, written to the shared folder by the executors and read back.

    It has one row per seen level and may be long; nothing of it reaches the driver.
    """
    counts = level_counts(df, columns).persist()
    try:
        decided = top_levels(counts, keep_top, columns=list(columns))
        path = stores.save_levels(level_dictionary(decided), scratch_path(df.sparkSession, "level-dictionary"))
    finally:
        counts.unpersist()
    return stores.load_levels(df.sparkSession, path)


def learn_encoding(df: DataFrame, columns, keep_top=None, drop_baseline: bool = True):
    """Learn levels on ``df``; returns (dictionary DataFrame, Encoding)."""
    dictionary = learn_dictionary(df, columns, keep_top)
    return dictionary, encoding_from_dictionary(dictionary, columns, drop_baseline)


def lumped(c: Column, kept_levels) -> Column:
    text = level_text(c)
    if not kept_levels:
        return F.lit(OTHER_LEVEL)
    return F.when(text.isin(list(kept_levels)), text).otherwise(F.lit(OTHER_LEVEL))


def lump_levels(df: DataFrame, encoding: Encoding, keep=()) -> DataFrame:
    """Replace every value not kept for its column (null included) with 000_OTHERS."""
    cols = set(encoding.columns)
    out = [
        lumped(F.col(c), encoding.kept.get(c, ())).alias(c) if c in cols else F.col(c)
        for c in df.columns
        if c in cols or not keep or c in keep
    ]
    return df.select(*out)


def lump_by_dictionary(df: DataFrame, dictionary: DataFrame, columns, inline: int = INLINE_LEVELS) -> DataFrame:
    """``lump_levels`` for dictionaries of any length.

    A column that keeps more than ``inline`` levels is joined to them instead of
    being compared with literals; the values are the same either way.
    """
    kept = (dictionary.where(F.col("kept") & F.col("level").isNotNull() & (F.col("level") != OTHER_LEVEL))
            .select("column_name", "level").distinct())
    sizes = dict(kept.groupBy("column_name").count().collect())
    short = [c for c in columns if sizes.get(c, 0) <= inline]
    out = lump_levels(df, encoding_from_dictionary(dictionary, short))
    for c in (c for c in columns if c not in short):
        own = kept.where(F.col("column_name") == c).select(F.col("level").alias("__level"))
        out = (out.join(own, level_text(F.col(c)) == F.col("__level"), "left")
               .withColumn(c, F.coalesce("__level", F.lit(OTHER_LEVEL))).drop("__level"))
    return out


def indicator_columns(encoding: Encoding, lumped_values: bool = False) -> list[Column]:
    """0/1 indicator expressions in encoding order (per column, baseline dropped)."""
    out = []
    for c in encoding.columns:
        value = F.col(c) if lumped_values else lumped(F.col(c), encoding.kept.get(c, ()))
        for lv in encoding.indicator_levels(c):
            out.append((value == F.lit(lv)).cast("double"))
    return out


def one_hot(df: DataFrame, encoding: Encoding, name: str = "indicators", keep=()) -> DataFrame:
    """Add one array column holding every indicator in order."""
    cols = indicator_columns(encoding)
    arr = F.array(*cols) if cols else F.array().cast("array<double>")
    return df.select(*keep, arr.alias(name, metadata={"terms": encoding.names()}))


def level_drift(now_counts: DataFrame, saved: DataFrame) -> DataFrame:
    """Compare level counts now with a saved dictionary: new, gone or shifted levels."""
    saved_rows = (
        saved.filter((F.col("level") != OTHER_LEVEL) | F.col("level").isNull())
        .select("column_name", "level", "n").distinct()
        .groupBy("column_name", "level").agg(F.sum("n").alias("n_saved"))
    )
    now = now_counts.select("column_name", "level", F.col("n").alias("n_now")).alias("a")
    saved_rows = saved_rows.alias("b")
    same = (F.col("a.column_name") == F.col("b.column_name")) & F.col("a.level").eqNullSafe(F.col("b.level"))
    both = now.join(saved_rows, same, "full_outer").select(
        F.coalesce("a.column_name", "b.column_name").alias("column_name"),
        F.when(F.col("a.column_name").isNotNull(), F.col("a.level")).otherwise(F.col("b.level")).alias("level"),
        "n_now",
        "n_saved",
    )
    w = Window.partitionBy("column_name")
    return both.select(
        "column_name",
        "level",
        F.coalesce("n_now", F.lit(0)).cast("long").alias("n_now"),
        F.coalesce("n_saved", F.lit(0)).cast("long").alias("n_saved"),
        (F.coalesce("n_now", F.lit(0)) / F.sum(F.coalesce("n_now", F.lit(0))).over(w)).alias("share_now"),
        (F.coalesce("n_saved", F.lit(0)) / F.sum(F.coalesce("n_saved", F.lit(0))).over(w)).alias("share_saved"),
        F.when(F.col("n_saved").isNull(), "new").when(F.col("n_now").isNull(), "gone")
        .otherwise("both").alias("status"),
    )


def level_share_shift(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Level counts of two row sets side by side, with each side's share of its column and the gap.

    Both inputs are ``(column_name, level, n)`` tables; a level missing on one
    side counts 0 there. The join is a shuffle join on the small count tables,
    so its cost follows the number of levels, not the number of rows.
    """
    a = left.select("column_name", "level", F.col("n").alias("n_a")).alias("a")
    b = right.select("column_name", "level", F.col("n").alias("n_b")).alias("b")
    same = (F.col("a.column_name") == F.col("b.column_name")) & F.col("a.level").eqNullSafe(F.col("b.level"))
    both = a.join(b, same, "full_outer").select(
        F.coalesce("a.column_name", "b.column_name").alias("column_name"),
        F.when(F.col("a.column_name").isNotNull(), F.col("a.level")).otherwise(F.col("b.level")).alias("level"),
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
    )
    w = Window.partitionBy("column_name")
    share_a = F.col("n_a") / F.sum("n_a").over(w)
    share_b = F.col("n_b") / F.sum("n_b").over(w)
    return both.select(
        "column_name", "level",
        F.col("n_a").alias(f"n_{left_name}"), F.col("n_b").alias(f"n_{right_name}"),
        share_a.alias(f"share_{left_name}"), share_b.alias(f"share_{right_name}"),
        (share_a - share_b).alias("share_diff"),
    )
