"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often as
allowed. A document's virtual finish time is the tokens its source has served by
its end, divided by the source's target. Taking documents in order of finish
time serves all sources in proportion, and the mix ends when the total budget is
spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfit.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """What each source should give: ``source, n, source_size, target``.

    ``share`` times all sizes is divided by weight. No target exceeds ``repeats``
    times its source; what is cut off there goes to the others by weight. Sorted
    by room per unit of weight, the full sources come first, so one running sum
    finds them all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", cycle)
               .withColumn("room", F.col("source_size") * float(repeats)))
    every = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "place")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return levels.withColumn("final", final).select(
        "source", "n", "source_size",
        F.when(F.col("full"), F.col("room")).otherwise(F.col("final") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                seed: int = 0, rows_per_slot: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size`` (words), ``source_size, target, copies, taken``
    (words, repeats counted), one row per row of ``docs``. ``weights`` are given to the sources in
    code-point order, null last, and repeat. ``repeats`` bounds how often a
    document is taken; ``share`` must not exceed it. The shuffle is a keyed hash,
    so reruns agree. Null and empty texts have size 0.

    Running sums never order a whole source in one task: documents are cut into
    slots of about ``rows_per_slot`` by their shuffle key, and slots are offset by
    the sums of those before them.
    """
    if not 0 < share <= repeats or min(weights) <= 0:
        raise ValueError("share must lie in (0, repeats] and weights must be positive")
    sizes = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, repeats).coalesce(1), "targets")

    turn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    slots = F.ceil(F.col("n") / rows_per_slot)
    same_source = sizes["source"].eqNullSafe(targets["source"])
    dealt = (sizes.join(targets, same_source).select(sizes["*"], "n", "source_size", "target")
             .withColumn("turn", turn).withColumn("slot", F.floor(F.col("turn") * slots / float(1 << 40))))
    slot_sums = dealt.groupBy("source", "slot").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_sums.select(F.col("source").alias("s"), F.col("slot").alias("k"),
                               F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "slot").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queue = stored(dealt.withColumn("served", F.sum("size").over(within))
                   .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("k")))
                   .withColumn("served", F.col("served") + F.col("offset"))
                   .select("doc_id", "source", "size", "source_size", "target", "served"), "queue")

    def finish(round_: Column) -> Column:
        time = F.try_divide(round_ * F.col("source_size") + F.col("served"), F.col("target"))  # null: nothing but empty texts
        return F.struct(F.coalesce(time, F.lit(0.0)).alias("time"), F.col("doc_id").alias("id"), round_.alias("round"))

    rounds = [F.lit(i) for i in range(repeats)]
    end = last_turn(queue.select("size", F.explode(F.array(*map(finish, rounds))).alias("turn")),
                    queue.count(), targets.agg(F.sum("target")).first()[0] or 0.0, rows_per_slot)
    taken = sum((F.when(finish(r) < end, 1).otherwise(0) for r in rounds), F.lit(0)) if end is not None else F.lit(repeats)
    return (queue.withColumn("copies", taken).withColumn("taken", F.col("copies") * F.col("size"))
            .drop("served"))


def last_turn(turns: DataFrame, n: int, budget: float, rows_per_slot: int) -> Column | None:
    """The first turn that no longer fits the budget when all are taken in order; None if all fit.

    Turns are cut into ranges of finish time. The range in which the budget runs
    out follows from the ranges' sums, and only that range is sorted.
    """
    ranges = max(1, n // rows_per_slot)
    turns = turns.withColumn("range", F.floor(F.col("turn.time") * ranges))
    running = F.sum("held").over(Window.orderBy("range"))
    cut = (turns.groupBy("range").agg(F.sum("size").alias("held")).withColumn("total", running)
           .where(F.col("total") > budget).orderBy("range").first())
    if cut is None:
        return None
    reached = F.sum("size").over(Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0))
    first = (turns.where(F.col("range") == cut["range"]).withColumn("reached", reached + (cut["total"] - cut["held"]))
             .where(F.col("reached") > budget).orderBy("turn").first())["turn"]
    return F.struct(F.lit(first["time"]).alias("time"), F.lit(first["id"]).cast("long").alias("id"),
                    F.lit(first["round"]).alias("round"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                    seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: rows left out are gone, rows taken twice appear twice.

    Rows that share an id, or have none, are taken as often as the most taken of them.
    """
    copies = mix_sources(docs, weights, share, repeats, seed).groupBy(F.col("doc_id").alias("__id")).agg(
        F.max("copies").alias("__copies"))
    taken = docs.join(copies.where("__copies > 0"), F.col("doc_id").eqNullSafe(F.col("__id")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
