"""Exact nearest neighbours by inner product over integer vectors.

Queries and candidates are cut into blocks. Each pair of blocks is one tile: a
matrix product, followed by a partial selection of every query's best rows in
the tile. The short lists are then merged along a tree, so no task ever sees
more than one tile or ``fan_in`` lists of a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integers up to here are exact in double precision.
EXACT_DOUBLE = 2.0**53
LONG = np.iinfo(np.int64)

LISTS = "query_id long, part long, best array<struct<loss: long, id: long>>"
LISTS_ARROW = pa.schema([("query_id", pa.int64()), ("part", pa.int64()),
                         ("best", pa.list_(pa.struct([("loss", pa.int64()), ("id", pa.int64())])))])


def fixed_point(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as long; null where a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, exact; values beyond 64 bits end at the limit."""
    largest = np.abs(queries.astype(float)).max(initial=0) * np.abs(candidates.astype(float)).max(initial=0)
    if largest * queries.shape[1] < EXACT_DOUBLE:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    wide = queries.astype(object) @ candidates.astype(object).T
    return np.clip(wide, LONG.min + 1, LONG.max).astype(np.int64)


def best_of_tile(scores: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Positions of each row's ``k`` highest scores, ties to the smaller id; ``ids`` ascend."""
    cut = max(0, scores.shape[1] - k - 1)  # one more, as the query itself may be among them
    least = np.partition(scores, cut, axis=1)[:, cut]
    for row, floor, me in zip(scores, least, own, strict=True):
        at = np.flatnonzero(row >= floor)
        at = at[ids[at] != me]
        yield at[np.argsort(-row[at], kind="stable")][:k]


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def tile_lists(k: int, rows_at_once: int = 256):
    """The worker function of one tile: its queries' best candidates."""

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return LISTS_ARROW.empty_table()
        ids = candidates["c_id"].to_numpy()
        order = np.argsort(ids)
        ids, right = ids[order], matrix(candidates["c_v"], len(ids))[order]
        own = queries["id"].to_numpy()
        left = matrix(queries["v"], len(own))
        found, losses = [], []
        for i in range(0, len(own), rows_at_once):
            scores = products(left[i:i + rows_at_once], right)
            for row, at in zip(scores, best_of_tile(scores, own[i:i + rows_at_once], ids, k), strict=True):
                found.append(ids[at])
                losses.append(-row[at])
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(losses), pa.int64()),
                                            pa.array(np.concatenate(found), pa.int64())], ["loss", "id"])
        part = pa.array(np.full(len(own), candidates["c_shard"][0].as_py()), pa.int64())
        return pa.Table.from_arrays([queries["id"].combine_chunks(), part, pa.ListArray.from_arrays(offsets, pairs)],
                                    schema=LISTS_ARROW)

    return run


def exact_topk(vectors: DataFrame, is_query: Column, k: int = 10, *, id_col: str = "vec_id",
               vector_col: str = "embedding", scale: int = 1024, queries_per_block: int = 4096,
               rows_per_shard: int = 4096, fan_in: int = 32) -> DataFrame:
    """The ``k`` candidates of highest integer inner product for every query row.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``. Ties go to the smaller
    id; a query is no candidate of its own but of all others. Vectors that are
    null or hold a null or non-finite component take no part. Vectors are compared
    only with vectors of the same length. A query without candidates has no row.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), fixed_point(F.col(vector_col), scale).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where("v is not null and size(v) > 0").withColumn("dim", F.size("v"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // rows_per_shard)), max(1, -(-asking // queries_per_block))

    def dealt(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(key)), F.lit(parts))

    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    queries = (rows.where("asks").withColumn("block", dealt("block", blocks))
               .select("id", "v", "dim", "block", every(shards).alias("shard")))
    candidates = (rows.withColumn("shard", dealt("shard", shards))
                  .select(F.col("id").alias("c_id"), F.col("v").alias("c_v"), F.col("dim").alias("c_dim"),
                          F.col("shard").alias("c_shard"), every(blocks).alias("c_block")))
    lists = queries.groupBy("dim", "block", "shard").cogroup(candidates.groupBy("c_dim", "c_block", "c_shard")).applyInArrow(tile_lists(k), LISTS)
    while shards > 1:
        lists = (lists.groupBy("query_id", F.floor(F.col("part") / fan_in).alias("part"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
        shards = -(-shards // fan_in)
    return (lists.select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"),
                    (-F.col("hit.loss")).alias("score")))
