"""Saved metadata: column statistics, level dictionaries and fitted models as Parquet tables.

Every store is a folder of plain Parquet tables, so a later run (or any other
engine) can read it back; models are partitioned by ``tau`` so many runs and
levels can be loaded together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("stddev", T.DoubleType()),
    T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType()),
])

LEVELS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("kept", T.BooleanType()),
    T.StructField("position", T.IntegerType()),
])

MODEL_TABLES = ("coefficients", "covariance", "stats", "levels")


def save_stats(stats: DataFrame, path: str) -> str:
    stats.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in STATS_SCHEMA.fields]) \
        .write.mode("errorifexists").parquet(path)
    return path


def load_stats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATS_SCHEMA).parquet(path)


def save_levels(levels: DataFrame, path: str) -> str:
    levels.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LEVELS_SCHEMA.fields]) \
        .write.mode("errorifexists").parquet(path)
    return path


def load_levels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEVELS_SCHEMA).parquet(path)


def save_model(tables: dict[str, DataFrame], path: str) -> str:
    """Write each table of a fitted model under ``path/<table>``, partitioned by tau where present.

    Each model has a folder of its own. The tables are small and independent, so
    they are written as concurrent jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, df = item
        writer = df.write.mode("errorifexists")
        if "tau" in df.columns:
            writer = writer.partitionBy("tau")
        writer.parquet(f"{path}/{name}")

    todo = [(n, df) for n, df in tables.items() if df is not None]
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        list(pool.map(write, todo))
    return path


def load_model(spark: SparkSession, paths, table: str = "coefficients") -> DataFrame:
    """One table of one or many saved models, with the tau partition column restored."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [spark.read.parquet(f"{p}/{table}") for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
