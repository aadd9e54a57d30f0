"""Loading the tables a job reads from a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.schema import LISTINGS_SCHEMA

#: Tables read by a declared schema, so that a file with other columns or types is noticed.
SCHEMAS = {"listings": LISTINGS_SCHEMA}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, task_rows: int = 50_000) -> DataFrame:
    """Give a multi-pass input even partitions: at least one per core, of about ``task_rows`` rows at most.

    A file scans into many splits, but each of its row groups is read in one of them, so a table
    stored as one row group would otherwise run every pass in one task. Rows that are
    spread evenly already are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sizes = df.groupBy(F.spark_partition_id().alias("part")).count()
    largest, rows = sizes.agg(F.max("count"), F.sum("count")).first()
    wanted = max(cores, math.ceil((rows or 0) / task_rows))
    if rows and largest * wanted <= 2 * rows:
        return df
    return df.repartition(wanted)
