"""Headed, comma-separated folders: RFC 4180 quoting, read back by a declared schema.

Writing quotes a value only when it holds a comma, a quote or a line break,
doubles inner quotes, and keeps leading and trailing blanks. Reading is by the
declared schema (never inferred), multi-line aware, and turns unparsable
numbers into nulls rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nanValue": "NaN"}


def write_csv(df: DataFrame, path: str) -> str:
    (df.write.mode("errorifexists").options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def read_typed_csv(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.schema(schema).options(**_COMMON).option("multiLine", "true")
            .option("mode", "PERMISSIVE").csv(paths))
