"""Zipped export files read back into lines, in parallel across archives.

Only the file listing goes through Spark's ``binaryFile`` source (its content
column is never selected, so no archive is loaded whole); the listing is
spread one archive per task and each task streams its archive's first member
with ``zipfile`` through a random-access file from the archive's filesystem.
Memory per task is one batch of lines, whatever the archive's size.
"""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

_ARROW_SCHEMA = pa.schema([("archive", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def _open(path: str):
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def archive_name(path: str) -> str:
    base = os.path.basename(path.rstrip("/"))
    return base[:-4] if base.lower().endswith(".zip") else base


def _lines(path: str, batch_rows: int):
    name = archive_name(path)
    with _open(path) as handle, zipfile.ZipFile(handle) as zf:
        members = [m for m in zf.infolist() if not m.is_dir()]
        if not members:
            return
        with zf.open(members[0]) as member:
            stream = io.BufferedReader(member, buffer_size=1 << 20)
            numbers, texts, k = [], [], 0
            for raw in stream:
                k += 1
                if raw.endswith(b"\n"):
                    raw = raw[:-1]
                numbers.append(k)
                texts.append(raw.decode("utf-8"))
                if len(texts) >= batch_rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(texts)), pa.array(numbers, pa.int64()), pa.array(texts)],
                        schema=_ARROW_SCHEMA)
                    numbers, texts = [], []
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(texts)), pa.array(numbers, pa.int64()), pa.array(texts)],
                    schema=_ARROW_SCHEMA)


def read_zip_lines(spark: SparkSession, path: str, glob: str = "*.zip", batch_rows: int = 4096) -> DataFrame:
    """(archive, line_no, line) for every line of the first member of every ZIP under ``path``.

    ``line`` has its newline removed and nothing else trimmed, so a trailing
    carriage return stays.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(path).select("path"))
    n = listing.count()
    spread = listing.repartition(max(1, n), "path")

    def read(batches):
        for batch in batches:
            for p in batch.column("path").to_pylist():
                yield from _lines(p, batch_rows)

    return spread.mapInArrow(read, LINES_SCHEMA)
