"""Documents as token ids in binary files that give quick access to single documents.

Each document's ids (unsigned 32-bit, little-endian) are one zstandard frame of
their own, compressed with a dictionary that all files share, so that short
documents stay small and can be read alone. A folder holds:

* ``<hash>.dictionary``: the dictionary, named by its SHA-256;
* ``<n>-<unique>.tokens``: ``MAGIC``, the dictionary's hash, then the frames;
* ``index``: a Parquet table with one row per document, which says in which file and
  where its frame lies. Spark commits it last, so files of failed attempts are never read.

Documents ascend by id through files and index, so a filter on the id reads little.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfit.llm.packing import encoder
from quantfit.llm.tables import stored

MAGIC = b"TOKENS01"
HEADER = len(MAGIC) + hashlib.sha256().digest_size
#: Bytes of frames read at once, at most, unless one document has more.
READ_BYTES = 4 << 20

INDEX = "file string, part int, doc_id long, offset long, bytes long, before long, n_tokens long"
INDEX_ARROW = pa.schema([("file", pa.string()), ("part", pa.int32()), ("doc_id", pa.int64()), ("offset", pa.int64()),
                         ("bytes", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64())])
TOKENS_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def dictionary_for(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary trained on serialized ids; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def shared_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    trained = content.startswith(b"\x37\xa4\x30\xec")  # the format's own mark
    return zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)


def compressed(docs: DataFrame, definition: str, dictionary: bytes, end_id: int, level: int) -> DataFrame:
    """Each document's ids as one frame: ``doc_id, n_tokens, frame``."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value[0])
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared_dictionary(shared.value[1]))
        for batch in batches:
            ids = [np.array([*encode(text.as_py() or ""), end_id], "<u4") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, ids), pa.int64()),
                 pa.array([compressor.compress(x.tobytes()) for x in ids], pa.binary())], ["doc_id", "n_tokens", "frame"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long, frame binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, *, id_col: str = "doc_id",
                 text_col: str = "text", file_bytes: int = 256 << 20, samples: int = 2000, level: int = 3) -> None:
    """Tokenize ``docs``, close each with ``end_id`` and write them to the new folder ``path``.

    ``path`` must be a folder that every executor reaches. No special tokens are added
    around a text. A null or empty text is just ``end_id``. Documents without an id come
    first; those that share one follow each other. The dictionary, which only affects
    sizes, is trained on the first 16,000 characters of ``samples`` documents.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    encode = encoder(definition)
    some = texts.select(F.substring("text", 1, 16_000)).limit(samples).collect()
    dictionary = dictionary_for([np.array([*encode(text or ""), end_id], "<u4").tobytes() for text, in some])
    digest = hashlib.sha256(dictionary)
    system, folder = fs.FileSystem.from_uri(path)
    system.create_dir(folder)
    with system.open_output_stream(f"{folder}/{digest.hexdigest()}.dictionary") as out:
        out.write(dictionary)

    frames = stored(compressed(texts, definition, dictionary, end_id, level).withColumn("bytes", F.octet_length("frame")),
                    "token-frames")
    size = frames.agg(F.sum("bytes")).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-size // file_bytes))
    # Equal ids, and even equal documents, can still be dealt to several files.
    order = ["doc_id", F.xxhash64("frame"), F.spark_partition_id()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, before, out = TaskContext.get().partitionId(), HEADER, 0, None
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        try:
            for batch in (b for b in batches if b.num_rows):
                if out is None:
                    out = fs.FileSystem.from_uri(path)[0].open_output_stream(f"{folder}/{name}")
                    out.write(MAGIC + digest_bytes)
                for frame in batch["frame"]:
                    out.write(frame.as_buffer())
                sizes, counts = batch["bytes"].to_numpy(), batch["n_tokens"].to_numpy()
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n), pa.array(np.full(n, part, np.int32)), batch["doc_id"],
                     pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array(before + np.cumsum(counts) - counts), pa.array(counts)], schema=INDEX_ARROW)
                at, before = at + int(sizes.sum()), before + int(counts.sum())
        finally:
            if out is not None:
                out.close()

    digest_bytes = digest.digest()
    (frames.withColumn("bytes", F.col("bytes").cast("long")).repartitionByRange(files, *order).sortWithinPartitions(*order)
     .mapInArrow(run, INDEX).write.parquet(f"{path}/index"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a token folder lies, with ``start``, the number of ids in all documents before it."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = files.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("ahead"))
    return index.join(ahead, "part").withColumn("start", F.col("ahead") + F.col("before")).drop("ahead", "before")


def adjoining(files: list[str], offsets: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose frames follow each other in one file and are worth one read."""
    first = 0
    for i in range(1, len(files) + 1):
        if (i == len(files) or files[i] != files[first] or offsets[i] != offsets[i - 1] + sizes[i - 1]
                or offsets[i] + sizes[i] - offsets[first] > READ_BYTES):
            yield first, i
            first = i


def read_tokens(index: DataFrame, path: str) -> DataFrame:
    """Ids of the documents listed in ``index``: ``doc_id, start, n_tokens, ids``.

    ``index`` comes from ``token_index``, whole or filtered; only the frames it lists are
    read. ``ids`` holds unsigned 32-bit little-endian numbers, the closing id included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(path)
        decompressors: dict[bytes, zstandard.ZstdDecompressor] = {}
        name, source, decompressor = None, None, None

        def open_file(name: str):
            source = system.open_input_file(f"{folder}/{name}")
            header = source.read(HEADER)
            digest = header[len(MAGIC):]
            if header[:len(MAGIC)] != MAGIC:
                raise ValueError(f"{name} is not a token file")
            if digest not in decompressors:
                with system.open_input_file(f"{folder}/{digest.hex()}.dictionary") as f:
                    content = f.read()
                if hashlib.sha256(content).digest() != digest:
                    raise ValueError(f"the dictionary of {name} was changed")
                decompressors[digest] = zstandard.ZstdDecompressor(dict_data=shared_dictionary(content))
            return source, decompressors[digest]

        try:
            for batch in (b for b in batches if b.num_rows):
                files, offsets, sizes = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["bytes"].to_numpy()
                for a, b in adjoining(files, offsets, sizes):
                    if files[a] != name:
                        if source is not None:
                            source.close()
                        name = files[a]
                        source, decompressor = open_file(name)
                    source.seek(int(offsets[a]))
                    held = memoryview(source.read(int(offsets[b - 1] + sizes[b - 1] - offsets[a])))
                    ids = [decompressor.decompress(held[at:at + size]) for at, size in
                           zip((offsets[a:b] - offsets[a]).tolist(), sizes[a:b].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][a:b], batch["start"][a:b], pa.array([len(x) // 4 for x in ids], pa.int64()),
                         pa.array(ids, pa.binary())], schema=TOKENS_ARROW)
        finally:
            if source is not None:
                source.close()

    columns = index.select("file", "offset", "bytes", "doc_id", "start")
    return columns.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
