"""Exact deduplication with keyed state that outlives the run.

Document digests are read as a stream into a disk-backed state store. For each
digest it keeps how many documents had it and which one is to stay, with the file
that holds its content. Nothing expires, so a later run with the same state
folder also finds copies of documents from earlier runs. A shared digest only
suggests a copy: the full texts are compared before a document goes.
"""

from __future__ import annotations

import time
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.llm.tables import stored
from quantfit.session import scratch_path, settings

#: State on disk, which takes no more room than it fills: stores are many and most of them small.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), F.lit(""))


def update_state(marks: DataFrame, folders: str, state_dir: str) -> DataFrame:
    """Feed new files in ``folders`` to the state; returns ``digest, best, group_size`` for all it holds.

    The best document of a digest is one of the first run that had it: what an earlier run kept stays.
    """
    spark: SparkSession = marks.sparkSession
    best = F.struct((-F.col("arrived")).alias("minus_arrived"), "points", (-F.col("doc_id")).alias("minus_id"), "file")
    seen = spark.readStream.schema(marks.schema).parquet(folders).groupBy("digest").agg(F.max(best), F.count("*"))
    (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.format("statestore").load(state_dir).select(
        "key.digest", F.col("value.max").alias("best"), F.col("value.count").alias("group_size"))


def located(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text, file``: documents with the file each was read from."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.input_file_name().alias("file"))


def earlier_keepers(hits: DataFrame, id_col: str, text_col: str, digest_bits: int) -> DataFrame:
    """``d, keep_body``: texts that earlier runs kept, read from the files the state names."""
    spark = hits.sparkSession
    wanted = stored(hits.select(F.col("digest").alias("d"), "keep_id", "keep_file").distinct(), "earlier-keepers")
    files = [unquote(r[0]) for r in wanted.select("keep_file").distinct().collect()]
    if not files:
        return wanted.select("d", F.lit("").alias("keep_body"))
    texts = located(spark.read.parquet(*files), id_col, text_col).select("doc_id", "file", without_space(F.col("text")).alias("keep_body"))
    return (texts.join(wanted, (F.col("doc_id") == F.col("keep_id")) & (F.col("file") == F.col("keep_file")))
            .where(F.sha2("keep_body", digest_bits) == F.col("d")).select("d", "keep_body").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_bits: int = 256,
                     state_dir: str | None = None) -> DataFrame:
    """Which document stays for each one: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical without ASCII white space; a null text
    counts as empty. Of equal texts the one with the most code points before that,
    then the smallest id, stays. Every row of ``docs`` has a row, also those that
    go. Rows that share id and text are judged alike. Without an id a row stays only
    if all its copies lack one too. ``digest`` is the SHA-2 of the text without white
    space; texts that share one without being equal are told apart by their ids.

    With ``state_dir``, a folder that all executors reach, the state outlives the call:
    copies of documents from earlier calls with that folder go too, and ``group_size``
    counts all calls. ``docs`` must then be read straight from Parquet files, which stay
    where they are, and an id must stand for the same document in every call, so that a
    batch can be repeated after a failure. One call at a time may use a folder.
    """
    spark = docs.sparkSession
    arrived = time.time_ns()
    home = (state_dir or scratch_path(spark, "digest-state")).rstrip("/")
    texts = located(docs, id_col, text_col)
    if state_dir and not texts.where("file = ''").isEmpty():
        raise ValueError("documents to be remembered must be read straight from files")
    marks = texts.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("points"),
                         F.sha2(without_space(F.col("text")), digest_bits).alias("digest"), "file", F.lit(arrived).alias("arrived"))
    marks.write.parquet(f"{home}/digests/{arrived}")
    marks = spark.read.schema(marks.schema).parquet(f"{home}/digests/{arrived}")
    with settings(spark, STATE_SETTINGS):
        state = update_state(marks, f"{home}/digests/*", f"{home}/state")
        members = stored(marks.join(state, "digest").select(
            "doc_id", "points", "digest", (-F.col("best.minus_id")).alias("keep_id"), F.col("best.file").alias("keep_file"),
            (-F.col("best.minus_arrived") < F.col("arrived")).alias("earlier"), "group_size"), "members")

    hits = members.where("group_size > 1")
    bodies = stored(texts.select("doc_id", "file", without_space(F.col("text")).alias("body"))
                    .join(hits.drop("group_size").hint("shuffle_hash"), "doc_id")
                    .where(F.sha2("body", digest_bits) == F.col("digest")).distinct(), "hit-texts")
    keepers = (bodies.where("doc_id = keep_id and file = keep_file and not earlier")
               .select(F.col("digest").alias("d"), F.col("body").alias("keep_body")))
    if state_dir:
        keepers = keepers.union(earlier_keepers(hits.where("earlier"), id_col, text_col, digest_bits))
    checked = stored(bodies.join(keepers, F.col("digest") == F.col("d"))
                     .select("doc_id", "digest", (F.col("body") == F.col("keep_body")).alias("same")), "checked")
    other = checked.where("not same").select("doc_id", "digest")
    found = members if other.isEmpty() else regrouped(members, bodies.join(other, ["doc_id", "digest"], "left_semi"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def regrouped(members: DataFrame, strays: DataFrame) -> DataFrame:
    """``members`` with groups of their own, within this call, for texts that differ from the one their digest kept."""
    rows = members.join(strays.select("doc_id", "digest", "body").distinct(), ["doc_id", "digest"], "left")
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("minus_id")))
    groups = rows.groupBy(F.col("digest").alias("d"), F.col("body").alias("b")).agg(best.alias("best"),
                                                                                   F.count("*").alias("group_size"))
    same = F.col("digest").eqNullSafe(F.col("d")) & F.col("body").eqNullSafe(F.col("b"))
    keep_id = F.when(F.col("b").isNull(), F.col("keep_id")).otherwise(-F.col("best.minus_id"))
    return rows.drop("group_size").join(groups, same).select("doc_id", "digest", keep_id.alias("keep_id"), "group_size")


def drop_exact_duplicates(docs: DataFrame, state_dir: str | None = None) -> DataFrame:
    """``docs`` with one row for each distinct text, also where ids repeat or are missing.

    With ``state_dir`` texts that earlier calls have seen go as well, as in ``exact_duplicates``.
    """
    def key(digest: Column) -> Column:  # in a struct, missing ids are equal
        return F.struct(F.col("doc_id").cast("long").alias("id"), digest.alias("digest")).alias("__key")

    kept = exact_duplicates(docs, state_dir=state_dir).where("kept").select(key(F.col("digest"))).distinct()
    keyed = docs.select("*", key(F.sha2(without_space(F.col("text")), 256)))
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)
