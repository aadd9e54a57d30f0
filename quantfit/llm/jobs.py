"""The operators applied to whole tables, with production settings.

Each job takes the session and a folder with one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.llm import exact_dedup, exact_topk, lexical, licences, mixing, packing, quality, simhash, suffix_dedup
from quantfit.llm import token_counts, token_files, url_filter, whitening
from quantfit.plans.tables import table
from quantfit.session import scratch_path

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
#: Which sites a crawl may keep: whole domains, languages of a domain, single sections.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block"))


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = table(spark, data_dir, "documents")
    return licences.find_licences(docs, licences.fit_licence_model(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector against all others."""
    vectors = table(spark, data_dir, "embeddings")
    return exact_topk.exact_topk(vectors, F.col("vec_id") % 100 == 0, k=10)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    left = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    vocabulary = token_counts.read_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    return token_counts.token_counts(table(spark, data_dir, "documents"), vocabulary)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` tokenized, cut and packed, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(docs, vocabulary_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place_groups(light, SEQUENCE_TOKENS, packing.groups_for(packing.most_pieces(docs, SEQUENCE_TOKENS)))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every crawled page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, from its text and its site."""
    docs = table(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.fit_quality_model(docs, table(spark, data_dir, "labels")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words_per_shingle=4, distance=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to binary files, read back and summed up."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, vocabulary_file("byte_bpe_50k.json"), end_id=2)
    tokens = token_files.read_tokens(token_files.token_index(spark, path), path)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, as a sign of benchmark text in the corpus."""
    return lexical.search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight widest whitened components of every embedding."""
    white = whitening.whiten(table(spark, data_dir, "embeddings"), components=8, scale=1024, shift=100_000)
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))
