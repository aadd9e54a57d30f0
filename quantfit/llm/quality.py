"""Document quality from a trained classifier and what is known about the site.

The classifier judges the words of a text, alone and in pairs, and its form:
shouting, stray symbols, repetition. Each site (host, then section of the host)
has a share of good documents, drawn towards the level above the more, the fewer
documents it has; how much follows from how far sites really differ. A document's
verdict combines its own evidence with the share among the other documents of its site.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quantfit.llm.tables import stored

FEATURES = ("log_words", "repeated_next", "distinct_words", "shouted_words", "symbol_words", "bars", "long_words",
            "digits", "letters")
#: Words and pairs of words are told apart by a hash of this many values.
BUCKETS = 1 << 14
NO_WORDS = str.maketrans("", "", "#$%&*!|<>{}[]=~^\\")


def form(text: str) -> list[float]:
    """Measures of a text's form, in the order of ``FEATURES``."""
    words = text.split()
    n = max(1, len(words))
    size = max(1, len(text))
    plain = text.translate(NO_WORDS)
    return [np.log1p(len(words)), sum(map(eq, words, words[1:])) / n, len(set(words)) / n**0.9,
            sum(map(str.isupper, words)) / n, (size - len(plain)) / n, words.count("|") / n,
            sum(len(w) > 25 for w in words) / n, sum(map(text.count, "0123456789")) / size,
            sum(map(text.count, "aeinrst")) / size]


class WordHashes(dict):
    """Hashes of words without regard to case; at most ``most`` words of usual length are remembered at a time."""

    def __init__(self, most: int = 200_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        value = zlib.crc32(word.lower().encode("utf-8", "surrogatepass"))
        if len(word) <= 40:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value

    def buckets(self, text: str) -> np.ndarray:
        """Which words and pairs of neighbours a text holds, each bucket once."""
        one = np.fromiter(map(self.__getitem__, text.split()), np.uint32)
        held = np.zeros(BUCKETS, bool)
        held[one % BUCKETS] = True
        held[(one[:-1] * np.uint32(0x9E3779B1) + one[1:] >> np.uint32(7)) % BUCKETS] = True
        return np.flatnonzero(held)


def per_text(docs: DataFrame, added: str, measure: Callable[[str, WordHashes], tuple]) -> DataFrame:
    """``docs`` with its last column, a text, replaced by the columns ``added``; a null text is empty."""
    keep, new = docs.columns[:-1], StructType.fromDDL(added)
    schema = StructType([*docs.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [measure(t.as_py() or "", hashes) for t in batch.column(len(keep))]
            columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return docs.mapInArrow(run, schema)


class QualityModel(NamedTuple):
    """Logistic regression over ``FEATURES`` and words: log odds of a good document."""

    intercept: float
    weights: np.ndarray
    word_weights: np.ndarray

    def log_odds(self, text: str, hashes: WordHashes) -> tuple[float]:
        held = hashes.buckets(text)
        return (float(self.intercept + self.weights @ form(text) + self.word_weights[held].sum() / max(1, len(held)) ** 0.5),)


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel:
    """Learn from documents with a 0/1 ``quality`` label, at most ``most_rows`` of them.

    The rows are those of smallest hashed id, so reruns agree. Null labels are
    left out; labels of one class only give a model without weights.
    """
    chosen = (labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("label", "text")
    rows = stored(per_text(texts, "form array<double>, held array<bigint>",
                           lambda text, hashes: (form(text), hashes.buckets(text).tolist())), "labelled")
    n, good, *spread = rows.agg(F.count("*"), F.sum("label"), *[F.stddev(F.get("form", F.lit(i))) for i in range(len(FEATURES))]).first()
    if not n or good in (0, n):
        return QualityModel(0.0 if not n else 5.0 if good else -5.0, np.zeros(len(FEATURES)), np.zeros(BUCKETS))
    spread = np.array([s or np.inf for s in spread])

    def vector(measures, held):
        """Measures of form by their spread, then words by their share of the text's length as a vector."""
        at = np.concatenate([np.arange(len(FEATURES)), np.array(held, np.int64) + len(FEATURES)])
        values = np.concatenate([np.array(measures) / spread, np.full(len(held), max(1, len(held)) ** -0.5)])
        return SparseVector(len(FEATURES) + BUCKETS, at, values)

    # Made in Python, as assembled vectors carry a name for each of their thousands of features through every plan.
    vectors = rows.select("label", F.udf(vector, VectorUDT())("form", "held").alias("features"))
    fitted = LogisticRegression(maxIter=30, regParam=1e-4, standardization=False).fit(vectors)
    weights = fitted.coefficients.toArray()
    return QualityModel(float(fitted.intercept), weights[:len(FEATURES)] / spread, weights[len(FEATURES):])


def log_odds(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def pull(groups: DataFrame, above: Column) -> float:
    """How many documents the level above counts for, from the spread of the groups around it.

    Groups of ``n`` documents with mean ``good / n`` vary by chance even if all
    sites are alike; only the spread beyond that speaks for the sites themselves.
    """
    mean = F.col("good") / F.col("n")
    chance = above * (1 - above)
    got = groups.agg(F.sum(F.col("n") * (mean - above) ** 2), F.sum(chance), F.sum(F.col("n") * chance),
                     F.sum("n")).first()
    if not got[3] or not got[2]:
        return 1.0
    between = max(0.0, (got[0] - got[1]) / got[3])
    return float(min(1e6, max(1.0, got[2] / got[3] / between if between else 1e6)))


def drawn(good: Column, n: Column, weight: Column | float, above: Column | float) -> Column:
    """Share of good ones among ``n`` documents, drawn towards ``above`` as if ``weight`` more had that share."""
    return (good + weight * above) / (n + weight)


def site_shares(scored: DataFrame) -> tuple[DataFrame, float]:
    """What is known of each ``host`` and ``section``, and the global share of good documents.

    ``n, good`` and ``host_n, host_good`` count documents; ``pull, host_pull`` say how many the level
    above counts for; ``site_share`` is the section's share drawn towards its host's and the global one.
    """
    sections = stored(scored.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sections")
    n, good = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = float(good / n) if n else 0.5
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host_pull = pull(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("h"), F.col("n").alias("host_n"), F.col("good").alias("host_good"),
                         F.lit(host_pull).alias("host_pull"))
    host_share = drawn(F.col("host_good"), F.col("host_n"), host_pull, overall)
    nested = sections.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    section_pull = pull(nested, host_share)
    return nested.withColumns({"pull": F.lit(section_pull),
                               "site_share": drawn(F.col("good"), F.col("n"), section_pull, host_share)}), overall


def verdicts(docs: DataFrame, model: QualityModel, least: float, host_col: str, section_col: str) -> DataFrame:
    """``judge_quality`` with a hash of each row's text."""
    text = F.col("text").cast("string")
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                        F.col(section_col).cast("string").alias("section"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    scored = stored(per_text(known, "odds double", model.log_odds).withColumn("p", 1 / (1 + F.exp(-F.col("odds")))), "text-quality")
    shares, overall = site_shares(scored)
    shares = shares.withColumnsRenamed({"host": "h", "section": "s"}).drop("site_share")
    p = F.col("p")  # a document's own evidence counts once, so it is left out of its site's share
    odds = F.col("odds") + log_odds(F.col("site_share")) - log_odds(F.lit(overall))
    return (scored.join(shares, F.col("host").eqNullSafe(F.col("h")) & F.col("section").eqNullSafe(F.col("s")))
            .withColumn("host_share", drawn(F.col("host_good") - p, F.col("host_n") - 1, F.col("host_pull"), overall))
            .withColumn("site_share", drawn(F.col("good") - p, F.col("n") - 1, F.col("pull"), F.col("host_share")))
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "text_hash", p.alias("text_quality"), "host_share", "site_share", "quality",
                    (F.col("quality") >= least).alias("keep")))


def judge_quality(docs: DataFrame, model: QualityModel, least: float = 0.5, host_col: str = "source",
                  section_col: str = "lang") -> DataFrame:
    """Every document's chance of being good: ``doc_id, text_quality, host_share, site_share, quality, keep``.

    ``text_quality`` rests on the text alone, ``quality`` also on the other documents
    of its site, whose shares of good ones are ``host_share`` and ``site_share``. Rows
    with ``quality`` of ``least`` or more are kept. Null hosts and sections form
    a group each, a null text counts as empty.
    """
    return verdicts(docs, model, least, host_col, section_col).drop("text_hash")


def keep_good(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose quality is too low; ``labelled`` holds the labels' texts, if not ``docs``.

    Rows may share an id or lack one. Of rows with equal id and text all go if one does.
    """
    def key(text_hash: Column) -> Column:  # in a struct, missing ids are equal
        return F.struct(F.col("doc_id").cast("long").alias("id"), text_hash.alias("text")).alias("__key")

    judged = verdicts(docs, fit_quality_model(docs if labelled is None else labelled, labels), 0.5, "source", "lang")
    keyed = docs.select("*", key(F.xxhash64(F.col("text").cast("string"))))
    return keyed.join(judged.where("not keep").select(key(F.col("text_hash"))), "__key", "left_anti").select(*docs.columns)
