"""SimHash near-duplicates: fingerprints that differ in few bits, found by ball hashing.

Two 64-bit fingerprints at most ``d`` bits apart both lie within half that
distance of some value between them. So every fingerprint emits all variants
within half the distance, and fingerprints that share a variant are linked.

The variants are dealt out by their leading bits: a fingerprint travels once to
each value its leading bits can take, and the task there enumerates the
variants of the remaining bits. What is shuffled grows with the few leading
bits, not with the thousands of variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfit.llm.components import stars
from quantfit.llm.tables import stored

BITS = 64
#: Variants that a task enumerates at a time.
VARIANTS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of UTF-8 text: each bit is the majority over its shingles' XXH64 values (seed 42)."""
    words = text.lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist(),
                                                              strict=True)], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, f``: the fingerprint of every text as a signed long; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.array([fingerprint(t.as_py() or b"", words_per_shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "f"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, f long"))


def flips(bits: int, most: int) -> list[int]:
    """All masks over the lowest ``bits`` bits with at most ``most`` bits set, fewest first."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


def roots_of(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest member of each node's component, for links between positions below ``n``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def meetings(own: np.ndarray, at: np.ndarray, left: np.ndarray, bits: int, distance: int,
             at_once: int = VARIANTS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between positions whose fingerprints meet in a variant of their lowest ``bits`` bits.

    ``own`` holds the fingerprints, ``at`` the positions taking part, ``left`` the
    flips each may still make. A set with too many variants is split by its next
    bits first, so memory stays bounded.
    """
    if len(at) < 2:
        return
    if bits > 4 and sum(int((left == n).sum()) * sum(comb(bits, i) for i in range(n + 1))
                        for n in np.unique(left).tolist()) > at_once:
        head = (own[at] >> np.uint64(bits - 4)) & np.uint64(15)
        for value in range(16):
            rest = left - np.bitwise_count(head ^ np.uint64(value)).astype(np.int64)
            yield from meetings(own, at[rest >= 0], rest[rest >= 0], bits - 4, distance, at_once)
        return
    radius = (distance + 1) // 2
    low = np.uint64((1 << bits) - 1)
    keys, owners, far = [], [], []
    for n in np.unique(left).tolist():
        some = at[left == n]
        masks = np.array(flips(bits, n), np.uint64)
        keys.append(((own[some] & low)[:, None] ^ masks).ravel())
        owners.append(np.repeat(some, len(masks)))
        far.append(np.tile(np.bitwise_count(masks) + (radius - n) > distance // 2, len(some)))
    keys, owners, far = map(np.concatenate, (keys, owners, far))
    order = np.lexsort((owners, far, keys)) if far.any() else np.lexsort((owners, keys))
    keys, owners, far = keys[order], owners[order], far[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    hub = np.flatnonzero(first)[np.cumsum(first) - 1]
    linked = ~first & ~far[hub]
    yield owners[linked], owners[hub[linked]]


def near_links(prints: DataFrame, distance: int, variants_per_task: int = VARIANTS_AT_ONCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``f`` at most ``distance`` bits apart.

    A chain of links joins every such pair, and every link is such a pair or
    lies within a chain of them; not every pair has a link of its own.
    """
    radius = (distance + 1) // 2
    variants = prints.count() * sum(comb(BITS, i) for i in range(radius + 1))
    lead = min(24, max(6, ceil(log2(max(1, variants) / variants_per_task))))
    masks = F.array(*[F.lit(m) for m in flips(lead, radius)])
    spread = prints.select("f", F.explode(masks).alias("mask")).select(
        "f", F.shiftrightunsigned("f", BITS - lead).bitwiseXOR(F.col("mask")).alias("bucket"))

    def run(key: tuple, group: pa.Table) -> pa.Table:
        own = np.sort(group["f"].to_numpy().view(np.uint64))
        head = (own >> np.uint64(BITS - lead)) ^ np.uint64(key[0].as_py())
        left = radius - np.bitwise_count(head).astype(np.int64)
        pairs = list(meetings(own, np.arange(len(own)), left, BITS - lead, distance))
        a, b = (np.concatenate([p[i] for p in pairs] or [np.empty(0, np.int64)]).astype(np.int64) for i in (0, 1))
        near = np.bitwise_count(own[a] ^ own[b]) <= distance
        root = roots_of(a[near], b[near], len(own))
        joined = np.flatnonzero(root != np.arange(len(own)))
        signed = own.view(np.int64)
        return pa.table({"a": signed[joined], "b": signed[root[joined]]})

    return spread.groupBy("bucket").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document's fingerprint and near-duplicate group: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; a group is whatever such links connect, named by its smallest id. Words
    are runs of anything but ASCII white space, lower-cased in A-Z; a text shorter
    than one shingle counts whole, a null or empty text has fingerprint zero and
    is linked like any other. Rows are returned as often as they come in.
    """
    prints = stored(fingerprints(docs, words_per_shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("f").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = stars(near_links(distinct.select("f"), distance))
    named = distinct.join(joined, distinct["f"] == joined["node"], "left").select(
        "f", "first_id", F.coalesce("root", "f").alias("root"))
    named = stored(named, "groups")
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(ids, "root").select("f", "component_id")
    return prints.join(groups, "f").select(
        "doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is not the smallest of its near-duplicate group.

    An id that names several texts stays if it is the smallest for one of them.
    Rows without an id stay.
    """
    groups = near_duplicates(docs, words_per_shingle, distance)
    gone = (groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("smallest"))
            .where("not smallest").select("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
