"""Removing long passages that occur more than once, by a distributed merge sort of suffixes.

Every string of ``length`` bytes that starts at two places makes both go. To find
them, suffixes are sorted, and neighbours in the sorted order are compared.

* Only suffixes at anchors are sorted. The anchor of a string is the place in it
  where the hash of a few bytes is smallest, so equal strings have their anchor
  at the same place, and many neighbouring strings share one.
* Each task sorts its suffixes into runs. A run is front-coded: every suffix
  is stored as the number of bytes it shares with the one before, and the rest.
* Runs are exchanged by ranges of suffixes and merged with loser trees that use
  those numbers, so no prefix known to be equal is compared again. The merge also
  gives the common prefix of all neighbours.
* Two anchors belong to equal strings if the bytes they share to the right and to
  the left together reach ``length``.

Copies within a task are recognised while sorting and sent on once, so a passage
that occurs in a large part of all documents does not pile up in one task.

A phrase shorter than ``length`` that very many documents hold in differing
surroundings would still gather all its suffixes in one range without making any
of them equal. Anchors at such a phrase are not sorted: each of their strings is
hashed and dealt by its hash, so only equal strings meet.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose suffixes a task sorts at a time.
RUN_BYTES = 8 << 20
#: Suffixes compared with each other at a time after the merge.
BATCH = 20_000
#: Suffixes with the same beginning that a range may hold.
CROWD = 100_000
#: Suffixes whose strings are hashed at a time.
HASHED = 2_000
#: Added to places in texts without an id, which are named by a hash; longer than any text.
NAMELESS = 1 << 40


class Suffix(NamedTuple):
    """An anchor's bytes to the right and left, up to the ends of the strings it stands for.

    ``first`` is the start of the first of these strings; ``doc`` is None if they
    are already known to repeat.
    """

    right: bytes
    left: bytes
    doc: int | None
    first: int


def gram_size(length: int) -> int:
    """Bytes hashed to find anchors: a power of two, at most half of ``length``."""
    return 1 << min(5, max(0, length.bit_length() - 2))


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: place, and first and last start of the strings that have it."""
    starts = len(text) - length + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 3
    gram = gram_size(length)
    hashed, step = text.astype(np.uint64), 1
    while step < gram:
        hashed = hashed[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashed[step:]
        step *= 2
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    low = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashed), dtype=np.uint64)
    width, step = length - gram + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if step < width:
        low = np.minimum(low[:starts], low[width - step:width - step + starts])
    place = (low[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return place[first], first, np.append(first[1:], starts) - 1


def suffixes(doc: int, text: bytes, length: int, origin: int = 0) -> Iterator[Suffix]:
    columns = anchors(np.frombuffer(text, np.uint8), length)
    for place, first, last in zip(*(c.tolist() for c in columns), strict=True):
        yield Suffix(text[place:last + length], text[first:place], doc, origin + first)


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings known to share ``known`` bytes."""
    most = min(len(a), len(b))
    while known < most:
        x, y = a[known:known + 64], b[known:known + 64]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
            return known + n - (differ.bit_length() + 7) // 8
        known += 64
    return most


def front_coded(run: list[Suffix]) -> bytes:
    """A sorted run with each suffix cut to what it does not share with the one before."""
    shared = [0] + [common(a.right, b.right) for a, b in zip(run, run[1:], strict=False)]
    rest = [s.right[n:] for s, n in zip(run, shared, strict=True)]
    lefts = [s.left for s in run]
    numbers = [np.array(x, np.int32) for x in (shared, [*map(len, rest)], [*map(len, lefts)])]
    docs = np.array([-1 if s.doc is None else s.doc for s in run], np.int64)
    known = np.array([s.doc is None for s in run])
    return zstandard.compress(pickle.dumps((numbers, docs, known, np.array([s.first for s in run], np.int64),
                                            b"".join(rest), b"".join(lefts))), 3)


def decoded(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a front-coded run, each with the bytes it shares with the one before."""
    (shared, sizes, left_sizes), docs, known, firsts, rest, lefts = pickle.loads(zstandard.decompress(run))
    right, a, b = b"", 0, 0
    for n, size, left_size, doc, done, first in zip(*(x.tolist() for x in (shared, sizes, left_sizes, docs, known, firsts)),
                                                    strict=True):
        right = right[:n] + rest[a:a + size]
        yield n, Suffix(right, lefts[b:b + left_size], None if done else doc, first)
        a, b = a + size, b + left_size


def merged(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs; every suffix comes with the bytes it shares with the one before.

    A loser tree in which each suffix remembers its common prefix with the suffix
    put out last. The longer one wins; only equal ones need a look at the bytes,
    and only from there on.
    """
    count = len(runs)
    heads = [next(run, None) for run in runs]
    shared = [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1].right, heads[b][1].right
        at = common(x, y, shared[a])
        if x[at:at + 1] <= y[at:at + 1]:
            shared[b] = at
            return a, b
        shared[a] = at
        return b, a

    best = [*([0] * count), *range(count)]
    losers = [0] * count
    for node in range(count - 1, 0, -1):
        best[node], losers[node] = play(best[2 * node], best[2 * node + 1])
    top = best[1] if count else 0
    while count and heads[top] is not None:
        yield shared[top], heads[top][1]
        heads[top] = next(runs[top], None)
        shared[top] = heads[top][0] if heads[top] else 0
        node = (top + count) // 2
        while node:
            top, losers[node] = play(losers[node], top)
            node //= 2


def shared_among(shared: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Common prefixes of some suffixes of a sorted batch, each with the one before among them."""
    return np.minimum.reduceat(shared[:some[-1] + 1], np.concatenate([[0], some[:-1] + 1]))


def repeats(shared: np.ndarray, batch: list[Suffix], length: int) -> Iterator[tuple[int, int, int]]:
    """Passages ``doc, start, stop`` covered by strings that two suffixes of a sorted batch have in common.

    ``shared`` holds the common prefix of each suffix with the one before. Strings
    that start ``x`` bytes left of their anchor are equal if the anchors agree in
    ``length - x`` bytes to the right and ``x`` to the left. Sorting by the
    bytes to the left as well turns both conditions into class numbers.
    """
    beside = np.maximum(shared, np.append(shared[1:], 0))
    left = np.array([len(s.left) for s in batch])
    able = np.flatnonzero(beside + left >= length)
    if len(able) < 2:
        return
    gaps = shared_among(shared, able)
    left, some = left[able], [batch[i] for i in able.tolist()]
    nearest = length - np.array([len(s.right) for s in some])
    backward = [s.left[::-1] for s in some]
    order = np.array(sorted(range(len(some)), key=backward.__getitem__))
    agree = np.array([0] + [common(backward[a], backward[b]) for a, b in zip(order, order[1:], strict=False)])
    hit = np.zeros((int(left.max()) + 3, len(some)), bool)
    group = np.empty(len(some), np.int64)
    for x in range(int(nearest.min()), int(left.max()) + 1):
        group[order] = np.cumsum(agree < x)
        key = group * len(some) + np.cumsum(gaps < length - x)
        there = np.flatnonzero((nearest <= x) & (x <= left))
        there = there[np.argsort(key[there])]
        same = np.flatnonzero(key[there[1:]] == key[there[:-1]])
        hit[x + 1, there[same]] = hit[x + 1, there[same + 1]] = True
    edges = np.diff(hit.T.astype(np.int8), axis=1)
    who, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1] - 1
    for i, near, far in zip(who.tolist(), begin.tolist(), end.tolist(), strict=True):
        if some[i].doc is not None:
            place = some[i].first + len(some[i].left)
            yield some[i].doc, place - far, place - near + length


def repeats_in_order(ordered: Iterable[tuple[int, Suffix]], length: int, size: int = BATCH) -> Iterator[tuple[int, int, int]]:
    """``repeats`` over a merged stream, a batch at a time; suffixes that later ones may still match stay on."""
    shared: list[int] = []
    batch: list[Suffix] = []
    limit = size
    for n, suffix in ordered:
        if len(batch) >= limit:
            numbers = np.array(shared)
            yield from repeats(numbers, batch, length)
            with_next = np.minimum(np.minimum.accumulate(np.append(numbers[1:], n)[::-1])[::-1], n)
            stay = np.flatnonzero(with_next + np.array([len(s.left) for s in batch]) >= length)
            if len(stay):
                n = int(with_next[stay[-1]])
                shared, batch = shared_among(numbers, stay).tolist(), [batch[i] for i in stay.tolist()]
            else:
                shared, batch = [], []
            limit = len(batch) + max(size, len(batch))
        shared.append(n)
        batch.append(suffix)
    if batch:
        yield from repeats(np.array(shared), batch, length)


def union(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def equal_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``hashes`` occur more than once, and the places of one row of each value."""
    order = np.lexsort(hashes.T)
    same = np.concatenate([[False], (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1), [False]])
    twice = np.zeros(len(order), bool)
    twice[order] = same[:-1] | same[1:]
    return twice, order[~same[:-1]]


def joined_spans(docs: np.ndarray, starts: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Passages ``doc, start, stop`` covered by strings at the given starts."""
    if not len(docs):
        return []
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    apart = (docs[1:] != docs[:-1]) | (starts[1:] - starts[:-1] > length)
    first = np.flatnonzero(np.append(True, apart))
    last = np.append(first[1:], len(docs)) - 1
    return list(zip(docs[first].tolist(), starts[first].tolist(), (starts[last] + length).tolist(), strict=True))


def hashed_strings(some: list[Suffix], length: int, parts: int) -> Iterator[tuple[int, bytes]]:
    """Hashes of all strings that suffixes stand for, by part, and the passages already known to repeat."""
    for at in range(0, len(some), HASHED):
        chunk = some[at:at + HASHED]
        texts = [s.left + s.right for s in chunk]
        counts = np.array([len(t) - length + 1 for t in texts])
        hashes = np.frombuffer(b"".join(blake2b(t[i:i + length], digest_size=16).digest()
                                        for t in texts for i in range(len(t) - length + 1)), np.uint64).reshape(-1, 2)
        docs = np.repeat([s.doc or 0 for s in chunk], counts)
        done = np.repeat([s.doc is None for s in chunk], counts)
        starts = np.repeat([s.first for s in chunk], counts) + np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
        twice, one = equal_hashes(hashes)
        known = joined_spans(docs[twice & ~done], starts[twice & ~done], length)
        if known:
            yield -1, zstandard.compress(pickle.dumps(known), 3)
        done |= twice
        part = (hashes[one, 0] % np.uint64(parts)).astype(np.int64)
        one, part = one[np.argsort(part, kind="stable")], np.sort(part)
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        for a, b in zip(edges, edges[1:], strict=False):
            rows = one[a:b]
            yield int(part[a]), zstandard.compress(pickle.dumps(
                {"hashes": hashes[rows], "docs": docs[rows], "done": done[rows], "starts": starts[rows]}), 1)


def repeated_strings(received: list[dict[str, np.ndarray]], length: int) -> list[tuple[int, int, int]]:
    """Passages covered by strings whose hash came more than once."""
    if not received:
        return []
    hashes, docs, done, starts = (np.concatenate([r[k] for r in received]) for k in ("hashes", "docs", "done", "starts"))
    found = equal_hashes(hashes)[0] & ~done
    return joined_spans(docs[found], starts[found], length)


def sorted_runs(found: list[Suffix], bounds: list[bytes], length: int, crowded: frozenset[bytes] = frozenset(),
                parts: int = 1) -> Iterator[tuple[int, bytes]]:
    """Front-coded runs by range of suffixes, and the passages already known to repeat.

    Suffixes that begin with one of ``crowded`` come as hashes of their strings, dealt over ``parts``.
    """
    found.sort(key=lambda s: (s.right, s.left))
    run, known, part, gathering, gram = [], [], 0, [], gram_size(length)

    def twins(a: Suffix, b: Suffix) -> bool:
        return a.right == b.right and a.left == b.left

    i = 0
    while i < len(found):
        j = i + 1
        while j < len(found) and twins(found[i], found[j]):
            j += 1
        one = found[i]
        if j > i + 1:
            known += [(s.doc, s.first, s.first + len(s.left) + len(s.right)) for s in found[i:j]]
            one = one._replace(doc=None)
        i = j
        if one.right[:gram] in crowded:
            gathering.append(one)
            continue
        here = bisect_right(bounds, one.right)
        if here != part and run:
            yield part, front_coded(run)
            run = []
        part = here
        run.append(one)
    if run:
        yield part, front_coded(run)
    yield from hashed_strings(gathering, length, parts)
    if known:
        yield -1, zstandard.compress(pickle.dumps(known), 3)


def bodies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, body, name, nameless``: texts without an id are named by their hash."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("body"))
    return texts.select("doc_id", "body", F.coalesce("doc_id", F.xxhash64("body")).alias("name"),
                        F.isnull("doc_id").alias("nameless"))


def range_bounds(texts: DataFrame, parts: int, length: int, sampled: int = 2_000, most: int = CROWD,
                 least_seen: int = 5) -> tuple[list[bytes], frozenset[bytes]]:
    """Suffixes that cut all anchors' suffixes into about equal ranges, and beginnings that crowd a range.

    Both come from a few sampled documents, which decide only how evenly work is
    dealt. Bounds and beginnings are no longer than what equal strings must share
    from their anchor on. A beginning is crowded if more than ``most`` suffixes are
    expected to have it, judged by at least ``least_seen`` in the sample.
    """
    gram = gram_size(length)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.right[:2 * gram] for body in batch.column(0) for s in suffixes(0, body.as_py(), length)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["head"])

    share = min(1.0, sampled / max(1, texts.count()))
    rows = texts.select("body").sample(share, seed=1).mapInArrow(heads, "head binary").groupBy("head").count().collect()
    seen: Counter[bytes] = Counter()
    for r in rows:
        seen[bytes(r["head"][:gram])] += r["count"]
    crowded = frozenset(head for head, n in seen.items() if n >= least_seen and n > most * share)
    found = sorted(bytes(r["head"]) for r in rows)
    return (sorted({found[len(found) * i // parts][:gram] for i in range(1, parts)}) if found else []), crowded


def repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                      most_alike: int = CROWD) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that also start elsewhere.

    Returns ``doc_id, start, stop``; ranges of a document may overlap. Texts are
    taken as UTF-8, strings never cross documents, and both places may lie in one
    document or overlap. Null and short texts have no ranges. Where more than
    ``most_alike`` anchors are expected to begin alike, their strings are compared by hash.
    Texts without an id count as well; their ranges have a null ``doc_id``.
    """
    found = named_passages(bodies(docs, id_col, text_col), length, most_alike)
    return found.select(F.when(~F.col("nameless"), F.col("name")).alias("doc_id"), "start", "stop")


def named_passages(texts: DataFrame, length: int, most_alike: int = CROWD) -> DataFrame:
    """Repeated passages of ``bodies``: ``name, nameless, start, stop``."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds, crowded = range_bounds(texts, parts, length, most=most_alike)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def put_out() -> Iterator[pa.RecordBatch]:
            for part, run in sorted_runs(found, bounds, length, crowded, parts):
                part = part if part >= 0 else len(run) % parts
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([run], pa.binary())], ["part", "run"])

        for batch in batches:
            for body, name, nameless in zip(*batch.columns, strict=True):
                text = body.as_py()
                found += suffixes(name.as_py(), text, length, NAMELESS if nameless.as_py() else 0)
                size += len(text)
                if size >= RUN_BYTES:
                    yield from put_out()
                    found, size = [], 0
        yield from put_out()

    def merge(group: pa.Table) -> pa.Table:
        received = [run.as_py() for run in group["run"]]
        spans, sorted_, hashed = [], [], []
        for run in received:
            content = pickle.loads(zstandard.decompress(run))
            if isinstance(content, list):
                spans += content
            elif isinstance(content, dict):
                hashed.append(content)
            else:
                sorted_.append(decoded(run))
        spans += repeated_strings(hashed, length)
        spans += repeats_in_order(merged(sorted_), length)
        return pa.table({name: pa.array([s[i] for s in spans], pa.int64()) for i, name in enumerate(("name", "start", "stop"))})

    found = (texts.select("body", "name", "nameless").mapInArrow(runs, "part int, run binary").groupBy("part")
             .applyInArrow(merge, "name long, start long, stop long"))
    return found.select("name", (F.col("start") >= NAMELESS).alias("nameless"), (F.col("start") % NAMELESS).alias("start"),
                        (F.col("stop") % NAMELESS).alias("stop"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated passages: ``doc_id, n_bytes, kept, spans``.

    ``kept`` is what is left of the UTF-8 text (binary, as a cut may fall within a
    character), ``spans`` the removed byte ranges, as few as possible. All rows of
    ``docs`` come back; rows that share an id lose the same ranges. Rows without an
    id are searched and cut like others.
    """
    texts = bodies(docs, id_col, text_col)
    ranges = named_passages(texts, length).groupBy("name", "nameless").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for body, ranges_ in zip(batch.column(1), batch.column(2), strict=True):
                text, at, left = body.as_py(), 0, []
                gone = union((r["start"], r["stop"]) for r in ranges_.as_py() or ())
                for start, stop in gone:
                    left.append(text[at:start])
                    at = stop
                kept.append(b"".join([*left, text[at:]]))
                spans.append([{"start": a, "stop": b} for a, b in gone])
            size = pa.array([len(b.as_py()) for b in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(kept, pa.binary()),
                                              pa.array(spans, pa.list_(span))], ["doc_id", "n_bytes", "kept", "spans"])

    return texts.join(ranges, ["name", "nameless"], "left").select("doc_id", "body", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, stop: long>>")
