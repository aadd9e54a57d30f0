"""Packing tokenized documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces and one shorter
first piece. Pieces are then placed from the longest to the shortest by the
sum-of-squares rule: of all open sequences with room, choose the one that makes
the sum over residual gaps of (open sequences with that gap) squared smallest.
That keeps gaps of many sizes open, so later pieces fill sequences exactly. A
new sequence is opened only when none has room.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before merging bytes.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Bytes that byte-level vocabularies write as the character of the same number.
PRINTABLE = (*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1))


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    others = [b for b in range(256) if b not in PRINTABLE]
    return {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from text to token ids for a ``tokenizers`` JSON definition.

    No special tokens are added around a text; their strings in it get their own ids.
    A plain byte-level vocabulary in merge order runs on ``tiktoken``, which
    gives the same ids several times faster.
    """
    spec = json.loads(definition)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens", ())
    special = {t["content"]: t["id"] for t in added}
    apart = not any(t.get("single_word") or t.get("lstrip") or t.get("rstrip") for t in added) and not any(
        a != b and a in b for a in special for b in special)
    plain = (apart and model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not (split.get("add_prefix_space") or spec.get("normalizer") or model.get("dropout")
                      or model.get("ignore_merges")))
    if plain:
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = [model["vocab"].get(m, -1) for m in merged]
        plain = ids == sorted(ids) and len(ids) + 256 == len(model["vocab"].keys() - special.keys())
    if plain:
        import tiktoken

        to_byte = byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: encoding.encode(text, allowed_special="all")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece`` (from 0), ``start, length, ids`` (32-bit little-endian
    numbers). Only documents longer than ``capacity`` are cut; then the first piece
    takes what does not fill a sequence. A null or empty text is just ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def pieces(encode, doc_id: int | None, text: str) -> Iterator[tuple]:
        ids = np.array([*encode(text), end_id], "<u4")
        first = (len(ids) - 1) % capacity + 1
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            yield doc_id, n, a, b - a, ids[a:b].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [p for doc_id, text in zip(*part.columns, strict=True)
                        for p in pieces(encode, doc_id.as_py(), text.as_py() or "")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types,
                                                                                 strict=True)], schema=schema)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary"))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order by the sum-of-squares rule."""
    open_with = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap
    waiting: dict[int, list[int]] = {}
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        left = np.flatnonzero(open_with[size:])  # gaps that would remain
        if len(left):
            change = 2 * (open_with[left] - open_with[left + size]) + 2
            if left[0] == 0:  # a full sequence is no longer open
                change[0] = 1 - 2 * open_with[size]
            gap = int(left[change.argmin()]) + size
            sequence[i] = waiting[gap].pop()
            open_with[gap] -= 1
        else:
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > size:
            open_with[gap - size] += 1
            waiting.setdefault(gap - size, []).append(int(sequence[i]))
    return sequence, offset


def groups_for(pieces: int, per_group: int = 100_000) -> int:
    return max(1, -(-pieces // per_group))


def most_pieces(docs: DataFrame, capacity: int, text_col: str = "text") -> int:
    """An upper bound on the pieces of ``docs`` without tokenizing them: a token stands for a byte or more."""
    size = F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0))
    return docs.agg(F.sum(F.floor(size / capacity) + 1)).first()[0] or 0


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length`` (1 to ``capacity``).

    Pieces are dealt into groups by a hash and each group is packed on its own;
    a group leaves at most a few sequences partly filled. Offsets within a
    sequence have no gaps. Repeated rows are placed each. ``pieces`` is read
    twice, so store it first where it is costly; keep token ids out of it.
    """
    return place_groups(pieces, capacity, groups_for(pieces.count()))


def place_groups(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """``pack`` for a known number of groups; reads ``pieces`` once."""
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    names = schema.names[:-2]

    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return group.select(names).append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 40))).append_column(
            "offset", pa.array(offset))

    key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.select(*names).groupBy(key).applyInArrow(run, schema)


def assemble(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids``, from pieces with ids and their places."""
    held = pieces.select("doc_id", "piece", "ids").join(places.select("doc_id", "piece", "sequence_id", "offset"),
                                                        ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (held.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids")))
