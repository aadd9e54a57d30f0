"""Allow and block lists for URLs, matched in a trie of host labels and path segments.

A rule is a host with an optional path, such as ``example.org/es/``. It fits
its host and every subdomain when the URL's path starts with the rule's path.
Of several fitting rules the longest (host and path characters together) wins;
equally long ones go to the longer host, then to ``block``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_TYPE = "struct<length int, host_length int, verdict string, rule string>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower-case) and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class PathNode:
    """Rules below one host, by leading path segments; ``tails`` end inside the next segment."""

    __slots__ = ("below", "tails")

    def __init__(self):
        self.below: dict[str, PathNode] = {}
        self.tails: dict[str, tuple] = {}


class HostNode:
    """One host label, read from the right; ``whole`` is a rule without a path."""

    __slots__ = ("below", "paths", "whole")

    def __init__(self):
        self.below: dict[str, HostNode] = {}
        self.paths = PathNode()
        self.whole: tuple | None = None


def build_trie(rules: Iterable[tuple[str, str]]) -> HostNode:
    """A trie of ``(rule, verdict)`` pairs; a rule given both ways blocks."""
    root = HostNode()
    for rule, verdict in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"verdict of {rule!r} must be allow or block")
        host, slash, rest = rule.partition("/")
        found = (len(rule), len(host), verdict, rule)
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.below.setdefault(label, HostNode())
        if not slash:
            node.whole = max(found, node.whole or found)
            continue
        *segments, tail = rest.split("/")
        place = node.paths
        for segment in segments:
            place = place.below.setdefault(segment, PathNode())
        place.tails[tail] = max(found, place.tails.get(tail, found))
    return root


def matches(root: HostNode, host: str, path: str) -> Iterator[tuple]:
    """Every rule that fits, as ``(length, host length, verdict, rule)``."""
    segments = path.split("/")[1:]
    node = root
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            return
        if node.whole:
            yield node.whole
        place = node.paths
        for segment in segments:
            yield from (found for tail, found in place.tails.items() if segment.startswith(tail))
            place = place.below.get(segment)
            if place is None:
                break


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url", default: str = "allow",
                rules_per_trie: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A URL that no rule fits has a null ``rule`` and the ``default`` verdict; so
    have null URLs and URLs without ``://``, whose host and path are empty.
    Columns of ``pages`` named like a new one are replaced. Each broadcast list
    holds at most ``rules_per_trie`` rules; a longer list becomes several
    and the best match over all of them counts.
    """
    rules = sorted(set(rules))
    host, path = host_and_path(F.col(url_col))
    context = pages.sparkSession.sparkContext

    def longest_match(part: list[tuple[str, str]]) -> Column:
        shared = context.broadcast(part)

        @F.pandas_udf(MATCH_TYPE)
        def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            trie = build_trie(shared.value)
            for hosts, paths in batches:
                best = [max(matches(trie, h, p), default=(None,) * 4) for h, p in zip(hosts, paths, strict=True)]
                yield pd.DataFrame(best, columns=["length", "host_length", "verdict", "rule"]).astype(
                    {"length": "Int32", "host_length": "Int32"})

        return match(host, path)

    parts = [rules[i:i + rules_per_trie] for i in range(0, len(rules), rules_per_trie)] or [[]]
    best = F.array_max(F.array(*[longest_match(part) for part in parts]))
    judged = pages.withColumn("__best", best).withColumns({"host": host, "path": path})
    return judged.withColumns({
        "rule": F.col("__best.rule"),
        "verdict": F.coalesce(F.col("__best.verdict"), F.lit(default)),
    }).drop("__best")
