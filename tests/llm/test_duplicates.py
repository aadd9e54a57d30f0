import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from quantfit.llm import exact_dedup, mixing, simhash, suffix_dedup
from quantfit.llm.components import stars

# Made-up texts: copies, copies up to white space, a long one, empty and missing ones.
TEXTS = [(1, "one two three"), (2, "one  two\tthree\n"), (3, "onetwothree"), (4, ""), (5, None), (6, " "), (7, "Ünï cödé"),
         (8, "other " * 3000), (9, "other " * 3000), (10, "one two three ")]


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_match_grouping_by_text(documents, monkeypatch, weak):
    if weak:  # digests that collide, so only the texts tell copies apart
        monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: F.substring(F.md5(text), 1, 0))
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[plain(text)].append((-len(text or ""), i))
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents(*TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in TEXTS:
        group = groups[plain(text)]
        assert (got[i]["keep_id"], got[i]["group_size"]) == (min(group)[1], len(group)), i
        assert got[i]["kept"] == (i == min(group)[1])
        if not weak:
            assert got[i]["digest"] == hashlib.sha256(plain(text).encode()).hexdigest()


def test_dropping_copies_keeps_columns_and_one_row_each(documents):
    docs = documents(*TEXTS, TEXTS[0], TEXTS[6])
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 6, 7, 8]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_lose_no_text(documents):
    """Made-up rows: one id for two texts, one of them a copy of another document's, and texts without an id."""
    docs = documents((1, "first text"), (1, "second text"), (2, "second  text"), (None, "no id"), (None, "noid"),
                     (None, "another"), (3, "another"), (None, None))
    left = exact_dedup.drop_exact_duplicates(docs)
    assert sorted(plain(r["text"]) for r in left.collect()) == ["", "another", "firsttext", "noid", "secondtext"]
    apart = documents((1, "first text"), (1, "second text"), (None, "no id"), (None, "another"))
    assert simhash.drop_near_duplicates(apart).count() == 4
    whole = mixing.mixed_documents(apart, share=2)
    assert {r["text"] for r in whole.collect()} == {"first text", "second text", "no id", "another"}


def test_later_batches_are_compared_with_earlier_ones(documents, spark, scratch):
    """Made-up batches that arrive one after the other."""
    batches = [[(1, "first text"), (2, "second text"), (3, "second  text"), (4, None)],
               [(11, "first   text, "), (12, "first     text"), (13, "new text"), (14, "new text "), (15, " ")],
               [(21, "newtext"), (22, "another")]]
    expected = [{1: 1, 2: 3, 3: 3, 4: 4}, {11: 11, 12: 1, 13: 14, 14: 14, 15: 4}, {21: 14, 22: 22}]
    for i, (batch, keep) in enumerate(zip(batches, expected, strict=True)):
        path = f"{scratch}/batch {i}"
        documents(*batch).write.parquet(path)
        for _ in range(2):  # repeating a batch changes no verdict
            got = exact_dedup.exact_duplicates(spark.read.parquet(path), state_dir=f"{scratch}/state")
            assert {r["doc_id"]: r["keep_id"] for r in got.collect()} == keep
    left = exact_dedup.drop_exact_duplicates(spark.read.parquet(f"{scratch}/batch 1"), state_dir=f"{scratch}/state")
    assert {r["doc_id"] for r in left.collect()} == {11, 14}
    with pytest.raises(ValueError, match="files"):
        exact_dedup.exact_duplicates(documents((1, "first text")), state_dir=f"{scratch}/state")


def test_earlier_texts_are_compared_in_full(documents, spark, scratch, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: F.substring(F.md5(text), 1, 0))  # all digests collide
    keep = []
    for i, batch in enumerate([[(1, "first text"), (2, "firsttext")], [(11, "first  text"), (12, "other"), (13, "other ")]]):
        documents(*batch).write.parquet(f"{scratch}/{i}")
        got = exact_dedup.exact_duplicates(spark.read.parquet(f"{scratch}/{i}"), state_dir=f"{scratch}/state")
        keep.append({r["doc_id"]: r["keep_id"] for r in got.collect()})
    assert keep == [{1: 1, 2: 1}, {11: 1, 12: 13, 13: 13}]


def slow_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def components(values, distance):
    """Smallest id reachable over pairs at most ``distance`` bits apart."""
    root = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(3)
    base = [rng.choice("alpha beta gamma delta Epsilon zeta".split()) + str(rng.randrange(40)) for _ in range(400)]
    rows = list(TEXTS)
    for i in range(30):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(400)] = "changed"
        rows.append((100 + i, " ".join(words)))
    prints = {i: slow_fingerprint(t, 4) for i, t in rows}
    want = components(prints, 4)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(*rows)).collect()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{f:016x}" for i, f in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len(set(want.values())) < len(want)
    left = simhash.drop_near_duplicates(documents(*rows, rows[0]))
    assert {r["doc_id"] for r in left.collect()} == set(want.values())
    assert simhash.near_duplicates(documents(*rows).limit(0)).count() == 0


@pytest.mark.parametrize(("distance", "variants"), [(1, 1 << 21), (3, 500), (4, 1 << 21)])
def test_ball_hashing_connects_every_close_pair(spark, distance, variants):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(60):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randrange(1, 6)):
            value ^= 1 << bit
        values.append(value)
    prints = dict(enumerate(sorted(set(values))))
    signed = {i: f - (1 << 64) if f >> 63 else f for i, f in prints.items()}
    links = simhash.near_links(spark.createDataFrame([(f,) for f in signed.values()], "f long"), distance, variants)
    joined = {r["node"]: r["root"] for r in stars(links).collect()}
    groups = defaultdict(set)
    for i, f in signed.items():
        groups[joined.get(f, f)].add(i)
    want = defaultdict(set)
    for i, root in components(prints, distance).items():
        want[root].add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def repeated(texts, length):
    """Byte ranges by counting every string of ``length`` bytes."""
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return [suffix_dedup.union((i, i + length) for i in range(len(t) - length + 1) if count[t[i:i + length]] > 1) for t in texts]


def test_repeated_passages_match_counting_all_strings(documents):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé ", k=rng.randrange(10, 90))) for _ in range(6)]
    texts = [None, "", "short", "a" * 300, "ab" * 40, *["".join(rng.choice(passages) + str(rng.random())
                                                                for _ in range(rng.randrange(5))) for _ in range(40)]]
    texts += texts[-3:]
    docs = documents(*enumerate(texts))
    raw = [(t or "").encode() for t in texts]
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs, length=30).collect()}
    assert len(got) == len(texts)
    for i, spans in enumerate(repeated(raw, 30)):
        assert [[s["start"], s["stop"]] for s in got[i]["spans"]] == spans, i
        kept, at = b"", 0
        for start, stop in spans:
            kept, at = kept + raw[i][at:start], stop
        assert bytes(got[i]["kept"]) == kept + raw[i][at:]
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_texts_without_an_id_are_searched_and_cut(documents):
    rng = random.Random(11)
    passage, other = ("".join(rng.choices("abcdefgh ", k=50)) for _ in range(2))
    rows = [(1, "one " + passage), (None, passage + " two"), (None, "three " + other), (None, other), (None, None), (2, "alone")]
    got = suffix_dedup.remove_repeats(documents(*rows), length=50).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in got) == [
        (0, b""), (0, b""), (0, b" two"), (0, b"three "), (1, b"one "), (2, b"alone")]


def test_common_phrases_in_differing_surroundings_do_not_gather(documents):
    rng = random.Random(10)
    phrase = "".join(rng.choices("abcdefgh ", k=55))
    texts = [str(rng.random()) * 2 + phrase + str(rng.random()) * 2 for _ in range(60)]
    texts += [texts[3][9:] + "x", "y" + texts[4][:75], phrase + texts[5][40:], texts[6]]
    docs = documents(*enumerate(texts))
    raw = [t.encode() for t in texts]
    bounds, crowded = suffix_dedup.range_bounds(suffix_dedup.bodies(docs, "doc_id", "text"), 4, 60, most=20)
    assert crowded and all(head in phrase.encode() for head in crowded)
    found = [s for i, t in enumerate(raw) for s in suffix_dedup.suffixes(i, t, 60)]
    dealt = [suffix_dedup.pickle.loads(suffix_dedup.zstandard.decompress(run))
             for _, run in suffix_dedup.sorted_runs(found, bounds, 60, crowded, 4)]
    sorted_ = [s for run in dealt if isinstance(run, tuple) for _, s in suffix_dedup.decoded(
        suffix_dedup.zstandard.compress(suffix_dedup.pickle.dumps(run)))]
    assert not any(s.right.startswith(tuple(crowded)) for s in sorted_)
    spans = {i: [] for i in range(len(texts))}
    for r in suffix_dedup.repeated_passages(docs, 60, most_alike=20).collect():
        spans[r["doc_id"]].append((r["start"], r["stop"]))
    assert [suffix_dedup.union(spans[i]) for i in range(len(texts))] == repeated(raw, 60)


def test_merging_runs_in_small_batches_finds_the_same():
    rng = random.Random(8)
    for length in (6, 20, 33):
        pool = [bytes(rng.choices(b"ab", k=rng.randrange(1, 60))) for _ in range(4)]
        texts = [b"".join(rng.choices(pool, k=rng.randrange(5))) for _ in range(9)]
        known, runs = [], []
        for part in range(3):
            found = [s for i in range(part, 9, 3) for s in suffix_dedup.suffixes(i, texts[i], length)]
            for kind, run in suffix_dedup.sorted_runs(found, [], length):
                if kind < 0:
                    known += suffix_dedup.pickle.loads(suffix_dedup.zstandard.decompress(run))
                else:
                    runs.append(run)
        order = list(suffix_dedup.merged([suffix_dedup.decoded(r) for r in runs]))
        assert [s.right for _, s in order] == sorted(s.right for _, s in order)
        assert all(n == suffix_dedup.common(a.right, b.right) for (_, a), (n, b) in zip(order, order[1:], strict=False))
        spans = [*known, *suffix_dedup.repeats_in_order(order, length, 3)]
        assert [suffix_dedup.union(s[1:] for s in spans if s[0] == i) for i in range(9)] == repeated(texts, length)
