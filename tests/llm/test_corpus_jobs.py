import json
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfit.llm import exact_topk, jobs, licences, mixing, packing, quality, token_counts, url_filter

WORDS = "river stone letter garden window paper the of and to in market quiet yellow".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_topk_matches_full_sort(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(5)]) for i in range(130)]
    rows += [(i, rows[3][1]) for i in range(200, 230)]  # ties
    odd = [(400, None), (401, [None] * 5), (402, [float("nan")] * 5), (403, [float("inf")] * 5), (404, []), (405, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = exact_topk.exact_topk(df, F.col("vec_id") % 100 == 0, 10, queries_per_block=2, rows_per_shard=20, fan_in=3).collect()
    ints = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int) for i, v in rows}
    for q in (0, 100, 200):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:10]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q) == [
            (n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {r["query_id"] for r in got} == {0, 100, 200}
    assert exact_topk.exact_topk(df.limit(0), F.col("vec_id") >= 0).count() == 0


def test_products_are_exact_beyond_double_precision():
    big = np.array([[2**40 + 1, 3]])
    assert exact_topk.products(big, np.array([[2**20 + 1, 1]]))[0, 0] == (2**40 + 1) * (2**20 + 1) + 3
    assert exact_topk.products(big, np.array([[2**40, 1]]))[0, 0] == 2**63 - 1


def test_token_counts_match_the_unigram_tokenizer(documents, vocabularies):
    import sentencepiece
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    unigram = Tokenizer(models.Unigram(pieces, 0, True))
    unigram.pre_tokenizer = pre_tokenizers.Metaspace()
    rng = random.Random(2)
    texts = ["", " ", "  two  spaces ", "naïve 漢字 \U0001f600!", "a\nb\tc", "x" * 5000, prose(rng, 3000),
             *("".join(rng.choices("aeiou nrst THé€,.1", k=80)) for _ in range(150))]
    docs = documents(*enumerate(texts), (999, None), (0, ""))
    got = token_counts.token_counts(docs, token_counts.read_vocabulary(path)).collect()
    counts = {r["doc_id"]: r["n_tokens"] for r in got}
    assert len(got) == len(texts) + 2 and counts.pop(999) == 0
    assert counts == {i: len(unigram.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_packing_keeps_every_token_once(documents, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = ["", "it's   fine\n\n", "漢字 \U0001f600 é", "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n <|endoftext", *(prose(rng, rng.randrange(90)) for _ in range(80))]
    docs = documents(*enumerate(texts), (500, None))
    pieces = packing.token_pieces(docs, path, 32).persist()
    places = packing.pack(pieces.drop("ids"), 32).collect()
    ids = {(r["doc_id"], r["piece"]): np.frombuffer(r["ids"], "<u4").tolist() for r in pieces.collect()}
    whole = {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in [*enumerate(texts), (500, "")]}
    assert whole[3].count(tokenizer.token_to_id("<|endoftext|>")) == 1
    for i, tokens in whole.items():
        own = sorted(k for k in ids if k[0] == i)
        assert sum((ids[k] for k in own), []) == tokens
        assert len(own) == -(-len(tokens) // 32) and all(len(ids[k]) == 32 for k in own[1:])
    ends = Counter()
    for r in sorted(places, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    total = sum(map(len, whole.values()))
    assert max(ends.values()) <= 32 and total / 32 <= len(ends) <= total / 32 + 3
    sequences = packing.assemble(pieces, packing.pack(pieces.drop("ids"), 32)).collect()
    assert sorted(len(r["ids"]) // 4 for r in sequences) == sorted(ends.values())
    assert packing.pack(pieces.drop("ids").limit(0), 32).count() == 0


def test_long_documents_get_groups_for_all_their_pieces(documents, vocabularies, monkeypatch):
    expected = []
    monkeypatch.setattr(packing, "groups_for", lambda pieces: expected.append(pieces) or 3)
    rng = random.Random(12)
    places = jobs.pack_documents(documents((1, prose(rng, 20_000)), (2, "short"), (3, None))).collect()
    assert len(places) > 3 and expected[0] >= len(places)


def slow_verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule, verdict in rules:
        h, slash, rest = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + rest):
            fits.append((len(rule), len(h), verdict, rule))
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_rules_match_trying_each(spark):
    rules = [("org/", "allow"), ("a.org/es/", "block"), ("a.org/en/1", "block"), ("a.org/en/12", "allow"), ("b.com", "block"),
             ("x.b.com/d", "allow"), ("com/d/e/", "block"), ("com/d/e/", "allow")]
    urls = [None, "", "a.org/es/", "http://", "://A.ORG/es/1", "http://x.a.org/en/123?q=/", "http://ba.org/en/1", "ftp://a.org",
            "http://a.org/es", "http://a.org/en/1#x://b.com", "http://b.com?x", "http://y.x.b.com/de", "http://c.com/d/e/f",
            "http://c.com/d/e", "http://a.org:80/es/", "http://É.org/\n", "x://b.com://org/", "http://.org/" + "p/" * 9000]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for at_once in (100, 3):
        got = url_filter.filter_urls(df, rules, rules_per_trie=at_once).orderBy("page_id").collect()
        assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [slow_verdict(u, rules) for u in urls]


def test_mix_meets_targets_and_repeats_itself(documents):
    rng = random.Random(6)
    names = ["b", "a", None, "Z", "é"]
    rows = [(i, prose(rng, rng.randrange(40)), "b" if i % 3 else names[i % 5]) for i in range(1500)]
    rows += [(5000, None, "a"), (5001, "", "only empty")]
    docs = documents(*rows)
    got = mixing.mix_sources(docs, rows_per_slot=50).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:  # what exceeds a full source goes to the others
        level = (total - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and level * weight[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2
        assert r["target"] == pytest.approx(2 * sizes[r["source"]] if r["source"] in full else level * weight[r["source"]])
    for r in got:
        assert abs(taken[r["source"]] - r["target"]) <= 41
    again = mixing.mix_sources(docs.repartition(7), rows_per_slot=50).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in got}
    repeated = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert sum(repeated.values()) == sum(r["copies"] for r in mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, documents):
    rng = random.Random(7)
    good = [(i, prose(rng, 60), "s" + str(i % 4)) for i in range(300)]
    # Made-up junk: shouting and repetition.
    bad = [(1000 + i, prose(rng, 60).upper() if i % 4 < 2 else "same " * 50, "s" + str(i % 4)) for i in range(100)]
    docs = documents(*good, *bad, (5000, None), (5001, ""), (5002, "word " * 40_000))
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in good[::2] + bad[::2]] + [(5001, None)],
                                   "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    keep = {r["doc_id"]: r["keep"] for r in quality.judge_quality(docs, model).collect()}
    assert len(keep) == 403
    right = [keep[r[0]] == (r[0] < 1000) for r in good[1::2] + bad[1::2]]
    assert np.mean(right) > 0.97
    left = quality.keep_good(docs, labels)
    assert left.columns == docs.columns and left.count() == sum(keep.values())
    assert quality.judge_quality(docs.limit(0), model).count() == 0
    assert quality.fit_quality_model(docs, labels.limit(0)).weights[0] == 0


def test_sparse_sites_are_drawn_further(spark):
    rows = [("big", "x", 0.9 if i % 10 else 0.1) for i in range(400)] + [("bad", "x", 0.1)] * 400 + [("tiny", "x", 0.1)]
    shares, overall = quality.site_shares(spark.createDataFrame(rows, "host string, section string, p double"))
    share = {r["host"]: r["site_share"] for r in shares.collect()}
    assert share["bad"] < share["tiny"] < overall < share["big"]


def test_words_tell_advertising_from_prose_of_the_same_form(spark, documents):
    """Made-up advertising and prose: plain lower-case words of like length, in like numbers."""
    rng = random.Random(3)
    shared = "this that with from have they will more".split()
    topics = "river stone winter letter garden teacher village morning".split(), "offer bonus credit casino prizes winner instant deposit".split()
    docs = documents(*((i, " ".join(rng.choice(shared + topics[i % 2]) for _ in range(40)), "site") for i in range(400)))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, quality.fit_quality_model(docs, labels)).where("doc_id >= 200").collect()
    assert np.mean([r["keep"] == (r["doc_id"] % 2 == 0) for r in judged]) > 0.97


def plain_pull(groups):
    """How many documents the level above counts for; groups are ``(n, good, share above)``."""
    n, good, above = np.array(groups).T
    chance = above * (1 - above)
    between = max(0.0, ((n * (good / n - above) ** 2).sum() - chance.sum()) / n.sum())
    return min(1e6, max(1.0, (n * chance).sum() / n.sum() / between)) if between else 1e6


def test_site_evidence_equals_a_plain_version(spark, documents):
    rng = random.Random(5)
    rows = [(i, prose(rng, 30) if rng.random() < (0.9, 0.5, 0.2)[i % 3] else prose(rng, 30).upper(), ("a", "b", None)[i % 3])
            for i in range(300)] + [(300, "ALONE HERE", "tiny"), (None, None, "tiny")]
    docs = documents(*rows).withColumn("lang", F.when(F.col("doc_id") % 4 == 0, "fr").otherwise(F.col("lang")))
    labels = spark.createDataFrame([(r[0], int(not r[1].isupper())) for r in rows[:200]], "doc_id long, quality int")
    got = quality.judge_quality(docs, quality.fit_quality_model(docs, labels)).collect()
    chance = {r["doc_id"]: r["text_quality"] for r in got}
    site = {r["doc_id"]: (r["source"], r["lang"]) for r in docs.collect()}
    hosts, sections = defaultdict(list), defaultdict(list)
    for i, p in chance.items():
        hosts[site[i][0]].append(p)
        sections[site[i]].append(p)
    overall = np.mean(list(chance.values()))
    host_pull = plain_pull([(len(v), sum(v), overall) for v in hosts.values()])
    host_share = {h: (sum(v) + host_pull * overall) / (len(v) + host_pull) for h, v in hosts.items()}
    pull = plain_pull([(len(v), sum(v), host_share[s[0]]) for s, v in sections.items()])

    def odds(p):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return np.log(p / (1 - p))

    assert len(got) == len(rows)
    for r in got:
        p, host, section = r["text_quality"], hosts[site[r["doc_id"]][0]], sections[site[r["doc_id"]]]
        others = (sum(host) - p + host_pull * overall) / (len(host) - 1 + host_pull)
        share = (sum(section) - p + pull * others) / (len(section) - 1 + pull)
        assert r["site_share"] == pytest.approx(share, rel=1e-9)
        if 1e-6 < p < 1 - 1e-6:
            assert odds(r["quality"]) == pytest.approx(odds(p) + odds(share) - odds(overall), abs=1e-6)


def test_bad_rows_go_alone_where_ids_repeat_or_are_missing(spark, documents):
    rng = random.Random(6)
    rows = [(i, prose(rng, 30) if i % 2 else prose(rng, 30).upper()) for i in range(200)]
    odd = [(500, prose(rng, 30)), (500, prose(rng, 30).upper()), (None, prose(rng, 30)), (None, prose(rng, 30).upper())]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    left = quality.keep_good(documents(*rows, *odd), labels).collect()
    assert {r["text"] for r in left} == {text for _, text in rows + odd if not text.isupper()}


def test_long_words_are_not_remembered():
    counts = token_counts.WordCounts(token_counts.Vocabulary((("a", -1.0), ("aa", -1.5)), -2.0, False))
    assert token_counts.count_text(counts, "aa " + "a" * 5000) == token_counts.count_text(counts, "aa " + "a" * 5000)
    assert list(counts) == ["aa"]


def test_ordinary_paragraphs_come_from_texts_that_end_with_a_newline(documents, monkeypatch):
    rng = random.Random(13)
    kept = {}
    monkeypatch.setattr(licences, "stored", lambda df, name: kept.setdefault(name, df.persist()))
    licences.fit_licence_model(documents(*((i, prose(rng, 8) + "\n" + prose(rng, 8) + "\n\n") for i in range(60))))
    held_out = Counter()
    for r in kept["ordinary-paragraphs"].collect():
        held_out[r["held_out"]] += r["n"]
    assert sum(held_out.values()) == 120 and min(held_out[True], held_out[False]) > 20


def test_every_ordinary_paragraph_counts_for_the_alarm_threshold(spark, documents):
    terms = licences.notice_terms([["under", "the", "license"]])
    docs = documents((1, "out of the blue\nunder the bridge\nunder the bridge\n\nthe license"), (2, "under the bridge"), (3, None))
    found = Counter()
    for r in licences.ordinary_paragraphs(docs, terms).collect():
        found[tuple(r["evidence"])] += r["n"]
    assert found == {("the",): 1, ("the", "under", "under the"): 3}
    alarms = spark.createDataFrame([(0.2, 990), (0.7, 8), (0.9, 2)], "p double, n long")
    assert licences.alarm_threshold(alarms, 1000, 0.01) == 0.5
    assert licences.alarm_threshold(alarms, 1000, 0.001) == 0.9


def test_licence_notices_are_found_and_prose_is_not(spark, documents):
    rng = random.Random(9)
    plain = [(i, "\n".join(prose(rng, 12) for _ in range(3))) for i in range(300)]
    # Notices in words the model was not shown.
    notices = {1000: ("All files here are licensed under the Apache License, Version 2.0", "Apache"),
               1001: ("Source code released under MIT License", "MIT"),
               1002: ("Text and figures are licensed under CC BY-NC 4.0", "CC-BY-NC"),
               1003: ("is licensed under the GNU General Public License, version 3.", "GPL")}
    docs = documents(*plain, *((i, prose(rng, 9) + "\n" + text) for i, (text, _) in notices.items()), (2000, None), (2001, ""),
                     (2002, "the license of a driver"))
    model = licences.fit_licence_model(docs)
    got = {r["doc_id"]: (r["paragraph"], r["family"]) for r in licences.find_licences(docs, model).collect()}
    assert got == {i: (1, family) for i, (_, family) in notices.items()}
    assert json.dumps(model.names).count("none") == 1
    wrapped = [(3000 + i, "\n".join([prose(rng, 9), "", *(mark + x for x in textwrap.wrap(grant, width)), mark, prose(rng, 9)]), family)
               for i, (family, mark, width, grant) in enumerate(
                   (f, m, w, g) for f, (g,) in licences.GRANTS.items() for m, w in (("", 72), (" * ", 50)))]
    got = [(r["doc_id"], r["paragraph"], r["family"]) for r in licences.find_licences(
        documents(*((i, text) for i, text, _ in wrapped), *plain[:50]), model).collect()]
    assert sorted(got) == [(i, 2, family) for i, _, family in wrapped]


def test_notices_are_kept_apart_where_documents_share_an_id(spark, documents):
    rng = random.Random(9)
    docs = documents(*((i, prose(rng, 30)) for i in range(60)), (1, "Released under the MIT License."), (1, "Released under the ISC License."),
                     (None, "License: GPL-3.0"), (None, "License: MPL-2.0"))
    got = licences.find_licences(docs, licences.fit_licence_model(docs)).collect()
    assert sorted((str(r["doc_id"]), r["family"]) for r in got) == [("1", "ISC"), ("1", "MIT"), ("None", "GPL"), ("None", "MPL")]
