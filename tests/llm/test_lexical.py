import math
import random
import re
from collections import Counter

import numpy as np

from quantfit.llm import jobs
from quantfit.llm.lexical import CELLS, Best, Queries, index_documents, search, search_block, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(docs, items, k):
    """Every document scored for every item: ``(item_id, rank, doc_id, score)``."""
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    n_docs, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts in held:
            norm = 100 - 75 + 75 * counts.total() * n_docs // max(1, words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * norm))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in counts)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_terms_are_runs_of_letters_digits_and_other_scripts():
    text = "Héllo_WORLD 42x漢字-ÀB\x7f\x00z　y"
    assert [t.decode() for t in terms(text.encode())] == TERM.findall(text.translate(LOWER))
    assert terms(None) == []


def test_search_equals_scoring_every_document(documents, spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "THE"]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 64), k=rng.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(15)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 5000), (-4, "w1")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(40)]
    items += [(50, docs[7][1]), (51, None), (52, "unseen"), (53, "w1 w1 W1 unseen")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    index = index_documents(documents(*docs).repartition(5)).persist()
    for at_once in (1000, 17):
        found = search(index, asked, k=7, items_at_once=at_once)
        assert sorted(map(tuple, found.collect())) == plain(docs, items, 7)
    index.unpersist()


def test_documents_without_ids_come_last_among_equals(documents, spark):
    asked = spark.createDataFrame([(1, "river")], "item_id long, text string")
    found = search(index_documents(documents((None, "river"), (3, "river"), (3, "river"), (1, "stone"))), asked)
    assert [(r["rank"], r["doc_id"]) for r in found.orderBy("rank").collect()] == [(1, 3), (2, 3), (3, None)]


def test_nothing_to_search(documents, spark):
    asked = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search(index_documents(documents((1, "x")).limit(0)), asked).collect() == []
    assert search(index_documents(documents((1, "river"))), asked.limit(0)).collect() == []


def test_sketches_spare_most_documents():
    rng = np.random.default_rng(3)
    n, words = 2000, [f"t{i}" for i in range(50)]
    queries = Queries(words, np.array([0, 1, 2]), np.array([900, 800, 700]), np.array([0, 3]))
    held = np.where(rng.random((n, 50)) < 0.05, 90_000, 0)
    sketch = np.zeros((n, CELLS), np.uint8)
    cells = queries._replace(term=np.arange(50), weight=np.ones(50), ends=np.arange(51)).lookup().argmax(axis=0)
    for word, at in enumerate(cells):
        sketch[:, at] = np.maximum(sketch[:, at], held[:, word] > 0)
    norm = np.full(n, 1264)  # one occurrence has an impact of about 90,000
    held = np.where(held > 0, 1_000_000_000 // (1000 + 8 * norm[:, None]), 0)
    best = Best(1, 5)
    scored = search_block(best, queries, queries.lookup(), np.arange(n), sketch, held, norm)
    scores = held[:, :3] @ queries.weight
    assert best.doc[0].tolist() == np.argsort(-scores, kind="stable")[:5].tolist()
    assert scored < n / 10


def test_ranked_documents_over_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.ranked_documents(spark, folder).collect())) == plain(docs, items, 10)
