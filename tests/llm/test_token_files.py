import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quantfit.llm import jobs
from quantfit.llm.token_files import READ_BYTES, adjoining, dictionary_for, read_tokens, token_index, write_tokens

VOCABULARY = jobs.vocabulary_file("byte_bpe_50k.json")


def plain(rows, end_id):
    """``(doc_id, start, n_tokens, ids)`` in order of ids, by the tokenizers library."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    out, start = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return out


def read(index, path):
    rows = read_tokens(index, path).collect()
    return sorted(((r[0], r[1], r[2], np.frombuffer(r[3], "<u4").tolist()) for r in rows), key=lambda r: r[1])


def test_ids_survive_the_round_trip(documents, spark, scratch):
    rows = [(7, "words and words"), (3, None), (5, ""), (-2, "Ünïcode 漢字 \x00 <|endoftext|>"), (9, "long text " * 30_000),
            (8, "a"), (1 << 40, " \n\n ")]
    write_tokens(documents(*rows), f"{scratch}/t", VOCABULARY, end_id=2, file_bytes=100, samples=3)
    index = token_index(spark, f"{scratch}/t")
    assert read(index, f"{scratch}/t") == plain(sorted(rows), 2)
    assert index.select("file").distinct().count() > 1


def test_single_documents_can_be_read(documents, spark, scratch):
    rows = [(i, f"document {i} " * (i % 7)) for i in range(200)]
    write_tokens(documents(*rows), f"{scratch}/t", VOCABULARY, end_id=0)
    some = token_index(spark, f"{scratch}/t").where("doc_id in (11, 12, 150)")
    assert read(some, f"{scratch}/t") == [r for r in plain(rows, 0) if r[0] in (11, 12, 150)]


def test_missing_and_repeated_ids_keep_their_rows(documents, spark, scratch):
    rows = [(None, "x"), (4, "same"), (4, "same"), (4, "other"), (None, "x"), (None, None)]
    write_tokens(documents(*rows), f"{scratch}/t", VOCABULARY, end_id=2)
    found = read(token_index(spark, f"{scratch}/t"), f"{scratch}/t")
    starts = np.cumsum([0, *[r[2] for r in found]])[:-1].tolist()
    assert [r[1] for r in found] == starts and [r[0] for r in found] == [None] * 3 + [4] * 3
    assert sorted(r[3] for r in found) == sorted(r[3] for r in plain(rows, 2))


def test_no_documents(documents, spark, scratch):
    write_tokens(documents((1, "x")).limit(0), f"{scratch}/t", VOCABULARY, end_id=2)
    assert read(token_index(spark, f"{scratch}/t"), f"{scratch}/t") == []


def test_a_changed_dictionary_is_noticed(documents, spark, scratch):
    write_tokens(documents((1, "some text")), f"{scratch}/t", VOCABULARY, end_id=2)
    [name] = [f for f in os.listdir(f"{scratch}/t") if f.endswith(".dictionary")]
    with open(f"{scratch}/t/{name}", "ab") as f:
        f.write(b"!")
    with pytest.raises(Exception, match="was changed"):
        read(token_index(spark, f"{scratch}/t"), f"{scratch}/t")


def test_dictionary_of_few_samples_and_joined_reads():
    assert dictionary_for([]) == b"" and dictionary_for([b"abc"]) == b"abc"
    offsets, sizes = np.array([0, 5, 9, 40, 0]), np.array([5, 4, 1, 2, 3])
    assert list(adjoining(["a", "a", "a", "a", "b"], offsets, sizes)) == [(0, 3), (3, 4), (4, 5)]
    assert list(adjoining(["a", "a"], np.array([0, READ_BYTES]), np.array([READ_BYTES, 1]))) == [(0, 1), (1, 2)]


def test_stored_token_ids_over_whole_table(spark, data_root):
    found = sorted(tuple(r) for r in jobs.stored_token_ids(spark, f"{data_root}/sf0.001").collect())
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    want = plain(sorted((r[0], r[1]) for r in docs), 2)
    assert found == [(i, start, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, start, n, ids in want]
