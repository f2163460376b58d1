"""Byte-level BPE: equal to a public encoder on stored and on odd texts, and an exact round trip."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from zonescore.llm import bpe, jobs

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def known(ranks_path):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(ranks_path), special_tokens={})


def odd_texts():
    """Made-up texts of the characters at which splitting is decided, and some very long runs."""
    rng = random.Random(5)
    mixed = ["".join(rng.choices(" \n\t''stmdrevellS1.é\x1f \x85漢🙂", k=50)) for _ in range(5000)]
    return [None, "", " ", "\n\n x", "x" * 30_000, "ab" * 20_000, " " * 5000 + "q", "<|endoftext|>", "it's  DON'T we'll", *mixed]


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_odd_texts_encode_as_the_public_encoder_does(ranks_path, known, monkeypatch, block):
    monkeypatch.setattr(bpe, "BLOCK", block)
    texts = odd_texts()
    vocabulary = bpe.Vocabulary(bpe.read_ranks(ranks_path))
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [known.encode_ordinary(x or "") for x in texts]
    assert vocabulary.decode(ids).to_pylist() == [(x or "").encode() for x in texts]


def test_columns_of_any_frame(spark, ranks_path, known):
    codec = bpe.Codec(spark, ranks_path)
    rows = spark.createDataFrame([(1, "a text", "x"), (1, "a text", None), (None, None, "é")], "doc_id long, text string, ids string")
    made = rows.withColumn("ids2", codec.encode(rows["text"])).withColumn("back", codec.decode(codec.encode(rows["ids"])))
    want = known.encode_ordinary("a text")
    assert [(r["ids2"], bytes(r["back"]).decode()) for r in made.collect()] == [(want, "x"), (want, ""), ([], "é")]
    assert rows.limit(0).select(codec.encode(rows["text"])).collect() == []


def test_numbers_of_a_perfect_hash_have_no_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    number = bpe.PerfectHash(keys)
    assert sorted(number(keys)) == list(range(len(keys)))
    with pytest.raises(ValueError):
        bpe.PerfectHash(np.array([1, 1], np.uint64))


def test_stored_documents(spark, sf_dir, known):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = jobs.document_tokens(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = known.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
