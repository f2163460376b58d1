"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from zonescore.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or ""))


def _plain(documents, items, k=20):
    """(item, rank, document, score) by the formula, for lists of (id, text)."""
    held = [(i, _terms(t)) for i, t in documents]
    df = Counter(w for _, d in held for w in d)
    count, total = sum(bool(d) for _, d in held), sum(sum(d.values()) for _, d in held)
    weight = {w: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for w, n in df.items()}
    found = []
    for item, text in items:
        scores = []
        for i, d in held:
            slow = 75 + 25 * sum(d.values()) * count // total if total else 0
            score = sum(n * weight[w] * (10**9 * d[w] // (1000 * d[w] + 12 * slow)) for w, n in _terms(text).items() if w in d)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _rows(frame):
    return sorted(tuple(r) for r in frame.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("block_terms", [500_000, 400])
def test_stored_benchmark(spark, sf_dir, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{sf_dir}/{t}.parquet").select(c, "text").collect()]
                        for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert _rows(jobs.benchmark_search(spark, sf_dir)) == _plain(documents, items)


def test_skipping_changes_nothing(spark):
    """Short lists and many shards, so that most documents are skipped; made-up words of very uneven frequency."""
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    documents = [(i, " ".join(word() for _ in range(rng.randint(1, 40)))) for i in range(3000)]
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(60)]
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = _rows(lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), k=3))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == _plain(documents, items, 3)


def test_bounds_hold_and_pairs_tighten_them():
    rng = np.random.default_rng(4)
    for size in range(1, 9):
        impacts = rng.integers(0, 100, (30, size)) * (rng.random((30, size)) < 0.4)
        often, top = rng.integers(1, 4, size), impacts.max(0)
        both = [(impacts[:, i] + impacts[:, i + 1])[(impacts[:, i] > 0) & (impacts[:, i + 1] > 0)].max(initial=0)
                for i in range(0, size - 1, 2)]
        rest = lexical_search.rest_bounds(top, often, np.array(both, int))
        apart = np.append(np.cumsum((top * often)[::-1])[::-1], 0)
        for i in range(size + 1):
            assert (impacts[:, i:] @ often[i:]).max(initial=0) <= rest[i] <= apart[i]
    assert lexical_search.rest_bounds(np.array([9, 9]), np.array([1, 1]), np.array([0]))[0] == 9


def test_odd_rows(spark):
    """Nulls, texts without terms, copies, ties, repeated ids and clashing columns."""
    documents = [(1, "Red apple"), (2, "red apple"), (2, "red pear"), (None, "red apple"), (4, None), (5, " .,! "), (6, "Äpfel ÄPFEL x"),
                 (7, "apple " * 5000)]
    items = [(1, "apple, apple: RED"), (2, None), (3, ""), (4, "äpfel"), (5, "Äpfel"), (None, "red"), (6, "nowhere")]
    frame = spark.createDataFrame([(*d, "c") for d in documents], "doc_id long, text string, term string")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert _rows(lexical_search.search(frame, asked)) == _plain(documents, [x for x in items if x[0]])
    assert _rows(lexical_search.search(frame.limit(0), asked)) == []
    assert _rows(lexical_search.search(frame, asked.limit(0))) == []
