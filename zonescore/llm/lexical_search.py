"""The best documents for every item of a query set, ranked by its words.

Scores are BM25 in whole numbers: a rare term weighs more, repeats in one
document add less and less, and long documents are held back slightly.

Documents are read once.  Then they are indexed in shards that never leave
their task whole: a shard lists, per term, the documents that hold it with their
impact, and keeps the largest impact.  For pairs of terms that stand together in
an item it also keeps the largest joint impact among documents that hold both.
Two rare terms seldom peak in one document, so a pair's bound is far below the
sum of its terms' own.

An item's terms are taken heaviest first.  Once the bounds of the terms that are
left add up to less than the lowest score on the item's list, a document
without any of the terms before them can't enter it and is skipped; documents
already met drop out in the same way.  No bound excludes a document that
belongs on the list, so results equal those of scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescore.llm.decontaminate import BITMAP_BITS, hash_bitmap
from zonescore.llm.store import stored
from zonescore.llm.words import words_of_each

#: Terms of all items that are searched for in one pass over the index.
BLOCK_TERMS = 500_000
#: Turns bytes that are no part of a term into spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_COUNTED = "n long, terms array<long>, times array<int>"


def _counted(rows: DataFrame, key: str, wanted: DataFrame | None = None) -> DataFrame:
    """(key, n, terms, times): per text its length in terms, and how often each distinct term occurs.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z are lower-cased.  With ``wanted`` (a column ``cells`` of
    term lists), nearly all terms that it lacks are left out.
    """
    known = None if wanted is None else rows.sparkSession.sparkContext.broadcast(np.packbits(hash_bitmap(wanted)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() for x in batch.column(1).cast(pa.large_binary()))
            lengths, terms, times = [], [], []
            for words in words_of_each([x and x.translate(_LETTERS) for x in texts]):
                found, often = np.unique(words, return_counts=True)
                if known is not None:
                    at = found >> np.uint64(64 - BITMAP_BITS)
                    hit = known.value[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
                    found, often = found[hit.astype(bool)], often[hit.astype(bool)]
                lengths.append(len(words))
                terms.append(found.view(np.int64))
                times.append(often.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                 pa.array(times, pa.list_(pa.int32()))], names=[key, "n", "terms", "times"])

    return rows.select(key, "text").mapInArrow(count, f"{key} long, {_COUNTED}")


@dataclass
class QueryBlock:
    """Items to search for together.

    ``terms`` are sorted hashes with their ``weights``.  Each item has the
    places of its terms there, heaviest first, how often it repeats them, and
    for every two of them in turn the place of the pair in ``pairs``.
    """

    terms: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    items: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list) -> QueryBlock:
        """From rows of (item_id, term, often, weight)."""
        terms, first = np.unique([r["term"] for r in rows], return_index=True)
        weights = np.array([r["weight"] for r in rows], np.int64)[first]
        of_item: dict[int, list[tuple[int, int]]] = {}
        for r, at in zip(rows, np.searchsorted(terms, [r["term"] for r in rows])):
            of_item.setdefault(r["item_id"], []).append((int(at), r["often"]))
        pairs: dict[tuple[int, int], int] = {}
        items = []
        for item, held in sorted(of_item.items()):
            held.sort(key=lambda x: (-weights[x[0]] * x[1], x[0]))
            two = [pairs.setdefault(tuple(sorted((a[0], b[0]))), len(pairs)) for a, b in zip(held[::2], held[1::2])]
            items.append((item, np.array([x[0] for x in held]), np.array([x[1] for x in held], np.int64), np.array(two, int)))
        return cls(terms, weights, np.array(list(pairs), int).reshape(-1, 2), items)


def _index(documents: DataFrame, block: QueryBlock, count: int, length: int) -> DataFrame:
    """One row per shard of documents: their ids, the postings by term, and the largest impacts.

    ``starts`` cuts ``places`` and ``impacts`` by the block's terms; ``top`` is
    the largest impact of a term, ``joint`` that of a pair, 0 where no document
    of the shard holds both.
    """
    shared = documents.sparkSession.sparkContext.broadcast(block)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column(1).to_numpy()
            held = batch.column(2).value_lengths().to_numpy()
            term, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            place = np.repeat(np.arange(len(n)), held)
            at = np.minimum(np.searchsorted(known.terms, term), len(known.terms) - 1)
            real = known.terms[at] == term
            at, times, place = at[real], times[real], place[real]
            order = np.argsort(at, kind="stable")
            at, times, place = at[order], times[order], place[order]
            slow = 75 + 25 * n * count // length
            impact = known.weights[at] * (1_000_000_000 * times // (1000 * times + 12 * slow[place]))
            starts = np.searchsorted(at, np.arange(len(known.terms) + 1))
            top = np.zeros(len(known.terms), np.int64)
            np.maximum.at(top, at, impact)
            joint = np.zeros(len(known.pairs), np.int64)
            dense = np.zeros(len(n), np.int64)
            for i, (a, b) in enumerate(known.pairs):
                if top[a] and top[b]:
                    one, other = slice(starts[a], starts[a + 1]), slice(starts[b], starts[b + 1])
                    dense[place[one]] = impact[one]
                    with_one = dense[place[other]]
                    joint[i] = np.max((with_one + impact[other])[with_one > 0], initial=0)
                    dense[place[one]] = 0
            columns = [batch.column(0).to_numpy(), starts.astype(np.int32), place.astype(np.int32), impact, top, joint]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in columns],
                                             names=["doc_ids", "starts", "places", "impacts", "top", "joint"])

    return documents.mapInArrow(build, "doc_ids array<long>, starts array<int>, places array<int>, "
                                       "impacts array<long>, top array<long>, joint array<long>")


def rest_bounds(top: np.ndarray, often: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The most that the terms from each place on can add to one document; the last entry is 0.

    ``top`` are the terms' largest impacts and ``joint`` those of every two
    terms in turn, both for terms that the item holds once; it holds them
    ``often`` times.
    """
    alone = top * often
    bounds = np.append(alone, 0)
    a, b = alone[:len(joint) * 2:2], alone[1::2]
    shared = np.minimum(often[:len(joint) * 2:2], often[1::2])
    both = shared * joint + (often[:len(joint) * 2:2] - shared) * top[:len(joint) * 2:2] + (often[1::2] - shared) * top[1::2]
    pair = np.maximum(np.maximum(a, b), np.where(joint > 0, np.minimum(both, a + b), 0))
    bounds[:len(joint) * 2:2] = pair
    bounds[1:len(joint) * 2:2] = 0
    rest = np.cumsum(bounds[::-1])[::-1]
    rest[1:len(joint) * 2:2] += b
    return rest


class _Best:
    """The k best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores, self.least = k, np.empty(0, np.int64), np.empty(0, np.int64), 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _search(index: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best documents of every item among the shards of each task."""
    shared = index.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        best = [_Best(k) for _ in known.items]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, starts, places, impacts, top, joint = (c[row].values.to_numpy() for c in batch.columns)
                score = np.zeros(len(ids), np.int64)
                for (_, terms, often, pairs), found in zip(known.items, best):
                    rest = rest_bounds(top[terms], often, joint[pairs])
                    needed = int(np.count_nonzero(rest[:-1] >= found.least))
                    if not needed:
                        continue
                    for t, times in zip(terms[:needed], often):
                        score[places[starts[t]:starts[t + 1]]] += impacts[starts[t]:starts[t + 1]] * times
                    left = np.flatnonzero(score)
                    for i in range(needed, len(terms)):
                        left_out = score[left] + rest[i] < found.least
                        score[left[left_out]] = 0
                        left = left[~left_out]
                        a, b = starts[terms[i]], starts[terms[i] + 1]
                        if a < b and len(left):
                            at = np.minimum(np.searchsorted(places[a:b], left), b - a - 1)
                            score[left] += np.where(places[a:b][at] == left, impacts[a:b][at] * often[i], 0)
                    good = left[score[left] >= found.least]
                    if len(good):
                        found.add(ids[good], score[good])
                    score[left] = 0
        items = np.repeat([x[0] for x in known.items], [len(x.ids) for x in best]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(items), *(pa.array(np.concatenate([getattr(x, c) for x in best])) for c in ("ids", "scores"))],
            names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): for every item its k highest-scoring documents with a score above 0.

    Equal scores rank by doc_id.  Texts that are null or have no term match
    nothing.  Documents without doc_id count in the statistics but aren't
    returned; rows that repeat a doc_id are documents of their own.  Items
    without item_id are left out, and different texts under one item_id are
    searched for as one.  Other columns are ignored.
    """
    asked = items.filter("item_id is not null").select("item_id", "text").distinct()
    asked = stored(_counted(asked, "item_id"), "search-items")
    counted = stored(_counted(documents, "doc_id", asked.withColumnRenamed("terms", "cells")), "search-documents")
    count, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not count:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("df") + 1))).cast("long")
    terms = (asked.select("item_id", F.explode(F.arrays_zip("terms", "times")).alias("t"))
             .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.times").alias("often"))
             .join(holding, "term").select("item_id", "term", "often", weight.alias("weight")))
    terms = stored(terms, "search-terms")
    blocks = max(1, -(-terms.count() // BLOCK_TERMS))
    parts = []
    for number in range(blocks):
        rows = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        if rows:
            block = QueryBlock.of(rows)
            index = stored(_index(counted.filter("doc_id is not null"), block, count, length), "search-index")
            parts.append(_search(index, block, k))
    if not parts:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
