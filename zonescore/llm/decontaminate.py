"""Find benchmark items inside documents by MinHash containment search.

An item is short and a document may be long, so their similarity is tiny even
when the document holds the whole item; what counts is containment, the share
of the item's word n-grams found in the document.  An item is represented by its
smallest n-gram hashes, one more than it may lack, and the largest such hash of
all items is a ceiling: a document needs to offer only its hashes up to it.  A shared hash makes a
candidate, which is then verified by exact containment of the whole item.

Documents are read once.  A bitmap of fixed size marks the hashes of all
items, so nearly all n-grams of clean text stop inside the scanning task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.llm.store import stored
from zonescore.llm.words import shingles, with_words

BITMAP_BITS = 24  # 2 MB, whatever the number of items


def _item_table(benchmark: DataFrame, words: int, percent: int) -> DataFrame:
    """(item_id, n, cells, signature, part) per item with text; cells in hash order."""
    cells = benchmark.select("item_id", "text").mapInArrow(
        with_words({"cells": pa.list_(pa.int64())}, lambda w: (shingles(w, words).view(np.int64),)),
        "item_id long, cells array<long>")
    n = F.size("cells")
    signature = F.slice("cells", 1, (n - F.ceil(n * percent / 100) + 1).cast("int"))
    return cells.filter(n > 0).select("item_id", n.alias("n"), "cells", signature.alias("signature"),
                                      F.floor(F.log2(n)).cast("int").alias("part"))


def hash_bitmap(items: DataFrame) -> np.ndarray:
    """One bit per hash prefix that occurs in an item; its size does not depend on the items."""
    place = F.shiftrightunsigned("cell", 64 - BITMAP_BITS)
    bits = (items.select(F.explode("cells").alias("cell")).select(place.alias("p")).groupBy(F.shiftright("p", 5).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(p & 31))")).alias("bits")).toPandas())
    table = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    table[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def find_items(documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) for every item of which a document holds at least ``percent`` of the n-grams.

    Text is lower-cased (A-Z) and split at ASCII white space; an item with
    fewer than ``words`` words is one n-gram.  Items and documents without
    words match nothing, nor do rows without their id.  Pairs are distinct,
    also where ids repeat; of repeated ids the fullest match is reported.
    """
    items = stored(_item_table(benchmark.filter("item_id is not null"), words, percent), "benchmark-items")
    known = documents.sparkSession.sparkContext.broadcast(np.packbits(hash_bitmap(items)))

    def seen(hashes: np.ndarray) -> tuple:
        bits = known.value
        cells = shingles(hashes, words)
        at = cells >> np.uint64(64 - BITMAP_BITS)
        hit = bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
        return (cells[hit.astype(bool)].view(np.int64),)

    found = (documents.filter("doc_id is not null").select("doc_id", "text")
             .mapInArrow(with_words({"cells": pa.list_(pa.int64())}, seen), "doc_id long, cells array<long>")
             .filter(F.size("cells") > 0))
    found = stored(found, "benchmark-hits")
    # Hashes are compared as unsigned numbers, by flipping the sign bit.
    unsigned = lambda c: F.col(c).bitwiseXOR(F.lit(-2**63))
    minima = items.select("part", "item_id", F.explode("signature").alias("cell"))
    ceiling = minima.agg(F.max(unsigned("cell"))).first()[0]
    offered = (found.select("doc_id", F.col("cells").alias("held"), F.explode("cells").alias("cell"))
               .filter(unsigned("cell") <= F.lit(ceiling)))
    candidates = offered.join(minima.drop("part"), "cell").drop("cell")
    share = F.size(F.array_intersect("held", "cells")) / F.col("n")
    return (candidates.join(items.select("item_id", "n", "cells"), "item_id")
            .select("doc_id", "item_id", share.alias("containment"))
            .filter(F.col("containment") * 100 >= percent)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def contamination(documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, contaminated, the items it holds in id order, and the largest containment."""
    found = (find_items(documents, benchmark, words, percent).groupBy("doc_id")
             .agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"), F.max("containment").alias("containment")))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"))


def without_items(documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that hold no benchmark item; rows without doc_id stay."""
    bad = find_items(documents, benchmark, words, percent).select("doc_id").distinct()
    return documents.join(bad, "doc_id", "left_anti")
