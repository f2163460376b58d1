"""Exact deduplication of a new load against stored, immutable snapshots.

A snapshot holds one row per distinct text digest, dealt into buckets by
digest, and for every bucket a static binary-fuse filter: three 16-bit table
cells whose XOR gives a key's fingerprint, about 18 bits a key.  A new load is
first grouped by digest on its own, so copies within it cost one row.  The
filters then screen the distinct digests, bucket by bucket; only positives are
joined with the snapshot's rows, and there the texts themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.llm.decontaminate import BITMAP_BITS, hash_bitmap
from zonescore.llm.store import stored
from zonescore.llm.words import mixed

BUCKET_KEYS = 20_000


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """The three table cells of every key, in consecutive segments."""
    h = mixed(keys + np.uint64(seed * 2 + 1) * np.uint64(0x9E3779B97F4A7C15))
    start = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    low = [((h >> np.uint64(s)) & np.uint64(segment - 1)).astype(np.int64) for s in (0, 11, 22)]
    return np.stack([(start + i) * segment + x for i, x in enumerate(low)])


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(48)).astype(np.uint16)


def fuse_filter(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """(seed, segment length, segments, cells) of a filter that holds all ``keys``.

    Keys that are alone in some cell are taken out, all at once, until none is
    left; filling the cells in reverse order then satisfies every key.
    """
    keys = np.unique(keys)
    segment = 1 << min(11, max(3, int(np.log(max(2, len(keys))) / np.log(3.33) + 2.25)))
    for seed in range(200):
        segments = int(len(keys) * (1.25 + 0.05 * seed) / segment) + 1
        at = _places(keys, seed, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(at.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in at:
            np.add.at(owner, row, np.arange(len(keys)))
        left = np.ones(len(keys), bool)
        taken: list[tuple[np.ndarray, np.ndarray]] = []
        alone = np.flatnonzero(count == 1)
        while len(alone):
            who, first = np.unique(owner[alone], return_index=True)
            taken.append((who, alone[first]))
            left[who] = False
            touched = at[:, who].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(owner, touched, np.tile(who, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if not left.any():
            cells, prints = np.zeros(size, np.uint16), _prints(keys)
            for who, cell in reversed(taken):
                cells[cell] = 0
                cells[cell] = prints[who] ^ cells[at[0, who]] ^ cells[at[1, who]] ^ cells[at[2, who]]
            return seed, segment, segments, cells
    raise RuntimeError("no seed gives a filter for these keys")


def fuse_contains(keys: np.ndarray, seed: int, segment: int, segments: int, cells: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; true for every key it holds."""
    at = _places(keys, seed, segment, segments)
    return cells[at[0]] ^ cells[at[1]] ^ cells[at[2]] == _prints(keys)


def _grouped(documents: DataFrame) -> DataFrame:
    """One row per distinct text of a load: key, digest, last id, number of rows."""
    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", F.sha2(text, 256).alias("digest"))
            .groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies"))
            .withColumn("key", F.xxhash64("digest")))


def snapshot(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store a load as an immutable snapshot: its distinct digests and their filters, both by bucket."""
    rows = stored(_grouped(documents), "snapshot-rows")
    buckets = max(1, -(-rows.count() // BUCKET_KEYS))
    rows = rows.withColumn("bucket", F.pmod("key", F.lit(buckets)))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        seed, segment, segments, cells = fuse_filter(group["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": [group["bucket"].iloc[0]], "seed": [seed], "segment": [segment],
                             "segments": [segments], "cells": [cells.tobytes()]})

    filters = rows.select("bucket", "key").groupBy("bucket").applyInPandas(
        build, "bucket long, seed long, segment long, segments long, cells binary")
    return rows, stored(filters, "snapshot-filters")


def _screened(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """The incoming distinct digests that the snapshot's filters let through."""
    buckets = filters.count()
    if not buckets:
        return incoming.limit(0).select("digest")
    # A load larger than the snapshot meets each filter in several tasks.
    parts = max(1, -(-incoming.count() // (buckets * BUCKET_KEYS)))

    def probe(new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(new):
            return new[["digest"]].iloc[:0]
        f = held.iloc[0]
        hit = fuse_contains(new["key"].to_numpy().view(np.uint64), int(f["seed"]), int(f["segment"]),
                            int(f["segments"]), np.frombuffer(f["cells"], np.uint16))
        return new.loc[hit, ["digest"]]

    new = incoming.select("digest", "key", F.pmod("key", F.lit(buckets)).alias("bucket"),
                          F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
    held = filters.withColumn("part", F.explode(F.sequence(*[F.lit(x).cast("long") for x in (0, parts - 1)])))
    return (new.groupBy("bucket", "part").cogroup(held.groupBy("bucket", "part"))
            .applyInPandas(probe, "digest string"))


def by_age(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored, new): the lower half of the range of ids, and the rows after it or without an id."""
    least, most = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    old = F.coalesce(F.col("doc_id") <= F.lit(0 if least is None else (least + most) // 2), F.lit(False))
    return documents.filter(old), documents.filter(~old)


def deduplicate(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups of equal texts over a stored load ``old`` and a new load ``new``.

    Returns one row per input row of either load: doc_id, keep_id (the largest
    doc_id with that text, which stays), group_size, kept and text_sha256.  A
    null text counts as empty.  Rows without doc_id are kept only if no row
    with an id has the same text; several rows that repeat the kept doc_id are
    all kept.  Other columns are ignored.
    """
    rows, filters = snapshot(old)
    incoming = stored(_grouped(new), "incoming-rows")
    held = rows.select("digest", F.col("last_id").alias("old_id"), F.col("copies").alias("old_copies"))
    pairs = stored(_screened(incoming, filters).join(held, "digest").join(incoming.drop("key"), "digest"), "dedup-pairs")

    # Equal digests are taken as equal texts only after the texts were compared.
    text = F.coalesce("text", F.lit("")).alias("text")
    wanted = pairs.select(F.col("last_id").alias("doc_id"), "digest").unionByName(
        pairs.select(F.col("old_id").alias("doc_id"), "digest"))
    # A bitmap of fixed size keeps nearly all other texts out of the shuffle.
    marked = hash_bitmap(wanted.select(F.array(F.xxhash64("doc_id")).alias("cells")))
    known = old.sparkSession.sparkContext.broadcast(np.packbits(marked))

    @F.pandas_udf("boolean")
    def may_be_wanted(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
        bit = known.value[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
        return pd.Series(bit.astype(bool))

    texts = (old.select("doc_id", text).unionByName(new.select("doc_id", text))
             .filter(may_be_wanted(F.xxhash64("doc_id"))).join(wanted, "doc_id")
             .filter(F.sha2("text", 256) == F.col("digest")))
    differ = (texts.groupBy("digest").agg(F.min("text").alias("x"), F.max("text").alias("y"))
              .filter("x != y").select("digest"))
    if not differ.isEmpty():
        raise ValueError("two different texts share a SHA-256 digest")

    # Both loads have their own groups; only those of the pairs become one.
    joined = pairs.select("digest", F.greatest("last_id", "old_id").alias("both_id"),
                          (F.col("copies") + F.col("old_copies")).alias("both_copies"))
    groups = (rows.join(joined, "digest", "left").unionByName(incoming.join(joined, "digest", "left_anti"), allowMissingColumns=True)
              .select("digest", F.coalesce("both_id", "last_id").alias("keep_id"),
                      F.coalesce("both_copies", "copies").alias("group_size")))
    every = (old.select("doc_id", F.sha2(text, 256).alias("digest"))
             .unionByName(new.select("doc_id", F.sha2(text, 256).alias("digest"))))
    return every.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
