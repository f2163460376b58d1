"""Documents whose word n-gram sets overlap almost wholly, as connected groups.

The join is a sparse matrix product: rows are documents, columns are n-grams,
and the product of two rows counts the n-grams they share.  Two documents link
when 100 * shared >= percent * (size of the union).  The product is never
formed in full; sizes alone rule most of it out:

1. *Row screen.*  Ordered by hash, linked rows must share at least a twentieth
   of their cells within their first (100 - percent + 5)% of cells.  Counting
   how many of those cells occur in another row too drops most documents after
   one pass, without any pair.
2. *Column blocks.*  For the rows left, columns are counted exactly and each
   row is ordered rarest first.  A linked pair must meet in the first
   n - ceil(percent * n / 100) + 1 cells of both rows, and the cells after the
   meeting point bound the overlap they can still reach.  Columns that one row
   alone holds cannot match and are never joined.
3. *Products.*  Each column first pairs its rows with one central row, not
   with each other, so a group of g near copies costs g products.  Only pairs
   that are still in different groups afterwards are multiplied as well, which
   makes the groups exact.

Rows with equal sets count once throughout.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.llm.store import stored
from zonescore.llm.words import shingles, with_words
from zonescore.operators.components import connected_components

SPARE = 20  # one cell in so many is asked to match beyond the first


def _least_overlap(n, percent: int):
    """Cells that a row of n shares with any row it links with; n a column or an array."""
    return (n * percent + 99) // 100 if not hasattr(n, "_jc") else F.floor((n * percent + 99) / 100)


def _screening_row(words: int, percent: int):
    def row(hashes: np.ndarray) -> tuple:
        cells = shingles(hashes, words)
        n = len(cells)
        first = n - _least_overlap(n, percent) + 1 + n // SPARE
        return n, hashlib.blake2b(cells.tobytes(), digest_size=16).digest(), cells[:first].view(np.int64)
    return row


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose rows overlap enough, from whole rows of shared columns."""
    left = rows.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("shared").alias("sa"))
    right = rows.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("shared").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .select("a", "b", "na", "nb", both.alias("both"))
            .filter(F.col("both") * 100 >= (F.col("na") + F.col("nb") - F.col("both")) * percent)
            .select("a", "b"))


def _may_link(percent: int):
    """Whether sizes and positions in a common column leave enough overlap for a link."""
    reach = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    return reach * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after joining those that ``links`` (a, b) connect.

    Groups join as a whole, so their components stand for them in the graph.
    """
    ends = [groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in ("a", "b")]
    pairs = links.join(ends[0], "a").join(ends[1], "b").select("group_a", "group_b").distinct()
    nodes = pairs.select(F.explode(F.array("group_a", "group_b")).alias("node"))
    whole = (connected_components(nodes, pairs, "node", "group_a", "group_b")
             .select(F.col("node").alias("component"), F.col("component").alias("whole")))
    return groups.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def ngram_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by n-gram overlap: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest doc_id reachable by links, the document's
    own id included.  Text is lower-cased (A-Z) and split at ASCII white space;
    a text with fewer than ``words`` words is one n-gram.  A null text or one
    without words has no n-gram and links with nothing.  Every input row gives
    one output row; rows that repeat a doc_id count as one document, and a row
    without doc_id gets a null group unless its set equals another row's.
    Other columns of the input are ignored.
    """
    spark = documents.sparkSession
    columns = {"n": pa.int64(), "digest": pa.binary(), "cells": pa.list_(pa.int64())}
    texts = documents.select("doc_id", "text")
    screened = stored(texts.mapInArrow(with_words(columns, _screening_row(words, percent)),
                                       "doc_id long, n long, digest binary, cells array<long>"), "ngram-screen")
    some = screened.filter("n > 0 and doc_id is not null")

    distinct = some.groupBy("digest").agg(F.min(F.struct("doc_id", "n", "cells")).alias("x")).select("x.*")
    cells = distinct.select(F.col("doc_id").alias("node"), "n", F.explode("cells").alias("cell"))
    repeated = cells.groupBy("cell").count().filter("count > 1").select("cell")
    least_partner = _least_overlap(F.col("n"), percent)
    nodes = (cells.join(repeated, "cell", "left_semi").groupBy("node", "n").count()
             .filter(F.col("count") >= 1 + F.floor(least_partner / SPARE)).select("node"))
    nodes = stored(nodes, "ngram-rows")

    def whole_row(hashes: np.ndarray) -> tuple:
        found = shingles(hashes, words)
        return len(found), found.view(np.int64)

    left = texts.join(nodes, F.col("doc_id") == F.col("node"), "left_semi")
    matrix = stored(left.mapInArrow(with_words({"n": pa.int64(), "cells": pa.list_(pa.int64())}, whole_row),
                                    "node long, n long, cells array<long>"), "ngram-matrix")
    cells = matrix.select("node", "n", F.explode("cells").alias("cell"))
    held = cells.groupBy("cell").agg(F.count("*").alias("held")).filter("held > 1")
    rows = (cells.join(held, "cell").groupBy("node", "n")
            .agg(F.sort_array(F.collect_list(F.struct("held", "cell"))).alias("by_rarity"))
            .filter(F.size("by_rarity") >= _least_overlap(F.col("n"), percent))
            .select("node", "n", F.col("by_rarity.cell").alias("shared")))
    rows = stored(rows, "ngram-shared")

    lone = F.col("n") - F.size("shared")
    first = (F.col("n") - _least_overlap(F.col("n"), percent) + 1 - lone).cast("int")
    meets = (rows.select("node", "n", lone.alias("lone"), F.posexplode(F.slice("shared", 1, first)).alias("i", "cell"))
             .select("cell", "node", "n", (F.col("lone") + F.col("i")).alias("at")))
    centre = (meets.groupBy("cell").agg(F.min(F.struct("at", "node", "n")).alias("c"), F.count("*").alias("m"))
              .filter("m > 1")
              .select("cell", F.col("c.node").alias("other"), F.col("c.n").alias("other_n"),
                      F.col("c.at").alias("other_at")))
    tried = stored(meets.join(centre, "cell").filter((F.col("node") != F.col("other")) & _may_link(percent))
                   .select(*_pair("node", "other")).distinct(), "ngram-tried")
    links = stored(_linked(tried, rows, percent), "ngram-links")
    groups = stored(connected_components(rows, links, "node", "a", "b"), "ngram-groups")

    # Members of a column that its central row's group has not absorbed meet all other groups there.
    placed = meets.join(groups, "node")
    centre_group = (centre.select("cell", F.col("other").alias("node")).join(groups, "node")
                    .select("cell", F.col("component").alias("main")))
    outside = (placed.join(centre_group, "cell").filter("component != main")
               .select("cell", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("at").alias("other_at"),
                       F.col("component").alias("other_component")))
    rest = (placed.join(outside, "cell").filter((F.col("component") != F.col("other_component")) & _may_link(percent))
            .select(*_pair("node", "other")).distinct().join(tried, ["a", "b"], "left_anti"))
    more = stored(_linked(rest, rows, percent), "ngram-more-links")
    if not more.isEmpty():
        groups = stored(_joined_groups(groups, more), "ngram-groups")

    same = (some.groupBy("digest").agg(F.min("doc_id").alias("node"))
            .join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component")))
    return (screened.drop("cells").join(same, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without later near copies: of each group, the smallest doc_id stays.

    Rows without doc_id stay, as they belong to no group.
    """
    groups = ngram_groups(documents, words, percent)
    later = groups.filter("component_id != doc_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti")
