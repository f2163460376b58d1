"""Mix sources to target weights without sorting documents.

Every document has a uniform hash.  To take a budget of words from a source,
the documents below a hash threshold are taken.  The threshold comes from
histograms: word counts summed by source and leading hash bits show in which
bucket the budget runs out, and only that bucket is split further by its next
bits.  After the last bits, the few words left are taken from the documents at
the threshold itself, so a source meets its target to within a few words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescore.llm.store import stored
from zonescore.operators.relational import global_row_number

BITS = 12
LEVELS = 4
WORD = r"[^\x20\x09-\x0D]+"


def sized(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in the text (null: 0), and ``place``, the document's hash of 48 bits."""
    return documents.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "place": F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS * LEVELS)})


def source_targets(rows: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """(source, source_size, target): sources share ``share`` times all words by weight.

    Sources, ordered by code point with null last, take ``weights`` in turn.
    No target exceeds ``most`` times its source's size; what is over goes to
    the other sources by weight, until none is above.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    name = F.coalesce("source", F.lit(""))
    ordered = totals.withColumns({"_last": F.col("source").isNull().cast("int"), "_name": name})
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        F.pmod(F.col("_n") - 1, F.lit(len(weights))).cast("int") + 1)
    numbered = global_row_number(ordered, [F.col("_last"), F.col("_name")],
                                 [(F.col("_last"), False), (F.substring("_name", 1, 8), False)], "_n")
    sources = stored(numbered.select("source", "source_size", turn.alias("weight")), "mix-sources")
    top = F.col("source_size") * F.lit(float(most))
    level, before = 0.0, None
    while level != before:
        before = level
        above = F.col("weight") * level > top
        x = sources.agg(F.sum("source_size") * F.lit(share) - F.coalesce(F.sum(F.when(above, top)), F.lit(0.0)),
                        F.sum(F.when(~above, F.col("weight")))).first()
        if not x[1]:
            break
        level = max(level, x[0] / x[1])
    return sources.select("source", "source_size", F.least(F.col("weight") * level, top).alias("target"))


def thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """For every source: whole passes over it, and the hash below which documents are taken once more.

    Adds ``passes``, ``cut`` and ``part``: documents whose hash equals ``cut``
    give that part of their words.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("passes", passes)
                  .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
                  .withColumn("cut", F.lit(0).cast("long")), "mix-plan")
    cells = rows.select(F.col("source").alias("_source"), "size", "place")
    for level in range(1, LEVELS + 1):
        rest = BITS * (LEVELS - level)
        bucket = F.shiftright("place", rest)
        inside = cells.groupBy("_source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        if level > 1:  # only the bucket in which the budget ran out
            inside = (cells.groupBy("_source", F.shiftright("place", rest + BITS).alias("_in"), bucket.alias("bucket"))
                      .agg(F.sum("size").alias("words")))
        match = F.col("_source").eqNullSafe(F.col("source"))
        if level > 1:
            match &= F.col("_in") == F.col("cut")
        order = Window.partitionBy("source").orderBy("bucket")
        found = (plan.drop("words").join(inside, match).withColumn("until", F.sum("words").over(order))
                 .filter(F.col("until") > F.col("budget"))
                 .groupBy("source").agg(F.min(F.struct("bucket", "until", "words")).alias("x"))
                 .select(F.col("source").alias("_source"), "x.*"))
        here = F.col("_source").eqNullSafe(F.col("source")) & F.col("bucket").isNotNull()
        plan = stored(plan.drop("words").join(found, F.col("_source").eqNullSafe(F.col("source")), "left").select(
            "source", "source_size", "target", "passes",
            F.when(here, F.col("budget") - F.col("until") + F.col("words")).otherwise(F.col("budget")).alias("budget"),
            F.when(here, F.col("bucket")).otherwise(F.shiftleft("cut", BITS)).alias("cut"),
            F.when(here, F.col("words")).otherwise(0).alias("words")), "mix-plan")
    return plan.select("source", "source_size", "target", "passes", "cut",
                       F.when(F.col("words") > 0, F.col("budget") / F.col("words")).otherwise(0.0).alias("part"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Add size, source_size, target and taken to every document.

    ``taken`` counts the words that the mix takes from a document, repeats
    included; it is 0 for a document left out and at most ``most`` times its
    size.  The choice depends on doc_id alone, so reruns agree; rows that
    repeat a doc_id share its fate, and a null source is a source of its own.
    Input columns named like the added ones are replaced.
    """
    added = ["size", "place", "source_size", "target", "taken"]
    rows = sized(documents.drop(*added))
    cells = stored(rows.select("source", "size", "place"), "mix-cells")
    plan = thresholds(cells, source_targets(cells, weights, share, most)).withColumnRenamed("source", "_source")
    once = (F.when(F.col("place") < F.col("cut"), F.col("size"))
            .when(F.col("place") == F.col("cut"), F.round(F.col("size") * F.col("part"))).otherwise(0))
    taken = (F.col("size") * F.col("passes") + once).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("taken", taken)
            .drop("_source", "place", "passes", "cut", "part"))
