"""Delete later copies of passages that repeat across or within documents.

A text is cut into words; white space stays with the word before it, so kept
words join to the exact original.  Every run of ``RUN_WORDS`` words can become
a fingerprint.  Of every ``CHOSEN_FROM`` neighbouring runs, the one whose first
word has the smallest hash does (winnowing), so equal passages choose the same
runs whatever surrounds them; so do the first and the last run of a text.  A
chosen run that stands earlier in the corpus is deleted; that one earlier place
proves the repeat, so the parts of a passage may have first stood in different
documents.

Matches are then extended both ways, word by word, for as long as the text
around the earlier place is the same.  Inside a passage the chosen runs already
overlap, so only its outermost runs are followed.  They go on for less than
``CHOSEN_FROM`` words: a longer common stretch would have chosen another run.

Every repeated passage of ``RUN_WORDS + CHOSEN_FROM - 1`` words is thus found.
Shorter ones, down to ``RUN_WORDS`` words, are found if one of their runs is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescore.session import ensure_checkpoint_dir

RUN_WORDS = 25
CHOSEN_FROM = 8
#: Low bits of a run's rank that hold its place; the others come from the hash.
_PLACE_BITS = 31


def pieces(text: Column) -> Column:
    """Words with the white space after them; joined, they give the text again."""
    return F.split(text, r"(?<=\s)(?=\S)", -1)


def _words(text: Column) -> Column:
    """The same words without white space, at the same places."""
    return F.split(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), r"\s+", -1)


def _fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, print, at): hashes of the chosen runs of words, and the place of their first word."""
    texts = documents.filter("doc_id is not null and text is not null")
    words = texts.select("doc_id", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    starts = F.slice("words", 1, F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(0)))
    ranks = F.transform(starts, lambda w, i: F.shiftleft(w, _PLACE_BITS).bitwiseOR(i.cast("long")))
    # One row per window of neighbouring runs, and one each before and after them for the text's first and last run.
    # Rows let Spark compile the work per window, which it doesn't inside array functions.  A plain explode would add
    # a filter that computes all of the above once more.
    n, i = F.size("ranks"), F.col("i")
    last = F.greatest(n - CHOSEN_FROM, F.lit(0))
    windows = (words.select("doc_id", "words", ranks.alias("ranks")).select("doc_id", "words", "ranks", F.explode_outer(
        F.when(n > 0, F.sequence(F.lit(-1), last + F.least(n - 1, F.lit(1))))).alias("i")))
    lowest = F.least(*(F.get("ranks", i + k) for k in range(CHOSEN_FROM)))
    # A window chooses another run than the one before if its lowest has just come in, or the one before's has just left.
    chosen = (((i == 0) | (lowest == F.get("ranks", i + CHOSEN_FROM - 1)) | (lowest > F.get("ranks", i - 1)))
              & ~lowest.isin(F.get("ranks", F.lit(0)), F.get("ranks", n - 1)))
    place = lowest.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")
    return (windows.filter((i < 0) | (i > last) | chosen)
            .withColumn("at", F.when(i < 0, 0).when(i > last, n - 1).otherwise(place))
            .select("doc_id", F.xxhash64(F.slice("words", F.col("at") + 1, RUN_WORDS)).alias("print"), "at"))


def _surroundings(documents: DataFrame, places: DataFrame) -> DataFrame:
    """(text_id, place, left, near): the words before (``left``) or after each place, nearest first."""
    near = CHOSEN_FROM - 1
    wanted = places.groupBy("text_id").agg(F.collect_set(F.struct("place", "left")).alias("places"))
    texts = documents.filter("doc_id is not null").select("doc_id", "text")
    words = texts.join(wanted, F.col("doc_id") == F.col("text_id")).select("text_id", "places", _words(F.col("text")).alias("words"))
    before = lambda at: F.reverse(F.slice("words", F.greatest(at - near, F.lit(0)) + 1, F.least(at, F.lit(near))))
    # A plain explode would add a filter that computes all of this once more.
    return words.select("text_id", F.explode_outer(F.transform("places", lambda x: F.struct(
        x["place"].alias("place"), x["left"].alias("left"),
        F.when(x["left"], before(x["place"])).otherwise(F.slice("words", x["place"] + 1, near)).alias("near")))).alias("x")) \
        .filter("x is not null").select("text_id", "x.*")


def _in_common(a: str, b: str) -> Column:
    """How many words two lists share before they differ."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def _extended(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs (doc_id, from, to) with each end moved on while the words agree with those around the earlier place.

    ``open`` and ``close`` are the earlier places (doc_id, at) of the two ends.
    """
    side = lambda left, at, first: [F.struct(F.lit(left).alias("left"), F.lit(own).alias("own"), i.alias("text_id"), x.alias("place"))
                                    for own, i, x in ((True, F.col("doc_id"), F.col(at)),
                                                      (False, F.col(f"{first}.doc_id"), F.col(f"{first}.at")))]
    ends = (runs.select("doc_id", "from", "to", F.explode(F.array(*side(True, "from", "open"), *side(False, "to", "close"))).alias("x"))
            .select("doc_id", "from", "to", "x.*").checkpoint())
    near = lambda left, own: F.when((F.col("left") == left) & (F.col("own") == own), F.col("near"))
    met = (ends.join(_surroundings(documents, ends), ["text_id", "place", "left"]).groupBy("doc_id", "from", "to")
           .agg(F.max(near(True, True)).alias("before"), F.max(near(True, False)).alias("first_before"),
                F.max(near(False, True)).alias("after"), F.max(near(False, False)).alias("first_after"),
                F.count(near(True, False)).alias("n_before"), F.count(near(False, False)).alias("n_after")))
    # Where several texts share the earlier place's id, it is open which one holds it.
    more = lambda a, b, n: F.when(F.col(n) == 1, _in_common(a, b)).otherwise(0)
    return met.select("doc_id", (F.col("from") - more("before", "first_before", "n_before")).alias("from"),
                      (F.col("to") + more("after", "first_after", "n_after")).alias("to"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs): in each document, the runs [from, to) of words that stand earlier in the corpus.

    Earlier means a smaller doc_id, or the same one and an earlier place, so
    the first copy of every word of a passage stays.  Runs are in order and apart.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    of_print = Window.partitionBy("print").orderBy("doc_id", "at")
    later = (_fingerprints(documents).withColumns({"first_id": F.first("doc_id").over(of_print), "first_at": F.first("at").over(of_print)})
             .filter("doc_id != first_id or at != first_at").drop("print"))
    in_text = Window.partitionBy("doc_id").orderBy("at")
    last, following = F.lag("at").over(in_text), F.lead("at").over(in_text)
    outer = (later.withColumns({"opens": F.coalesce(last + RUN_WORDS < F.col("at"), F.lit(True)),
                                "closes": F.coalesce(following > F.col("at") + RUN_WORDS, F.lit(True))}).filter("opens or closes"))
    end = F.struct((F.col("at") + RUN_WORDS).alias("to"), F.struct(
        F.col("first_id").alias("doc_id"), (F.col("first_at") + RUN_WORDS).alias("at")).alias("close"))
    runs = (outer.withColumn("end", F.when(F.col("closes"), end).otherwise(F.lead(end).over(in_text))).filter("opens")
            .select("doc_id", F.col("at").alias("from"), F.struct(F.col("first_id").alias("doc_id"), F.col("first_at").alias("at")).alias("open"), "end.*"))
    listed = _extended(documents, runs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("runs"))
    # Extended runs may meet; each then opens where none before it reaches, and closes where the next one opens.
    opens = F.filter("runs", lambda x, i: (i == 0) | (F.get("runs", F.greatest(i - 1, F.lit(0)))["to"] < x["from"]))
    closes = F.filter("runs", lambda x, i: F.coalesce(F.get("runs", i + 1)["from"] > x["to"], F.lit(True)))
    return listed.select("doc_id", F.zip_with(opens, closes, lambda a, b: F.struct(
        a["from"].alias("from"), b["to"].alias("to"))).alias("runs"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without later copies of repeated passages.

    ``text`` loses the deleted words; ``removed`` lists them as runs
    [from, to) of words, and ``n_removed`` counts their characters.  Passages
    under 25 words stay.  Null texts stay null.  Rows whose doc_id is null or
    repeats stay as they are, since places in a text are told apart by doc_id.
    Input columns named like the added ones are replaced.
    """
    ambiguous = documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    runs = repeated_runs(documents).withColumnRenamed("runs", "removed").join(ambiguous, "doc_id", "left_anti")
    none = F.array().cast("array<struct<from:int,to:int>>")
    texts = documents.drop("removed", "n_removed")
    # Texts with an id are shuffled once, for this join and for the words around matches.
    joined = (texts.filter("doc_id is not null").join(runs, "doc_id", "left")
              .unionByName(texts.filter("doc_id is null"), allowMissingColumns=True)
              .withColumn("_pieces", F.when(F.col("removed").isNotNull(), pieces(F.col("text")))))
    # What stays lies between the end of one run and the start of the next.
    begins = F.concat(F.array(F.lit(0)), F.col("removed.to"))
    ends = F.concat(F.col("removed.from"), F.array(F.size("_pieces")))
    kept = F.array_join(F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(
        "_pieces", a + 1, F.greatest(b - a, F.lit(0))))), "")
    left = F.when(F.col("removed").isNotNull(), kept).otherwise(F.col("text"))
    return (joined.withColumn("_left", left)
            .withColumn("n_removed", F.coalesce(F.length("text") - F.length("_left"), F.lit(0)))
            .withColumns({"text": F.col("_left"), "removed": F.coalesce("removed", none)}).drop("_left", "_pieces"))
