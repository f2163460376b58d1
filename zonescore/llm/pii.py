"""Find personal data: fixed formats, plus candidates that boosted trees accept.

Fixed rules find e-mail addresses, IP addresses, payment cards (Luhn check)
and international phone numbers.  Loose generators then propose further
spans, which may overlap each other and the fixed ones.  Gradient-boosted
trees judge each candidate by its format and what touches it.  They learn from
the candidates themselves: positive examples are confirmed by a fixed rule, by
the checksum of an IBAN, or by a clear cue before a number, such as "phone".
The trees see neither checksum nor cue, so they also accept the same formats
without them.  A threshold calibrated on held-out candidates outside the fixed
formats selects what is redacted in addition; spans of the fixed rules always stay.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.llm.spans import found, listed, located, of_kind, only
from zonescore.llm.store import stored

_LOCAL = "[A-Za-z0-9._%+-]"
#: Fixed formats: kind, pattern, and what a text must contain to have any.
FORMATS = {
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12,}+", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
#: Loose generators of candidates.
GENERATORS = {
    "contact": r"[^\s@]{1,64}+@[^\s@]{2,255}+",
    "number": r"[+(]?[0-9][0-9() ./-]{5,30}[0-9]",
    "account": r"\b[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+",
}
CONTEXT = 24
CUE = r"(?i)\b(phone|telephone|telefon|tel|call|fax|mobile|ssn|passport)[^A-Za-z0-9]{0,4}$"
#: A candidate without proof is no negative example if this share of those written alike has proof.
PROVEN_SHARE = 0.1
FEATURES = ["length", "digits", "letters", "spaces", "marks", "dots", "at", "plus", "glued", "runs_on"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0),
        lambda acc, i: acc + F.when(
            (F.length(digits) - i) % 2 == 1,
            (lambda d: 2 * d - F.when(d > 4, 9).otherwise(0))(F.substring(digits, i, F.lit(1)).cast("int")))
        .otherwise(F.substring(digits, i, F.lit(1)).cast("int")))
    return total % 10 == 0


def _iban(value: Column) -> Column:
    """Whether the value has the form of an IBAN and passes its checksum."""
    moved = F.concat(F.substring(value, 5, 30), F.left(value, F.lit(4)))
    code = lambda i: F.ascii(F.substring(moved, i, F.lit(1)))
    rest = F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), lambda acc, i: F.when(
        code(i) >= 65, acc * 100 + code(i) - 55).otherwise(acc * 10 + code(i) - 48) % 97)
    return F.when(value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), rest == 1).otherwise(False)


def _cued(value: Column, before: Column) -> Column:
    """Whether a clear cue stands before a number."""
    return before.rlike(CUE) & ~value.rlike("[A-Za-z@]") & F.length(_digits(value)).between(7, 15)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = F.split(value, r"\.")
        return F.forall(part, lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3)
                        & (F.coalesce(F.left(F.ltrim(p, F.lit("0")), F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _only_valid(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _searched(documents: DataFrame, patterns: dict[str, tuple[str, str]], context: int) -> DataFrame:
    """Add an array column of located matches for every pattern."""
    text = F.coalesce("text", F.lit(""))
    values = {f"_{k}": found(text, p, text.contains(hint) if hint else None) for k, (p, hint) in patterns.items()}
    rows = documents.withColumns(values)
    return rows.withColumns({k: located(text, p, F.col(f"_{k}"), context) for k, (p, _) in patterns.items()})


def _features(candidates: DataFrame) -> DataFrame:
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    made = {
        "length": F.length(value).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "spaces": count(" "), "marks": count("[()/-]"), "dots": count(r"\."), "at": count("@"),
        "plus": value.startswith("+").cast("double"),
        "glued": before.rlike("[A-Za-z0-9]$").cast("double"), "runs_on": after.rlike("^[A-Za-z0-9]").cast("double")}
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates.withColumns(made))


def _train(scored: DataFrame, precision: float) -> tuple[Model, float] | None:
    """Trees and their threshold, from all candidates; None without both kinds of example.

    Candidates that only touch a base span are neither kind, nor are those
    without proof where many written alike have it.  Examples with equal
    features count as one of their joint weight, which keeps the fit small.
    """
    kind = [*FEATURES, "label", "held", "meets"]
    held = F.pmod(F.xxhash64("value", "before"), F.lit(4)) == 0
    alike = F.regexp_replace("value", "[0-9]", "9")
    seen = stored(scored.filter("not meets or label = 1").withColumns({"held": held, "alike": alike})
                   .groupBy(*kind, "alike").agg(F.count("*").alias("n")), "pii-examples")
    proven = (seen.groupBy("alike").agg((F.sum(F.col("label") * F.col("n")) / F.sum("n")).alias("share"))
              .filter(F.col("share") >= PROVEN_SHARE))
    chosen = seen.filter("label = 1").unionByName(seen.filter("label = 0").join(proven, "alike", "left_anti"))
    examples = stored(chosen.groupBy(*kind).agg(F.sum("n").cast("double").alias("weight")),
                      "pii-weights")
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    fit = examples.filter("not held")
    if fit.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, seed=7).fit(fit)
    p = F.round(vector_to_array("probability")[1], 2)
    steps = (model.transform(examples.filter("held and not meets")).groupBy(p.alias("p"))
             .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("p")).collect())
    right = every = 0.0
    threshold = 1.01
    for row in steps:  # at most 101 steps of probability
        right, every = right + row["right"], every + row["n"]
        if right >= precision * every:
            threshold = row["p"] - 0.005
    return model, max(0.5, threshold)


def find_personal_data(documents: DataFrame, precision: float = 0.99) -> DataFrame:
    """(doc_id, base, added): spans of fixed formats and of accepted candidates.

    A span is (rank, from, to, kind); places count code points and the end is
    exclusive.  ``base`` is ordered by kind, then place.  Added spans have kind
    ``other``, overlap no base span, and where accepted candidates overlap
    each other only the first of the longest stays.  The trees and their
    threshold come from all candidates.  A null text has no spans.
    Every input row gives one row; rows that repeat a doc_id share the added
    spans that both texts have room for.
    """
    kinds = list(FORMATS)
    rows = _searched(documents.select("doc_id", "text"), FORMATS, 0)
    rows = rows.withColumns({k: _only_valid(k) for k in kinds})
    rows = _searched(rows, {k: (p, "@" if k == "contact" else "") for k, p in GENERATORS.items()}, CONTEXT)
    base = F.concat(*[of_kind(k, i, F.col(k)) for i, k in enumerate(kinds)])
    rows = stored(rows.select("doc_id", base.alias("base"), F.concat(*GENERATORS).alias("proposed")), "pii-spans")

    meets = F.exists("base", lambda b: (b["from"] < F.col("c")["to"]) & (b["to"] > F.col("c")["from"]))
    same = F.exists("base", lambda b: (b["from"] <= F.col("c")["from"] + 1) & (b["to"] >= F.col("c")["to"] - 1))
    proof = same | _iban(F.col("c.value")) | _cued(F.col("c.value"), F.col("c.before"))
    candidates = (rows.select("doc_id", "base", F.explode("proposed").alias("c"))
                  .select("doc_id", meets.alias("meets"), proof.cast("double").alias("label"), F.col("c.*")))
    scored = _features(candidates)
    trained = _train(scored, precision)
    none = F.array().cast("array<struct<rank:int,from:int,to:int,kind:string>>")
    if trained is None:
        return rows.select("doc_id", "base", none.alias("added"))
    model, threshold = trained
    accepted = (model.transform(scored.filter("not meets"))
                .filter(vector_to_array("probability")[1] >= threshold)
                .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
                    F.lit(len(kinds)).alias("rank"), "from", "to", F.lit("other").alias("kind")))).alias("some")))
    apart = F.filter("some", lambda s: ~F.exists("some", lambda o: (o["from"] < s["to"]) & (o["to"] > s["from"]) & (
        (o["to"] - o["from"] > s["to"] - s["from"])
        | ((o["to"] - o["from"] == s["to"] - s["from"]) & (o["from"] < s["from"])))))
    return (rows.join(accepted, "doc_id", "left")
            .select("doc_id", "base", F.coalesce(apart, none).alias("added")))


def redact(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """The text with every span replaced by a mark; ``spans`` must be in order and apart."""
    keep = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda acc, s: F.struct(
        s["to"].alias("at"), F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["from"] - acc["at"]),
                                      F.lit(mark)).alias("out")))
    return F.concat(keep["out"], F.substring(text, keep["at"] + 1, F.length(text)))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans and the list of all spans, per document."""
    spans = find_personal_data(documents)
    counts = [F.size(only("base", k)).cast("long").alias(f"n_{k}") for k in FORMATS]
    return spans.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))


