"""Secret scanning with a ledger of what was scanned before.

Every version of every file is addressed by the digest of its content.  The
ledger records which rule versions a content was scanned with and what they
found.  A run scans only pairs of content and rule version that the ledger
lacks, once per content however many paths hold it, and joins the findings
back to all paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.llm.spans import found, listed, located, of_kind, only
from zonescore.llm.store import stored

#: Rule: version, pattern, least length of the secret, the group that holds the secret.  Order is the order of kinds.
RULES = {
    "assign": (1, r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
    "access": (1, r"(AKIA[A-Z0-9]+)", 20),
    "hex": (1, r"([0-9a-f]{24,})", 24),
    "key_block": (1, r"(-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----)", 1),
    "web_token": (1, r"(eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+)", 1),
    "service_token": (1, r"((?:gh[opsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{16,}+)", 1),
}
BASE = ("assign", "access", "hex")
#: What a text must contain for a rule to find anything; only a shortcut.
HINTS = {"access": "AKIA", "key_block": "-----BEGIN ", "web_token": "eyJ"}
LEDGER = "blob string, rule string, version int, spans array<struct<rank:int,from:int,to:int,kind:string>>"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _findings(rule: str, rank: int, text: Column) -> Column:
    _, pattern, least = RULES[rule]
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], pattern, 1)) >= least
    return of_kind(rule, rank, F.filter(located(text, pattern, F.col(f"_{rule}")), long_enough))


def scan(paths: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows: one per content and rule version that ``ledger`` lacks.

    ``paths`` has doc_id (the version of a path) and text; a null text is the
    empty content.  A content is fetched through its smallest doc_id, or by its
    digest if only rows without doc_id hold it.
    """
    blobs = (paths.select("doc_id", blob_id(F.col("text")).alias("blob")).groupBy("blob")
             .agg(F.min("doc_id").alias("doc_id")))
    if ledger is None:
        todo = blobs.withColumn("done", F.array().cast("array<string>"))
    else:
        known = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("done"))
        todo = (blobs.join(known, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
                .filter(F.size(F.array_except(F.array(*[F.lit(f"{r}@{v[0]}") for r, v in RULES.items()]), "done")) > 0))
    text = F.coalesce("text", F.lit(""))
    rows = (paths.select("doc_id", text.alias("text")).join(todo, "doc_id")
            .filter(blob_id(F.col("text")) == F.col("blob")).select("blob", "done", "text"))
    nameless = (paths.filter("doc_id is null").select(blob_id(F.col("text")).alias("blob"), text.alias("text"))
                .dropDuplicates(["blob"]))
    rows = rows.unionByName(nameless.join(todo.filter("doc_id is null").select("blob", "done"), "blob"))
    unseen = {r: ~F.array_contains("done", f"{r}@{v[0]}") for r, v in RULES.items()}
    hint = lambda r: F.col("text").contains(HINTS[r]) if r in HINTS else F.lit(True)
    rows = rows.withColumns({f"_{r}": found(F.col("text"), RULES[r][1], unseen[r] & hint(r)) for r in RULES})
    results = F.array(*[F.when(unseen[r], F.struct(F.lit(r).alias("rule"), F.lit(v[0]).alias("version"),
                                                   _findings(r, i, F.col("text")).alias("spans")))
                        for i, (r, v) in enumerate(RULES.items())])
    rows = rows.select("blob", results.alias("results")).dropDuplicates(["blob"])
    return rows.select("blob", F.explode("results").alias("x")).filter("x is not null").select("blob", "x.*")


def findings(paths: DataFrame, ledger: DataFrame) -> DataFrame:
    """(doc_id, base, added) for every path, from the ledger's current rule versions.

    Spans are (rank, from, to, kind); places count code points of the whole
    match, the end is exclusive, and spans are ordered by place, then rule.
    ``base`` has the spans of assignments, access keys and long hex strings.
    """
    current = F.array(*[F.lit(f"{r}@{v[0]}") for r, v in RULES.items()])
    hits = (ledger.filter((F.size("spans") > 0) & F.array_contains(current, F.concat_ws("@", "rule", "version")))
            .select("blob", F.explode("spans").alias("s")).groupBy("blob")
            .agg(F.array_sort(F.collect_set(F.struct(F.col("s.from").alias("from"), F.col("s.rank").alias("rank"),
                                                     F.col("s.to").alias("to"), F.col("s.kind").alias("kind"))))
                 .alias("spans")))
    every = F.coalesce("spans", F.array().cast("array<struct<from:int,rank:int,to:int,kind:string>>"))
    return (paths.select("doc_id", blob_id(F.col("text")).alias("blob")).join(hits, "blob", "left")
            .select("doc_id", F.filter(every, lambda s: s["kind"].isin(*BASE)).alias("base"),
                    F.filter(every, lambda s: ~s["kind"].isin(*BASE)).alias("added")))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans and the list of all spans, per document."""
    ledger = stored(scan(documents), "secret-ledger")
    spans = findings(documents, ledger)
    counts = [F.size(only("base", k)).cast("long").alias(f"n_{k}") for k in BASE]
    return spans.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
