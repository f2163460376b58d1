"""Judge URLs by rules and a block list, held as cascades of Bloom filters.

A cascade answers exactly whether a key is listed, for every key of a known
universe.  Its first filter holds the listed keys; the second holds the other
keys that the first lets through by mistake, the third the listed keys that
the second lets through, and so on until nobody is mistaken.  The first filter
without a key decides.  The filters take about 12 bits a listed key and travel
with the query, so judging a page needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.llm.store import stored

BITS_PER_KEY = 12
HASHES = 5
MOST_KEYS = 500_000  # under 1 MB of filter; longer lists are joined instead

#: Words in host names that put a host on the default block list.
BLOCKED_WORDS = ("casino", "bets", "adult", "pills", "spam", "ads")


def _places(key: Column, size: int, level: int) -> list[Column]:
    """The bits of a key in a filter of ``size`` 64-bit words."""
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(size * 64)) for i in range(HASHES)]


def _contains(key: Column, bits: Column, size: int, level: int) -> Column:
    """Whether a filter has all bits of a key."""
    result = F.lit(True)
    for at in _places(key, size, level):
        word = F.get(bits, F.shiftright(at, 6).cast("int"))
        result = result & (F.getbit(word, (at % 64).cast("int")) == 1)
    return result


def _filter_of(keys: DataFrame, size: int, level: int) -> Column:
    """The filter's words as a constant array."""
    places = F.array(*_places(F.col("key"), size, level))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    set_bits = keys.select(F.explode(places).alias("at")).select(F.shiftright("at", 6).alias("word"), bit.alias("bits"))
    words = {r["word"]: r["bits"] for r in set_bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).collect()}
    return F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(size))), ",").cast("array<long>")


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe`` (a DataFrame of key, listed)."""

    def __init__(self, universe: DataFrame):
        inside = universe.filter("listed").select("key")
        outside = universe.filter("not listed").select("key")
        self.levels: list[tuple[Column, int]] = []
        count = inside.count()
        while count:
            level, size = len(self.levels), max(1, -(-count * BITS_PER_KEY // 64))
            bits = _filter_of(inside, size, level)
            self.levels.append((bits, size))
            mistaken = stored(outside.filter(_contains(F.col("key"), bits, size, level)), "url-mistaken")
            inside, outside, count = mistaken, inside, mistaken.count()

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            bits, size = self.levels[level]
            answer = F.when(_contains(key, bits, size, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host (A-Z) and path; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*+(/[^?#]*+)?", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def rule_keys(host: Column, path: Column, lengths: Sequence[int], labels: int) -> Column:
    """Every rule that could fit: parent domains of up to ``labels`` labels with each path start of a length that rules use."""
    domains = F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in range(1, labels + 1)]))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.left(path, F.lit(n))) for n in lengths]),
                      lambda p: p.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], block_list: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` are (verdict, host, path start); a rule fits its host and all
    subdomains, and the longest fitting rule decides.  Other pages are blocked
    if their host is in ``block_list`` (a column ``host``), else allowed.
    Without a list, hosts with a word of ``BLOCKED_WORDS`` are blocked.  A null
    URL has an empty host and path and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = sorted({len(p) for _, _, p in rules})
    keys = rule_keys(F.col("host"), F.col("path"), lengths, max((h.count(".") + 1 for _, h, _ in rules), default=1))
    universe = stored(rows.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    fitting = {}
    for verdict in ("allow", "block"):
        listed = [h + p for v, h, p in rules if v == verdict]
        cascade = Cascade(universe.withColumn("listed", F.col("key").isin(listed)))
        fits = F.filter("_keys", cascade.lists)
        fitting[verdict] = F.aggregate(fits, F.lit(""), lambda a, k: F.when(F.length(k) > F.length(a), k).otherwise(a))

    hosts = stored(rows.select("host").distinct(), "url-hosts")
    if block_list is None:
        words = "|".join(BLOCKED_WORDS)
        hosts = hosts.withColumn("listed", F.col("host").rlike(rf"(^|[.-])({words})([.-]|$)"))
    else:
        named = block_list.select("host").distinct().withColumn("listed", F.lit(True))
        hosts = hosts.join(named, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    hosts = stored(hosts, "url-listed")
    if hosts.filter("listed").count() > MOST_KEYS:
        rows = rows.join(hosts, "host")
        listed = F.col("listed")
    else:
        listed = Cascade(hosts.withColumnRenamed("host", "key")).lists(F.col("host"))

    found = (rows.withColumn("_keys", keys).withColumn("_listed", listed)
             .withColumns({f"_{v}": c for v, c in fitting.items()}))
    allowed = F.length("_allow") > F.length("_block")
    rule = F.nullif(F.when(allowed, F.col("_allow")).otherwise(F.col("_block")), F.lit(""))
    return found.select("page_id", "host", "path", rule.alias("rule"),
                        F.when(rule.isNotNull(), F.when(allowed, "allow").otherwise("block"))
                        .otherwise(F.when(F.col("_listed"), "block").otherwise("allow")).alias("verdict"))
