"""URL verdicts from allow and block lists held in Bloom filter cascades.

A cascade holds a set of listed keys exactly for a known universe of keys: the
first Bloom filter holds the listed keys, the second holds the universe's keys
that the first wrongly accepts, the third the listed keys that the second
accepts, and so on until nothing is accepted wrongly.  A lookup asks the
filters in turn and needs no join.  The filters' size follows the length of the
list (about ``log2(universe / listed)`` bits a key), not the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.llm.work import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_BITS = 4096  # short lists get few wrong answers, and so few levels
ADDRESS = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a one-row frame holding its 64-bit words."""

    words: DataFrame
    n_bits: int
    n_hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [
            F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.n_bits))
            for i in range(self.n_hashes)
        ]

    def accepts(self, key: Column) -> Column:
        words, found = self.words.scalar(), F.lit(True)
        for at in self.positions(key):
            word = F.element_at(words, F.floor(at / 64).cast("int") + 1)
            found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
        return found


def build_level(keys: DataFrame, n_keys: int, error: float, seed: int) -> Level:
    """A Bloom filter over ``keys`` that accepts other keys with a probability
    of about ``error``."""
    n_bits = 64 * math.ceil(max(LEAST_BITS, -n_keys * math.log(error) / math.log(2) ** 2) / 64)
    shape = Level(keys, n_bits, max(1, round(-math.log2(error))), seed)
    at = F.explode(F.array(*shape.positions(F.col("key")))).alias("at")
    bits = keys.select(at).select(
        F.floor(F.col("at") / 64).alias("i"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("word")
    )
    empty = keys.sparkSession.range(n_bits // 64).select(F.col("id").alias("i"), F.lit(0).cast("long").alias("word"))
    words = (
        bits.unionByName(empty)
        .groupBy("i")
        .agg(F.bit_or("word").alias("word"))
        .agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
        .select(F.col("words.word").alias("words"))
    )
    return Level(stored(words, "bloom"), n_bits, shape.n_hashes, seed)


def build_cascade(universe: DataFrame) -> list[Level]:
    """Filters for the keys of ``universe`` (key, listed) with ``listed`` true.
    Each key must occur once.  An empty list gives no filter."""
    inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
    levels: list[Level] = []
    n_inside, n_outside = inside.count(), outside.count()
    while n_inside:
        error = min(0.5, n_inside / math.sqrt(2) / max(1, n_outside)) if not levels else 0.5
        level = build_level(inside, n_inside, error, seed=len(levels))
        levels.append(level)
        wrong = stored(outside.where(level.accepts(F.col("key"))), "bloom-errors")
        inside, outside = wrong, inside
        n_inside, n_outside = wrong.count(), n_inside
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether ``key``, any key of the universe, is a listed one."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(~levels[i].accepts(key), F.lit(i % 2 == 1)).otherwise(answer)
    return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null and
    for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing
    columns of these names).

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``.  A rule
    fits its host and every subdomain where the address's path starts with the
    rule's path; the longest fitting rule decides, and of two actions for one
    rule, block.  Where none fits, ``rule`` is null and ``verdict`` is
    ``otherwise``.  Rules with a null part fit nothing.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    rules = stored(
        rules.dropna(subset=["action", "host", "path"]).select(
            "action",
            F.concat("host", "path").alias("key"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.char_length("path").alias("chars"),
        ),
        "url-rules",
    )
    # Only these cuts of an address can equal a rule; their number follows the list's variety.
    cuts = sorted((tuple(r) for r in rules.select("labels", "chars").distinct().collect()), reverse=True)
    if not cuts:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = [
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)) for labels, chars in cuts
    ]
    universe = stored(
        pages.select(F.explode(F.array_distinct(F.array(*keys))).alias("key"), F.lit(None).cast("string").alias("action"))
        .unionByName(rules.select("key", "action"))
        .groupBy("key")
        .agg(F.count("action").alias("uses"), F.count(F.when(F.col("action") == "block", 1)).alias("blocks")),
        "url-keys",
    )
    listed = build_cascade(universe.select("key", (F.col("uses") > 0).alias("listed")))
    blocked = build_cascade(universe.select("key", (F.col("blocks") > 0).alias("listed")))
    fitting = [F.when(is_listed(listed, k), F.struct(F.char_length(k).alias("n"), k.alias("key"))) for k in keys]
    verdict = F.when(F.col("rule").isNull(), otherwise).when(is_listed(blocked, F.col("rule")), "block").otherwise("allow")
    return pages.withColumn("rule", F.array_max(F.array(*fitting))["key"]).withColumn("verdict", verdict)
