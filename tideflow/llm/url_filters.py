"""Url filtering by a cascade of Bloom filters.

A rule list says which sites to allow or block.  The filter must judge every
url of a corpus without joining it to the list.  Level 0 of a cascade is a
Bloom filter of the listed keys.  The corpus keys it takes for listed by mistake go
into level 1, the listed keys that level 1 takes for mistakes into level 2, and
so on until a level makes no mistake.  A key is listed if the first level that
does not know it is an odd one.  The answer is exact for every key of
the corpus the cascade was built over.

A url's keys are its host suffixes joined to the beginnings of its path, in the
few shapes (label counts, path lengths) that the rules have.  Cascades over
the allowed and the blocked rules then tell the longest rule that fits.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.sinks.fs import stage
from tideflow.sources.tables import read_table

#: (host, path, verdict); a rule fits its host and all subdomains if the url's path starts with the rule's.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Largest level that is sent to the executors, in bytes.
MAX_LEVEL_BYTES = 64 << 20


@dataclass(frozen=True)
class Level:
    """One Bloom filter: 64-bit words, and the number of hash functions that set its bits."""

    number: int
    hashes: int
    words: list[int]

    def knows(self, key: Column) -> Column:
        words, size = F.lit(self.words).cast("array<bigint>"), 64 * len(self.words)
        known = F.lit(True)
        for bit in _bits(key, self.number, self.hashes, size):
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            known = known & (F.getbit(word, F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return known


def _bits(key: Column, level: int, hashes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(size)) for i in range(hashes)]


def _level(keys: DataFrame, number: int, n_keys: int, mistakes: float) -> Level:
    """The Bloom filter of ``keys`` (column ``key``) that takes about a share ``mistakes`` of other keys for its own."""
    hashes = max(1, round(-math.log2(mistakes)))
    n_words = max(1, math.ceil(n_keys * hashes / math.log(2) / 64))
    if 8 * n_words > MAX_LEVEL_BYTES:
        raise ValueError(f"{n_keys} listed keys need a filter of {8 * n_words} bytes; the limit is {MAX_LEVEL_BYTES}")
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), number, hashes, 64 * n_words))).alias("bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))
    words = [0] * n_words
    for row in bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(one).alias("word")).collect():
        words[row["at"]] = row["word"]
    return Level(number, hashes, words)


def build_cascade(universe: DataFrame, listed: DataFrame, n_universe: int) -> list[Level]:
    """Levels that tell the ``listed`` keys from all others in ``universe`` (both with a column ``key``).

    Only the keys that level 0 lets through are gathered, so the work of the
    later levels follows the list, not the corpus.
    """
    listed = listed.where(F.col("key").isNotNull()).distinct()
    inside, outside, levels = listed, None, []
    n_inside = inside.count()
    # The first level may err on about as many corpus keys as there are listed ones; later levels on half.
    mistakes = min(0.5, n_inside / max(n_universe, 1) / 2)
    while n_inside:
        level = _level(inside, len(levels), n_inside, mistakes)
        levels.append(level)
        if outside is None:
            wrong = universe.where(level.knows(F.col("key"))).distinct().join(listed, "key", "left_anti")
        else:
            wrong = outside.where(level.knows(F.col("key")))
        wrong = stage(wrong, "cascade")
        inside, outside, mistakes = wrong, inside, 0.5
        n_inside = inside.count()
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether the cascade holds ``key``: the first level that does not know it has an odd number, or none is left."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.knows(key), answer).otherwise(F.lit(level.number % 2 == 1))
    return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """All keys of a url in the given shapes, longest first (with the longer host first among equals)."""
    parts = F.split(host, r"\.")
    keys = []
    for n in labels:
        suffix = F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), ".")
        for k in lengths:
            fits = (F.size(parts) >= n) & (F.length(path) >= k)
            key = F.concat(suffix, F.substring(path, 1, k))
            keys.append(F.when(fits, F.struct(F.length(key).alias("length"), F.lit(n).alias("labels"), key.alias("key"))))
    ordered = F.sort_array(F.array_compact(F.array(*keys)), asc=False)
    return F.transform(ordered, lambda k: k["key"])


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns host, path and verdict (allow or block); a rule that
    is both allowed and blocked counts as blocked.  The longest rule that fits
    decides; urls that no rule fits have a null ``rule`` and get ``default``.
    Null urls and urls without ``://`` have an empty host and path, which no
    rule fits.  Columns of ``pages`` with the names of added ones are replaced.
    """
    rules = rules.select(
        F.concat("host", "path").alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
        "verdict",
    )
    shape = rules.agg(F.collect_set("labels").alias("labels"), F.collect_set("length").alias("lengths")).first()
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    if not shape["labels"]:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = url_keys(F.col("host"), F.col("path"), sorted(shape["labels"]), sorted(shape["lengths"]))

    per_url = judged.select(keys.alias("keys"))
    n_universe = per_url.agg(F.sum(F.size("keys"))).first()[0] or 0
    universe = per_url.select(F.explode("keys").alias("key"))
    blocked = rules.where(F.col("verdict") == "block").select("key")
    allowed = rules.where(F.col("verdict") == "allow").select("key").join(blocked, "key", "left_anti")
    block, allow = (build_cascade(universe, x, n_universe) for x in (blocked, allowed))

    def verdict(key: Column) -> Column:
        return F.when(is_listed(block, key), "block").when(is_listed(allow, key), "allow")

    fitting = F.filter(
        F.transform(keys, lambda k: F.struct(k.alias("rule"), verdict(k).alias("verdict"))),
        lambda x: x["verdict"].isNotNull(),
    )
    return (
        judged.withColumn("_fit", F.get(fitting, F.lit(0)))
        .withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce("_fit.verdict", F.lit(default))})
        .drop("_fit")
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = [F.struct(*(F.lit(x).alias(name) for x, name in zip(rule, ("host", "path", "verdict")))) for rule in RULES]
    return filter_urls(pages, spark.range(1).select(F.inline(F.array(*rules)))).select("page_id", "host", "path", "rule", "verdict")
