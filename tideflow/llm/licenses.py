"""License notices in texts, found by ordered signature rules.

A text becomes its words, in lower case with one space between them.  A rule is a regular expression over
these words, a keyword that every match contains, and a level.  Few texts hold any keyword, and only rules whose
keyword a text holds are run on it.

Matches overlap: "licensed under the apache license version 2 0" holds the license's name, the name with its version, and
the whole notice.  A match is dropped if it lies within another one of its own or a better level (machine-readable
tags first, then notices, then names, then mere phrases); of equal matches the first rule's stays.

Everything runs in built-in functions.  Only the places of matches are shuffled, never texts.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.sinks import fs
from tideflow.sources.tables import read_table

TAG, NOTICE, NAME, PHRASE = 1, 2, 3, 4
#: How surely a match of each level says how the text is licensed.
CONFIDENCE = {TAG: 1.0, NOTICE: 0.9, NAME: 0.6, PHRASE: 0.4}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    level: int


#: Phrases that are reported wherever they stand: words, label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Licenses: label, keyword, name as a pattern over words, versions.
LICENSES = (
    ("afl", "academic free licen", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero general public licen", "(?:gnu )?affero general public licen[cs]e", "1.0 3.0"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1.0 3.0"),
    ("apache", "apache", "apache (?:software )?licen[cs]e", "1.0 1.1 2.0"),
    ("apsl", "apple public source licen", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic licen", "(?:perl )?artistic licen[cs]e", "1.0 2.0"),
    ("bittorrent", "bittorrent open source licen", "bittorrent open source licen[cs]e", "1.0 1.1"),
    ("blueoak", "blue oak model licen", "blue oak model licen[cs]e", "1.0"),
    ("bsd", "bsd", "(?:simplified |modified |new |revised |original |free)?bsd(?: style)? licen[cs]e", ""),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?", ""),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?", ""),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[cs]e)?", ""),
    ("bsl", "boost software licen", "boost software licen[cs]e", "1.0"),
    ("busl", "business source licen", "business source licen[cs]e", "1.0 1.1"),
    ("cc0", "cc0", "(?:creative commons )?cc0(?: universal)?", "1.0"),
    ("cddl", "common development and distribution licen", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("cecill", "cecill", "cecill(?: free software)?(?: licen[cs]e(?: agreement)?)?", "1.0 1.1 2.0 2.1"),
    ("cpal", "common public attribution licen", "common public attribution licen[cs]e", "1.0"),
    ("cpl", "common public licen", "common public licen[cs]e", "1.0"),
    ("ecl", "educational community licen", "educational community licen[cs]e", "1.0 2.0"),
    ("efl", "eiffel forum licen", "eiffel forum licen[cs]e", "1.0 2.0"),
    ("elastic", "elastic licen", "elastic licen[cs]e", "1.0 2.0"),
    ("epl", "eclipse public licen", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "european union public licen", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("fal", "free art licen", "free art licen[cs]e", "1.2 1.3"),
    ("gfdl", "free documentation licen", "(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("gpl", "general public licen", "(?:gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("hippocratic", "hippocratic licen", "hippocratic licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("ijg", "independent jpeg group licen", "independent jpeg group licen[cs]e", ""),
    ("ipl", "ibm public licen", "ibm public licen[cs]e", "1.0"),
    ("isc", "isc licen", "isc licen[cs]e", ""),
    ("lgpl", "lesser general public licen", "(?:gnu )?lesser general public licen[cs]e", "2.1 3.0"),
    ("lgpl", "library general public licen", "(?:gnu )?library general public licen[cs]e", "2.0"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("lppl", "latex project public licen", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("mit", "mit licen", "(?:expat )?mit licen[cs]e", ""),
    ("mpl", "mozilla public licen", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft public licen", "microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft reciprocal licen", "microsoft reciprocal licen[cs]e", ""),
    ("mulan", "mulan psl", "mulan psl", "1.0 2.0"),
    ("nasa", "nasa open source agreement", "nasa open source agreement", "1.3"),
    ("ncsa", "illinois ncsa open source licen", "(?:university of )?illinois ncsa open source licen[cs]e", ""),
    ("odbl", "open database licen", "open database licen[cs]e", "1.0"),
    ("odc-by", "open data commons attribution licen", "open data commons attribution licen[cs]e", "1.0"),
    ("ofl", "open font licen", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("ogl", "open government licen", "open government licen[cs]e", "1.0 2.0 3.0"),
    ("openssl", "openssl licen", "openssl licen[cs]e", ""),
    ("osl", "open software licen", "open software licen[cs]e", "1.0 1.1 2.0 2.1 3.0"),
    ("pddl", "public domain dedication and licen", "(?:open data commons )?public domain dedication and licen[cs]e", "1.0"),
    ("php", "php licen", "php licen[cs]e", "3.0 3.01"),
    ("postgresql", "postgresql licen", "postgresql licen[cs]e", ""),
    ("psf", "python software foundation licen", "python software foundation licen[cs]e", "2.0"),
    ("public-domain", "public domain", "public domain", ""),
    ("qpl", "q public licen", "q public licen[cs]e", "1.0"),
    ("reserved", "proprietary", "proprietary and confidential", ""),
    ("rpl", "reciprocal public licen", "reciprocal public licen[cs]e", "1.1 1.5"),
    ("sspl", "server side public licen", "server side public licen[cs]e", "1.0"),
    ("unlicense", "unlicense", "unlicense", ""),
    ("upl", "universal permissive licen", "universal permissive licen[cs]e", "1.0"),
    ("vim", "vim licen", "vim licen[cs]e", ""),
    ("w3c", "w3c", "w3c software(?: notice and)? licen[cs]e", ""),
    ("wtfpl", "wtfpl", "wtfpl", "1.0 2.0"),
    ("zlib", "zlib licen", "zlib licen[cs]e", ""),
    ("zpl", "zope public licen", "zope public licen[cs]e", "1.1 2.0 2.1"),
)

#: Elements of Creative Commons licenses, and their versions.
COMMONS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
ELEMENTS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}

#: Every match holds one of these, so texts without any are passed over.
STEMS = ("licen", "gpl", "cc by", "cc0", "creative commons", "clause", "public domain", "rights reserved", "cecill", "mulan psl", "nasa open", "proprietary and", "wtfpl")

#: How notices begin.
UNDER = (
    "(?:licen[cs]ed|released|distributed|published|available|provided|covered|governed|redistribute it|used) (?:under|by|with) "
    "(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)


def _version(text: str) -> str:
    """Words for a version: "2.0" is written 2.0, v2, version 2 and so on."""
    major, minor = text.split(".")
    return f"(?: licen[cs]e)?(?: version| ver| v)? ?v?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}")


def license_rules() -> list[Rule]:
    """All rules, best level first: each license's name with and without version, alone and in a notice, and tags."""
    names = [(label, keyword, name, versions.split()) for label, keyword, name, versions in LICENSES]
    for elements in COMMONS:
        parts = elements.split("-")
        names.append((f"cc-{elements}", f"cc {' '.join(parts)}", f"(?:creative commons )?cc {' '.join(parts)}", COMMONS_VERSIONS.split()))
        names.append((f"cc-{elements}", "creative commons", f"creative commons {' '.join(ELEMENTS[p] for p in parts)}", COMMONS_VERSIONS.split()))
    tags, notices, plain = {}, [], []
    for label, keyword, name, versions in names:
        for own, pattern in [(f"{label}-{v}", name + _version(v)) for v in versions] + [(label, name)]:
            words = own.replace("-", " ").replace(".", " ")
            tags[own] = Rule(own, "spdx licen", f"spdx licen[cs]e identifier {words}(?: only| or later)?", TAG)
            notices.append(Rule(own, keyword, UNDER + pattern, NOTICE))
            plain.append(Rule(own, keyword, pattern, NAME))
    return [*tags.values(), *notices, *plain, *(Rule(label, words, words, PHRASE) for words, label in PHRASES)]


def plain_words(text: Column) -> Column:
    """The text's words, A-Z in lower case, with one space before and after each; one space for no words.

    Words hold digits, letters and all characters outside ASCII.
    """
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    spaced = F.regexp_replace(padded, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _constant(rows: list[dict], fields: str) -> Column:
    """An array of structs that is made once; one by one, thousands of literals take seconds to plan."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def find_matches(words: Column, rules: list[Rule]) -> Column:
    """For each rule that matches: its number, the words before each match (since the last one), and the words of each match."""
    groups = [
        {"keyword": keyword, "rules": [{"rule": i, "pattern": f" (?:{r.pattern})(?= )"} for i, r in enumerate(rules) if r.keyword == keyword]}
        for keyword in sorted({r.keyword for r in rules})
    ]
    near = F.filter(_constant(groups, "keyword: string, rules: array<struct<rule: int, pattern: string>>"), lambda g: F.contains(words, g["keyword"]))
    matching = F.filter(F.flatten(F.transform(near, lambda g: g["rules"])), lambda r: F.rlike(words, r["pattern"]))
    # A match begins with the space before its first word.
    found = F.transform(
        matching,
        lambda r: F.struct(
            r["rule"].alias("rule"),
            F.transform(F.split(words, r["pattern"], -1), _spaces).alias("gaps"),
            F.transform(F.regexp_extract_all(words, r["pattern"], F.lit(0)), _spaces).alias("sizes"),
        ),
    )
    worth_a_look = F.lit(False)
    for stem in STEMS:
        worth_a_look = worth_a_look | F.contains(words, F.lit(stem))
    return F.when(worth_a_look, found)


def _placed(found: DataFrame) -> DataFrame:
    """One row for each match: row number of the text, rule, first word, and the word after the last."""
    runs = found.select("at", F.explode("found").alias("m")).select("at", "m.rule", F.posexplode(F.arrays_zip("m.gaps", "m.sizes")).alias("place", "run"))
    before = Window.partitionBy("at", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # The last gap follows the last match and has no size.
    matches = runs.where(F.col("run.sizes").isNotNull())
    end = F.sum(F.col("run.gaps") + F.col("run.sizes")).over(before)
    return matches.select("at", "rule", end.alias("end"), (end - F.col("run.sizes")).alias("start"))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``matches`` for every row of ``docs``.

    ``matches`` lists all places where a rule's words stand, in order: label, level, start and end (counted in words
    from 0, the end excluded), and ``kept``, false for matches that lie within a better one.

    Null and empty texts have no words and no matches.  Rows with null or repeated keys each get their own result.
    """
    rules = license_rules()
    spark = docs.sparkSession
    # Written once: numbers given anew in a later scan could differ after the loss of an executor.
    texts = docs.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("words"), F.monotonically_increasing_id().alias("at"))
    rows = fs.stage(texts.select("key", "at", (_spaces(F.col("words")) - 1).cast("bigint").alias("n_words"), find_matches(F.col("words"), rules).alias("found")), "license-matches")

    listed = [{"rule": i, "label": r.label, "level": r.level} for i, r in enumerate(rules)]
    listed = spark.range(1).select(F.inline(_constant(listed, "rule: int, label: string, level: int")))
    placed = _placed(rows.where(F.size("found") > 0)).join(F.broadcast(listed), "rule")
    # Whatever holds a match comes before it in this order.
    earlier = Window.partitionBy("at").orderBy("start", F.desc("end"), "level", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.lit(-1).cast("bigint")
    for level in (PHRASE, NAME, NOTICE, TAG):
        reach = F.when(F.col("level") == level, F.max(F.when(F.col("level") <= level, F.col("end"))).over(earlier)).otherwise(reach)
    judged = placed.withColumn("kept", F.coalesce(reach < F.col("end"), F.lit(True)))
    match = F.struct(*[F.col(c).cast("bigint").alias(c) for c in ("start", "end")], "level", "label", "kept")
    matches = judged.groupBy("at").agg(F.array_sort(F.collect_list(match)).alias("matches"))
    kind = matches.schema["matches"].dataType
    return rows.select("key", "at", "n_words").join(matches, "at", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("matches", F.array().cast(kind)).alias("matches")
    )


def license_report(scanned: DataFrame, key: str = "doc_id") -> DataFrame:
    """One line for each text that ``scan_licenses`` has read.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the plain ``PHRASES``; ``labels`` adds all licenses found; ``score`` is the confidence of the surest match, 0 without any.
    """
    base = F.filter("matches", lambda m: m["level"] == PHRASE)
    kept = F.filter("matches", lambda m: m["kept"] | (m["level"] == PHRASE))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["start"])
    surest = F.array_min(F.transform(kept, lambda m: m["level"]))
    confidence = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    return scanned.select(
        key,
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(kept).alias("labels"),
        F.coalesce(F.try_element_at(confidence, surest), F.lit(0.0)).alias("score"),
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and confidence of every document."""
    return license_report(scan_licenses(read_table(spark, folder, "documents")))
