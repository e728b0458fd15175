import re

from tideflow.llm import licenses


def walk(text):
    """Word count, and (start, end, level, label, kept) of all matches, by plain regular expressions."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    line = " " + "".join(w + " " for w in words)
    found = []
    for number, rule in enumerate(licenses.license_rules()):
        for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", line):
            assert rule.keyword in m[0] and any(stem in m[0] for stem in licenses.STEMS)
            start = line[: m.start()].count(" ") - 1
            found.append((start, start + m[0].count(" ") + 1, rule.level, number, rule.label))
    holds = lambda a, b: a[0] <= b[0] and b[1] <= a[1] and (a[2] < b[2] or a[2] == b[2] and (a[:2] != b[:2] or a[3] < b[3]))
    return len(words), sorted((*m[:3], m[4], not any(holds(other, m) for other in found)) for m in found)


TEXTS = [
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under the Apache License, Version 2.0. Released under the MIT License; MIT license!",
    "cc by CC-BY cc by-nc 4.0 or Creative Commons Attribution-NonCommercial 4.0",
    "SPDX-License-Identifier: GPL-2.0-or-later\nAll rights reserved. all  rights\treserved",
    "Überall all rights reserveds, ccby, the general public licenses, ALL RIGHTS RESERVED",
    "GNU Lesser General Public License v2.1 and LGPLv3, gpl v2, 3-clause BSD license, BSD license",
    "distributed under the terms of the Mozilla Public License 1.1, mozilla public license 11",
    "Licence? Nothing here.",
    "İK 你好 cc by 你好",
    "cc by " * 3000,
    " ., ",
    "",
    None,
]


def test_matches_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, sorted(tuple(m) for m in r.matches)) for r in licenses.scan_licenses(docs).collect()}
    assert got == {i: walk(t) for i, t in enumerate(TEXTS)}


def test_report(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    report = {r.doc_id: tuple(r)[1:] for r in licenses.license_report(licenses.scan_licenses(docs)).collect()}
    assert report[0] == (12, 1, 7, 7, "gpl", "gpl,gpl-3.0", 0.9)
    assert report[1][1:] == (0, None, None, "", "apache-2.0,mit", 0.9)
    assert report[2][1:6] == (3, 0, 4, "cc-by", "cc-by,cc-by-nc-4.0")
    assert report[3][5:] == ("gpl-2.0,reserved", 1.0)
    assert report[9][:4] == (6000, 3000, 0, 5998)
    assert report[10] == report[11] == report[12] == (0, 0, None, None, "", "", 0.0)


def test_there_are_hundreds_of_rules():
    rules = licenses.license_rules()
    assert len(rules) > 400 and len({r.keyword for r in rules}) < 100


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "cc by"), (1, "cc by"), (None, "all rights reserved"), (None, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as at", "'x' as words", "2 as matches", "3 as key")
    rows = licenses.license_report(licenses.scan_licenses(docs)).collect()
    assert sorted(((r.doc_id or 0), r.labels) for r in rows) == [(0, ""), (0, "reserved"), (1, "cc-by"), (1, "cc-by")]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
