import re

from tideflow.llm import url_filters

URLS = [
    "http://a.com/x", "https://www.Example.com/en/1?q#f", "http://sub.example.com/en/1", "http://example.com/en", "http://b.net/es/1",
    "http://net/fr/", "http://b.net/de/", "http://a.com", "no scheme", "", None, "://", "x://y://z", "http://a.com?u=http://b.net/es/",
    "http://" + "a." * 3000 + "com/" + "p" * 5000, "http://com/\n/x", "http://notexample.com/en/",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in url_filters.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def rules(spark, rows=url_filters.RULES):
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def test_the_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.filter_urls(pages, rules(spark)).collect()}
    assert got == {i: expected(u) for i, u in enumerate(URLS * 2)}


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).selectExpr("concat('k', id) as key")
    listed = spark.range(0, 20000, 3).selectExpr("concat('k', id) as key")
    levels = url_filters.build_cascade(universe, listed, 20000)
    assert len(levels) > 2
    wrong = universe.where(url_filters.is_listed(levels, universe.key) != (universe.key.substr(2, 9).cast("int") % 3 == 0))
    assert wrong.count() == 0


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_filters.filter_urls(pages.limit(0), rules(spark)).count() == 0
    row = url_filters.filter_urls(pages, rules(spark).limit(0)).first()
    assert (row.rule, row.verdict) == (None, "allow")
