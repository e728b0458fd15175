import re

from tideflow.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [
    (1, "a b"), (2, "x"), (3, "The cat sat on the mat and then it went to sleep in the sun all day"), (None, "q r s"), (4, None), (5, "--"),
    (6, "the cat sat on the mat and then it went to sleep in the rain"), (1, "a b"),
]
CAT = "the cat sat on the mat and then it went to sleep in"
DOCS = [
    (1, "A b a b"), (2, None), (3, ""), (4, CAT), (5, "Q r S x!"), (None, "a-b " * 3000), (6, "far " * 400 + CAT + " the sun"), (7, "cat " + CAT[:-3]),
    (8, CAT + " the rain " + CAT + " the sun"), (8, "a b"), (9, "b a"),
]


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, hit, items = split(text), set(), set()
    for item, item_text in ITEMS:
        test = split(item_text)
        size = min(len(test), decontamination.WINDOW)
        for at in range(len(test) - size + 1) if size else ():
            for i in range(len(own) - size + 1):
                if own[i : i + size] == test[at : at + size]:
                    hit.update(range(i, i + size))
                    items.add(item)
    return len(own), len(hit), sorted(str(i) for i in items - {None}), len(hit) > 0 and 20 * len(hit) >= len(own)


def test_hits_match_brute_force_for_any_number_of_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, items int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 40):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        got = [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.measure(docs, items).collect()]
        assert got == [expected(text) for _, text in DOCS]
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.collect()] == [text for _, text in DOCS if not expected(text)[3]]


def test_an_empty_benchmark_leaves_all_clean(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.measure(docs, items).where("contaminated or n_hit > 0").count() == 0
    assert decontamination.measure(docs.limit(0), items).count() == 0


def test_strings_that_items_and_texts_repeat(spark):
    same = "one two " * 400
    items = spark.createDataFrame([("a", same), ("b", "x " + same), ("c", "One, two!"), (None, same)], "item_id string, text string")
    docs = spark.createDataFrame([(1, same * 3), (2, "two one two"), (3, "two two")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.measure(docs, items).collect()}
    assert got == {1: (2400, 2400, ["a", "b", "c"]), 2: (3, 2, ["c"]), 3: (2, 0, [])}
