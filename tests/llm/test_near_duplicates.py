import random
import re
from collections import Counter

from tideflow.llm import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(docs, width):
    """Shingle count and least linked key of each document, comparing all pairs."""
    sets = []
    for _, text in docs:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + width]) for i in range(max(len(own) - width, 0) + 1)} if own else set())
    least = [key for key, _ in docs]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if least[i] != least[j] and a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return {key: (len(s), low, key == low) for (key, _), s, low in zip(docs, sets, least)}


def edited(n, seed):
    """Copies of one invented text with so many changes that some are linked to others only through a third."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(400)}" for _ in range(200)]
    for _ in range(n):
        copy = list(base)
        for _ in range(draw.randrange(4, 16)):
            copy[draw.randrange(200)] = f"x{draw.randrange(9999)}"
        yield " ".join(copy)


def test_components_match_brute_force(spark, monkeypatch):
    texts = ["a b", "A  b", "", None, " \n", "one", "one", "two", "b a", *edited(150, 1), *edited(2, 2), "long " * 50_000]
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n string")
    for tile, width in ((near_duplicates.TILE, 2), (3000, 2), (3000, 5)):
        monkeypatch.setattr(near_duplicates, "TILE", tile)
        got = {r.key: (r.n_shingles, r.component, r.kept) for r in near_duplicates.near_duplicates(df, width=width).collect()}
        assert got == brute(docs, width)
    kept = near_duplicates.drop_near_duplicates(df, width=2)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(key for key, own in brute(docs, 2).items() if own[2])


def test_repeated_rows_and_null_keys(spark):
    df = spark.createDataFrame([(None, "a b"), (5, "a b"), (9, "c d"), (9, "c d"), (None, "e"), (None, None)], "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(df).collect())
    assert kept == {(5, "a b"): 1, (9, "c d"): 1, (None, "e"): 1, (None, None): 1}
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_links_between_rows_without_a_key(spark):
    near = list(edited(3, 5))
    texts = [*near, *near[:2], "one two", "three four"]
    for keys in ([None] * 7, [None, 8, None, None, 8, None, 3]):
        df = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string")
        got = near_duplicates.near_duplicates(df, width=1).collect()
        own = next((k for k in keys[:5] if k), None)
        group = [(r.key, r.component, r.kept) for r in got if r.n_shingles > 2]
        assert len(group) == 5 and {g[1] for g in group} == {own}
        assert sum(g[2] for g in group) == (1 if own is None else keys.count(own))
        assert all(r.kept for r in got if r.n_shingles == 2)
