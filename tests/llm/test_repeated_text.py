import hashlib
import random
from collections import Counter

from tideflow.llm import repeated_text


def brute(texts, length=repeated_text.LENGTH):
    """What stays of each text, with the numbers of removed bytes and runs."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((bytes(c for c, g in zip(t, gone) if not g), sum(gone), runs))
    return out


def made_up(n, seed):
    return "".join(random.Random(seed).choice("abcdé ") for _ in range(n))


def test_matches_brute_force(spark):
    p = made_up(700, 3)
    texts = [None, "", "a" * 1500, "ab" * 300 + p, p[100:350] + "x" * 199, p[200:] + "zzz" + p[:260], "q" * 150 + p[:500], made_up(4000, 4), "same" * 60]
    texts += ["same" * 60, "é" * 130 + "k" + "é" * 99, made_up(199, 5), made_up(199, 5), made_up(200, 6), made_up(200, 6)]
    texts += [made_up(50 + 9 * i, 10 + i) + p[50:320] + made_up(90, 90 + i) for i in range(40)]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = repeated_text.remove_repeats(docs).collect()
    assert {r.row.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == dict(zip([None, *range(1, len(texts))], brute(texts)))
    for r in repeated_text.remove_repeats(docs, whole_characters=True).collect():
        r.kept.decode()  # no character is cut in two
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_texts_longer_than_a_part(spark):
    size = repeated_text.PART_BYTES
    passage = made_up(3000, 7)
    long = hashlib.shake_256(b"text").hexdigest(size)
    text = long[: size - 1000] + passage + long[size - 1000 :]
    docs = spark.createDataFrame([(1, text), (2, "start " + passage)], "doc_id long, text string")
    kept = {r.row.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs, whole_characters=True).collect()}
    assert abs(len(kept[1]) - len(long)) < 4 and abs(len(kept[2]) - 6) < 4
