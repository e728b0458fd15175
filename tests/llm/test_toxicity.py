import random

import numpy as np

from tideflow.llm import toxicity


def texts(n, seed):
    """Made-up texts; the toxic ones hold invented insults with changing endings."""
    draw = random.Random(seed)
    for i in range(n):
        toxic = i % 5 == 0
        own = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(20, 400))]
        for _ in range(draw.randrange(1, 9) if toxic else 0):
            own.insert(draw.randrange(len(own)), draw.choice(["grobnik", "fzarto"]) + draw.choice(["", "s", "en", "ish"]))
        yield i, " ".join(own), int(toxic)


def test_held_out_accuracy(spark):
    rows = list(texts(1500, 4))
    docs = spark.createDataFrame([(i, t, i) for i, t, _ in rows], "doc_id long, text string, grade long")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2], "doc_id long, toxic int")
    got = {r.row.doc_id: r for r in toxicity.grade_toxicity(docs, labels).collect()}
    held_out = [(i, t, y) for i, t, y in rows if i % 2 == 0]
    assert np.mean([(got[i].grade > 0) == (y > 0) for i, _, y in held_out]) > 0.99
    insults = lambda t: t.count("grobnik") + t.count("fzarto")
    many = [got[i].severity for i, t, _ in held_out if insults(t) >= 6]
    few = [got[i].severity for i, t, _ in held_out if insults(t) == 1]
    assert np.mean(many) > np.mean(few) + 0.3


def test_thresholds_are_ordered_and_weights_shared():
    x = np.random.default_rng(1).uniform(0, 4, 4000)
    grades = np.digitize(x + np.random.default_rng(2).logistic(0, 0.2, 4000), [1, 2, 3])
    model = toxicity.OrdinalModel.fit(np.arange(4000), np.zeros(4000, int), x, grades, 1)
    assert np.allclose(model.thresholds / model.weights[0], [1, 2, 3], atol=0.1)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "c " * 90_000), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None), (9, 1), (1, 0)], "doc_id long, toxic int")
    assert [r.grade for r in toxicity.grade_toxicity(docs, labels).collect()] == [0] * 5
    assert [r.severity for r in toxicity.grade_toxicity(docs, labels.limit(0)).collect()] == [0.0] * 5
    assert toxicity.grade_toxicity(docs.limit(0), labels).count() == 0
