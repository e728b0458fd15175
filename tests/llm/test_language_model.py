import random
from collections import Counter

from pyspark.sql import functions as F

from tideflow.llm import language_model


def sentence(draw):
    subject, verb = draw.choice([("dog", "barks"), ("cat", "purrs"), ("cow", "moos"), ("bee", "hums")])
    return f"the {subject} {verb} at {draw.choice(['night', 'noon', 'dawn'])} ."


def test_words_in_order_score_higher(spark):
    draw = random.Random(5)
    docs = [(i, " ".join(sentence(draw) for _ in range(40))) for i in range(1200)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    scorer = language_model.fit_scorer(df.where("doc_id < 1000"))
    held_out = [t for i, t in docs if i >= 1000]
    pairs = [(t, " ".join(draw.sample(t.split(), len(t.split())))) for t in held_out]
    mean = lambda column: language_model.score_texts(spark.createDataFrame(pairs, "own string, mixed string"), scorer, column).agg(
        F.avg("mean_log_likelihood"), F.min("n_words")
    ).first()
    assert mean("own")[0] > mean("mixed")[0] + 1
    assert mean("own")[1] == 240


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a"), (4, "a"), (None, "b " * 100_000)], "doc_id long, text string")
    got = [tuple(r)[1:] for r in language_model.score_texts(docs, language_model.fit_scorer(docs)).collect()]
    assert got[:3] == [(0, 0.0, None)] * 3
    assert got[3] == got[4] and got[3][0] == 1 and got[5][0] == 100_000
    assert all(r[1] < 0 for r in got[3:])
    assert language_model.score_texts(docs.limit(0), language_model.fit_scorer(docs.limit(0))).count() == 0


def test_rare_words_dont_share_counts(spark):
    """Words that occur once and end alike are equally likely, however many others there are."""
    docs = spark.createDataFrame([(" ".join(f"{i}zz" for i in range(at, at + 100)),) for at in range(0, 60_000, 100)], "text string")
    scorer = language_model.fit_scorer(docs)
    assert scorer.counts.count() == 60_000
    each = spark.range(60_000).selectExpr("concat(id, 'zz') text")
    scores = Counter(round(r[0], 4) for r in language_model.score_texts(each, scorer).select("log_likelihood").collect())
    # All but the frequent words, which have classes of their own.
    assert max(scores.values()) >= 60_000 - language_model.LEAST_CLASSES


def test_a_larger_vocabulary_has_more_classes():
    assert language_model.half_of_classes(20_000_000) > language_model.half_of_classes(4_000_000) > language_model.half_of_classes(100)


def test_probabilities_of_all_words_sum_to_one(spark):
    """Also if one ending is far more common than the others."""
    draw = random.Random(3)
    ending = lambda: "on" if draw.random() < 0.6 else draw.choice("abcdefgh") + draw.choice("abcdefghijklmnop")
    every = [f"{i}{ending()}" for i in range(4000)]
    docs = spark.createDataFrame([(w,) for w in every for _ in range(draw.randrange(1, 9))], "text string")
    each = spark.createDataFrame([(w,) for w in every], "text string")
    total = language_model.score_texts(each, language_model.fit_scorer(docs)).agg(F.sum(F.exp("log_likelihood"))).first()[0]
    # Endings that no word has keep a little.
    assert 0.9 < total < 1.0001
