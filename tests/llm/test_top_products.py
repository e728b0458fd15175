import numpy as np
import pytest

from tideflow.llm import top_products


def brute(rows, k):
    whole = {key: np.floor(1024 * np.array(v)).astype(object) for key, v in rows}
    out = []
    for query in (key for key in whole if key % 10 == 0):
        scores = sorted((-int((whole[query] * v).sum()), key) for key, v in whole.items() if key != query)
        out += [(query, rank + 1, key, -score) for rank, (score, key) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block,queries", [(8192, 1024), (70, 7)])
def test_scores_match_brute_force(spark, monkeypatch, block, queries):
    monkeypatch.setattr(top_products, "BLOCK", block)
    monkeypatch.setattr(top_products, "QUERIES", queries)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.standard_normal(8) * draw.choice([0.1, 1, 3])).tolist()) for i in range(300)]
    rows += [(300 + i, rows[1][1]) for i in range(100)]  # ties
    df = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<double>")
    got = top_products.top_products(df, df.where("vec_id % 10 = 0")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == brute(rows, 10)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1e30, 1.0]), (2, [float("nan"), 1.0]), (3, [1.0, None]), (4, []), (5, None), (None, [1.0, 1.0]), (6, [3.0]), (7, [float("inf")])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_products.top_products(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2**63 - 1), (6, 3 << 20), (4, 0)]
    assert top_products.top_products(df.limit(0), df.limit(0)).count() == 0
