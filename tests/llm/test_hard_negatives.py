import numpy as np
import pytest

from tideflow.llm import hard_negatives


def brute(rows):
    """Plain search over (id, label, vector) rows; every fifth id is an anchor."""
    rows = {(i, label, tuple(int(np.floor(256 * x)) for x in v)) for i, label, v in rows}
    dot = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = []
    for anchor in (r for r in rows if r[0] % 5 == 0):
        positives = sorted((-dot(anchor, r), r[0]) for r in rows if r[1] == anchor[1] and r[0] != anchor[0])[:5]
        others = sorted((-dot(anchor, r), r[0]) for r in rows if r[1] != anchor[1])
        for score, positive in positives:
            near = [(s, n) for s, n in others if 50 * -score <= 100 * -s <= 95 * -score][:3]
            out += [(anchor[0], positive, rank + 1, n, -score, -s) for rank, (s, n) in enumerate(near)]
    return sorted(out)


COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def mined(df):
    got = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 5 = 0"))
    assert got.columns == COLUMNS
    return sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("block,anchors,part", [(8192, 1024, 1024), (40, 7, 16)])
def test_negatives_match_brute_force(spark, monkeypatch, block, anchors, part):
    for name, value in (("BLOCK", block), ("ANCHORS", anchors), ("SLICE", part)):
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(4)
    middle = draw.standard_normal((4, 10))
    rows = [(i, int(label), (middle[label] + middle[0] + 0.7 * draw.standard_normal(10)).tolist()) for i, label in enumerate(draw.choice(4, 200, p=[0.6, 0.2, 0.15, 0.05]))]
    rows += [(200 + i, i % 2, rows[1][2]) for i in range(60)]  # ties
    rows += [(300, 9, rows[0][2])]  # no other row of its label
    df = spark.createDataFrame(rows + rows[:5], "vec_id long, label int, embedding array<double>")
    want = brute(rows)
    assert len(want) > 300
    assert mined(df) == want


def test_segments_bound_every_score():
    draw = np.random.default_rng(5)
    a, b = (np.floor(100 * draw.standard_normal((30, 13)) + 50) for _ in range(2))
    scores = hard_negatives.products(a, b)
    levels = hard_negatives.summaries(a), hard_negatives.summaries(b)
    for low in np.quantile(scores, [0.1, 0.5, 0.9]):
        left = hard_negatives.possible(*levels, np.ones((30, 30), bool), np.full(30, low), np.full(30, low + 500))
        assert left[(scores >= low) & (scores <= low + 500)].all() and not left.all()


def test_odd_rows(spark):
    rows = [(0, 1, [2.0, 0.0]), (1, 1, [1e30, 1.0]), (2, 1, [float("nan"), 1.0]), (3, 2, [1.0, None]), (4, 2, []), (6, 2, None), (None, 2, [1.0, 1.0]), (7, None, [3.0]), (8, 1, [3.0]), (9, 2, [2.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 as rank", "2 as id")
    # Row 1's product is beyond 64-bit integers and becomes the largest of them.
    assert mined(df) == [(0, 8, 1, 9, 6 << 16, 4 << 16)]
    assert mined(df.limit(0)) == []
