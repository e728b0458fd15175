import os
import random

import corpus_pipeline
from tideflow.sinks.fs import stage


def test_texts_with_many_edits_are_no_near_duplicates(spark):
    """A change in every 20th word leaves 82 % of the word pairs, but only 59 % of the runs of five words."""
    texts = [" ".join(f"{'x' if own and i % 20 == 10 else 'w'}{i}" for i in range(200)) for own in (False, True)]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (3, texts[1] + " end")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_every_stage_takes_effect(spark, tmp_out):
    """All texts are made up; the insults are invented words."""
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    docs = [(i, text(120) + (" grobnik" * 3 if i % 4 == 0 else "")) for i in range(240)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(0, 240) if i % 3]
    passage, test = text(60), text(20)
    docs += [(1000, text(100)), (1002, None), (1003, ""), (1004, f"{text(50)} {passage} {text(50)}"), (1005, f"{text(50)} {passage} {text(50)}")]
    docs += [(1001, docs[240][1] + " end"), (1006, f"{text(50)} {test}"), (1007, docs[1][1])]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_out, f"{name}.parquet"))
    write([(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write(labels, "doc_id long, quality int, toxic int", "labels")
    write([(1, test)], "item_id long, text string", "benchmark")

    kept = spark.read.parquet(os.path.join(tmp_out, "documents.parquet"))
    columns, seen = kept.columns, []
    for name, step in corpus_pipeline.STAGES:
        kept = stage(step(spark, kept, tmp_out), "stage-test")
        seen.append({r.doc_id: r.text for r in kept.collect()})
        assert kept.columns == columns or name == "encoding"
    toxic = {i for i, _ in docs if i < 240 and i % 4 == 0}
    every = {i for i, _ in docs}
    assert set(seen[0]) == every - toxic
    assert set(seen[1]) == every - toxic - {1001, 1007}
    assert passage not in seen[2][1004] + seen[2][1005] and set(seen[2]) == set(seen[1])
    assert set(seen[3]) == set(seen[2]) - {1006}
    assert seen[4] == seen[3] and kept.where("not lossless").count() == 0
