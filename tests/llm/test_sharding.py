import zlib
from collections import Counter

from tideflow.llm import sharding


def test_every_row_gets_its_own_slot(spark):
    # One source holds a third of all rows; a hundred sources have one row each.
    docs = [(i, f"text {i % 50}", "big" if i % 3 == 0 else f"s{i % 7}") for i in range(3000)]
    docs += [(3000 + i, "é", f"only{i}") for i in range(100)] + [(None, None, None), (5, "text 5", "s5"), (5, "text 5", "s5")]
    rows = sharding.interleave(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d[0] for d in docs)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    text = {d[0]: (d[1] or "").encode() for d in docs}
    assert all(r.size == len(text[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id]) for r in rows)


def test_every_shard_matches_the_mixture(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'x' as text", "if(id % 3 = 0, 'big', concat('s', id % 7)) as source")
    rows = sharding.interleave(docs).join(docs, "doc_id").groupBy("source", "shard").count().collect()
    for source in {r.source for r in rows}:
        counts = [r["count"] for r in rows if r.source == source]
        assert len(counts) == 8 and max(counts) - min(counts) <= 2


def test_an_empty_table_has_no_shards(spark):
    assert sharding.interleave(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
