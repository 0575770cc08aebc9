import random
from collections import defaultdict

import pytest

from linger.llm.ranges import find_cuts
from linger.llm.sharding import shard_documents


def by_shard(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    return shards


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(2)
    rows = [(i, "hot text " * 20 if i % 3 == 0 else f"t{i % 997} " * rng.randrange(1, 60)) for i in range(6000)]
    rows += [(None, None), (-1, ""), (-2, None)]
    got = shard_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), 8, part_bytes=40_000).collect()
    assert len(got) == len(rows)
    shards = by_shard(got)
    sizes = [sum(r.size for r in shards[i]) for i in range(8)]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8 + 2 * max(r.size for r in got)
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    places = defaultdict(set)
    for r in got:
        places[r.text].add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 8
    assert len(places["hot text " * 20]) <= 5


def test_more_parts_leave_shards_as_they_are(spark):
    docs = spark.createDataFrame([(i, f"t{i % 300} " * (i % 40)) for i in range(2000)], "doc_id long, text string")
    few, many = (shard_documents(spark, docs, 4, part_bytes=b).collect() for b in (1 << 30, 2000))
    assert {r.doc_id: r.shard for r in few} == {r.doc_id: r.shard for r in many}
    for part in by_shard(many).values():
        assert sorted(r.slot for r in part) == list(range(len(part)))


def test_odd_tables(spark):
    schema = "doc_id long, text string, size string, shard string"
    assert shard_documents(spark, spark.createDataFrame([], schema), 4).collect() == []
    same = shard_documents(spark, spark.createDataFrame([(1, "x", "s", "t")] * 5, schema), 4).collect()
    assert len({r.shard for r in same}) == 1 and sorted(r.slot for r in same) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("grain", [1, 100])
def test_cuts_are_exact(spark, grain):
    rng = random.Random(grain)
    rows = [(rng.choice([rng.randrange(10**30), 777, rng.randrange(500)]), rng.randrange(1, 9)) for _ in range(2000)]
    keys = spark.createDataFrame([(str(k), s) for k, s in rows], "key string, size long")
    keys = keys.selectExpr("cast(key as decimal(38,0)) key", "size")
    total = sum(s for _, s in rows)
    targets = [0, 5, total // 3, total // 2, total - 1, total]
    for target, cut in zip(targets, find_cuts(keys, targets, grain=grain)):
        below = [s for k, s in rows if k < cut.key]
        assert (cut.size, cut.rows) == (sum(below), len(below))
        best = min(abs(sum(s for k, s in rows if k < edge) - target) for edge in {k for k, _ in rows} | {10**31})
        assert abs(cut.size - target) == best
