"""Vector search, sharding and mixing on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from kitchenledger.llm import mixing, sharding, vector_forest, vector_topk

SCHEMA = "vec_id long, embedding array<float>"


def vectors(n: int) -> list:
    values = np.random.default_rng(3).normal(size=(n, 16)).astype(np.float32).tolist()
    values[5] = values[6]
    return [*enumerate(values), (n, None), (n + 1, [float("nan")] * 16), (n + 2, [])]


def test_exact_search_equals_brute_force(spark):
    rows = vectors(300)
    table = spark.createDataFrame(rows, SCHEMA)
    found = vector_topk.exact_top(table, table.where("vec_id % 50 = 0"), top=7).collect()
    whole = np.floor(np.array([v for _, v in rows[:300]], float) * 1024).astype(int)
    for query in range(0, 300, 50):
        scores = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)[:7]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = vectors(200)
    once, twice = (spark.createDataFrame(r, SCHEMA) for r in (rows, rows * 2))
    single, double = (sorted(map(tuple, vector_topk.exact_top(t, t.where("vec_id % 50 = 0"), top=7).collect())) for t in (once, twice))
    assert single == double and len(single) == 4 * 7
    found = vector_forest.nearest_neighbours(twice, twice.where("vec_id % 50 = 0"), top=7).collect()
    assert len({(r["query_id"], r["vec_id"]) for r in found}) == 4 * 7


def test_exact_search_ranks_large_and_equal_scores():
    random = np.random.default_rng(5)
    for scale in (1, 3, 2**40):  # products beyond doubles, and beyond longs at the last scale
        rows = np.floor(random.normal(size=(90, 8)) * scale)
        ids = random.permutation(90)
        found = vector_topk.best_in_block(ids, rows, ids[:9], rows[:9], 5)
        for at in range(9):
            exact = [sum(int(a) * int(b) for a, b in zip(rows[at], row, strict=True)) for row in rows]
            best = sorted((-max(-(2**63), min(2**63 - 1, s)), i) for s, i in zip(exact, ids.tolist(), strict=True) if i != ids[at])[:5]
            own = found[0] == ids[at]
            assert list(zip((-found[2][own].astype(object)).tolist(), found[1][own].tolist(), strict=True)) == best


def test_forest_finds_most_neighbours(spark):
    rows = vectors(600)
    table = spark.createDataFrame(rows, SCHEMA)
    found = vector_forest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), top=10).collect()
    values = np.array([v for _, v in rows[:600]], float)
    hits = 0
    for query in range(0, 600, 20):
        best = {i for _, i in sorted((-values[query] @ v, i) for i, v in enumerate(values) if i != query)[:10]}
        hits += len(best & {r["vec_id"] for r in found if r["query_id"] == query})
    assert hits >= 0.9 * 300
    assert vector_forest.nearest_neighbours(table.limit(0), table, top=10).isEmpty()


def test_shards_are_even_and_slots_gapless(spark):
    keys = spark.createDataFrame([(i % 90 if i % 7 else None,) for i in range(1003)], "doc_id long")
    found = sharding.assign_shards(keys, "doc_id", shards=8).collect()
    counts = Counter(r["shard"] for r in found)
    assert len(found) == 1003 and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in counts.items())


def test_headroom_keeps_most_keys_in_place_when_a_shard_is_added(spark):
    keys = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = (
        {r["doc_id"]: r["shard"] for r in sharding.assign_shards(keys, "doc_id", shards=n, headroom=0.25).collect()} for n in (8, 9)
    )
    assert sum(before[k] != after[k] for k in before) < 1600


def test_schedule_stays_within_a_block_of_every_share():
    shares = mixing.whole_shares({"a": 5.0, "b": 3.0, "c": 0.5}, 1024)
    done: Counter = Counter()
    for source, _, slot in mixing.schedule(shares):
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * a / 1024) < 1 for s, a in shares.items())


def test_mix_keeps_every_row(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    found = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0}).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(900))
    assert len({(r["slot"], r["place"]) for r in found}) == 900
    assert mixing.mix_sources(docs.limit(0)).isEmpty()
