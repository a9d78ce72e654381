"""Source mixing and vector search against brute force."""

import random

import numpy as np

from quarry.llm import mixing, vectors
from quarry.llm.graph import components


def _targets(sizes: dict) -> dict:
    """Targets by resharing the excess step by step."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, sum(sizes.values()) * 1.5
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)


def test_taken_words_meet_the_targets(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice(["a", "b", "b", "b", "c", "d", "é", None]), pick.choice([0, 1, 5, 40, 300])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(docs).collect()
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    targets = _targets(sizes)
    assert len(found) == len(rows)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[source] and 0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert all(r.position is None or 0 <= r.position <= 1 for r in found)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "one two three" if i % 4 else None, "s", f"p{i}") for i in range(40)], "doc_id long, text string, source string, position string")
    mixed = mixing.as_mixed(docs.drop("position"))
    assert mixed.columns == ["doc_id", "text", "source"] and mixed.count() == 45
    assert mixing.as_mixed(docs.drop("position").limit(0)).count() == 0


def test_texts_are_shuffled_once_to_find_their_turn(spark):
    docs = spark.createDataFrame([(1, "one two", None, 2)], "doc_id long, text string, source string, size long")
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    after_join, join, _ = plan.partition("SortMergeJoin")
    assert join and "Window" in after_join and "Exchange" not in after_join


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    table = [(i, v.tolist()) for i, v in enumerate(pick.normal(size=(600, 8)))]
    table += [(600 + i, table[0][1]) for i in range(20)] + [(700, None), (701, [float("nan")] * 8), (702, [None] + [1.0] * 7), (703, [0.0] * 8)]
    rows = vectors.scaled(spark.createDataFrame(table, "vec_id long, embedding array<float>"))
    whole = {r.id: np.array(r.v) for r in rows.collect()}
    assert not {700, 701, 702} & set(whole)
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -less) for rank, (less, i) in enumerate(best, 1)]
    found = vectors.top_k(rows, rows.where("id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    few = rows.where("id < 3")
    assert vectors.top_k(few, few).count() == 6
    assert vectors.top_k(rows.where("id < 0"), rows.where("id < 0")).count() == 0


def test_components(spark):
    pick = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(pick.randrange(100, 400), pick.randrange(100, 400)) for _ in range(150)]
    group = {v: v for e in edges for v in e}
    for _ in group:
        changed = False
        for a, b in edges:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
        if not changed:
            break
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {v: g for v, g in group.items() if any(v in e and e[0] != e[1] for e in edges)}
