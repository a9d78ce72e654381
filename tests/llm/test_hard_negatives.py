"""Hard negatives and the curve that orders their blocks, against brute force on small rows."""

import itertools
import random

import numpy as np
import pandas as pd

from quarry.llm import hard_negatives as module


def brute_force(rows, anchors, positives=5, negatives=10, lowest=30, highest=90):
    once = {}
    for id_, label, v in rows:
        if None not in (id_, label, v):
            once[id_] = min(once.get(id_, (label, v)), (label, v))
    out = set()
    for a in set(anchors) & set(once):
        label, v = once[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in once.items() if i != a)
        for less, p, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, i) for n, i, other in scored if other != label and -lowest * less <= -100 * n <= -highest * less]
            out |= {(a, p, rank, i, -less, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return out


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        index = module.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 40)  # several blocks, parts and tiles for few rows
    monkeypatch.setattr(module, "TILE", 16)
    monkeypatch.setattr(module, "PART_ROWS", 16)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 5)
    draw = random.Random(5)
    centres = [[draw.randint(-200, 200) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 4 if draw.random() < 0.8 else draw.randrange(4), [x + draw.randint(-60, 60) for x in centres[i % 4]]) for i in range(300)]
    rows += [(i, 1, rows[8][2]) for i in range(300, 360)]  # many ties
    rows += [rows[3], (5, 0, [1, 2, 3, 4, 5, 6]), (None, 1, [1] * 6), (400, None, [1] * 6), (401, 2, None), (402, 3, [7, 7]), (403, 3, [])]
    frame = spark.createDataFrame(rows, "id long, label int, v array<long>")
    anchors = frame.where("id % 10 = 0 or id in (5, 402, 403)")
    found = [tuple(r) for r in module.hard_negatives(frame, anchors).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, [r["id"] for r in anchors.collect()])


def test_blocks_of_many_anchors_come_in_small_batches():
    blocks, anchors = 50, 1000
    zones = module.Zones(np.arange(blocks), np.ones(blocks, int), np.zeros(blocks, int), np.full(blocks, 9), np.full((blocks, 2), -5.0), np.full((blocks, 2), 5.0))
    asked = pd.DataFrame({"anchor": range(anchors), "label": 1, "v": [[1, 2]] * anchors, "window": [[7, 8]] * anchors,
                          "low": [[0.0, 1.0]] * anchors, "high": [[9.0, 9.0]] * anchors})
    sizes = [len(some) for some in module.places(asked, zones, same_label=False)]
    assert sum(sizes) == blocks * anchors and max(sizes) <= blocks * module.ANCHORS_AT_ONCE < blocks * anchors / 10


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], "id long, label int, v array<long>")
    assert module.hard_negatives(empty, empty).collect() == []
    one_label = spark.createDataFrame([(i, 1, [i, 1]) for i in range(5)], "id long, label int, v array<long>")
    assert module.hard_negatives(one_label, one_label).collect() == []
