"""Removal of passages that an earlier document holds, against brute force on small rows."""

import hashlib
import random
import re

import numpy as np

from quarry.llm import passages as module


def brute_force(rows, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at:at + window]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < i:
                gone |= set(range(at, at + window))
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        out[i] = (i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return set(out.values())


def made_up_texts(seed, count=120):
    """Texts that share passages of all lengths, some at other offsets, some within one text."""
    draw = random.Random(seed)
    words = ["a", "b", "ä", "c,", "D", "\x00", "x" * 9]
    shared = [[draw.choice(words) for _ in range(draw.randrange(5, 60))] for _ in range(6)]
    rows = []
    for i in range(count):
        parts = []
        for _ in range(draw.randrange(5)):
            parts += draw.choice(shared)[draw.randrange(4):] if draw.random() < 0.6 else [f"{draw.choice(words)}{draw.randrange(30)}" for _ in range(draw.randrange(20))]
        rows.append((i * 3 - 20, draw.choice([" ", "\n", " \t"]).join(parts)))
    return rows + [(5000, None), (5001, ""), (5002, " \n "), (5003, "a " * 100), (5004, "a " * 100)]


def test_index_finds_what_a_search_finds():
    draw = np.random.default_rng(2)
    texts = [draw.integers(0, 4, n) for n in (0, 1, 5, 30, 80, 80, 200)]
    texts.append(texts[5][10:60])
    owners = np.array([3, 0, 1, 5, 2, 2, 4, 6])
    for window in (1, 3, 5):
        found = module.earlier_windows(texts, owners, 4, window)
        held = {}
        for text, owner in zip(texts, owners):
            for at in range(len(text) - window + 1):
                held.setdefault(tuple(text[at:at + window]), set()).add(owner)
        for text, owner, marks in zip(texts, owners, found):
            expected = [min(held[tuple(text[at:at + window])]) < owner for at in range(len(text) - window + 1)]
            assert marks[:len(expected)].tolist() == expected and not marks[len(expected):].any()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_WORDS", 500)
    for seed, spread_words in ((1, 10**9), (2, 60)):  # the second deals large keys anew
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = module.remove_passages(docs, window=12, texts=True, spread_words=spread_words)
        assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 12))


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text, 1), (1, text, 2), (1, text + " 60", 3), (None, text, 4), (2, text, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int")
    found = sorted(((r["doc_id"], r["n_words"], r["n_removed"]) for r in module.remove_passages(docs).collect()), key=str)
    assert found == [(1, 60, 0), (1, 60, 0), (1, 61, 0), (2, 60, 60), (None, 60, 0)]
    assert module.remove_passages(docs.limit(0)).collect() == []
