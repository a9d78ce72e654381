"""Collocations against a brute-force count, and the automata that hold phrase counts."""

import random
import re
from collections import Counter

import numpy as np

from quarry.llm import collocations as module


def brute_force(rows, least, covered_percent=50, limit=2000):
    counts, words = {}, Counter()
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                count.update(zip(*(found[i:] for i in range(size))))
    out = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in candidates.items():
            if any(len(longer) > len(phrase) and phrase in (longer[:2], longer[1:]) and 100 * b >= covered_percent * a for longer, b in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, words[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:limit], 1)}
    return out


def test_automaton_keeps_counts():
    draw = np.random.default_rng(1)
    phrases = draw.integers(1, 9, (400, 3)).astype(np.uint64)
    phrases[:150, 2] = 0
    phrases[:50, 1] = 0
    phrases = np.unique(phrases, axis=0)
    counts = draw.integers(1, 3, len(phrases))
    automaton = module.PhraseAutomaton.from_bytes(module.PhraseAutomaton.build(phrases, counts).to_bytes())
    found, n = module.PhraseAutomaton.united([automaton, automaton])
    assert (found == phrases).all() and (n == 2 * counts).all()
    beginnings = {tuple(p[:n]) for p in phrases.tolist() for n in (1, 2, 3) if p[n - 1]}
    assert len(automaton.word) < len(beginnings)  # states are shared
    asked = np.concatenate((phrases[::-1], [[99, 0, 0], [1, 99, 0], [1, 2, 99]])).astype(np.uint64)
    assert automaton.composed(asked).tolist() == [*counts[::-1], 0, 0, 0]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_BYTES", 2_000)
    draw = random.Random(3)
    vocabulary = ["New", "york", "city", "über", "Über", "of", "the", "\x00x", "a b", "don't", "-"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "!"])
             for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", " , "), (None, "New York City " * 40), ("en", "new york city. " * 700)] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = module.best_collocations(module.collocations(docs, least=4), limit=50)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, least=4, limit=50)


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string, phrase int, score string")
    assert module.best_collocations(module.collocations(empty)).collect() == []
    once = spark.createDataFrame([("en", "only one place for this")], "lang string, text string")
    assert module.collocations(once).collect() == []
