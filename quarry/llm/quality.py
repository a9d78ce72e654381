"""Quality classification without labels: heuristic votes, weighed by how far they prove reliable.

A few rough rules vote on each text (good, bad, or no vote). Expectation-maximisation over the counts of
vote patterns estimates how accurate every rule is, and so how likely each pattern means a good text.
Those likelihoods train a linear scorer on hashed character triples, which rates every whole text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, read_documents, text_bytes, word_bounds, word_hashes

NO_VOTE, BAD, GOOD = 0, 1, 2
# Each rule: the measure up to which it votes good (if it ever does), and from which it votes bad.
RULES = {
    "symbols": (None, 0.10),  # share of characters other than letters, digits, white space and . , - ' "
    "repeats": (None, 0.25),  # share of words that equal the word before
    "capitals": (None, 0.50),  # share of capitals among A-Z and a-z
    "columns": (None, 0.15),  # vertical bars and tabs per word
    "long words": (0.90, 0.97),  # share of words other than short ones in lower case, of which prose has many (a repeated one counts once)
}
FEWEST_WORDS = 12  # in shorter texts the last rule doesn't vote
BUCKETS = 2048
# Documents that the linear scorer is trained on, at most (about; chosen by a hash of the id).
TRAINING_DOCUMENTS = 6_000
# Texts scored from here up are kept.
KEPT_FROM = 0.5

_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(0x09, 0x0E), 0x20, *b".,-'\"", *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Triples are taken over bytes with digits read as 0 and letters beyond ASCII as one.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[48:58], _FOLDED[128:] = 48, 128


_SMALL = np.zeros(256, np.int64)
_SMALL[[*range(97, 123), *range(128, 256)]] = 1


def measures(text: str) -> dict[str, float]:
    """The rules' measures of a text that has at least one word."""
    raw = text_bytes(text)
    start, end = word_bounds(raw)
    words = word_hashes(text)
    kinds = np.bincount(raw, minlength=256)
    capitals, letters = kinds[65:91].sum(), kinds[65:91].sum() + kinds[97:123].sum()
    small = np.concatenate(([0], np.cumsum(_SMALL[raw])))
    size, fresh = end - start, np.concatenate(([True], words[1:] != words[:-1]))
    return {
        "symbols": 1 - kinds[_PLAIN].sum() / len(raw),
        "repeats": 1 - fresh.mean(),
        "capitals": capitals / max(letters, 1),
        "columns": (kinds[124] + kinds[9]) / len(words),
        "long words": 0.93 if len(words) < FEWEST_WORDS else 1 - np.count_nonzero(fresh & (size <= 4) & (small[end] - small[start] == size)) / len(words),
    }


def votes(text: str | None) -> int:
    """All rules' votes as one number, a base-3 digit each; a text without words gets only bad votes."""
    found = measures(text) if text and not text.isspace() else dict.fromkeys(RULES, 1.0)
    pattern = 0
    for rule, (good, bad) in RULES.items():
        pattern = pattern * 3 + (BAD if found[rule] >= bad else GOOD if good and found[rule] <= good else NO_VOTE)
    return pattern


def likely_good(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Chance that a text with each vote pattern is good, by expectation-maximisation over the patterns' counts.

    The rules are taken as independent given the text's true class. A start from the majority of votes
    settles which class is the good one.
    """
    keys = sorted(patterns)
    digits = np.array([[p // 3**k % 3 for k in range(len(RULES))][::-1] for p in keys]).reshape(len(keys), -1)
    weight = np.array([patterns[p] for p in keys], float)
    good = 0.5 + 0.45 * np.sign((digits == GOOD).sum(1) - 2 * (digits == BAD).sum(1))
    cast = np.stack([digits == v for v in (NO_VOTE, BAD, GOOD)], axis=2).astype(float)
    for _ in range(rounds):
        chances = []
        for share in (good, 1 - good):
            mass = np.einsum("p,prv->rv", weight * share, cast) + 0.5
            chances.append(np.log(mass / mass.sum(1, keepdims=True)))
        prior = (np.dot(weight, good) + 1) / (weight.sum() + 2)
        odds = np.log(prior / (1 - prior)) + np.einsum("prv,rv->p", cast, chances[0] - chances[1])
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(keys, good.tolist()))


def features(text: str | None) -> np.ndarray:
    """Root frequencies of hashed character triples; the first buckets also tell, in tenths, how many words repeat."""
    found = np.zeros(BUCKETS, np.float32)
    if text:
        raw = _FOLDED[text_bytes(text)]
        triples = (raw[2:] * np.uint32(65599) + raw[1:-1]) * np.uint32(65599) + raw[:-2]
        triples = (triples * np.uint32(2654435761)) >> np.uint32(32 - 11)
        words = word_hashes(text)
        found += np.bincount(triples, minlength=BUCKETS) / max(len(triples), 1)
        found = np.sqrt(found)
        if again := round(10 * np.count_nonzero(words[1:] == words[:-1]) / max(len(words), 1)):
            found[:again] += 0.5
    return found


def train_linear(rows: np.ndarray, good: np.ndarray, rounds: int = 500, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression on soft labels."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    good = good.astype(np.float32)
    weights, speed = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    for _ in range(rounds):
        ahead = weights + 0.9 * speed
        slope = rows.T @ (1 / (1 + np.exp(-rows @ ahead)) - good) / len(rows) + penalty * ahead
        speed = 0.9 * speed - 4.0 * slope
        weights = weights + speed
    return weights


def classify_quality(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` without its text, with ``score`` and ``kept`` (a score of at least 0.5).

    Scores run from 0 (bad) to 1 (good). The rules' reliability is estimated from all documents, the
    scorer is trained on about ``training_documents`` of them. A text that is NULL or has no word scores 0.
    """
    spark = docs.sparkSession
    voted = add_columns(docs, "votes int", lambda: lambda c: {"votes": [votes(t) for t in c["text"]]}, drops=("text",))
    counted = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # at most 3^rules rows
    good = likely_good(counted) if counted else {}
    share = min(1.0, training_documents / max(1, sum(counted.values())))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) / 1_000_000
    sampled = add_columns(docs.where(draw < share).select("text"), "votes int, features binary", lambda: lambda c: {
        "votes": [votes(t) for t in c["text"]], "features": [features(t).astype(np.float16).tobytes() for t in c["text"]]}, drops=("text",)).collect()
    weights = None
    if sampled:
        rows = np.stack([np.frombuffer(r["features"], np.float16) for r in sampled]).astype(np.float32)
        weights = train_linear(rows, np.array([good[r["votes"]] for r in sampled]))
    model = spark.sparkContext.broadcast(weights)

    def compute(columns: dict[str, list]) -> dict[str, object]:
        line = model.value
        scores = [0.0 if not text or text.isspace() or line is None else
                  float(1 / (1 + np.exp(-features(text) @ line[:-1] - line[-1]))) for text in columns["text"]]
        return {"score": scores, "kept": [s >= KEPT_FROM for s in scores]}

    return add_columns(docs, "score double, kept boolean", lambda: compute, drops=("text",))


def run_classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without its labels."""
    return classify_quality(read_documents(spark, folder).select("doc_id", "text"))
