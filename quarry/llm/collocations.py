"""Collocations: phrases whose words stand together more often than their parts alone would explain.

Each shard of texts counts its phrases of up to three words and stores them in a weighted acyclic automaton:
arcs carry words and the counts of the phrases that end there, and states with equal arcs are stored once. An
automaton is cut into ranges by the (scrambled) prefix of its phrases. Per range, the automata of all shards
are united and their weights added. Phrases that stay rare go: every part of a frequent phrase is at least
as frequent, so nothing asked for later is lost. The counts of a candidate's parts are then looked up by
composing the parts asked of a range with its automaton.

Words are told apart by 64-bit hashes; their spelling travels with the single words only.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import _BASE, _BASE_INVERSE, _powers, mix, read_documents, saved, text_bytes

SHARD_BYTES = 12_000_000  # texts counted together in a task
RANGE_BYTES = 12_000_000  # texts for each range of prefixes
FEWEST_RANGES = 16
WORDS = 3  # in the longest phrase
UNKNOWN = "und"

_EDGE = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces
_EDGE[[0x20, 0x09]] = 1
_EDGE[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


class PhraseAutomaton:
    """Phrases (rows of up to three word hashes, filled up with zeros) with their counts.

    State ``s`` has the arcs ``first[s]`` to ``first[s + 1]``, each with a word, the count of the phrase that ends
    with it, and the state that longer phrases go on from (0: none). The last state is the start.
    """

    def __init__(self, first: np.ndarray, word: np.ndarray, count: np.ndarray, target: np.ndarray):
        self.first, self.word, self.count, self.target = first, word, count, target

    @classmethod
    def build(cls, phrases: np.ndarray, counts: np.ndarray) -> "PhraseAutomaton":
        """From distinct phrases; a phrase's beginnings need not be among them."""
        states: dict[bytes, int] = {b"": 0}
        target = np.zeros(0, np.int64)
        known = np.zeros((0, WORDS), np.uint64)  # prefixes that lead to the states in ``target``
        for size in range(WORDS, 0, -1):
            # The arcs of this depth: prefixes of ``size`` words, each with its own count and its state.
            own = (phrases[:, size - 1] > 0) & (phrases[:, size] == 0 if size < WORDS else True)
            rows = np.concatenate((phrases[own][:, :size], known[:, :size]))
            values = np.concatenate((np.stack((counts[own], np.zeros(own.sum(), np.int64)), 1), np.stack((np.zeros(len(target), np.int64), target), 1)))
            rows, values = _added(rows, values)
            packed = np.empty((len(rows), 3), np.uint64)
            packed[:, 0], packed[:, 1:] = rows[:, -1], values
            starts = np.flatnonzero(_changes(rows[:, :-1])) if size > 1 else np.zeros(min(1, len(rows)), np.int64)
            raw, edge = packed.tobytes(), (np.append(starts, len(rows)) * packed.itemsize * 3).tolist()
            # A state's arcs are complete here, so states with equal arcs can be one.
            keys = [raw[a:b] for a, b in zip(edge, edge[1:])]
            for key in dict.fromkeys(keys):
                states.setdefault(key, len(states))
            target = np.fromiter(map(states.__getitem__, keys), np.int64, len(keys))
            known = rows[starts]
        parts = list(states)
        flat = np.frombuffer(b"".join(parts), np.uint64).reshape(-1, 3)
        first = np.concatenate(([0], np.cumsum([len(p) // 24 for p in parts])))
        return cls(first, flat[:, 0], flat[:, 1].astype(np.int64), flat[:, 2].astype(np.int64))

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases with a count, beginnings before their continuations at each depth, and the counts."""
        found, counts = [np.zeros((0, WORDS), np.uint64)], [np.zeros(0, np.int64)]
        begin, state = np.zeros((min(1, len(self.word)), WORDS), np.uint64), np.full(min(1, len(self.word)), len(self.first) - 2)
        for depth in range(WORDS):
            size = self.first[state + 1] - self.first[state]
            arc = np.repeat(self.first[state] - np.cumsum(size) + size, size) + np.arange(size.sum())
            begin = np.repeat(begin, size, axis=0)
            begin[:, depth] = self.word[arc]
            ends = self.count[arc] > 0
            found.append(begin[ends])
            counts.append(self.count[arc][ends])
            goes_on = self.target[arc] > 0
            begin, state = begin[goes_on], self.target[arc][goes_on]
        return np.concatenate(found), np.concatenate(counts)

    def composed(self, asked: np.ndarray) -> np.ndarray:
        """Counts of the phrases asked for (0 if absent): both are followed arc by arc at once."""
        result = np.zeros(len(asked), np.int64)
        if not len(self.word):
            return result
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)).astype(np.uint64)
        order = np.lexsort((self.word, owner))
        arcs = np.stack((owner, self.word), 1)[order]
        row, state = np.arange(len(asked)), np.full(len(asked), len(self.first) - 2)
        for depth in range(WORDS):
            at = _find(arcs, np.stack((state.astype(np.uint64), asked[row, depth]), 1))
            row, arc = row[at >= 0], order[at[at >= 0]]
            ends = asked[row, depth + 1] == 0 if depth + 1 < WORDS else np.ones(len(row), bool)
            result[row[ends]] = self.count[arc[ends]]
            row, state = row[~ends], self.target[arc[~ends]]
        return result

    def to_bytes(self) -> bytes:
        numbers = (np.diff(self.first), self.count, self.target)
        return pickle.dumps((self.word, *(n.astype(np.min_scalar_type(n.max(initial=0))) for n in numbers)))

    @classmethod
    def from_bytes(cls, raw: bytes) -> "PhraseAutomaton":
        word, *numbers = pickle.loads(raw)
        size, count, target = (n.astype(np.int64) for n in numbers)
        return cls(np.concatenate(([0], np.cumsum(size))), word, count, target)

    @classmethod
    def united(cls, automata: list["PhraseAutomaton"]) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of all automata in order, with the sums of their counts."""
        found, counts = zip(*(a.phrases() for a in automata))
        rows, values = _added(np.concatenate(found), np.concatenate(counts)[:, None])
        return rows, values[:, 0]


def _changes(rows: np.ndarray) -> np.ndarray:
    """True for rows that differ from the one before."""
    return np.concatenate((np.ones(min(1, len(rows)), bool), (rows[1:] != rows[:-1]).any(1)))


def _added(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in order, with the sums of their values."""
    if not len(rows):
        return rows, values
    order = np.lexsort(rows.T[::-1])
    rows, values = rows[order], values[order]
    starts = np.flatnonzero(_changes(rows))
    return rows[starts], np.add.reduceat(values, starts)


def _find(arcs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted pair among the ordered pairs ``arcs``; -1 if absent."""
    kind = [("a", np.uint64), ("b", np.uint64)]
    have, ask = np.ascontiguousarray(arcs).view(kind)[:, 0], np.ascontiguousarray(wanted).view(kind)[:, 0]
    at = np.minimum(np.searchsorted(have, ask), len(have) - 1)
    return np.where(have[at] == ask, at, -1)


def _word_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each word, worked out for about a megabyte of text at a time."""
    found, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + (1 << 20))))
        size = end[to - 1] - low
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((_FOLDED[raw[low:low + size]] + np.uint64(1)) * _powers(_BASE, size), out=total[1:])
        found[at:to] = mix((total[end[at:to] - low] - total[start[at:to] - low]) * _powers(_BASE_INVERSE, size)[start[at:to] - low])
        at = to
    return found


def _range_of(phrases: np.ndarray, ranges: int) -> np.ndarray:
    """Range of each phrase: equal parts of the scrambled order of prefixes of up to two words."""
    scrambled = mix(phrases[:, 0] * np.uint64(0x9E3779B97F4A7C15) + phrases[:, 1])
    return ((scrambled >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def shard_phrases(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, dict[int, str]]:
    """Phrases of up to three words within the pieces of the texts, their counts, and the words' spelling."""
    raw = text_bytes("\n".join(t or "" for t in texts))
    edge = _EDGE[raw]
    border = np.flatnonzero(np.diff(edge == 0, prepend=False, append=False))
    start, end = border[::2], border[1::2]
    if not len(start):
        return np.zeros((0, WORDS), np.uint64), np.zeros(0, np.int64), {}
    word = np.maximum(_word_hashes(raw, start, end), np.uint64(1))  # zero fills up shorter phrases
    breaks = np.concatenate(([0], np.cumsum(edge == 2)))[start]
    distinct, at, number = np.unique(word, return_index=True, return_inverse=True)
    folded = _FOLDED[raw].tobytes()
    spelling = {int(w): folded[a:b].decode("utf-8", "surrogatepass") for w, a, b in zip(distinct, start[at], end[at])}
    # Numbers instead of hashes while counting: a pair of words, and a pair with a third one, fit in 64 bits.
    kinds, found, counts = len(distinct), [], []
    unit, counted = np.unique(number, return_counts=True)
    found.append(distinct[unit][:, None])
    counts.append(counted)
    joined = breaks[1:] == breaks[:-1]
    pairs, pair_number, counted = np.unique(number[:-1][joined] * kinds + number[1:][joined], return_inverse=True, return_counts=True)
    found.append(np.stack((distinct[pairs // kinds], distinct[pairs % kinds]), 1))
    counts.append(counted)
    pair_at = np.full(len(number), -1)
    pair_at[:-1][joined] = pair_number
    longer = np.flatnonzero(joined[:-1] & joined[1:])
    triples, counted = np.unique(pair_at[longer] * kinds + number[longer + 2], return_counts=True)
    begin = pairs[triples // kinds]
    found.append(np.stack((distinct[begin // kinds], distinct[begin % kinds], distinct[triples % kinds]), 1))
    counts.append(counted)
    phrases = np.zeros((sum(map(len, found)), WORDS), np.uint64)
    row = 0
    for part in found:
        phrases[row:row + len(part), :part.shape[1]] = part
        row += len(part)
    return phrases, np.concatenate(counts), spelling


_AUTOMATON = "lang string, range int, automaton binary, words binary, names array<string>, total long"


def _row(lang: str, range_: int, phrases: np.ndarray, counts: np.ndarray, spelling: dict[int, str], total: int) -> tuple:
    """One range of an automaton."""
    single = phrases[phrases[:, 1] == 0][:, 0]
    automaton = PhraseAutomaton.build(phrases, counts)
    return lang, range_, automaton.to_bytes(), single.tobytes(), [spelling[w] for w in single.tolist()], total


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"lang": pa.string(), "range": pa.int32(), "automaton": pa.binary(), "words": pa.binary(), "names": pa.list_(pa.string()), "total": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types.values())], names=list(types))


def _shards(docs: DataFrame, ranges: int) -> DataFrame:
    """Automata of the texts that each task reads, cut into ranges."""
    def counted(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        phrases, counts, spelling = shard_phrases(texts)
        total = int(counts[phrases[:, 1] == 0].sum())
        place = _range_of(phrases, ranges)
        order = np.argsort(place, kind="stable")
        phrases, counts, place = phrases[order], counts[order], place[order]
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(place))):
            yield _batch([_row(lang, int(place[a]), phrases[a:b], counts[a:b], spelling, total if a == 0 else 0)])

    def run(batches):
        waiting: dict[str, list[str]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                waiting.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if sum(size.values()) > SHARD_BYTES:
                    largest = max(size, key=size.get)
                    size.pop(largest)
                    yield from counted(largest, waiting.pop(largest))
        for lang, texts in waiting.items():
            yield from counted(lang, texts)

    return docs.mapInArrow(run, _AUTOMATON)


def _united(shards: DataFrame, least: int) -> DataFrame:
    """One automaton for each language and range, without phrases found fewer than ``least`` times."""
    def finish(key: tuple, parts: list[PhraseAutomaton], spelling: dict[int, str], total: int) -> pa.RecordBatch:
        phrases, counts = PhraseAutomaton.united(parts)
        often = counts >= least
        return _batch([_row(*key, phrases[often], counts[often], spelling, total)])

    def run(batches):
        key, parts, spelling, total = None, [], {}, 0
        for batch in batches:
            for lang, range_, automaton, words, names, count in zip(*(batch.column(c).to_pylist() for c in ("lang", "range", "automaton", "words", "names", "total"))):
                if (lang, range_) != key:
                    if parts:
                        yield finish(key, parts, spelling, total)
                    key, parts, spelling, total = (lang, range_), [], {}, 0
                parts.append(PhraseAutomaton.from_bytes(automaton))
                spelling.update(zip(np.frombuffer(words, np.uint64).tolist(), names))
                total += count
        if parts:
            yield finish(key, parts, spelling, total)

    return shards.repartition("lang", "range").sortWithinPartitions("lang", "range").mapInArrow(run, _AUTOMATON)


def _columns(phrases: np.ndarray) -> dict[str, np.ndarray]:
    return {f"w{i}": phrases[:, i].view(np.int64) for i in range(WORDS)}


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack([rows[f"w{i}"].to_numpy(np.int64) for i in range(WORDS)], 1).view(np.uint64)


def _part(phrases: np.ndarray, first: int, last: int) -> np.ndarray:
    part = np.zeros_like(phrases)
    part[:, :last - first] = phrases[:, first:last]
    return part


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, ranges: int | None = None) -> DataFrame:
    """Scored phrases of two and three words of each ``lang`` of ``docs`` (NULL: ``und``).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, then into words at spaces and tabs.
    Phrases lie within a piece; overlapping places all count. With ``a`` places of a phrase, and ``l`` and ``r`` of the
    parts before and after a cut, a cut scores ``1000000 * a * a / (l * r)`` rounded down, and a phrase as its lowest cut,
    the first of equal ones. Phrases with fewer than ``least`` places are left out, and so are those inside a longer
    one that has at least ``covered_percent`` percent of their places.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. NULL and empty
    texts have no words. Repeated rows count each time.
    """
    texts = docs.where("text is not null and text <> ''").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    if ranges is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ranges = max(FEWEST_RANGES, -(-size // RANGE_BYTES))
    united = saved(_united(_shards(texts, ranges), least), "phrase-ranges")

    def ask(batches):
        """Parts of a range's phrases, each asked once of the range that counts it."""
        for batch in batches:
            for lang, asker, raw in zip(*(batch[c] for c in ("lang", "range", "automaton"))):
                phrases, counts = PhraseAutomaton.from_bytes(raw).phrases()
                pairs, triples = phrases[:, 2] == 0, phrases[:, 2] > 0
                pairs &= phrases[:, 1] > 0
                longer = pairs | triples
                singles = [_part(phrases[longer], i, i + 1) for i in range(2)] + [_part(phrases[triples], 2, 3)]
                twos = [_part(phrases[triples], i, i + 2) for i in range(2)]
                asked = np.concatenate(singles + twos)
                inside = np.concatenate([np.zeros(sum(map(len, singles)), np.int64), counts[triples], counts[triples]])
                frame = pd.DataFrame({**_columns(asked), "longer": inside}).groupby(["w0", "w1", "w2"], as_index=False)["longer"].max()
                yield frame.assign(lang=lang, asker=asker, range=_range_of(_matrix(frame), ranges))

    asked = united.select("lang", "range", "automaton").mapInPandas(ask, "lang string, range int, asker int, w0 long, w1 long, w2 long, longer long")

    def answer(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """Counts and spelling for all askers; what longer phrases say about this range's own pairs stays here."""
        if not len(own) or not len(asked):
            return pd.DataFrame(columns=["lang", "range", "w0", "w1", "w2", "n", "name", "longer"])
        row = own.iloc[0]
        asked = asked.assign(n=PhraseAutomaton.from_bytes(row["automaton"]).composed(_matrix(asked)))
        names = dict(zip(np.frombuffer(row["words"], np.int64).tolist(), row["names"]))
        asked["name"] = [names.get(w) if not second else None for w, second in zip(asked["w0"], asked["w1"])]
        inside = asked[asked["w1"] != 0].groupby(["w0", "w1", "w2"], as_index=False)["longer"].max()
        return pd.concat([asked.assign(range=asked["asker"], longer=0), inside.assign(lang=row["lang"], range=row["range"], n=0, name=None)])[
            ["lang", "range", "w0", "w1", "w2", "n", "name", "longer"]]

    keys = ("lang", "range")
    answers = saved(united.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        answer, "lang string, range int, w0 long, w1 long, w2 long, n long, name string, longer long"), "phrase-parts")

    def score(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(own) and len(answers):
            known: dict[tuple, int] = {}
            covered: dict[tuple, int] = {}
            names = {}
            for w0, w1, w2, n, name, longer in answers[["w0", "w1", "w2", "n", "name", "longer"]].itertuples(index=False):
                if n:
                    known[w0, w1, w2] = n
                    names[w0] = name if name is not None else names.get(w0)
                else:
                    covered[w0, w1, w2] = longer
            phrases, counts = PhraseAutomaton.from_bytes(own.iloc[0]["automaton"]).phrases()
            for (w0, w1, w2), a in zip(phrases.view(np.int64).tolist(), counts.tolist()):
                if not w1 or 100 * covered.get((w0, w1, w2), 0) >= covered_percent * a:
                    continue
                cuts = [((w0, 0, 0), (w1, w2, 0))] + ([((w0, w1, 0), (w2, 0, 0))] if w2 else [])
                points, at = min((1_000_000 * a * a // (known[x] * known[y]), i) for i, (x, y) in enumerate(cuts))
                phrase = " ".join(names[w] for w in (w0, w1, w2) if w)
                rows.append((own.iloc[0]["lang"], phrase, a, known[cuts[at][0]], known[cuts[at][1]], points))
        return pd.DataFrame(rows, columns=["lang", "phrase", "a", "l", "r", "score"])

    scored = united.groupBy(*keys).cogroup(answers.groupBy(*keys)).applyInPandas(score, "lang string, phrase string, a long, l long, r long, score long")
    totals = united.groupBy("lang").agg(F.sum("total").alias("n"))
    return saved(scored, "phrases").join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_collocations(found: DataFrame, limit: int = 2000) -> DataFrame:
    """The first ``limit`` of each language with their ``rank``: by score, then count, both from the highest, then phrase."""
    order = (F.desc("score"), F.desc("a"), "phrase")
    for parts in (64, 1):  # a language's best are among the best of its parts
        part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
        found = ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return found


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return best_collocations(collocations(read_documents(spark, folder)))
