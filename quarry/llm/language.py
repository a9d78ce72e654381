"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

Each language gives every piece of a fixed public vocabulary a probability. The chance of a word is the
sum over all its segmentations of the product of their pieces' chances, which a forward pass finds
without listing them; a text's language is the one under which its words are likeliest.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, read_documents

UNDETERMINED = "und"
# Labelled documents per language that the piece counts are taken from, at most (about; chosen by a hash).
TRAINING_DOCUMENTS = 3_000
# Words that a task remembers between batches; beyond it the memory starts afresh.
REMEMBERED_WORDS = 250_000
# Longer runs of letters (as in scripts without spaces) are read by themselves, with sums that are scaled as they go.
LONGEST_SHARED = 24
UNKNOWN_LETTER = 1e-7
START = "▁"  # marks the start of a word in the vocabulary
_WORDS = re.compile(r"[^\W\d_]+")


def _letters_only(text: str | None) -> list[str]:
    return [w for w in _WORDS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


@dataclass
class LanguageModel:
    """Chance of each piece under each language (in the order of ``languages``)."""

    languages: list[str]
    chances: dict[str, tuple[float, ...]]

    def scorer(self) -> "WordScorer":
        return WordScorer(self)


class WordScorer:
    """Log-likelihoods of words under every language, each distinct word worked out once."""

    def __init__(self, model: LanguageModel):
        self.chances, self.width = model.chances, len(model.languages)
        self.reach: dict[str, int] = {}
        for piece in model.chances:
            for end in {piece[-1:], piece[-2:]}:
                self.reach[end] = max(self.reach.get(end, 1), len(piece))
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, self.width))

    def learn(self, words: set[str]) -> None:
        """Forward pass over the sorted words: a prefix shared with the word before keeps its sums."""
        chances, reach, unknown = self.chances, self.reach, (UNKNOWN_LETTER,) * self.width
        nothing = (0.0,) * self.width
        sums, previous, found = [(1.0,) * self.width], "", []
        long = [word for word in words if len(word) > LONGEST_SHARED]
        for word in sorted(words.difference(long)):
            marked = START + word
            shared = 0
            for a, b in zip(previous, marked):
                if a != b:
                    break
                shared += 1
            del sums[shared + 1:]
            for end in range(len(sums), len(marked) + 1):
                total = nothing
                for start in range(max(0, end - max(reach.get(marked[end - 1:end], 1), reach.get(marked[max(0, end - 2):end], 1))), end):
                    chance = chances.get(marked[start:end])
                    if chance is None:
                        if start < end - 1:
                            continue
                        chance = unknown
                    total = [t + s * c for t, s, c in zip(total, sums[start], chance)]
                sums.append(total)
            self.rows[word] = len(self.scores) + len(found)
            found.append(sums[-1])
            previous = marked
        if found:
            self.scores = np.concatenate((self.scores, np.log(np.array(found))))
        if long:
            self.rows.update(zip(long, range(len(self.scores), len(self.scores) + len(long))))
            self.scores = np.concatenate((self.scores, [self.long_word(word) for word in long]))

    def long_word(self, word: str) -> np.ndarray:
        """Log-likelihoods of a run of letters of any length.

        The sums of the last letters are divided by the latest one at every step, and its logarithm is kept, so that
        none underflows.
        """
        marked, longest = START + word, max(self.reach.values(), default=1)
        recent, logs = [np.ones(self.width)], np.zeros(self.width)  # sums of the prefixes that end last, the latest at the end
        for end in range(1, len(marked) + 1):
            total = np.zeros(self.width)
            for back, before in enumerate(reversed(recent), 1):
                chance = self.chances.get(marked[end - back:end])
                if chance is not None:
                    total += before * chance
                elif back == 1:
                    total += before * UNKNOWN_LETTER
            logs += np.log(total)
            recent = [r / total for r in recent[1 - longest:]] if longest > 1 else []
            recent.append(np.ones(self.width))
        return logs

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """Log-likelihood of each list of words under each language."""
        if len(self.rows) > REMEMBERED_WORDS:
            self.forget()
        self.learn({w for words in texts for w in words}.difference(self.rows))
        return np.array([self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(0)
                         for words in texts]).reshape(len(texts), self.width)


def vocabulary_at(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The piece vocabulary's file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_pieces(processor: sentencepiece.SentencePieceProcessor, rows: pd.DataFrame) -> pd.DataFrame:
    """How often (``n``) each ``piece`` occurs in the texts of each ``lang``; holds the pieces of one text at a time."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in zip(rows["lang"], rows["text"]):
        counts[lang].update(processor.encode(" ".join(_letters_only(text)), out_type=str))
    found = [(lang, piece, n) for lang, pieces in counts.items() for piece, n in pieces.items()]
    return pd.DataFrame(found, columns=["lang", "piece", "n"])


def learn_languages(labelled: DataFrame, vocabulary: bytes, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Piece chances per language from documents with ``doc_id``, ``text`` and a trusted ``lang``.

    Counts the vocabulary's pieces in about ``per_language`` documents of each language (all, if fewer).
    Rows without text or lang are left out; without any labelled row the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sent = labelled.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        processor = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        for rows in batches:
            yield count_pieces(processor, rows)

    counted = (labelled.where(draw < F.element_at(share, F.col("lang"))).select("text", "lang")
               .mapInPandas(count, "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")))
    languages = sorted(sizes)
    at = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for lang, piece, n in counted.collect():  # at most the vocabulary's size for each language
        counts.setdefault(piece, np.full(len(languages), 0.1))[at[lang]] += n
    totals = sum(counts.values(), np.ones(len(languages)))
    return LanguageModel(languages, {piece: tuple((n / totals).tolist()) for piece, n in counts.items()})


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is the predicted language's share of the likelihood (0 to 1). A text that is NULL or has no
    letter is ``und`` with score 0, and so is every text if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        languages = sent.value.languages
        scorer = sent.value.scorer()

        def compute(columns: dict[str, list]) -> dict[str, object]:
            predicted, scores = [], []
            for at in range(0, len(columns["text"]), 500):
                texts = [_letters_only(t) for t in columns["text"][at:at + 500]]
                if not languages:
                    texts = [[] for _ in texts]
                for words, row in zip(texts, scorer.score(texts) if languages else texts):
                    if not words:
                        predicted.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    best = int(np.argmax(row))
                    predicted.append(languages[best])
                    scores.append(1 / math.fsum(np.exp(row - row[best])))
            return {"lang_pred": predicted, "score": scores}

        return compute

    return add_columns(docs, "lang_pred string, score double", start)


def held_out(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``: true for the fifth of the ids kept away from training (false for a NULL id)."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return docs.withColumn("held_out", F.coalesce(fold == 0, F.lit(False)))


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled documents that are not held out."""
    docs = held_out(read_documents(spark, folder))
    model = learn_languages(docs.where("doc_id is not null and not held_out"), vocabulary_at())
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
