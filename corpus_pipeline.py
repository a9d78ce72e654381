"""From raw documents to the token ids of a training corpus, in five stages.

Each stage takes (spark, docs, folder) and returns documents with the columns it got; the last returns their
encodings. Its result is written as Parquet and read again as the next stage's input, so a lost executor
costs at most one stage's work.

Columns beside those of documents keep their values, whatever their names, up to the last stage. There, one named like
a column of the encoding is replaced. Repeated rows stay once, documents without text or letters go, and an empty table
gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, language, mixing, near_copies, private
from quarry.llm.batches import read_documents, saved

# Key of the surrogates for private data; set a secret one for real corpora.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "example key")


def _packed(docs: DataFrame, *read: str) -> DataFrame:
    """The columns that an operator reads, and all others in the one column ``others``, so that none is replaced."""
    return docs.select(*read, F.struct(*[f"`{c}`" for c in docs.columns if c not in read]).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    others = set(packed.schema["others"].dataType.names)
    return packed.select(*[F.col("others").getField(c).alias(c) if c in others else F.col(f"`{c}`") for c in docs.columns])


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in. Texts without a letter go."""
    model = language.learn_languages(docs.where("doc_id is not null"), language.vocabulary_at())
    known = language.identify_language(_packed(docs, "text", "lang"), model).where(F.col("lang_pred") != language.UNDETERMINED)
    return _unpacked(known.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id. Repeated rows stay once."""
    gone = near_copies.find_near_copies(docs.select("doc_id", "text"), similarity=0.8).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for private data; ``n_chars`` follows the text."""
    replaced = private.replace_private(_packed(docs, "text", "n_chars"), SURROGATE_KEY)
    return _unpacked(replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target asks for, in training order."""
    return _unpacked(mixing.as_mixed(_packed(docs, "doc_id", "text", "source")), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their count, the decoded text and digests of both."""
    # The stages before leave the executors' heaps grown, so workers get by with less memory here.
    return bpe.encode_documents(docs, bpe.definition_at(), ids=True, at_once=1_000_000, remembered=(60_000, 80_000))


STAGES = [
    ("language", keep_identified),
    ("near copies", drop_near_copies),
    ("private data", replace_private_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
