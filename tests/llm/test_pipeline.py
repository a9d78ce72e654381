"""The corpus pipeline on small made-up documents with odd rows and clashing columns."""

import random

import numpy as np

import corpus_pipeline
from quarry.llm import language

WORDS = {"en": "the river and a stone under old trees while we walk home".split(), "de": "der Fluss und ein Stein unter alten Bäumen wenn wir gehen".split()}
CLASHING = "score string, size string, target string, taken string, position string, n_entities string, kept string, others string, lang_pred string"


def made_up(lang, seed, size=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) for _ in range(size))


def rows():
    texts = [(i, made_up("en" if i % 2 else "de", i), "en" if i % 2 else "de") for i in range(1, 13)]
    texts += [(20, texts[0][1] + " more", "en"), (21, None, "en"), (22, "", None), (23, "12 34", "de"), (24, made_up("en", 99) + " Mail ann@example.org now", None),
              texts[1], (None, made_up("de", 55), "de")]
    return [(i, t, lang, None if i == 5 else f"site{(i or 0) % 3}", len(t or ""), *CLASHING.split(" string")[:9]) for i, t, lang in texts]


def test_every_stage_keeps_the_callers_columns(spark, tmp_path):
    docs = spark.createDataFrame(rows(), f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")
    own = [f.split()[0] for f in CLASHING.split(", ")]
    values = {tuple(r) for r in docs.select(*own).distinct().collect()}
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, str(tmp_path))
        assert made.columns == docs.columns and made.dtypes == docs.dtypes, name
        docs = corpus_pipeline.saved(made, "test-stage")
        assert {tuple(r) for r in docs.select(*own).distinct().collect()} == values, name
        sizes.append(docs.count())
    assert sizes[:3] == [16, 14, 14]  # no letters: 21, 22, 23; a near-copy and a repeated row
    texts = {r.doc_id: r for r in docs.collect()}
    assert all(r.lang and r.n_chars == len(r.text) for r in texts.values()) and "ann@example.org" not in str(texts)
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert encoded.count() == sizes[3] and encoded.where("size(token_ids) <> n_tokens or n_tokens = 0").count() == 0


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_runs_of_letters_are_summed_like_short_ones(monkeypatch):
    chances = {p: (0.1 * len(p), 0.3 / len(p)) for p in ("▁", "▁a", "ab", "b", "aba", "bb")}
    model, words = language.LanguageModel(["x", "y"], chances), {"abababbz", "abab", "b"}
    short, long = model.scorer(), model.scorer()
    short.learn(words)
    monkeypatch.setattr(language, "LONGEST_SHARED", 2)
    long.learn(words)
    for word in words:
        assert np.allclose(short.scores[short.rows[word]], long.scores[long.rows[word]])
    assert np.isfinite(long.long_word("ab" * 5000)).all()
