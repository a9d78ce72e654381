"""Text operators against brute force, the tokenizer library, and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import bpe, fingerprints, language, licenses, near_copies, private, quality, repeats

WORDS = "red green blue stone river cloud apple train window garden paper silver winter summer".split()


def made_up(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(size))


# Odd rows: NULL, empty, blank, repeated, NULL id; the extra columns clash with names that operators add.
ODD = [(1, made_up(1, 200)), (2, made_up(1, 200)), (3, None), (4, ""), (5, " \n"), (6, made_up(6, 4)), (None, made_up(7, 50)),
       (8, made_up(8, 9000)), (8, made_up(8, 9000)), (9, "Licensed under the MIT License")]
SCHEMA = "doc_id long, text string, score string, labels int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encoder():
    return bpe.TrieEncoder(bpe.definition_at())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "the", "in", "'s", "S", "Σ", "é", "İ", " ", "\x1c", " ", "\n", "½", "!!", "<|endoftext|>",
                                 "<|", "日本", "ing", "'ll", "ß", "\x00", "ﬁ"]) | st.text(max_size=3), max_size=15).map("".join))
def test_encoding_equals_the_library(encoder, library, text):
    (raw, decoded), = encoder.encode([text])
    expected = library.encode(text, add_special_tokens=False).ids
    assert list(struct.unpack(f"<{len(raw) // 4}I", raw)) == expected
    assert decoded == library.decode(expected, skip_special_tokens=False)


def test_encode_documents(odd, none, library):
    rows = bpe.encode_documents(odd, bpe.definition_at(), ids=True).collect()
    expected = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD)
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in rows) == expected
    assert bpe.encode_documents(none, bpe.definition_at()).count() == 0
    frugal = bpe.encode_documents(odd, bpe.definition_at(), ids=True, at_once=10, remembered=(0, 0)).collect()
    assert Counter(map(str, frugal)) == Counter(map(str, rows))


def test_license_phrases_and_notices(spark, odd, none):
    texts = ["no license here", "Released under the MIT License.", "cc by nc, cc by nc", "GNU General Public License, version 3",
             "Apache License, Version 1", "under the mit", "words " * 500 + "Licensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(found[i].n_base, found[i].base_labels, found[i].labels) for i in range(7)] == [
        (0, "", ""), (1, "mit", "mit"), (2, "cc-by-nc", "cc-by-nc"), (0, "", "gpl-3"), (0, "", ""), (0, "", ""), (1, "apache-2", "apache-2")]
    assert (found[2].first_word, found[2].last_word, found[6].first_word, found[0].first_word) == (0, 3, 503, None)
    assert licenses.scan_licenses(odd).count() == len(ODD) and licenses.scan_licenses(none).count() == 0


@pytest.mark.parametrize("label, header", [
    ("gpl-2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("gpl-3", "Foobar is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public "
             "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
             "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
              "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("mit", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
            'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy'),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
])
def test_standard_headers_get_their_own_label_only(label, header):
    words = licenses.words_of("first words " * 30 + header + " last words" * 30)
    assert {b[0] for b in licenses.NoticeIndex(licenses.NOTICES, {}, licenses.THRESHOLD).blocks(words)} == {label}


def test_every_block_with_enough_of_a_notice_is_found():
    pick, notice = random.Random(5), "a b c d e f g h i j"
    index = licenses.NoticeIndex([("x", notice)], {"a": 9, "b": 5}, 0.8)
    for _ in range(300):
        words = [pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(30)]
        expected = any(len(set(words[s:s + 10]) & set(notice.split())) >= 8 for s in range(21))
        assert not expected or index.blocks(words)


def _sets(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(spark, odd, none):
    pick, texts = random.Random(2), []
    for group in range(12):
        base = made_up(100 + group, 150).split()
        for _ in range(pick.randrange(1, 25)):
            copy = list(base)
            for _ in range(pick.randrange(0, 5)):
                copy[pick.randrange(150)] = "changed" + str(pick.randrange(1000))
            texts.append(" ".join(copy))
            base = copy if pick.random() < 0.3 else base
    sets = [_sets(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in near_copies.find_near_copies(docs).collect()}
    assert found == {i: (g, len(s)) for i, (g, s) in enumerate(zip(group, sets))}
    rows = near_copies.find_near_copies(odd).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (None, None), (8, 8), (8, 8), (9, 9)])
    assert near_copies.find_near_copies(none).count() == 0


def test_all_groups_of_a_large_region_are_compared(spark):
    # 3,000 texts share a passage and stay below the similarity; only the two of each pair reach it (58 of 68 shingles).
    passage, texts = made_up(70, 46), []
    for pair in range(1500):
        tail = [f"own{pair}x{i}" for i in range(21)]
        texts += [" ".join([passage, *tail]), " ".join([passage, *tail[:9], "other", *tail[10:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    region = (near_copies.describe(docs).join(docs, "doc_id")
              .selectExpr("1L as region", "doc_id as id", "doc_id as group", "signature", "text"))
    known = spark.createDataFrame([(0, 1)], "a long, b long")  # all other pairs are still to be found
    found = near_copies.links_between_groups(region, known, 0.85, 5).collect()
    assert {tuple(sorted(f)) for f in found} == {(i, i + 1) for i in range(2, len(texts), 2)}


@pytest.mark.parametrize("spread_bytes", [repeats.SPREAD_BYTES, 0])
def test_repeated_strings_equal_brute_force(spark, odd, none, spread_bytes):
    passage = made_up(50, 90)
    texts = [made_up(1, 100) + passage + made_up(2, 40), passage, made_up(3, 20) + passage[30:] + "ü", "ab " * 400, None, "", made_up(4, 10)]
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    expected = {}
    for number, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            gone[i:i + 400] |= counts[text[i:i + 400]] > 1
        expected[number] = (len(text), gone.sum(), bytes(b for b, g in zip(text, gone) if not g))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs, texts=True, spread_bytes=spread_bytes).collect()}
    assert found == expected
    assert repeats.remove_repeats(odd).count() == len(ODD) and repeats.remove_repeats(none).count() == 0


def test_suffix_index_equals_brute_force():
    pick = random.Random(3)
    for _ in range(100):
        texts = ["".join(pick.choice("abc") for _ in range(pick.randrange(40))).encode() for _ in range(pick.randrange(1, 6))]
        counts = Counter(t[i:i + 5] for t in texts for i in range(len(t) - 4))
        found = repeats.repeated_starts(texts, 5)
        assert [f.tolist() for f in found] == [[counts[t[i:i + 5]] > 1 for i in range(len(t) - 4)] for t in texts]


def test_fingerprints_follow_content(spark, odd, none):
    texts = [(i, made_up(i, 300)) for i in range(40)]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    by_id = dict(texts)
    for i, row in rows.items():
        text, following, size = by_id[i], by_id[(i - 1) % 40], len(by_id[i])
        edited = text[:size - size // 3] + following[:size // 3]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited > 0.45 > 0.35 > row.near_next
    shifted = fingerprints.likeness(fingerprints.fingerprint("x" + by_id[1]), fingerprints.fingerprint(by_id[1]))
    assert shifted > 0.9
    found = fingerprints.fingerprint_documents(odd).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in ODD)
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_piece_counts_hold_the_pieces_of_one_text_at_a_time():
    processor = sentencepiece.SentencePieceProcessor(model_proto=language.vocabulary_at())
    rows = pd.DataFrame({"lang": ["a", "b"] * 500, "text": [made_up(1, 300), made_up(2, 300)] * 500})
    tracemalloc.start()
    found = language.count_pieces(processor, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3_000_000  # all pieces at once take over 20 MB
    one = Counter(processor.encode(" ".join(language._letters_only(made_up(2, 300))), out_type=str))
    assert {r.piece: r.n for r in found.itertuples() if r.lang == "b"} == {p: 500 * n for p, n in one.items()}


def test_language_of_held_out_texts(spark, odd, none):
    forms = {"en": "the of and thing with that house water", "de": "der die und nicht schule straße wasser haus", "fr": "le la et que maison eau être école"}
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice(forms[lang].split()) for _ in range(20)), lang) for i, lang in enumerate(sorted(forms) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 60"), language.vocabulary_at())
    found = language.identify_language(docs.where("doc_id >= 60"), model).collect()
    assert len(found) == 30 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd_rows = language.identify_language(odd, model).collect()
    assert {r.doc_id for r in odd_rows if r.lang_pred == "und"} == {3, 4, 5}
    assert language.learn_languages(none.selectExpr("*", "text as lang"), language.vocabulary_at()).languages == []


def test_segmentations_are_summed():
    model = language.LanguageModel(["x"], {"▁": (0.5,), "▁a": (0.25,), "a": (0.5,), "b": (0.125,), "ab": (0.25,)})
    # ▁|a|b, ▁a|b, ▁|ab
    assert np.isclose(np.exp(model.scorer().score([["ab"]])[0, 0]), 0.5 * 0.5 * 0.125 + 0.25 * 0.125 + 0.5 * 0.25)


def test_quality_tells_prose_from_junk(spark, odd, none):
    pick = random.Random(6)
    prose = [" ".join(pick.choice(["the", "of", "and", "to", "river", "Garden", "window,", "silver."]) for _ in range(80)) for _ in range(300)]
    junk = ["&&& ".join(pick.choice(WORDS) for _ in range(80)) for _ in range(40)] + [(pick.choice(WORDS) + " ") * 80 for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    kept = {r.doc_id for r in quality.classify_quality(docs).where("kept").collect()}
    assert kept == set(range(300))
    assert {r.doc_id for r in quality.classify_quality(odd).where("score = 0").collect()} >= {3, 4, 5}
    assert quality.classify_quality(none).count() == 0


def test_surrogates(spark, odd, none):
    # The personal data in these texts is made up.
    texts = ["Mail ann.b@shop.example.com or ANN.B@SHOP.EXAMPLE.COM, call +1 (212) 555-0100.", "ann.b@shop.example.com from 10.1.2.3",
             "Herr Karl Maier und Frau Maier", 'token = "0123456789abcdef0123456789abcdef" 4111 1111 1111 1111', "Nothing here, 12 of 34.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in private.replace_private(docs, "k").collect()}
    assert [rows[i].n_entities for i in range(6)] == [3, 2, 2, 2, 0, 0]
    assert rows[4].text == texts[4] and rows[5].text is None
    first = rows[0].text.split()
    assert rows[1].text.split()[0] == first[1] and first[1] != "ann.b@shop.example.com" and first[1].endswith(".example.com")
    assert rows[0].text.startswith("Mail ") and "+1 (" in rows[0].text and rows[2].text.startswith("Herr ")
    assert any(name in rows[2].text for name in private.GIVEN_NAMES["latin", "male"])
    assert private.replace_private(odd, "k").count() == len(ODD) and private.replace_private(none, "k").count() == 0


def test_phone_groupings_and_names_that_recur(spark):
    # The names and numbers are made up.
    texts = ["Call +1 415 555 2671 or +49 30 1234567 or 030 1234567 or 415 555 2671.", "Mr John Smith came. John Smith paid. Mr Smith left.",
             "Mr Juan Carlos García and Mrs Smith"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in private.replace_private(docs, "k").collect()}
    assert [rows[i].n_entities for i in range(3)] == [4, 3, 2]
    assert not any(number in rows[0].text for number in ("555 2671", "1234567"))
    words = rows[1].text.replace(".", "").split()
    assert words[1:3] == words[4:6] and words[8] == words[2] == rows[2].text.split()[-1]
    assert not set("John Smith Juan Carlos García".split()) & set(words + rows[2].text.split())


def test_more_names_and_mailboxes_than_short_surrogates(spark):
    # The names and addresses are made up: more of them than three syllables or one letter can tell apart.
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [(f"N{a}{b}{c}", "male") for a in letters for b in letters for c in letters[:8]]
    mailboxes = [(f"{a}@{b}.com", None) for a in letters for b in letters]
    table = private.surrogate_table(spark.createDataFrame(names + mailboxes, "value string, gender string"), "k").collect()
    assert len({r.surrogate for r in table}) == len(table) == len(names) + len(mailboxes)
    assert not {r.surrogate for r in table} & {r.value for r in table}


def test_colliding_surrogates_are_drawn_anew(spark):
    values = spark.createDataFrame([(f"{a}.{b}.1.1", None) for a in range(1, 60) for b in range(60)]
                                   + [(f"Aa{chr(97 + a)}{chr(97 + b)}", "male") for a in range(26) for b in range(26)], "value string, gender string")
    table = private.surrogate_table(values, "k").collect()
    assert len({r.surrogate for r in table}) == len(table) == 59 * 60 + 26 * 26
    assert not {r.surrogate for r in table} & {r.value for r in table}


def test_pipeline_stages_drop_near_copies_and_keep_token_ids(spark, library):
    pipeline = pytest.importorskip("corpus_pipeline")
    words = made_up(90, 104).split()
    copy = [*words[:50], "other", *words[51:70], "another", *words[71:]]  # 90 of 110 runs of five words in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    ids = {r.doc_id: r.token_ids for r in pipeline.encode(spark, docs, "").collect()}
    assert ids[1] == library.encode(" ".join(words), add_special_tokens=False).ids
