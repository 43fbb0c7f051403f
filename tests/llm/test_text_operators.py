"""Operators on training text against brute force, exact round trips, and
odd rows: nulls, empty and long texts, repeats, and columns with other uses.
All texts here are made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from parcelscope.llm import (boosted_trees, decontamination, entropy_coder, jaccard_join, licenses,
                             mixing, quality, quotations, secrets_scan, token_files, tokens,
                             toxicity, url_filter)
from parcelscope.session import new_work_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, id long, n long, grp string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 7, 7, "x") for i, t, s in rows], DOCS)


def sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    rng = np.random.default_rng(3)
    base = sentence(rng, 120).split()
    rows = [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, "one two", "b"),
            (5, "One  TWO", "b"), (6, sentence(rng, 30_000), "a"), (None, "no id here at all", "b")]
    for k in range(40):
        words = list(base)
        for at in rng.integers(0, 120, k % 6):
            words[at] = f"w{k}x{at}"
        rows.append((100 + k, " ".join(words), "abc"[k % 3]))
    rows += [(200 + k, sentence(rng, 60), "c") for k in range(30)]
    return rows + [rows[-1], rows[10]]


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similarity_groups_equal_brute_force(spark, odd_rows):
    sets = {i: shingles(t) for i, t, _ in odd_rows if i is not None}
    lowest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    got = jaccard_join.similar_documents(documents(spark, odd_rows)).collect()
    assert len(got) == len(odd_rows)
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), lowest[row.doc_id])


def test_entropy_coder_round_trip_and_damage():
    rng = np.random.default_rng(5)
    arrays = [rng.zipf(1.3, n).clip(0, 40_000).astype("<u2") for n in (0, 1, 4, 4095, 4096, 4097, 20_000)]
    table = entropy_coder.FrequencyTable.from_counts(np.bincount(np.concatenate(arrays)))
    coded = entropy_coder.encode(arrays, table)
    for before, after in zip(arrays, entropy_coder.decode(coded, table)):
        assert (before == after).all() and len(before) == len(after)
    damaged = coded[-1][:-1] + bytes([coded[-1][-1] ^ 1])
    with pytest.raises(ValueError):
        entropy_coder.decode([damaged], table)


def test_token_files_hold_the_tokenizer_s_ids(spark, odd_rows):
    vocabulary = tokens.read_vocabulary("word_bpe_49k.json")
    plain = tokens.Tokenizer.from_str(vocabulary)
    rows = odd_rows + [(300, "Don't <|endoftext|> İX é!? 12a ﬁ—€5 日本 x\x85y", "a"),
                       (301, "a\x1cb''s ß×÷ÿ Œ (ok)...", "b")]
    path = new_work_folder(spark, "tokens-test")
    token_files.write_token_files(tokens.token_ids(documents(spark, rows), vocabulary, 2), path)
    got = sorted((tuple(r) for r in token_files.read_token_files(spark, path).collect()),
                 key=lambda r: r[1])
    assert len(got) == len(rows)
    assert [r[0] or 0 for r in got] == sorted(r[0] or 0 for r in rows)
    start, texts = 0, {}
    for i, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        texts[i] = np.array(ids, "<u4").tobytes()
    for doc_id, first, n, crc, ids in got:
        assert (first, n, bytes(ids)) == (start, len(texts[doc_id]) // 4, texts[doc_id])
        assert crc == zlib.crc32(texts[doc_id])
        start += n


def test_quality_counts_equal_plain_counting(odd_rows):
    texts = [t for _, t, _ in odd_rows] + ["a b c a b c d\na b\na b\n \n|x| #é", "x " * 50]
    for text, row in zip(texts, quality.text_counts(pa.array(texts)).tolist()):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often, covered, seen, again = Counter(windows), set(), set(), 0
        for k, window in enumerate(windows):
            covered |= {k, k + 1, k + 2} if often[window] > 1 else set()
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        assert row[:5] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                           again, len(covered)]


def test_trees_respect_their_constraints():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] - rows[:, 1] + rng.normal(0, .3, 3000)) > 0).astype(float)
    trees = boosted_trees.fit(rows, labels, np.array([1, -1, 0]))
    assert ((trees.probability(rows) > .5) == labels).mean() > .8
    line = np.full((200, 3), .5)
    line[:, 1] = np.linspace(0, 1, 200)
    assert (np.diff(trees.probability(line)) <= 1e-12).all()
    assert boosted_trees.fit(rows[:0], labels[:0], np.zeros(3)).probability(rows[:2]).tolist() == [.5, .5]


def test_toxicity_is_learned_from_document_labels(spark):
    rng = np.random.default_rng(2)
    rows, labels = [(0, None, "a")], []
    for k in range(1, 801):
        lines = [sentence(rng, 8) for _ in range(5)]
        if k % 4 == 0:
            lines[k % 5] += " blockhead"
        rows.append((k, ". ".join(lines), "a"))
        labels.append((k, int(k % 4 == 0)))
    docs, truth = documents(spark, rows), dict(labels)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = toxicity.score_toxicity(docs, model).withColumn("held", toxicity.held_out()).collect()
    assert all(r.predicted == truth.get(r.doc_id, 0) for r in got if r.held or not r.doc_id)
    texts = {i: t for i, t, _ in rows}
    assert all("blockhead" in texts[r.doc_id][s.start:s.end] for r in got for s in r.sentences)


def test_secrets_equal_plain_patterns_and_checksums():
    body = b"A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    value, tail = zlib.crc32(body), b""
    while len(tail) < 6:
        value, digit = divmod(value, 62)
        tail = secrets_scan.BASE62[digit:digit + 1] + tail
    good = "ghp_" + (body + tail).decode()
    wrong = "ghp_" + (body + b"000000").decode()
    text = (f"é PASSWORD: 'abc' Token=\"abcdef12\" secretpassword=xyz_123 api_key : deadbeefdeadbeefdeadbeef00 "
            f"AKIA{'Z' * 16} AKIASHORT {good} {wrong} 4111111111111111 4111111111111112 abcABCDEF0123456789abcdef01")
    automaton = secrets_scan.keyword_automaton()
    got = secrets_scan.find_secrets(text, automaton)
    want = []
    for kind in secrets_scan.BASE_KINDS:
        pattern = re.compile(secrets_scan.PATTERNS[kind].pattern.decode(), re.ASCII)
        want += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                 if secrets_scan.ACCEPTED[kind](m)]
    assert sorted((a, k, b) for k, a, b in got if k in secrets_scan.BASE_KINDS) == sorted(want)
    assert [text[a:b] for k, a, b in got if k in ("forge", "card")] == [good, "4111111111111111"]
    assert secrets_scan.find_secrets("", automaton) == []


def test_url_rules_and_reputation(spark):
    urls = ["HTTP://A.Example.ORG/en/15?x", "https://example.org/es/", "http://org", "x.org/en", None,
            "http://good.net/1#a", "http://bad.net/1", "http://new.bad.net/"]
    pages = [(k, u) for k, u in enumerate(urls)]
    pages += [(100 + k, f"http://{'good' if k % 2 else 'bad'}.net/{k}") for k in range(200)]
    outcomes = spark.createDataFrame([(100 + k, k % 2) for k in range(200)], "page_id long, good int")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), outcomes, rules).collect()}
    assert len(got) == len(pages)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == (
        "a.example.org", "/en/15", "example.org/en/1", "block")
    assert got[1].rule == "example.org/es/" and got[2].rule is None and got[2].path == ""
    assert (got[3].host, got[4].host, got[4].path) == ("", "", "")
    assert [got[k].verdict for k in (5, 6, 7)] == ["allow", "block", "block"]


def test_mix_meets_targets_and_repeats(spark, odd_rows):
    docs = documents(spark, odd_rows)
    mix = mixing.mix_documents(docs).collect()
    assert len(mix) == len(odd_rows)
    assert sorted(r.size for r in mix) == sorted(len(WORD.findall(t or "")) for _, t, _ in odd_rows)
    taken, target = Counter(), {}
    for r in mix:
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) == r.copies
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in mix))
    assert sorted(map(tuple, mix), key=str) == sorted(map(tuple, mixing.mix_documents(docs).collect()), key=str)
    arranged = mixing.arrange(docs, mixing.mix_documents(docs))
    assert arranged.columns == docs.columns and arranged.count() == sum(r.copies for r in mix)


def test_reworded_questions_are_found_only_if_consistent(spark):
    question = "So Tom has 12 apples and gives 5 kg of pears to Mary who eats 12 of them daily."
    rows = [(1, "Before it. " + question + " After it.", "a"), (2, None, "a"), (3, "", "a"),
            (4, question.replace("12", "30").replace("Tom", "Ben").replace("5 kg", "7 miles"), "a"),
            (5, question.replace("12 apples", "30 apples"), "a"), (6, "Nothing of the kind is here.", "a")]
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(documents(spark, rows), items).collect()}
    assert set(got) == {1, 4} and got[1].place == 2 and got[1].changed == 0 and got[4].changed > 0


def test_short_questions_and_ones_full_of_values_are_found(spark):
    questions = ["What is the capital of France?", "Add 12 and 7 and 30 and 5 and 9 and 41.", "Who wrote Hamlet?",
                 "1 2 3 4 5 6 7 8 9 10"]
    rows = [(k, f"Some words. {q} More words.", "a") for k, q in enumerate(questions)]
    rows += [(10, "What is the capital of Peru?", "a"), (11, "Who wrote Faust?", "a"), (12, "9 8 7 6 5 4 3 2 1 0", "a")]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.place) for r in decontamination.find_leaks(documents(spark, rows), items).collect()}
    assert got == {(k, k, 2) for k in range(4)} | {(10, 0, 0)}


def test_copies_with_words_put_in_or_left_out_are_found(spark):
    question = ("On the way home Tom counted 12 red birds that sat on the old wall and "
                "then he asked how many wings they had.")
    rows = [(1, question.replace("sat on", "sat quietly on"), "a"), (2, question.replace("sat ", ""), "a"),
            (3, question.replace("Tom", "Mary Ann"), "a"), (4, question[:40], "a")]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(documents(spark, rows), items).collect()}
    assert set(got) == {1, 2, 3} and all(r.place == 0 and r.coverage > .9 for r in got.values())


def test_two_values_may_become_the_same(spark):
    question = "So Tom has 12 apples and then he gives 5 kg of ripe pears to his old aunt."
    rows = [(1, question.replace("12", "7").replace("5", "7"), "a")]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [r.changed for r in decontamination.find_leaks(documents(spark, rows), items).collect()] == [2]


def test_quotes_are_linked_and_removed(spark):
    rows = [(1, 0, "user", "How are\nyou today?"), (1, 1, "assistant", "> how  are\n> you today?\nFine."),
            (1, 2, "user", ">> How are\n> Fine.\nGood."), (1, 3, "user", "> How are\nAgain."),
            (1, 4, "user", None), (None, 1, "user", "> Fine."), (2, 0, "user", "")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): r for r in quotations.rebuild_conversations(messages).collect()}
    assert len(got) == len(rows)
    assert [got[1, k].parent for k in range(5)] == [None, 0, 1, 0, None]
    assert [got[1, k].depth for k in range(4)] == [0, 1, 2, 1] and got[1, 2].text == "Good."
    assert got[1, 2].thread == 0 and got[1, 4].text is None and got[None, 1].parent is None


def test_wrapped_and_nested_quotes_are_linked(spark):
    # Made-up turns.
    rows = [(1, 0, "a", "The parcel left the depot on Monday and has not been seen since. Where is it?"),
            (1, 1, "b", "Something else."),
            (1, 2, "b", "> The parcel left the depot on Monday\n> and has not been seen\n> since. Where is it?\nHere."),
            (1, 3, "a", "Something else again."),
            (1, 4, "a", ">> The parcel left the depot on Monday and has not\n>> been seen since.\nThanks."),
            (2, 0, "a", "Is it raining?"), (2, 1, "b", "No idea."), (2, 2, "a", "> > Is it raining?\nIt is.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn, r.parent) for r in quotations.link_replies(messages).collect()}
    assert got == {(1, 2, 0), (1, 4, 2), (2, 2, 0)}


def test_a_quote_refers_to_the_latest_writer_far_back(spark):
    # Made-up turns; the quoted lines lie several blocks of turns before the quotes.
    far = 3 * quotations.BLOCK
    rows = [(1, 0, "a", "Same."), (1, 5, "b", "Same."), (1, far, "a", "> Same.\nYes."),
            (1, far + 1, "b", "Same."), (1, far + 2, "a", "> Same.\nAgain."), (1, 5, "b", "Same.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.turn, r.parent) for r in quotations.link_replies(messages).collect()}
    assert got == {(far, 5), (far + 2, far + 1)}


def test_licence_notices_are_named(spark):
    rng = np.random.default_rng(4)
    rows = [(k, "\n".join(sentence(rng, 12) for _ in range(4)), "a") for k in range(40)]
    rows += [(50, "Text.\nReleased under the MIT License.\nMore text of the work.", "a"),
             (51, "licensed under the apache license, version 2.0", "a"), (52, None, "a"), (53, "", "a")]
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert got == {(50, 1, "mit"), (51, 0, "apache")}


def test_wrapped_licence_notices_are_found_once(spark):
    rng = np.random.default_rng(6)
    headers = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
        "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "bsd": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:""",
        "apache": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at""",
    }
    rows = [(k, "\n".join(sentence(rng, 12) for _ in range(4)), "a") for k in range(40)]
    rows += [(50 + k, f"{sentence(rng, 9)}\n{sentence(rng, 9)} the\n{text}\n{sentence(rng, 9)}", "a")
             for k, text in enumerate(headers.values())]
    rows.append((60, "Released under the MIT License.\nLicensed under CC BY 4.0.", "a"))
    got = sorted((r.doc_id, r.paragraph, r.family)
                 for r in licenses.find_licenses(documents(spark, rows)).collect())
    assert got == [(50 + k, 2, family) for k, family in enumerate(headers)] + [(60, 0, "mit"), (60, 1, "cc-by")]


@pytest.mark.parametrize("apply", [
    jaccard_join.similar_documents, mixing.mix_documents, secrets_scan.scan_secrets,
    licenses.find_licenses,
    lambda d: decontamination.find_leaks(d, d.selectExpr("doc_id AS item_id", "text")),
    lambda d: quality.keep_good(d, quality.fit_quality(d, d.selectExpr("doc_id", "1 AS quality"))),
    lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, d.selectExpr("doc_id", "1 AS toxic"))),
])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(documents(spark, [])).count() == 0


def test_new_words_are_encoded_in_bulk_like_one_by_one():
    from tokenizers import Tokenizer

    from parcelscope.llm import tokens

    # Made-up words: marks, contractions, other scripts, and characters that
    # break lines or change when lower-cased.
    words = ["Word", "word,", "WORD!)", "don't", "Ärger...", "\u212aelvin", "\u0130stanbul", "a\u2028b",
             "x\x85y", "n\x1cm", "...", "\u6f22\u5b57", "3.14", "Été;", "a1b2", "<|x|>"]
    vocabulary = tokens.read_vocabulary("word_bpe_49k.json")
    whole = Tokenizer.from_str(vocabulary)
    codes = tokens.WordTokenizer(vocabulary)._codes(words)
    assert [np.frombuffer(code, "<u4").tolist() for code in codes] == [
        whole.encode(word, add_special_tokens=False).ids for word in words]
    # One search finds the parts of all words, not one search per word.
    assert len(tokens.LETTERS_MARKS.findall("\n".join(words))) == len(words)
