"""Lexical search, hard negatives and byte-level tokens against plain Python.
All texts and vectors are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from parcelscope.llm import byte_bpe, lexical_search
from parcelscope.llm.hard_negatives import hard_negatives

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return collections.Counter(TERM.findall((text or "").translate(A_TO_Z)))


def ranked(docs, items, top):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            norm = 75 + 25 * sum(c.values()) * n // max(1, length)
            scores.append((-sum(
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * norm))
                for t, k in terms(text).items() if t in c), doc_id))
        rows += [(item_id, k + 1, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:top]) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("entries", [lexical_search.INDEX_ENTRIES, 50])
def test_search_finds_the_highest_scores(spark, monkeypatch, entries):
    # Small indexes make later ones start from the scores of earlier ones.
    monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "STEP", 2)
    rnd = random.Random(4)
    words = ["the", "The", "straße", "Été", "x1", "rare", "a", "b", "c"]
    docs = [(i, " ".join(rnd.choices(words, [90, 9, 5, 5, 5, 1, 30, 20, 9], k=rnd.randrange(40))))
            for i in range(300)]
    docs += [(400 + i, "rare x1-x1") for i in range(30)]  # ties
    docs += [(500, None), (501, ""), (502, "...!"), (503, "the " * 50_000 + "rare"), (504, "ÉTÉ")]
    items = [(1, "The rare, the x1"), (2, "straße Été"), (3, None), (4, "unknown"), (5, "a b c a"), (6, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.top_documents(frame, queries)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 20)
    assert lexical_search.top_documents(frame.limit(0), queries).count() == 0
    assert lexical_search.top_documents(frame, queries.limit(0)).count() == 0


def mined(rows):
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, query in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-int(v @ query), i, other == label) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            inside = [(i, -s) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(anchor, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(inside)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("parcelscope.llm.hard_negatives.ROWS", 100)
    monkeypatch.setattr("parcelscope.llm.hard_negatives.ANCHORS", 12)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 20)) * np.linspace(0.1, 1, 20)
    vectors[200:260] = vectors[3] + 0.01 * rng.normal(size=(60, 20))  # near copies
    vectors[260:280] = vectors[7]  # ties
    rows = [(i, i * 7 % 3, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(310, None, [1.0] * 20), (320, 1, None), (330, 1, [math.nan] + [0.0] * 19),
             (340, 2, [None] + [0.0] * 19), (350, 2, [math.inf] * 20), (360, 1, [0.0] * 20)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit(1))
    rows = [(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v])
            for i, label, v in rows]
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == mined(rows) and len(got) > 100
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bytes_are_merged_as_by_the_public_library(spark, monkeypatch):
    ranks = byte_bpe.read_ranks("byte_bpe_50k.tiktoken")
    tokenizer = byte_bpe.ByteTokenizer(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    rnd = random.Random(8)
    letters = "aeinrst  \n\t.,'éß中\U0001f600 　​\x1c\x1f0129"
    texts = ["".join(rnd.choices(letters, k=rnd.randrange(80))) for _ in range(2000)]
    texts += ["", "we'll don't 'S", "a" * 9000, "".join(rnd.choices("aeinrst", k=5000)), " " * 5000 + "x",
              "<|endoftext|>", "long text, " * 20_000]
    want = [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert list(tokenizer.encode(texts)) == want
    monkeypatch.setattr(byte_bpe, "GROUP", 1000)  # long texts in parts
    monkeypatch.setattr(byte_bpe, "PIECES", 100)  # a memory that is soon full
    assert list(tokenizer.encode(texts)) == want

    rows = [*enumerate(texts), (-1, None), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    coded = byte_bpe.byte_tokens(docs, ranks)
    got = byte_bpe.byte_texts(coded, ranks).collect()
    assert sorted((r.doc_id, bytes(r.data)) for r in got) == sorted((i, (t or "").encode()) for i, t in rows)
    assert byte_bpe.byte_texts(byte_bpe.byte_tokens(docs.limit(0), ranks), ranks).count() == 0
