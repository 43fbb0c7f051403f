"""Rows that share an id, lines that only look quoted, and large vocabularies.
All texts here are made up for the tests."""

import numpy as np
import pytest
from parcelscope.llm import quotations, toxicity

DOCS = "doc_id long, text string, source string, positions string"
QUESTION = "If a farmer plants twelve rows of tall corn on each side of the long road, how many rows grow there in all?"


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_lines_that_quote_no_message_stay(spark):
    code = "Try this:\n>>> print(1)\n1"
    manual = "> Turn the key twice.\nThat is what the manual says."
    rows = [(1, 0, "a", "How do I print?"), (1, 1, "b", code), (1, 2, "a", manual), (1, 3, "b", "> How do I print?\nSee above.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.turn: r.text for r in quotations.rebuild_conversations(messages).collect()}
    assert got == {0: "How do I print?", 1: code, 2: manual, 3: "See above."}


def test_every_telling_word_counts(spark):
    rng = np.random.default_rng(3)
    toxic = " ".join(sorted({"".join(rng.choice(list("ijklmnop"), 7)) for _ in range(5000)}))
    rows = [(i, toxic if i % 4 == 0 else words(rng, 40), "a", "x") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, DOCS), labels, rounds=3)
    assert set(toxic.split()) <= set(model.weights)
