"""Near duplicates where one document is in many pairs and many shingles are
frequent."""

from itertools import combinations

import numpy as np

from parcelscope.llm import jaccard_join
from tests.llm.test_text_operators import documents


def test_links_are_exact_when_sets_are_copied_and_few_shingles_are_ordered(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRS", 7)
    monkeypatch.setattr(jaccard_join, "ORDERED", 40)
    rng = np.random.default_rng(11)
    texts = []
    for size in (60, 25, 5, 1):
        base = [f"w{k}" for k in rng.integers(0, 500, 80)]
        for _ in range(size):
            words = list(base)
            for place in rng.integers(0, 80, rng.integers(0, 4)):
                words[place] = f"x{rng.integers(0, 500)}"
            texts.append(words)
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in texts]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = jaccard_join.similar_documents(documents(spark, [(k, " ".join(w), "a") for k, w in enumerate(texts)]))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {
        k: (len(sets[k]), group[k]) for k in range(len(sets))}
