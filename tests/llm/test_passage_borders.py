"""Passages just below, at and above the threshold's length, against every window of the texts."""

from __future__ import annotations

import random
from collections import Counter

from domus.llm import passages

LENGTH = 400


def test_shared_passages_around_the_threshold(spark):
    # made-up texts: each shares passages of 380 to 560 bytes with others, at any place
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choice("abcdefgh ij") for _ in range(n))
    shared = [letters(n) for n in (380, 399, 400, 401, 405, 411, 412, 413, 430, 560)]
    texts = ["".join(letters(rng.randrange(300)) + rng.choice(shared) for _ in range(4)) for _ in range(40)]
    # parts of one passage, so that copies overlap without being equal
    texts += [letters(50) + shared[-1][at : at + 420] + letters(90) for at in range(0, 141, 7)] + ["a" * 1500, "", letters(399)]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    want = {}
    for key, text in enumerate(texts):
        gone = {j for i in range(len(text) - LENGTH + 1) if seen[text[i : i + LENGTH]] > 1 for j in range(i, i + LENGTH)}
        want[key] = (len(gone), sum(j - 1 not in gone for j in gone), "".join(c for j, c in enumerate(text) if j not in gone))
    found = passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), LENGTH)
    assert {r.doc_id: (r.n_removed, r.n_spans, r.kept.decode()) for r in found.collect()} == want
