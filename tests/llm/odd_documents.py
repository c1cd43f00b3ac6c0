"""Small made-up document tables with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def odd_rows(seed: int = 1, n: int = 150) -> list[tuple]:
    """Made-up documents: nulls in every column, an empty, a very long and a wordless text, copies, and rows that occur twice."""
    rng = random.Random(seed)
    text = lambda k: " ".join(rng.choice(["alpha", "Beta", "gämma", "delta,", "x\ny", "▁", "42"]) for _ in range(k))
    rows = [(i, text(rng.randint(1, 60)), rng.choice(["en", "de", None]), rng.choice(["web", "web", "web", "ünï", "a"]), i) for i in range(n)]
    rows += [(n, None, None, None, None), (n + 1, "", "en", None, 0), (n + 2, text(30_000), "en", "long", 9), (n + 3, "... !!", "", "", 6)]
    rows += [(n + 4, rows[5][1], "en", "web", 5), (None, "no id", "en", "web", 5), rows[7], rows[7]]
    rng.shuffle(rows)
    return rows
