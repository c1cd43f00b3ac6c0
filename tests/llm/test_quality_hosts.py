"""Quality counts and host verdicts against a plain Python version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from domus.llm.quality import apply_quality_rules
from pyspark.sql import functions as F
from tests.llm.odd_documents import SCHEMA, odd_rows

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    words, lines = _WORD.findall(text or ""), [x for x in (text or "").split("\n") if _WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_host_verdicts(spark):
    # Made up for the test: texts full of symbols, nearly all of them on one host.
    plain = lambda i: " ".join(f"word{i}x{j}" for j in range(30))
    rows = [(1000 + i, plain(i) + (" ##" if i % 10 else ""), "en", "bad", 1) for i in range(60)]
    rows += [(2000 + i, plain(-i) + ("" if i % 20 else " ##"), "en", f"good{i % 3}", 1) for i in range(1, 180)]
    rows += odd_rows(6, 40)
    found = apply_quality_rules(spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("replaced"))).collect()

    hosts, want = defaultdict(list), []
    for doc_id, text, _, host, _ in rows:
        n, chars, symbols, lines, repeats = counts = _counts(text)
        soft = 20 * symbols > n or chars < 2 * n or chars > 15 * n or lines > 2
        hosts[host].append(soft)
        want.append((doc_id, text, host, counts, n < 20 or 100 * repeats > 30 * n, soft))
    total, mean = len(rows), sum(map(sum, hosts.values())) / len(rows)
    squares = sum(sum(h) ** 2 / len(h) for h in hosts.values())
    between = squares / total - mean**2 - mean * (1 - mean) * (len(hosts) - 1) / total
    weight = max(1.0, mean * (1 - mean) / between - 1)
    rates = {h: (sum(soft) + mean * weight) / (len(soft) + weight) for h, soft in hosts.items()}

    got = [(r.doc_id, r.text, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words), r.base_failed, r.kept) for r in found]
    expected = [(i, text, counts, base, not base and not (soft and rates[host] > 0.5)) for i, text, host, counts, base, soft in want]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all(r.host_rate == pytest.approx(rates[r.source]) for r in found)
    kept = {r.doc_id: r.kept for r in found}
    assert [kept[1000 + i] for i in (0, 1, 10, 11)] == [True, False, True, False]  # only the bad host's symbol texts go
    assert all(kept[2000 + i] for i in range(1, 180))
