"""Drawing by importance weights against the formulas, row by row."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from domus.llm import importance
from domus.llm.ranks import rank_highest
from domus.operators.keys import stage
from pyspark.sql import functions as F
from tests.llm.odd_documents import SCHEMA, odd_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def _expected(rows, target, percent, seed, longest):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for r in rows for f in _features(r[1], longest)[0])
    t = Counter(bucket(f) for text in target for f in _features(text, longest)[0])
    S, T, out = s.total(), t.total(), []
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    for doc_id, text, *_ in rows:
        found, n_words = _features(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, n_words])
    able = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((str(r[0]), *r[1:4], ranks.get(id(r)) or 0) for r in out)


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 100), (1, 0)])
def test_ranks_follow_the_formulas(spark, longest, percent):
    rows, target = odd_rows(3), ["Alpha alpha gämma", None, "", "beta 42"]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"tie": F.lit("clash"), "enough": F.lit("clash"), "Weight": F.lit("replaced")})
    found = importance.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, 5, longest=longest, segment_rows=20)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "tie", "enough", "n_features", "weight", "score", "rank"]
    assert found.filter("tie != 'clash' or enough != 'clash'").isEmpty()
    got = sorted((str(r.doc_id), r.n_features, r.weight, r.score, r["rank"] or 0) for r in found.collect())
    assert got == _expected(rows, target, percent, 5, longest)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(odd_rows(3, 20), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert importance.draw_like_target(none, docs, 10, 1).isEmpty()
    assert importance.draw_like_target(docs, none, 100, 1).filter("rank is null and n_features >= 20").isEmpty()


@pytest.mark.parametrize("most", [0, 1, 700, 5000])
def test_equal_scores_are_split_over_segments(spark, most):
    rows = spark.range(5000).select((F.col("id") % 7 % 3).alias("score"), (F.col("id") % 2).alias("key"), F.xxhash64("id").alias("tie"))
    found = rank_highest(stage(rows), most, segment_rows=100).toPandas()
    want = found.sort_values(["score", "key", "tie"], ascending=[False, True, True])["rank"].tolist()
    assert want[:most] == list(range(1, most + 1)) and all(r != r for r in want[most:]) and len(want) == 5000
