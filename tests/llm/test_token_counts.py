"""Cached token counts equal those of the tokenizer libraries, and nothing is encoded twice."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from domus.llm import token_counts
from pyspark.sql import functions as F
from tests.llm.odd_documents import SCHEMA, odd_rows

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _plain_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    return lambda text: len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_the_library(spark, tmp_path, name):
    path, rows = os.path.join(FOLDER, name), odd_rows(2, 60)
    rows += [(900 + i, t, "en", "web", 1) for i, t in enumerate(["a  b", " a", "a▁b", "a b", "▁", "<s>x</s>", "<|endoftext|>", "ａé́", "\x00"])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"content": F.lit("clash"), "N_tokens": F.lit("replaced")})
    count = _plain_counter(path)
    want = sorted((str(r[0]), len((r[1] or "").encode()), count(r[1] or "")) for r in rows)
    found = token_counts.count_tokens(docs, path, str(tmp_path))
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "content", "n_bytes", "n_tokens"]
    assert {r.content for r in found.select("content").distinct().collect()} == {"clash"}
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found.collect()) == want


def test_only_new_contents_are_encoded(spark, tmp_path, monkeypatch):
    path, cache = os.path.join(FOLDER, "piece_bpe_32k.model"), str(tmp_path)
    stored = lambda: spark.read.parquet(os.path.join(cache, "*")).count()
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, "one▁text"), (4, None), (5, "")], "doc_id int, text string")
    token_counts.count_tokens(docs, path, cache)
    assert stored() == 2  # the three spellings of one text, and the empty one
    more = docs.union(spark.createDataFrame([(6, "another")], docs.schema))
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", 0)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(more, path, cache).collect()}
    assert stored() == 3 and counts[1] == counts[2] == counts[3] == 2 and counts[4] == counts[5] == 0
    assert token_counts.count_tokens(docs.limit(0), path, cache).isEmpty() and stored() == 3
