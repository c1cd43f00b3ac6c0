"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of varying length, counted over labelled
texts and then frozen. A byte's probability comes from the longest context that
the language has seen with it; each shorter context costs an escape. The text's
exact code length under every language decides: the shortest one wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import append_columns

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
# Bytes scored at once; longer texts are scored in blocks that see their left context.
_BLOCK = 1 << 16


@dataclass
class LanguageModel:
    """Frozen statistics of all languages over one shared set of contexts.

    ``symbols`` maps a byte to its symbol. Context ``c`` has the rows from ``c * n_symbols``
    on in both tables: ``child[c, s]`` is the first row of the context that puts symbol
    ``s`` before ``c`` (0: not kept), and ``bits[c * n_symbols + s]`` holds symbol ``s``'s
    code length after ``c`` in each language.
    """

    languages: list[str]
    order: int
    symbols: np.ndarray
    child: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text, which starts as after line breaks."""
        data = np.frombuffer(("\n" * self.order + text.lower()).encode("utf-8", "replace"), np.uint8)
        width, child = self.child.shape[1], self.child.ravel()
        total = np.zeros(len(self.languages))
        for at in range(self.order, len(data), _BLOCK):
            s = self.symbols.take(data[at - self.order : at + _BLOCK])
            n = len(s) - self.order
            # row offsets into the flat table; a context that isn't kept leads to row 0 for good
            now = longest = np.full(n, width)
            for back in range(1, self.order + 1):
                now = child.take(now + s[self.order - back : self.order - back + n])
                longest = np.maximum(longest, now)
            total += np.ones(n, np.float32) @ self.bits.take(longest + s[self.order :], axis=0)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the evidence; undetermined without a letter."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _count_grams(labelled: DataFrame, order: int) -> DataFrame:
    """(lang, gram, n): how often each run of ``order + 1`` bytes occurs; a gram is one number."""

    def run(batches):
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text.lower())
            for lang, group in texts.items():
                gap = "\n" * order
                data = np.frombuffer((gap + gap.join(group)).encode("utf-8", "replace"), np.uint8).astype(np.int64)
                gram = np.zeros(max(0, len(data) - order), np.int64)
                for i in range(order + 1):
                    gram = gram << 8 | data[i : i + len(gram)]
                grams, n = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    counted = labelled.select("lang", "text").mapInArrow(run, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(
    labelled: DataFrame,
    documents_per_language: int = 1500,
    order: int = 4,
    min_count: int = 16,
    max_contexts: int = 12000,
    max_grams: int = 400_000,
) -> LanguageModel:
    """Count the context trees of every value of ``lang`` in ``labelled`` (text, lang).

    Learns from a seeded random sample of about ``documents_per_language`` whole
    texts each, keeps the ``max_grams`` most frequent byte runs, and makes a context
    of those seen ``min_count`` times, at most ``max_contexts``, the most frequent
    first. Rows without text or language teach nothing; without any labelled row
    the model knows no language.
    """
    rows = labelled.select("lang", "text").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], order, np.zeros(256, np.int64), np.zeros((2, 1), np.int64), np.zeros((2, 0), np.float32))
    share = {lang: min(1.0, documents_per_language / n) for lang, n in sizes.items()}
    sample = rows.sampleBy("lang", share, seed=11)
    grams = _count_grams(sample, order).orderBy(F.desc("n"), "lang", "gram").limit(max_grams).toArrow()
    return _build(languages, grams, order, min_count, max_contexts)


def _build(languages, grams, order, min_count, max_contexts) -> LanguageModel:
    lang = np.searchsorted(np.array(languages, object), grams["lang"].to_numpy())
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy().astype(np.float64)
    last = (gram & 255).astype(np.int64)
    symbols = np.zeros(256, np.int64)  # symbol 0: bytes never seen
    seen = np.unique(last)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, n_lang = len(seen) + 1, len(languages)

    # contexts by length: the k bytes before the last one; 0 is "none", 1 the empty context
    node = {(0, 0): 1}
    found = []
    for k in range(1, order + 1):
        context = gram >> 8 & (1 << 8 * k) - 1
        keys, inverse = np.unique(context, return_inverse=True)
        weight = np.bincount(inverse, n)
        often = np.flatnonzero(weight >= min_count)
        often = often[np.argsort(-weight[often], kind="stable")][:max_contexts]
        found += zip((-weight[often]).tolist(), [k] * len(often), keys[often].tolist())
    # a longer context is never more frequent than the shorter one that it ends with
    # contexts are numbered by length, so a longer one always has the higher number
    for _, k, key in sorted(sorted(found)[: max(0, max_contexts)], key=lambda x: x[1]):
        if (k - 1, key & (1 << 8 * (k - 1)) - 1) in node:
            node[k, key] = len(node) + 1
    child = np.zeros((len(node) + 1, width), np.int64)
    for (k, key), at in node.items():
        if k:
            child[node[k - 1, key & (1 << 8 * (k - 1)) - 1], symbols[key >> 8 * (k - 1)]] = at * width

    p = np.full((len(node) + 1, width, n_lang), 1 / width)
    for k in range(order + 1):
        level = {key: at for (length, key), at in node.items() if length == k}
        keys = np.array(sorted(level), np.int64)
        if not len(keys):
            break
        context = gram >> 8 & (1 << 8 * k) - 1
        at = np.searchsorted(keys, context).clip(max=len(keys) - 1)
        hit = keys[at] == context
        count = np.zeros((len(keys), width, n_lang))
        np.add.at(count, (at[hit], symbols[last[hit]], lang[hit]), n[hit])
        ids = np.array([level[key] for key in keys.tolist()])
        shorter = p[[node[k - 1, key & (1 << 8 * (k - 1)) - 1] for key in keys.tolist()]] if k else p[ids]
        p[ids] = _after_escapes(count, shorter)
    return LanguageModel(languages, order, symbols, child, -np.log2(p).reshape(-1, n_lang).astype(np.float32))


def _after_escapes(count: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities of contexts, given those of the next shorter contexts.

    Seen symbols share total/(total + distinct); the rest is the escape, spread
    over unseen symbols as the shorter context has them (exclusion). Axes:
    context, symbol, language.
    """
    total, distinct = count.sum(axis=1, keepdims=True), (count > 0).sum(axis=1, keepdims=True)
    left = np.where(count > 0, 0, shorter).sum(axis=1, keepdims=True)
    room = np.maximum(total + distinct, 1)
    unseen = np.where(total > 0, distinct / room, 1) * shorter / np.maximum(left, 1e-12)
    # with every symbol seen there is nothing to escape to
    seen = count / np.where(left > 1e-12, room, np.maximum(total, 1))
    return np.maximum(np.where(count > 0, seen, unseen), 1e-12)


def identify_languages(documents: DataFrame, model: LanguageModel, drop: list[str] | None = None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A null text or one without a letter is ``und`` with score 0. Every row gets its
    own result, repeated rows too; ties go to the first language by name; columns
    named like the results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def compute(batch):
            return list(zip(*map(model.predict, batch.column("text").to_pylist())))

        return compute

    return append_columns(documents, "lang_pred string, score double", start, drop)
