"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The patterns are runs of words. A table of word blocks tells how far the search may
jump ahead; where it allows no jump, the block's bucket holds the patterns that
end there, and comparing the words confirms them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import append_columns, lower_words

WINDOW = 13


class WordPatterns:
    """Patterns of one length, in words, with the owners of each."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list] = {}
        for words, owners in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.jump[block] = min(length - end, self.jump.get(block, length))
            self.ending.setdefault(words[length - self.block :], []).append((words, owners))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, owners) of every occurrence in ``words``."""
        at, far = self.length, self.length - self.block + 1
        while at <= len(words):
            block = tuple(words[at - self.block : at])
            jump = self.jump.get(block, far)
            if jump == 0:
                here = tuple(words[at - self.length : at])
                for pattern, owners in self.ending[block]:
                    if pattern == here:
                        yield at - self.length, owners
            at += jump or 1


def build_patterns(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[WordPatterns]:
    """One pattern set per length for (item_id, text) rows: every run of ``window`` words, or all of a shorter item."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = lower_words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            by_length.setdefault(n, {}).setdefault(tuple(words[i : i + n]), set()).add(item or "")
    return [WordPatterns(patterns, n) for n, patterns in sorted(by_length.items())]


def _blocks(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's rows in blocks of about ``max_chars`` characters; at least one block."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size and size + len(row[1] or "") > max_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching (start, length) spans joined, in order."""
    out: list[list[int]] = []
    for start, length in sorted(spans):
        if out and start <= out[-1][0] + out[-1][1]:
            out[-1][1] = max(out[-1][1], start + length - out[-1][0])
        else:
            out.append([start, length])
    return [(a, b) for a, b in out]


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_block_chars: int = 8_000_000,
    drop: list[str] | None = None,
) -> DataFrame:
    """``documents`` with the words that ``benchmark`` (item_id, text) passages cover.

    Adds ``n_words``, ``passages`` (maximal runs of covered words: start, length) and
    ``items`` (ids of the items found, each once). A null text has no words; a null
    item id counts as an empty one. Every row gets its own result, repeated rows too,
    and columns named like the results are replaced.

    Tasks get the benchmark in blocks of ``max_block_chars`` characters. One block
    is the usual case; a larger benchmark is searched block after block, each pass
    adding to the last one's columns, without a shuffle.
    """
    sc = documents.sparkSession.sparkContext
    ddl = "n_words bigint, passages array<struct<start: int, length: int>>, items array<string>"
    result = documents
    blocks = list(_shared(sc, benchmark, max_block_chars))
    for i, shared in enumerate(blocks):
        result = append_columns(result, ddl, _searcher(shared, window, first=i == 0), drop if i == len(blocks) - 1 else None)
    return result


def _shared(sc, benchmark, max_chars):
    for block in _blocks(benchmark, max_chars):
        yield sc.broadcast(block)


def _searcher(shared, window: int, first: bool):
    def start():
        patterns = build_patterns(shared.value, window)

        def compute(batch):
            texts = batch.column("text").to_pylist()
            before = itertools.repeat(([], [])) if first else zip(batch.column("passages").to_pylist(), batch.column("items").to_pylist())
            counts, passages, items = [], [], []
            for text, (spans, found) in zip(texts, before):
                words = lower_words(text)
                spans, found = [(s["start"], s["length"]) for s in spans], set(found)
                for group in patterns:
                    for at, owners in group.search(words):
                        spans.append((at, group.length))
                        found |= owners
                counts.append(len(words))
                passages.append([{"start": a, "length": n} for a, n in _merged(spans)])
                items.append(sorted(found))
            return [counts, passages, items]

        return compute

    return start


def judge(found: DataFrame) -> DataFrame:
    """The result of :func:`find_passages` with ``n_hit`` and ``contaminated``: a twentieth of the words or more is covered."""
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, s: n + s["length"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
