"""Removing every byte that lies in a long passage found elsewhere in the corpus.

Passages are compared by 64-bit hashes of ever longer strings. Each window of the
threshold's length is represented by a shorter string inside it, its core, which follows
from the window's own bytes, so that equal windows have equal cores. Windows with a core
that nobody else has are unique and leave at once. Runs of windows with one core are then
compared as a whole. What is left is cut into shorter runs with longer cores and compared
again, and only the rest window by window.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import append_columns, without
from domus.llm.near_duplicates import _mix
from domus.operators.keys import WorkingCopies

LENGTH = 400
_GRAM = 48
# Windows in a run of the second comparison.
_SHORT_RUN = 12
# Windows looked at together; a longer text is taken in overlapping parts.
_PART = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MARKS = 1 << 20


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, and a random value for each byte."""
    n = _PART + 2 * LENGTH
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down), _mix(np.arange(1, 257, dtype=np.uint64))


class _Hashes:
    """Hashes of any substring of ``data`` in constant time, equal for equal strings."""

    def __init__(self, data: np.ndarray):
        self.up, down, values = _powers()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * down[: len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.up[start] + (end - start).astype(np.uint64))


def _parts(text: bytes, length: int):
    """(offset, bytes) of parts that together hold every window of ``length`` bytes once."""
    for at in range(0, len(text) - length + 1, _PART):
        yield at, np.frombuffer(text, np.uint8)[at : at + _PART + length - 1]


def _runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first, last, at, core, whole): runs of windows with the same core, which starts ``at``.

    A window's core begins a whole number of steps before its least gram, at or after
    the window's start, and is a step shorter than the window. ``core`` and ``whole`` are
    the hashes of the core and of all bytes of the run's windows.
    """
    hashes = _Hashes(data)
    starts = np.arange(len(data) - _GRAM + 1)
    grams = hashes.of(starts, starts + _GRAM)
    # the place breaks ties, so that the leftmost of equal grams counts
    bits = np.uint64(20)
    keys = grams >> bits << bits | starts.astype(np.uint64)
    width = length - _GRAM + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(data) - length + 1
    least = (np.minimum(after[:n], before[width - 1 : width - 1 + n]) & np.uint64((1 << 20) - 1)).astype(np.int64)
    step = length // 3
    cores = least - (least - np.arange(n)) // step * step
    first = np.flatnonzero(np.diff(cores, prepend=-1))
    last = np.append(first[1:], n) - 1
    core = cores[first]
    return first, last, core, hashes.of(core, core + length - step), hashes.of(first, last + length)


def _shorter_runs(data: np.ndarray, length: int, first: np.ndarray, last: np.ndarray, at: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The given runs cut into runs of at most ``most`` windows, in the same form.

    They are cut at whole steps from the core, so that equal windows fall into runs with equal cores.
    A single window keeps the core it had: two windows are then only the same if both agree.
    """
    sizes = last - first + 1
    run = np.repeat(np.arange(len(first)), sizes)
    starts = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[run]
    steps = (at[run] - starts) // most
    new = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(steps, prepend=-1) != 0))
    first, last, at = starts[new], starts[np.append(new[1:], len(run)) - 1], at[run[new]]
    hashes = _Hashes(data)
    core, size = (at, length - length // 3) if most == 1 else (at - steps[new] * most, length - most + 1)
    return first, last, at, hashes.of(core, core + size), hashes.of(first, last + length)


def _rows(df: DataFrame, schema: str, per_text) -> DataFrame:
    """Rows of numbers that ``per_text`` gives, as columns, for each (key, text, …) row of ``df``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            found = [
                [np.full(len(columns[0]), key, np.int64), *columns]
                for key, text, *rest in zip(*(c.to_pylist() for c in batch.columns))
                for columns in per_text((text or "").encode("utf-8", "replace"), *rest)
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)], names=names)

    return df.mapInArrow(run, schema)


_RUN = "key bigint, first bigint, last bigint, at bigint, core bigint, whole bigint"


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, end): byte spans of ``texts`` (key, text) made of strings of ``length`` that also start elsewhere."""
    copies = WorkingCopies(texts.sparkSession)

    def runs_of(text):
        for offset, data in _parts(text, length):
            first, last, at, core, whole = _runs(data, length)
            yield first + offset, last + offset, at + offset, core, whole

    def shorter(most):
        def runs_of(text, runs):
            runs = np.array(runs, np.int64).reshape(-1, 3)
            for offset, data in _parts(text, length):
                inside = runs[(runs[:, 0] >= offset) & (runs[:, 0] < offset + _PART)] - offset
                if len(inside):
                    first, last, at, core, whole = _shorter_runs(data, length, *inside.T, most)
                    yield first + offset, last + offset, at + offset, core, whole

        return runs_of

    found, look = _compare(copies, _rows(texts, _RUN, runs_of), length, "runs")
    for most in (_SHORT_RUN, 1):
        mark = F.pmod("key", F.lit(_MARKS)).alias("mark")
        near = texts.select("*", mark).join(F.broadcast(look.select(mark).distinct()), "mark", "left_semi").select("key", "text")
        rows = _rows(near.join(look, "key").select("key", "text", "runs"), _RUN, shorter(most))
        more, look = _compare(copies, rows, length, f"runs-of-{most}", closer=most > 1)
        found = found.union(more)
    return found


def _compare(copies: WorkingCopies, rows: DataFrame, length: int, name: str, closer: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Spans of the runs in ``rows`` that occur twice as a whole, and (key, runs) of those that may share only some windows.

    The latter are left out unless ``closer`` is set.
    """
    runs = copies.write(name, rows)
    wholes = runs.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("owner"))
    if closer:
        # a core whose runs aren't all copies of each other needs a closer look
        wholes = copies.write(f"{name}-counted", wholes)
        shared = wholes.groupBy("core").agg(F.sum("n").alias("all"), F.min("n").alias("least")).filter("all > 1")
        shared = wholes.join(shared.select("core", (F.col("least") == 1).alias("mixed")), "core")
    else:
        shared = wholes.filter("n > 1").withColumn("mixed", F.lit(False))
    runs = copies.write(f"{name}-shared", runs.join(shared, ["core", "whole"]).select("key", "first", "last", "at", "n", "owner", "mixed"))
    copies.delete(name)
    spans = runs.filter("n > 1").select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    if not closer:
        return spans, None
    copies.delete(f"{name}-counted")
    # one of each set of copies stands for all
    look = runs.filter("mixed and (n = 1 or key = owner)").groupBy("key").agg(F.flatten(F.collect_list(F.array("first", "last", "at"))).alias("runs"))
    return spans, copies.write(f"{name}-to-compare", look)


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, drop: list[str] | None = None) -> DataFrame:
    """``documents`` with ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A text is its UTF-8 bytes, a null one has none. A byte goes if any string of
    ``length`` bytes around it also starts elsewhere, in the same text or another;
    ``n_spans`` counts the maximal runs of removed bytes. A row that occurs twice is a
    repetition like any other. Columns named like the results are replaced.
    """
    rows = documents.withColumn("_key", F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns if c in ("doc_id", "text")]))
    spans = repeated_spans(rows.select(F.col("_key").alias("key"), F.coalesce("text", F.lit("")).alias("text")), length)
    spans = spans.groupBy(F.col("key").alias("_key")).agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))

    def start():
        def cut(batch):
            columns = [[], [], [], []]
            numbers = lambda column, i: column[i].values.to_numpy() if column[i].is_valid else []
            for i, text in enumerate(batch.column("text").to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, np.array(numbers(batch.column("_starts"), i), np.int64), 1)
                np.add.at(depth, np.array(numbers(batch.column("_ends"), i), np.int64), -1)
                gone = np.cumsum(depth)[:-1] > 0
                row = data[~gone].tobytes(), len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                for column, value in zip(columns, row):
                    column.append(value)
            return columns

        return cut

    joined = without(rows, ["_starts", "_ends"]).join(spans, "_key", "left")
    return append_columns(joined, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", start, drop=["_key", "_starts", "_ends", *(drop or [])])
