"""Drawing documents so that the sample looks like a target collection.

Words are hashed into buckets. How much more frequent a bucket is in the target than in the
documents is its gain, and a document's weight is the mean gain of its features. Random
noise added to the weights turns taking the highest scores into drawing without
replacement with the weights as log odds.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import append_columns, lower_words, without
from domus.llm.ranks import rank_highest
from domus.operators.keys import stage

BUCKETS = 10_000
_COLUMNS = "n_features bigint, weight bigint, score bigint"


class _BucketOf(dict):
    """The bucket of each feature: its checksum modulo the number of buckets, remembered."""

    def __init__(self, buckets: int, most: int = 1_000_000):
        self.buckets, self.most = buckets, most

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


def features(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by a space."""
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*[words[i:] for i in range(n)]))
    return runs


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket; only the sums reach the driver."""

    def count(batches):
        bucket_of, total = _BucketOf(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = features(lower_words(text), longest)
                total += np.bincount(np.fromiter(map(bucket_of.__getitem__, found), np.int64, len(found)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed frequencies, target to source, in whole thousandths."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    ratios = [(t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(seed: int, key: int | None) -> int:
    """Gumbel noise in whole thousandths, the same for a key in every run."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20, longest: int = 1, segment_rows: int = 1_000_000
) -> DataFrame:
    """``documents`` without ``text``, with ``n_features``, ``weight``, ``score`` and the ``rank`` of those drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn (rounded down), the
    highest scores first, of equal scores the smaller ``doc_id``, a null one last. Both tables need ``text``; a null
    text has no words, and a document without words weighs 0. Repeated rows are drawn one by one,
    with the same score; columns named like the results are replaced.
    """
    gains = bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def start():
        bucket_of, gains = _BucketOf(len(shared.value)), shared.value

        def compute(batch: pa.RecordBatch) -> list:
            sizes, weights, scores, enough = [], [], [], []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = lower_words(text)
                found = features(words, longest)
                total = int(gains[np.fromiter(map(bucket_of.__getitem__, found), np.int64, len(found))].sum())
                sizes.append(len(found))
                weights.append(total // len(found) if found else 0)
                scores.append(weights[-1] + noise(seed, key))
                enough.append(len(words) >= least_words)
            return [sizes, weights, scores, enough]

        return compute

    others = without(documents, ["text", "n_features", "weight", "score", "rank"]).columns
    # in a struct, the caller's columns can't clash with the helpers below
    rows = documents.select("doc_id", "text", F.struct(*[documents[f"`{c}`"] for c in others]).alias("row"))
    scored = append_columns(rows, _COLUMNS + ", enough boolean", start, drop=["text"])
    key = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("key")
    tie = F.monotonically_increasing_id().alias("tie")
    scored = stage(scored.select("row", "n_features", "weight", "score", key, tie, "enough"), "scored")
    candidates = scored.filter("enough")
    drawn = rank_highest(candidates, percent * candidates.count() // 100, segment_rows)
    whole = drawn.unionByName(scored.filter("not enough"), allowMissingColumns=True)
    return whole.select("row.*", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))
