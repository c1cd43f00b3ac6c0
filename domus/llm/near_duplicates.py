"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A shingle is five words; its weight is its count in the text times the mean inverse
document frequency of its words. Weighted samples agree between two texts as often as
their weighted Jaccard similarity says. Texts that agree on a band of samples are
compared exactly.
"""

from __future__ import annotations

import hashlib
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from domus.llm.batches import append_columns, lower_words
from domus.llm.totals import classes_of, sum_over_tasks
from domus.operators.keys import stage

SHINGLE_WORDS = 5
BANDS, ROWS = 14, 3
# Word hashes share this many counters of document frequency.
_COUNTERS = 1 << 18
# Ids of texts to compare share this many marks.
_MARKS = 1 << 20
# Shingles sampled at once.
_BLOCK = 1 << 15
# Buckets up to this many texts are compared in all pairs, larger ones with a central text.
_SMALL_BUCKET = 8
# Characters of a block of texts that are compared at once; a text counts for at least so many.
_BLOCK_CHARS, _LEAST_CHARS = 4_000_000, 4_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by hashed word, from the ``text`` of all rows; never below 1."""

    def accumulate(batches, total):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    total[_COUNTERS] += 1
                    total[np.unique(_word_hashes(list(set(lower_words(text)))) % np.uint64(_COUNTERS)).astype(np.int64)] += 1

    total = sum_over_tasks(texts.select("text"), _COUNTERS + 1, accumulate)
    return (1 + np.log((total[_COUNTERS] + 1) / (total[:_COUNTERS] + 1))).astype(np.float32)


def weighted_shingles(words: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, as ascending 64-bit hashes, and their weights.

    A text of fewer than five words is one shingle; one without words has none.
    """
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    hashes = _word_hashes(words)
    idf = rarity[(hashes % np.uint64(_COUNTERS)).astype(np.int64)]
    count = len(words) - n + 1
    shingles, weights = np.zeros(count, np.uint64), np.zeros(count, np.float32)
    for i in range(n):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count] + np.uint64(1)
        weights += idf[i : i + count] / np.float32(n)
    distinct, first, times = np.unique(_mix(shingles), return_index=True, return_counts=True)
    return distinct, weights[first] * times.astype(np.float32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over sum of the larger weights of all shingles; 0 without shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    whole = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - float((np.minimum(a[1][i], b[1][j])).sum(dtype=np.float64))
    return shared / whole if whole else 0.0


_UNIT = np.float32(2.0**-24)


def sample_shingles(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """One row of ``samples`` consistent weighted samples for each text.

    The texts' shingles stand one after the other, from ``starts`` on. For every
    shingle and sample, two Gamma(2, 1) variables r and c and a uniform b follow from a
    hash; the weight's logarithm is rounded down on a grid of step r shifted by b,
    and the shingle with the least c / (grid weight * e^r) is the sample, together with
    its place on the grid.
    """
    out = np.empty((len(starts), samples), np.uint64)
    log_weight = np.log(weights)
    uniform = lambda bits, at: ((bits >> np.uint64(at) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * _UNIT
    for k in range(samples):
        one = _mix(shingles + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        two = _mix(one + np.uint64(0x632BE59BD9B4E019))
        r = -np.log(uniform(one, 0) * uniform(one, 24))
        c = -np.log(uniform(two, 0) * uniform(two, 24))
        b = ((one >> np.uint64(48)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-16)
        grid = np.floor(log_weight / r + b)
        cost = np.log(c) - r * (grid - b) - r
        # order by cost in the high half, carry shingle and grid place in the low half
        bits = cost.view(np.int32)
        rank = ((bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)).astype(np.uint64)
        mark = (shingles + grid.astype(np.int64).astype(np.uint64) * np.uint64(0x85EBCA77)) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat(rank << np.uint64(32) | mark, starts)
    return out


def _signatures(texts: list[str | None], rarity: np.ndarray) -> tuple[list, list]:
    """(copy key, band hashes) of each text; none for a null."""
    keys: list = [None] * len(texts)
    bands: list = [None] * len(texts)
    block: list[tuple[int, np.ndarray, np.ndarray]] = []

    def flush():
        if not block:
            return
        sizes = np.array([len(s) for _, s, _ in block])
        sampled = sample_shingles(
            np.concatenate([s for _, s, _ in block]), np.concatenate([w for _, _, w in block]), np.cumsum(sizes) - sizes, BANDS * ROWS
        )
        owners = np.array([i for i, _, _ in block])
        # a text longer than a block has several rows; the least cost of all counts
        first = np.flatnonzero(np.diff(owners, prepend=-1))
        least = np.minimum.reduceat(sampled, first, axis=0) & np.uint64(0xFFFFFFFF)
        mixed = np.zeros((len(first), BANDS), np.uint64)
        for i in range(ROWS):
            mixed = _mix(mixed + least[:, i::ROWS] + np.uint64(1))
        mixed = _mix(mixed + np.arange(BANDS, dtype=np.uint64))
        for i, row in zip(owners[first].tolist(), mixed.view(np.int64).tolist()):
            bands[i] = row
        block.clear()

    held = 0
    for i, text in enumerate(texts):
        if text is None:
            continue
        words = lower_words(text)
        # equal words in equal order are copies; texts without words only if they are equal
        keys[i] = hashlib.blake2b(b" ".join(words) if words else b"\0" + text.encode("utf-8", "replace"), digest_size=16).digest()
        shingles, weights = weighted_shingles(words, rarity)
        bands[i] = []
        for at in range(0, len(shingles), _BLOCK):
            block.append((i, shingles[at : at + _BLOCK], weights[at : at + _BLOCK]))
            held += len(block[-1][1])
        if held >= _BLOCK:
            flush()
            held = 0
    flush()
    return keys, bands


def _similar(pairs: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) of ids whose texts have a weighted Jaccard similarity of ``threshold`` or more."""
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def start():
        table = rarity.value
        last: list = [None, None]  # neighbouring rows often share their second text

        def compute(batch):
            near = []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if last[0] != b:
                    last[:] = [b, weighted_shingles(lower_words(b), table)]
                near.append(weighted_jaccard(weighted_shingles(lower_words(a), table), last[1]) >= threshold)
            return [near]

        return compute

    joined = pairs.join(one, "a").join(two, "b")
    return append_columns(joined, "near boolean", start, drop=["text_a", "text_b"]).filter("near").select("a", "b")


def _pairs_to_compare(members: DataFrame) -> DataFrame:
    """Pairs (a, b) within the buckets of ``members`` (bucket, id, weight).

    All pairs of a small bucket; in a larger one, each text with the central one,
    which shares the most buckets with others. Their number grows with the members'.
    """
    centre = F.max(F.struct("weight", (-F.col("id")).alias("id")))["id"]
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), (-centre).alias("centre")).filter("n > 1")
    large = members.join(buckets.filter(F.col("n") > _SMALL_BUCKET), "bucket").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    few = members.join(buckets.filter(F.col("n") <= _SMALL_BUCKET), "bucket").groupBy("bucket").agg(F.collect_list("id").alias("ids"))
    each = few.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b"))
    return large.union(each).filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def links_between_classes(ids: np.ndarray, classes: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], threshold: float) -> list[tuple]:
    """Links (a, b) that join all ``classes`` with texts of ``threshold`` similarity or more; fewer than there are classes.

    ``texts`` are weighted shingles. First, texts are set aside that share too little with all other classes
    together; the rest are compared through lists of the texts that hold a shingle.
    """
    names, classes = np.unique(classes, return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(shingles) for shingles, _ in texts])
    known, shingles = np.unique(np.concatenate([s for s, _ in texts]), return_inverse=True)
    weights = np.concatenate([w for _, w in texts]).astype(np.float64)
    whole = np.bincount(owner, weights, len(texts))
    while True:
        least, most = np.full(len(known), len(names)), np.full(len(known), -1)
        np.minimum.at(least, shingles, classes[owner])
        np.maximum.at(most, shingles, classes[owner])
        elsewhere = (least[shingles] != classes[owner]) | (most[shingles] != classes[owner])
        able = (np.bincount(owner, weights * elsewhere, len(texts)) >= (threshold - 1e-6) * whole)[owner]
        if able.all():
            break
        owner, shingles, weights = owner[able], shingles[able], weights[able]
    order = np.argsort(shingles, kind="stable")
    holders, held_weights = owner[order], weights[order]
    first, until = np.searchsorted(shingles[order], shingles), np.searchsorted(shingles[order], shingles, "right")
    links = []
    left = np.unique(owner)
    # texts of the largest class are met by all others
    for i in left[classes[left] != np.bincount(classes[left], minlength=1).argmax()]:
        shared = np.zeros(len(texts))
        for k in range(*np.searchsorted(owner, [i, i + 1])):
            at = slice(first[k], until[k])
            shared[holders[at]] += np.minimum(held_weights[at], weights[k])
        near = np.flatnonzero((shared > 0) & (shared >= threshold * (whole + whole[i] - shared)) & (classes != classes[i]))
        for other, j in zip(*np.unique(classes[near], return_index=True)):
            links.append((ids[i], ids[near[j]]))
            classes[classes == other] = classes[i]
    return links


def _links_in_large_buckets(members: DataFrame, classes: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """Links (a, b) between different classes within the large buckets of ``members``: all that change a class.

    A bucket's texts are dealt into blocks of bounded size, and every two blocks meet in a group of their own.
    """
    named = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    open_buckets = (
        named.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
        .filter((F.col("n") > _SMALL_BUCKET) & (F.col("least") < F.col("most")))
        .select("bucket", F.ceil(F.col("size") / _BLOCK_CHARS).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), "blocks").alias("block")
    dealt = named.join(open_buckets, "bucket").select(
        "bucket", "id", "class_id", block, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("met")
    )
    dealt = dealt.select("bucket", "id", "class_id", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("two"))
    kind = texts.schema["id"].dataType

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [weighted_shingles(lower_words(text), rarity.value) for text in group["text"]]
        links = links_between_classes(group["id"].to_numpy(), group["class_id"].to_numpy(), found, threshold)
        return pd.DataFrame(links, columns=["a", "b"])

    schema = StructType([StructField("a", kind), StructField("b", kind)])
    # a given number of partitions is not reduced: the rows are few, but comparing them takes long
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = dealt.join(texts, "id").repartition(tasks, "bucket", "one", "two").groupBy("bucket", "one", "two")
    return groups.applyInPandas(compare, schema)


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, rounds: int = 1) -> DataFrame:
    """(doc_id, class_id) for every row of ``documents`` (doc_id, text).

    ``class_id`` is the smallest ``doc_id`` of all documents that are linked, directly
    or through others, by equal words or a weighted Jaccard similarity of at least
    ``threshold``. Copies are reduced to one text before anything is compared. A null
    text or id has no copies: its class is its own id. Repeated rows are returned
    repeatedly; other columns are ignored.

    Texts at the threshold meet in a band with a probability of 0.9999. In buckets
    too large for all pairs, members are first compared with one central text, which joins
    most of them, and in further ``rounds`` those that stay apart from it among themselves.
    Then all members of a large bucket that are still in different classes are compared with
    each other, so no link between classes is lost, whatever the number of rounds.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    rarity = spark.sparkContext.broadcast(word_rarity(texts))

    def start():
        table = rarity.value
        return lambda batch: list(_signatures(batch.column("text").to_pylist(), table))

    sized = texts.withColumn("size", F.greatest(F.length("text"), F.lit(_LEAST_CHARS)))
    signed = stage(append_columns(sized, "key binary, bands array<bigint>", start, drop=["text"]), "signatures")
    known = signed.filter("id is not null and key is not null")
    copies = known.groupBy("key").agg(F.min("id").alias("first"))
    ids = known.select("id", "key").join(copies, "key").select("id", "first")
    firsts = known.join(copies.select(F.col("first").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    members = firsts.select("id", "size", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("weight")).filter("weight > 1")
    members = members.join(crowded, "bucket")
    central = members.groupBy("id").agg(F.sum("weight").alias("weight"))
    members = stage(members.select("bucket", "id", "size").join(central, "id"), "buckets")

    wanted = members.select("id").distinct()
    # a broadcast of at most _MARKS marks spares most other texts the shuffle
    mark = F.pmod(F.xxhash64("id"), F.lit(_MARKS)).alias("mark")
    marked = texts.select("*", mark).join(F.broadcast(wanted.select(mark).distinct()), "mark", "left_semi").select("id", "text")
    compared = stage(marked.join(wanted, "id", "left_semi").dropDuplicates(["id"]), "compared")
    buckets = members
    links = classes = None
    for done in range(rounds):
        members = _unsettled(members, classes) if done else members
        pairs = stage(_pairs_to_compare(members), "pairs")
        if pairs.isEmpty():
            break
        found = stage(_similar(pairs, compared, rarity, threshold), "links")
        links = found if links is None else links.union(found)
        classes = stage(classes_of(links), "classes")
    if classes is not None:
        found = stage(_links_in_large_buckets(buckets, classes, compared, rarity, threshold), "links")
        if not found.isEmpty():
            classes = stage(classes_of(classes.toDF("a", "b").union(found)), "classes")
    result = ids.withColumnRenamed("first", "_first")
    if classes is not None:
        result = result.join(classes.withColumnRenamed("id", "_first"), "_first", "left")
    else:
        result = result.withColumn("class_id", F.lit(None).cast(texts.schema["id"].dataType))
    settled = result.select(F.col("id").alias("doc_id"), F.coalesce("class_id", "_first").alias("class_id"))
    rest = signed.filter("id is null or key is null").select(F.col("id").alias("doc_id"), F.col("id").alias("class_id"))
    return settled.union(rest)


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of large buckets that are in another class than their bucket's central text."""
    named = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    centre = F.max(F.struct("weight", (-F.col("id")).alias("id"), "class_id"))["class_id"]
    buckets = named.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), centre.alias("settled")).filter(F.col("n") > _SMALL_BUCKET)
    return stage(named.join(buckets, "bucket").filter("class_id != settled").select("bucket", "id", "weight"), "buckets")


def keep_one_of_each_class(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate class; a row that occurs several times is kept once.

    All columns stay. Rows without an id have no copies and are all kept.
    """
    classes = stage(near_duplicate_classes(documents), "near-duplicate-classes")
    kept = documents.join(classes.filter("doc_id != class_id").select("doc_id"), "doc_id", "left_anti")
    several = stage(classes.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    alone, repeated = kept.join(several, "doc_id", "left_anti"), kept.join(several, "doc_id", "left_semi")
    return alone.union(repeated.dropDuplicates()).select(*[F.col(f"`{c}`") for c in documents.columns])
