"""Token counts of whole texts, kept in a cache so that no content is encoded twice.

A count depends on the text and the tokenizer alone, so it is stored under the digests of
both. Contents without a stored count are encoded once each, however many documents hold
them, and join the cache; all documents then get their counts from it.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import append_columns, without
from domus.operators.joins import fits_broadcast
from domus.operators.keys import stage
from domus.sources.tables import path_exists

_CACHED = "content binary, n_tokens bigint"
# Digests of missing contents that are sent to every task; beyond it their texts are shuffled.
BROADCAST_DIGESTS = 100_000


class Counter:
    """Token counts under a tokenizer file: SentencePiece for ``.model``, the tokenizers library for ``.json``.

    No begin, end or other special tokens are added, and nothing is cut or padded.
    """

    def __init__(self, definition: bytes, kind: str):
        if kind == ".model":
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self.count = lambda texts: [len(ids) for ids in self.pieces.encode(texts, num_threads=1)]
            self.library = f"sentencepiece {sentencepiece.__version__}"
        elif kind == ".json":
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = tokenizers.Tokenizer.from_str(definition.decode("utf-8"))
            encoder.no_truncation()
            encoder.no_padding()
            self.pieces = None
            self.count = lambda texts: [len(e.ids) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]
            self.library = f"tokenizers {tokenizers.__version__}"
        else:
            raise ValueError(f"no tokenizer library for {kind!r} files")

    def normalise(self, text: Column) -> Column:
        """``text`` with spellings that this tokenizer reads alike made equal; null becomes empty."""
        text = F.coalesce(text, F.lit(""))
        if self.pieces and self.pieces.normalize("a▁ ▁b") == self.pieces.normalize("a   b"):
            return F.translate(text, "▁", " ")
        return text


@lru_cache(maxsize=1)
def _shared_counter(definition: bytes, kind: str) -> Counter:
    return Counter(definition, kind)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``documents`` without ``text``, with its ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file, read on the driver; ``cache`` is a folder
    that all executors share. It may be new, may hold counts of other tokenizers, and a run that
    stopped halfway leaves only right counts in it. Null texts count as empty, repeated
    rows stay, and columns named like the results are replaced.
    """
    spark = documents.sparkSession
    kind = os.path.splitext(tokenizer)[1]
    with open(tokenizer, "rb") as file:
        definition = file.read()
    counter = Counter(definition, kind)
    folder = f"{cache.rstrip('/')}/{hashlib.sha256(counter.library.encode() + definition).hexdigest()}"

    text = counter.normalise(F.col("text"))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    others = [documents[f"`{c}`"] for c in without(documents, ["text", "n_bytes", "n_tokens"]).columns]
    # in a struct, the caller's columns can't clash with the digest
    rows = stage(documents.select(content, F.struct(*others, size).alias("row")), "contents")

    stored = spark.read.schema(_CACHED).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], _CACHED)
    missing = stage(rows.select("content").distinct().join(stored, "content", "left_anti"), "missing-contents")
    texts = documents.select(content, text.alias("text"))
    few = fits_broadcast(missing, BROADCAST_DIGESTS)
    if few:
        texts = texts.join(F.broadcast(missing), "content", "left_semi")
    once = texts.groupBy("content").agg(F.first("text").alias("text"))
    if not few:
        once = once.join(missing, "content", "left_semi")
    shared = spark.sparkContext.broadcast(definition)

    def start():
        counter = _shared_counter(shared.value, kind)

        def compute(batch: pa.RecordBatch) -> list:
            column = batch.column("text")
            counts = []
            for at in range(0, len(column), 200):
                counts += counter.count(column.slice(at, 200).to_pylist())
            return [counts]

        return compute

    append_columns(once, "n_tokens bigint", start, drop=["text"]).write.mode("append").parquet(folder)

    # Two runs at once may have stored the same content; written apart, the counts let Spark split a content of very many rows.
    counts = spark.read.schema(_CACHED).parquet(folder).join(rows.select("content").distinct(), "content", "left_semi")
    counts = stage(counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    return rows.join(counts, "content").select("row.*", "n_tokens")
