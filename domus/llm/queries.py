"""Ready-made corpus queries: functions of (spark, folder) over the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.llm import decontamination, hidden_markov, importance, languages, lines, merkle, near_duplicates, packing, passages
from domus.llm import quality, token_counts, toxicity
from domus.session import new_run_dir
from domus.sources.tables import read_table


def held_out(folds: int) -> Column:
    """Documents kept from training: one of ``folds`` parts, chosen by the id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = languages.fit_languages(documents.filter(~held_out(4)))
    rows = documents.select("doc_id", held_out(4).alias("held_out"), "text")
    return languages.identify_languages(rows, model, drop=["text"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, read_table(spark, folder, "benchmark"), drop=["text"])
    return decontamination.judge(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it stays, given its host's record."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality.apply_quality_rules(documents, drop=["text"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, learned from a sample of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_severity(toxicity.labelled_sample(documents, labels))
    return toxicity.score_toxicity(documents, model, drop=["text"])


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment's TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(packing.cut_into_pieces(documents, tokenizer))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named after its smallest id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines that stand in several places: each with its class, similar wordings and the class's first place.

    Documents without such lines have an empty list.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    line = F.struct("at", "class_id", "n_links", "first_doc", "first_at").alias("line")
    found = lines.line_classes(documents).select("doc_id", line)
    everyone = found.unionByName(documents.select("doc_id"), allowMissingColumns=True)
    return everyone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", held_out(7).alias("held_out"), "text")
    return hidden_markov.score_texts(documents, ~F.col("held_out"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes that also stand elsewhere."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = passages.remove_repeated_passages(documents, drop=["text"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof of membership in the manifest, checked on a copy in which half the texts lost their line breaks."""
    documents = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    manifest = merkle.build_manifest(documents, merkle.row_digest(*fields, "text"), carry={"received": merkle.row_digest(*fields, received)})
    root = F.lit(manifest.root)
    return merkle.prove_leaves(manifest, "received").select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", root.alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"),
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4096 tokens.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model`` and defaults to the environment's TOKENIZER_DIR. Name a shared
    folder as ``cache`` to keep the counts for later runs; by default each run starts its own.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer, cache or new_run_dir(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's wording, and the rank of the tenth drawn by it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return importance.draw_like_target(documents, read_table(spark, folder, "benchmark"), percent=10, seed=2024)
