"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and returns the ones to
keep, with the same columns; the last returns the packed pieces. ``run`` writes every
stage's result to the shared work folder and hands the next one what it reads back, so
a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.llm import decontamination, languages, lines, near_duplicates, packing
from domus.operators.keys import stage
from domus.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or no language likelier than all others together."""
    found = languages.identify_languages(docs, languages.fit_languages(docs))
    return found.filter((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= 0.5)).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; a document that held little else goes, as a near copy of others."""
    rest = lines.drop_repeated_lines(docs, least_left=0.2)
    return rest.filter(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, and one of rows that occur several times."""
    return near_duplicates.keep_one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.judge(found).filter("not contaminated").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_into_pieces(docs.select("doc_id", "text"), tokenizer))


STAGES = [
    ("language", keep_identified_languages),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
