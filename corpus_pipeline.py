"""Preparing a training corpus: from raw documents to the token ids of clean, distinct ones.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame; ``run`` writes what a stage returns and reads it back as
the next one's documents, so a lost executor never costs more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionospark.llm import bpe, decontaminate, jaccard, language_id, line_dedup
from ionospark.llm.jobs import tokenizer_spec
from ionospark.llm.tables import free_name, keep, read_table

#: A document stays if its language is at least this probable.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no learned language fits."""
    model = language_id.fit(docs)
    found = free_name(docs, "found_language")
    sure = (F.col(f"{found}.lang") != language_id.UNKNOWN) & (F.col(f"{found}.score") >= LEAST_SCORE)
    return docs.withColumn(found, language_id.predict("text", model)).where(sure).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document already has, and documents left without a line."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return jaccard.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents contaminated with passages of the benchmark."""
    return decontaminate.decontaminate(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, and the text they decode to."""
    return bpe.encode_documents(docs, tokenizer_spec())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the encoded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
