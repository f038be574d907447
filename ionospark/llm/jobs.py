"""The corpus operators applied to the tables of a folder, with their production parameters.

Each function takes ``(spark, folder)`` and returns one row per document, page
or query vector of the whole table, with digests in place of bulky results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (alignment, bpe, decontaminate, jaccard, language_id, lattice_dedup, line_dedup, maxent, neighbours,
               suffix_dedup, token_counts, warc)
from .tables import read_table, shared_path
from .words import read_spec

CONTEXT_TOKENS = 2048


def tokenizer_spec() -> str:
    """The lower-casing word BPE vocabulary from the folder that TOKENIZER_DIR names."""
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 2,048-token context."""
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count("text", tokenizer_spec()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_spec())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(share: int, spark_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves 2 when divided by ``share``."""
    return F.crc32(F.coalesce(F.col(spark_id).cast("string"), F.lit("")).cast("binary")) % share == 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(4))
    model = language_id.fit(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language_id.predict("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that reading them back gives."""
    path = shared_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return warc.read_archives(spark, path, with_data=False).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document repeat an earlier run, and the digest of the text without them."""
    docs = read_table(spark, folder, "documents")
    kept = line_dedup.remove_repeated_lines(docs, drop_emptied=False)
    lines = lambda col: F.when(F.length(col) == 0, 0).otherwise(F.size(F.split(col, "\n", -1)))
    return kept.select("doc_id", F.coalesce(lines("text"), F.lit(0)).cast("long").alias("n_lines_kept"),
                       F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside 13-word windows of benchmark items, and the items concerned."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shared five-word shingles."""
    return jaccard.similar_groups(read_table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def group_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding, by cosine, and how many others it links to."""
    return lattice_dedup.similar_vectors(read_table(spark, folder, "embeddings"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return alignment.align_documents(read_table(spark, folder, "documents"), spec, model, with_groups=False)


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").withColumn("learn", ~held_out(7))
    scores = maxent.score_texts(docs, "learn")
    return scores.withColumn("held_out", held_out(7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in 50-byte strings of earlier ones, and the digest of the rest."""
    kept = suffix_dedup.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
