"""Queries that run each text operator on a whole corpus directory with production settings."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat_ws, crc32, expr, sha2

from cropledger.llm.byte_pairs import with_decoded_bytes, with_token_ids
from cropledger.llm.line_dedup import drop_duplicate_lines
from cropledger.llm.minhash import MinHash
from cropledger.llm.near_duplicates import find_near_duplicate_groups
from cropledger.llm.packing import pack_documents
from cropledger.llm.quality_classifier import (
    train_quality_classifier,
    with_quality_scores,
)
from cropledger.llm.quality_rules import (
    DecisionList,
    learn_quality_rules,
    with_rule_verdicts,
)
from cropledger.llm.site_templates import extract_main_text
from cropledger.llm.tables import is_held_out, read_table
from cropledger.llm.token_counts import with_token_counts
from cropledger.llm.vocabularies import get_vocabulary_path
from cropledger.llm.warc_reading import build_capture_index, read_archives
from cropledger.llm.warc_writing import write_archives
from cropledger.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
QUALITY_SCORE_THRESHOLD = 0.7


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    chunks = pack_training_sequences(_read_documents(spark, corpus_dir)).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, corpus_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return build_capture_index(read_archives(spark, archive_dir)).drop("url")


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    counted = with_token_counts(
        _read_documents(spark, corpus_dir), get_vocabulary_path(TOKENIZER_FILE)
    )
    return counted.drop("text").withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and count the lines removed per document."""
    return drop_duplicate_lines(_read_documents(spark, corpus_dir))


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    rules = corpus_rules(spark, corpus_dir)
    return with_rule_verdicts(_read_documents(spark, corpus_dir), rules).drop("text")


def encoded_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    ranks_path = get_vocabulary_path(RANKS_FILE)
    decoded = with_decoded_bytes(
        with_token_ids(_read_documents(spark, corpus_dir), ranks_path), ranks_path
    )
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, based on 80% word bigram similarity."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, corpus_dir), MinHash(shingle_words=2)
    )
    return groups.drop("text_hash").withColumn("kept", expr("doc_id <=> component_id"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored = with_quality_scores(
        _read_documents(spark, corpus_dir), corpus_weights(spark, corpus_dir)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk."""
    return pack_documents(
        docs, get_vocabulary_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def corpus_rules(spark: SparkSession, corpus_dir: str) -> DecisionList:
    """Learn quality rules from the corpus labels."""
    labels = read_table(spark, corpus_dir, "labels")
    return learn_quality_rules(_read_documents(spark, corpus_dir), labels)


def corpus_weights(spark: SparkSession, corpus_dir: str) -> np.ndarray:
    """Train quality classifier weights on the corpus labels, excluding the held-out set."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return train_quality_classifier(_read_documents(spark, corpus_dir), labels)


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")
