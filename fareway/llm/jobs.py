"""Ready-made runs of the corpus operators over a folder of tables.

Each job takes the session and the folder that holds ``<table>.parquet`` and returns one row per document
unless it says otherwise. Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.benchmark_index import find_contamination
from fareway.llm.chat_tree import format_conversations, read_conversations
from fareway.llm.collocations import find_collocations
from fareway.llm.jaccard_join import link_similar
from fareway.llm.language_id import identify_languages, train_filter
from fareway.llm.licenses import find_licenses
from fareway.llm.quality_rules import measure_quality
from fareway.llm.sentencepiece_codec import decode_pieces, encode_documents
from fareway.llm.sharding import shard_documents
from fareway.llm.substring_dedup import remove_repeated_passages
from fareway.llm.suffix_dedup import remove_repeated_bytes
from fareway.llm.token_counts import count_tokens

SHARDS = 40
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents name or quote, to keep restricted texts apart."""
    return find_licenses(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language; a fifth of the documents, by id, is held out from training."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    table = train_filter(docs.where(~held_out))
    return identify_languages(docs, table).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A stable shard and a place in it for every document, and its shard if one more were added."""
    placed = shard_documents(documents(spark, folder), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and sum up each for comparison with its source."""
    file = tokenizer_file("byte_bpe_50k.json")
    read = read_conversations(format_conversations(messages, file), file)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("conversation").cast("long").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    file = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_documents(documents(spark, folder).select("doc_id", "text"), file)
    return encoded.select("doc_id", "n_pieces", "piece_ids",
                          F.col("text").eqNullSafe(decode_pieces(F.col("piece_ids"), file)).alias("round_trip"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    cut = remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return link_similar(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return measure_quality(documents(spark, folder)).drop("text", "lang", "source", "n_chars")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and which items."""
    found = find_contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    counts = count_tokens(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two or three words of every language."""
    return find_collocations(documents(spark, folder))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 100 bytes that start earlier in the corpus."""
    cut = remove_repeated_bytes(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
