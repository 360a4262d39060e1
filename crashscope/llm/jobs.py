"""Corpus jobs: each applies one operator to the whole of its table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.llm.exact_dedup import exact_duplicates
from crashscope.llm.licenses import labels, scan_licenses
from crashscope.llm.line_dedup import repeated_lines, row_key
from crashscope.llm.mixing import mix_sources
from crashscope.llm.nearest import nearest_neighbours
from crashscope.llm.packing import pack_documents
from crashscope.llm.passages import shared_passages
from crashscope.llm.quality import hard_failure, judge_quality
from crashscope.llm.sharding import assign_shards
from crashscope.llm.simhash import near_duplicate_groups
from crashscope.llm.token_counts import token_count

END_OF_TEXT = 2
SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, hard failures and the weighed verdict of every document."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    m = F.col("quality")
    failed = hard_failure(m)
    return judged.select(
        "doc_id",
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & m.verdict).alias("kept"),
        m.p_good.alias("p_good"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates, named by the smallest doc_id."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal bytes that keep equal texts together."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = assign_shards(docs, SHARDS, F.col("text_hash"), F.col("size"), F.col("doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document's tokens, each a sequence of its own, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    piece = F.col("piece")
    return pack_documents(docs, tokenizer, END_OF_TEXT).select(
        "doc_id",
        piece.start.alias("start"),
        piece.length.alias("length"),
        F.crc32(piece.ids).alias("ids_crc32"),
        piece.doc_tokens.alias("doc_tokens"),
        piece.sequence_id.alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return _table(spark, data_dir, "documents").select("doc_id", token_count("text", model).alias("n_tokens"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with large sources thinned out and small ones repeated, in random order.

    A source's share goes with the square root of its size.
    """
    return mix_sources(_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document: places of the phrases, and labels of both."""
    found = scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    matches = F.col("licenses.matches")
    phrases = F.filter(matches, lambda m: m.phrase)
    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.first_word).alias("first_word"),
        F.array_max(phrases.first_word).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.containment), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of the lines that each document loses because it repeats lines kept elsewhere."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", row_key("doc_id", "text").alias("row"))
    found = docs.select("doc_id", "row").join(repeated_lines(docs), "row", "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return found.select("doc_id", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return shared_passages(_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that differ in white space only, and the one that stays."""
    found = exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
