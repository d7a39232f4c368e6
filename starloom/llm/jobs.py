"""The operators of this subpackage applied to the tables of a folder, one result row per record."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    byte_bpe,
    collocations,
    importance,
    line_dedup,
    mixing,
    near_vectors,
    piece_counts,
    quality_rules,
    repeated_passages,
    sharding,
    shingle_join,
    url_rules,
)
from starloom.llm.storage import unused_name
from starloom.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85% of their four-word shingles, directly or through others."""
    return shingle_join.similar_texts(read_table(spark, folder, "documents"), length=4, percent=85)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the one with the smallest id."""
    classes = shingle_join.similar_texts(docs, length=5, percent=80)
    return docs.join(classes.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier line repeats."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "lines_removed", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated lines; documents that have nothing of their own left go."""
    removed = unused_name(docs, "lines_removed")
    cut = line_dedup.drop_repeated_lines(docs, count_column=removed)
    cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that start earlier in the corpus."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every text, decode it again, and digest both."""
    ranks = byte_bpe.read_ranks(rank_path)
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("tokens"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(F.col("tokens"), ranks))
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_file(RANK_FILE))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards with row counts at most one apart; equal texts start at the same ring position."""
    text = F.col("text")
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    placed = sharding.assign_shards(rows, F.col("key"), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL, and name the rule that decided."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), "page_id")


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    vocabulary = piece_counts.read_vocabulary(tokenizer_file(PIECE_FILE))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", piece_counts.count_pieces(F.col("text"), vocabulary).alias("n_tokens"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of embeddings with a cosine of 0.9 or more."""
    return near_vectors.link_vectors(read_table(spark, folder, "embeddings"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together, of those found 100 times or more."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Rank a quarter of the documents, drawn by how much their wording is that of the benchmark."""
    return importance.rank_by_importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts that describe each document, and whether it is kept."""
    return quality_rules.judge_texts(read_table(spark, folder, "documents"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither too short, nor repetitive, nor outliers for their language and source."""
    return quality_rules.keep_good_texts(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    return mixing.apply_mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their text, with packed token ids and their number."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANK_FILE))
    encoded = docs.withColumn("tokens", byte_bpe.encode(F.col("text"), ranks)).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))
