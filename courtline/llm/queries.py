"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

The queries read the ``documents``, ``benchmark`` and ``pages`` tables. They return one row per document, page,
chunk or search hit, with checksums in place of large outputs. Queries that write use a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import quality
from courtline.llm.decontamination import find_contamination
from courtline.llm.lexical_search import SearchIndex
from courtline.llm.licenses import scan_licenses
from courtline.llm.line_dedup import remove_repeated_lines
from courtline.llm.packing import chunk_documents, assign_chunks_to_sequences
from courtline.llm.sharding import write_shards
from courtline.llm.simhash import find_near_duplicate_groups
from courtline.llm.spans import covered
from courtline.llm.substring_dedup import remove_repeated_passages
from courtline.llm.suffix_dedup import remove_repeated_bytes
from courtline.llm.token_store import TokenStore
from courtline.llm.tokens import Encoding
from courtline.llm.url_filters import ALLOW, BLOCK, classify_pages, create_rule_table
from courtline.operators.skew import estimate_size_bytes
from courtline.sources.tables import scan_table
from courtline.storage.scratch import scratch_folder

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 16 << 20
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is not splittable, so repartition it across all cores."""
    docs = scan_table(spark, data_dir, "documents")
    is_single_row_group = (
        estimate_size_bytes(docs) <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_single_row_group
        else docs
    )


def sequence_encoding() -> Encoding:
    """Load the byte-level tokenizer used for training sequences."""
    return Encoding.from_file("byte_bpe_50k.json", end_id=0)


def store_encoding() -> Encoding:
    """Load the word-level tokenizer used for the token store."""
    return Encoding.from_file("word_bpe_49k.json", end_id=1)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position."""
    chunks = chunk_documents(
        read_documents(spark, data_dir), sequence_encoding(), SEQUENCE_TOKENS
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the rule that matches its URL or an alias."""
    return classify_pages(
        scan_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and summarize the matched items."""
    report = find_contamination(
        read_documents(spark, data_dir), scan_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        covered("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document covered by 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    report = scan_licenses(read_documents(spark, data_dir))
    return report.withColumn("licenses", F.array_join("licenses", ","))


def extendible_sharding(
    spark: SparkSession, data_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the corpus as size-bounded shards and return each document's shard assignment."""
    stored = write_shards(
        read_documents(spark, data_dir), scratch_folder(spark, "shards"), max_bytes
    )
    prefix = F.substr(F.bin("shard"), F.lit(2)).alias("prefix")
    return stored.select("doc_id", "n_bytes", "shard", prefix, "depth", "shard_bytes")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of text in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "text",
    )


def quality_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger and its ablations, and return each ledger row with the standard policy's result."""
    ledger = quality.write_quality_report(
        read_documents(spark, data_dir), output_dir or scratch_folder(spark, "quality")
    )
    results = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_columns,
        *(name for name in results.columns if name not in leading_columns),
    )


def token_binary_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read each document back through its index."""
    store = TokenStore(spark, scratch_folder(spark, "tokens"))
    stored = store.write(read_documents(spark, data_dir), store_encoding()).read()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that occur in five or more documents and count the lines dropped per document."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new search index and return the top 10 documents for each benchmark item."""
    index = SearchIndex(spark, scratch_folder(spark, "search-index")).write(
        read_documents(spark, data_dir)
    )
    return index.search(scan_table(spark, data_dir, "benchmark"))
