"""Queries that run each corpus operator on a full table from an input directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhall.llm import kneser_ney, mixing, secret_scan, sharding, warc
from tallyhall.llm.decontamination import find_contamination
from tallyhall.llm.line_dedup import remove_similar_lines
from tallyhall.llm.minhash import MinHash
from tallyhall.llm.near_dedup import near_duplicate_groups
from tallyhall.llm.perplexity import classify_by_perplexity, select_trusted_documents
from tallyhall.llm.quality_rules import score_quality
from tallyhall.llm.substring_dedup import remove_repeated_substrings
from tallyhall.llm.tables import read_table, text_or_empty
from tallyhall.sources.scratch import materialize, scratch_path

SHARD_COUNT = 16

# Placeholder, because the pages table has no fetch timestamp.
CAPTURED_AT = datetime(1970, 1, 1)


def perplexity_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score and classify documents by perplexity under a model trained on trusted text."""
    docs = read_table(spark, input_dir, "documents")
    trusted = select_trusted_documents(docs, read_table(spark, input_dir, "labels"))
    return classify_by_perplexity(docs, kneser_ney.train(trusted))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each document's overlaps with benchmark items."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "overlaps"
    )


def repeated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    return remove_repeated_substrings(
        read_table(spark, input_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's position in a mix that caps sources at the typical source size."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.build_balanced_config(docs))


def archived_captures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return the reassembled captures."""
    archive_dir = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, input_dir, "pages"), archive_dir, CAPTURED_AT)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, with_payload=False)
    )
    payload_record = coalesce("original", "response")
    pages = captures.select(
        "capture_id",
        warc.field_value(get("metadata", 0), "page-id").cast("bigint").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        coalesce("original.record_id", "capture_id").alias("payload_id"),
        "response.target_uri",
        get("requests", 0)["first_line"].alias("request_line"),
    )
    pages = materialize(pages, "captures")
    payload_pages = pages.selectExpr("capture_id AS payload_id", "page_id AS holder")
    return pages.join(payload_pages, "payload_id").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', holder, NULL) AS refers_to",
        "target_uri",
        "request_line",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    docs = read_table(spark, input_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=4)).drop("version")


def rule_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's basic text statistics and the combined result of the quality rules."""
    return score_quality(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        col("quality").alias("quality_probability"),
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the fixed-pattern matches.

    A fixed-pattern span covers the full match, so for an assignment it includes the credential name.
    """
    docs = read_table(spark, input_dir, "documents")
    scanned = secret_scan.scan_secrets(docs, secret_scan.get_frequent_words(docs))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        end = finding["end"]
        rank = array_position(
            lit([*secret_scan.SECRET_PATTERNS, secret_scan.HARD_TO_GUESS]), kind
        )
        return struct(start, rank, end, concat_ws(":", kind, start, end).alias("span"))

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_findings(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def shard_placement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    doc_metadata = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = sharding.shard_of(
        col("doc_id"), sharding.build_uniform_topology(SHARD_COUNT + 1)
    )
    assigned = sharding.assign_shards(
        doc_metadata, sharding.build_uniform_topology(SHARD_COUNT)
    )
    return assigned.withColumn("grown_shard", scaled_out_shard)


def similar_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    cleaned = remove_similar_lines(read_table(spark, input_dir, "documents"))
    return cleaned.withColumn("n_removed", size("removed_lines").cast("bigint"))
