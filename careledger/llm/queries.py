"""Queries that run each corpus operator on a full table in ``data_dir``, returning one row per document or page."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm import (
    decontamination,
    licenses,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    urls,
    warc,
)
from careledger.llm.columns import count_occurrences, text_or_empty, word_count
from careledger.llm.minhash import SimilarityConfig
from careledger.llm.near_duplicates import label_near_duplicates
from careledger.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
)
from careledger.runtime.scratch import materialize, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)

# Spark config key for the pseudonymisation secret. The default secret is public, so use it only for demos.
SECRET_SETTING = "spark.careledger.pseudonym.secret"
DEMO_SECRET = "for trials only"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality signals for each document and flag whether it passes the quality rules."""
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = read_documents(spark, data_dir)
    evaluated = quality.evaluate_quality(
        docs, quality.build_quality_rules(docs, read_labels(spark, data_dir)), signals
    )
    base_failed = quality.TOO_SHORT.rejects(F.col) | quality.REPETITIVE.rejects(F.col)
    return evaluated.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    size = word_count(text_or_empty()).alias("size")
    sizes = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", size, mixing.draw_key()
        ),
        "sizes",
    )
    plan = mixing.plan_mix(
        sizes,
        mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS),
        F.col("size"),
        F.col("draw_key"),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    with_copies = mixing.count_copies(sizes, plan, F.col("draw_key"))
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets are at least 85% similar."""
    return label_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and count the replacements by PII type."""
    secret = spark.conf.get(SECRET_SETTING, DEMO_SECRET)
    if secret == DEMO_SECRET:
        warnings.warn(
            f"Anyone can undo these pseudonyms until {SECRET_SETTING} is set",
            stacklevel=2,
        )
    pseudonymised = pii.pseudonymise(read_documents(spark, data_dir), secret)
    counts = [
        count_occurrences(F.col("pii"), pii_type.name).alias(f"n_{pii_type.name}")
        for pii_type in pii.PII_TYPES
    ]
    return pseudonymised.select(
        "doc_id", "text", F.size("pii").alias("n_replaced"), *counts
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = urls.classify_urls(read_pages(spark, data_dir), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    digests = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(digests, shards, then_by=["text_crc32", "size"])
    return assigned.withColumn(
        "grown_shard", sharding.compute_shard_id(F.col("doc_id"), shards + 1)
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive: str | None = None,
    segment_bytes: int = 16_384,
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record metadata.

    If ``archive`` is given, the files are persisted in that new directory. Pages larger than ``segment_bytes`` are
    stored as segmented records.
    """
    archive = archive or f"{create_scratch_folder(spark, 'archive').path}/pages"
    warc.write_warc(read_pages(spark, data_dir), archive, segment_bytes=segment_bytes)
    records = warc.read_warc(spark, archive).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    metadata = materialize(records.drop("payload", "fields", "file", "url"), "listing")
    resolved = warc.resolve_revisits(metadata, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document. An assignment's span begins at its keyword."""
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    spans = F.col("secrets")
    counts = [count_occurrences(spans.kind, kind).alias(f"n_{kind}") for kind in kinds]
    generic_spans = secret_scan.format_spans(
        F.filter(spans, lambda span: span.kind.isin(kinds))
    )
    return secret_scan.find_secrets(
        read_documents(spark, data_dir), whole_match=True
    ).select(
        "doc_id",
        *counts,
        F.sha2(generic_spans, 256).alias("base_sha256"),
        secret_scan.format_spans(spans).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as item:edits:start:end."""
    with_leaks = decontamination.find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    formatted = F.transform(
        "leaks",
        lambda leak: F.concat_ws(":", leak.item_id, leak.edits, leak.start, leak.end),
    )
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_join(formatted, ",").alias("leaks"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses detected by name or by notice text."""
    mentions = F.col("mentions")
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions.start).alias("first_word"),
        F.array_max(mentions.start).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.coalesce(F.array_max(F.col("notices").containment), F.lit(0.0)).alias(
            "score"
        ),
    )
