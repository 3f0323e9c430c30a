"""Queries that run each operator with its production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.llm import (
    bpe,
    chat,
    language,
    licenses,
    sharding,
    token_counts,
    url_filter,
)
from embergrid.llm.decontamination import find_contamination
from embergrid.llm.expressions import literal_table
from embergrid.llm.jaccard import similarity_classes
from embergrid.llm.language_model import fit_language_model
from embergrid.llm.quality import evaluate_document_quality
from embergrid.llm.tables import load, load_repartitioned
from embergrid.llm.vocabulary import multilingual_vocabulary

N_SHARDS = 16
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and loss masks, and compute digests."""
    vocabulary = multilingual_vocabulary()
    return chat.compute_chat_digests(
        chat.decode_chats(chat.format_chats(turns, vocabulary), vocabulary)
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = multilingual_vocabulary()
    decoded = bpe.decode(spark, vocabulary, bpe.encode(spark, vocabulary, "text"))
    return load_repartitioned(spark, sf_dir, "documents").select(
        "doc_id", bpe.compute_token_digests(spark, decoded)
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host's verdict and whether it passes the filter."""
    return evaluate_document_quality(
        load_repartitioned(spark, sf_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "failed_rules",
            "host",
            "host_failure_rate",
            "host_rejected",
        ),
    )


def paragraph_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's lead paragraph and in each body paragraph."""
    docs = load_repartitioned(spark, sf_dir, "documents")
    return token_counts.count_tokens(
        docs, multilingual_vocabulary(), pattern=token_counts.PARAGRAPH_PATTERN
    )


def fused_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has a ``doc_id`` or a ``page_id``.

    The text model is trained on the documents' labels. Only pages have markup and real URLs.
    """
    model = fit_language_model(load(spark, sf_dir, "documents"))
    null_id = F.lit(None).cast("long")

    def with_composite_id(evidence: DataFrame, doc_id, page_id) -> DataFrame:
        return evidence.withColumn(
            "doc_id", F.struct(doc_id.alias("doc_id"), page_id.alias("page_id"))
        )

    docs = with_composite_id(
        language.extract_document_evidence(
            load_repartitioned(spark, sf_dir, "documents")
        ),
        F.col("doc_id"),
        null_id,
    )
    pages = with_composite_id(
        language.extract_page_evidence(load_repartitioned(spark, sf_dir, "pages")),
        null_id,
        F.col("doc_id"),
    )
    identified = language.identify_languages(docs.unionByName(pages), model)
    return identified.select("doc_id.*", *identified.columns[1:])


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with 90% Jaccard similarity on three-word shingles."""
    return similarity_classes(
        load_repartitioned(spark, sf_dir, "documents"), width=3, percent=90
    )


def jump_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 shards, and its shard if a 17th is added."""
    return sharding.assign_shards(load(spark, sf_dir, "documents"), N_SHARDS).select(
        *("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot"),
        sharding.shard_for_id(F.col("doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for licence notices."""
    return licenses.scan_licenses(
        load_repartitioned(spark, sf_dir, "documents"),
        licenses.fit_license_model(spark),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a count and digest of the matched items."""
    contamination = find_contamination(
        load_repartitioned(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL under :data:`URL_RULES`."""
    rules = literal_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.apply_url_rules(load(spark, sf_dir, "pages"), rules)
