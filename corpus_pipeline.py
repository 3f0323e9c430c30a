"""Corpus pipeline: language ID, quality filtering, deduplication, decontamination and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``. All but the last filter ``docs``, preserving its schema
and values regardless of column names. Rows are filtered by content, so null and duplicate ids are
safe. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.llm.bpe import encode_and_verify
from embergrid.llm.decontamination import drop_contaminated
from embergrid.llm.jaccard import near_duplicate_groups
from embergrid.llm.language import extract_document_evidence, identify_languages
from embergrid.llm.language_model import fit_language_model
from embergrid.llm.quality import evaluate_document_quality
from embergrid.llm.tables import load, load_repartitioned
from embergrid.llm.vocabulary import multilingual_vocabulary
from embergrid.scaling.joins import broadcast_if_small
from embergrid.scaling.workspace import write_and_reload


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled data."""
    model = fit_language_model(load(spark, sf_dir, "documents"))
    return _anti_join_on_row_key(
        docs,
        identify_languages(
            extract_document_evidence(_with_row_key(docs)), model
        ).filter("NOT accepted"),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null text) or come from a rejected host."""
    return _anti_join_on_row_key(
        docs, evaluate_document_quality(_with_row_key(docs)).filter("NOT kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group.

    Null ids sort last. Documents with no words belong to no group and are kept.
    """
    groups_df = near_duplicate_groups(_with_row_key(docs)).filter("linked")
    counts_df = groups_df.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("first")
    ).count()
    unique_df = _anti_join_on_row_key(docs, counts_df.filter("NOT first OR count > 1"))
    duplicates_df = _join_on_row_key(
        docs, counts_df.filter("first AND count > 1"), "left_semi"
    )
    deduplicated_df = (
        duplicates_df.groupBy(_row_key(docs))
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )
    return unique_df.union(deduplicated_df)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip check. Null text is treated as empty."""
    encoded_df = encode_and_verify(docs, multilingual_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "decodes_back")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared workspace."""
    docs = load_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), name)
    return docs


def _row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that sorts by ``doc_id`` and disambiguates duplicate ids by content hash."""
    content_hash = F.xxhash64(
        docs["text"], docs["lang"], docs["lang"].isNull(), docs["source"]
    )
    return F.struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"],
        content_hash.alias("content"),
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key(docs).alias("doc_id"), "text", "lang", "source")


def _join_on_row_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    keys_df = broadcast_if_small(keyed_df.select(F.col("doc_id").alias("key")))
    return docs.join(keys_df, _row_key(docs) == keys_df["key"], how)


def _anti_join_on_row_key(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    return _join_on_row_key(docs, keyed_df, "left_anti")
