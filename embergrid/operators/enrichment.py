"""Enrich batches of base64-encoded records with the fire-weather index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.binding import reusable
from embergrid.functions.encoding import (
    decode_base64_text,
    encode_base64_text,
    is_base64,
)
from embergrid.functions.fire_index import ffwi_sql
from embergrid.functions.json_text import set_number_field
from embergrid.functions.payloads import decode_payload, skim_payload
from embergrid.operators.readings import with_decoded_payload, with_ffwi

OK = "Ok"
FAILED = "ProcessingFailed"
CHUNK_RECORDS = 1000


def _split_oversized_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the batches within the size limit, and the oversized ones as repartitioned chunks.

    ``first_pos`` is the position of a row's first record within its batch.
    """
    batches = batches.withColumn("records", F.coalesce("records", F.array()))
    is_oversized = F.size("records") > CHUNK_RECORDS

    def build_chunk(offset: Column) -> Column:
        return F.struct(
            F.slice("records", offset + 1, CHUNK_RECORDS).alias("records"),
            offset.alias("first_pos"),
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.size("records") - 1, F.lit(CHUNK_RECORDS)), build_chunk
    )
    chunked_batches = batches.filter(is_oversized).select(
        "invocation_id", "invoked_at", F.inline(chunks)
    )
    small_batches = (
        batches.filter(~is_oversized)
        .withColumn("first_pos", F.lit(0))
        .select(*chunked_batches.columns)
    )
    return small_batches, chunked_batches.repartition("invocation_id", "first_pos")


def enrich_batches(batches: DataFrame) -> DataFrame:
    """Return one reply per invocation, with its ``records`` in input order and their ``scores``.

    A record that can be scored is returned as ``Ok``, with ``ffwi`` set in its payload and all other
    keys preserved. No range filter is applied. Any other record is returned unchanged as
    ``ProcessingFailed`` and does not affect the rest of the batch.

    Record arrays are transformed within their row, without a shuffle. Only oversized batches are
    chunked and repartitioned, then reassembled into a single row with all their records.
    """
    small_replies, chunked_replies = map(
        _build_reply_arrays, _split_oversized_batches(batches)
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("first_pos", "records", "scores"))
    )
    grouped_replies = chunked_replies.groupBy("invocation_id").agg(
        sorted_chunks.alias("chunks")
    )
    return small_replies.drop("first_pos").union(
        grouped_replies.select(
            "invocation_id", F.flatten("chunks.records"), F.flatten("chunks.scores")
        )
    )


@reusable
def _parse_payload_readings() -> Column:
    """Parse each element of ``payloads`` into a reading."""
    return F.zip_with("payloads", F.transform("payloads", skim_payload), decode_payload)


@reusable
def _answers() -> Column:
    """Build a reply record for each element of ``records`` from ``payloads`` and ``scores``."""

    def build_reply_record(record: Column, position: Column) -> Column:
        score = F.get("scores", position)
        enriched_data = encode_base64_text(
            set_number_field(F.get("payloads", position), "ffwi", score)
        )
        return F.struct(
            record["recordId"].alias("recordId"),
            F.when(score.isNull(), FAILED).otherwise(OK).alias("result"),
            F.when(score.isNull(), record["data"])
            .otherwise(enriched_data)
            .alias("data"),
        )

    return F.transform("records", build_reply_record)


def _build_reply_arrays(batches: DataFrame) -> DataFrame:
    ffwi_expr = ffwi_sql("r.temperature", "r.humidity", "r.wind_speed")
    return (
        batches.withColumn("payloads", F.transform("records.data", decode_base64_text))
        .withColumn("readings", _parse_payload_readings())
        .withColumn("scores", F.expr(f"transform(readings, r -> {ffwi_expr})"))
        .select("invocation_id", "first_pos", _answers().alias("records"), "scores")
    )


def explode_reply_records(replies: DataFrame) -> DataFrame:
    """Explode replies into one row per record, with its position and FFWI."""
    return replies.select(
        "invocation_id",
        F.posexplode(F.arrays_zip("records", "scores")).alias("pos", "item"),
    ).select(
        "invocation_id", "pos", "item.records.*", F.col("item.scores").alias("ffwi")
    )


def explode_delivered_records(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with its position and decoded ``payload``, if any."""
    small_batches, chunked_batches = _split_oversized_batches(batches)
    return (
        small_batches.union(chunked_batches)
        .select(
            "invocation_id",
            "invoked_at",
            "first_pos",
            F.posexplode("records").alias("pos", "record"),
        )
        .select(
            "invocation_id",
            "invoked_at",
            (F.col("first_pos") + F.col("pos")).alias("pos"),
            "record.*",
        )
        .withColumn("payload", decode_base64_text(F.col("data")))
    )


def score_delivered_records(batches: DataFrame) -> DataFrame:
    """Add reading columns and ``ffwi`` (null on failure) to the output of :func:`explode_delivered_records`.

    Unlike in stream parsing, a field of the wrong type is simply set to null.
    """
    decoded_df = with_decoded_payload(explode_delivered_records(batches))
    timestamp_text = F.when(F.col("clock_is_string"), F.col("timestamp_text"))
    return with_ffwi(decoded_df.withColumn("timestamp_text", timestamp_text))


def build_failure_report(batches: DataFrame) -> DataFrame:
    """Count records that fail enrichment, grouped by invocation hour and first failing step."""
    cause = (
        F.when(F.isnull("data"), "no_data")
        .when(~is_base64(F.col("data")), "not_base64")
        .when(F.isnull("payload"), "not_utf8")
        .when(F.isnull("mistyped"), "not_json_object")
        .otherwise("no_index")
    )
    return (
        score_delivered_records(batches)
        .filter(F.isnull("ffwi"))
        .groupBy(
            clock.slot_start("invoked_at", clock.HOUR).alias("invoked_hour"),
            cause.alias("cause"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("invocation_id").alias("invocations"),
        )
    )
