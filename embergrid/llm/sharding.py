"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014), using built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.binding import bind
from embergrid.scaling.joins import broadcast_if_small
from embergrid.scaling.workspace import materialise_with_metrics

ROWS_PER_RANGE = 1_000_000

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF
# A key jumps about ln(shards) times. Even with 2^31 shards, none of the 2^64 keys is likely to exceed this cap.
_MAX_JUMPS = 128


def _next_state(state: Column) -> Column:
    """Compute ``state * multiplier + 1`` modulo 2^64 in 32-bit halves, since Spark raises on overflow."""
    # Treat the multiplier's low half as negative so that every partial product fits in a signed long.
    high_factor = (_MULTIPLIER >> 32) + 1
    low_factor = (_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    high = F.shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = low * low_factor + 1
    result_high = F.shiftright(result_low, 32) + high * low_factor + low * high_factor
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching other implementations of the algorithm."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit integer")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            jump_factor = float(1 << 31) / (F.shiftrightunsigned(state, 33) + 1)
            return make_accumulator(
                state, acc["target"], F.floor((acc["target"] + 1) * jump_factor)
            )

        return F.when(
            acc["target"] < n_shards, bind(_next_state(acc["state"]), advance)
        ).otherwise(acc)

    zero = F.lit(0).cast("long")
    iterations = F.array_repeat(zero, min(n_shards, _MAX_JUMPS))
    return F.aggregate(
        iterations, make_accumulator(key.cast("long"), zero, zero), jump
    )["shard"].cast("int")


def shard_for_id(doc_id: Column, n_shards: int) -> Column:
    """Return the shard of an id. Ids are hashed as strings, so widening their type preserves the shard."""
    return jump_hash(F.xxhash64(doc_id.cast("string")), n_shards)


def assign_shards(
    docs: DataFrame, n_shards: int, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Build a shard manifest with one row per (``doc_id``, ``text``) row, without shuffling the text.

    ``shard`` depends only on the id and ``n_shards``. ``slot`` is a contiguous, zero-based row number
    within the shard, in a deterministic pseudo-random order. ``size`` is the text's length in UTF-8
    bytes plus one for a terminator, and ``text_crc32`` is the checksum of the text's bytes.

    Null text is treated as empty. Rows with the same id, including null, share a shard and get
    distinct slots. Empty input returns an empty result.

    To avoid sorting a whole shard in one task, each shard is split into hash ranges of at most about
    ``rows_per_range`` rows. Ranges are numbered independently, then offset by the preceding row count.
    """
    spark = docs.sparkSession
    text_bytes = _text_bytes()
    manifest, metrics = materialise_with_metrics(
        docs.select(
            "doc_id",
            (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            shard_for_id(F.col("doc_id"), n_shards).alias("shard"),
        ),
        n=F.count("*"),
    )
    n_tasks = max(
        metrics["n"] // rows_per_range,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    range_bits = max((n_tasks // n_shards).bit_length(), 1)
    sort_keys = _slot_order(F.col("text_crc32"))
    manifest = manifest.withColumn("range", F.shiftright(sort_keys[0], 64 - range_bits))

    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("count")
    offsets = (
        manifest.groupBy("shard", "range")
        .count()
        .select("shard", "range", preceding_count.alias("offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy(*sort_keys)
    )
    return manifest.join(broadcast_if_small(offsets), ["shard", "range"]).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("offset") + row_number - 1).alias("slot"),
    )


def plan_shard_moves(docs: DataFrame, n_shards: int, new_n_shards: int) -> DataFrame:
    """Return ``doc_id``, ``shard`` and ``grown_shard`` for the rows that must move when shards are added."""
    old_shard, new_shard = (
        shard_for_id(F.col("doc_id"), n) for n in (n_shards, new_n_shards)
    )
    return docs.select(
        "doc_id", old_shard.alias("shard"), new_shard.alias("grown_shard")
    ).filter(old_shard != new_shard)


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write all columns to a new directory as Parquet, partitioned by ``shard``.

    An existing ``shard`` column is replaced. Reading a shard's files in name order yields its rows
    in ``slot`` order.
    """
    sharded = docs.withColumn("shard", shard_for_id(F.col("doc_id"), n_shards))
    sharded.orderBy("shard", *_slot_order(F.crc32(_text_bytes()))).write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _slot_order(checksum: Column) -> list[Column]:
    return [F.xxhash64("doc_id", checksum), F.col("doc_id"), checksum]
