"""Format conversations as token ids with a loss mask, and audit the result."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from embergrid.functions.binding import expand_struct
from embergrid.llm.batches import make_struct_udf, text_of
from embergrid.llm.chat_template import ChatTemplate
from embergrid.llm.vocabulary import Vocabulary
from embergrid.scaling.joins import look_up

ROW_BYTES = 1024 * 1024
# Added to each turn's role and text size, so that empty turns also count towards the row size limit.
_TURN_OVERHEAD_BYTES = 64


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    row_bytes: int = ROW_BYTES,
) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows into training examples.

    Each ``example`` is a struct of ``input_ids`` and a ``loss_mask`` of the same length.

    A conversation of up to ``row_bytes`` becomes one row with a null ``part``. A larger one is
    never aggregated: it yields one row per turn, and concatenating those rows in ``part`` order
    gives the same ids as a single row would. The mask covers only the text of the template's
    trained roles.

    Turns are ordered by ``turn`` (nulls last), then role, then text. A null role or text is treated
    as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation. Empty input yields an empty result.
    """
    turns = turns.select(
        "conv_id", "turn", text_of("role").alias("role"), text_of().alias("text")
    )
    chat_bytes = F.sum(
        F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD_BYTES
    )
    large_chats = (
        turns.groupBy("conv_id")
        .agg((chat_bytes > row_bytes).alias("large"))
        .where("large")
    )
    turns = look_up(turns, large_chats, ["conv_id"], "left")

    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    whole_chats = (
        turns.where(F.isnull("large"))
        .groupBy("conv_id")
        .agg(
            F.lit(None).cast("long").alias("part"),
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        )
    )
    split_chats = (
        turns.where("large")
        .orderBy("conv_id", F.asc_nulls_last("turn"), "role", "text")
        .select(
            "conv_id",
            F.monotonically_increasing_id().alias("part"),
            F.array(turn_struct).alias("turns"),
        )
    )
    encode_udf = make_struct_udf(
        turns.sparkSession,
        partial(template.assemble, vocabulary),
        "input_ids array<int>, loss_mask array<boolean>",
    )
    return whole_chats.unionByName(split_chats).select(
        "conv_id", "part", encode_udf("turns").alias("example")
    )


def decode_chats(
    formatted: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each row produced by :func:`format_chats`.

    Returns the ``turns`` and the ``loss_text`` selected by the loss mask, both unescaped, and the
    ``formatted_text`` as the model sees it.
    """
    decode_udf = make_struct_udf(
        formatted.sparkSession,
        partial(template.take_apart, vocabulary.tokens),
        "turns array<struct<role string, text string>>, loss_text string, formatted_text string",
    )
    decoded = formatted.select(
        "conv_id", "part", decode_udf("example").alias("decoded")
    )
    return decoded.select("conv_id", "part", expand_struct(F.col("decoded")))


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests per conversation, for reconciliation with the source.

    ``chats`` is the output of :func:`decode_chats`. ``turns_sha256`` covers each turn's role and
    text, each followed by a line feed. SHA-256 must be computed sequentially, so the parts of a
    large conversation stream in order through one task, a batch at a time.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    transcripts = chats.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        "loss_text",
        F.length("formatted_text").cast("long").alias("formatted_chars"),
    )
    whole_digests = transcripts.where(F.isnull("part")).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    parts = (
        transcripts.where(F.isnotnull("part"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole_digests.unionByName(
        parts.mapInArrow(
            partial(_digest_conversations, to_arrow_schema(whole_digests.schema)),
            whole_digests.schema,
        )
    )


def _digest_conversations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            transcript_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        values = (
            conv_id,
            n_turns,
            transcript_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in values], schema=schema)
