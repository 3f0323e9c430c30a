"""Byte-level BPE encoding and decoding for columns and DataFrames. No shuffle is required.

Nest the column functions to chain them: token ids then stay in one Python worker, avoiding a JVM
round trip between steps.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions.binding import expand_struct
from embergrid.llm import ragged
from embergrid.llm.batches import make_arrow_udf, apply_kernel, make_struct_udf, text_of
from embergrid.llm.vocabulary import Vocabulary, spell


def encode(spark: SparkSession, vocabulary: Vocabulary, text: Column | str) -> Column:
    """Encode the full text as token ids, without special tokens.

    Null or empty text yields an empty array. Among pairs of equal rank, the leftmost merges first.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return ragged.to_arrow(*vocabulary.encode(texts.to_pylist()))

    return make_arrow_udf(spark, encode_batch, "array<int>")(text_of(text))


def decode(
    spark: SparkSession, vocabulary: Vocabulary, token_ids: Column | str
) -> Column:
    """Decode token ids into a struct of the original ``token_ids`` and the ``decoded`` bytes.

    A null or empty array decodes to empty bytes. An array with a null or unknown id decodes to null.
    """
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids, bounds = ragged.from_arrow(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        return [
            id_lists,
            spell(tokens, pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))), bounds),
        ]

    return make_struct_udf(spark, decode_batch, "token_ids array<int>, decoded binary")(
        token_ids
    )


def compute_token_digests(spark: SparkSession, decoded: Column) -> Column:
    """Compute ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from the output of :func:`decode`.

    Ids are hashed as little-endian unsigned 32-bit integers to match the token file format.
    """

    def digest_batch(rows: pa.Array) -> list:
        ids, bounds = ragged.from_arrow(rows.field("token_ids"))
        uint32_ids = np.asarray(ids).astype("<u4")
        return [
            np.diff(bounds),
            [
                hashlib.sha256(uint32_ids[start:end]).hexdigest()
                for start, end in pairwise(bounds)
            ],
            [
                hashlib.sha256(content).hexdigest()
                for content in rows.field("decoded").to_pylist()
            ],
        ]

    return apply_kernel(
        spark,
        digest_batch,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        decoded,
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` to each row's ``text`` and return ``doc_id`` and ``token_ids``.

    Null and duplicate document ids are preserved. Empty input yields an empty result.
    """
    token_ids = encode(docs.sparkSession, vocabulary, "text").alias("token_ids")
    return docs.select("doc_id", expand_struct(F.struct(token_ids)))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`decode` to each row and return ``doc_id``, ``token_ids`` and ``decoded``."""
    return encoded.select(
        "doc_id", expand_struct(decode(encoded.sparkSession, vocabulary, "token_ids"))
    )


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`encode_documents`, with a ``decodes_back`` round-trip check in the same pass."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = vocabulary.encode(texts.to_pylist())
        decoded = spell(vocabulary.tokens, ids, bounds)
        return [
            ragged.to_arrow(ids, bounds),
            pc.equal(decoded, texts.cast(pa.binary())),
        ]

    schema = "token_ids array<int>, decodes_back boolean"
    return docs.select(
        "doc_id", apply_kernel(docs.sparkSession, round_trip_batch, schema, text_of())
    )
