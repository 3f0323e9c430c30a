import hashlib
import random
import struct

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import bpe, queries
from embergrid.llm.batches import BATCH_BYTES, apply_kernel, text_of
from embergrid.llm.vocabulary import MATRIX_WIDTHS, Vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    sha256,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def encode_texts(vocabulary, *texts):
    ids, offsets = vocabulary.encode(list(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab '\n1é", max_size=60), max_size=4))
def test_token_ids_match_tiktoken_for_arbitrary_text(
    vocabulary, library_encoder, texts
):
    assert encode_texts(vocabulary, *texts) == library_encoder.encode_ordinary_batch(
        texts
    )


def test_pretokenization_matches_tiktoken_for_all_letters_digits_and_whitespace(
    vocabulary, library_encoder
):
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    texts = [
        "'s".join(characters[start : start + 500]) + "'s"
        for start in range(0, len(characters), 500)
    ]
    assert encode_texts(vocabulary, *texts) == library_encoder.encode_ordinary_batch(
        texts
    )


def test_encoding_matches_tiktoken_at_matrix_width_boundaries(
    vocabulary, library_encoder
):
    rng = random.Random(1)
    sizes = [width + delta for width in (*MATRIX_WIDTHS, 3000) for delta in (-1, 0, 1)]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in ("a", "thein", "=-", " ")
    ]
    assert encode_texts(vocabulary, *texts) == library_encoder.encode_ordinary_batch(
        texts
    )


def test_merges_leftmost_pair_on_tie_and_encodes_whole_tokens_directly():
    vocabulary = Vocabulary({**BYTE_RANKS, b"aa": 256, b"xyz": 300})
    assert encode_texts(vocabulary, "aaa", "xyz", "xyzw") == [
        [256, 97],
        [300],
        list(b"xyzw"),
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library_encoder):
    texts = [*EDGE_CASE_TEXTS, "one", random_text(1, 400_000), "ab" * 150_000]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[7] * (len(texts) - 1)]), "token_ids", "decoded"
    )
    rows = collect_rows(
        bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)
    )
    assert [decoded.decode() for _, _, decoded in rows] == [
        text or "" for text in texts
    ]
    assert [ids for _, ids, _ in rows[:-1]] == [
        library_encoder.encode_ordinary(t or "") for t in texts[:-1]
    ]
    assert collect_rows(bpe.encode_documents(docs.limit(0), vocabulary)) == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [
        None,
        [],
        [-1],
        [len(vocabulary)],
        [64, None],
        encode_texts(vocabulary, "ok")[0],
    ]
    tokens_df = make_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    assert [
        row[2] for row in collect_rows(bpe.decode_documents(tokens_df, vocabulary))
    ] == [b"", b"", *[None] * 3, b"ok"]


def test_round_trip_query_matches_tiktoken(spark, data_dir, library_encoder):
    def build_expected_row(doc_id, text):
        ids = library_encoder.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text),
        )

    result_df = queries.bpe_round_trip(spark, data_dir)
    assert sorted(collect_rows(result_df)) == [
        build_expected_row(*row)
        for row in stored(data_dir, "documents", "doc_id", "text")
    ]
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1


def test_encoding_allows_predicate_pushdown_and_avoids_shuffle(
    spark, tiny_dir, vocabulary
):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    plan = get_executed_plan(
        bpe.encode_documents(docs, vocabulary).filter(
            "doc_id > 5 AND size(token_ids) > 9"
        )
    )
    assert (
        "GreaterThan(doc_id,5)" in plan
        and plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_apply_kernel_limits_batch_size(spark):
    docs = documents(spark, ["x" * 100_000] * 100).coalesce(1)
    batch_sizes_df = docs.select(
        apply_kernel(
            spark, lambda texts: [[texts.nbytes] * len(texts)], "size bigint", text_of()
        )
    )
    assert max(collect_rows(batch_sizes_df))[0] < 1.1 * BATCH_BYTES
