import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from embergrid.llm import queries, sharding
from tests.llm.texts import EDGE_CASE_TEXTS, documents, stored, with_conflicting_columns
from tests.support import make_df, collect_rows


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        -(2**32),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    shard_counts = (1, 2, 16, 17, 1000, 2**31 - 1)
    shard_columns = [
        sharding.jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts
    ]
    actual = collect_rows(
        make_df(spark, zip(keys), "key bigint").select(*shard_columns)
    )
    assert actual == [
        tuple(reference_jump_hash(key, n) for n in shard_counts) for key in keys
    ]
    with pytest.raises(ValueError):
        sharding.jump_hash(F.col("key"), 0)


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moves = collect_rows(
        sharding.plan_shard_moves(spark.range(40_000).toDF("doc_id"), 16, 20)
    )
    assert {new_shard for _, _, new_shard in moves} == {16, 17, 18, 19}
    assert len(moves) == pytest.approx(40_000 * 4 / 20, rel=0.05)


def test_assigns_slot_to_every_edge_case_row(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "é" * 2_000_000]
    ids = [None, 3, 3, *range(len(texts) - 3)]
    manifest_df = sharding.assign_shards(
        with_conflicting_columns(
            documents(spark, texts, ids), "shard", "slot", "range"
        ),
        3,
    )
    contents = [(text or "").encode() for text in texts]
    expected = [
        (i, len(content) + 1, zlib.crc32(content)) for i, content in zip(ids, contents)
    ]
    assert Counter(
        collect_rows(manifest_df.select("doc_id", "size", "text_crc32"))
    ) == Counter(expected)
    assert_contiguous_slots(collect_rows(manifest_df.select("shard", "slot")))
    assert collect_rows(sharding.assign_shards(documents(spark, []), 3)) == []


def test_slots_are_independent_of_partitioning_and_match_file_order(spark, tmp_path):
    docs = documents(spark, [f"text {i}" for i in range(600)])
    manifest = collect_rows(
        sharding.assign_shards(docs, 4).select("shard", "slot", "doc_id")
    )
    repartitioned_df = sharding.assign_shards(docs.repartition(5), 4, rows_per_range=2)
    assert sorted(
        collect_rows(repartitioned_df.select("shard", "slot", "doc_id"))
    ) == sorted(manifest)
    sharding.write_shards(
        with_conflicting_columns(docs, "shard"), str(tmp_path / "shards"), 4
    )
    written_ids = [
        i
        for path in sorted(tmp_path.rglob("*.parquet"))
        for i in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert written_ids == [doc_id for _, _, doc_id in sorted(manifest)]


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    rows = queries.jump_shards(spark, data_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == stored(
        data_dir, "documents", "doc_id"
    )
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.law == "key" and row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
