from collections import Counter

import pytest

import corpus_pipeline
from embergrid.llm.tables import load
from embergrid.scaling import joins
from embergrid.scaling.workspace import write_and_reload
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def survivors(spark, tiny_dir):
    rows = collect_rows(corpus_pipeline.run(spark, tiny_dir).orderBy("doc_id"))
    assert all(round_trip_ok for *_, round_trip_ok in rows)
    return [row[:-1] for row in rows]


def test_pipeline_encodes_most_documents_and_removes_duplicates(
    survivors, tiny_dir, library_encoder
):
    texts = dict(stored(tiny_dir, "documents", "doc_id", "text"))
    assert (
        len(texts) / 2
        < len(survivors)
        == len({texts[doc_id] for doc_id, _, _ in survivors})
    )
    assert all(
        ids == library_encoder.encode_ordinary(texts[i]) and n == len(ids)
        for i, ids, n in survivors
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_each_stage_drops_only_expected_rows(
    spark, tiny_dir, survivors, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = dict(stored(tiny_dir, "documents", "doc_id", "text"))
    clean_texts = [
        texts[doc_id]
        for doc_id, _, _ in survivors
        if 150 < len(texts[doc_id].split()) < 400
    ][:20]
    benchmark_text = max(
        (text for (text,) in stored(tiny_dir, "benchmark", "text")), key=len
    )
    # Synthetic or deliberately corrupted rows, keyed by the stage that should drop them.
    bad_rows_by_stage = {
        "language_id": [
            (30, None),
            (31, ""),
            (32, "1 2 3 " * 50),
            (0, "это совсем другой язык " * 30),
        ],
        "quality_rules": [
            (1, clean_texts[1][:100]),
            (None, clean_texts[2].replace(" ", "### ")),
        ],
        "near_duplicates": [
            (40, clean_texts[3]),
            (41, apply_random_edits(clean_texts[4], 1, 2)),
            (5, clean_texts[5]),
            (None, clean_texts[6]),
        ],
        "decontamination": [
            (7, f"{clean_texts[-1]} {benchmark_text.upper()} {benchmark_text}")
        ],
    }
    valid_rows = [*enumerate(clean_texts[:-2]), (None, clean_texts[-2])]
    expected_rows = Counter(
        [*valid_rows, *(row for rows in bad_rows_by_stage.values() for row in rows)]
    )
    docs = make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in expected_rows.elements()],
        DOCUMENTS_SCHEMA,
    )
    docs = with_conflicting_columns(
        docs,
        "key",
        "row",
        "kept",
        "language",
        "component_id",
        "contaminated",
        "token_ids",
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = write_and_reload(stage(spark, docs, tiny_dir), name)
        expected_rows -= Counter(bad_rows_by_stage[name])
        assert (
            filtered_df.dtypes == docs.dtypes
            and Counter(collect_rows(filtered_df.select("doc_id", "text")))
            == expected_rows
        ), name
        docs = filtered_df
    assert corpus_pipeline.encode(spark, docs, tiny_dir).count() == len(valid_rows)


def test_every_stage_handles_empty_input(spark, tiny_dir):
    empty_df = load(spark, tiny_dir, "documents").limit(0)
    assert all(
        collect_rows(stage(spark, empty_df, tiny_dir)) == []
        for _, stage in corpus_pipeline.STAGES
    )
