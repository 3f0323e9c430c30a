import random
import re

import numpy as np
import pyarrow as pa
import pytest

from embergrid.llm import decontamination, queries, words
from embergrid.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    get_executed_plan,
    random_text,
    sha256,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_overlap(texts, items, window):
    item_ids_by_ngram = {}
    for item_id, item_words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[start : start + window], set()).add(
                item_id
            )
    for doc_words in map(split, texts):
        hit_positions, matched_ids = set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - width + 1):
                if doc_words[start : start + width] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(
                        item_ids_by_ngram[doc_words[start : start + width]]
                    )
        yield len(doc_words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_TEXT_BYTES, 500])
def test_overlap_matches_brute_force_with_single_or_multiple_passes(spark, index_bytes):
    rng = random.Random(4)

    def generate_text(n_words):
        return "".join(
            rng.choice("abcdéF7") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [(i, generate_text(rng.randint(3, 12))) for i in range(40)]
    items += [
        items[0],
        (None, "two words"),
        (50, None),
        (51, "?!"),
        (52, "One"),
        (52, "école"),
        (9, items[10][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng.randrange(60)) for _ in range(200)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_words", "digest", "spans", "words_so_far"
    )
    actual = find_contamination(
        docs, make_df(spark, items, ITEMS_SCHEMA), window=4, index_bytes=index_bytes
    )
    actual = collect_rows(
        actual.orderBy("doc_id").select("n_words", "n_hit", "item_ids", "contaminated")
    )
    assert actual == list(brute_force_overlap(texts, items, 4))


def test_window_size_and_overlap_threshold_boundaries(spark):
    item_words = random_text("item", 30).split()
    texts = [
        " ".join(item_words[:12]),
        " ".join(item_words[12:24]),
        f"{random_text(1, 247)} {' '.join(item_words[5:18])}",
        f"{random_text(1, 248)} {' '.join(item_words[5:18])}",
        f"{random_text(1, 400_000)} {' '.join(item_words)}",
    ]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1),
        make_df(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert "Exchange" not in get_executed_plan(result_df)
    expected = [(0, False), (0, False), (13, True), (13, False), (30, False)]
    assert collect_rows(result_df.select("n_hit", "contaminated")) == expected


def test_spans_are_removed_by_code_point_offsets(spark):
    docs = documents(
        spark, ["é🙂 What is, TWO plus two? Naïve. what is two plus two", "clean", None]
    )
    rows = find_contamination(
        docs, make_df(spark, [(1, "what is two plus two")], ITEMS_SCHEMA)
    ).collect()
    assert [row.clean_text for row in rows] == ["é🙂 ? Naïve. ", "clean", None]
    assert [list(map(tuple, row.spans)) for row in rows] == [
        [(3, 24), (33, 53)],
        [],
        [],
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        words,
        "word_hashes",
        lambda tokenized: np.zeros(len(tokenized.starts), np.uint64),
    )
    index = decontamination._build_window_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 13
    )
    matches = index.occurrences(
        words.split_words(pa.array(["a c d b"]), words.ALPHANUMERIC)
    )
    assert list(matches) == [(0, 1, 2, {"2"})]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b c", "x", "x", None], [1, 1, 1, None]), "contaminated"
    )
    benchmark_df = make_df(spark, [(1, "b c")], ITEMS_SCHEMA)
    assert collect_rows(drop_contaminated(docs, benchmark_df)) == collect_rows(docs)[1:]
    assert collect_rows(drop_contaminated(docs, benchmark_df.limit(0))) == collect_rows(
        docs
    )
    assert collect_rows(drop_contaminated(docs.limit(0), benchmark_df)) == []


def test_query_matches_brute_force(spark, data_dir):
    texts = [
        text for _, text in sorted(stored(data_dir, "documents", "doc_id", "text"))
    ]
    overlaps = brute_force_overlap(
        texts, stored(data_dir, "benchmark", "item_id", "text"), 13
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, contaminated) in enumerate(overlaps)
    ]
    assert sorted(collect_rows(queries.benchmark_overlap(spark, data_dir))) == expected
    assert any(row[-1] for row in expected)
